"""The shared working folder comes from the session's checkpoint setting."""

from tidewire.session import run_folder, shared_root


def test_shared_root_is_the_checkpoint_folder(spark):
    assert shared_root(spark) == spark.sparkContext.getConf().get("spark.checkpoint.dir").rstrip("/")


def test_run_folders_are_new_each_time(spark):
    a, b = run_folder(spark, "job"), run_folder(spark, "job")
    assert a != b and a.startswith(shared_root(spark)) and b.startswith(shared_root(spark))
