"""Topic folders, Python maps of streams and the processing-time column."""

import os

from pyspark.sql import functions as F

from tidewire.sources.topics import TopicSource
from tidewire.streaming.transforms import map_text, with_processing_time


def test_map_text_on_a_stream_is_the_identity_when_asked(spark, sf0001, tmp_path):
    source = TopicSource(path=os.path.join(sf0001, "news_topic.parquet"))
    stream = source.read_stream(spark).select(F.col("value").cast("string").alias("value"))
    mapped = with_processing_time(map_text(stream, "value", lambda s: s, "copy"))
    query = (mapped.writeStream.format("memory").queryName("mapped_news")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    rows = spark.table("mapped_news")
    assert rows.count() == spark.read.parquet(os.path.join(sf0001, "news_topic.parquet")).count()
    assert rows.where(~F.col("value").eqNullSafe(F.col("copy"))).count() == 0
    assert rows.where(F.col("proctime").isNull()).count() == 0


def test_streams_read_topic_folders_by_uri(spark, sf0001, tmp_path):
    batch = spark.read.parquet(f"{sf0001}/behavior_topic.parquet")
    folder = tmp_path / "behavior_topic.parquet"
    batch.repartition(3).write.parquet(str(folder))
    for number, path in enumerate((str(folder), folder.as_uri(), f"file://{sf0001}/behavior_topic.parquet")):
        stream = TopicSource(path=path).read_stream(spark)
        query = (stream.writeStream.format("memory").queryName(f"topic_rows_{number}")
                 .option("checkpointLocation", str(tmp_path / f"checkpoint-{number}")).trigger(availableNow=True).start())
        query.awaitTermination()
        assert spark.table(f"topic_rows_{number}").count() == batch.count() > 0


def test_raw_scan_returns_every_body_as_text(spark, odd_dir):
    import pyarrow.parquet as pq

    from tidewire.plans import topics

    found = topics.topic_raw_scan(spark, odd_dir)
    rows = found.select("partition", "offset", found["value"].cast("binary")).collect()
    landed = pq.read_table(f"{odd_dir}/news_topic.parquet").to_pylist()
    assert sorted((p, o, bytes(v)) for p, o, v in rows) == sorted((r["partition"], r["offset"], r["value"]) for r in landed)


def test_every_row_goes_to_the_console(spark, tmp_path):
    from tidewire.streaming.transforms import show_stream

    # Made-up rows, streamed from a folder.
    spark.createDataFrame([("first row",), ("second row",)], "text string").write.parquet(str(tmp_path / "rows"))
    stream = spark.readStream.schema("text string").parquet(str(tmp_path / "rows"))
    query = show_stream(stream, trigger={"availableNow": True})
    query.awaitTermination()
    # The JVM prints past the test's own output, so its progress tells what was written where.
    assert sum(p["numInputRows"] for p in query.recentProgress) == 2
    assert "console" in query.lastProgress["sink"]["description"].lower()
