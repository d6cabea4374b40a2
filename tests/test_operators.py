"""Small operators: positional schema binding, templates per row, checked broadcast."""

import collections

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewire.functions.text import render_template, render_template_column
from tidewire.functions.times import epoch_to_instant, epoch_to_wall, local_date
from tidewire.operators.ranges import numbered_within
from tidewire.operators.schema import conform


def test_conform_binds_by_position(spark):
    df = spark.createDataFrame([(1, "a")], "x long, y string")
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())])
    assert conform(df, schema).columns == ["id", "name"]
    with pytest.raises(ValueError):
        conform(df.withColumn("z", F.lit(1)), schema)


def test_templates_fill_slots_in_order(spark):
    # Made-up names with braces and NULLs.
    df = spark.createDataFrame([("a{}", "b", "{} ({})"), (None, "c", "{}|{}|{}"), ("x", None, "none")],
                               "f string, s string, t string")
    fixed = [r[0] for r in df.select(render_template("{} ({})", ["f", "s"])).collect()]
    assert fixed == ["a{} (b)", "null (c)", "x (null)"]
    per_row = [r[0] for r in df.select(render_template_column("t", ["f", "s"])).collect()]
    assert per_row == ["a{} (b)", "null|c|{}", "none"]


def test_broker_settings_map_to_spark_kafka_options():
    from tidewire.sinks.topics import kafka_target
    from tidewire.sources.topics import kafka_source
    # Made-up broker address and credentials for the test.
    source = kafka_source("broker:9092", "news", security_protocol="SASL_PLAINTEXT", sasl_mechanism="PLAIN",
                          sasl_jaas_config="login", group_prefix="feeds")
    assert source.kafka == {"kafka.bootstrap.servers": "broker:9092", "subscribe": "news",
                            "kafka.security.protocol": "SASL_PLAINTEXT", "kafka.sasl.mechanism": "PLAIN",
                            "kafka.sasl.jaas.config": "login", "groupIdPrefix": "feeds"}
    assert source._kafka_options("earliest")["kafka.isolation.level"] == "read_committed"
    target = kafka_target("broker:9092", "out", retries=3, linger_ms=5)
    assert target.kafka == {"kafka.bootstrap.servers": "broker:9092", "kafka.acks": "all", "kafka.retries": "3",
                            "kafka.linger.ms": "5"}


def test_epochs_of_other_units_give_null(spark):
    # Made-up epochs: one in seconds, one in microseconds, the largest number.
    rows = spark.createDataFrame([(1_772_400_000,), (1_772_400_000_000_000,), (2**63 - 1,)], "s long")
    found = rows.select(epoch_to_wall("s", "+08:00").isNull(), epoch_to_instant("s").isNull(), local_date("s").isNull())
    assert [tuple(r) for r in found.collect()] == [(False,) * 3, (True,) * 3, (True,) * 3]


def test_large_groups_are_numbered_across_ranges(spark):
    # One group holds most rows, and some rows have no group.
    groups = [None if i % 10 == 0 else i % 7 if i % 5 == 0 else 1 for i in range(3000)]
    rows = spark.createDataFrame([(i * i, g) for i, g in enumerate(groups)], "id long, g int").repartition(5)
    found = {r.id: r.i for r in numbered_within(rows, "g", "id", "i", ranges=9).collect()}
    seen, expected = collections.Counter(), {}
    for i, g in enumerate(groups):
        expected[i * i] = seen[g]
        seen[g] += 1
    assert found == expected
    assert numbered_within(rows.limit(0), "g", "id", "i").isEmpty()
