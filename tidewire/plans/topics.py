"""Jobs over any topic: raw and envelope scans, and the quarantine of bad records."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.functions.json import shape_reasons
from tidewire.sources.topics import ENVELOPE_COLUMNS, landed_topic, raw_text, read_topic

# The shape each topic's bodies must have.
TOPIC_SHAPES = {
    "news_topic": "object",
    "track_topic": "object",
    "behavior_topic": "object",
    "doc_topic": "object",
    "batch_topic": "array",
}


def quarantine_frame(envelope: DataFrame, shape: str) -> DataFrame:
    """Records whose body does not decode to ``shape``, with the reason and raw value."""
    return (shape_reasons(envelope, shape, keep=("topic", "partition", "offset", "value"))
            .where(F.col("reason").isNotNull())
            .select("topic", "partition", "offset", "reason", "value"))


def quarantine_bad_records_with_values(spark: SparkSession, tables_dir: str,
                                       shapes: dict[str, str] | None = None) -> DataFrame:
    """Bad records of every topic, raw value included, as written to the quarantine table."""
    parts = [quarantine_frame(read_topic(spark, tables_dir, t), shape)
             for t, shape in (shapes or TOPIC_SHAPES).items()]
    return reduce(DataFrame.unionByName, parts)


def write_quarantine_table(spark: SparkSession, tables_dir: str, path: str) -> None:
    """Writes the bad records of every topic, raw value included, partitioned by topic, to a new ``path``."""
    quarantine_bad_records_with_values(spark, tables_dir).write.partitionBy("topic").parquet(path)


def quarantine_bad_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bad records of the five topics: ``topic, partition, offset, reason``."""
    return quarantine_bad_records_with_values(spark, tables_dir).drop("value")


def topic_raw_scan(spark: SparkSession, tables_dir: str, topic: str = "news_topic") -> DataFrame:
    """Bodies as undecoded text, one row per record."""
    return raw_text(read_topic(spark, tables_dir, topic))


def topic_envelope_scan(spark: SparkSession, tables_dir: str, topic: str = "news_topic",
                        committed_only: bool = True) -> DataFrame:
    """The topic's records with all six envelope columns unchanged."""
    source = replace(landed_topic(tables_dir, topic), committed_only=committed_only)
    return source.read(spark).select(*ENVELOPE_COLUMNS)
