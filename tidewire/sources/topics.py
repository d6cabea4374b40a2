"""Reading message topics as envelope DataFrames.

Every topic read yields Kafka's envelope: ``key, value, topic, partition,
offset, timestamp``.  A topic may come from a broker (Spark's Kafka source,
with caller-supplied broker and security options) or from envelope records
landed as Parquet files; the jobs downstream cannot tell the two apart.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ENVELOPE_COLUMNS = ("key", "value", "topic", "partition", "offset", "timestamp")
ENVELOPE_DDL = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"


@dataclass(frozen=True)
class TopicSource:
    """Where a topic's records come from.

    ``path``: landed envelope files (a Parquet file or folder).
    ``kafka``: options for Spark's Kafka source, e.g.
    ``{"kafka.bootstrap.servers": ..., "subscribe": "news",
    "kafka.security.protocol": "SASL_PLAINTEXT", "kafka.sasl.mechanism": ...}``.
    ``committed_only`` reads only committed records of transactional
    producers (``kafka.isolation.level=read_committed``).
    """

    path: str | None = None
    kafka: Mapping[str, str] = field(default_factory=dict)
    committed_only: bool = True

    def _kafka_options(self, starting: str | None) -> dict[str, str]:
        opts = dict(self.kafka)
        opts.setdefault("kafka.isolation.level",
                        "read_committed" if self.committed_only else "read_uncommitted")
        if starting:
            opts.setdefault("startingOffsets", starting)
        return opts

    def read(self, spark: SparkSession, starting: str = "earliest") -> DataFrame:
        """The topic as a bounded DataFrame."""
        if self.kafka:
            df = spark.read.format("kafka").options(**self._kafka_options(starting)).load()
        else:
            df = spark.read.parquet(self.path)
        return df.select(*ENVELOPE_COLUMNS)

    def read_stream(self, spark: SparkSession, starting: str = "earliest",
                    max_per_trigger: int | None = None) -> DataFrame:
        """The topic as an unbounded DataFrame.

        Landed files are streamed from their folder; a single file is picked out
        of its folder by name.  ``max_per_trigger`` bounds a micro-batch (records
        for Kafka, files for landed topics).
        """
        if self.kafka:
            reader = spark.readStream.format("kafka").options(**self._kafka_options(starting))
            if max_per_trigger:
                reader = reader.option("maxOffsetsPerTrigger", str(max_per_trigger))
            return reader.load().select(*ENVELOPE_COLUMNS)
        reader = spark.readStream.schema(ENVELOPE_DDL)
        if max_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_per_trigger))
        path = self.path
        if path.endswith(".parquet") and not _is_folder(spark, path):
            folder, name = path.rsplit("/", 1)
            reader = reader.option("pathGlobFilter", name)
            path = folder
        return reader.parquet(path).select(*ENVELOPE_COLUMNS)


def kafka_source(brokers: str, topic: str, *, security_protocol: str | None = None,
                 sasl_mechanism: str | None = None, sasl_jaas_config: str | None = None,
                 group_prefix: str | None = None, committed_only: bool = True,
                 extra: dict[str, str] | None = None) -> TopicSource:
    """A broker topic subscribed by name, with the caller's connection and security settings.

    Progress is kept in the stream's checkpoint; ``group_prefix`` only names
    the consumer group the source uses.
    """
    opts = {"kafka.bootstrap.servers": brokers, "subscribe": topic}
    for key, value in (("kafka.security.protocol", security_protocol), ("kafka.sasl.mechanism", sasl_mechanism),
                       ("kafka.sasl.jaas.config", sasl_jaas_config), ("groupIdPrefix", group_prefix)):
        if value:
            opts[key] = value
    return TopicSource(kafka={**opts, **(extra or {})}, committed_only=committed_only)


def _is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, asked of the storage it lies in and not of the local disk."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    storage = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return storage.exists(place) and storage.getFileStatus(place).isDirectory()


def table_path(tables_dir: str, name: str) -> str:
    """Path of the landed table ``name``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def landed_topic(tables_dir: str, name: str) -> TopicSource:
    """A topic landed as ``<tables_dir>/<name>.parquet``."""
    return TopicSource(path=table_path(tables_dir, name))


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Bounded read of the landed table ``name``."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_topic(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Bounded read of a landed topic."""
    return landed_topic(tables_dir, name).read(spark)


def raw_text(envelope: DataFrame) -> DataFrame:
    """Bodies as undecoded text, one row per record: ``partition, offset, value``.

    The bytes are taken as UTF-8 text without validation; invalid sequences
    are kept as they are.
    """
    return envelope.select("partition", "offset", F.col("value").cast("string").alias("value"))
