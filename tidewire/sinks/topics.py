"""Publishing rows to message topics.

A target is either a broker topic (Spark's Kafka sink, caller-supplied
producer options) or a landed topic: envelope records appended as Parquet
files, as readers of landed topics expect them.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.sinks.files import batch_name


@dataclass(frozen=True)
class TopicTarget:
    """``topic`` on a broker (``kafka`` options) or landed under ``path``."""

    topic: str
    path: str | None = None
    kafka: Mapping[str, str] = field(default_factory=dict)


def kafka_target(brokers: str, topic: str, *, acks: str = "all", retries: int | None = None,
                 batch_size: int | None = None, linger_ms: int | None = None, buffer_memory: int | None = None,
                 extra: dict[str, str] | None = None) -> TopicTarget:
    """A broker topic with the caller's producer settings (acknowledgements, retries, batching)."""
    opts = {"kafka.bootstrap.servers": brokers, "kafka.acks": acks}
    for key, value in (("kafka.retries", retries), ("kafka.batch.size", batch_size),
                       ("kafka.linger.ms", linger_ms), ("kafka.buffer.memory", buffer_memory)):
        if value is not None:
            opts[key] = str(value)
    return TopicTarget(topic, kafka={**opts, **(extra or {})})


def json_value(columns: list[str]) -> Column:
    """JSON object of ``columns`` with NULL written as JSON null."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})


def message_rows(df: DataFrame, value: Column, key: Column | None = None,
                 partition: Column | None = None) -> DataFrame:
    """``key, value, partition`` columns in the layout the Kafka sink expects."""
    cols = [(key.cast("binary") if key is not None else F.lit(None).cast("binary")).alias("key"),
            value.cast("binary").alias("value")]
    if partition is not None:
        cols.append(partition.cast("int").alias("partition"))
    return df.select(*cols)


def _next_offset(spark: SparkSession, path: str) -> int:
    """The offset after the last one landed under ``path``; 0 where nothing has landed."""
    try:
        last = spark.read.schema("offset bigint").parquet(path).agg(F.max("offset")).first()[0]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        last = None
    return 0 if last is None else last + 1


def _landed(messages: DataFrame, topic: str, first_offset: int) -> DataFrame:
    partition = F.col("partition") if "partition" in messages.columns else F.lit(0)
    return messages.select("key", "value", F.lit(topic).alias("topic"), partition.alias("partition"),
                           (F.monotonically_increasing_id() + first_offset).alias("offset"),
                           F.current_timestamp().alias("timestamp"))


def publish(messages: DataFrame, target: TopicTarget) -> None:
    """Sends ``key, value[, partition]`` rows to the target topic.

    The Kafka sink delivers at least once; readers that must see each record
    once key it by a stable record id and drop repeated ids.  Offsets of a
    landed topic grow with gaps; one writer at a time may append to it.
    """
    if target.kafka:
        (messages.write.format("kafka").options(**target.kafka).option("topic", target.topic).save())
        return
    first = _next_offset(messages.sparkSession, target.path)
    _landed(messages, target.topic, first).write.mode("append").parquet(target.path)


def stream_publish(messages: DataFrame, target: TopicTarget, checkpoint: str,
                   trigger: dict | None = None):
    """Streams ``key, value[, partition]`` rows to the target topic."""
    if target.kafka:
        writer = (messages.writeStream.format("kafka").options(**target.kafka)
                  .option("topic", target.topic).option("checkpointLocation", checkpoint))
        return writer.trigger(**(trigger or {"availableNow": True})).start()

    spark = messages.sparkSession
    following: list[int] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        # One folder per micro-batch, replaced on replay: a re-run batch
        # rewrites its own files instead of adding copies.  The whole topic is
        # only searched for its last offset when the stream starts.
        folder = f"{target.path}/batch={batch_name(spark, checkpoint, batch_id)}"
        first = following.pop() if following else _next_offset(spark, target.path)
        _landed(batch, target.topic, first).write.mode("overwrite").parquet(folder)
        following.append(max(first, _next_offset(spark, folder)))
    return (messages.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())
