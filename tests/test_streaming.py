"""Stream jobs end in the same state as their batch forms, across restarts."""

import os

import pytest

from pyspark.sql import functions as F

from tests.compare import normalized
from tests.streams import add_file, split_topic
from tidewire.plans import  news
from tidewire.sinks.topics import TopicTarget, stream_publish
from tidewire.sources.topics import TopicSource, read_table, read_topic
from tidewire.streaming import jobs


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_landed_offsets_stay_unique_across_batches_and_streams(spark, sf0001, tmp_path):
    folder, out = str(tmp_path / "behavior"), str(tmp_path / "relayed")
    target = TopicTarget("relayed", path=out)
    parts = split_topic(os.path.join(sf0001, "behavior_topic.parquet"), 2)
    for part in parts:
        add_file(folder, part)
        for checkpoint in ("one", "two"):
            _run(stream_publish(TopicSource(path=folder).read_stream(spark).select("key", "value"), target,
                                str(tmp_path / checkpoint)))
    offsets = [r.offset for r in spark.read.parquet(out).select("offset").collect()]
    total = spark.read.parquet(f"{sf0001}/behavior_topic.parquet").count()
    assert len(offsets) == len(set(offsets)) == 2 * total


def test_vendor_counts_fan_out(spark, sf0001, tmp_path):
    out_plain, out_tagged = str(tmp_path / "plain"), str(tmp_path / "tagged")

    def plain(batch, batch_id):
        batch.write.mode("overwrite").parquet(f"{out_plain}/batch={batch_id}")

    def tagged(batch, batch_id):
        batch.write.mode("overwrite").parquet(f"{out_tagged}/batch={batch_id}")
    source = TopicSource(path=os.path.join(sf0001, "news_topic.parquet"))
    _run(jobs.start_vendor_counts(spark, source, plain, tagged, str(tmp_path / "ckpt"),
                                  trigger={"availableNow": True}))
    want = news.vendor_counts(spark, sf0001)
    got = spark.read.parquet(out_tagged).drop("batch")
    assert normalized(got.collect()) == normalized(want.collect())
    assert normalized(spark.read.parquet(out_plain).drop("batch").collect()) == \
        normalized(want.drop("uio").collect())


def test_watermark_drops_late_rows_one_batch_behind(spark, tmp_path):
    # Made-up stories, one file per micro-batch, with pushes at these seconds.
    import pyarrow as pa
    folder = str(tmp_path / "late")
    schema = pa.schema([("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()),
                        ("partition", pa.int32()), ("offset", pa.int64()), ("timestamp", pa.timestamp("us", "UTC"))])
    batches_s = [[0, 30], [200], [10], [20], [400]]
    out = str(tmp_path / "windows")

    def write(batch, batch_id):
        batch.write.mode("append").parquet(out)
    checkpoint = str(tmp_path / "ckpt")
    offset = 0
    for pushes in batches_s:
        rows = []
        for p in pushes:
            body = ('{"vendor":"v","push_time":%d,"data":{"site_name":"s"}}' % p).encode()
            rows.append({"key": None, "value": body, "topic": "t", "partition": 0, "offset": offset,
                         "timestamp": 0})
            offset += 1
        add_file(folder, pa.Table.from_pylist(rows, schema=schema))
        stories = jobs.event_time_stories(TopicSource(path=folder).read_stream(spark, max_per_trigger=1),
                                          clock=1000, offset="+00:00")
        agg = jobs.windowed_latency(stories, 60, offset="+00:00")
        _run(agg.writeStream.outputMode("append").foreachBatch(write).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    got = {(r.start_push_time.minute * 60 + r.start_push_time.second): r["count"]
           for r in spark.read.parquet(out).collect()}
    # Each run resumes with the watermark its checkpoint stored (200 - 60 = 140
    # after the second file), so 10 and 20 are both dropped; 400 closes the
    # 180 window, and its own window stays open.
    assert got == {0: 2, 180: 1}
