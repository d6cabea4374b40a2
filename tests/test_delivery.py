"""Delivery jobs: what is read back equals what was meant to be delivered."""

import os

from pyspark.sql import functions as F

from tests.compare import normalized
from tidewire.plans import  news
from tidewire.sources.topics import read_table, read_topic


def _values(spark, tables, topic):
    return sorted(r[0] for r in read_topic(spark, tables, topic).select(F.col("value").cast("string")).collect())


def test_quarantine_table_keeps_raw_values(spark, odd_dir, tmp_path):
    from tidewire.plans import topics
    path = str(tmp_path / "quarantine")
    topics.write_quarantine_table(spark, odd_dir, path)
    stored = spark.read.parquet(path)
    want = topics.quarantine_bad_records(spark, odd_dir)
    assert normalized(stored.select("topic", "partition", "offset", "reason").collect()) == normalized(want.collect())
    assert stored.where(F.col("value").isNull()).count() == 0


def test_catalog_stream_resumes_without_duplicates(spark, sf001, tmp_path):
    from tests.streams import add_file, split_topic
    from tidewire.sinks import catalog as catalog_sink
    from tidewire.sources.topics import TopicSource
    folder = str(tmp_path / "news")
    catalog_sink.ensure_database(spark, "tw_resume", str(tmp_path / "db"))
    name = catalog_sink.ensure_table(spark, "tw_resume", "headers",
                                     "vendor string, uuid string, site_name string, push_time bigint")
    for part in split_topic(os.path.join(sf001, "news_topic.parquet"), 2):
        add_file(folder, part)
        headers = news.news_headers_frame(TopicSource(path=folder).read_stream(spark))
        query = catalog_sink.stream_append_table(headers, name, str(tmp_path / "ckpt"))
        query.awaitTermination()
    want = news.news_headers_frame(read_topic(spark, sf001, "news_topic"))
    assert normalized(spark.table(name).collect()) == normalized(want.collect())


def test_campaign_load_writes_rows_and_rejects(spark, odd_dir, tmp_path):
    from tidewire.plans import campaign
    lines = read_table(spark, odd_dir, "bank_lines")
    ok, bad = str(tmp_path / "rows"), str(tmp_path / "rejects")
    campaign.load_lines(lines, ok, bad)
    assert normalized(spark.read.parquet(ok).collect()) == normalized(campaign.delimited_ingest_frame(lines).collect())
    assert normalized(spark.read.parquet(bad).collect()) == normalized(campaign.delimited_rejects_frame(lines).collect())
