"""Job results on small inputs built here, and checks of jobs that no SQL states."""

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from tests.envelopes import envelope
from tidewire.functions.text import is_blank
from tidewire.operators.ranges import in_ranges
from tidewire.plans import campaign, news

PUSH = 1772695250  # 2026-03-05 15:20:50 at UTC+08:00


def _story(vendor="v", site="s", push=str(PUSH), gather="2026-03-05 15:20:44", publish="2026-03-05 14:07:30"):
    return json.dumps({"vendor": vendor, "push_time": push, "uuid": "u",
                       "data": {"site_name": site, "gather_time": gather, "publish_time": publish}})


def test_feed_latency_of_ten_equal_stories(spark):
    # Ten made-up stories of one site, plus odd rows that must not count.
    bodies = [_story() for _ in range(10)] + ['{"vendor": "v"', "{}", _story(push="N/A"), ""]
    row = news.feed_latency_frame(envelope(spark, bodies), clock=PUSH + 100).collect()
    assert len(row) == 1
    r = row[0]
    assert (r.start_push_time, r["count"], r.gather_delay, r.report_delay, r.push_delay) == \
        (dt.datetime(2026, 3, 5, 15, 20), 10, 4394, 6, 100)


def test_feed_latency_keeps_null_and_case_variants_apart(spark):
    bodies = [_story(vendor="pt"), _story(vendor="Pt"), _story(vendor=None), _story(site="s ")]
    got = {(r.vendor, r.site_name): r["count"] for r in news.feed_latency_frame(envelope(spark, bodies)).collect()}
    assert got == {("pt", "s"): 1, ("Pt", "s"): 1, (None, "s"): 1, ("v", "s "): 1}


def _click(ip, hhmmss, day="2026-03-05"):
    h, m, s = map(int, hhmmss.split(":"))
    c_time = int(dt.datetime(2026, 3, 5, h, m, s, tzinfo=dt.timezone(dt.timedelta(hours=8))).timestamp())
    return json.dumps({"client_ip": ip, "c_time": str(c_time), "p_dt": day})


CLICKS = [_click("a", "10:00:05"), _click("b", "10:00:40"), _click("a", "10:01:10"), _click(None, "10:03:00"),
          json.dumps({"client_ip": "c", "c_time": None, "p_dt": None}), "not json"]


def test_delimited_rules(spark):
    good = '41;"clerk";"single";"secondary";"no";250;"yes";"no";"phone";7;"mar";95;2;-1;0;"unknown";"no"'
    # Made-up campaign lines covering every rule.
    lines = [good, '"age";"job";"marital"', good.replace('"clerk"', '"abc'), good + ";extra",
             good.replace("41;", '"41";', 1), "1;2;3", "", good.replace('"clerk"', '"a;b"'),
             good.replace(";95;", ";+95;"), good + ";;;"]
    df = spark.createDataFrame([("f", i + 1, v) for i, v in enumerate(lines)], "file_name string, line_no bigint, value string")
    accepted = {r.line_no: r for r in campaign.delimited_ingest_frame(df).collect()}
    rejected = {r.line_no: r.reason for r in campaign.delimited_rejects_frame(df).collect()}
    assert set(accepted) == {1, 3, 4, 9, 10}
    assert rejected == {5: "bad_integer", 6: "short_line", 7: "short_line", 8: "bad_integer"}
    assert accepted[1].job == "clerk" and accepted[1].age == 41 and accepted[1].pdays == -1
    assert accepted[3].job == "ab"
    assert accepted[9].duration == 95
    with pytest.raises(Exception, match="rejected"):
        campaign.delimited_ingest_frame(df, strict=True).collect()


DOC = ('{"id": 1, "name": "n", "date1": "2024-05-09", "obj": {"time1": "08:30:00Z", "str1": "s", "lg": 5}, '
       '"arr": [{"f1": "amber", "f2": 1}, {"f1": "slate", "f2": 2}], "time": "08:30:00Z", '
       '"timestamp": "2024-05-09T08:30:00Z", "map": {"flink": 61}, "mapinmap": {"inner_map": {"key": 17}}}')


def test_latest_and_first_arrival_per_story(spark):
    bodies = [json.dumps({"uuid": "u1", "vendor": "a", "data": {"repeat_count": 0}}),
              json.dumps({"uuid": "u1", "vendor": "b", "data": {"repeat_count": "3"}}),
              json.dumps({"uuid": None, "vendor": "c"}), "{}"]
    env = envelope(spark, bodies)
    latest = news.news_latest_by_uuid_frame(env).collect()
    assert [(r.uuid, r.offset, r.vendor, r.repeat_count) for r in latest] == [("u1", 1, "b", 3)]
    first = news.first_arrival_by_uuid_frame(env).collect()
    assert [(r.uuid, r.offset) for r in first] == [("u1", 0)]


def test_late_rows_follow_the_running_watermark(spark):
    # Pushes in arrival order: 600, 800, then 610 and 650, whose window 600-660
    # the watermark 800 - 60 has closed; 790 stays open.
    bodies = [json.dumps({"push_time": p}) for p in (600, 800, 610, 650, 790, "x")]
    got = [(r.offset, r.watermark) for r in news.late_rows_frame(envelope(spark, bodies, step_s=0)).collect()]
    assert sorted(got) == [(2, dt.datetime(1970, 1, 1, 0, 12, 20)), (3, dt.datetime(1970, 1, 1, 0, 12, 20))]


def test_late_rows_over_days_need_one_task_for_ranges_only(spark):
    bodies = [json.dumps({"push_time": p}) for p in (600, 800, 610, 650, 790)]
    found = news.late_rows_frame(envelope(spark, bodies, step_s=50_000))
    assert sorted(r.offset for r in found.collect()) == [2, 3]
    plan = found._jdf.queryExecution().executedPlan().toString()
    single = [below for line, below in zip(plan.splitlines(), plan.splitlines()[1:]) if "Exchange SinglePartition" in line]
    assert single and all("keys=[range_no#" in below for below in single)


def test_replay_safe_publish_and_read_once(spark, odd_dir, tmp_path):
    from tidewire.sinks.topics import TopicTarget, publish
    from tidewire.sources.topics import TopicSource
    env = news.read_topic(spark, odd_dir, news.NEWS_TOPIC)
    target = TopicTarget("stories", path=str(tmp_path / "stories"))
    publish(news.keyed_story_messages(env), target)
    stream = TopicSource(path=target.path).read_stream(spark)
    query = (news.read_once_by_key(stream).select(F.col("key").cast("string").alias("uuid"))
             .writeStream.format("memory").queryName("stories_once").trigger(availableNow=True).start())
    query.awaitTermination()
    got = sorted(r.uuid for r in spark.table("stories_once").collect())
    want = sorted(r.uuid for r in news.first_arrival_by_uuid_frame(env).collect())
    assert got == want


def test_line_ends_are_ordinary_characters(spark):
    df = spark.createDataFrame([("\x85",), (" \t",), ("a;\r",), ("a;;",)], "t string")
    assert [r[0] for r in df.select(is_blank("t")).collect()] == [False, True, False, False]
    assert [r[0] for r in df.select(campaign.tokens(F.col("t"))).collect()][2:] == [["a", "\r"], ["a"]]


def test_delay_outliers_against_exact_percentiles(spark, data_root):
    # With a sketch this accurate on groups of this size, the limit is an exact rank value.
    import collections
    import os
    tables = os.path.join(data_root, "sf0.1")
    rows = news.vendor_delay_outliers(spark, tables).collect()
    assert rows, "the larger tables have vendor-days with stories above their 99th percentile"
    env = news.read_topic(spark, tables, news.NEWS_TOPIC)
    stories = news.latency_fields(
        news.decode_news(env, *news.LATENCY_FIELDS, keep=news.ARRIVAL_ORDER), keep=news.ARRIVAL_ORDER).collect()
    groups = collections.defaultdict(list)
    for s in stories:
        if s.gather_s is not None:
            day = dt.datetime.fromtimestamp(s.push_s + 8 * 3600, dt.timezone.utc).date()
            groups[(s.vendor, day)].append((s.push_s - s.gather_s, s.partition, s.offset))
    want = set()
    for members in groups.values():
        delays = sorted(d for d, _, _ in members)
        limit = delays[max(0, -(-len(delays) * 99 // 100) - 1)]
        want |= {(p, o) for d, p, o in members if d > limit}
    assert {(r.partition, r.offset) for r in rows} == want


def test_late_rows_do_not_depend_on_ranges(spark, sf001, odd_dir):
    for tables in (sf001, odd_dir):
        env = news.read_topic(spark, tables, news.NEWS_TOPIC)
        one, many = (sorted(news.late_rows_frame(env, ranges=n).collect()) for n in (1, 50))
        assert one == many


def test_a_burst_in_one_second_is_shared_among_ranges(spark):
    rng = random.Random(5)
    pushes = [rng.randrange(0, 3000) for _ in range(2000)]
    stories = envelope(spark, [""] * len(pushes), step_s=0).select("timestamp", "partition", "offset").join(
        spark.createDataFrame(list(enumerate(pushes)), "offset long, push_s long"), "offset")
    found = {r.offset: r.prior_max for r in news.with_prior_watermark(stories, ranges=6).collect()}
    assert found == {i: max(pushes[:i], default=None) for i in range(len(pushes))}
    sizes = [r["count"] for r in in_ranges(stories, *news.ARRIVAL_ORDER, ranges=6).groupBy("range_no").count().collect()]
    assert len(sizes) == 6 and max(sizes) < 1000
