"""Visits, funnels, rankings, versions and scores against plain Python over the same tables."""

import datetime as dt
import json
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tests.envelopes import envelope
from tidewire.plans import campaign, news

SECONDS = range(-62135596800, 253402300800)
UTC = dt.timezone.utc


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


def bodies(tables: str, topic: str) -> list[tuple[tuple, dict]]:
    """Arrival key and body of every record that holds a JSON object, in order of arrival."""
    def refuse(constant):
        raise ValueError(constant)

    found = []
    for r in pq.read_table(f"{tables}/{topic}.parquet").to_pylist():
        try:
            body = json.loads(r["value"].decode(), parse_constant=refuse)
        except ValueError:
            continue
        if isinstance(body, dict):
            found.append(((r["timestamp"], r["partition"], r["offset"]), body))
    return sorted(found, key=lambda x: x[0])


def integer(value, bits: int = 64) -> int | None:
    if isinstance(value, str) and value.isascii() and value.isdigit():
        value = int(value)
    return value if type(value) is int and -2**(bits - 1) <= value < 2**(bits - 1) else None


def text(value) -> str | None:
    return value if isinstance(value, str) else None


def data_of(body: dict) -> dict:
    return body["data"] if isinstance(body.get("data"), dict) else {}


def keywords(body: dict) -> set[str]:
    return {k for p in (text(data_of(body).get("keywords")) or "").split(",") if (k := p.strip(" \t").lower())}


def same(found, expected) -> None:
    got = [tuple(v.replace(tzinfo=UTC) if isinstance(v, dt.datetime) else v for v in r) for r in found.collect()]
    expected = [tuple(v.astimezone(UTC) if isinstance(v, dt.datetime) else v for v in r) for r in expected]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def visits(rows: list[tuple]) -> list[tuple]:
    by_visitor = defaultdict(list)
    for arrival, b in rows:
        if text(b.get("client_ip")) is not None and (s := integer(b.get("c_time"))) is not None and s in SECONDS:
            by_visitor[b["client_ip"]].append((s, arrival, text(b.get("action"))))
    found = []
    for visitor, clicked in by_visitor.items():
        clicked.sort(key=lambda c: c[:2])
        starts = [0, *(i for i in range(1, len(clicked)) if clicked[i][0] - clicked[i - 1][0] >= 1800), len(clicked)]
        for a, b in zip(starts, starts[1:]):
            first, last = (dt.datetime.fromtimestamp(clicked[i][0], UTC) for i in (a, b - 1))
            found.append((visitor, first, last, b - a, clicked[a][2], clicked[b - 1][2]))
    return found


def funnel(rows: list[dict], within: int = 604_800) -> list[tuple]:
    steps = defaultdict(lambda: defaultdict(set))
    for b in rows:
        user, category, s = (integer(b.get(c)) for c in ("user_id", "category_id", "ts"))
        kind = {"pv": 0, "cart": 1, "fav": 1, "buy": 2, "pay": 2}.get((text(b.get("behavior")) or "").strip(" ").lower())
        if None not in (user, category, kind) and s in SECONDS:
            steps[category, user][kind].add(s)
    found = defaultdict(lambda: [0, 0, 0])
    for (category, _), (at) in steps.items():
        if at[0]:
            found[category][0] += 1
            found[category][1] += any(0 <= i - v <= within for v in at[0] for i in at[1])
            found[category][2] += any(v <= i <= p <= v + within for v in at[0] for i in at[1] for p in at[2])
    return [(c, *n) for c, n in found.items()]


def test_trending_keywords(spark, tables):
    stories = defaultdict(set)
    for _, b in bodies(tables, "news_topic"):
        if text(b.get("uuid")) is not None and (s := integer(b.get("push_time"))) is not None and s in SECONDS:
            day = (dt.datetime.fromtimestamp(s, UTC) + dt.timedelta(hours=8)).date()
            for k in keywords(b):
                stories[day, k].add(b["uuid"])
    days = defaultdict(list)
    for (day, k), found in stories.items():
        now, before = len(found), len(stories.get((day - dt.timedelta(days=1), k), ()))
        if now > before:
            days[day].append((before - now, -now, k, before))
    same(news.trending_keywords(spark, tables), [(day, rank, k, -now, before) for day, found in days.items()
                                                 for rank, (_, now, k, before) in enumerate(sorted(found)[:20], 1)])


def versions(rows: list[tuple]) -> list[tuple]:
    by_story = defaultdict(list)
    for arrival, b in rows:
        if text(b.get("uuid")) is not None:
            d = data_of(b)
            version = (text(d.get("title")), text(d.get("content")), integer(d.get("repeat_count"), 32))
            if not by_story[b["uuid"]] or by_story[b["uuid"]][-1][1] != version:
                by_story[b["uuid"]].append((arrival, version))
    return [(uuid, n, at[0], found[n][0][0] if n < len(found) else None, *at[1:], *version)
            for uuid, found in by_story.items() for n, (at, version) in enumerate(found, 1)]


def test_story_version_history(spark, tables):
    same(news.story_version_history(spark, tables), versions(bodies(tables, "news_topic")))


def test_versions_that_return_to_an_older_text(spark):
    # Made-up revisions over several hours, with repeats within and across hours.
    rows = [json.dumps({"uuid": "u", "data": {"title": t}}) for t in "aabbaabaaab"] + ['{"uuid": "v"}', '{"uuid": "v", "data": {"title": null}}']
    found = news.story_versions(news.story_records(envelope(spark, rows, step_s=1200))).orderBy("uuid", "version").collect()
    assert [(r.uuid, r.title, r.offset) for r in found] == [("u", "a", 0), ("u", "b", 2), ("u", "a", 4), ("u", "b", 6), ("u", "a", 7),
                                                            ("u", "b", 10), ("v", None, 11)]
    assert [r.valid_to for r in found] == [found[i + 1].valid_from if i < 5 else None for i in range(7)]


def test_campaign_scores(spark, data_root):
    tables = f"{data_root}/sf0.1"
    rows = campaign.campaign_response_scores(spark, tables).collect()
    accepted = {(r.file_name, r.line_no): r.y for r in campaign.delimited_ingest(spark, tables).collect()}
    answered = {key for key, y in accepted.items() if (y or "").replace('"', "").strip() in ("yes", "no")}
    assert len(rows) == len(answered) >= 5000 and {(r.file_name, r.line_no) for r in rows} == answered
    ordered = sorted(rows, key=lambda r: r.score)
    yes = sum(r.y == "yes" for r in rows)
    above = sum(rank for rank, r in enumerate(ordered, 1) if r.y == "yes") - yes * (yes + 1) / 2
    assert above / (yes * (len(rows) - yes)) >= 0.70
    assert abs(sum(r.score for r in rows) - yes) / len(rows) < 0.02


def test_few_campaign_lines(spark):
    # A made-up contact; its copy must not teach the model that scores it.
    line = '30;"a";"b";"c";"no";5;"no";"no";"d";1;"may";7;1;-1;0;"e";"yes"'
    lines = spark.createDataFrame([("f", i, line) for i in range(3)], "file_name string, line_no long, value string")
    assert [r.score for r in campaign.response_scores_frame(lines).collect()] == [0.5] * 3
    assert campaign.response_scores_frame(lines.limit(0)).isEmpty()
