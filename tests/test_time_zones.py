"""Results do not depend on the session time zone."""

import pytest
from pyspark.sql import functions as F

from tests.compare import normalized
from tidewire.plans import  news

QUERIES = {
    "feed_latency": news.feed_latency,
    "feed_latency_daily": news.feed_latency_daily,
    "calendar_enrich": news.calendar_enrich,
    "late_row_report": news.late_row_report,
}
# Columns that hold the run's own clock.
CLOCKS = {"current_times", "load_date"}


def _comparable(df):
    cols = []
    for f in df.schema.fields:
        if f.name in CLOCKS:
            continue
        if f.dataType.simpleString() == "timestamp":
            cols.append(F.unix_micros(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_same_result_in_any_session_zone(spark, sf0001, name):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = normalized(_comparable(QUERIES[name](spark, sf0001)).collect())
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        other = normalized(_comparable(QUERIES[name](spark, sf0001)).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == other
