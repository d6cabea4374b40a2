"""Builds small envelope DataFrames from bodies written in a test."""

import datetime as dt

from tidewire.sources.topics import ENVELOPE_DDL

BASE = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def envelope(spark, bodies, topic="t", partition=0, step_s=1):
    """One record per body, offsets 0.. in order, arrivals ``step_s`` apart."""
    rows = []
    for i, body in enumerate(bodies):
        value = body if isinstance(body, (bytes, type(None))) else body.encode("utf-8")
        rows.append((None, value, topic, partition, i, BASE + dt.timedelta(seconds=i * step_s)))
    return spark.createDataFrame(rows, ENVELOPE_DDL)
