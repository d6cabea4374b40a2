"""Helpers that feed landed topic files to stream jobs in several steps."""

from __future__ import annotations

import os
import uuid

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq


def split_topic(src: str, parts: int) -> list[pa.Table]:
    """The topic's records split into ``parts`` slices of arrival order."""
    table = pq.read_table(src).sort_by([("timestamp", "ascending"), ("partition", "ascending"),
                                        ("offset", "ascending")])
    n = table.num_rows
    bounds = [round(i * n / parts) for i in range(parts + 1)]
    return [table.slice(bounds[i], bounds[i + 1] - bounds[i]) for i in range(parts)]


def add_file(folder: str, table: pa.Table) -> None:
    os.makedirs(folder, exist_ok=True)
    pq.write_table(table, os.path.join(folder, f"part-{uuid.uuid4().hex}.parquet"))


def sentinel_news(template: pa.Table, push_time: int) -> pa.Table:
    """One made-up news record far in the future, used only to close every open window."""
    body = ('{"vendor":"sentinel","push_time":"%d","data":{"site_name":"sentinel"}}' % push_time).encode()
    row = template.slice(0, 1).to_pylist()[0]
    row.update(value=body, key=None, offset=row["offset"] + 10**9)
    return pa.Table.from_pylist([row], schema=template.schema)


def drop_rows(table: pa.Table, column: str, value) -> pa.Table:
    return table.filter(pc.invert(pc.equal(table[column], value)))
