"""Line dedup that documents can join and leave: reference tables with a cuckoo filter in front.

The index knows which document holds which line key.  Exact tables count the
documents of each key, and per shard of the keys a cuckoo filter holds the keys
that several documents share.  The filters let most lines pass without a look
into the tables.  When documents are added or deleted, only the keys they hold
are counted again, and only those that began or ceased to be shared change the
filters; so deleting documents undoes what adding them did.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewire.llm import cuckoo
from tidewire.llm.graph import checkpointed

BLANKS = " \t\n\x0b\f\r"
CAPITALS = "".join(map(chr, range(65, 91)))
KEY = ["high", "low"]


@dataclass(frozen=True)
class LineIndex:
    """holders: (high, low, doc_id), once per line key and document; counts: (high, low, documents, first_doc);
    filters: (shard, marks) of the keys in more than one document; shards: how many there are;
    least_chars: the length from which lines count."""

    holders: DataFrame
    counts: DataFrame
    filters: DataFrame
    shards: int
    least_chars: int


def _trimmed(line: Column) -> Column:
    return F.btrim(line, F.lit(BLANKS))


def _key(line: Column) -> Column:
    """A line without ASCII white space at its ends and with A-Z in lower case.

    ``translate`` looks up each character in a map, so lines of ASCII alone, where ``lower`` does the same, go without it.
    """
    return F.when(F.octet_length(line) == F.char_length(line), F.lower(_trimmed(line))).otherwise(
        F.translate(_trimmed(line), CAPITALS, CAPITALS.lower()))


def _hashed(key: Column) -> list[Column]:
    """Both parts of a line key.  The number comes first: behind the text it would only hash the other part again."""
    return [F.xxhash64(F.lit(1), key).alias("high"), F.xxhash64(key).alias("low")]


def _lines(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))


def _holders(docs: DataFrame, least_chars: int) -> DataFrame:
    # A key is as long as its trimmed line.  A filter on the key itself would make Spark build each key twice.
    keys = (_lines(docs).where("doc_id is not null").select("doc_id", F.explode(F.split("text", "\n")).alias("line"))
            .where(F.char_length(_trimmed(F.col("line"))) >= least_chars).select("doc_id", _key(F.col("line")).alias("key")))
    return keys.select(*_hashed(F.col("key")), "doc_id").distinct()


def _counted(holders: DataFrame) -> DataFrame:
    return holders.groupBy(*KEY).agg(F.count("*").alias("documents"), F.min("doc_id").alias("first_doc"))


FILTER = "shard int, marks binary"


def _table(marks: bytes) -> np.ndarray:
    return np.frombuffer(marks, np.uint16).reshape(-1, cuckoo.SLOTS)


def _hashes(keys: pa.Table) -> np.ndarray:
    return keys.column("low").to_numpy().view(np.uint64)


def _filter_row(shard: int, table: np.ndarray | None) -> pa.Table:
    return pa.table({"shard": pa.array([shard], pa.int32()),
                     "marks": pa.array([None if table is None else table.tobytes()], pa.binary())})


def _built_filters(sharded: DataFrame) -> DataFrame:
    """A filter for each shard of the counted keys that several documents hold."""
    return sharded.where("documents > 1").select("shard", "low").groupBy("shard").applyInArrow(
        lambda keys: _filter_row(keys.column("shard")[0].as_py(), cuckoo.build(_hashes(keys))), FILTER)


def _changed_filters(filters: DataFrame, changes: DataFrame, counts: DataFrame, shards: int) -> DataFrame:
    """The filters after ``changes``: (high, low, added), false for a key to take out.

    A filter that is too full for its new keys is built anew from ``counts``.
    """
    def change(filters: pa.Table, changes: pa.Table) -> pa.Table:
        shard = (filters if len(filters) else changes).column("shard")[0].as_py()
        added = changes.column("added").to_numpy()
        gone, new = _hashes(changes)[~added], _hashes(changes)[added]
        if not len(filters):
            return _filter_row(shard, cuckoo.build(new))
        return _filter_row(shard, cuckoo.add(cuckoo.remove(_table(filters.column("marks")[0].as_py()), gone), new))

    changed = checkpointed(filters.groupBy("shard").cogroup(_sharded(changes, shards).groupBy("shard"))
                           .applyInArrow(change, FILTER))
    full = changed.where("marks is null").select("shard")
    return changed.where("marks is not null").unionByName(
        _built_filters(_sharded(counts, shards).join(full, "shard", "left_semi")))


def _sharded(keys: DataFrame, shards: int) -> DataFrame:
    return keys.withColumn("shard", F.pmod("high", F.lit(shards)).cast("int"))


def build_index(docs: DataFrame, least_chars: int = 10, keys_per_shard: int = 200_000) -> LineIndex:
    """An index of all lines of ``docs``; it has as many shards as its keys need."""
    holders = checkpointed(_holders(docs, least_chars))
    counts = checkpointed(_counted(holders))
    shards = max(1, -(-counts.count() // keys_per_shard))
    return LineIndex(holders, counts, checkpointed(_built_filters(_sharded(counts, shards))), shards, least_chars)


def _updated(index: LineIndex, holders: DataFrame, touched: DataFrame) -> LineIndex:
    """The index after its holders changed in the keys ``touched``."""
    holders, touched = checkpointed(holders), checkpointed(touched.select(*KEY).distinct())
    anew = checkpointed(_counted(holders.join(touched, KEY, "left_semi")))
    before = index.counts.join(touched, KEY, "left_semi").select(*KEY, F.col("documents").alias("earlier"))
    changes = (touched.join(before, KEY, "left").join(anew, KEY, "left")
               .selectExpr(*KEY, "coalesce(earlier, 0) > 1 as was", "coalesce(documents, 0) > 1 as added")
               .where("was <> added").drop("was"))
    counts = checkpointed(index.counts.join(touched, KEY, "left_anti").unionByName(anew))
    return replace(index, holders=holders, counts=counts,
                   filters=checkpointed(_changed_filters(index.filters, changes, counts, index.shards)))


def add_documents(index: LineIndex, docs: DataFrame) -> LineIndex:
    """The index with the lines of further documents."""
    new = checkpointed(_holders(docs, index.least_chars).join(index.holders, [*KEY, "doc_id"], "left_anti"))
    return _updated(index, index.holders.unionByName(new), new)


def delete_documents(index: LineIndex, doc_ids: DataFrame) -> LineIndex:
    """The index without the documents in the column ``doc_id`` of ``doc_ids``."""
    gone = doc_ids.select(F.col("doc_id").cast("long").alias("doc_id")).distinct()
    return _updated(index, index.holders.join(gone, "doc_id", "left_anti"), index.holders.join(gone, "doc_id", "left_semi"))


def _maybe_shared(keys: DataFrame, index: LineIndex) -> DataFrame:
    """Those of ``keys``, each given once, that the filter of their shard does not rule out."""
    def ask(keys: pa.Table, filters: pa.Table) -> pa.Table:
        held = cuckoo.contains(_table(filters.column("marks")[0].as_py()), _hashes(keys)) if len(filters) else [False] * len(keys)
        return keys.select(KEY).filter(pa.array(held, pa.bool_()))

    return (_sharded(keys.select(*KEY), index.shards).groupBy("shard").cogroup(index.filters.groupBy("shard"))
            .applyInArrow(ask, "high long, low long"))


def _pairs(keys: pa.StructArray) -> Iterator[tuple[int | None, int | None]]:
    high, low = keys.flatten()
    return zip(high.to_pylist(), low.to_pylist(), strict=True)


def _kept_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, dropped = batch.column("text").to_pylist(), np.zeros(len(batch), np.int64)
        for i, (keys, drop) in enumerate(zip(batch.column("keys"), batch.column("drop"), strict=True)):
            if drop.is_valid:
                drops = set(_pairs(drop.values))
                gone = [key in drops for key in _pairs(keys.values)]
                texts[i] = "\n".join(line for line, g in zip(texts[i].split("\n"), gone, strict=True) if not g)
                dropped[i] = sum(gone)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(texts, pa.string()), batch.column("n_lines"), pa.array(dropped)],
            ["doc_id", "text", "n_lines", "n_dropped"])


def drop_shared_lines(docs: DataFrame, index: LineIndex, indexed: bool = False) -> DataFrame:
    """``docs`` without the lines that a document of a smaller id in the index also holds.

    Returns per document ``doc_id``, the kept ``text``, ``n_lines`` before and
    ``n_dropped``.  Lines are equal when their keys are: without white space at
    the ends, and with A-Z in lower case.  Keys shorter than the index counts
    never go.  Null text counts as one empty line.  Rows that share a doc_id
    lose the same lines; rows without one keep all.  With ``indexed``, ``docs``
    are just those in the index, which then knows their keys already.
    """
    held = index.holders if indexed else checkpointed(_holders(docs, index.least_chars))
    keys = index.counts if indexed else held.select(*KEY).distinct()
    shared = _maybe_shared(keys, index).join(index.counts.where("documents > 1"), KEY)
    drops = (held.join(shared, KEY).where("doc_id > first_doc")
             .groupBy("doc_id").agg(F.collect_list(F.struct(*KEY)).alias("drop")))
    lines = F.split("text", "\n")
    # Short lines have no key here, so nothing can take them for a shared one.
    line_keys = F.transform(F.transform(lines, _key), lambda key: F.when(
        F.char_length(key) >= index.least_chars, F.struct(*_hashed(key))))
    keyed = _lines(docs).join(drops, "doc_id", "left").select(
        "doc_id", "text", F.when(F.col("drop").isNotNull(), line_keys).alias("keys"), "drop",
        F.size(lines).cast("long").alias("n_lines"))
    return keyed.mapInArrow(_kept_lines, "doc_id long, text string, n_lines long, n_dropped long")
