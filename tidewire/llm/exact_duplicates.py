"""Exact duplicates by composable polynomial fingerprints and a streamed comparison.

A text is the polynomial of its bytes at two bases, modulo the prime 2^31 - 1.
The value of a whole text is the sum of its chunks' values, each shifted by the
number of bytes after it, so the chunks of a huge document are hashed in
different tasks and added in any order.  Texts with equal fingerprints are then
compared chunk by chunk with one leading text of their group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewire.llm.graph import checkpointed
from tidewire.llm.words import slices

PRIME = 2**31 - 1
BASES = (1_103_515_245, 1_540_483_477)


def _powers(base: int, count: int) -> np.ndarray:
    """base^0 ... base^(count-1) modulo the prime, by doubling."""
    powers = np.ones(1, np.int64)
    while len(powers) < count:
        powers = np.concatenate([powers, powers * pow(base, len(powers), PRIME) % PRIME])
    return powers[:count]


def _chunk_prints(batches: Iterator[pa.RecordBatch], chunk_bytes: int) -> Iterator[pa.RecordBatch]:
    """Replaces the columns ``chunk`` and ``after`` (bytes of the text behind the chunk) by ``high`` and ``low``."""
    powers = [_powers(base, chunk_bytes) for base in BASES]
    for batch in batches:
        others = [n for n in batch.schema.names if n not in ("chunk", "after")]
        for start, chunks in slices(batch.column("chunk")):
            chunks = chunks.cast(pa.large_binary())
            bounds = np.frombuffer(chunks.buffers()[1], np.int64)[chunks.offset:chunks.offset + len(chunks) + 1]
            filled = np.flatnonzero(np.diff(bounds))
            values = np.zeros((2, len(chunks)), np.int64)
            if len(filled):
                held = np.frombuffer(chunks.buffers()[2], np.uint8)[bounds[0]:bounds[-1]].astype(np.int64) + 1
                sizes = np.diff(bounds)
                places = np.repeat(bounds[1:] - bounds[0] - 1, sizes) - np.arange(len(held))
                after = batch.column("after").slice(start, len(chunks)).to_pylist()
                for k, base in enumerate(BASES):
                    # A byte times a power has 40 bits, so a chunk of up to 2^23 bytes cannot overflow.
                    sums = np.add.reduceat(held * powers[k][places], (bounds - bounds[0])[filled])
                    values[k, filled] = sums % PRIME
                    values[k] = values[k] * np.array([pow(base, a, PRIME) for a in after], np.int64) % PRIME
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n).slice(start, len(chunks)) for n in others), pa.array(values[0]), pa.array(values[1])],
                [*others, "high", "low"])


def _chunks(rows: DataFrame, chunk_bytes: int) -> DataFrame:
    """A row per chunk of each ``body``, with its number; an empty body has one empty chunk."""
    last = F.expr(f"greatest(size - 1, 0) div {chunk_bytes}")
    return (rows.withColumn("number", F.explode(F.sequence(F.lit(0).cast("long"), last)))
            .withColumn("chunk", F.expr(f"substring(body, cast(number * {chunk_bytes} + 1 as int), {chunk_bytes})"))
            .drop("body"))


def fingerprints(docs: DataFrame, chunk_bytes: int = 1 << 16) -> DataFrame:
    """(doc_id, text_sha256, size, high, low) per row of ``docs``; null text counts as empty."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id", F.sha2("text", 256).alias("text_sha256"), F.octet_length("text").cast("long").alias("size"),
        F.col("text").cast("binary").alias("body"))
    schema = "doc_id long, text_sha256 string, size long, {}high long, low long"
    whole = (rows.where(f"size <= {chunk_bytes}").withColumnRenamed("body", "chunk").withColumn("after", F.lit(0).cast("long"))
             .mapInArrow(lambda batches: _chunk_prints(batches, chunk_bytes), schema.format("")))
    cut = _chunks(rows.where(f"size > {chunk_bytes}").withColumn("row", F.monotonically_increasing_id()), chunk_bytes)
    cut = (cut.withColumn("after", F.greatest(F.expr(f"size - (number + 1) * {chunk_bytes}"), F.lit(0).cast("long")))
           .repartition("row", "number").select("doc_id", "text_sha256", "size", "row", "chunk", "after")
           .mapInArrow(lambda batches: _chunk_prints(batches, chunk_bytes), schema.format("row long, "))
           .groupBy("row", "doc_id", "text_sha256", "size")
           .agg((F.sum("high") % PRIME).alias("high"), (F.sum("low") % PRIME).alias("low")).drop("row"))
    return whole.unionByName(cut)


def exact_duplicates(docs: DataFrame, chunk_bytes: int = 1 << 16) -> DataFrame:
    """Groups documents whose texts are identical; the largest doc_id of each group stays.

    Returns one row per row of ``docs``: ``doc_id``, ``keep_id``, ``group_size``,
    ``kept`` and ``text_sha256``.  Null text counts as empty.  A null doc_id is
    less than all others; in a group with no other, keep_id is null and all its
    rows stay.  Repeated rows of the document that stays are all marked as kept.
    """
    return compared(docs, checkpointed(fingerprints(docs, chunk_bytes)), chunk_bytes)


def compared(docs: DataFrame, prints: DataFrame, chunk_bytes: int) -> DataFrame:
    """The groups of :func:`exact_duplicates`, from ``prints`` that equal texts are sure to share."""
    same = ["size", "high", "low"]
    groups = prints.groupBy(*same).agg(F.max("doc_id").alias("lead_id"), F.count("*").alias("rows"))
    suspects = (prints.join(groups.where("rows > 1").drop("rows"), same)
                .select("doc_id", "text_sha256", *same, "lead_id").distinct().withColumnRenamed("doc_id", "id"))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    held = texts.join(suspects, F.expr("doc_id <=> id and sha2(text, 256) = text_sha256")).withColumn(
        "body", F.col("text").cast("binary"))
    parts = _chunks(held.drop("text", "id"), chunk_bytes)
    lead = parts.where("doc_id <=> lead_id").select(*same, "number", F.col("chunk").alias("lead_chunk"))
    # A text that differs from the leading one has its fingerprint by chance; such texts are told apart by their digest.
    odd = (parts.where("not doc_id <=> lead_id").join(lead, [*same, "number"]).where("chunk <> lead_chunk")
           .select(F.col("text_sha256").alias("apart")).distinct())
    told = prints.join(odd, F.expr("text_sha256 = apart"), "left").withColumn(
        "apart", F.coalesce("apart", F.lit("")))
    key = [*same, "apart"]
    sized = told.groupBy(*key).agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return told.join(sized, key).select(
        "doc_id", "keep_id", "group_size", F.expr("doc_id <=> keep_id").alias("kept"), "text_sha256")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows that :func:`exact_duplicates` would not keep."""
    gone = exact_duplicates(docs).where("not kept").select("doc_id", "text_sha256").distinct()
    digest = F.sha2(F.coalesce(docs["text"], F.lit("")), 256)
    return docs.join(gone, docs["doc_id"].eqNullSafe(gone["doc_id"]) & (digest == gone["text_sha256"]), "left_anti")
