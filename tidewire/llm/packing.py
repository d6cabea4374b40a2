"""Packing of token sequences by minimum bin slack.

Sequences are filled one pattern at a time.  A pattern takes the longest piece
left, then the combination of other lengths that fills the rest best, found by
subset sums in a bit set; it is repeated while its pieces last.  Only the number
of pieces of each length matters for that, so the plan is made from a table of
at most ``capacity`` rows however many documents there are, and pieces find
their places by their number among those of equal length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidewire.llm.graph import checkpointed
from tidewire.llm.tokens import ByteLevelWords, encode_texts
from tidewire.llm.words import slices


@dataclass(frozen=True)
class Pattern:
    """``times`` sequences from number ``first`` on, each with ``uses[length]`` pieces of each length."""

    first: int
    times: int
    uses: dict[int, int]


def fullest(left: dict[int, int], room: int) -> dict[int, int]:
    """The pieces, at most ``left[length]`` of each length, that fill ``room`` best; long pieces first."""
    sums, steps = 1, []
    mask = (1 << (room + 1)) - 1
    for length in sorted((x for x in left if x <= room), reverse=True):
        steps.append((length, sums))
        count, batch = min(left[length], room // length), 1
        while count:
            take = min(batch, count)
            sums |= sums << take * length & mask
            count, batch = count - take, batch * 2
        if sums >> room & 1:
            break
    total, uses = sums.bit_length() - 1, {}
    for length, before in reversed(steps):
        while not before >> total & 1:
            uses[length] = uses.get(length, 0) + 1
            total -= length
    return uses


def plan_patterns(lengths: dict[int, int], capacity: int) -> list[Pattern]:
    """Patterns that together hold every piece; ``lengths`` has the number of pieces of each length.

    Each pattern leaves fewer pieces of some length than it uses, so there are
    at most ``capacity * (1 + ln(capacity))`` of them.
    """
    left, plan, first = {k: v for k, v in lengths.items() if v}, [], 0
    while left:
        longest = max(left)
        others = {k: v - (k == longest) for k, v in left.items() if v > (k == longest)}
        uses = fullest(others, capacity - longest)
        uses[longest] = uses.get(longest, 0) + 1
        times = min(left[k] // n for k, n in uses.items())
        plan.append(Pattern(first, times, uses))
        first += times
        for k, n in uses.items():
            left[k] -= n * times
            if not left[k]:
                del left[k]
    return plan


PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, nth long"


def _pieces(batches: Iterator[pa.RecordBatch], ranks_file: str, end_id: int, capacity: int) -> Iterator[pa.RecordBatch]:
    """Cuts each document's ids; ``nth`` numbers the pieces of equal length in this task."""
    words, task = ByteLevelWords(ranks_file), TaskContext.get().partitionId()
    made = np.zeros(capacity + 1, np.int64)
    for batch in batches:
        for begin, texts in slices(batch.column("text")):
            ids, bounds = encode_texts(words, texts)
            rows = []
            for doc_id, a, b in zip(batch.column("doc_id").slice(begin, len(texts)).to_pylist(), bounds[:-1].tolist(),
                                    bounds[1:].tolist(), strict=True):
                own = np.append(ids[a:b], np.uint32(end_id))
                cuts = [0, *range(len(own) % capacity or capacity, len(own) + 1, capacity)]
                for piece, (x, y) in enumerate(zip(cuts, cuts[1:])):
                    rows.append((doc_id, piece, x, y - x, zlib.crc32(own[x:y].tobytes()), task, int(made[y - x])))
                    made[y - x] += 1
            columns = list(zip(*rows, strict=True))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int32() if k in (1, 5) else pa.int64()) for k, c in enumerate(columns)],
                [c.split()[0] for c in PIECES.split(", ")])


def pack_documents(docs: DataFrame, ranks_file: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Packs every document of ``docs`` into sequences of at most ``capacity`` tokens.

    A document is its byte-level BPE ids by ``ranks_file`` and then ``end_id``.
    Longer ones are cut into pieces of ``capacity``, of which the first may be
    shorter.  Returns one row per piece: ``doc_id``, ``piece``, ``start`` (the
    document's tokens before it), ``length``, ``ids_crc32``, ``sequence_id`` and
    ``offset`` (its place there).  Null and empty texts are a piece of one
    token.  Repeated rows and rows without a doc_id are packed like all others.
    """
    pieces = checkpointed(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        lambda batches: _pieces(batches, ranks_file, end_id, capacity), PIECES))
    counts = pieces.groupBy("length", "task").agg(F.count("*").alias("pieces"))
    lengths = {r["length"]: r["pieces"] for r in counts.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect()}
    places, taken = [], dict.fromkeys(lengths, 0)
    for pattern in plan_patterns(lengths, capacity):
        offset = 0
        for length, uses in pattern.uses.items():
            places.append((length, taken[length], taken[length] + uses * pattern.times, pattern.first, uses, offset))
            taken[length] += uses * pattern.times
            offset += uses * length
    places = docs.sparkSession.createDataFrame(
        places, "length long, low long, high long, first_sequence long, uses long, first_offset long")
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("length", "task", F.coalesce(F.sum("pieces").over(before), F.lit(0)).alias("base"))
    numbered = pieces.join(bases, ["length", "task"]).withColumn("number", F.expr("base + nth"))
    # The table of places is bounded by the capacity, as plan_patterns says.
    return (numbered.join(F.broadcast(places), "length").where("number >= low and number < high")
            .selectExpr("doc_id", "piece", "start", "length", "ids_crc32",
                        "first_sequence + (number - low) div uses as sequence_id",
                        "first_offset + (number - low) % uses * length as offset"))
