"""Token ids in binary files: frequency ranks in whole bytes, their lengths in separate control bytes.

An id is written as its rank by frequency, in one to four bytes; so the common
ids take one.  A control byte tells the lengths of four ranks, and one look into
a table of 256 rows gives them back.  Documents stand in ascending doc_id order
in blocks.  A block is a row of a Parquet file with the binary columns
``control`` and ``data``, the doc_ids and their token counts; so the files lie
in any store that Spark writes to.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.llm.graph import checkpointed
from tidewire.llm.tokens import encode_texts, ragged, word_end_words
from tidewire.llm.words import slices
from tidewire.session import run_folder

# The byte lengths of four ranks for each control byte.
LENGTHS = np.array([[(c >> 2 * k & 3) + 1 for k in range(4)] for c in range(256)], np.int64)


def to_bytes(ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Control bytes and data bytes of 32-bit ranks."""
    ranks = ranks.astype("<u4")
    extra = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    fours = np.concatenate([extra, np.zeros(-len(extra) % 4, np.uint8)]).reshape(-1, 4)
    control = fours[:, 0] | fours[:, 1] << 2 | fours[:, 2] << 4 | fours[:, 3] << 6
    return control.astype(np.uint8), ranks.view(np.uint8).reshape(-1, 4)[np.arange(4) <= extra[:, None]]


def from_bytes(control: np.ndarray, data: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The ranks of several runs, each written by :func:`to_bytes`; ``counts`` has how many each run holds."""
    slots = -(-counts // 4) * 4  # every run begins with a control byte of its own
    lengths = LENGTHS[control].reshape(-1)[ragged(np.cumsum(slots) - slots, counts)]
    begins = np.cumsum(lengths) - lengths
    ranks = np.zeros(len(lengths), np.uint32)
    for k in range(4):
        longer = np.flatnonzero(lengths > k)
        ranks[longer] |= data[begins[longer] + k].astype(np.uint32) << np.uint32(8 * k)
    return ranks


def _tokens(batches: Iterator[pa.RecordBatch], tokenizer_file: str, end_id: int) -> Iterator[pa.RecordBatch]:
    """The ids of each document with the end id, compressed."""
    import zstandard

    words, compress = word_end_words(tokenizer_file), zstandard.ZstdCompressor(level=1).compress
    for batch in batches:
        for start, texts in slices(batch.column("text")):
            ids, bounds = encode_texts(words, texts)
            packed = [compress(np.append(ids[a:b], np.uint32(end_id)).tobytes())
                      for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(start, len(texts)), pa.array(packed, pa.binary())],
                                             ["doc_id", "ids"])


def _unpacked(column: pa.Array) -> list[np.ndarray]:
    import zstandard

    unpack = zstandard.ZstdDecompressor().decompress
    return [np.frombuffer(unpack(x), np.uint32) for x in column.to_pylist()]


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(0, np.int64)
    for batch in batches:
        more = np.bincount(np.concatenate([np.zeros(0, np.uint32), *_unpacked(batch.column("ids"))]),
                           minlength=len(counts))
        more[:len(counts)] += counts
        counts = more
    seen = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["id", "uses"])


def _ranked(batches: Iterator[pa.RecordBatch], rank_of: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        coded = [to_bytes(rank_of[ids]) + (len(ids),) for ids in _unpacked(batch.column("ids"))]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array([n for *_, n in coded], pa.int64()),
             pa.array([c.tobytes() for c, *_ in coded], pa.binary()), pa.array([d.tobytes() for _, d, _ in coded], pa.binary())],
            ["doc_id", "n_tokens", "control", "data"])


BLOCK = ("part int, block int, before long, doc_ids array<long>, counts array<long>, control binary, data binary")


def _blocks(batches: Iterator[pa.RecordBatch], block_bytes: int) -> Iterator[pa.RecordBatch]:
    """Rows of the files from documents in order; ``before`` counts the part's tokens before the block."""
    part, block, before, held, size = TaskContext.get().partitionId(), 0, 0, [], 0

    def written() -> pa.RecordBatch:
        doc_ids, counts, control, data = zip(*held, strict=True)
        return pa.RecordBatch.from_arrays(
            [pa.array([part], pa.int32()), pa.array([block], pa.int32()), pa.array([before], pa.int64()),
             pa.array([doc_ids], pa.list_(pa.int64())), pa.array([counts], pa.list_(pa.int64())),
             pa.array([b"".join(control)], pa.binary()), pa.array([b"".join(data)], pa.binary())],
            [c.split()[0] for c in BLOCK.split(", ")])

    for batch in batches:
        for row in zip(*(batch.column(n).to_pylist() for n in ("doc_id", "n_tokens", "control", "data")), strict=True):
            held.append(row)
            size += len(row[2]) + len(row[3])
            if size >= block_bytes:
                yield written()
                block, before, held, size = block + 1, before + sum(r[1] for r in held), [], 0
    if held:
        yield written()


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 1, block_bytes: int = 1 << 20) -> None:
    """Encodes whole texts and writes ``path/blocks`` and ``path/ranking`` (id, rank).

    Each document ends with ``end_id``.  Null text counts as empty; documents
    without a doc_id come first; repeated rows are written repeatedly.
    """
    tokens = checkpointed(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        lambda batches: _tokens(batches, tokenizer_file, end_id), "doc_id long, ids binary"))
    # As many rows as the vocabulary has ids, at most.
    uses = (tokens.mapInArrow(_frequencies, "id long, uses long").groupBy("id").agg(F.sum("uses").alias("uses"))
            .orderBy(F.desc("uses"), "id").toPandas())
    ids = uses["id"].to_numpy()
    rank_of = np.zeros(int(ids.max()) + 1 if len(ids) else 1, np.uint32)
    rank_of[ids] = np.arange(len(ids))
    spark = docs.sparkSession
    spark.createDataFrame([(int(i), r) for r, i in enumerate(ids)], "id long, rank long").coalesce(1).write.parquet(
        f"{path}/ranking")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Spark reads the rows once more to find the ranges, so these come before the ids are coded.
    (tokens.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "ids")
     .mapInArrow(lambda batches: _blocks(_ranked(batches, rank_of), block_bytes), BLOCK).write.parquet(f"{path}/blocks"))


def _read(batches: Iterator[pa.RecordBatch], id_of: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(len(batch)):
            counts = batch.column("counts")[k].values.to_numpy()
            bounds = np.concatenate([[0], np.cumsum(counts)])
            ids = id_of[from_bytes(*(np.frombuffer(batch.column(n)[k].as_buffer(), np.uint8) for n in ("control", "data")),
                                   counts)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(counts), batch.column("part")[k].as_py(), np.int32)), batch.column("doc_ids")[k].values,
                 pa.array(bounds[:-1] + batch.column("before")[k].as_py()), pa.array(counts),
                 pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids))],
                ["part", "doc_id", "start", "n_tokens", "ids"])


def read_token_files(spark: SparkSession, path: str, digest: bool = False) -> DataFrame:
    """(doc_id, start, n_tokens, ids) per document; ``start`` counts the tokens of all documents before it.

    With ``digest`` the column ``ids_crc32`` stands for ``ids``: the CRC-32 of
    the ids as little-endian 32-bit integers.
    """
    ranking = spark.read.parquet(f"{path}/ranking").orderBy("rank").toPandas()
    id_of = ranking["id"].to_numpy().astype("<u4")
    blocks = spark.read.parquet(f"{path}/blocks")
    # One row per part, of which there are as many as the writing job had tasks.
    sums = blocks.groupBy("part").agg(F.max(F.expr("before + aggregate(counts, 0L, (a, x) -> a + x)")).alias("tokens"))
    totals, before = [], 0
    for row in sums.orderBy("part").collect():
        totals.append((row["part"], before))
        before += row["tokens"]
    offsets = spark.createDataFrame(totals, "part int, offset long")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _read(batches, id_of):
            if digest:
                sums = pa.array([zlib.crc32(x.values.to_numpy()) for x in batch.column("ids")], pa.int64())
                batch = pa.RecordBatch.from_arrays([*batch.columns[:-1], sums], [*batch.schema.names[:-1], "ids_crc32"])
            yield batch

    last = "ids_crc32 long" if digest else "ids array<long>"
    if not digest:
        cast = read
        read = lambda batches: (b.set_column(4, "ids", pc.cast(b.column(4), pa.list_(pa.int64()))) for b in cast(batches))
    return (blocks.mapInArrow(read, f"part int, doc_id long, start long, n_tokens long, {last}")
            .join(F.broadcast(offsets), "part").withColumn("start", F.expr("start + offset")).drop("part", "offset"))


def round_trip(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Writes ``docs`` to a new folder in the shared storage and reads the digests of its documents back."""
    path = run_folder(docs.sparkSession, "token-files")
    write_token_files(docs, path, tokenizer_file)
    return read_token_files(docs.sparkSession, path, digest=True)
