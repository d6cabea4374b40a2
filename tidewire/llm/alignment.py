"""Which tokens of two tokenizers cover the same text.

Both tokenizers cut the same bytes.  In each batch, an as-of merge keyed by
document finds for the start of every token the token of the other side that
covers it; both directions together give all overlaps.  Where overlapping tokens
end at the same byte a group ends, and the tokens of one group are linked with each
other.  How many documents hold an id pair linked is counted over the whole
corpus: chunks of documents send each pair once, and get its count back.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewire.llm.graph import written
from tidewire.llm.tokens import ByteLevelWords, encode_texts, joined, place, ragged
from tidewire.llm.words import slices

# An id pair is one number: the first tokenizer's id above this many bits, the second's below.
ID_BITS = 20
# Groups with more links than this are reduced to their different ids first.
LARGE_GROUP = 256


class PieceWords:
    """Byte-pair pieces by a sentencepiece model, which puts a space before each text.

    No piece reaches over the start of a word, so each different word of a
    batch is encoded once.  Texts with neighbouring spaces, which share pieces,
    go to the library whole.
    """

    def __init__(self, path: str):
        import sentencepiece

        self.processor = sentencepiece.SentencePieceProcessor(model_file=path)
        count = self.processor.get_piece_size()
        pieces = [bytes([int(piece[3:5], 16)]) if self.processor.is_byte(i) else piece.replace("▁", " ").encode()
                  for i, piece in enumerate(map(self.processor.id_to_piece, range(count)))]
        self.lengths = np.fromiter(map(len, pieces), np.int64, count)
        self.begins = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(pieces), np.uint8)

    def _library(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return joined(self.processor.encode(texts.to_pylist(), num_threads=1) if len(texts) else [])

    def texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after another, and how many each text has."""
        whole = pc.or_(pc.match_substring(texts, "  "), pc.or_(pc.starts_with(texts, " "), pc.ends_with(texts, " ")))
        split = pc.split_pattern(texts.filter(pc.invert(whole)), " ")
        coded = split.flatten().dictionary_encode()
        ids, sizes = place(*self._library(coded.dictionary), coded.indices.to_numpy())
        bounds = np.concatenate([[0], np.cumsum(sizes)])[split.offsets.to_numpy() - split.offsets[0].as_py()]
        more, more_sizes = self._library(texts.filter(whole))
        whole = whole.to_numpy(zero_copy_only=False)
        order = np.concatenate([np.flatnonzero(~whole), np.flatnonzero(whole)])
        return place(np.concatenate([ids, more]), np.concatenate([np.diff(bounds), more_sizes]), np.argsort(order))

    def rebuild(self, ids: np.ndarray, counts: np.ndarray, text: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Which texts their tokens give back byte for byte."""
        sizes = np.concatenate([[0], np.cumsum(self.lengths[ids])])[np.concatenate([[0], np.cumsum(counts)])]
        same = np.diff(sizes) == np.diff(bounds)
        made = self.bytes[ragged(self.begins[ids], self.lengths[ids])]
        if same.all():
            wrong = np.flatnonzero(made != text)
            same[np.searchsorted(bounds, wrong, side="right") - 1] = False
            return same
        for i in np.flatnonzero(same):
            same[i] = np.array_equal(made[sizes[i]:sizes[i + 1]], text[bounds[i]:bounds[i + 1]])
        return same


@dataclass(frozen=True)
class Side:
    """The tokens of one tokenizer: ids, and per token its text's number, first byte and end, over all texts."""

    ids: np.ndarray
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, counts: np.ndarray, lengths: np.ndarray) -> Side:
        end = np.cumsum(lengths)
        return cls(ids.astype(np.int64), np.repeat(np.arange(len(counts)), counts), end - lengths, end)

    def frame(self, name: str) -> pd.DataFrame:
        return pd.DataFrame({"text": self.text, "start": self.start, name: np.arange(len(self.ids))})


def group_ends(a: Side, b: Side) -> np.ndarray:
    """The bytes at which overlapping tokens of both sides end, ascending."""
    if not len(a.ids):
        return np.zeros(0, np.int64)
    first, second = a.frame("a"), b.frame("b")
    overlaps = pd.concat([pd.merge_asof(first, second, on="start", by="text")[["a", "b"]],
                          pd.merge_asof(second, first, on="start", by="text")[["a", "b"]]])
    ends = a.end[overlaps["a"].to_numpy(np.int64)]
    return np.unique(ends[ends == b.end[overlaps["b"].to_numpy(np.int64)]])


def _members(groups: np.ndarray, ids: np.ndarray, large: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group, id and number of the tokens in each group; the tokens of ``large`` groups with one row per id."""
    many = large[groups]
    if not many.any():
        return groups, ids, np.ones(len(ids), np.int64)
    keys, times = np.unique(groups[many] << 32 | ids[many], return_counts=True)
    groups = np.concatenate([groups[~many], keys >> 32])
    order = np.argsort(groups, kind="stable")
    ids = np.concatenate([ids[~many], keys & 0xFFFFFFFF])
    return groups[order], ids[order], np.concatenate([np.ones(int((~many).sum()), np.int64), times])[order]


def linked_ids(a: Side, b: Side, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, id pair and number of the links, each pair once per text."""
    of_a, of_b = (np.searchsorted(ends, side.end) for side in (a, b))
    large = np.bincount(of_a, minlength=len(ends)) * np.bincount(of_b, minlength=len(ends)) > LARGE_GROUP
    group_a, ids_a, times_a = _members(of_a, a.ids, large)
    group_b, ids_b, times_b = _members(of_b, b.ids, large)
    count_b = np.bincount(group_b, minlength=len(ends))
    partners = count_b[group_a]
    left, right = np.repeat(np.arange(len(ids_a)), partners), ragged((np.cumsum(count_b) - count_b)[group_a], partners)
    text_of = np.zeros(len(ends), np.int64)
    text_of[of_a] = a.text
    keys = text_of[group_a[left]] << 2 * ID_BITS | ids_a[left] << ID_BITS | ids_b[right]
    if large.any():
        order = np.argsort(keys, kind="stable")
        first = np.flatnonzero(np.diff(keys[order], prepend=-1))
        keys, times = keys[order][first], np.add.reduceat((times_a[left] * times_b[right])[order], first)
    else:
        keys, times = np.unique(keys, return_counts=True)
    return keys >> 2 * ID_BITS, keys & ((1 << 2 * ID_BITS) - 1), times


class Aligner:
    """Aligns texts by two tokenizers: byte-level ranks (first) and a sentencepiece model (second)."""

    def __init__(self, ranks_file: str, pieces_file: str):
        self.bytes, self.pieces = ByteLevelWords(ranks_file), PieceWords(pieces_file)
        self.known = known = max(len(self.bytes.token_bytes), len(self.pieces.lengths))
        # Each id with what follows it: another id of its side, the group's other side, or the next group.
        self.labels = pa.array([f"{i}{after}" for after in ",|;" for i in range(known)], pa.large_string())

    def _digests(self, a: Side, b: Side, ends: np.ndarray, texts: int) -> list[str]:
        """Per text the SHA-256 of its groups as text: ``a1,a2|b1;a3|b2,b3``."""
        of_a, of_b = (np.searchsorted(ends, side.end) for side in (a, b))
        before_b = np.searchsorted(of_b, np.arange(len(ends)))
        after_a = np.searchsorted(of_a, np.arange(len(ends)), side="right")
        labels = np.empty(len(a.ids) + len(b.ids), np.int64)
        labels[np.arange(len(a.ids)) + before_b[of_a]] = a.ids + self.known * (a.end == ends[of_a])
        labels[np.arange(len(b.ids)) + after_a[of_b]] = b.ids + 2 * self.known * (b.end == ends[of_b])
        text = self.labels.take(pa.array(labels))
        counts = np.bincount(a.text, minlength=texts) + np.bincount(b.text, minlength=texts)
        bounds = np.frombuffer(text.buffers()[1], np.int64)[np.concatenate([[0], np.cumsum(counts)])]
        data = memoryview(text.buffers()[2]) if len(text) else memoryview(b"")
        return [hashlib.sha256(data[x:y - 1]).hexdigest() if y > x else "" for x, y in zip(bounds[:-1], bounds[1:], strict=True)]

    def align(self, texts: pa.Array) -> tuple[dict[str, np.ndarray | list], tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Counts and digest per text, and its linked id pairs as :func:`linked_ids` gives them."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        count, chosen = len(texts), np.flatnonzero(pc.binary_length(texts).to_numpy(zero_copy_only=False))
        some = texts.take(pa.array(chosen))
        ids_b, counts_b = self.pieces.texts(some)
        spaced = pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), some, pa.scalar("", pa.large_string()))
        bounds = np.concatenate([[0], np.cumsum(pc.binary_length(spaced).to_numpy(zero_copy_only=False))]).astype(np.int64)
        data = np.frombuffer(spaced.buffers()[2], np.uint8)[:bounds[-1]] if len(some) else np.zeros(0, np.uint8)
        same = self.pieces.rebuild(ids_b, counts_b, data, bounds)
        # Byte-level tokens always give their text back.
        ids_a, bounds_a = encode_texts(self.bytes, spaced.filter(pa.array(same, pa.bool_())))
        ids_b, counts_b = ids_b[np.repeat(same, counts_b)], counts_b[same]
        chosen, counts_a = chosen[same], np.diff(bounds_a)
        a = Side.of(ids_a, counts_a, self.bytes.token_bytes[ids_a])
        b = Side.of(ids_b, counts_b, self.pieces.lengths[ids_b])
        ends = group_ends(a, b)
        text, pair, times = linked_ids(a, b, ends)
        text_ends = np.cumsum(np.bincount(a.text, a.end - a.start, len(chosen))).astype(np.int64)
        groups = np.diff(np.searchsorted(ends, text_ends, side="right"), prepend=0)

        def spread(values: np.ndarray) -> np.ndarray:
            out = np.zeros(count, np.int64)
            out[chosen] = values
            return out

        digests = [""] * count
        for i, digest in zip(chosen.tolist(), self._digests(a, b, ends, len(chosen)), strict=True):
            digests[i] = digest
        found = {"n_a": spread(counts_a), "n_b": spread(counts_b), "n_groups": spread(groups),
                 "n_links": spread(np.bincount(text, times, len(chosen))), "groups_sha256": digests}
        return found, (chosen[text], pair, times)


COUNTS = ("n_a", "n_b", "n_groups", "n_links")
CHUNK = ("chunk long, doc_id array<long>, " + ", ".join(f"{c} array<long>" for c in COUNTS) +
         ", groups_sha256 array<string>, different array<int>, places binary, times binary, "
         "pairs array<struct<pair: long, place: int, documents: int>>")
RESULT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def _chunks(batches: Iterator[pa.RecordBatch], files: tuple[str, str], chunk_bytes: int) -> Iterator[pa.RecordBatch]:
    """A row for each ``chunk_bytes`` of texts: all its documents, and its different id pairs once."""
    aligner, number = Aligner(*files), TaskContext.get().partitionId() << 32
    held, size = [], 0

    def chunk() -> pa.RecordBatch:
        doc_ids, found, text, pair, times = zip(*held, strict=True)
        pairs, places = np.unique(np.concatenate(pair), return_inverse=True)
        different = np.concatenate([np.bincount(t, minlength=len(d)) for t, d in zip(text, doc_ids, strict=True)])

        def listed(values: pa.Array) -> pa.ListArray:
            return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)

        ids = pa.chunked_array(doc_ids).combine_chunks()
        sums = [listed(pa.array(np.concatenate([f[c] for f in found]))) for c in COUNTS]
        rows = pa.StructArray.from_arrays(
            [pa.array(pairs), pa.array(np.arange(len(pairs)), pa.int32()),
             pa.array(np.bincount(places, minlength=len(pairs)), pa.int32())], ["pair", "place", "documents"])
        return pa.RecordBatch.from_arrays(
            [pa.array([number]), listed(ids), *sums, listed(pa.array([d for f in found for d in f["groups_sha256"]], pa.string())),
             listed(pa.array(different, pa.int32())), pa.array([places.astype(np.uint32).tobytes()], pa.binary()),
             pa.array([np.concatenate(times).astype(np.uint32).tobytes()], pa.binary()), listed(rows)],
            ["chunk", "doc_id", *COUNTS, "groups_sha256", "different", "places", "times", "pairs"])

    for batch in batches:
        for start, texts in slices(batch.column("text"), 2 << 20):
            found, links = aligner.align(texts)
            held.append((batch.column("doc_id").slice(start, len(texts)), found, *links))
            size += texts.nbytes
            if size >= chunk_bytes:
                yield chunk()
                number, held, size = number + 1, [], 0
    if held:
        yield chunk()


def _scored(chunk: pa.Table, counts: pa.Table) -> pa.Table:
    """The documents of a chunk with the corpus-wide counts of their links."""
    of_pair, best = np.zeros(len(counts), np.int64), np.zeros(len(counts), bool)
    at = counts.column("place").to_numpy()
    of_pair[at], best[at] = counts.column("documents").to_numpy(), counts.column("best").to_numpy()
    row = {name: chunk.column(name)[0] for name in chunk.column_names}
    places, times = (np.frombuffer(row[n].as_buffer(), np.uint32).astype(np.int64) for n in ("places", "times"))
    bounds = np.concatenate([[0], np.cumsum(row["different"].values.to_numpy())])

    def summed(values: np.ndarray) -> pa.Array:
        return pa.array(np.diff(np.concatenate([[0], np.cumsum(values)])[bounds]))

    return pa.table([row["doc_id"].values, *[row[c].values for c in COUNTS], summed(times * best[places]),
                     summed(times * of_pair[places]), row["groups_sha256"].values],
                    names=["doc_id", *COUNTS, "n_best", "count_sum", "groups_sha256"])


def align_tokenizers(docs: DataFrame, ranks_file: str, pieces_file: str, chunk_bytes: int = 16 << 20) -> DataFrame:
    """How the tokens of two tokenizers align in each whole text of ``docs`` (doc_id, text).

    The first tokenizer is byte-level (a ``.tiktoken`` rank file) and reads a
    space before the text; the second is a sentencepiece model, which puts one
    there itself.  Special tokens are plain text to both.

    Returns per row: the numbers of tokens ``n_a`` and ``n_b``, of groups and of
    links; ``n_best``, the links whose id pair is the most frequent of its first
    id, ties included; ``count_sum``, the sum over links of how many rows of
    ``docs`` hold their pair linked; and ``groups_sha256``, the digest of the
    groups' ids.  Null and empty texts, and those whose pieces do not give the
    text back, have no tokens: zeros, and an empty digest.  Repeated rows count
    as often as they are given, rows without a doc_id like others.
    """
    chunks = written(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        lambda batches: _chunks(batches, (ranks_file, pieces_file), chunk_bytes), CHUNK))
    asked = chunks.select("chunk", F.inline("pairs"))
    # A first id has as many pairs as the second tokenizer has ids, at most.
    of_id = Window.partitionBy(F.shiftright("pair", ID_BITS))
    counts = asked.groupBy("pair").agg(F.sum("documents").alias("documents")).withColumn(
        "best", F.col("documents") == F.max("documents").over(of_id))
    answers = asked.select("chunk", "pair", "place").join(counts, "pair").select(
        F.col("chunk").alias("asked_by"), "place", "documents", "best")
    return (chunks.drop("pairs").groupBy("chunk").cogroup(answers.groupBy("asked_by"))
            .applyInArrow(_scored, RESULT))
