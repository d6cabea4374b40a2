"""SimHash near-duplicates: fingerprints that differ in few bits, found by a binary trie joined with itself.

A fingerprint's bits lead to its leaf in a binary trie.  The join walks down
pairs of nodes of one depth, adds up the bits in which their paths differ, and
leaves a pair as soon as it has more than allowed.  Spark deals out the subtries:
of three parts of the bits, two close fingerprints have one in common, so for each
part in turn the fingerprints with the same value form a subtrie that one task can
join.  A subtrie of too many fingerprints is dealt out again by its remaining bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewire.llm.graph import checkpointed, connected

WORDS = 3
SEED = 42
BITS = 64
# Bits in which linked fingerprints may differ.  One part more than this is always left without a difference.
MOST = 2
PARTS = MOST + 1


def fingerprint(text: str | None) -> int:
    """The 64 bits of a text: each is set if it is in over half of the hashes of its word runs."""
    import xxhash

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size, joined = min(WORDS, len(words)), b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    digest, sums, runs = xxhash.xxh64_intdigest, np.zeros(BITS, np.int64), len(words) - size + 1
    for low in range(0, runs, 65_536):
        high = min(runs, low + 65_536)
        hashes = np.array([digest(joined[a:b], SEED) for a, b in
                           zip(starts[low:high].tolist(), ends[low + size - 1:high + size - 1].tolist(), strict=True)], ">u8")
        sums += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * sums > runs).tobytes(), "big")


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = np.array([fingerprint(text.as_py()) for text in batch.column("text")], np.uint64)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "bits"])


def _turned(bits: Column, free: int, by: int) -> Column:
    """``bits`` with the last ``free`` of them turned to the left by ``by``."""
    if not by:
        return bits
    mask = F.lit((1 << free) - 1 if free < BITS else -1)
    low = bits.bitwiseAND(mask)
    turned = F.shiftleft(low, by).bitwiseAND(mask).bitwiseOR(F.shiftrightunsigned(low, free - by))
    return bits.bitwiseAND(F.bitwise_not(mask)).bitwiseOR(turned)


def _node_pairs(paths: np.ndarray, known: int) -> tuple[np.ndarray, np.ndarray]:
    """The pairs among sorted different ``paths`` that agree in the first ``known`` bits and differ in few others."""
    # Nodes of a depth are runs of the sorted paths; each pair is a node twice, or one and a later one.
    starts = np.flatnonzero(np.concatenate([[True], (paths[1:] ^ paths[:-1]) >> np.uint64(BITS - known) != 0]))
    left = right = np.arange(len(starts))
    differing = np.zeros(len(starts), np.int8)
    for depth in range(known, BITS):
        # A leaf paired with itself can go no further apart.
        more = (left != right) | (np.diff(np.append(starts, len(paths))) > 1)[left]
        left, right, differing = left[more], right[more], differing[more]
        if not len(left):
            break
        ends = np.append(starts[1:], len(paths))
        bit = (paths >> np.uint64(BITS - 1 - depth) & np.uint64(1)).astype(np.int64)
        ones = np.concatenate([[0], np.cumsum(bit)])
        # Where each node's paths with a one begin; zeros come first.
        split = ends - (ones[ends] - ones[starts])
        has = np.stack([split > starts, split < ends], 1)
        child = np.cumsum(has.ravel()).reshape(-1, 2) - 1
        starts = np.stack([starts, split], 1)[has]
        below = []
        for x in (0, 1):
            for y in (0, 1):
                cost = differing + np.int8(x != y)
                keep = has[left, x] & has[right, y] & (cost <= MOST)
                if x > y:
                    keep &= left != right
                below.append((child[left[keep], x], child[right[keep], y], cost[keep]))
        left, right, differing = (np.concatenate(column) for column in zip(*below, strict=True))
    return left, right


def _forest(a: np.ndarray, b: np.ndarray, count: int) -> np.ndarray:
    """For each of ``count`` members the least one that pairs (a, b) join to it."""
    root = np.arange(count)
    while len(a):
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low != high
        a, b, low, high = a[apart], b[apart], low[apart], high[apart]
        np.minimum.at(root, high, low)
        while not np.array_equal(root, root[root]):
            root = root[root]
    return root


def _subtrie_links(batches: Iterator[pa.RecordBatch], known: int, at_once: int) -> Iterator[pa.RecordBatch]:
    """Links (a, b) that join what is close in each subtrie; rows (turns, path, bits) come sorted by turns and path."""
    def links(rows: pa.Table) -> pa.RecordBatch:
        # Paths are signed in Spark; with the first bit flipped, their order is that of their bits.
        path = rows.column("path").to_numpy().view(np.uint64) ^ np.uint64(1 << 63)
        bits, root = rows.column("bits").to_numpy(), _forest(*_node_pairs(path, known), len(path))
        linked = root != np.arange(len(path))
        return pa.RecordBatch.from_arrays([pa.array(bits[linked]), pa.array(bits[root[linked]])], ["a", "b"])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        turns = batch.column("turns").to_numpy()
        new = np.flatnonzero(np.diff(turns)) + 1
        for start, end in zip([0, *new.tolist()], [*new.tolist(), len(batch)], strict=True):
            if held and held[0].column("turns")[0].as_py() != turns[start]:
                yield links(pa.Table.from_batches(held))
                held = []
            held.append(batch.slice(start, end - start))
        if sum(map(len, held)) >= at_once:
            # The last subtrie may go on in the next batch.
            rows = pa.Table.from_batches(held)
            subtrie = rows.column("path").to_numpy() >> (BITS - known)
            whole = int(np.searchsorted(subtrie, subtrie[-1]))
            if whole:
                yield links(rows.slice(0, whole))
            held = rows.slice(whole).combine_chunks().to_batches()
    if held:
        yield links(pa.Table.from_batches(held))


def close_fingerprints(prints: DataFrame, most_at_once: int = 50_000) -> DataFrame:
    """Links (a, b) between the different 64-bit fingerprints in ``bits`` that join all that differ in at most two bits.

    Fingerprints of a dense group are joined by a few links each, not by all
    their pairs.  A subtrie of over ``most_at_once`` fingerprints goes a level
    deeper, where three parts of its remaining bits are tried in turn; after four
    levels it has 16,384 at most.
    """
    waiting, known, found = prints.select("bits", F.lit(0).alias("turns"), F.col("bits").alias("path")), 0, None
    subtrie = ["turns", "subtrie"]
    while waiting is not None:
        free = BITS - known
        part = free // PARTS
        turned = F.explode(F.array(*[F.struct((F.col("turns") * PARTS + k).alias("turns"),
                                              _turned(F.col("path"), free, k * part).alias("path")) for k in range(PARTS)]))
        known += part
        dealt = waiting.select("bits", turned.alias("t")).select(
            "bits", "t.turns", "t.path", F.shiftright("t.path", BITS - known).alias("subtrie"))
        waiting = None
        if free - part > 14:
            large = checkpointed(dealt.groupBy(*subtrie).agg(F.count("*").alias("size")).where(F.col("size") > most_at_once))
            if not large.isEmpty():
                waiting = checkpointed(dealt.join(large, subtrie, "left_semi").select("bits", "turns", "path"))
                dealt = dealt.join(large, subtrie, "left_anti")
        links = (dealt.repartition(*subtrie).select("turns", "path", "bits").sortWithinPartitions("turns", "path")
                 .mapInArrow(lambda batches, known=known: _subtrie_links(batches, known, most_at_once), "a long, b long"))
        found = links if found is None else found.unionByName(links)
    return found


def simhash_groups(docs: DataFrame, most_at_once: int = 50_000) -> DataFrame:
    """Joins documents whose SimHash fingerprints differ in at most two of 64 bits, directly or over others.

    ``docs`` needs ``doc_id`` and ``text``.  Words are runs of anything but
    ASCII white space, with A-Z in lower case; runs of three words are hashed,
    repeated ones included, and shorter texts as a whole.  Returns per row
    ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the
    least doc_id joined to it.  Null, empty and wordless texts have the
    fingerprint zero and are joined like others.  Repeated rows come back
    repeatedly; rows without a doc_id join others, and get null where no document
    of their group has an id.
    """
    prints = checkpointed(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
                          .mapInArrow(_fingerprints, "doc_id long, bits long"))
    different = checkpointed(prints.groupBy("bits").agg(F.min("doc_id").alias("first")))
    joined = connected(close_fingerprints(different, most_at_once))
    named = different.join(joined, F.col("bits") == F.col("id"), "left").select(
        "bits", "first", F.coalesce("root", "bits").alias("root"))
    least = named.groupBy("root").agg(F.min("first").alias("component_id"))
    return (prints.join(named.join(least, "root").select("bits", "component_id"), "bits")
            .select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id"))
