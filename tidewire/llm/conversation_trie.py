"""The prefix trie of many conversations: which begin alike, and how many words their shared turns save.

A turn is known by a digest of its role and text, a conversation by the digests of
its turns.  Spark sorts conversations by these and deals them out in ranges.  Each
task numbers the turns of its range and puts the different conversations into a
ternary search tree, the middle one first, so that the tree is balanced: a node has
links to smaller and to larger turns at its place, and one to the turns that
follow it.  A walk from the last node to the first then adds up each subtrie.  Only
the nodes above a range's first and last conversation can reach into other ranges.
They are merged by the digest of their path, and add up their subtries by links that
double their length in every round.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewire.llm.graph import checkpointed, written

WORD = r"[^\x20\x09-\x0D]+"
TURN_BYTES = 16
NOTHING = hashlib.sha256(b"").hexdigest()


class TernaryTree:
    """Sequences of turn numbers as a ternary search tree; node 0 is the root, before any turn."""

    def __init__(self) -> None:
        self.turn, self.parent, self.depth = [-1], [-1], [0]
        self.smaller, self.larger, self.following = [-1], [-1], [-1]

    def _new(self, turn: int, parent: int) -> int:
        self.turn.append(turn)
        self.parent.append(parent)
        self.depth.append(self.depth[parent] + 1)
        for links in (self.smaller, self.larger, self.following):
            links.append(-1)
        return len(self.turn) - 1

    def insert(self, turns: list[int]) -> int:
        """The node at which the sequence ends."""
        at = 0
        for turn in turns:
            node = self.following[at]
            if node < 0:
                node = self.following[at] = self._new(turn, at)
            while self.turn[node] != turn:
                links = self.smaller if turn < self.turn[node] else self.larger
                if links[node] < 0:
                    links[node] = self._new(turn, at)
                node = links[node]
            at = node
        return at


def middle_first(count: int) -> Iterator[int]:
    """All numbers below ``count``, each half's middle before the rest of it."""
    waiting = [(0, count)]
    for low, high in waiting:
        if low < high:
            middle = (low + high) // 2
            yield middle
            waiting += [(low, middle), (middle + 1, high)]


NODES = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
         "ends_sha256 string, key binary, parent_key binary, words long, ends string")


def range_nodes(rows: pa.Table) -> pa.Table:
    """The trie of one range of conversations: (path, words, conv_id), sorted by path and conv_id.

    Nodes that may go on in other ranges have a ``key`` and what is known of
    them here: ``ends`` has the conversations that end there, and the sums leave
    out other nodes with a key.  Nodes right below them name theirs in
    ``parent_key``.
    """
    path, conv_ids = rows.column("path").combine_chunks(), rows.column("conv_id").to_numpy()
    sizes = pc.binary_length(path).to_numpy() // TURN_BYTES
    turns = pa.Array.from_buffers(pa.binary(TURN_BYTES), int(sizes.sum()), [None, pa.py_buffer(pc.binary_join(
        pa.ListArray.from_arrays(pa.array([0, len(path)], pa.int32()), path), b"")[0].as_buffer())]).dictionary_encode()
    digests, numbers = turns.dictionary.to_pylist(), turns.indices.to_numpy()
    # Numbers in the order of the digests keep the range's order, and the tree balanced.
    order = sorted(range(len(digests)), key=digests.__getitem__)
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    digests, numbers = [digests[i] for i in order], place[numbers].tolist()
    words = rows.column("words").combine_chunks().flatten().to_pylist()
    bounds = np.concatenate([[0], np.cumsum(sizes)]).tolist()
    new = pc.not_equal(path[1:], path[:-1]).to_numpy(zero_copy_only=False)
    first = np.concatenate([[0], np.flatnonzero(new) + 1]).tolist()

    tree, node_words, end_of = TernaryTree(), [0], [0] * len(first)
    for k in middle_first(len(first)):
        start, end = bounds[first[k]], bounds[first[k] + 1]
        before = len(tree.turn)
        end_of[k] = tree.insert(numbers[start:end])
        made = len(tree.turn) - before
        node_words += words[end - made:end]  # a sequence's new nodes are its last ones

    count = len(tree.turn)
    members, least, ends = [0] * count, [None] * count, [""] * count
    for k, (node, start, end) in enumerate(zip(end_of, first, [*first[1:], len(path)], strict=True)):
        members[node], least[node] = end - start, int(conv_ids[start])
        ends[node] = ",".join(map(str, conv_ids[start:end].tolist()))
    keys: list[bytes | None] = [None] * count
    keys[0] = b""
    for node in (end_of[0], end_of[-1]):
        above = []
        while keys[node] is None:
            above.append(node)
            node = tree.parent[node]
        for below in reversed(above):
            keys[below] = hashlib.sha256(keys[tree.parent[below]] + digests[tree.turn[below]]).digest()[:TURN_BYTES]
    children, leaves, saved = [0] * count, [0] * count, [0] * count
    for node in range(count - 1, -1, -1):  # children were made after their parents
        parent = tree.parent[node]
        if keys[node] is None:
            leaves[node] = leaves[node] or 1
            saved[node] += (members[node] - 1) * node_words[node]
        if parent >= 0:
            members[parent] += members[node]
            least[parent] = least[node] if least[parent] is None else min(least[parent], least[node])
            if keys[node] is None:
                children[parent] += 1
                leaves[parent] += leaves[node]
                saved[parent] += saved[node]
    closed = [key is None for key in keys]
    parents = tree.parent
    return pa.table({
        "conv_id": pa.array(least, pa.int64()), "depth": pa.array(tree.depth, pa.int64()),
        "parent_conv_id": pa.array([least[p] if p >= 0 and closed[p] else None for p in parents], pa.int64()),
        "n_convs": pa.array(members, pa.int64()), "n_children": pa.array(children, pa.int64()),
        "n_leaves": pa.array(leaves, pa.int64()), "saved_tokens": pa.array(saved, pa.int64()),
        "ends_sha256": pa.array([(hashlib.sha256(e.encode()).hexdigest() if e else NOTHING) if c else None
                                 for e, c in zip(ends, closed, strict=True)], pa.string()),
        "key": pa.array(keys, pa.binary()),
        "parent_key": pa.array([keys[p] if p >= 0 else None for p in parents], pa.binary()),
        "words": pa.array(node_words, pa.int64()),
        "ends": pa.array([None if c or not e else e for e, c in zip(ends, closed, strict=True)], pa.string())})


def _range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held = list(batches)
    if sum(map(len, held)):
        yield from range_nodes(pa.Table.from_batches(held)).to_batches()


def _end_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest per key of its pieces of text, which come in order; only one piece is held at a time."""
    key, digest = None, None
    for batch in batches:
        for new, ends in zip(batch.column("key").to_pylist(), batch.column("ends").to_pylist(), strict=True):
            if new != key:
                if key is not None:
                    yield pa.RecordBatch.from_pydict({"key": [key], "ends_sha256": [digest.hexdigest()]})
                key, digest = new, hashlib.sha256(ends.encode())
            else:
                digest.update(b"," + ends.encode())
    if key is not None:
        yield pa.RecordBatch.from_pydict({"key": [key], "ends_sha256": [digest.hexdigest()]})


def _subtrie_sums(nodes: DataFrame, deepest: int) -> DataFrame:
    """(key, n_leaves, saved_tokens) of ``nodes`` (key, parent_key, n_leaves, saved_tokens) with all nodes below them.

    After each round a node's sums reach twice as deep, and so does its link upwards.
    """
    sums, reach = nodes.withColumnRenamed("parent_key", "up"), 1
    while reach <= deepest:
        below = sums.where("up is not null").groupBy(F.col("up").alias("key")).agg(
            F.sum("n_leaves").alias("more_leaves"), F.sum("saved_tokens").alias("more_saved"))
        links = sums.select(F.col("key").alias("up"), F.col("up").alias("next_up"))
        sums = written(sums.join(links, "up", "left").join(below, "key", "left").select(
            "key", F.col("next_up").alias("up"), F.expr("n_leaves + coalesce(more_leaves, 0)").alias("n_leaves"),
            F.expr("saved_tokens + coalesce(more_saved, 0)").alias("saved_tokens")))
        reach *= 2
    return sums.select("key", "n_leaves", "saved_tokens")


def conversation_paths(turns: DataFrame) -> DataFrame:
    """(conv_id, path, words) per conversation: its turns' digests one after another, and their numbers of words."""
    text = F.coalesce(F.col("text"), F.lit(""))
    role = F.coalesce(F.col("role"), F.lit(""))
    # The role's length keeps its end apart from the text's beginning.
    digest = F.substring(F.unhex(F.sha2(F.concat_ws(" ", F.octet_length(role).cast("string"), role, text), 256)), 1, TURN_BYTES)
    turn = F.struct("turn", role.alias("role"), digest.alias("digest"), F.regexp_count(text, F.lit(WORD)).alias("words"))
    return (turns.where("conv_id is not null").groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(
        F.array_sort(F.collect_list(turn)).alias("turns"))
            .select("conv_id", F.expr("unhex(array_join(transform(turns, t -> hex(t.digest)), ''))").alias("path"),
                    F.col("turns.words").alias("words")))


def conversation_trie(turns: DataFrame, turnless: DataFrame | None = None, in_range: int = 20_000) -> DataFrame:
    """One row for each node of the prefix trie of conversations.

    ``turns`` has ``conv_id``, ``turn`` (their order, null first), ``role`` and
    ``text``; null roles and texts count as empty, and turns of one number go by
    role and then in a fixed order.  ``turnless`` may name further conversations
    (``conv_id``) that have no turn.  Rows without a conv_id are left out.

    A node stands for a different sequence of first turns.  Its row has the
    least ``conv_id`` of the ``n_convs`` conversations that begin so, the
    ``depth``, the ``parent_conv_id`` of the node above (null for the root),
    ``n_children``, the ``n_leaves`` below or at it, ``saved_tokens``, the words
    that need no repetition when each node of its subtrie is kept once, and
    ``ends_sha256``, the digest of the ids that end there, ascending, joined by
    commas.  A task holds the digests of about ``in_range`` conversations.
    Without conversations there is no row.
    """
    paths = conversation_paths(turns)
    if turnless is not None:
        ids = turnless.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        paths = paths.unionByName(ids.join(paths.select("conv_id"), "conv_id", "left_anti").select(
            "conv_id", F.expr("unhex('')").alias("path"), F.expr("cast(array() as array<int>)").alias("words")))
    paths = written(paths)
    ranges = max(1, -(-paths.count() // in_range))
    nodes = written(paths.repartitionByRange(ranges, "path", "conv_id").sortWithinPartitions("path", "conv_id")
                    .select("path", "words", "conv_id").mapInArrow(_range, NODES))
    shared = nodes.where("key is not null")
    merged = written(shared.groupBy("key").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent_key").alias("parent_key"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")], F.first("words").alias("words")))
    below = merged.where("parent_key is not null").groupBy(F.col("parent_key").alias("key")).agg(F.count("*").alias("more"))
    merged = written(merged.join(below, "key", "left").withColumn("n_children", F.expr("n_children + coalesce(more, 0)"))
                     .withColumn("n_leaves", F.expr("n_leaves + int(n_children = 0)"))
                     .withColumn("saved_tokens", F.expr("saved_tokens + (n_convs - 1) * words")).drop("more", "words"))
    deepest = merged.agg(F.max("depth")).first()[0] or 0
    sums = _subtrie_sums(merged.select("key", "parent_key", "n_leaves", "saved_tokens"), deepest)
    # The text of a hot node's ids comes in one piece per range, ordered by the piece's first id.
    pieces = shared.where("ends is not null").withColumn("begins", F.expr("cast(substring_index(ends, ',', 1) as long)"))
    digests = (pieces.repartition("key").sortWithinPartitions("key", "begins").select("key", "ends")
               .mapInArrow(_end_digests, "key binary, ends_sha256 string"))
    above = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("above_conv_id"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    open_nodes = (merged.drop("n_leaves", "saved_tokens").join(sums, "key").join(digests, "key", "left")
                  .join(above, "parent_key", "left").withColumn("parent_conv_id", F.col("above_conv_id"))
                  .withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NOTHING))))
    closed = nodes.where("key is null")
    right_below = (closed.where("parent_key is not null").join(above, "parent_key")
                   .withColumn("parent_conv_id", F.col("above_conv_id")))
    return (closed.where("parent_key is null").select(*columns).unionByName(right_below.select(*columns))
            .unionByName(open_nodes.select(*columns)))
