"""Near-duplicate documents: all texts whose word n-grams overlap, by a forest of MinHash prefix tries.

Each text gets a MinHash signature, dealt to several trees.  In a tree, texts
that share a signature prefix stand below one trie node.  The join begins with
whole signatures, which only close texts share, and shortens the prefixes step by
step to the length at which texts at the threshold meet in some tree with the wanted
probability.  In each step one leading text below each node is compared with the
texts that are not yet in its class, exactly, on their n-gram sets, which joins most
classes at little cost.  Then all texts of different classes below each node of the
last length are compared, in blocks of bounded size, so that no pair that meets is
left out and no pair becomes a row.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewire.llm.graph import Rounds, checkpointed, connected
from tidewire.llm.words import mixed, shingle_hashes, slices


@dataclass(frozen=True)
class Forest:
    """What counts as near, and how hard to look.

    words: length of the compared word runs; threshold: least Jaccard
    similarity of two run sets; trees and depth: size of the signatures;
    recall: wanted probability that a pair at the threshold meets.
    """

    words: int = 5
    threshold: float = 0.8
    trees: int = 20
    depth: int = 8
    recall: float = 0.995

    def lengths(self) -> list[int]:
        """The prefix lengths to match, from the whole depth down to the greatest that reaches the recall."""
        last = self.depth
        while last > 1 and 1 - (1 - self.threshold**last) ** self.trees < self.recall:
            last -= 1
        return list(range(self.depth, last - 1, -1))


SKETCH = "doc_id long, runs int, set_high long, set_low long, signature binary"


def _sketches(batches: Iterator[pa.RecordBatch], forest: Forest) -> Iterator[pa.RecordBatch]:
    rng = np.random.default_rng(7)
    count = forest.trees * forest.depth
    factors = rng.integers(0, 2**32, count, dtype=np.uint32) | np.uint32(1)
    shifts = rng.integers(0, 2**32, count, dtype=np.uint32)
    for batch in batches:
        for start, texts in slices(batch.column(1)):
            hashes, bounds = shingle_hashes(texts, forest.words)
            filled = np.flatnonzero(np.diff(bounds))
            signatures = np.zeros((len(texts), count), np.uint16)
            if len(filled):
                short = hashes.astype(np.uint32)
                for k in range(count):
                    least = np.minimum.reduceat(short * factors[k] + shifts[k], bounds[filled])
                    signatures[filled, k] = least * np.uint32(0x9E3779B1) >> np.uint32(16)
            sets = [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(start, len(texts)),
                pa.array([len(s) for s in sets], pa.int32()),
                pa.array(np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)),
                pa.array(np.array([mixed(s ^ np.uint64(0x5BD1E995)).sum(dtype=np.uint64) for s in sets],
                                  np.uint64).view(np.int64)),
                pa.array([s.tobytes() for s in signatures], pa.binary()),
            ], ["doc_id", "runs", "set_high", "set_low", "signature"])


def _run_sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, texts in slices(batch.column(1)):
            hashes, bounds = shingle_hashes(texts, words)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(start, len(texts)),
                pa.array([np.unique(hashes[a:b]).tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)],
                         pa.binary()),
            ], ["node", "runs"])


def _near(shared: np.ndarray, left: np.ndarray, right: np.ndarray, threshold: float) -> np.ndarray:
    """Whether sets of these sizes, with so many shared members, reach the threshold."""
    return shared >= threshold * (left + right - shared) - 1e-9


def _verified(batches: Iterator[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for left, right in zip(batch.column("left_runs"), batch.column("right_runs"), strict=True):
            a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (left, right))
            both = np.sort(np.concatenate([a, b]))
            shared = int(np.count_nonzero(both[1:] == both[:-1]))
            keep.append(bool(len(a)) and bool(_near(shared, len(a), len(b), threshold)))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")


@dataclass(frozen=True)
class Classes:
    """members: (doc_id, node) per row, where node stands for all copies of a run set; nodes: (node, class_id);
    sets: (node, runs) of every node that met another one."""

    members: DataFrame
    nodes: DataFrame
    sets: DataFrame


def _joined(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``nodes`` after links ``(a, b)`` between their classes."""
    return (nodes.join(connected(links), F.col("class_id") == F.col("id"), "left")
            .select("node", "signature", F.coalesce("root", "class_id").alias("class_id")))


def near_classes(docs: DataFrame, forest: Forest = Forest()) -> Classes:
    """Classes of documents that near-duplicate links join; see :func:`near_duplicates` for the rules."""
    sketches = checkpointed(_texts(docs).mapInArrow(lambda batches: _sketches(batches, forest), SKETCH))
    # Documents with the same run set are copies; one of them stands for all from here on.
    key = ["set_high", "set_low", "runs", F.expr("if(runs = 0, doc_id, null)").alias("alone")]
    copies = checkpointed(sketches.groupBy(*key).agg(F.min(F.struct("doc_id", "signature")).alias("first"))
                          .select("set_high", "set_low", "runs", "alone", F.col("first.doc_id").alias("node"),
                                  "first.signature"))
    members = sketches.select("doc_id", *key).alias("s").join(
        copies.alias("c"), F.expr("s.set_high = c.set_high and s.set_low = c.set_low and s.runs = c.runs "
                                  "and s.alone <=> c.alone")).select("s.doc_id", "c.node")
    nodes = copies.where("runs > 0").select("node", "signature", F.col("node").alias("class_id"))

    def below(nodes: DataFrame, length: int) -> DataFrame:
        """One row per node and tree, with the trie node that its prefix leads to."""
        prefix = F.expr(f"substring(signature, tree * {2 * forest.depth} + 1, {2 * length})")
        return (nodes.select("node", "class_id", "signature", F.explode(F.sequence(F.lit(0), F.lit(forest.trees - 1)))
                             .alias("tree")).select("node", "class_id", F.xxhash64("tree", prefix).alias("place")))

    lengths = forest.lengths()
    # Only texts that share a shortest prefix can ever be compared: their run sets are made once.
    placed = below(nodes, lengths[-1])
    shared = placed.groupBy("place").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    met = checkpointed(placed.join(shared.select("place"), "place", "left_semi").select("node").distinct())
    sets = checkpointed(_texts(docs).join(met, F.col("doc_id") == F.col("node"), "left_semi").select("doc_id", "text")
                        .mapInArrow(lambda batches: _run_sets(batches, forest.words), "node long, runs binary"))
    rounds = Rounds(docs.sparkSession)
    nodes = rounds.write(nodes.join(met, "node", "left_semi"))
    for length in lengths:
        placed = below(nodes, length)
        # One order holds at all places of a step, so texts that share many of them meet few leading texts.
        leading = (placed.groupBy("place").agg(F.min(F.struct(F.xxhash64("node", F.lit(length)), "node", "class_id")).alias("lead"),
                                               F.min("class_id").alias("low"), F.max("class_id").alias("high"))
                   .where("low < high").select("place", "lead"))
        pairs = (placed.join(leading, "place").where("class_id <> lead.class_id")
                 .select(F.col("lead.node").alias("a"), F.col("node").alias("b")).distinct())
        links = checkpointed(
            pairs.join(sets.select(F.col("node").alias("b"), F.col("runs").alias("right_runs")), "b")
            .join(sets.select(F.col("node").alias("a"), F.col("runs").alias("left_runs")), "a")
            .mapInArrow(lambda batches: _verified(batches, forest.threshold), "a long, b long"))
        if not links.isEmpty():
            of = nodes.select("node", "class_id")
            nodes = rounds.write(_joined(nodes, links.join(of.toDF("a", "class_a"), "a").join(of.toDF("b", "class_b"), "b")
                                         .select(F.col("class_a").alias("a"), F.col("class_b").alias("b"))))
    links = checkpointed(_remaining_links(below(nodes, lengths[-1]), sets, forest.threshold))
    if not links.isEmpty():
        nodes = rounds.write(_joined(nodes, links))
    # Different texts under one doc_id are one node, and always in one class.
    return Classes(members, nodes.select("node", "class_id").distinct(), sets)


def _compared(texts: pa.Table, threshold: float) -> tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray]:
    """Compares the texts of two blocks, or of one with itself.

    Returns the different texts, which of them are in the first and in the
    second block, and for each text of the first which of the second are near.
    """
    rows = zip(texts.column("side").to_pylist(), texts.column("node").to_pylist(), texts.column("runs").to_pylist(), strict=True)
    # Repeated rows of a document bring its run set more than once.
    texts = texts.take(pa.array(list({row: k for k, row in enumerate(rows)}.values()), pa.int64()))
    side, alone = texts.column("side").to_numpy(), texts.column("i")[0] == texts.column("j")[0]
    sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in texts.column("runs")]
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    _, columns, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # A run that one text alone has is shared with none.
    number = np.cumsum(counts > 1) - 1
    rows, common = np.repeat(np.arange(len(sets)), sizes), counts[columns] > 1
    rows, columns = rows[common], number[columns[common]]
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    first, second = np.flatnonzero(side == 0), np.flatnonzero(side == (0 if alone else 1))
    shared = np.zeros((len(first), len(second)), np.float32)
    width = 1024
    for low in range(0, int(columns[-1]) + 1 if len(columns) else 0, width):
        a, b = np.searchsorted(columns, [low, low + width])
        held = np.zeros((len(sets), width), np.float32)
        held[rows[a:b], columns[a:b] - low] = 1
        shared += held[first] @ held[second].T
    return texts, first, second, _near(shared, sizes[first][:, None], sizes[second][None, :], threshold)


def _class_links(texts: pa.Table, threshold: float) -> pa.Table:
    """The pairs of classes that near texts of two blocks join, each once."""
    texts, first, second, near = _compared(texts, threshold)
    classes = texts.column("class_id").to_numpy()
    left, right = np.nonzero(near & (classes[first][:, None] != classes[second][None, :]))
    pairs = np.unique(np.sort(np.stack([classes[first[left]], classes[second[right]]], 1), axis=1), axis=0)
    return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})


def _remaining_links(placed: DataFrame, sets: DataFrame, threshold: float, block_runs: int = 2_000_000,
                     block_texts: int = 2_000) -> DataFrame:
    """Links (a, b) between classes, from all texts of different classes that share a place in ``placed``.

    ``placed`` has (node, class_id, place).  Places of two texts are left out:
    whichever of the two led there has been compared with the other.
    """
    placed = placed.distinct()
    alike = ["texts", "low", "high", "mark", "other_mark"]
    places = (placed.groupBy("place").agg(
        F.count("*").alias("texts"), F.min("class_id").alias("low"), F.max("class_id").alias("high"),
        F.bit_xor(F.xxhash64("node")).alias("mark"), F.bit_xor(F.xxhash64(F.lit(1), "node")).alias("other_mark"))
              .where("low < high and texts > 2")
              # Close texts are together in many trees; one place of the same texts is enough.
              .groupBy(*alike).agg(F.min("place").alias("place")).select("place"))
    sizes = sets.groupBy("node").agg(F.expr("sum(length(runs)) / 8").alias("size"))
    held = checkpointed(placed.join(places, "place").join(sizes, "node"))
    # Texts of one class need no comparison, so a class that fills blocks has its own, which only meet those of the rest.
    large = (held.groupBy("place", "class_id").agg(F.count("*").alias("texts"), F.sum("size").alias("size"))
             .where(f"texts >= {block_texts} or size >= {block_runs}")
             .groupBy("place").agg(F.max_by("class_id", "size").alias("large")))
    held = held.join(large, "place", "left").withColumn("apart", F.expr("class_id <=> large"))

    def blocks(which: str) -> Column:
        return F.expr(f"cast(ceil(greatest(sum(if({which}, size, 0)) / {block_runs}, count_if({which}) / {block_texts})) as int)")

    counts = held.groupBy("place").agg(blocks("not apart").alias("rest"), blocks("apart").alias("own_blocks"))
    dealt = (held.join(counts, "place")
             .withColumn("own", F.expr("cast(if(apart, rest + pmod(xxhash64(node), own_blocks), pmod(xxhash64(node), rest)) as int)"))
             .select("place", "class_id", "node", "own",
                     F.explode(F.expr("sequence(0, if(apart, rest, rest + own_blocks) - 1)")).alias("other"))
             .select("place", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                     F.expr("if(own <= other, 0, 1)").alias("side"), "class_id", "node").join(sets, "node"))
    return dealt.groupBy("place", "i", "j").applyInArrow(lambda t: _class_links(t, threshold), "a long, b long").distinct()


def _count_links(texts: pa.Table, threshold: float) -> pa.Table:
    """How many texts of the other block (or of the same, in a block with itself) each text is near to."""
    texts, first, second, near = _compared(texts, threshold)
    nodes = texts.column("node").to_numpy()
    if texts.column("i")[0] == texts.column("j")[0]:
        np.fill_diagonal(near, False)
        return pa.table({"node": nodes[first], "links": near.sum(1).astype(np.int64)})
    return pa.table({"node": np.concatenate([nodes[first], nodes[second]]),
                     "links": np.concatenate([near.sum(1), near.sum(0)]).astype(np.int64)})


def count_links(classes: Classes, threshold: float, block_runs: int = 2_000_000, block_texts: int = 2_000) -> DataFrame:
    """(node, links): to how many other run sets of its class each one is near.

    A class is cut into blocks of bounded size, and each task counts between
    two of them, so no task holds a whole class and no pair becomes a row.
    """
    sized = classes.nodes.groupBy("class_id").agg(F.count("*").alias("texts")).where("texts > 1")
    held = classes.nodes.join(classes.sets, "node").join(sized, "class_id")
    blocks = held.groupBy("class_id").agg(F.expr(
        f"cast(ceil(greatest(sum(length(runs) / 8) / {block_runs}, count(*) / {block_texts})) as int)").alias("blocks"))
    dealt = (held.join(blocks, "class_id").withColumn("own", F.expr("cast(pmod(xxhash64(node), blocks) as int)"))
             .select("class_id", "node", "runs", "own", F.explode(F.expr("sequence(0, blocks - 1)")).alias("other"))
             .select("class_id", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                     F.expr("if(own <= other, 0, 1)").alias("side"), "node", "runs"))
    counted = dealt.groupBy("class_id", "i", "j").applyInArrow(lambda t: _count_links(t, threshold),
                                                              "node long, links long")
    return counted.groupBy("node").agg(F.sum("links").alias("links"))


def near_duplicates(docs: DataFrame, forest: Forest = Forest()) -> DataFrame:
    """Joins all documents whose word runs overlap by the threshold or more.

    ``docs`` needs ``doc_id`` and ``text``.  Returns one row per document:
    ``doc_id``; ``class_id``, the least id of all documents that links join to
    it; ``links``, to how many different run sets other than its own it is near;
    and ``copies``, how many documents have its run set.  Texts of fewer words
    than a run count as one run.  Null, empty and wordless texts are near to
    nothing.  Rows that share a doc_id count as one document with several texts.
    Rows without a doc_id come back with null in all other columns.
    """
    classes = near_classes(docs, forest)
    links = count_links(classes, forest.threshold)
    copies = classes.members.groupBy("node").agg(F.count("*").alias("copies"))
    known = copies.join(classes.nodes, "node", "left").join(links, "node", "left").select(
        "node", F.coalesce("class_id", "node").alias("class_id"), F.coalesce("links", F.lit(0)).alias("links"), "copies")
    found = classes.members.join(known, "node").select("doc_id", "class_id", "links", "copies")
    unnamed = docs.where("doc_id is null").selectExpr(
        "cast(null as long) doc_id", "cast(null as long) class_id", "cast(null as long) links", "cast(null as long) copies")
    return found.union(unnamed)


def drop_near_duplicates(docs: DataFrame, forest: Forest = Forest()) -> DataFrame:
    """``docs`` with one document of each class, the one with the least doc_id.

    Rows without a doc_id, and repeated rows of a document that stays, all stay.
    """
    classes = near_classes(docs, forest)
    gone = (classes.members.join(classes.nodes, "node", "left")
            .where("doc_id <> coalesce(class_id, node)").select(F.col("doc_id").alias("gone_id")).distinct())
    return docs.join(gone, docs["doc_id"] == gone["gone_id"], "left_anti")
