"""Toxicity scores learned from confirmed toxic examples and unlabelled text alone.

No document is taken as confirmed clean.  The risk of a classifier on clean text
is estimated as its risk on unlabelled text less the share that toxic text has in
it, pi * risk(toxic as clean).  Where this estimate falls below zero the
classifier has begun to fit single examples, and the step goes back instead
(non-negative positive-unlabelled learning).  A few linear classifiers learn from
samples of their own, each in a task, and a score is the mean of theirs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewire.llm.words import slices, word_hashes

FEATURE_BITS = 20
STEMS = (4, 5, 6)


@dataclass(frozen=True)
class Training:
    """classifiers: how many to train; positives and unlabelled: most texts that each one learns from;
    features: how many word features it may use; steps, rate and decay of its descent."""

    classifiers: int = 3
    positives: int = 3_000
    unlabelled: int = 10_000
    features: int = 1_000
    steps: int = 300
    rate: float = 0.05
    decay: float = 1e-4


@dataclass(frozen=True)
class Classifier:
    """features: which word features count, ascending; weights: theirs, then that of the text's length and the bias."""

    features: np.ndarray
    weights: np.ndarray


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text number and feature of each word and of its beginnings, which inflected words share."""
    hashes, bounds, *stems = word_hashes(texts, STEMS)
    kinds = [hashes, *(s ^ np.uint64(0x9E3779B97F4A7C15 >> k) for k, s in enumerate(stems))]
    found = np.concatenate(kinds) >> np.uint64(64 - FEATURE_BITS)
    return np.tile(np.repeat(np.arange(len(texts)), np.diff(bounds)), len(kinds)), found.astype(np.int64)


def _wanted(texts: pa.Array, wanted: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For one run of texts after another: its start, text number and feature of all ``wanted`` (a mask) ones, once per
    text, and the length of each text."""
    for start, some in slices(texts, 2 << 20):
        rows, found = _features(some)
        known = wanted[found]
        # Sorting brings equal pairs together; np.unique hashes them first, which takes several times as long.
        pairs = np.sort(rows[known] << FEATURE_BITS | found[known])
        pairs = pairs[np.diff(pairs, prepend=-1) > 0]
        yield start, pairs >> FEATURE_BITS, pairs & ((1 << FEATURE_BITS) - 1), _length(rows, len(some))


def _length(rows: np.ndarray, texts: int) -> np.ndarray:
    """How long each text is, from the text number of each feature: long texts hold any word sooner by chance."""
    return np.log1p(np.bincount(rows, minlength=texts) / 1000)


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -40, 40)))


def _mask(features: np.ndarray | None) -> np.ndarray:
    """Which features are in ``features``; all, if it is None."""
    mask = np.full(1 << FEATURE_BITS, features is None)
    if features is not None:
        mask[features] = True
    return mask


def _counts(batches: Iterator[pa.RecordBatch], features: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """In how many of a task's texts each feature is, and under the feature -1 how many texts there are."""
    counts, wanted, texts = np.zeros(1 << FEATURE_BITS, np.int64), _mask(features), 0
    for batch in batches:
        texts += len(batch)
        for _, _, found, _ in _wanted(batch.column("text"), wanted):
            counts += np.bincount(found, minlength=len(counts))
    seen = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(np.append(seen, -1)), pa.array(np.append(counts[seen], texts))], ["feature", "texts"])


def feature_counts(texts: DataFrame, features: np.ndarray | None = None, least: int = 1) -> tuple[np.ndarray, int]:
    """In how many rows of ``texts`` each feature is, 0 if in under ``least``; and the number of rows.

    Counts over all rows are summed by Spark; there are as many as features, at most.
    """
    found = (texts.select("text").mapInArrow(lambda batches: _counts(batches, features), "feature long, texts long")
             .groupBy("feature").agg(F.sum("texts").alias("texts")).where(f"texts >= {least} or feature < 0").toPandas())
    counts = np.zeros((1 << FEATURE_BITS) + 1, np.int64)
    counts[found["feature"].to_numpy(np.int64)] = found["texts"].to_numpy(np.int64)
    return counts[:-1], int(counts[-1])


def choose_features(held: np.ndarray, known: int, shared: np.ndarray, unknown: int, most: int) -> np.ndarray:
    """Features that the ``known`` toxic texts have more often than chance explains, the clearest first, in ascending order.

    ``held`` and ``shared`` count the toxic and the unlabelled texts with each feature.
    """
    share = (shared + 1) / (unknown + 1)
    excess = np.where(held > 2, (held / max(1, known) - share) / np.sqrt(share * (1.001 - share) / max(1, known)), 0)
    features = np.sort(np.argsort(-excess, kind="stable")[:most])
    return features[excess[features] > 3]


def _samples(batches: Iterator[pa.RecordBatch], features: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Texts as what a classifier sees of them: their length, and the places of their features in ``features``."""
    wanted = _mask(features)
    for batch in batches:
        for start, rows, found, lengths in _wanted(batch.column("text"), wanted):
            places = np.searchsorted(features, found).astype(np.int32)
            bounds = np.searchsorted(rows, np.arange(len(lengths) + 1))
            part = batch.slice(start, len(lengths))
            yield pa.RecordBatch.from_arrays(
                [part.column("part"), part.column("own_id"), part.column("toxic"), pa.array(lengths),
                 pa.array([places[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.binary())],
                ["part", "own_id", "toxic", "length", "places"])


def train_classifier(places: list[np.ndarray], lengths: np.ndarray, toxic: np.ndarray, count: int, prior: float,
                     how: Training) -> np.ndarray:
    """Weights of one linear classifier from confirmed toxic texts and unlabelled ones (``toxic`` false).

    Texts come as the places of their features among ``count`` chosen ones.
    The last weights are those of the text's length and the bias.
    """
    known, unknown = max(1, int(toxic.sum())), max(1, int((~toxic).sum()))
    matrix = np.zeros((len(places), count + 2), np.float32)
    matrix[np.repeat(np.arange(len(places)), list(map(len, places))), np.concatenate([np.zeros(0, np.int64), *places]).astype(np.int64)] = 1
    matrix[:, -2] = lengths
    matrix[:, -1] = 1
    positive, unlabelled = matrix[toxic], matrix[~toxic]
    weights = np.zeros(count + 2, np.float32)
    speed, scale = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, how.steps + 1):
        on_positive, on_unlabelled = positive @ weights, unlabelled @ weights
        clean_risk = np.logaddexp(0, on_unlabelled).sum() / unknown - prior * np.logaddexp(0, on_positive).sum() / known
        as_toxic = -prior * _sigmoid(-on_positive) / known
        less_clean = -prior * _sigmoid(on_positive) / known
        clean = _sigmoid(on_unlabelled) / unknown
        if clean_risk >= 0:
            slope = positive.T @ (as_toxic + less_clean) + unlabelled.T @ clean
        else:
            slope = -(positive.T @ less_clean + unlabelled.T @ clean)
        slope += how.decay * weights
        speed = 0.9 * speed + 0.1 * slope
        scale = 0.99 * scale + 0.01 * slope * slope
        weights -= (how.rate * (speed / (1 - 0.9**step)) / (np.sqrt(scale / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return weights


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for testing: a fifth of all, by the CRC-32 of the id as text."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train_classifiers(docs: DataFrame, labels: DataFrame, how: Training = Training()) -> list[Classifier]:
    """Classifiers learned from ``labels`` (doc_id, toxic) outside the held-out fifth and from unlabelled ``docs``.

    The share of toxic text is that among the labelled documents.  Features are
    chosen by their counts over all unlabelled documents.  The descent runs on a
    sample, bounded by ``how``, since classifiers of this size gain nothing from
    more; texts come to it as their chosen features, so long ones take no more
    room.  Without any toxic example the list is empty.
    """
    labels = labels.where("doc_id is not null and toxic is not null").select("doc_id", "toxic")
    known = labels.where(~held_out(F.col("doc_id")))
    marks = known.agg(F.count("*").alias("rows"), F.sum(F.expr("int(toxic = 1)")).alias("toxic")).first()
    if not marks["toxic"]:
        return []
    learnable = docs.select(F.col("doc_id").cast("long").alias("own_id"), "text").where("own_id is not null")
    learnable = learnable.where(~held_out(F.col("own_id")))
    rows = max(1, learnable.count())
    parts = F.explode(F.sequence(F.lit(0), F.lit(how.classifiers - 1))).alias("part")

    def drawn(rows: DataFrame, most: int, count: int) -> DataFrame:
        """For each classifier its own sample of about ``most`` of the ``count`` rows, or all of them."""
        return rows.select("own_id", *rows.columns[1:], parts).where(
            f"pmod(xxhash64(own_id, part), 1000000) < {1e6 * most / count}")

    ids = drawn(known.where("toxic = 1").select(F.col("doc_id").cast("long").alias("own_id")).distinct(), how.positives, marks["toxic"])
    # The sample's size is bounded by ``how``, so its ids can go to every task.
    toxic = learnable.join(F.broadcast(ids), "own_id").select("part", "own_id", "text", F.lit(True).alias("toxic"))
    unlabelled = drawn(learnable, how.unlabelled, rows).select("part", "own_id", "text", F.lit(False).alias("toxic"))
    prior = marks["toxic"] / marks["rows"]
    held, known_texts = feature_counts(learnable.join(F.broadcast(ids.select("own_id").distinct()), "own_id"), least=3)
    shared, unknown_texts = feature_counts(learnable, np.flatnonzero(held))
    features = choose_features(held, known_texts, shared, unknown_texts, how.features)

    def train(group: pa.Table) -> pa.Table:
        # Rows arrive in any order, and sums of floats depend on it: one order gives the same scores in every run.
        group = group.sort_by([(c, "ascending") for c in ("toxic", "own_id", "length", "places")])
        weights = train_classifier([np.frombuffer(x, np.int32) for x in group.column("places").to_pylist()],
                                   group.column("length").to_numpy(), group.column("toxic").to_numpy(), len(features), prior, how)
        return pa.table({"part": group.column("part")[:1].cast(pa.int32()), "weights": pa.array([weights], pa.list_(pa.float32()))})

    samples = toxic.unionByName(unlabelled).mapInArrow(
        lambda batches: _samples(batches, features), "part int, own_id long, toxic boolean, length double, places binary")
    trained = samples.groupBy("part").applyInArrow(train, "part int, weights array<float>").orderBy("part")
    return [Classifier(features, np.array(r["weights"], np.float32)) for r in trained.collect()]


def _text_scores(classifiers: list[Classifier]) -> Callable[[pa.Array], Iterator[np.ndarray]]:
    """A function that gives the scores of an array of texts, one run of texts after another."""
    table = np.zeros((1 << FEATURE_BITS, max(1, len(classifiers))), np.float32)
    for k, c in enumerate(classifiers):
        table[c.features, k] = c.weights[:-2]
    by_length, bias = (np.array([c.weights[i] for c in classifiers]) for i in (-2, -1))
    known = table.any(axis=1)

    def score(texts: pa.Array) -> Iterator[np.ndarray]:
        if not classifiers:
            yield np.zeros(len(texts))
            return
        for _, rows, found, length in _wanted(texts, known):
            sums = np.stack([np.bincount(rows, table[found, k], len(length)) for k in range(len(classifiers))], 1)
            yield _sigmoid(sums + length[:, None] * by_length + bias).mean(axis=1)

    return score


def toxicity_scores(docs: DataFrame, classifiers: list[Classifier]) -> DataFrame:
    """(doc_id, score) per row of ``docs``: from 0 to 1, higher where its whole text is likelier toxic.

    Null and empty texts have the score of a text without any known feature.
    Without classifiers all scores are 0.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scored = _text_scores(classifiers)
        for batch in batches:
            scores = np.concatenate([np.zeros(0), *scored(batch.column("text"))])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(score, "doc_id long, score double")


def classified(docs: DataFrame, labels: DataFrame, how: Training = Training()) -> DataFrame:
    """Trains on ``docs`` and ``labels`` and scores every document: doc_id, held_out, score, predicted."""
    return toxicity_scores(docs, train_classifiers(docs, labels, how)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", F.expr("int(score >= 0.5)").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame, how: Training = Training()) -> DataFrame:
    """``docs`` without the rows whose own text is predicted toxic, with a doc_id or without."""
    classifiers = train_classifiers(docs, labels, how)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scored = _text_scores(classifiers)
        for batch in batches:
            scores = np.concatenate([np.zeros(0), *scored(batch.column("text"))])
            yield batch.filter(pa.array(scores < 0.5))

    return docs.mapInArrow(keep, docs.schema)
