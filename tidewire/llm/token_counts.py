"""Token counts of fields and sections, from one encoding of the whole document.

Encoding the parts of a document one by one gives other counts than the whole
has, since tokens cross their borders.  So the whole is encoded once, each token
is mapped back to the characters it stands for, and these spans are joined with
the spans of the sections.  A token on a border goes to one section by a rule.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewire.llm.tokens import ByteLevelWords, encode_texts
from tidewire.llm.words import slices

RULES = ("first", "last", "most")


def _owners(begins: np.ndarray, ends: np.ndarray, borders: np.ndarray, rule: str) -> np.ndarray:
    """The section of each token; ``borders`` are the section starts in ascending order."""
    first = np.searchsorted(borders, begins, side="right") - 1
    if rule == "first":
        return first
    last = np.searchsorted(borders, np.maximum(ends - 1, begins), side="right") - 1
    if rule == "last":
        return last
    owner, most = first.copy(), np.zeros(len(first), np.int64)
    for step in range(int((last - first).max()) + 1 if len(first) else 0):
        section = np.minimum(first + step, last)
        limits = np.append(borders, np.iinfo(np.int64).max)
        share = np.minimum(ends, limits[section + 1]) - np.maximum(begins, limits[section])
        owner, most = np.where(share > most, section, owner), np.maximum(most, share)
    return owner


def section_token_counts(docs: DataFrame, ranks_file: str, fields: tuple[str, ...] = ("text",), border: str = "\n",
                         rule: str = "first") -> DataFrame:
    """Counts the tokens of each section of each document.

    The document is its ``fields``, each followed by ``border``, as one text.  A
    field's sections end behind each ``border`` in it.  ``rule`` says which
    section gets a token that reaches into several: the ``first`` or ``last`` of
    them, or the one with ``most`` of its bytes, the first of equals.

    Returns ``doc_id, field, section`` (from 0 in each field), ``start_char`` in
    the whole document, ``n_chars`` and ``n_tokens``; the counts of a document
    add up to the tokens of the whole.  Null fields count as empty; repeated
    rows are counted repeatedly.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {', '.join(RULES)}")
    if not border:
        raise ValueError("border must not be empty")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = ByteLevelWords(ranks_file)
        for batch in batches:
            for start, texts in slices(batch.column("whole")):
                ids, bounds = encode_texts(words, texts)
                ends = np.cumsum(words.token_bytes[ids])
                begins = ends - words.token_bytes[ids]
                # All texts of the slice lie one after another, so one join serves them all.
                split = pc.split_pattern(texts.cast(pa.large_string()), border)
                pieces = split.flatten()
                text_of = np.repeat(np.arange(len(texts)), np.diff(split.offsets.to_numpy()))
                sizes = pc.binary_length(pieces).to_numpy() + len(border.encode())
                chars = pc.utf8_length(pieces).to_numpy() + len(border)
                # Each whole text ends with a border, behind which split_pattern sees one more, empty piece.
                real = np.append(text_of[1:] == text_of[:-1], False)
                text_of, sizes, chars = text_of[real], sizes[real], chars[real]
                counts = np.bincount(_owners(begins, ends, np.cumsum(sizes) - sizes, rule), minlength=len(sizes))
                first = np.searchsorted(text_of, np.arange(len(texts)))
                before = np.cumsum(chars) - chars
                lengths = np.array(batch.column("pieces").slice(start, len(texts)).to_pylist(), np.int64)
                field = np.repeat(np.tile(np.arange(len(fields)), len(texts)), lengths.reshape(-1))
                section = np.arange(len(field)) - np.repeat(np.cumsum(lengths) - lengths.reshape(-1), lengths.reshape(-1))
                doc_ids = batch.column("doc_id").slice(start, len(texts)).take(pa.array(text_of))
                yield pa.RecordBatch.from_arrays(
                    [doc_ids, pa.array(fields).take(pa.array(field)), pa.array(section), pa.array(before - before[first][text_of]),
                     pa.array(chars), pa.array(counts)], ["doc_id", "field", "section", "start_char", "n_chars", "n_tokens"])

    held = [F.concat(F.coalesce(F.col(f).cast("string"), F.lit("")), F.lit(border)) for f in fields]
    pieces = F.array(*[F.size(F.split(h, f"\\Q{border}\\E")).cast("long") - 1 for h in held])
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.concat(*held).alias("whole"),
                       pieces.alias("pieces")).mapInArrow(
        count, "doc_id long, field string, section long, start_char long, n_chars long, n_tokens long")
