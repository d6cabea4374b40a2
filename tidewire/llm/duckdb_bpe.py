"""Byte-level BPE as a recursive query: encoding and decoding in DuckDB inside each task.

A row is a token: its word, its position and its id, at first one per byte.
Every turn of the recursion joins neighbours with the merge table and contracts,
in each word, the leftmost pair of the lowest rank; a word without such a pair
is done.  Decoding joins ids with their bytes and puts these together by an
ordered aggregation.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewire.llm.tokens import SPLIT_PATTERN, ByteLevelWords, encode_texts, place
from tidewire.llm.words import slices

ENCODE = """
WITH RECURSIVE token(word, pos, id, open) AS (
    SELECT word, pos, id, true FROM byte_rows
    UNION ALL
    (WITH neighbours AS (
        SELECT word, pos, id, lead(word) OVER w AS next_word, lead(pos) OVER w AS next_pos, lead(id) OVER w AS next_id
        FROM token WHERE open WINDOW w AS (ORDER BY pos)
    ), pairs AS (
        SELECT n.word, n.pos, n.id, n.next_pos, m.merged FROM neighbours n
        LEFT JOIN merges m ON m.pair = CASE WHEN n.word = n.next_word THEN n.id * 4294967296 + n.next_id END
    ), best AS (
        SELECT word, min(merged) AS merged, arg_min(pos, merged * 4294967296 + pos) AS pos,
               arg_min(next_pos, merged * 4294967296 + pos) AS gone
        FROM pairs GROUP BY word
    )
    SELECT p.word, p.pos, CASE WHEN p.pos = b.pos THEN b.merged ELSE p.id END, b.merged IS NOT NULL
    FROM pairs p JOIN best b ON p.word = b.word WHERE b.gone IS NULL OR p.pos <> b.gone)
)
SELECT word, id FROM token WHERE NOT open ORDER BY pos
"""

# Bytes stand as the characters of the same numbers, since one token may hold half a letter.
DECODE = """
SELECT text, string_agg(letters, '' ORDER BY pos) AS letters FROM token_rows JOIN vocabulary USING (id) GROUP BY text
"""


class RecursiveWords(ByteLevelWords):
    """Byte-level BPE by the ranks of a ``.tiktoken`` file, merged in DuckDB.

    Up to ``keep`` words are remembered.  A word takes as many turns as it has
    merges; those of more than ``long_bytes`` bytes, which are not language, are
    therefore left to the tiktoken library.
    """

    def __init__(self, path: str, keep: int = 300_000, batch_bytes: int = 500_000, long_bytes: int = 500):
        import duckdb
        import regex

        super().__init__(path)
        self.keep, self.batch_bytes, self.long_bytes = keep, batch_bytes, long_bytes
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.known: dict[str, np.ndarray] = {}
        self.byte_ids = np.array([self.ranks[bytes([c])] for c in range(256)], np.int64)
        merges = [((self.ranks[t[:k]] << 32) + self.ranks[t[k:]], rank) for t, rank in self.ranks.items()
                  for k in range(1, len(t)) if t[:k] in self.ranks and t[k:] in self.ranks]
        pair, merged = (pa.array(c, pa.int64()) for c in zip(*merges, strict=True))
        self.db = duckdb.connect(config={"threads": 1})
        self._table("merges", pa.table({"pair": pair, "merged": merged}))
        self._table("vocabulary", pa.table({"id": pa.array(self.ranks.values(), pa.int64()),
                                            "letters": [t.decode("latin-1") for t in self.ranks]}))

    def _table(self, name: str, rows: pa.Table) -> None:
        self.db.register("given", rows)
        self.db.execute(f"CREATE TABLE {name} AS FROM given")
        self.db.unregister("given")

    def _ask(self, query: str, name: str, rows: pa.Table) -> pa.Table:
        self.db.register(name, rows)
        found = self.db.sql(query).to_arrow_table()
        self.db.unregister(name)
        return found

    def _merged(self, words: list[str]) -> list[np.ndarray]:
        """The ids of each word, from the recursive query."""
        held = [w.encode() for w in words]
        sizes = np.fromiter(map(len, held), np.int64, len(held))
        text = np.frombuffer(b"".join(held), np.uint8)
        found = self._ask(ENCODE, "byte_rows", pa.table({
            "word": np.repeat(np.arange(len(held)), sizes), "pos": np.arange(len(text)), "id": self.byte_ids[text]}))
        counts = np.bincount(found.column("word").to_numpy(), minlength=len(held))
        return np.split(found.column("id").to_numpy().astype(np.uint32), np.cumsum(counts)[:-1])

    def _ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the words one after another, and how many each has."""
        coded = pa.array(words, pa.large_string()).dictionary_encode()
        different = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > self.keep:
            self.known = {}
        known = self.known
        new = [w for w in different if w not in known]
        waiting, size = [], 0
        for word in itertools.chain(new, [None]):
            if word is not None and len(word) > self.long_bytes // 4 and len(word.encode()) > self.long_bytes:
                known[word] = np.array(self.encoding.encode_ordinary(word), np.uint32)
                continue
            if word is not None:
                waiting.append(word)
                size += len(word)
            if waiting and (word is None or size > self.batch_bytes):
                known.update(zip(waiting, self._merged(waiting), strict=True))
                waiting, size = [], 0
        encoded = [known[w] for w in different]
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
        return place(np.concatenate([np.zeros(0, np.uint32), *encoded]), lengths, coded.indices.to_numpy())

    def whole(self, text: str) -> np.ndarray:
        """The ids of one text."""
        return self._ids(self.split(text))[0]

    def texts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after another, and how many each text has."""
        words = [self.split(t) for t in texts]
        ids, lengths = self._ids(list(itertools.chain.from_iterable(words)))
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))
        return ids, np.diff(np.concatenate([[0], np.cumsum(lengths)])[ends], prepend=0)

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> list[bytes]:
        """The bytes of each run of ids between two bounds."""
        found = self._ask(DECODE, "token_rows", pa.table({
            "text": np.repeat(np.arange(len(bounds) - 1), np.diff(bounds)), "pos": np.arange(len(ids)),
            "id": ids.astype(np.int64)}))
        texts = [b""] * (len(bounds) - 1)
        for i, letters in zip(found.column("text").to_pylist(), found.column("letters").to_pylist(), strict=True):
            texts[i] = letters.encode("latin-1")
        return texts


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")


def encode_documents(docs: DataFrame, ranks_file: str) -> DataFrame:
    """(doc_id, ids) per row of ``docs``: the ids of its whole text, none for a null or empty one."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = RecursiveWords(ranks_file)
        for batch in batches:
            for start, texts in slices(batch.column("text")):
                ids, bounds = encode_texts(words, texts)
                lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(start, len(texts)), lists], ["doc_id", "ids"])

    return _texts(docs).mapInArrow(encode, "doc_id long, ids array<int>")


def decode_documents(tokens: DataFrame, ranks_file: str) -> DataFrame:
    """(doc_id, text) per row of (doc_id, ids); null ids give an empty text, and bytes that are not UTF-8 give U+FFFD."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = RecursiveWords(ranks_file)
        for batch in batches:
            lists = [np.array(x or [], np.int64) for x in batch.column("ids").to_pylist()]
            bounds = np.concatenate([[0], np.cumsum([len(x) for x in lists])]).astype(np.int64)
            texts = [t.decode(errors="replace") for t in words.decode(np.concatenate([[], *lists]), bounds)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return tokens.select(F.col("doc_id").cast("long").alias("doc_id"), "ids").mapInArrow(decode, "doc_id long, text string")


def round_trip_digests(docs: DataFrame, ranks_file: str) -> DataFrame:
    """Encodes each whole text and decodes its ids again, without moving either out of the task.

    Returns one row per row of ``docs``: ``doc_id``, ``n_tokens``, ``ids_sha256``
    (of the decimal ids joined by spaces) and ``decoded_sha256``.  Null text
    counts as empty.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = RecursiveWords(ranks_file)
        names = np.array([str(i) for i in range(len(words.token_bytes))], object)
        for batch in batches:
            for start, texts in slices(batch.column("text")):
                ids, bounds = encode_texts(words, texts)
                shown = [" ".join(names[ids[a:b]].tolist()).encode() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(start, len(texts)), pa.array(np.diff(bounds)),
                    pa.array([hashlib.sha256(x).hexdigest() for x in shown]),
                    pa.array([hashlib.sha256(x).hexdigest() for x in words.decode(ids, bounds)]),
                ], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return _texts(docs).mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
