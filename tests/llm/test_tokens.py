"""Encoding, decoding, token files and token counts against the tokenizer libraries."""

import hashlib
import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import ODD_TEXTS, documents
from tidewire.llm import duckdb_bpe, jobs, token_counts, token_files, tokens


@pytest.fixture(scope="module")
def byte_level():
    return duckdb_bpe.RecursiveWords(jobs.tokenizer_file(jobs.BYTE_RANKS))


@pytest.fixture(scope="module")
def word_level():
    return tokens.WordEndWords(jobs.tokenizer_file(jobs.WORD_TOKENIZER))


def library(name: str):
    from tokenizers import Tokenizer

    found = Tokenizer.from_file(os.path.join(tokens.tokenizer_folder(), name))
    found.encode_special_tokens = True
    return lambda text: found.encode(text or "", add_special_tokens=False).ids


def encoded(words, texts: list) -> list[list[int]]:
    import pyarrow as pa

    ids, bounds = tokens.encode_texts(words, pa.array(texts, pa.string()))
    return [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])]


def test_recursive_merges_equal_the_library(byte_level):
    expected = [byte_level.encoding.encode_ordinary(t or "") for t in ODD_TEXTS]
    assert encoded(byte_level, ODD_TEXTS) == expected
    assert expected == [library("byte_bpe_50k.json")(t) for t in ODD_TEXTS]


TEXT = st.lists(st.text(st.sampled_from(" \n\t  'sSmaZéßİ漢1٣!​\x00"), max_size=25) | st.text(max_size=12), max_size=6)


@settings(max_examples=150, deadline=None)
@given(TEXT)
def test_any_text_encodes_and_decodes(byte_level, texts):
    found = encoded(byte_level, texts)
    assert found == [byte_level.encoding.encode_ordinary(t) for t in texts]
    bounds = np.cumsum([0, *map(len, found)])
    assert byte_level.decode(np.array(sum(found, []), np.int64), bounds) == [t.encode() for t in texts]


@settings(max_examples=300, deadline=None)
@given(TEXT)
def test_any_text_encodes_by_word_ends(word_level, texts):
    whole = library_of_words()
    assert encoded(word_level, texts) == [whole(t) for t in texts]


def library_of_words(known=[]):
    known or known.append(library(jobs.WORD_TOKENIZER))
    return known[0]


def test_word_end_encoding_of_odd_texts(word_level):
    assert encoded(word_level, ODD_TEXTS) == [library_of_words()(t) for t in ODD_TEXTS]


LATIN = st.lists(st.text(st.sampled_from("'sStTmMdDrRvVeElL \n\r!.1×÷ÉéßÿK̇"), max_size=25), max_size=6)


@settings(max_examples=300, deadline=None)
@given(LATIN)
def test_latin_texts_with_few_words_remembered(texts):
    words, whole = few_words(), library_of_words()
    assert encoded(words, texts) == [whole(t) for t in texts]


def few_words(made=[]):
    made or made.append(tokens.WordEndWords(jobs.tokenizer_file(jobs.WORD_TOKENIZER), keep=5))
    return made[0]


def test_latin_words_without_white_space():
    import pyarrow as pa

    runs, kinds, bounds = tokens.latin_words(pa.array(["We'll x''s, 12", "", "É×3 'Sound"], pa.large_string()))
    found = [[r for r, k in zip(runs.to_pylist()[a:b], kinds[a:b]) if k != tokens.WHITE] for a, b in zip(bounds, bounds[1:])]
    assert found == [["We", "'ll", "x", "''", "s", ",", "1", "2"], [], ["É×3", "'S", "ound"]]


def test_tasks_of_one_worker_remember_words_together(monkeypatch):
    import pyarrow as pa

    made, make = [], tokens.WordEndWords.__init__
    monkeypatch.setattr(tokens.WordEndWords, "__init__", lambda self, path: made.append(path) or make(self, path))
    tokens.word_end_words.cache_clear()
    batch = pa.RecordBatch.from_pydict({"doc_id": [1], "text": ["one text"]})
    path = jobs.tokenizer_file(jobs.WORD_TOKENIZER)
    first, second = (list(token_files._tokens(iter([batch]), path, 1)) for _ in range(2))
    assert first == second and made == [path]


def test_digests_of_documents(spark, sf0001, byte_level):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    found = {r.doc_id: tuple(r)[1:] for r in jobs.document_bpe_digests(spark, sf0001).collect()}
    expected = {}
    for row in docs.collect():
        ids = byte_level.encoding.encode_ordinary(row.text or "")
        expected[row.doc_id] = (len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(),
                                hashlib.sha256((row.text or "").encode()).hexdigest())
    assert found == expected


def test_ids_and_texts_as_tables(spark):
    docs = documents(spark, [*enumerate(ODD_TEXTS), (None, "no id"), (4, "a"), (4, "a")])
    path = jobs.tokenizer_file(jobs.BYTE_RANKS)
    back = duckdb_bpe.decode_documents(duckdb_bpe.encode_documents(docs, path), path)
    order = lambda rows: sorted((r.doc_id is None, r.doc_id or 0, r.text or "") for r in rows)
    assert order(back.collect()) == order(docs.collect())
    assert duckdb_bpe.encode_documents(docs.limit(0), path).isEmpty()


def test_token_files_round_trip(spark, tmp_path):
    rows = [(9, "same"), *((i * 7 % 31, t) for i, t in enumerate(ODD_TEXTS)), (None, "no id"), (9, "same")]
    path = str(tmp_path / "files")
    token_files.write_token_files(documents(spark, rows), path, jobs.tokenizer_file(jobs.WORD_TOKENIZER))
    found = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r.start)
    whole = library_of_words()
    assert [-1 if r.doc_id is None else r.doc_id for r in found] == sorted(-1 if i is None else i for i, _ in rows)
    assert [r.start for r in found] == np.cumsum([0, *(r.n_tokens for r in found)])[:-1].tolist()
    key = lambda doc_id, ids: (-1 if doc_id is None else doc_id, list(ids))
    assert sorted(key(r.doc_id, r.ids) for r in found) == sorted(key(i, [*whole(t), 1]) for i, t in rows)


def test_token_files_of_no_documents(spark, tmp_path):
    path = str(tmp_path / "files")
    token_files.write_token_files(documents(spark, []), path, jobs.tokenizer_file(jobs.WORD_TOKENIZER))
    assert token_files.read_token_files(spark, path, digest=True).isEmpty()


def test_token_file_digests(spark, sf0001):
    whole, start = library_of_words(), 0
    found = {r.doc_id: tuple(r)[1:] for r in jobs.document_token_files(spark, sf0001).select(
        "doc_id", "start", "n_tokens", "ids_crc32").collect()}
    for row in spark.read.parquet(f"{sf0001}/documents.parquet").orderBy("doc_id").collect():
        ids = np.array([*whole(row.text), 1], "<u4")
        assert found.pop(row.doc_id) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert not found


def test_ranks_in_whole_bytes():
    ranks = np.array([0, 255, 256, 65_535, 65_536, 2**24 - 1, 2**24, 2**32 - 1, 7], np.uint32)
    control, data = token_files.to_bytes(ranks)
    assert len(control) == 3 and len(data) == 1 + 1 + 2 + 2 + 3 + 3 + 4 + 4 + 1
    assert token_files.from_bytes(control, data, np.array([9])).tolist() == ranks.tolist()


@pytest.mark.parametrize("rule", token_counts.RULES)
def test_tokens_of_sections(spark, byte_level, rule):
    texts = [*ODD_TEXTS, "one\ntwo\n\n\n\nthree  \n  four", "\n\n\n x"]
    docs = documents(spark, list(enumerate(texts))).withColumnRenamed("high", "title")
    found = token_counts.section_token_counts(docs, jobs.tokenizer_file(jobs.BYTE_RANKS), ("title", "text"), rule=rule)
    counts = {(r.doc_id, r.field, r.section): (r.start_char, r.n_chars, r.n_tokens) for r in found.collect()}
    for doc_id, text in enumerate(texts):
        sections = [("title", 0, "?\n"), *(("text", k, s + "\n") for k, s in enumerate((text or "").split("\n")))]
        owner = np.repeat(np.arange(len(sections)), [len(s.encode()) for *_, s in sections])
        tokens_of, at = np.zeros(len(sections), int), 0
        for i in byte_level.encoding.encode_ordinary("".join(s for *_, s in sections)):
            held = owner[at:at + byte_level.token_bytes[i]]
            tokens_of[{"first": held[0], "last": held[-1], "most": np.bincount(held).argmax()}[rule]] += 1
            at += byte_level.token_bytes[i]
        start = 0
        for (field, k, s), n in zip(sections, tokens_of):
            assert counts.pop((doc_id, field, k)) == (start, len(s), n)
            start += len(s)
    assert not counts


def test_sections_of_repeated_rows_and_rows_without_id(spark, byte_level):
    docs, ranks = documents(spark, [(1, "one\ntwo"), (1, "one\ntwo"), (None, "one\ntwo")]), jobs.tokenizer_file(jobs.BYTE_RANKS)
    found = [tuple(r) for r in token_counts.section_token_counts(docs, ranks).collect()]
    one, two = (len(byte_level.encoding.encode_ordinary(text)) for text in ("one\n", "two\n"))
    rows = [("text", 0, 0, 4, one), ("text", 1, 4, 4, two)]
    assert sorted(found, key=str) == sorted([(i, *r) for i in (1, 1, None) for r in rows], key=str)
    assert token_counts.section_token_counts(docs.limit(0), ranks).isEmpty()


def test_section_rules_are_checked(spark):
    for wrong in ({"rule": "none"}, {"border": ""}):
        with pytest.raises(ValueError):
            token_counts.section_token_counts(documents(spark, []), "unused", **wrong)
