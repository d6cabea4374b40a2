"""Exact, near and line duplicates against brute force over all pairs."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.samples import ODD_TEXTS, documents
from tidewire.llm import cuckoo, exact_duplicates, jobs, line_duplicates, near_duplicates
from tidewire.llm.graph import connected


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def same_text_groups(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    keep = {t: max((i for i in ids if i is not None), default=None) for t, ids in groups.items()}
    return sorted((repr(i), repr(keep[t or ""]), len(groups[t or ""]), i == keep[t or ""], digest(t or "")) for i, t in rows)


def comparable(found) -> list[tuple]:
    return sorted((repr(r.doc_id), repr(r.keep_id), *r[2:]) for r in found.collect())


REPEATED = [*enumerate(ODD_TEXTS), (40, None), (41, "a"), (41, "a"), (None, "a"), (None, "no id"), (None, "no id"), (4, "other"),
            (42, "ab cd " * 9000), (43, "ab cd " * 8999 + "ab ce ")]


@pytest.mark.parametrize("chunk_bytes", [7, 1 << 16])
def test_exact_groups(spark, chunk_bytes):
    docs = documents(spark, REPEATED)
    found = exact_duplicates.exact_duplicates(docs, chunk_bytes)
    assert found.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert comparable(found) == same_text_groups(REPEATED)


def test_equal_fingerprints_of_different_texts(spark):
    rows = [(1, "same"), (2, "same"), (3, "mesa"), (4, "mesa"), (5, "seam")]
    docs = documents(spark, rows)
    prints = exact_duplicates.fingerprints(docs).withColumns({"high": F.lit(1), "low": F.lit(1)})
    found = exact_duplicates.compared(docs, prints, 3)
    assert comparable(found) == same_text_groups(rows)


def test_fingerprints_do_not_depend_on_chunks(spark):
    docs = documents(spark, list(enumerate(ODD_TEXTS)))
    prints = [sorted(exact_duplicates.fingerprints(docs, size).collect()) for size in (5, 64, 1 << 20)]
    assert prints[0] == prints[1] == prints[2]


def test_dropping_exact_duplicates(spark):
    docs = documents(spark, REPEATED)
    left = exact_duplicates.drop_exact_duplicates(docs)
    assert left.columns == docs.columns
    groups = defaultdict(set)
    for doc_id, text in REPEATED:
        groups[text or ""].add(-1 if doc_id is None else doc_id)
    assert {(-1 if r.doc_id is None else r.doc_id, r.text or "") for r in left.collect()} == {
        (max(ids), t) for t, ids in groups.items()}
    assert exact_duplicates.drop_exact_duplicates(docs.limit(0)).isEmpty()


def words_of(text: str) -> list[str]:
    return text.lower().split()


def near_groups(texts: dict[int, str], size: int = 5, threshold: float = 0.8) -> dict[int, tuple]:
    """Class, links and copies of each document by comparing all pairs."""
    runs = {i: frozenset(tuple(w[k:k + size]) for k in range(max(1, len(w) - size + 1))) if (w := words_of(t)) else None
            for i, t in texts.items()}
    copies = defaultdict(list)
    for i, r in runs.items():
        copies[i if r is None else r].append(i)
    sets = [r for r in copies if isinstance(r, frozenset)]
    near = {r: {s for s in sets if s != r and len(r & s) >= threshold * len(r | s)} for r in sets}
    root = {}
    for r in sets:
        if r not in root:
            group, waiting = {r}, [r]
            while waiting:
                new = near[waiting.pop()] - group
                group |= new
                waiting += new
            root |= dict.fromkeys(group, min(i for s in group for i in copies[s]))
    return {i: (i, 0, 1) if r is None else (root[r], len(near[r]), len(copies[r])) for i, r in runs.items()}


def invented(seed: int) -> dict[int, str]:
    """Texts of random words with copies of all degrees of change, in chains too."""
    rng = random.Random(seed)
    word = lambda: "w" + str(rng.randrange(3000))
    texts = {}
    for base in range(40):
        text = [word() for _ in range(rng.choice([1, 3, 5, 40, 120, 300]))]
        for _ in range(rng.choice([1, 1, 2, 12])):
            texts[len(texts) * 3 + 1] = " ".join(text)
            for _ in range(rng.randrange(3) * len(text) // 100):
                text[rng.randrange(len(text))] = word()
    return texts


def test_near_classes_equal_all_pairs(spark):
    texts = invented(5) | {5000: "", 5003: " \n", 5006: "... !!!", 5009: None}
    found = near_duplicates.near_duplicates(documents(spark, list(texts.items())))
    expected = near_groups({i: (t or "").replace("...", "").replace("!!!", "") for i, t in texts.items()})
    assert {r.doc_id: (r.class_id, r.links, r.copies) for r in found.collect()} == expected


def of_one_vocabulary(pairs: int, others: int) -> dict[int, str]:
    """Texts that each hold 247 of 300 words, alike by about 0.7; the first ``pairs`` have a copy alike by 0.85."""
    rng = random.Random(1)
    texts = []
    for k in range(pairs + others):
        words = rng.sample([f"w{i}" for i in range(300)], 300)
        texts += [words[:247]] + ([words[20:267]] if k < pairs else [])
    return {i: " ".join(t) for i, t in enumerate(texts)}


def test_near_pair_among_many_alike(spark):
    texts = of_one_vocabulary(1, 400)
    # Short prefixes leave hundreds of texts below one trie node.
    forest = near_duplicates.Forest(words=1, trees=4, depth=2, recall=0.98)
    found = near_duplicates.near_duplicates(documents(spark, list(texts.items())), forest)
    assert {r.doc_id: r.class_id for r in found.collect()} == {i: i for i in texts} | {1: 0}


@pytest.mark.parametrize("block_texts", [3, 2000])
def test_remaining_links_are_those_of_all_pairs(spark, block_texts):
    docs = documents(spark, list(of_one_vocabulary(4, 12).items()))
    sets = docs.select("doc_id", "text").mapInArrow(lambda b: near_duplicates._run_sets(b, 1), "node long, runs binary")
    # The texts from 8 on are one class, which fills several of the small blocks.
    placed = docs.selectExpr("doc_id as node", "if(doc_id < 8, doc_id, 8) as class_id", "explode(array(1L, 2L)) as place")
    found = near_duplicates._remaining_links(placed, sets, 0.8, block_texts=block_texts)
    assert sorted(tuple(r) for r in found.collect()) == [(0, 1), (2, 3), (4, 5), (6, 7)]


def test_links_do_not_depend_on_blocks(spark):
    docs = documents(spark, list(invented(8).items()))
    classes = near_duplicates.near_classes(docs)
    whole, cut = (near_duplicates.count_links(classes, 0.8, block_texts=n).collect() for n in (2000, 3))
    assert sorted(whole) == sorted(cut)


def test_near_duplicates_of_odd_rows(spark):
    text = " ".join(map(str, range(60)))
    docs = documents(spark, [(3, text), (3, text), (5, text + " more"), (5, "quite another text"), (None, text), (9, None)])
    found = sorted(tuple(r) for r in near_duplicates.near_duplicates(docs).where("doc_id is not null").collect())
    assert [r[:2] for r in found] == [(3, 3), (3, 3), (5, 3), (5, 3), (9, 9)]
    assert found[0][2] == 1
    left = near_duplicates.drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(str(r.doc_id) for r in left.collect()) == ["3", "3", "9", "None"]
    assert near_duplicates.near_duplicates(docs.limit(0)).isEmpty()


def test_near_classes_of_the_corpus(spark, sf001):
    texts = {r.doc_id: "".join(c if c.isalnum() or ord(c) > 127 else " " for c in r.text or "")
             for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    found = {r.doc_id: (r.class_id, r.links, r.copies) for r in jobs.document_near_copies(spark, sf001).collect()}
    expected = near_groups(texts)
    assert found.keys() == expected.keys()
    missed = [i for i in expected if found[i] != expected[i]]
    # The forest finds pairs right at the threshold with a probability just below one.
    assert len(missed) <= 0.01 * len(expected)


def test_long_chains_join(spark):
    ids = list(range(200))
    random.Random(2).shuffle(ids)
    links = spark.createDataFrame([*zip(ids, ids[1:]), (500, 501), (501, 501)], "a long, b long")
    assert {tuple(r) for r in connected(links).collect()} == {*((i, 0) for i in range(1, 200)), (501, 500)}


def line_key(line: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\f\r"))


def without_shared_lines(texts: dict[int, str]) -> dict[int, tuple]:
    holders = defaultdict(set)
    for i, t in texts.items():
        for line in (t or "").split("\n"):
            holders[line_key(line)].add(i)
    kept = {}
    for i, t in texts.items():
        lines = (t or "").split("\n")
        left = [x for x in lines if len(line_key(x)) < 10 or min(holders[line_key(x)]) == i]
        kept[i] = ("\n".join(left), len(lines), len(lines) - len(left))
    return kept


LINES = {1: "shared line one\nown text of the first\nshort", 2: " Shared LINE one\t\nshort\n\nshared line one", 3: None, 4: "",
         5: "ÄHNLICHE Zeile hier\nown text of the fifth", 6: "Ähnliche Zeile hier\nshared line one", 7: " shared line one\n",
         8: "ähnliche zeile hier\n漢字漢字漢字漢字漢字", 9: "漢字漢字漢字漢字漢字\n123456789\n1234567890", 10: "123456789\n1234567890 \r"}


def kept_lines(docs, index) -> dict[int, tuple]:
    return {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in line_duplicates.drop_shared_lines(docs, index).collect()}


def test_line_keys(spark):
    lines = [x for t in [*ODD_TEXTS, *LINES.values()] if t for x in t.split("\n")] + ["\x0b\fA Z\r", "ÀB", "\u212a K", "@[`{"]
    found = documents(spark, list(enumerate(lines))).select("text", line_duplicates._key(F.col("text")).alias("key"))
    assert [(r.text, r.key) for r in found.collect()] == [(x, line_key(x)) for x in lines]


def test_each_line_key_is_built_once(spark):
    plan = line_duplicates._holders(documents(spark, [(1, "a")]), 10)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("translate(") == 1


def test_shared_lines_go_and_come_back(spark):
    texts = LINES | {20 + i: t for i, t in enumerate(ODD_TEXTS)} | {60 + i: t for i, t in enumerate(ODD_TEXTS)}
    docs = documents(spark, list(texts.items()))
    some = {i: t for i, t in texts.items() if i % 3}
    first = line_duplicates.build_index(docs.where("doc_id % 3 <> 0"), keys_per_shard=5)
    assert kept_lines(docs.where("doc_id % 3 <> 0"), first) == without_shared_lines(some)
    full = line_duplicates.add_documents(first, docs)
    assert kept_lines(docs, full) == without_shared_lines(texts)
    assert {r.doc_id: tuple(r)[1:] for r in line_duplicates.drop_shared_lines(docs, full, indexed=True).collect()} == kept_lines(
        docs, full)
    back = line_duplicates.delete_documents(full, docs.where("doc_id % 3 = 0"))
    assert kept_lines(docs.where("doc_id % 3 <> 0"), back) == without_shared_lines(some)
    assert sorted(back.counts.collect()) == sorted(first.counts.collect())


def test_lines_with_one_hash_stay_apart(spark):
    # The second line is made up for this test, so that its 64-bit hash is that of the first.
    line, other = "one line of text", "109j7t4kqkxgb32r"
    docs = documents(spark, [(1, line), (2, f"{line}\n{other}"), (3, line)])
    assert docs.select(F.xxhash64(F.lit(line)) == F.xxhash64(F.lit(other))).first()[0]
    index = line_duplicates.build_index(docs)
    assert kept_lines(docs, index) == {1: (line, 1, 0), 2: (other, 2, 1), 3: ("", 1, 1)}


def test_lines_of_the_corpus(spark, sf0001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    found = {r.doc_id: tuple(r)[1:] for r in jobs.document_line_digests(spark, sf0001).collect()}
    assert found == {i: (n, gone, digest(t)) for i, (t, n, gone) in without_shared_lines(texts).items()}


def test_lines_of_odd_tables(spark):
    docs = documents(spark, [(None, "a line that is shared"), (1, "a line that is shared"), (2, "a line that is shared")])
    index = line_duplicates.build_index(docs)
    assert kept_lines(docs, index) == {None: ("a line that is shared", 1, 0), 1: ("a line that is shared", 1, 0), 2: ("", 1, 1)}
    none = line_duplicates.build_index(docs.limit(0))
    assert kept_lines(docs, none)[2] == ("a line that is shared", 1, 0)
    assert kept_lines(docs.limit(0), index) == {}


def test_filters_hold_what_was_added_and_not_removed():
    for seed in range(10):
        hashes = np.random.default_rng(seed).integers(0, 2**64, 200_000, dtype=np.uint64)
        kept, gone = hashes[:20_000], hashes[20_000:]
        table = cuckoo.build(gone[:100_000])
        for part in (gone[100_000:], kept):
            more = cuckoo.add(table, part)
            table = cuckoo.build(np.concatenate([gone, part]) if part is kept else gone) if more is None else more
        assert cuckoo.contains(table, hashes).all()
        for part in np.split(gone, 9):
            table = cuckoo.remove(table, part)
        assert cuckoo.contains(table, kept).all()
        assert cuckoo.contains(table, gone).mean() < 0.01
        assert np.count_nonzero(table) == len(kept)
    assert not cuckoo.contains(cuckoo.build(hashes[:0]), hashes).any()


def test_full_filters_are_built_anew(spark):
    def pairs(first: int, n: int) -> list[tuple[int, str]]:
        return [(2 * i + k, f"line number {i} of the text") for i in range(first, first + n) for k in (0, 1)]

    index = line_duplicates.build_index(documents(spark, pairs(0, 12)), keys_per_shard=100)
    docs = documents(spark, pairs(0, 300))
    index = line_duplicates.add_documents(index, documents(spark, pairs(12, 288)))
    assert index.shards == 1 and index.filters.count() == 1
    assert {i: r[2] for i, r in kept_lines(docs, index).items()} == {i: i % 2 for i in range(600)}
    left = line_duplicates.delete_documents(index, docs.where("doc_id >= 100"))
    assert {i: r[2] for i, r in kept_lines(docs.where("doc_id < 100"), left).items()} == {i: i % 2 for i in range(100)}
