"""SimHash fingerprints and groups against a comparison of all pairs."""

import random
import re

import numpy as np
import pytest
import xxhash

from tests.llm.samples import ODD_TEXTS, documents
from tidewire.llm import jobs, simhash


def fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda m: chr(ord(m[0]) + 32), text or "")
    words = re.findall("[^\x20\x09-\x0D]+", lowered)
    runs = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints: list[int]) -> list[int]:
    """The least index that fingerprints of at most two differing bits join each one to."""
    bits = np.array(prints, np.uint64)
    root = list(range(len(prints)))

    def top(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(prints)):
        for j in np.flatnonzero(np.bitwise_count(bits[i + 1:] ^ bits[i]) <= 2).tolist():
            a, b = sorted((top(i), top(i + 1 + j)))
            root[b] = a
    return [top(i) for i in range(len(prints))]


def expected(rows: list[tuple[int | None, str | None]]) -> list[tuple]:
    prints = [fingerprint(t) for _, t in rows]
    joined, least = groups(prints), {}
    for g, (i, _) in zip(joined, rows):
        if i is not None:
            least[g] = min(i, least.get(g, i))
    return sorted(((i, f"{p:016x}", least.get(g)) for (i, _), p, g in zip(rows, prints, joined)), key=repr)


def test_documents_equal_all_pairs(spark):
    rng = random.Random(3)
    rows = [*enumerate(ODD_TEXTS), (3, "the same id"), (None, "no id"), (None, "a"), (7, ODD_TEXTS[7])]
    for base in range(20):
        words = [f"w{rng.randrange(500)}" for _ in range(300)]
        for copy in range(6):
            rows.append((len(rows) * 2 + 50, " ".join(words)))
            words[rng.randrange(300)] = f"W{copy}"
    found = simhash.simhash_groups(documents(spark, rows))
    assert found.columns == ["doc_id", "fingerprint", "component_id"]
    assert sorted(map(tuple, found.collect()), key=repr) == expected(rows)
    assert simhash.simhash_groups(documents(spark, rows).limit(0)).isEmpty()


@pytest.mark.parametrize("most_at_once", [5, 50_000])
def test_links_join_all_close_fingerprints(spark, most_at_once):
    """Dense and chained groups, and one crowded subtrie, dealt out over several levels and over one."""
    rng = random.Random(9)
    prints = {0, 2**64 - 1, 1 << 63, *(rng.getrandbits(64) for _ in range(300))}
    prints |= {0xABCDEF << 40 | rng.getrandbits(12) for _ in range(400)}
    for start in rng.sample(sorted(prints), 60):
        for _ in range(rng.randrange(8)):
            start ^= 1 << rng.randrange(64) | 1 << rng.randrange(64)
            prints.add(start)
    prints = sorted(prints)
    rows = spark.createDataFrame([(int(np.uint64(p).view(np.int64)),) for p in prints], "bits long")
    links = [(int(np.int64(r.a).view(np.uint64)), int(np.int64(r.b).view(np.uint64)))
             for r in simhash.close_fingerprints(rows, most_at_once).collect()]
    place = {p: i for i, p in enumerate(prints)}
    root = simhash._forest(np.array([place[a] for a, _ in links], np.int64), np.array([place[b] for _, b in links], np.int64), len(prints))
    assert root.tolist() == groups(prints)
    assert len(links) < 40 * len(prints)


def test_documents_table(spark, sf0001):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()]
    assert sorted(map(tuple, jobs.document_simhash_groups(spark, sf0001).collect()), key=repr) == expected(rows)
