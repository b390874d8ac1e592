"""SimHash groups against a brute-force comparison of all pairs."""

import random

import numpy as np
import xxhash

from newsflow.llm import simhash
from newsflow.llm.components import connected_components


def slow_fingerprint(text):
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_force(prints, most):
    """Smallest index reachable over pairs of fingerprints that differ in few bits."""
    label = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if label[j] < label[i] and (a ^ b).bit_count() <= most:
                    label[i], changed = label[j], True
    return label


def test_links_equal_all_pairs(spark, monkeypatch):
    rng = random.Random(3)
    prints = []
    for _ in range(25):
        at = rng.getrandbits(64)
        for _ in range(rng.choice([1, 2, 8])):
            prints.append(at)
            for b in rng.sample(range(64), rng.randint(1, 5)):
                at ^= 1 << b
    prints = sorted(set(prints))
    rows = [(int(np.uint64(p).astype(np.int64)),) for p in prints]
    table = spark.createDataFrame(rows, "fingerprint long")
    parts = {r.node: r.component for r in
             connected_components(spark, simhash.links(spark, table)).collect()}
    expected = brute_force(prints, 4)
    found = [parts.get(r[0], r[0]) for r in rows]
    for i in range(len(rows)):
        for j in range(i):
            assert (found[i] == found[j]) == (expected[i] == expected[j])


def test_large_groups_are_split(monkeypatch):
    rng = np.random.default_rng(5)
    base = np.uint64(0x123456789ABCDEF0)
    prints = np.unique(base ^ (np.uint64(1) << rng.integers(0, 60, 80).astype(np.uint64))
                       ^ (np.uint64(1) << rng.integers(0, 60, 80).astype(np.uint64)))
    left = np.full(len(prints), 2)
    joined = []
    for limit in (10**9, 3000):
        monkeypatch.setattr(simhash, "BLOCK_VARIANTS", limit)
        pairs = np.concatenate(list(simhash._stars(prints, left, 60)))
        assert all(int(a ^ b).bit_count() >= 1 for a, b in pairs)
        joined.append({int(x) for x in pairs.ravel()})
    assert joined[0] == joined[1] == {int(x) for x in prints}


def test_documents(spark):
    words = "the quick brown fox jumps over the lazy dog and runs far away from it".split()
    long_text = " ".join(words * 300)
    texts = [None, "", " \t ", "A b", "a  B", "one", long_text, long_text + " end", " ".join(words), "one"]
    docs = spark.createDataFrame([(10 + i, t, "x", 1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, fingerprint string, component_id int")
    rows = {r.doc_id - 10: r for r in simhash.near_duplicates(spark, docs).collect()}
    prints = [slow_fingerprint(t) for t in texts]
    assert [rows[i].fingerprint % 2**64 for i in range(len(texts))] == prints
    assert [rows[i].component_id - 10 for i in range(len(texts))] == brute_force(prints, 4)
    assert simhash.near_duplicates(spark, docs.limit(0)).count() == 0
