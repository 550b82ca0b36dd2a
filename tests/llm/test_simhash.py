"""SimHash groups against all pairs, on small made-up texts."""

import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from eventlane.llm import simhash


def expected_print(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[k : k + 3]) for k in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def expected_groups(prints):
    group = list(range(len(prints)))
    for a in range(len(prints)):
        for b in range(a):
            if bin(prints[a] ^ prints[b]).count("1") <= 3 and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    return group


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(5)
    base = [draw.choice("abcdefgh") + str(draw.randint(0, 99)) for _ in range(400)]
    near = [" ".join("Changed" if draw.random() < 0.004 else w for w in base) for _ in range(150)]
    return [None, "", " \n", "one", "ONE", "two words", "É é İ x", *near, *(" ".join(draw.sample(base, 40)) for _ in range(60)), near[0]]


@pytest.mark.parametrize(("tile", "block"), [(2048, 1 << 20), (8, 50)])
def test_groups(spark, texts, monkeypatch, tile, block):
    monkeypatch.setattr(simhash, "TILE", tile)
    monkeypatch.setattr(simhash, "BLOCK_BYTES", block)
    docs = spark.createDataFrame([(k, t, "extra") for k, t in enumerate(texts)], "doc_id long, text string, fingerprint string").repartition(3)
    prints = [expected_print(t) for t in texts]
    if block == 50:  # the setting reaches this process only
        assert [simhash.fingerprint(t.encode() if t else None) % 2**64 for t in texts] == prints
    groups = expected_groups(prints)
    assert 3 < len(set(groups)) < len(texts) - 100
    got = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in simhash.near_duplicate_groups(docs).collect()}
    assert got == {k: (p, g) for k, (p, g) in enumerate(zip(prints, groups))}


def test_every_close_pair_meets():
    draw = random.Random(1)
    for _ in range(2000):
        a = draw.getrandbits(64)
        b = a
        for bit in draw.sample(range(64), 3):
            b ^= 1 << bit
        assert any((a ^ b) & (m % 2**64) == 0 for m in simhash._masks())


def test_comparison_connects_chains():
    chain = np.array([0, 0b111, 0b111111, 0b111111111, 0b11111 << 40], np.int64)
    linked = {int(x) for one, near in simhash._connecting(chain) for x in (one, *near)}
    assert linked == set(chain[:4].tolist())


def test_odd_rows(spark):
    rows = [(None, "same text here"), (7, "same text here"), (7, "same text here"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(((r.doc_id, r.component_id) for r in simhash.near_duplicate_groups(docs).collect()), key=str) == [(7, 7), (7, 7), (None, 7), (None, None)]
    assert simhash.near_duplicate_groups(docs.limit(0)).collect() == []
