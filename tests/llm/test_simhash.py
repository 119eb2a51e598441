import random

import pytest
import xxhash

from marketlens.llm import simhash
from marketlens.llm.components import connected_components


def plain_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints, radius):
    """Smallest member of each one's group, by trying all pairs."""
    label = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= radius and label[i] != label[j]:
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    return label


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    words = [f"w{i}" for i in range(300)]
    base = [" ".join(rng.choice(words) for _ in range(120)) for _ in range(12)]
    near = [t.replace(t.split()[5], "Other", 1) for t in base]
    long = " ".join(rng.choice(words) for _ in range(70_000))  # over several chunks of shingles
    return [*base, *near, base[0].upper(), base[1], None, "", " \t", "one", "zwei Wörter", long, long + " end"]


@pytest.mark.parametrize("large", [0, simhash.LARGE])  # no group counts as large, or all do
def test_matches_all_pairs(spark, texts, large, monkeypatch):
    monkeypatch.setattr(simhash, "LARGE", large)
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string").repartition(3)
    found = {r.doc_id: (r.fingerprint & (2**64 - 1), r.component_id) for r in simhash.near_duplicates(docs).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    assert [found[i][0] for i in range(len(texts))] == prints
    assert [found[i][1] for i in range(len(texts))] == groups(prints, 4)
    kept = simhash.keep_one(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(groups(prints, 4)))


def test_tiles_find_every_link():
    import numpy as np

    rng = np.random.default_rng(0)
    seeds = rng.integers(0, 2**63, 40, dtype=np.uint64)
    prints = np.unique(np.concatenate([seeds ^ (np.uint64(1) << rng.integers(0, 64, 40).astype(np.uint64)) for _ in range(8)] + [seeds]))
    plain = groups([int(p) for p in prints], 4)
    for cut in (0, 100):
        label = list(range(len(prints)))
        tiles = [(prints, None)] if not cut else [(prints[:cut], None), (prints[cut:], None), (prints[:cut], prints[cut:])]
        at = {int(p): i for i, p in enumerate(prints)}
        for left, right in tiles:
            for a, b in zip(*simhash.linked_in_tiles(left, right, 4)):
                x, y = sorted((label[at[int(a)]], label[at[int(b)]]))
                label = [x if v == y else v for v in label]
        assert label == plain


def test_odd_rows_and_empty_tables(spark):
    schema = "doc_id long, text string"
    assert simhash.near_duplicates(spark.createDataFrame([], schema)).collect() == []
    docs = spark.createDataFrame([(None, "a b"), (None, "a b"), (3, "a b"), (3, "a b"), (None, "quite another text here")], schema)
    assert sorted(str(r.component_id) for r in simhash.near_duplicates(docs).collect()) == ["3", "3", "3", "3", "None"]
    assert sorted(r.text for r in simhash.keep_one(docs).collect()) == ["a b", "quite another text here"]


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 99), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(41)} | {99: 99, 100: 99}
