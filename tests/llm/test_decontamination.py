import time
from itertools import combinations

import numpy as np

from marketlens.llm import decontamination

ITEM = "the quick brown fox jumps over a lazy dog while seven wizards box with mighty old sphinxes near quartz hills today"


def test_finds_exact_and_altered_passages(spark):
    words = ITEM.split()
    altered = [w if i not in (4, 11) else "other" for i, w in enumerate(words)]
    docs = {
        1: "before " + ITEM + " after",
        2: "Before: " + " ".join(altered).upper().replace(" ", ", ") + "!",
        3: " ".join(words[:4]) + " something else entirely and so on and on",
        4: " ".join(w if i % 2 else "no" for i, w in enumerate(words)),
        5: None,
        6: "",
        7: "the quick",
        8: " ".join(["filler"] * 30_000) + " " + ITEM,
        9: " ".join(words[2:]),  # begins inside the passage
    }
    rows = [(i, t, 0) for i, t in docs.items()] + [(1, docs[1], 0), (None, docs[1], 0)]
    table = spark.createDataFrame(rows, "doc_id long, text string, seed int")
    benchmark = spark.createDataFrame([(7, ITEM), (3, ITEM), (8, "the quick"), (9, None), (10, "")], "item_id long, text string")
    found = decontamination.find_passages(table, benchmark, ["doc_id"]).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, n) for i in (1, 2, 8, 9, None) for n in (3, 7)} | {(i, 8) for i in (1, 2, 3, 7, 8, None)}
    kept = decontamination.decontaminate(table, benchmark.where("item_id < 8"))
    assert kept.columns == table.columns
    assert sorted(r.doc_id for r in kept.collect()) == [3, 4, 5, 6, 7]


def test_large_benchmarks_take_several_passes(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "SEEDS_AT_A_TIME", 10)
    docs = spark.createDataFrame([(1, ITEM), (2, "nothing of the kind is said in here")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, ITEM)], "item_id long, text string")
    assert [r.doc_id for r in decontamination.find_passages(docs, benchmark, ["doc_id"]).collect()] == [1]


def test_seeds_hold_no_words_of_their_items(spark, monkeypatch):
    kept = {}

    def stored(df, label):
        kept[label] = df
        return df

    monkeypatch.setattr(decontamination, "stored", stored)
    long = " ".join(f"w{i}" for i in range(20_000))
    docs = spark.createDataFrame([(1, "so " + long), (2, ITEM)], "doc_id long, text string")
    found = decontamination.find_passages(docs, spark.createDataFrame([(1, long)], "item_id long, text string"), ["doc_id"])
    assert [(r.doc_id, r.item_id, r.overlap) for r in found.collect()] == [(1, 1, 1.0)]
    assert {t for _, t in kept["benchmark-seeds"].dtypes} == {"bigint", "int"}


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    assert decontamination.find_passages(docs, items, ["doc_id"]).collect() == []


def test_short_items_are_found_with_every_fifth_word_replaced(spark):
    items, docs = {}, []
    for n in range(1, 17):
        items[n] = [f"item{n}word{i}" for i in range(n)]
        for bad in combinations(range(n), n // 5):
            docs.append((n, " ".join(["so", *("other" if i in bad else w for i, w in enumerate(items[n])), "on"])))
        docs.append((-n, " ".join("other" if i <= n // 5 else w for i, w in enumerate(items[n]))))
    table = spark.createDataFrame([(i, n, t) for i, (n, t) in enumerate(docs)], "doc_id long, n int, text string").repartition(4)
    benchmark = spark.createDataFrame([(n, " ".join(w)) for n, w in items.items()], "item_id long, text string")
    found = decontamination.find_passages(table, benchmark, ["doc_id", "n"]).collect()
    assert sorted(r.doc_id for r in found) == [i for i, (n, _) in enumerate(docs) if n > 0]
    assert all(r.n == r.item_id for r in found)


def test_same_as_comparing_every_place(spark):
    random = np.random.default_rng(4)
    texts = [random.choice(["a", "a", "a", "b", "c"], size).tolist() for size in random.integers(1, 60, 60)]
    items = [random.choice(["a", "a", "b", "c"], size).tolist() for size in random.integers(1, 24, 40)]

    def overlap(doc, item):
        width, best = min(len(item), 16), 0
        for shift in range(-len(item), len(doc)):
            same = [0 <= i + shift < len(doc) and doc[i + shift] == w for i, w in enumerate(item)]
            best = max(best, *(sum(same[i : i + width]) for i in range(len(item) - width + 1)))
        return best / width

    want = {(d, i) for d, doc in enumerate(texts) for i, item in enumerate(items) if overlap(doc, item) >= 0.8}
    table = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.find_passages(table, benchmark, ["doc_id"]).collect()} == want


def test_one_repeated_word_takes_no_longer(spark):
    def seconds(doc, item):
        table = spark.createDataFrame([(1, doc)], "doc_id long, text string")
        benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
        start = time.perf_counter()
        assert len(decontamination.find_passages(table, benchmark, ["doc_id"]).collect()) == 1
        return time.perf_counter() - start

    words = [f"w{i}" for i in range(4000)]
    plain = min(seconds(" ".join(words), " ".join(words[:200])) for _ in range(2))
    assert seconds("again " * 4000, "again " * 200) < 3 * plain + 1
