import pytest
from pyspark.sql import functions as F

from marketlens.llm import mixing


def plain_targets(sizes, weights=(3, 1, 2), budget=1.5, cap=2):
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, open_, target = budget * sum(sizes.values()), set(order), {}
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if weight[s] * level >= cap * sizes[s]}
        if not full:
            target |= {s: weight[s] * level for s in open_}
            break
        target |= {s: cap * sizes[s] for s in full}
        left -= sum(cap * sizes[s] for s in full)
        open_ -= full
    return target


@pytest.mark.parametrize("sizes", [{"a": 100, "b": 5000, "c": 10, None: 700}, {"x": 5}, {f"s{i}": 100 + 37 * i**2 for i in range(20)}])
def test_targets_match_repeated_sharing(spark, sizes):
    rows = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    found = {r.source: r.target for r in mixing.share_targets(rows).collect()}
    assert found == pytest.approx(plain_targets(sizes))


def test_sources_reach_their_targets(spark):
    # One source holds most rows, another has one document larger than all its others together.
    rows = [(i, "hot" if i % 3 else f"s{i % 5}", "word " * (i * 7 % 90 + 1)) for i in range(3000)] + [(9000, "s1", "word " * 9000), (9001, None, None), (9002, "s2", "")]
    docs = spark.createDataFrame([(*r, "other") for r in rows], "doc_id long, source string, text string, target string").repartition(4)
    mixed = mixing.mix(docs)
    found = mixed.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target"), F.max("copies").alias("most"), F.count("*").alias("n"))
    for r in found.collect():
        assert r.most <= 2 and abs(r.taken - r.target) <= max(0.02 * r.target, 1), r
    assert mixed.count() == len(rows)
    assert mixing.repeat(mixed).count() == mixed.agg(F.sum("copies")).first()[0]
    again = {(r.doc_id, r.copies) for r in mixing.mix(docs.repartition(2)).collect()}
    assert again == {(r.doc_id, r.copies) for r in mixed.collect()}


def test_two_constraints_at_once(spark):
    cells = spark.createDataFrame([("a", "en", 100.0), ("a", "de", 300.0), ("b", "en", 200.0), ("b", "de", 50.0)], "source string, lang string, size double")
    targets = {
        "source": spark.createDataFrame([("a", 300.0), ("b", 300.0)], "source string, target double"),
        "lang": spark.createDataFrame([("en", 350.0), ("de", 250.0)], "lang string, target double"),
    }
    rates = {(r.source, r.lang): r.rate for r in mixing.balance(cells, targets).collect()}
    size = {("a", "en"): 100, ("a", "de"): 300, ("b", "en"): 200, ("b", "de"): 50}
    assert sum(size[k] * rates[k] for k in size if k[0] == "a") == pytest.approx(300)
    assert sum(size[k] * rates[k] for k in size if k[1] == "en") == pytest.approx(350)
    # Rates are products of one factor per group, as the solution with the least divergence has them.
    assert rates["a", "en"] * rates["b", "de"] == pytest.approx(rates["a", "de"] * rates["b", "en"])


def test_empty_table(spark):
    assert mixing.mix(spark.createDataFrame([], "doc_id long, source string, text string")).collect() == []
