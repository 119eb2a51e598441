"""The corpus pipeline on a small corpus whose tables have more columns than it needs. All texts are made up."""

import numpy as np
import pytest

import corpus_pipeline
from marketlens.llm import mixing, shards, simhash
from marketlens.llm.storage import discarding, stored
from marketlens.storage import checkpoint_dir, child_names

EXTRA = "size string, shard int, row_a int, text_a int, target string, facts map<string, int>, `a.b` struct<x: int, y: map<int, int>>"


@pytest.fixture
def folder(spark, tmp_path):
    random = np.random.default_rng(0)
    words = [f"{a}{b}" for a in ("ba", "co", "di", "fu", "ge") for b in ("lan", "mor", "nes", "pit", "rud")]
    leak = " ".join(f"question{i}" for i in range(30))
    rows = []
    for n in range(240):
        text = " ".join(random.choice(words, 80)).capitalize() + "."
        if n % 4 == 3:  # not worth reading
            text = "$$$ ### " * 40
        if n == 0:
            text += " " + leak
        rows.append((n, text, "en", f"s{n % 3}", f"size{n}", n, n, n, "t", {"k": n}, (n, {n: 1})))
    rows += [(n + 1000, *rows[n][1:]) for n in (4, 5)] + [(2000, None, None, None, None, None, None, None, None, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, " + EXTRA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(n, int(n % 4 != 3), 0) for n in range(240)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


def test_run_keeps_columns_and_cleans_up(spark, folder):
    root = checkpoint_dir(spark).rstrip("/") + "/marketlens"
    before = set(child_names(spark, root))
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    result = corpus_pipeline.run(spark, folder)
    rows = result.collect()
    assert len(set(child_names(spark, root)) - before) == 1
    assert {"size_", "shard_", "size", "shard", "slot", "row_a", "text_a", "target", "facts", "a.b"} <= set(result.columns)
    ids = {r.doc_id for r in rows}
    assert 0 not in ids and not ids & {1004, 1005} and not any(i % 4 == 3 for i in ids) and len(ids) > 100
    origin = {r.doc_id: r for r in documents.collect()}
    assert all(r.size_ == origin[r.doc_id].size and r.facts == origin[r.doc_id].facts and r["a.b"] == origin[r.doc_id]["a.b"] for r in rows)


def test_stages_without_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
        assert docs.count() == 0


def test_operators_take_maps_and_clashing_names(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = simhash.keep_one(docs)
    assert kept.columns == docs.columns and kept.count() < docs.count()
    assert mixing.mix(docs).count() == shards.shard(docs, 3).count() == docs.count()


def test_stored_tables_are_removed_at_the_end_of_their_block(spark):
    with discarding(spark):
        with discarding(spark):
            gone, kept = stored(spark.range(3), "gone"), stored(spark.range(4), "kept", outlive=2)
            assert gone.count() == 3
        with pytest.raises(Exception):
            gone.count()
    assert kept.count() == 4
