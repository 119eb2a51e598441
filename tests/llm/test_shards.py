from collections import defaultdict

from marketlens.llm import shards


def test_shards_are_balanced_and_gapless(spark):
    rows = [(i, "same text" if i % 3 == 0 else "x" * (i % 200), "taken") for i in range(2000)] + [(None, None, None)] * 3 + [(5, "é" * 4000, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string").repartition(5)
    found = shards.shard(docs, 7).collect()
    assert len(found) == len(rows)
    slots, sizes = defaultdict(list), defaultdict(int)
    for r in found:
        assert r["size"] == len((r.text or "").encode()) + 8
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r["size"]
    assert sorted(slots) == list(range(7)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) - min(sizes.values()) <= 2 * 8008

    def place(rows):
        return sorted((r.doc_id or -1, r["size"], r.shard, r.slot) for r in rows)

    assert place(shards.shard(docs.repartition(2), 7).collect()) == place(found)


def test_few_or_no_rows(spark):
    schema = "doc_id long, text string"
    assert shards.shard(spark.createDataFrame([], schema), 4).collect() == []
    one = shards.shard(spark.createDataFrame([(1, "a")], schema), 4).collect()
    assert [(r["size"], r.slot) for r in one] == [(9, 0)]


def test_written_shards(spark, tmp_path):
    docs = spark.createDataFrame([(i, "text") for i in range(40)], "doc_id long, text string")
    shards.write_shards(shards.shard(docs, 4), f"{tmp_path}/out")
    assert spark.read.parquet(f"{tmp_path}/out").groupBy("shard").count().count() == 4
