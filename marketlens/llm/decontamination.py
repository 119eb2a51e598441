"""Finding benchmark passages in training documents by spaced-seed hashing.

A seed is a fixed mask over neighbouring words: it hashes some positions and ignores the others, so a
passage is still found where ignored words were replaced. Hashes of every place in the documents are
joined with those of the benchmark, and around each hit the aligned words are compared.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.rows import free_name
from marketlens.llm.storage import stored

#: Masks, and the fewest and most words of the items they are for. 1: the word counts, 0: any word may stand there.
#: Wherever a fifth of an item's words is replaced, one of its masks still finds a place without replaced ones.
MASKS = {"1": (1, 1), "11": (2, 2), "111": (3, 3), "1111": (4, 10), "11011": (5, 10), "10111": (5, 10), "11101": (5, 10)}
MASKS |= dict.fromkeys(("11111", "1101011", "110010101"), (11, None))
WINDOW = 16
SIMILARITY = 0.8
#: Seeds of the benchmark that are broadcast at a time (under 200 MB: five numbers each); a larger benchmark takes several passes.
SEEDS_AT_A_TIME = 2_000_000

#: Words of an item that are compared at a time, with a window more on either side; longer items take several.
STRETCH = 256


def word_hashes(text: Column) -> Column:
    """Hashes of a text's words: runs of letters and digits, in lower case."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return F.transform(words, lambda w: F.xxhash64(w))


def _with_seeds(rows: DataFrame, words: str, masks: Iterable[str]) -> DataFrame:
    """`rows` once per mask and place where it fits into the array `words`, with that place `at` and its `seed`.

    Places are exploded first and hashed after that, so Spark compiles the hashing together with the join that
    follows, and the arrays are never copied for each place.
    """

    def seed(mask: str) -> Column:
        kept = [F.get(words, F.col("at") + i) for i, bit in enumerate(mask) if bit == "1"]
        return F.when(F.col("at") + len(mask) <= F.size(words), F.xxhash64(F.lit(list(MASKS).index(mask)), *kept))

    last = F.size(words) - min(map(len, masks))
    places = rows.withColumn("at", F.explode(F.when(last >= 0, F.sequence(F.lit(0), last))))
    return places.withColumn("seed", F.explode(F.array(*map(seed, masks))))


def _in_run(words: str, at: str, length: Column) -> Column:
    """Whether the `length` words from place `at` on, and the one before them, are one repeated word."""
    same = [(length <= i) | (F.get(words, F.col(at) + i) == F.get(words, F.col(at) - 1)) for i in range(max(map(len, MASKS)))]
    return reduce(Column.__and__, same, F.col(at) > 0)


def find_passages(documents: DataFrame, benchmark: DataFrame, keys: list[str], text: str = "text", similarity: float = SIMILARITY, window: int = WINDOW) -> DataFrame:
    """Benchmark items that a document repeats: `keys` of the document, item_id, `overlap` and `hits`.

    An item counts as repeated where at least `similarity` of `window` neighbouring words (of all its words,
    if it has fewer) are the same in the document, at the same distances; items of up to four words only match as
    they are. `overlap` is the largest such share, `hits` the number of seeds that led to it. Null and
    empty texts match nothing. Of items with equal words, each is reported. Equal rows of `keys` count as one
    document.
    """
    items = benchmark.select("item_id", word_hashes(F.col("text")).alias("item")).where(F.size("item") > 0).withColumn("of", F.xxhash64("item"))
    items = stored(items, "benchmark-items")
    names, items = items.select("of", "item_id").distinct(), items.select("of", "item").distinct()
    sizes = items.agg(F.collect_set(F.least(F.size("item"), F.lit(11)))).first()[0]
    masks = [mask for mask, (least, most) in MASKS.items() if any(least <= n <= (most or n) for n in sizes)] or list(MASKS)[-1:]
    # Seeds and hits carry only a hash of their item's words; the words join the hits at the end.
    seeds = []
    for mask in masks:
        least, most = MASKS[mask]
        fitting = items.where((F.size("item") >= least) & (F.size("item") <= most if most else F.lit(True)))
        length = F.lit(len(mask))
        columns = "seed", "of", F.size("item").alias("n"), F.col("at").alias("item_at"), F.when(_in_run("item", "at", length), length).alias("run")
        seeds.append(_with_seeds(fitting, "item", [mask]).where("seed is not null").select(*columns))
    seeds = stored(reduce(DataFrame.union, seeds), "benchmark-seeds")
    passes = -(-seeds.count() // SEEDS_AT_A_TIME) or 1

    document = F.struct(*keys).alias("document")
    places = _with_seeds(documents.select(document, word_hashes(F.col(text)).alias("words")), "words", masks)
    found = None
    for n in range(passes):
        part = seeds.where(F.pmod(F.hash("seed"), F.lit(passes)) == n) if passes > 1 else seeds
        # Where both are within runs of one word, the hit one place earlier has the same alignment.
        hits = places.join(F.broadcast(part), "seed").where(F.col("run").isNull() | ~_in_run("words", "at", F.col("run")))
        found = hits if found is None else found.unionByName(hits)
    # The words of both, aligned at the hit, as far as windows around it go; hits that put the same words side by side are one case.
    shift, stretch = F.col("at") - F.col("item_at"), F.col("item_at") - F.col("item_at") % STRETCH
    start = F.greatest(stretch - window, -shift, F.lit(0))
    found = found.select("document", "of", "n", "words", shift.alias("shift"), start.alias("start"), (F.least("n", stretch + STRETCH + window) - start).alias("length"))
    found = found.select("document", "of", "n", "start", "length", F.slice("words", F.col("start") + F.col("shift") + 1, F.col("length")).alias("doc"))
    found = (
        found.groupBy("document", "of", "n", "start", "length", F.xxhash64("doc").alias("said"))
        .agg(F.count("*").alias("hits"), F.first("doc").alias("doc"))
        .join(items, "of")
        .select("document", "of", "hits", "n", F.slice("item", F.col("start") + 1, F.col("length")).alias("item"), "doc")
    )
    same = F.zip_with("item", "doc", lambda a, b: F.coalesce((a == b).cast("int"), F.lit(0)))
    width = F.least(F.col("n"), F.lit(window))
    first = F.aggregate(F.slice("same", 1, width), F.lit(0), lambda total, x: total + x)
    # The window slides along: one word comes in, one goes out.
    best = F.aggregate(
        F.sequence(F.lit(0), F.greatest(F.size("same") - width, F.lit(0))),
        F.struct(first.alias("now"), first.alias("most")),
        lambda s, at: F.when(at == 0, s).otherwise(
            F.struct(
                (s["now"] + F.get("same", at + width - 1) - F.get("same", at - 1)).alias("now"),
                F.greatest(s["most"], s["now"] + F.get("same", at + width - 1) - F.get("same", at - 1)).alias("most"),
            )
        ),
        lambda s: s["most"],
    )
    return (
        found.withColumn("same", same)
        .withColumn("overlap", best / width)
        .where(F.col("overlap") >= similarity)
        .select("document", "of", "overlap", "hits")
        .repartition("document", "of")  # frees the join from keeping all hits of an item together
        .groupBy("document", "of")
        .agg(F.max("overlap").alias("overlap"), F.sum("hits").alias("hits"))
        .join(names, "of")
        .select("document.*", "item_id", "overlap", "hits")
    )


def decontaminate(documents: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """`documents` without those that repeat a benchmark passage, as `find_passages` tells it."""
    # Whether a text repeats a passage depends on the text alone, so it is its own key.
    a, b = free_name(documents, "text_a"), free_name(documents, "text_b")
    keyed = documents.withColumns({a: F.xxhash64(F.col(text)), b: F.xxhash64(F.lit("second"), F.col(text))})
    leaked = stored(find_passages(keyed, benchmark, [a, b], text).select(a, b).distinct(), "leaked-texts")
    return keyed.join(leaked, [a, b], "left_anti").drop(a, b)
