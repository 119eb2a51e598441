"""Near-duplicate documents by SimHash fingerprints, compared exactly, tile by tile.

Distinct fingerprints are dealt into tiles by their number of set bits. Two fingerprints can only be near
each other if those numbers are, so most pairs of tiles are never looked at. A task compares one pair of
tiles with exclusive-or and bit counts, and keeps of all links it finds only as many as hold the linked
fingerprints together. Exact copies never meet: they share one fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.components import connected_components
from marketlens.llm.rows import free_name, row_hash
from marketlens.llm.storage import stored

SHINGLE = 4
RADIUS = 4
TILE = 1 << 16
BOX = 64  # fingerprints compared at once with as many others
SHINGLES_AT_A_TIME = 1 << 16
LARGE = 1000


def fingerprint(text: bytes, shingle: int = SHINGLE) -> int:
    """The SimHash of a UTF-8 text: a bit is set if it is in over half of the shingles' hashes.

    Words are runs of bytes other than ASCII white space, A-Z lower-cased. A text of fewer words than a
    shingle is one shingle, one without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    n = len(words) - size + 1
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, n, SHINGLES_AT_A_TIME):
        part = words[start : min(start + SHINGLES_AT_A_TIME, n) + size - 1]
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in map(b" ".join, zip(*(part[i:] for i in range(size))))]
        bits = np.unpackbits(np.array(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def simhash(text: Column, shingle: int = SHINGLE) -> Column:
    """`fingerprint` of a text column as a long (the same 64 bits); null texts count as empty."""

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        prints = np.fromiter((fingerprint(t.as_py() or b"", shingle) for t in texts), dtype=np.uint64, count=len(texts))
        return pa.array(prints.view(np.int64))

    return of(text.cast("binary"))


def _merge(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Joins the groups of a[i] and b[i] for each i; label holds the smallest member of every item's group."""
    while True:
        x, y = label[a], label[b]
        open_ = x != y
        if not open_.any():
            return
        a, b, x, y = a[open_], b[open_], x[open_], y[open_]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(label, up := label[label]):
            label[:] = up


def linked_in_tiles(left: np.ndarray, right: np.ndarray | None, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what is within `radius` bits across two tiles (or within one, if `right` is None).

    Within the tiles, boxes of neighbours in the order of their bit counts by quarter of the fingerprint
    are compared only if those counts could add up to a distance within the radius.
    """
    tiles, boxes, low, high, first = [], [], [], [], 0
    for tile in [left] if right is None else [left, right]:
        counts = np.bitwise_count(tile.view(np.uint16).reshape(-1, 4)).astype(np.int16)
        order = np.lexsort(counts.T)
        order = np.concatenate([order, np.repeat(order[-1:], -len(order) % BOX)])
        tiles.append(tile[order].reshape(-1, BOX))
        boxes.append((order + first).reshape(-1, BOX))
        low.append(counts[order].reshape(-1, BOX, 4).min(axis=1))
        high.append(counts[order].reshape(-1, BOX, 4).max(axis=1))
        first += len(tile)
    values = left if right is None else np.concatenate([left, right])
    label = np.arange(first)
    a, b = 0, -1
    for i in range(len(tiles[a])):
        apart = np.maximum(0, np.maximum(low[b] - high[a][i], low[a][i] - high[b])).sum(axis=1)
        near = np.flatnonzero(apart <= radius)
        if right is None:
            near = near[near >= i]
        for start in range(0, len(near), BOX):
            js = near[start : start + BOX]
            close = np.bitwise_count(tiles[a][i][:, None, None] ^ tiles[b][js][None, :, :]) <= radius
            x, j, y = np.nonzero(close)
            if len(x):
                _merge(label, boxes[a][i][x], boxes[b][js[j], y])
    members = np.flatnonzero(label != np.arange(first))
    return values[members], values[label[members]]


def link_fingerprints(prints: DataFrame, radius: int = RADIUS, tile: int = TILE) -> DataFrame:
    """Links (a, b) that connect all of `prints` (distinct, `fingerprint` long) within `radius` bits of each other."""
    bits = F.bit_count("fingerprint")
    tiles = prints.groupBy(bits.alias("bits")).agg(F.ceil(F.count("*") / tile).alias("parts"))
    tiles = stored(tiles, "tiles")  # a row for each bit count, 65 at most
    parts = F.broadcast(tiles)
    number = F.struct("bits", F.pmod(F.xxhash64("fingerprint"), F.col("parts")).alias("part"))
    packed = stored(
        prints.withColumn("bits", bits).join(parts, "bits").groupBy(number.alias("tile")).agg(F.collect_list("fingerprint").alias("prints")), "packed-tiles"
    )
    names = packed.select("tile")
    near = names.select(F.col("tile").alias("left"), F.explode(F.sequence("tile.bits", F.col("tile.bits") + radius)).alias("bits"))
    pairs = near.join(names.select(F.col("tile").alias("right"), F.col("tile.bits").alias("bits")), "bits").where(F.col("left") <= F.col("right"))
    pairs = stored(pairs.select("left", "right"), "tile-pairs")
    work = (
        pairs.join(packed.toDF("left", "left_prints"), "left")
        .join(packed.toDF("right", "right_prints"), "right")
        .select("left_prints", F.when(F.col("left") != F.col("right"), F.col("right_prints")).alias("right_prints"))
        .repartition(max(1, min(pairs.count(), 20_000)))  # the pairs, not their bytes, are the work
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(batch.column(0), batch.column(1)):
                values = [None if not x.is_valid else x.values.to_numpy().view(np.uint64) for x in (left, right)]
                a, b = linked_in_tiles(values[0], values[1], radius)
                yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

    return work.mapInArrow(compare, "a long, b long")


def group_fingerprints(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Groups of linked fingerprints. `prints` has `fingerprint` (distinct) and `first`; the result has the
    group's smallest `first` in its place, and `group`, the smallest fingerprint in it."""
    groups = connected_components(link_fingerprints(prints.select("fingerprint"), radius)).toDF("fingerprint", "group")
    labelled = stored(prints.join(groups, "fingerprint", "left"), "fingerprint-groups")
    members = labelled.where("group is not null").select("fingerprint", "group")
    firsts = stored(labelled.where("group is not null").groupBy("group").agg(F.min("first").alias("first"), F.count("*").alias("size")), "groups")
    # Fewer than LARGE groups can hold over a LARGE-th of all members each. Those go to every task, so none gets a whole large group.
    large = F.col("size") * LARGE > members.count()
    small, spread = firsts.where(~large).drop("size"), F.broadcast(firsts.where(large).drop("size"))
    columns = ["fingerprint", "group", "first"]
    alone = labelled.where("group is null").select("fingerprint", F.col("fingerprint").alias("group"), "first")
    return (
        alone.union(members.join(spread, "group").select(columns))
        .union(members.join(spread, "group", "left_anti").join(small, "group").select(columns))
    )


def near_duplicates(documents: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """Groups of near-duplicates: the id, `fingerprint` (long) and `component_id`, the smallest id in the group.

    Documents whose fingerprints differ in at most `radius` bits are linked; a group is all that can be
    reached over links. One row per document, repeated rows included. Null and empty texts have fingerprint 0
    and link like any other. A null id is no smallest id; a group without ids has a null component_id. An
    empty table gives an empty result.
    """
    rows = stored(documents.select(id, simhash(F.col(text), shingle).alias("fingerprint")), "fingerprints")
    prints = stored(rows.groupBy("fingerprint").agg(F.min(id).alias("first")), "distinct-fingerprints")
    return rows.join(group_fingerprints(prints, radius), "fingerprint").select(id, "fingerprint", F.col("first").alias("component_id"))


def keep_one(documents: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """`documents` with one of each group of near-duplicates: the one with the smallest id (null last). Columns
    of any name and type are kept; of fully equal rows one is."""
    a, b = free_name(documents, "row_a"), free_name(documents, "row_b")
    keyed = documents.withColumns({a: row_hash(documents), b: row_hash(documents, "second")})
    order = F.struct(F.col(id).isNull().alias("none"), F.col(id).alias("id"), F.col(a).alias("a"), F.col(b).alias("b"))
    rows = keyed.select(order.alias("first"), simhash(F.col(text), shingle).alias("fingerprint"))
    prints = stored(rows.groupBy("fingerprint").agg(F.min("first").alias("first")), "distinct-fingerprints")
    kept = stored(group_fingerprints(prints, radius).select(F.col("first.a").alias(a), F.col("first.b").alias(b)).distinct(), "kept-documents")
    # Fully equal rows have the same key, and one of them is enough.
    return keyed.join(kept, [a, b], "left_semi").dropDuplicates([a, b]).drop(a, b)
