"""Phrases whose words stand together more often than chance, per language, from exact counts.

Words get 64-bit numbers and phrases are keys of such numbers, counted in counting quotient filters: one for
each task, merged block by block. A phrase can only be frequent if the phrase without its last word and the one
without its first word are, so phrases are counted length by length, and what can't be frequent is left out.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import reduce
from itertools import count as counting
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm import quotient_filter
from marketlens.llm.storage import stored

LONGEST = 5
LEAST = 100
TOP = 2000
#: Text looked at together; it is also cut between documents only.
BYTES_AT_A_TIME = 1 << 22
#: Phrases that a task counts before it hands them on.
KEYS_IN_TASK = 1 << 22
#: Words of the corpus for each block of the merged filter.
WORDS_IN_BLOCK = 1 << 21
MOST_BLOCK_BITS = 20
#: Parts of a language's phrases that are ranked apart first.
PARTS = 64
#: Bits for each frequent phrase in the bitmap that tells tasks which phrases are frequent, and its largest size: 64 MB.
BITS_FOR_PHRASE, MOST_BITS = 16, 1 << 29

#: What bytes are: 1 in words, 0 blanks, 2 ends of pieces.
KINDS = np.ones(256, dtype=np.uint8)
KINDS[[0x20, 0x09]] = 0
KINDS[list(b".,;:!?\x0a\x0b\x0c\x0d")] = 2
#: Keeps the first n bytes of eight.
FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)


def split_words(texts: bytes, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each word of lower-cased texts: its number, the piece it stands in, its start and its end."""
    text = np.frombuffer(b"\n" + texts + b"\n" + bytes(8), dtype=np.uint8)
    kinds = KINDS[text[:-8]]
    inside = kinds == 1
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    pieces = np.cumsum(kinds == 2, dtype=np.int32)[starts]
    from_here = np.ndarray(len(text) - 7, "<u8", text, strides=(1,))  # the eight bytes from each place on
    left = ends - starts
    numbers = quotient_filter.mix(left.astype(np.uint64) + np.uint64(seed))
    numbers = quotient_filter.mix(numbers ^ (from_here[starts] & FIRST_BYTES[np.minimum(left, 8)]))
    word = np.flatnonzero(left > 8)
    at, left = starts[word] + 8, left[word] - 8
    while len(word):
        numbers[word] = quotient_filter.mix(numbers[word] ^ (from_here[at] & FIRST_BYTES[np.minimum(left, 8)]))
        more = left > 8
        word, at, left = word[more], at[more] + 8, left[more] - 8
    return numbers, pieces, starts - 1, ends - 1


def _texts(batches: Iterator[pa.RecordBatch], seed: int) -> Iterator[tuple[str, int, bytes]]:
    """Texts of one language, lower-cased and joined, with the language and the seed of its words."""
    for batch in batches:
        waiting: dict[str, list[bytes]] = {}
        sizes: dict[str, int] = {}
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            text = text.as_py() or b""
            waiting.setdefault(lang, []).append(text)
            sizes[lang] = sizes.get(lang, 0) + len(text)
            if sizes[lang] > BYTES_AT_A_TIME:
                yield lang, xxhash.xxh64_intdigest(lang, seed), b"\n".join(waiting.pop(lang)).lower()
                del sizes[lang]
        for lang, texts in waiting.items():
            yield lang, xxhash.xxh64_intdigest(lang, seed), b"\n".join(texts).lower()


def _differ(texts: bytes, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> bool:
    """Whether any of the words starting at `a` is another word than the one of the same length at `b`."""
    text = np.frombuffer(texts + bytes(8), dtype=np.uint8)
    from_here = np.ndarray(len(text) - 7, "<u8", text, strides=(1,))
    while len(a):
        if ((from_here[a] ^ from_here[b]) & FIRST_BYTES[np.minimum(length, 8)]).any():
            return True
        more = length > 8
        a, b, length = a[more] + 8, b[more] + 8, length[more] - 8
    return False


def count_words(texts: bytes, seed: int) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The words of lower-cased texts, their numbers and how often they occur."""
    numbers, _, starts, ends = split_words(texts, seed)
    order = np.argsort(numbers)
    new = np.ones(len(order), dtype=bool)
    new[1:] = numbers[order[1:]] != numbers[order[:-1]]
    lengths = ends - starts
    # Words of one length and up to eight bytes have a number each: every step of the hashing is invertible.
    same = np.flatnonzero(~new[1:] & ((lengths[order[1:]] > 8) | (lengths[order[1:]] != lengths[order[:-1]])))
    a, b = order[1:][same], order[:-1][same]
    if (lengths[a] != lengths[b]).any() or _differ(texts, starts[a], starts[b], lengths[a]):
        new[:] = True  # two words with one number: every word on its own
    first = np.flatnonzero(new)
    one = order[first]
    words = [texts[start:end] for start, end in zip(starts[one].tolist(), ends[one].tolist())]
    return words, numbers[one], np.diff(first, append=len(order))


def _vocabulary(documents: DataFrame, seed: int, least: int) -> DataFrame:
    """(number, lang, word, n) of every word that occurs at least `least` times, and how many words are `sharing`
    its number; a row without a word for all words of a language together."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, lang_seed, texts in _texts(batches, seed):
            words, numbers, n = count_words(texts, lang_seed)
            langs = pa.array([lang] * len(words), pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(numbers.view(np.int64)), langs, pa.array(words, pa.binary()), pa.array(n)], schema=schema)
            yield pa.RecordBatch.from_pylist([{"lang": lang, "n": int(n.sum())}], schema=schema)

    schema = pa.schema([("number", pa.int64()), ("lang", pa.string()), ("word", pa.binary()), ("n", pa.int64())])
    counted = documents.mapInArrow(count, "number long, lang string, word binary, n long")
    counted = counted.groupBy("number", "lang", "word").agg(F.sum("n").alias("n"))
    sharing = F.count("*").over(Window.partitionBy("number"))
    return counted.withColumn("sharing", sharing).where(F.col("word").isNull() | (F.col("n") >= least))


def _bitmap(keys: DataFrame, n: int) -> np.ndarray:
    """A bitmap with the bits of all `keys` set. With more keys than it was made for it lets more phrases
    through to be counted, and changes no count."""
    bits = min(MOST_BITS, max(1 << 15, 1 << (n * BITS_FOR_PHRASE).bit_length()))
    place = F.pmod("key", F.lit(bits)) + 1  # Spark numbers the bits of a bitmap from 1
    parts = keys.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    found = np.zeros((bits >> 15, 1 << 12), dtype=np.uint8)
    for part, piece in parts.toLocalIterator():  # MOST_BITS at most
        found[part - 1] = np.frombuffer(piece, dtype=np.uint8)
    return found.reshape(-1)


def phrase_keys(numbers: np.ndarray, pieces: np.ndarray, length: int, frequent: np.ndarray) -> list[np.ndarray]:
    """Permuted keys of all phrases of `length` words within pieces, but for those that can't be frequent."""

    def keys(size: int) -> list[np.ndarray]:
        return quotient_filter.permute([numbers[i : len(numbers) - size + 1 + i] for i in range(size)])

    if len(numbers) < length:
        return [numbers[:0]] * length
    place = keys(length - 1)[0] & np.uint64(8 * len(frequent) - 1)
    known = (frequent[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
    at = np.flatnonzero(known[:-1] & known[1:] & (pieces[length - 1 :] == pieces[: len(pieces) - length + 1]))
    return quotient_filter.permute([numbers[at + i] for i in range(length)])


def _frequent_phrases(documents: DataFrame, seed: int, length: int, least: int, frequent: np.ndarray, block_bits: int) -> DataFrame:
    """(ids, n, key) of every phrase of `length` words that occurs at least `least` times in its language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = (phrase_keys(*split_words(texts, lang_seed)[:2], length, frequent) for _, lang_seed, texts in _texts(batches, seed))
        for counters in quotient_filter.gather(map(quotient_filter.count, found), KEYS_IN_TASK):
            for block in quotient_filter.pack(counters, block_bits):
                yield pa.RecordBatch.from_arrays([pa.array([x]) for x in block], schema=blocks)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*[column.to_pylist() for column in batch.columns]))
        for _, same in groupby(rows, key=itemgetter(0)):
            parts = (quotient_filter.unpack(*row, block_bits) for row in same)
            (keys, n), = quotient_filter.gather(parts, sys.maxsize)
            often = n >= least
            ids = np.stack(quotient_filter.permute([column[often] for column in keys]), axis=1).view(np.int64)
            lists = pa.ListArray.from_arrays(np.arange(len(ids) + 1, dtype=np.int32) * length, ids.reshape(-1))
            yield pa.RecordBatch.from_arrays([lists, pa.array(n[often]), pa.array(keys[0][often].view(np.int64))], names=["ids", "n", "key"])

    blocks = pa.schema([("block", pa.int32()), ("slots", pa.binary()), ("remainders", pa.binary()), ("counts", pa.binary())])
    counted = documents.mapInArrow(count, "block int, slots binary, remainders binary, counts binary")
    return counted.repartition("block").sortWithinPartitions("block").mapInArrow(merge, "ids array<long>, n long, key long")


def collocations(documents: DataFrame, text: str = "text", lang: str = "lang", longest: int = LONGEST, least: int = LEAST, top: int = TOP) -> DataFrame:
    """The `top` phrases of every language whose words stand together most.

    Texts are lower-cased (A-Z), split into pieces at `.,;:!?` and line ends, and pieces into words at blanks.
    Phrases have 2 to `longest` words of one piece and occur at least `least` times (`a`). Cut in two after any
    of its words, a phrase scores 1000 * a * n / (l * r), rounded down: l and r are how often its parts occur, n
    is the number of all words. Its lowest score counts (the earliest cut, if equal). A phrase that only occurs
    within a longer one is left out. Ties in score go to the more frequent phrase, then by bytes.

    A null language is `und`; null texts count as empty. An empty table, or one without frequent phrases, gives
    an empty result. Repeated rows count as often as they are there.
    """
    documents = documents.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).cast("binary").alias("text"))
    for seed in counting():
        # Frequent words must have a number of their own; with a billion different words, 99 of 100 seeds do it.
        words = stored(_vocabulary(documents, seed, least), "frequent-words")
        if words.where("word is not null and sharing > 1").isEmpty():
            break
    totals, words = words.where("word is null").select("lang", F.col("n").alias("all")), words.where("word is not null")
    all_words = totals.agg(F.coalesce(F.sum("all"), F.lit(0))).first()[0]
    block_bits = min(MOST_BLOCK_BITS, max(6, (all_words // WORDS_IN_BLOCK).bit_length()))

    levels = [words.select(F.array("number").alias("ids"), "n", F.col("number").alias("key"))]
    for length in range(2, longest + 1):
        known = levels[-1].count()
        if not known:
            break
        found = _frequent_phrases(documents, seed, length, least, _bitmap(levels[-1], known), block_bits)
        levels.append(stored(found, "frequent-phrases"))
    counts = reduce(DataFrame.union, levels).select("ids", "n")

    phrases = counts.where(F.size("ids") > 1)
    longer = phrases.where(F.size("ids") > 2).select(F.explode(F.array(F.expr("slice(ids, 1, size(ids) - 1)"), F.expr("slice(ids, 2, size(ids) - 1)"))).alias("ids"), "n")
    kept = phrases.join(longer, ["ids", "n"], "left_anti")
    # Every word with its place; the first one also tells the language.
    spelled = (
        kept.select("ids", F.col("n").alias("a"), F.posexplode("ids").alias("at", "number"))
        .join(words.select("number", "lang", F.col("word").cast("string").alias("word")), "number")
        .groupBy("ids", "a")
        .agg(F.first("lang").alias("lang"), F.array_sort(F.collect_list(F.struct("at", "word"))).alias("words"))
        .where(F.size("words") == F.size("ids"))  # without phrases of words that are rare but share a number
        .select("ids", "a", "lang", F.array_join("words.word", " ").alias("phrase"))
    )
    cut = F.expr("sequence(1, size(ids) - 1)")
    parts = (
        spelled.join(F.broadcast(totals), "lang")  # a row per language
        .withColumn("k", F.explode(cut))
        .withColumns({"left": F.expr("slice(ids, 1, k)"), "right": F.expr("slice(ids, k + 1, size(ids) - k)")})
        .join(counts.toDF("left", "l"), "left")
        .join(counts.toDF("right", "r"), "right")
    )
    score = F.expr("(1000 * cast(a as decimal(38, 0)) * `all`) div (cast(l as decimal(38, 0)) * r)")
    best = parts.groupBy("lang", "phrase", "a", F.col("all").alias("n")).agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    order = F.desc("cut.score"), F.desc("a"), F.asc("phrase")
    # A language's best are among the best of each of its parts, so no task ranks more than those.
    part = F.pmod(F.xxhash64("phrase"), F.lit(PARTS)).alias("part")
    first = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).where(F.col("rank") <= top)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
