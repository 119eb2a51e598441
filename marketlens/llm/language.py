"""Language of code-switched text: a linear-chain conditional random field over words.

Every word gets a score per language from its affixes, its n-grams and the word itself (a learned
lexicon). Learned transitions tie neighbours together, and the forward-backward algorithm gives each word a
probability per language, so an embedded quotation doesn't decide for the whole document.

All steps work on blocks of many sentences at once, in numpy arrays over bytes, words and sentences.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.storage import stored

UNKNOWN = "und"
WEIGHTS = 1 << 16
BLOCK = 1 << 20  # bytes looked at together; a longer sentence is cut there
DOCUMENTS_PER_LANGUAGE, SENTENCES_PER_DOCUMENT = 300, 30

_LETTER = np.array([b >= 0x80 or chr(b).islower() for b in range(256)])
_STOP = np.array([chr(b) in ".!?\n" for b in range(256)])


class Words(NamedTuple):
    start: np.ndarray  # of each word, in bytes
    features: list[np.ndarray]  # hashed: the n-gram around each byte, then the features of whole words
    word: np.ndarray  # the word that each n-gram belongs to
    first: np.ndarray  # the first word of each sentence


def split_words(text: np.ndarray) -> Words:
    """Words (letters, and all beyond ASCII) of lower-cased UTF-8 bytes with their features, and their sentences."""
    letter = np.concatenate([[False], _LETTER[text], [False]])
    start, end = np.flatnonzero(~letter[:-1] & letter[1:]), np.flatnonzero(letter[:-1] & ~letter[1:])
    inside = np.flatnonzero(letter[1:-1])
    padded = np.zeros(len(text) + 6, dtype=np.uint64)
    padded[3 + inside] = text[inside]
    word = np.repeat(np.arange(len(start)), end - start)

    def hashed(parts: list[np.ndarray], salt: int) -> np.ndarray:
        code = np.full(len(parts[0]), salt, dtype=np.uint64)
        for part in parts:
            code = (code ^ part) * np.uint64(0x9E3779B97F4A7C15)
        return (code >> np.uint64(48)).astype(np.int64)

    at = inside + 3
    grams = hashed([padded[at - 1], padded[at], padded[at + 1]], 1)
    power = np.uint64(0x100000001B3) ** (inside - start[word]).astype(np.uint64)
    whole = np.add.reduceat((padded[at] + np.uint64(1)) * power, np.flatnonzero(np.diff(word, prepend=-1))) if len(word) else np.zeros(0, np.uint64)
    s, e = start + 3, end + 2
    affixes = [hashed([padded[s], padded[s + 1], padded[s + 2]], 3), hashed([padded[e], padded[e - 1], padded[e - 2]], 4), hashed([whole], 5)]
    sentence = np.cumsum(_STOP[text])[start] if len(start) else start
    return Words(start, [grams, *affixes], word, np.flatnonzero(np.diff(sentence, prepend=-1)))


class Model(NamedTuple):
    languages: list[str]
    weights: np.ndarray  # WEIGHTS x languages
    transitions: np.ndarray  # log weights, from x to


def _scores(words: Words, weights: np.ndarray) -> np.ndarray:
    if not len(words.start):
        return np.zeros((0, weights.shape[1]))
    begins = np.flatnonzero(np.diff(words.word, prepend=-1))
    total = np.add.reduceat(weights[words.features[0]], begins, axis=0)
    # The mean over a word's n-grams, so that long words don't outweigh the transitions.
    total = total / np.diff(begins, append=len(words.word))[:, None]
    return total + sum(weights[a] for a in words.features[1:])


def forward_backward(scores: np.ndarray, first: np.ndarray, transitions: np.ndarray, counts: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each language for each word, and expected `counts` of transitions if asked for; `first`: where sentences begin."""
    n, k = scores.shape
    pairs = np.zeros((k, k))
    if not n:
        return scores, pairs
    step = np.exp(transitions - transitions.max())
    length = np.diff(first, append=n)
    order = np.argsort(-length, kind="stable")
    active = np.searchsorted(-length[order], -np.arange(1, length.max() + 1), side="right")  # sentences with over t words
    # Words lie by place in their sentence, longer sentences first: each step then works on neighbours in memory.
    begin = np.concatenate([[0], np.cumsum(active)])
    rank = np.empty(len(first), dtype=np.int64)
    rank[order] = np.arange(len(first))
    where = begin[np.arange(n) - np.repeat(first, length)] + np.repeat(rank, length)
    potential = np.empty((n, k))
    potential[where] = np.exp(scores - scores.max(axis=1, keepdims=True))
    ahead, behind = potential.copy(), np.ones((n, k))
    for t, m in enumerate(active):
        now = ahead[begin[t] : begin[t] + m]
        if t:
            now *= ahead[begin[t - 1] : begin[t - 1] + m] @ step
        now /= now.sum(axis=1, keepdims=True)
    for t in range(len(active) - 1, 0, -1):
        before, now = slice(begin[t - 1], begin[t - 1] + active[t]), slice(begin[t], begin[t + 1])
        later = potential[now] * behind[now]
        back = later @ step.T
        behind[before] = back / back.sum(axis=1, keepdims=True)
        if counts:
            both = (ahead[before] * back).sum(axis=1, keepdims=True)
            pairs += (ahead[before] / both).T @ later * step
    chance = (ahead * behind)[where]
    return chance / chance.sum(axis=1, keepdims=True), pairs


def train(sentences: list[tuple[str, str]], passes: int = 6, rate: float = 0.5, decay: float = 1e-4, seed: int = 0) -> Model:
    """Fits the field to (sentence, language) by likelihood, with adaptive gradient steps.

    Training sentences are joined in pairs at random, so some sequences switch languages halfway and the
    transitions learn how rarely that happens next to staying.
    """
    languages = sorted({lang for _, lang in sentences})
    weights, transitions = np.zeros((WEIGHTS, len(languages))), np.zeros((len(languages),) * 2)
    seen_w, seen_t = np.full_like(weights, 1e-8), np.full_like(transitions, 1e-8)
    rng = np.random.default_rng(seed)
    for _ in range(passes):
        order = rng.permutation(len(sentences))
        for batch in np.array_split(order, max(1, len(order) // 2000)):
            texts = [sentences[i][0].lower().encode().translate(None, b".!?\n") + (b"\n" if n % 2 else b" ") for n, i in enumerate(batch)]
            words = split_words(np.frombuffer(b"".join(texts), dtype=np.uint8))
            if not len(words.start):
                continue
            ends = np.cumsum([len(t) for t in texts])
            truth = np.array([languages.index(sentences[i][1]) for i in batch])[np.searchsorted(ends, words.start, side="right")]
            chance, pairs = forward_backward(_scores(words, weights), words.first, transitions, counts=True)
            chance[np.arange(len(truth)), truth] -= 1
            inner = np.setdiff1d(np.arange(1, len(truth)), words.first)
            np.subtract.at(pairs, (truth[inner - 1], truth[inner]), 1)
            begins = np.flatnonzero(np.diff(words.word, prepend=-1))
            by_gram = (chance / np.diff(begins, append=len(words.word))[:, None])[words.word]
            slope = np.empty_like(weights)
            for lang in range(len(languages)):
                slope[:, lang] = sum(np.bincount(f, (by_gram if i == 0 else chance)[:, lang], WEIGHTS) for i, f in enumerate(words.features))
            for value, seen, grad in ((weights, seen_w, slope / len(truth) + decay * weights / 10), (transitions, seen_t, pairs / len(truth) + decay * transitions)):
                seen += grad**2
                value -= rate * grad / np.sqrt(seen)
    return Model(languages, weights.astype(np.float32), transitions)


def _blocks(texts: Iterator[bytes]) -> Iterator[tuple[bytes, list[int], list[int]]]:
    """Texts joined to blocks: the bytes, where each text's part ends, and whose part it is."""
    parts, ends, owners, size = [], [], [], 0
    for owner, text in enumerate(texts):
        while text:
            piece = text[:BLOCK]
            if len(text) > BLOCK:
                cut = max(piece.rfind(b"\n"), piece.rfind(b" "))
                piece = piece[: cut + 1] if cut > 0 else piece
            text = text[len(piece) :]
            parts.append(piece + b"\n")
            size += len(piece) + 1
            ends.append(size)
            owners.append(owner)
            if size >= BLOCK:
                yield b"".join(parts), ends, owners
                parts, ends, owners, size = [], [], [], 0
    if parts:
        yield b"".join(parts), ends, owners


def identify(text: Column, model: Model | None) -> Column:
    """A struct of `lang`, the language with the highest expected share of the text's words, and that share, `score`.

    `und` and 0 where a text is null or has no letter, and for all texts without a model.
    """
    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if model is None:
        return unknown

    @F.arrow_udf("lang string, score double")
    def of(texts: pa.Array) -> pa.Array:
        shares = np.zeros((len(texts), len(model.languages)))
        for block, ends, owners in _blocks(t.as_py() or b"" for t in texts):
            words = split_words(np.frombuffer(block, dtype=np.uint8))
            chance, _ = forward_backward(_scores(words, model.weights), words.first, model.transitions)
            owner = np.array(owners)[np.searchsorted(ends, words.start, side="right")]
            for lang in range(shares.shape[1]):
                shares[:, lang] += np.bincount(owner, chance[:, lang], len(texts))
        best = shares.argmax(axis=1)
        score = shares.max(axis=1) / np.maximum(shares.sum(axis=1), 1e-12)
        return pa.StructArray.from_arrays([pa.array([model.languages[b] for b in best], pa.string()), pa.array(np.clip(score, 0, 1))], names=["lang", "score"])

    return F.when(text.rlike(r"\p{L}"), of(F.lower(text).cast("binary"))).otherwise(unknown)


def fit(documents: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id", per_language: int = DOCUMENTS_PER_LANGUAGE, sentences: int = SENTENCES_PER_DOCUMENT) -> Model | None:
    """A model learned from labelled documents; None if no document has both a text and a language.

    The sample is bounded: `per_language` documents of each language, those whose keys have the smallest
    hashes, and up to `sentences` sentences of each, spread evenly over the whole text.
    """
    labelled = documents.where(F.col(text).isNotNull() & F.col(lang).isNotNull())
    draw = F.xxhash64(F.col(key).cast("string"), F.lit("language"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    # A first cut by the size of each language, so that not every task's smallest hashes are ranked together.
    sizes = stored(labelled.groupBy(F.col(lang).alias("lang")).agg(F.least(F.lit(1.0), 4 * per_language / F.count("*")).alias("share")), "languages")
    first = (F.col("draw") / 2.0**64 + 0.5) <= F.col("share")
    drawn = labelled.select(F.col(lang).alias("lang"), draw.alias("draw")).join(F.broadcast(sizes), "lang").where(first).select("lang", "draw").distinct()
    upto = stored(drawn.withColumn("rank", rank).where(F.col("rank") <= per_language).groupBy("lang").agg(F.max("draw").alias("upto")), "language-sample")
    parts = F.filter(F.split(F.col("text"), r"[.!?\n]+"), lambda s: F.length(s) > 1)
    step = F.greatest(F.ceil(F.size("parts") / sentences), F.lit(1))
    sample = (
        labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text"), draw.alias("draw"))
        .join(upto, "lang")
        .where(F.col("draw") <= F.col("upto"))
        .select("lang", parts.alias("parts"))
        .select("lang", F.explode(F.filter("parts", lambda _, i: i % step == 0)).alias("sentence"))
        .select("lang", F.substring("sentence", 1, 2000).alias("sentence"))
    )
    rows = sorted((r.sentence, r.lang) for r in sample.collect())
    return train(rows) if rows else None
