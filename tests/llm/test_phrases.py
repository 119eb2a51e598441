"""Collocations against counts with plain dictionaries, and the filters that count them."""

import re
from collections import Counter

import numpy as np
import pytest

from marketlens.llm import collocations, quotient_filter


def plain(rows, least, top, longest=5):
    """The same phrases from dictionaries."""
    words, phrases = Counter(), {}
    for lang, text in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            said = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(said)
            for size in range(1, longest + 1):
                phrases.setdefault(lang, Counter()).update(tuple(said[i : i + size]) for i in range(len(said) - size + 1))
    result = []
    for lang, found in phrases.items():
        often = {p: n for p, n in found.items() if len(p) > 1 and n >= least}
        inner = {p[i : i + k] for p, n in often.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if found[p[i : i + k]] <= n}
        kept = []
        for p in often.keys() - inner:
            cuts = [(1000 * often[p] * words[lang] // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            kept.append((-score, -often[p], " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(kept)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, words[lang], -score))
    return sorted(result)


@pytest.fixture
def texts():
    random = np.random.default_rng(5)
    common = ["ab", "cd", "é", "a-very-long-word-of-many-letters", "a-very-long-word-of-many-signs", "x1", "The", "the", "ÀB"]
    rows = [(["en", "de", None][n % 3], " ".join(common[i] + random.choice(["", "", "", ",", ".", "\t", "\n"]) for i in random.zipf(1.5, 60) % len(common))) for n in range(150)]
    rows += [("en", None), ("en", ""), (None, " .,; "), ("fr", "one"), ("de", "new york city " * 40), ("de", "new york city " * 40), ("en", "a " * 3000)]
    return rows


def test_same_phrases_as_plain_counting(spark, texts):
    table = spark.createDataFrame([(lang, text, 1, "x") for lang, text in texts], "lang string, text string, n int, word string").repartition(5)
    for least, top in ((10, 2000), (3, 7)):
        assert sorted(tuple(r) for r in collocations.collocations(table, least=least, top=top).collect()) == plain(texts, least, top)


def test_nothing_frequent_and_no_rows(spark):
    table = spark.createDataFrame([("en", "a b c")], "lang string, text string")
    assert collocations.collocations(table).count() == 0
    assert collocations.collocations(table.limit(0)).count() == 0


def test_words_that_share_a_number_are_told_apart(monkeypatch):
    monkeypatch.setattr(quotient_filter, "mix", lambda x: x & np.uint64(0))
    words, _, n = collocations.count_words(b"first-long-word second-long-words first-long-word", 0)
    assert sorted(words) == [b"first-long-word", b"first-long-word", b"second-long-words"] and set(n.tolist()) == {1}


def test_filters_keep_every_key_and_count():
    random = np.random.default_rng(1)
    for width in (1, 2, 5):
        keys = [random.integers(0, 9, 5000).astype(np.uint64) << np.uint64(7 * i) for i in range(width)]
        want = Counter(zip(*[k.tolist() for k in keys]))
        halves = [quotient_filter.count(quotient_filter.permute([k[part] for k in keys])) for part in (slice(0, 999), slice(999, None))]
        found = Counter()
        for half in halves:
            for block in quotient_filter.pack(half, 6):
                lead, n = quotient_filter.unpack(*block, 6)
                found.update(dict(zip(zip(*[k.tolist() for k in quotient_filter.permute(lead)]), n.tolist())))
        assert found == want
        merged, n = quotient_filter.merge(halves)
        assert dict(zip(zip(*[k.tolist() for k in quotient_filter.permute(merged)]), n.tolist())) == want


def test_different_keys_with_one_leading_number():
    lead, rest = np.full(6, 7, np.uint64), np.array([2, 1, 2, 1, 3, 2], np.uint64)
    (_, rest), n = quotient_filter.count([lead, rest])
    assert dict(zip(rest.tolist(), n.tolist())) == {1: 2, 2: 3, 3: 1} and len(n) == 3
