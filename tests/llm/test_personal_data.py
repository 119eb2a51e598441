"""Personal data spans against plain patterns, and the tagger against made-up spans. All personal data here is made up."""

import re

import numpy as np
import pytest

from marketlens.llm import personal_data, tagger
from marketlens.llm.personal_data import KINDS, Span, known_spans, luhn, reconcile

ODD = [
    "", " ", "+", "@", "a@b", "a@b.c", "a@b.c@d.e", "x@y.z_q@w.e", "a@b..c", ".@a.b", "é@b.de", "1.2.3.4.5.6.7.8", "300.1.2.3 1.2.3.4", "0.00.000.0000",
    "4111 1111 1111 1111", "4111-1111 11111111.", "4111  1111 1111 1111", "4111111111111112", "+1 (407) 555-7710", "+1 () 5", "+49 30 12345678 9 x", "+1+2 345 678 9012 3456",
    "9" * 5000, "1." * 3000, "a" * 5000 + "@" + "b" * 5000, "+" + "1 " * 4000, "٣٤ 1.2.3.4", "😀 a@b.cd".encode("utf-16", "surrogatepass").decode("utf-16"),
]


def plain(text):
    digits = lambda s: re.sub("[^0-9]", "", s)
    found = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) < 256 for p in m[0].split("."))]
    found += [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 14 <= len(digits(m[0])) <= 19 and luhn(digits(m[0]))]
    found += [(m.start(), 3, m.end()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 10 <= len(digits(m[0])) <= 15]
    return sorted(found)


def test_known_spans_are_those_of_the_plain_patterns():
    random = np.random.default_rng(2)
    made = ["".join(random.choice(list("aZ1234567890..@@+ -()_é"), 40)) for _ in range(5000)]
    for text in ODD + made:
        assert [tuple(s) for s in known_spans(text)] == plain(text), text[:80]


def test_luhn():
    assert luhn("4111111111111111") and luhn("79927398713") and not luhn("79927398710")


def test_gradient_is_the_slope_of_the_loss():
    model, random = tagger.Tagger.new(KINDS, 1), np.random.default_rng(0)
    model.weights = {name: w.astype(np.float64) for name, w in model.weights.items()}
    x, y = random.integers(0, tagger.CLASSES, (12, 3)).astype(np.uint8), np.zeros((12, 3), dtype=int)
    y[3:6, 0], y[7, 1] = [1, 2, 2], 3
    _, slope = model.loss(x, y)
    for name, at in {"in": (0, x[4, 0], 5), "loop": (1, 3, 9), "out": (5, 2), "tags": (1,), "next": (2, 0), "first": (0,)}.items():
        w, was = model.weights[name], model.weights[name][at]
        w[at] = was + 1e-2
        above = model.loss(x, y)[0]
        w[at] = was - 1e-2
        below = model.loss(x, y)[0]
        w[at] = was
        assert slope[name][at] == pytest.approx((above - below) / 2e-2, rel=1e-2, abs=1e-4), name


def test_decoding_finds_the_best_path():
    model, random = tagger.Tagger.new(("a",), 3), np.random.default_rng(3)
    scores = random.normal(0, 2, (5, 4, 3)).astype(np.float32)
    move, first = model._next(), model._first()
    paths = np.array(np.meshgrid(*[range(3)] * 5)).reshape(5, -1).T
    for window in range(4):
        value = [first[p[0]] + sum(scores[t, window, p[t]] for t in range(5)) + sum(move[p[t], p[t + 1]] for t in range(4)) for p in paths]
        assert model.decode(scores)[:, window].tolist() == paths[int(np.argmax(value))].tolist()


def test_windows_are_reconciled():
    one, other = Span(10, 0, 20), Span(18, 1, 24)
    assert reconcile([(one, 0.95), (one, 0.99), (other, 0.9)]) == [one]
    assert reconcile([(Span(40, 3, 48), 0.9), (Span(44, 3, 60), 0.95)]) == [Span(40, 3, 60)]
    assert reconcile([]) == []


@pytest.fixture(scope="module")
def model():
    passages = ["the quick brown fox jumps over a lazy dog and goes home", "all of them said that nothing had been seen there", "les enfants jouent dans la rue depuis midi"]
    return personal_data.train(personal_data.made_up(passages))


def test_tagger_finds_made_up_spans_it_has_not_seen(model):
    samples = personal_data.made_up(["they went there twice and came back with nothing", "nobody knew what it was for"], 200, seed=9)
    texts = [text[: personal_data.WINDOW] for text, _ in samples]
    want = {(n, s) for n, (_, spans) in enumerate(samples) for s in spans if s.end < personal_data.WINDOW}
    found = {(n, s) for n, spans in enumerate(personal_data.tagged_spans(texts, model)) for s in spans if s.end < personal_data.WINDOW}
    assert len(found & want) > 0.7 * len(want)
    assert len(found - want) < 0.05 * len(want)


def test_column_has_known_spans_and_more(spark, model):
    texts = [*ODD, None, "call (407) 555-7710 now", "plain words only " * 2000]
    table = spark.createDataFrame([(n, t) for n, t in enumerate(texts)], "n int, text string")
    rows = {r.n: r.f for r in table.select("n", personal_data.find(table.text, model).alias("f")).collect()}
    for n, text in enumerate(texts):
        known, every = ([(s.start, KINDS.index(s.kind), s.end) for s in part] for part in (rows[n].known, rows[n].all))
        assert known == plain(text or "") and set(known) <= set(every) and every == sorted(every)
    assert rows[len(texts) - 1].all == []


def test_fit_without_documents(spark):
    assert personal_data.fit(spark.createDataFrame([], "text string")).kinds == KINDS
