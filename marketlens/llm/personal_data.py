"""Personal data in texts: e-mail and IP addresses, payment cards and phone numbers.

Usual spellings are found by exact patterns. Unusual ones, such as a phone number without its plus sign or an
address with blanks around the @, are found by a tagger of characters (`tagger`). Texts are cut into overlapping
windows, each window is decoded on its own, and what the windows say is reconciled for the text as a whole.
"""

from __future__ import annotations

import ipaddress
import re
from bisect import bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm import tagger
from marketlens.llm.tagger import Tagger

KINDS = ("email", "ip", "card", "phone")
WINDOW, STRIDE = 96, 48
WINDOWS_AT_A_TIME = 512
#: A span of the tagger counts if every one of its characters is at least this certain.
CERTAIN = 0.9
#: Bounds of the training sample: documents, and made-up spans put into passages of them.
DOCUMENTS, SAMPLES = 300, 1500


class Span(NamedTuple):
    start: int
    kind: int  # its place in KINDS
    end: int


_NAME, _HOST = r"[A-Za-z0-9._%+-]", r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
#: An address right here, and the next one that begins where no name is under way. Possessive, so long words cost nothing.
_EMAIL_HERE, _EMAIL_NEXT = re.compile(f"{_NAME}++{_HOST}"), re.compile(f"(?<!{_NAME}){_NAME}++{_HOST}")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SIGNS = re.compile(r"[0-9@]+")
_NO_DIGITS = re.compile(r"[^0-9]+")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    at = 0
    while found := _EMAIL_HERE.match(text, at) or _EMAIL_NEXT.search(text, at):
        yield found.span()
        at = found.end()


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _at_most_255(digits: str) -> bool:
    digits = digits.lstrip("0") or "0"
    return len(digits) < 4 and int(digits) < 256


def _is_card(text: str) -> bool:
    digits = _NO_DIGITS.sub("", text)
    return 14 <= len(digits) <= 19 and luhn(digits)


def known_spans(text: str) -> list[Span]:
    """Spans in usual spelling, the leftmost ones of each kind that don't overlap, by start and kind."""
    found = [Span(start, 0, end) for start, end in _emails(text)] if "@" in text else []
    if _SIGNS.search(text):
        found += [Span(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(_at_most_255(part) for part in m[0].split("."))]
        found += [Span(m.start(), 2, m.end()) for m in _CARD.finditer(text) if _is_card(m[0])]
    if "+" in text:
        found += [Span(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= len(_NO_DIGITS.sub("", m[0])) <= 15]
    return sorted(found)


def plausible(text: str, span: Span) -> bool:
    """Whether what the tagger marked can be what it says: a whole word or number, of the right make."""
    said = text[span.start : span.end]
    if text[max(0, span.start - 1) : span.start].isalnum() or text[span.end : span.end + 1].isalnum():
        return False
    kind = KINDS[span.kind]
    if kind == "email":
        return bool(re.fullmatch(r"[\w.%+-]+ ?@ ?[\w-]+(?:(?: ?\. ?| dot )[\w-]+)+", said))
    if kind == "ip":
        try:
            return bool(ipaddress.ip_address(said))
        except ValueError:
            return False
    if kind == "card":
        return not re.search(r"[^0-9 ./_-]", said) and _is_card(said)
    return not re.search(r"[^0-9 ()./+-]", said) and 9 <= len(_NO_DIGITS.sub("", said)) <= 15


def windows(text: str) -> list[int]:
    """Starts of the windows with a digit or an @: without one there is no personal data of these kinds."""
    found = {at for m in _SIGNS.finditer(text) for at in range(m.start() // STRIDE - 1, (m.end() - 1) // STRIDE + 1)}
    return [at * STRIDE for at in sorted(found) if at >= 0]


def _tagged(model: Tagger, x: np.ndarray) -> Iterator[tuple[int, int, int, int, float]]:
    """Spans in windows of character classes: window, start, kind, end, certainty."""
    scores = model.scores(x)
    path = model.decode(scores)
    sure = np.take_along_axis(model.certainty(scores), path[:, :, None].astype(np.int64), axis=2)[:, :, 0]
    for window in np.flatnonzero(path.any(axis=0)):
        tags = path[:, window]
        for start in np.flatnonzero(tags % 2 == 1):
            end = start + 1
            while end < len(tags) and tags[end] == tags[start] + 1:
                end += 1
            yield int(window), int(start), int(tags[start]) // 2, int(end), float(sure[start:end, window].min())


def reconcile(spans: list[tuple[Span, float]]) -> list[Span]:
    """One reading of a text from spans of overlapping windows, with their certainties.

    Parts of one span that windows have cut are joined. Of spans that overlap otherwise, the set with the
    largest sum of certainty times length is kept.
    """
    joined: list[tuple[Span, float]] = []
    for kind in range(len(KINDS)):
        for span, sure in sorted(s for s in spans if s[0].kind == kind):
            if joined and joined[-1][0].kind == kind and span.start < joined[-1][0].end:
                last, before = joined.pop()
                span, sure = Span(last.start, kind, max(last.end, span.end)), max(before, sure)
            joined.append((span, sure))
    joined.sort(key=lambda s: s[0].end)
    ends = [span.end for span, _ in joined]
    best: list[tuple[float, int]] = [(0.0, -1)]  # for the first n spans: the sum, and the last span that is in it
    for n, (span, sure) in enumerate(joined):
        taken = best[bisect_right(ends, span.start, hi=n)][0] + sure * (span.end - span.start)
        best.append((taken, n) if taken > best[n][0] else best[n])
    kept, n = [], len(joined)
    while best[n][1] >= 0:
        span = joined[best[n][1]][0]
        kept.append(span)
        n = bisect_right(ends, span.start, hi=best[n][1])
    return kept[::-1]


def tagged_spans(texts: list[str], model: Tagger) -> list[list[Span]]:
    """Spans that the tagger finds in each text."""
    found: list[list[tuple[Span, float]]] = [[] for _ in texts]
    waiting: list[tuple[int, int, np.ndarray]] = []

    def tag() -> None:
        x = np.zeros((WINDOW, len(waiting)), dtype=np.uint8)
        for n, (_, _, part) in enumerate(waiting):
            x[: len(part), n] = part
        for window, start, kind, end, sure in _tagged(model, x):
            owner, at, _ = waiting[window]
            if sure >= CERTAIN:
                found[owner].append((Span(at + start, kind, min(at + end, len(texts[owner]))), sure))
        waiting.clear()

    for owner, text in enumerate(texts):
        starts = windows(text)
        for at in starts:
            waiting.append((owner, at, tagger.codes(text[at : at + WINDOW])))
            if len(waiting) == WINDOWS_AT_A_TIME:
                tag()
    if waiting:
        tag()
    return [[span for span in reconcile(spans) if plausible(text, span)] for text, spans in zip(texts, found)]


def find(text: Column, model: Tagger) -> Column:
    """A struct of `known` and `all`: arrays of (start, kind, end) in characters, by start and then kind.

    `known` are the spans in usual spelling. `all` adds those of the tagger that overlap none of them. Null and empty
    texts have no spans.
    """

    @F.arrow_udf("known array<struct<start: int, kind: string, end: int>>, all array<struct<start: int, kind: string, end: int>>")
    def of(column: pa.Array) -> pa.Array:
        texts = [text or "" for text in column.to_pylist()]
        rows = []
        for text, more in zip(texts, tagged_spans(texts, model)):
            known = known_spans(text)
            new = [s for s in more if not any(s.start < k.end and k.start < s.end for k in known)] if known else more
            rows.append({name: [{"start": s.start, "kind": KINDS[s.kind], "end": s.end} for s in spans] for name, spans in (("known", known), ("all", sorted(known + new)))})
        return pa.array(rows, pa.struct([("known", spans_type), ("all", spans_type)]))

    spans_type = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.string()), ("end", pa.int32())]))
    return of(text)


#: Spellings that training spans are made up from. #: any digit, a and b: words, t: the end of a host name.
SPELLINGS = {
    "email": ("a.b@b.t", "a##@b.t", "a_b@b.b.t", "a @ b.t", "a@b dot t", "a @ b dot t", "a.b @ b . t", "a@b . t"),
    "ip": ("1##.##.1##.#", "##.1##.#.##", "2001:db8::#:##", "fe80::1##:#:2##", "2001:db8:#:##:1##:#:#:##"),
    "card": ("################", "#### #### #### ####", "####-####-####-####", "####.####.####.####", "####/####/####/####", "#### ###### #####"),
    "phone": ("+1 (###) ###-####", "+## ### #######", "(###) ###-####", "###-###-####", "### ### ####", "0### #######", "00## ## #######", "0###/#######", "###.###.####"),
}
#: What looks similar and isn't personal data. x: a hexadecimal digit.
HARMLESS = ("20##-0#-1#", "1#.0#.20##", "1#:##:##", "$#,###.##", "#.##", "v#.#.##", "##%", "(20##)", "@a", "a = \"" + 40 * "x" + "\"", 32 * "x", "#" * 8, "#" * 12, "no. ####", "####", "##,###,###", "978-#-##-######-#")


def _spell(form: str, words: list[str], random: np.random.Generator) -> str:
    fill = {"#": lambda: str(random.integers(10)), "x": lambda: "0123456789abcdef"[random.integers(16)], "t": lambda: ("com", "org", "net", "de", "io")[random.integers(5)]}
    fill |= dict.fromkeys("ab", lambda: words[random.integers(len(words))])
    return re.sub(r"#|x|\b[abt]\b|\ba(?=#|_)|(?<=_)b\b", lambda m: fill[m[0]](), form)


def made_up(passages: list[str], samples: int = SAMPLES, seed: int = 0) -> list[tuple[str, list[Span]]]:
    """Passages with labelled spans: made-up personal data and harmless numbers, put between their words."""
    random = np.random.default_rng(seed)
    words = sorted({w.lower() for p in passages for w in re.findall(r"[A-Za-z]{3,12}", p)}) or ["word"]
    result = []
    for n in range(samples):
        parts = (passages[n % len(passages)] if passages else "").split(" ")
        text, spans = "", []
        for part in np.array_split(np.array(parts, dtype=object), random.integers(2, 5)):
            text += " ".join(part) + ("" if random.random() < 0.1 else " ")
            kind = int(random.integers(-3, len(KINDS)))
            forms = HARMLESS if kind < 0 else SPELLINGS[KINDS[kind]]
            said = _spell(forms[random.integers(len(forms))], words, random)
            if kind == 2:
                said = next(s for s in (said[:-1] + str(d) for d in range(10)) if luhn(_NO_DIGITS.sub("", s)))
            if text and text[-1].isalnum():
                text += ": "
            if kind >= 0:
                spans.append(Span(len(text), kind, len(text) + len(said)))
            text += said + (". " if random.random() < 0.2 else " ")
        result.append((text, spans))
    return result


def train(samples: list[tuple[str, list[Span]]], rounds: int = 8, seed: int = 0) -> Tagger:
    """A tagger from texts with labelled spans; of a longer text, the first window counts."""
    x, y = np.zeros((len(samples), WINDOW), dtype=np.uint8), np.zeros((len(samples), WINDOW), dtype=np.int64)
    for n, (text, spans) in enumerate(samples):
        part = tagger.codes(text[:WINDOW])
        x[n, : len(part)] = part
        for span in spans:
            y[n, span.start : span.end] = 2 * span.kind + 2
            if span.start < WINDOW:
                y[n, span.start] -= 1
    return tagger.train(KINDS, x, y, rounds, seed=seed)


def fit(documents: DataFrame, text: str = "text", most: int = DOCUMENTS) -> Tagger:
    """A tagger trained on passages of up to `most` documents (those whose texts have the smallest hashes), with
    made-up personal data in them. An empty table still gives a tagger: the spans then stand alone."""
    draw = F.pmod(F.xxhash64(text), F.lit(1 << 30))
    # Only so many documents come near the driver that the smallest hashes are surely among them.
    near = (1 << 30) * min(1.0, 4 * most / max(1, documents.count()))
    texts = documents.where((F.length(text) > 0) & (draw <= near)).select(F.substring(text, 1, 2000).alias("text"), draw.alias("draw"))
    drawn = [row.text for row in texts.orderBy("draw", "text").limit(most).collect()]
    passages = [_SIGNS.sub("", part) for t in drawn for part in (t[at : at + 70] for at in range(0, len(t), 400))]
    return train(made_up(passages))
