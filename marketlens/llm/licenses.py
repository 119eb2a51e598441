"""License wording in documents, found by matching templates with optional and replaceable regions.

A template is plain wording with two kinds of markup: `<<optional>> ... <</optional>>` may be left out, and
`<<any 0-40>>` stands for any words, so many of them. Each template is compiled into an automaton over
words. It accepts a stretch of a text only if all mandatory wording is there, word for word; case,
punctuation and line breaks don't matter.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import product
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Short phrases that name a license, by label.
PHRASES = {
    "gpl": "GNU General Public License",
    "apache": "Apache License",
    "cc-by": "CC BY",
    "mit": "MIT License",
}

_AS_IS = """
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.
"""

_TERMS = {"BY": ["Attribution"], "NC": ["NonCommercial", "Non Commercial"], "SA": ["ShareAlike", "Share Alike"], "ND": ["NoDerivatives", "NoDerivs", "No Derivatives"]}


def _creative_commons(terms: str, version: str) -> tuple[str, ...]:
    """The short name and the spelled-out ones."""
    names = product(*(_TERMS[t] for t in terms.split()))
    return f"CC {terms} {version}", *(f"Creative Commons {' '.join(n)} <<optional>>License<</optional>> {version}" for n in names)


def _versioned(name: str, version: str) -> tuple[str, ...]:
    return f"{name} <<optional>>Version<</optional>> {version}", f"{name} v {version}", f"{name} v{version}"


def _gnu(version: str) -> tuple[str, ...]:
    notice = "GNU General Public License <<optional>>as published by the Free Software Foundation <<optional>>either<</optional>><</optional>>"
    return f"{notice} version {version}", f"GNU General Public License v{version}", f"GNU GPL version {version}", f"GPL v{version}", f"GPLv{version}"


_BSD_CONDITIONS = """
    Redistribution and use in source and binary forms, with or without modification, are permitted provided that
    the following conditions are met: <<any 0-1>> Redistributions of source code must retain the above copyright
    notice, this list of conditions and the following disclaimer. <<any 0-1>> Redistributions in binary form must
    reproduce the above copyright notice, this list of conditions and the following disclaimer in the
    documentation and/or other materials provided with the distribution.
"""

#: Public license notices and texts as templates, by SPDX identifier; some have several wordings.
TEMPLATES: dict[str, str | tuple[str, ...]] = {
    "GPL-2.0": _gnu("2"),
    "GPL-3.0": _gnu("3"),
    "LGPL": ("GNU Lesser General Public License", "GNU Library General Public License"),
    "AGPL": "GNU Affero General Public License",
    "Apache-2.0": ("Apache License <<optional>>the<</optional>> <<optional>>Version<</optional>> 2.0", "Apache License v2", "Apache Software License 2.0"),
    **{f"CC-{t.replace(' ', '-')}-{v}": _creative_commons(t, v) for t in ("BY", "BY SA", "BY NC", "BY ND", "BY NC SA", "BY NC ND") for v in ("1.0", "2.0", "2.5", "3.0", "4.0")},
    "CC0-1.0": (
        "CC0",
        "Creative Commons Zero",
        "dedicated all copyright and related and neighboring rights to this <<any 1-3>> to the public domain worldwide",
    ),
    "MPL-1.1": _versioned("Mozilla Public License", "1.1"),
    "MPL-2.0": _versioned("Mozilla Public License", "2.0"),
    "EPL-1.0": _versioned("Eclipse Public License", "1.0"),
    "EPL-2.0": _versioned("Eclipse Public License", "2.0"),
    "BSL-1.0": _versioned("Boost Software License", "1.0"),
    "CDDL-1.0": "Common Development and Distribution License",
    "EUPL-1.2": _versioned("European Union Public Licence", "1.2"),
    "OFL-1.1": _versioned("SIL Open Font License", "1.1"),
    "Zlib": """
        Permission is granted to anyone to use this software for any purpose, including commercial applications, and to
        alter it and redistribute it freely, subject to the following restrictions
    """,
    "Artistic-2.0": _versioned("Artistic License", "2.0"),
    "Unlicense": "free and unencumbered software released into the public domain",
    "MIT": """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the <<any 1-3>>), to deal in the <<any 1-3>> without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        <<any 1-3>>, and to permit persons to whom the <<any 1-3>> is furnished to do so, subject to the following
        conditions: The above copyright notice and this permission notice <<optional>>(including the next
        paragraph)<</optional>> shall be included in all copies or substantial portions of the <<any 1-3>>.
    """
    + _AS_IS,
    "ISC": """
        Permission to use, copy, modify, and<<optional>>/or<</optional>> distribute this software for any purpose with
        or without fee is hereby granted, provided that the above copyright notice and this permission notice appear
        in all copies.
    """,
    "BSD": _BSD_CONDITIONS,
    "BSD-2-Clause": ("BSD 2 Clause", "Simplified BSD License"),
    "BSD-3-Clause": (
        "BSD 3 Clause",
        "New BSD License",
        "Modified BSD License",
        _BSD_CONDITIONS
        + """
        <<any 0-1>> Neither the name of <<any 1-20>> may be used to endorse or promote products derived from this software
        without specific prior written permission.
        """,
    ),
}

_TO_WORDS = bytes(b if chr(b) in "0123456789abcdefghijklmnopqrstuvwxyz" or b >= 0x80 else b + 32 if chr(b).isupper() else 32 for b in range(256))


def words_of(text: bytes) -> list[bytes]:
    """Runs of digits, ASCII letters (lower-cased) and characters beyond ASCII."""
    return text.translate(_TO_WORDS).split()


class Match(NamedTuple):
    label: str
    start: int  # of the first word
    end: int  # after the last word


class Automaton:
    """All templates as one nondeterministic automaton.

    A state is a place in a template; its edges lead on over one word, or over any word. States are
    expanded at compile time, so skipped optional regions cost nothing while matching.
    """

    def __init__(self, templates: Iterable[tuple[str, str]]):
        self.words: list[dict[bytes, tuple[int, ...]]] = []  # by state: where a word leads
        self.any: list[tuple[int, ...]] = []  # by state: where any word leads
        self.accepts: list[tuple[str, ...]] = []
        starts: dict[bytes, list[int]] = {}
        for label, template in templates:
            entry = self._compile(label, template)
            if self.any[entry] or self.accepts[entry]:
                raise ValueError(f"template {label} has to begin with mandatory wording")
            for word in self.words[entry]:
                starts.setdefault(word, []).append(entry)
        self.starts = {word: tuple(entries) for word, entries in starts.items()}

    def _compile(self, label: str, template: str) -> int:
        steps: list[bytes | None] = []  # None: any word
        skips: dict[int, set[int]] = {}  # from a place to later ones, over what may be left out
        opened: list[int] = []
        for mark, low, high, text in re.findall(r"<<(/?optional|any (\d+)-(\d+))>>|((?:(?!<<).)+)", template, re.DOTALL):
            if mark == "optional":
                opened.append(len(steps))
            elif mark == "/optional":
                skips.setdefault(opened.pop(), set()).add(len(steps))
            elif mark:
                begin = len(steps)
                steps += [None] * int(high)
                for k in range(int(low), int(high)):
                    skips.setdefault(begin + k, set()).add(len(steps))
            else:
                steps += words_of(text.encode())
        if opened:
            raise ValueError(f"template {label} has an optional region without an end")
        base, end = len(self.any), len(steps)

        def reach(place: int) -> set[int]:
            found, todo = set(), [place]
            while todo:
                if (at := todo.pop()) not in found:
                    found.add(at)
                    todo += skips.get(at, ())
            return found

        for place in range(end + 1):
            now = reach(place)
            by_word: dict[bytes, list[int]] = {}
            for at in now - {end}:
                if steps[at] is not None:
                    by_word.setdefault(steps[at], []).append(base + at + 1)
            self.words.append({w: tuple(s) for w, s in by_word.items()})
            self.any.append(tuple(base + at + 1 for at in now - {end} if steps[at] is None))
            self.accepts.append((label,) if end in now else ())
        return base

    def matches(self, words: list[bytes]) -> Iterator[Match]:
        """Every accepted stretch: for each template and last word, the one that started last."""
        starts, active, upto = self.starts, {}, 0
        for first in [i for i, w in enumerate(words) if w in starts]:
            if first < upto:
                continue  # went by while an earlier match was being followed
            at = first
            while at < len(words) and (active or at == first):
                word, after = words[at], {}
                for state, began in [*active.items(), *((s, at) for s in starts.get(word, ()))]:
                    for to in self.words[state].get(word, ()) + self.any[state]:
                        after[to] = max(began, after.get(to, 0))
                at += 1
                for state, began in after.items():
                    for label in self.accepts[state]:
                        yield Match(label, began, at)
                active = after
            active, upto = {}, at


def find_licenses(text: Column, phrases: dict[str, str] = PHRASES, templates: dict[str, str | tuple[str, ...]] = TEMPLATES) -> Column:
    """A struct of what a text says of licenses; null texts count as empty.

    Each template's label also matches as an identifier in a source file's `SPDX-License-Identifier` line.

    n_words: its words; places: {label, start, end} of all phrases, by start; labels: those of matched
    templates, distinct and sorted; covered: the share of the text's words in matched wording, 0 to 1.
    """
    named = {f"phrase {label}": label for label in phrases}
    both = [*((f"phrase {label}", p) for label, p in phrases.items())]
    both += [(label, t) for label, wordings in templates.items() for t in ([wordings] if isinstance(wordings, str) else wordings)]
    both += [(label, f"SPDX License Identifier {label}") for label in templates]
    automaton = Automaton(both)
    place = pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
    result = pa.struct([("n_words", pa.int64()), ("places", pa.list_(place)), ("labels", pa.list_(pa.string())), ("covered", pa.float64())])

    def scan(text: bytes) -> dict:
        words = words_of(text)
        found = sorted(automaton.matches(words), key=lambda m: (m.start, m.end, m.label))
        covered, upto = 0, 0
        for m in found:
            covered += max(0, m.end - max(upto, m.start))
            upto = max(upto, m.end)
        return {
            "n_words": len(words),
            "places": [m._replace(label=named[m.label])._asdict() for m in found if m.label in named],
            "labels": sorted({m.label for m in found} - set(named)),
            "covered": covered / len(words) if words else 0.0,
        }

    @F.arrow_udf("n_words long, places array<struct<label string, start long, end long>>, labels array<string>, covered double")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([scan(t.as_py() or b"") for t in texts], type=result)

    return of(text.cast("binary"))
