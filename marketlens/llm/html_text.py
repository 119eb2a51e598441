"""The main text of web pages: boosted trees judge the nodes of a page, and a decoder makes them agree.

The trees see how dense a node's text is, how much of it is links, the words in its tag and attributes, its
depth and how it compares with its siblings. They learn from the pages themselves: pages that mark their
article show what main text looks like. Its text is also put into made-up layouts, with and without telling
names, so that the trees don't rely on one kind of markup.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.trees import Trees, boost

#: Words in tags, classes, ids and roles that mark parts around the main text.
AROUND = set(
    "nav navbar navigation menu submenu header masthead footer foot sidebar side aside related recommended recommendations ad ads advert "
    "adverts advertisement adsense sponsor sponsored promo promotion banner cookie cookies consent gdpr notice alert popup modal overlay newsletter "
    "subscribe subscription signup form login search share sharing social comment comments disqus respond reply replies breadcrumb breadcrumbs "
    "pagination pager toolbar widget copyright legal disclaimer toc skip hidden complementary contentinfo dialog".split()
)
#: Words that mark the main text.
MAIN = set("article main content post entry story text articlebody prose".split())

#: Elements whose text is never shown as part of a page.
UNSHOWN = set("head script style template noscript svg iframe object canvas audio video textarea select".split())
#: What can stand in a head, besides scripts, styles and the title; the first has text of its own that isn't shown.
HEAD_TEXT, HEAD = {"noscript", "template", "noframes"}, {"html", "head", "base", "basefont", "bgsound", "link", "meta"}
#: Elements that run along in the text around them.
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Those of them that part the text around them.
BREAKS = {"br", "hr"}
#: What an element closes when it starts right inside one of these.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}

#: An attribute: its name and its value, in which a quote only opens a text right after the equals sign.
ATTRIBUTE = re.compile(r"""([^\s/>][^\s/>=]*+)(?:\s*+=\s*+("[^"]*"|'[^']*'|(?!["'])[^\s>]*+))?+""")
#: Comments and declarations; tags; text.
TOKENS = re.compile(
    rf"""<!--(?:-?>|.*?(?:--!?>|\Z)) | <[!?][^>]*> | </(?![a-z])[^>]*>
    | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attrs>(?:[\s/]++|{ATTRIBUTE.pattern})*+)> | (?P<text><?[^<]*)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
#: Ends of the elements that hold no markup.
RAW_ENDS = {tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>", re.IGNORECASE) for tag in ("script", "style", "textarea", "title")}
TELLING = ("class", "id", "role", "itemprop", "data-part")

TRAINING_PAGES = 400
SWITCH = 2.0  # log-odds that it takes to leave main text within main text


def _self_closed(attributes: str) -> bool:
    """Whether a tag ends in a slash of its own, not one that belongs to a value without quotes."""
    return attributes.endswith("/") and ATTRIBUTE.sub("", attributes).endswith("/")


class Page:
    """The block elements of a page in document order, and its text in pieces, each with its element.

    Text in elements such as `canvas` or `svg` isn't shown. Where such an element is self-closed, or its end tag is
    missing, it is taken for empty: browsers may hide the rest of the page then, but that text is meant to be read.
    """

    def __init__(self, source: str):
        self.parent, self.names, self.tags, self.label = [-1], [[]], ["#page"], [None]
        self.pieces: list[tuple[int, str, bool]] = []  # element, text, whether in a link
        open_, link, unshown = [0], False, []
        last_ends: dict[str, int] = {}

        def hides(tag: str) -> bool:
            if tag not in last_ends:
                last_ends[tag] = max((m.start() for m in re.finditer(rf"</{tag}(?=[\s/>])", source, re.IGNORECASE)), default=-1)
            return tag == "head" or (last_ends[tag] > at and not _self_closed(token["attrs"]))

        at = 0
        while at < len(source):
            token = TOKENS.match(source, at)
            at = token.end()
            text, tag = token["text"], (token["tag"] or "").lower()
            if unshown == ["head"]:  # its end tag may be left out, and that of the body's start too
                if tag in HEAD_TEXT | HEAD and not token["end"]:
                    unshown += {tag} & HEAD_TEXT
                    continue
                if (text and not text.isspace()) or (tag and (not token["end"] or tag == "body")):
                    unshown.clear()
            if text:
                if not unshown:
                    self.pieces.append((open_[-1], html.unescape(text) if "&" in text else text, link))
            elif not tag:
                continue
            elif tag in RAW_ENDS and not token["end"]:
                # Within a drawing these can be self-closed, elsewhere the slash means nothing.
                if not (unshown[-1:] == ["svg"] and _self_closed(token["attrs"])):
                    end = RAW_ENDS[tag].search(source, at)
                    at = end.end() if end else len(source)
            elif unshown:
                if tag == unshown[-1]:
                    if token["end"]:
                        unshown.pop()
                    elif hides(tag):
                        unshown.append(tag)
            elif tag == "a":
                link = not token["end"]
            elif tag in VOID:
                if tag in BREAKS:
                    self.pieces.append((open_[-1], " ", False))
            elif tag in INLINE:
                continue
            elif token["end"]:
                for k in range(len(open_) - 1, 0, -1):
                    if self.tags[open_[k]] == tag:
                        del open_[k:]
                        break
                self.pieces.append((open_[-1], " ", False))
            elif tag in UNSHOWN:
                if hides(tag):
                    unshown.append(tag)
            else:
                closes = CLOSES.get(tag, ())
                while self.tags[open_[-1]] == "p" or self.tags[open_[-1]] in closes:
                    open_.pop()
                known = {k.lower(): v.strip("\"'") for k, v in reversed(ATTRIBUTE.findall(token["attrs"])) if k.lower() in TELLING} if token["attrs"] else {}
                self.label.append(known.pop("data-part", None))
                said = re.sub(r"(?<=[a-z])(?=[A-Z])", " ", " ".join(known.values())).lower()
                self.names.append([tag, *re.findall(r"[a-z]+", said)] if known else [tag])
                self.tags.append(tag)
                self.parent.append(open_[-1])
                open_.append(len(self.tags) - 1)
                self.pieces.append((open_[-1], " ", False))

    def features(self) -> np.ndarray:
        n = len(self.tags)
        own, links, marks = [0] * n, [0] * n, [0] * n
        for at, text, link in self.pieces:
            if text != " ":
                size = len(text.strip())
                own[at] += size
                links[at] += size * link
                marks[at] += text.count(".") + text.count(",")
        text, nodes, children = own.copy(), [1] * n, [0] * n
        for i in range(n - 1, 0, -1):
            up = self.parent[i]
            text[up] += text[i]
            links[up] += links[i]
            marks[up] += marks[i]
            nodes[up] += nodes[i]
            children[up] += 1
        depth, around, main, nearest = [0] * n, [0] * n, [0] * n, [0] * n
        for i in range(1, n):
            up, names = self.parent[i], self.names[i]
            depth[i] = depth[up] + 1
            around[i] = sum(w in AROUND for w in names)
            main[i] = sum(w in MAIN for w in names)
            # The innermost element with a telling name speaks for all within.
            nearest[i] = -1 if around[i] else 1 if main[i] else nearest[up]
        up = np.array(self.parent).clip(0)
        own, text, links, marks, nodes, children = (np.array(x, dtype=float) for x in (own, text, links, marks, nodes, children))
        prose = [t in ("p", "h1", "h2", "h3", "blockquote", "pre") for t in self.tags]
        columns = [
            np.log1p(own), np.log1p(text), links / (text + 1), marks / (text + 1), np.log1p(text / nodes), np.log1p(nodes),
            depth, around, main, nearest, np.log1p(children[up]), np.log1p(text[up] / np.maximum(children[up], 1)),
            links[up] / (text[up] + 1), text / (text[up] + 1), np.log1p(text[up]), prose, [t in ("li", "ul", "ol") for t in self.tags],
        ]
        return np.array(columns, dtype=float).T

    def main_text(self, log_odds: np.ndarray) -> str:
        """Text of the elements that the best consistent labelling takes for main text.

        Going down a page, elements are neutral, then main text, then boilerplate; no element may go back, so
        there is no main text in boilerplate. Of all such labellings this is the one with most log-odds.
        """
        n = len(self.tags)
        if n == 1:  # plain text, without any elements
            log_odds = np.ones(1)
        neutral, main, around = [0.0] * n, log_odds.tolist(), (-log_odds).tolist()
        for i in range(n - 1, 0, -1):
            up = self.parent[i]
            around[up] += around[i]
            main[up] += max(main[i], around[i] - SWITCH)
            neutral[up] += max(neutral[i], main[i], around[i])
        state = [0] * n  # 0: neutral, 1: main text, 2: boilerplate
        for i in range(n):
            above = state[self.parent[i]] if i else 0
            if above == 2 or (above == 1 and around[i] - SWITCH > main[i]):
                state[i] = 2
            elif above == 1 or main[i] >= max(neutral[i], around[i]):
                state[i] = 1
            else:
                state[i] = 2 if around[i] > neutral[i] else 0
        return " ".join("".join(text if state[at] == 1 else " " for at, text, _ in self.pieces).split())


def _texts(page: Page) -> tuple[list[str], list[str]]:
    """Paragraphs inside and outside of the article, for pages that mark it."""
    inside, blocks = [False] * len(page.tags), {}
    for i in range(1, len(page.tags)):
        inside[i] = inside[page.parent[i]] or page.tags[i] in ("article", "main")
    for at, text, _ in page.pieces:
        blocks[at] = blocks.get(at, "") + text
    texts = [(inside[at], " ".join(t.split())) for at, t in blocks.items()]
    return [t for own, t in texts if own and t], [t for own, t in texts if not own and t]


def _layout(rng: np.random.Generator, article: list[str], rest: list[str]) -> str:
    """A made-up page around given texts; `data-part` says what each element is."""

    def one(options: Iterable[str]) -> str:
        options = sorted(options)
        return options[rng.integers(len(options))]

    def block(part: str, inner: str) -> str:
        kind = rng.random()
        named = {"main": ["article", "main"], "around": ["nav", "header", "footer", "aside", "form"]}[part]
        words = MAIN if part == "main" else AROUND
        tag = one(named) if kind < 0.4 else one(["div", "section"])
        name = f' {one(["class", "id"])}="{one(words)}-{one(["box", "wrap", "area", "x"])}"' if kind >= 0.4 and rng.random() < (0.5 if part == "main" else 0.8) else ""
        return f'<{tag}{name} data-part="{part}">{inner}</{tag}>'

    def around() -> str:
        texts = [html.escape(one(rest or ["Home"])) for _ in range(rng.integers(1, 7))]
        kind = rng.random()
        if kind < 0.4:
            return block("around", '<ul data-part="around">' + "".join(f'<li data-part="around"><a href="#">{t[:30]}</a></li>' for t in texts) + "</ul>")
        if kind < 0.7:  # such as comments: they read like main text
            name = f'<div class="{one(["comments", "comment-list", "cookie-notice", "sidebar", "related"])}" data-part="around">'
            return name + "".join(f'<p data-part="around">{html.escape(one(article))}</p>' for _ in texts) + "</div>"
        return block("around", texts[0])

    title, paragraph = one(["h1", "h2", "p"]), one(["p", "p", "div"])
    tags = [title if len(article) > 1 else paragraph, *[paragraph] * (len(article) - 1)]
    body = [f'<{tag} data-part="main">{html.escape(t)}</{tag}>' for tag, t in zip(tags, article)]
    for _ in range(rng.integers(0, 3)):
        body.insert(rng.integers(len(body) + 1), around())
    parts = [around() for _ in range(rng.integers(0, 3))] + [block("main", "".join(body))] + [around() for _ in range(rng.integers(0, 4))]
    return "<body>" + (f"<div>{''.join(parts)}</div>" if rng.random() < 0.5 else "".join(parts)) + "</body>"


def train(pages: Iterable[str], layouts: int = 4, seed: int = 0) -> Trees:
    """Trees from pages that mark their article; without any, from made-up layouts around a few words."""
    rng = np.random.default_rng(seed)
    rows, truth = [], []
    found = [(page, *_texts(page)) for page in map(Page, pages)]
    found = [f for f in found if f[1]] or [(None, ["A title", "Some words, and more of them.", "Short."], ["Home", "About us"])] * 20
    for page, article, rest in found:
        for made in range(layouts + (page is not None)):
            shown = page if made == layouts else Page(_layout(rng, article, rest))
            if made == layouts:
                inside = [False] * len(shown.tags)
                for i in range(1, len(inside)):
                    inside[i] = inside[shown.parent[i]] or shown.tags[i] in ("article", "main")
                label = [None if t in ("#page", "html", "body") else "main" if own else "around" for t, own in zip(shown.tags, inside)]
            else:
                label = shown.label
            known = [i for i, part in enumerate(label) if part]
            rows.append(shown.features()[known])
            truth += [label[i] == "main" for i in known]
    return boost(np.concatenate(rows), np.array(truth, dtype=float))


def extract(source: Column, trees: Trees) -> Column:
    """The main text of a column of HTML pages: white space single, blocks joined by a space, empty if there is none.

    Character references are decoded. Null counts as empty.
    """

    @F.arrow_udf("string")
    def of(sources: pa.Array) -> pa.Array:
        def texts() -> Iterator[str]:
            for start in range(0, len(sources), 200):
                pages = [Page(s.as_py() or "") for s in sources[start : start + 200]]
                rows = [p.features() for p in pages]
                odds = np.split(trees.log_odds(np.concatenate(rows)), np.cumsum([len(r) for r in rows])[:-1])
                yield from (p.main_text(o) for p, o in zip(pages, odds))

        return pa.array(list(texts()), pa.string())

    return of(source)


def fit(pages: DataFrame, source: str = "html", key: str = "page_id", count: int = TRAINING_PAGES) -> Trees:
    """Trees learned from a bounded sample: about `count` pages, drawn by a hash of their key."""
    share = min(1.0, count / max(1, pages.count()))
    draw = F.pmod(F.xxhash64(F.col(key).cast("string"), F.lit("pages")), F.lit(1 << 30)) / (1 << 30)
    return train(sorted(r[0] for r in pages.where((draw < share) & F.col(source).isNotNull()).select(source).collect()))
