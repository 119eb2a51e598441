"""Which text of a page is seen at all, on markup that is easily misread, and against Python's own parser."""

import random
from html.parser import HTMLParser

import pytest

from marketlens.llm.html_text import Page


def seen(source):
    return " ".join("".join(text for _, text, _ in Page(source).pieces).split())


@pytest.mark.parametrize("source, text", [
    ("<title-bar>a</title-bar> b", "a b"),
    ("<style-guide>a</style-guide> b", "a b"),
    ("<p title=don't>one</p><p>two it's</p><p>three</p>", "one two it's three"),
    ("<p>co<wbr>op</p>", "coop"),
    ("<!-->a", "a"), ("<!--->a", "a"), ("<!-- > -->a", "a"),
    ("<canvas/>a", "a"), ("<iframe/>a <b>b</b>", "a b"), ("<canvas>no</canvas>a", "a"),
    ("<script data-x='a>b'>no</script>a", "a"),
])
def test_no_text_is_lost(source, text):
    assert seen(source) == text


class Plain(HTMLParser):
    def __init__(self):
        super().__init__()
        self.text = []

    def handle_data(self, data):
        self.text.append(data)


def test_same_text_as_pythons_parser():
    chance = random.Random(1)
    values = ["", "=x", "='a > b'", '="it\'s"', "=don't", "=a/b", " = 'x'", '=""', "=a\"b"]
    for _ in range(2000):
        parts = []
        for n in range(8):
            tag = chance.choice(["div", "p", "b", "title-bar", "x-y"])
            attributes = "".join(f" {chance.choice(['class', 'title', 'data-a', 'id'])}{chance.choice(values)}" for _ in range(chance.randrange(3)))
            parts.append(f"</{tag}>word{n}" if chance.random() < 0.3 else f"<{tag}{attributes}{chance.choice(['', ' ', ' /'])}>word{n}")
        source = "".join(parts)
        plain = Plain()
        plain.feed(source)
        plain.close()
        assert "".join(seen(source).split()) == "".join("".join(plain.text).split()), source
