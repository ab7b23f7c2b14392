"""A small, forgiving reader of HTML into blocks of text inside a tree of elements."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

# A quote delimits a value only directly after "="; anywhere else it is an ordinary
# character, and the tag ends at the next ">".  So does a tag whose quote is never closed.
ATTRIBUTES = r"(?:[\s/]++|[^\s/>][^\s/>=]*+(?:\s*+=\s*+(?:\"[^\"]*+\"|'[^']*+'|[^\s>]*+))?+)*+"
TOKEN = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    r"|<(?P<raw>script|style|template|noscript|iframe|svg|textarea|select|title)\b" + ATTRIBUTES + r">.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<[!?][^>]*>"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>" + ATTRIBUTES + r")>",
    re.IGNORECASE | re.DOTALL,
)
ATTRIBUTE = re.compile(r"([^\s=/\"']+)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))")
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark meter "
    "q s samp small span strike strong sub sup time tt u var wbr input".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# An element that a new one of the listed kinds closes.
CLOSED_BY = {
    "p": set(
        "address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split()
    ),
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr", "tbody", "tfoot"},
    "td": {"td", "th", "tr", "tbody", "tfoot"},
    "th": {"td", "th", "tr", "tbody", "tfoot"},
}
NAMING = ("class", "id", "role", "itemprop")


@dataclass
class Node:
    """An element, or with tag "" a run of text directly inside one."""

    tag: str
    parent: int
    depth: int
    names: tuple[str, ...] = ()
    attributes: dict[str, str] = field(default_factory=dict)
    text: str = ""
    linked: int = 0


def _names(attributes: dict[str, str]) -> tuple[str, ...]:
    named = " ".join(attributes[a] for a in NAMING if a in attributes)
    return tuple(part.lower() for part in NAME_PART.findall(named))


def parse(page: str) -> list[Node]:
    """The page's nodes in order, parents first.  Inline elements belong to the text around them.

    Character references are decoded and white space inside a run becomes one
    space.  Missing end tags are supplied, surplus ones ignored.
    """
    nodes, stack, pieces = [Node("html", -1, 0)], [0], []
    open_tags: Counter[str] = Counter()
    in_link = linked = 0

    def close_run() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            nodes.append(Node("", stack[-1], len(stack), text=text, linked=min(linked, len(text))))
        pieces.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        pieces.append(text)
        linked += len(text) if in_link else 0

    def close_element() -> str:
        tag = nodes[stack.pop()].tag
        open_tags[tag] -= 1
        return tag

    at = 0
    for token in TOKEN.finditer(page):
        if token.start() > at:
            add(page[at : token.start()])
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            if tag == "br":
                pieces.append(" ")
            elif tag == "a":
                in_link = not token["end"]
            continue
        close_run()
        if token["end"]:
            if open_tags[tag]:
                while close_element() != tag:
                    pass
                in_link = 0
            continue
        while len(stack) > 1 and tag in CLOSED_BY.get(nodes[stack[-1]].tag, ()):
            close_element()
        if tag in VOID or tag in ("html", "body"):
            continue
        attributes = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(token["attributes"])}
        nodes.append(Node(tag, stack[-1], len(stack), _names(attributes), attributes))
        stack.append(len(nodes) - 1)
        open_tags[tag] += 1
    add(page[at:])
    close_run()
    return nodes
