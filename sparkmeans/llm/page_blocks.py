"""The blocks of text of a web page, in order, with the markup around each.

One pass over the page that never looks back, so that broken markup takes no longer than sound markup.
Comments, scripts, styles and the like hold no text.  Elements that end when another begins may stay open.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from zlib import crc32

PATH_BUCKETS = 256

INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = set("script style template noscript title iframe svg math object".split())
SAME_ENDS = set("li dt dd tr td th option thead tbody tfoot".split())

QUOTED = re.compile(r"\"[^\"]*\"|'[^']*'")
NAME = re.compile(r"</?([a-zA-Z][^\s/>]*)")
NAMED = re.compile(r"\b(?:class|id|role|itemprop)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class Block:
    text: str
    path: int  # one bit for each bucket that a tag or a word of a class or id around the text falls into
    linked: float  # share of the characters that are links


def bit(token: str) -> int:
    return 1 << crc32(token.encode("utf-8", "replace")) % PATH_BUCKETS


def tag_end(html: str, start: int, missing: set[str]) -> int:
    """Where the tag that starts here ends; a ``>`` between quotes doesn't count if the quotes are closed."""
    first = end = html.find(">", start)
    while end >= 0:
        rest = QUOTED.sub("", html[start:end])
        quote = next((c for c in rest if c in "\"'"), None)
        if quote is None:
            return end
        close = -1 if quote in missing else html.find(quote, end)
        if close < 0:
            missing.add(quote)
            return first
        start = close + 1
        end = html.find(">", start)
    return first


def blocks_of(html: str) -> list[Block]:
    """All blocks with visible characters; white space within a block counts as one space."""
    found: list[Block] = []
    open_tags: list[tuple[str, int]] = []
    n_open: Counter[str] = Counter()
    texts: list[str] = []
    links = position = 0
    missing: set[str] = set()

    def end_block() -> None:
        nonlocal links
        text = " ".join("".join(texts).split())
        if text:
            found.append(Block(text, open_tags[-1][1] if open_tags else 0, min(1.0, links / len(text))))
        texts.clear()
        links = 0

    def close(name: str) -> None:
        while n_open[name]:
            last = open_tags.pop()[0]
            n_open[last] -= 1
            if last == name:
                break

    while position < len(html):
        start = html.find("<", position)
        start = len(html) if start < 0 else start
        if start > position:
            text = unescape(html[position:start])
            texts.append(text)
            links += len(text) if n_open["a"] else 0
        if start == len(html):
            break
        if html.startswith("<!--", start):
            end = html.find("-->", start + 4)
            position = len(html) if end < 0 else end + 3
            continue
        name = NAME.match(html, start)
        if not name:
            if html[start + 1 : start + 2] in ("!", "?", "/"):
                end = html.find(">", start)
                position = len(html) if end < 0 else end + 1
            else:  # a plain less-than sign
                texts.append("<")
                position = start + 1
            continue
        tag, end = name[1].lower(), tag_end(html, name.end(), missing)
        if end < 0:
            break
        position = end + 1
        if html[start + 1] == "/":
            if tag not in INLINE:
                end_block()
            close(tag)
            continue
        if tag in HIDDEN:
            ending = re.compile(f"</{re.escape(tag)}", re.I).search(html, position)
            position = ending.start() if ending else len(html)
            continue
        if tag == "br":
            texts.append(" ")
            continue
        if tag not in INLINE:
            end_block()
            close("p")
            if tag in SAME_ENDS and open_tags and open_tags[-1][0] == tag:
                close(tag)
        if tag not in EMPTY:
            path = (open_tags[-1][1] if open_tags else 0) | (0 if tag in INLINE else bit(tag))
            for value in NAMED.findall(html[name.end():end]):
                for part in PARTS.findall(value):
                    path |= bit("." + part.lower())
            open_tags.append((tag, path))
            n_open[tag] += 1
    end_block()
    return found
