"""Web pages with known main text, put together by rule, from which the block labeller learns.

Layouts vary in the elements, class names and order of their parts; some carry no telling names at
all.  Words are made of random syllables, except in the short phrases that menus, notices and forms use.
Blocks of the main text start with ``MARK``.
"""

from __future__ import annotations

import random

MARK = "\ue000"

PHRASES = ("home about contact login register search menu share tweet reply subscribe newsletter privacy terms cookies accept all rights reserved "
           "read more related posts comments advertisement sponsored copyright next previous tags archive follow us email name submit").split()
MAIN = ["<article>", "<main>", "<main><article>", '<div class="content">', '<div class="post-body">', '<div id="main-content">', '<section class="article">',
        '<div class="entry-content">', '<div class="story text">', "<div>", "<td>", "<body>"]
OTHER = {
    "menu": ["<nav>", '<div class="menu">', '<ul class="navigation">', '<div id="navbar">', '<div class="breadcrumb">', "<header><nav>", '<div class="pagination">'],
    "prose": ['<div class="ad">', '<div class="advert banner">', '<aside class="sponsored">', '<div class="promo">', '<div id="cookie-notice">',
              '<div class="notice alert">', '<div class="consent message">', "<aside>", '<div class="sidebar widget">', '<div class="related">', '<div class="newsletter">'],
    "form": ["<form>", '<form class="search">', '<div class="signup"><form>', '<form id="login">'],
    "comments": ['<section class="comments">', '<div id="comments">', '<ol class="comment-list">', '<div class="discussion replies">'],
    "header": ["<header>", '<div class="header">', '<div id="masthead">'],
    "footer": ["<footer>", '<div class="footer">', '<div id="site-footer">', '<div class="copyright">'],
}


def closing(markup: str) -> str:
    return "".join(f"</{part.split()[0].strip('<>')}>" for part in reversed(markup.split("><")))


class Layouts:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def words(self, most: int) -> str:
        syllables = [self.random.choice("bdfklmnprstvwé") + self.random.choice(["a", "e", "i", "on", "er", "ü"]) for _ in range(12)]
        return " ".join("".join(self.random.choices(syllables, k=self.random.randint(1, 3))) for _ in range(self.random.randint(1, most)))

    def sentences(self) -> str:
        return " ".join(self.words(14).capitalize() + self.random.choice("....!?") for _ in range(self.random.choice([1, 1, 2, 4, 7])))

    def phrase(self) -> str:
        return self.random.choice([" ".join(self.random.choices(PHRASES, k=self.random.randint(1, 3))), self.words(2)])

    def part(self, kind: str) -> str:
        markup, pick = self.random.choice(OTHER[kind]), self.random.random
        if kind == "menu":
            inner = "<ul>" + "".join(f'<li><a href="/x">{self.phrase()}</a></li>' for _ in range(self.random.randint(2, 9))) + "</ul>"
        elif kind == "form":
            inner = f"<label>{self.phrase()}</label><input><button>{self.phrase()}</button>" + (f"<p>{self.sentences()}</p>" if pick() < 0.4 else "")
        elif kind == "comments":
            inner = "<h3>Comments</h3>" + "".join(f'<div class="comment"><b>{self.words(2)}</b><p>{self.sentences()}</p></div>' for _ in range(self.random.randint(1, 6)))
        elif kind == "prose" and pick() < 0.5:
            inner = self.sentences()
        else:
            inner = f"<p>{self.sentences()}</p>" if pick() < 0.6 else f"<h4>{self.phrase()}</h4><p>{self.words(6)}</p>"
        return markup + inner + closing(markup)

    def main_text(self) -> str:
        markup, pick = self.random.choice(MAIN), self.random.random
        parts = [f"<h1>{MARK}{self.words(9)}</h1>"] if pick() < 0.85 else []
        for _ in range(self.random.choice([1, 2, 4, 8, 15])):
            kind = pick()
            if kind < 0.75:
                parts.append(f"<p>{MARK}{self.sentences()}" + ("</p>" if pick() < 0.9 else ""))
            elif kind < 0.83:
                parts.append(f"<h2>{MARK}{self.words(5)}</h2>")
            elif kind < 0.9:
                parts.append("<ul>" + "".join(f"<li>{MARK}{self.words(8)}</li>" for _ in range(3)) + "</ul>")
            elif kind < 0.95:
                parts.append(f"<blockquote>{MARK}{self.sentences()}</blockquote>")
            else:
                parts.append(self.part("prose"))
        return markup + "".join(parts) + closing(markup)

    def page(self) -> str:
        if self.random.random() < 0.04:  # no markup at all
            return MARK + self.sentences()
        chance = lambda kind, p: [self.part(kind)] if self.random.random() < p else []
        before = chance("header", 0.4) + chance("menu", 0.8) + chance("prose", 0.5) + chance("form", 0.2)
        after = chance("prose", 0.4) + chance("comments", 0.4) + chance("form", 0.3) + chance("menu", 0.3)
        self.random.shuffle(before)
        self.random.shuffle(after)
        return "<html><body>" + "".join([*before, self.main_text(), *after, *chance("footer", 0.8)]) + "</body></html>"
