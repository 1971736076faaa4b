"""Labelled web pages that the text extractor is trained on.

The pages are made from common layouts with invented words, so it is known which blocks
are main text. Layouts, names of classes and the order of the parts vary.
"""

from __future__ import annotations

import random

#: Class names of main text, and of everything else by the element it usually has.
MAIN = ["content", "post", "entry-content", "article-body", "story", "text", "main", "post-content", "body", ""]
OTHER = {"aside": ["sidebar", "widget", "related"], "div": ["ad", "ads", "advert", "banner", "promo", "sponsored", "cookie-notice", "notice", "popup", "newsletter", "share", "social", "breadcrumbs", "menu", "sidebar", "related-posts", "header", "footer"],
         "section": ["comments", "related", "comment-list", "reader-comments"], "form": ["search", "subscribe", "login", ""]}


def _words(draw: random.Random, least: int, most: int) -> str:
    syllables = ["ka", "lo", "mi", "ren", "tus", "vo", "pa", "sil", "dor", "é", "na", "ge"]
    words = ["".join(draw.choices(syllables, k=draw.randint(1, 4))) for _ in range(draw.randint(least, most))]
    return " ".join(words).capitalize() + draw.choice([".", ".", ".", "", "!", "?"])


def labelled_page(seed: int) -> tuple[str, set[str]]:
    """A page and the texts of its main blocks."""
    draw, main = random.Random(seed), set()

    def kept(least: int, most: int) -> str:
        text = _words(draw, least, most)
        main.add(text)
        return text

    def links(n: int) -> str:
        return "<ul>" + "".join(f"<li><a href='/{i}'>{_words(draw, 1, 3)}</a></li>" for i in range(n)) + "</ul>"

    def other() -> str:
        tag = draw.choice(list(OTHER))
        name = draw.choice(OTHER[tag])
        if tag == "form":
            return f"<form class='{name}'><label>{_words(draw, 1, 4)}</label><input name=q><button>{_words(draw, 1, 2)}</button></form>"
        if "comment" in name:
            inner = "".join(f"<div class='comment'><p>{_words(draw, 3, 50)}</p></div>" for _ in range(draw.randint(1, 5)))
        else:
            inner = draw.choice([lambda: f"<p>{_words(draw, 2, 40)}</p>", lambda: _words(draw, 2, 25), lambda: links(draw.randint(2, 6)), lambda: f"<h3>{_words(draw, 1, 3)}</h3>{links(3)}"])()
        return f"<{tag} class='{name}'>{inner}</{tag}>"

    blocks = [f"<h1>{kept(2, 12)}</h1>"] if draw.random() < 0.9 else []
    for _ in range(draw.randint(1, 12)):
        chance = draw.random()
        if chance < 0.75:
            blocks.append(f"<p>{kept(1, 90)}</p>")
        elif chance < 0.82:
            blocks.append(f"<h2>{kept(1, 6)}</h2>")
        elif chance < 0.88:
            blocks.append("<ul>" + "".join(f"<li>{kept(2, 15)}</li>" for _ in range(draw.randint(2, 5))) + "</ul>")
        elif chance < 0.92:
            blocks.append(f"<blockquote>{kept(5, 40)}</blockquote>")
        else:
            blocks.append(other())
    tag = draw.choice(["article", "article", "article", "main", "div", "div", "section"])
    name = draw.choice(MAIN if tag in ("article", "main") else MAIN[:-1])
    page = [f"<{tag} class='{name}'>" + "".join(blocks) + f"</{tag}>"]
    page += [other() for _ in range(draw.randint(0, 3))]
    before = [f"<nav>{links(draw.randint(2, 8))}</nav>"] if draw.random() < 0.85 else []
    if draw.random() < 0.4:
        before.insert(0, f"<header>{_words(draw, 1, 8)}</header>")
    before += [other() for _ in range(draw.randint(0, 2))]
    after = [f"<footer>&copy; {_words(draw, 2, 25)}</footer>"] if draw.random() < 0.85 else []
    return "<html><body>" + "".join([*before, *page, *after]) + "</body></html>", main
