"""Labelled example pages for training the extractor, put together from common page parts.

``data-content`` marks where an article begins (1) and what in it is none (0).
"""

from __future__ import annotations

import random

# Elements that hold an article, and parts of pages that are none of it.
ARTICLES = [
    "article", "article", "article", "article class='post'", "main", "main", "main id='content'", "div class='article-body'", "div id='content'",
    "div class='post-content'", "div class='entry'", "section class='story'", "div class='text'", "div role='main'", "div",
]
OUTSIDE = {
    "menu": ["nav", "div class='menu'", "div id='navigation'", "ul class='nav'", "div class='breadcrumbs'", "div role='navigation'"],
    "header": ["header", "div id='header'", "div class='masthead'", "div class='top-bar'", "header class='site-header'"],
    "footer": ["footer", "div id='footer'", "div class='footer'", "div class='copyright'", "footer class='site-footer'"],
    "sidebar": ["aside", "div class='sidebar'", "div id='sidebar'", "div class='widget'", "div class='related'"],
    "notice": ["div class='cookie-notice'", "div id='cookie-banner'", "div class='consent'", "div class='notice'",
               "div class='alert'", "div class='popup'"],
    "advert": ["div class='ad'", "div class='ads'", "div class='advert'", "div class='sponsored'", "div class='promo'",
               "aside class='ad'", "div class='advertisement'", "div class='banner'"],
    "form": ["form", "form class='search'", "div class='newsletter'", "form class='subscribe'", "div class='login'"],
    "comments": ["section id='comments'", "div class='comments'", "div class='comment-list'", "ol class='comments'",
                 "div class='responses'", "div class='discussion'"],
    "share": ["div class='share'", "div class='social'", "div class='tags'", "div class='author-box'"],
}
INSIDE = ["advert", "share", "form", "comments", "sidebar", "notice"]  # what also stands within articles


def _words(rng: random.Random, least: int, most: int) -> str:
    words = ["".join(rng.choices("aeinorstl", k=rng.randint(2, 9))) for _ in range(rng.randint(least, most))]
    return " ".join(words).capitalize() + "."


def _part(rng: random.Random, kind: str) -> str:
    element = rng.choice(OUTSIDE[kind])
    tag = element.split()[0]
    link = lambda: f"<a href='#'>{_words(rng, 1, 3)}</a>"
    if kind == "menu" or (kind in ("header", "footer", "sidebar", "share") and rng.random() < 0.4):
        items = "".join(f"<li>{link()}</li>" for _ in range(rng.randint(2, 8)))
        inner = items if tag in ("ul", "ol") else f"<ul>{items}</ul>"
    elif kind == "comments":
        block = "li" if tag == "ol" else rng.choice(["p", "div class='comment'", "div class='reply'"])
        inner = "".join(f"<{block}>{_words(rng, 3, 60)}</{block.split()[0]}>" for _ in range(rng.randint(1, 5)))
        inner = ("" if tag == "ol" else f"<h3>{_words(rng, 1, 3)}</h3>") + inner
    elif kind == "form":
        inner = f"<label>{_words(rng, 1, 4)}</label><input name='q'><p>{_words(rng, 2, 12)}</p>"
    else:
        text = _words(rng, 1, rng.choice([6, 15, 40]))
        if kind in ("header", "footer") and rng.random() < 0.5:  # a site's name, or how to reach it
            text = f"<{(head := rng.choice(['h1', 'h2', 'h3']))}>{_words(rng, 1, 4)}</{head}>" + rng.choice(["", f"<p>{text}</p>"])
        inner = rng.choice([text, f"<p>{text}</p>" if text[0] != "<" else text, f"<h4>{_words(rng, 1, 4)}</h4><p>{text} {link()}</p>", f"{text} {link()}"])
    return f"<{element} data-content='0'>{inner}</{tag}>"


def _article(rng: random.Random) -> str:
    title = f"<h1>{_words(rng, 2, 12)}</h1>"
    blocks = [rng.choice([title, title, title, f"<header>{title}</header>"])] if rng.random() < 0.8 else []
    for _ in range(rng.choice([1, 1, 2, 4, 8, 12])):
        text = _words(rng, 1, rng.choice([3, 10, 60, 150]))
        blocks.append(rng.choice([
            *[f"<p>{text}</p>"] * 12, f"<p>{text} <a href='#'>{_words(rng, 1, 4)}</a></p>", f"<h2>{_words(rng, 1, 6)}</h2>",
            f"<ul><li>{text}</li><li>{_words(rng, 1, 20)}</li></ul>", f"<blockquote>{text}</blockquote>", f"<pre>{text}</pre>",
            f"<table><tr><td>{_words(rng, 1, 5)}</td><td>{_words(rng, 1, 5)}</td></tr></table>", f"<div>{text}</div>",
            f"<figure><figcaption>{_words(rng, 2, 12)}</figcaption></figure>", f"<section><h2>{_words(rng, 1, 5)}</h2><p>{text}</p></section>"]))
    for kind in rng.sample(INSIDE, rng.choice([0, 0, 1, 2])):
        blocks.insert(rng.randint(1, len(blocks)), _part(rng, kind))
    return "".join(blocks)


def labelled_pages(n: int = 320, seed: int = 5) -> list[str]:
    """``n`` made-up pages, the same for the same seed."""
    rng, pages = random.Random(seed), []
    for _ in range(n):
        element = rng.choice(ARTICLES)
        main = f"<{element} data-content='1'>{_article(rng)}</{element.split()[0]}>"
        kinds = rng.sample(list(OUTSIDE), rng.choice([0, 1, 2, 3, 4, 5, 6, 7]))
        cut = rng.randint(0, len(kinds))
        before, after = ("".join(_part(rng, k) for k in own) for own in (kinds[:cut], kinds[cut:]))
        page = before + main + after
        if rng.random() < 0.4:
            wrapper = rng.choice(["div", "div class='container'", "div id='wrapper'", "div class='page'"])
            page = f"<{wrapper}>{page}</{wrapper.split()[0]}>"
        pages.append(page if rng.random() < 0.1 else f"<html><body>{page}</body></html>")
    return pages
