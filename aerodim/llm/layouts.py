"""Labelled training pages for text extraction, made up by rule.

A page is a random arrangement of the parts that web pages have, under the tag
and class names that sites commonly use, filled with nonsense words.  Blocks
inside the article are labelled as main text.
"""

from __future__ import annotations

import random

MARK = "\ue000"
PARAGRAPH = (8, 90)
#: Each part: possible opening tags, inner block tags, words in a block, blocks, share of links.
AROUND = {
    "menu": (["nav", "div class='menu'", "ul id='navigation'", "div class='navbar main-nav'", "div role='navigation'"], ["li"], (1, 3), (3, 9), 1.0),
    "header": (["header", "div id='header'", "div class='site-header masthead'"], ["div", "p", "h1"], (1, 8), (1, 3), 0.4),
    "advert": (["div class='ad'", "div class='advert banner'", "aside class='sponsored promo'", "div id='ads'"], ["div", "p", ""], (3, 25), (1, 2), 0.3),
    "notice": (["div class='cookie-notice'", "div id='cookie-banner' role='dialog'", "div class='notice alert'", "section class='consent popup'"], ["p", "div", ""], (6, 30), (1, 2), 0.2),
    "crumbs": (["div class='breadcrumb'", "ol class='breadcrumbs'"], ["li", "span"], (1, 3), (2, 4), 0.9),
    "sidebar": (["aside", "div class='sidebar'", "div id='secondary' class='widget-area'", "div class='related posts'"], ["li", "p", "h3", "h4"], (2, 30), (3, 8), 0.6),
    "share": (["div class='share social'", "ul class='tags meta'"], ["li", "div"], (1, 3), (2, 5), 0.9),
    "form": (["form", "form class='search'", "form id='newsletter subscribe'"], ["label", "p", "button", "option"], (1, 12), (2, 5), 0.0),
    "comments": (["section class='comments'", "div id='comments'", "ol class='comment-list'", "div class='reader-comments discussion'"], ["p", "p", "div", "li", "h3"], (3, 80), (2, 9), 0.1),
    "footer": (["footer", "div id='footer'", "div class='site-footer copyright'"], ["p", "div", "li", ""], (2, 20), (1, 4), 0.4),
}
BEFORE, AFTER = ("header", "menu", "advert", "notice", "crumbs", "sidebar", "form"), (
    "share", "comments", "advert", "sidebar", "form", "notice", "menu", "footer")
ARTICLE = ["article", "article class='post'", "main", "div class='content'", "div id='content'", "div class='entry-content'",
           "div class='article-body'", "section class='story'", "div", "main><article", "div class='post'", "body"]
HEADINGS, TEXT_BLOCKS = ("h1", "h2", "h3"), ("p",) * 12 + ("li", "blockquote", "pre", "td", "div", "figcaption", "h2", "h3")


def _words(pick: random.Random, least: int, most: int, sentence: bool) -> str:
    words = ["".join(pick.choices("etaoinshrdlucmfwyp", k=pick.randint(2, 9))) for _ in range(pick.randint(least, most))]
    return " ".join(words).capitalize() + ("." if sentence else "")


def _closed(opening: str, inner: str) -> str:
    tags = [t.split()[0] for t in opening.split("><")]
    return f"<{opening}>{inner}" + "".join(f"</{t}>" for t in reversed(tags))


def _part(pick: random.Random, name: str) -> str:
    openings, blocks, words, count, links = AROUND[name]
    inner = []
    for _ in range(pick.randint(*count)):
        text = _words(pick, *words, words[1] > 10 and pick.random() < 0.7)
        if name == "footer" and pick.random() < 0.5:
            text = "&copy; " + text
        if pick.random() < links:
            text = f"<a href='#'>{text}</a>"
        block = pick.choice(blocks)
        inner.append(f"<{block}>{text}</{block}>" if block else text)
    return _closed(pick.choice(openings), "".join(inner))


def training_pages(n: int = 600, seed: int = 7) -> list[tuple[str, str]]:
    """``n`` pairs ``(html, mark)``, the same ones for the same ``seed``.

    Every block of the main text starts with ``mark``, a character that pages don't use.
    """
    pick, mark, pages = random.Random(seed), MARK, []
    for _ in range(n):
        blocks = [f"<{h}>{mark}{_words(pick, 2, 12, False)}</{h}>" for h in HEADINGS[:1] if pick.random() < 0.8]
        for _ in range(pick.randint(1, 14)):
            tag = pick.choice(TEXT_BLOCKS)
            short = tag in HEADINGS or pick.random() < 0.15
            text = _words(pick, 1 if short else PARAGRAPH[0], 8 if short else PARAGRAPH[1], tag not in HEADINGS)
            if pick.random() < 0.15:
                text = f"<a href='#'>{text[:len(text) // 2]}</a>{text[len(text) // 2:]}"
            blocks.append(f"<{tag}>{mark}{text}</{tag}>")
            if pick.random() < 0.05:
                blocks.append(_part(pick, pick.choice(("advert", "share", "form"))))
        opening = pick.choice(ARTICLE)
        article = "".join(blocks) if opening == "body" else _closed(opening, "".join(blocks))
        before = "".join(_part(pick, x) for x in BEFORE if pick.random() < 0.4)
        after = "".join(_part(pick, x) for x in AFTER if pick.random() < 0.5)
        body = before + article + after
        if pick.random() < 0.3:
            body = f"<div id='{pick.choice(('page', 'wrapper', 'container'))}'>{body}</div>"
        pages.append((f"<html><head><title>{_words(pick, 2, 9, False)}</title></head><body>{body}</body></html>", mark))
    return pages
