"""Labelled pages for training: known texts set in many page layouts.

Real pages seldom tell which of their parts is the article.  Here texts are laid
out as pages whose parts have the names and shapes that sites commonly give
them, so the right text of each page is known.
"""

from __future__ import annotations

import random

#: Usual elements and names of the parts of a page: element, then class or id.
ARTICLES = (
    "article", "article", "main", "div post-content", "div entry", "div story-body", "div articleText", "section content", "div", "td",
)
HEADINGS = ("header", "div post-header", "div entry-header", "div title-block", "hgroup", "div")
MENUS = ("nav", "nav", "ul menu", "div topMenu", "div navbar", "div main-navigation", "div breadcrumbs", "div")
MASTHEADS = ("header", "div header", "div masthead", "div site-header", "div banner")
NOTICES = ("div cookie-notice", "div consent", "div alert", "section newsletter-signup", "div popup", "form", "form search", "dialog")
ADVERTS = ("div ad", "div ad", "div advert", "aside sponsored", "div promo-box", "div ad-slot")
SIDEBARS = ("aside", "div sidebar", "div widget", "div right-sidebar", "aside related")
TALK = ("section comments", "div comments", "div discussion", "ol comment-list", "div reader-replies", "div disqus-comments")
SHARING = ("div share-buttons", "ul social", "div related-posts", "nav pagination", "div share", "div tags")
FOOTERS = ("footer", "footer", "div footer", "div copyright", "div page-footer", "div site-info")
#: First words of an id that is made of a heading, as "share-price": they name a subject, not a part of the page.
SUBJECTS = ("share", "menu", "comment", "form", "header", "notice", "related", "ad", "social", "search", "price", "history", "results")
TOPICS = ("price", "report", "history", "overview", "law", "value", "growth", "details")


def _part(random: random.Random, kinds: tuple[str, ...], body: str) -> str:
    tag, _, name = random.choice(kinds).partition(" ")
    names = f' {random.choice(["class", "class", "id"])}="{name}"' if name else ""
    return f"<{tag}{names}>{body}</{tag}>"


def lay_out(words: list[str], random: random.Random) -> tuple[str, set[str]]:
    """A page made of the given words, and the blocks of text that its article has."""
    wanted: set[str] = set()

    def text(least: int, most: int) -> str:
        return " ".join(random.choices(words, k=min(random.randint(least, most), random.randint(least, most))))

    def own(least: int, most: int) -> str:
        wanted.add(found := text(least, most))
        return found

    def maybe(chance: float, kinds: tuple[str, ...], body) -> str:
        return _part(random, kinds, body()) if random.random() < chance else ""

    def links() -> str:
        return "".join(f"<li><a href=x>{text(1, 5)}</a></li>" for _ in range(random.randint(2, 9)))

    def paragraphs(write, most: int = 4) -> str:
        return "".join(f"<p>{write(3, 90)}</p>" for _ in range(random.randint(1, most)))

    def remarks() -> str:
        return "".join(f"<div class=comment><b>{text(1, 2)}</b><p>{text(2, 70)}</p></div>" for _ in range(random.randint(1, 6)))

    def body() -> str:
        parts = [f"<h1>{own(2, 14)}</h1>"] if random.random() < 0.8 else [f"<p>{own(3, 90)}</p>"]
        if random.random() < 0.4:
            parts = [_part(random, HEADINGS, parts[0])]
        for _ in range(random.randint(0, 7)):
            kind = random.random()
            if kind < 0.55:
                parts.append(paragraphs(own))
            elif kind < 0.63:
                parts.append(f"<h2>{own(2, 9)}</h2>")
            elif kind < 0.7:
                parts.append("<ul>" + "".join(f"<li>{own(2, 20)}</li>" for _ in range(4)) + "</ul>")
            elif kind < 0.75:
                parts.append("<table>" + f"<tr><td>{own(2, 4)}</td><td>{own(2, 4)}</td></tr>" * 1 + "</table>")
            elif kind < 0.9:
                name = f"{random.choice(SUBJECTS)}-{random.choice(TOPICS)}"
                parts.append(f'<div id="{name}">{paragraphs(own)}</div>')
            else:
                parts.append(_part(random, ADVERTS, text(2, 30)))
        return "".join(parts) + maybe(0.25, SHARING, links)

    if random.random() < 0.15:  # nothing but the article
        bare = random.choice([paragraphs(own), own(1, 60), body()])
        return random.choice([bare, _part(random, ARTICLES, bare), f"<html><body>{bare}</body></html>"]), wanted
    if random.random() < 0.1:  # no article
        return _part(random, *random.choice([(MENUS[:-1], links()), (NOTICES, text(2, 40)), (FOOTERS[:5], text(1, 30)), (MENUS[:2], text(1, 6))])), wanted
    page = [
        maybe(0.5, MASTHEADS, lambda: text(1, 10)), maybe(0.8, MENUS, links), maybe(0.3, NOTICES, lambda: paragraphs(text, 1)),
        maybe(0.5, ADVERTS, lambda: text(2, 40)), _part(random, ARTICLES, body()), maybe(0.3, SHARING, links),
        maybe(0.4, TALK, remarks), maybe(0.4, SIDEBARS, lambda: random.choice([links, lambda: paragraphs(text, 2)])()),
    ]
    content = "".join(page)
    if random.random() < 0.4:
        content = _part(random, ("div content", "div wrapper", "div page", "div main", "div"), content)
    return f"<html><body>{content}{maybe(0.8, FOOTERS, lambda: text(2, 30))}</body></html>", wanted
