"""Labelled web pages to train on: invented pages in many layouts, each with its main text.

Pages differ in the elements and names that hold the article, in the parts
around and inside it, and in how much text each part has, so a model has to
weigh these signs rather than learn one layout.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

#: names that sites give to the element with the article
MAIN_NAMES = "content post entry article body story text main page blog news single primary".split()
#: parts that are not the article: elements that may hold them, and names that sites give to these
OTHER_PARTS = {
    "menu": (["nav", "ul", "div"], "nav navbar menu navigation breadcrumb breadcrumbs pagination pager toc skip links".split()),
    "header": (["header", "div"], "header masthead top topbar branding logo tagline".split()),
    "footer": (["footer", "div"], "footer bottom copyright legal colophon imprint".split()),
    "sidebar": (["aside", "div", "section"], "sidebar side widget related recommended popular trending teaser secondary".split()),
    "notice": (["div", "section", "aside"], "cookie cookies notice consent alert popup modal gdpr disclaimer warning paywall message".split()),
    "advert": (["div", "aside", "section"], "ad ads advert adverts advertisement sponsor sponsored promo promotion banner commercial".split()),
    "form": (["form", "div"], "form newsletter subscribe signup login search contact survey".split()),
    "comments": (["section", "div", "ol"], "comments comment replies reply discussion respond disqus feedback thread".split()),
    "share": (["div", "ul"], "share sharing social follow tags meta byline".split()),
}
BEFORE, INSIDE, AFTER = ["menu", "header", "notice", "advert", "form"], ["advert", "form", "comments", "share", "sidebar", "notice"], [
    "sidebar", "comments", "footer", "form", "advert", "notice", "menu", "share",
]


class _Page:
    """One page under construction."""

    def __init__(self, rng: random.Random) -> None:
        self.rng = rng
        self.main: list[str] = []

    def words(self, least: int, most: int) -> str:
        """A sentence of invented words; many texts are short, some are long."""
        n = round(least * (most / least) ** self.rng.random())
        said = " ".join("".join(self.rng.choices("abcdefghijklmnoprstuvwz", k=self.rng.randint(1, 9))) for _ in range(n))
        return said.capitalize() + self.rng.choice([".", ".", ".", "!", "?", ""])

    def part(self, kind: str) -> str:
        """A part that is not the article."""
        tags, names = OTHER_PARTS[kind]
        tag = self.rng.choice(tags)
        named = tag == "div" or tag in ("ul", "ol", "section") or self.rng.random() < 0.5
        name = self.rng.choice(["{0}", "{0}-{1}", "site-{0}", "{0}_box"]).format(*self.rng.sample(names, 2))
        attrs = f' {self.rng.choice(["class", "class", "id"])}="{name}"' if named else ""
        inner = "li" if tag in ("ul", "ol") else self.rng.choice(["p", "div", "", "li", "h3"])
        texts = [self.words(1, 60 if kind in ("comments", "advert", "notice", "footer", "sidebar") else 8) for _ in range(self.rng.randint(1, 5))]
        if kind in ("menu", "share") or (kind in ("sidebar", "footer") and self.rng.random() < 0.5):
            texts = [f'<a href="/x">{t}</a>' for t in texts]
        return f"<{tag}{attrs}>" + "".join(f"<{inner}>{t}</{inner}>" if inner else t + " " for t in texts) + f"</{tag}>"

    def article(self) -> str:
        rng = self.rng
        tag = rng.choice(["article", "article", "main", "div", "div", "section", "td"])
        name = f' class="{rng.choice(MAIN_NAMES)}"' if tag in ("div", "section") and rng.random() < 0.8 or rng.random() < 0.3 else ""
        blocks = [(rng.choice(["h1", "h1", "h2"]), self.words(1, 20))] * (rng.random() < 0.9)
        blocks += [(rng.choice(["p"] * 9 + ["h2", "li", "blockquote", "pre", "div"]), self.words(1, 150)) for _ in range(rng.randint(0, 12))]
        self.main = [text for _, text in blocks]
        out = [f"<{t}>{text}</{t}>" if rng.random() < 0.9 or t != "p" else f"<p><b>{text}<br>" for t, text in blocks]
        if rng.random() < 0.2 and out:
            out[0] = f"<header>{out[0]}</header>"
        for kind in rng.sample(INSIDE, rng.choice([0, 0, 1, 2])):
            at = len(out) if kind in ("comments", "share") else rng.randint(0, len(out))
            out.insert(at, self.part(kind))
        html = f"<{tag}{name}>" + "".join(out) + f"</{tag}>"
        for _ in range(rng.choice([0, 0, 1, 1, 2])):  # sites nest the elements that hold the article
            tag = rng.choice(["main", "div", "section", "article"])
            html = f'<{tag} {rng.choice(["class", "id"])}="{rng.choice(MAIN_NAMES)}">{html}</{tag}>'
        return html

    def html(self) -> str:
        rng = self.rng
        before = [self.part(k) for k in rng.sample(BEFORE, rng.randint(0, 4))]
        after = [self.part(k) for k in rng.sample(AFTER, rng.randint(0, 5))]
        body = "".join([*before, self.article(), *after])
        if rng.random() < 0.3:
            body = f'<div class="{rng.choice(["page", "wrapper", "container", "site"])}">{body}</div>'
        return f"<html><head><title>x</title></head><body>{body}</body></html>"


def labelled_pages(n: int, seed: int = 7) -> Iterator[tuple[str, list[str]]]:
    """``n`` pages, each with the blocks of its main text."""
    rng = random.Random(seed)
    for _ in range(n):
        page = _Page(rng)
        html = page.html()
        yield html, page.main
