"""Made-up web pages whose every part is known to be article text or not, to learn from."""

from __future__ import annotations

import random

# Attribute names under which parts of a page usually go, by kind of part.
NAMES = {
    "menu": "nav menu navbar navigation topnav breadcrumb tabs toc links",
    "header": "header masthead banner logo branding topbar site-header",
    "footer": "footer copyright legal colophon bottom imprint site-footer",
    "sidebar": "sidebar aside widget related popular recent trending recommended tags archive categories more",
    "notice": "cookie consent notice alert gdpr popup modal overlay newsletter subscribe paywall message",
    "advert": "ad ads advert advertisement sponsor sponsored promo promotion adsense banner-ad",
    "form": "form search login signup contact comment-form",
    "comments": "comments comment comment-list replies respond discussion disqus reviews reader-comments",
    "share": "share social toolbar buttons print follow",
    "article": "content article post entry story main article-body post-content entry-content text single",
    "plain": "container wrapper row col inner page section layout outer group",
}
TAGS = {
    "menu": "nav ul div",
    "header": "header div",
    "footer": "footer div",
    "sidebar": "aside div section",
    "notice": "div section aside",
    "advert": "div aside section",
    "form": "form div",
    "comments": "section div ol",
    "share": "div ul",
    "article": "article main div section",
    "plain": "div section",
}
BEFORE, WITHIN, AFTER = ("header", "menu", "notice", "advert", "form"), ("advert", "share", "notice"), (
    "comments",
    "sidebar",
    "share",
    "form",
    "footer",
    "advert",
    "notice",
)
KEEP = "data-keep"


class PageMaker:
    """Random pages; elements carry ``data-keep``, 1 for article text and 0 for everything else."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def words(self, least: int, most: int) -> str:
        letters = "etaoinshrdlu"
        return " ".join("".join(self.random.choices(letters, k=self.random.randint(2, 9))) for _ in range(self.random.randint(least, most)))

    def prose(self) -> str:
        return " ".join(self.words(4, 18).capitalize() + "." for _ in range(self.random.choice((1, 1, 2, 3, 5, 8))))

    def element(self, kind: str, inside: str, keep: int) -> str:
        tag = self.random.choice(TAGS[kind].split())
        named = self.random.random() < (0.6 if tag in ("nav", "header", "footer", "aside", "form", "article", "main") else 0.93)
        if kind in ("plain", "article"):
            named = self.random.random() < 0.7
        name = f' {self.random.choice(("class", "class", "id"))}="{self.random.choice(NAMES[kind].split())}"' if named else ""
        return f'<{tag}{name} {KEEP}="{keep}">{inside}</{tag}>'

    def boilerplate(self, kind: str) -> str:
        links = "".join(f'<li><a href="/x">{self.words(1, 3)}</a></li>' for _ in range(self.random.randint(3, 12)))
        person = f"<h4>{self.words(1, 2)}</h4>"
        inside = {
            "menu": f"<ul>{links}</ul>",
            "header": f'<a href="/">{self.words(1, 3)}</a>' + self.random.choice(("", f"<p>{self.words(2, 8)}</p>", f"<ul>{links}</ul>")),
            "footer": self.random.choice((f"<p>{self.words(3, 12)}</p>", self.words(3, 12), f"<ul>{links}</ul>{self.words(2, 6)}")),
            "sidebar": f"<h3>{self.words(1, 3)}</h3>" + self.random.choice((f"<ul>{links}</ul>", f"<p>{self.prose()}</p>")),
            "notice": f"<p>{self.prose()}</p><button>{self.words(1, 2)}</button>",
            "advert": self.random.choice((self.prose(), f"<p>{self.prose()}</p>", f'<a href="/ad">{self.words(3, 12)}</a>')),
            "form": f'<label>{self.words(1, 3)}</label><input name="q"><button>{self.words(1, 2)}</button>',
            "comments": "".join(f"<div>{person}<p>{self.prose()}</p></div>" for _ in range(self.random.randint(1, 8))),
            "share": "".join(f'<a href="/s">{self.words(1, 2)}</a> ' for _ in range(self.random.randint(2, 6))),
        }[kind]
        return self.element(kind, inside, 0)

    def title(self) -> str:
        """The article's heading, often in a header of its own, with a lead or not."""
        heading = f"<h1>{self.words(2, 10)}</h1>"
        if self.random.random() < 0.6:
            return heading
        lead = self.random.choice(("", f"<p>{self.words(2, 8)}</p>", f"<p>{self.prose()}</p>"))
        name = self.random.choice(("", "", ' class="header"', ' class="entry-header"', ' class="title"'))
        return f'<header{name} {KEEP}="1">{heading}{lead}</header>'

    def article(self) -> str:
        blocks = [self.title()] if self.random.random() < 0.85 else []
        for _ in range(self.random.choice((1, 2, 3, 5, 8, 13, 25))):
            items = "".join(f"<li>{self.random.choice((self.prose(), self.words(3, 9)))}</li>" for _ in range(self.random.randint(2, 5)))
            cells = "".join(f"<tr><td>{self.words(1, 3)}</td><td>{self.words(1, 6)}</td></tr>" for _ in range(self.random.randint(2, 5)))
            blocks.append(
                self.random.choices(
                    (
                        f"<p>{self.prose()}</p>",
                        f"<h2>{self.words(1, 6)}</h2><p>{self.prose()}</p>",
                        f"<ul>{items}</ul>",
                        f"<blockquote>{self.prose()}</blockquote>",
                        f"<table>{cells}</table>",
                        f"<pre>{self.words(3, 20)}</pre>",
                        f"<p>{self.prose()} <a href='/l'>{self.words(1, 4)}</a> {self.prose()}</p>",
                        f"<div>{self.prose()}</div>",
                        f"<p>{self.words(1, 5)}.</p>",
                    ),
                    (12, 3, 3, 1, 1, 1, 3, 2, 3),
                )[0]
            )
            if self.random.random() < 0.06:
                blocks.append(self.boilerplate(self.random.choice(WITHIN)))
        # Some pages put their text straight into the body, a few as nothing but text.
        if self.random.random() < 0.15:
            return "".join(blocks) if self.random.random() < 0.7 else self.prose()
        # Names mislead: an article may lie in a "message" or a "widget".
        if self.random.random() < 0.12:
            tag, kind = self.random.choice(TAGS["article"].split()), self.random.choice(sorted(NAMES))
            return f'<{tag} class="{self.random.choice(NAMES[kind].split())}" {KEEP}="1">{"".join(blocks)}</{tag}>'
        return self.element("article", "".join(blocks), 1)

    def page(self) -> str:
        if self.random.random() < 0.15:
            return self.article()
        before = [self.boilerplate(k) for k in BEFORE if self.random.random() < 0.55]
        after = [self.boilerplate(k) for k in AFTER if self.random.random() < 0.5]
        self.random.shuffle(before)
        middle = self.article()
        if self.random.random() < 0.4:
            middle = self.element("plain", middle + "".join(after[:2]), 1)
            after = after[2:]
        body = "".join(before) + middle + "".join(after)
        return self.element("plain", body, 1) if self.random.random() < 0.3 else body
