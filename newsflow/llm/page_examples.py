"""Labelled example pages for training the content model.

Pages are put together from the usual parts of news sites, blogs and shops, with
made-up words as text.  An attribute marks the parts that are content.
"""

from __future__ import annotations

import random

from newsflow.llm.page_tree import Tree

CONTENT_NAMES = """article article-body post post-content entry entry-content story story-body content
    main-content text body-text page-content blog-post news-text""".split()
WRAPPER_NAMES = "wrapper container page site row layout inner grid column outer main-area".split()
# Names that pages give to the parts that are not content, with the tags they use.
OTHER_PARTS = {
    "nav": (("nav", "div", "ul"), "nav navbar menu main-menu navigation breadcrumb breadcrumbs topics pagination"),
    "header": (("header", "div"), "header site-header masthead top-bar banner logo byline-bar"),
    "footer": (("footer", "div"), "footer site-footer bottom copyright legal imprint"),
    "side": (("aside", "div", "section"), "sidebar widget related related-posts recommended trending most-read teaser"),
    "ad": (("div", "aside"), "ad ads advert advertisement sponsored promo promotion ad-slot banner-ad"),
    "notice": (("div", "section"), "cookie cookie-notice consent gdpr notice alert paywall newsletter popup modal"),
    "form": (("form", "div"), "form search search-form login signup subscribe newsletter-form contact-form"),
    "comments": (("div", "section", "ol"), "comments comment comment-list reader-comments discussion responses disqus replies"),
    "share": (("div", "ul"), "share social social-links share-buttons tags author-box follow"),
}
MARK = "data-content"


def _words(rng: random.Random, low: int, high: int) -> str:
    words = ["".join(rng.choices("abcdefghijklmnoprstuvwz", k=rng.randint(1, 9))) for _ in range(rng.randint(low, high))]
    text = " ".join(w + rng.choice(["", "", "", "", "", "", ",", "."]) for w in words)
    return text.capitalize() + rng.choice([".", ".", ""])


def _attributes(rng: random.Random, name: str, often: float = 0.8) -> str:
    return f' {rng.choice(["class", "class", "id"])}="{name}"' if rng.random() < often else ""


def _other(rng: random.Random, part: str) -> str:
    tags, names = OTHER_PARTS[part]
    tag = rng.choice(tags)
    # A plain element needs its name to be told apart.
    start = f"<{tag}{_attributes(rng, rng.choice(names.split()), 1.0 if tag in ('div', 'section', 'ul', 'ol') else 0.5)}>"
    item = "li" if tag in ("ul", "ol") else rng.choice(["p", "div", "li", "span"])
    # Any part but a list may open with a heading of any level.
    if item != "li" and part != "header" and rng.random() < 0.5:
        level = rng.randint(2, 5)
        start += f"<h{level}>{_words(rng, 1, 5)}</h{level}>"
    if part in ("nav", "share"):
        rows = [f'<{item}><a href="/x">{_words(rng, 1, 3)}</a></{item}>' for _ in range(rng.randint(2, 9))]
    elif part == "form":
        rows = [f"<label>{_words(rng, 1, 3)}</label><input name=q>", f"<p>{_words(rng, 2, 12)}</p><button>{_words(rng, 1, 2)}</button>"]
    elif part == "comments":
        rows = [f'<{item}{_attributes(rng, "comment")}><p>{_words(rng, 3, 60)}</p></{item}>' for _ in range(rng.randint(1, 6))]
    elif part == "side":
        rows = [*[f'<{item}><a href="/y">{_words(rng, 3, 12)}</a></{item}>' for _ in range(rng.randint(1, 5))],
                *[f"<p>{_words(rng, 5, 30)}</p>"] * rng.randint(0, 2)]
    else:
        rows = [rng.choice([_words(rng, 2, 40), f"<p>{_words(rng, 2, 40)}</p>", f"&copy; {_words(rng, 1, 20)}"])
                for _ in range(rng.randint(1, 2))]
    return start + "".join(rows) + f"</{tag}>"


def _content(rng: random.Random) -> str:
    rows = [f"<h1 {MARK}>{_words(rng, 1, 14)}</h1>"] * (rng.random() < 0.8)
    for _ in range(rng.choice([1, 1, 2, 4, 8])):
        text, level = _words(rng, 1, rng.choice([3, 15, 60, 200])), rng.randint(2, 5)
        linked = f'<p {MARK}><a {MARK} href="/z">{_words(rng, 2, 15)}</a></p>'
        items = "".join(f"<li {MARK}>{_words(rng, 2, 20)}</li>" for _ in range(3))
        image = f'<img {MARK} src="/i">'
        rows.append(rng.choices([
            f"<p {MARK}>{rng.choice(['', '', f'<b {MARK}>'])}{text}{rng.choice(['</p>', '</p>', f'<br {MARK}>'])}",
            f"<h{level} {MARK}>{_words(rng, 1, 8)}</h{level}>",
            linked,
            f"<blockquote {MARK}><p {MARK}>{text}</p></blockquote>",
            f"<ul {MARK}>{items}</ul>",
            f"<ol {MARK}>{items}</ol>",
            f"<figure {MARK}>{image}<figcaption {MARK}>{_words(rng, 2, 20)}</figcaption></figure>",
            f"<pre {MARK}>{text}</pre>",
            f"<table {MARK}><tr {MARK}><td {MARK}>{_words(rng, 1, 5)}</td><td {MARK}>{_words(rng, 1, 5)}</td></tr></table>",
        ], [10, 3, 2, 1, 1, 1, 1, 0.5, 1])[0])
    if rng.random() < 0.3:
        rows.insert(rng.randint(1, len(rows)), _other(rng, rng.choice(["ad", "share", "side", "notice", "form", "comments"])))
    tag = rng.choice(["article", "article", "main", "div", "div", "section", ""])
    if not tag:
        return "".join(rows)
    named = _attributes(rng, rng.choice(CONTENT_NAMES), 0.8 if tag in ("div", "section") else 0.4)
    return f"<{tag} {MARK}{named}>{''.join(rows)}</{tag}>"


def page(rng: random.Random) -> str:
    """One made-up page."""
    if rng.random() < 0.03:  # plain text without any markup
        return f"<body {MARK}>{_words(rng, 5, 200)}"
    before = [_other(rng, p) for p in ("header", "nav", "notice", "ad", "form") if rng.random() < 0.5]
    after = [_other(rng, p) for p in ("side", "comments", "share", "ad", "form", "nav", "footer") if rng.random() < 0.4]
    middle = _content(rng)
    for _ in range(rng.choice([0, 0, 1, 2])):
        middle = f"<div{_attributes(rng, rng.choice(WRAPPER_NAMES))}>{middle}</div>"
    return f"<html><head><title>x</title></head><body>{''.join([*before, middle, *after])}</body></html>"


class MarkedTree(Tree):
    """A tree that notes which nodes carry the mark."""

    def __init__(self, html: str):
        self.labels = [0]
        super().__init__(html)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        nodes = len(self.parent)
        super().handle_starttag(tag, attrs)
        if len(self.parent) > nodes:
            self.labels.append(int(any(name == MARK for name, _ in attrs)))


def labelled_pages(count: int, seed: int = 0) -> list[MarkedTree]:
    rng = random.Random(seed)
    return [MarkedTree(page(rng)) for _ in range(count)]
