"""Block trees of web pages, and a model that tells content from the rest.

Every block element is a node that is either content or not.  A node's own look
(tag, words of its class and id, amount of text, share of links) and its parent's
state decide which.  Messages passed up and down each tree give exact marginals.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from html.parser import HTMLParser

import numpy as np

INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark
    q rp rt ruby s samp small span strike strong sub sup time tt u var wbr
    math annotation annotation-xml maction menclose merror mfrac mi mmultiscripts mn mo mover mpadded mphantom
    mprescripts mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover
    semantics""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose text is never shown as text.
HIDDEN = frozenset("""audio canvas datalist head iframe noscript object script select style svg
    template textarea title video""".split())
# Elements that can stand in a head.  Any other start tag, or text, ends a head left open.
HEAD = frozenset("html head base basefont bgsound link meta noframes noscript script style template title".split())
# A start tag ends an open element of these kinds before it is added.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
          "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
FEATURES = 4096


class Tree(HTMLParser):
    """``parent``, ``depth`` and ``looks`` (feature numbers) of each node, and ``blocks``:
    the text runs in page order with their nodes."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parent, self.depth, self.names = [-1], [0], [["page"]]
        self.text, self.linked = [0], [0]
        self.blocks: list[tuple[int, str]] = []
        self.open: list[tuple[str, int]] = [("page", 0)]  # tag and node; inline tags share one
        self.count: Counter[str] = Counter()  # open elements by tag
        self.hidden = self.links = 0
        self.parts: list[str] = []
        self.feed(html)
        self.close()
        self._end_block()

    def _in_head(self) -> bool:
        """Whether a head is open and no other hidden element in it."""
        return self.hidden == 1 and self.count["head"] == 1

    def _end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append((self.open[-1][1], text))
        self.parts = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body" or self._in_head() and tag not in HEAD:
            self._drop("head")
        if tag in VOID:
            if tag in ("br", "img"):
                self.parts.append(" ")
            elif tag == "hr":
                self._end_block()
            return
        if tag in HIDDEN:
            self.hidden += 1
        node = self.open[-1][1]
        if tag in INLINE:
            self.links += tag == "a"
        else:
            self._end_block()
            for closed in CLOSES.get(tag, ()):
                self._drop(closed, {"ul", "ol", "dl", "table", "select"})
            if tag not in HIDDEN:
                self._drop("p", {"td", "th", "li", "div", "section", "article", "button"})
            above = self.open[-1][1]
            node = len(self.parent)
            self.parent.append(above)
            self.depth.append(self.depth[above] + 1)
            self.names.append([tag, *(f".{w}" for name, value in attrs if name in ("class", "id", "role")
                                      for w in re.findall("[a-z]+", re.sub("(?<=[a-z])(?=[A-Z])", " ", value or "").lower()))])
            self.text.append(0)
            self.linked.append(0)
        self.open.append((tag, node))
        self.count[tag] += 1

    def _drop(self, tag: str, limits: set[str] = frozenset()) -> None:
        """Close the nearest open ``tag`` and all in it, unless a limit comes first."""
        if not self.count[tag]:
            return
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] == tag:
                if tag not in INLINE:
                    self._end_block()
                for name, _ in self.open[at:]:
                    self.count[name] -= 1
                    self.hidden -= name in HIDDEN
                    self.links -= name == "a"
                del self.open[at:]
                return
            if self.open[at][0] in limits:
                return

    def handle_endtag(self, tag: str) -> None:
        self._drop(tag)

    def handle_data(self, data: str) -> None:
        if self._in_head() and data.strip():
            self._drop("head")
        if self.hidden:
            return
        self.parts.append(data)
        node, size = self.open[-1][1], len(data.strip())
        self.text[node] += size
        if self.links:
            self.linked[node] += size

    def looks(self) -> list[list[int]]:
        """Numbers of each node's features."""
        own = self.text.copy()
        for node in range(len(self.parent) - 1, 0, -1):  # children come after parents
            self.text[self.parent[node]] += self.text[node]
            self.linked[self.parent[node]] += self.linked[node]
        found = []
        for node, names in enumerate(self.names):
            size = self.text[node]
            share = int(3.99 * self.linked[node] / size) if size else 4
            above = self.names[self.parent[node]][0] if node else ""
            found.append([zlib.crc32(f.encode()) % FEATURES for f in (
                *names, f"{above}>{names[0]}", f"size{min(size, 5000).bit_length()}",
                f"own{min(own[node], 2000).bit_length()}", f"links{share}", "any")])
        return found


class Forest:
    """Many trees as arrays, so that messages pass in all of them at once."""

    def __init__(self, trees: list[Tree]):
        starts = np.cumsum([0] + [len(t.parent) for t in trees])
        looks = [own for t in trees for own in t.looks()]
        self.starts = starts
        self.parent = np.concatenate([np.array(t.parent) + s for t, s in zip(trees, starts)])
        depth = np.concatenate([t.depth for t in trees])
        order = np.argsort(depth, kind="stable")
        self.levels = np.split(order, np.searchsorted(depth[order], np.arange(1, depth.max() + 1)))
        self.looks = np.array([f for own in looks for f in own])
        self.first = np.cumsum([0] + [len(own) for own in looks])[:-1]


class ContentModel:
    """``look`` weighs features for content; ``pair[a, b]`` a parent in state a with a child in b."""

    def __init__(self) -> None:
        self.look, self.pair = np.zeros(FEATURES), np.zeros((2, 2))

    def marginals(self, forest: Forest) -> tuple[np.ndarray, np.ndarray]:
        """Chance of content of each node, and the summed chances of parent and child states."""
        belief = np.zeros((len(forest.parent), 2))
        belief[:, 1] = np.add.reduceat(self.look[forest.looks], forest.first)
        sent = np.zeros_like(belief)
        for level in forest.levels[:0:-1]:
            sent[level] = np.logaddexp(belief[level, :1] + self.pair[:, 0], belief[level, 1:] + self.pair[:, 1])
            np.add.at(belief, forest.parent[level], sent[level])
        pairs = np.zeros((2, 2))
        for level in forest.levels[1:]:
            above = belief[forest.parent[level]] - sent[level]
            joint = above[:, :, None] + self.pair + belief[level][:, None, :]
            joint = np.exp(joint - joint.max(axis=(1, 2), keepdims=True))
            pairs += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
            belief[level] += np.logaddexp(above[:, :1] + self.pair[0], above[:, 1:] + self.pair[1])
        return 0.5 + 0.5 * np.tanh(0.5 * (belief[:, 1] - belief[:, 0])), pairs

    def fit(self, trees: list[Tree], labels: list[list[int]], steps: int = 150, rate: float = 0.1) -> None:
        """Maximum likelihood of the labelled nodes, by Adam, with a small penalty."""
        forest, truth = Forest(trees), np.concatenate(labels)
        below = np.concatenate(forest.levels[1:])
        seen = np.zeros((2, 2))
        np.add.at(seen, (truth[forest.parent[below]], truth[below]), 1)
        owner = np.repeat(np.arange(len(truth)), np.diff(np.append(forest.first, len(forest.looks))))
        weights = np.concatenate((self.look, self.pair.ravel()))
        first, second = np.zeros_like(weights), np.zeros_like(weights)
        for step in range(1, steps + 1):
            self.look, self.pair = weights[:FEATURES], weights[FEATURES:].reshape(2, 2)
            chance, pairs = self.marginals(forest)
            off = np.bincount(forest.looks, (chance - truth)[owner], FEATURES)
            gradient = (np.concatenate((off, (pairs - seen).ravel())) + 0.3 * weights) / len(truth)
            first += 0.1 * (gradient - first)
            second += 0.01 * (gradient ** 2 - second)
            weights = weights - rate * first / (1 - 0.9 ** step) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-9)
        self.look, self.pair = weights[:FEATURES], weights[FEATURES:].reshape(2, 2)
