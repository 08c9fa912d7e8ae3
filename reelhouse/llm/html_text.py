"""Main text of web pages, by a graphical model over the element tree."""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from functools import cache
from html import unescape
from math import exp

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html li main nav ol p pre section summary table tbody td tfoot th thead title tr ul".split()
)
UNSEEN = frozenset("head script style noscript template svg iframe object button select textarea option title".split())
SAME_LEVEL = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
              "option": {"option"}}
SCOPES = frozenset("ul ol dl table article section div main body html aside nav footer header form blockquote".split())


# Tags that name a part of the page. Others, such as p or li, stand in all parts and say nothing.
PARTS = frozenset("html body article main nav aside header footer form".split())


BLANK = r"\t\n\f\r "
TAG_NAME = re.compile(f"[A-Za-z][^{BLANK}/>]*+")
# The end of a tag, or one attribute with its value in double, single or no quotes. An open quote runs to the end of the page.
ATTRIBUTE = re.compile(
    f"[{BLANK}/]*+(?:(>)|(=?[^{BLANK}/>=]*+)(?:[{BLANK}]*+=[{BLANK}]*+(?:\"([^\"]*+)(?:\"|\\Z)|'([^']*+)(?:'|\\Z)|([^{BLANK}>]*+)))?+)"
)
EMPTY_COMMENT = re.compile("-?>")
COMMENT_END = re.compile("--!?>")
RAW_END = {tag: re.compile(f"</{tag}(?=[{BLANK}/>])", re.IGNORECASE) for tag in ("script", "style")}


class ElementTree:
    """Elements in page order with parent and features; texts and block edges with their element.

    Broken markup is read as browsers do: a comment or tag that is never closed takes
    the rest of the page. Every character is read once, whatever is left open.

    Only a `labelled` page says in `data-content` whether an element is content. Elsewhere
    the attribute can hold anything, such as the text of a pop-over.
    """

    def __init__(self, html: str, labelled: bool = False):
        self.labelled = labelled
        self.tags, self.parents, self.features, self.labels = ["#page"], [-1], [["#page"]], [1]
        self.pieces: list[tuple[int, str | None]] = []
        self.open = [0]
        # Places in `open` by tag, and those of all scopes.
        self.places: dict[str, list[int]] = {}
        self.scopes = [0]
        self._read(html)

    def _read(self, html: str) -> None:
        text_from, at = 0, html.find("<")
        while at >= 0:
            after = self._markup(html, at, text_from)
            if after is None:
                at = html.find("<", at + 1)
            else:
                text_from, at = after, html.find("<", after)
        self._text(html[text_from:])

    def _markup(self, html: str, at: int, text_from: int) -> int | None:
        """Take the text before the markup at `at` and the markup itself; return its end, or None for a mere `<`."""
        closing = html.startswith("/", at + 1)
        name = TAG_NAME.match(html, at + 1 + closing)
        if not name and not closing and html[at + 1 : at + 2] not in ("!", "?"):
            return None
        self._text(html[text_from:at])
        if not name:
            if not html.startswith("<!--", at):
                return html.find(">", at) + 1 or len(html)
            if short := EMPTY_COMMENT.match(html, at + 4):
                return short.end()
            end = COMMENT_END.search(html, at + 4)
            return end.end() if end else len(html)
        named, end = {}, name.end()
        while end < len(html):
            part = ATTRIBUTE.match(html, end)
            end = part.end()
            if part[1]:
                break
            named.setdefault(part[2].lower(), part[3] or part[4] or part[5] or "")
        else:
            return end
        tag = name[0].lower()
        if closing:
            self._end(tag)
        else:
            self._start(tag, named)
            if tag in RAW_END:
                raw = RAW_END[tag].search(html, end)
                return raw.start() if raw else len(html)
        return end

    def _text(self, text: str) -> None:
        if text:
            self.pieces.append((self.open[-1], unescape(text)))

    def _start(self, tag: str, named: dict[str, str]) -> None:
        if tag in BLOCKS:
            self._leave({"p"})
            self.pieces.append((0, None))
        if tag in SAME_LEVEL:
            self._leave(SAME_LEVEL[tag])
        names = unescape(" ".join(named.get(a, "") for a in ("class", "id", "role"))).lower()
        self.features.append([*([f"<{tag}>"] if tag in PARTS else []), *{w.rstrip("s") for w in re.findall("[a-z]+", names)}])
        self.labels.append(int(named["data-content"]) if self.labelled else 0)
        self.tags.append(tag)
        self.parents.append(self.open[-1])
        if tag not in VOID:
            self.places.setdefault(tag, []).append(len(self.open))
            if tag in SCOPES:
                self.scopes.append(len(self.open))
            self.open.append(len(self.tags) - 1)
        elif tag == "br":
            self.pieces.append((self.open[-1], " "))

    def _end(self, tag: str) -> None:
        if tag in BLOCKS:
            self.pieces.append((0, None))
        self._leave({tag}, across=tag in SCOPES)

    def _leave(self, tags: set[str], across: bool = False) -> None:
        """Close the innermost open element of `tags`; unless `across`, only if no scope was opened within it."""
        at = max((self.places[t][-1] for t in tags if self.places.get(t)), default=0)
        if at and (across or at >= self.scopes[-1]):
            for element in self.open[at:]:
                self.places[self.tags[element]].pop()
            del self.open[at:]
            while self.scopes[-1] >= at:
                self.scopes.pop()


class ContentModel:
    """Each element is content or not; potentials score its features and its parent's state.

    Those of parent and child are normalised per parent state, so that an element
    without features says nothing about its parent, however many of them there are.
    """

    def __init__(self):
        self.unary: dict[str, float] = {}
        self.pair = np.zeros((2, 2))

    def edges(self) -> np.ndarray:
        """Probability of the child's state (column) given the parent's (row)."""
        return np.exp(self.pair) / np.exp(self.pair).sum(axis=1, keepdims=True)

    def marginals(self, tree: ElementTree) -> tuple[np.ndarray, np.ndarray]:
        """Probability of content per element, and expected states of parent and child summed over all edges."""
        n, edge = len(tree.tags), self.edges().tolist()
        own = [sum(self.unary.get(f, 0.0) for f in features) for features in tree.features]
        up = [(1 / (1 + exp(s)), 1 / (1 + exp(-s))) for s in (max(-300.0, min(300.0, s)) for s in own)]
        sent = [(1.0, 1.0)] * n
        for i in range(n - 1, 0, -1):
            a, b = up[i]
            s0, s1 = edge[0][0] * a + edge[0][1] * b, edge[1][0] * a + edge[1][1] * b
            sent[i] = s0 / (s0 + s1), s1 / (s0 + s1)
            p0, p1 = up[tree.parents[i]]
            p0, p1 = p0 * sent[i][0], p1 * sent[i][1]
            up[tree.parents[i]] = p0 / (p0 + p1), p1 / (p0 + p1)
        belief, expected = [up[0]] * n, [[0.0, 0.0], [0.0, 0.0]]
        for i in range(1, n):
            above = belief[tree.parents[i]]
            rest = [above[s] / max(sent[i][s], 1e-300) for s in (0, 1)]
            joint = [[rest[s] * edge[s][t] * up[i][t] for t in (0, 1)] for s in (0, 1)]
            total = sum(map(sum, joint)) or 1.0
            belief[i] = (joint[0][0] + joint[1][0]) / total, (joint[0][1] + joint[1][1]) / total
            for s in (0, 1):
                for t in (0, 1):
                    expected[s][t] += joint[s][t] / total
        return np.array([b[1] for b in belief]), np.array(expected)

    def fit(self, trees: list[ElementTree], rounds: int = 30, rate: float = 1.0) -> ContentModel:
        """Raise the likelihood of labelled trees by the gradient that the marginals give.

        Each weight's steps shrink with the gradients it has seen, so rare names learn as
        far as common tags.
        """
        seen: dict[str, float] = {}
        seen_pair = np.full((2, 2), 1e-6)
        for _ in range(rounds):
            for tree in trees:
                content, expected = self.marginals(tree)
                gradient: dict[str, float] = {}
                for features, error in zip(tree.features, np.array(tree.labels) - content, strict=True):
                    for f in features:
                        gradient[f] = gradient.get(f, 0.0) + float(error)
                for f, g in gradient.items():
                    seen[f] = seen.get(f, 1e-6) + g * g
                    self.unary[f] = self.unary.get(f, 0.0) + rate * g / seen[f] ** 0.5
                for parent, label in zip(tree.parents[1:], tree.labels[1:], strict=True):
                    expected[tree.labels[parent], label] -= 1
                down = expected - expected.sum(axis=1, keepdims=True) * self.edges()
                seen_pair += down * down
                self.pair -= rate * down / np.sqrt(seen_pair)
        return self


# Names that pages give to the parts around an article, and to the article itself.
ASIDE = ("ad ads advert advertisement sponsored promo banner sidebar menu navigation navbar breadcrumb cookie consent notice alert "
         "popup modal newsletter subscribe share social related recommended comment comments reply discussion footer header "
         "masthead login search copyright widget disclaimer toolbar pagination links toplinks gdpr privacy replies responses").split()
ARTICLE = "content article post entry story body text main page".split()


def labelled_pages(count: int = 150, seed: int = 5) -> list[str]:
    """Made-up page outlines whose elements say in `data-content` whether they are content."""
    rng = random.Random(seed)

    def element(tag: str, label: int, inner: str = "", name: str = "") -> str:
        named = f' {rng.choice(("class", "id"))}="{name}"' if name else ""
        return f'<{tag}{named} data-content="{label}">{inner}</{tag}>'

    def flow(label: int) -> str:
        parts = []
        for _ in range(rng.randint(1, 5)):
            tag = rng.choice(("p", "p", "p", "h1", "h2", "h3", "ul", "ol", "blockquote", "pre", "table", "div", "section", "figure"))
            inner = {"ul": "li", "ol": "li", "table": "tr", "blockquote": "p", "div": "p", "section": "p", "figure": "figcaption"}.get(tag)
            leaf = "".join(element(t, label) for t in rng.sample(("a", "b", "i", "em", "strong", "span", "code"), rng.randint(0, 2)))
            if tag == "table":
                leaf = element("td", label, leaf)
            items = rng.randint(1, 4) if inner else 0
            parts.append(element(tag, label, element(inner, label, leaf) * items if inner else leaf))
        return "".join(parts)

    def aside() -> str:
        tag = rng.choice(("nav", "header", "footer", "aside", "form", "div", "div", "div", "section", "ul", "p"))
        name = rng.choice(ASIDE) if tag in ("div", "section", "ul", "p") or rng.random() < 0.3 else ""
        links = "".join(element("li", 0, element("a", 0)) for _ in range(rng.randint(2, 8)))
        draw = rng.random()
        inner = element("ul", 0, links) if draw < 0.3 else "" if draw < 0.5 else flow(0) if draw < 0.8 else element("article", 0, flow(0), "comment" if name.startswith("comment") else name)
        return element(tag, 0, inner, name)

    pages = []
    for _ in range(count):
        body = flow(1) + "".join(aside() for _ in range(rng.randint(0, 5))) + flow(1)
        tag = rng.choice(("article", "article", "main", "div", "section", ""))
        if tag:
            body = element(tag, 1, body, rng.choice(ARTICLE) if tag == "div" or rng.random() < 0.3 else "")
        if rng.random() < 0.4:
            body = element(rng.choice(("div", "main")), 1, body, rng.choice(("", "wrapper", "container", "page")))
        around = [aside() for _ in range(rng.randint(1, 5))]
        cut = rng.randint(0, len(around))
        pages.append(element("html", 1, element("body", 1, "".join([*around[:cut], body, *around[cut:]]))))
    return pages


@cache
def content_model() -> ContentModel:
    """The model trained on the labelled pages."""
    return ContentModel().fit([ElementTree(page, labelled=True) for page in labelled_pages()])


def main_text(html: str | None, model: ContentModel) -> str:
    """Texts of content elements, a line per block."""
    if not html:
        return ""
    tree = ElementTree(html)
    content = (model.marginals(tree)[0] >= 0.5).tolist()
    unseen = [False] * len(tree.tags)
    for i in range(1, len(unseen)):
        unseen[i] = unseen[tree.parents[i]] or tree.tags[i] in UNSEEN
    blocks, block = [], []
    for owner, text in [*tree.pieces, (0, None)]:
        if text is None:
            blocks.append(" ".join("".join(block).split()))
            block = []
        elif content[owner] and not unseen[owner]:
            block.append(text)
    return "\n".join(b for b in blocks if b)


def extract_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add `main_text` to every page, from its whole html; empty for null and where no element is content.

    A column of that name is replaced.
    """
    shared = pages.sparkSession.sparkContext.broadcast(content_model())

    @F.pandas_udf("string")
    def extracted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([main_text(html, shared.value) for html in batch], dtype="object")

    return pages.withColumn("main_text", extracted(F.col(html_col)))
