"""Main text of web pages, by a graphical model on the page's element tree.

Every block element is a node in one of three states: ``STRUCTURE`` (it holds the
main text and other things), ``CONTENT`` (it is part of the main text) or ``EXTRA``
(menus, adverts, comments and the like). A node's look gives each state a
likelihood, and parent-child potentials say which state follows which.
Sum-product messages, first from the leaves up and then from the root down, give
every node's marginal probability of being content.

The tables are counted on pages that mark their article themselves. Half of the
time the counted pages have their telling names hidden, so that text length and
links are learned too and pages without such names can be read.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm.tables import read_corpus

#: About so many labelled pages are enough to fill the model's small tables.
TRAINING_PAGES = 2000

#: Weight of a look's overall frequency in each state, so that looks alone can't overrule names.
DOUBT = 0.15

#: How many elements of the same look those of other kinds count for.
ALIKE = 20

STATES = STRUCTURE, CONTENT, EXTRA = 0, 1, 2

HIDDEN = {"script", "style", "head", "template", "noscript", "svg", "iframe", "select", "button", "textarea"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
LISTS = {"ul", "ol", "li", "dl", "dt", "dd"}
TABLES = {"table", "thead", "tbody", "tfoot", "tr", "td", "th", "caption"}
PROSE = {"p", "pre", "blockquote", "figcaption", "address"}
CONTAINERS = {"html", "body", "div", "section", "article", "main", "header", "footer", "nav", "aside", "form", "figure", "details", "summary", "fieldset", "dialog", "center"}
BLOCKS = HEADINGS | LISTS | TABLES | PROSE | CONTAINERS
#: An opening tag ends these open elements, up to the nearest element named after them.
ENDS = {
    "li": ({"li"}, {"ul", "ol"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
}

#: Words in tag, class, id and role that tell what an element is for.
CONTENT_NAMES = {"article", "articlebody", "content", "entry", "main", "post", "story"}
#: Names next to which "header" means the heading of an article, not of the page.
ARTICLE_NAMES = {"article", "entry", "post", "story"}
EXTRA_NAMES = {
    "ad", "ads", "advert", "advertisement", "alert", "aside", "banner", "breadcrumb", "breadcrumbs", "comment",
    "comments", "complementary", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "form", "header",
    "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo", "related", "replies",
    "search", "share", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "widget",
}


class Node:
    __slots__ = ("kind", "name", "parent", "words", "links", "blocks")

    def __init__(self, kind: str, name: str, parent: int):
        self.kind, self.name, self.parent = kind, name, parent
        self.words = self.links = 0
        self.blocks: list[int] = []


def _kind(tag: str) -> str:
    for name, tags in (("heading", HEADINGS), ("list", LISTS), ("table", TABLES), ("prose", PROSE)):
        if tag in tags:
            return name
    return "container"


def _named(tag: str, attributes: list[tuple[str, str | None]], inside_content: bool) -> str:
    words = {tag}
    for key, value in attributes:
        if key in ("class", "id", "role") and value:
            words.update(re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", value).lower()))
    if inside_content or words & ARTICLE_NAMES:
        words.discard("header")  # an article's own heading
    if words & EXTRA_NAMES:
        return "extra"
    return "content" if words & CONTENT_NAMES else "plain"


class PageTree(HTMLParser):
    """Block elements of a page in order, and its text blocks with the element each belongs to."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.nodes = [Node("container", "plain", -1)]
        self.texts: list[tuple[int, str]] = []
        self.open: list[tuple[str, int]] = [("", 0)]
        self.hidden = self.linked = 0
        self.pending: list[str] = []
        self.feed(html)
        self.close()
        self._end_block()
        for node in reversed(self.nodes[1:]):
            self.nodes[node.parent].words += node.words
            self.nodes[node.parent].links += node.links

    def _end_block(self) -> None:
        text = " ".join("".join(self.pending).split())
        self.pending = []
        if text:
            self.texts.append((self.open[-1][1], text))

    def _close(self, place: int) -> None:
        """Close the open element at ``place`` and everything within it."""
        if any(tag in BLOCKS for tag, _ in self.open[place:]):
            self._end_block()
        for tag, _ in self.open[place:]:
            self.hidden -= tag in HIDDEN
            self.linked -= tag == "a"
        del self.open[place:]

    def _end_open(self, tags: set[str], within: set[str]) -> None:
        for place in range(len(self.open) - 1, 0, -1):
            tag = self.open[place][0]
            if tag in tags:
                self._close(place)
                return
            if tag in within:
                return

    def handle_starttag(self, tag, attrs):
        if tag in VOID:
            self.pending.append(" ")
            return
        if tag == "body":
            self._end_open({"head"}, set())
        parent = self.open[-1][1]
        if tag in BLOCKS:
            self._end_open({"p"}, CONTAINERS | TABLES | LISTS)
            if tag in ENDS:
                self._end_open(*ENDS[tag])
            self._end_block()
            parent = self.open[-1][1]
            inside = any(t in ("article", "main") for t, _ in self.open)
            self.nodes.append(Node(_kind(tag), _named(tag, attrs, inside), parent))
            parent = len(self.nodes) - 1
        self.hidden += tag in HIDDEN
        self.linked += tag == "a"
        self.open.append((tag, parent))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        for place in range(len(self.open) - 1, 0, -1):
            if self.open[place][0] == tag:
                self._close(place)
                return

    def handle_data(self, data):
        if not self.hidden:
            self.pending.append(data)
            node, words = self.nodes[self.open[-1][1]], len(data.split())
            node.words += words
            node.links += words if self.linked else 0


def _look(node: Node) -> tuple[str, int, int]:
    """Kind of element, how much text it holds, and how much of that is links."""
    size = sum(node.words >= least for least in (1, 5, 20, 100))
    return node.kind, size, -(-3 * node.links // node.words) if node.words else 0


def labelled_states(nodes: list[Node]) -> list[int] | None:
    """States of a page that names its content; None if it doesn't."""
    states = []
    for node in nodes:
        above = states[node.parent] if node.parent >= 0 else STRUCTURE
        if above == EXTRA or node.name == "extra":
            states.append(EXTRA)
        else:
            states.append(CONTENT if above == CONTENT or node.name == "content" else STRUCTURE)
    if CONTENT not in states:
        return None
    holds = [s == CONTENT for s in states]
    for place in range(len(nodes) - 1, 0, -1):
        holds[nodes[place].parent] |= holds[place]
    return [EXTRA if s == STRUCTURE and not h else s for s, h in zip(states, holds)]


class PageModel:
    """Likelihoods of looks and names, and parent-child potentials, from counted pages."""

    def __init__(self, counts: dict[tuple, int]):
        self.counts = Counter(counts)
        # A few assumed cases, for what labelled pages may never show.
        for above, below, name, n in (
            (STRUCTURE, STRUCTURE, "plain", 5),
            (STRUCTURE, CONTENT, "content", 5),
            (STRUCTURE, EXTRA, "extra", 5),
            (CONTENT, CONTENT, "plain", 50),
            (CONTENT, EXTRA, "extra", 5),
            (EXTRA, EXTRA, "plain", 50),
        ):
            self.counts["edge", above, below, name] += n
        self.potentials = {name: self._potential(name) for name in ("plain", "content", "extra")}
        self.totals = [sum(n for key, n in self.counts.items() if key[:2] == ("look", s)) for s in STATES]
        self.alike: Counter = Counter()
        for key, n in self.counts.items():
            if key[0] == "look":
                self.alike[key[1], *key[3:]] += n
        self.looks: dict[tuple, list[float]] = {}

    def _potential(self, name: str) -> list[list[float]]:
        """Chance of a child's state and name, given its parent's state."""
        table = []
        for above in STATES:
            total = sum(n for key, n in self.counts.items() if key[:2] == ("edge", above))
            table.append([(self.counts["edge", above, s, name] + 0.01) / (total + 0.09) for s in STATES])
        return table

    def likelihood(self, look: tuple) -> list[float]:
        if look not in self.looks:
            # Kinds of elements that labelled pages use in one way only are read like others of their size and links.
            alike = [self.alike[s, *look[1:]] + 0.01 for s in STATES]
            seen = [self.counts["look", s, *look] + ALIKE * n / sum(alike) for s, n in zip(STATES, alike)]
            usual = (sum(seen) + 1) / (sum(self.totals) + 50)
            self.looks[look] = [
                (1 - DOUBT) * n / max(1, total) + DOUBT * usual for n, total in zip(seen, self.totals)
            ]
        return self.looks[look]

    def content_marginals(self, nodes: list[Node]) -> list[float]:
        """Each node's probability of being content, by messages up and down the tree."""
        beliefs = [list(self.likelihood(_look(node))) for node in nodes]
        beliefs[0] = [1.0, 0.0, 0.0]
        upward: list[list[float]] = [[]] * len(nodes)
        for place in range(len(nodes) - 1, 0, -1):
            own, potential = beliefs[place], self.potentials[nodes[place].name]
            message = [sum(p * b for p, b in zip(row, own)) for row in potential]
            scale = sum(message)
            upward[place] = message = [m / scale for m in message]
            above = beliefs[nodes[place].parent]
            above[:] = [a * m for a, m in zip(above, message)]
            scale = sum(above) or 1.0
            above[:] = [a / scale for a in above]
        for place in range(1, len(nodes)):
            above, potential = beliefs[nodes[place].parent], self.potentials[nodes[place].name]
            rest = [a / m for a, m in zip(above, upward[place])]
            own = [b * sum(r * potential[a][s] for a, r in enumerate(rest)) for s, b in enumerate(beliefs[place])]
            scale = sum(own) or 1.0
            beliefs[place] = [x / scale for x in own]
        return [b[CONTENT] for b in beliefs]

    def main_text(self, html: str | None) -> str:
        """Text blocks that are more likely content than not, joined by blank lines."""
        tree = PageTree(html or "")
        marginals = self.content_marginals(tree.nodes)
        return "\n\n".join(text for node, text in tree.texts if marginals[node] > 0.5)


def learn_page_model(pages: DataFrame, training_pages: int = TRAINING_PAGES) -> PageModel:
    """Count the model on about ``training_pages`` of ``pages(url, html)``, drawn by a hash of the page.

    Only pages that name their content count; without any, the assumed cases decide.
    """
    share = max(1, pages.count() // training_pages)

    def count(batches):
        counts: Counter = Counter()
        for batch in batches:
            for html in batch.column("html"):
                nodes = PageTree(html.as_py() or "").nodes
                states = labelled_states(nodes)
                for node, state in zip(nodes[1:], states[1:] if states else ()):
                    counts[("look", state, *_look(node))] += 2
                    above = states[node.parent]
                    counts["edge", above, state, node.name] += 1
                    counts["edge", above, state, "plain"] += 1
        yield pa.RecordBatch.from_arrays(
            [pa.array([repr(k) for k in counts], pa.string()), pa.array(list(counts.values()), pa.int64())],
            names=["cell", "n"],
        )

    from ast import literal_eval

    sample = pages.where(F.pmod(F.xxhash64("url", "html"), F.lit(share)) == 0).select("html")
    cells = sample.mapInArrow(count, "cell string, n long").groupBy("cell").agg(F.sum("n"))
    return PageModel({literal_eval(cell): n for cell, n in cells.collect()})  # a few hundred cells at most


def extract_main_text(pages: DataFrame, model: PageModel) -> DataFrame:
    """Replace ``html`` by the page's main ``text``; other columns are kept.

    Character references are decoded, white space within a block becomes one
    space, and blocks are joined by two line feeds in page order. A null or
    empty page, and one without any main text, gives an empty text.
    """
    kept = [c for c in pages.columns if c not in ("html", "text")]
    shared = pages.sparkSession.sparkContext.broadcast(model)
    out = pages.select(*kept, F.lit("").alias("text"))

    def extract(batches):
        for batch in batches:
            texts = [shared.value.main_text(html.as_py()) for html in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(texts, pa.string())], names=[*kept, "text"]
            )

    return pages.select(*kept, "html").mapInArrow(extract, out.schema)


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page, with its length in characters."""
    pages = read_corpus(spark, tables_dir, "pages", "page_id", "url", "html")
    texts = extract_main_text(pages, learn_page_model(pages))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
