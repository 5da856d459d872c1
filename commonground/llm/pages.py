"""Main text of web pages by tag-path ratios.

Templates give every kind of text its own path of tags from the root. Article
paragraphs share a path that carries much text with much punctuation per
element; menus, notices and adverts have paths with little of either. Per
page, text and punctuation are added up by path, smoothed over the paths that
stand next to each other, fused into one ratio and thresholded.

What elements are called is evidence, not a verdict. A name such as "comments"
lowers the ratio of what is inside, unless the element holds most of the page
and its articles: then it is a wrapper. Headings and short paragraphs have a
low ratio, too; they stay where most of the text around them does.
"""

from __future__ import annotations

import html as entities
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commonground.sources.tables import table_path

#: Comments, raw-text elements with their content, and single tags.
MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|(script|style|noscript|template|textarea|svg|iframe)\b.*?(?:</\1\s*>|\Z)|[!?][^>]*>|(/?)([a-z][a-z0-9:-]*)([^>\"']*(?:(?:\"[^\"]*\"|'[^']*')[^>\"']*)*)>)", re.S | re.I
)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
PUNCTUATION = ".,;:!?。，、"
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strong strike sub sup time tt u var wbr".split())
CONTAINERS = set("body article main section div".split())
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
TEXT_TAGS = HEADINGS | set("p li dt dd td th caption figcaption blockquote pre".split())
#: An opening tag of the key ends the nearest open element of the values.
CLOSES = {"li": ["li"], "dt": ["dt", "dd"], "dd": ["dt", "dd"], "tr": ["tr", "td", "th"], "td": ["td", "th"], "th": ["td", "th"], "option": ["option"]}
UNSEEN = set("head title select".split())
BESIDE = set("nav footer aside form button menu dialog".split())
NAMED_BESIDE = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|nav\w*|menu|sidebar|footer|comments?|replies|disqus|cookies?|consent|popup|modal|newsletter|subscribe|social|breadcrumbs?|masthead|site-header)(?=$|[\s_-])", re.I)
NAMED_DOUBTFUL = re.compile(r"(?:^|[\s_-])(?:promo\w*|banner|side|notice|alert|share|sharing|related|login|search)(?=$|[\s_-])", re.I)
#: What an element's tag or name does to the ratio of the text inside.
ARTICLE, BESIDE_ARTICLE, DOUBTFUL = 3.0, 0.1, 0.6
SPREAD = np.array([0.1, 0.8, 0.1])
SHARE_OF_MEAN = 0.5
MOST = 0.5


class Page:
    """The elements of a page in page order, and its blocks of text. Element 0 is the page."""

    def __init__(self, page: str):
        self.parent, self.tag, self.weight, self.in_article = [0], [""], [1.0], [False]
        self.owner: list[int] = []
        self.text: list[str] = []
        self._open, self._at = [0], {"": [0]}  # open elements, and where among them each tag stands
        parts: list[str] = []
        at = 0
        for found in MARKUP.finditer(page):
            parts.append(page[at : found.start()])
            at = found.end()
            tag = (found[3] or "").lower()
            if not tag or tag in INLINE:
                continue
            if tag in VOID:
                parts.append(" ")
                continue
            self._finish(parts)
            if found[2]:
                self._close([tag])
            else:
                self._close(["head", "p"] if tag in ("article", "body") else CLOSES.get(tag, ["p"]), outermost=tag in ("article", "body"))
                self._add(tag, found[4] or "")
        parts.append(page[at:])
        self._finish(parts)

    def _finish(self, parts: list[str]) -> None:
        text = " ".join(entities.unescape("".join(parts)).split())
        parts.clear()
        if text:
            self.owner.append(self._open[-1])
            self.text.append(text)

    def _close(self, tags: list[str], outermost: bool = False) -> None:
        places = [self._at[t][0 if outermost else -1] for t in tags if self._at.get(t)]
        if places:
            place = min(places) if outermost else max(places)
            for element in self._open[place:]:
                self._at[self.tag[element]].pop()
            del self._open[place:]

    def _add(self, tag: str, attributes: str) -> None:
        parent, element = self._open[-1], len(self.tag)
        names = " ".join(x for m in NAMES.findall(attributes) for x in m if x)
        weight = 1.0
        if tag in UNSEEN:
            weight = 0.0
        elif tag in BESIDE or (tag == "header" and not self.in_article[parent]) or NAMED_BESIDE.search(names):
            weight = BESIDE_ARTICLE
        elif tag == "article" and not self.in_article[parent]:
            weight = ARTICLE
        elif NAMED_DOUBTFUL.search(names):
            weight = DOUBTFUL
        self.parent.append(parent)
        self.tag.append(tag)
        self.weight.append(weight)
        self.in_article.append(tag == "article" or self.in_article[parent])
        self._at.setdefault(tag, []).append(len(self._open))
        self._open.append(element)


def main_text(page: str | None) -> str:
    """The article of an HTML page, one line per block; empty if there is none."""
    tree = Page(page or "")
    sizes = np.array([len(x) for x in tree.text])
    within = np.bincount(tree.owner, sizes, len(tree.tag)) if len(sizes) else np.zeros(1)
    articles = [int(tag in ("article", "main")) for tag in tree.tag]
    for element in range(len(tree.tag) - 1, 0, -1):
        articles[tree.parent[element]] += articles[element]
        if tree.weight[element]:
            within[tree.parent[element]] += within[element]
    path, weight, holder = [0], [1.0], [0]
    paths: dict[tuple, int] = {}
    for element in range(1, len(tree.tag)):
        parent, own = tree.parent[element], tree.weight[element]
        if 0 < own < 1 and within[element] >= MOST * within[0] and articles[element] == articles[0]:
            own = 1.0  # a wrapper
        path.append(paths.setdefault((path[parent], tree.tag[element], own), len(paths) + 1))
        weight.append(weight[parent] * own)
        holder.append(element if tree.tag[element] in CONTAINERS else holder[parent])
    seen = [i for i, element in enumerate(tree.owner) if weight[element]]
    if not seen:
        return ""
    owner, size = np.array(tree.owner)[seen], sizes[seen]
    texts = [tree.text[i] for i in seen]
    kinds = {p: i for i, p in enumerate(dict.fromkeys(path[e] for e in owner))}
    kind = np.array([kinds[path[e]] for e in owner])
    count, chars = np.bincount(kind), np.bincount(kind, size)
    marks = np.bincount(kind, [sum(map(x.count, PUNCTUATION)) for x in texts])
    smooth = lambda ratio: np.convolve(np.pad(ratio, 1, mode="edge"), SPREAD, mode="valid")
    weights = np.array(weight)[owner]
    ratio = np.sqrt(smooth(chars / count) * smooth((marks + 0.1) / count))[kind] * weights
    content = ratio >= SHARE_OF_MEAN * np.average(ratio, weights=size * weights)

    around = np.array(holder)[owner]
    total = np.bincount(around, size, len(tree.tag))
    chosen = np.bincount(around, size * content, len(tree.tag))

    def belongs(element: int, near: int) -> bool:
        """Whether a block that is not content by itself stands among text that is."""
        tag = tree.tag[element]
        if tag in HEADINGS and not chosen[near]:  # in a box of its own
            near = holder[tree.parent[near]]
        return tag in TEXT_TAGS and weight[element] >= 1 and chosen[near] >= MOST * total[near] > 0

    return "\n".join(x for x, good, e, near in zip(texts, content, owner, around, strict=True) if good or belongs(e, near))


def extracted_pages(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` with ``html`` replaced by ``text``, its main text, and ``n_chars``.

    A null or empty page has an empty text. Existing columns named text or
    n_chars are replaced.
    """
    kept = [c for c in pages.columns if c not in (html, "text", "n_chars")]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(x) for x in batch.column(html).to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(texts, pa.string()), pa.array(list(map(len, texts)), pa.int64())], [*kept, "text", "n_chars"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pages.select(*kept).schema)
    return pages.select(*kept, html).mapInArrow(extract, ", ".join(filter(None, [schema, "text string, n_chars bigint"])))


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every crawled page."""
    return extracted_pages(spark.read.parquet(table_path(data_dir, "pages")).select("page_id", "url", "html"))
