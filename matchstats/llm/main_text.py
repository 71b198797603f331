"""Extracting the main text of web pages with boosted trees over their elements.

Each block element of a page gets a chance of being main content, from the density of its
text, its attributes, its depth and its siblings. The best consistent choice for the whole
tree is then taken: an element kept or dropped whole takes all that is in it along.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchstats.llm.boosting import BoostedTrees

#: Elements that begin a new block of text.
BLOCKS = set(
    "address article aside blockquote body dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html li main nav ol option p pre section select summary table tbody td tfoot th thead tr ul".split()
)
#: Elements whose content is no text of the page.
UNSEEN = set("script style noscript template head title svg math iframe object textarea button select canvas audio video".split())
#: Elements that can stand in a head; any other one ends it.
IN_HEAD = set("html head base basefont bgsound link meta title noscript noframes style script template".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: Open elements that end where one of the given elements begins.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Words in tag names, classes, ids and roles that hint at what an element holds.
CONTENT = re.compile(r"\b(article|main|content|post|entry|story|body-?text)\b")
BOILERPLATE = re.compile(
    r"\b(nav(igation|bar)?|menu|footer|header|banner|aside|side-?bar|ads?|advert\w*|sponsor\w*|promo\w*|cookies?|consent|notice|"
    r"comments?|respond|discussion|form|login|newsletter|subscribe|share|social|related|breadcrumbs?|pagination|widget|popup|modal)\b"
)
#: At most so many pages are used to fit the trees.
FITTED_PAGES = 2_000
#: Columns of the features that tell where an element stands and not what it holds.
PLACEMENT = [6, 7, 8, 9]
#: How much surer the parts of an element must be than the whole, to be chosen apart.
SPLIT_COST = 1.0


class Page(HTMLParser):
    """The block elements of a page in page order, and the blocks of text directly in each."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.hints, self.marked = ["html"], [-1], [0], [False]
        self.blocks: list[tuple[int, str, int]] = []
        self.open: list[tuple[str, int]] = [("html", 0)]
        self.unseen, self.links, self.text, self.linked = [], 0, [], 0
        self.feed(re.sub(r"<[/!?a-zA-Z][^<>]*\Z", "", html))
        self.close()
        self._end_block()

    def _end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.blocks.append((self.open[-1][1], text, self.linked))
        self.text, self.linked = [], 0

    def _close(self, ends: set[str], within: set[str]) -> None:
        """End the innermost open element of the given names, unless one of ``within`` lies inside it."""
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k][0] in ends:
                self._end_block()
                del self.open[k:]
                return
            if self.open[k][0] in within:
                return

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "body" and "head" in self.unseen and "template" not in self.unseen:
            self.unseen.clear()
        elif self.unseen == ["head"] and tag not in IN_HEAD:
            self.unseen.clear()
        if tag in UNSEEN or self.unseen and tag in BLOCKS - VOID:
            self.unseen.append(tag)
        elif tag == "a":
            self.links += 1
        elif tag == "br":
            self.text.append(" ")
        if tag not in BLOCKS or self.unseen:
            return
        self._end_block()
        self._close({"p"}, BLOCKS - {"p"})
        if tag in CLOSES:
            self._close(CLOSES[tag], {"ul", "ol", "dl", "table", "select"})
        if tag in VOID or tag in ("html", "body") and any(name == tag for name, _ in self.open):
            return
        parent = self.open[-1][1]
        words = " ".join([tag, *(value for name, value in attrs if name in ("class", "id", "role") and value)]).lower().replace("_", "-")
        hint = -1 if BOILERPLATE.search(words) else 1 if CONTENT.search(words) else 0
        self.tags.append(tag)
        self.parents.append(parent)
        self.hints.append(hint or self.hints[parent])
        self.marked.append(tag in ("article", "main") or self.marked[parent] and hint >= 0)
        self.open.append((tag, len(self.tags) - 1))

    def handle_endtag(self, tag: str) -> None:
        if tag in self.unseen:
            while self.unseen.pop() != tag:
                pass
            return
        if self.unseen and tag in BLOCKS and any(name == tag for name, _ in self.open):
            self.unseen.clear()  # an element around the unseen one ends, and so does that one
        if self.unseen:
            return
        if tag == "a":
            self.links = max(0, self.links - 1)
        elif tag in BLOCKS:
            self._close({tag}, set())

    def handle_data(self, data: str) -> None:
        if self.unseen == ["head"] and data.strip():
            self.unseen.clear()
        if not self.unseen:
            self.text.append(data)
            self.linked += len(data) if self.links else 0

    def features(self) -> np.ndarray:
        """One row per element. The first column is the nearest hint among the element and those around it."""
        n, parents = len(self.tags), self.parents
        own, subtree = np.zeros((n, 4)), np.zeros((n, 5))
        for element, text, linked in self.blocks:
            own[element] += (len(text), linked, text.count(" ") + 1, sum(map(text.count, ".,;!?")))
        depth, place, siblings = np.zeros(n), np.zeros(n), np.zeros(n)
        for k in range(1, n):
            depth[k], place[k] = depth[parents[k]] + 1, siblings[parents[k]]
            siblings[parents[k]] += 1
        subtree[:, :4], subtree[:, 4] = own, 1
        for k in range(n - 1, 0, -1):
            subtree[parents[k]] += subtree[k]
        length = subtree[:, 0] + 1
        around = np.array([siblings[p] if p >= 0 else 1 for p in parents])
        share = length / (length[np.maximum(parents, 0)])
        kind = np.array([1 if t == "p" else 2 if t[0] == "h" and t[1:].isdigit() else 3 if t in ("li", "ul", "ol") else 0 for t in self.tags])
        columns = (
            self.hints, np.log(length), subtree[:, 1] / length, length / subtree[:, 4], subtree[:, 3] / length,
            np.log1p(own[:, 0]), depth, place / np.maximum(around, 1), around, share, kind,
        )
        return np.stack([np.asarray(column, float) for column in columns], 1)

    def main_blocks(self, chance: np.ndarray) -> list[str]:
        """The blocks in the elements kept by the most likely choice that never contradicts itself."""
        yes, no = np.log(np.clip(chance, 1e-4, 1 - 1e-4)), np.log(np.clip(1 - chance, 1e-4, 1 - 1e-4))
        kept, dropped, apart = yes.copy(), no.copy(), np.maximum(yes, no) - SPLIT_COST
        for k in range(len(chance) - 1, 0, -1):
            p = self.parents[k]
            kept[p] += kept[k]
            dropped[p] += dropped[k]
            apart[p] += max(kept[k], dropped[k], apart[k])
        choice = np.zeros(len(chance), dtype=np.int64)  # 0: by its parts, 1: kept whole, -1: dropped whole
        for k, p in enumerate(self.parents):
            whole = 1 if kept[k] >= dropped[k] else -1
            choice[k] = choice[p] if p >= 0 and choice[p] else whole if max(kept[k], dropped[k]) >= apart[k] else 0
        keep = (choice > 0) | (choice == 0) & (chance >= 0.5)
        return [text for element, text, _ in self.blocks if keep[element]]


def fit_extractor(pages: DataFrame) -> BoostedTrees | None:
    """Trees fitted to the elements of pages that mark their main content as ``article`` or ``main``.

    Each element counts three times: as it is; without its hint and with the depth and siblings of
    another one, so that pages built otherwise are judged by their text; and as part of
    boilerplate, where it is never main content. None where no page marks anything.
    """
    marked = pages.where(F.lower("html").rlike("<(article|main)[ >]")).select("page_id", "html")
    sample = [Page(row["html"]) for row in marked.orderBy(F.xxhash64("page_id"), "page_id").limit(FITTED_PAGES).toLocalIterator()]
    if not sample:
        return None
    features = np.concatenate([page.features() for page in sample])
    labels = np.concatenate([page.marked for page in sample]).astype(float)
    blind, inside = features.copy(), features.copy()
    blind[:, 0], inside[:, 0] = 0, -1
    blind[:, PLACEMENT] = np.random.default_rng(0).permutation(features[:, PLACEMENT])
    return BoostedTrees(np.concatenate((features, blind, inside)), np.concatenate((labels, labels, 0 * labels)))


def extract_main_text(pages: DataFrame, extractor: BoostedTrees | None) -> DataFrame:
    """Add ``text``, the blocks of a page's main content in page order, one per line.

    White space inside a block is one space. Null, empty and broken pages never fail; a page without
    main content gets an empty text. Without an extractor, all text outside elements that hint at
    boilerplate is kept. Other columns stay; an earlier ``text`` is replaced.
    """
    pages = pages.drop("text")
    html_at, schema = pages.columns.index("html"), pages.selectExpr("*", "'' AS text").schema
    shared = pages.sparkSession.sparkContext.broadcast(extractor)

    def extract(batches):
        trees = shared.value
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                own = batch.slice(start, 200)
                parsed = [Page(html or "") for html in own.column(html_at).to_pylist()]
                features = [page.features() for page in parsed]
                every = np.concatenate(features)
                chances = trees.predict(every) if trees else (every[:, 0] >= 0).astype(float)
                ends = np.cumsum([len(f) for f in features])
                texts = ["\n".join(page.main_blocks(chance)) for page, chance in zip(parsed, np.split(chances, ends[:-1]))]
                yield pa.RecordBatch.from_arrays([*own.columns, pa.array(texts, pa.string())], names=schema.names)

    return pages.mapInArrow(extract, schema)


def run_extract_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html")
    found = extract_main_text(pages, fit_extractor(pages))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
