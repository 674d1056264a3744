"""Main text of web pages: a conditional random field over the leaf blocks of the DOM.

A block is a run of text between the boundaries of block-level tags.  Its
features are its ancestors' tags and class names and some measures of its text;
the field then labels the blocks of a page together.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerodim.llm.common import read_table
from aerodim.llm.crf import ChainModel
from aerodim.llm.layouts import training_pages
from aerodim.llm.shingles import slices

INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark q ruby rb rt rp s samp small "
             "span strike strong sub sup time tt u var wbr br".split())
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = {"script", "style", "template"}
#: An opening tag on the left ends an open one on the right.
CLOSES = {"li": {"li"}, "p": {"p"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"},
          "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "body": {"head"}}
ENDS_PARAGRAPH = set("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol "
                     "pre section table ul".split())


class BlockParser(HTMLParser):
    """Collects ``(text, features)`` of every non-empty block in page order."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, frozenset[str]]] = []
        self.blocks: list[tuple[str, list[str]]] = []
        self.parts: list[str] = []
        self.hidden = self.links = self.linked = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in INLINE:
            self.links += tag == "a"
            if tag == "br":
                self.parts.append(" ")
            return
        self.end_block()
        ended = CLOSES.get(tag, set()) | ({"p"} if tag in ENDS_PARAGRAPH else set())
        while self.open and self.open[-1][0] in ended:
            self.open.pop()
        if tag in EMPTY:
            return
        names = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v).lower()
        above = self.open[-1][1] if self.open else frozenset()
        self.open.append((tag, above | {f"in {tag}"} | {f"name {x}" for x in re.findall("[a-z]+", names)}))
        self.hidden += tag in HIDDEN

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE:
            self.links -= tag == "a" and self.links > 0
            return
        self.end_block()
        if any(tag == t for t, _ in self.open):
            while True:
                closed = self.open.pop()[0]
                self.hidden -= closed in HIDDEN
                if closed == tag:
                    break

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.parts.append(data)
            self.linked += len(data) if self.links else 0

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            size = text.count(" ") + 1
            features = [*(self.open[-1][1] if self.open else ()), f"own {self.open[-1][0] if self.open else ''}",
                        f"words {min(size.bit_length(), 7)}", f"linked {min(4, 4 * self.linked // len(text))}",
                        f"stop {text[-1] in '.!?…。'}", "always"]
            if "©" in text[:40]:
                features.append("copyright")
            self.blocks.append((text, features))
        self.parts, self.linked = [], 0


def blocks(html: str) -> list[tuple[str, list[str]]]:
    parser = BlockParser()
    parser.feed(html)
    parser.close()
    parser.end_block()
    return parser.blocks


class TextExtractor:
    """Learns from pages whose main blocks start with a mark, and extracts main text."""

    def __init__(self, pages: list[tuple[str, str]]):
        parsed = [(blocks(html), mark) for html, mark in pages]
        self.numbers: dict[str, int] = {}
        for page, _ in parsed:
            for _, features in page:
                for f in features:
                    self.numbers.setdefault(f, len(self.numbers))
        self.model = ChainModel(len(self.numbers)).fit(
            [[self._known(f) for _, f in page] for page, _ in parsed],
            [[int(text.startswith(mark)) for text, _ in page] for page, mark in parsed])

    def _known(self, features: list[str]) -> list[int]:
        return [self.numbers[f] for f in features if f in self.numbers]

    def text(self, html: str | None) -> str:
        page = blocks(html or "")
        labels = self.model.decode([self._known(f) for _, f in page])
        return "\n".join(text for (text, _), label in zip(page, labels) if label)


def extract_text(pages: DataFrame, labelled: list[tuple[str, str]] | None = None, html: str = "html") -> DataFrame:
    """``pages`` with the columns ``text`` and ``n_chars`` in place of ``html``.

    ``labelled`` are training pages ``(html, mark)``; by default 600 pages of
    common layouts.  A null page, or one without main text, gives an empty text.
    """
    extractor = pages.sparkSession.sparkContext.broadcast(TextExtractor(labelled or training_pages()))
    kept = [f for f in pages.schema if f.name not in (html, "text", "n_chars")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, html):
            texts = [extractor.value.text(x) for x in batch.column(html).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(f.name) for f in kept), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                [*(f.name for f in kept), "text", "n_chars"])

    schema = pages.select(*(f.name for f in kept), F.lit("").alias("text"), F.lit(0).cast("long").alias("n_chars")).schema
    return pages.select(*(f.name for f in kept), html).mapInArrow(run, schema)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
