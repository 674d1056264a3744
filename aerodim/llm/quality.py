"""Quality rules as a short-circuit cascade.

Each rule rejects a document for one reason.  On a sample, the cascade measures
what a rule costs and how many documents it rejects, then puts the rules in
order of rejections per second of work.  A document stops at its first
rejecting rule, so cheap, selective rules spare the others most of the work.
The order changes only the speed and which reason is reported, never which
documents stay.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerodim.llm.common import read_table, words

SYMBOLS = "[#*$%&|<>]"
LETTERLESS_WORD = r"(?<![^\x20\x09-\x0D])[^\p{L}\x20\x09-\x0D]++(?![^\x20\x09-\x0D])"


@dataclass(frozen=True)
class Rule:
    """``rejects(text, words)`` is true for documents to reject; ``text`` is never null."""

    name: str
    rejects: Callable[[Column, Column], Column]


def _matches(pattern: str, most: float) -> Callable[[Column, Column], Column]:
    """``pattern`` matches more often than ``most`` times per word."""
    return lambda text, w: F.regexp_count(text, F.lit(pattern)) > most * F.size(w)


def _word_length(least: float, most: float) -> Callable[[Column, Column], Column]:
    """The mean length of the words lies outside the bounds."""
    return lambda text, w: ~F.char_length(F.array_join(w, "")).between(least * F.size(w), most * F.size(w))


#: Thresholds follow published web-corpus filters.
RULES = (
    Rule("symbols", _matches(SYMBOLS, 0.1)),
    Rule("repeated_lines", lambda text, w: repeated_lines(text) > 0.5 * F.size(F.split(text, "\n"))),
    Rule("words_without_letters", _matches(LETTERLESS_WORD, 0.2)),
    Rule("word_length", _word_length(3, 10)),
    Rule("capitals", _matches(r"\p{Lu}{2,}", 0.3)),
)

#: Rules on length and repetition, for callers that don't compute the base figures themselves.
BASE_RULES = (
    Rule("too_short", lambda text, w: F.size(w) < 50),
    Rule("repeated_words", lambda text, w: 100 * repeated_words(w) > 50 * F.size(w)),
)


def repeated_lines(text: Column) -> Column:
    r"""Lines (split at \n) that hold a word and equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return F.size(lines) - F.size(F.array_distinct(lines))


def repeated_words(w: Column) -> Column:
    """Words inside a window of three words that occurs twice or more, the first occurrence included.

    Windows are compared by 64-bit hash.  Only where some hash repeats are they
    sorted with their positions, so that equal windows become neighbours.
    """
    windows = _bound(w, lambda w: F.transform(
        F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0))),
        lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2))))
    return _bound(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(
        F.size(F.array_distinct(F.flatten(F.transform(
            _repeated_positions(h), lambda i: F.array(i, i + 1, i + 2)))))))


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _repeated_positions(h: Column) -> Column:
    """Positions of the values of ``h`` that occur more than once."""
    pairs = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
    return _bound(pairs, lambda s: F.transform(
        F.filter(s, lambda x, i: (x["h"] == F.get(s, i - 1)["h"]) | (x["h"] == F.get(s, i + 1)["h"])),
        lambda x: x["i"]))


def measured_order(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text",
                   sample_rows: int = 1000) -> tuple[Rule, ...]:
    """``rules`` by rejections per second on about ``sample_rows`` documents, best first.

    The sample only sets the order.  An empty table keeps the given order.
    """
    rows = docs.count()
    if not rows:
        return rules
    t = F.coalesce(F.col(text), F.lit(""))
    sample = (docs.sample(min(1.0, sample_rows / rows), seed=7)
              .select(t.alias("text"), words(t).alias("words")).cache())
    try:
        sample.count()
        gain = {}
        for rule in rules:
            began = time.perf_counter()
            n = sample.where(rule.rejects(F.col("text"), F.col("words"))).count()
            gain[rule.name] = n / (time.perf_counter() - began)
    finally:
        sample.unpersist()
    return tuple(sorted(rules, key=lambda r: -gain[r.name]))


def first_rejection(text: Column, w: Column, rules: tuple[Rule, ...]) -> Column:
    """Name of the first rule that rejects the document, null if none does.

    CASE evaluates its branches in order and stops at the first true one.  A
    rule that gives null, as for a text without words, doesn't reject.
    """
    case = F.when(F.lit(False), F.lit(None).cast("string"))
    for rule in rules:
        case = case.when(rule.rejects(text, w), rule.name)
    return case


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + RULES, text: str = "text") -> DataFrame:
    """The documents that pass every rule, with their columns unchanged.

    A null text counts as empty and is rejected as too short.  Repeated rows
    are judged alike.
    """
    t = F.coalesce(F.col(text), F.lit(""))
    order = measured_order(docs, rules, text)
    verdict = _bound(words(t), lambda w: first_rejection(t, w, order))
    return docs.where(verdict.isNull())


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base figures, base verdict and cascade verdict of every document.

    A null or empty text has zero counts and fails the base rule on length.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    order = measured_order(docs)
    text, w = F.col("text"), F.col("words")
    figures = docs.withColumn("words", words(text)).select(
        "doc_id", "text", "words",
        F.size(w).cast("long").alias("n_words"),
        F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        repeated_lines(text).cast("long").alias("n_dup_lines"),
        repeated_words(w).cast("long").alias("n_repeat_words"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    judged = figures.withColumn("base_failed", failed).withColumn(
        "rejected_by", F.when(F.col("base_failed"), "base").otherwise(first_rejection(text, w, order)))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", F.col("rejected_by").isNull().alias("kept"), "rejected_by")
