"""Benchmark passages inside training documents, found through a positional inverted index.

The index holds a posting ``(term, document, position)`` for every document word
that the benchmark uses.  A window of consecutive benchmark words is looked up from
its two rarest terms: their posting lists, each shifted by the term's place in the
item, must meet at the same alignment of item and document.  Only such alignments
then meet the lists of the window's other terms.  All of it are joins and
aggregations, and no list or document has to fit into one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerodim.llm.common import read_table, stored

NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WINDOW = 10
END = -1
BROADCAST_BYTES = 64 << 20
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def terms_of(text: Column) -> Column:
    """Words of digits, letters and non-ASCII characters, A-Z lower-cased; none for a null text."""
    text = F.coalesce(text, F.lit(""))
    plain = F.octet_length(text) == F.char_length(text)  # lower() is then the same, and faster
    return F.array_remove(F.split(F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER)), NOT_WORD), "")


def _small(df: DataFrame, size: Column) -> DataFrame:
    """``df`` marked for broadcast if all its rows together stay below a fixed size."""
    return F.broadcast(df) if (df.agg(F.sum(size)).first()[0] or 0) <= BROADCAST_BYTES else df


def _null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    """Join on ``keys``, null equal to null; the columns of ``right`` follow without its keys."""
    right = right.withColumnsRenamed({k: f"_right_{k}" for k in keys})
    same = [left[k].eqNullSafe(right[f"_right_{k}"]) for k in keys]
    return left.join(right, same, how).drop(*[f"_right_{k}" for k in keys])


@dataclass(frozen=True)
class Index:
    """Stored postings ``(doc, position, term)`` and the benchmark's items as term numbers.

    Every document also ends with a posting of the term ``END``, whose position is its length.
    ``items`` has ``item`` (a number for each distinct item text), ``item_ids``
    and ``places``, one struct ``(n, p, term)`` for each word: the uses of the term
    in the documents, the word's place in the item and the term.
    """

    postings: DataFrame
    items: DataFrame


def build_index(docs: DataFrame, items: DataFrame, id: str = "doc_id", text: str = "text",
                item_id: str = "item_id", item_text: str = "text") -> Index:
    """Index the words of ``docs`` that occur in ``items``."""
    texts = stored(items.select(F.col(item_id).alias("item_id"), terms_of(F.col(item_text)).alias("words"))
                   .where(F.size("words") > 0).groupBy("words").agg(F.collect_set("item_id").alias("item_ids"))
                   .withColumn("item", F.monotonically_increasing_id()), "items")
    places = texts.select("item", F.posexplode("words").alias("p", "word"))
    terms = stored(places.select("word").distinct().withColumn("term", F.monotonically_increasing_id()), "terms")
    end = docs.sparkSession.range(1).select(F.lit("").alias("word"), F.lit(END).cast("long").alias("term"))
    vocabulary = _small(terms.union(end), F.octet_length("word") + 40)
    words = F.array_append(terms_of(F.col(text)), F.lit(""))
    postings = stored(docs.select(F.col(id).alias("doc"), F.posexplode(words).alias("position", "word"))
                      .join(vocabulary, "word").select("doc", "position", "term"), "postings")
    uses = postings.where(F.col("term") != END).groupBy("term").agg(F.count("*").alias("n"))
    known = (places.join(terms, "word").join(uses, "term", "left")
             .groupBy("item").agg(F.sort_array(F.collect_list(F.struct("p", F.coalesce("n", F.lit(0)).alias("n"), "term")))
                                  .alias("places")))
    return Index(postings, stored(texts.select("item", "item_ids").join(known, "item").select(
        "item", "item_ids", F.transform("places", lambda x: F.struct(x["n"], x["p"], x["term"])).alias("places")), "places"))


def _windows(items: DataFrame, width: int) -> DataFrame:
    """``items`` with ``windows``: each run of ``width`` words (or the whole shorter item) whose terms all occur.

    A window has its first place ``s``, its last place ``e`` and its two ``rarest`` terms.
    """
    starts = F.sequence(F.lit(0), F.greatest(F.size("places") - width, F.lit(0)))
    windows = F.transform(starts, lambda s: F.struct(
        s.alias("s"), F.least(s + width, F.size("places")).alias("e"),
        F.slice(F.sort_array(F.slice("places", s + 1, F.lit(width))), 1, 2).alias("rarest")))
    return items.withColumn("windows", F.filter(windows, lambda w: F.get(w["rarest"], F.lit(0))["n"] > 0))


def _bit(place: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), place % 64)


def phrase_matches(index: Index, width: int = WINDOW) -> DataFrame:
    """``(doc, item, shift, windows)``: where windows of an item occur word for word.

    The item's word ``p`` stands at the document's position ``shift + p``.  Each of
    ``windows`` has its first place ``s`` and the place ``e`` after its last.
    """
    items = _windows(index.items, width).where(F.size("windows") > 0)
    rarest = items.select("item", F.explode("windows").alias("w")).select("item", F.explode("w.rarest").alias("x"))
    rarest = rarest.select("item", "x.p", "x.term").distinct()
    # One bit for each place met, modulo 64: a first sieve, as the other lists are compared place by place.
    aligned = (index.postings.join(_small(rarest, F.lit(40)), "term")
               .groupBy("doc", "item", (F.col("position") - F.col("p")).alias("shift"))
               .agg(F.bit_or(_bit(F.col("p"))).alias("met")))
    single = items.where(F.exists("windows", lambda w: F.size(w["rarest"]) == 1)).limit(1).count() > 0
    windows = items.select("item", "places", "windows")
    possible = (aligned.where(F.bit_count("met") > (0 if single else 1))
                .join(_small(windows, 40 * F.size("places") + 100 * F.size("windows")), "item")
                .withColumn("windows", F.filter("windows", lambda w: F.forall(
                    w["rarest"], lambda x: F.col("met").bitwiseAND(_bit(x["p"])) != 0)))
                .where(F.size("windows") > 0))
    possible = stored(possible.select("doc", "item", "shift", F.transform(
        "windows", lambda w: F.struct(w["s"], w["e"])).alias("windows"), F.filter("places", lambda x: F.exists(
            "windows", lambda w: (w["s"] <= x["p"]) & (x["p"] < w["e"]))).alias("places")), "alignments")
    wanted = possible.select("doc", "item", "shift", F.explode("places").alias("x")).select(
        "doc", "item", "shift", "x.p", "x.term", (F.col("shift") + F.col("x.p")).alias("position"))
    # Postings of documents without an alignment need not travel.
    near = _null_safe(index.postings, _small(possible.select("doc").distinct(), F.lit(40)), ["doc"], "left_semi")
    met = (_null_safe(wanted, near, ["doc", "position", "term"], "left_semi")
           .groupBy("doc", "item", "shift").agg(F.collect_set("p").alias("met")))
    return (_null_safe(possible.drop("places"), met, ["doc", "item", "shift"], "inner")
            .withColumn("windows", F.filter("windows", lambda w: F.forall(
                F.sequence(w["s"], w["e"] - 1), lambda p: F.array_contains("met", p))))
            .where(F.size("windows") > 0).drop("met"))


def proximity_matches(index: Index, span: int = 20, width: int = WINDOW) -> DataFrame:
    """``(doc, item, s, position)``: windows whose different terms lie within ``span`` document words, in any order.

    ``position`` is that of the window's rarest term.  The lists of the other
    terms are read only around it, so a match gathers at most ``2 * span`` postings.
    """
    windows = (_windows(index.items, width).select("item", "places", F.explode("windows").alias("w"))
               .select("item", "w.s", F.get("w.rarest", F.lit(0))["term"].alias("term"), F.array_distinct(F.transform(
                   F.slice("places", F.col("w.s") + 1, F.lit(width)), lambda x: x["term"])).alias("terms")))
    near = index.postings.withColumn("block", F.floor(F.col("position") / span)).alias("near")
    at = (index.postings.join(windows, "term").drop("term")
          .withColumn("other", F.explode("terms"))
          .withColumn("block", F.explode(F.sequence(F.floor(F.col("position") / span) - 1,
                                                    F.floor(F.col("position") / span) + 1))).alias("at"))
    around = at.join(near, F.col("at.doc").eqNullSafe(F.col("near.doc")) & (F.col("at.block") == F.col("near.block"))
                     & (F.col("at.other") == F.col("near.term"))
                     & (F.abs(F.col("at.position") - F.col("near.position")) < span))
    found = around.groupBy("at.doc", "at.item", "at.s", "at.position").agg(
        F.collect_set(F.struct("near.position", "near.term")).alias("met"), F.first(F.size("terms")).alias("wanted"))
    return found.where(F.exists("met", lambda low: F.size(F.array_distinct(F.transform(F.filter(
        "met", lambda x: x["position"].between(low["position"], low["position"] + span - 1)),
        lambda x: x["term"]))) == F.col("wanted"))).select("doc", "item", "s", "position")


def contaminated_documents(docs: DataFrame, items: DataFrame, id: str = "doc_id", text: str = "text",
                           item_id: str = "item_id", item_text: str = "text", width: int = WINDOW) -> DataFrame:
    """For every document, its words inside benchmark passages and the items that these come from.

    Returns ``id, n_words, n_hit, n_items, item_ids, contaminated``.  A passage is
    any ``width`` consecutive words of an item, or all of a shorter one.  Null and
    empty texts have no words.  Rows that share an id (null included) are taken for
    copies of one document.  Items of equal words count by their ids; an item without
    an id marks words but is not listed.  Other columns are ignored.
    """
    index = build_index(docs, items, id, text, item_id, item_text)
    matches = stored(phrase_matches(index, width), "matches")
    hit = (matches.select("doc", "shift", F.explode("windows").alias("w"))
           .select("doc", F.explode(F.sequence(F.col("shift") + F.col("w.s"), F.col("shift") + F.col("w.e") - 1)).alias("at"))
           .distinct().groupBy("doc").agg(F.count("*").alias("n_hit")))
    named = (matches.select("doc", "item").distinct().join(index.items.select("item", "item_ids"), "item")
             .select("doc", F.explode("item_ids").alias("item_id")).distinct()
             .groupBy("doc").agg(F.sort_array(F.collect_list(F.col("item_id").cast("string"))).alias("item_ids")))
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    item_ids = F.coalesce("item_ids", F.array().cast("array<string>"))
    lengths = index.postings.where(F.col("term") == END)
    return (_null_safe(_null_safe(lengths, hit, ["doc"], "left"), named, ["doc"], "left")
            .select(F.col("doc").alias(id), F.col("position").cast("long").alias("n_words"), n_hit.alias("n_hit"),
                    F.size(item_ids).cast("long").alias("n_items"), item_ids.alias("item_ids"),
                    (n_hit > 0).alias("contaminated")))


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in all of ``documents``; ``items_sha256`` digests the sorted, comma-joined item ids."""
    found = contaminated_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.withColumn("item_ids", F.sha2(F.array_join("item_ids", ","), 256)).withColumnRenamed(
        "item_ids", "items_sha256")
