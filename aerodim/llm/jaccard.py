"""Similarity join on word shingles with token-combination prefixes.

Two texts link when their shingle sets have a Jaccard similarity of at least a
threshold.  Shingles are tokens in one order shared by all texts: rare ones
first, common ones last.  A text of n tokens can lack at most
``n - ceil(threshold * n)`` of them in a partner.  Its prefix holds just enough
tokens to survive that loss:

* a rare token counts one, and is indexed alone;
* common tokens fall into small groups, a group of c tokens counts c - 1, and
  its pairs are indexed.  If more tokens survive than groups, some group keeps
  two, so linked texts always share an indexed key.

Which tokens are common only affects the amount of work, never the result.

Candidates are verified on their whole sets.  Only components are asked for, so
texts already known to be connected need no further comparison: each key
compares its texts with one of them, its hub, in rounds with changing hubs.  Once
few more connect, all that still lies in different components is compared in full.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerodim.llm.common import read_table, release, stored
from aerodim.llm.components import components
from aerodim.llm.shingles import mix, shingle_sets, slices

TABLE_BITS = 24
SKETCH_WORDS = 8
SMALL_PAIRS = 50_000


def repeated_tokens(held: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Tokens that occur twice or more in the arrays of ``held``, and how often; empties the list.

    One sorted copy is all that it needs besides: many tasks do this side by side.
    """
    tokens = np.concatenate(held or [np.empty(0, np.uint64)])
    held.clear()
    tokens.sort()
    same = np.zeros(len(tokens) + 1, bool)  # whether a token equals the one before it
    np.equal(tokens[1:], tokens[:-1], out=same[1:-1])
    starts = np.flatnonzero(same[1:] & ~same[:-1])
    return tokens[starts], np.flatnonzero(same[:-1] & ~same[1:]) - starts + 1


def common_tokens(docs: DataFrame, text: str, least: int = 8, most: int = 1 << 19) -> np.ndarray:
    """A bit table over the top bits of token hashes that marks common tokens.

    A task reports tokens it meets twice or more within a few million, so the
    table costs little to build: a token in few texts per task is rare anyway.
    The ``most`` commonest tokens with ``least`` reported uses are marked.
    """
    def repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def report() -> pa.RecordBatch:
            tokens, n = repeated_tokens(held)
            return pa.RecordBatch.from_arrays([pa.array(tokens.view(np.int64)), pa.array(n)], ["token", "n"])

        for batch in slices(batches, "text"):
            for tokens in shingle_sets(batch.column("text")):
                held.append(tokens)
                size += len(tokens)
            if size > 4 << 20:
                yield report()
                size = 0
        yield report()

    top = (docs.select(F.col(text).alias("text")).mapInArrow(repeats, "token long, n long")
           .groupBy("token").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
           .orderBy(F.desc("n"), "token").limit(most))
    marks = np.zeros(1 << TABLE_BITS, bool)
    tokens = top.select("token").toPandas()["token"].to_numpy(np.int64).view(np.uint64)
    marks[tokens >> np.uint64(64 - TABLE_BITS)] = True
    return np.packbits(marks)


def prefix_keys(tokens: np.ndarray, common: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Index keys of one sorted token set: single rare tokens, and pairs of common ones."""
    n = len(tokens)
    need = n - math.ceil(threshold * n - 1e-9) + 1
    is_common = common[tokens >> np.uint64(64 - TABLE_BITS)]
    rare = tokens[~is_common][:need]
    need -= len(rare)
    if not need:
        return rare, tokens[:0]
    rest, keys = tokens[is_common], []
    level = math.floor(math.log(n) / -math.log(threshold) + 1e-9)
    for at in (level, level + 1):  # linked texts are at most one level apart
        groups = max(1, int(threshold ** (1 - at) / 4))
        group = ((rest >> np.uint64(32)) * np.uint64(groups)) >> np.uint64(32)
        worth = np.cumsum(np.concatenate(([0], group[1:] == group[:-1])))
        to = int(np.searchsorted(worth, need)) + 1
        used, group = rest[:to], group[:to]
        for gap in range(1, to):
            same = group[gap:] == group[:-gap]
            if not same.any():
                break
            keys.append(mix(mix(used[:-gap][same] + np.uint64(at)) + used[gap:][same]))
    return rare, np.concatenate(keys) if keys else tokens[:0]


def _signatures(docs: DataFrame, common: np.ndarray, threshold: float) -> DataFrame:
    """Per text: set size, a 128-bit hash of the set, and the keys to index it by.

    Of equal sets in one task only the first is indexed.
    """
    packed = docs.sparkSession.sparkContext.broadcast(common)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks, seen = np.unpackbits(packed.value).astype(bool), set()
        for batch in slices(batches, "text"):
            rows = []
            for tokens in shingle_sets(batch.column("text")):
                one, two = int(tokens.sum()), int(mix(tokens).sum())
                new = len(tokens) > 0 and (one, two) not in seen
                seen.add((one, two))
                rare, pairs = prefix_keys(tokens, marks, threshold) if new else (tokens[:0], tokens[:0])
                rows.append((len(tokens), one, two, rare.view(np.int64), pairs.view(np.int64)))
            n, one, two, rare, pairs = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(n, pa.int64()), pa.array(np.array(one, np.uint64).view(np.int64)),
                 pa.array(np.array(two, np.uint64).view(np.int64)), pa.array(rare, pa.list_(pa.int64())),
                 pa.array(pairs, pa.list_(pa.int64()))], ["id", "n", "one", "two", "rare", "pairs"])

    return docs.mapInArrow(sign, "id long, n long, one long, two long, rare array<long>, pairs array<long>")


def _token_sets(docs: DataFrame) -> DataFrame:
    """``(id, tokens, parity, sketch)``: the whole set, and one bit for each of 2n or more hash buckets.

    A bit tells whether its bucket holds an odd number of tokens.  ``sketch`` is
    the same for a fixed, small number of buckets.
    """
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            tokens = list(shingle_sets(batch.column("text")))
            parity, sketch = [], []
            for x in tokens:
                width = max(64, 2 << (2 * len(x) - 1).bit_length() - 1)
                odd = np.bincount((x & np.uint64(width - 1)).astype(np.int64), minlength=width) & 1
                parity.append(np.packbits(odd.astype(bool)).tobytes())
                few = np.bincount((x & np.uint64(64 * SKETCH_WORDS - 1)).astype(np.int64), minlength=64 * SKETCH_WORDS) & 1
                sketch.append(np.packbits(few.astype(bool)).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([x.view(np.int64) for x in tokens], pa.list_(pa.int64())),
                 pa.array(parity, pa.binary()), pa.array(sketch, pa.list_(pa.int64()))], ["id", "tokens", "parity", "sketch"])

    return docs.mapInArrow(sets, "id long, tokens array<long>, parity binary, sketch array<long>")


def _least_difference(x: bytes, y: bytes) -> int:
    """Tokens that two sets differ by, at least: buckets whose parities differ."""
    x, y = sorted((np.frombuffer(x, np.uint8), np.frombuffer(y, np.uint8)), key=len)
    while len(y) > len(x):
        y = y[:len(y) // 2] ^ y[len(y) // 2:]
    return int(np.bitwise_count(x ^ y).sum())


def _verified(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The pairs ``(a, b, ca, cb)`` whose sets are similar enough, as stored links of ``ca`` and ``cb``.

    The parities, a small part of the sets' size, rule out most pairs; the rest
    are compared on their whole sets.
    """
    columns = ["a", "b", "ca", "cb"]
    most = (1 - threshold) / (1 + threshold)

    def plausible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y, total = (batch.column(c).to_pylist() for c in ("x", "y", "total"))
            keep = [_least_difference(p, q) <= most * n + 1e-6 for p, q, n in zip(x, y, total)]
            yield batch.select(columns).filter(pa.array(keep, pa.bool_()))

    side = lambda id, name: sets.select(F.col("id").alias(id), F.col("parity").alias(name), F.size("tokens").alias(f"n{name}"))
    pairs = stored(pairs.join(side("a", "x"), "a").join(side("b", "y"), "b").select(
        *columns, "x", "y", (F.col("nx") + F.col("ny")).alias("total")).mapInArrow(
        plausible, "a long, b long, ca long, cb long"), "pairs")
    sides = pairs.select("*", F.explode(F.array("a", "b")).alias("id"))
    if pairs.count() <= SMALL_PAIRS:
        sides = F.broadcast(sides)
    both = sets.select("id", "tokens").join(sides, "id").groupBy(*columns).agg(
        F.min_by("tokens", "id").alias("x"), F.max_by("tokens", "id").alias("y"))
    shared = F.size(F.array_intersect("x", "y"))
    links = stored(both.where(shared >= threshold * (F.size("x") + F.size("y") - shared) - 1e-9).select(
        F.col("ca").alias("a"), F.col("cb").alias("b")), "links")
    release(pairs)
    return links


def _distinct_postings(keys: DataFrame) -> DataFrame:
    """One key of all that index the same texts (equal ``uses`` and 128 bits of hash): the others add no pair."""
    return keys.groupBy("uses", "one", "two").agg(F.min_by(F.struct("key", "hub"), "key").alias("k")).select("k.*")


def _all_pairs(index: DataFrame, sets: DataFrame, threshold: float, near: str) -> DataFrame:
    """Pairs ``(a, b, ca, cb)`` that share a key, lie in different components and may be similar enough.

    The join itself compares the sketches: sets differ by at least as many
    tokens as their sketches differ in bits.
    """
    rows = index.select("key", "id", "n", "c").join(sets.select("id", "sketch"), "id")
    differ = " + ".join(f"bit_count(x.sketch[{i}] ^ y.sketch[{i}])" for i in range(SKETCH_WORDS))
    return rows.alias("x").join(rows.alias("y"), F.expr(
        f"x.key = y.key AND x.c < y.c AND {near.format('x.n', 'y.n', threshold)}"
        f" AND {differ} <= {(1 - threshold) / (1 + threshold)} * (x.n + y.n) + 1e-6")).select(
        F.col("x.id").alias("a"), F.col("y.id").alias("b"), F.col("x.c").alias("ca"), F.col("y.c").alias("cb")).distinct()


def near_duplicate_components(docs: DataFrame, id: str = "doc_id", text: str = "text",
                              threshold: float = 0.75) -> DataFrame:
    """``(id, n_shingles, component_id)`` for every row of ``docs``.

    ``component_id`` is the smallest id reachable over links.  Ids must be
    integers and unique.  A null or blank text has no shingles and stays alone;
    a text of under five words is one shingle.  Other columns are ignored.
    """
    docs = docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    common = common_tokens(docs, "text")
    signed = stored(_signatures(docs, common, threshold), "signatures")

    copies = signed.where("n > 0").groupBy("one", "two").agg(F.min("id").alias("c"), F.count("*").alias("k"))
    twins = copies.where("k > 1").drop("k")
    labels = stored(signed.select("id", "n", "one", "two").join(twins, ["one", "two"], "left").select(
        "id", "n", F.coalesce("c", "id").alias("c")), "copies")

    alone = signed.select("id", F.explode("rare").alias("key")).withColumn(
        "uses", F.count("*").over(Window.partitionBy("key"))).where("uses > 1").drop("uses")
    index = stored(alone.union(signed.select("id", F.explode("pairs"))), "index")
    release(signed)

    sets = None
    turn, full = 0, False
    while True:
        turn += 1
        rows = index.select("id", "key").join(labels, "id")
        mixed = rows.groupBy("key").agg(
            F.min_by(F.struct("c", "id", "n"), F.struct("c", F.xxhash64("id", F.lit(turn)))).alias("hub"),
            F.min("c").alias("low"), F.max("c").alias("high"), F.count("*").alias("uses"),
            F.bit_xor(F.xxhash64("id")).alias("one"), F.bit_xor(F.xxhash64("id", F.lit(1))).alias("two")).where("low < high")
        before, index = index, rows.join(_distinct_postings(mixed), "key")
        index = stored(index.select("key", "id", "n", "c", "hub"), "index")
        release(before)
        if index.isEmpty():
            break
        if sets is None:
            ids = index.select("id").distinct()
            sets = stored(_token_sets(docs.join(ids, "id", "left_semi")), "sets")
        near = "least({0}, {1}) >= {2} * greatest({0}, {1}) - 1e-9"
        if full:
            pairs = _all_pairs(index, sets, threshold, near)
        else:
            pairs = index.where("c != hub.c").where(near.format("n", "hub.n", threshold)).groupBy(
                F.col("id").alias("a"), F.col("c").alias("ca"), F.col("hub.id").alias("b"), F.col("hub.c").alias("cb")).count()
            pairs = pairs.groupBy("a", "ca").agg(F.max_by(F.struct("b", "cb"), F.struct("count", "b")).alias("h")).select(
                "a", "ca", "h.b", "h.cb")
        links = _verified(pairs, sets, threshold)
        merged = components(links)
        before, labels = labels, stored(labels.join(merged.select(F.col("node").alias("c"), "label"), "c", "left").select(
            "id", "n", F.coalesce("label", "c").alias("c")), "labels")
        few = 50 * links.count() < sets.count()  # few texts joined their hub: compare what is left in full
        release(before, merged, links)
        if full:
            break
        full = few
    release(index, *([sets] if sets is not None else []))
    return labels.select(F.col("id").alias(id), F.col("n").alias("n_shingles"), F.col("c").alias("component_id"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate component of every document: shingles of five words, similarity of 0.75 or more."""
    return near_duplicate_components(read_table(spark, tables_dir, "documents"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each component: the one with the smallest ``doc_id``."""
    kept = near_duplicate_components(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")
