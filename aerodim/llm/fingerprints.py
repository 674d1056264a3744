"""Document fingerprints from prefix polynomial hashes.

A text's code points are the coefficients of a polynomial, evaluated at a fixed
point modulo two primes.  The running sums answer in constant time whether any
two spans are equal, a binary search over them finds how far two texts agree, and the hashes of short
spans find where they agree again after a difference.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerodim.llm.common import read_table

#: Two primes below 2**31, so that products fit 64 bits, and an evaluation point for each.
PRIMES = np.array([[2147483647], [2147483629]], np.uint64)
POINTS = (1103515245, 69069069)
#: Code points of the shortest span that counts as common away from the texts' ends.
SPAN = 32
#: Average code points between the cuts of a fingerprint, and how many before a cut decide on it.
CUT, BEFORE_CUT = 32, 8
_powers = {1: np.ones((2, 1), np.uint64), -1: np.ones((2, 1), np.uint64)}


def _first_powers(n: int, sign: int = 1) -> np.ndarray:
    """The first ``n`` powers of the points, or of their inverses."""
    while (size := _powers[sign].shape[1]) < n:
        step = np.array([[pow(b, sign * size, int(p))] for b, p in zip(POINTS, PRIMES[:, 0])], np.uint64)
        _powers[sign] = np.concatenate((_powers[sign], _powers[sign] * step % PRIMES), axis=1)
    return _powers[sign][:, :n]


class PrefixHashes:
    """Hashes of every prefix of a text; memory is 16 bytes a code point."""

    def __init__(self, text: str):
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1)
        self.n = len(points)
        self.sums = np.zeros((2, self.n + 1), np.uint64)
        np.cumsum(points * _first_powers(self.n) % PRIMES, axis=1, out=self.sums[:, 1:])
        self.sums %= PRIMES

    def fingerprint(self) -> str:
        """Length and hashes of the whole text, then length and hash of each of its spans, as hexadecimal numbers.

        The text is cut where the hash of the last few code points says so, so an
        edit changes only the spans around it; see ``fingerprint_likeness``.
        """
        whole = f"{self.n:010x}{int(self.sums[0, -1]):08x}{int(self.sums[1, -1]):08x}"
        cuts = np.flatnonzero(self.spans(BEFORE_CUT)[1] % np.uint64(CUT) == 0) + BEFORE_CUT
        cuts = np.unique(np.concatenate(([0], cuts, [self.n])))
        hashes = (self.sums[0, cuts[1:]] + PRIMES[0] - self.sums[0, cuts[:-1]]) % PRIMES[0]
        hashes = hashes * _first_powers(self.n + 1, -1)[0, cuts[:-1]] % PRIMES[0]
        return whole + np.stack((np.diff(cuts), hashes), axis=1).astype(">u4").tobytes().hex()

    def spans(self, width: int) -> np.ndarray:
        """Both hashes of the ``width`` code points from each position on."""
        n = max(0, self.n - width + 1)
        return (self.sums[:, width:] + PRIMES - self.sums[:, :n]) % PRIMES * _first_powers(n, -1) % PRIMES

    @cached_property
    def windows(self) -> np.ndarray:
        """One number for the span of ``SPAN`` code points from each position on."""
        first, second = self.spans(SPAN)
        return first << np.uint64(32) | second

    @cached_property
    def sorted_windows(self) -> np.ndarray:
        return np.sort(self.windows)

    def covered(self, other: PrefixHashes, head: int, tail: int) -> int:
        """Code points in spans that ``other`` has too, with the ``head`` first and ``tail`` last ones."""
        change = np.zeros(self.n + 1, np.int64)
        change[[0, head]] += (1, -1) if head else 0
        change[[self.n - tail, self.n]] += (1, -1) if tail else 0
        if len(self.windows) and len(other.windows):
            at = np.minimum(np.searchsorted(other.sorted_windows, self.windows), len(other.windows) - 1)
            common = (other.sorted_windows[at] == self.windows).astype(np.int64)
            change[:len(common)] += common
            change[SPAN:SPAN + len(common)] -= common
        return int(np.count_nonzero(np.cumsum(change[:-1])))

    def same_span(self, start: int, other: PrefixHashes, other_start: int, length: int) -> bool:
        """Whether ``length`` code points from the two starts are equal."""
        powers = _first_powers(max(start, other_start) + 1)
        mine = (self.sums[:, start + length] + PRIMES[:, 0] - self.sums[:, start]) * powers[:, other_start]
        its = (other.sums[:, other_start + length] + PRIMES[:, 0] - other.sums[:, other_start]) * powers[:, start]
        return bool((mine % PRIMES[:, 0] == its % PRIMES[:, 0]).all())

    def common(self, other: PrefixHashes, at_end: bool = False) -> int:
        """Length of the longest common prefix, or suffix, by binary search."""
        low, high = 0, min(self.n, other.n)
        while low < high:
            middle = (low + high + 1) // 2
            starts = (self.n - middle, other.n - middle) if at_end else (0, 0)
            if self.same_span(starts[0], other, starts[1], middle):
                low = middle
            else:
                high = middle - 1
        return low

    def likeness(self, other: PrefixHashes) -> float:
        """Share of the longer text in common spans, wherever they stand; 1 only for equal texts.

        The common prefix and suffix count at any length, other spans from
        ``SPAN`` code points on.  A span that one text repeats more often counts
        as often as the text with less in common has it.
        """
        longest, shortest = max(self.n, other.n), min(self.n, other.n)
        if not longest:
            return 1.0
        head = self.common(other)
        if head == longest:
            return 1.0
        tail = min(shortest - head, self.common(other, at_end=True))
        return min(longest - 1, self.covered(other, head, tail), other.covered(self, head, tail)) / longest


def fingerprint_likeness(one: str, other: str) -> float:
    """Share of the longer text in spans that both fingerprints list; 1 only for equal texts."""
    if one == other:
        return 1.0
    (spans, uses), (others, other_uses) = (
        np.unique(np.frombuffer(bytes.fromhex(x[26:]), ">u8"), return_counts=True) for x in (one, other))
    _, at, other_at = np.intersect1d(spans, others, assume_unique=True, return_indices=True)
    common = (spans[at] >> np.uint64(32)).astype(np.int64) @ np.minimum(uses[at], other_uses[other_at])
    longest = max(int(x[:10], 16) for x in (one, other))
    return min(longest - 1, int(common)) / longest


def with_next(docs: DataFrame, partitions: int) -> DataFrame:
    """``(block, id, text, own)``: rows in blocks of descending id, each followed by its successor.

    A block ends with a copy of the next block's first row (``own`` is false),
    and the last block with a copy of the very first row.  So neighbours meet
    after one shuffle, without a global sort.
    """
    cuts = docs.select(F.percentile_approx("id", [i / partitions for i in range(1, partitions)], 10_000)).first()[0] or []
    cuts = sorted(set(cuts))
    block = F.lit(0)
    if cuts:
        block = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda c: c < F.col("id")))
    placed = docs.withColumn("block", block)
    tops = sorted(placed.groupBy("block").agg(F.max("id")).collect())  # one row for each block
    before = [tops[(i + 1) % len(tops)][0] for i in range(len(tops))]
    copies = [F.when(F.col("id") == top, F.lit(to)) for (_, top), to in zip(tops, before)]
    extra = placed.where(F.col("id").isin([top for _, top in tops])).select(
        F.coalesce(*copies, F.lit(0)).alias("block"), "id", "text", F.lit(False).alias("own"))
    return placed.select("block", "id", "text", F.lit(True).alias("own")).union(extra)


def fingerprint_edits(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprints of every text and of an edited copy, with the fingerprints' likeness.

    The edited copy replaces the last third of the code points by the first as
    many of the next text in descending order of ``id``.  Ids must be unique
    integers.  A null text counts as empty; the only row is its own successor.
    """
    docs = docs.select(F.col(id).cast("long").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            rows = []
            for block, key, body, own in zip(*(batch.column(i) for i in range(4))):
                block, key, body, own = block.as_py(), key.as_py(), body.as_py(), own.as_py()
                fingerprint = PrefixHashes(body).fingerprint()
                if last and last[0] == block:
                    rows.append(_compared(*last[1:], body, fingerprint))
                last = (block, key, body, fingerprint) if own else None
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], _COLUMNS)

    order = F.desc("own"), F.desc("id")
    return (with_next(docs, partitions).repartition(partitions, "block").sortWithinPartitions("block", *order)
            .mapInArrow(compare, ", ".join(f"{name} {kind}" for name, kind in zip(
                _COLUMNS, ("long", "long", "string", "string", "string", "double", "double"))))
            .withColumnRenamed("id", id))


_COLUMNS = ["id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]


def _compared(key: int, body: str, fingerprint: str, following: str, following_fingerprint: str) -> tuple:
    cut = len(body) // 3
    edited = body[:len(body) - cut] + following[:cut]
    edited_fingerprint = PrefixHashes(edited).fingerprint()
    return (key, len(body), hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(), fingerprint, edited_fingerprint,
            fingerprint_likeness(fingerprint, edited_fingerprint), fingerprint_likeness(fingerprint, following_fingerprint))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and its edited copy."""
    return fingerprint_edits(read_table(spark, tables_dir, "documents"))
