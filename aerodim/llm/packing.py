"""Best-fit packing of tokenized documents into sequences of fixed capacity.

Which lengths share a sequence depends only on how many pieces have each
length: a histogram of at most ``capacity`` counts.  Over it a configuration
linear program (fewest sequences for all pieces) is solved by multiplicative
weights: lengths lose weight as they are packed, and a knapsack dynamic program
finds the heaviest filling of a sequence.  The solution is rounded to whole
sequences and what remains is filled best fit.  Spark then deals the pieces of
each length out to the places planned for it.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerodim.llm.common import read_table, stored
from aerodim.llm.shingles import slices
from aerodim.llm.word_ids import word_encoder

CAPACITY = 4096
END_ID = 1
KNOWN_WORDS = 400_000
#: Groups of nearby lengths that the configuration program tells apart.
GROUPS = 128


@cache
def _known_words(tokenizer_file: str) -> dict[bytes, bytes]:
    """Ids of words met before, for all tasks of a Python worker."""
    return {}


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """``(id, piece, start, length, ids_crc32)``: each text's ids and one ``end_id``, cut at ``capacity``.

    The tokenizer must treat white space as a boundary between words and drop
    it; then each distinct word is encoded once, not at every use.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _known_words(tokenizer_file)
        end = np.uint32(end_id).tobytes()
        for batch in slices(batches, "text"):
            rows = []
            texts = [(x or "").encode().split() for x in batch.column("text").to_pylist()]
            if len(known) > KNOWN_WORDS:
                known.clear()
            if new := list(set().union(*texts) - known.keys()):
                known.update(zip(new, word_encoder(tokenizer_file)([w.decode() for w in new])))
            for key, words in zip(batch.column("id").to_pylist(), texts):
                ids = b"".join(map(known.__getitem__, words)) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append((key, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            if rows:
                key, piece, start, length, crc = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key, pa.int64()), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                     pa.array(length, pa.int64()), pa.array(crc, pa.int64())], _PIECE)

    return docs.mapInArrow(cut, "id long, piece int, start long, length long, ids_crc32 long")


_PIECE = ["id", "piece", "start", "length", "ids_crc32"]


def _heaviest_fillings(lengths: np.ndarray, weights: np.ndarray, capacity: int) -> np.ndarray:
    """For each capacity up to ``capacity``, the last item of the heaviest filling (-1: leave one place free)."""
    best, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    fitting = np.searchsorted(lengths, np.arange(capacity + 1), "right")
    for c in range(1, capacity + 1):
        best[c] = best[c - 1]
        if k := fitting[c]:
            value = best[c - lengths[:k]] + weights[:k]
            i = int(value.argmax())
            if value[i] > best[c]:
                best[c], last[c] = value[i], i
    return last


def solve_configurations(sizes: np.ndarray, counts: np.ndarray, capacity: int,
                         rounds: int = 24) -> list[tuple[dict[int, int], float]]:
    """Fractional program that packs ``counts`` pieces of each size: ``({index: copies}, uses)`` configurations.

    Each step takes the filling that is worth most at the current prices, and so often that
    it uses up a ``rounds``-th of one size.  The price of a size falls exponentially with the
    share of it that is packed.
    """
    left = counts.astype(np.float64)
    found: dict[tuple, float] = {}
    while len(some := np.flatnonzero(left > 1e-9 * counts)):
        last = _heaviest_fillings(sizes[some], sizes[some] * np.exp(left[some] / counts[some]), capacity)
        config, room = {}, capacity
        while room > 0:
            i = int(last[room])
            if i >= 0:
                config[int(some[i])] = config.get(int(some[i]), 0) + 1
            room -= int(sizes[some[i]]) if i >= 0 else 1
        uses = min(min(left[i], counts[i] / rounds) / k for i, k in config.items())
        key = tuple(sorted(config.items()))
        found[key] = found.get(key, 0.0) + uses
        for i, k in config.items():
            left[i] -= k * uses
    return [(dict(key), uses) for key, uses in found.items()]


def _add_longest(config: dict[int, int], room: int, left: np.ndarray, lengths: np.ndarray, most: int) -> tuple[int, int]:
    """Add up to ``most`` pieces to ``config``, each time the longest that fits; the room and the pieces still wanted."""
    for i in range(int(np.searchsorted(lengths, room, "right")) - 1, -1, -1):
        if not (room and most):
            break
        if k := min(int(left[i]) - config.get(i, 0), room // int(lengths[i]), most):
            config[i] = config.get(i, 0) + k
            room, most = room - k * int(lengths[i]), most - k
    return room, most


def plan_sequences(lengths: np.ndarray, counts: np.ndarray, capacity: int = CAPACITY) -> tuple[list[tuple[dict[int, int], int]], int]:
    """Whole-number configurations that place every piece exactly once, and how many pieces the program placed.

    ``lengths`` ascend.  The program sees them in groups of nearby lengths, so that configurations
    recur.  Each then takes the longest pieces of its groups, and the room that remains is
    filled best fit, as are sequences for pieces left over by rounding.
    """
    left, plan, placed = counts.astype(np.int64).copy(), [], 0

    def use(config: dict[int, int], most: int) -> int:
        times = min(most, *(int(left[i]) // k for i, k in config.items()))
        plan.append((config, times))
        for i, k in config.items():
            left[i] -= k * times
        return times

    unit = -(-capacity // GROUPS)
    sizes, first, group = np.unique(-(-lengths // unit), return_index=True, return_inverse=True)
    ends = [*first[1:].tolist(), len(lengths)]
    solution = solve_configurations(sizes, np.bincount(group, counts), -(-capacity // unit)) if len(lengths) else []
    for grouped, uses in sorted(solution, key=lambda x: -x[1]):
        times, smallest = int(np.ceil(uses - 1e-6)), min(grouped) if sum(grouped.values()) > 1 else -1
        while times > 0:
            config, room, missing = {}, capacity, 0
            for g, k in sorted(grouped.items(), reverse=True):
                k -= g == smallest
                own: dict[int, int] = {}
                room, lacking = _add_longest(own, room, left[first[g]:ends[g]], lengths[first[g]:ends[g]], k)
                config.update({int(first[g]) + i: n for i, n in own.items()})
                missing += lacking
            pieces = sum(config.values())
            room, _ = _add_longest(config, room, left, lengths, capacity)
            if missing or room:
                break
            used = use(config, times)
            placed, times = placed + pieces * used, times - used
    while left.any():
        config: dict[int, int] = {}
        _add_longest(config, capacity, left, lengths, capacity)
        use(config, int(left.max()))
    return plan, placed


def _places(plan: list[tuple[dict[int, int], int]], lengths: np.ndarray) -> np.ndarray:
    """Rows ``(length, first rank, copies, first sequence, offset)``, in order of length and rank."""
    taken, rows, sequence = dict.fromkeys(range(len(lengths)), 0), [], 0
    for config, times in plan:
        offset = 0
        for i, k in sorted(config.items(), reverse=True):
            rows.append((int(lengths[i]), taken[i], k, sequence, offset))
            taken[i] += k * times
            offset += k * int(lengths[i])
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int = CAPACITY, rows_per_salt: int = 1_000_000) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; needs columns ``id, piece, length``.

    A length that many pieces share is numbered in salted parts, so no task
    holds all of them.
    """
    histogram = pieces.groupBy("length").count().orderBy("length").toPandas()  # at most ``capacity`` rows
    lengths, counts = histogram["length"].to_numpy(np.int64), histogram["count"].to_numpy(np.int64)
    places = _places(plan_sequences(lengths, counts, capacity)[0], lengths)

    salts = 8 + int(counts.sum()) // rows_per_salt
    salted = pieces.withColumn("salt", F.pmod(F.xxhash64("id", "piece"), F.lit(salts)))
    before = Window.partitionBy("length").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    starts = salted.groupBy("length", "salt").count().select(
        "length", "salt", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    ranked = salted.withColumn("rank", F.row_number().over(
        Window.partitionBy("length", "salt").orderBy("id", "piece")) - 1)
    ranked = ranked.join(starts, ["length", "salt"]).withColumn("rank", F.col("rank") + F.col("first")).drop("first", "salt")
    table = pieces.sparkSession.sparkContext.broadcast(places)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = table.value
        keys = (rows[:, 0] << 48) + rows[:, 1]
        for batch in batches:
            length, rank = (batch.column(x).to_numpy() for x in ("length", "rank"))
            _, first, copies, sequence, offset = rows[np.searchsorted(keys, (length << 48) + rank, "right") - 1].T
            nth, copy = np.divmod(rank - first, copies)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(x) for x in _PIECE), pa.array(sequence + nth), pa.array(offset + copy * length)],
                [*_PIECE, "sequence_id", "offset"])

    return ranked.select(*_PIECE, F.col("rank").cast("long").alias("rank")).mapInArrow(
        place, "id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, id: str = "doc_id", text: str = "text",
                   capacity: int = CAPACITY) -> DataFrame:
    """Every piece of every text with its sequence and offset; a null text counts as empty.

    An empty text is its end id alone.  Ids must be unique integers; other
    columns are ignored.  The tokenizer's file defaults to ``word_bpe_49k.json``
    in the folder named by ``TOKENIZER_DIR`` and must exist on every executor.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    return pack(stored(token_pieces(docs, tokenizer_file, capacity), "pieces"), capacity).withColumnRenamed("id", id)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"))
