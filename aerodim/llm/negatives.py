"""Hard negatives for contrastive training, mined with Fagin's threshold algorithm.

Vectors are compared by the inner product of their scaled integer components.  All
rows are dealt into blocks, and each block meets the anchors a chunk at a time.
Inside a block every dimension has a list of the rows sorted by its component.  An
anchor reads each list from the end that its own sign favours and scores the rows
that it meets in full.  The components reached so far bound the score of every row
not met yet; once that bound falls below the last place of each wanted ranking, the
rest of the block cannot matter.  Only a few rows per anchor leave a block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerodim.llm.common import stored

SCALE = 256
BLOCK_ROWS = 1 << 14
CHUNK_ANCHORS = 1 << 12
FOUND = "anchor_id long, positive_id long, positive_score long, found_id long, score long"
POSITIVES = "array<struct<id: long, score: long>>"


class Ranking:
    """The best ``size`` rows met so far with a score from ``low`` to ``high``, smaller ids first on ties."""

    def __init__(self, size: int, low: float = -np.inf, high: float = np.inf):
        self.size, self.low, self.high = size, low, high
        self.ids, self.scores = np.empty(0, np.int64), np.empty(0, np.int64)

    def last(self) -> float:
        """The least score that can still enter."""
        return max(self.low, self.scores[-1] if len(self.scores) == self.size else -np.inf)

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        good = np.flatnonzero((scores >= self.last()) & (scores <= self.high))
        if len(good):
            ids, scores = np.concatenate((self.ids, ids[good])), np.concatenate((self.scores, scores[good]))
            best = np.lexsort((ids, -scores))[:self.size]
            self.ids, self.scores = ids[best], scores[best]


def search_block(vectors: np.ndarray, ids: np.ndarray, labels: np.ndarray, anchors: np.ndarray, anchor_ids: np.ndarray,
                 anchor_labels: np.ndarray, rankings: list[list[Ranking]], same_label: bool) -> None:
    """Fill each anchor's ``rankings`` from the rows of a block, reading its sorted lists only as deep as needed.

    With ``same_label`` the rows sought share the anchor's label, else they differ in it.
    """
    order = np.argsort(vectors, axis=0, kind="stable")
    active = np.flatnonzero([len(r) > 0 for r in rankings])
    met = np.zeros(len(vectors), bool)
    before, depth = 0, 32
    while len(active) and before < len(vectors):
        depth = min(depth, len(vectors))
        chosen = anchors[active]
        rising, falling = np.maximum(chosen, 0), np.minimum(chosen, 0)
        now = np.zeros(len(vectors), bool)
        now[order[len(vectors) - depth:len(vectors) - before, rising.any(axis=0)]] = True
        now[order[before:depth, falling.any(axis=0)]] = True
        new = np.flatnonzero(now & ~met)
        met |= now
        scores = (vectors[new] @ chosen.T).T.astype(np.int64)
        for a, row in zip(active, scores):
            fits = ((labels[new] == anchor_labels[a]) == same_label) & (ids[new] != anchor_ids[a])
            for ranking in rankings[a]:
                ranking.add(ids[new][fits], row[fits])
        dims = np.arange(vectors.shape[1])
        bound = (rising @ vectors[order[len(vectors) - depth], dims] + falling @ vectors[order[depth - 1], dims])
        active = active[[any(limit >= r.last() for r in rankings[a]) for a, limit in zip(active, bound)]]
        before, depth = depth, 2 * depth


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of a list column as floats if all inner products are then exact, else as integers; short rows end in zeros."""
    lists = column.combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    values = lists.flatten().to_numpy()
    out = np.zeros((len(lists), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = values
    return out


def _search(table: pa.Table, size: int, band: tuple[int, int] | None) -> pa.Table:
    """One block's best rows for the anchors of one chunk.

    Without ``band`` these share the anchor's label.  With it they differ, and there is a ranking for
    each of the anchor's positives, of scores within these percentages of the positive's.
    """
    width = max((len(v) for v in table["vector"]), default=0)
    matrix = _matrix(table["vector"], width)
    if width * float(np.abs(matrix).max(initial=0)) ** 2 < 2 ** 53:
        matrix = matrix.astype(np.float64)
    ids, labels = table["id"].to_numpy(), table["label"].to_numpy()
    is_anchor = table["is_anchor"].to_numpy()
    anchors = np.flatnonzero(is_anchor)
    if band is None:
        positives = [[{"id": None, "score": None}]] * len(anchors)
        rankings = [[Ranking(size)] for _ in anchors]
    else:
        positives = [table["positives"][int(a)].as_py() for a in anchors]
        rankings = [[Ranking(size, -(-band[0] * p["score"] // 100), band[1] * p["score"] // 100) for p in own]
                    for own in positives]
    rows = ~is_anchor
    search_block(matrix[rows], ids[rows], labels[rows], matrix[anchors], ids[anchors], labels[anchors], rankings, band is None)
    out = [(ids[a], p["id"], p["score"], i, s) for a, own, ranked in zip(anchors, positives, rankings)
           for p, r in zip(own, ranked) for i, s in zip(r.ids.tolist(), r.scores.tolist())]
    columns = list(zip(*out)) or [[]] * 5
    return pa.table([pa.array(c, pa.int64()) for c in columns], ["anchor_id", "positive_id", "positive_score", "found_id", "score"])


def scaled(vector: Column, scale: int = SCALE) -> Column:
    """Each component as the integer ``floor(scale * x)``; null for a vector with a null or non-finite component."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~bad, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _nearest(rows: DataFrame, anchors: DataFrame, blocks: int, chunks: int, size: int,
             band: tuple[int, int] | None) -> DataFrame:
    """The best ``size`` rows over all blocks, for each anchor (and positive)."""
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    both = rows.select("block", every(chunks).alias("chunk"), F.lit(False).alias("is_anchor"), "id", "label", "vector",
                       F.lit(None).cast(POSITIVES).alias("positives")).unionByName(
        anchors.select(every(blocks).alias("block"), "chunk", F.lit(True).alias("is_anchor"), "id", "label", "vector",
                       "positives"))
    found = both.groupBy("block", "chunk").applyInArrow(lambda table: _search(table, size, band), FOUND)
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= size)


def mine_hard_negatives(vectors: DataFrame, anchors: Column, id: str = "vec_id", vector: str = "embedding",
                        label: str = "label", positives: int = 5, negatives: int = 10,
                        band: tuple[int, int] = (30, 90)) -> DataFrame:
    """For each anchor and each of its nearest rows of the same label, the nearest rows of other labels.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``.  ``anchors`` is a condition on ``vectors``.  A score is the inner
    product of the vectors' components, each taken as ``floor(256 * x)``; higher scores
    come first, and on equal scores the smaller id.  A negative's score lies within
    ``band``, percentages of the positive's.  Every row is compared, in blocks.

    Rows with a null id, label, vector or component, or a component that is not finite,
    take no part.  Vectors of different lengths are filled up with zeros.  An anchor is
    never paired with a row of its own id; of anchors that share an id, the one with the
    smallest label and vector counts.  Anchors without positives or negatives give no
    rows, and other columns are ignored.
    """
    rows = stored(vectors.select(F.col(id).cast("long").alias("id"), F.col(label).cast("long").alias("label"),
                                 scaled(F.col(vector)).alias("vector"), anchors.alias("chosen")).dropna(
        subset=["id", "label", "vector"]), "vectors")
    total, chosen = rows.agg(F.count("*"), F.count_if("chosen")).first()
    blocks, chunks = max(1, -(-total // BLOCK_ROWS)), max(1, -(-chosen // CHUNK_ANCHORS))
    dealt = rows.withColumn("block", F.pmod(F.xxhash64("id", "vector"), F.lit(blocks)).cast("int"))
    first = (rows.where("chosen").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("least"))
             .select("id", "least.*", F.pmod(F.xxhash64("id"), F.lit(chunks)).cast("int").alias("chunk")))
    near = _nearest(dealt, first.withColumn("positives", F.lit(None).cast(POSITIVES)), blocks, chunks, positives, None)
    near = near.groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(F.struct(F.col("found_id").alias("id"), "score")).alias("positives"))
    near = stored(first.join(near, "id"), "positives")
    return _nearest(dealt, near, blocks, chunks, negatives, band).select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
