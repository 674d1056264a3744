"""Type 1 slowly changing dimension merge: upsert a batch into the gold table.

Gold holds one row per key.  A batch is first reduced to one row per key
(:func:`latest_per_key`), then paired with gold by key.  The batch row replaces
the gold row when its (load_date, arrival, file) is not older; on an equal
load_date the later-loaded file wins.  Replacement is whole-row, NULLs
included; keys absent from the batch keep their row; gold never loses a key.

Every output row carries ``_change``: ``inserted`` (key new to gold),
``updated`` (a payload column changed, NULL equal to NULL), ``restamped``
(payload equal, load_date changed) or ``unchanged``.

Three physical strategies give the same rows:

* ``single_task``: when gold and batch together have a proven small row count,
  they are unioned into one partition and ranked there: one job, no exchange.
* ``broadcast``: when the batch has a proven small row count and gold is
  large, the batch is broadcast and gold is streamed through map-side joins
  twice (update pass and matched-keys pass).  Gold is never shuffled, so a
  daily merge into a very large table costs two scans of gold plus a shuffle
  of the batch only.
* ``shuffle``: a full outer join on the key, otherwise (first loads,
  backfills, mid-sized gold): both sides are hash-partitioned on the key, one
  exchange each, and the work spreads over all tasks.

A catch-up over many files is merged in one pass by :func:`merge_in_turn`, which gives the
gold rows of every version in between.

Row counts come from the load itself (the observed silver count of the batch
and gold's logged row count), so the choice never needs an extra pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerodim.functions.ordering import null_safe_equal
from aerodim.operators.latest import LOAD_DATE, SOURCE_ARRIVED_AT, SOURCE_FILE, latest_per_key, version_order

CHANGE = "_change"
NEW = "_new"
OLD = "_old"
THERE = "_there"
# Versions of gold in which a row holds: from SINCE on, before UNTIL (NULL: to the last).
SINCE, UNTIL = "_since", "_until"
DEFAULT_BROADCAST_ROWS = 100_000
DEFAULT_BROADCAST_MIN_GOLD_ROWS = 10_000_000
DEFAULT_SINGLE_TASK_ROWS = 50_000
STRATEGIES = ("single_task", "broadcast", "shuffle")


def _stamp(alias: str) -> Column:
    return F.struct(*[F.col(f"{alias}.{c}") for c in (LOAD_DATE, SOURCE_ARRIVED_AT, SOURCE_FILE)])


def _row(alias: str, payload: Sequence[str]) -> Column:
    """The payload as one value that compares column by column, NULLs last."""
    parts = [x for c in payload for x in (F.col(f"{alias}.{c}").isNull(), F.col(f"{alias}.{c}"))]
    return F.struct(*[x.alias(f"c{i}") for i, x in enumerate(parts)])


def _classify(keys: Sequence[str], payload: Sequence[str]) -> tuple[Column, Column]:
    """(new row wins, change kind) over aliases ``_old`` and ``_new``.

    The order is that of :func:`version_order`: the later stamp wins, and of two
    rows with one stamp the smaller.
    """
    has_old = F.col(f"{OLD}.{THERE}").isNotNull()
    has_new = F.col(f"{NEW}.{THERE}").isNotNull()
    newer = (_stamp(NEW) > _stamp(OLD)) | (
        (_stamp(NEW) == _stamp(OLD)) & (_row(NEW, payload) <= _row(OLD, payload)))
    wins = has_new & (~has_old | newer)
    same_payload = null_safe_equal([c for c in payload if c not in keys], OLD, NEW)
    same_date = F.col(f"{OLD}.{LOAD_DATE}") == F.col(f"{NEW}.{LOAD_DATE}")
    change = (F.when(~has_old, F.lit("inserted"))
              .when(~wins, F.lit("unchanged"))
              .when(~same_payload, F.lit("updated"))
              .when(~same_date, F.lit("restamped"))
              .otherwise(F.lit("unchanged")))
    return wins, change


def _pick(columns: Sequence[str], keys: Sequence[str], wins: Column) -> list[Column]:
    out = []
    for c in columns:
        if c in keys:
            out.append(F.coalesce(F.col(f"{OLD}.{c}"), F.col(f"{NEW}.{c}")).alias(c))
        else:
            out.append(F.when(wins, F.col(f"{NEW}.{c}")).otherwise(F.col(f"{OLD}.{c}")).alias(c))
    return out


def reduce_batch(batch: DataFrame, keys: Sequence[str], payload: Sequence[str]) -> DataFrame:
    """One row per key of a batch that may span several files."""
    return latest_per_key(batch, keys, version_order(payload))


def choose_strategy(batch_rows: int | None, previous_rows: int | None, *,
                    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
                    broadcast_min_gold_rows: int = DEFAULT_BROADCAST_MIN_GOLD_ROWS,
                    single_task_rows: int = DEFAULT_SINGLE_TASK_ROWS) -> str:
    """The merge strategy for proven row counts (``None`` means unknown)."""
    if batch_rows is None:
        return "shuffle"
    gold = 0 if previous_rows is None else previous_rows
    if previous_rows is not None and gold + batch_rows <= single_task_rows:
        return "single_task"
    if previous_rows is not None and batch_rows <= broadcast_rows and gold >= broadcast_min_gold_rows:
        return "broadcast"
    return "shuffle"


def scd1_merge(previous: DataFrame | None, batch: DataFrame, keys: Sequence[str],
               payload: Sequence[str], *, batch_rows: int | None = None,
               previous_rows: int | None = None, strategy: str | None = None,
               broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
               broadcast_min_gold_rows: int = DEFAULT_BROADCAST_MIN_GOLD_ROWS,
               single_task_rows: int = DEFAULT_SINGLE_TASK_ROWS) -> DataFrame:
    """Merge ``batch`` into ``previous`` gold; returns new gold plus ``_change``.

    ``payload`` lists the output payload columns (keys included) in order;
    both inputs carry them plus ``load_date`` and the lineage columns.
    ``batch_rows`` is an exact upper bound on the batch's rows (for example the
    silver row count of the file) and ``previous_rows`` gold's logged row
    count; :func:`choose_strategy` picks the strategy from them unless
    ``strategy`` names one.  Broadcasting is used only for a batch whose row
    count is proven at most ``broadcast_rows``.
    """
    keys = list(keys)
    columns = [*payload, LOAD_DATE, SOURCE_ARRIVED_AT, SOURCE_FILE]
    if previous is None:
        previous_rows = 0
    chosen = strategy or choose_strategy(batch_rows, previous_rows, broadcast_rows=broadcast_rows,
                                         broadcast_min_gold_rows=broadcast_min_gold_rows,
                                         single_task_rows=single_task_rows)
    if chosen not in STRATEGIES:
        raise ValueError(f"unknown merge strategy {chosen!r}; expected one of {STRATEGIES}")
    if chosen == "single_task":
        return _merge_single_task(previous, batch, keys, payload, columns)
    incoming = reduce_batch(batch.select(*columns), keys, payload)
    if previous is None:
        return incoming.withColumn(CHANGE, F.lit("inserted"))
    previous = previous.select(*columns)
    if chosen == "broadcast":
        return _merge_broadcast(previous, incoming, keys, payload, columns)
    return _merge_shuffle(previous, incoming, keys, payload, columns)


def _marked(df: DataFrame, alias: str) -> DataFrame:
    """``df`` with a column that is NULL only where an outer join found no row."""
    return df.withColumn(THERE, F.lit(True)).alias(alias)


def _join_condition(keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(f"{OLD}.{k}").eqNullSafe(F.col(f"{NEW}.{k}"))
    return cond


def _merge_shuffle(previous: DataFrame, incoming: DataFrame, keys: list[str],
                   payload: Sequence[str], columns: list[str]) -> DataFrame:
    joined = _marked(previous, OLD).join(_marked(incoming, NEW), _join_condition(keys), "full_outer")
    wins, change = _classify(keys, payload)
    return joined.select(*_pick(columns, keys, wins), change.alias(CHANGE))


def _merge_broadcast(previous: DataFrame, incoming: DataFrame, keys: list[str],
                     payload: Sequence[str], columns: list[str]) -> DataFrame:
    # Pass 1: every gold row, replaced where the batch wins (map-side join).
    updated = _marked(previous, OLD).join(F.broadcast(_marked(incoming, NEW)), _join_condition(keys), "left")
    wins, change = _classify(keys, payload)
    kept = updated.select(*_pick(columns, keys, wins), change.alias(CHANGE))
    # Pass 2: batch keys already in gold (at most the batch's size), then the new keys.
    matched = previous.select(*keys).alias(OLD).join(
        F.broadcast(incoming.select(*keys).alias(NEW)), _join_condition(keys), "left_semi")
    fresh = (incoming.alias(NEW).join(F.broadcast(matched.alias(OLD)), _join_condition(keys), "left_anti")
             .select(*columns).withColumn(CHANGE, F.lit("inserted")))
    return kept.unionByName(fresh)


def _merge_single_task(previous: DataFrame | None, rows: DataFrame, keys: list[str],
                       payload: Sequence[str], columns: list[str]) -> DataFrame:
    is_old, rank, prev = "_is_old", "_rank", "_prev_row"
    union = rows.select(*columns, F.lit(False).alias(is_old))
    if previous is not None:
        union = previous.select(*columns, F.lit(True).alias(is_old)).unionByName(union)
    others = [c for c in payload if c not in keys]
    old_row = F.struct(*[F.col(c).alias(c) for c in [*others, LOAD_DATE]])
    # One partition satisfies the key clustering of both windows: no exchange.
    ranked = union.coalesce(1).select(
        *columns, is_old,
        F.row_number().over(Window.partitionBy(*keys).orderBy(*version_order(payload))).alias(rank),
        F.max(F.when(F.col(is_old), old_row)).over(Window.partitionBy(*keys)).alias(prev))
    same_payload = F.lit(True)
    for c in others:
        same_payload = same_payload & F.col(c).eqNullSafe(F.col(prev)[c])
    change = (F.when(F.col(prev).isNull(), F.lit("inserted"))
              .when(F.col(is_old), F.lit("unchanged"))
              .when(~same_payload, F.lit("updated"))
              .when(F.col(LOAD_DATE) != F.col(prev)[LOAD_DATE], F.lit("restamped"))
              .otherwise(F.lit("unchanged")))
    return ranked.where(F.col(rank) == 1).select(*columns, change.alias(CHANGE))


def merge_in_turn(previous: DataFrame | None, version: int, batch: DataFrame, keys: Sequence[str],
                  payload: Sequence[str]) -> DataFrame:
    """All gold rows that come from merging the files of ``batch`` one after another into ``previous``.

    ``batch`` names in ``_since`` the gold version that each row's file makes; ``previous``
    is ``version``, older than all of them.  A row is in gold from version ``_since`` on
    until the version ``_until`` replaces it, and ``_change`` says what its merge did.
    Each row appears once, however many versions it is in.
    """
    columns = [*payload, LOAD_DATE, SOURCE_ARRIVED_AT, SOURCE_FILE]
    rows = latest_per_key(batch.select(*columns, SINCE), [*keys, SINCE], version_order(payload))
    if previous is not None:
        rows = rows.unionByName(previous.select(*columns, F.lit(version).cast("long").alias(SINCE)))
    in_turn = Window.partitionBy(*keys).orderBy(SINCE)
    best = "_best"
    rows = rows.alias(NEW).withColumn(best, F.max(F.struct(_stamp(NEW).alias("stamp"), _row(NEW, payload).alias("row"))).over(
        in_turn.rowsBetween(Window.unboundedPreceding, -1))).alias(NEW)
    stamp, gold = _stamp(NEW), F.col(best)
    wins = gold.isNull() | (stamp > gold.stamp) | ((stamp == gold.stamp) & (_row(NEW, payload) <= gold.row))
    others = [c for c in payload if c not in keys]
    old = F.col(OLD)
    won = rows.where(wins).select(*columns, SINCE, F.lead(SINCE).over(in_turn).alias(UNTIL),
                                  F.lag(F.struct(LOAD_DATE, *others)).over(in_turn).alias(OLD))
    same_payload = F.lit(True)
    for c in others:
        same_payload = same_payload & F.col(c).eqNullSafe(old[c])
    change = (F.when(F.col(SINCE) <= version, F.lit("unchanged"))
              .when(old.isNull(), F.lit("inserted"))
              .when(~same_payload, F.lit("updated"))
              .when(F.col(LOAD_DATE) != old[LOAD_DATE], F.lit("restamped"))
              .otherwise(F.lit("unchanged")))
    return won.select(*columns, SINCE, UNTIL, change.alias(CHANGE))
