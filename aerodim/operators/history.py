"""Merge history of a dimension, computed in one pass instead of replaying merges.

Loading files one by one keeps, per key, the greatest row by (load_date, load
order); so the gold row of a key just before file *f* is merged is the
greatest of the rows that earlier files offered for that key.  Reducing each
file to one row per key first (the row the file offers to the merge) and then
taking a running maximum over the key's files in load order yields, for every
(key, file), the previous gold row and what the merge did with it:

* ``inserted``: the key was new to gold;
* ``updated``: the file's row won and a payload column changed (NULL = NULL);
* ``restamped``: the file's row won with an equal payload and a new load_date;
* ``unchanged``: the file's row won but was identical;
* ``lost``: an earlier-loaded row with a later load_date kept its place.

The per-(key, file) reduction uses a partial top-1 before the shuffle, and the
running window holds one row per file for a key, so a key re-sent in every
file stays small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerodim.functions.ordering import payload_order
from aerodim.operators.latest import LOAD_DATE, SOURCE_ARRIVED_AT, SOURCE_FILE, latest_per_key, version_order

PREV = "_prev"
OFFERED = "_offered"
OUTCOME = "outcome"


def merge_history(valid: DataFrame, keys: Sequence[str], payload: Sequence[str]) -> DataFrame:
    """One row per (key, file): the file's offered row, ``_prev`` gold row and ``outcome``."""
    keys = list(keys)
    offered = latest_per_key(valid, [*keys, SOURCE_FILE], payload_order(payload))
    stamp = [LOAD_DATE, SOURCE_ARRIVED_AT, SOURCE_FILE, *[c for c in payload if c not in keys]]
    # Each row travels as this one struct: its columns beside it would double what is sent and sorted.
    packed = offered.select(*keys, F.struct(*stamp).alias(OFFERED))
    before = (Window.partitionBy(*keys).orderBy(f"{OFFERED}.{SOURCE_ARRIVED_AT}", f"{OFFERED}.{SOURCE_FILE}")
              .rowsBetween(Window.unboundedPreceding, -1))
    hist = packed.withColumn(PREV, F.max(OFFERED).over(before)).select(*keys, f"{OFFERED}.*", PREV)
    prev = F.col(PREV)
    same_payload = F.lit(True)
    for c in payload:
        if c not in keys:
            same_payload = same_payload & F.col(c).eqNullSafe(prev[c])
    outcome = (F.when(prev.isNull(), F.lit("inserted"))
               .when(F.col(LOAD_DATE) < prev[LOAD_DATE], F.lit("lost"))
               .when(~same_payload, F.lit("updated"))
               .when(F.col(LOAD_DATE) != prev[LOAD_DATE], F.lit("restamped"))
               .otherwise(F.lit("unchanged")))
    return hist.withColumn(OUTCOME, outcome)



def validity_periods(valid: DataFrame, keys: Sequence[str], payload: Sequence[str]) -> DataFrame:
    """Every payload a key has had, with the days on which it held: a type 2 dimension.

    Returns the payload, ``valid_from``, ``valid_to`` (NULL for the last period) and
    ``is_current``.  A key's state on a load_date is the row that a merge of that
    date's files would keep.  Equal successive states (NULL equal to NULL) are one
    period.  Late files count on their own load_date.  Windows see one row per key
    and day, however often a key was delivered.
    """
    states = latest_per_key(valid, [*keys, LOAD_DATE], version_order(payload))
    in_time = Window.partitionBy(*keys).orderBy(LOAD_DATE)
    before = F.lag(F.struct(LOAD_DATE, *[c for c in payload if c not in keys])).over(in_time)
    same = F.col(PREV).isNotNull()
    for c in payload:
        if c not in keys:
            same = same & F.col(c).eqNullSafe(F.col(PREV)[c])
    starts = states.withColumn(PREV, before).where(~same)
    following = F.lead(LOAD_DATE).over(in_time)
    return starts.select(*payload, F.col(LOAD_DATE).alias("valid_from"), F.date_sub(following, 1).alias("valid_to"),
                         following.isNull().alias("is_current"))
