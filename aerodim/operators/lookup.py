"""Lookup joins from a large table into a dimension, safe for hot and missing keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALT = "_salt"


def look_up(rows: DataFrame, dimension: DataFrame, keys: Sequence[str], salts: int = 8) -> DataFrame:
    """``rows`` with the other columns of ``dimension``, which has one row per key; NULL where it has none.

    Both sides name the keys alike.  Every row of ``rows`` stays, once.  A key with many
    rows, NULL included, is dealt over ``salts`` places, and the dimension is copied to
    each.  Where the dimension turns out small, Spark broadcasts it at run time.
    """
    dealt = rows.withColumn(SALT, F.pmod(F.xxhash64(*[c for c in rows.columns]), F.lit(salts)))
    copied = dimension.withColumn(SALT, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(salts - 1).cast("long"))))
    return dealt.join(copied, [*keys, SALT], "left").select(
        *rows.columns, *[c for c in dimension.columns if c not in keys])
