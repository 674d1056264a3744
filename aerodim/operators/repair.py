"""Fill missing codes from the ids that were delivered beside them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerodim.operators.lookup import look_up

ID, CODE = "_known_id", "_known_code"


def unambiguous_codes(rows: DataFrame, pairs: Sequence[tuple[str, str]], no_id: Sequence[str] = ()) -> DataFrame:
    """``(_known_id, _known_code)`` for every id that ``rows`` show with exactly one code.

    ``pairs`` names (id column, code column); all pairs are learnt from together.  NULLs
    and the texts in ``no_id`` are no ids.  Tasks aggregate before anything is shuffled,
    so an id on most rows travels as a few.
    """
    seen = rows.select(F.inline(F.array(*[F.struct(F.col(i).alias(ID), F.col(c).alias(CODE)) for i, c in pairs])))
    return (seen.where(F.col(ID).isNotNull() & ~F.col(ID).isin(*no_id))
            .groupBy(ID).agg(F.min(CODE).alias(CODE), F.max(CODE).alias("_other"))
            .where(F.col(CODE) == F.col("_other")).drop("_other"))


def fill_codes(rows: DataFrame, known: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """``rows`` with each NULL code replaced by the one that ``known`` has for its id; all rows and other values stay."""
    columns = rows.columns
    for ident, code in pairs:
        wanted = rows.withColumn(ID, F.when(F.col(code).isNull(), F.col(ident)))
        rows = look_up(wanted, known, [ID]).withColumn(code, F.coalesce(code, CODE)).select(columns)
    return rows
