"""Quality rules: tag every row with the first rule it fails, in one projection.

Rule order follows the load: the id rule (NULL or negative id) is judged on the
raw values, before any derived column is computed; the required-column rule is
judged after the transforms.  Rows failing the id rule keep their raw values,
so the rejects output mixes raw and derived values exactly as the load sees
them.  A row failing both rules is reported once, for the id rule.

Reasons are ``null_id``, ``negative_id`` and ``missing_<column>`` (the first
NULL required column in spec order).  Only SQL NULL is missing: ``\\N``, empty
text and spaces are values.  Validation is a pure projection: it never
shuffles and stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerodim.functions.names import free_name
from aerodim.spec import DatasetSpec

REJECT_RULE = "_reject_rule"


def _id_rule(spec: DatasetSpec) -> Column:
    if spec.id_column is None:
        return F.lit(None).cast("string")
    ident = F.col(spec.id_column)
    return F.when(ident.isNull(), F.lit("null_id")).when(ident < 0, F.lit("negative_id"))


def _required_rule(spec: DatasetSpec) -> Column:
    if not spec.required:
        return F.lit(None).cast("string")
    return F.coalesce(*[F.when(F.col(c).isNull(), F.lit(f"missing_{c}")) for c in spec.required])


def tag_rejects(batch: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Apply the spec's transforms and add ``_reject_rule`` (NULL for valid rows).

    Transforms run only on rows that passed the id rule; the column order of
    ``batch`` is kept.
    """
    if REJECT_RULE in batch.columns:
        raise ValueError(f"input already has a column named {REJECT_RULE}")
    id_failed = free_name("_id_rule", batch.columns)
    df = batch.withColumn(id_failed, _id_rule(spec))
    passed = F.col(id_failed).isNull()
    derived = {t.target: F.when(passed, t.expr()).otherwise(F.col(t.target)) for t in spec.transforms}
    df = df.withColumns(derived) if derived else df
    df = df.withColumn(REJECT_RULE, F.coalesce(F.col(id_failed), _required_rule(spec)))
    return df.drop(id_failed)


def valid_rows(tagged: DataFrame) -> DataFrame:
    return tagged.where(F.col(REJECT_RULE).isNull()).drop(REJECT_RULE)


def rejected_rows(tagged: DataFrame) -> DataFrame:
    return tagged.where(F.col(REJECT_RULE).isNotNull())


def coarse_reason(rule: Column) -> Column:
    """``id`` for the id rule, ``required`` for a missing required value."""
    return F.when(rule.isin("null_id", "negative_id"), F.lit("id")).when(rule.isNotNull(), F.lit("required"))


def missing_column(rule: Column) -> Column:
    """Name of the first NULL required column, from a ``missing_<column>`` rule."""
    return F.when(rule.startswith("missing_"), F.substring(rule, len("missing_") + 1, 1 << 20))
