"""Views of a load and data-quality reports, computed from the feed tables.

Every function takes ``(spark, tables_dir)`` and returns a DataFrame; none
writes.  The silver and rejects views hold exactly the rows the loads write;
the history reports follow the file-by-file merge semantics of the loads but
are computed in one pass (see :mod:`aerodim.operators.history`).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerodim.functions.text import fold_name
from aerodim.operators.history import OUTCOME, merge_history
from aerodim.operators.latest import (LOAD_DATE, SOURCE_ARRIVED_AT, SOURCE_FILE, latest_per_key,
                                      number_versions, version_order)
from aerodim.operators.quality import (REJECT_RULE, coarse_reason, missing_column, rejected_rows,
                                       tag_rejects, valid_rows)
from aerodim.plans.datasets import AIRLINE, AIRPORT, DATASETS, PLANE, ROUTE
from aerodim.plans.feeds import files_of, load_batch, tagged_batch
from aerodim.spec import DatasetSpec

UTC = dt.timezone.utc


def _payload(spec: DatasetSpec) -> list[str]:
    return spec.column_names


# ---------------------------------------------------------------- silver and rejects

def silver_rows(spark: SparkSession, tables_dir: str, spec: DatasetSpec) -> DataFrame:
    """Valid rows as silver holds them: payload, load_date, file_name; nothing deduplicated."""
    valid = valid_rows(tagged_batch(spark, tables_dir, spec))
    return valid.select(*_payload(spec), LOAD_DATE, F.col(SOURCE_FILE).alias("file_name"))


def airline_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver_rows(spark, tables_dir, AIRLINE)


def airport_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver_rows(spark, tables_dir, AIRPORT)


def plane_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver_rows(spark, tables_dir, PLANE)


def route_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver_rows(spark, tables_dir, ROUTE)


def rejects_with_reason(spark: SparkSession, tables_dir: str, spec: DatasetSpec) -> DataFrame:
    """Rejected rows with ``reject_reason`` ``id`` or ``required``, as the rejects file holds them."""
    bad = rejected_rows(tagged_batch(spark, tables_dir, spec))
    return bad.select(*_payload(spec), F.col(SOURCE_FILE).alias("file_name"),
                      coarse_reason(F.col(REJECT_RULE)).alias("reject_reason"))


def rejects_with_missing(spark: SparkSession, tables_dir: str, spec: DatasetSpec) -> DataFrame:
    """Rejected rows with ``missing``: the first NULL required column."""
    bad = rejected_rows(tagged_batch(spark, tables_dir, spec))
    return bad.select(*_payload(spec), F.col(SOURCE_FILE).alias("file_name"),
                      missing_column(F.col(REJECT_RULE)).alias("missing"))


def airline_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rejects_with_reason(spark, tables_dir, AIRLINE)


def airport_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rejects_with_reason(spark, tables_dir, AIRPORT)


def plane_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rejects_with_missing(spark, tables_dir, PLANE)


def route_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rejects_with_missing(spark, tables_dir, ROUTE)


def reject_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected rows per dataset, load date and first failing rule."""
    parts = [rejected_rows(tagged_batch(spark, tables_dir, spec))
             .select(F.lit(spec.name).alias("dataset"), LOAD_DATE, F.col(REJECT_RULE).alias("reason"))
             for spec in DATASETS.values()]
    return (reduce(DataFrame.unionByName, parts)
            .groupBy("dataset", LOAD_DATE, "reason").agg(F.count(F.lit(1)).alias("rows")))


# ---------------------------------------------------------------- gold as computed state

def final_gold(batch: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Gold after loading every file of ``batch`` in load order (one pass)."""
    valid = valid_rows(tag_rejects(batch, spec))
    payload = [c for c in batch.columns if c not in (LOAD_DATE, SOURCE_ARRIVED_AT, SOURCE_FILE)]
    return latest_per_key(valid, spec.key, version_order(payload))


def gold_as_of(spark: SparkSession, tables_dir: str, spec: DatasetSpec, at: dt.datetime) -> DataFrame:
    """Gold as it stood at instant ``at``: only files that had arrived by then count."""
    batch = load_batch(spark, tables_dir, spec).where(F.col(SOURCE_ARRIVED_AT) <= F.lit(at))
    return final_gold(batch, spec).select(*_payload(spec), LOAD_DATE)


AIRPORT_AS_OF = dt.datetime(2024, 2, 15, tzinfo=UTC)
ROUTE_AS_OF = dt.datetime(2024, 3, 1, tzinfo=UTC)
ROUTE_DIFF_FROM = dt.datetime(2024, 2, 1, tzinfo=UTC)
ROUTE_DIFF_TO = dt.datetime(2024, 3, 1, tzinfo=UTC)


def airport_gold_as_of(spark: SparkSession, tables_dir: str, at: dt.datetime = AIRPORT_AS_OF) -> DataFrame:
    return gold_as_of(spark, tables_dir, AIRPORT, at)


def route_gold_as_of(spark: SparkSession, tables_dir: str, at: dt.datetime = ROUTE_AS_OF) -> DataFrame:
    return gold_as_of(spark, tables_dir, ROUTE, at)


def route_gold_diff(spark: SparkSession, tables_dir: str, t1: dt.datetime = ROUTE_DIFF_FROM,
                    t2: dt.datetime = ROUTE_DIFF_TO) -> DataFrame:
    """Route keys whose gold row differs between two instants, with the kind of change.

    Both states come from the same scan and are hash-partitioned on the key by
    their top-1 windows, so the pairing join adds no shuffle of its own.
    """
    if not t1 < t2:
        raise ValueError("the first instant must come before the second")
    keys = list(ROUTE.key)
    g1 = gold_as_of(spark, tables_dir, ROUTE, t1).alias("g1")
    g2 = gold_as_of(spark, tables_dir, ROUTE, t2).alias("g2")
    cond = reduce(lambda a, b: a & b, [F.col(f"g1.{k}") == F.col(f"g2.{k}") for k in keys])
    pair = g2.join(g1, cond, "left")
    others = [c for c in ROUTE.column_names if c not in keys]
    same = reduce(lambda a, b: a & b, [F.col(f"g1.{c}").eqNullSafe(F.col(f"g2.{c}")) for c in others])
    change = (F.when(F.col(f"g1.{keys[0]}").isNull(), F.lit("inserted"))
              .when(~same, F.lit("updated"))
              .when(F.col(f"g1.{LOAD_DATE}") != F.col(f"g2.{LOAD_DATE}"), F.lit("restamped")))
    return (pair.select(*[F.col(f"g2.{k}").alias(k) for k in keys], change.alias("change"),
                        F.col(f"g1.{LOAD_DATE}").alias("old_load_date"),
                        F.col(f"g2.{LOAD_DATE}").alias("new_load_date"),
                        F.col("g2.equipment").alias("equipment"))
            .where(F.col("change").isNotNull()))


def gold_staleness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dataset, how many gold keys were last seen on each load date, and their share."""
    parts = []
    for spec in DATASETS.values():
        valid = valid_rows(tag_rejects(load_batch(spark, tables_dir, spec), spec))
        gold = valid.groupBy(*spec.key).agg(F.max(LOAD_DATE).alias(LOAD_DATE))
        parts.append(gold.groupBy(LOAD_DATE).agg(F.count(F.lit(1)).alias("keys"))
                     .select(F.lit(spec.name).alias("dataset"), LOAD_DATE, "keys"))
    counts = reduce(DataFrame.unionByName, parts)
    total = F.sum("keys").over(Window.partitionBy("dataset"))
    return counts.withColumn("share", F.col("keys") / total)


def plane_case_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold aircraft-type names that differ only in case or white space."""
    gold = final_gold(load_batch(spark, tables_dir, PLANE), PLANE).select(*_payload(PLANE), LOAD_DATE)
    folded = gold.withColumn("folded", fold_name(F.col("name")))
    shared = (folded.groupBy("folded").agg(F.count(F.lit(1)).alias("variants"))
              .where(F.col("variants") >= 2))
    return (folded.join(shared, "folded", "inner")
            .select("folded", "name", "iata_code", "icao_code", LOAD_DATE, "variants"))


# ---------------------------------------------------------------- route row-level reports

def _valid_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    return valid_rows(tagged_batch(spark, tables_dir, ROUTE))


def route_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid route row numbered within its key, newest version first."""
    valid = _valid_route(spark, tables_dir)
    payload = _payload(ROUTE)
    numbered = number_versions(valid, list(ROUTE.key), version_order(payload))
    return numbered.select(*payload, LOAD_DATE, F.col(SOURCE_FILE).alias("file_name"),
                           F.col(SOURCE_ARRIVED_AT).alias("arrived_at"), "version_no")


def _nulls_last_key(columns: Sequence[str]):
    """A struct with ``columns`` that sorts rows ascending by them with NULLs last.

    It is flat, as each nested struct would add more bytes to a row than most values have.
    """
    return F.struct(*[x for c in columns for x in (F.col(c).isNull().alias(f"{c} is null"), F.col(c))])


def route_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route keys delivered more than once in a file, with distinct versions and the kept row.

    Identical rows are collapsed first (a hash aggregation that combines map
    side, so a large group of copies costs one row per task); the per-key
    level then only sees distinct payloads.  Rows are compared without their key,
    which is equal, so that little travels and is sorted with each.
    """
    valid = _valid_route(spark, tables_dir)
    payload = _payload(ROUTE)
    keys = list(ROUTE.key)
    distinct_rows = valid.groupBy(SOURCE_FILE, *payload).agg(F.count(F.lit(1)).alias("_copies"))
    return (distinct_rows.groupBy(SOURCE_FILE, *keys)
            .agg(F.sum("_copies").alias("rows"),
                 F.count(F.lit(1)).alias("versions"),
                 F.min(_nulls_last_key([c for c in payload if c not in keys])).alias("kept"))
            .where(F.col("rows") >= 2)
            .select(F.col(SOURCE_FILE).alias("file_name"), *keys, "rows", "versions",
                    F.col("kept.equipment").alias("kept_equipment")))


def route_distinct_keys_per_day_approx(spark: SparkSession, tables_dir: str,
                                       relative_error: float = 0.01) -> DataFrame:
    """Per feed day, an estimate of the distinct route keys that arrived, and the exact row count."""
    valid = _valid_route(spark, tables_dir)
    return (valid.groupBy(F.col(LOAD_DATE).alias("feed_day"))
            .agg(F.approx_count_distinct(F.struct(*ROUTE.key), relative_error).cast("double").alias("keys_estimate"),
                 F.count(F.lit(1)).alias("rows")))


# ---------------------------------------------------------------- merge history reports

def _history(spark: SparkSession, tables_dir: str, spec: DatasetSpec) -> tuple[DataFrame, DataFrame]:
    batch = load_batch(spark, tables_dir, spec)
    valid = valid_rows(tag_rejects(batch, spec))
    return merge_history(valid, spec.key, _payload(spec)), files_of(batch)


def change_counts(spark: SparkSession, tables_dir: str, spec: DatasetSpec) -> DataFrame:
    """Per file: keys inserted, updated, restamped and left unchanged by its merge."""
    hist, files = _history(spark, tables_dir, spec)
    per_file = hist.groupBy(SOURCE_FILE).agg(
        *[F.count(F.when(F.col(OUTCOME) == k, 1)).alias(k) for k in ("inserted", "updated", "restamped")])
    in_order = Window.orderBy(SOURCE_ARRIVED_AT, SOURCE_FILE).rowsBetween(Window.unboundedPreceding, 0)
    counts = (files.join(per_file, SOURCE_FILE, "left").na.fill(0, ["inserted", "updated", "restamped"])
              .withColumn("gold_rows", F.sum("inserted").over(in_order)))
    return counts.select(F.lit(spec.name).alias("dataset"), F.col(SOURCE_FILE).alias("file_name"), LOAD_DATE,
                         "inserted", "updated", "restamped",
                         (F.col("gold_rows") - F.col("inserted") - F.col("updated") - F.col("restamped"))
                         .alias("unchanged"))


def gold_change_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    parts = [change_counts(spark, tables_dir, spec) for spec in DATASETS.values()]
    return reduce(DataFrame.unionByName, parts)


def late_files(spark: SparkSession, tables_dir: str, spec: DatasetSpec) -> DataFrame:
    """Files that landed after a file of a later day, with their keys that won or lost."""
    batch = load_batch(spark, tables_dir, spec)
    valid = valid_rows(tag_rejects(batch, spec))
    hist = merge_history(valid, spec.key, _payload(spec))
    files = files_of(batch)
    earlier = Window.orderBy(SOURCE_ARRIVED_AT, SOURCE_FILE).rowsBetween(Window.unboundedPreceding, -1)
    late = (files.withColumn("_newest_before", F.max(LOAD_DATE).over(earlier))
            .where(F.col("_newest_before") > F.col(LOAD_DATE)))
    outcome = hist.groupBy(SOURCE_FILE).agg(
        F.count(F.when(F.col(OUTCOME) != "lost", 1)).alias("won"),
        F.count(F.when(F.col(OUTCOME) == "lost", 1)).alias("lost"))
    rows = valid.groupBy(SOURCE_FILE).agg(F.count(F.lit(1)).alias("valid_rows"))
    return (late.join(rows, SOURCE_FILE, "left").join(outcome, SOURCE_FILE, "left")
            .na.fill(0, ["valid_rows", "won", "lost"])
            .select(F.lit(spec.name).alias("dataset"), F.col(SOURCE_FILE).alias("file_name"),
                    F.col(LOAD_DATE).alias("feed_day"), F.col(SOURCE_ARRIVED_AT).alias("arrived_at"),
                    "valid_rows", "won", "lost"))


def late_file_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reduce(DataFrame.unionByName, [late_files(spark, tables_dir, s) for s in DATASETS.values()])


def last_changed(spark: SparkSession, tables_dir: str, spec: DatasetSpec) -> DataFrame:
    """Per gold key: last seen, last changed in content, and how many merges changed it."""
    hist, _ = _history(spark, tables_dir, spec)
    changing = F.col(OUTCOME).isin("inserted", "updated")
    order = F.struct(SOURCE_ARRIVED_AT, SOURCE_FILE)
    return (hist.groupBy(*spec.key)
            .agg(F.max(LOAD_DATE).alias("last_seen"),
                 F.max_by(F.when(changing, F.col(LOAD_DATE)), F.when(changing, order)).alias("changed_on"),
                 F.count(F.when(changing, 1)).alias("versions")))


def airline_last_changed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return last_changed(spark, tables_dir, AIRLINE)


# ---------------------------------------------------------------- feed-quality reports

def carrier_country_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country spellings in carrier gold that differ only in case or surrounding spaces.

    One row per distinct country text whose folded form (trimmed, inner runs of
    spaces collapsed, lower-cased) has at least two spellings: the folded form,
    the spelling, how many gold carriers use it and how many spellings share
    the folded form.  Grouping is a partial aggregation, so a dominant country
    costs no more than a rare one.
    """
    gold = final_gold(load_batch(spark, tables_dir, AIRLINE), AIRLINE)
    spelled = (gold.where(F.col("country").isNotNull())
               .groupBy("country").agg(F.count(F.lit(1)).alias("carriers"))
               .withColumn("folded", fold_name(F.col("country"))))
    shared = (spelled.groupBy("folded").agg(F.count(F.lit(1)).alias("spellings"))
              .where(F.col("spellings") >= 2))
    return spelled.join(shared, "folded").select("folded", "country", "carriers", "spellings")


def route_hot_keys(spark: SparkSession, tables_dir: str, min_share: float = 0.01) -> DataFrame:
    """Route keys holding at least ``min_share`` of a feed day's valid rows.

    Counts per (day, key) are pre-aggregated before the shuffle; only the
    per-day totals are joined back, so a key with a third of all rows is one
    small group, not one large task.
    """
    valid = _valid_route(spark, tables_dir)
    keys = list(ROUTE.key)
    per_key = valid.groupBy(F.col(LOAD_DATE).alias("feed_day"), *keys).agg(F.count(F.lit(1)).alias("rows"))
    per_day = valid.groupBy(F.col(LOAD_DATE).alias("feed_day")).agg(F.count(F.lit(1)).alias("day_rows"))
    return (per_key.join(per_day, "feed_day")
            .withColumn("share", F.col("rows") / F.col("day_rows"))
            .where(F.col("share") >= min_share)
            .select("feed_day", *keys, "rows", "share"))
