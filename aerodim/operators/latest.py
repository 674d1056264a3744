"""Latest row per business key, and version numbering within a key.

The version order is: ``load_date`` descending, then the later-loaded file
first (arrival instant, then file name, both descending), then the payload
columns ascending with NULLs last.  It is a total order over distinct rows, so
the winner never depends on partitioning or input order.

``latest_per_key`` keeps the ``row_number() = 1`` form on purpose: Spark plans
it as a partial ``WindowGroupLimit`` before the shuffle and a final one after,
so a hot key ships at most one row per map task instead of all of its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerodim.functions.names import free_name
from aerodim.functions.ordering import payload_order

LOAD_DATE = "load_date"
SOURCE_FILE = "_source_file"
SOURCE_ARRIVED_AT = "_source_arrived_at"
LINEAGE = (SOURCE_ARRIVED_AT, SOURCE_FILE)


def version_order(payload: Sequence[str], *, load_date: str = LOAD_DATE,
                  arrived_at: str | None = SOURCE_ARRIVED_AT,
                  file_name: str | None = SOURCE_FILE) -> list[Column]:
    """Sort keys that put the winning version of a key first."""
    order = [F.col(load_date).desc()]
    if arrived_at:
        order.append(F.col(arrived_at).desc())
    if file_name:
        order.append(F.col(file_name).desc())
    return order + payload_order(payload)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first by ``order``."""
    rank = free_name("_version_rank", df.columns)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) == 1).drop(rank)


def number_versions(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                    out: str = "version_no", partitions: int | None = None) -> DataFrame:
    """Number the rows of every key 1, 2, ... in ``order``.

    Plain ``row_number`` over a window partitioned by key would put every row
    of a hot key into one task.  Instead the rows are range-partitioned on
    (key, order), so a hot key is spread over several tasks in order, and each
    row's number is its position inside its range partition plus the number of
    rows of the same key in earlier partitions.  The per-partition counts are a
    small (key, partition) table; only that table is shuffled by key.

    The range-partitioned rows feed two consumers (the local numbering and
    the count table), which must see the same partition of every row.  Range
    bounds come from sampling, so a recomputed exchange could draw other
    bounds; the partitioned rows are therefore checkpointed (written once to
    ``spark.checkpoint.dir``, lineage cut) and both consumers read them.  This
    runs one job when the function is called.
    """
    pid, pos, local, before = "_part", "_pos", "_local_no", "_rows_before"
    sort_keys = [F.col(k).asc_nulls_last() for k in keys] + list(order)
    parts = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(parts, *sort_keys)
              .withColumn(pid, F.spark_partition_id())
              .checkpoint(eager=True))
    # Position of a row among the rows of its key inside its range partition.
    w_local = Window.partitionBy(pid, *keys).orderBy(*order)
    numbered = ranged.withColumn(local, F.row_number().over(w_local))
    counts = ranged.groupBy(pid, *keys).agg(F.count(F.lit(1)).alias(pos))
    w_before = (Window.partitionBy(*keys).orderBy(pid)
                .rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.withColumn(before, F.coalesce(F.sum(pos).over(w_before), F.lit(0))).drop(pos)
    joined = numbered.join(offsets, on=[pid, *keys], how="inner") if not _nullable_keys(df, keys) \
        else numbered.join(offsets, on=[numbered[c].eqNullSafe(offsets[c]) for c in [pid, *keys]], how="inner") \
        .drop(*[offsets[c] for c in [pid, *keys]])
    return (joined.withColumn(out, (F.col(local) + F.col(before)).cast("int"))
            .drop(pid, local, before))


def _nullable_keys(df: DataFrame, keys: Sequence[str]) -> bool:
    fields = {f.name: f for f in df.schema.fields}
    return any(fields[k].nullable for k in keys)
