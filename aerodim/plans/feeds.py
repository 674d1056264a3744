"""Reading the delivered feed tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerodim.operators.latest import LOAD_DATE, SOURCE_ARRIVED_AT, SOURCE_FILE
from aerodim.operators.quality import tag_rejects
from aerodim.plans.load import feed_batch
from aerodim.spec import DatasetSpec


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_feed(spark: SparkSession, tables_dir: str, spec: DatasetSpec) -> DataFrame:
    """The ``<dataset>_feed`` table: one row per delivered CSV record."""
    return read_table(spark, tables_dir, f"{spec.name}_feed")


def load_batch(spark: SparkSession, tables_dir: str, spec: DatasetSpec) -> DataFrame:
    """All delivered files of a dataset as one load batch (payload, load_date, lineage)."""
    return feed_batch(read_feed(spark, tables_dir, spec), spec)


def tagged_batch(spark: SparkSession, tables_dir: str, spec: DatasetSpec) -> DataFrame:
    """Every delivered row, derived and tagged with its first failing rule."""
    return tag_rejects(load_batch(spark, tables_dir, spec), spec)


def files_of(batch: DataFrame) -> DataFrame:
    """One row per delivered file: name, load_date and arrival instant."""
    return batch.groupBy(SOURCE_FILE).agg(F.min(LOAD_DATE).alias(LOAD_DATE),
                                          F.min(SOURCE_ARRIVED_AT).alias(SOURCE_ARRIVED_AT))
