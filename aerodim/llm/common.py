"""Helpers shared by the text operators: the documents table, words, stored steps."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerodim.session import workspace
from aerodim.sources.files import new_folder, remove_folder

_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()

WHITE_SPACE = r"[\x20\x09-\x0D]"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def words(text: Column) -> Column:
    """The maximal runs of characters other than space and U+0009 to U+000D; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"{WHITE_SPACE}+"), "")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to the session's shared folder and read back.

    Later steps then start from files that survive the loss of any executor.
    """
    spark = df.sparkSession
    path = new_folder(workspace(spark, name))
    df.write.parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def release(*tables: DataFrame) -> None:
    """Delete the files of tables that :func:`stored` returned, once nothing reads them any more.

    Other tables are left alone.
    """
    for table in tables:
        if path := _folders.pop(table, None):
            remove_folder(table.sparkSession, path)
