"""Writing a DataFrame with an explicit save mode and format."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from aerodim.sources.csv import WRITE_OPTIONS

FORMAT_OPTIONS = {"csv": WRITE_OPTIONS, "parquet": {}}
SAVE_MODES = {"overwrite", "append", "ignore", "error", "errorifexists"}


def save_table(df: DataFrame, path: str, *, file_format: str = "parquet", mode: str = "error") -> None:
    """Write ``df`` to ``path`` in a format of ``FORMAT_OPTIONS`` under a Spark save mode.

    An unknown format or mode raises ``ValueError`` before anything is written.
    """
    for value, known in ((file_format, FORMAT_OPTIONS), (mode, SAVE_MODES)):
        if value not in known:
            raise ValueError(f"{value!r} is none of {', '.join(sorted(known))}")
    df.write.format(file_format).options(**FORMAT_OPTIONS[file_format]).mode(mode).save(path)


def save_mode_outcome(spark, batch: DataFrame, folder: str, mode: str, file_format: str,
                      new_rows: Column) -> tuple[str, int, int, bool]:
    """Write ``batch`` into an existing ``folder`` under ``mode``; report what it holds after.

    Returns (mode, rows in the folder afterwards, rows matching ``new_rows``,
    whether the write raised).
    """
    from pyspark.errors import AnalysisException
    from pyspark.sql import functions as F

    failed = False
    try:
        save_table(batch, folder, mode=mode, file_format=file_format)
    except AnalysisException:
        failed = True
    after = (spark.read.parquet(folder) if file_format == "parquet"
             else spark.read.options(header=True, quote='"', escape='"').csv(folder))
    counts = after.agg(F.count(F.lit(1)).alias("n"), F.count(F.when(new_rows, 1)).alias("new")).first()
    return mode, counts["n"], counts["new"], failed
