"""CSV sources and the rejects sink.

Types are always declared, never inferred, so codes such as ``007`` stay text
and one stray value cannot change a column's type.  Quotes inside values are
doubled (RFC 4180) on write and read, and the writer keeps leading and
trailing spaces.  Empty text and NULL cannot be told apart in CSV: both read
back as NULL.
"""

from __future__ import annotations

import csv
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerodim.sources.files import first_lines, list_files
from aerodim.spec import DatasetSpec

READ_OPTIONS = {"quote": '"', "escape": '"', "mode": "PERMISSIVE", "multiLine": "false",
                "columnNameOfCorruptRecord": "_malformed", "columnPruning": "false"}
MALFORMED, FILE_PATH = "_malformed", "_file_path"
WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _with_partitions(schema: T.StructType, partitions: Sequence[tuple[str, str]]) -> T.StructType:
    out = T.StructType(list(schema.fields))
    for name, dtype in partitions:
        out = out.add(name, T._parse_datatype_string(dtype))
    return out


def _scan(spark: SparkSession, files: Sequence[str], names: Sequence[str], header: bool,
          partitions: Sequence[tuple[str, str]], extra: dict[str, str], base: str | None = None) -> DataFrame:
    """Spark's CSV scan with text columns ``names`` and, per record, what its source is.

    ``MALFORMED`` holds the raw text of a record without exactly these fields.
    """
    schema = T.StructType([T.StructField(n, T.StringType()) for n in [*names, MALFORMED]])
    reader = spark.read.options(**READ_OPTIONS, **extra).option("header", str(header).lower())
    if base:
        reader = reader.option("basePath", base)
    return reader.schema(_with_partitions(schema, partitions)).csv(list(files)).select(
        "*", F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))).alias(FILE_PATH))


def _typed(name: str, dtype: str) -> Column:
    return (F.col(f"`{name}`") if dtype.upper() == "STRING" else F.col(f"`{name}`").try_cast(dtype)).alias(name)


def _finished(rows: DataFrame, columns: Sequence[tuple[str, str]], partitions: Sequence[tuple[str, str]],
              with_source: bool) -> DataFrame:
    source = [MALFORMED, FILE_PATH] if with_source else []
    return rows.select(*[_typed(n, t) for n, t in columns], *[n for n, _ in partitions], *source)


def read_csv_by_position(spark: SparkSession, path: str | Sequence[str], spec: DatasetSpec,
                         partitions: Sequence[tuple[str, str]] = (), with_source: bool = False) -> DataFrame:
    """Headerless files: columns named by position with the declared types.

    The first line of every file is data.  ``partitions`` declares the types of
    ``name=value`` folder columns under ``path``.  ``with_source`` adds the
    columns ``MALFORMED`` and ``FILE_PATH``; without it a record of
    a wrong length is cut or padded with NULL.
    """
    files = [path] if isinstance(path, str) else path
    rows = _scan(spark, files, spec.column_names, False, partitions, dict(spec.csv_options))
    return _finished(rows, spec.columns, partitions, with_source)


def write_csv(df: DataFrame, path: str, *, mode: str = "overwrite",
              partition_by: Sequence[str] = (), header: bool = True) -> None:
    """CSV with a header line, values quoted where needed, spaces kept."""
    writer = df.write.options(**WRITE_OPTIONS).option("header", str(header).lower()).mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
    writer.csv(path)


def read_spec_csv_by_header(spark: SparkSession, path: str | Sequence[str], spec: DatasetSpec,
                            partitions: Sequence[tuple[str, str]] = (), with_source: bool = False) -> DataFrame:
    """Header-bound read of a dataset's files, with its renames and pass-through rule."""
    return read_csv_by_header(spark, path, spec.columns, renames=spec.renames(),
                              pass_through=spec.pass_through, partitions=partitions, label=spec.name,
                              with_source=with_source, options=dict(spec.csv_options))


def read_csv_by_header(spark: SparkSession, path: str | Sequence[str], columns: Sequence[tuple[str, str]],
                       *, renames: dict[str, str] | None = None, pass_through: bool = False,
                       partitions: Sequence[tuple[str, str]] = (), label: str = "csv",
                       with_source: bool = False, options: dict[str, str] | None = None) -> DataFrame:
    """Files with a header line: every column bound by its header name.

    ``columns`` are the declared ``(name, ddl_type)`` pairs.  Files may order
    their columns differently: the files of each distinct header are one scan.
    Header names are matched to the declared columns without regard to case
    (after ``renames``).  Undeclared columns are kept as text with
    ``pass_through``.  A file lacking a declared column is an error naming it,
    raised before anything is written.  ``partitions`` needs a single ``path``.
    ``with_source`` is as in :func:`read_csv_by_position`.  ``options`` are further
    options of Spark's CSV reader, such as ``sep``; they hold for the header too.
    """
    paths = [path] if isinstance(path, str) else list(path)
    options = options or {}
    dialect = {"delimiter": options.get("sep", options.get("delimiter", ",")), "quotechar": options.get("quote", '"')}
    files = [f.path for f in list_files(spark, paths)]
    layouts: dict[str, list[str]] = {}
    for file, header in zip(files, first_lines(spark, files)):
        if header is not None:
            layouts.setdefault(header.removeprefix("\ufeff"), []).append(file)
    renames = {k.lower(): v for k, v in (renames or {}).items()}
    declared = {c.lower(): c for c, _ in columns}

    def canonical(name: str) -> str:
        name = renames.get(name.lower(), name)
        return declared.get(name.lower(), name)

    scans, extras = [], []
    for header, files in sorted(layouts.items()):
        names = [canonical(n) for n in next(csv.reader([header], **dialect))]
        missing = [c for c, _ in columns if c not in names]
        if missing:
            raise ValueError(f"{label}: file header lacks required column(s): {', '.join(missing)}")
        if pass_through:
            extras += [n for n in names if n not in declared.values() and n not in extras]
        scans.append(_scan(spark, files, names, True, partitions, options,
                           paths[0] if partitions else None))
    wanted = [*columns, *[(n, "STRING") for n in extras]]
    if not scans:
        return _finished(spark.createDataFrame([], _with_partitions(T.StructType(
            [T.StructField(n, T.StringType()) for n in [*dict(wanted), MALFORMED, FILE_PATH]]), partitions)), wanted, partitions, with_source)
    padded = [s.withColumns({n: F.lit(None).cast("string") for n in extras if n not in s.columns}) for s in scans]
    return reduce(DataFrame.unionByName, [_finished(s, wanted, partitions, with_source) for s in padded])
