"""Silver, rejects and versioned gold storage of one dataset under a root folder.

Layout under ``<root>/<dataset>/``::

    silver/load_date=<d>/file_name=<f>/_delivery=<p>/   Parquet, valid rows + arrival instant
    rejects/load_date=<d>/file_name=<f>/_delivery=<p>/  CSV with header, rejected rows + rule
    gold/data/<time>-<token>/             Parquet, complete gold of one version, or of several
    gold/_versions/                       JSON log, one row per published version
    gold/_retention/                      JSON log of pruning and freeing calls

Silver and rejects of a file loaded alone are written per (load_date, file) with
dynamic partition overwrite: reloading it replaces exactly its own folders and
nothing else.  Its delivery folder is called ``whole``.

Files loaded together share folders, one per load_date and load or micro-batch: there
``file_name`` is empty, and each row names its file in ``_file``.  The number of
folders then follows the days, not the files.  The version log tells which load of a
file counts, so rows of an interrupted one are left out on reading.

Gold can also be stored in parts (``gold/data/<version>/_part=<n>/``), each key in the
part that its hash names.  A merge then writes only the parts that its keys fall in,
and the new version lists the folders of the others as they are.

Versions made by one catch-up over many files share a folder, where each row is stored
once with the versions it holds in (``_since``, ``_until``).  Storage and time then grow with
what was delivered, not with the number of files times the size of gold.

Gold is never overwritten in place.  A merge writes a new data folder and only
then appends one row to the version log; readers take the highest logged
version.  A crash while writing leaves an unlogged folder that no reader
sees, so the previous version stays current.  The log is read with a declared
schema: a missing log means a first load, any other read error is raised.
Pruning is logical: it records the oldest readable version and deletes nothing;
freeing also deletes the data of the versions left behind.  One writer per table is
assumed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass, replace
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerodim.operators.latest import LOAD_DATE, SOURCE_ARRIVED_AT, SOURCE_FILE
from aerodim.operators.merge import CHANGE, SINCE, UNTIL
from aerodim.operators.quality import REJECT_RULE
from aerodim.sources.csv import READ_OPTIONS, write_csv
from aerodim.sources.files import is_own, new_folder, remove_folder

VERSION_LOG_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("load_date", T.DateType()),
    T.StructField("data", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("inserted", T.LongType()),
    T.StructField("updated", T.LongType()),
    T.StructField("restamped", T.LongType()),
    T.StructField("published_at", T.TimestampType()),
    T.StructField("files", T.ArrayType(T.StringType())),
    T.StructField("parts", T.ArrayType(T.StructType([
        T.StructField("part", T.IntegerType()), T.StructField("data", T.StringType()), T.StructField("rows", T.LongType())]))),
    T.StructField("at", T.LongType()),
    T.StructField("delivery", T.StringType()),
])
RETENTION_SCHEMA = T.StructType([
    T.StructField("oldest_readable", T.LongType()),
    T.StructField("recorded_at", T.TimestampType()),
    T.StructField("freed", T.ArrayType(T.LongType())),
])
SPAN_FIELDS = (T.StructField(SINCE, T.LongType()), T.StructField(UNTIL, T.LongType()), T.StructField(CHANGE, T.StringType()))
PART = "_part"
ARRIVED_AT = "arrived_at"
DELIVERY = "_delivery"
WHOLE_FILE = "whole"
# Starts the delivery names of files loaded together, whose rows name their file in FILE.
GROUP = "group-"
FILE = "_file"


def _missing_path(err: AnalysisException) -> bool:
    cond = getattr(err, "getCondition", None) or getattr(err, "getErrorClass", None)
    name = cond() if cond else None
    return name == "PATH_NOT_FOUND" or "Path does not exist" in str(err)


def read_log(spark: SparkSession, path: str, schema: T.StructType) -> list:
    """Rows of a small log folder; none when the folder does not exist yet.

    Any other problem (an unreadable or malformed record) raises: a table whose
    log cannot be read must not be mistaken for a first load.
    """
    try:
        return spark.read.schema(schema).option("mode", "FAILFAST").json(path).collect()
    except AnalysisException as err:
        if _missing_path(err):
            return []
        raise


@dataclass(frozen=True)
class Part:
    """The rows of gold whose keys share a hash; ``data`` is the folder of the version that wrote them."""

    part: int
    data: str
    rows: int


@dataclass(frozen=True)
class Version:
    version: int
    file_name: str | None
    load_date: dt.date | None
    data: str
    rows: int
    inserted: int
    updated: int
    restamped: int
    files: tuple[str, ...] = ()
    parts: tuple[Part, ...] = ()
    at: int | None = None  # where several versions share a folder: the one whose rows are meant
    delivery: str | None = None  # where silver and rejects hold the files, if they were loaded with others

    def folders(self) -> set[str]:
        """Where the version's rows lie, below the table's data folder."""
        return {f"{p.data}/{PART}={p.part}" for p in self.parts} or {self.data}


@dataclass(frozen=True)
class Pending:
    data: str
    rows: int
    inserted: int
    updated: int
    restamped: int
    parts: tuple[Part, ...] = ()


# More rows than this are worth several tasks, even if they belong in one folder.
TASK_ROWS = 1_000_000
FOLDER_TASKS = 512


def by_folder(df: DataFrame, *folder: str, most_rows: int | None = None) -> DataFrame:
    """Group rows by output folder before a partitioned write.

    Without this every task writes a file into every folder it meets, so a
    history of many files and many tasks yields tasks x folders small files.
    Spark's rebalance splits a folder by its size: one very large delivered
    file is written by as many tasks as it needs.  Small folders cost time by
    their number instead, so they are dealt out evenly where ``most_rows``, the
    rows of the largest one, shows that each fits a task.
    """
    folder = folder or (LOAD_DATE, "file_name")
    if most_rows is None or most_rows > TASK_ROWS:
        return df.hint("rebalance", *folder)
    return df.repartition(min(FOLDER_TASKS, 8 * df.sparkSession.sparkContext.defaultParallelism), *folder)


class Layers:
    """Paths and writers of one dataset's silver, rejects and gold."""

    def __init__(self, spark: SparkSession, root: str, dataset: str, *, fresh: bool = False):
        self.spark = spark
        self.base = f"{root.rstrip('/')}/{dataset}"
        self.silver = f"{self.base}/silver"
        self.rejects = f"{self.base}/rejects"
        self.gold = GoldTable(spark, f"{self.base}/gold", fresh=fresh)
        self._bronze: list[str] = []

    def new_bronze(self) -> str:
        """The path for a new bronze copy of a batch."""
        self._bronze.append(new_folder(f"{self.base}/bronze"))
        return self._bronze[-1]

    def free_bronze(self) -> None:
        """Delete the bronze copies made through this object; silver, rejects and quarantine hold all their rows."""
        while self._bronze:
            remove_folder(self.spark, self._bronze.pop())

    def new_group(self) -> str:
        """A new delivery name for files that are loaded together."""
        return f"{GROUP}{uuid4().hex}"

    def write_silver(self, valid: DataFrame, payload: Sequence[str], *, many_files: bool = False,
                     delivery: str = WHOLE_FILE, most_rows: int | None = None, by_day: bool = False) -> None:
        """Valid rows with their arrival instant, one folder per (load_date, file), or ``by_day`` per load_date.

        ``many_files`` is for batches spanning many files, of at most ``most_rows`` rows each: see :func:`by_folder`.
        """
        out = self._placed(valid, [*payload, F.col(SOURCE_ARRIVED_AT).alias(ARRIVED_AT)], delivery, many_files, most_rows, by_day)
        (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(LOAD_DATE, "file_name", DELIVERY).parquet(self.silver))

    def write_rejects(self, rejected: DataFrame, payload: Sequence[str], *, many_files: bool = False,
                      delivery: str = WHOLE_FILE, most_rows: int | None = None, by_day: bool = False) -> None:
        """Rejected rows with the rule they failed, as CSV with a header; folders as in silver."""
        out = self._placed(rejected, [*payload, F.col(REJECT_RULE).alias("reject_rule")], delivery, many_files, most_rows, by_day)
        write_csv(out, self.rejects, mode="overwrite", partition_by=(LOAD_DATE, "file_name", DELIVERY))

    def write_quarantine(self, damaged: DataFrame, columns: Sequence[Column], *, delivery: str = WHOLE_FILE,
                         by_day: bool = False) -> int:
        """Damaged lines, with folders as in silver; returns how many there are."""
        obs = Observation()
        # Counted last, as Spark drops a step before a shuffle that turns out empty.
        out = self._placed(damaged, columns, delivery, False, None, by_day).observe(obs, F.count(F.lit(1)).alias("n"))
        (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(LOAD_DATE, "file_name", DELIVERY).parquet(f"{self.base}/quarantine"))
        return obs.get["n"]

    def _placed(self, rows: DataFrame, columns: Sequence[Column | str], delivery: str, many_files: bool,
                most_rows: int | None, by_day: bool) -> DataFrame:
        """``columns`` of ``rows`` and those that name their folders."""
        name, label = F.col(SOURCE_FILE), F.lit(delivery).alias(DELIVERY)
        if by_day:
            none = F.lit(None).cast("string").alias("file_name")
            return by_folder(rows.select(*columns, name.alias(FILE), LOAD_DATE, none, label), LOAD_DATE)
        out = rows.select(*columns, LOAD_DATE, name.alias("file_name"), label)
        return by_folder(out, most_rows=most_rows) if many_files else out

    def stored_silver(self, payload_schema: T.StructType) -> DataFrame:
        """Every row in silver with its delivery; rows of an interrupted load can appear again in the next one."""
        return self._named(self.spark.read.schema(_stored(payload_schema, ARRIVED_AT, T.TimestampType())).parquet(self.silver))

    def read_silver(self, payload_schema: T.StructType) -> DataFrame:
        """All of silver, with ``arrived_at``, ``load_date`` and ``file_name``."""
        return self._newest(self.stored_silver(payload_schema))

    def read_rejects(self, payload_schema: T.StructType) -> DataFrame:
        """All rejected rows, with ``reject_rule``, ``load_date`` and ``file_name``."""
        reader = self.spark.read.schema(_stored(payload_schema, "reject_rule", T.StringType())).options(**READ_OPTIONS)
        return self._newest(self._named(reader.option("header", True).csv(self.rejects)))

    def _named(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("file_name", F.coalesce("file_name", FILE)).drop(FILE)

    def _newest(self, rows: DataFrame) -> DataFrame:
        """Rows from the newest logged load of their file, where files were loaded together."""
        newest = {f: v.delivery for v in self.gold.versions() for f in (v.file_name, *v.files)}
        loaded = self.spark.createDataFrame([(f, d) for f, d in newest.items() if d], "file_name string, _loaded string")
        group = F.when(F.startswith(F.col(DELIVERY), F.lit(GROUP)), F.col(DELIVERY))
        return (rows.join(F.broadcast(loaded), "file_name", "left").where(group.eqNullSafe(F.col("_loaded")))
                .select([c for c in rows.columns if c != DELIVERY]))


def _stored(payload: T.StructType, name: str, kind: T.DataType) -> T.StructType:
    """Columns of silver or rejects: the payload, one more, and what tells the file."""
    return (T.StructType([*payload.fields, T.StructField(name, kind)]).add(FILE, T.StringType())
            .add(LOAD_DATE, T.DateType()).add("file_name", T.StringType()).add(DELIVERY, T.StringType()))


class GoldTable:
    """A gold table published as numbered, immutable versions.

    ``fresh`` states that nothing was ever published under ``path`` (a folder
    made for this run); the first read of the version log is then skipped.
    """

    def __init__(self, spark: SparkSession, path: str, *, fresh: bool = False):
        self.spark = spark
        self.path = path
        self.log_path = f"{path}/_versions"
        self.retention_path = f"{path}/_retention"
        self._versions: list[Version] | None = [] if fresh else None
        self._oldest: int | None = 1 if fresh else None
        self._freed: set[int] = set()
        self._log_writer: ThreadPoolExecutor | None = None
        self._pending_logs: list[Future] = []
        self._log_failed: BaseException | None = None
        self.async_log = False
        self._schema: T.StructType | None = None

    def versions(self) -> list[Version]:
        if self._versions is None:
            rows = read_log(self.spark, self.log_path, VERSION_LOG_SCHEMA)
            latest = {r.version: r for r in sorted(rows, key=lambda r: r.published_at)}  # freeing moves versions
            self._versions = [
                Version(r.version, r.file_name, r.load_date, r.data, r.rows,
                        r.inserted, r.updated, r.restamped, tuple(r.files or ()),
                        tuple(Part(p.part, p.data, p.rows) for p in r.parts or ()), r.at, r.delivery)
                for _, r in sorted(latest.items())]
        return list(self._versions)

    def current(self) -> Version | None:
        versions = self.versions()
        return versions[-1] if versions else None

    def loaded_files(self) -> set[str]:
        """Files merged into gold, one at a time or many in one version."""
        return {f for v in self.versions() for f in (v.file_name, *v.files) if f is not None}

    def _retention(self) -> None:
        if self._oldest is None:
            rows = read_log(self.spark, self.retention_path, RETENTION_SCHEMA)
            self._oldest = max((r.oldest_readable for r in rows), default=1)
            self._freed = {v for r in rows for v in r.freed or ()}

    def oldest_readable(self) -> int:
        self._retention()
        return self._oldest

    def freed(self) -> set[int]:
        """Versions whose data :meth:`free` has deleted."""
        self._retention()
        return set(self._freed)

    def read(self, version: int | None = None) -> DataFrame | None:
        """The gold rows of ``version`` (default: current); None before the first load."""
        versions = self.versions()
        if not versions:
            return None
        chosen = versions[-1] if version is None else next((v for v in versions if v.version == version), None)
        if chosen is None:
            raise ValueError(f"gold version {version} does not exist")
        if chosen.version < self.oldest_readable():
            raise ValueError(f"gold version {version} has been pruned")
        if chosen.at is not None:
            held = (F.col(SINCE) <= chosen.at) & (F.col(UNTIL).isNull() | (F.col(UNTIL) > chosen.at))
            return self._read(chosen.folders(), SPAN_FIELDS).where(held).drop(SINCE, UNTIL, CHANGE)
        return self._read(chosen.folders())

    def _read(self, folders: set[str], more: Sequence[T.StructField] = ()) -> DataFrame:
        reader = self.spark.read if self._schema is None else self.spark.read.schema(T.StructType([*self._schema, *more]))
        return reader.parquet(*[f"{self.path}/data/{f}" for f in sorted(folders)])

    def read_parts(self, parts: Iterable[int]) -> DataFrame | None:
        """The current rows of some parts; None where nothing is stored yet."""
        folders = {f"{p.data}/{PART}={p.part}" for p in (self.current().parts if self.current() else ()) if p.part in set(parts)}
        return self._read(folders) if folders else None

    def write_version(self, merged: DataFrame) -> Pending:
        """Write ``merged`` (with ``_change``) to a fresh folder; not yet visible."""
        return self._write(merged.drop(PART), ())

    def write_parts(self, merged: DataFrame, touched: Iterable[int], spread: bool = True) -> Pending:
        """Write the parts ``touched`` anew from ``merged`` (with ``_change`` and ``_part``); the others stay as stored.

        ``spread`` groups the rows by part first, which rows in a single task don't need.
        """
        pending = self._write(by_folder(merged, PART) if spread else merged, (PART,))
        written = (self.spark.read.schema(T.StructType([*self._schema, T.StructField(PART, T.IntegerType())]))
                   .parquet(f"{self.path}/data/{pending.data}").groupBy(PART).count().collect())
        kept = [p for p in (self.current().parts if self.current() else ()) if p.part not in set(touched)]
        parts = (*kept, *[Part(r[PART], pending.data, r["count"]) for r in written])
        return replace(pending, rows=sum(p.rows for p in parts), parts=parts)

    def write_spans(self, rows: DataFrame) -> tuple[str, dict[tuple[int, str], int]]:
        """Write the rows of several versions (see :func:`~aerodim.operators.merge.merge_in_turn`) to a fresh folder.

        Not yet visible.  Returns the folder's name and the rows by ``_since`` and ``_change``.
        """
        folder = self._new_data()
        rows.write.mode("errorifexists").parquet(folder)
        self._schema = rows.drop(SINCE, UNTIL, CHANGE).schema
        data = folder.rsplit("/", 1)[-1]
        counts = self._read({data}, SPAN_FIELDS).groupBy(SINCE, CHANGE).count().collect()  # a few rows per version
        return data, {(r[SINCE], r[CHANGE]): r["count"] for r in counts}

    def _new_data(self) -> str:
        return new_folder(f"{self.path}/data", f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-")

    def _write(self, merged: DataFrame, by: tuple[str, ...]) -> Pending:
        obs = Observation()
        counted = merged.observe(
            obs,
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(F.col(CHANGE) == "inserted", 1)).alias("inserted"),
            F.count(F.when(F.col(CHANGE) == "updated", 1)).alias("updated"),
            F.count(F.when(F.col(CHANGE) == "restamped", 1)).alias("restamped"),
        ).drop(CHANGE)
        folder = self._new_data()
        counted.write.mode("errorifexists").partitionBy(*by).parquet(folder)
        self._schema = counted.drop(PART).schema
        m = obs.get
        return Pending(folder.rsplit("/", 1)[-1], m["rows"], m["inserted"], m["updated"], m["restamped"])

    def commit(self, pending: Pending, file_name: str | None, load_date: dt.date | None,
               files: Sequence[str] = (), delivery: str | None = None) -> Version:
        """Make a completely written folder the next version."""
        number = (self.current().version if self.current() else 0) + 1
        return self._log(Version(number, file_name, load_date, pending.data, pending.rows,
                                 pending.inserted, pending.updated, pending.restamped, tuple(files), pending.parts, delivery=delivery))

    def publish(self, merged: DataFrame, file_name: str | None, load_date: dt.date | None,
                files: Sequence[str] = (), delivery: str | None = None) -> Version:
        """Write ``merged`` completely, then log it as the next version (of ``files``, if it covers many)."""
        return self.commit(self.write_version(merged), file_name, load_date, files, delivery)

    def publish_unchanged(self, file_name: str | None, load_date: dt.date | None, files: Sequence[str] = ()) -> Version:
        """Log a version for a file that changed nothing; it shares the current data."""
        cur = self.current()
        if cur is None:
            raise ValueError("no gold version to carry forward")
        return self._log(Version(cur.version + 1, file_name, load_date, cur.data, cur.rows, 0, 0, 0, tuple(files), cur.parts, cur.at))

    def _log(self, v: Version) -> Version:
        self.log_versions([v])
        return v

    def log_versions(self, new: Sequence[Version]) -> None:
        """Append versions to the log in one write; one that is there already is replaced.

        With ``async_log`` set, appends run in order on one background thread
        so the next merge need not wait for them; the log is always a prefix of
        the published versions, and once an append fails no later one is
        written.  Call :meth:`flush` to wait for them.
        """
        if self._log_failed is not None:
            raise RuntimeError("an earlier version log append failed") from self._log_failed
        if not new:
            return
        rows = [(v.version, v.file_name, v.load_date, v.data, v.rows, v.inserted, v.updated,
                 v.restamped, dt.datetime.now(dt.timezone.utc), list(v.files),
                 [(p.part, p.data, p.rows) for p in v.parts], v.at, v.delivery) for v in new]
        if not self.async_log:
            self._append_log(rows)
        else:
            if self._log_writer is None:
                self._log_writer = ThreadPoolExecutor(max_workers=1)
            self._pending_logs.append(self._log_writer.submit(self._append_log, rows))
        replaced = {v.version for v in new}
        self._versions = sorted([*(v for v in self.versions() if v.version not in replaced), *new], key=lambda v: v.version)

    def _append_log(self, rows: list[tuple]) -> None:
        if self._log_failed is not None:
            return
        try:
            self.spark.createDataFrame(rows, VERSION_LOG_SCHEMA).coalesce(1) \
                .write.mode("append").json(self.log_path)
        except BaseException as err:
            self._log_failed = err
            raise

    def flush(self) -> None:
        """Wait until every published version is in the log; raise if an append failed."""
        pending, self._pending_logs = self._pending_logs, []
        for fut in pending:
            fut.result()
        if self._log_failed is not None:
            raise RuntimeError("a version log append failed") from self._log_failed

    def prune(self, keep: int) -> int:
        """Leave only the newest ``keep`` versions readable; never the current one.

        Returns the oldest readable version.  Data folders are kept; see :meth:`free`.
        """
        if keep < 1:
            raise ValueError("keep must be at least 1: the current version stays readable")
        cur = self.current()
        if cur is None:
            return 1
        self._retain(max(self.oldest_readable(), cur.version - keep + 1), set())
        return self._oldest

    def _retain(self, oldest: int, freed: set[int]) -> None:
        row = (oldest, dt.datetime.now(dt.timezone.utc), sorted(freed))
        self.spark.createDataFrame([row], RETENTION_SCHEMA).coalesce(1) \
            .write.mode("append").json(self.retention_path)
        self._oldest = oldest
        self._freed |= freed

    def free(self, keep: int = 1) -> set[int]:
        """Delete the data of all but the newest ``keep`` versions; returns the versions freed now.

        The versions stop being readable before anything is deleted.  Data that a kept
        version shares stays; where rows of kept and older versions lie in one folder, those
        that kept versions hold move to a new one first.  Only data written by this process is deleted; versions of
        earlier runs become unreadable and keep their files.
        """
        self.flush()
        oldest = self.prune(keep)
        self._part_from_older(oldest)
        kept = {f for v in self.versions() if v.version >= oldest for f in v.folders()}
        old = [v for v in self.versions() if v.version < oldest and v.version not in self.freed()]
        stored = {f for v in old for f in v.folders()} - kept
        own = {f for f in stored if is_own(f"{self.path}/data/{f}")}
        for folder in own:
            remove_folder(self.spark, f"{self.path}/data/{folder}")
        freed = {v.version for v in old if v.folders() <= own | kept}
        if freed:
            self._retain(oldest, freed)
        return freed

    def _part_from_older(self, oldest: int) -> None:
        """Give the versions from ``oldest`` on folders of their own."""
        shared = [v for v in self.versions() if v.at is not None]
        for data in {v.data for v in shared if v.version < oldest} & {v.data for v in shared if v.version >= oldest}:
            kept = [v for v in shared if v.data == data and v.version >= oldest]
            if is_own(f"{self.path}/data/{data}"):
                held = F.col(UNTIL).isNull() | (F.col(UNTIL) > kept[0].at)
                moved, _ = self.write_spans(self._read({data}, SPAN_FIELDS).where(held & (F.col(SINCE) <= kept[-1].at)))
                self.log_versions([replace(v, data=moved) for v in kept])
        self.flush()
