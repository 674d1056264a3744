"""Bronze to silver to gold loads.

``IncrementalLoad`` is the daily job: it loads delivered files in arrival order
(arrival instant, then file name).  For each file it validates and derives, writes
valid rows to silver and rejected rows to the rejects CSV, merges the file into gold
and publishes a new gold version.  A single file has its merge to itself.  Where many
files wait, each step handles a group of them in one distributed job, with the same
silver, rejects, versions and counts as one file after another; groups grow in size,
so that the number of jobs hardly grows with the number of files.  The run records every published file in the gold version log, so a
restarted run skips completed files and redoes a half-done one (its silver and
rejects are replaced or left out on reading, and an unpublished gold write is ignored).

``backfill`` loads a whole history in one job with the same silver, rejects and
final gold: because the version order is total and the merge keeps the
greatest row, merging file by file equals taking the greatest row per key over
all files at once.

``rebuild_gold_from_silver`` recomputes gold from the dated silver layer alone.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Callable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import asdict, dataclass, replace

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerodim.operators.latest import (LOAD_DATE, SOURCE_ARRIVED_AT, SOURCE_FILE, latest_per_key,
                                      version_order)
from aerodim.operators.merge import CHANGE, DEFAULT_BROADCAST_ROWS, SINCE, choose_strategy, merge_in_turn, scd1_merge
from aerodim.operators.quality import REJECT_RULE, rejected_rows, tag_rejects, valid_rows
from aerodim.plans.layers import ARRIVED_AT, DELIVERY, PART, Layers, Version, by_folder
from aerodim.sources.csv import FILE_PATH, MALFORMED, read_csv_by_position, read_spec_csv_by_header
from aerodim.sources.files import StoredFile, list_files
from aerodim.spec import DatasetSpec, payload_columns

FEED_META = ("feed_day", "file_name", "arrived_at")
# Partition column of the bronze copy of a multi-file batch.
DELIVERED_FILE = "_delivered_file"
# Columns of a batch read from raw lines: the line, its number and what is wrong with it.
LINE, LINE_NO, QUARANTINE = "_line", "_line_no", "_line_problem"

FILE_VERSION = "_file_version"
FIRST_GROUP = 16
GROUP_GROWTH = 8

StopHook = Callable[[str, str], None]


@dataclass(frozen=True)
class DeliveredFile:
    """A delivery to load as a whole; ``parts`` are the keys of the stored files that it consists of, if known."""

    file_name: str
    load_date: dt.date
    arrived_at: dt.datetime
    parts: tuple[str, ...] = ()


@dataclass(frozen=True)
class FileReport:
    dataset: str
    file_name: str
    load_date: dt.date
    arrived_at: dt.datetime
    input_rows: int
    silver_rows: int
    reject_rows: int
    quarantined_lines: int
    gold_rows: int
    inserted: int
    updated: int
    restamped: int
    version: int
    keys: int | None = None
    rewritten_rows: int | None = None

    def as_row(self) -> dict:
        return asdict(self)


def feed_batch(feed: DataFrame, spec: DatasetSpec) -> DataFrame:
    """A feed table as a load batch.

    Payload columns (declared ones cast to their declared type, undeclared ones
    kept when the spec allows) plus ``load_date`` = the file's business day and
    the lineage columns (file and arrival instant).
    """
    payload = payload_columns(spec, feed.columns, FEED_META)
    return feed.select(*_typed(feed, spec, payload),
                       F.col("feed_day").alias(LOAD_DATE),
                       F.col("arrived_at").alias(SOURCE_ARRIVED_AT),
                       F.col("file_name").alias(SOURCE_FILE))


def csv_batch(spark: SparkSession, path: str, spec: DatasetSpec, load_date: dt.date | None = None,
              files: Sequence[StoredFile] | None = None) -> DataFrame:
    """The CSV files of a folder as one delivery, stamped with ``load_date`` (today when not given).

    ``files`` names the files to take, by default all.  They are read by header name or
    by position, as the spec says, and records of a wrong length are quarantined.  The
    delivery arrived when its newest file was written.  It is known by its files' paths,
    sizes and times, so a file of the same name elsewhere, or written again, is new.
    """
    files = list_files(spark, path) if files is None else files
    arrived = max((f.modified_at for f in files), default=dt.datetime.now(dt.timezone.utc))
    known_by = hashlib.sha256("\n".join(f.key for f in files).encode()).hexdigest()[:12]
    name = f"{path.rstrip('/').rsplit('/', 1)[-1]}-{arrived:%Y%m%dT%H%M%S}-{known_by}"
    return _csv_rows(spark, [f.path for f in files] or [path], spec, F.lit(load_date or dt.date.today()), F.lit(arrived), F.lit(name))


def _csv_rows(spark: SparkSession, paths: Sequence[str], spec: DatasetSpec, load_date: Column, arrived_at: Column,
              name: Column) -> DataFrame:
    """Records of CSV files as a load batch; the three stamps may refer to ``FILE_PATH``."""
    read = read_spec_csv_by_header if spec.header else read_csv_by_position
    rows = read(spark, paths, spec, with_source=True)
    payload = [c for c in rows.columns if c not in (MALFORMED, FILE_PATH)]
    return rows.select(*payload, F.col(MALFORMED).alias(LINE), F.lit(None).cast("int").alias(LINE_NO),
                       F.when(F.col(MALFORMED).isNotNull(), F.lit("field_count")).alias(QUARANTINE),
                       load_date.alias(LOAD_DATE), arrived_at.alias(SOURCE_ARRIVED_AT), name.alias(SOURCE_FILE))


def dated_csv_batch(spark: SparkSession, paths: Sequence[str], spec: DatasetSpec, landing: str) -> DataFrame:
    """CSV files in dated folders below ``landing`` as a load batch.

    A file's load_date is the first date (``yyyy-MM-dd``) in its path below ``landing``, and
    that path is its name.  Files of one date rank by name, whenever they were written.
    A path without a date is an error.
    """
    below = F.substring_index(F.col(FILE_PATH), f"{landing.rstrip('/').rsplit('/', 1)[-1]}/", -1)
    day = F.regexp_extract(below, r"(\d{4}-\d{2}-\d{2})", 1).cast("date")
    return _csv_rows(spark, paths, spec, day, day.cast("timestamp"), below)


def _typed(df: DataFrame, spec: DatasetSpec, payload: list[str]) -> list:
    declared = dict(spec.columns)
    current = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    out = []
    for c in payload:
        want = declared.get(c)
        if want is None or current[c] == spec.schema()[c].dataType.simpleString():
            out.append(F.col(c))
        else:
            out.append(F.col(c).try_cast(want).alias(c))
    return out


def batch_payload(batch: DataFrame) -> list[str]:
    reserved = {LOAD_DATE, SOURCE_ARRIVED_AT, SOURCE_FILE, LINE, LINE_NO, QUARANTINE, DELIVERED_FILE, FILE_VERSION}
    return [c for c in batch.columns if c not in reserved]


def delivered_files(batch: DataFrame) -> list[DeliveredFile]:
    """Files of a batch in load order: arrival instant, then file name.

    One row per file is collected: file metadata, not data.
    """
    rows = (batch.groupBy(SOURCE_FILE)
            .agg(F.min(LOAD_DATE).alias("d"), F.min(SOURCE_ARRIVED_AT).alias("a"))
            .orderBy("a", SOURCE_FILE).collect())
    return [DeliveredFile(r[SOURCE_FILE], r["d"], r["a"]) for r in rows]


@dataclass(frozen=True)
class Prepared:
    tagged: DataFrame
    payload: list[str]
    input_rows: int
    reject_rows: int
    quarantined: int
    touched: dict[int, int] | None = None  # for gold in parts: the file's distinct keys in each


class StopLoad(RuntimeError):
    """Raised by a stop hook to interrupt a load at a stage boundary."""


class IncrementalLoad:
    """File-by-file load of one dataset into silver, rejects and versioned gold.

    ``stop`` is called as ``stop(stage, file_name)`` after each stage
    (``silver``, ``rejects``, ``gold_written``, ``published``); raising from it
    interrupts the run there, which is how resumption is exercised.
    Files loaded together pass each stage together, so a stop may leave silver of later
    files written, which doesn't count after a restart; gold versions before the stop stay
    published.  With ``parts``, ``lookahead`` files are validated and written to silver
    ahead of the gold merge.  ``fresh`` states that ``root`` holds no earlier
    load of the dataset (see :class:`~aerodim.plans.layers.GoldTable`).

    With ``parts`` gold is stored in that many parts by hash of the key, and a merge
    rewrites only those that the file's keys fall in.  Choose it once for a table, so that
    a part is worth a file of its own; small files then cost little however large gold is.
    """

    def __init__(self, spark: SparkSession, spec: DatasetSpec, root: str, *,
                 broadcast_rows: int = DEFAULT_BROADCAST_ROWS, stop: StopHook | None = None,
                 lookahead: int = 2, fresh: bool = False, parts: int | None = None):
        self.spark = spark
        self.lookahead = lookahead
        self.parts = parts
        self.spec = spec
        self.layers = Layers(spark, root, spec.name, fresh=fresh)
        self.layers.gold.async_log = True
        self.broadcast_rows = broadcast_rows
        self.stop = stop or (lambda stage, name: None)
        self.watching = stop is not None

    def run_folder(self, path: str, load_date: dt.date | None = None) -> FileReport | None:
        """Load the CSV files of a folder that are new or were written again since; None if there are none.

        They are loaded as one delivery under ``load_date`` (today when not given).  The
        gold version log records each file with its path, size and time.
        """
        known = self.layers.gold.loaded_files()
        files = [f for f in list_files(self.spark, path) if f.key not in known]
        if not files:
            return None
        reports = self.run(csv_batch(self.spark, path, self.spec, load_date, files), tuple(f.key for f in files))
        return reports[0] if reports else None

    def run(self, batch: DataFrame, parts: tuple[str, ...] = ()) -> list[FileReport]:
        """Load every file of ``batch`` not yet published, in load order.

        Many files are loaded in groups, each several times as large as what was loaded before
        it: there are only a few, however many files wait.  ``parts`` are
        recorded as loaded together with a batch that is a single delivery.
        """
        done = self.layers.gold.loaded_files()
        files = [replace(f, parts=parts) for f in delivered_files(batch) if f.file_name not in done]
        if len(files) < 2 or self.parts:
            if len(files) > 1 or (files and QUARANTINE in batch.columns):  # raw text is parsed once
                batch = self.stage(self._only(batch, files) if done else batch)
            return self._load_files(batch, files)
        reports: list[FileReport] = []
        try:
            while len(reports) < len(files):
                size = max(FIRST_GROUP, GROUP_GROWTH * len(self.layers.gold.loaded_files()))
                group = files[len(reports):len(reports) + size]
                whole = not done and len(group) == len(files)
                reports += self._load_group(self.stage(batch if whole else self._only(batch, group), LOAD_DATE), group)
        finally:
            self.layers.gold.flush()
        return reports

    def _only(self, batch: DataFrame, files: list[DeliveredFile]) -> DataFrame:
        names = self.spark.createDataFrame([(f.file_name,) for f in files], f"{SOURCE_FILE} string")
        return batch.join(F.broadcast(names), SOURCE_FILE, "left_semi").select(batch.columns)

    def _load_group(self, batch: DataFrame, files: list[DeliveredFile]) -> list[FileReport]:
        """Load staged files in one pass, each into a gold version of its own."""
        layers, gold, cur = self.layers, self.layers.gold, self.layers.gold.current()
        last, gold_rows_before = (cur.version, cur.rows) if cur else (0, 0)
        numbered = self.spark.createDataFrame([(f.file_name, last + i) for i, f in enumerate(files, 1)],
                                              f"{DELIVERED_FILE} string, {FILE_VERSION} long")
        rows = batch.join(F.broadcast(numbered), DELIVERED_FILE)
        delivery = layers.new_group()
        quarantined: dict[int, int] = {}
        if QUARANTINE in rows.columns:
            damaged = rows.where(F.col(QUARANTINE).isNotNull())
            if write_quarantine(layers, rows, delivery=delivery, by_day=True):
                quarantined = dict(map(tuple, damaged.groupBy(FILE_VERSION).count().collect()))  # one row per file
            rows = rows.where(F.col(QUARANTINE).isNull())
        payload = batch_payload(rows)
        tagged = tag_rejects(rows.select(*payload, LOAD_DATE, SOURCE_ARRIVED_AT, SOURCE_FILE, FILE_VERSION), self.spec)
        counts = {r[FILE_VERSION]: r for r in tagged.groupBy(FILE_VERSION).agg(
            F.count("*").alias("input"), F.count(REJECT_RULE).alias("rejected")).collect()}  # one row per file
        layers.write_silver(valid_rows(tagged), payload, delivery=delivery, by_day=True)
        self._stop_in_turn("silver", files)
        if any(r["rejected"] for r in counts.values()):
            layers.write_rejects(rejected_rows(tagged), payload, delivery=delivery, by_day=True)
        self._stop_in_turn("rejects", files)
        merged = merge_in_turn(gold.read(), last, valid_rows(tagged).withColumnRenamed(FILE_VERSION, SINCE),
                               self.spec.key, payload)
        data, changes = gold.write_spans(merged)
        reports: list[FileReport] = []
        versions: list[Version] = []
        try:
            for number, f in enumerate(files, last + 1):
                self.stop("gold_written", f.file_name)
                inserted, updated, restamped = (changes.get((number, c), 0) for c in ("inserted", "updated", "restamped"))
                gold_rows_before += inserted
                versions.append(Version(number, f.file_name, f.load_date, data, gold_rows_before, inserted, updated,
                                        restamped, f.parts, at=number, delivery=delivery))
                n, bad = (counts[number]["input"], counts[number]["rejected"]) if number in counts else (0, 0)
                reports.append(FileReport(self.spec.name, f.file_name, f.load_date, f.arrived_at, n, n - bad, bad,
                                          quarantined.get(number, 0), gold_rows_before, inserted, updated, restamped, number))
                self.stop("published", f.file_name)
        finally:  # a stop publishes what came before it
            gold.log_versions(versions)
        return reports

    def _stop_in_turn(self, stage: str, files: list[DeliveredFile]) -> None:
        for f in files:
            self.stop(stage, f.file_name)

    def _load_files(self, batch: DataFrame, files: list[DeliveredFile]) -> list[FileReport]:
        reports: list[FileReport] = []
        futures: dict[int, Future] = {}
        with ThreadPoolExecutor(max_workers=max(1, self.lookahead)) as pool:
            try:
                for i, f in enumerate(files):
                    for j in range(i, min(len(files), i + 1 + self.lookahead)):
                        if j not in futures:
                            futures[j] = pool.submit(self.prepare, batch, files[j])
                    reports.append(self.finish(futures.pop(i).result(), f))
            finally:
                for fut in futures.values():
                    fut.cancel()
                for fut in futures.values():
                    if not fut.cancelled() and fut.exception() is None:
                        fut.result().tagged.unpersist()
                self.layers.gold.flush()
        return reports

    def load_file(self, batch: DataFrame, f: DeliveredFile) -> FileReport:
        return self.finish(self.prepare(batch, f), f)

    def stage(self, batch: DataFrame, folder: str = DELIVERED_FILE) -> DataFrame:
        """Write a batch of many files to a new bronze folder, by default one folder per delivered file.

        One pass over the input; afterwards each file's load reads only its own
        folder (partition pruning) instead of filtering the whole input again.
        Files that are loaded together need no folders of their own: theirs go by ``load_date``.
        The copy stays until :meth:`~aerodim.plans.layers.Layers.free_bronze`.
        """
        bronze = self.layers.new_bronze()
        by_folder(batch.withColumn(DELIVERED_FILE, F.col(SOURCE_FILE)), folder).write.partitionBy(folder).parquet(bronze)
        schema = T.StructType(list(batch.schema.fields)).add(DELIVERED_FILE, T.StringType())
        return self.spark.read.schema(schema).parquet(bronze)

    def prepare(self, batch: DataFrame, f: DeliveredFile) -> Prepared:
        """Validate one file and write its silver and rejects; the batch stays cached."""
        spec, layers = self.spec, self.layers
        by = DELIVERED_FILE if DELIVERED_FILE in batch.columns else SOURCE_FILE
        rows = batch.where(F.col(by) == f.file_name)
        quarantined = 0
        if QUARANTINE in rows.columns:
            quarantined = write_quarantine(layers, rows)
            rows = rows.where(F.col(QUARANTINE).isNull())
        payload = batch_payload(rows)
        tagged = tag_rejects(rows.select(*payload, LOAD_DATE, SOURCE_ARRIVED_AT, SOURCE_FILE), spec)
        tagged = tagged.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            obs = Observation()
            observed = tagged.observe(obs, F.count(F.lit(1)).alias("input"),
                                      F.count(REJECT_RULE).alias("rejected"))
            layers.write_silver(valid_rows(observed), payload)
            counts = obs.get
            self.stop("silver", f.file_name)
            if counts["rejected"]:
                layers.write_rejects(rejected_rows(tagged), payload)
            self.stop("rejects", f.file_name)
            touched = self._touched_parts(valid_rows(tagged)) if self.parts else None
        except BaseException:
            tagged.unpersist()
            raise
        return Prepared(tagged, payload, counts["input"], counts["rejected"], quarantined, touched)

    def _part(self) -> Column:
        return F.pmod(F.xxhash64(*self.spec.key), F.lit(self.parts)).cast("int").alias(PART)

    def _touched_parts(self, valid: DataFrame) -> dict[int, int]:
        keys = valid.select(self._part(), *self.spec.key).distinct().groupBy(PART).count()
        return dict(map(tuple, keys.collect()))  # one row per part

    def finish(self, p: Prepared, f: DeliveredFile) -> FileReport:
        """Merge a prepared file into gold and publish the new version."""
        touched = p.touched
        try:
            version = self._merge(valid_rows(p.tagged), p.payload, p.input_rows - p.reject_rows, f, touched)
        finally:
            p.tagged.unpersist()
        return FileReport(self.spec.name, f.file_name, f.load_date, f.arrived_at, p.input_rows,
                          p.input_rows - p.reject_rows, p.reject_rows, p.quarantined, version.rows,
                          version.inserted, version.updated, version.restamped, version.version,
                          None if touched is None else sum(touched.values()),
                          None if touched is None else sum(x.rows for x in version.parts if x.part in touched))

    def _merge(self, valid: DataFrame, payload: list[str], valid_count: int, f: DeliveredFile,
               touched: dict[int, int] | None) -> Version:
        gold = self.layers.gold
        if valid_count == 0 and gold.current() is not None:
            v = gold.publish_unchanged(f.file_name, f.load_date, f.parts)
            self._published(f)
            return v
        cur = gold.current()
        if touched is None:
            previous, rows = gold.read(), cur.rows if cur else None
        else:
            previous, rows = gold.read_parts(touched), sum(p.rows for p in (cur.parts if cur else ()) if p.part in touched)
        merged = scd1_merge(previous, valid, self.spec.key, payload, batch_rows=valid_count, previous_rows=rows,
                            broadcast_rows=self.broadcast_rows)
        if touched is None:
            pending = gold.write_version(merged)
        else:
            spread = choose_strategy(valid_count, rows) != "single_task"
            pending = gold.write_parts(merged.select("*", self._part()), touched, spread)
        self.stop("gold_written", f.file_name)
        v = gold.commit(pending, f.file_name, f.load_date, f.parts)
        self._published(f)
        return v

    def _published(self, f: DeliveredFile) -> None:
        if self.watching:
            self.layers.gold.flush()
            self.stop("published", f.file_name)


def write_quarantine(layers: Layers, rows: DataFrame, **place) -> int:
    """Set aside the damaged lines of a batch (``place``: see :meth:`Layers.write_quarantine`); returns how many there are."""
    return layers.write_quarantine(rows.where(F.col(QUARANTINE).isNotNull()), [
        F.col(LINE_NO).alias("line_no"), F.col(LINE).alias("line"), F.col(QUARANTINE).alias("problem")], **place)


def backfill(spark: SparkSession, spec: DatasetSpec, root: str, batch: DataFrame, *,
             fresh: bool = False) -> Version:
    """Load every file of ``batch`` in one job: silver, rejects, then one gold version.

    Silver and rejects hold the same rows as after a file-by-file run; gold
    equals the file-by-file result and is published as one new version.
    """
    return backfill_with_counts(spark, spec, root, batch, fresh=fresh)[2]


def backfill_with_counts(spark: SparkSession, spec: DatasetSpec, root: str,
                         batch: DataFrame, *, fresh: bool = False) -> tuple[int, dict, Version]:
    """:func:`backfill`, also returning the file count and row counts.

    Gold is computed from the silver folders just written for the batch's
    files: rows already validated, read column-pruned and spread over many
    files, and gold is consistent with silver by construction.
    """
    layers = Layers(spark, root, spec.name, fresh=fresh)
    payload = batch_payload(batch)
    # The input is read once: the tagged rows are kept (spilling to disk) for
    # both writes; lost blocks are recomputed from the input.
    tagged = tag_rejects(batch, spec).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # One row per delivered file: file metadata, not data.
        by_file = tagged.groupBy(SOURCE_FILE).agg(F.count("*").alias("input"), F.count(REJECT_RULE).alias("rejected")).collect()
        files = [r[SOURCE_FILE] for r in by_file]
        counts = {c: sum(r[c] for r in by_file) for c in ("input", "rejected")}
        delivery = layers.new_group()
        layers.write_silver(valid_rows(tagged), payload, delivery=delivery, by_day=True)
        if counts["rejected"]:
            layers.write_rejects(rejected_rows(tagged), payload, delivery=delivery, by_day=True)
    finally:
        tagged.unpersist()
    payload_schema = T.StructType([batch.schema[c] for c in payload])
    written = (layers.stored_silver(payload_schema).where(F.col(DELIVERY) == delivery)
               .select(*payload, LOAD_DATE, F.col(ARRIVED_AT).alias(SOURCE_ARRIVED_AT),
                       F.col("file_name").alias(SOURCE_FILE)))
    merged = scd1_merge(layers.gold.read(), written, spec.key, payload)
    return len(files), counts, layers.gold.publish(merged, None, None, files, delivery)


def rebuild_gold_from_silver(spark: SparkSession, spec: DatasetSpec, root: str,
                             payload_schema, *, fresh: bool = False) -> Version:
    """Recompute gold from all of silver and publish it as a new version."""
    layers = Layers(spark, root, spec.name, fresh=fresh)
    silver = layers.stored_silver(payload_schema)  # needs no version log; rows that appear twice change nothing
    payload = [f.name for f in payload_schema.fields]
    history = silver.select(*payload, LOAD_DATE, F.col(ARRIVED_AT).alias(SOURCE_ARRIVED_AT),
                            F.col("file_name").alias(SOURCE_FILE))
    rebuilt = latest_per_key(history, spec.key, version_order(payload)).withColumn(CHANGE, F.lit("inserted"))
    return layers.gold.publish(rebuilt, None, None)


def gold_rows(gold: DataFrame, spec_payload: list[str]) -> DataFrame:
    """Gold as consumers see it: payload columns and load_date, no lineage."""
    return gold.select(*spec_payload, LOAD_DATE)
