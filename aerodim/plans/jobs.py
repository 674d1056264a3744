"""Load jobs: each runs real loads into a fresh folder and returns what they produced.

Every function takes ``(spark, tables_dir)``; its silver, rejects and gold are
written below ``spark.checkpoint.dir`` (see :func:`aerodim.session.workspace`).
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerodim.operators.latest import LOAD_DATE, SOURCE_ARRIVED_AT, SOURCE_FILE
from aerodim.operators.quality import REJECT_RULE, coarse_reason, rejected_rows, tag_rejects, valid_rows
from aerodim.operators.repair import fill_codes, unambiguous_codes
from aerodim.plans.datasets import AIRLINE, AIRPORT, DATASETS, PLANE, ROUTE, dataset
from aerodim.plans.feeds import load_batch, read_table
from aerodim.plans.layers import Layers
from aerodim.plans.load import (LINE, LINE_NO, QUARANTINE, FileReport, IncrementalLoad, StopLoad, backfill,
                                backfill_with_counts, batch_payload, delivered_files, gold_rows,
                                rebuild_gold_from_silver)
from aerodim.session import workspace
from aerodim.sources.csv import read_csv_by_header, write_csv
from aerodim.sources.lines import parse_lines
from aerodim.spec import DatasetSpec

AUDIT_SCHEMA = T.StructType([
    T.StructField("dataset", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("load_date", T.DateType()),
    T.StructField("input_rows", T.LongType()),
    T.StructField("silver_rows", T.LongType()),
    T.StructField("reject_rows", T.LongType()),
    T.StructField("gold_rows", T.LongType()),
])


def run_load(spark: SparkSession, tables_dir: str, spec: DatasetSpec, root: str,
             **options) -> tuple[Layers, list[FileReport]]:
    """Load every delivered file of ``spec``'s feed, file by file, under ``root``."""
    loader = IncrementalLoad(spark, spec, root, **options)
    reports = loader.run(load_batch(spark, tables_dir, spec))
    return loader.layers, reports


def current_gold(layers: Layers, spec: DatasetSpec) -> DataFrame:
    gold = layers.gold.read()
    if gold is None:
        raise ValueError(f"{spec.name}: nothing has been loaded")
    return gold_rows(gold, spec.column_names)


def load_dataset(spark: SparkSession, tables_dir: str, spec: DatasetSpec) -> DataFrame:
    layers, _ = run_load(spark, tables_dir, spec, workspace(spark, f"{spec.name}_load"), fresh=True)
    return current_gold(layers, spec)


def airline_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_dataset(spark, tables_dir, AIRLINE)


def airport_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_dataset(spark, tables_dir, AIRPORT)


def plane_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_dataset(spark, tables_dir, PLANE)


def route_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_dataset(spark, tables_dir, ROUTE)


def audit_rows(reports: list[FileReport]) -> list[tuple]:
    return [(r.dataset, r.file_name, r.load_date, r.input_rows, r.silver_rows, r.reject_rows, r.gold_rows)
            for r in reports]


def load_audit(spark: SparkSession, tables_dir: str, datasets: tuple[str, ...] = tuple(DATASETS)) -> DataFrame:
    """Run each named dataset's load file by file; per-file input, silver, reject and gold counts.

    The counts are observed on the writes themselves; the result has one row
    per loaded file (metadata only).
    """
    specs = [dataset(name) for name in datasets]
    root = workspace(spark, "load_audit")

    def load(spec: DatasetSpec) -> list[FileReport]:
        layers, reports = run_load(spark, tables_dir, spec, root, fresh=True)
        layers.free_bronze()
        return reports

    # Datasets are independent: their loads run side by side.
    with ThreadPoolExecutor(max_workers=len(specs)) as pool:
        results = list(pool.map(load, specs))
    rows = [row for reports in results for row in audit_rows(reports)]
    return spark.createDataFrame(rows, AUDIT_SCHEMA)


def backfill_dataset(spark: SparkSession, tables_dir: str, spec: DatasetSpec) -> DataFrame:
    """A dataset's whole history in one job; same silver, rejects and gold as daily loads."""
    root = workspace(spark, f"{spec.name}_backfill")
    backfill(spark, spec, root, load_batch(spark, tables_dir, spec), fresh=True)
    return current_gold(Layers(spark, root, spec.name), spec)


def route_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    return backfill_dataset(spark, tables_dir, ROUTE)


def route_gold_rebuild_from_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write route silver, then rebuild gold from silver alone as a new version."""
    root = workspace(spark, "route_rebuild")
    layers = Layers(spark, root, ROUTE.name)
    batch = load_batch(spark, tables_dir, ROUTE)
    layers.write_silver(valid_rows(tag_rejects(batch, ROUTE)), batch_payload(batch), delivery=layers.new_group(), by_day=True)
    rebuild_gold_from_silver(spark, ROUTE, root, ROUTE.schema(), fresh=True)
    return current_gold(layers, ROUTE)


# (id column, code column) of a route's carrier and of its two airports.
CARRIER_CODES = (("airline_id", "airline"),)
AIRPORT_CODES = (("src_airport_id", "src_airport"), ("dest_airport_id", "dest_airport"))


def repaired_routes(tagged: DataFrame) -> DataFrame:
    """The rejected rows of ``tagged``, with missing codes filled where valid rows show the id with one code only."""
    valid, rows = valid_rows(tagged), rejected_rows(tagged).drop(REJECT_RULE)
    for pairs in (CARRIER_CODES, AIRPORT_CODES):
        rows = fill_codes(rows, unambiguous_codes(valid, pairs, no_id=("\\N",)), pairs)
    return rows


def route_rejects_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the whole route history with rejected rows repaired first; returns those rows and whether they are complete.

    Completed rows go to silver and gold as if their file had delivered them so; only
    the others end up in the rejects.
    """
    tagged = tag_rejects(load_batch(spark, tables_dir, ROUTE), ROUTE)
    repaired = repaired_routes(tagged)
    backfill(spark, ROUTE, workspace(spark, "route_repair"), valid_rows(tagged).unionByName(repaired), fresh=True)
    complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in ROUTE.key])
    return repaired.select(*ROUTE.column_names, F.col(SOURCE_FILE).alias("file_name"), complete.alias("repaired"))


# ---------------------------------------------------------------- safe replacement, versions, restarts

def gold_safe_replace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Carrier load where the gold write of a later file fails part-way; the version before stays current.

    The failed write's folder is never published.  That the old version is still the
    current one, with all its rows, is checked before the file is loaded again.
    """
    root = workspace(spark, "gold_safe_replace")
    written: list[str] = []

    def fail_third(stage: str, file_name: str) -> None:
        if stage == "gold_written":
            written.append(file_name)
            if len(written) == 3:
                raise StopLoad(f"gold write of {file_name} interrupted")

    batch = load_batch(spark, tables_dir, AIRLINE)
    try:
        IncrementalLoad(spark, AIRLINE, root, stop=fail_third, fresh=True).run(batch)
    except StopLoad:
        gold = Layers(spark, root, AIRLINE.name).gold
        current = gold.current()
        if current.file_name == written[-1] or gold.read().count() != current.rows:
            raise RuntimeError("the failed write replaced gold") from None
    IncrementalLoad(spark, AIRLINE, root).run(batch)
    return current_gold(Layers(spark, root, AIRLINE.name), AIRLINE)


def airline_gold_versions(spark: SparkSession, tables_dir: str, keep: int = 7) -> DataFrame:
    """Published carrier gold versions, one per loaded file, and which stay readable after pruning."""
    root = workspace(spark, "airline_gold_versions")
    layers, _ = run_load(spark, tables_dir, AIRLINE, root, fresh=True)
    oldest = layers.gold.prune(keep)
    rows = [(v.version, v.file_name, v.load_date, v.rows, v.version >= oldest) for v in layers.gold.versions()]
    schema = "version BIGINT, file_name STRING, load_date DATE, rows BIGINT, readable BOOLEAN"
    return spark.createDataFrame(rows, schema)


def gold_cleanup(spark: SparkSession, tables_dir: str, keep: int = 1) -> DataFrame:
    """Load all four dimensions file by file, then free the storage of all but the newest ``keep`` gold versions.

    One row per dataset: versions published, freed and still stored, and the rows
    of the current gold, read again after the clean-up.  Silver and rejects stay.
    """
    root = workspace(spark, "gold_cleanup")

    def clean(spec: DatasetSpec) -> tuple:
        layers, _ = run_load(spark, tables_dir, spec, root, fresh=True)
        layers.free_bronze()
        gold = layers.gold
        gold.free(keep)
        published, freed = len(gold.versions()), len(gold.freed())
        current = gold.read()
        return spec.name, published, freed, published - freed, current.count() if current is not None else 0

    with ThreadPoolExecutor(max_workers=len(DATASETS)) as pool:
        rows = list(pool.map(clean, DATASETS.values()))
    return spark.createDataFrame(rows, "dataset STRING, published BIGINT, freed BIGINT, stored BIGINT, gold_rows BIGINT")


def gold_version_changes(spark: SparkSession, tables_dir: str, spec: DatasetSpec) -> DataFrame:
    """The published gold versions of a dataset, one per loaded file, with what each merge changed."""
    layers, _ = run_load(spark, tables_dir, spec, workspace(spark, f"{spec.name}_version_changes"), fresh=True)
    rows = [(v.version, v.file_name, v.load_date, v.rows, v.inserted, v.updated, v.restamped,
             v.rows - v.inserted - v.updated - v.restamped) for v in layers.gold.versions()]
    return spark.createDataFrame(rows, "version BIGINT, file_name STRING, load_date DATE, rows BIGINT, inserted BIGINT, "
                                       "updated BIGINT, restamped BIGINT, unchanged BIGINT")


def plane_gold_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold_version_changes(spark, tables_dir, PLANE)


def route_partial_rewrite(spark: SparkSession, tables_dir: str, parts: int = 32) -> DataFrame:
    """Load the routes into gold stored in ``parts``; per file, how much of gold its merge wrote anew."""
    _, reports = run_load(spark, tables_dir, ROUTE, workspace(spark, "route_parts"), fresh=True, parts=parts)
    rows = [(r.file_name, r.load_date, r.keys, r.gold_rows, r.rewritten_rows, r.gold_rows - r.rewritten_rows) for r in reports]
    return spark.createDataFrame(rows, "file_name STRING, load_date DATE, keys BIGINT, gold_rows BIGINT, "
                                       "rewritten_rows BIGINT, kept_rows BIGINT")


def restart_after_stops(spark: SparkSession, tables_dir: str, spec: DatasetSpec,
                        stops: tuple[tuple[str, int], ...]) -> DataFrame:
    """Load ``spec`` with the run stopped at each (stage, file position) in turn, resuming each time."""
    root = workspace(spark, f"{spec.name}_restart")
    batch = load_batch(spark, tables_dir, spec)
    places = {f.file_name: i for i, f in enumerate(delivered_files(batch))}
    pending = list(stops)
    first = True
    while True:
        target = pending.pop(0) if pending else None

        def stop(stage: str, file_name: str, target=target) -> None:
            if target and stage == target[0] and places[file_name] == min(target[1], len(places) - 1):
                raise StopLoad(f"stopped after {stage} of {file_name}")

        try:
            loader = IncrementalLoad(spark, spec, root, stop=stop, fresh=first)
            first = False
            loader.run(batch)
        except StopLoad:
            continue
        if not pending:
            break
    return current_gold(Layers(spark, root, spec.name), spec)


# Stops: between files, after silver only, after rejects, and during a gold write.
RESTART_STOPS = (("published", 2), ("silver", 5), ("rejects", 9), ("gold_written", 14), ("gold_written", 15))


def airline_restart_after_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    return restart_after_stops(spark, tables_dir, AIRLINE, RESTART_STOPS)


def route_restart_after_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    return restart_after_stops(spark, tables_dir, ROUTE, RESTART_STOPS)


# ---------------------------------------------------------------- loads from raw file lines

def raw_batch(lines: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Raw lines of one dataset as a load batch: typed fields, ``problem``, load_date from the file name."""
    parsed = parse_lines(lines.where(F.col("dataset") == spec.name), spec)
    day = F.to_date(F.regexp_extract(F.col("file_name"), rf"{spec.name}_(\d{{8}})", 1), "yyyyMMdd")
    return parsed.select(*spec.column_names, F.col("problem").alias(QUARANTINE), F.col("line_no").alias(LINE_NO),
                         F.col("line").alias(LINE),
                         day.alias(LOAD_DATE),
                         F.to_timestamp(day).alias(SOURCE_ARRIVED_AT),
                         F.col("file_name").alias(SOURCE_FILE))


def raw_load(spark: SparkSession, tables_dir: str, spec: DatasetSpec) -> DataFrame:
    """Whole job from raw file text: parse, quarantine, validate, stamp, merge."""
    root = workspace(spark, f"{spec.name}_raw_load")
    loader = IncrementalLoad(spark, spec, root, fresh=True)
    loader.run(raw_batch(read_table(spark, tables_dir, "feed_lines"), spec))
    return current_gold(loader.layers, spec)


def airline_raw_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw_load(spark, tables_dir, AIRLINE)


def airport_raw_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw_load(spark, tables_dir, AIRPORT)


def airport_lines_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-formed raw airport lines as typed rows with their file and line number."""
    lines = read_table(spark, tables_dir, "feed_lines").where(F.col("dataset") == AIRPORT.name)
    parsed = parse_lines(lines, AIRPORT)
    return parsed.where(F.col("problem").isNull()).select(*AIRPORT.column_names, "file_name", "line_no")


def malformed_line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw carrier and airport lines that are not records of their dataset, with the problem."""
    lines = read_table(spark, tables_dir, "feed_lines")
    parts = [parse_lines(lines.where(F.col("dataset") == spec.name), spec)
             .where(F.col("problem").isNotNull())
             .select("dataset", "file_name", "line_no", "line", "problem")
             for spec in (AIRLINE, AIRPORT)]
    return reduce(DataFrame.unionByName, parts)



# ---------------------------------------------------------------- CSV round trip and spec-driven loads

REJECTS_FILE_COLUMNS = (*AIRLINE.columns, ("file_name", "STRING"), ("reject_reason", "STRING"))


def rejects_csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the carrier rejects as CSV with a header, one folder per load_date, and read them back.

    Spaces, commas, quotes, ``\\N`` and non-ASCII text survive; only empty
    text reads back as NULL.
    """
    root = workspace(spark, "rejects_csv")
    bad = rejected_rows(tag_rejects(load_batch(spark, tables_dir, AIRLINE), AIRLINE))
    out = bad.select(*AIRLINE.column_names, F.col(SOURCE_FILE).alias("file_name"),
                     coarse_reason(F.col(REJECT_RULE)).alias("reject_reason"), LOAD_DATE)
    write_csv(out, root, partition_by=(LOAD_DATE,))
    back = read_csv_by_header(spark, root, REJECTS_FILE_COLUMNS, partitions=((LOAD_DATE, "DATE"),),
                              label="airline rejects")
    return back.drop(LOAD_DATE)


# Specs as plain configuration, the form a new dataset would be added in.
SPEC_CONFIGS = (
    {"name": "airline", "header": False, "id_column": "airline_id", "key": ["airline_id"],
     "columns": dict(AIRLINE.columns), "required": ["name", "iata", "country"],
     "transforms": [{"kind": "initials", "target": "alias", "source": "name"}]},
    {"name": "airport", "header": False, "id_column": "airport_id", "key": ["airport_id"],
     "columns": dict(AIRPORT.columns), "required": ["name", "city", "country"],
     "transforms": [{"kind": "decode", "target": "dst", "mapping": dict(AIRPORT.transforms[0].mapping),
                     "default": AIRPORT.transforms[0].default},
                    {"kind": "fill_missing", "target": "tz_database",
                     "tokens": list(AIRPORT.transforms[1].tokens), "default": AIRPORT.transforms[1].default}]},
    {"name": "plane", "header": True, "key": ["name"], "columns": dict(PLANE.columns),
     "required": ["name", "iata_code", "icao_code"], "header_names": dict(PLANE.header_names),
     "pass_through": True},
    {"name": "route", "header": True, "key": ["airline", "src_airport", "dest_airport"],
     "columns": dict(ROUTE.columns), "required": ["airline", "src_airport", "dest_airport"],
     "pass_through": True},
)

SPEC_LOAD_SCHEMA = ("dataset STRING, files BIGINT, input_rows BIGINT, silver_rows BIGINT, "
                    "reject_rows BIGINT, gold_rows BIGINT, gold_version BIGINT")


def spec_driven_load(spark: SparkSession, tables_dir: str, configs=SPEC_CONFIGS) -> DataFrame:
    """Run the bronze-silver-gold load for each dataset described by a plain spec.

    Each spec (schema, header flag, rules, transforms, merge key) is turned
    into a :class:`~aerodim.spec.DatasetSpec` and its whole feed is loaded in one
    job; the result is one summary row per dataset.
    """
    root = workspace(spark, "spec_driven_load")
    rows = []
    for conf in configs:
        spec = DatasetSpec.from_dict(conf)
        batch = load_batch(spark, tables_dir, spec)
        files, counts, version = backfill_with_counts(spark, spec, root, batch, fresh=True)
        rows.append((spec.name, files, counts["input"], counts["input"] - counts["rejected"],
                     counts["rejected"], version.rows, version.version))
    return spark.createDataFrame(rows, SPEC_LOAD_SCHEMA)
