import datetime as dt

import pytest

from pyspark.sql import functions as F

from aerodim.operators.merge import CHANGE
from aerodim.operators.quality import tag_rejects, valid_rows
from aerodim.plans.datasets import AIRLINE, PLANE, ROUTE
from aerodim.plans.feeds import load_batch
from aerodim.plans.jobs import run_load
from aerodim.plans.layers import GoldTable, Layers
from aerodim.plans.load import DELIVERED_FILE, IncrementalLoad, StopLoad, backfill, batch_payload, delivered_files
from plans_util import plan_text


def _gold_rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_failed_gold_write_leaves_previous_version_current(spark, scratch):
    gold = GoldTable(spark, f"{scratch}/gold")
    assert gold.read() is None
    first = spark.createDataFrame([(1, "a", "inserted")], f"k bigint, v string, {CHANGE} string")
    gold.publish(first, "f1", dt.date(2024, 1, 1))
    second = spark.createDataFrame([(1, "b", "updated")], f"k bigint, v string, {CHANGE} string")
    gold.write_version(second)  # written but never committed, as after a crash
    reopened = GoldTable(spark, f"{scratch}/gold")
    assert _gold_rows(reopened.read()) == [(1, "a")]
    assert reopened.current().version == 1


def test_prune_keeps_current_version_readable(spark, scratch):
    gold = GoldTable(spark, f"{scratch}/gold")
    for i in range(4):
        df = spark.createDataFrame([(i, "x", "inserted")], f"k bigint, v string, {CHANGE} string")
        gold.publish(df, f"f{i}", None)
    assert gold.prune(2) == 3
    with pytest.raises(ValueError, match="pruned"):
        gold.read(1)
    assert gold.read(4).count() == 1
    with pytest.raises(ValueError):
        gold.prune(0)


def test_restart_equals_uninterrupted_run(spark, data_dir, scratch):
    tables = f"{data_dir}/sf0.001"
    batch = load_batch(spark, tables, AIRLINE)
    names = [f.file_name for f in delivered_files(batch)]
    targets = [("silver", 3), ("gold_written", 5), ("published", 6)]

    def stop(stage, file_name):
        if targets and stage == targets[0][0] and names.index(file_name) == targets[0][1]:
            targets.pop(0)
            raise StopLoad(stage)

    for _ in range(5):
        try:
            IncrementalLoad(spark, AIRLINE, f"{scratch}/resumed", stop=stop).run(batch)
            break
        except StopLoad:
            continue
    assert not targets
    layers, _ = run_load(spark, tables, AIRLINE, f"{scratch}/straight")
    resumed = GoldTable(spark, f"{scratch}/resumed/airline/gold")
    assert _gold_rows(resumed.read()) == _gold_rows(layers.gold.read())
    versions = resumed.versions()
    assert len({v.file_name for v in versions}) == len(versions) == len(names)


def test_backfill_equals_file_by_file(spark, data_dir, scratch):
    tables = f"{data_dir}/sf0.001"
    layers, _ = run_load(spark, tables, AIRLINE, f"{scratch}/daily")
    backfill(spark, AIRLINE, f"{scratch}/once", load_batch(spark, tables, AIRLINE))
    once = GoldTable(spark, f"{scratch}/once/airline/gold")
    cols = [*AIRLINE.column_names, "load_date"]
    assert _gold_rows(once.read().select(cols)) == _gold_rows(layers.gold.read().select(cols))


def test_unreadable_version_log_is_an_error_not_a_first_load(spark, scratch):
    gold = GoldTable(spark, f"{scratch}/gold")
    df = spark.createDataFrame([(1, "a", "inserted")], f"k bigint, v string, {CHANGE} string")
    gold.publish(df, "f1", None)
    # Made-up damage for the test: a log record that is not JSON.
    spark.createDataFrame([("not json {",)], "value string").write.mode("append").text(gold.log_path)
    with pytest.raises(Exception):
        GoldTable(spark, f"{scratch}/gold").versions()


def test_unknown_dataset_name_is_an_error():
    from aerodim.plans.datasets import dataset
    with pytest.raises(ValueError, match="unknown dataset"):
        dataset("ferry")


def test_multi_file_writes_bound_files_per_folder(spark, data_dir, scratch):
    batch = load_batch(spark, f"{data_dir}/sf0.001", ROUTE).repartition(6)
    layers = Layers(spark, scratch, "route", fresh=True)
    layers.write_silver(valid_rows(tag_rejects(batch, ROUTE)), batch_payload(batch), many_files=True)
    files = (spark.read.parquet(layers.silver).select(F.col("_metadata.file_path").alias("p"), "file_name")
             .distinct().groupBy("file_name").count())
    assert files.agg(F.max("count")).first()[0] <= 2


def test_staged_file_reads_prune_to_one_folder(spark, data_dir, scratch):
    batch = load_batch(spark, f"{data_dir}/sf0.001", AIRLINE)
    staged = IncrementalLoad(spark, AIRLINE, scratch, fresh=True).stage(batch)
    name = delivered_files(batch)[0].file_name
    plan = plan_text(spark, staged.where(F.col(DELIVERED_FILE) == name))
    assert "PartitionFilters" in plan and DELIVERED_FILE in plan.split("PartitionFilters")[1].split("\n")[0]
    assert staged.where(F.col(DELIVERED_FILE) == name).count() == batch.where(F.col("_source_file") == name).count()


def test_one_large_file_is_written_by_many_tasks(spark, scratch):
    batch = spark.range(200_000).selectExpr(
        "cast(id as string) name", "uuid() iata_code", "'x' icao_code", "date'2024-01-01' load_date",
        "timestamp'2024-01-01' _source_arrived_at", "'big.csv' _source_file")
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(size, "500k")
    try:
        layers = Layers(spark, scratch, "plane", fresh=True)
        layers.write_silver(batch, PLANE.column_names, many_files=True)
    finally:
        spark.conf.unset(size)
    assert spark.read.parquet(layers.silver).select("_metadata.file_path").distinct().count() > 4


def test_backfilled_files_are_not_loaded_again_and_only_new_ones_are_staged(spark, data_dir, scratch):
    batch = load_batch(spark, f"{data_dir}/sf0.001", PLANE)
    names = [f.file_name for f in delivered_files(batch)]
    backfill(spark, PLANE, scratch, batch.where(F.col("_source_file").isin(names[:-2])))
    reports = IncrementalLoad(spark, PLANE, scratch).run(batch)
    assert [r.file_name for r in reports] == names[-2:]
    staged = spark.read.parquet(f"{scratch}/plane/bronze")
    assert {r[0] for r in staged.select(DELIVERED_FILE).distinct().collect()} == set(names[-2:])
