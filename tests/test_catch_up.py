"""Many waiting files: few jobs and folders, and the versions, counts and silver of loading them one by one."""
import datetime as dt
from random import Random

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from aerodim.operators.quality import tag_rejects, valid_rows
from aerodim.plans import jobs
from aerodim.plans.datasets import PLANE
from aerodim.plans.layers import Layers
from aerodim.plans.load import (IncrementalLoad, StopLoad, backfill, delivered_files, feed_batch,
                                rebuild_gold_from_silver)
from aerodim.sources.files import list_files

SCHEMA = "name string, iata_code string, icao_code string, feed_day date, file_name string, arrived_at timestamp"


def _feed(spark, files):
    pick = Random(3)
    return spark.createDataFrame(
        [(f"type {pick.randint(0, 9)}" if f % 7 else None, pick.choice("ab"), "x", dt.date(2024, 1, pick.randint(1, 3) if i else 1 + f % 20),
          f"f{f:02d}", dt.datetime(2024, 2, 1, f)) for f in range(files) for i in range(1 + f % 3)], SCHEMA).selectExpr(
        "name", "iata_code", "icao_code", "min(feed_day) over (partition by file_name) feed_day", "file_name", "arrived_at")


def _rows(df):
    return sorted(map(str, df.collect()))


def test_every_version_equals_that_of_single_loads(spark, scratch):
    batch = feed_batch(_feed(spark, 20), PLANE).cache()
    together = IncrementalLoad(spark, PLANE, f"{scratch}/together")
    reports = together.run(batch)
    single = IncrementalLoad(spark, PLANE, f"{scratch}/single")
    assert reports == [single.load_file(batch, f) for f in delivered_files(batch)]
    gold, other = Layers(spark, f"{scratch}/together", "plane").gold, single.layers.gold
    for version in (1, 2, 9, 16, 17, 20):
        assert _rows(gold.read(version)) == _rows(other.read(version))
    assert len({v.data for v in gold.versions()}) == 2  # gold is not written anew for every file
    silver = together.layers.read_silver(PLANE.schema())
    assert silver.count() == valid_rows(tag_rejects(batch, PLANE)).count()
    kept = _rows(gold.read(19))
    assert len(gold.free(keep=2)) == 18
    again = Layers(spark, f"{scratch}/together", "plane").gold
    assert _rows(again.read(19)) == kept and _rows(again.read()) == _rows(other.read())
    assert {f.path.split("/data/")[1].split("/")[0] for f in list_files(spark, f"{scratch}/together/plane/gold/data/*")} == {
        again.current().data}


def test_small_files_share_the_tasks_evenly_and_bronze_has_folders_by_day_only(spark, scratch):
    batch = feed_batch(_feed(spark, 24), PLANE)
    load = IncrementalLoad(spark, PLANE, scratch, fresh=True)
    load.run(batch)
    paths = [f.path for copy in load.layers._bronze for f in list_files(spark, copy)]
    assert paths and not any("_delivered_file" in p for p in paths)
    tagged = valid_rows(tag_rejects(batch, PLANE))
    layers = Layers(spark, f"{scratch}/alone", "plane", fresh=True)
    layers.write_silver(tagged, PLANE.column_names, many_files=True, most_rows=3)
    files = list_files(spark, layers.silver)
    tasks = {f.path.rsplit("/", 1)[-1].split("-")[1] for f in files}
    assert len(tasks) > 4 and len(files) == tagged.select("_source_file").distinct().count()


def test_files_loaded_together_share_the_folders_of_their_days(spark, scratch):
    batch = feed_batch(_feed(spark, 24), PLANE).cache()
    days = batch.select("load_date").distinct().count()
    tagged = tag_rejects(batch, PLANE)
    want = _rows(valid_rows(tagged).select(*PLANE.column_names, "load_date", "_source_file"))
    bad = _rows(tagged.where("_reject_rule is not null").select(*PLANE.column_names, "_reject_rule", "load_date", "_source_file"))
    stops = [("silver", 10), ("rejects", 12), ("gold_written", 14)]

    def stop(stage, name):
        if stops and (stage, name) == (stops[0][0], f"f{stops[0][1]:02d}"):
            stops.pop(0)
            raise StopLoad(stage)

    for _ in range(4):
        try:
            IncrementalLoad(spark, PLANE, f"{scratch}/daily", stop=stop).run(batch)
        except StopLoad:
            continue
    backfill(spark, PLANE, f"{scratch}/once", batch)
    assert not stops
    for root, loads in (("daily", 4), ("once", 1)):
        layers = Layers(spark, f"{scratch}/{root}", "plane")
        silver, rejects = layers.read_silver(PLANE.schema()), layers.read_rejects(PLANE.schema())
        assert _rows(silver.select(*PLANE.column_names, "load_date", F.col("file_name").alias("_source_file"))) == want
        assert _rows(rejects.select(*PLANE.column_names, F.col("reject_rule").alias("_reject_rule"), "load_date", F.col("file_name").alias("_source_file"))) == bad
        assert len(list_files(spark, layers.silver)) <= loads * days
    rebuild_gold_from_silver(spark, PLANE, f"{scratch}/daily", PLANE.schema())
    gold = Layers(spark, f"{scratch}/daily", "plane").gold
    assert _rows(gold.read()) == _rows(gold.read(24)) == _rows(Layers(spark, f"{scratch}/once", "plane").gold.read())


def test_an_audit_keeps_no_staged_copies(spark, data_dir, scratch, monkeypatch):
    monkeypatch.setattr(jobs, "workspace", lambda *_: scratch)
    assert jobs.load_audit(spark, f"{data_dir}/sf0.001", ("plane",)).count() > 1
    assert list_files(spark, f"{scratch}/plane/silver")
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        list_files(spark, f"{scratch}/plane/bronze/*/*")
