"""Repeated loads of CSV folders: what counts as new, other separators, and damaged records."""
import datetime as dt
from dataclasses import replace

import pytest

from aerodim.plans.datasets import PLANE
from aerodim.plans.load import IncrementalLoad
from aerodim.sources.csv import read_spec_csv_by_header

SEMICOLON = replace(PLANE, csv_options=(("sep", ";"),))
HEADER = "Name;IATA Code;ICAO Code"


def put(spark, folder, *rows, header=HEADER):
    lines = spark.createDataFrame([(x,) for x in (header, *rows)], "value string")
    lines.coalesce(1).write.mode("append").text(folder)


def day(n):
    return dt.date(2024, 5, n)


def test_same_name_elsewhere_and_new_files_are_loaded_once(spark, scratch):
    loader = IncrementalLoad(spark, SEMICOLON, f"{scratch}/out")
    put(spark, f"{scratch}/d1/planes.csv", "A;1;1", "B;1;1")
    put(spark, f"{scratch}/d2/planes.csv", "B;2;2", '"C;D";3;3')
    assert loader.run_folder(f"{scratch}/d1/planes.csv", day(1)).gold_rows == 2
    assert loader.run_folder(f"{scratch}/d2/planes.csv", day(2)).gold_rows == 3
    assert loader.run_folder(f"{scratch}/d2/planes.csv", day(3)) is None
    put(spark, f"{scratch}/d2/planes.csv", "E;;5", "F;6;6", "G;7")  # one more file beside the old one
    restarted = IncrementalLoad(spark, SEMICOLON, f"{scratch}/out")
    report = restarted.run_folder(f"{scratch}/d2/planes.csv", day(3))
    assert (report.silver_rows, report.reject_rows, report.quarantined_lines) == (1, 1, 1)
    gold = {tuple(r) for r in restarted.layers.gold.read().select("name", "iata_code", "load_date").collect()}
    assert gold == {("A", "1", day(1)), ("B", "2", day(2)), ("C;D", "3", day(2)), ("F", "6", day(3))}


def test_missing_column_fails_before_anything_is_written(spark, scratch):
    put(spark, f"{scratch}/in", "A;1", header="Name;IATA Code")
    loader = IncrementalLoad(spark, SEMICOLON, f"{scratch}/out")
    with pytest.raises(ValueError, match="icao_code"):
        loader.run_folder(f"{scratch}/in", day(1))
    assert loader.layers.gold.current() is None


def test_compressed_and_empty_files(spark, scratch):
    spark.createDataFrame([(HEADER,), ("A;1;1",)], "value string").coalesce(1).write.option("compression", "gzip").text(f"{scratch}/in")
    spark.createDataFrame([("",)], "value string").limit(0).coalesce(1).write.mode("append").text(f"{scratch}/in")
    assert [tuple(r) for r in read_spec_csv_by_header(spark, f"{scratch}/in", SEMICOLON).collect()] == [("A", "1", "1")]
