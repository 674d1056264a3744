"""Repair of rejected routes, on rows made up for the test."""
import datetime as dt

import pytest

from aerodim.operators.latest import LOAD_DATE
from aerodim.plans import jobs
from aerodim.plans.datasets import ROUTE
from aerodim.plans.layers import Layers

HEADER = ("airline string, airline_id string, src_airport string, src_airport_id string, dest_airport string, "
          "dest_airport_id string, codeshare string, stops int, equipment string, feed_day date, file_name string, arrived_at timestamp")


@pytest.fixture
def feed(spark, scratch):
    stamp = lambda n: (dt.date(2024, 1, n), f"f{n}", dt.datetime(2024, 1, n))
    route = lambda a, ai, s, si, d, di, n, e="E": (a, ai, s, si, d, di, None, 0, e, *stamp(n))
    rows = [
        route("AA", "1", "LHR", "10", "CDG", "20", 1), route("BB", "2", "CDG", "20", "JFK", "30", 1),
        route("B2", "2", "JFK", "30", "LHR", "10", 1), route("CC", "\\N", "OSL", "\\N", "LHR", "10", 1),
        route(None, "1", None, "10", "CDG", "20", 2, "new"),  # both codes known: replaces the route of the first file
        route(None, "2", "LHR", "10", "CDG", "20", 2),  # id 2 stands for two codes
        route(None, "\\N", "LHR", "10", None, "30", 2),  # the airport is filled although the carrier stays unknown
        route("AA", "1", None, None, "JFK", "30", 2), *[route("AA", "1", "JFK", "30", None, "20", 2)] * 2]
    spark.createDataFrame(rows, HEADER).write.parquet(f"{scratch}/route_feed.parquet")
    return scratch


def test_repaired_routes_are_loaded_and_others_stay_rejects(spark, feed, monkeypatch):
    root = f"{feed}/load"
    monkeypatch.setattr(jobs, "workspace", lambda *_: root)
    rows = jobs.route_rejects_repair(spark, feed).collect()
    got = sorted((r.airline or "", r.src_airport or "", r.dest_airport or "", r.repaired) for r in rows)
    assert got == [("", "LHR", "CDG", False), ("", "LHR", "JFK", False), ("AA", "", "JFK", False),
                   ("AA", "JFK", "CDG", True), ("AA", "JFK", "CDG", True), ("AA", "LHR", "CDG", True)]
    layers = Layers(spark, root, ROUTE.name)
    gold = {(r.airline, r.src_airport, r.dest_airport): (r.equipment, r[LOAD_DATE].day) for r in layers.gold.read().collect()}
    assert len(gold) == 5 and gold["AA", "LHR", "CDG"] == ("new", 2) and gold["AA", "JFK", "CDG"] == ("E", 2)
    assert layers.read_silver(ROUTE.schema()).count() == 7
    assert spark.read.option("header", True).csv(f"{layers.base}/rejects").count() == 3
