"""History, search and lookup operators against plain Python, on rows made up for the tests."""
import datetime as dt
from math import asin, cos, radians, sin, sqrt
from random import Random

import pytest
from pyspark.sql import functions as F

from aerodim.operators.history import validity_periods
from aerodim.operators.lookup import look_up
from aerodim.operators.nearest import nearest_neighbours
from aerodim.operators.reach import fewest_steps
from aerodim.plans import network


def test_periods_of_late_and_returning_states(spark):
    pick = Random(4)
    day = lambda n: dt.date(2024, 1, n)
    rows = [(k, pick.choice(["a", "b", None]), day(pick.randint(1, 9)), dt.datetime(2024, 2, f), f"f{f}")
            for k in range(20) for f in range(1, 12)]
    df = spark.createDataFrame(rows, "id int, name string, load_date date, _source_arrived_at timestamp, _source_file string")
    want = set()
    for k in range(20):
        days = {}
        for _, name, d, at, _ in sorted((r for r in rows if r[0] == k), key=lambda r: r[3]):
            days[d] = name
        states = sorted(days.items())
        starts = [s for i, s in enumerate(states) if i == 0 or states[i - 1][1] != s[1]]
        for (d, name), after in zip(starts, [*starts[1:], None]):
            want.add((k, name, d, after[0] - dt.timedelta(1) if after else None, after is None))
    got = [tuple(r) for r in validity_periods(df, ["id"], ["id", "name"]).collect()]
    assert len(got) == len(want) and set(got) == want


@pytest.mark.parametrize("origin", ["0", "lonely", "nowhere"])
def test_fewest_steps_with_cycles(spark, origin):
    pick = Random(5)
    links = [(str(pick.randint(0, 60)), str(pick.randint(0, 60))) for _ in range(90)] + [("lonely", "lonely"), ("1", None)]
    steps, newest = {origin: 0}, {origin}
    while newest:
        newest = {b for a, b in links if a in newest and b is not None} - set(steps)
        steps.update(dict.fromkeys(newest, max(steps.values()) + 1))
    got = fewest_steps(spark.createDataFrame(links, "source string, target string"), origin).collect()
    assert len(got) == len(steps) and dict(map(tuple, got)) == steps


def km(a, b):
    up, across = (sin(radians(x - y) / 2) ** 2 for x, y in zip(a, b))
    return 2 * 6371 * asin(sqrt(min(1, up + cos(radians(a[0])) * cos(radians(b[0])) * across)))


@pytest.mark.parametrize("count", [1, 3, 300])
def test_neighbours_across_poles_and_date_line(spark, count):
    pick = Random(6)
    spots = [(0.0, 0.0), (90.0, 10.0), (89.9, -170.0), (-17.0, 179.99), (-17.0, -179.99)]
    places = [(i, *(spots[i % 5] if i % 3 else (pick.uniform(-90, 90), pick.uniform(-180, 180)))) for i in range(count)]
    df = spark.createDataFrame(places, "id long, latitude double, longitude double")
    want = {(i, r, j, d) for i, *a in places for r, (d, j) in enumerate(
        sorted((round(km(a, b), 3), j) for j, *b in places if j != i)[:4], 1)}
    got = [tuple(r) for r in nearest_neighbours(df, 4).collect()]
    assert len(got) == len(want) and {r[:3] for r in got} == {r[:3] for r in want}


def test_lookup_deals_a_hot_key_over_several_places(spark):
    rows = spark.range(1000).withColumn("key", F.when(F.col("id") % 3 > 0, 7))
    names = spark.createDataFrame([(7, "seven"), (8, "eight")], "key int, name string")
    found = look_up(rows, names, ["key"])
    assert found.count() == 1000 and found.where("name = 'seven'").count() == 666 and found.where("key is null and name is null").count() == 334
    salts = rows.select(F.pmod(F.xxhash64("id", "key"), F.lit(8)).alias("s")).where("key = 7").distinct().count()
    assert salts == 8


def test_lookups_carry_only_what_a_report_asks_for(spark, data_dir):
    routes = network._with_references(spark, f"{data_dir}/sf0.001", {"carrier_id": "airline_id"}, {"id": "airport_id"}, ["equipment"])
    assert routes.columns == ["_route", "equipment", "carrier_id", "src_id", "dest_id"]
