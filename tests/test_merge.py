import datetime as dt

import pytest
from aerodim.operators.latest import latest_per_key, version_order
from aerodim.operators.merge import CHANGE, scd1_merge
from plans_util import plan_text

SCHEMA = "k BIGINT, v STRING, load_date DATE, _source_arrived_at TIMESTAMP, _source_file STRING"
D = {1: dt.date(2024, 1, 1), 2: dt.date(2024, 1, 2)}


def rows(spark, items, file_name="f", hour=0):
    arrived = dt.datetime(2024, 1, 10, hour, tzinfo=dt.timezone.utc)
    data = [(k, v, D[d], arrived, file_name) for k, v, d in items]
    return spark.createDataFrame(data, SCHEMA)


STRATEGIES = {name: dict(strategy=name) for name in ("single_task", "broadcast", "shuffle")}


def merge(spark, before, batch, strategy):
    prev = rows(spark, before, "gold", 1) if before is not None else None
    new = rows(spark, batch, "batch", 2)
    out = scd1_merge(prev, new, ["k"], ["k", "v"], **STRATEGIES[strategy])
    return sorted((r.k, r.v, r.load_date.day, r[CHANGE]) for r in out.collect())


@pytest.mark.parametrize("strategy", sorted(STRATEGIES))
@pytest.mark.parametrize("before,batch,after", [
    ([(1, "a", 1)], [(2, "b", 2)], [(1, "a", 1, "unchanged"), (2, "b", 2, "inserted")]),
    ([(1, "a", 1)], [(1, "b", 2)], [(1, "b", 2, "updated")]),
    ([(1, "a", 1)], [(1, "a", 2)], [(1, "a", 2, "restamped")]),
    ([(1, "a", 1)], [(1, None, 2)], [(1, None, 2, "updated")]),
    ([(1, "a", 1)], [], [(1, "a", 1, "unchanged")]),
    ([(1, "a", 2)], [(1, "b", 1)], [(1, "a", 2, "unchanged")]),
    ([(1, "a", 1)], [(1, "b", 1)], [(1, "b", 1, "updated")]),
    (None, [(1, "b", 1), (1, "a", 1)], [(1, "a", 1, "inserted")]),
    (None, [(1, None, 1), (1, "a", 1)], [(1, "a", 1, "inserted")]),
])
def test_scd1_cases(spark, strategy, before, batch, after):
    assert merge(spark, before, batch, strategy) == after


@pytest.mark.parametrize("strategy", sorted(STRATEGIES))
@pytest.mark.parametrize("first,second", [("a", "b"), ("b", "a"), (None, "a"), ("a", None)])
def test_smaller_row_wins_on_equal_stamps(spark, strategy, first, second):
    before, batch = rows(spark, [(1, first, 1)], "f", 1), rows(spark, [(1, second, 1)], "f", 1)
    out = scd1_merge(before, batch, ["k"], ["k", "v"], strategy=strategy)
    assert [r.v for r in out.collect()] == ["a"]


@pytest.mark.parametrize("strategy", sorted(STRATEGIES))
def test_null_key_parts_match_each_other(spark, strategy):
    keyed = "a STRING, b STRING, v STRING, load_date DATE, _source_arrived_at TIMESTAMP, _source_file STRING"
    at = dt.datetime(2024, 1, 10, tzinfo=dt.timezone.utc)
    before = spark.createDataFrame([("x", None, "old", D[1], at, "f"), (None, "y", "old", D[1], at, "f")], keyed)
    batch = spark.createDataFrame([("x", None, "new", D[2], at, "g"), (None, "y", "new", D[2], at, "g"),
                                   (None, None, "new", D[2], at, "g")], keyed)
    out = scd1_merge(before, batch, ["a", "b"], ["a", "b", "v"], strategy=strategy).collect()
    assert {(r.a, r.b, r.v, r[CHANGE]) for r in out} == {
        ("x", None, "new", "updated"), (None, "y", "new", "updated"), (None, None, "new", "inserted")}
    assert len(out) == 3


def test_later_loaded_file_wins_on_equal_day_regardless_of_order(spark):
    early = rows(spark, [(1, "z", 1)], "a.csv", 1)
    late = rows(spark, [(1, "a", 1)], "b.csv", 5)
    first = scd1_merge(None, early, ["k"], ["k", "v"])
    # Merge the later file first, then the earlier one: gold still keeps the later file's row.
    out = scd1_merge(scd1_merge(None, late, ["k"], ["k", "v"]).drop(CHANGE), early, ["k"], ["k", "v"])
    assert [r.v for r in out.collect()] == ["a"]
    assert [r.v for r in first.collect()] == ["z"]


def test_top1_plans_partial_limit_before_shuffle(spark):
    df = rows(spark, [(i % 3, str(i), 1) for i in range(30)])
    top = latest_per_key(df, ["k"], version_order(["k", "v"]))
    plan = plan_text(spark, top)
    assert plan.count("WindowGroupLimit") >= 2
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_strategy_choice_follows_proven_sizes():
    from aerodim.operators.merge import choose_strategy
    assert choose_strategy(None, 10) == "shuffle"
    assert choose_strategy(100, 1_000) == "single_task"
    assert choose_strategy(100, None) == "shuffle"
    assert choose_strategy(5_000, 500_000) == "shuffle"
    assert choose_strategy(5_000, 50_000_000) == "broadcast"
    assert choose_strategy(5_000_000, 50_000_000) == "shuffle"
