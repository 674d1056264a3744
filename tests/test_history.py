from collections import Counter

from pyspark.sql import functions as F

from aerodim.operators.latest import number_versions
from aerodim.plans import reports
from aerodim.plans.datasets import AIRLINE, ROUTE
from aerodim.plans.jobs import run_load


def test_change_counts_match_a_real_file_by_file_load(spark, data_dir, scratch):
    tables = f"{data_dir}/sf0.001"
    _, loaded = run_load(spark, tables, AIRLINE, scratch)
    expected = {r.file_name: (r.inserted, r.updated, r.restamped,
                              r.gold_rows - r.inserted - r.updated - r.restamped) for r in loaded}
    got = {r.file_name: (r.inserted, r.updated, r.restamped, r.unchanged)
           for r in reports.change_counts(spark, tables, AIRLINE).collect()}
    assert got == expected


def test_late_files_won_plus_lost_is_distinct_keys(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    late = reports.late_files(spark, tables, ROUTE).collect()
    assert late, "the feed has late re-sends"
    valid = reports._valid_route(spark, tables)
    for r in late:
        keys = valid.where(F.col("_source_file") == r.file_name).select(*ROUTE.key).distinct().count()
        assert r.won + r.lost == keys


def test_last_changed_laws(spark, data_dir):
    rows = reports.airline_last_changed(spark, f"{data_dir}/sf0.001").collect()
    assert rows and all(r.changed_on <= r.last_seen and r.versions >= 1 for r in rows)


def test_number_versions_matches_plain_window_with_a_hot_key(spark):
    from pyspark.sql import Window
    # One hot key holds most rows; identical rows repeat.
    data = [(0 if i % 10 else i, i % 7, f"p{i % 13}") for i in range(3000)]
    df = spark.createDataFrame(data, "k int, d int, p string")
    order = [F.col("d").desc(), F.col("p").asc_nulls_last()]
    got = number_versions(df.repartition(6), ["k"], order).select("k", "d", "p", "version_no")
    want = df.withColumn("version_no", F.row_number().over(Window.partitionBy("k").orderBy(*order)))
    assert Counter(tuple(r) for r in got.collect()) == Counter(tuple(r) for r in want.collect())


def test_distinct_key_estimate_within_five_percent(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    est = {r.feed_day: r.keys_estimate for r in reports.route_distinct_keys_per_day_approx(spark, tables).collect()}
    exact = {r[0]: r[1] for r in reports._valid_route(spark, tables).groupBy("load_date")
             .agg(F.count_distinct(*ROUTE.key)).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)
