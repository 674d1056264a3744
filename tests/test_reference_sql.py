"""The Spark jobs against plain SQL definitions of their results, run in DuckDB."""
import datetime as dt
from collections import Counter

import duckdb
import pytest

from aerodim.plans import jobs, network, reference_sql as R, reports

FAST = {
    "airline_silver": (reports.airline_silver, R.AIRLINE_SILVER),
    "airline_rejects": (reports.airline_rejects, R.AIRLINE_REJECTS),
    "airport_silver": (reports.airport_silver, R.AIRPORT_SILVER),
    "airport_rejects": (reports.airport_rejects, R.AIRPORT_REJECTS),
    "plane_silver": (reports.plane_silver, R.PLANE_SILVER),
    "plane_rejects": (reports.plane_rejects, R.PLANE_REJECTS),
    "route_silver": (reports.route_silver, R.ROUTE_SILVER),
    "route_rejects": (reports.route_rejects, R.ROUTE_REJECTS),
    "reject_reason_counts": (reports.reject_reason_counts, R.REJECT_REASON_COUNTS),
    "route_duplicate_keys": (reports.route_duplicate_keys, R.ROUTE_DUPLICATE_KEYS),
    "gold_staleness": (reports.gold_staleness, R.GOLD_STALENESS),
    "plane_case_variants": (reports.plane_case_variants, R.PLANE_CASE_VARIANTS),
    "airport_gold_as_of": (reports.airport_gold_as_of, R.AIRPORT_GOLD_AS_OF),
    "route_gold_as_of": (reports.route_gold_as_of, R.ROUTE_GOLD_AS_OF),
    "route_gold_diff": (reports.route_gold_diff, R.ROUTE_GOLD_DIFF),
    "route_versions": (reports.route_versions, R.ROUTE_VERSIONS),
    "route_backfill": (jobs.route_backfill, R.ROUTE_GOLD),
    "route_gold_rebuild_from_silver": (jobs.route_gold_rebuild_from_silver, R.ROUTE_GOLD),
    "rejects_csv_roundtrip": (jobs.rejects_csv_roundtrip, R.REJECTS_CSV_ROUNDTRIP),
    "plane_load": (jobs.plane_load, R.PLANE_GOLD),
    "airport_lines_parse": (jobs.airport_lines_parse, R.AIRPORT_LINES_PARSE),
    "malformed_line_quarantine": (jobs.malformed_line_quarantine, R.MALFORMED_LINE_QUARANTINE),
    "airline_raw_load": (jobs.airline_raw_load, R.AIRLINE_RAW_GOLD),
    "airport_raw_load": (jobs.airport_raw_load, R.AIRPORT_RAW_GOLD),
    "gold_change_counts": (reports.gold_change_counts, R.GOLD_CHANGE_COUNTS),
    "late_file_impact": (reports.late_file_impact, R.LATE_FILE_IMPACT),
    "airline_last_changed": (reports.airline_last_changed, R.AIRLINE_LAST_CHANGED),
    "carrier_country_variants": (reports.carrier_country_variants, R.CARRIER_COUNTRY_VARIANTS),
    "route_hot_keys": (reports.route_hot_keys, R.ROUTE_HOT_KEYS),
    "airline_history": (network.airline_history, R.AIRLINE_HISTORY),
    "route_directory": (network.route_directory, R.ROUTE_DIRECTORY),
    "airport_hops": (network.airport_hops, R.AIRPORT_HOPS),
    "aircraft_usage": (network.aircraft_usage, R.AIRCRAFT_USAGE),
    "carrier_network": (network.carrier_network, R.CARRIER_NETWORK),
    "airport_neighbours": (network.airport_neighbours, R.AIRPORT_NEIGHBOURS),
    "route_rejects_repair": (jobs.route_rejects_repair, R.ROUTE_REJECTS_REPAIR),
    "plane_gold_versions": (jobs.plane_gold_versions, R.PLANE_GOLD_VERSIONS),
}
TABLES = ["airline_feed", "airport_feed", "plane_feed", "route_feed", "feed_lines"]


def _norm(v):
    if isinstance(v, float):
        return float(f"{v:.11g}")
    if isinstance(v, list):
        return tuple(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _duck(tables_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(FAST))
def test_matches_reference_sql(spark, data_dir, name, sf):
    tables = f"{data_dir}/{sf}"
    fn, sql = FAST[name]
    df = fn(spark, tables)
    got = Counter(tuple(_norm(x) for x in r) for r in df.collect())
    res = _duck(tables).execute(sql)
    want = Counter(tuple(_norm(x) for x in r) for r in res.fetchall())
    assert df.columns == [d[0] for d in res.description]
    assert got == want
