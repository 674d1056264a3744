"""The one-pass history reports against a plain Python replay of file-by-file merges."""
import pyarrow.parquet as pq

from aerodim.plans import reports
from aerodim.plans.datasets import AIRLINE


def _initials(name):
    return None if name is None else "".join(p[0] for p in name.split(" ") if p)


def _sort_key(values):
    # Ascending, NULLs last, text by code point.
    return tuple((v is None, v if v is not None else 0) if not isinstance(v, str)
                 else (False, v.encode()) for v in values)


def replay(data_dir):
    """Load every carrier file in arrival order; return per-file outcomes and final gold."""
    rows = pq.read_table(f"{data_dir}/sf0.01/airline_feed.parquet").to_pylist()
    files = sorted({(r["arrived_at"], r["file_name"], r["feed_day"]) for r in rows})
    cols = AIRLINE.column_names
    gold, per_file, per_key = {}, {}, {}
    for arrived, name, day in files:
        offered = {}
        for r in rows:
            if r["file_name"] != name or r["airline_id"] is None or r["airline_id"] < 0:
                continue
            rec = dict(r, alias=_initials(r["name"]))
            if rec["name"] is None or rec["iata"] is None or rec["country"] is None:
                continue
            values = tuple(rec[c] for c in cols)
            k = values[0]
            if k not in offered or _sort_key(values) < _sort_key(offered[k]):
                offered[k] = values
        counts = {"inserted": 0, "updated": 0, "restamped": 0, "won": 0, "lost": 0}
        for k, values in offered.items():
            old = gold.get(k)
            if old is None:
                kind = "inserted"
            elif day < old[1]:
                kind = "lost"
            elif values != old[0]:
                kind = "updated"
            elif day != old[1]:
                kind = "restamped"
            else:
                kind = "unchanged"
            if kind != "lost":
                gold[k] = (values, day)
                counts["won"] += 1
            if kind in counts:
                counts[kind] += 1
            if kind in ("inserted", "updated"):
                n = per_key.get(k, (None, 0))[1]
                per_key[k] = (day, n + 1)
        counts["gold_rows"] = len(gold)
        per_file[name] = counts
    return files, per_file, per_key, gold


def test_history_reports_match_replay(spark, data_dir):
    files, per_file, per_key, gold = replay(data_dir)
    tables = f"{data_dir}/sf0.01"

    got = {r.file_name: r for r in reports.change_counts(spark, tables, AIRLINE).collect()}
    assert set(got) == set(per_file)
    for name, c in per_file.items():
        r = got[name]
        assert (r.inserted, r.updated, r.restamped) == (c["inserted"], c["updated"], c["restamped"])
        assert r.unchanged == c["gold_rows"] - c["inserted"] - c["updated"] - c["restamped"]

    newest = None
    late = set()
    for arrived, name, day in files:
        if newest is not None and newest > day:
            late.add(name)
        newest = day if newest is None else max(newest, day)
    impact = {r.file_name: r for r in reports.late_files(spark, tables, AIRLINE).collect()}
    assert set(impact) == late
    for name in late:
        assert (impact[name].won, impact[name].lost) == (per_file[name]["won"], per_file[name]["lost"])

    changed = {r.airline_id: r for r in reports.airline_last_changed(spark, tables).collect()}
    assert set(changed) == set(gold)
    for k, (values, day) in gold.items():
        assert changed[k].last_seen == day
        assert (changed[k].changed_on, changed[k].versions) == per_key[k]
