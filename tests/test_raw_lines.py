"""Raw-line parsing and the raw-text loads against a brute-force Python version."""
import re

import pyarrow.parquet as pq

from aerodim.plans import jobs
from aerodim.plans.datasets import AIRLINE, AIRPORT


def tokenize(line):
    """Split a CSV record into (text, quoted) fields; None when quotes do not delimit fields."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return None
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    break
                buf.append(line[j])
                j += 1
            fields.append(("".join(buf), True))
            i = j + 1
            if i < n and line[i] != ",":
                return None
        else:
            j = line.find(",", i)
            j = n if j < 0 else j
            text = line[i:j]
            if '"' in text:
                return None
            fields.append((text, False))
            i = j
        if i >= n:
            return fields
        i += 1
        if i == n:
            fields.append(("", False))
            return fields


NUMBER = {"BIGINT": r"-?[0-9]+", "INT": r"-?[0-9]+", "DOUBLE": r"-?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"}


def judge(line, spec):
    body = line[:-1] if line.endswith("\r") else line
    if body == "":
        return "blank", None
    fields = tokenize(body)
    if fields is None or len(fields) != len(spec.columns):
        return "field_count", None
    if not re.fullmatch(r"-?[0-9]+", fields[0][0]) or fields[0][1]:
        return "bad_id", None
    values = []
    for (name, dtype), (text, quoted) in zip(spec.columns, fields):
        if dtype in NUMBER:
            if text == "" or (text == "\\N" and not quoted):
                values.append(None)
                continue
            if not re.fullmatch(NUMBER[dtype], text):
                return "bad_number", None
            values.append(float(text) if dtype == "DOUBLE" else int(text))
        else:
            values.append(None if text == "" else text)
    return None, tuple(values)


def _lines(data_dir, dataset):
    t = pq.read_table(f"{data_dir}/sf0.01/feed_lines.parquet").to_pylist()
    return [r for r in t if r["dataset"] == dataset]


def test_airport_lines_match_brute_force(spark, data_dir):
    expected, bad = set(), set()
    for r in _lines(data_dir, "airport"):
        problem, values = judge(r["line"], AIRPORT)
        if problem is None:
            expected.add((*values, r["file_name"], r["line_no"]))
        else:
            bad.add(("airport", r["file_name"], r["line_no"], r["line"], problem))
    got = {tuple(x) for x in jobs.airport_lines_parse(spark, f"{data_dir}/sf0.01").collect()}
    assert got == expected
    quarantined = {tuple(x) for x in jobs.malformed_line_quarantine(spark, f"{data_dir}/sf0.01").collect()}
    assert {q for q in quarantined if q[0] == "airport"} == bad


def _expected_raw_gold(data_dir, spec, transform, required):
    rows = []
    for r in _lines(data_dir, spec.name):
        problem, values = judge(r["line"], spec)
        if problem is not None:
            continue
        rec = dict(zip(spec.column_names, values))
        ident = rec[spec.id_column]
        if ident is None or ident < 0:
            continue
        transform(rec)
        if any(rec[c] is None for c in required):
            continue
        day = re.search(rf"{spec.name}_(\d{{8}})", r["file_name"]).group(1)
        rows.append((day, r["file_name"], tuple(rec[c] for c in spec.column_names)))

    def payload_key(values):
        return tuple((v is None, v if v is not None else 0) if not isinstance(v, str)
                     else (False, v.encode()) for v in values)

    best = {}
    for day, name, values in rows:
        k = values[0]
        cand = (day, name, values)
        cur = best.get(k)
        if cur is None or (day, name) > (cur[0], cur[1]) or \
                ((day, name) == (cur[0], cur[1]) and payload_key(values) < payload_key(cur[2])):
            best[k] = cand
    return {(*v, f"{d[:4]}-{d[4:6]}-{d[6:]}") for d, _, v in best.values()}


def _initials(rec):
    name = rec["name"]
    rec["alias"] = None if name is None else "".join(p[0] for p in name.split(" ") if p)


def test_airline_raw_load_matches_brute_force(spark, data_dir):
    want = _expected_raw_gold(data_dir, AIRLINE, _initials, ["name", "iata", "country"])
    got = {(*r[:-1], r[-1].isoformat()) for r in jobs.airline_raw_load(spark, f"{data_dir}/sf0.01").collect()}
    assert got == want
