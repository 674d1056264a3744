"""Reference SQL (DuckDB dialect) that states what the jobs must return.

The feed tables are visible as views under their table names.  Tests run
these statements in DuckDB and compare them with the Spark jobs.  They are
plain set definitions of the results, independent of how the jobs compute
them (file-by-file merges, one-pass windows, streams).
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def _fragment(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text()


AIRLINE_COLUMNS = ["airline_id", "name", "alias", "iata", "icao", "callsign", "country", "active"]
AIRPORT_COLUMNS = ["airport_id", "name", "city", "country", "iata", "icao", "latitude", "longitude",
                   "altitude", "timezone", "dst", "tz_database", "type", "source"]
PLANE_COLUMNS = ["name", "iata_code", "icao_code"]
ROUTE_COLUMNS = ["airline", "airline_id", "src_airport", "src_airport_id", "dest_airport",
                 "dest_airport_id", "codeshare", "stops", "equipment"]

KEYS = {
    "airline": ["airline_id"],
    "airport": ["airport_id"],
    "plane": ["name"],
    "route": ["airline", "src_airport", "dest_airport"],
}
COLUMNS = {"airline": AIRLINE_COLUMNS, "airport": AIRPORT_COLUMNS, "plane": PLANE_COLUMNS, "route": ROUTE_COLUMNS}


def _validated(dataset: str, where: str = "") -> str:
    return f"(SELECT * FROM ({_fragment(f'{dataset}_validated')}) {where})"


def _cols(names: list[str]) -> str:
    return ", ".join(names)


def _version_order(dataset: str) -> str:
    payload = ", ".join(f"{c} ASC NULLS LAST" for c in COLUMNS[dataset])
    return f"load_date DESC, arrived_at DESC, file_name DESC, {payload}"


def _gold(dataset: str, where: str = "") -> str:
    cols = COLUMNS[dataset]
    return f"""
SELECT {_cols(cols)}, load_date FROM (
  SELECT *, row_number() OVER (PARTITION BY {_cols(KEYS[dataset])} ORDER BY {_version_order(dataset)}) AS rn
  FROM {_validated(dataset)} v
  WHERE rule IS NULL {where}
) ranked WHERE rn = 1
"""


def _silver(dataset: str) -> str:
    return f"SELECT {_cols(COLUMNS[dataset])}, load_date, file_name FROM {_validated(dataset)} v WHERE rule IS NULL"


def _rejects_reason(dataset: str) -> str:
    return f"""
SELECT {_cols(COLUMNS[dataset])}, file_name,
       CASE WHEN rule IN ('null_id', 'negative_id') THEN 'id' ELSE 'required' END AS reject_reason
FROM {_validated(dataset)} v WHERE rule IS NOT NULL
"""


def _rejects_missing(dataset: str) -> str:
    return f"""
SELECT {_cols(COLUMNS[dataset])}, file_name, substr(rule, 9) AS missing
FROM {_validated(dataset)} v WHERE rule IS NOT NULL
"""


AIRLINE_SILVER = _silver("airline")
AIRPORT_SILVER = _silver("airport")
PLANE_SILVER = _silver("plane")
ROUTE_SILVER = _silver("route")

AIRLINE_REJECTS = _rejects_reason("airline")
AIRPORT_REJECTS = _rejects_reason("airport")
PLANE_REJECTS = _rejects_missing("plane")
ROUTE_REJECTS = _rejects_missing("route")

AIRLINE_GOLD = _gold("airline")
AIRPORT_GOLD = _gold("airport")
PLANE_GOLD = _gold("plane")
ROUTE_GOLD = _gold("route")

AIRPORT_GOLD_AS_OF = _gold("airport", "AND arrived_at <= TIMESTAMPTZ '2024-02-15 00:00:00+00'")
ROUTE_GOLD_AS_OF = _gold("route", "AND arrived_at <= TIMESTAMPTZ '2024-03-01 00:00:00+00'")

ROUTE_GOLD_DIFF = f"""
WITH g1 AS ({_gold("route", "AND arrived_at <= TIMESTAMPTZ '2024-02-01 00:00:00+00'")}),
     g2 AS ({_gold("route", "AND arrived_at <= TIMESTAMPTZ '2024-03-01 00:00:00+00'")})
SELECT * FROM (
  SELECT g2.airline, g2.src_airport, g2.dest_airport,
         CASE WHEN g1.airline IS NULL THEN 'inserted'
              WHEN g1.airline_id IS DISTINCT FROM g2.airline_id
                OR g1.src_airport_id IS DISTINCT FROM g2.src_airport_id
                OR g1.dest_airport_id IS DISTINCT FROM g2.dest_airport_id
                OR g1.codeshare IS DISTINCT FROM g2.codeshare
                OR g1.stops IS DISTINCT FROM g2.stops
                OR g1.equipment IS DISTINCT FROM g2.equipment THEN 'updated'
              WHEN g1.load_date <> g2.load_date THEN 'restamped'
         END AS change,
         g1.load_date AS old_load_date, g2.load_date AS new_load_date, g2.equipment
  FROM g2 LEFT JOIN g1
    ON g1.airline = g2.airline AND g1.src_airport = g2.src_airport AND g1.dest_airport = g2.dest_airport
) d WHERE change IS NOT NULL
"""

ROUTE_VERSIONS = f"""
SELECT {_cols(ROUTE_COLUMNS)}, load_date, file_name, arrived_at,
       CAST(row_number() OVER (PARTITION BY airline, src_airport, dest_airport
                               ORDER BY {_version_order("route")}) AS INTEGER) AS version_no
FROM {_validated("route")} v WHERE rule IS NULL
"""

ROUTE_DUPLICATE_KEYS = f"""
WITH v AS (SELECT * FROM {_validated("route")} x WHERE rule IS NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY file_name, airline, src_airport, dest_airport
                               ORDER BY {", ".join(f"{c} ASC NULLS LAST" for c in ROUTE_COLUMNS)}) AS rn
  FROM v)
SELECT file_name, airline, src_airport, dest_airport,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT ({_cols(ROUTE_COLUMNS)})) AS BIGINT) AS versions,
       max(CASE WHEN rn = 1 THEN equipment END) AS kept_equipment
FROM ranked
GROUP BY file_name, airline, src_airport, dest_airport
HAVING count(*) >= 2
"""

ROUTE_DISTINCT_KEYS_PER_DAY = f"""
SELECT load_date AS feed_day,
       CAST(count(DISTINCT (airline, src_airport, dest_airport)) AS DOUBLE) AS keys_estimate,
       CAST(count(*) AS BIGINT) AS rows
FROM {_validated("route")} v WHERE rule IS NULL
GROUP BY load_date
"""

REJECT_REASON_COUNTS = " UNION ALL ".join(
    f"SELECT '{d}' AS dataset, load_date, rule AS reason, CAST(count(*) AS BIGINT) AS rows "
    f"FROM {_validated(d)} v WHERE rule IS NOT NULL GROUP BY load_date, rule"
    for d in ("airline", "airport", "plane", "route"))

GOLD_STALENESS = " UNION ALL ".join(
    f"SELECT '{d}' AS dataset, load_date, CAST(count(*) AS BIGINT) AS keys, "
    f"count(*) / sum(count(*)) OVER () AS share FROM ({_gold(d)}) g GROUP BY load_date"
    for d in ("airline", "airport", "plane", "route"))

PLANE_CASE_VARIANTS = f"""
WITH g AS ({_gold("plane")}),
f AS (
  SELECT *, lower(regexp_replace(regexp_replace(name, '[ \t ]+', ' ', 'g'),
                                 '^[ \t ]+|[ \t ]+$', '', 'g')) AS folded
  FROM g),
c AS (SELECT folded, CAST(count(*) AS BIGINT) AS variants FROM f GROUP BY folded HAVING count(*) >= 2)
SELECT f.folded, name, iata_code, icao_code, load_date, variants FROM f JOIN c USING (folded)
"""


def _gold_rows_per_file(dataset: str) -> str:
    keys = _cols(KEYS[dataset])
    return f"""
WITH v AS (SELECT * FROM {_validated(dataset)} x),
files AS (SELECT file_name, min(load_date) AS load_date, min(arrived_at) AS arrived_at FROM v GROUP BY file_name),
first_seen AS (
  SELECT {keys}, min((arrived_at, file_name)) AS first_file FROM v WHERE rule IS NULL GROUP BY {keys}),
counts AS (
  SELECT file_name, CAST(count(*) AS BIGINT) AS input_rows,
         CAST(count(*) FILTER (WHERE rule IS NULL) AS BIGINT) AS silver_rows,
         CAST(count(*) FILTER (WHERE rule IS NOT NULL) AS BIGINT) AS reject_rows
  FROM v GROUP BY file_name)
SELECT '{dataset}' AS dataset, f.file_name, f.load_date, c.input_rows, c.silver_rows, c.reject_rows,
       CAST((SELECT count(*) FROM first_seen s WHERE s.first_file <= (f.arrived_at, f.file_name)) AS BIGINT)
         AS gold_rows
FROM files f JOIN counts c USING (file_name)
"""


LOAD_AUDIT = " UNION ALL ".join(f"({_gold_rows_per_file(d)})" for d in ("airline", "airport", "plane", "route"))

AIRLINE_GOLD_VERSIONS = f"""
WITH a AS ({_gold_rows_per_file("airline")}),
f AS (SELECT file_name, min(arrived_at) AS arrived_at FROM airline_feed GROUP BY file_name)
SELECT CAST(row_number() OVER (ORDER BY f.arrived_at, a.file_name) AS BIGINT) AS version,
       a.file_name, a.load_date, a.gold_rows AS rows,
       row_number() OVER (ORDER BY f.arrived_at DESC, a.file_name DESC) <= 7 AS readable
FROM a JOIN f USING (file_name)
"""


def empty_as_null(columns: list[str], numeric: tuple[str, ...] = ()) -> str:
    return ", ".join(c if c in numeric else f"NULLIF({c}, '') AS {c}" for c in columns)


REJECTS_CSV_ROUNDTRIP = f"""
SELECT {empty_as_null(AIRLINE_COLUMNS, ('airline_id',))}, file_name, reject_reason
FROM ({_rejects_reason("airline")}) r
"""

CARRIER_COUNTRY_VARIANTS = f"""
WITH g AS ({_gold("airline")}),
s AS (
  SELECT country, CAST(count(*) AS BIGINT) AS carriers,
         lower(regexp_replace(regexp_replace(country, '[ \t ]+', ' ', 'g'),
                              '^[ \t ]+|[ \t ]+$', '', 'g')) AS folded
  FROM g WHERE country IS NOT NULL GROUP BY country),
c AS (SELECT folded, CAST(count(*) AS BIGINT) AS spellings FROM s GROUP BY folded HAVING count(*) >= 2)
SELECT s.folded, country, carriers, spellings FROM s JOIN c USING (folded)
"""

ROUTE_HOT_KEYS = f"""
WITH v AS (SELECT * FROM {_validated("route")} x WHERE rule IS NULL),
k AS (SELECT load_date AS feed_day, airline, src_airport, dest_airport, CAST(count(*) AS BIGINT) AS rows
      FROM v GROUP BY ALL),
d AS (SELECT load_date AS feed_day, count(*) AS day_rows FROM v GROUP BY ALL)
SELECT feed_day, airline, src_airport, dest_airport, rows, rows / day_rows AS share
FROM k JOIN d USING (feed_day) WHERE rows / day_rows >= 0.01
"""


def _history(dataset: str) -> str:
    """Per (key, file): the file's offered row, the gold row before its merge, and the outcome."""
    keys, cols = KEYS[dataset], COLUMNS[dataset]
    others = [c for c in cols if c not in keys]
    payload_order = ", ".join(f"{c} ASC NULLS LAST" for c in cols)
    prev_fields = ", ".join(f"'{c}': {c}" for c in [*others, "load_date"])
    differs = " OR ".join(f"{c} IS DISTINCT FROM prev['{c}']" for c in others) or "false"
    return f"""
WITH v AS (SELECT * FROM {_validated(dataset)} x WHERE rule IS NULL),
offered AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY {_cols(keys)}, file_name ORDER BY {payload_order}) AS rn FROM v
  ) o WHERE rn = 1),
h AS (
  SELECT *, arg_max({{{prev_fields}}}, (load_date, arrived_at, file_name)) OVER (
      PARTITION BY {_cols(keys)} ORDER BY arrived_at, file_name
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev,
    count(*) OVER (PARTITION BY {_cols(keys)} ORDER BY arrived_at, file_name
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier
  FROM offered)
SELECT *, CASE WHEN earlier = 0 THEN 'inserted'
               WHEN load_date < prev['load_date'] THEN 'lost'
               WHEN {differs} THEN 'updated'
               WHEN load_date <> prev['load_date'] THEN 'restamped'
               ELSE 'unchanged' END AS outcome
FROM h
"""


def _files(dataset: str) -> str:
    return (f"SELECT file_name, min(feed_day) AS load_date, min(arrived_at) AS arrived_at "
            f"FROM {dataset}_feed GROUP BY file_name")


def _change_counts(dataset: str) -> str:
    return f"""
WITH h AS ({_history(dataset)}),
per_file AS (
  SELECT file_name, count(*) FILTER (WHERE outcome = 'inserted') AS inserted,
         count(*) FILTER (WHERE outcome = 'updated') AS updated,
         count(*) FILTER (WHERE outcome = 'restamped') AS restamped
  FROM h GROUP BY file_name),
f AS ({_files(dataset)}),
c AS (
  SELECT f.file_name, f.load_date, f.arrived_at,
         coalesce(p.inserted, 0) AS inserted, coalesce(p.updated, 0) AS updated,
         coalesce(p.restamped, 0) AS restamped
  FROM f LEFT JOIN per_file p USING (file_name))
SELECT '{dataset}' AS dataset, file_name, load_date,
       CAST(inserted AS BIGINT) AS inserted, CAST(updated AS BIGINT) AS updated,
       CAST(restamped AS BIGINT) AS restamped,
       CAST(sum(inserted) OVER (ORDER BY arrived_at, file_name ROWS UNBOUNDED PRECEDING)
            - inserted - updated - restamped AS BIGINT) AS unchanged
FROM c
"""


GOLD_CHANGE_COUNTS = " UNION ALL ".join(f"({_change_counts(d)})" for d in ("airline", "airport", "plane", "route"))


def _late_files(dataset: str) -> str:
    return f"""
WITH h AS ({_history(dataset)}),
f AS ({_files(dataset)}),
late AS (
  SELECT * FROM (
    SELECT *, max(load_date) OVER (ORDER BY arrived_at, file_name
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
    FROM f) x WHERE newest_before > load_date),
outcome AS (
  SELECT file_name, count(*) FILTER (WHERE outcome <> 'lost') AS won,
         count(*) FILTER (WHERE outcome = 'lost') AS lost FROM h GROUP BY file_name),
valid AS (SELECT file_name, count(*) AS valid_rows FROM {_validated(dataset)} x WHERE rule IS NULL GROUP BY file_name)
SELECT '{dataset}' AS dataset, l.file_name, l.load_date AS feed_day, l.arrived_at,
       CAST(coalesce(v.valid_rows, 0) AS BIGINT) AS valid_rows,
       CAST(coalesce(o.won, 0) AS BIGINT) AS won, CAST(coalesce(o.lost, 0) AS BIGINT) AS lost
FROM late l LEFT JOIN valid v USING (file_name) LEFT JOIN outcome o USING (file_name)
"""


LATE_FILE_IMPACT = " UNION ALL ".join(f"({_late_files(d)})" for d in ("airline", "airport", "plane", "route"))

AIRLINE_LAST_CHANGED = f"""
WITH h AS ({_history("airline")})
SELECT airline_id, max(load_date) AS last_seen,
       arg_max(load_date, (arrived_at, file_name)) FILTER (WHERE outcome IN ('inserted', 'updated')) AS changed_on,
       CAST(count(*) FILTER (WHERE outcome IN ('inserted', 'updated')) AS BIGINT) AS versions
FROM h GROUP BY airline_id
"""


# Raw CSV lines: one field is a quoted run with doubled quotes inside, or text without commas or quotes.
_RAW_FIELD = '"(?:[^"]|"")*"|[^,"]*'
_RAW_NUMERIC = {"BIGINT": "-?[0-9]+", "INT": "-?[0-9]+", "DOUBLE": r"-?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"}
_RAW_TYPES = {
    "airline": [("airline_id", "BIGINT")] + [(c, "STRING") for c in AIRLINE_COLUMNS[1:]],
    "airport": [("airport_id", "BIGINT"), ("name", "STRING"), ("city", "STRING"), ("country", "STRING"),
                ("iata", "STRING"), ("icao", "STRING"), ("latitude", "DOUBLE"), ("longitude", "DOUBLE"),
                ("altitude", "INT"), ("timezone", "STRING"), ("dst", "STRING"), ("tz_database", "STRING"),
                ("type", "STRING"), ("source", "STRING")],
}


def _raw_text(tok: str) -> str:
    return (f"NULLIF(CASE WHEN starts_with({tok}, '\"') "
            f"THEN replace(substr({tok}, 2, length({tok}) - 2), '\"\"', '\"') ELSE {tok} END, '')")


def _raw_number_text(tok: str) -> str:
    return f"CASE WHEN {tok} = chr(92) || 'N' THEN NULL ELSE {_raw_text(tok)} END"


def _raw_parsed(dataset: str) -> str:
    """Every raw line of a dataset with its problem and, when well formed, its typed fields."""
    types = _RAW_TYPES[dataset]
    width = len(types)
    numeric_checks = " OR ".join(
        f"({_raw_number_text(f't[{i + 1}]')} IS NOT NULL AND NOT regexp_full_match({_raw_number_text(f't[{i + 1}]')}, "
        f"'{_RAW_NUMERIC[dtype]}'))"
        for i, (name, dtype) in enumerate(types) if i > 0 and dtype in _RAW_NUMERIC) or "false"
    fields = ", ".join(
        (f"TRY_CAST({_raw_number_text(f't[{i + 1}]')} AS {dtype}) AS {name}" if dtype in _RAW_NUMERIC
         else f"{_raw_text(f't[{i + 1}]')} AS {name}")
        for i, (name, dtype) in enumerate(types))
    return f"""
WITH b AS (
  SELECT dataset, file_name, line_no, line, regexp_replace(line, chr(13) || '$', '') AS body
  FROM feed_lines WHERE dataset = '{dataset}'),
s AS (
  SELECT *, regexp_extract_all(',' || body, ',({_RAW_FIELD})', 1) AS t,
         regexp_full_match(',' || body, '(?:,(?:{_RAW_FIELD}))+') AS delimited
  FROM b),
j AS (
  SELECT *, CASE WHEN body = '' THEN 'blank'
                 WHEN NOT delimited OR len(t) <> {width} THEN 'field_count'
                 WHEN NOT regexp_full_match(t[1], '-?[0-9]+') THEN 'bad_id'
                 WHEN {numeric_checks} THEN 'bad_number' END AS problem
  FROM s)
SELECT dataset, file_name, line_no, line, problem, {fields} FROM j
"""


AIRPORT_LINES_PARSE = f"""
SELECT {_cols(AIRPORT_COLUMNS)}, file_name, line_no FROM ({_raw_parsed("airport")}) p WHERE problem IS NULL
"""

MALFORMED_LINE_QUARANTINE = " UNION ALL ".join(
    f"SELECT dataset, file_name, line_no, line, problem FROM ({_raw_parsed(d)}) p WHERE problem IS NOT NULL"
    for d in ("airline", "airport"))


def _raw_gold(dataset: str) -> str:
    cols = COLUMNS[dataset]
    validated = _fragment(f"{dataset}_validated")
    source = (f"(SELECT {_cols(cols)}, strptime(regexp_extract(file_name, '{dataset}_([0-9]{{8}})', 1), "
              f"'%Y%m%d')::DATE AS feed_day, file_name, NULL::TIMESTAMPTZ AS arrived_at "
              f"FROM ({_raw_parsed(dataset)}) p WHERE problem IS NULL)")
    payload = ", ".join(f"{c} ASC NULLS LAST" for c in cols)
    return f"""
SELECT {_cols(cols)}, load_date FROM (
  SELECT *, row_number() OVER (PARTITION BY {_cols(KEYS[dataset])}
                               ORDER BY load_date DESC, file_name DESC, {payload}) AS rn
  FROM ({validated.replace(f"FROM {dataset}_feed", f"FROM {source} raw")}) v
  WHERE rule IS NULL
) ranked WHERE rn = 1
"""


AIRLINE_RAW_GOLD = _raw_gold("airline")
AIRPORT_RAW_GOLD = _raw_gold("airport")


SPEC_DRIVEN_LOAD = " UNION ALL ".join(f"""
SELECT '{d}' AS dataset, CAST(count(DISTINCT file_name) AS BIGINT) AS files,
       CAST(count(*) AS BIGINT) AS input_rows,
       CAST(count(*) FILTER (WHERE rule IS NULL) AS BIGINT) AS silver_rows,
       CAST(count(*) FILTER (WHERE rule IS NOT NULL) AS BIGINT) AS reject_rows,
       CAST((SELECT count(*) FROM ({_gold(d)}) g) AS BIGINT) AS gold_rows,
       CAST(1 AS BIGINT) AS gold_version
FROM {_validated(d)} v""" for d in ("airline", "airport", "plane", "route"))

AIRLINE_HISTORY = f"""
WITH states AS (
  SELECT * FROM (
    SELECT {_cols(AIRLINE_COLUMNS)}, load_date,
           row_number() OVER (PARTITION BY airline_id, load_date ORDER BY {_version_order("airline")}) AS rn
    FROM {_validated("airline")} v WHERE rule IS NULL) r WHERE rn = 1),
starts AS (
  SELECT * FROM (
    SELECT *, lag(({_cols(AIRLINE_COLUMNS)})) OVER (PARTITION BY airline_id ORDER BY load_date) AS previous FROM states) s
  WHERE previous IS DISTINCT FROM ({_cols(AIRLINE_COLUMNS)})),
periods AS (SELECT *, lead(load_date) OVER (PARTITION BY airline_id ORDER BY load_date) AS following FROM starts)
SELECT {_cols(AIRLINE_COLUMNS)}, load_date AS valid_from, CAST(following - INTERVAL 1 DAY AS DATE) AS valid_to,
       following IS NULL AS is_current
FROM periods
"""

ROUTE_DIRECTORY = f"""
WITH r AS ({ROUTE_GOLD}), c AS ({AIRLINE_GOLD}), a AS ({AIRPORT_GOLD})
SELECT r.airline, r.src_airport, r.dest_airport, c.name AS carrier_name, c.country AS carrier_country,
       s.name AS src_name, s.city AS src_city, s.country AS src_country,
       d.name AS dest_name, d.city AS dest_city, d.country AS dest_country, r.equipment, r.load_date
FROM r LEFT JOIN c ON CAST(c.airline_id AS VARCHAR) = r.airline_id
       LEFT JOIN a s ON CAST(s.airport_id AS VARCHAR) = r.src_airport_id
       LEFT JOIN a d ON CAST(d.airport_id AS VARCHAR) = r.dest_airport_id
"""

AIRPORT_HOPS = f"""
WITH RECURSIVE flights AS (SELECT DISTINCT src_airport AS s, dest_airport AS d FROM ({ROUTE_GOLD}) g),
origin AS (SELECT s FROM flights GROUP BY s ORDER BY count(*) DESC, s LIMIT 1),
size AS (SELECT count(DISTINCT s) AS n FROM flights),
walk AS (
  SELECT s AS airport, 0 AS flights FROM origin
  UNION
  SELECT f.d, w.flights + 1 FROM walk w JOIN flights f ON f.s = w.airport WHERE w.flights < (SELECT least(n, 12) FROM size))
SELECT airport, CAST(min(flights) AS INTEGER) AS flights FROM walk GROUP BY airport
"""

AIRCRAFT_USAGE = f"""
WITH r AS ({ROUTE_GOLD}), p AS ({PLANE_GOLD}),
listed AS (SELECT DISTINCT airline, src_airport, dest_airport, unnest(string_split(equipment, ' ')) AS code FROM r)
SELECT code, CAST(count(*) AS BIGINT) AS routes, CAST(count(DISTINCT airline) AS BIGINT) AS carriers,
       coalesce((SELECT list(name ORDER BY name) FROM p WHERE iata_code = code), []) AS names
FROM listed WHERE code NOT IN ('', '\\N') GROUP BY code
"""

_KNOWN = "({0}.latitude BETWEEN -90 AND 90 AND {0}.longitude BETWEEN -180 AND 180)"
_KM = """2 * 6371 * asin(sqrt(least(1, pow(sin(radians({0}.latitude - {1}.latitude) / 2), 2)
  + cos(radians({0}.latitude)) * cos(radians({1}.latitude)) * pow(sin(radians({0}.longitude - {1}.longitude) / 2), 2))))"""

CARRIER_NETWORK = f"""
WITH r AS ({ROUTE_GOLD}), c AS ({AIRLINE_GOLD}), a AS ({AIRPORT_GOLD}),
j AS (SELECT c.airline_id, c.name, c.country, s.airport_id AS s_id, d.airport_id AS d_id, s.country AS s_c, d.country AS d_c,
             CASE WHEN {_KNOWN.format("s")} AND {_KNOWN.format("d")} THEN {_KM.format("s", "d")} END AS km
      FROM r LEFT JOIN c ON CAST(c.airline_id AS VARCHAR) = r.airline_id
             LEFT JOIN a s ON CAST(s.airport_id AS VARCHAR) = r.src_airport_id
             LEFT JOIN a d ON CAST(d.airport_id AS VARCHAR) = r.dest_airport_id),
e AS (SELECT airline_id, s_id AS id, s_c AS country FROM j UNION ALL SELECT airline_id, d_id, d_c FROM j),
n AS (SELECT airline_id, count(DISTINCT id) AS airports, count(DISTINCT country) AS countries FROM e GROUP BY airline_id)
SELECT j.airline_id, j.name, j.country, CAST(count(*) AS BIGINT) AS routes, CAST(any_value(n.airports) AS BIGINT) AS airports,
       CAST(any_value(n.countries) AS BIGINT) AS countries, CAST(count(km) AS BIGINT) AS measured,
       sum(km) AS total_km, max(km) AS longest_km
FROM j JOIN n ON n.airline_id IS NOT DISTINCT FROM j.airline_id GROUP BY j.airline_id, j.name, j.country
"""

AIRPORT_NEIGHBOURS = f"""
WITH a AS (SELECT * FROM ({AIRPORT_GOLD}) g WHERE {_KNOWN.format("g")}),
pairs AS (SELECT a.airport_id, b.airport_id AS neighbour_id, round({_KM.format("a", "b")}, 3) AS km
          FROM a JOIN a b ON a.airport_id <> b.airport_id)
SELECT airport_id, CAST(rank AS INTEGER) AS rank, neighbour_id, km FROM (
  SELECT *, row_number() OVER (PARTITION BY airport_id ORDER BY km, neighbour_id) AS rank FROM pairs) p WHERE rank <= 3
"""

PLANE_GOLD_VERSIONS = f"""
SELECT CAST(row_number() OVER (ORDER BY arrived_at, file_name) AS BIGINT) AS version, g.file_name, g.load_date,
       inserted + updated + restamped + unchanged AS rows, inserted, updated, restamped, unchanged
FROM ({GOLD_CHANGE_COUNTS}) g JOIN (SELECT file_name, min(arrived_at) AS arrived_at FROM plane_feed GROUP BY file_name) f
  USING (file_name)
WHERE dataset = 'plane'
"""

ROUTE_REJECTS_REPAIR = """
WITH valid AS (
  SELECT * FROM route_feed WHERE airline IS NOT NULL AND src_airport IS NOT NULL AND dest_airport IS NOT NULL
), carriers AS (
  SELECT airline_id AS id, min(airline) AS code FROM valid WHERE airline_id <> '\\N'
  GROUP BY airline_id HAVING count(DISTINCT airline) = 1
), airports AS (
  SELECT id, min(code) AS code FROM (
    SELECT src_airport_id AS id, src_airport AS code FROM valid
    UNION ALL SELECT dest_airport_id, dest_airport FROM valid) ends
  WHERE id <> '\\N' GROUP BY id HAVING count(DISTINCT code) = 1
), filled AS (
  SELECT coalesce(r.airline, c.code) AS airline, r.airline_id, coalesce(r.src_airport, s.code) AS src_airport,
         r.src_airport_id, coalesce(r.dest_airport, d.code) AS dest_airport, r.dest_airport_id,
         r.codeshare, r.stops, r.equipment, r.file_name
  FROM route_feed r LEFT JOIN carriers c ON c.id = r.airline_id
  LEFT JOIN airports s ON s.id = r.src_airport_id LEFT JOIN airports d ON d.id = r.dest_airport_id
  WHERE r.airline IS NULL OR r.src_airport IS NULL OR r.dest_airport IS NULL
)
SELECT *, airline IS NOT NULL AND src_airport IS NOT NULL AND dest_airport IS NOT NULL AS repaired FROM filled
"""
