"""The four aviation reference datasets: carriers, airports, aircraft types, routes."""

from __future__ import annotations

from aerodim.spec import DatasetSpec, Transform

# Daylight-saving region codes and the region names they stand for.
DST_REGIONS = (
    ("E", "Europe"),
    ("A", "US/Canada"),
    ("S", "South America"),
    ("O", "Australia"),
    ("Z", "New Zealand"),
)
DST_UNKNOWN = "Unknown"

# Time zone names that count as missing (NULL or the text \N) and their default.
TZ_MISSING_TOKENS = (None, "\\N")
TZ_DEFAULT = "IST"

AIRLINE = DatasetSpec(
    name="airline",
    columns=(
        ("airline_id", "BIGINT"),
        ("name", "STRING"),
        ("alias", "STRING"),
        ("iata", "STRING"),
        ("icao", "STRING"),
        ("callsign", "STRING"),
        ("country", "STRING"),
        ("active", "STRING"),
    ),
    key=("airline_id",),
    id_column="airline_id",
    required=("name", "iata", "country"),
    header=False,
    transforms=(Transform(kind="initials", target="alias", source="name"),),
)

AIRPORT = DatasetSpec(
    name="airport",
    columns=(
        ("airport_id", "BIGINT"),
        ("name", "STRING"),
        ("city", "STRING"),
        ("country", "STRING"),
        ("iata", "STRING"),
        ("icao", "STRING"),
        ("latitude", "DOUBLE"),
        ("longitude", "DOUBLE"),
        ("altitude", "INT"),
        ("timezone", "STRING"),
        ("dst", "STRING"),
        ("tz_database", "STRING"),
        ("type", "STRING"),
        ("source", "STRING"),
    ),
    key=("airport_id",),
    id_column="airport_id",
    required=("name", "city", "country"),
    header=False,
    transforms=(
        Transform(kind="decode", target="dst", mapping=DST_REGIONS, default=DST_UNKNOWN),
        Transform(kind="fill_missing", target="tz_database", tokens=TZ_MISSING_TOKENS, default=TZ_DEFAULT),
    ),
)

PLANE = DatasetSpec(
    name="plane",
    columns=(
        ("name", "STRING"),
        ("iata_code", "STRING"),
        ("icao_code", "STRING"),
    ),
    key=("name",),
    required=("name", "iata_code", "icao_code"),
    header=True,
    header_names=(("Name", "name"), ("IATA Code", "iata_code"), ("ICAO Code", "icao_code")),
    pass_through=True,
)

ROUTE = DatasetSpec(
    name="route",
    columns=(
        ("airline", "STRING"),
        ("airline_id", "STRING"),
        ("src_airport", "STRING"),
        ("src_airport_id", "STRING"),
        ("dest_airport", "STRING"),
        ("dest_airport_id", "STRING"),
        ("codeshare", "STRING"),
        ("stops", "INT"),
        ("equipment", "STRING"),
    ),
    key=("airline", "src_airport", "dest_airport"),
    required=("airline", "src_airport", "dest_airport"),
    header=True,
    pass_through=True,
)

DATASETS = {spec.name: spec for spec in (AIRLINE, AIRPORT, PLANE, ROUTE)}


def dataset(name: str) -> DatasetSpec:
    """The spec registered under ``name``; an unknown name is an error."""
    try:
        return DATASETS[name]
    except KeyError:
        raise ValueError(f"unknown dataset {name!r}; expected one of {sorted(DATASETS)}") from None
