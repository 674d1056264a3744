"""Reports on the route network, from the final gold of the four dimensions.

Every function takes ``(spark, tables_dir)`` and returns a DataFrame.  Gold is the
state after loading every delivered file, computed in one pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerodim.functions.geo import distance_km, is_position
from aerodim.operators.history import validity_periods
from aerodim.operators.latest import LOAD_DATE
from aerodim.operators.lookup import look_up
from aerodim.operators.nearest import nearest_neighbours
from aerodim.operators.quality import valid_rows
from aerodim.operators.reach import fewest_steps
from aerodim.plans.datasets import AIRLINE, AIRPORT, PLANE, ROUTE
from aerodim.plans.feeds import load_batch, tagged_batch
from aerodim.plans.reports import final_gold
from aerodim.spec import DatasetSpec

NO_CODE = "\\N"


def gold_table(spark: SparkSession, tables_dir: str, spec: DatasetSpec) -> DataFrame:
    """A dimension's current rows: declared columns and load_date."""
    return final_gold(load_batch(spark, tables_dir, spec), spec).select(*spec.column_names, LOAD_DATE)


def plain_id(text: Column) -> Column:
    """The number that ``text`` writes in plain digits; NULL for anything else, such as ``007`` or ``7.0``."""
    return F.when(text.rlike(r"\A(0|[1-9][0-9]*)\z"), text.try_cast("bigint"))


def airline_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every state of every carrier with the days on which it held."""
    return validity_periods(valid_rows(tagged_batch(spark, tables_dir, AIRLINE)), AIRLINE.key, AIRLINE.column_names)


def _with_references(spark: SparkSession, tables_dir: str, carrier: dict[str, str], airport: dict[str, str],
                     keep: Sequence[str] = ()) -> DataFrame:
    """Route gold with columns of the carrier and of both airports that its ids name, NULL where they name none.

    ``carrier`` maps new column names to carrier columns; ``airport`` does the same, and
    its names are prefixed with ``src_`` and ``dest_``.  Of the route's own columns only
    those in ``keep`` go along; a number made of its key deals routes evenly in the lookups.
    """
    ids = {"_carrier": "airline_id", "_src": "src_airport_id", "_dest": "dest_airport_id"}
    routes = gold_table(spark, tables_dir, ROUTE).select(
        F.xxhash64(*ROUTE.key).alias("_route"), *[plain_id(F.col(c)).alias(name) for name, c in ids.items()], *keep)
    carriers, airports = (gold_table(spark, tables_dir, spec) for spec in (AIRLINE, AIRPORT))
    routes = look_up(routes, carriers.select(
        F.col("airline_id").alias("_carrier"), *[F.col(c).alias(name) for name, c in carrier.items()]), ["_carrier"]).drop("_carrier")
    for end in ("src", "dest"):
        routes = look_up(routes, airports.select(
            F.col("airport_id").alias(f"_{end}"), *[F.col(c).alias(f"{end}_{name}") for name, c in airport.items()]),
            [f"_{end}"]).drop(f"_{end}")
    return routes


def route_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every gold route with the names of its carrier and airports; routes with unknown references stay."""
    routes = _with_references(spark, tables_dir, {"carrier_name": "name", "carrier_country": "country"},
                              {"name": "name", "city": "city", "country": "country"}, [*ROUTE.key, "equipment", LOAD_DATE])
    return routes.select(*ROUTE.key, "carrier_name", "carrier_country", *[f"{end}_{c}" for end in ("src", "dest")
                                                                          for c in ("name", "city", "country")],
                         "equipment", LOAD_DATE)


def airport_hops(spark: SparkSession, tables_dir: str, origin: str | None = None) -> DataFrame:
    """The fewest flights from ``origin`` to every airport that the network reaches.

    Without an origin it is the airport with the most different destinations, of
    several the first by code.
    """
    flights = (gold_table(spark, tables_dir, ROUTE)
               .select(F.col("src_airport").alias("source"), F.col("dest_airport").alias("target")).distinct())
    if origin is None:
        busiest = flights.groupBy("source").count().orderBy(F.desc("count"), "source").first()
        if busiest is None:
            return spark.createDataFrame([], "airport string, flights int")
        origin = busiest["source"]
    return fewest_steps(flights, origin).select(F.col("node").alias("airport"), F.col("steps").alias("flights"))


def aircraft_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per aircraft code that routes list: how many routes and carriers use it, and the names it stands for.

    Routes are counted per code and carrier first, so that a code on most routes is
    many small groups, not one large one.
    """
    codes = F.filter(F.array_distinct(F.split("equipment", " ")), lambda c: ~c.isin("", NO_CODE))
    per_carrier = (gold_table(spark, tables_dir, ROUTE).select("airline", F.explode(codes).alias("code"))
                   .groupBy("code", "airline").agg(F.count("*").alias("routes")))
    used = per_carrier.groupBy("code").agg(F.sum("routes").alias("routes"), F.count("*").alias("carriers"))
    names = gold_table(spark, tables_dir, PLANE).groupBy(F.col("iata_code").alias("code")).agg(
        F.sort_array(F.collect_list("name")).alias("names"))
    return used.join(names, "code", "left").withColumn("names", F.coalesce("names", F.array().cast("array<string>")))


def carrier_network(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per carrier: routes, different airports and countries served, and distances flown.

    Routes that name no known carrier share one row.  Distances count routes whose two
    airports have known positions.
    """
    carrier = ["carrier_id", "carrier_name", "carrier_country"]
    routes = _with_references(spark, tables_dir, {"carrier_id": "airline_id", "carrier_name": "name", "carrier_country": "country"},
                              {"id": "airport_id", "country": "country", "latitude": "latitude", "longitude": "longitude"})
    here, there = ([F.col(f"{end}_{c}") for c in ("latitude", "longitude")] for end in ("src", "dest"))
    known = is_position(*here) & is_position(*there)
    flown = routes.groupBy(*carrier).agg(F.count("*").alias("routes"), *[
        f(F.when(known, distance_km(*here, *there))).alias(name)
        for f, name in ((F.count, "measured"), (F.sum, "total_km"), (F.max, "longest_km"))])
    ends = routes.select("carrier_id", F.explode(F.array(*[
        F.struct(F.col(f"{end}_id").alias("id"), F.col(f"{end}_country").alias("country")) for end in ("src", "dest")])).alias("x"))
    # First per carrier and airport, then per carrier and country, so that a large carrier is many small groups.
    countries = (ends.where(F.col("x.id").isNotNull()).distinct().groupBy("carrier_id", "x.country").agg(F.count("*").alias("n"))
                 .groupBy("carrier_id").agg(F.sum("n").alias("airports"), F.count("country").alias("countries"))
                 .withColumnRenamed("carrier_id", "_served"))
    return (flown.join(countries, F.col("carrier_id").eqNullSafe(F.col("_served")), "left")
            .na.fill(0, ["airports", "countries"])
            .select(F.col("carrier_id").alias("airline_id"), F.col("carrier_name").alias("name"),
                    F.col("carrier_country").alias("country"), "routes", "airports", "countries", "measured",
                    "total_km", "longest_km"))


def airport_neighbours(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` nearest other airports of every airport with a known position."""
    airports = gold_table(spark, tables_dir, AIRPORT).where(is_position(F.col("latitude"), F.col("longitude")))
    near = nearest_neighbours(airports.select(F.col("airport_id").alias("id"), "latitude", "longitude"), k)
    return near.withColumnRenamed("id", "airport_id")
