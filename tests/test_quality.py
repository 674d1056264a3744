import datetime as dt

from pyspark.sql import functions as F

from aerodim.operators.latest import LOAD_DATE, SOURCE_ARRIVED_AT, SOURCE_FILE
from aerodim.operators.quality import REJECT_RULE, rejected_rows, tag_rejects, valid_rows
from aerodim.plans.datasets import AIRLINE, AIRPORT, PLANE
from plans_util import plan_text

DAY = dt.date(2024, 1, 1)
AT = dt.datetime(2024, 1, 1, 3, tzinfo=dt.timezone.utc)


def _batch(spark, spec, rows):
    df = spark.createDataFrame(rows, spec.schema())
    return df.select("*", F.lit(DAY).alias(LOAD_DATE), F.lit(AT).alias(SOURCE_ARRIVED_AT),
                     F.lit("f1.csv").alias(SOURCE_FILE))


def test_airline_routing_and_alias(spark):
    # Carrier rows made up for the test.
    rows = [
        (1, "Blue Sky Air", "old", "BS", None, None, "X", "Y"),
        (0, " two  gaps ", "old", "TG", None, None, "X", "Y"),
        (3, "Élan Øst", "old", "\\N", None, None, "X", "Y"),
        (4, "No Code", "old", None, None, None, "X", "Y"),
        (5, None, "old", "NN", None, None, "X", "Y"),
        (-1, "Minus One", "old", None, None, None, "X", "Y"),
        (None, "No Id", "old", "NI", None, None, "X", "Y"),
    ]
    tagged = tag_rejects(_batch(spark, AIRLINE, rows), AIRLINE)
    out = {r.name: (r.alias, r[REJECT_RULE]) for r in tagged.collect()}
    assert out["Blue Sky Air"] == ("BSA", None)
    assert out[" two  gaps "] == ("tg", None)
    assert out["Élan Øst"] == ("ÉØ", None)
    assert out["No Code"] == ("NC", "missing_iata")
    assert out[None] == (None, "missing_name")
    assert out["Minus One"] == ("old", "negative_id")
    assert out["No Id"] == ("old", "null_id")


def test_every_row_lands_in_exactly_one_output(spark):
    rows = [(i if i % 5 else None, None if i % 7 == 0 else f"n{i}", f"c{i}", "US" if i % 3 else None,
             None, None, None, None, None, None, "E" if i % 2 else "x", None, None, None)
            for i in range(-10, 40)]
    tagged = tag_rejects(_batch(spark, AIRPORT, rows), AIRPORT)
    good, bad = valid_rows(tagged).count(), rejected_rows(tagged).count()
    assert good + bad == len(rows)
    decoded = {r.dst for r in valid_rows(tagged).collect()}
    assert decoded <= {"Europe", "Unknown"}


def test_plane_only_null_is_missing(spark):
    rows = [("A", "\\N", ""), ("B", " ", "x"), (None, "1", "2"), ("C", None, None)]
    tagged = tag_rejects(_batch(spark, PLANE, rows), PLANE)
    rules = {r.name: r[REJECT_RULE] for r in tagged.collect()}
    assert rules == {"A": None, "B": None, None: "missing_name", "C": "missing_iata_code"}


def test_validation_has_no_shuffle_and_no_python(spark):
    tagged = tag_rejects(_batch(spark, AIRLINE, [(1, "a", None, "b", None, None, "c", "Y")]), AIRLINE)
    plan = plan_text(spark, tagged)
    assert "Exchange" not in plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan
