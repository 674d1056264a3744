from pyspark.sql import functions as F

from aerodim.functions.text import decode, fill_missing, fold_name, initials
from aerodim.plans.datasets import DST_REGIONS, DST_UNKNOWN


def _one_col(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_initials_keeps_case_punctuation_and_null(spark):
    names = ["Blue Sky Air", " two  gaps ", "air-one (x) 9", "Élan Øst", None, "", "   ", "a\tb c"]
    assert _one_col(spark, names, initials) == ["BSA", "tg", "a(9", "ÉØ", None, "", "", "ac"]


def test_initials_non_bmp_character_counts_as_one(spark):
    assert _one_col(spark, ["\U0001F600bc de"], initials) == ["\U0001F600d"]


def test_decode_is_exact_and_defaults(spark):
    codes = ["E", "A", "S", "O", "Z", "U", "e", "\\N", "Europe", None, " E"]
    out = _one_col(spark, codes, lambda c: decode(c, dict(DST_REGIONS), DST_UNKNOWN))
    assert out == ["Europe", "US/Canada", "South America", "Australia", "New Zealand",
                   "Unknown", "Unknown", "Unknown", "Unknown", "Unknown", "Unknown"]


def test_fill_missing_only_null_and_token(spark):
    out = _one_col(spark, [None, "\\N", "Europe/Oslo", " ", ""], lambda c: fill_missing(c, (None, "\\N"), "IST"))
    assert out == ["IST", "IST", "Europe/Oslo", " ", ""]


def test_fold_name(spark):
    out = _one_col(spark, ["  Boeing  737 ", "boeing 737", "BOEING\t737", None], fold_name)
    assert out == ["boeing 737", "boeing 737", "boeing 737", None]
