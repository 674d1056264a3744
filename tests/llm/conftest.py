import pytest
from pyspark.sql import functions as F


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up documents: null, empty and blank texts, copies, a long text, and clashing column names."""
    base = " ".join(f"word{i % 97}x{i}" for i in range(120))
    texts = [None, "", "  \n\t ", "one two", "One TWO", base, base, base + " tail", base.upper(), "other " * 80,
             " ".join(f"w{i}" for i in range(30_000)), " ".join(f"w{i}" for i in range(29_000))]
    rows = [(i + 1, t, "src", len(t or "")) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long")
    return df.withColumn("id", F.lit("x")).withColumn("words", F.lit(1)).withColumn("key", F.lit(None).cast("int"))


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.limit(0)
