import uuid


def plan_text(spark, df) -> str:
    """The formatted physical plan of ``df``, through SQL EXPLAIN."""
    view = f"plan_{uuid.uuid4().hex[:8]}"
    df.createOrReplaceTempView(view)
    try:
        return spark.sql(f"EXPLAIN FORMATTED SELECT * FROM {view}").first()[0]
    finally:
        spark.catalog.dropTempView(view)
