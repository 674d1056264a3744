"""Gold stored in key parts: small files rewrite little, and the result equals one whole table."""
import datetime as dt
from random import Random

from pyspark.sql import functions as F

from aerodim.plans.datasets import PLANE
from aerodim.plans.layers import Layers
from aerodim.plans.load import IncrementalLoad, feed_batch

SCHEMA = "name string, iata_code string, icao_code string, feed_day date, file_name string, arrived_at timestamp"


def test_merges_rewrite_only_touched_parts(spark, scratch):
    pick = Random(8)
    sizes = [1500, 1, 0, 40, 1]
    rows = [(f"type {pick.randint(0, 2000)}" if n else None, str(pick.randint(0, 3)), "x", dt.date(2024, 1, f + 1), f"f{f}",
             dt.datetime(2024, 1, f + 1)) for f, n in enumerate(sizes) for _ in range(n or 3)]
    batch = feed_batch(spark.createDataFrame(rows, SCHEMA), PLANE)
    parted = IncrementalLoad(spark, PLANE, f"{scratch}/parts", parts=32)
    reports = parted.run(batch)
    whole = IncrementalLoad(spark, PLANE, f"{scratch}/whole")
    plain = whole.run(batch)
    for a, b in zip(reports, plain):
        assert (a.gold_rows, a.inserted, a.updated, a.restamped) == (b.gold_rows, b.inserted, b.updated, b.restamped)
    names = [{r[0] for r in rows if r[4] == f"f{f}" and r[0]} for f in range(len(sizes))]
    assert [r.keys for r in reports] == list(map(len, names))
    assert reports[0].rewritten_rows == reports[0].gold_rows and reports[2].rewritten_rows == 0
    assert all(r.inserted + r.updated + r.restamped <= r.rewritten_rows <= r.gold_rows / 10 for r in (reports[1], reports[4]))
    gold = Layers(spark, f"{scratch}/parts", PLANE.name).gold
    assert sorted(gold.read().collect()) == sorted(whole.layers.gold.read().select(gold.read().columns).collect())
    first = gold.read(1).count()
    assert len(parted.layers.gold.free(keep=2)) == 3  # parts that newer versions share stay
    again = Layers(spark, f"{scratch}/parts", PLANE.name).gold
    assert again.read().count() == reports[-1].gold_rows and again.read(4).count() == reports[3].gold_rows and first > 0
    assert again.read().where(F.col("name").isNull()).count() == 0
