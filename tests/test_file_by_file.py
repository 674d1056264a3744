"""All four dimensions loaded file by file once: gold, per-file counts and the clean-up of old versions."""
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest

from aerodim.plans import jobs, reference_sql as R
from aerodim.plans.datasets import DATASETS
from aerodim.plans.layers import Layers
from aerodim.session import workspace
from aerodim.sources.files import list_files, remove_folder
from tests.test_reference_sql import _duck, _norm

GOLD = {"airline": R.AIRLINE_GOLD, "airport": R.AIRPORT_GOLD, "plane": R.PLANE_GOLD, "route": R.ROUTE_GOLD}


@pytest.fixture(scope="module")
def loads(spark, data_dir):
    root = workspace(spark, "file_by_file")
    with ThreadPoolExecutor(4) as pool:
        done = pool.map(lambda s: jobs.run_load(spark, f"{data_dir}/sf0.001", s, root, fresh=True), DATASETS.values())
        return root, dict(zip(DATASETS, done))


@pytest.mark.parametrize("name", GOLD)
def test_gold_of_each_dataset(loads, data_dir, name):
    gold = jobs.current_gold(loads[1][name][0], DATASETS[name])
    want = _duck(f"{data_dir}/sf0.001").execute(GOLD[name]).fetchall()
    assert Counter(tuple(map(_norm, r)) for r in gold.collect()) == Counter(tuple(map(_norm, r)) for r in want)


def test_counts_of_every_file(loads, data_dir):
    rows = [r for _, reports in loads[1].values() for r in jobs.audit_rows(reports)]
    assert Counter(rows) == Counter(_duck(f"{data_dir}/sf0.001").execute(R.LOAD_AUDIT).fetchall())


def test_freeing_keeps_the_newest_versions(spark, loads):
    root, done = loads
    gold = done["route"][0].gold
    published, rows = len(gold.versions()), gold.read().count()
    silver = len(list_files(spark, f"{root}/route/silver/*/*/*"))
    assert len(gold.free(keep=3)) == published - 3 and gold.free(keep=3) == set()
    kept = {v.data for v in gold.versions()[-3:]}
    assert {f.path.split("/data/")[1].split("/")[0] for f in list_files(spark, f"{root}/route/gold/data/*")} == kept
    assert gold.read().count() == rows and gold.read(published - 2) is not None
    with pytest.raises(ValueError, match="pruned"):
        gold.read(published - 3)
    assert len(gold.free()) == 2 and gold.read().count() == rows
    again = Layers(spark, root, "route").gold  # another reader sees the same
    assert again.freed() == set(range(1, published)) and again.read().count() == rows
    assert len(list_files(spark, f"{root}/route/silver/*/*/*")) == silver


def test_folders_of_others_are_never_removed(spark, loads):
    with pytest.raises(ValueError, match="not written"):
        remove_folder(spark, f"{loads[0]}/route/silver")
