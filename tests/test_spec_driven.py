import json

import duckdb
import pytest

from aerodim.plans import reference_sql as R
from aerodim.plans.jobs import SPEC_CONFIGS, spec_driven_load
from aerodim.spec import DatasetSpec


def test_specs_survive_a_json_round_trip():
    for conf in SPEC_CONFIGS:
        spec = DatasetSpec.from_dict(json.loads(json.dumps(conf)))
        assert spec == DatasetSpec.from_dict(conf)


def test_spec_rejects_unknown_columns_and_transforms():
    base = {"name": "x", "header": True, "key": ["a"], "columns": {"a": "STRING"}, "required": ["a"]}
    with pytest.raises(ValueError):
        DatasetSpec.from_dict({**base, "key": ["b"]})
    with pytest.raises(ValueError):
        DatasetSpec.from_dict({**base, "transforms": [{"kind": "upper", "target": "a"}]})


def test_spec_driven_load_counts(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    con = duckdb.connect()
    for t in ("airline_feed", "airport_feed", "plane_feed", "route_feed"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables}/{t}.parquet')")
    gold_sql = {"airline": R.AIRLINE_GOLD, "airport": R.AIRPORT_GOLD, "plane": R.PLANE_GOLD, "route": R.ROUTE_GOLD}
    for r in spec_driven_load(spark, tables).collect():
        feed_rows, files = con.execute(
            f"SELECT count(*), count(DISTINCT file_name) FROM {r.dataset}_feed").fetchone()
        assert (r.input_rows, r.files) == (feed_rows, files)
        assert r.silver_rows + r.reject_rows == r.input_rows
        assert r.gold_rows == con.execute(f"SELECT count(*) FROM ({gold_sql[r.dataset]})").fetchone()[0]
        assert r.gold_version == 1
