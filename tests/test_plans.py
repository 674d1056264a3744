"""Physical plans of the reports: JVM-side only, filters pushed to the scan, top-1 before the shuffle."""
import pytest

from aerodim.plans import jobs, reports
from aerodim.plans.datasets import ROUTE
from plans_util import plan_text

REPORTS = [
    reports.airline_silver, reports.airport_rejects, reports.plane_rejects, reports.route_silver,
    reports.reject_reason_counts, reports.gold_staleness, reports.plane_case_variants,
    reports.route_duplicate_keys, reports.route_distinct_keys_per_day_approx, reports.gold_change_counts,
    reports.late_file_impact, reports.airline_last_changed, reports.airport_gold_as_of,
    reports.route_gold_diff, reports.carrier_country_variants, reports.route_hot_keys,
    jobs.airport_lines_parse, jobs.malformed_line_quarantine,
]


@pytest.mark.parametrize("fn", REPORTS, ids=lambda f: f.__name__)
def test_no_python_in_plan(spark, data_dir, fn):
    plan = plan_text(spark, fn(spark, f"{data_dir}/sf0.001"))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_as_of_filter_reaches_the_scan_and_top1_is_partial(spark, data_dir):
    plan = plan_text(spark, reports.route_gold_as_of(spark, f"{data_dir}/sf0.001"))
    assert "LessThanOrEqual(arrived_at" in plan
    assert plan.count("WindowGroupLimit") >= 2


def test_silver_view_reads_only_needed_columns_and_never_shuffles(spark, data_dir):
    plan = plan_text(spark, reports.plane_silver(spark, f"{data_dir}/sf0.001"))
    assert "Exchange" not in plan
    read_schema = [line for line in plan.splitlines() if "ReadSchema" in line]
    # The arrival instant is not part of this view, so the scan does not read it.
    assert read_schema and "feed_day" in read_schema[0] and "arrived_at" not in read_schema[0]


def test_hot_key_counts_are_pre_aggregated(spark, data_dir):
    plan = plan_text(spark, reports.route_hot_keys(spark, f"{data_dir}/sf0.001"))
    assert "partial_count" in plan


def test_repeated_keys_travel_without_a_second_copy_of_their_key(spark, data_dir):
    plan = plan_text(spark, reports.route_duplicate_keys(spark, f"{data_dir}/sf0.001"))
    partial = next(line for line in plan.splitlines() if "partial_min" in line)
    assert "struct(airline_id is null" in partial and "src_airport," not in partial.split("partial_min")[1]


def test_merge_history_sends_each_row_once(spark, data_dir):
    plan = plan_text(spark, reports.change_counts(spark, f"{data_dir}/sf0.001", ROUTE))
    sent = [part for part in plan.split("\n\n") if ") Exchange" in part and "_offered" in part]
    assert sent and not any("equipment" in part for part in sent)
