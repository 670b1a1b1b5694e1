"""Plan checks: read-only jobs stay in the JVM and read only the columns they need."""

import pytest

from ledgerline.plans import gold, landing, monitor, quality, reports, workbooks

READ_ONLY = [
    (reports, "region_ranking"), (reports, "weighted_rate"), (reports, "monthly_caseload"), (reports, "coverage_gaps"),
    (reports, "cross_fact_rollup"), (reports, "reconcile_by_grain"), (reports, "check_fk_counts"),
    (gold, "processing_metrics"), (gold, "caseload_metrics"), (gold, "dim_county"),
    (quality, "eligibility_rule_results"), (quality, "timeliness_rule_results"),
    (monitor, "monitor_volume_anomaly"), (monitor, "monitor_rate_anomaly"), (monitor, "expected_population_gaps"),
    (landing, "latest_file_version"), (landing, "freshness_sla"),
    (workbooks, "section_detail_extract"), (workbooks, "parse_count"), (workbooks, "layout_detect"),
]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", READ_ONLY, ids=[n for _, n in READ_ONLY])
def test_no_python_evaluation(spark, data_root, module, name):
    plan = plan_text(getattr(module, name)(spark, f"{data_root}/sf0.001"))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan, f"{name} evaluates Python: {node}"


def test_scan_reads_only_needed_columns(spark, data_root):
    plan = plan_text(reports.weighted_rate(spark, f"{data_root}/sf0.001"))
    assert "source_percent" not in plan and "source_file" not in plan
    assert "processing_type" in plan and "disposed_count" in plan


def test_windows_are_partitioned_except_partition_offsets(spark, data_root):
    for module, name in READ_ONLY:
        if name == "dim_county":
            continue
        plan = plan_text(getattr(module, name)(spark, f"{data_root}/sf0.001"))
        assert "SinglePartition" not in plan, f"{name} moves all rows to one partition"
