"""Plan shape: no Python in the hot path, no shuffle in silver, pruned scans."""

from compare import data_dir
from wardlake.plans import reports
from wardlake.plans.tables import silver_rows


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_silver_is_one_narrow_stage(spark):
    plan = _plan(silver_rows(spark, data_dir("sf0.001")))
    assert "Exchange" not in plan
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    assert "isnotnull(sim_patient_id" in plan  # the id filter reaches the scan


def test_report_scans_read_only_needed_columns(spark):
    df = reports.risk_category_daily_mix(spark, data_dir("sf0.001"))
    plan = _plan(df)
    read_schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "ward_note" not in read_schema and "hemoglobin" not in read_schema


def test_csv_records_join_headers_without_shuffling_data(spark):
    from wardlake.plans.ingest import csv_record_parse

    plan = _plan(csv_record_parse(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "EvalPython" not in plan


def test_risk_ranking_broadcasts_only_the_rank_table(spark):
    plan = _plan(reports.department_risk_ranking(spark, data_dir("sf0.001")))
    assert plan.count("BroadcastExchange") == 1
