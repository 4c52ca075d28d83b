"""Episodes, patient status and repeated deliveries on small made-up rows."""

from datetime import datetime, timedelta

from wardlake.plans import monitoring

START = datetime(2025, 1, 1, 23)


def test_episode_gap_includes_its_end_and_crosses_midnight(spark):
    hours = [0, 12, 12, 24.0001, 50, 50.5]
    rows = [(1, START + timedelta(hours=h), 1, 0.1 * k) for k, h in enumerate(hours)] + [(1, None, 1, 0.9), (None, START, 1, 0.9)]
    silver = spark.createDataFrame(
        rows, "patient_id int, event_timestamp timestamp, abnormal_vitals_flag int, sepsis_risk_score double")
    got = monitoring.vitals_episodes(silver).orderBy("episode_start").collect()
    assert [r.abnormal_readings for r in got] == [3, 1, 2]
    assert got[0].episode_end - got[0].episode_start == timedelta(hours=12)


def test_status_carries_the_last_known_value_forward(spark):
    columns = ", ".join(f"{c} double" for c in monitoring.STATUS_COLUMNS[2:])
    silver = spark.createDataFrame([
        (1, START, "ICU", "Urgent", 130.0, 18.0, 97.0, 37.0, 120.0, 0.8),
        (1, START + timedelta(hours=1), None, "Urgent", None, 19.0, 97.0, 37.0, 120.0, None),
    ], f"patient_id int, event_timestamp timestamp, department string, admission_type string, {columns}")
    row = monitoring.patient_status(silver).first()
    assert (row.department, row.heart_rate, row.respiratory_rate) == ("ICU", 130.0, 19.0)
    assert (row.abnormal_vitals_flag, row.sepsis_risk_category) == (1, "HIGH")


def test_every_delivery_is_kept_or_removed(spark, tmp_path):
    events = spark.createDataFrame(
        [("a.json", "t1", "i1", 1, None), ("a.json", "t1", "i1", 1, None), ("b.json", "t2", "i2", 1, None),
         ("c.json", "t0", None, 1, None), ("a.json", "t1", "i1", 1, "x")],
        "landing_file string, event_time string, ingestion_time string, batch_id int, note string")
    kept = monitoring.clean_redeliveries(events, str(tmp_path / "kept"), str(tmp_path / "removed"))
    assert {(r.landing_file, r.deliveries, r.note) for r in kept.collect()} == {("a.json", 1, "x"), ("a.json", 4, None)}
    removed = spark.read.parquet(str(tmp_path / "removed"))
    assert sorted(r.landing_file for r in removed.collect()) == ["a.json", "b.json", "c.json"]
    again = monitoring.first_deliveries(kept.drop("deliveries"))
    assert {r.deliveries for r in again.collect()} == {1}
