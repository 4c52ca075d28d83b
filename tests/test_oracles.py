"""Every job with a fully determined result against its DuckDB statement.

Run at the smallest scale and on the odd tables (nulls, repeated rows and keys).
"""

import pytest

from compare import data_dir
from wardlake.plans import  reports
from wardlake.plans.tables import silver_rows


def test_approximate_distinct_counts_within_bounds(spark):
    tables = data_dir("odd")
    approx = reports.unique_patients_devices_approx(spark, tables)
    exact = reports.unique_patients_devices_exact(spark, tables)
    keys = ["event_date", "department"]
    joined = approx.join(exact, [approx[k].eqNullSafe(exact[k]) for k in keys], "full_outer").collect()
    assert len(joined) == exact.count()
    for r in joined:
        for est, true in ((r.estimated_unique_patients, r.unique_patients),
                          (r.estimated_unique_devices, r.unique_devices)):
            assert abs(est - true) <= max(2, 0.15 * true)


def test_flag_rate_laws(spark):
    tables = data_dir("odd")
    rates = reports.flag_rates_by_admission_type(spark, tables).collect()
    for r in rates:
        for name in ("abnormal_vitals_rate", "deterioration_next_12h_rate", "nurse_alert_rate",
                     "high_sepsis_risk_rate"):
            assert r[name] is None or 0 <= r[name] <= 1
    assert sum(r.total_records for r in rates) == silver_rows(spark, tables).count()
