"""Physical plans: no Python in the hot path, no cartesian products, pruned
scans, partial aggregation before shuffles and no single-task global windows."""

import pytest

from clinicstar import jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


READ_ONLY_JOBS = [
    "appointment_kpi", "appointment_detail", "fact_appointment", "dim_clinic", "dim_provider", "dim_appt_type",
    "dim_patient", "upsert_current_appointments", "card_no_show_rate", "card_cancel_rate", "card_avg_wait_days",
    "kpi_card_labels", "no_show_by_provider", "weekly_no_show_trend", "weekly_no_show_trend_by_year",
    "weekly_trend_by_clinic", "no_show_rate_by_specialty", "monthly_no_show_rollup", "no_show_heatmap",
    "no_show_heatmap_matrix", "heatmap_cell_share", "clinic_no_show_heatmap", "headline_kpis",
    "headline_kpis_by_clinic", "no_show_rate_detail_by_clinic", "no_show_by_wait_band", "no_show_by_age_gender",
    "no_show_by_zip3", "status_counts_by_clinic", "daily_volume_by_clinic", "provider_daily_minutes",
    "wait_days_by_type", "monthly_clinic_rates", "provider_scorecard", "type_mix_by_clinic",
    "rolling_28_day_no_show_rate", "patient_attendance_history", "top_no_show_patients",
    "approx_distinct_patients_by_clinic_month", "approx_wait_quantiles_by_clinic", "approx_busiest_provider_days",
    "schema_violations", "quarantined_appointments", "duplicate_appointment_keys", "booked_date_repairs",
    "derive_cancel_reason", "orphan_appointments", "out_of_calendar_appointments", "status_value_profile",
    "namesake_groups", "no_show_by_type_and_wait_band", "new_patients_by_month", "late_loads_by_month",
    "no_show_rate_by_prior_no_shows", "no_show_rate_kpi", "provider_utilization_minutes", "provider_double_booking",
    "no_show_recovery",
]


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_no_python_or_cartesian(spark, small_dir, name):
    text = plan(getattr(jobs, name)(spark, small_dir))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, (name, bad)


def test_profile_reads_one_column(spark, small_dir):
    text = jobs.status_value_profile(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<Status:string>" in text


def test_kpi_aggregates_before_shuffling(spark, small_dir):
    text = plan(jobs.appointment_kpi(spark, small_dir))
    assert "partial_count" in text and "partial_max_by" in text


def test_running_counts_never_window_by_patient_alone(spark, small_dir):
    """Row-level windows are split by range; the only window keyed by patient
    alone runs over per-range totals (at most one row per range and patient)."""
    text = plan(jobs.no_show_rate_by_prior_no_shows(spark, small_dir))
    specs = [line.split("windowspecdefinition(", 1)[1] for line in text.splitlines()
             if "Window [" in line and "windowspecdefinition(" in line]
    assert specs
    for spec in specs:
        first = spec.split(",")[0]
        assert "_range" in first or spec.split(",")[1].strip().startswith("_range")
