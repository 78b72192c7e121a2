"""The ten-appointment fixture through the star schema, views and dashboard sheets."""

from decimal import Decimal

import pytest

from clinicstar.operators import analytics, marts, quality, reports, star
from fixtures import D, golden


@pytest.fixture(scope="module")
def src(spark):
    return golden(spark)


def rows_by(df, *cols):
    return {tuple(r[c] for c in cols): r for r in df.collect()}


def test_fact_drops_orphans_only(src):
    fact = star.fact_appointment(src)
    ids = sorted(r.AppointmentID for r in fact.collect())
    assert ids == [1, 2, 3, 4, 5, 6, 7, 8, 10]
    row10 = fact.where("AppointmentID = 10").first()
    assert row10.WaitDays == 7  # booked after the visit: repaired to 7 days before it
    assert row10.BookedDateKey == 20260127
    assert (row10.IsNoShow, row10.IsCompleted, row10.IsCanceled, row10.IsRescheduled) == (False,) * 4


def test_kpi_rows(src):
    kpi = rows_by(marts.appointment_kpi(src), "Date", "ClinicName", "ProviderName", "ApptTypeName")
    assert len(kpi) == 6
    busy = kpi[(D("2026-01-05"), "Alder Clinic", "Adams, Ann", "Check-In")]
    assert (busy.ApptCount, busy.CompletedCount, busy.NoShowCount, busy.CancelCount) == (3, 1, 1, 1)
    assert busy.NoShowRatePct == Decimal("33.33") and busy.AvgWaitDays == Decimal("1.67")
    long_wait = kpi[(D("2025-12-29"), "Alder Clinic", "Adams, Ann", "First Visit")]
    assert long_wait.AvgWaitDays == Decimal("515.00") and long_wait.UtilizationPct == Decimal("100.00")
    assert sum(r.ApptCount for r in kpi.values()) == 8
    assert all(r.Year == r.Date.year and r.Quarter == (r.Date.month - 1) // 3 + 1 for r in kpi.values())


def test_detail_needs_both_dates(src):
    detail = marts.appointment_detail(src)
    assert sorted(r.AppointmentID for r in detail.collect()) == [1, 2, 3, 4, 5, 6, 10]
    zips = {r.AppointmentID: r.ZipCode for r in detail.collect()}
    assert zips[2] is None and zips[3] == "02134"


def test_cards(src):
    kpi = marts.appointment_kpi(src, keep_sums=True)
    ns = reports.card_no_show_rate(kpi).first()
    assert ns.card_no_show_pct == pytest.approx(22.221667, abs=1e-6)
    assert ns.pooled_no_show_pct == pytest.approx(25.0) and ns.kpi_rows == 6
    cx = reports.card_cancel_rate(kpi).first()
    assert cx.card_cancel_pct == pytest.approx(5.555) and cx.pooled_cancel_pct == pytest.approx(12.5)
    wait = reports.card_avg_wait_days(kpi).first()
    assert wait.card_avg_wait_days == pytest.approx(552.67 / 6)
    assert wait.pooled_avg_wait_days == pytest.approx(556 / 8)


def test_card_labels(src):
    labels = {r.card: r.label for r in reports.kpi_card_labels(marts.appointment_kpi(src)).collect()}
    assert labels == {"No-Show Rate": "22.2%", "Cancel Rate": "5.56%", "Utilization": "92.11%"}


def test_provider_bars(src):
    bars = rows_by(reports.no_show_by_provider(marts.appointment_kpi(src)), "ProviderName")
    assert bars[("Adams, Ann",)].avg_no_show_pct == pytest.approx(11.11)
    assert bars[("Adams, Ann",)].pooled_no_show_rate == pytest.approx(0.2)
    assert bars[("Brown, Bo",)].avg_no_show_pct == pytest.approx(100 / 3)
    assert {k[0]: r.position for k, r in bars.items()} == {"Brown, Bo": 1, "Adams, Ann": 2}


def test_weekly_trend_folds_years(src):
    trend = rows_by(reports.weekly_no_show_trend(marts.appointment_kpi(src)), "Week")
    assert {k[0]: (r.no_show_count, r.appt_count) for k, r in trend.items()} == {
        1: (0, 1), 2: (2, 5), 6: (0, 1), 53: (0, 1)}
    by_year = rows_by(reports.weekly_no_show_trend_by_year(marts.appointment_kpi(src)), "Year", "Week")
    assert by_year[(2025, 2)].appt_count == 1 and by_year[(2026, 2)].appt_count == 4


def test_heatmap(src):
    detail = marts.appointment_detail(src)
    cells = rows_by(reports.no_show_heatmap(detail), "Day", "Bucket")
    assert {k: (r.no_show_count, r.appt_count) for k, r in cells.items()} == {
        ("Monday", "8-10"): (1, 2), ("Monday", "10-12"): (0, 1), ("Monday", "2-4"): (0, 1),
        ("Tuesday", "4-6"): (0, 1), ("Saturday", "12-2"): (0, 1), ("Sunday", "4-6"): (1, 1)}
    assert cells[("Monday", "2-4")].bucket_position == 1 and cells[("Sunday", "4-6")].day_position == 7
    matrix = rows_by(reports.no_show_heatmap_matrix(detail), "Day")
    monday = matrix[("Monday",)]
    assert (monday.b_8_10, monday.b_10_12, monday.b_12_2, monday.b_2_4, monday.b_4_6) == (0.5, 0.0, None, 0.0, None)
    share = reports.heatmap_cell_share(detail).collect()
    totals = {}
    for r in share:
        totals[r.Day] = totals.get(r.Day, 0) + r.cell_share
    assert all(abs(v - 1.0) < 1e-12 for v in totals.values())


def test_headline_reads_documented_statuses(src):
    head = reports.headline_kpis(marts.appointment_detail(src)).first()
    assert head.appointments == 7
    assert head.no_show_rate == pytest.approx(2 / 7) and head.cancel_rate == pytest.approx(1 / 7)
    assert head.avg_wait_days == pytest.approx(41 / 7)


def test_audits(src):
    orphans = quality.orphan_appointments(src).collect()
    assert [(r.AppointmentID, r.missing_patient, r.missing_provider) for r in orphans] == [(9, True, False)]
    out = rows_by(quality.out_of_calendar_appointments(src), "AppointmentID")
    assert {k[0]: r.in_kpi for k, r in out.items()} == {7: True, 8: False}


def test_fact_rollups(src):
    counts = rows_by(analytics.status_counts_by_clinic(src), "ClinicName")
    alder = counts[("Alder Clinic",)]
    assert (alder.ApptCount, alder.CompletedCount, alder.NoShowCount, alder.CancelCount) == (5, 2, 1, 1)
    history = rows_by(analytics.patient_attendance_history(src), "PatientID")
    assert history[(1,)].appointments == 4 and history[(1,)].first_visit == D("2025-12-29")
    top = analytics.top_no_show_patients(src).collect()
    assert [(r.rank, r.PatientID) for r in top] == [(1, 1), (2, 2)]


def test_fact_keys_point_at_the_right_dimension_rows(spark, small_dir):
    from clinicstar.sources.tables import read_sources

    src = read_sources(spark, small_dir)
    fact = star.fact_appointment(src)
    dims = star.dimensions(src)
    back = (fact.join(dims["DimClinic"], "ClinicKey").join(dims["DimProvider"], "ProviderKey")
            .join(dims["DimApptType"], "ApptTypeKey").join(dims["DimPatient"], "PatientKey")
            .select("AppointmentID", "PatientID", "ProviderID", "ClinicID", "ApptTypeID"))
    current = star.current_appointments(src.appointments).select(
        "AppointmentID", "PatientID", "ProviderID", "ClinicID", "ApptTypeID")
    assert back.count() == fact.count()
    assert back.exceptAll(current).count() == 0
    for name, key in (("DimClinic", "ClinicKey"), ("DimPatient", "PatientKey")):
        keys = sorted(r[0] for r in dims[name].select(key).collect())
        assert keys == list(range(1, len(keys) + 1))
