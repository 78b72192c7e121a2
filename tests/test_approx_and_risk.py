"""Approximate reports stay inside their error bounds; the risk model beats chance on held-out visits."""

import math

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from clinicstar.operators import analytics, approx, risk
from clinicstar.operators.star import matched_appointments
from clinicstar.sources.tables import read_sources


def test_distinct_patients_within_five_percent(spark, mid_dir):
    src = read_sources(spark, mid_dir)
    est = {(r.Year, r.Month, r.ClinicName): (r.appointments, r.approx_patients)
           for r in approx.approx_distinct_patients_by_clinic_month(src).collect()}
    rows = analytics.calendar_fact(src, ["Status"]).join(src.clinics.select("ClinicID", "ClinicName"), "ClinicID")
    exact = {(r.y, r.m, r.ClinicName): (r.n, r.p) for r in rows.groupBy(
        F.year("AppointmentDate").alias("y"), F.month("AppointmentDate").alias("m"), "ClinicName").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("PatientID").alias("p")).collect()}
    assert est.keys() == exact.keys()
    for key, (n, p) in exact.items():
        assert est[key][0] == n
        assert abs(est[key][1] - p) <= 0.05 * p


def test_wait_quantiles_within_rank_error(spark, mid_dir):
    src = read_sources(spark, mid_dir)
    rows = analytics.calendar_fact(src, ["BookedDate", "Status"]).join(
        src.clinics.select("ClinicID", "ClinicName"), "ClinicID")
    waits = {}
    for r in rows.select("ClinicName", "WaitDays").collect():
        waits.setdefault(r.ClinicName, []).append(r.WaitDays)
    for r in approx.approx_wait_quantiles_by_clinic(src).collect():
        values = waits[r.ClinicName]
        assert r.appointments == len(values)
        for q, v in ((0.5, r.median_wait), (0.9, r.p90_wait)):
            frac = sum(1 for x in values if x <= v) / len(values)
            below = sum(1 for x in values if x < v) / len(values)
            assert below - 0.01 <= q <= frac + 0.01


def test_busiest_provider_days_bounds(spark, mid_dir):
    src = read_sources(spark, mid_dir)
    phi = 0.0001
    rows = analytics.calendar_fact(src, ["Status"])
    n = rows.count()
    exact = {(r.ProviderID, r.AppointmentDate): r["count"]
             for r in rows.groupBy("ProviderID", "AppointmentDate").count().collect()}
    got = {(r.ProviderID, r.AppointmentDate): r.approx_count
           for r in approx.approx_busiest_provider_days(src, phi=phi).collect()}
    for key, c in exact.items():
        if c >= phi * n:
            assert key in got
        if c < (phi - 0.00002) * n:
            assert key not in got
    for key, c in got.items():
        assert exact[key] - 0.00002 * n <= c <= exact[key]


def test_risk_model_beats_chance_and_is_calibrated(spark, mid_dir):
    src = read_sources(spark, mid_dir)
    rows = risk.labelled(matched_appointments(src, risk.ROW_COLUMNS))
    train = rows.where(F.col("AppointmentDate") < "2025-10-01")
    held_out = rows.where(F.col("AppointmentDate").between("2025-10-01", "2026-02-24"))
    scored = risk.score(risk.fit(train), held_out)
    auc = BinaryClassificationEvaluator(rawPredictionCol="no_show_probability", labelCol="label").evaluate(scored)
    assert auc > 0.55
    predicted, observed = scored.agg(F.avg("no_show_probability"), F.avg("label")).first()
    assert abs(predicted - observed) < 0.02


def test_risk_scores_cover_open_future_visits(spark, small_dir):
    src = read_sources(spark, small_dir)
    scores = risk.no_show_risk_scores(src)
    probs = [r.no_show_probability for r in scores.collect()]
    assert probs and all(0.0 < p < 1.0 and not math.isnan(p) for p in probs)
    assert scores.select("AppointmentID").distinct().count() == len(probs)
