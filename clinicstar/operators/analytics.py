"""Operational roll-ups of the fact rows: per clinic, provider, type, patient,
day and band.

Roll-ups keyed by a name are computed by eager aggregation: the fact rows are
summed per natural id first (partial aggregation collapses hot providers,
clinics and patients inside each task before the shuffle), and only the
per-id sums are joined to the lookup table and re-aggregated by name, which
also merges namesakes as the name-keyed reports require.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import buckets, dates
from ..functions.rounding import mean_2dp, pct_2dp
from ..session import default_reporting_date
from ..sources.tables import Sources
from .joins import source_join
from .star import matched_appointments, patient_semi_join, reporting_calendar

OUTCOMES = (("CompletedCount", "IsCompleted"), ("NoShowCount", "IsNoShow"),
            ("CancelCount", "IsCanceled"), ("RescheduledCount", "IsRescheduled"))


def calendar_fact(sources: Sources, columns: list[str], as_of: str | dt.date | None = None,
                  check: tuple[str, ...] = ("clinic", "type", "provider", "patient")) -> DataFrame:
    """Fact rows (by natural id) whose visit lies in the calendar: the rows the KPI table covers."""
    return matched_appointments(sources, columns, bounds=reporting_calendar(as_of), check=check)


def _sum_long(col: str) -> F.Column:
    return F.sum(col).cast("long").alias(col)


def status_counts_by_clinic(sources: Sources, as_of=None) -> DataFrame:
    rows = calendar_fact(sources, ["Status"], as_of, check=("type", "provider", "patient"))
    per_id = rows.groupBy("ClinicID").agg(
        F.count(F.lit(1)).alias("ApptCount"), *[F.count_if(flag).alias(name) for name, flag in OUTCOMES])
    named = source_join(per_id, sources, "clinics", sources.clinics.select("ClinicID", "ClinicName"), "ClinicID")
    return named.groupBy("ClinicName").agg(_sum_long("ApptCount"), *[_sum_long(name) for name, _ in OUTCOMES])


def daily_volume_by_clinic(sources: Sources, as_of=None) -> DataFrame:
    rows = calendar_fact(sources, ["Status", "DurationMins"], as_of, check=("type", "provider", "patient"))
    per_id = rows.groupBy("AppointmentDate", "ClinicID").agg(
        F.count(F.lit(1)).alias("ApptCount"), *[F.count_if(flag).alias(name) for name, flag in OUTCOMES],
        F.sum("DurationMins").alias("booked_minutes"),
        F.sum(F.when(F.col("IsCompleted"), F.col("DurationMins")).otherwise(0)).alias("completed_minutes"))
    named = source_join(per_id, sources, "clinics", sources.clinics.select("ClinicID", "ClinicName"), "ClinicID")
    return named.groupBy("AppointmentDate", "ClinicName").agg(
        _sum_long("ApptCount"), *[_sum_long(name) for name, _ in OUTCOMES],
        _sum_long("booked_minutes"), _sum_long("completed_minutes"))


def provider_daily_minutes(sources: Sources, as_of=None) -> DataFrame:
    rows = calendar_fact(sources, ["Status", "DurationMins"], as_of, check=("clinic", "type", "patient"))
    per_id = rows.groupBy("ProviderID", "AppointmentDate").agg(
        F.count(F.lit(1)).cast("long").alias("appointments"),
        F.sum("DurationMins").cast("long").alias("booked_minutes"),
        F.sum(F.when(F.col("IsCompleted"), F.col("DurationMins")).otherwise(0)).cast("long")
        .alias("completed_minutes"),
        F.sum(F.when(F.col("IsNoShow"), F.col("DurationMins")).otherwise(0)).cast("long").alias("no_show_minutes"))
    named = source_join(per_id, sources, "providers", sources.providers.select("ProviderID", "ProviderName"), "ProviderID")
    return named.select("ProviderID", "AppointmentDate", "ProviderName", "appointments", "booked_minutes",
                        "completed_minutes", "no_show_minutes")


def wait_days_by_type(sources: Sources, as_of=None) -> DataFrame:
    rows = calendar_fact(sources, ["BookedDate", "Status"], as_of, check=("clinic", "provider", "patient"))
    per_id = rows.groupBy("ApptTypeID").agg(
        F.count(F.lit(1)).alias("n"), F.min("WaitDays").alias("lo"), F.max("WaitDays").alias("hi"),
        F.sum(F.col("WaitDays").cast("long")).alias("total"), F.count_if(F.col("WaitDays") == 0).alias("same_day"))
    named = source_join(per_id, sources, "appointment_types",
                        sources.appointment_types.select("ApptTypeID", "ApptTypeName"), "ApptTypeID")
    return named.groupBy("ApptTypeName").agg(
        F.sum("n").cast("long").alias("appointments"), F.min("lo").alias("min_wait"), F.max("hi").alias("max_wait"),
        (F.sum("total").cast("double") / F.sum("n")).alias("avg_wait_days"),
        (F.sum("same_day").cast("double") / F.sum("n")).alias("same_day_share"))


def monthly_clinic_rates(sources: Sources, as_of=None) -> DataFrame:
    rows = calendar_fact(sources, ["BookedDate", "Status"], as_of, check=("type", "provider", "patient"))
    per_id = rows.groupBy(F.year("AppointmentDate").alias("Year"), F.month("AppointmentDate").alias("Month"),
                          "ClinicID").agg(
        F.count(F.lit(1)).alias("ApptCount"), F.count_if("IsNoShow").alias("ns"),
        F.count_if("IsCanceled").alias("cx"), F.count_if("IsCompleted").alias("done"),
        F.sum(F.col("WaitDays").cast("long")).alias("wait"))
    named = source_join(per_id, sources, "clinics", sources.clinics.select("ClinicID", "ClinicName"), "ClinicID")
    sums = named.groupBy("Year", "Month", "ClinicName").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("ApptCount", "ns", "cx", "done", "wait")])
    return sums.select("Year", "Month", "ClinicName", "ApptCount",
                       pct_2dp("ns", "ApptCount").alias("NoShowRatePct"),
                       pct_2dp("cx", "ApptCount").alias("CancelRatePct"),
                       pct_2dp("done", "ApptCount").alias("UtilizationPct"),
                       mean_2dp("wait", "ApptCount").alias("AvgWaitDays"))


def provider_scorecard(sources: Sources, as_of=None) -> DataFrame:
    """Per provider id: volume, outcomes and rates, mean wait, booked minutes, clinics served."""
    rows = calendar_fact(sources, ["BookedDate", "Status", "DurationMins"], as_of,
                         check=("clinic", "type", "patient"))
    per_id = rows.groupBy("ProviderID").agg(
        F.count(F.lit(1)).cast("long").alias("appointments"),
        F.count_if("IsCompleted").alias("completed"), F.count_if("IsNoShow").alias("no_shows"),
        F.count_if("IsCanceled").alias("canceled"),
        F.avg(F.col("WaitDays").cast("double")).alias("avg_wait_days"),
        F.sum("DurationMins").cast("long").alias("booked_minutes"),
        F.count_distinct("ClinicID").cast("long").alias("clinics"))
    named = source_join(per_id, sources, "providers",
                        sources.providers.select("ProviderID", "ProviderName", "Specialty", "ActiveFlag"), "ProviderID")
    n = F.col("appointments").cast("double")
    return named.select("ProviderID", "ProviderName", "Specialty", "ActiveFlag", "appointments", "completed",
                        "no_shows", "canceled", (F.col("completed") / n).alias("completion_rate"),
                        (F.col("no_shows") / n).alias("no_show_rate"), (F.col("canceled") / n).alias("cancel_rate"),
                        "avg_wait_days", "booked_minutes", "clinics")


def type_mix_by_clinic(sources: Sources, as_of=None) -> DataFrame:
    rows = calendar_fact(sources, ["Status"], as_of, check=("provider", "patient"))
    per_id = rows.groupBy("ClinicID", "ApptTypeID").agg(F.count(F.lit(1)).alias("n"))
    named = source_join(per_id, sources, "clinics", sources.clinics.select("ClinicID", "ClinicName"), "ClinicID")
    named = source_join(named, sources, "appointment_types",
                        sources.appointment_types.select("ApptTypeID", "ApptTypeName"), "ApptTypeID")
    mix = named.groupBy("ClinicName", "ApptTypeName").agg(F.sum("n").cast("long").alias("appointments"))
    return (mix.withColumn("clinic_total", F.sum("appointments").over(Window.partitionBy("ClinicName")).cast("long"))
            .withColumn("share", F.col("appointments").cast("double") / F.col("clinic_total")))


def rolling_28_day_no_show_rate(sources: Sources, as_of=None, days: int = 28) -> DataFrame:
    """Trailing ``days``-day no-show rate per clinic name for every calendar day.

    Daily sums are spread onto the days whose window they fall in (each day
    feeds at most ``days`` later days, clipped at the calendar end) and summed
    there, so days without appointments of their own still get a row and no
    global window or calendar cross product is needed."""
    start, end = reporting_calendar(as_of)
    rows = calendar_fact(sources, ["Status"], as_of, check=("type", "provider", "patient"))
    daily = rows.groupBy("ClinicID", "AppointmentDate").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("IsNoShow").alias("ns"))
    named = source_join(daily, sources, "clinics", sources.clinics.select("ClinicID", "ClinicName"), "ClinicID")
    per_name = named.groupBy("ClinicName", "AppointmentDate").agg(F.sum("n").alias("n"), F.sum("ns").alias("ns"))
    last_day = F.least(F.date_add("AppointmentDate", days - 1), F.lit(end))
    spread = per_name.select("ClinicName", "n", "ns",
                             F.explode(F.sequence("AppointmentDate", last_day)).alias("Date"))
    return (spread.groupBy("ClinicName", "Date")
            .agg(F.sum("n").cast("long").alias("appointments"), F.sum("ns").cast("long").alias("no_shows"))
            .withColumn("rolling_no_show_rate", F.col("no_shows").cast("double") / F.col("appointments")))


def _patient_outcomes(sources: Sources) -> DataFrame:
    """Outcome counts per patient over all fact rows, aggregated before the
    patient lookup so that the lookup sees one row per patient."""
    rows = matched_appointments(sources, ["Status"], check=("clinic", "type", "provider"))
    per_patient = rows.groupBy("PatientID").agg(
        F.count(F.lit(1)).cast("long").alias("appointments"),
        F.count_if("IsCompleted").alias("completed"), F.count_if("IsNoShow").alias("no_shows"),
        F.count_if("IsCanceled").alias("canceled"), F.count_if("IsRescheduled").alias("rescheduled"),
        F.min("AppointmentDate").alias("first_visit"), F.max("AppointmentDate").alias("last_visit"))
    return patient_semi_join(per_patient, sources)


def patient_attendance_history(sources: Sources) -> DataFrame:
    return _patient_outcomes(sources).withColumn(
        "no_show_rate", F.col("no_shows").cast("double") / F.col("appointments"))


def top_no_show_patients(sources: Sources, k: int = 100) -> DataFrame:
    """The ``k`` patients with the most no-shows; ties go to more appointments, then the smaller id.

    ``orderBy().limit()`` keeps the best ``k`` per task before merging, so
    only ``k`` rows per task reach the final step."""
    top = (_patient_outcomes(sources).where(F.col("no_shows") > 0)
           .orderBy(F.col("no_shows").desc(), F.col("appointments").desc(), F.col("PatientID").asc())
           .limit(k))
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("no_shows").desc(), F.col("appointments").desc(), F.col("PatientID").asc())))
    return ranked.select(F.col("rank").cast("int"), "PatientID", F.col("no_shows").cast("long"), "appointments")


def _band_rates(detail: DataFrame, band: F.Column, name: str) -> DataFrame:
    return (detail.groupBy(band.alias(name))
            .agg(F.count(F.lit(1)).alias("appointments"), F.count_if("IsNoShow").alias("no_shows"))
            .withColumn("no_show_rate", F.col("no_shows").cast("double") / F.col("appointments")))


def no_show_by_wait_band(detail_flags: DataFrame) -> DataFrame:
    out = _band_rates(detail_flags, buckets.wait_band("WaitDays"), "wait_band")
    return out.select("wait_band", buckets.position_in("wait_band", buckets.WAIT_BANDS).alias("band_position"),
                      "appointments", "no_shows", "no_show_rate")


def no_show_by_age_gender(detail_flags: DataFrame) -> DataFrame:
    aged = detail_flags.withColumn("age_band", buckets.age_band(dates.age_years("DOB", "AppointmentDate")))
    return (aged.groupBy("age_band", "Gender")
            .agg(F.count(F.lit(1)).alias("appointments"), F.count_if("IsNoShow").alias("no_shows"))
            .withColumn("no_show_rate", F.col("no_shows").cast("double") / F.col("appointments")))


def no_show_by_zip3(detail_flags: DataFrame) -> DataFrame:
    return _band_rates(detail_flags, buckets.zip3("ZipCode"), "zip3")


def no_show_by_type_and_wait_band(detail_flags: DataFrame) -> DataFrame:
    """No-show rate per appointment type name and booking lead-time band: which
    visit types lose most patients when the wait grows."""
    banded = detail_flags.withColumn("wait_band", buckets.wait_band("WaitDays"))
    return (banded.groupBy("ApptTypeName", "wait_band")
            .agg(F.count(F.lit(1)).alias("appointments"), F.count_if("IsNoShow").alias("no_shows"))
            .select("ApptTypeName", "wait_band",
                    buckets.position_in("wait_band", buckets.WAIT_BANDS).alias("band_position"),
                    "appointments", "no_shows",
                    (F.col("no_shows").cast("double") / F.col("appointments")).alias("no_show_rate")))


def new_patients_by_month(sources: Sources) -> DataFrame:
    """Patients whose first fact visit falls in each calendar month, with the
    month's visiting patients: how fast the panel grows.

    First visits come from one aggregate per patient (partial aggregation keeps
    a busy patient's rows out of a single task), then a count per month."""
    history = _patient_outcomes(sources).select("PatientID", "first_visit")
    rows = matched_appointments(sources, ["Status"], check=("clinic", "type", "provider", "patient"))
    month = F.trunc("AppointmentDate", "month")
    visiting = (rows.select("PatientID", month.alias("month")).distinct()
                .groupBy("month").agg(F.count(F.lit(1)).cast("long").alias("visiting_patients")))
    new = (history.groupBy(F.trunc("first_visit", "month").alias("month"))
           .agg(F.count(F.lit(1)).cast("long").alias("new_patients")))
    return (visiting.join(new, "month", "left")
            .select(F.col("month").alias("visit_month"), F.coalesce("new_patients", F.lit(0)).alias("new_patients"),
                    "visiting_patients"))


# Bands of a patient's earlier no-shows, in display order.
PRIOR_NO_SHOW_BANDS = ("0", "1", "2", "3+")


def no_show_rate_by_prior_no_shows(sources: Sources) -> DataFrame:
    """No-show rate of appointments by how many no-shows the patient had
    before them (over all fact appointments, in visit order): how strongly
    past no-shows predict the next, for outreach targeting."""
    from .sequences import running_count_before

    rows = matched_appointments(sources, ["Status"]).select("AppointmentID", "PatientID", "AppointmentDate",
                                                             "IsNoShow")
    counted = running_count_before(rows, "PatientID", ["AppointmentDate", "AppointmentID"], "IsNoShow",
                                   "prior_no_shows")
    band = F.when(F.col("prior_no_shows") >= 3, "3+").otherwise(F.col("prior_no_shows").cast("string"))
    return (counted.groupBy(band.alias("prior_no_show_band"))
            .agg(F.count(F.lit(1)).alias("appointments"), F.count_if("IsNoShow").alias("no_shows"))
            .select("prior_no_show_band",
                    buckets.position_in("prior_no_show_band", PRIOR_NO_SHOW_BANDS).alias("band_position"),
                    "appointments", "no_shows",
                    (F.col("no_shows").cast("double") / F.col("appointments")).alias("no_show_rate")))


def no_show_recovery(sources: Sources, as_of: str | dt.date | None = None) -> DataFrame:
    """How many no-shows per clinic name are followed by a completed visit of the patient, at any clinic.

    Only no-shows with a full follow-up of 90 days count.  Visits are first
    summed per patient, clinic and day, so the window over a patient holds no
    more rows than the calendar has days and clinics."""
    last = dates.as_date(as_of, default_reporting_date()) - dt.timedelta(days=90)
    days = calendar_fact(sources, ["Status"], as_of, check=("type", "provider", "patient", "clinic")).groupBy(
        "PatientID", "ClinicID", "AppointmentDate").agg(
        F.count_if("IsNoShow").alias("missed"), F.max("IsCompleted").alias("completed"))
    days = days.where("missed > 0 or completed").withColumn("day", F.unix_date("AppointmentDate"))
    following = Window.partitionBy("PatientID").orderBy("day").rangeBetween(1, 90)
    wait = F.min(F.when(F.col("completed"), F.col("day"))).over(following) - F.col("day")
    missed = days.withColumn("wait", wait).where((F.col("missed") > 0) & (F.col("AppointmentDate") <= F.lit(last)))
    within = lambda n: F.sum(F.when(F.col("wait") <= n, F.col("missed")).otherwise(0))
    per_id = missed.groupBy("ClinicID").agg(
        F.sum("missed").alias("no_shows"), within(30).alias("returned_30"), within(90).alias("returned_90"),
        F.sum(F.col("wait") * F.col("missed")).alias("days"))
    named = source_join(per_id, sources, "clinics", sources.clinics.select("ClinicID", "ClinicName"), "ClinicID")
    total = named.groupBy("ClinicName").agg(*[_sum_long(c) for c in ("no_shows", "returned_30", "returned_90", "days")])
    share = lambda part, whole: F.try_divide(F.col(part).cast("double"), F.col(whole).cast("double"))
    return total.select("ClinicName", "no_shows", "returned_30", "returned_90",
                        share("returned_30", "no_shows").alias("return_rate_30"),
                        share("returned_90", "no_shows").alias("return_rate_90"),
                        share("days", "returned_90").alias("avg_days_to_return"))
