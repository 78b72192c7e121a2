"""Runnable jobs: each takes a session and the folder holding the five
extracts (``<name>.parquet``) and returns the job's result as a DataFrame.

These are the entry points a scheduler or notebook calls; the operators they
compose live in ``clinicstar.operators`` and ``clinicstar.plans``.  Two session
settings hold for all of them: ``clinicstar.reporting.date``, and
``clinicstar.databases.prefix``, for jobs that write: what the names of the databases with their tables start with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .operators import analytics, approx, capacity, marts, monitoring, quality, reports, star, validate, versions
from .sources.tables import read_sources, read_table


def _sources(spark: SparkSession, data_dir: str):
    return read_sources(spark, data_dir)


# Star schema and views.

def dim_clinic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clinic dimension with a dense surrogate key."""
    return star.dim_clinic(_sources(spark, data_dir).clinics)


def dim_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provider dimension with a dense surrogate key; inactive providers kept."""
    return star.dim_provider(_sources(spark, data_dir).providers)


def dim_appt_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appointment type dimension with a dense surrogate key."""
    return star.dim_appt_type(_sources(spark, data_dir).appointment_types)


def dim_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patient dimension: one row per distinct patient, dense surrogate key."""
    return star.dim_patient(_sources(spark, data_dir).patients)


def fact_appointment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appointment fact: current appointments with all four lookups matched."""
    return star.fact_appointment(_sources(spark, data_dir))


def appointment_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily KPI table by date, clinic, provider, specialty and type name."""
    return marts.appointment_kpi(_sources(spark, data_dir))


def appointment_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detail view: one row per fact appointment with both dates in the calendar."""
    return marts.appointment_detail(_sources(spark, data_dir))


def upsert_current_appointments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state: the stored appointments after merging the extract, latest loaded version of each."""
    from .plans import incremental
    layers = _layers(spark, "upsert_current_appointments")
    src = _sources(spark, data_dir)
    incremental.refresh(layers, src, src.appointments, tables=())
    return incremental.stored_appointments(layers)


# Dashboard sheets on the KPI table.

def card_no_show_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """No-show card: equal-weight mean of the KPI rows' rounded rates, with the pooled rate."""
    return reports.card_no_show_rate(marts.appointment_kpi(_sources(spark, data_dir)))


def card_cancel_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancel card: equal-weight mean of the KPI rows' rounded rates, with the pooled rate."""
    return reports.card_cancel_rate(marts.appointment_kpi(_sources(spark, data_dir)))


def card_avg_wait_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The card titled 'Utilization', which shows mean wait days, with the pooled mean wait."""
    return reports.card_avg_wait_days(marts.appointment_kpi(_sources(spark, data_dir), keep_sums=True))


def kpi_card_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three card values formatted as the dashboard displays them."""
    return reports.kpi_card_labels(marts.appointment_kpi(_sources(spark, data_dir)))


def no_show_by_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provider bars: mean no-show percentage per provider name, pooled rate and bar order."""
    return reports.no_show_by_provider(marts.appointment_kpi(_sources(spark, data_dir)))


def weekly_no_show_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled no-show rate per week number, years folded together."""
    return reports.weekly_no_show_trend(marts.appointment_kpi(_sources(spark, data_dir)))


def weekly_no_show_trend_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled no-show rate per calendar year and week number."""
    return reports.weekly_no_show_trend_by_year(marts.appointment_kpi(_sources(spark, data_dir)))


def weekly_trend_by_clinic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly no-show trend per clinic name."""
    return reports.weekly_trend_by_clinic(marts.appointment_kpi(_sources(spark, data_dir)))


def no_show_rate_by_specialty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled no-show rate per specialty, a ratio of sums over the KPI rows."""
    return reports.no_show_rate_by_specialty(marts.appointment_kpi(_sources(spark, data_dir)))


def monthly_no_show_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled no-show rate per calendar month, a ratio of sums over the KPI rows."""
    return reports.monthly_no_show_rollup(marts.appointment_kpi(_sources(spark, data_dir)))


# Dashboard sheets on the detail rows.

def no_show_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """No-show rate per weekday and two-hour bucket from the detail rows."""
    return reports.no_show_heatmap(marts.appointment_detail(_sources(spark, data_dir)))


def no_show_heatmap_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The heatmap as a weekday-by-bucket matrix, NULL in empty cells."""
    return reports.no_show_heatmap_matrix(marts.appointment_detail(_sources(spark, data_dir)))


def heatmap_cell_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each weekday-and-bucket cell's share of that weekday's appointments."""
    return reports.heatmap_cell_share(marts.appointment_detail(_sources(spark, data_dir)))


def clinic_no_show_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekday-by-hour heatmap per clinic name."""
    return reports.clinic_no_show_heatmap(marts.appointment_detail(_sources(spark, data_dir)))


def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four documented KPIs pooled over all detail rows."""
    return reports.headline_kpis(marts.appointment_detail(_sources(spark, data_dir)))


def headline_kpis_by_clinic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four documented KPIs pooled per clinic name."""
    return reports.headline_kpis_by_clinic(marts.appointment_detail(_sources(spark, data_dir)))


def no_show_rate_detail_by_clinic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact 'NoShow' rows over appointment ids per clinic name, from the detail rows."""
    return reports.no_show_rate_detail_by_clinic(marts.appointment_detail(_sources(spark, data_dir)))


def no_show_by_wait_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """No-show rate by booking lead-time band."""
    return analytics.no_show_by_wait_band(marts.detail_rows(_sources(spark, data_dir), extra=("IsNoShow",)))


def no_show_by_age_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """No-show rate by patient age band at the visit and gender."""
    return analytics.no_show_by_age_gender(marts.detail_rows(_sources(spark, data_dir), extra=("IsNoShow",)))


def no_show_by_zip3(spark: SparkSession, data_dir: str) -> DataFrame:
    """No-show rate by the first three digits of the patient's zip code."""
    return analytics.no_show_by_zip3(marts.detail_rows(_sources(spark, data_dir), extra=("IsNoShow",)))


# Roll-ups of the fact rows.

def status_counts_by_clinic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appointment counts by outcome per clinic name over the calendar."""
    return analytics.status_counts_by_clinic(_sources(spark, data_dir))


def daily_volume_by_clinic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily appointments and booked minutes by outcome per clinic name."""
    return analytics.daily_volume_by_clinic(_sources(spark, data_dir))


def provider_daily_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Booked, completed and no-show minutes per provider id and day."""
    return analytics.provider_daily_minutes(_sources(spark, data_dir))


def wait_days_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shortest, longest and mean wait and same-day share per appointment type name."""
    return analytics.wait_days_by_type(_sources(spark, data_dir))


def monthly_clinic_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly no-show, cancel and completion percentages and mean wait per clinic name."""
    return analytics.monthly_clinic_rates(_sources(spark, data_dir))


def provider_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-provider volume, outcomes, rates, mean wait, booked minutes and clinics served."""
    return analytics.provider_scorecard(_sources(spark, data_dir))


def type_mix_by_clinic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each appointment type's share of a clinic name's appointments."""
    return analytics.type_mix_by_clinic(_sources(spark, data_dir))


def rolling_28_day_no_show_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 28-day no-show rate per clinic name for every calendar day."""
    return analytics.rolling_28_day_no_show_rate(_sources(spark, data_dir))


def patient_attendance_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-patient outcome counts, first and last visit and no-show rate."""
    return analytics.patient_attendance_history(_sources(spark, data_dir))


def top_no_show_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 patients with the most no-shows, for outreach."""
    return analytics.top_no_show_patients(_sources(spark, data_dir))


# Approximate reports.

def approx_distinct_patients_by_clinic_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct patients per clinic name and month (HyperLogLog)."""
    return approx.approx_distinct_patients_by_clinic_month(_sources(spark, data_dir))


def approx_wait_quantiles_by_clinic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th-percentile wait per clinic name."""
    return approx.approx_wait_quantiles_by_clinic(_sources(spark, data_dir))


def approx_busiest_provider_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provider-days holding at least a given share of all calendar appointments."""
    return approx.approx_busiest_provider_days(_sources(spark, data_dir))


# Data quality.

def schema_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows breaking each declared-schema rule, per table and rule."""
    return validate.schema_violations(_sources(spark, data_dir).as_dict())


def quarantined_appointments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract rows that ingest rejects, with the first rule each breaks."""
    return validate.quarantined(_sources(spark, data_dir).appointments)


def duplicate_appointment_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appointment ids on several rows: exact reloads versus conflicting versions."""
    return versions.duplicate_keys(_sources(spark, data_dir).appointments)


def booked_date_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every extract row booked after its visit, with the repaired booking date."""
    return versions.booked_date_repairs(_sources(spark, data_dir).appointments)


def derive_cancel_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cancel reason each current appointment's status implies."""
    current = star.current_appointments(_sources(spark, data_dir).appointments, ["Status"])
    return versions.derive_cancel_reason(current)


def orphan_appointments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current appointments the fact drops for an unknown patient, provider, clinic or type."""
    return quality.orphan_appointments(_sources(spark, data_dir))


def out_of_calendar_appointments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact appointments a view drops because a date lies outside the calendar."""
    return quality.out_of_calendar_appointments(_sources(spark, data_dir))


def status_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct status string as keyed, its row count and canonical outcome."""
    return quality.status_value_profile(_sources(spark, data_dir).appointments)


def namesake_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clinic and provider names carried by several ids."""
    src = _sources(spark, data_dir)
    return quality.namesake_groups(src.clinics, src.providers)


# Jobs that write.  With a prefix for lasting databases set, a further run replaces, appends to or resumes the tables of
# earlier ones; otherwise each run has databases of its own under the session's shared checkpoint folder.

def _layers(spark: SparkSession, job: str):
    from .session import DATABASES_CONF, new_work_dir, run_id
    from .sources.catalog import Layers
    prefix = spark.conf.get(DATABASES_CONF, None)
    if prefix is not None:
        return Layers(spark, prefix)
    return Layers(spark, f"{job}_{run_id()[-8:]}_", new_work_dir(spark, job))


def load_lookup_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and load clinics, providers and appointment types into raw."""
    from .plans import warehouse
    return warehouse.load_lookup_tables(_layers(spark, "load_lookup_tables"), _sources(spark, data_dir))


def stage_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the five extracts, taken as the raw layer, to staging."""
    from .plans import warehouse
    return warehouse.stage_tables(_layers(spark, "stage_tables"), _sources(spark, data_dir))


def ingest_appointment_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, quarantine, repair and append the appointment extract to raw."""
    from .plans import warehouse
    accepted, _ = warehouse.ingest_appointment_extract(_layers(spark, "ingest_appointment_extract"),
                                                       _sources(spark, data_dir).appointments)
    return accepted


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full refresh from the extracts to the star schema and both views."""
    from .plans import warehouse
    return warehouse.build_warehouse(_layers(spark, "build_warehouse"), _sources(spark, data_dir))


def warehouse_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill the databases raw, stg and dm, which later sessions query by name, and return their data dictionary."""
    from .plans import warehouse
    from .session import DATABASES_CONF
    from .sources.catalog import Layers
    return warehouse.warehouse_catalog(Layers(spark, spark.conf.get(DATABASES_CONF, "")), _sources(spark, data_dir))


def nightly_warehouse_refresh(spark: SparkSession, data_dir: str, first_night: str | None = None,
                              last_night: str | None = None) -> DataFrame:
    """Keep one set of stored tables up to date for a week of nights (default: up to the reporting date), with a log of totals."""
    import datetime as dt

    from .plans import incremental
    from .session import default_reporting_date
    last = dt.date.fromisoformat(last_night or default_reporting_date())
    first = dt.date.fromisoformat(first_night) if first_night else last - dt.timedelta(days=6)
    return incremental.nightly_warehouse_refresh(_layers(spark, "nightly_warehouse_refresh"), _sources(spark, data_dir), first, last)


def publish_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the KPI and detail views for SQL users and count their rows."""
    from .plans import warehouse
    src = _sources(spark, data_dir)
    return warehouse.publish_views(spark, marts.appointment_kpi(src), marts.appointment_detail(src))


def snapshot_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Freeze the KPI and detail rows as snapshots; returns the KPI snapshot."""
    from .plans import warehouse
    src = _sources(spark, data_dir)
    return warehouse.snapshot_extract(_layers(spark, "snapshot_extract"), marts.appointment_kpi(src),
                                      marts.appointment_detail(src))


def write_clustered_appointments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write current appointments partitioned by visit month, sorted by clinic and provider."""
    from .plans import warehouse
    current = star.current_appointments(_sources(spark, data_dir).appointments)
    return warehouse.write_clustered_appointments(_layers(spark, "write_clustered_appointments"), current)


def kpi_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the KPI view as CSV and read it back with its declared schema."""
    from . import schemas
    from .plans import warehouse
    from .session import new_work_dir
    return warehouse.csv_round_trip(spark, marts.appointment_kpi(_sources(spark, data_dir)),
                                    new_work_dir(spark, "kpi_csv"), schemas.KPI)


def detail_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the detail view as CSV and read it back with its declared schema."""
    from . import schemas
    from .plans import warehouse
    from .session import new_work_dir
    return warehouse.csv_round_trip(spark, marts.appointment_detail(_sources(spark, data_dir)),
                                    new_work_dir(spark, "detail_csv"), schemas.DETAIL)


def incremental_kpi_refresh(spark: SparkSession, data_dir: str, cutoff: str | None = None) -> DataFrame:
    """Stored KPI table after merging the rows loaded since ``cutoff`` into
    the state built from the rows loaded before it (default: 60 days before
    the reporting date)."""
    import datetime as dt

    from pyspark.sql import functions as F

    from .plans import incremental
    from .session import default_reporting_date
    src = _sources(spark, data_dir)
    split_at = dt.datetime.fromisoformat(cutoff) if cutoff else \
        dt.datetime.fromisoformat(default_reporting_date()) - dt.timedelta(days=60)
    loaded_before = F.col("CreatedAt") < F.lit(split_at)
    earlier = src.appointments.where(loaded_before)
    batch = src.appointments.where(~loaded_before | F.col("CreatedAt").isNull())
    return incremental.incremental_kpi_refresh(_layers(spark, "incremental_kpi_refresh"), src, earlier, batch)


def stream_appointment_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw appointments after streaming the extract through validation and repair."""
    from .streaming import appointments as streaming
    folder = _layers(spark, "stream_appointment_ingest").location("raw") + "/appointment_stream"
    return streaming.run_ingest(spark, f"{data_dir.rstrip('/')}/appointments.parquet", f"{folder}/rows",
                                f"{folder}/checkpoint")


def stream_appointment_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPI table maintained from the appointment stream."""
    from .streaming import appointments as streaming
    layers = _layers(spark, "stream_appointment_kpi")
    return streaming.run_kpi(spark, f"{data_dir.rstrip('/')}/appointments.parquet", _sources(spark, data_dir),
                             layers, layers.location("live") + "/kpi_stream_checkpoint")


def no_show_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """No-show probability for every appointment still scheduled after the reporting date."""
    from .operators import risk
    return risk.no_show_risk_scores(_sources(spark, data_dir))


def dashboard_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cards, provider bars, weekly trend and heatmap from shared snapshots."""
    from .plans import warehouse
    src = _sources(spark, data_dir)
    return warehouse.dashboard_tables(_layers(spark, "dashboard_tables"), marts.appointment_kpi(src, keep_sums=True),
                                      marts.appointment_detail(src))


def no_show_by_type_and_wait_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """No-show rate per appointment type name and booking lead-time band."""
    return analytics.no_show_by_type_and_wait_band(
        marts.detail_rows(_sources(spark, data_dir), extra=("IsNoShow",)))


def new_patients_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients with their first visit in each month, beside the month's visiting patients."""
    return analytics.new_patients_by_month(_sources(spark, data_dir))


def late_loads_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per visit month, how many extract rows were loaded after their visit day."""
    return quality.late_loads_by_month(_sources(spark, data_dir).appointments)


def no_show_rate_by_prior_no_shows(spark: SparkSession, data_dir: str) -> DataFrame:
    """No-show rate by the patient's number of earlier no-shows (0, 1, 2, 3+)."""
    return analytics.no_show_rate_by_prior_no_shows(_sources(spark, data_dir))


def no_show_rate_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled no-show rate at every roll-up of year, clinic, provider, specialty and appointment type."""
    return reports.no_show_rate_kpi(marts.appointment_kpi(_sources(spark, data_dir)))


def provider_utilization_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Booked and completed minutes per provider and week against the minutes of the provider's sessions."""
    schedules = read_table(spark, f"{data_dir.rstrip('/')}/provider_schedules.parquet", "provider_schedules")
    return capacity.provider_utilization_minutes(_sources(spark, data_dir), schedules)


def provider_double_booking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes per provider and day with at least one and at least two visits at once, and the peak."""
    return capacity.provider_double_booking(_sources(spark, data_dir))


def no_show_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of no-shows per clinic name that a completed visit follows within 30 and 90 days."""
    return analytics.no_show_recovery(_sources(spark, data_dir))


def overbooking_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Free minutes per provider and coming day, and the minutes likely lost to no-shows, to see where extra bookings fit."""
    schedules = read_table(spark, f"{data_dir.rstrip('/')}/provider_schedules.parquet", "provider_schedules")
    return capacity.overbooking_plan(_sources(spark, data_dir), schedules)


def third_next_available(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first and third open half hour of each active provider: how soon patients can be seen."""
    schedules = read_table(spark, f"{data_dir.rstrip('/')}/provider_schedules.parquet", "provider_schedules")
    return capacity.third_next_available(_sources(spark, data_dir), schedules)


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPI counts that changed in the last 24 days, by newly loaded and by revised appointments."""
    return monitoring.snapshot_changes(_sources(spark, data_dir))


def no_show_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each clinic's no-show rate shifted beyond weekly noise, and by how much."""
    return monitoring.no_show_shifts(_sources(spark, data_dir))


def provider_no_show_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """No-shows per provider against those expected from their visit types and waits, with limits."""
    return monitoring.provider_no_show_benchmark(_sources(spark, data_dir))


def no_show_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The effect of wait, weekday, hour, clinic, visit type and age on no-shows, each with the others held equal."""
    return monitoring.no_show_drivers(_sources(spark, data_dir))


def publish_masked_detail(spark: SparkSession, data_dir: str, k: int = 11) -> DataFrame:
    """Publish the detail rows without ids, hiding patient attributes that fewer than ``k`` patients share."""
    from .operators import privacy
    detail = marts.detail_rows(_sources(spark, data_dir), extra=("PatientID",))
    return privacy.publish_masked(_layers(spark, "publish_masked_detail"), privacy.masked_detail(detail, k), k)


def dashboard_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The texts that the dashboard shows on its heatmap cells, provider bars and weekly trend."""
    src = _sources(spark, data_dir)
    return reports.dashboard_labels(marts.appointment_kpi(src), marts.appointment_detail(src))
