"""The two reporting views: the daily KPI table and the appointment detail.

The KPI table groups by names, not ids, as the published view does: clinics
or providers sharing a name merge into one row.  It is computed by eager
aggregation: fact rows are first summed per (visit day, clinic id, provider
id, type id), which collapses hot keys before any shuffle, and only those
sums are joined to the lookup tables.  Where the lookup tables are small,
namesakes count under the first of their ids, so these sums are final and no
row with its names is shuffled; otherwise they are summed again by name.  The
calendar is a range filter plus date arithmetic, not a join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import schemas
from ..functions import dates
from ..functions.rounding import mean_2dp, pct_2dp
from ..sources.tables import Sources
from .joins import BROADCAST_MAX_ROWS, lookup_join, source_join
from .star import distinct_patients, matched_appointments, reporting_calendar

KPI_SOURCE_COLUMNS = ["AppointmentDate", "BookedDate", "Status", "PatientID", "ProviderID", "ClinicID",
                      "ApptTypeID"]
ID_GRAIN = ["AppointmentDate", "ClinicID", "ProviderID", "ApptTypeID"]
NAME_GRAIN = ["Date", "ClinicName", "ProviderName", "Specialty", "ApptTypeName"]


SUMS = ("ApptCount", "CompletedCount", "NoShowCount", "CancelCount", "WaitSum")


def partial_kpi_sums(rows: DataFrame, grain: list[str] = ID_GRAIN) -> DataFrame:
    """Counts and wait sums per visit day and ids, from fact rows with flags."""
    return rows.groupBy(*grain).agg(
        F.count(F.lit(1)).alias("ApptCount"),
        F.count_if("IsCompleted").alias("CompletedCount"),
        F.count_if("IsNoShow").alias("NoShowCount"),
        F.count_if("IsCanceled").alias("CancelCount"),
        F.sum(F.col("WaitDays").cast("long")).alias("WaitSum"),
    )


def sums_by_name(rows: DataFrame, day: str, lookups: list[DataFrame]) -> DataFrame:
    """Counts and wait sums per ``day`` and names.

    Each of the ``lookups``, small enough for a broadcast, holds an id column
    and then the names; ids with equal names count together."""
    named = []
    for lookup in lookups:
        key, *names = lookup.columns
        first = lookup.withColumn("_first", F.min(key).over(Window.partitionBy(*names)))
        rows = rows.join(F.broadcast(first.select(key, "_first")), key).drop(key).withColumnRenamed("_first", key)
        named.append(first.select(F.col("_first").alias(key), *names).distinct())
    sums = partial_kpi_sums(rows, [day, *[lookup.columns[0] for lookup in lookups]])
    for names in named:
        sums = sums.join(F.broadcast(names), names.columns[0])
    return sums


def name_lookups(sources: Sources) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (sources.clinics.select("ClinicID", "ClinicName"),
            sources.providers.select("ProviderID", "ProviderName", "Specialty"),
            sources.appointment_types.select("ApptTypeID", "ApptTypeName"))


def kpi_from_rows(rows: DataFrame, sources: Sources, keep_sums: bool = False) -> DataFrame:
    """Sum fact rows with flags to the KPI grain, with names and rates."""
    clinics, providers, types = name_lookups(sources)
    if all(sources.is_small(t, BROADCAST_MAX_ROWS) for t in ("clinics", "providers", "appointment_types")):
        sums = sums_by_name(rows, "AppointmentDate", [clinics, providers, types])
        return finish_kpi(sums.withColumnRenamed("AppointmentDate", "Date"), keep_sums)
    named = source_join(partial_kpi_sums(rows), sources, "clinics", clinics, "ClinicID")
    named = source_join(named, sources, "providers", providers, "ProviderID")
    named = source_join(named, sources, "appointment_types", types, "ApptTypeID")
    rolled = (named.withColumnRenamed("AppointmentDate", "Date").groupBy(*NAME_GRAIN)
              .agg(*[F.sum(c).cast("long").alias(c) for c in SUMS]))
    return finish_kpi(rolled, keep_sums)


def finish_kpi(rolled: DataFrame, keep_sums: bool = False) -> DataFrame:
    """Calendar attributes and two-decimal rates from summed counts.

    ``keep_sums`` keeps the exact wait-day total as ``WaitSum`` for pooled means."""
    extra = ["WaitSum"] if keep_sums else []
    return rolled.select(
        "Date",
        F.year("Date").alias("Year"),
        F.month("Date").alias("Month"),
        dates.month_name("Date").alias("MonthName"),
        F.quarter("Date").alias("Quarter"),
        "ClinicName", "ProviderName", "Specialty", "ApptTypeName",
        "ApptCount", "CompletedCount", "NoShowCount", "CancelCount",
        pct_2dp("NoShowCount", "ApptCount").alias("NoShowRatePct"),
        pct_2dp("CancelCount", "ApptCount").alias("CancelRatePct"),
        pct_2dp("CompletedCount", "ApptCount").alias("UtilizationPct"),
        mean_2dp("WaitSum", "ApptCount").alias("AvgWaitDays"),
        *extra,
    )


def appointment_kpi(sources: Sources, as_of: str | dt.date | None = None, keep_sums: bool = False) -> DataFrame:
    """Daily KPI rows per date, clinic name, provider name, specialty and type name."""
    bounds = reporting_calendar(as_of)
    rows = matched_appointments(sources, KPI_SOURCE_COLUMNS, bounds=bounds, check=("patient",))
    return kpi_from_rows(rows, sources, keep_sums)


DETAIL_SOURCE_COLUMNS = ["AppointmentDate", "BookedDate", "StartTime", "DurationMins", "Status", "PatientID",
                         "ProviderID", "ClinicID", "ApptTypeID"]


def detail_rows(sources: Sources, as_of: str | dt.date | None = None, extra: tuple[str, ...] = ()) -> DataFrame:
    """Detail columns plus any of the fact's measures named in ``extra``."""
    bounds = reporting_calendar(as_of)
    rows = matched_appointments(sources, DETAIL_SOURCE_COLUMNS, bounds=bounds, booked_in_bounds=True, check=())
    # A large patient table is joined by shuffle, so that comes before the rows get their names.
    patients = distinct_patients(sources.patients).select("PatientID", "Gender", "ZipCode", "DOB")
    detail = source_join(rows, sources, "patients", patients, "PatientID")
    detail = source_join(detail, sources, "clinics",
                         sources.clinics.select("ClinicID", "ClinicName", "City", "StateCode"), "ClinicID")
    detail = source_join(detail, sources, "providers",
                         sources.providers.select("ProviderID", "ProviderName", "Specialty"), "ProviderID")
    detail = source_join(detail, sources, "appointment_types",
                         sources.appointment_types.select("ApptTypeID", "ApptTypeName"), "ApptTypeID")
    return detail.select(*[f.name for f in schemas.DETAIL.fields], *extra)


def appointment_detail(sources: Sources, as_of: str | dt.date | None = None) -> DataFrame:
    """One row per fact appointment whose visit and booking dates both lie in
    the calendar, with clinic, provider, type and patient attributes."""
    return detail_rows(sources, as_of)


def kpi_from_star(fact: DataFrame, dim_date: DataFrame, dim_clinic: DataFrame, dim_provider: DataFrame,
                  dim_appt_type: DataFrame, keep_sums: bool = False, small: dict | None = None) -> DataFrame:
    """The KPI view over stored star tables: fact joined to calendar, clinic,
    provider and type by surrogate key, grouped by names.

    The fact is first summed per (date key, clinic key, provider key, type
    key); the calendar join is the range filter on those keys, and the
    surrogate-key joins run on the partial sums.  ``small`` maps dimension
    names to a size check already made (``DimClinic``: True, ...)."""
    small = small or {}
    days = F.broadcast(dim_date.select("DateKey", "Date"))
    if all(small.get(dim) for dim in ("DimClinic", "DimProvider", "DimApptType")):
        lookups = [dim_clinic.select("ClinicKey", "ClinicName"), dim_provider.select("ProviderKey", "ProviderName", "Specialty"),
                   dim_appt_type.select("ApptTypeKey", "ApptTypeName")]
        return finish_kpi(sums_by_name(fact.join(days, "DateKey"), "Date", lookups), keep_sums)
    named = partial_kpi_sums(fact, ["DateKey", "ClinicKey", "ProviderKey", "ApptTypeKey"]).join(days, "DateKey")
    named = lookup_join(named, dim_clinic.select("ClinicKey", "ClinicName"), "ClinicKey",
                        small=small.get("DimClinic"), hot_from=fact)
    named = lookup_join(named, dim_provider.select("ProviderKey", "ProviderName", "Specialty"), "ProviderKey",
                        small=small.get("DimProvider"), hot_from=fact)
    named = lookup_join(named, dim_appt_type.select("ApptTypeKey", "ApptTypeName"), "ApptTypeKey",
                        small=small.get("DimApptType"), hot_from=fact)
    rolled = named.groupBy(*NAME_GRAIN).agg(
        *[F.sum(c).cast("long").alias(c) for c in SUMS])
    return finish_kpi(rolled, keep_sums)


def detail_from_star(fact: DataFrame, dim_date: DataFrame, dim_clinic: DataFrame, dim_provider: DataFrame,
                     dim_appt_type: DataFrame, dim_patient: DataFrame, small: dict | None = None) -> DataFrame:
    """The detail view over stored star tables: both date keys must be in the calendar."""
    small = small or {}
    days = dim_date.select("DateKey", "Date")
    rows = fact.join(F.broadcast(days.withColumnRenamed("Date", "AppointmentDate")), "DateKey")
    rows = rows.join(F.broadcast(days.withColumnRenamed("DateKey", "BookedDateKey")
                                 .withColumnRenamed("Date", "BookedDate")), "BookedDateKey")
    patients = dim_patient.select("PatientKey", "Gender", "ZipCode", "DOB")
    rows = lookup_join(rows, patients, "PatientKey", sized_by=patients.select("PatientKey"),
                       small=small.get("DimPatient"), hot_from=fact)
    rows = lookup_join(rows, dim_clinic.select("ClinicKey", "ClinicName", "City", "StateCode"), "ClinicKey",
                       small=small.get("DimClinic"), hot_from=fact)
    rows = lookup_join(rows, dim_provider.select("ProviderKey", "ProviderName", "Specialty"), "ProviderKey",
                       small=small.get("DimProvider"), hot_from=fact)
    rows = lookup_join(rows, dim_appt_type.select("ApptTypeKey", "ApptTypeName"), "ApptTypeKey",
                       small=small.get("DimApptType"), hot_from=fact)
    return rows.select(*[f.name for f in schemas.DETAIL.fields])
