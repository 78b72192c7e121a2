"""Data-quality audits of the extracts: what the warehouse drops, repairs or merges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import dates
from ..functions import status as status_fn
from ..sources.tables import Sources
from .joins import lookup_join
from .star import current_appointments, matched_appointments, patient_ids, reporting_calendar


def orphan_appointments(sources: Sources) -> DataFrame:
    """Current appointments with at least one id that matches no lookup row."""
    current = current_appointments(sources.appointments, ["PatientID", "ProviderID", "ClinicID", "ApptTypeID"])
    lookups = [
        ("PatientID", patient_ids(sources.patients), "missing_patient"),
        ("ProviderID", sources.providers.select("ProviderID"), "missing_provider"),
        ("ClinicID", sources.clinics.select("ClinicID"), "missing_clinic"),
        ("ApptTypeID", sources.appointment_types.select("ApptTypeID"), "missing_type"),
    ]
    flagged = current
    for key, ids, flag in lookups:
        marker = f"_{flag}"
        flagged = lookup_join(flagged, ids.withColumn(marker, F.lit(True)), key, "left",
                              hot_from=sources.appointments)
        flagged = flagged.withColumn(flag, F.col(marker).isNull()).drop(marker)
    return (flagged.where(F.col("missing_patient") | F.col("missing_provider") | F.col("missing_clinic")
                          | F.col("missing_type"))
            .select("AppointmentID", "PatientID", "ProviderID", "ClinicID", "ApptTypeID", "missing_patient",
                    "missing_provider", "missing_clinic", "missing_type"))


def out_of_calendar_appointments(sources: Sources, as_of=None) -> DataFrame:
    """Fact appointments a view drops because a date falls outside the calendar."""
    bounds = reporting_calendar(as_of)
    rows = matched_appointments(sources, ["AppointmentDate", "BookedDate", "Status"])
    visit_in = dates.in_range("AppointmentDate", bounds)
    booked_in = dates.in_range("BookedDate", bounds)
    return (rows.where(~(visit_in & booked_in))
            .select("AppointmentID", "AppointmentDate", "BookedDate", visit_in.alias("in_kpi")))


def status_value_profile(appointments: DataFrame) -> DataFrame:
    """Each distinct Status string as keyed, its row count and canonical outcome."""
    return (appointments.groupBy("Status").agg(F.count(F.lit(1)).cast("long").alias("rows"))
            .withColumn("canonical", status_fn.canonical_status("Status")))


def namesake_groups(clinics: DataFrame, providers: DataFrame) -> DataFrame:
    """Clinic and provider names that several ids carry."""
    def groups(df: DataFrame, entity: str, name: str, key: str) -> DataFrame:
        ids = df.select(F.col(name).alias("name"), F.col(key).alias("id")).distinct()
        return (ids.groupBy("name").agg(F.count(F.lit(1)).cast("long").alias("ids"),
                                        F.sort_array(F.collect_list("id")).alias("id_list"))
                .where(F.col("ids") >= 2)
                .select(F.lit(entity).alias("entity"), "name", "ids", "id_list"))
    return (groups(clinics, "clinic", "ClinicName", "ClinicID")
            .unionByName(groups(providers, "provider", "ProviderName", "ProviderID")))


def late_loads_by_month(appointments: DataFrame) -> DataFrame:
    """Per visit month: extract rows, rows loaded after their visit day, that
    share, and the longest delay in days.

    Late rows revise days that reports have already shown; this is how much
    of each month arrived late."""
    late_days = F.datediff(F.to_date("CreatedAt"), F.col("AppointmentDate"))
    rows = appointments.where(F.col("AppointmentDate").isNotNull() & F.col("CreatedAt").isNotNull())
    return (rows.groupBy(F.trunc("AppointmentDate", "month").alias("visit_month"))
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(late_days > 0).alias("late_rows"),
                 F.max(F.greatest(late_days, F.lit(0))).alias("max_days_late"))
            .select("visit_month", "rows", "late_rows",
                    (F.col("late_rows").cast("double") / F.col("rows")).alias("late_share"), "max_days_late"))
