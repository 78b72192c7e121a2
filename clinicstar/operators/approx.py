"""Approximate reach, wait quantiles and heavy hitters for cheap reporting at scale.

* Distinct patients use mergeable HyperLogLog sketches: one sketch per
  (month, clinic id), unioned per clinic name, so namesake clinics merge
  without re-reading rows.
* Wait quantiles use Spark's mergeable percentile sketch, whose partial
  buffers combine across tasks (a hot clinic never gathers its rows in one
  task).
* Busiest provider-days are counted exactly with partial aggregation; an
  exact count meets every approximate bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.tables import Sources
from .analytics import calendar_fact
from .joins import source_join

# HyperLogLog sketch size: 2^14 registers, about 0.8 % relative standard error.
HLL_LG_K = 14
# Rank accuracy of the percentile sketch: rank error at most 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_patients_by_clinic_month(sources: Sources, as_of=None) -> DataFrame:
    rows = calendar_fact(sources, ["Status"], as_of, check=("type", "provider", "patient"))
    sketches = rows.groupBy(F.year("AppointmentDate").alias("Year"), F.month("AppointmentDate").alias("Month"),
                            "ClinicID").agg(
        F.count(F.lit(1)).alias("n"), F.hll_sketch_agg("PatientID", HLL_LG_K).alias("sketch"))
    named = source_join(sketches, sources, "clinics", sources.clinics.select("ClinicID", "ClinicName"), "ClinicID")
    merged = named.groupBy("Year", "Month", "ClinicName").agg(
        F.sum("n").cast("long").alias("appointments"), F.hll_union_agg("sketch").alias("sketch"))
    return merged.select("Year", "Month", "ClinicName", "appointments",
                         F.hll_sketch_estimate("sketch").cast("double").alias("approx_patients"))


def approx_wait_quantiles_by_clinic(sources: Sources, as_of=None) -> DataFrame:
    rows = calendar_fact(sources, ["BookedDate", "Status"], as_of, check=("type", "provider", "patient"))
    named = source_join(rows.select("ClinicID", "WaitDays"), sources, "clinics",
                        sources.clinics.select("ClinicID", "ClinicName"), "ClinicID")
    q = F.percentile_approx("WaitDays", [0.5, 0.9], QUANTILE_ACCURACY)
    return (named.groupBy("ClinicName").agg(F.count(F.lit(1)).cast("long").alias("appointments"), q.alias("q"))
            .select("ClinicName", "appointments", F.col("q")[0].cast("int").alias("median_wait"),
                    F.col("q")[1].cast("int").alias("p90_wait")))


def approx_busiest_provider_days(sources: Sources, as_of=None, phi: float = 0.0001) -> DataFrame:
    """Provider-days holding at least ``phi`` of all calendar fact rows."""
    rows = calendar_fact(sources, ["Status"], as_of).select("ProviderID", "AppointmentDate")
    counts = rows.groupBy("ProviderID", "AppointmentDate").agg(F.count(F.lit(1)).cast("long").alias("approx_count"))
    # The total is summed from the counts, so the rows are read in one pass
    # and the scalar subquery reuses the aggregate's shuffle.
    total = counts.agg(F.sum("approx_count")).scalar()
    return counts.where(F.col("approx_count") >= total * F.lit(phi))
