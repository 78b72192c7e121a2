"""Loading, staging and the full warehouse refresh.

Layers follow the source system: ``raw`` receives the extracts, ``stg`` is a
validated copy, ``dm`` holds the star schema and the two reporting views.
Each is a database of the session's catalog (``sources.catalog``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from ..operators import marts, reports, star, validate
from ..operators.joins import BROADCAST_MAX_ROWS
from ..operators.validate import check_primary_key
from ..session import materialize
from ..sources import csv_io
from ..sources.catalog import Layers, Written, data_dictionary
from ..sources.tables import TABLE_NAMES, Sources

LOOKUPS = ("clinics", "providers", "appointment_types")
COUNTS = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("row_count", T.LongType())])
LAYER_COUNTS = T.StructType([T.StructField("layer", T.StringType()), T.StructField("table_name", T.StringType()),
                             T.StructField("row_count", T.LongType())])

VIEW_KPI = "vw_AppointmentKPI"
VIEW_DETAIL = "vw_AppointmentDetail"

# Star tables with their primary keys.
DM_KEYS = {
    "DimDate": ["DateKey"], "DimClinic": ["ClinicKey"], "DimProvider": ["ProviderKey"],
    "DimApptType": ["ApptTypeKey"], "DimPatient": ["PatientKey"], "FactAppointment": ["AppointmentID"],
}


def _declared(df: DataFrame, table: str) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.SOURCE_SCHEMAS[table].fields])


def load_lookup_tables(layers: Layers, sources: Sources) -> DataFrame:
    """Validate the three lookup extracts and write them to raw as full refreshes.

    Returns the row count per table; fails before writing anything if a table breaks its schema."""
    checked = {name: validate.checked_load(getattr(sources, name), name) for name in LOOKUPS}
    layers.publish(*[layers.write(df, "raw", name) for name, (df, _) in checked.items()])
    return _counts(layers.spark, [(name, rows) for name, (_, rows) in checked.items()])


def split_extract(appointments: DataFrame, days: int = 7) -> DataFrame:
    """The extract with the first ``rule`` that each row breaks, NULL for accepted rows.

    Accepted rows get their booking date repaired; the others keep every column as keyed."""
    ruled = _declared(appointments, "appointments").withColumn("rule", validate.first_broken_rule("appointments"))
    late = F.col("rule").isNull() & (F.col("BookedDate") > F.col("AppointmentDate"))
    return ruled.withColumn("BookedDate", F.when(late, F.date_sub("AppointmentDate", days)).otherwise(F.col("BookedDate")))


def _both_parts(split: DataFrame) -> tuple[DataFrame, DataFrame]:
    return split.where("rule is null").drop("rule"), split.where("rule is not null")


def ingest_appointment_extract(layers: Layers, appointments: DataFrame, days: int = 7) -> tuple[DataFrame, DataFrame]:
    """Validate the extract, quarantine failing rows, repair bookings dated
    after the visit and append the accepted rows to raw.

    Returns the accepted and the quarantined rows of this load.  Loading the
    same extract twice appends it twice: raw keeps every load."""
    accepted, quarantined = _both_parts(materialize(split_extract(appointments, days), "extract"))
    layers.append_table(accepted, "raw", "appointments")
    layers.append_table(quarantined, "raw", "appointments_quarantine")
    return accepted, quarantined


def stage_tables(layers: Layers, raw: Sources) -> DataFrame:
    """Copy the five raw tables to staging unchanged, enforcing the declared schemas; returns their row counts."""
    checked = {name: validate.checked_load(getattr(raw, name), name) for name in TABLE_NAMES}
    layers.publish(*[layers.write(df, "stg", name) for name, (df, _) in checked.items()])
    return _counts(layers.spark, [(name, rows) for name, (_, rows) in checked.items()])


def _counts(spark: SparkSession, rows: list[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(rows, COUNTS)


def build_star(layers: Layers, stg: Sources, as_of: str | dt.date | None = None) -> tuple[list[Written], dict[str, int]]:
    """Write the calendar, four dimensions, the fact and both views, and check
    every primary key on what was written.

    Returns the written tables, for the caller to publish, and their row counts.  A failed check raises."""
    calendar = star.dim_date(layers.spark, as_of).drop("IsoDayOfWeek")
    written = {name: layers.write(df, "dm", name) for name, df in ({"DimDate": calendar} | star.dimensions(stg)).items()}
    stored = {name: layers.read_written(w) for name, w in written.items()}
    written["FactAppointment"] = layers.write(star.fact_appointment(stg, dims=stored), "dm", "FactAppointment")
    stored["FactAppointment"] = layers.read_written(written["FactAppointment"])
    row_counts = {name: check_primary_key(stored[name], key, f"dm.{name}") for name, key in DM_KEYS.items()}
    small = {name: row_counts[name] <= BROADCAST_MAX_ROWS for name in DM_KEYS}
    kpi = marts.kpi_from_star(stored["FactAppointment"], stored["DimDate"], stored["DimClinic"],
                              stored["DimProvider"], stored["DimApptType"], small=small)
    detail = marts.detail_from_star(stored["FactAppointment"], stored["DimDate"], stored["DimClinic"],
                                    stored["DimProvider"], stored["DimApptType"], stored["DimPatient"], small=small)
    for name, df in ((VIEW_KPI, kpi), (VIEW_DETAIL, detail)):
        written[name] = layers.write(df, "dm", name)
        row_counts[name] = layers.read_written(written[name]).count()
    return list(written.values()), row_counts


def build_warehouse(layers: Layers, sources: Sources, as_of: str | dt.date | None = None) -> DataFrame:
    """Full refresh: extracts to raw, raw to staging, staging to the star schema and both views.

    Each layer is published once all of it is written; the star schema and
    views only after every primary key checks out, so a failed refresh leaves
    the published ones as they were.  Returns one row per table: layer, table_name, row_count."""
    spark = layers.spark
    loads = {name: validate.checked_load(getattr(sources, name), name)[0] for name in LOOKUPS}
    # Checking the extract again for the rejected rows costs less than storing one more copy of all its rows.
    accepted, quarantined = _both_parts(split_extract(sources.appointments))
    loads |= {"patients": _declared(sources.patients, "patients"), "appointments": accepted,
              "appointments_quarantine": quarantined}
    layers.publish(*[layers.write(df, "raw", name) for name, df in loads.items()])
    staged = stage_tables(layers, Sources(**{name: layers.read("raw", name) for name in TABLE_NAMES})).collect()
    written, row_counts = build_star(layers, Sources(**{name: layers.read("stg", name) for name in TABLE_NAMES}), as_of)
    layers.publish(*written)
    publish_views(spark, layers.read("dm", VIEW_KPI), layers.read("dm", VIEW_DETAIL))
    rows = [(layer, r.table_name, r.row_count) for layer in ("raw", "stg") for r in staged]
    return spark.createDataFrame(rows + [("dm", w.table, row_counts[w.table]) for w in written], LAYER_COUNTS)


def warehouse_catalog(layers: Layers, sources: Sources, as_of: str | dt.date | None = None) -> DataFrame:
    """Fill the databases with a full refresh and return their data dictionary, one row per table and column."""
    build_warehouse(layers, sources, as_of)
    return data_dictionary(layers, {"raw": TABLE_NAMES, "stg": TABLE_NAMES, "dm": (*DM_KEYS, VIEW_KPI, VIEW_DETAIL)})


def publish_views(spark: SparkSession, kpi: DataFrame, detail: DataFrame) -> DataFrame:
    """Register the KPI and detail views for this session under their fixed
    names and return their row counts as a full scan of each view sees them."""
    kpi.createOrReplaceTempView(VIEW_KPI)
    detail.createOrReplaceTempView(VIEW_DETAIL)
    return spark.sql(
        f"SELECT '{VIEW_KPI}' AS view_name, count(*) AS row_count FROM {VIEW_KPI} "
        f"UNION ALL SELECT '{VIEW_DETAIL}' AS view_name, count(*) AS row_count FROM {VIEW_DETAIL}")


def snapshot_extract(layers: Layers, kpi: DataFrame, detail: DataFrame) -> DataFrame:
    """Freeze the KPI and detail rows as snapshot tables that every report
    reads; returns the KPI snapshot as stored."""
    written = [layers.write(kpi, "snapshot", "kpi"), layers.write(detail, "snapshot", "detail")]
    layers.publish(*written)
    return layers.read_written(written[0])


def write_clustered_appointments(layers: Layers, current: DataFrame, partitions: int | None = None) -> DataFrame:
    """Write current appointments partitioned by visit month, each file sorted
    by clinic then provider, and return the rows written per month.

    Rows are range-partitioned on (month, clinic, provider) before the write,
    so a busy month is spread over several tasks instead of one."""
    n = partitions or int(layers.spark.conf.get("spark.sql.shuffle.partitions"))
    laid_out = (current.withColumn("visit_month", F.trunc("AppointmentDate", "month"))
                .repartitionByRange(n, "visit_month", "ClinicID", "ProviderID")
                .sortWithinPartitions("visit_month", "ClinicID", "ProviderID"))
    stored = layers.overwrite_table(laid_out, "clustered", "appointments", "visit_month")
    return stored.groupBy("visit_month").agg(F.count(F.lit(1)).cast("long").alias("row_count"))


def csv_round_trip(spark: SparkSession, df: DataFrame, folder: str, schema: T.StructType) -> DataFrame:
    """Export ``df`` as CSV into the new folder ``folder`` and read it back with ``schema``.

    The files are packed with gzip, as text takes many times the space of the stored tables."""
    csv_io.export_csv(df, folder, "gzip")
    return csv_io.read_csv(spark, folder, schema)


def dashboard_tables(layers: Layers, kpi_with_sums: DataFrame, detail: DataFrame) -> DataFrame:
    """The six result tables behind the dashboard, computed from one shared
    snapshot of the KPI and detail rows and published together.

    Returns one row per result table: table_name, row_count."""
    kpi = layers.overwrite_table(kpi_with_sums, "snapshot", "kpi")
    rows = layers.overwrite_table(detail, "snapshot", "detail")
    sheets = {
        "card_no_show_rate": reports.card_no_show_rate(kpi),
        "card_cancel_rate": reports.card_cancel_rate(kpi),
        "card_avg_wait_days": reports.card_avg_wait_days(kpi),
        "no_show_by_provider": reports.no_show_by_provider(kpi),
        "weekly_no_show_trend": reports.weekly_no_show_trend(kpi),
        "no_show_heatmap": reports.no_show_heatmap(rows),
    }
    written = [layers.write(df, "dashboard", name) for name, df in sheets.items()]
    layers.publish(*written)
    return _counts(layers.spark, [(w.table, layers.read_written(w).count()) for w in written])
