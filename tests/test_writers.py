"""Loads, the warehouse refresh, exports and snapshots, written and read back."""

import datetime as dt

import pytest

from clinicstar import schemas
from clinicstar.operators import marts
from clinicstar.plans import warehouse
from clinicstar.sources import csv_io
from clinicstar.sources.tables import read_sources
from fixtures import golden, lookups


def counts(df):
    return {(r[0], r[1]) if len(r) == 3 else r[0]: r[-1] for r in df.collect()}


def test_csv_round_trip_keeps_nulls_spaces_and_quotes(spark, scratch):
    # Rows made up for the test: a NULL and an empty zip code, spaces, quotes and accents.
    detail = spark.createDataFrame([
        (1, dt.date(2026, 1, 5), dt.date(2026, 1, 1), 4, "08:00:00", 20, " Completed", 'Clinic "A", East',
         "Town", "MO", "Ñorud, Zoë", "Obstetrics ", "Follow-Up", "Female", None, dt.date(1980, 1, 1)),
        (2, dt.date(2026, 1, 5), dt.date(2026, 1, 1), 4, "08:00:00", 20, "NoShow", "Clínica", "Town", "MO",
         "B", "C", "D", "Male", "", dt.date(1980, 1, 1)),
        (3, dt.date(2026, 1, 5), dt.date(2026, 1, 1), 4, "08:00:00", 20, "NoShow", "E", "Town", "MO",
         "B", "C", "D", "Male", "02134-0001", dt.date(1980, 1, 1)),
    ], schemas.DETAIL)
    back = warehouse.csv_round_trip(spark, detail, f"{scratch}/detail_csv", schemas.DETAIL)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, detail.collect()))
    assert all(f.endswith(".csv.gz") for f in back.inputFiles())


def test_csv_round_trip_packs_its_files(spark, scratch):
    kpi = marts.appointment_kpi(golden(spark))
    back = warehouse.csv_round_trip(spark, kpi, f"{scratch}/kpi_csv", schemas.KPI)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, kpi.collect()))
    assert all(f.endswith(".csv.gz") for f in back.inputFiles())
    header = spark.read.text(f"{scratch}/kpi_csv").first()[0]
    assert header == ",".join(schemas.KPI.names)


def test_csv_read_fails_on_malformed_lines(spark, scratch):
    path = f"{scratch}/bad_csv"
    spark.createDataFrame([("2026-01-05", "not a number")], "a string, b string").write.csv(path, header=True)
    with pytest.raises(Exception):
        csv_io.read_csv(spark, path, schemas.KPI).collect()


def test_views_are_queryable_by_name(spark, small_dir):
    src = read_sources(spark, small_dir)
    counts = {r.view_name: r.row_count for r in
              warehouse.publish_views(spark, marts.appointment_kpi(src), marts.appointment_detail(src)).collect()}
    assert counts["vw_AppointmentKPI"] == spark.sql("SELECT * FROM vw_AppointmentKPI").count()
    assert counts["vw_AppointmentDetail"] == spark.table("vw_AppointmentDetail").count()
