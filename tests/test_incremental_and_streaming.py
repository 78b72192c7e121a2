"""Incremental KPI upkeep and the streaming jobs agree with a full recompute."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from clinicstar import jobs, schemas
from clinicstar.operators import star
from clinicstar.session import DATABASES_CONF
from clinicstar.sources.tables import read_sources
from clinicstar.streaming import appointments as streaming


def same(a, b):
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_upsert_keeps_appointments_of_earlier_extracts(spark, scratch, small_dir):
    src = read_sources(spark, small_dir)
    for i in (0, 1):
        os.makedirs(f"{scratch}/{i}")
        for name in ("clinics", "providers", "appointment_types", "patients"):
            os.symlink(f"{small_dir}/{name}.parquet", f"{scratch}/{i}/{name}.parquet")
        src.appointments.where(F.col("AppointmentID") % 2 == i).write.parquet(f"{scratch}/{i}/appointments.parquet")
    spark.conf.set(DATABASES_CONF, "upsert_test_")
    try:
        jobs.upsert_current_appointments(spark, f"{scratch}/0")
        same(jobs.upsert_current_appointments(spark, f"{scratch}/1"), star.current_appointments(src.appointments))
    finally:
        spark.conf.unset(DATABASES_CONF)


def _split_files(spark, appointments, folder, parts):
    """Write the extract as several files, one per part of the id range."""
    bounded = appointments.withColumn("_part", F.pmod(F.col("AppointmentID"), F.lit(parts)))
    for i in range(parts):
        bounded.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{folder}/tmp-{i}")
    return [f"{folder}/tmp-{i}" for i in range(parts)]


def _stage(spark, part_dirs, source, names):
    for name in names:
        df = spark.read.schema(schemas.APPOINTMENTS).parquet(part_dirs[name])
        df.coalesce(1).write.mode("append").parquet(source)
