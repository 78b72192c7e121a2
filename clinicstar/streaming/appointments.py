"""Streaming ingest of the appointment extract and streaming upkeep of the KPI table.

Both jobs read the extract folder as a file stream and can be stopped and
restarted: Spark's stream checkpoint records which files each micro-batch
holds.  Late rows are ordinary rows here: nothing is dropped for lateness.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from ..plans import incremental
from ..plans.warehouse import split_extract
from ..sources.catalog import Layers
from ..sources.tables import Sources


def appointment_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The extract folder read as a stream with the declared schema.

    A single extract file is watched through its folder, restricted to that
    file name."""
    reader = spark.readStream.schema(schemas.APPOINTMENTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    source = source.rstrip("/")
    name = source.rsplit("/", 1)[-1]
    files = spark.read.schema(schemas.APPOINTMENTS).parquet(source).inputFiles()
    if len(files) == 1 and files[0].rstrip("/").rsplit("/", 1)[-1] == name:
        return reader.option("pathGlobFilter", name).parquet(source.rsplit("/", 1)[0])
    return reader.parquet(source)


def run_ingest(spark: SparkSession, source: str, folder: str, checkpoint: str,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Process everything available now into ``folder``, then return the accepted rows stored there.

    Validation and repair look at one row at a time, so the stream writes files
    itself: its sink lists the files of each finished micro-batch, and readers take only those."""
    split = split_extract(appointment_stream(spark, source, max_files_per_trigger))
    query = (split.withColumn("accepted", F.col("rule").isNull()).writeStream.partitionBy("accepted").format("parquet")
             .option("path", folder).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    stored = T.StructType([*schemas.APPOINTMENTS.fields, T.StructField("rule", T.StringType()),
                           T.StructField("accepted", T.BooleanType())])
    return spark.read.schema(stored).parquet(folder).where("accepted").select(*schemas.APPOINTMENTS.names)


def run_kpi(spark: SparkSession, source: str, sources: Sources, layers: Layers, checkpoint: str,
            as_of: str | dt.date | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Process everything available now, then return the stored KPI table.

    Merging a micro-batch again changes nothing, so a batch replayed after a stop does no harm."""
    query = (appointment_stream(spark, source, max_files_per_trigger).writeStream
             .foreachBatch(lambda batch, _: incremental.refresh(layers, sources, batch, as_of))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if layers.exists(incremental.LIVE, "kpi"):
        return incremental.stored_table(layers, "kpi")
    return spark.createDataFrame([], schemas.KPI)
