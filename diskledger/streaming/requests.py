"""Request logs read as streams.

Two patterns:

* Landing (``land_requests``): arriving request rows are appended, batch by
  batch, to a landing table through ``foreachBatch``, with the stream's
  progress in a checkpoint. A batch replayed after a stop appends the same
  rows again, which is harmless because every reader collapses rows by
  ``seq`` (copies of a request are identical). Outcomes are computed from the
  landed rows with the batch operator once the log is read, because a request
  arriving late with a lower ``seq`` can change the outcome of requests that
  arrived before it: only the whole log fixes the answer.
* Windowed counts (``request_rate_by_hour``): a streaming aggregation with a
  watermark that tolerates the promised lateness, dropping repeated
  deliveries within it. Its state holds only the hours inside the lateness
  horizon plus one row per (hour, action) seen.
"""

from __future__ import annotations

import uuid
import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from diskledger.operators import ingest, placement
from diskledger.sources.catalog import new_location, read_catalog, table_path, write_tables
from diskledger.sources.schemas import LOG_SCHEMAS

# Requests arrive at most 12 hours behind later ones; one hour more is margin.
LATENESS = "13 hours"


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p).isFile()


def _source(spark: SparkSession, path: str, name: str, max_files: int | None) -> DataFrame:
    """A file stream over ``path`` (a Parquet file or a folder of them), in arrival order.

    ``requested_at`` is stored as a UTC wall clock; it is read as a timestamp
    so that it can carry a watermark.
    """
    reader = spark.readStream.schema(LOG_SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if _is_file(spark, path):
        # A file source watches folders: watch the file's folder, matching only it.
        parent, base = path.rstrip("/").rsplit("/", 1)
        stream = reader.option("pathGlobFilter", base).parquet(parent)
    else:
        stream = reader.parquet(path)
    return stream


def land_requests(
    spark: SparkSession,
    source: str,
    name: str,
    landing: str,
    checkpoint: str,
    max_files: int | None = None,
) -> None:
    """Stream log ``name`` from ``source`` into ``landing`` until it is all read.

    Restartable: with the same ``checkpoint`` a new run continues after the
    last committed batch.
    """

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id)).write.mode("append").parquet(landing)

    query = (
        _source(spark, source, name, max_files)
        .writeStream.foreachBatch(append)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def landed(spark: SparkSession, landing: str, name: str) -> DataFrame:
    """The landed rows of log ``name``, one per request."""
    schema = T.StructType([*LOG_SCHEMAS[name].fields, T.StructField("_batch", T.LongType())])
    return spark.read.schema(schema).parquet(landing).drop("_batch").dropDuplicates(["seq"])


def stream_file_ingest(
    spark: SparkSession,
    folder: str,
    source: str | None = None,
    location: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Ingest the file request log read as a stream; returns seq, file_id, status.

    ``source`` is where requests arrive (default: the log in ``folder``);
    ``location`` holds the checkpoint, landed rows, files table and outcomes,
    and is what a restart reuses.
    """
    out = location or new_location(spark, "stream_file_ingest")
    land_requests(
        spark, source or table_path(folder, "file_requests"), "file_requests",
        f"{out}/landing", f"{out}/checkpoint", max_files,
    )
    c = read_catalog(spark, folder)
    new, applied = ingest.ingest_files(c, landed(spark, f"{out}/landing", "file_requests"))
    result = f"{out}/result-{_run_id(spark)}"
    write_tables(
        {"files": new.files, "outcomes": applied.select("seq", "file_id", "status")},
        result,
        list(c.sources.values()),
    )
    return spark.read.parquet(table_path(result, "outcomes"))


def stream_placement_requests(
    spark: SparkSession,
    folder: str,
    source: str | None = None,
    location: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Apply the placement log read as a stream; returns seq, action, status."""
    out = location or new_location(spark, "stream_placement_requests")
    land_requests(
        spark, source or table_path(folder, "placement_requests"), "placement_requests",
        f"{out}/landing", f"{out}/checkpoint", max_files,
    )
    c = read_catalog(spark, folder)
    new, applied = placement.apply_placement_log(c, landed(spark, f"{out}/landing", "placement_requests").drop("requested_at"))
    result = f"{out}/result-{_run_id(spark)}"
    write_tables(
        {
            "disks": new.disks,
            "file_placements": new.file_placements,
            "outcomes": applied.select("seq", "action", "status"),
        },
        result,
        list(c.sources.values()),
    )
    return spark.read.parquet(table_path(result, "outcomes"))


def request_rate_by_hour(
    spark: SparkSession,
    folder: str,
    source: str | None = None,
    location: str | None = None,
    max_files: int | None = None,
    lateness: str = LATENESS,
) -> DataFrame:
    """Placement requests per UTC hour of requested_at and action, from a stream.

    Rows that come more than ``lateness`` behind later ones may not be counted; a warning
    tells how many were left out in the latest batches that Spark keeps progress of.

    Each micro-batch writes the complete (small) table of hourly counts under
    its batch id; the answer is the last batch's table. A replayed batch
    writes the same table again, so restarts never double count.
    """
    out = location or new_location(spark, "request_rate_by_hour")
    counts_path = f"{out}/counts"

    def snapshot(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id)).write.mode("append").parquet(counts_path)

    stream = (
        _source(spark, source or table_path(folder, "placement_requests"), "placement_requests", max_files)
        .withColumn("requested_at", F.to_timestamp(F.concat(F.col("requested_at").cast("string"), F.lit("+00:00"))))
        .withWatermark("requested_at", lateness)
        .dropDuplicatesWithinWatermark(["seq"])
        .groupBy(F.window("requested_at", "1 hour").start.alias("window_start"), "action")
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    query = (
        stream.writeStream.outputMode("complete")
        .foreachBatch(snapshot)
        .option("checkpointLocation", f"{out}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    late = sum(state.numRowsDroppedByWatermark for batch in query.recentProgress for state in batch.stateOperators)
    if late:
        warnings.warn(f"{late} placement requests came more than {lateness} late and are not counted", stacklevel=2)
    counts = spark.read.parquet(counts_path)
    last = counts.agg(F.max("_batch").alias("_batch"))
    return (
        counts.join(last, "_batch")
        .groupBy(F.col("window_start").cast("timestamp").alias("window_start"), "action")
        .agg(F.max("requests").cast("bigint").alias("requests"))
    )


def _run_id(spark: SparkSession) -> str:
    return uuid.uuid4().hex
