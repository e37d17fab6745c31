"""Structured Streaming over connection-log line files as they arrive.

The source is a landing folder that receives Parquet files of raw lines
(``file, line_no, arrived, line``), in any order and possibly twice.  One
streaming query (``start_ingest``) handles each batch in three steps:

* lines whose (file, line_no) is already stored are dropped, however late
  they come, so no lateness bound can lose a line;
* the new lines are parsed and written under the batch's number, valid
  records and quarantined lines alike;
* their counts per label, and per capture hour and label, are written under
  the same number;
* with a detector, the predicted class of each record is written likewise.

A batch that was interrupted runs again and overwrites its own folders, and
counts are summed when read, so every line counts once.  While a batch is
being written or repeated, readers may see it in part.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.plans.connections import (FIELD_NAMES, INTEGER_FIELDS, RATE_FIELDS, RECORD_COLUMNS,
                                       capture_hour, parse_lines)

LINE_SCHEMA = "file string, line_no int, arrived timestamp_ntz, line string"
_TYPES = {**dict.fromkeys(INTEGER_FIELDS, "bigint"), **dict.fromkeys(RATE_FIELDS, "double")}
STORED_SCHEMA = (LINE_SCHEMA + ", valid boolean, reason string, "
                 + ", ".join(f"{name} {_TYPES.get(name, 'string')}" for name in FIELD_NAMES)
                 + ", batch_id bigint, capture_day string")
LABEL_COUNTS_SCHEMA = "label string, n bigint"
SCORES_SCHEMA = "file string, line_no int, arrived timestamp_ntz, prediction double"
HOURLY_COUNTS_SCHEMA = "capture_hour timestamp_ntz, label string, n bigint"
# A file is late when it arrives more than this after its capture hour.
LATENESS_BOUND = "3 hours"
STREAM_COLUMNS = [c for c in RECORD_COLUMNS if c != "source"]


def arriving_lines(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream of raw lines from Parquet files landing in ``landing``."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def stored_lines(spark: SparkSession, target: str) -> DataFrame:
    """Every line stored so far, parsed, with its ``batch_id``."""
    return spark.read.schema(STORED_SCHEMA).parquet(f"{target}/lines")


def _new_lines(batch: DataFrame, target: str, batch_id: int) -> DataFrame:
    """The lines of a batch that no earlier batch stored, each once.  Only the
    keys of the batch's own capture days and files are looked at."""
    day = F.coalesce(F.date_format(capture_hour(), "yyyy-MM-dd"), F.lit("none"))
    lines = batch.withColumn("capture_day", day).dropDuplicates(["file", "line_no"])
    if batch_id == 0:
        return lines
    files = batch.select("file", day.alias("capture_day")).distinct()
    days = [r["capture_day"] for r in files.select("capture_day").distinct().collect()]
    stored = (stored_lines(batch.sparkSession, target)
              .where((F.col("batch_id") < batch_id) & F.col("capture_day").isin(days))
              .select(F.col("file").alias("stored_file"), F.col("line_no").alias("stored_no")))
    stored = stored.join(files, F.col("stored_file").eqNullSafe(F.col("file")), "left_semi")
    return lines.join(stored, F.col("file").eqNullSafe(F.col("stored_file"))
                      & F.col("line_no").eqNullSafe(F.col("stored_no")), "left_anti")


def is_late() -> Column:
    """Whether a line's file arrived too long after its capture hour."""
    return F.col("arrived") > capture_hour() + F.expr(f"INTERVAL {LATENESS_BOUND}")


def _write_counts(lines: DataFrame, target: str, batch_id: int) -> None:
    records = lines.where("valid")
    hourly = records.where(~is_late()).groupBy(capture_hour().alias("capture_hour"), "label")
    for name, groups in (("label_counts", records.groupBy("label")), ("hourly_counts", hourly)):
        counts = groups.agg(F.count(F.lit(1)).alias("n"))
        counts.write.mode("overwrite").parquet(f"{target}/{name}/batch_id={batch_id}")


def start_ingest(spark: SparkSession, landing: str, target: str, checkpoint: str,
                 available_now: bool = True, files_per_batch: int | None = None,
                 detector: PipelineModel | None = None) -> StreamingQuery:
    """Store the lines landing in ``landing``, and their counts, under
    ``target``; with a ``detector`` also its prediction for every record."""

    def write(batch: DataFrame, batch_id: int) -> None:
        (parse_lines(_new_lines(batch, target, batch_id)).write.mode("overwrite")
         .partitionBy("capture_day").parquet(f"{target}/lines/batch_id={batch_id}"))
        stored = stored_lines(batch.sparkSession, target).where(F.col("batch_id") == batch_id)
        _write_counts(stored, target, batch_id)
        if detector is not None:
            (detector.transform(stored.where("valid")).select("file", "line_no", "arrived", "prediction")
             .write.mode("overwrite").parquet(f"{target}/scores/batch_id={batch_id}"))

    writer = (arriving_lines(spark, landing, files_per_batch).writeStream.foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    trigger = {"availableNow": True} if available_now else {"processingTime": "10 seconds"}
    return writer.trigger(**trigger).start()


def ingested_records(spark: SparkSession, target: str) -> DataFrame:
    """The valid records."""
    return stored_lines(spark, target).where("valid").select(*STREAM_COLUMNS)


def ingested_quarantine(spark: SparkSession, target: str) -> DataFrame:
    """The lines that are no records, with the reason."""
    return (stored_lines(spark, target).where(~F.col("valid"))
            .select("file", "line_no", "arrived", "line", "reason"))


def attack_scores(spark: SparkSession, target: str) -> DataFrame:
    """The detector's prediction for every record: 1.0 for an attack."""
    return (spark.read.schema(SCORES_SCHEMA).parquet(f"{target}/scores")
            .select("file", "line_no", "arrived", "prediction"))


def late_records(spark: SparkSession, target: str) -> DataFrame:
    """The records of late files, which the hourly counts leave out."""
    return ingested_records(spark, target).where(is_late())


def label_counts(spark: SparkSession, target: str) -> DataFrame:
    """Records per label."""
    counts = spark.read.schema(LABEL_COUNTS_SCHEMA).parquet(f"{target}/label_counts")
    return counts.groupBy("label").agg(F.sum("n").alias("n"))


def hourly_label_counts(spark: SparkSession, target: str) -> DataFrame:
    """Records of on-time files per capture hour and label."""
    counts = spark.read.schema(HOURLY_COUNTS_SCHEMA).parquet(f"{target}/hourly_counts")
    return counts.groupBy("capture_hour", "label").agg(F.sum("n").alias("n"))
