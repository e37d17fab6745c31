"""How traffic changes: attacks as incidents over time, and the distance between
the training and the test log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.ranking import running_sums
from tessera.operators.stats import unpivot_columns
from tessera.plans.connections import CONNECTION_RECORDS_SQL, NUMERIC_FIELDS, capture_hour, is_attack, records


def attack_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unbroken runs of capture hours that show the same attack on any sensor,
    with their records and sensors.  Late files count in their capture hour."""
    sensor = F.substring_index(F.element_at(F.split("file", "/"), -1), "-", 1)
    seen = (records(spark, data_dir, ("train", "test")).where(is_attack())
            .groupBy("label", capture_hour("file").alias("hour"), sensor.alias("sensor"))
            .agg(F.count(F.lit(1)).alias("n")))
    # Within a run, hours and their ranks go up together.
    number = F.unix_date(F.to_date("hour")) * 24 + F.hour("hour")
    rank = F.dense_rank().over(Window.partitionBy("label").orderBy("hour"))
    return (seen.withColumn("run", number - rank).groupBy("label", "run")
            .agg(F.min("hour").alias("first_hour"), F.max("hour").alias("last_hour"),
                 F.sum("n").alias("records"), F.count_distinct("sensor").alias("sensors")).drop("run"))


def connection_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each numeric field the greatest difference between the shares of
    training and test records up to some value, and the smallest such value.
    Both are null if one of the logs has no records.

    Records are counted per value first; the counts are then added up in order
    over all tasks, so a field may have any number of different values."""
    fields = [F.col(c).cast("double").alias(c) for c in NUMERIC_FIELDS]
    recs = records(spark, data_dir, ("train", "test")).select("source", *fields)
    train, test = (F.count_if(F.col("source") == source).alias(source) for source in ("train", "test"))
    counts = unpivot_columns(recs, ["source"], NUMERIC_FIELDS).groupBy("column_name", "value").agg(train, test)
    summed = running_sums(counts, "column_name", "value", {"train_upto": "train", "test_upto": "test"})
    sizes = recs.agg(train, test)
    distance = F.abs(F.try_divide("train_upto", sizes.select("train").scalar())
                     - F.try_divide("test_upto", sizes.select("test").scalar()))
    widest = summed.groupBy("column_name").agg(
        F.max(F.when(distance.isNotNull(), F.struct(distance.alias("distance"), (-F.col("value")).alias("minus")))
              ).alias("widest"))
    names = spark.createDataFrame([(c,) for c in NUMERIC_FIELDS], "column_name string")
    return names.join(widest, "column_name", "left").select(
        "column_name", F.col("widest.distance").alias("distance"), (0 - F.col("widest.minus")).alias("at_value"))


# ------------------------------------------------------------ reference

ATTACK_INCIDENTS_SQL = f"""
WITH attacks AS (
  SELECT label, regexp_extract(file, '([^/-]*)-[^/]*$', 1) AS sensor,
         strptime(regexp_extract(file, '([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}/[0-9]{{2}})/', 1), '%Y-%m-%d/%H') AS hour
  FROM ({CONNECTION_RECORDS_SQL}) WHERE label <> 'normal.'),
hours AS (
  SELECT label, hour, CASE WHEN hour - lag(hour) OVER (PARTITION BY label ORDER BY hour) = INTERVAL 1 HOUR
                           THEN 0 ELSE 1 END AS starts
  FROM (SELECT DISTINCT label, hour FROM attacks)),
runs AS (SELECT label, hour, sum(starts) OVER (PARTITION BY label ORDER BY hour) AS run FROM hours)
SELECT label, min(hour) AS first_hour, max(hour) AS last_hour, count(*) AS records,
       count(DISTINCT sensor) AS sensors
FROM attacks JOIN runs USING (label, hour) GROUP BY label, run
"""

CONNECTION_FIELD_DRIFT_SQL = f"""
WITH records AS (SELECT * FROM ({CONNECTION_RECORDS_SQL})),
long AS (""" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, source, CAST({c} AS DOUBLE) AS value FROM records" for c in NUMERIC_FIELDS) + """),
shares AS (
  SELECT DISTINCT column_name, value,
         count(*) FILTER (WHERE source = 'train') OVER upto / (SELECT count(*) FROM records WHERE source = 'train')
         - count(*) FILTER (WHERE source = 'test') OVER upto / (SELECT count(*) FROM records WHERE source = 'test')
         AS difference
  FROM long WINDOW upto AS (PARTITION BY column_name ORDER BY value))
SELECT column_name, abs(difference) AS distance, value AS at_value FROM shares
QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY abs(difference) DESC, value) = 1
"""
