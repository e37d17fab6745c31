"""Connection-log records: parsing, quarantine, incremental loading and the
counting and profiling queries over them.

Input tables ``netlog_train`` and ``netlog_test`` hold one raw line per row
with its capture file, 1-based line number and arrival time.  A line is a
record when it has exactly 42 comma-separated fields, integer fields 0, 4
and 5 are ASCII digits that fit a bigint, fields 6 to 40 are unsigned
decimal numerals, fields 1 to 3 are non-empty and the label ends in '.'
after at least one character.  Text keeps its written form (no trimming, no
case change).  Rows sharing (file, line_no) are re-deliveries of one line and
count once.

Attack means any label other than exactly ``normal.``.
"""

from __future__ import annotations

import uuid
from functools import reduce
from itertools import combinations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.joins import broadcast_if_small
from tessera.operators.ranking import rank_rows, top_k
from tessera.operators.sampling import sample_fixed_size, sample_fraction
from tessera.operators.sets import subtract_rows
from tessera.operators.stats import column_stats, unpivot_columns
from tessera.sources.tables import read_table
from tessera.session import in_bounded_tasks, scratch_path, written_once

SYMBOLIC_FIELDS = ["protocol_type", "service", "flag"]
INTEGER_FIELDS = ["duration", "src_bytes", "dst_bytes"]
RATE_FIELDS = [f"f{i:02d}" for i in range(6, 41)]
# All 42 fields in line order.
FIELD_NAMES = (["duration", "protocol_type", "service", "flag", "src_bytes", "dst_bytes"]
               + RATE_FIELDS + ["label"])
# The 38 numeric fields in line order (symbolic fields and label left out).
NUMERIC_FIELDS = ["duration", "src_bytes", "dst_bytes"] + RATE_FIELDS
# Duration plus fields 4 to 13: the inputs of the logistic attack model.
LOGISTIC_FIELDS = ["duration", "src_bytes", "dst_bytes"] + [f"f{i:02d}" for i in range(6, 14)]
RECORD_COLUMNS = ["file", "line_no", "arrived", "source"] + FIELD_NAMES
NORMAL_LABEL = "normal."
TABLES = {"train": "netlog_train", "test": "netlog_test"}
# Lines that a task sorts, to find copies, and parses.
LOAD_TASK_LINES = 100_000
# Declared, so that a load without any lines can be read too.
LOAD_SCHEMAS = {
    "loads": "file string, line_no int, arrived timestamp_ntz, " + ", ".join(
        f"{name} {'bigint' if name in INTEGER_FIELDS else 'double' if name in RATE_FIELDS else 'string'}"
        for name in FIELD_NAMES) + ", line string, reason string, source string, status string, load_id string",
    "files": "file string, load_id string"}


# ---------------------------------------------------------------- loading

def log_lines(spark: SparkSession, data_dir: str, sources=("train",)) -> DataFrame:
    """Raw rows of the chosen tables with a ``source`` column."""
    frames = [read_table(spark, data_dir, TABLES[s]).withColumn("source", F.lit(s)) for s in sources]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Each (file, line_no) once.  Copies are identical rows, so any copy
    serves; the aggregation drops copies on the map side before shuffling."""
    return lines.dropDuplicates(["file", "line_no"])


_NUMERAL = "(?:[0-9]+(?:\\.[0-9]*)?|\\.[0-9]+)"
# The whole-line shape of a record: integer fields 0, 4 and 5, non-empty
# symbolic fields 1 to 3, 35 unsigned decimals, a label ending in '.'.
RECORD_PATTERN = ("\\A[0-9]+,[^,]+,[^,]+,[^,]+,[0-9]+,[0-9]+"
                  + f"(?:,{_NUMERAL}){{35}}" + ",[^,]+\\.\\z")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Typed fields plus ``valid`` and ``reason`` ('field_count' or
    'bad_value', null for records) for every line; the raw ``line`` stays.
    Lines that are no records have no decimals.

    Validity is one anchored regular expression over the whole line plus a
    bigint range check of the three integer fields.  The 35 decimals are read by
    one ``from_csv``: with a cast for each, the code for a line grows so long
    that the JVM takes most of the loading time to compile and run it."""
    keep = list(lines.columns)
    f = F.col("_f")
    texts = [F.get(f, F.lit(i)).try_cast("bigint").alias(name) if name in INTEGER_FIELDS
             else F.get(f, F.lit(i)).alias(name)
             for i, name in enumerate(FIELD_NAMES) if name not in RATE_FIELDS]
    # 41 commas means 42 fields.
    commas = F.length("line") - F.length(F.replace("line", F.lit(","), F.lit("")))
    # Integer fields are ASCII digits by the pattern, so only those too large have no bigint.
    fits = reduce(Column.__and__, [F.col(name).isNotNull() for name in INTEGER_FIELDS])
    good_values = F.col("line").rlike(RECORD_PATTERN) & fits
    reason = (F.when(commas != 41, F.lit("field_count"))
              .when(~F.coalesce(good_values, F.lit(False)), F.lit("bad_value")))
    # Only digits, points and commas, once the line is a record.
    decimals = F.substring_index(F.substring_index("line", ",", 41), ",", -len(RATE_FIELDS))
    rates = F.from_csv(F.when(F.col("reason").isNull(), decimals), ", ".join(f"{name} double" for name in RATE_FIELDS))
    return (lines.select(*keep, F.split("line", ",", -1).alias("_f")).select(*keep, *texts)
            .withColumn("reason", reason).withColumn("_rates", rates)
            .select(*keep, *[F.col(f"_rates.{name}" if name in RATE_FIELDS else name) for name in FIELD_NAMES],
                    "reason", F.col("reason").isNull().alias("valid")))


def parsed_lines(spark: SparkSession, data_dir: str, sources=("train",)) -> DataFrame:
    return parse_lines(distinct_lines(log_lines(spark, data_dir, sources)))


def records(spark: SparkSession, data_dir: str, sources=("train",), with_line: bool = False) -> DataFrame:
    """Valid records, each (file, line_no) once, in the declared schema.

    They come from the session's typed tables, so only the first query after
    new files have arrived parses any lines, and later ones read the columns
    and rows they need."""
    tables = [loaded_records(spark, typed_log(spark, data_dir, s), with_line) for s in sources]
    return reduce(DataFrame.unionByName, tables)


# Typed tables of this process's sessions: by application, folder and source,
# the input files (path, size, modification time) that were loaded and the table.
_typed_logs: dict[tuple, tuple[frozenset, str]] = {}


def typed_log(spark: SparkSession, data_dir: str, source: str) -> str:
    """The folder of the typed table of one log, brought up to date first.

    If input files were added, the capture files they bring are loaded.  If
    some were changed or removed, the table is built anew."""
    key = (spark.sparkContext.applicationId, data_dir, source)
    info = ["file_path", "file_size", "file_modification_time"]
    found = frozenset(map(tuple, read_table(spark, data_dir, TABLES[source])
                          .select(*[f"_metadata.{i}" for i in info]).distinct().collect()))
    known, target = _typed_logs.get(key, (None, None))
    if known == found:
        return target
    if known is None or not known <= found:
        target = scratch_path(spark, f"typed-{source}-log")
    load_connection_logs(spark, data_dir, target, (source,))
    _typed_logs[key] = found, target
    return target


def is_attack(label: str = "label") -> Column:
    return F.col(label) != F.lit(NORMAL_LABEL)


def class_name(label: str = "label") -> Column:
    return F.when(is_attack(label), F.lit("attack")).otherwise(F.lit("normal"))


def capture_hour(file_col: str = "file") -> Column:
    """The capture hour named in a path ``.../YYYY-MM-DD/HH/...``."""
    day = F.regexp_extract(F.col(file_col), "([0-9]{4}-[0-9]{2}-[0-9]{2})/([0-9]{2})/", 1)
    hour = F.regexp_extract(F.col(file_col), "([0-9]{4}-[0-9]{2}-[0-9]{2})/([0-9]{2})/", 2)
    stamp = F.concat(day, F.lit(" "), hour, F.lit(":00:00"))
    return F.when(day != "", F.to_timestamp_ntz(stamp, F.lit("yyyy-MM-dd HH:mm:ss")))


# --------------------------------------------------------- ingest job

def load_connection_logs(spark: SparkSession, data_dir: str, target: str,
                         sources=("train", "test")) -> str:
    """Load capture files not yet loaded into ``target``; return the load id.

    Each run writes one folder ``target/loads/load_id=<id>`` holding typed
    records (``status=record``) and quarantined lines (``status=quarantine``)
    in a single job, then appends ``<id>`` to ``target/commits``.  Readers
    only see committed loads, so a run stopped at any point leaves nothing
    visible and the next run loads the same files again: no loss, no
    duplicates.  Files already in a committed load are skipped, including
    late re-deliveries of them.
    """
    lines = log_lines(spark, data_dir, sources)
    committed = committed_loads(spark, target)
    if committed:
        loaded = broadcast_if_small(_committed_rows(spark, target, committed, "files").select("file"))
        lines = lines.join(loaded, "file", "left_anti")
    load_id = uuid.uuid4().hex
    parsed = parse_lines(distinct_lines(in_bounded_tasks(lines, ["file", "line_no"], LOAD_TASK_LINES)))
    out = parsed.select(
        *RECORD_COLUMNS, "line", "reason",
        F.when(F.col("valid"), F.lit("record")).otherwise(F.lit("quarantine")).alias("status"))
    load = f"{target}/loads/load_id={load_id}"
    out.write.partitionBy("status").parquet(load)
    # The next load looks up this short list, not the loaded lines.
    (spark.read.schema(out.schema).parquet(load).select("file").distinct()
     .write.parquet(f"{target}/files/load_id={load_id}"))
    commit_load(spark, target, load_id)
    return load_id


def commit_load(spark: SparkSession, target: str, load_id: str) -> None:
    """Make a completely written load visible to readers."""
    spark.createDataFrame([(load_id,)], "load_id string").write.mode("append").parquet(f"{target}/commits")


def committed_loads(spark: SparkSession, target: str) -> list[str]:
    try:
        rows = spark.read.parquet(f"{target}/commits").select("load_id").collect()
    except Exception as exc:  # no commit yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return []
        raise
    return sorted({r[0] for r in rows})


def _committed_rows(spark: SparkSession, target: str, committed: list[str], part: str = "loads") -> DataFrame:
    return (spark.read.schema(LOAD_SCHEMAS[part]).parquet(f"{target}/{part}")
            .where(F.col("load_id").isin(committed)))


def loaded_records(spark: SparkSession, target: str, with_line: bool = False) -> DataFrame:
    """The committed typed records; every ``<query>_of`` function of this
    module runs on them (``with_line=True`` for those that need the text)."""
    committed = committed_loads(spark, target)
    return (_committed_rows(spark, target, committed).where(F.col("status") == "record")
            .select(*RECORD_COLUMNS, *(["line"] if with_line else [])))


def loaded_quarantine(spark: SparkSession, target: str) -> DataFrame:
    committed = committed_loads(spark, target)
    return (_committed_rows(spark, target, committed).where(F.col("status") == "quarantine")
            .select("source", "file", "line_no", "line", "reason"))


def ingest_connection_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """All records of the training and test logs from their typed tables, after
    loading what has arrived (one row per record, re-delivered lines once)."""
    return records(spark, data_dir, ("train", "test"))


def connection_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of both logs that are not valid records, with the reason."""
    return reduce(DataFrame.unionByName,
                  [loaded_quarantine(spark, typed_log(spark, data_dir, s)) for s in TABLES])


def connection_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per capture file: arrival, deliveries (most copies of one line),
    distinct lines, valid and invalid lines, and whether it arrived more than
    three hours after its capture hour."""
    raw = log_lines(spark, data_dir, ("train", "test"))
    per_line = raw.groupBy("source", "file", "line_no").agg(
        F.count(F.lit(1)).alias("copies"), F.min("arrived").alias("arrived"), F.first("line").alias("line"))
    parsed = parse_lines(per_line)
    per_file = parsed.groupBy("source", "file").agg(
        F.min("arrived").alias("arrived"),
        F.max("copies").alias("deliveries"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("valid")).alias("valid"),
        F.count_if(~F.col("valid")).alias("invalid"))
    hour = capture_hour("file")
    return per_file.select(
        "source", "file", hour.alias("capture_hour"), "arrived", "deliveries", "lines",
        F.col("valid").cast("bigint").alias("valid"), F.col("invalid").cast("bigint").alias("invalid"),
        (F.col("arrived") > hour + F.expr("INTERVAL 3 HOURS")).alias("late"))


def sensor_of(file_col: str = "file") -> Column:
    """The sensor named in a capture file name ``.../sNN-...``."""
    return F.regexp_extract(F.col(file_col), "/(s[0-9]+)-[^/]*$", 1)


def late_files_by_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log and sensor: capture files, files that arrived more than three
    hours after their capture hour, their share, and the longest delay in
    hours between the capture hour and arrival."""
    audit = connection_file_audit(spark, data_dir)
    delay = (F.unix_micros(F.col("arrived").cast("timestamp"))
             - F.unix_micros(F.col("capture_hour").cast("timestamp"))) / F.lit(3.6e9)
    return (audit.groupBy("source", sensor_of("file").alias("sensor"))
            .agg(F.count(F.lit(1)).alias("files"), F.count_if("late").alias("late_files"),
                 F.max(delay).alias("max_delay_hours"))
            .withColumn("late_share", F.col("late_files") / F.col("files")))


# ------------------------------------------------------ line queries

def count_lines_containing(spark: SparkSession, data_dir: str, text: str = NORMAL_LABEL) -> DataFrame:
    """Distinct training lines, valid or not, and those containing ``text``
    as a literal substring."""
    lines = distinct_lines(log_lines(spark, data_dir))
    return lines.agg(F.count(F.lit(1)).alias("lines"),
                     F.count_if(F.col("line").contains(text)).alias("matching"))


def any_field_equals_count_of(recs: DataFrame, text: str = NORMAL_LABEL) -> DataFrame:
    """Records with at least one comma field exactly equal to ``text``."""
    return recs.agg(F.count_if(F.array_contains(F.split("line", ",", -1), text)).alias("matching"))


def any_field_equals_count(spark: SparkSession, data_dir: str, text: str = NORMAL_LABEL) -> DataFrame:
    """``any_field_equals_count_of`` over the records parsed from the training log in ``data_dir``."""
    return any_field_equals_count_of(records(spark, data_dir, with_line=True), text=text)


def novel_test_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test log lines, valid or not, whose text never occurs in the training log:
    the traffic on which a detector can't rely on having seen it."""
    test = distinct_lines(log_lines(spark, data_dir, ("test",))).select("file", "line_no", "line")
    return subtract_rows(test, log_lines(spark, data_dir), ["line"])


def subtract_normal_lines(spark: SparkSession, data_dir: str, text: str = NORMAL_LABEL) -> DataFrame:
    """Training rows whose line equals no line containing ``text``.

    A line equal to some line containing ``text`` contains it too, so the
    set difference is decided by each row's own text: a filter gives it
    without shuffling rows to compare them (``operators.sets.subtract_rows``
    is the general anti-join form)."""
    other = log_lines(spark, data_dir).where(~F.col("line").contains(text))
    return distinct_lines(other.select("file", "line_no", "line"))


# ------------------------------------------------- record aggregates

def connection_counts_of(recs: DataFrame) -> DataFrame:
    return recs.agg(F.count(F.lit(1)).alias("total"),
                    F.count_if(~is_attack()).alias("normal"),
                    F.count_if(is_attack()).alias("attack"))


def connection_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``connection_counts_of`` over the records parsed from the training log in ``data_dir``."""
    return connection_counts_of(records(spark, data_dir))


def duration_totals_by_class_of(recs: DataFrame) -> DataFrame:
    d = F.col("duration").cast("decimal(38,0)")
    return recs.agg(
        F.coalesce(F.sum(d), F.lit(0)).cast("bigint").alias("total_duration"),
        F.coalesce(F.sum(F.when(~is_attack(), d)), F.lit(0)).cast("bigint").alias("normal_duration"),
        F.coalesce(F.sum(F.when(is_attack(), d)), F.lit(0)).cast("bigint").alias("attack_duration"))


def duration_totals_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """``duration_totals_by_class_of`` over the records parsed from the training log in ``data_dir``."""
    return duration_totals_by_class_of(records(spark, data_dir))


def mean_duration_by_class_of(recs: DataFrame) -> DataFrame:
    return (recs.groupBy(class_name().alias("class"))
            .agg(F.count(F.lit(1)).alias("n"), F.sum("duration").alias("total_duration"))
            .withColumn("mean_duration", F.col("total_duration") / F.col("n")))


def mean_duration_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """``mean_duration_by_class_of`` over the records parsed from the training log in ``data_dir``."""
    return mean_duration_by_class_of(records(spark, data_dir))


def duration_by_label_of(recs: DataFrame) -> DataFrame:
    """Count, total and mean duration per label, ranked by mean (1 = highest,
    ties by label ascending)."""
    per_label = (recs.groupBy("label")
                 .agg(F.count(F.lit(1)).alias("n"), F.sum("duration").alias("total_duration"))
                 .withColumn("mean_duration", F.col("total_duration") / F.col("n")))
    ranked = rank_rows(per_label, [F.col("mean_duration").desc(), F.col("label").asc()], "mean_rank")
    return ranked.select("label", "n", "total_duration", "mean_duration",
                         F.col("mean_rank").cast("int").alias("mean_rank"))


def duration_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """``duration_by_label_of`` over the records parsed from the training log in ``data_dir``."""
    return duration_by_label_of(records(spark, data_dir))


def label_counts_of(recs: DataFrame) -> DataFrame:
    return recs.groupBy("label").agg(F.count(F.lit(1)).alias("n"))


def label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_counts_of(records(spark, data_dir))


def protocol_counts_of(recs: DataFrame) -> DataFrame:
    return recs.groupBy("protocol_type").agg(F.count(F.lit(1)).alias("n"))


def protocol_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return protocol_counts_of(records(spark, data_dir))


def long_no_reply(min_duration: int = 1000) -> Column:
    return (F.col("duration") > min_duration) & (F.col("dst_bytes") == 0)


def long_no_reply_by_protocol_of(recs: DataFrame) -> DataFrame:
    return (recs.where(long_no_reply()).groupBy("protocol_type")
            .agg(F.count(F.lit(1)).alias("n")))


def long_no_reply_by_protocol(spark: SparkSession, data_dir: str) -> DataFrame:
    """``long_no_reply_by_protocol_of`` over the records parsed from the training log in ``data_dir``."""
    return long_no_reply_by_protocol_of(records(spark, data_dir))


TCP_LONG_NO_REPLY_STATEMENT = """
SELECT file, line_no, duration, dst_bytes
FROM connection_records
WHERE protocol_type = 'tcp' AND duration > 1000 AND dst_bytes = 0
"""


def tcp_long_no_reply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long TCP connections with no reply bytes, answered in SQL over all training
    records, registered as the view ``connection_records``."""
    records(spark, data_dir).createOrReplaceTempView("connection_records")
    return spark.sql(TCP_LONG_NO_REPLY_STATEMENT)


def long_no_reply_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = tcp_long_no_reply(spark, data_dir)
    return rows.select("file", "line_no", F.format_string(
        "Duration: %d, Dest. bytes: %d", "duration", "dst_bytes").alias("summary"))


def protocol_attack_counts_of(recs: DataFrame) -> DataFrame:
    return (recs.groupBy("protocol_type", class_name().alias("class"))
            .agg(F.count(F.lit(1)).alias("n")))


def protocol_attack_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``protocol_attack_counts_of`` over the records parsed from the training log in ``data_dir``."""
    return protocol_attack_counts_of(records(spark, data_dir))


def protocol_attack_empty_reply_counts_of(recs: DataFrame) -> DataFrame:
    return (recs.groupBy("protocol_type", class_name().alias("class"),
                         (F.col("dst_bytes") == 0).alias("empty_reply"))
            .agg(F.count(F.lit(1)).alias("n")))


def protocol_attack_empty_reply_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``protocol_attack_empty_reply_counts_of`` over the records parsed from the training log in ``data_dir``."""
    return protocol_attack_empty_reply_counts_of(records(spark, data_dir))


def distinct_categories_of(recs: DataFrame) -> DataFrame:
    long = unpivot_columns(recs, [], SYMBOLIC_FIELDS)
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))


def distinct_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """``distinct_categories_of`` over the records parsed from the training log in ``data_dir``."""
    return distinct_categories_of(records(spark, data_dir))


def protocol_service_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (observed protocol, observed service) pair with its record count,
    0 when the pair never occurs together."""
    recs = records(spark, data_dir).select("protocol_type", "service")
    # The pair counts feed both the protocol list and the final join; keep
    # the small aggregate instead of parsing the log twice.
    pairs = recs.groupBy("protocol_type", "service").agg(F.count(F.lit(1)).alias("n")).persist()
    # Both value lists are short, and every pair of them is asked for.
    grid = pairs.select("service").distinct().crossJoin(pairs.select("protocol_type").distinct())
    return (grid.join(pairs, ["protocol_type", "service"], "left")
            .select("protocol_type", "service", F.coalesce("n", F.lit(0)).alias("n")))


def first_records_of(recs: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` records by arrival, then file, then line number."""
    order = [F.col("arrived").asc(), F.col("file").asc(), F.col("line_no").asc()]
    return top_k(recs, n, order, "position").select("position", "file", "line_no", "line")


def first_records(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """``first_records_of`` over the records parsed from the training log in ``data_dir``."""
    return first_records_of(records(spark, data_dir, with_line=True), n=n)


# ------------------------------------------------------- feature rows

def connection_feature_vectors_of(recs: DataFrame) -> DataFrame:
    return recs.select("file", "line_no", "label",
                       F.array(*[F.col(c).cast("double") for c in NUMERIC_FIELDS]).alias("features"))


def connection_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """``connection_feature_vectors_of`` over the records parsed from the training log in ``data_dir``."""
    return connection_feature_vectors_of(records(spark, data_dir))


def labeled_points(recs: DataFrame) -> DataFrame:
    """Label 1.0 for attack, 0.0 for normal; the 11 logistic inputs as doubles."""
    return recs.select("file", "line_no", is_attack().cast("double").alias("label"),
                       F.array(*[F.col(c).cast("double") for c in LOGISTIC_FIELDS]).alias("features"))


def connection_labeled_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return labeled_points(records(spark, data_dir))


connection_labeled_points_of = labeled_points


STAT_COLUMNS = ["column_name", "mean", "variance", "stddev", "min", "max", "n", "nonzero"]


def connection_column_stats_of(recs: DataFrame) -> DataFrame:
    return column_stats(recs, NUMERIC_FIELDS).select(*STAT_COLUMNS)


def connection_column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return connection_column_stats_of(records(spark, data_dir))


def connection_stats_by_label_of(recs: DataFrame) -> DataFrame:
    return column_stats(recs, NUMERIC_FIELDS, ["label"]).select("label", *STAT_COLUMNS)


def connection_stats_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return connection_stats_by_label_of(records(spark, data_dir))


def connection_field_correlations_of(recs: DataFrame) -> DataFrame:
    """Pearson's coefficient of every two numeric fields; null where a field
    has fewer than two different values."""
    numbers = recs.select(F.array(*[F.col(c).cast("double") for c in NUMERIC_FIELDS]).alias("x"))
    # The matrix takes several passes over the fields, so they are written once.
    values = written_once(numbers, "field-values")
    varied = values.limit(2).count() == 2
    matrix = Correlation.corr(values.select(array_to_vector("x").alias("x")), "x").first()[0] if varied else None
    rows = [(a, b, float(matrix[i, j]) if varied and matrix[i, j] == matrix[i, j] else None)
            for (i, a), (j, b) in combinations(enumerate(NUMERIC_FIELDS), 2)]
    return recs.sparkSession.createDataFrame(rows, "field_a string, field_b string, correlation double")


def connection_field_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """``connection_field_correlations_of`` over the records parsed from the training log in ``data_dir``."""
    return connection_field_correlations_of(records(spark, data_dir))


def duration_profile_by_label_of(recs: DataFrame) -> DataFrame:
    stats = column_stats(recs, ["duration"], ["label"])
    return stats.select("label", "mean", "stddev", "min", "max", "n")


def duration_profile_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return duration_profile_by_label_of(records(spark, data_dir))


def distinct_record_counts_of(recs: DataFrame) -> DataFrame:
    return (recs.groupBy("label")
            .agg(F.count(F.lit(1)).alias("records"), F.count_distinct("line").alias("distinct_contents"))
            .withColumn("repeat_share", 1 - F.col("distinct_contents") / F.col("records")))


def distinct_record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``distinct_record_counts_of`` over the records parsed from the training log in ``data_dir``."""
    return distinct_record_counts_of(records(spark, data_dir, with_line=True))


def approx_distinct_signatures_of(recs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per label: exact record count and a HyperLogLog++ estimate of the
    distinct line texts (relative standard deviation ``rsd``)."""
    return recs.groupBy("label").agg(F.count(F.lit(1)).alias("n"),
                                     F.approx_count_distinct("line", rsd).alias("approx_distinct"))


def approx_distinct_signatures(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """``approx_distinct_signatures_of`` over the records parsed from the training log in ``data_dir``."""
    return approx_distinct_signatures_of(records(spark, data_dir, with_line=True), rsd=rsd)


def approx_duration_quantiles_of(recs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per label: duration quartiles and 99th percentile from a mergeable
    quantile summary with rank error at most 1/``accuracy``."""
    qs = F.percentile_approx("duration", [0.25, 0.5, 0.75, 0.99], accuracy)
    per = recs.groupBy("label").agg(F.count(F.lit(1)).alias("n"), qs.alias("_q"))
    return per.select("label", "n", *[F.col("_q")[i].cast("double").alias(name)
                                      for i, name in enumerate(["q25", "q50", "q75", "q99"])])


def approx_duration_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """``approx_duration_quantiles_of`` over the records parsed from the training log in ``data_dir``."""
    return approx_duration_quantiles_of(records(spark, data_dir), accuracy=accuracy)


def service_attack_rates_of(recs: DataFrame) -> DataFrame:
    """Services ranked by attack share (ties: more records first, then name)."""
    per = (recs.groupBy("service")
           .agg(F.count(F.lit(1)).alias("n"), F.count_if(is_attack()).alias("attacks"))
           .withColumn("attack_share", F.col("attacks") / F.col("n")))
    ranked = rank_rows(per, [F.col("attack_share").desc(), F.col("n").desc(), F.col("service").asc()],
                       "share_rank")
    return ranked.select("service", "n", "attacks", "attack_share",
                         F.col("share_rank").cast("int").alias("share_rank"))


def service_attack_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """``service_attack_rates_of`` over the records parsed from the training log in ``data_dir``."""
    return service_attack_rates_of(records(spark, data_dir))


def hourly_label_counts_of(recs: DataFrame) -> DataFrame:
    return (recs.groupBy(capture_hour("file").alias("capture_hour"), "label")
            .agg(F.count(F.lit(1)).alias("n")))


def hourly_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``hourly_label_counts_of`` over the records parsed from the training log in ``data_dir``."""
    return hourly_label_counts_of(records(spark, data_dir))


def train_test_label_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each label's record count and share in the training and test logs; the
    shares of a log without records are null."""
    recs = records(spark, data_dir, ("train", "test"))
    per = recs.groupBy("label").agg(
        F.count_if(F.col("source") == "train").alias("train_n"),
        F.count_if(F.col("source") == "test").alias("test_n"))
    totals = per.agg(F.sum("train_n").alias("t"), F.sum("test_n").alias("s"))
    return per.select(
        "label", "train_n", "test_n",
        F.try_divide("train_n", totals.select("t").scalar()).alias("train_share"),
        F.try_divide("test_n", totals.select("s").scalar()).alias("test_share"))


def unseen_test_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Protocol, service, flag and label values of test records that no
    training record has in the same field."""
    recs = records(spark, data_dir, ("train", "test"))
    long = unpivot_columns(recs, ["source"], SYMBOLIC_FIELDS + ["label"])
    seen = long.where(F.col("source") == "train").select("column_name", "value").distinct()
    test = (long.where(F.col("source") == "test").groupBy("column_name", "value")
            .agg(F.count(F.lit(1)).alias("test_n")))
    return test.join(seen, ["column_name", "value"], "left_anti")


def encode_connection_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of protocol, service and flag for test records from dictionaries
    learned on training records (sorted ascending; unseen values get the
    dictionary size)."""
    from tessera.operators.features import fit_category_codes

    train = records(spark, data_dir, ("train",))
    test = records(spark, data_dir, ("test",))
    model = fit_category_codes(train, SYMBOLIC_FIELDS)
    coded = model.transform(test)
    return coded.select("file", "line_no", *[F.col(f"{c}_code").alias(f"{c.split('_')[0]}_code")
                                             for c in SYMBOLIC_FIELDS])


# ------------------------------------------------------------ samples

def sample_connections_fraction_of(recs: DataFrame, fraction: float = 0.1, seed: int = 1234) -> DataFrame:
    return sample_fraction(recs, fraction, seed, ["file", "line_no"]).select("file", "line_no", "line")


def sample_connections_fraction(spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 1234) -> DataFrame:
    """``sample_connections_fraction_of`` over the records parsed from the training log in ``data_dir``."""
    return sample_connections_fraction_of(records(spark, data_dir, with_line=True), fraction=fraction, seed=seed)


def sample_connections_fixed_of(recs: DataFrame, n: int = 40_000, seed: int = 1234) -> DataFrame:
    return sample_fixed_size(recs.select("file", "line_no", "line"), n, seed, ["file", "line_no"])


def sample_connections_fixed(spark: SparkSession, data_dir: str, n: int = 40_000, seed: int = 1234) -> DataFrame:
    """``sample_connections_fixed_of`` over the records parsed from the training log in ``data_dir``."""
    return sample_connections_fixed_of(records(spark, data_dir, with_line=True), n=n, seed=seed)


def normal_share_estimate(spark: SparkSession, data_dir: str, fraction: float = 0.1,
                          n: int = 40_000, seed: int = 1234) -> DataFrame:
    """Share of normal records estimated from a Bernoulli sample and from a
    fixed-size sample, each divided by its actual size."""
    recs = records(spark, data_dir).select("file", "line_no", "label")

    def summary(sample: DataFrame, method: str) -> DataFrame:
        return sample.agg(F.lit(method).alias("method"),
                          F.count(F.lit(1)).alias("sample_n"),
                          F.count_if(~is_attack()).alias("normal_n")).withColumn(
            "share", F.try_divide(F.col("normal_n"), F.col("sample_n")))

    return summary(sample_fraction(recs, fraction, seed, ["file", "line_no"]), "fraction").unionByName(
        summary(sample_fixed_size(recs, n, seed, ["file", "line_no"]), "fixed"))


# ------------------------------------------------- reference queries
# DuckDB statements over views named after the input tables.  They restate
# the record rules above in SQL and are used to test the Spark jobs.

def _raw_sql(table: str, source: str) -> str:
    return (f"SELECT file, line_no, any_value(arrived) AS arrived, any_value(line) AS line, "
            f"'{source}' AS source FROM {table} GROUP BY file, line_no")


_VALID_SQL = " AND ".join(
    [f"regexp_full_match(f[{i + 1}], '[0-9]+') AND TRY_CAST(f[{i + 1}] AS BIGINT) IS NOT NULL"
     for i in (0, 4, 5)]
    + ["len(list_filter(f[7:41], lambda x: NOT regexp_full_match(x, '([0-9]+(\\.[0-9]*)?|\\.[0-9]+)'))) = 0"]
    + [f"length(f[{i + 1}]) > 0" for i in (1, 2, 3)]
    + ["ends_with(f[42], '.') AND length(f[42]) >= 2"])

_TYPED_SQL = ", ".join(
    ["TRY_CAST(f[1] AS BIGINT) AS duration", "f[2] AS protocol_type", "f[3] AS service", "f[4] AS flag",
     "TRY_CAST(f[5] AS BIGINT) AS src_bytes", "TRY_CAST(f[6] AS BIGINT) AS dst_bytes"]
    + [f"TRY_CAST(f[{i + 1}] AS DOUBLE) AS f{i:02d}" for i in range(6, 41)]
    + ["f[42] AS label"])

# Every distinct (file, line_no) of both logs with its parsed validity.
CONNECTION_LINES_SQL = f"""
SELECT *, CASE WHEN len(f) <> 42 THEN 'field_count'
               WHEN NOT ({_VALID_SQL}) THEN 'bad_value' END AS reason
FROM (SELECT *, string_split(line, ',') AS f FROM (
      {_raw_sql('netlog_train', 'train')} UNION ALL {_raw_sql('netlog_test', 'test')}))
"""

# Valid records of both logs, typed, with the raw line.
CONNECTION_RECORDS_SQL = f"""
SELECT file, line_no, arrived, source, {_TYPED_SQL}, line
FROM ({CONNECTION_LINES_SQL}) WHERE reason IS NULL
"""


def _over_train(select: str) -> str:
    return (f"WITH records AS (SELECT * FROM ({CONNECTION_RECORDS_SQL}) WHERE source = 'train')\n"
            + select)


INGEST_CONNECTION_LOGS_SQL = f"SELECT {', '.join(RECORD_COLUMNS)} FROM ({CONNECTION_RECORDS_SQL})"

CONNECTION_LINE_QUARANTINE_SQL = (
    f"SELECT source, file, line_no, line, reason FROM ({CONNECTION_LINES_SQL}) WHERE reason IS NOT NULL")

CONNECTION_FILE_AUDIT_SQL = f"""
WITH per_line AS (
  SELECT source, file, line_no, count(*) AS copies, min(arrived) AS arrived, any_value(line) AS line
  FROM (SELECT *, 'train' AS source FROM netlog_train UNION ALL SELECT *, 'test' AS source FROM netlog_test)
  GROUP BY source, file, line_no),
checked AS (
  SELECT *, (len(f) = 42 AND {_VALID_SQL}) AS valid
  FROM (SELECT *, string_split(line, ',') AS f FROM per_line)),
per_file AS (
  SELECT source, file, min(arrived) AS arrived, max(copies) AS deliveries, count(*) AS lines,
         count(*) FILTER (WHERE valid) AS valid, count(*) FILTER (WHERE NOT valid) AS invalid
  FROM checked GROUP BY source, file)
SELECT source, file,
       strptime(regexp_extract(file, '([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}/[0-9]{{2}})/', 1), '%Y-%m-%d/%H') AS capture_hour,
       arrived, deliveries, lines, valid, invalid,
       arrived > strptime(regexp_extract(file, '([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}/[0-9]{{2}})/', 1), '%Y-%m-%d/%H')
                 + INTERVAL 3 HOUR AS late
FROM per_file
"""

COUNT_LINES_CONTAINING_SQL = f"""
SELECT count(*) AS lines, count(*) FILTER (WHERE contains(line, 'normal.')) AS matching
FROM ({_raw_sql('netlog_train', 'train')})
"""

ANY_FIELD_EQUALS_COUNT_SQL = _over_train(
    "SELECT count(*) FILTER (WHERE list_contains(string_split(line, ','), 'normal.')) AS matching FROM records")

NOVEL_TEST_LINES_SQL = """
SELECT DISTINCT file, line_no, line FROM netlog_test t
WHERE NOT EXISTS (SELECT 1 FROM netlog_train r WHERE r.line = t.line)
"""

SUBTRACT_NORMAL_LINES_SQL = f"""
WITH lines AS ({_raw_sql('netlog_train', 'train')})
SELECT file, line_no, line FROM lines
WHERE line NOT IN (SELECT line FROM lines WHERE contains(line, 'normal.'))
"""

CONNECTION_COUNTS_SQL = _over_train(
    "SELECT count(*) AS total, count(*) FILTER (WHERE label = 'normal.') AS normal, "
    "count(*) FILTER (WHERE label <> 'normal.') AS attack FROM records")

DURATION_TOTALS_BY_CLASS_SQL = _over_train(
    "SELECT CAST(coalesce(sum(duration), 0) AS BIGINT) AS total_duration, "
    "CAST(coalesce(sum(duration) FILTER (WHERE label = 'normal.'), 0) AS BIGINT) AS normal_duration, "
    "CAST(coalesce(sum(duration) FILTER (WHERE label <> 'normal.'), 0) AS BIGINT) AS attack_duration "
    "FROM records")

MEAN_DURATION_BY_CLASS_SQL = _over_train(
    "SELECT CASE WHEN label = 'normal.' THEN 'normal' ELSE 'attack' END AS class, count(*) AS n, "
    "CAST(sum(duration) AS BIGINT) AS total_duration, sum(duration) / count(*) AS mean_duration "
    "FROM records GROUP BY 1")

DURATION_BY_LABEL_SQL = _over_train(
    "SELECT label, count(*) AS n, CAST(sum(duration) AS BIGINT) AS total_duration, "
    "sum(duration) / count(*) AS mean_duration, "
    "CAST(row_number() OVER (ORDER BY sum(duration) / count(*) DESC, label) AS INTEGER) AS mean_rank "
    "FROM records GROUP BY label")

LABEL_COUNTS_SQL = _over_train("SELECT label, count(*) AS n FROM records GROUP BY label")

PROTOCOL_COUNTS_SQL = _over_train("SELECT protocol_type, count(*) AS n FROM records GROUP BY protocol_type")

LONG_NO_REPLY_BY_PROTOCOL_SQL = _over_train(
    "SELECT protocol_type, count(*) AS n FROM records WHERE duration > 1000 AND dst_bytes = 0 "
    "GROUP BY protocol_type")

TCP_LONG_NO_REPLY_SQL = _over_train(
    "SELECT file, line_no, duration, dst_bytes FROM records "
    "WHERE protocol_type = 'tcp' AND duration > 1000 AND dst_bytes = 0")

LONG_NO_REPLY_SUMMARIES_SQL = _over_train(
    "SELECT file, line_no, 'Duration: ' || duration || ', Dest. bytes: ' || dst_bytes AS summary "
    "FROM records WHERE protocol_type = 'tcp' AND duration > 1000 AND dst_bytes = 0")

PROTOCOL_ATTACK_COUNTS_SQL = _over_train(
    "SELECT protocol_type, CASE WHEN label = 'normal.' THEN 'normal' ELSE 'attack' END AS class, "
    "count(*) AS n FROM records GROUP BY 1, 2")

PROTOCOL_ATTACK_EMPTY_REPLY_COUNTS_SQL = _over_train(
    "SELECT protocol_type, CASE WHEN label = 'normal.' THEN 'normal' ELSE 'attack' END AS class, "
    "dst_bytes = 0 AS empty_reply, count(*) AS n FROM records GROUP BY 1, 2, 3")

DISTINCT_CATEGORIES_SQL = _over_train(
    "SELECT 'protocol_type' AS column_name, protocol_type AS value, count(*) AS n FROM records GROUP BY 2 "
    "UNION ALL SELECT 'service', service, count(*) FROM records GROUP BY 2 "
    "UNION ALL SELECT 'flag', flag, count(*) FROM records GROUP BY 2")

PROTOCOL_SERVICE_GRID_SQL = _over_train(
    "SELECT p.protocol_type, s.service, count(r.file) AS n "
    "FROM (SELECT DISTINCT protocol_type FROM records) p CROSS JOIN (SELECT DISTINCT service FROM records) s "
    "LEFT JOIN records r ON r.protocol_type = p.protocol_type AND r.service = s.service GROUP BY 1, 2")

FIRST_RECORDS_SQL = _over_train(
    "SELECT CAST(row_number() OVER (ORDER BY arrived, file, line_no) AS INTEGER) AS position, "
    "file, line_no, line FROM records ORDER BY arrived, file, line_no LIMIT 5")

CONNECTION_FEATURE_VECTORS_SQL = _over_train(
    "SELECT file, line_no, label, ["
    + ", ".join(f"CAST({c} AS DOUBLE)" for c in NUMERIC_FIELDS) + "] AS features FROM records")

CONNECTION_LABELED_POINTS_SQL = _over_train(
    "SELECT file, line_no, CASE WHEN label = 'normal.' THEN 0.0 ELSE 1.0 END::DOUBLE AS label, ["
    + ", ".join(f"CAST({c} AS DOUBLE)" for c in LOGISTIC_FIELDS) + "] AS features FROM records")


def _stats_sql(group: str) -> str:
    select_group = f"{group}, " if group else ""
    by = f" GROUP BY {group}" if group else ""
    parts = []
    for c in NUMERIC_FIELDS:
        x = f"CAST({c} AS DOUBLE)"
        parts.append(
            f"SELECT {select_group}'{c}' AS column_name, avg({x}) AS mean, "
            f"CASE WHEN count({x}) = 1 THEN 0.0 ELSE var_samp({x}) END AS variance, "
            f"sqrt(CASE WHEN count({x}) = 1 THEN 0.0 ELSE var_samp({x}) END) AS stddev, "
            f"min({x}) AS min, max({x}) AS max, count({x}) AS n, count(*) FILTER (WHERE {x} <> 0) AS nonzero "
            f"FROM records{by}")
    return "\nUNION ALL\n".join(parts)


CONNECTION_COLUMN_STATS_SQL = _over_train(_stats_sql(""))
CONNECTION_STATS_BY_LABEL_SQL = _over_train(_stats_sql("label"))

# A coefficient per pair of fields; null where a field never varies.
CONNECTION_FIELD_CORRELATIONS_SQL = _over_train(
    "SELECT unnest([" + ", ".join(
        f"{{'field_a': '{a}', 'field_b': '{b}', 'correlation': CASE WHEN min({a}) < max({a}) "
        f"AND min({b}) < max({b}) THEN corr({a}::DOUBLE, {b}::DOUBLE) END}}"
        for a, b in combinations(NUMERIC_FIELDS, 2)) + "], recursive := true) FROM records")

DURATION_PROFILE_BY_LABEL_SQL = _over_train(
    "SELECT label, avg(duration::DOUBLE) AS mean, "
    "CASE WHEN count(*) = 1 THEN 0.0 ELSE stddev_samp(duration::DOUBLE) END AS stddev, "
    "min(duration)::DOUBLE AS min, max(duration)::DOUBLE AS max, count(*) AS n FROM records GROUP BY label")

DISTINCT_RECORD_COUNTS_SQL = _over_train(
    "SELECT label, count(*) AS records, count(DISTINCT line) AS distinct_contents, "
    "1 - count(DISTINCT line) / count(*) AS repeat_share FROM records GROUP BY label")

SERVICE_ATTACK_RATES_SQL = _over_train(
    "SELECT service, count(*) AS n, count(*) FILTER (WHERE label <> 'normal.') AS attacks, "
    "count(*) FILTER (WHERE label <> 'normal.') / count(*) AS attack_share, "
    "CAST(row_number() OVER (ORDER BY count(*) FILTER (WHERE label <> 'normal.') / count(*) DESC, "
    "count(*) DESC, service) AS INTEGER) AS share_rank FROM records GROUP BY service")

HOURLY_LABEL_COUNTS_SQL = _over_train(
    "SELECT strptime(regexp_extract(file, '([0-9]{4}-[0-9]{2}-[0-9]{2}/[0-9]{2})/', 1), '%Y-%m-%d/%H') "
    "AS capture_hour, label, count(*) AS n FROM records GROUP BY 1, 2")

TRAIN_TEST_LABEL_SHIFT_SQL = f"""
WITH records AS ({CONNECTION_RECORDS_SQL}),
per AS (SELECT label, count(*) FILTER (WHERE source = 'train') AS train_n,
               count(*) FILTER (WHERE source = 'test') AS test_n FROM records GROUP BY label)
SELECT label, train_n, test_n, train_n / (SELECT sum(train_n) FROM per) AS train_share,
       test_n / (SELECT sum(test_n) FROM per) AS test_share FROM per
"""

UNSEEN_TEST_CATEGORIES_SQL = f"""
WITH records AS ({CONNECTION_RECORDS_SQL}),
long AS (
  SELECT source, 'protocol_type' AS column_name, protocol_type AS value FROM records
  UNION ALL SELECT source, 'service', service FROM records
  UNION ALL SELECT source, 'flag', flag FROM records
  UNION ALL SELECT source, 'label', label FROM records)
SELECT column_name, value, count(*) AS test_n FROM long t
WHERE source = 'test' AND NOT EXISTS (
  SELECT 1 FROM long s WHERE s.source = 'train' AND s.column_name = t.column_name AND s.value = t.value)
GROUP BY column_name, value
"""


ENCODE_CONNECTION_CATEGORIES_SQL = f"""
WITH records AS ({CONNECTION_RECORDS_SQL}),
dict AS (
  SELECT field, value, CAST(row_number() OVER (PARTITION BY field ORDER BY value) - 1 AS DOUBLE) AS code
  FROM (SELECT DISTINCT 'protocol_type' AS field, protocol_type AS value FROM records WHERE source = 'train'
        UNION ALL SELECT DISTINCT 'service', service FROM records WHERE source = 'train'
        UNION ALL SELECT DISTINCT 'flag', flag FROM records WHERE source = 'train')),
sizes AS (SELECT field, CAST(count(*) AS DOUBLE) AS size FROM dict GROUP BY field)
SELECT t.file, t.line_no,
  coalesce(p.code, (SELECT size FROM sizes WHERE field = 'protocol_type')) AS protocol_code,
  coalesce(s.code, (SELECT size FROM sizes WHERE field = 'service')) AS service_code,
  coalesce(f.code, (SELECT size FROM sizes WHERE field = 'flag')) AS flag_code
FROM records t
LEFT JOIN dict p ON p.field = 'protocol_type' AND p.value = t.protocol_type
LEFT JOIN dict s ON s.field = 'service' AND s.value = t.service
LEFT JOIN dict f ON f.field = 'flag' AND f.value = t.flag
WHERE t.source = 'test'
"""


LATE_FILES_BY_SENSOR_SQL = f"""
SELECT source, regexp_extract(file, '/(s[0-9]+)-[^/]*$', 1) AS sensor, count(*) AS files,
       count(*) FILTER (WHERE late) AS late_files,
       max(date_diff('microsecond', capture_hour, arrived)) / 3.6e9 AS max_delay_hours,
       count(*) FILTER (WHERE late) / count(*) AS late_share
FROM ({CONNECTION_FILE_AUDIT_SQL}) GROUP BY 1, 2
"""
