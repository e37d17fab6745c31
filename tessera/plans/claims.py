"""Insurance claim CSV lines: parsing, the shared category dictionary,
encoding, statistics and a random-forest loss model.

``claim_rows`` holds training lines (``id, cat1..cat116, cont1..cont14,
loss``) and ``claim_queue`` scoring lines (no ``loss``), one raw line per row
with its file and line number.  Every copy of the header line is skipped.
A claim line is valid when the comma split gives the right number of fields,
``id`` is ASCII digits fitting a bigint, each category is upper-case letters,
each ``cont`` is empty (a missing value) or an unsigned decimal, and ``loss``
is an unsigned decimal.  A claim sent more than once counts once: the copy
with the smallest (file, line_no) is kept.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import Pipeline
from pyspark.ml.feature import StringIndexerModel, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tessera.functions.hashing import uniform, uniform_sql
from tessera.operators.joins import DEFAULT_BROADCAST_ROWS, broadcast_if_small, fits
from tessera.operators.ranking import rank_rows
from tessera.operators.stats import column_stats, unpivot_columns
from tessera.session import scratch_path, written_once
from tessera.sources.tables import read_table

CATEGORY_COLUMNS = [f"cat{i}" for i in range(1, 117)]
CONTINUOUS_COLUMNS = [f"cont{i}" for i in range(1, 15)]
TRAIN_COLUMNS = ["id"] + CATEGORY_COLUMNS + CONTINUOUS_COLUMNS + ["loss"]
SCORE_COLUMNS = ["id"] + CATEGORY_COLUMNS + CONTINUOUS_COLUMNS
TABLES = {"train": "claim_rows", "score": "claim_queue"}
SPLIT_SEED = 2024
SPLIT_WEIGHTS = {"train": 0.7, "holdout": 0.3}
# Claims that a task encodes at once with a dictionary too large for one machine.
BLOCK_ROWS = 20_000
# Value used for a missing continuous field in model features.
MISSING_VALUE = -1.0
ID_PATTERN = "\\A[0-9]+\\z"
CATEGORY_PATTERN = "\\A[A-Z]+\\z"
DECIMAL_PATTERN = "\\A([0-9]+(\\.[0-9]*)?|\\.[0-9]+)\\z"


def columns_of(source: str) -> list[str]:
    return TRAIN_COLUMNS if source == "train" else SCORE_COLUMNS


def header_of(source: str) -> str:
    return ",".join(columns_of(source))


_NUMERAL = "(?:[0-9]+(?:\\.[0-9]*)?|\\.[0-9]+)"


def line_pattern(source: str) -> str:
    """Whole-line shape of a valid claim: id digits, 116 upper-case codes,
    14 decimals or empty fields, and for training lines a decimal loss."""
    loss = f",{_NUMERAL}" if source == "train" else ""
    return (f"\\A[0-9]+(?:,[A-Z]+){{{len(CATEGORY_COLUMNS)}}}"
            f"(?:,{_NUMERAL}?){{{len(CONTINUOUS_COLUMNS)}}}{loss}\\z")


# ------------------------------------------------------------- parsing

def claim_lines(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    return read_table(spark, data_dir, TABLES[source]).withColumn("source", F.lit(source))


def parse_claim_lines(lines: DataFrame, source: str) -> DataFrame:
    """Typed fields, ``is_header`` and ``reason`` ('field_count',
    'bad_value' or null for a valid claim) for each line."""
    cols = columns_of(source)
    keep = list(lines.columns)
    split = lines.select(*keep, F.split("line", ",", -1).alias("_f"))
    f = F.col("_f")
    field = {name: F.get(f, i) for i, name in enumerate(cols)}
    ok = F.col("line").rlike(line_pattern(source)) & field["id"].try_cast("bigint").isNotNull()
    typed = [F.when(field["id"].rlike(ID_PATTERN), field["id"].try_cast("bigint")).alias("id")]
    typed += [field[c].alias(c) for c in CATEGORY_COLUMNS]
    typed += [F.when(field[c].rlike(DECIMAL_PATTERN), field[c].try_cast("double")).alias(c)
              for c in CONTINUOUS_COLUMNS]
    if "loss" in cols:
        typed.append(F.when(field["loss"].rlike(DECIMAL_PATTERN), field["loss"].try_cast("double")).alias("loss"))
    reason = (F.when(F.size(f) != len(cols), F.lit("field_count"))
              .when(~F.coalesce(ok, F.lit(False)), F.lit("bad_value")))
    return split.select(*keep, (F.col("line") == header_of(source)).alias("is_header"), *typed,
                        reason.alias("reason"))


def claims(spark: SparkSession, data_dir: str, source: str = "train") -> DataFrame:
    """Valid claims of ``claim_rows`` (``source='train'``) or ``claim_queue``
    (``'score'``), one row per id."""
    parsed = parse_claim_lines(claim_lines(spark, data_dir, source), source)
    valid = parsed.where(~F.col("is_header") & F.col("reason").isNull())
    chosen = (valid.groupBy("id").agg(F.min(F.struct("file", "line_no", "line")).alias("_c"))
              .select(F.col("_c.file").alias("file"), F.col("_c.line_no").alias("line_no"),
                      F.col("_c.line").alias("line")))
    return parse_claim_lines(chosen, source).select(*columns_of(source))


def ingest_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed claims of both tables, one per ``source`` and id; claims to be
    scored have no loss yet."""
    train, score = (claims(spark, data_dir, source).withColumn("source", F.lit(source))
                    for source in ("train", "score"))
    return train.unionByName(score, allowMissingColumns=True)


def claim_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of both claim tables that are neither headers nor valid claims,
    each (file, line_no) once, with the reason."""
    frames = []
    for source in ("train", "score"):
        lines = claim_lines(spark, data_dir, source).dropDuplicates(["file", "line_no"])
        parsed = parse_claim_lines(lines, source)
        frames.append(parsed.where(~F.col("is_header") & F.col("reason").isNotNull())
                      .select("source", "file", "line_no", "line", "reason"))
    return frames[0].unionByName(frames[1])


# ---------------------------------------------------------- dictionary

def category_values(claims_df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per (claim, category column): ``column_name`` and ``value``."""
    return unpivot_columns(claims_df, list(keep or []), CATEGORY_COLUMNS)


def category_dictionary(train: DataFrame) -> DataFrame:
    """The shared dictionary: every value of any category column of the
    training claims, sorted ascending, coded by 0-based position, with its
    number of occurrences."""
    counts = category_values(train).groupBy("value").agg(F.count(F.lit(1)).alias("n"))
    ranked = rank_rows(counts, [F.col("value").asc()], "_pos")
    return ranked.select("value", (F.col("_pos") - 1).cast("int").alias("code"), "n")


def claim_category_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_dictionary(claims(spark, data_dir, "train"))


claim_category_dictionary_of = category_dictionary


def encode_long(values: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Codes for (…, value) rows: the dictionary code, or the dictionary size
    for a value not in it, as a plain double."""
    size = dictionary.select(F.count(F.lit(1))).scalar()
    lookup = broadcast_if_small(dictionary.select("value", "code"))
    return (values.join(lookup, "value", "left")
            .withColumn("code", F.coalesce(F.col("code"), size).cast("double")))


def encode_claim_categories_of(train: DataFrame, score: DataFrame) -> DataFrame:
    """Codes of the 116 category columns of every scoring claim from the
    shared training dictionary."""
    values = category_values(score, ["id"])
    return encode_long(values, category_dictionary(train)).select("id", "column_name", "value", "code")


def encode_claim_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return encode_claim_categories_of(claims(spark, data_dir, "train"), claims(spark, data_dir, "score"))


def encode_wide(claims_df: DataFrame, dictionary: DataFrame, suffix: str = "_code",
                most_values: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Add ``<cat>_code`` for all 116 category columns, as plain numbers: the
    dictionary code, or the dictionary size for a value not in it.  A dictionary
    of up to ``most_values`` goes to every task, a larger one stays distributed."""
    if not fits(dictionary, most_values):
        return encode_in_blocks(claims_df, dictionary, suffix)
    labels = [r["value"] for r in dictionary.select("value", "code").orderBy("code").collect()]
    codes = [c + suffix for c in CATEGORY_COLUMNS]
    indexer = StringIndexerModel.from_arrays_of_labels(
        [labels] * len(codes), CATEGORY_COLUMNS, codes, handleInvalid="keep")
    # The cast leaves out the labels that the indexer attaches to each column.
    return indexer.transform(claims_df).select(
        *claims_df.columns, *[F.col(c).cast("double").alias(c) for c in codes])


def encode_in_blocks(claims_df: DataFrame, dictionary: DataFrame, suffix: str = "_code",
                     rows: int = BLOCK_ROWS) -> DataFrame:
    """As ``encode_wide``, for a dictionary of any size.

    Claims are cut into blocks of about ``rows``.  Only the different values of a
    block are joined with the dictionary, and their codes come back to the block,
    so no task holds more of the dictionary than its own claims use."""
    blocks = F.greatest(F.ceil(claims_df.select(F.count(F.lit(1))).scalar() / rows), F.lit(1))
    size = dictionary.count()
    placed = claims_df.withColumn("_block", F.pmod(F.xxhash64("id"), blocks))
    used = category_values(placed, ["_block"]).select(F.col("_block").alias("block"), "value").distinct()
    known = used.join(dictionary.select("value", "code"), "value")
    codes = [c + suffix for c in CATEGORY_COLUMNS]

    def encode(block: pa.Table, values: pa.Table) -> pa.Table:
        code_of = values["code"].combine_chunks().cast(pa.float64())
        out = block.drop_columns("_block")
        for column, code in zip(CATEGORY_COLUMNS, codes, strict=True):
            place = pc.index_in(block[column], values["value"])
            out = out.append_column(code, pc.fill_null(code_of.take(place), float(size)))
        return out

    schema = StructType([*claims_df.schema.fields, *[StructField(c, DoubleType()) for c in codes]])
    return placed.groupBy("_block").cogroup(known.groupBy("block")).applyInArrow(encode, schema)


def claims_unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return claims_unseen_categories_of(claims(spark, data_dir, "train"), claims(spark, data_dir, "score"))


def claims_unseen_categories_of(train: DataFrame, score: DataFrame) -> DataFrame:
    """(column, value) pairs of scoring claims that the same column never
    shows in training claims, with how many scoring claims have them and
    whether the value is in the shared dictionary at all."""
    train_long = category_values(train)
    score_long = category_values(score)
    seen = train_long.select("column_name", "value").distinct()
    score_counts = score_long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("score_n"))
    unseen = score_counts.join(seen, ["column_name", "value"], "left_anti")
    known = train_long.select("value").distinct().withColumn("in_dictionary", F.lit(True))
    return (unseen.join(known, "value", "left")
            .select("column_name", "value", "score_n",
                    F.coalesce("in_dictionary", F.lit(False)).alias("in_dictionary")))


# ---------------------------------------------------------- statistics

def claim_column_stats_of(train: DataFrame) -> DataFrame:
    stats = column_stats(train, CONTINUOUS_COLUMNS + ["loss"])
    return stats.select("column_name", "n", "nulls", "mean", "variance", "stddev", "min", "max")


def claim_column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return claim_column_stats_of(claims(spark, data_dir, "train"))


def claims_loss_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return claims_loss_by_category_of(claims(spark, data_dir, "train"))


def claims_loss_by_category_of(train: DataFrame) -> DataFrame:
    long = category_values(train, ["loss"])
    return (long.groupBy("column_name", "value")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("loss").alias("total_loss"))
            .withColumn("mean_loss", F.col("total_loss") / F.col("n")))


def split_column(seed: int = SPLIT_SEED) -> Column:
    return F.when(uniform(seed, "id") < F.lit(SPLIT_WEIGHTS["train"]), F.lit("train")).otherwise(F.lit("holdout"))


def split_claims_of(train: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """Each training claim in 'train' (70%) or 'holdout' (30%), decided by a
    hash of its id, so reruns and other layouts give the same split."""
    return train.select("id", split_column(seed).alias("split"))


def split_claims(spark: SparkSession, data_dir: str, seed: int = SPLIT_SEED) -> DataFrame:
    return split_claims_of(claims(spark, data_dir, "train"), seed)


# ---------------------------------------------------------------- model

def model_features(claims_df: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Plain-number features: 116 category codes then cont1..cont14 (a
    missing value becomes ``MISSING_VALUE``)."""
    coded = encode_wide(claims_df, dictionary)
    return coded.select(*[c for c in claims_df.columns if c not in CONTINUOUS_COLUMNS],
                        *[c + "_code" for c in CATEGORY_COLUMNS],
                        *[F.coalesce(F.col(c), F.lit(MISSING_VALUE)).alias(c) for c in CONTINUOUS_COLUMNS])


FEATURE_COLUMNS = [c + "_code" for c in CATEGORY_COLUMNS] + CONTINUOUS_COLUMNS


def fit_loss_model(train: DataFrame, seed: int = 42, num_trees: int = 10, max_depth: int = 10):
    """One pipeline (assembler and variance-impurity forest) used for both
    the holdout check and scoring, so both see the same feature layout."""
    assembler = VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="features")
    forest = RandomForestRegressor(featuresCol="features", labelCol="loss", predictionCol="prediction",
                                   numTrees=num_trees, maxDepth=max_depth, featureSubsetStrategy="auto",
                                   impurity="variance", seed=seed)
    return Pipeline(stages=[assembler, forest]).fit(train)


def regression_mse(scored: DataFrame, label: str = "loss", prediction: str = "prediction") -> DataFrame:
    return scored.agg(F.avg(F.pow(F.col(label) - F.col(prediction), 2)).alias("mse"),
                      F.count(F.lit(1)).alias("n"))


def run_claims_loss_regression(spark: SparkSession, data_dir: str, output: str | None = None,
                               seed: int = SPLIT_SEED) -> dict:
    """Encode, split, fit, check on the holdout and score the queue.

    Writes ``(id, loss)`` with a header as CSV to ``output`` (a new folder)
    and returns the scored DataFrame, the folder and the holdout error next
    to the error of always predicting the mean training loss."""
    output = output or scratch_path(spark, "claim-scores")
    train_claims = claims(spark, data_dir, "train").withColumn("split", split_column(seed))
    dictionary = category_dictionary(train_claims.drop("split"))
    features = written_once(model_features(train_claims, dictionary), "claim-features")
    fitting = features.where(F.col("split") == "train")
    holdout = features.where(F.col("split") == "holdout")
    model = fit_loss_model(fitting)
    mean_loss = fitting.agg(F.avg("loss")).first()[0]
    check = regression_mse(model.transform(holdout)).first()
    baseline = holdout.agg(F.avg(F.pow(F.col("loss") - F.lit(mean_loss), 2))).first()[0]
    scoring = model_features(claims(spark, data_dir, "score"), dictionary)
    scored = model.transform(scoring).select("id", F.col("prediction").alias("loss"))
    scored.write.option("header", True).csv(output)
    result = spark.read.schema("id bigint, loss double").option("header", True).csv(output)
    return {"scores": result, "output": output, "holdout_mse": check["mse"], "holdout_n": check["n"],
            "mean_predictor_mse": baseline}


def claims_loss_holdout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout error of the loss forest next to that of always predicting the
    mean training loss; both are null when a split has no claims."""
    train_claims = claims(spark, data_dir, "train").withColumn("split", split_column())
    features = written_features(train_claims)
    fitting, holdout = (features.where(F.col("split") == s) for s in ("train", "holdout"))
    sizes = features.agg(F.count_if(F.col("split") == "train").alias("train_n"),
                         F.count_if(F.col("split") == "holdout").alias("holdout_n"))
    if 0 in sizes.first():
        return sizes.select("*", *[F.lit(None).cast("double").alias(c) for c in ("forest_mse", "mean_mse")])
    scored = fit_loss_model(fitting).transform(holdout).crossJoin(
        F.broadcast(fitting.agg(F.avg("loss").alias("mean_loss"))))
    errors = scored.agg(F.avg(F.pow(F.col("loss") - F.col("prediction"), 2)).alias("forest_mse"),
                        F.avg(F.pow(F.col("loss") - F.col("mean_loss"), 2)).alias("mean_mse"))
    return sizes.crossJoin(errors)


def claims_forest_selection(spark: SparkSession, data_dir: str, trees: tuple[int, ...] = (5, 10, 20),
                            depths: tuple[int, ...] = (5, 10)) -> DataFrame:
    """Holdout error of loss forests of each size, all on the same split; the
    one with the lowest error is ``chosen`` (ties: fewer trees, then the
    smaller depth).  Errors are null when a split has no claims."""
    features = written_features(claims(spark, data_dir, "train").withColumn("split", split_column()))
    fitting, holdout = (features.where(F.col("split") == s) for s in ("train", "holdout"))
    settings = [(n, depth) for n in sorted(trees) for depth in sorted(depths)]
    errors = [None] * len(settings)
    if not fitting.isEmpty() and not holdout.isEmpty():
        errors = [regression_mse(fit_loss_model(fitting, num_trees=n, max_depth=depth).transform(holdout))
                  .first()["mse"] for n, depth in settings]
    best = errors.index(min(errors)) if None not in errors else 0
    return spark.createDataFrame([(*setting, error, i == best) for i, (setting, error)
                                  in enumerate(zip(settings, errors))],
                                 "trees int, depth int, holdout_mse double, chosen boolean")


def written_features(train_claims: DataFrame) -> DataFrame:
    """Model features of the claims, written once and read back by each pass."""
    features = model_features(train_claims, category_dictionary(train_claims.drop("split")))
    return written_once(features, "claim-features")


def claims_loss_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted loss for every scoring claim, read back from the exported CSV."""
    return run_claims_loss_regression(spark, data_dir)["scores"]


# ------------------------------------------------- reference queries

def _claim_checks_sql(source: str) -> str:
    """DuckDB condition on ``f`` (the split line) for a valid claim."""
    n = len(columns_of(source))
    cat_lo, cat_hi = 2, 1 + len(CATEGORY_COLUMNS)
    cont_lo, cont_hi = cat_hi + 1, cat_hi + len(CONTINUOUS_COLUMNS)
    checks = [f"len(f) = {n}", "regexp_full_match(f[1], '[0-9]+')", "TRY_CAST(f[1] AS BIGINT) IS NOT NULL",
              f"len(list_filter(f[{cat_lo}:{cat_hi}], lambda x: NOT regexp_full_match(x, '[A-Z]+'))) = 0",
              f"len(list_filter(f[{cont_lo}:{cont_hi}], lambda x: x <> '' AND NOT "
              f"regexp_full_match(x, '([0-9]+(\\.[0-9]*)?|\\.[0-9]+)'))) = 0"]
    if source == "train":
        checks.append(f"regexp_full_match(f[{n}], '([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')")
    return " AND ".join(checks)


def _claims_sql(source: str) -> str:
    n = len(columns_of(source))
    cont_lo = 2 + len(CATEGORY_COLUMNS)
    typed = (["TRY_CAST(f[1] AS BIGINT) AS id"]
             + [f"f[{i + 2}] AS {c}" for i, c in enumerate(CATEGORY_COLUMNS)]
             + [f"TRY_CAST(NULLIF(f[{cont_lo + i}], '') AS DOUBLE) AS {c}" for i, c in enumerate(CONTINUOUS_COLUMNS)])
    if source == "train":
        typed.append(f"TRY_CAST(f[{n}] AS DOUBLE) AS loss")
    return f"""
SELECT {', '.join(typed)} FROM (
  SELECT string_split(arg_min(line, (file, line_no)), ',') AS f
  FROM (SELECT *, string_split(line, ',') AS f FROM {TABLES[source]})
  WHERE line <> '{header_of(source)}' AND {_claim_checks_sql(source)}
  GROUP BY TRY_CAST(f[1] AS BIGINT))
"""


TRAIN_CLAIMS_SQL = _claims_sql("train")
SCORE_CLAIMS_SQL = _claims_sql("score")

_LONG_TRAIN_SQL = " UNION ALL ".join(
    f"SELECT id, loss, '{c}' AS column_name, {c} AS value FROM train_claims" for c in CATEGORY_COLUMNS)
_LONG_SCORE_SQL = " UNION ALL ".join(
    f"SELECT id, '{c}' AS column_name, {c} AS value FROM score_claims" for c in CATEGORY_COLUMNS)

CLAIM_CATEGORY_DICTIONARY_SQL = f"""
WITH train_claims AS ({TRAIN_CLAIMS_SQL}), long AS ({_LONG_TRAIN_SQL})
SELECT value, CAST(row_number() OVER (ORDER BY value) - 1 AS INTEGER) AS code, count(*) AS n
FROM long GROUP BY value
"""

ENCODE_CLAIM_CATEGORIES_SQL = f"""
WITH train_claims AS ({TRAIN_CLAIMS_SQL}), score_claims AS ({SCORE_CLAIMS_SQL}),
long AS ({_LONG_TRAIN_SQL}),
dict AS (SELECT value, row_number() OVER (ORDER BY value) - 1 AS code FROM (SELECT DISTINCT value FROM long)),
score_long AS ({_LONG_SCORE_SQL})
SELECT s.id, s.column_name, s.value, CAST(coalesce(d.code, (SELECT count(*) FROM dict)) AS DOUBLE) AS code
FROM score_long s LEFT JOIN dict d ON d.value = s.value
"""

CLAIMS_UNSEEN_CATEGORIES_SQL = f"""
WITH train_claims AS ({TRAIN_CLAIMS_SQL}), score_claims AS ({SCORE_CLAIMS_SQL}),
long AS ({_LONG_TRAIN_SQL}), score_long AS ({_LONG_SCORE_SQL})
SELECT column_name, value, count(*) AS score_n,
       value IN (SELECT value FROM long) AS in_dictionary
FROM score_long s
WHERE NOT EXISTS (SELECT 1 FROM long t WHERE t.column_name = s.column_name AND t.value = s.value)
GROUP BY column_name, value
"""

CLAIM_COLUMN_STATS_SQL = "WITH train_claims AS (" + TRAIN_CLAIMS_SQL + ")\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c}) AS n, count(*) - count({c}) AS nulls, avg({c}) AS mean, "
    f"CASE WHEN count({c}) = 1 THEN 0.0 ELSE var_samp({c}) END AS variance, "
    f"sqrt(CASE WHEN count({c}) = 1 THEN 0.0 ELSE var_samp({c}) END) AS stddev, "
    f"min({c}) AS min, max({c}) AS max FROM train_claims"
    for c in CONTINUOUS_COLUMNS + ["loss"])

CLAIMS_LOSS_BY_CATEGORY_SQL = f"""
WITH train_claims AS ({TRAIN_CLAIMS_SQL}), long AS ({_LONG_TRAIN_SQL})
SELECT column_name, value, count(*) AS n, sum(loss) AS total_loss, sum(loss) / count(*) AS mean_loss
FROM long GROUP BY column_name, value
"""

SPLIT_CLAIMS_SQL = f"""
SELECT id, CASE WHEN {uniform_sql(SPLIT_SEED, 'id')} < 0.7 THEN 'train' ELSE 'holdout' END AS split
FROM ({TRAIN_CLAIMS_SQL})
"""

CLAIM_LINE_QUARANTINE_SQL = " UNION ALL ".join(
    f"""SELECT '{s}' AS source, file, line_no, line,
       CASE WHEN len(f) <> {len(columns_of(s))} THEN 'field_count' ELSE 'bad_value' END AS reason
FROM (SELECT *, string_split(line, ',') AS f FROM (
      SELECT file, line_no, any_value(line) AS line FROM {TABLES[s]} GROUP BY file, line_no))
WHERE line <> '{header_of(s)}' AND NOT ({_claim_checks_sql(s)})"""
    for s in ("train", "score"))


def resent_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims delivered on more than one line of the same table: how many
    copies, in how many files, and whether every copy has the same text.
    Counts only valid claim lines, each (file, line_no) once."""
    frames = []
    for source in ("train", "score"):
        lines = claim_lines(spark, data_dir, source).dropDuplicates(["file", "line_no"])
        valid = parse_claim_lines(lines, source).where(~F.col("is_header") & F.col("reason").isNull())
        frames.append(valid.groupBy("source", "id").agg(
            F.count(F.lit(1)).alias("copies"), F.count_distinct("file").alias("files"),
            (F.count_distinct("line") == 1).alias("identical")).where(F.col("copies") > 1))
    return frames[0].unionByName(frames[1])


RESENT_CLAIMS_SQL = " UNION ALL ".join(
    f"""SELECT '{s}' AS source, TRY_CAST(f[1] AS BIGINT) AS id, count(*) AS copies, count(DISTINCT file) AS files,
       count(DISTINCT line) = 1 AS identical
FROM (SELECT *, string_split(line, ',') AS f FROM (
      SELECT file, line_no, any_value(line) AS line FROM {TABLES[s]} GROUP BY file, line_no))
WHERE line <> '{header_of(s)}' AND {_claim_checks_sql(s)}
GROUP BY 2 HAVING count(*) > 1"""
    for s in ("train", "score"))
