"""Whole messages of the labelled corpus: their parts, and topics by their words.

A message is all lines of one ``path`` in order.  The classifier keeps only
counts: how often a word occurs in each category's training messages.  Messages
meet these counts in a join on words, so neither the vocabulary nor a dense
feature vector is ever held in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.hashing import uniform_sql
from tessera.functions.text import parent_folder
from tessera.operators.sampling import split_weighted
from tessera.plans.corpus import SPLIT_SEED, SPLIT_WEIGHTS, TOKENIZED_LINES_SQL, corpus_lines, with_tokens
from tessera.plans.text_models import classification_errors
from tessera.session import written_once

SIGNATURE_MARK = "-- "
QUOTE_MARK = "> "
HEADERS = {"sender": "from:", "subject": "subject:", "organization": "organization:"}


def _header(headers: Column, name: str) -> Column:
    """Text after the name in the first header line that starts with it."""
    found = F.get(F.filter(headers, lambda line: F.lower(F.substring(line, 1, len(name))) == name), 0)
    return F.trim(F.substring(found, len(name) + 1, F.length(found)))


def _joined(lines: Column) -> Column:
    return F.array_join(lines, "\n")


def parse_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per message: its sender, subject and organization (null if
    missing), and the lines of its body, quoted text and signature.

    Headers end at the first empty line; the signature follows the last line
    that is exactly '-- '.  Neither of these two lines belongs to a part."""
    messages = corpus_lines(spark, data_dir).groupBy("path").agg(
        F.array_sort(F.collect_list(F.struct("line_no", "line")))["line"].alias("lines"))
    size = F.size("lines")
    gap = F.array_position("lines", "")
    cut = messages.select(
        "path", F.when(gap > 0, F.slice("lines", 1, gap - 1)).otherwise(F.col("lines")).alias("headers"),
        F.when(gap > 0, F.slice("lines", gap + 1, size)).otherwise(F.slice("lines", 1, 0)).alias("rest"))
    from_end = F.array_position(F.reverse("rest"), SIGNATURE_MARK)
    mark = F.when(from_end > 0, F.size("rest") + 1 - from_end).otherwise(F.size("rest") + 1)
    parts = cut.select("path", "headers", F.slice("rest", 1, mark - 1).alias("text"),
                       F.slice("rest", mark + 1, F.size("rest") + 1).alias("signature"))
    return parts.select(
        "path", parent_folder("path").alias("category"),
        *[_header(F.col("headers"), name).alias(column) for column, name in HEADERS.items()],
        _joined(F.filter("text", lambda line: ~line.startswith(QUOTE_MARK))).alias("body"),
        _joined(F.filter("text", lambda line: line.startswith(QUOTE_MARK))).alias("quoted"),
        _joined(F.col("signature")).alias("signature"))


def word_weights(terms: DataFrame) -> DataFrame:
    """For each word of the training messages the categories it occurs in, with
    the logarithm of its count plus one.  An entry without a category has
    weight 1: it counts the known words of a message."""
    per_category = terms.groupBy("word", "category").agg(F.sum("n").alias("k"))
    known = F.array(F.struct(F.lit(None).cast("string").alias("category"), F.lit(1.0).alias("weight")))
    return per_category.groupBy("word").agg(F.concat(known, F.collect_list(
        F.struct("category", F.ln(F.col("k") + 1.0).alias("weight")))).alias("weights"))


def classify_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message with the category that its words make most likely
    (multinomial naive Bayes with one added to each count).

    All cross-posted copies of a message are in one split, so none of a held-out
    message was used for training.  Words that training lacks are skipped;
    without any training message there is no prediction."""
    lines = split_weighted(corpus_lines(spark, data_dir), SPLIT_WEIGHTS, SPLIT_SEED, ["msg_id"])
    message = ["path", "split", "category"]
    messages = lines.select(*message).distinct()
    terms = written_once(with_tokens(lines).select(*message, F.explode("tokens").alias("word"))
                         .groupBy(*message, "word").agg(F.count(F.lit(1)).alias("n")), "message-words")
    training = terms.where("split = 'training'")
    weights = written_once(word_weights(training), "word-weights")

    sizes = (messages.where("split = 'training'").groupBy("category").agg(F.count(F.lit(1)).alias("m"))
             .join(training.groupBy("category").agg(F.sum("n").alias("t")), "category", "left"))
    vocabulary = weights.select(F.count(F.lit(1))).scalar()
    # With no word at all the logarithm isn't used, but must exist.
    spread = F.ln(F.greatest(F.coalesce("t", F.lit(0)) + vocabulary, F.lit(1)).cast("double"))
    categories = sizes.agg(F.collect_list(
        F.struct("category", F.ln(F.col("m").cast("double")).alias("prior"), spread.alias("spread")))).scalar()

    found = (terms.join(weights, "word").select("path", "n", F.inline("weights"))
             .groupBy("path", "category").agg(F.sum(F.col("n") * F.col("weight")).alias("total"))
             .groupBy("path").agg(
                 F.max(F.when(F.col("category").isNull(), F.col("total"))).alias("known"),
                 F.map_from_entries(F.collect_list(F.when(
                     F.col("category").isNotNull(), F.struct("category", "total")))).alias("totals")))

    def score(c: Column) -> Column:
        own = F.coalesce(F.try_element_at("totals", c["category"]), F.lit(0.0))
        # Rounded, so that sums in another order give the same ties.
        return F.round(c["prior"] + own - F.coalesce("known", F.lit(0.0)) * c["spread"], 9)

    scores = F.transform(F.col("categories"), lambda c: F.struct(score(c).alias("score"), c["category"].alias("name")))
    return (messages.join(found, "path", "left").withColumn("categories", categories)
            .select(*message, F.array_max(scores)["name"].alias("predicted")))


def message_classification_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages and share of wrong categories in validation and testing."""
    return classification_errors(classify_messages(spark, data_dir).where("split <> 'training'"))


# ------------------------------------------------------------ reference

PARSE_MESSAGES_SQL = """
WITH placed AS (
  SELECT *, min(CASE WHEN line = '' THEN line_no END) OVER (PARTITION BY path) AS gap FROM corpus_lines),
cut AS (
  SELECT *, max(CASE WHEN line = '-- ' AND line_no > gap THEN line_no END) OVER (PARTITION BY path) AS mark
  FROM placed),
parts AS (
  SELECT path, line_no, line, CASE
    WHEN gap IS NULL OR line_no < gap THEN 'header' WHEN line_no = gap OR line_no = mark THEN 'none'
    WHEN line_no > mark THEN 'signature' WHEN starts_with(line, '> ') THEN 'quoted' ELSE 'body' END AS part
  FROM cut)
SELECT path, split_part(path, '/', -2) AS category, """ + ", ".join(
    f"trim(substr(min_by(line, line_no) FILTER (WHERE part = 'header' AND starts_with(lower(line), '{name}')), "
    f"{len(name) + 1}), ' ') AS {column}" for column, name in HEADERS.items()) + ", " + ", ".join(
    f"coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (WHERE part = '{part}'), '') AS {part}"
    for part in ("body", "quoted", "signature")) + """
FROM parts GROUP BY path
"""

_DRAWN = uniform_sql(SPLIT_SEED, "split_part(path, '/', -1)")

CLASSIFY_MESSAGES_SQL = f"""
WITH messages AS (
  SELECT path, split_part(path, '/', -2) AS category,
         CASE WHEN {_DRAWN} < 0.6 THEN 'training' WHEN {_DRAWN} < 0.8 THEN 'validation' ELSE 'testing' END AS split
  FROM (SELECT DISTINCT path FROM corpus_lines)),
words AS (SELECT path, unnest(tokens) AS word FROM ({TOKENIZED_LINES_SQL})),
trained AS (SELECT m.category, w.word FROM words w JOIN messages m USING (path) WHERE m.split = 'training'),
counts AS (SELECT category, word, count(*) AS k FROM trained GROUP BY ALL),
classes AS (
  SELECT category, count(*) AS m, (SELECT count(*) FROM trained t WHERE t.category = c.category) AS t
  FROM messages c WHERE split = 'training' GROUP BY category),
known AS (SELECT path, word, count(*) AS n FROM words WHERE word IN (SELECT word FROM trained) GROUP BY ALL),
scores AS (
  SELECT w.path, c.category,
         sum(w.n * ln((coalesce(k.k, 0) + 1) / (c.t + (SELECT count(DISTINCT word) FROM trained)))) AS score
  FROM known w CROSS JOIN classes c LEFT JOIN counts k ON k.word = w.word AND k.category = c.category
  GROUP BY ALL)
SELECT m.path, m.split, m.category,
       (SELECT c.category FROM classes c LEFT JOIN scores s ON s.category = c.category AND s.path = m.path
        ORDER BY round(ln(c.m) + coalesce(s.score, 0), 9) DESC, c.category DESC LIMIT 1) AS predicted
FROM messages m
"""
