"""Personal data in texts: fixed patterns, and identifiers found by context.

E-mail addresses, IP addresses, card numbers and phone numbers are found by
their form.  They are the seeds of a graph between instances (words with a
digit or an at sign) and the word before each, its context.  A context is
trusted as far as it is followed by known instances; an instance as far as its
best context is trusted.  After a few rounds, whatever follows a trusted
context is personal data of the kind mostly found there.

Everything runs as column expressions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import written
from tessera.operators.joins import broadcast_if_small
from tessera.sources.tables import read_table

# Possessive loops and starts at the edge of a run find the same matches as
# plain ones, but in linear time.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = list(PATTERNS)

# A word with a digit or an at sign.
IDENTIFIER = r"(?<![^\x20\x09-\x0D])(?=[^\x20\x09-\x0D0-9@]*+[0-9@])[^\x20\x09-\x0D]++"
WHITE_SPACE = r"[\x20\x09-\x0D]+"

ROUNDS = 3
LEAST_TRUST = 0.5
# Different known instances that a trusted context must have.
LEAST_INSTANCES = 5

_FOUND = "array<struct<start:int,end:int,value:string>>"


def matches(text: Column, pattern: str) -> Column:
    """Matches of ``pattern`` with their code point positions, end exclusive."""
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    empty = F.struct(F.lit(0).alias("at"), F.array().cast(_FOUND).alias("found"))

    def add(state: Column, match: Column) -> Column:
        start = state["at"] + F.char_length(match["gap"])
        end = start + F.char_length(match["value"])
        found = F.struct(start.alias("start"), end.alias("end"), match["value"].alias("value"))
        return F.struct(end.alias("at"), F.array_append(state["found"], found).alias("found"))

    pairs = F.filter(F.arrays_zip(gaps.alias("gap"), values.alias("value")),
                     lambda m: m["value"].isNotNull())
    return F.aggregate(pairs, empty, add, lambda state: state["found"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    def value(digit: Column, place: Column) -> Column:
        doubled = digit.cast("int") * F.when(place % 2 == 1, 2).otherwise(1)
        return doubled - F.when(doubled > 9, 9).otherwise(0)

    total = F.aggregate(F.transform(F.split(F.reverse(digits), ""), value), F.lit(0),
                        lambda a, b: a + F.coalesce(b, F.lit(0)))
    return total % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}")
    if kind == "card":
        digits = _digits(value)
        return F.char_length(digits).between(16, 19) & _passes_luhn(digits)
    if kind == "phone":
        return F.char_length(_digits(value)).between(8, 15)
    return F.lit(True)


def base_matches(text: Column, kind: str) -> Column:
    """Valid matches of one kind; texts without its signs are passed over."""
    sign = {"email": "@", "phone": "+"}.get(kind)
    worth = text.contains(sign) if sign else text.rlike("[0-9]")
    found = F.filter(matches(text, PATTERNS[kind]), lambda m: _valid(kind, m["value"]))
    return F.when(worth, found).otherwise(F.array().cast(_FOUND))


def _context(text: Column, start: Column) -> Column:
    """The word before a position, in lower case; empty at the start."""
    before = F.translate(F.substring(text, F.greatest(start - 79, F.lit(1)), F.least(start, F.lit(80))),
                         "\t\n\u000b\f\r", "     ")
    return F.lower(F.substring_index(F.rtrim(before), " ", -1))


def find_instances(documents: DataFrame) -> DataFrame:
    """For each row ``doc_id``, a ``row`` number, the valid matches of each
    kind, and ``others``: further words with a digit or an at sign.  All have
    their context."""
    text = F.coalesce(F.col("text"), F.lit(""))
    found = documents.select("doc_id", text.alias("text")).select(
        "doc_id", "text", *[base_matches(F.col("text"), kind).alias(kind) for kind in KINDS])
    known = F.concat(*KINDS)
    apart = F.filter(matches(F.col("text"), IDENTIFIER), lambda m: ~F.exists(
        known, lambda k: (k["start"] < m["end"]) & (m["start"] < k["end"])))
    others = F.when(F.col("text").rlike("[0-9@]"), apart).otherwise(F.array().cast(_FOUND))

    def with_context(spans: Column) -> Column:
        return F.transform(spans, lambda m: F.struct(
            m["start"].alias("start"), m["end"].alias("end"), m["value"].alias("value"),
            _context(F.col("text"), m["start"]).alias("context")))

    return (found.withColumn("others", others)
            .select("doc_id", F.monotonically_increasing_id().alias("row"),
                    *[with_context(F.col(k)).alias(k) for k in [*KINDS, "others"]]))


def _of_kind(column: str, number: int | None, *fields: str) -> Column:
    """The matches in a column as structs of a kind number and some fields."""
    kind = F.lit(number).cast("int").alias("kind")
    return F.transform(column, lambda m: F.struct(kind, *[m[f].alias(f) for f in fields]))


def trusted_contexts(documents: DataFrame, instances: DataFrame, rounds: int = ROUNDS,
                     least_trust: float = LEAST_TRUST,
                     least_instances: int = LEAST_INSTANCES) -> DataFrame:
    """Contexts (``context``, ``kind``) after which identifiers are personal."""
    found = F.concat(*[_of_kind(name, number, "context", "value") for number, name in
                       [*enumerate(KINDS), (None, "others")]])
    edges = (instances.select(F.explode(found).alias("edge")).select("edge.*").where("context != ''")
        .groupBy("context", "value").agg(F.min("kind").alias("kind"), F.count("*").alias("n")))
    edges = written(edges, "context-graph")
    likely = written(edges.groupBy("context").agg(F.count("*").alias("values"))
                     .where(F.col("values") >= least_instances).select("context"), "contexts")
    words = documents.select(F.explode(F.split(F.lower("text"), WHITE_SPACE)).alias("context"))
    uses = written(words.join(broadcast_if_small(likely), "context", "left_semi")
                   .groupBy("context").agg(F.count("*").alias("uses")), "context-uses")
    edges = written(edges.join(uses, "context"), "likely-contexts")

    trust = None
    for _ in range(rounds):
        scored = edges.withColumn("score", F.col("kind").isNotNull().cast("double"))
        if trust is not None:  # an instance is as good as its best context
            best = (edges.join(trust, "context").groupBy("value")
                    .agg(F.max("trust").alias("best"), F.max_by("of_kind", "trust").alias("of_kind")))
            scored = (edges.join(written(best, "instances"), "value", "left").select(
                "context", "value", "n", "uses", F.coalesce("kind", "of_kind").alias("kind"),
                F.when(F.col("kind").isNotNull(), 1.0).otherwise(F.coalesce("best", F.lit(0.0)))
                .alias("score")))
        trust = (scored.groupBy("context").agg(
            (F.sum(F.col("score") * F.col("n")) / F.max("uses")).alias("trust"),
            F.count_if(F.col("score") > 0).alias("known"), F.mode("kind").alias("of_kind"))
            .where((F.col("trust") >= least_trust) & (F.col("known") >= least_instances)))
        trust = written(trust.select("context", "trust", "of_kind"), "trusted-contexts")
    return trust.select("context", F.col("of_kind").alias("kind"))


def find_personal_data(documents: DataFrame) -> DataFrame:
    """For each row ``doc_id``, ``base`` and ``spans``: sorted arrays of kind
    (its place in KINDS), start and end, without and with what contexts add.

    A null text counts as empty.  Rows are judged one by one, so repeated rows
    stay; other columns are left out.
    """
    instances = written(find_instances(documents), "personal-data")
    trusted = trusted_contexts(documents, instances)
    added = (instances.select("row", F.explode("others").alias("m"))
             .select("row", "m.*").join(broadcast_if_small(trusted), "context")
             .groupBy("row").agg(F.collect_list(F.struct("kind", "start", "end")).alias("added")))
    base = F.concat(*[_of_kind(name, number, "start", "end") for number, name in enumerate(KINDS)])
    return (instances.join(written(added, "found-by-context"), "row", "left")
            .select("doc_id", base.alias("base"), "added")
            .select("doc_id", "base", F.array_sort(F.when(F.col("added").isNull(), F.col("base"))
                                                   .otherwise(F.concat("base", "added")))
                    .alias("spans")))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of personal data by kind in every document, and all spans."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    names = F.array(*map(F.lit, KINDS))

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

    return found.select(
        "doc_id", *[F.size(F.array_remove(F.transform("base", lambda s: s["kind"] == number), False))
                    .cast("long").alias(f"n_{kind}") for number, kind in enumerate(KINDS)],
        F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))
