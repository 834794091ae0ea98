"""Personal data in texts: fixed forms first, then identifiers that stand in the same contexts.

E-mail and IP addresses, payment cards and phone numbers with a country code
have forms that a pattern can check. They seed a search for identifiers in other
forms: the words before a seed are a lexical pattern; a pattern is as reliable as
the share of its instances believed to be of a kind, and an instance as believable
as its most reliable pattern. The scores pass back and forth over the graph of
patterns and instances a few times, and instances of reliable patterns are
reported too.

Everything is DataFrame work: texts never leave Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadledger.llm.tables import corpus_table, text_digest, unused, written

# Matches begin at the start of a run or right after the last match, and repeats give nothing back,
# so long runs cost no more than their length.
_LOCAL, _HOST = "[A-Za-z0-9._%+-]", "[A-Za-z0-9-]"
FORMS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@{_HOST}++(?:\.{_HOST}++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Words that hold a digit or an at sign may be identifiers in a form not listed.
OTHER = r"(?<!\S)(?=[^\s0-9@]*+[0-9@])\S++"
#: What a discovered identifier of each kind must look like at least.
SHAPES = {"email": r"[^@]@[^@]", "ip": r"^[0-9]+[^0-9][0-9]+[^0-9][0-9]+[^0-9][0-9]+$", "card": r"([0-9]\D?){12}", "phone": r"([0-9]\D?){7}"}
#: Different seeds that a pattern needs, its least reliability, and how often scores pass over the graph.
SEEDS, RELIABLE, PASSES = 5, 0.8, 3


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the checksum of a card number holds."""

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int") * (i % 2 + 1)
        return total + F.when(digit > 9, digit - 9).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0


def _holds(kind: Column, value: Column) -> Column:
    """Whether a match of a form is valid."""
    digits = _digits(value)
    count = F.length(digits)
    parts = r"^(25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})(\.(25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})){3}$"
    zero_padded = F.regexp_replace(value, r"(^|\.)0+(?=[0-9])", "$1")
    return (
        F.when(kind == "card", F.when(count.between(16, 19), _luhn(digits)).otherwise(False))
        .when(kind == "phone", count.between(8, 15))
        .when(kind == "ip", zero_padded.rlike(parts))
        .otherwise(kind == "email")
    )


def _match(kind: str) -> Callable[[Column, Column], Column]:
    return lambda pair, i: F.struct(
        F.lit(kind).alias("kind"),
        i.alias("i"),
        F.length(pair["gap"]).alias("gap"),
        pair["value"].alias("value"),
        F.right(pair["gap"], F.lit(60)).alias("before"),
    )


def matches(docs: DataFrame) -> DataFrame:
    """Every match of every form in every distinct text, with its place and the two words before it."""
    forms = {**FORMS, "other": OTHER}
    found = docs.select(text_digest().alias("text_digest"), "text").where("text is not null")
    columns = []
    for kind, form in forms.items():
        pairs = F.arrays_zip(
            F.regexp_extract_all("text", F.lit(form), F.lit(0)).alias("value"), F.split("text", form, -1).alias("gap")
        )
        # A text's last gap has no match after it.
        place = F.transform(pairs, _match(kind))
        columns.append(F.when(F.col("text").rlike(form), place))
    rows = found.select("text_digest", F.explode(F.array(*columns)).alias("m")).where("m is not null")
    rows = rows.select("text_digest", F.inline("m")).where("value is not null").dropDuplicates(["text_digest", "kind", "i"])
    so_far = Window.partitionBy("text_digest", "kind").orderBy("i")
    end = F.sum(F.col("gap") + F.length("value")).over(so_far)
    context = F.regexp_extract(F.lower("before"), r"(\S+\s+\S+)\s*$", 1)
    rows = rows.withColumn("end", end).withColumn("start", F.col("end") - F.length("value"))
    return rows.select("text_digest", "kind", "value", "start", "end", F.regexp_replace(context, r"\s+", " ").alias("context"))


def discovered(found: DataFrame) -> DataFrame:
    """The (context, value, kind) of identifiers in other forms that reliable contexts introduce.

    ``found`` has valid matches and, as kind "other", the words that may be identifiers.
    """
    pairs = found.where("context != ''").select("context", "value", "kind").distinct()
    kinds = F.explode(F.array(*map(F.lit, FORMS)))
    seeds = pairs.where("kind != 'other'").withColumn("belief", F.lit(1.0))
    open_ = pairs.where("kind = 'other'").withColumn("kind", kinds)
    fits = F.lit(False)
    for kind, shape in SHAPES.items():
        fits = fits | ((F.col("kind") == kind) & F.col("value").rlike(shape))
    open_ = written(open_.where(fits), "open-identifiers")
    seeds = written(seeds.join(open_.select("context").distinct(), "context", "left_semi"), "seed-contexts")
    instances = seeds.select("context", "value").union(open_.select("context", "value")).distinct()
    sizes = written(instances.groupBy("context").agg(F.count("*").alias("instances")), "context-sizes")
    beliefs = open_.withColumn("belief", F.lit(0.0))
    for _ in range(PASSES):
        scored = seeds.union(beliefs).groupBy("context", "kind").agg(
            F.sum("belief").alias("total"), F.count_if(F.col("belief") == 1).alias("seeds")
        )
        scored = scored.where(F.col("seeds") >= SEEDS).join(sizes, "context")
        scored = written(scored.select("context", "kind", (F.col("total") / F.col("instances")).alias("reliability")), "patterns")
        best = open_.join(scored, ["context", "kind"]).groupBy("value", "kind").agg(F.max("reliability").alias("belief"))
        beliefs = written(open_.join(best, ["value", "kind"]).select("context", "value", "kind", "belief"), "beliefs")
    return beliefs.where(F.col("belief") >= RELIABLE)


def with_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with ``personal_data``: an array of spans (kind, start, end, form), by kind and start.

    Places count code points from 0; the end is exclusive. ``form`` is true for
    the fixed forms, whose matches are leftmost and do not overlap within a
    kind, and false for identifiers found by context, which overlap none of
    those. Texts without personal data and missing texts have an empty array.
    The column gets a trailing underscore if ``docs`` has one of that name.
    """
    found = written(matches(docs), "identifier-matches")
    valid = found.where((F.col("kind") == "other") | _holds(F.col("kind"), F.col("value")))
    here = Window.partitionBy("text_digest").orderBy("start", "end")
    form = F.col("kind") != "other"
    before = F.max(F.when(form, F.col("end"))).over(here)
    after = F.min(F.when(form, F.col("start"))).over(here.rowsBetween(0, Window.unboundedFollowing))
    covered = (F.coalesce(before, F.lit(0)) > F.col("start")) | (F.coalesce(after, F.col("end")) < F.col("end"))
    valid = written(valid.withColumn("covered", covered).where(form | ~F.col("covered")).drop("covered"), "identifiers")
    more = discovered(valid).groupBy("context", "value").agg(F.min_by("kind", F.struct(-F.col("belief"), "kind")).alias("new"))
    extra = valid.where("kind = 'other'").join(more, ["context", "value"])
    spans = valid.where(form).select("text_digest", "kind", "start", "end", F.lit(True).alias("form"))
    spans = spans.union(extra.select("text_digest", "new", "start", "end", F.lit(False)))
    rank = F.array_position(F.array(*map(F.lit, FORMS)), F.col("kind"))
    digest, name, got = unused(docs, "text_digest"), unused(docs, "personal_data"), unused(docs, "spans")
    ordered = F.array_sort(F.collect_list(F.struct(rank.alias("rank"), "start", "end", "kind", "form")))
    span = F.transform(ordered, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["form"].alias("form")))
    lists = written(spans.groupBy(F.col("text_digest").alias(digest)).agg(span.alias(got)), "personal-data")
    joined = docs.withColumn(digest, text_digest()).join(lists, digest, "left")
    return joined.withColumn(name, F.coalesce(got, F.array().cast(lists.schema[got].dataType))).drop(digest, got)


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of the corpus the number of matches of each form, their digest, and all spans as text."""
    docs = with_personal_data(corpus_table(spark, folder, "documents").select("doc_id", "text")).drop("text")

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    fixed = F.filter("personal_data", lambda s: s["form"])
    kinds = F.transform(fixed, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in FORMS]
    return docs.select("doc_id", *counts, F.sha2(joined(fixed), 256).alias("base_sha256"), joined(F.col("personal_data")).alias("spans"))
