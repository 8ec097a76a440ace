"""Finding personal data: exact patterns, then boosted trees over looser candidates.

Every text is searched for e-mail addresses, IPv4 addresses, card numbers and
international phone numbers by exact patterns with their checks.  Generators with
high recall propose further spans, which may overlap: numbers and addresses in
forms the exact patterns miss.  Boosted trees score them by format and context,
and each kind adds the spans above a threshold calibrated on held-out examples.

All of it is DataFrame expressions and MLlib, with no Python in the tasks.  The
patterns avoid repeated groups, on which the regular-expression engine recurses:
text is first rewritten at equal length so that one run of a character class is
one match, however long the text.
"""

from __future__ import annotations

import functools
import uuid

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meridian.session import checkpoint_root

KINDS = ("email", "ip", "card", "phone")
_LOCAL = "A-Za-z0-9._%+-"

# Rewriting at equal length, then one pattern.  A dot or separator that cannot be
# inside a match becomes a character that ends one; for e-mails it is one that the
# part before the @ may still hold.
_EXACT = {
    "email": (r"\.(?![A-Za-z0-9-])|(?<![A-Za-z0-9-])\.", "_",
              rf"(?:(?<![{_LOCAL}])|\G)[{_LOCAL}]++@[A-Za-z0-9-]++\.[A-Za-z0-9.-]++"),
    "ip": (None, None, r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    "card": (r"(?<![0-9])[ -]|[ -](?![0-9])", "x", r"[0-9][0-9 -]++"),
    "phone": (None, None, r"\+[0-9][ ().0-9-]+[0-9]"),
}
# A text without a match of these has no span of the kind.
_HINT = {"email": r"@[A-Za-z0-9-]++\.", "ip": r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]",
         "card": r"[0-9](?:[ -]?[0-9]){13}", "phone": r"\+[0-9]"}

# Forms that the exact patterns miss, and look-alikes that teach what is not personal.
_LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64} ?(?:\(at\)|\[at\]|@) ?[A-Za-z0-9-]{1,63}"
             r"(?: ?(?:\(dot\)|\[dot\]|\.) ?[A-Za-z0-9-]{1,63}){1,4}",
    "ip": r"(?<![0-9.])[0-9]{1,3}(?:(?:\.|\[\.\]|,)[0-9]{1,3}){3}(?![0-9.])",
    "card": r"(?<![0-9])[0-9]{4}(?:[ ./_-]{0,2}[0-9]{4}){3}(?![0-9])",
    "phone": r"(?<![0-9+(])(?:00[1-9][0-9]{0,2}[ .-])?\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])",
}
# Every match of the looser form holds a match of these.
_LOOSE_HINT = {"email": r"@|[(\[]at[)\]]", "ip": r"[0-9](?:\.|\[\.\]|,)[0-9]{1,3}(?:\.|\[\.\]|,)[0-9]",
               "card": r"[0-9]{4}[ ./_-]{0,2}[0-9]{4}", "phone": r"[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}"}
FEATURES = ["kind_no", "length", "digits", "letters", "marks", "luhn", "largest_part", "space_before", "space_after",
            "context_digits", "context_cue", "context_secret"]
SCORE_STEPS = 1024  # thresholds are multiples of one part in so many
_CUES = r"(?i)mail|write|contact|phone|call|tel|mobile|card|visa|pay|host|server|addr"
_SECRETS = r"(?i)token|key|secret|version|id\b|isbn|no\."


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def luhn_valid(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    each = F.transform(F.filter(F.split(F.reverse(digits), ""), lambda c: c != ""), lambda c, i: F.when(
        i % 2 == 0, c.cast("int")).otherwise(c.cast("int") * 2 - F.when(c.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(each, F.lit(0), lambda a, x: a + x) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = _digits(value)
    if kind == "ip":
        return value.rlike(r"^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$")
    if kind == "card":
        return F.when(F.length(digits).between(14, 19), luhn_valid(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def _matches(rows: DataFrame, kind: str, pattern: str, rewrite: tuple[str, str] | None) -> DataFrame:
    """All matches of a pattern: ``row``, ``kind``, ``value``, ``start``, ``end`` in code points, and their surroundings."""
    text = F.col("text") if rewrite is None else F.regexp_replace("text", rewrite[0], rewrite[1])
    found = rows.select("row", "text", text.alias("searched")) \
        .withColumns({"hits": F.regexp_extract_all("searched", F.lit(pattern), F.lit(0)), "between": F.split("searched", pattern, -1)}) \
        .filter(F.size("hits") > 0)
    each = found.select("row", F.posexplode(F.arrays_zip(
        "hits", F.transform("between", lambda t: F.length(t)).alias("skipped"),
        F.transform("between", lambda t: F.right(t, F.lit(24))).alias("before"),
        F.transform("between", lambda t: F.left(t, F.lit(12))).alias("next"))).alias("nth", "m"))
    order = Window.partitionBy("row").orderBy("nth")
    end = F.sum(F.col("m.skipped") + F.coalesce(F.length("m.hits"), F.lit(0))).over(order)
    return each.withColumns({"end": end, "after": F.lead("m.next").over(order)}).filter("m.hits is not null").select(
        "row", F.lit(kind).alias("kind"), F.col("m.hits").alias("value"), (F.col("end") - F.length("m.hits")).alias("start"), "end",
        F.col("m.before").alias("before"), F.coalesce("after", F.lit("")).alias("after"))


def _kind_no(kind: Column) -> Column:
    return F.array_position(F.array(*map(F.lit, KINDS)), kind).cast("int")


def exact_spans(rows: DataFrame) -> DataFrame:
    """Spans of the exact patterns in ``rows`` (``row``, ``text``); failing matches come with ``valid`` false."""
    parts = []
    for kind, (bad, instead, pattern) in _EXACT.items():
        hinted = rows.filter(F.col("text").rlike(_HINT[kind]))
        found = _matches(hinted, kind, pattern, (bad, instead) if bad else None)
        parts.append(found.withColumn("valid", _valid(kind, F.col("value"))))
    return functools.reduce(DataFrame.unionByName, parts)


def loose_spans(rows: DataFrame) -> DataFrame:
    """Spans that the high-recall generators propose in ``rows`` (``row``, ``text``)."""
    return functools.reduce(DataFrame.unionByName, [
        _matches(rows.filter(F.col("text").rlike(_LOOSE_HINT[k])), k, p, None) for k, p in _LOOSE.items()])


def span_features(spans: DataFrame) -> DataFrame:
    """Add the columns of ``FEATURES``: what a span looks like and what stands around it."""
    value, digits, around = F.col("value"), _digits(F.col("value")), F.concat("before", F.lit(" "), "after")
    flag = lambda c: c.cast("double")
    largest = F.array_max(F.transform(F.filter(F.split(value, "[^0-9]+"), lambda p: p != ""), lambda p: F.length(
        F.regexp_replace(p, "^0+", "")) * 1000.0 + F.left(p, F.lit(3)).cast("double")))
    return spans.withColumns({
        "kind_no": _kind_no(F.col("kind")).cast("double"), "length": F.length(value).cast("double"),
        "digits": F.length(digits).cast("double"), "letters": F.length(F.regexp_replace(value, "[^A-Za-z]", "")).cast("double"),
        "marks": F.length(F.regexp_replace(value, "[A-Za-z0-9]", "")).cast("double"),
        "luhn": flag(F.when(F.length(digits).between(12, 19), luhn_valid(digits)).otherwise(False)),
        "largest_part": F.coalesce(largest, F.lit(0.0)), "space_before": flag(F.col("before").rlike(r"(^|\s)$")),
        "space_after": flag(F.col("after").rlike(r"^(\s|$)")), "context_digits": F.length(_digits(around)).cast("double"),
        "context_cue": flag(around.rlike(_CUES)), "context_secret": flag(around.rlike(_SECRETS))})


def _assembled(spans: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(span_features(spans))


def train_span_model(exact: DataFrame, max_rows: int = 6_000, precision: float = 0.98, seed: int = 5,
                     ) -> tuple[GBTClassificationModel | None, dict[str, float]]:
    """Trees that tell personal spans from look-alikes, and a threshold for each kind.

    Examples are the exact patterns' own matches: those that pass their checks
    against those that fail.  The leading plus of a phone number is hidden, as the
    looser forms lack it.  The trees are fitted on at most ``max_rows`` distinct
    values of each kind, chosen by hash, so neither a common kind nor a text with
    many copies crowds out a rare one.  At least a fifth of the values is held out.
    A kind's threshold is the lowest score from which all its matches that the trees
    were not fitted on reach ``precision``; of cards, those with 16 digits, as the
    looser form has no others.  A kind without such a score adds nothing.
    """
    value = F.when(F.col("kind") == "phone", F.regexp_replace("value", r"^\+[0-9]{1,3}[ .-]?", "")).otherwise(F.col("value"))
    rows = exact.filter((F.col("kind") != "card") | F.length(_digits(F.col("value"))).between(12, 19)) \
        .withColumns({"value": value, "label": F.col("valid").cast("double")}).withColumn("order", F.xxhash64("kind", "value", F.lit(seed)))
    offered = rows.filter(F.pmod("order", F.lit(5)) > 0).select("kind", "order").distinct()
    chosen = [offered.filter(F.col("kind") == kind).orderBy("order").limit(max_rows) for kind in KINDS]
    last = dict(functools.reduce(DataFrame.unionByName, chosen).groupBy("kind").agg(F.max("order")).collect())
    up_to_last = functools.reduce(lambda c, k: c | ((F.col("kind") == k) & (F.col("order") <= last[k])), last, F.lit(False))
    fitted = (F.pmod("order", F.lit(5)) > 0) & up_to_last
    one = F.min_by(F.struct("label", "value", "before", "after"), F.xxhash64("before", "after", "label"))
    fit = _assembled(rows.filter(fitted).groupBy("kind", "order").agg(one.alias("one")).select("kind", "order", "one.*")) \
        .select("order", "label", "features").repartition(2, "order").checkpoint()
    if fit.select("label").distinct().count() < 2:
        return None, {}
    trees = GBTClassifier(labelCol="label", maxIter=10, maxDepth=4, stepSize=0.3, seed=seed).fit(fit)
    step = F.floor(vector_to_array("probability")[1] * SCORE_STEPS).alias("step")
    like_loose = (F.col("kind") != "card") | (F.length(_digits(F.col("value"))) == 16)
    steps = trees.transform(_assembled(rows.filter(~fitted & like_loose))).select("kind", "label", step) \
        .groupBy("kind", "step").agg(F.sum("label").alias("good"), F.count("*").alias("n"))
    upward = Window.partitionBy("kind").orderBy(F.desc("step"))
    good = steps.withColumn("reached", F.sum("good").over(upward) / F.sum("n").over(upward)).filter(F.col("reached") >= precision)
    return trees, {kind: max(least / SCORE_STEPS, 0.5) for kind, least in good.groupBy("kind").agg(F.min("step")).collect()}


def find_personal_data(docs: DataFrame) -> DataFrame:
    """The personal spans of each row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``exact`` and ``added``: arrays of (start, kind_no, kind,
    end), sorted, in code points with the end exclusive.  ``added`` holds spans
    that the trees accept and that overlap no exact one.  Null text is empty, and
    texts without personal data have empty arrays.  Repeated rows each have their spans.
    """
    spark = docs.sparkSession
    # Row numbers hold for one reading of the rows only, so the numbered rows are written once and read from there.
    folder = f"{checkpoint_root(spark)}/numbered-texts-{uuid.uuid4().hex}"
    docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.monotonically_increasing_id().alias("row")).write.parquet(folder)
    rows = spark.read.parquet(folder)
    matches = exact_spans(rows).checkpoint()
    span = F.struct("start", _kind_no(F.col("kind")).alias("kind_no"), "kind", "end")
    exact = matches.filter("valid").groupBy("row").agg(F.array_sort(F.collect_list(span)).alias("exact"))
    trees, least = train_span_model(matches)
    none = F.array().cast("array<struct<start: bigint, kind_no: int, kind: string, end: bigint>>")
    ids = rows.select("doc_id", "row")
    out = ids.join(exact, "row", "left")
    if trees is None or not least:
        return out.select("doc_id", F.coalesce("exact", none).alias("exact"), none.alias("added"))
    limit = functools.reduce(lambda c, k: c.when(F.col("kind") == k, least[k]), least, F.when(F.lit(False), 2.0)).otherwise(2.0)
    accepted = trees.transform(_assembled(loose_spans(rows))).filter(vector_to_array("probability")[1] >= limit) \
        .groupBy("row").agg(F.array_sort(F.collect_list(span)).alias("loose"))
    apart = lambda s: ~F.exists("exact", lambda e: (e["start"] < s["end"]) & (s["start"] < e["end"]))
    return out.join(accepted, "row", "left").select("doc_id", F.coalesce("exact", none).alias("exact"), F.coalesce("loose", none).alias("loose")) \
        .select("doc_id", "exact", F.filter("loose", apart).alias("added"))
