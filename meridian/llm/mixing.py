"""Mixing sources to target weights by Pareto order sampling.

Every source gets a share of the mix.  A source whose share is larger than its
own size is first taken as whole copies; the rest is a sample without
replacement.  For that, each document draws random odds, which are divided by
its odds of inclusion, and the documents with the smallest quotients are taken
until the wanted number of words is reached.  The draw is a hash of id, text
and a seed, so the same documents give the same mix, however they are stored.

Everything is a DataFrame expression.  The order within a source is resolved by
ranges of the quotient: their sums are aggregated before the shuffle, and only
the one range in which the target falls is looked at document by document, so a
source with a third of all documents needs no task of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meridian.session import checkpoint_root

WEIGHTS = (5, 2, 1)
RANGE_DOCS = 64
MAX_RANGES = 1 << 16


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; null counts 0."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Words wanted of each source: ``source``, ``source_size``, ``docs``, ``target``.

    ``sizes`` has ``source`` and ``size``.  Sources in code-point order, null
    last, weigh 5, 2, 1, repeating, and divide ``share`` times all words.  No
    target exceeds ``most`` times the source; the excess goes to the others by
    weight.  Windows here run over one row per source.
    """
    per = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    per = per.withColumn("weight", F.element_at(F.array(*map(F.lit, WEIGHTS)), (place % len(WEIGHTS) + 1).cast("int"))) \
        .withColumn("cap", most * F.col("source_size"))
    # Fill the sources that reach their cap at the lowest level first; the level holds for all after them.
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    per = per.withColumn("total", share * F.sum("source_size").over(everything)) \
        .withColumn("level", (F.col("total") - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
                    / F.sum("weight").over(after))
    # The level rises while sources are rightly capped and falls once others are: its peak is the one wanted.
    level = F.max(F.when(F.col("cap") > F.col("level") * F.col("weight"), F.col("level"))).over(everything)
    target = F.least(F.col("cap"), F.coalesce(level * F.col("weight"), F.col("cap")))
    return per.select("source", "source_size", "docs", target.cast("double").alias("target"))


def _fill(inside: DataFrame, passes: int = 6) -> DataFrame:
    """Choose documents of the range that holds a source's target, so that little of it is left over.

    They are taken in the order of the draw.  Where the next does not fit, the
    following ones that do are tried, in a few passes; the last document is the
    one whose size is nearest to what remains, if taking it is better than not.
    """
    source = Window.partitionBy("source")
    ties = ["quotient", "doc_id", "text_key", "words"]
    inside = inside.withColumn("extra", F.lit(0)).withColumn("left", F.col("left").cast("double"))
    for _ in range(passes):
        fits = F.when((F.col("extra") == 0) & (F.col("words") <= F.col("left")), F.col("words"))
        inside = inside.withColumn("running", F.sum(fits).over(source.orderBy(*ties))) \
            .withColumn("took", F.when(fits.isNotNull() & (F.col("running") <= F.col("left")), F.col("words")).otherwise(0)) \
            .withColumn("extra", F.col("extra") + (F.col("took") > 0).cast("int")) \
            .withColumn("left", F.col("left") - F.sum("took").over(source))
    off = F.when(F.col("extra") == 0, F.abs(F.col("words") - F.col("left")))
    nearest = F.row_number().over(source.orderBy(off.asc_nulls_last(), *ties)) == 1
    return inside.withColumn("extra", F.when(nearest & (off < F.col("left")), 1).otherwise(F.col("extra"))).drop("running", "took")


def mix_documents(docs: DataFrame, share: float = 1.5, most: float = 2.0, seed: int = 11,
                  preference: Column | None = None) -> DataFrame:
    """How often each distinct document enters the mix; see :func:`mix_sources`.

    A row per distinct ``doc_id``, ``text_key`` and ``source``, with ``rows``,
    the number of rows that it stands for.
    """
    checkpoint_root(docs.sparkSession)
    sized = docs.groupBy("doc_id", F.xxhash64("text").alias("text_key"), "source", word_count(F.col("text")).alias("size")) \
        .agg(F.count("*").alias("rows")).withColumn("words", F.col("rows") * F.col("size")).checkpoint()
    targets = source_targets(sized.select("source", F.col("words").alias("size")), share, most) \
        .withColumn("whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)) \
        .withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size")) \
        .withColumn("ranges", F.least(F.lit(MAX_RANGES), F.ceil(F.col("docs") / RANGE_DOCS)))

    prefer = F.pow(F.greatest("size", F.lit(1)), -0.5) if preference is None else preference
    draw = (F.pmod(F.xxhash64("doc_id", "text_key", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    part = F.col("rest") / F.col("source_size")
    quotient = (draw / (1 - draw)) / (part / (1 - part) * prefer)
    targets = targets.withColumnRenamed("source", "target_source")
    ranked = sized.join(targets, F.col("source").eqNullSafe(F.col("target_source"))) \
        .withColumn("quotient", F.when((F.col("size") > 0) & (F.col("rest") > 0), quotient)) \
        .withColumn("range", F.floor(F.col("quotient") / (1 + F.col("quotient")) * F.col("ranges")))

    sums = ranked.filter("range is not null").groupBy("source", "range").agg(F.sum("words").alias("words"), F.first("rest").alias("rest"))
    upto = F.sum("words").over(Window.partitionBy("source").orderBy("range"))
    cut = sums.withColumn("left", F.col("rest") - (upto - F.col("words"))) \
        .filter("left >= 0 and left < words").select(F.col("source").alias("cut_source"), F.col("range").alias("cut"), "left")
    placed = ranked.join(cut, F.col("source").eqNullSafe(F.col("cut_source")), "left")

    tied = F.col("range") == F.col("cut")
    others = placed.filter(~F.coalesce(tied, F.lit(False))).withColumn(
        "extra", F.coalesce(F.col("range") < F.coalesce(F.col("cut"), F.lit(MAX_RANGES)), F.lit(False)).cast("int"))
    fitted = _fill(placed.filter(tied))
    return fitted.unionByName(others).select(
        "doc_id", "text_key", "source", "size", "source_size", "target", "rows", (F.col("whole") + F.col("extra")).cast("int").alias("copies"))


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """How often each document enters the mix.

    ``docs`` has ``doc_id``, ``text`` and ``source``; the result has a row per
    row: ``doc_id``, ``text_key`` (hash of the text), ``source``, ``size``,
    ``source_size``, ``target``, ``copies`` and ``taken`` (copies times size).
    ``options`` are those of :func:`mix_documents`.  ``preference`` multiplies a
    document's odds of inclusion; by default it is one over the root of the
    size, so the sampled words come from more documents.  Documents without
    words are never sampled.  Null sources are a source; rows of equal id, text
    and source are drawn together; an empty table gives an empty result.
    """
    mixed = mix_documents(docs, **options)
    return mixed.withColumn("taken", (F.col("copies") * F.col("size")).cast("long")) \
        .withColumn("nth", F.explode(F.sequence(F.lit(1), "rows"))).drop("rows", "nth")


def repeat_by_mix(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` as often as ``mix_sources`` takes them, with all their columns."""
    taken = mix_documents(docs, **options).filter("copies > 0").select("doc_id", "text_key", "source", "copies")
    whole = docs.select(F.struct("*").alias("doc"), F.xxhash64("text").alias("own"))
    same = F.col("doc.doc_id").eqNullSafe(F.col("doc_id")) & (F.col("own") == F.col("text_key")) & F.col("doc.source").eqNullSafe(F.col("source"))
    return whole.join(taken, same).withColumn("nth", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")
