"""Filtering URLs: rules where they fit, boosted trees on lexical features elsewhere.

The trees see only the URL's text: lengths, depth, digits, entropy, parameters
and how often URLs with the same host suffix are blocked among the labelled ones.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from urllib.parse import unquote_to_bytes

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from meridian.session import checkpoint_root

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LEXICAL = ["length", "host_length", "host_labels", "path_length", "depth", "digit_ratio", "hyphens", "entropy",
           "parameters", "escapes", "secure"]
FEATURES = [*LEXICAL, "suffix_rate", "domain_rate"]
RATES_BROADCAST_LIMIT = 500_000
Rule = tuple[str, str, str]


def url_host(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """The part after the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def match_rules(host: Column, path: Column, rules: list[Rule]) -> Column:
    """A struct of the longest fitting rule and its verdict, or null.

    A rule ``(verdict, host, path)`` fits the host and all its subdomains if the
    URL's path starts with the rule's.
    """
    out = F.lit(None).cast("struct<rule: string, verdict: string>")
    for verdict, rule_host, rule_path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        out = F.when(fits, F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(out)
    return out


def _suffixes(host: str | Column) -> tuple[Column, Column]:
    return F.substring_index(host, ".", -1), F.substring_index(host, ".", -2)


def lexical_features(url: str, host: str, path: str) -> list[float]:
    """The values of ``LEXICAL`` for one URL."""
    n = max(len(url), 1)
    query = url.partition("?")[2].partition("#")[0]
    return [
        len(url), len(host), host.count(".") + 1, len(path), sum(map(bool, path.split("/"))), sum(c.isdigit() for c in url) / n,
        host.count("-"), -sum(k / n * math.log2(k / n) for k in Counter(url).values()), len([p for p in query.split("&") if p]),
        len(url.encode()) - len(unquote_to_bytes(url)), float(url[:6].lower() == "https:")]


class UrlModel:
    """Boosted trees fitted on labelled URLs."""

    def __init__(self, labelled: DataFrame, max_rows: int = 8_000, seed: int = 3) -> None:
        """``labelled`` has ``url``, ``host``, ``path`` and ``blocked`` (0 or 1).  The block rates of suffixes and domains
        count all of them; the trees are fitted on about ``max_rows``, chosen by hash.  With one class only, that class is
        every answer."""
        checkpoint_root(labelled.sparkSession)
        rows = labelled.filter("url is not null and blocked in (0, 1)").select("url", "host", "path", "blocked")
        self.usual = float(rows.agg(F.avg("blocked")).first()[0] or 0.0)
        self.trees = None
        if 0 < self.usual < 1:
            rates = rows.select(F.explode(F.array(*_suffixes("host"))).alias("suffix"), "blocked").groupBy("suffix").agg(
                ((F.sum("blocked") + 5 * self.usual) / (F.count("*") + 5)).alias("rate")).checkpoint()
            self.rates = F.broadcast(rates) if rates.count() <= RATES_BROADCAST_LIMIT else rates
            chosen = rows.orderBy(F.xxhash64("url", F.lit(seed))).limit(max_rows)
            data = self._with_features(chosen).select(*FEATURES, F.col("blocked").cast("double")).collect()
            frame = labelled.sparkSession.createDataFrame(data, [*FEATURES, "blocked"]).coalesce(2)
            self.trees = GBTClassifier(labelCol="blocked", maxIter=12, maxDepth=4, stepSize=0.3, seed=seed).fit(
                VectorAssembler(inputCols=FEATURES, outputCol="features").transform(frame))

    def _with_features(self, urls: DataFrame) -> DataFrame:
        """Add the columns of ``FEATURES``; a suffix without labelled URLs has the overall rate."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [lexical_features(u or "", h or "", p or "")
                        for u, h, p in zip(*(batch.column(c).to_pylist() for c in ("url", "host", "path")))]
                columns = zip(*rows) if rows else [()] * len(LEXICAL)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, *(pa.array(c, pa.float64()) for c in columns)], names=[*batch.schema.names, *LEXICAL])

        out = urls.mapInArrow(run, StructType([*urls.schema, *(StructField(name, DoubleType()) for name in LEXICAL)]))
        for name, suffix in zip(("suffix_rate", "domain_rate"), _suffixes("host")):
            rates = self.rates.select(F.col("suffix").alias("rated"), F.col("rate").alias(name))
            out = out.withColumn("rated", suffix).join(rates, "rated", "left").drop("rated").fillna(self.usual, [name])
        return out

    def score(self, urls: DataFrame) -> DataFrame:
        """Add ``blocked_score`` (0 to 1) to ``urls``, which has ``url``, ``host`` and ``path``; a null URL counts as empty."""
        if self.trees is None:
            return urls.withColumn("blocked_score", F.lit(float(self.usual)))
        scored = self.trees.transform(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(self._with_features(urls)))
        return scored.select(*urls.columns, vector_to_array("probability")[1].alias("blocked_score"))


def judge_urls(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``blocked_score`` for each row of ``pages`` (``page_id``, ``url``).

    The URLs that a rule decides are the labelled ones; the trees learn from them and decide the rest.
    """
    split = pages.select("page_id", "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path")) \
        .withColumn("found", match_rules(F.col("host"), F.col("path"), rules)) \
        .select("page_id", "url", "host", "path", F.col("found.rule").alias("rule"), F.col("found.verdict").alias("by_rule"))
    labelled = split.filter("rule is not null").withColumn("blocked", (F.col("by_rule") == "block").cast("int"))
    scored = UrlModel(labelled).score(split)
    judged = F.when(F.col("blocked_score") >= 0.5, "block").otherwise("allow")
    return scored.select("page_id", "host", "path", "rule", F.coalesce("by_rule", judged).alias("verdict"), "blocked_score")
