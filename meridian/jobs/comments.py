"""Customer comments: a sentiment label for every text, and how well labels agree with those given by hand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.jobs.common import lake_for, source_table
from meridian.operators.sentiment import analyze_sentiment


def label_agreement(comments: DataFrame, labelled: DataFrame) -> DataFrame:
    """Per hand label: ``texts`` and how many of them ``agree``; a last row with a null label has the totals."""
    both = comments.filter("comment_text is not null and sentiment is not null") \
        .select("comment_id", F.col("sentiment").alias("hand_label")).join(labelled.select("comment_id", "sentiment"), "comment_id")
    return both.rollup("hand_label").agg(F.count("*").alias("texts"), F.count_if(F.col("sentiment") == F.col("hand_label")).alias("agree"))


def sentiment_of_texts(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Label every customer comment; ``gold.comment_sentiment_agreement`` reports the agreement with hand labels."""
    lake = lake_for(spark, source_dir, lake_root)
    comments = source_table(spark, source_dir, "customer_comments")
    labelled = lake.overwrite(analyze_sentiment(comments.select("comment_id", "comment_text"), "comment_text"), "gold", "comment_sentiment")
    lake.overwrite(label_agreement(comments, labelled), "gold", "comment_sentiment_agreement")
    return labelled
