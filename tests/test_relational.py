"""Small operators on hand-made rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from meridian.functions.scalars import session_clock
from meridian.operators.relational import union_all
from meridian.operators.sentiment import analyze_sentiment


def test_sentiment_labels(spark):
    # Made-up remarks.
    expected = {"I LOVE this, great service!": "positive", "The worst. Awful and late": "negative",
                "Good food but rude staff": "mixed", "It opens at nine": "neutral", "not good": "negative",
                "It wasn\u2019t bad": "positive", "goodness": "neutral", "": "neutral", None: None}
    rows = spark.createDataFrame([(t,) for t in expected], "text string")
    assert {r.text: r.sentiment for r in analyze_sentiment(rows, "text").collect()} == expected


def test_union_keeps_repeated_rows_and_goes_by_position(spark):
    a, b = spark.createDataFrame([(1, "x")], "k int, v string"), spark.createDataFrame([(1, "x"), (2, None)], "n int, w string")
    out = union_all(a, b, a)
    assert out.columns == ["k", "v"]
    assert sorted(map(str, out.collect())) == sorted(map(str, a.union(b).union(a).collect())) and out.count() == 4


def test_session_clock_is_one_time_per_query(spark):
    rows = spark.range(3).select(*session_clock(), F.now().alias("now")).distinct().collect()
    assert len(rows) == 1 and rows[0].current_time == rows[0].now
    assert rows[0].current_timezone == spark.conf.get("spark.sql.session.timeZone")
