"""A sentiment label per text: words of praise and complaint, read clause by clause."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PRAISE = (
    "amazing appreciate awesome beautiful best brilliant charming comfortable delighted delightful easy enjoy enjoyed enjoying "
    "excellent fantastic fast flawless flawlessly friendly fun generous glad good gorgeous great happy helpful impressed impressive "
    "incredible like liked love loved lovely nice outstanding perfect perfectly pleasant pleased quick recommend reliable "
    "satisfied smooth smoothly solid splendid sturdy superb terrific thank thanks useful wonderful worth"
).split()
COMPLAINT = (
    "angry annoyed annoying awful bad boring broke broken complain complaint complaints confusing cracked crashed damaged defective "
    "delayed difficult disappointed disappointing disappointment dislike dreadful fail failed fails failure faulty flimsy frustrated "
    "frustrating hate hated horrible inferior issue issues late lousy mistake noisy overpriced pathetic poor poorly problem problems refund "
    "regret rude sad slow terrible ugly unhappy unpleasant unreliable unusable upset useless waste wasted weak worse worst worthless wrong"
).split()
#: Say nothing by themselves, but complain where they are denied.
EXPECTED = "arrive arrived fit fits help helped respond responded work worked working works".split()
DENIAL = (
    "no not never none nobody nothing without hardly barely cannot stopped isn't wasn't aren't weren't don't doesn't didn't can't couldn't "
    "won't wouldn't shouldn't hasn't haven't hadn't"
).split()
#: A denial ends here, like at a punctuation mark.
TURNS = "and but however although though yet while whereas because".split()
REACH = 5


def analyze_sentiment(df: DataFrame, text_col: str, output: str = "sentiment") -> DataFrame:
    """Add ``output``: 'positive' for praise only, 'negative' for complaint only, 'mixed' for both, else 'neutral'.

    A denial turns the next word of praise or complaint round if that follows
    within a few words of the same clause: 'not very good' complains, 'never had
    a problem' praises.  Case and outer white space do not matter.  A null text
    has no label, a blank one is neutral.  Only built-in functions are used, row
    by row, so no text is shuffled.
    """
    words = F.regexp_extract_all(F.lower(F.translate(text_col, "’", "'")), F.lit(r"[a-z']+|[.,;:!?()\n]"), F.lit(0))

    def read(state: Column, word: Column) -> Column:
        denied = state["reach"] > 0
        good, bad, expected = word.isin(PRAISE), word.isin(COMPLAINT), word.isin(EXPECTED)
        reach = F.when(word.isin(DENIAL), REACH).when(good | bad | expected | word.isin(TURNS) | ~word.rlike("[a-z]"), 0) \
            .otherwise(F.greatest(state["reach"] - 1, F.lit(0)))
        return F.struct(
            reach.alias("reach"),
            (state["good"] | (good & ~denied) | (bad & denied)).alias("good"),
            (state["bad"] | (bad & ~denied) | ((good | expected) & denied)).alias("bad"))

    start = F.struct(F.lit(0).alias("reach"), F.lit(False).alias("good"), F.lit(False).alias("bad"))
    label = F.aggregate(words, start, read, lambda s: F.when(s["good"] & s["bad"], "mixed").when(s["good"], "positive")
                        .when(s["bad"], "negative").otherwise("neutral"))
    return df.withColumn(output, label)
