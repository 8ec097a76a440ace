"""Global ranks and running values against sorting in Python, and the sampled split sizes."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from meridian.operators.ordering import count_before, global_rank, largest_before
from meridian.plans.insights import products_bought_together, sales_stream_lateness


def test_global_rank_has_no_gaps(spark):
    rng = random.Random(1)
    rows = [(k, rng.choice([None, 1, 2, 2, 2, 7]), "x") for k in range(300)]
    ranked = global_rank(spark.createDataFrame(rows, "k int, v int, range_no string").repartition(5), F.desc_nulls_last("v"), "k").collect()
    want = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))
    assert [r.k for r in sorted(ranked, key=lambda r: r["rank"])] == [k for k, *_ in want]
    assert sorted(r["rank"] for r in ranked) == list(range(1, 301))


def test_largest_before_skips_ties(spark):
    rng = random.Random(2)
    rows = [(rng.randrange(60), rng.choice([None, rng.randrange(1000)])) for _ in range(300)]
    found = largest_before(spark.createDataFrame(rows, "at int, v int").repartition(5), "at", "v", "before").collect()
    assert len(found) == len(rows)
    for r in found:
        assert r.before == max((v for at, v in rows if at < r["at"] and v is not None), default=None)


def test_count_before_counts_smaller_values_only(spark):
    rng = random.Random(5)
    rows = [(k, rng.choice([None, 4, 4, 4, rng.randrange(50)])) for k in range(300)]
    found = count_before(spark.createDataFrame(rows, "k int, v int").repartition(5), "v", "smaller").collect()
    assert len(found) == sum(v is not None for _, v in rows)
    for r in found:
        assert r.smaller == sum(v < r.v for _, v in rows if v is not None)


def test_pairs_of_very_large_orders(spark):
    rng = random.Random(3)
    # Made-up orders; the first holds 300 products, and some list one twice or none.
    orders = [[f"p{k}" for k in range(300)]] + [rng.choices([f"p{k}" for k in range(40)] + [None], k=rng.choice([0, 1, 2, 9])) for _ in range(60)]
    found = products_bought_together(spark.createDataFrame([(o,) for o in orders], "product_ids array<string>"), part=16).collect()
    held = [{p for p in o if p} for o in orders]
    assert len(found) == 300 * 299 // 2
    for r in rng.sample(found, 300) + [r for r in found if r.orders_together > 3]:
        a, b = sum(r.product_a in h for h in held), sum(r.product_b in h for h in held)
        both = sum({r.product_a, r.product_b} <= h for h in held)
        assert r.product_a < r.product_b and (r.orders_together, r.orders_a, r.orders_b) == (both, a, b)
        assert abs(r.lift - both * sum(map(bool, held)) / (a * b)) < 1e-9


def test_lateness_of_no_orders(spark):
    none = spark.createDataFrame([], "order_timestamp timestamp, arrived timestamp, amount decimal(38,4)")
    assert [tuple(r) for r in sales_stream_lateness(none, [5, 0]).orderBy("lateness_minutes").collect()] == [(0, 0, None, 0), (5, 0, None, 0)]
