"""Questions about orders that need more than the star schema: baskets, loyalty, gaps in dimensions, lateness."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meridian.functions.scalars import AMOUNT_TYPE, ITEMS_TOTAL_TYPE, QUANTITY_TYPE, read_decimal
from meridian.operators.ordering import count_before, largest_before
from meridian.session import checkpoint_root

BASKET_PART = 64


def products_bought_together(orders: DataFrame, part: int = BASKET_PART) -> DataFrame:
    """For every pair of products how many orders hold both, and the lift over chance.

    ``orders`` has one row per order with the array ``product_ids``.  Every order
    is cut into parts of ``part`` products, and pairs are made between two parts
    at a time.  The parts are dealt out anew, so an order with very many products
    is shared by many tasks.
    """
    baskets = orders.select(F.array_sort(F.array_distinct(F.array_compact("product_ids"))).alias("ids")).filter(F.size("ids") > 0)
    holding = baskets.select(F.explode("ids").alias("id")).groupBy("id").agg(F.count("*").alias("n"))
    starts = F.sequence(F.lit(1), F.size("ids"), F.lit(part))
    parts = baskets.filter(F.size("ids") > 1).withColumn("first", F.explode(starts)).withColumn("second", F.explode(F.filter(starts, lambda s: s >= F.col("first")))) \
        .select(F.slice("ids", F.col("first"), part).alias("a"), F.slice("ids", F.col("second"), part).alias("b")).hint("rebalance")
    pairs = F.flatten(F.transform("a", lambda x: F.transform(F.filter("b", lambda y: y > x), lambda y: F.struct(x.alias("a"), y.alias("b")))))
    together = parts.select(F.explode(pairs).alias("p")).groupBy(F.col("p.a").alias("product_a"), F.col("p.b").alias("product_b")) \
        .agg(F.count("*").alias("orders_together"))
    total = baskets.count()
    return together.join(holding.select(F.col("id").alias("product_a"), F.col("n").alias("orders_a")), "product_a") \
        .join(holding.select(F.col("id").alias("product_b"), F.col("n").alias("orders_b")), "product_b") \
        .select("product_a", "product_b", "orders_together", "orders_a", "orders_b",
                (F.col("orders_together") * F.lit(float(total)) / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"))


def customer_retention_by_cohort(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Customers of each first-order month that order again so many months later, and what they spend.

    The items are added up per order before they meet the orders; a customer is
    then one row per month, however many orders that month has.
    """
    dated = orders.filter("customer_id is not null and order_timestamp is not null") \
        .select("order_id", "customer_id", F.trunc("order_timestamp", "month").alias("month"))
    amounts = items.groupBy("order_id").agg(F.sum("line_total").alias("amount"))
    monthly = dated.join(amounts, "order_id", "left").groupBy("customer_id", "month").agg(F.sum("amount").alias("amount"))
    first = monthly.groupBy("customer_id").agg(F.min("month").alias("cohort"))
    sizes = first.groupBy("cohort").agg(F.count("*").alias("cohort_size"))
    since = F.months_between("month", "cohort").cast("int").alias("months_since")
    active = monthly.join(first, "customer_id").groupBy("cohort", since) \
        .agg(F.count("*").alias("active_customers"), F.sum("amount").cast(AMOUNT_TYPE).alias("sales_amount"))
    return active.join(sizes, "cohort").select(
        F.date_format("cohort", "yyyy-MM").alias("cohort_month"), "months_since", "cohort_size", "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"), "sales_amount")


def customer_rfm_scores(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Customers by how recently, how often and for how much they ordered, each scored from 1 to 5, the best.

    A score says which fifth of all customers are strictly worse, so customers with equal values score alike.
    """
    dated = orders.filter("customer_id is not null and order_timestamp is not null").select("order_id", "customer_id", "order_timestamp")
    amounts = items.groupBy("order_id").agg(F.sum("line_total").alias("amount"))
    customers = dated.join(amounts, "order_id", "left").groupBy("customer_id").agg(
        F.to_date(F.max("order_timestamp")).alias("last_order_date"), F.count("*").alias("order_count"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast(AMOUNT_TYPE).alias("sales_amount"))
    checkpoint_root(orders.sparkSession)
    customers = customers.checkpoint()
    total, newest = customers.agg(F.count("*"), F.max("last_order_date")).first()
    scored = customers.withColumn("days_since_order", F.date_diff(F.lit(newest).cast("date"), "last_order_date"))
    for value, score in (("last_order_date", "recency_score"), ("order_count", "frequency_score"), ("sales_amount", "monetary_score")):
        scored = count_before(scored, value, "worse").withColumn(score, F.expr(f"int(1 + 5 * worse div {max(total, 1)})")).drop("worse")
    return scored.select("customer_id", "last_order_date", "days_since_order", "order_count", "sales_amount",
                         "recency_score", "frequency_score", "monetary_score")


def product_demand_forecast(items: DataFrame, month: str, half_life: float = 6.0) -> DataFrame:
    """Items of each product expected in ``month`` ('yyyy-MM'), beside those of the month before and of the month itself.

    A product's rate is its mean per month since it was first ordered, a month
    counting half as much every ``half_life`` months.  Single months are noisy, so
    the rate is drawn towards that of all products, the more the fewer months it
    rests on and the less the products truly differ.
    """
    start = F.lit(f"{month}-01").cast("date")
    ago = F.months_between(start, F.trunc("order_timestamp", "month")).cast("int")
    quantity = F.coalesce(read_decimal("quantity", QUANTITY_TYPE), F.lit(0))
    monthly = items.filter("product_id is not null and order_timestamp is not null").withColumn("ago", ago).filter("ago >= 0") \
        .groupBy("product_id", "ago").agg(F.sum(quantity).alias("items"))
    past, weight = F.col("ago") > 0, F.pow(F.lit(2.0), -F.col("ago") / half_life)

    def in_month(months_ago: int) -> Column:
        return F.coalesce(F.sum(F.when(F.col("ago") == months_ago, F.col("items"))), F.lit(0)).cast(ITEMS_TOTAL_TYPE)

    products = monthly.groupBy("product_id").agg(
        F.max(F.when(past, F.col("ago"))).alias("months"), F.sum(F.when(past, weight * F.col("items"))).alias("weighed"),
        F.sum(F.when(past, weight * F.col("items") ** 2)).alias("squares"), in_month(1).alias("previous_items"), in_month(0).alias("actual_items"),
    ).filter("months is not null")
    step = 2 ** (-1 / half_life)  # the weights of all months since the first order, those without orders too
    products = products.withColumn("weights", step * (1 - F.pow(F.lit(step), "months")) / (1 - step)).withColumn("rate", F.col("weighed") / F.col("weights"))
    overall = products.agg((F.sum("weighed") / F.sum("weights")).alias("rate"), F.var_pop("rate").alias("spread"), F.avg(1 / F.col("weights")).alias("thinness"),
                           (F.sum(F.col("squares") - F.col("weights") * F.col("rate") ** 2) / F.sum("weights")).alias("noise")).first()
    mean, noise = overall["rate"] or 0.0, max(overall["noise"] or 0.0, 0.0)
    differ = max((overall["spread"] or 0.0) - noise * (overall["thinness"] or 0.0), 0.0)
    trust = F.coalesce(F.try_divide(F.lit(differ), differ + noise / F.col("weights")), F.lit(1.0))
    return products.select("product_id", "previous_items", F.greatest(F.lit(0.0), mean + trust * (F.col("rate") - mean)).alias("forecast_items"), "actual_items")


def sales_missing_dimensions(fact: DataFrame, customers: DataFrame, products: DataFrame, known_products: DataFrame) -> DataFrame:
    """Ids of the fact that have no dimension row, with the sales that reports lose by it.

    ``customers`` and ``products`` are the dimensions; ``known_products`` is the
    product master, from which some products do not make it into the dimension.
    """
    def missing(name: str, dimension: DataFrame) -> DataFrame:
        ids = dimension.select(F.col(f"{name}_id").cast("string").alias("missing_id"))
        totals = fact.groupBy(F.col(f"{name}_id").alias("missing_id")).agg(
            F.count("*").alias("fact_rows"), F.sum("items_sold").cast(ITEMS_TOTAL_TYPE).alias("items_sold"),
            F.sum("sales_amount").cast(AMOUNT_TYPE).alias("sales_amount"))
        return totals.join(ids, "missing_id", "left_anti").withColumn("dimension", F.lit(name))

    listed = known_products.select(F.col("product_id").cast("string").alias("missing_id"), F.lit("no_category").alias("reason")).distinct()
    lost = missing("customer", customers).withColumn("reason", F.lit("unknown")).unionByName(
        missing("product", products).join(listed, "missing_id", "left").fillna("unknown", ["reason"]))
    return lost.select("dimension", "missing_id", "reason", "fact_rows", "items_sold", "sales_amount")


def sales_stream_lateness(orders: DataFrame, allowed_minutes: Sequence[int]) -> DataFrame:
    """Orders and sales that a stream loses at each allowed lateness.

    ``orders`` has ``order_timestamp``, ``arrived`` and ``amount``.  An order's
    delay is how far its time lies behind the latest one that arrived before it.
    """
    timed = largest_before(orders.filter("order_timestamp is not null"), "arrived", "order_timestamp", "latest")
    delay = F.unix_micros("latest") - F.unix_micros("order_timestamp")
    settings = sorted(allowed_minutes)
    exceeded = F.size(F.filter(F.array(*map(F.lit, settings)), lambda m: F.col("delay") > m.cast("long") * 60_000_000))
    sums = timed.withColumn("delay", F.coalesce(delay, F.lit(0))).groupBy(exceeded.alias("exceeded")) \
        .agg(F.count("*").alias("orders"), F.sum("amount").alias("amount"))
    # A few sums meet a few settings; the row of zeros is there for a table without orders.
    sums = sums.unionByName(orders.sparkSession.createDataFrame([(0, 0)], "exceeded int, orders long"), allowMissingColumns=True)
    late = F.col("exceeded") > F.col("nth")
    return sums.select("*", F.posexplode(F.array(*map(F.lit, settings))).alias("nth", "lateness_minutes")).groupBy("lateness_minutes").agg(
        F.sum(F.when(late, F.col("orders")).otherwise(0)).alias("late_orders"), F.sum("orders").alias("all_orders"),
        F.coalesce(F.sum(F.when(late, F.col("amount"))), F.lit(0)).cast(AMOUNT_TYPE).alias("late_amount")) \
        .select("lateness_minutes", "late_orders", F.try_divide("late_orders", "all_orders").alias("late_share"), "late_amount")
