"""Properties of the splits and the two forms of the employee pipeline."""

from __future__ import annotations

from pyspark.sql import functions as F

from compare import normalized
from conftest import data_dir
from meridian.jobs import loans, staff
from meridian.operators.features import split_stratified


def test_employee_details_sql_and_dataframe_forms_agree(spark):
    src = data_dir()
    a = staff.employee_details(spark, src, as_of="2025-06-30").toPandas()
    b = staff.employee_details_sql(spark, src, as_of="2025-06-30").toPandas()
    assert normalized(a, list(a.columns)) == normalized(b, list(b.columns))


def test_stratified_split_keeps_class_shares(spark):
    split = loans.loan_stratified_split(spark, data_dir())
    rows = split.groupBy("IsDefault").agg(F.count("*").alias("n"),
                                          F.count_if(F.col("split") == "test").alias("t")).collect()
    for r in rows:
        assert abs(r["t"] - 0.2 * r["n"]) <= 1


def test_stratified_split_ignores_partitioning(spark):
    df = spark.range(0, 5000).select(F.col("id").cast("string").alias("k"), (F.col("id") % 3).alias("y"))
    a = split_stratified(df.repartition(7), "k", "y").orderBy("k").collect()
    b = split_stratified(df.repartition(2), "k", "y").orderBy("k").collect()
    c = split_stratified(df.repartition(3), "k", "y", bucket_rows=100).orderBy("k").collect()
    assert a == b == c


def test_stratified_split_sizes_are_exact_for_classes_of_any_size(spark):
    sizes = {None: 7, 0: 1, 1: 2, 2: 3000, 3: 33}
    rows = [(f"{y}-{k}", y, "x", 1) for y, n in sizes.items() for k in range(n)]
    split = split_stratified(spark.createDataFrame(rows, "k string, y int, class string, bucket int"), "k", "y", bucket_rows=50)
    assert split.columns == ["k", "y", "class", "bucket", "split"] and split.count() == len(rows)
    found = {r.y: r.n for r in split.filter("split = 'test'").groupBy("y").agg(F.count("*").alias("n")).collect()}
    assert found == {y: int(0.2 * n + 0.5) for y, n in sizes.items() if int(0.2 * n + 0.5)}
