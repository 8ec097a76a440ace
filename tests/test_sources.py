"""Sources and sinks round-trip through folders made fresh for the test."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql.types import LongType, StringType, StructField, StructType

from meridian.plans.sales import insert_values
from meridian.sources import catalog, readers
from meridian.sources.lake import Lake
from meridian.streaming.landing import load_binary_incremental, load_json_incremental
from meridian.streaming.schemas import ORDER_DOCUMENT_SCHEMA


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="meridian-src-", dir="/tmp")


def test_csv_keeps_quoted_commas_and_text_types(spark, folder):
    path = os.path.join(folder, "customers.csv")
    with open(path, "w") as f:  # made-up rows for the test
        f.write('customer_id,income_range,age\nC1,"50,000-75,000",34\nC2,"150,000+",\n')
    df = readers.read_csv(spark, path)
    assert [r.asDict() for r in df.collect()] == [
        {"customer_id": "C1", "income_range": "50,000-75,000", "age": "34"},
        {"customer_id": "C2", "income_range": "150,000+", "age": None},
    ]
    assert dict(readers.read_csv_inferred(spark, path).dtypes)["age"] == "int"
    readers.csv_view(spark, "customers_csv", path)
    assert spark.sql("SELECT count(*) FROM customers_csv").first()[0] == 2


def test_declared_table_refuses_nulls_in_required_columns(spark, folder):
    lake = Lake(spark, folder)
    schema = StructType([StructField("id", LongType()), StructField("name", StringType())])
    catalog.create_table(lake, "bronze", "people", schema, not_null=["id"])
    ok = spark.createDataFrame([(1, "a")], schema)
    lake.append(catalog.with_required(ok, ["id"]), "bronze", "people")
    bad = spark.createDataFrame([(None, "b")], schema)
    with pytest.raises(Exception):
        lake.append(catalog.with_required(bad, ["id"]), "bronze", "people")
    assert lake.read("bronze", "people").count() == 1


def test_create_table_as_and_register(spark, folder):
    lake = Lake(spark, folder)
    readers.inline_table(spark, [(1, "x"), (2, "y")], "k long, v string").createOrReplaceTempView("kv")
    catalog.create_table_as(spark, lake, "gold", "kv_copy", "SELECT k, upper(v) AS v FROM kv")
    catalog.prepare_layers(spark, ["gold"])
    name = catalog.register_table(spark, lake, "gold", "kv_copy")
    assert sorted(r["v"] for r in readers.read_table(spark, name).collect()) == ["X", "Y"]


def test_insert_is_refused_as_a_whole(spark):
    stored = spark.createDataFrame([], "id bigint, day date, amount decimal(10,2)").schema
    good = {"id": "1", "day": "2024-11-03", "amount": "3.5"}
    assert [tuple(map(str, r)) for r in insert_values(spark, stored, [good, {"id": 2}]).collect()] == [("1", "2024-11-03", "3.50"), ("2", "None", "None")]
    for bad in ({"id": "one"}, {"day": "2024-13-01"}, {"colour": "red"}):
        with pytest.raises(ValueError):
            insert_values(spark, stored, [good, bad])


def test_landing_loads_pick_up_only_new_files(spark, folder):
    landing = os.path.join(folder, "landing")
    os.makedirs(landing)
    lake = Lake(spark, os.path.join(folder, "lake"))

    def drop(name, doc):
        with open(os.path.join(landing, name), "w") as f:
            f.write(doc if isinstance(doc, str) else json.dumps(doc, indent=2))

    # made-up order documents for the test, one truncated on purpose
    drop("o1.json", {"order_id": "1", "customer_id": "7", "order_timestamp": "2024-03-01T10:01:00Z",
                     "products": [{"product_id": "42", "quantity": "2", "unit_price": "9.50"}]})
    drop("o2.json", '{"order_id": "2", "customer_id": ')
    first = load_json_incremental(spark, landing, lake, "bronze", "orders_nested", ORDER_DOCUMENT_SCHEMA)
    assert [r["order_id"] for r in first.collect()] == ["1"]
    drop("o3.json", {"order_id": "3", "customer_id": "8", "order_timestamp": "2024-03-01 10:04:59", "products": []})
    again = load_json_incremental(spark, landing, lake, "bronze", "orders_nested", ORDER_DOCUMENT_SCHEMA)
    assert sorted(r["order_id"] for r in again.collect()) == ["1", "3"]
    copies = load_binary_incremental(spark, landing, lake, "bronze", "order_files", "*.json")
    assert copies.count() == 3
    assert load_binary_incremental(spark, landing, lake, "bronze", "order_files", "*.json").count() == 3


def test_refresh_leaves_open_results_readable(spark, scratch):
    from meridian.sources.lake import Lake

    lake = Lake(spark, f"{scratch}/refresh")
    opened = lake.overwrite(spark.range(5), "gold", "numbers")
    lake.overwrite(lake.read("gold", "numbers").filter("id > 2"), "gold", "numbers")
    assert opened.count() == 5
    assert sorted(r.id for r in lake.read("gold", "numbers").collect()) == [3, 4]


def test_text_after_the_order_is_malformed(spark):
    from meridian.plans.orders import parse_orders

    order = '{"order_id": "1", "products": [{"product_id": "2"}]}'
    texts = [order, f" {order}\n", f"{order} x", f"{order}{order}", f"{order},{order}", order[:-2], "5", None]
    files = spark.createDataFrame([(str(k), None, t) for k, t in enumerate(texts)], "path string, modificationTime timestamp, order_json string")
    found = {r.path: r.malformed for r in parse_orders(files).collect()}
    assert [found[str(k)] for k in range(len(texts))] == [False, False, True, True, True, True, True, True]
