"""Shards hold the documents themselves."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import pytest

from meridian.llm import queries, sharding


@pytest.mark.parametrize("limit", [3000, 1 << 20])
def test_written_shards_hold_every_document_once(spark, tmp_path, limit):
    data = [(k, f"text {k} " * (k % 9), "a") for k in range(900)] + [(7, f"again {k}", None) for k in range(900)]
    data += [(None, f"no id {k}", "b") for k in range(900)] + [(None, None, None)]
    docs = spark.createDataFrame(data, "doc_id long, text string, row string")
    sharding.write_shards(docs, f"{tmp_path}/shards", limit)
    held = Counter()
    for folder in Path(tmp_path, "shards").glob("shard=*"):
        rows = [tuple(r) for r in spark.read.parquet(str(folder)).select("doc_id", "text", "row").collect()]
        assert sum(len(r[1] or "") for r in rows) <= limit
        held.update(rows)
    assert held == Counter(data)


def test_document_shards_names_the_file_of_each_document(spark, docs_folder):
    out = queries.document_shards(spark, docs_folder).collect()
    assert sorted(r.doc_id for r in out) == [1, 2, 3]
    for file in {r.file for r in out}:
        texts = {(r.doc_id, r.text) for r in spark.read.parquet(file).collect()}
        assert texts == {(r.doc_id, f"text {r.doc_id}") for r in out if r.file == file}


@pytest.fixture
def docs_folder(spark, tmp_path):
    spark.createDataFrame([(k, f"text {k}") for k in (1, 2, 3)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    return str(tmp_path)
