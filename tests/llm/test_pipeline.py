"""Every stage of the corpus pipeline on small documents made up for the test, odd ones included."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as pipeline

DDL = "doc_id long, text string, lang string, source string, n_chars long, score string, shard string, sha string"


def made_up_documents():
    rng = random.Random(6)
    good = [" ".join(rng.choices([f"word{k}" for k in range(300)], k=80)) for _ in range(60)]
    junk = [" ".join(rng.choices(["buy", "now", "$$$", "click", "win"], k=80)) for _ in range(60)]
    near = " ".join(["changed", *good[0].split()[1:]])
    texts = [*good, *junk, good[1], f" {good[1]}\n", near, None, "", "one"]
    rows = [(k, t, "en", ["a", "b", None][k % 3], len(t or ""), "s", None, "x") for k, t in enumerate(texts)]
    labels = [(k, int(k < 60), 0) for k in range(120)]
    return [*rows, rows[5]], labels


@pytest.fixture(scope="module")
def folder(spark, scratch):
    rows, labels = made_up_documents()
    spark.createDataFrame(rows, DDL).write.parquet(f"{scratch}/corpus/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/corpus/labels.parquet")
    return f"{scratch}/corpus"


@pytest.fixture(scope="module")
def docs(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet")


def test_good_texts_stay_and_junk_goes(spark, docs, folder):
    kept = pipeline.keep_good_texts(spark, docs, folder)
    ids = {r.doc_id for r in kept.collect()}
    assert kept.columns == docs.columns
    assert set(range(60)) <= ids and not ids & set(range(60, 120))


def test_one_of_equal_texts_stays(spark, docs, folder):
    kept = pipeline.drop_copies(spark, docs, folder)
    ids = [r.doc_id for r in kept.collect()]
    assert kept.columns == docs.columns
    # 121 has one character more than its copies 1 and 120; 123 and 124 are both without text; 5 is there twice.
    assert sorted(ids) == sorted(set(range(126)) - {1, 120, 124})


def test_one_of_similar_texts_stays(spark, docs, folder):
    kept = pipeline.drop_near_copies(spark, docs, folder)
    ids = {r.doc_id for r in kept.collect()}
    assert kept.columns == docs.columns
    assert {0, 1, 123, 124, 125} <= ids and not ids & {120, 121, 122}


def test_mix_repeats_whole_rows(spark, docs, folder):
    mixed = pipeline.mix_to_weights(spark, docs, folder)
    assert mixed.columns == docs.columns
    words = sum(len((r.text or "").split()) for r in docs.collect())
    assert sum(len((r.text or "").split()) for r in mixed.collect()) == pytest.approx(1.5 * words, rel=0.05)


def test_whole_pipeline_packs_what_is_left(spark, folder):
    packed = pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in packed} <= set(range(60)) | {121, 123, 124, 125}
    assert {0, 2, 5} & {r.doc_id for r in packed} and 122 not in {r.doc_id for r in packed}
    assert max(r.offset + r.length for r in packed) <= 1024


@pytest.mark.parametrize("stage", [s for _, s in pipeline.STAGES])
def test_stages_take_empty_tables(spark, docs, folder, stage):
    assert stage(spark, docs.limit(0), folder).count() == 0
