"""The text and vector operators against brute force on small rows.

The rows are made up for the tests and include odd ones: nulls, empty and white
texts, repeated rows, ties and columns whose names the operators use themselves.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from meridian.llm import (
    embedding_join,
    exact_dedup,
    mixing,
    ngram_join,
    packing,
    pii,
    quality,
    sharding,
    substring_dedup,
    url_filter,
)

os.environ["PYTHONPATH"] = os.pathsep.join([os.getcwd(), os.environ.get("PYTHONPATH", "")])
WORD = re.compile(r"[^\x20\x09-\x0D]+")
DDL = "doc_id long, text string, source string, score string, size string, kept string, row string"


def made_up_texts() -> list[tuple[int | None, str | None, str | None]]:
    rng = random.Random(4)
    words = [f"w{k}" for k in range(400)]
    passage = " ".join(rng.choices(words, k=70))
    texts: list[str | None] = [None, "", " \n ", "one", "One", "one two three", "one  two\tthree", "ñandú ß 漢字 <|endoftext|>"]
    for k in range(60):
        base = rng.choices(words, k=rng.choice([4, 5, 6, 30, 200, 900]))
        texts.append(" ".join(base))
        for _ in range(rng.choice([0, 0, 1, 3])):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 3, 12])):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
        if k % 4 == 0:
            texts.append(" ".join([*base[:9], passage, *base[9:]]))
    rows = [(k, t, [None, "a", "b", "é"][k % 4]) for k, t in enumerate(texts)]
    return [*rows, rows[12], rows[12]]


@pytest.fixture(scope="module")
def rows():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, rows, scratch):
    path = f"{scratch}/made-up-texts"
    spark.createDataFrame([(*r, "x", "x", "x", "x") for r in rows], DDL).repartition(3).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DDL)


def words_of(text: str | None) -> list[str]:
    return WORD.findall(text or "")


@pytest.mark.parametrize("bucket_bytes", [1 << 20, 3000])
def test_equal_texts_match_a_dictionary(docs, rows, bucket_bytes):
    groups = defaultdict(list)
    for i, t, _ in rows:
        groups["".join(words_of(t))].append((-len(t or ""), i))
    expected = sorted((i, min(g)[1], len(g), hashlib.sha256(c.encode()).hexdigest()) for c, g in groups.items() for _, i in g)
    out = exact_dedup.exact_duplicates(docs, bucket_bytes).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in out) == expected
    assert sum(r.kept for r in out) == len(groups)
    left = exact_dedup.drop_exact_duplicates(docs)
    assert left.columns == docs.columns and left.count() == len(groups)


def test_near_duplicates_match_all_pairs(docs, rows):
    sets = {}
    for i, t, _ in rows:
        w = words_of(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    label = {i: i for i in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    out = ngram_join.near_duplicates(docs).collect()
    assert len(links) > 20 and len(out) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in out} == {i: (len(sets[i]), label[i]) for i in sets}


def test_repeated_passages_match_every_window(docs, rows):
    first = {}
    for i, t, _ in rows:
        w = words_of(t)
        for k in range(len(w) - 49):
            first[tuple(w[k:k + 50])] = min(i, first.get(tuple(w[k:k + 50]), i))
    expected = []
    for i, t, _ in rows:
        w = words_of(t)
        gone = {j for k in range(len(w) - 49) if first[tuple(w[k:k + 50])] < i for j in range(k, k + 50)}
        expected.append((i, len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone)))
    out = substring_dedup.remove_repeated_passages(docs).collect()
    assert sorted((r.doc_id, r.n_words, r.n_removed, r.kept_text) for r in out) == sorted(expected)
    assert sum(r.n_removed for r in out) > 500


def test_personal_data_matches_the_plain_patterns(spark):
    # Made-up addresses and numbers.
    texts = ["a.b@c.d.e_x@y.z 1.2.3.4.5.6.7.8 300.1.1.1", "4539 1488 0343 6467 and 4539 1488 0343 6468", "+1 (555) 010-0199) +12",
             "\U0001F600 x@y.zz..q +49 (0)30 1234567", None, "", "1" * 50_000]
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = {r.doc_id: [(s.kind, s.start, s.end) for s in r.exact] for r in pii.find_personal_data(docs).collect()}
    for k, text in enumerate(texts):
        for kind, pattern in plain.items():
            expected = [(kind, m.start(), m.end()) for m in re.finditer(pattern, text or "")
                        if kind == "email" or 10 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
            assert [s for s in out[k] if s[0] == kind] == expected
    assert [s for s in out[0] if s[0] == "ip"] == [("ip", 16, 23), ("ip", 24, 31)]
    assert [s for s in out[1] if s[0] == "card"] == [("card", 0, 19)]  # the second number fails its check
    assert out[4] == out[5] == out[6] == []


def test_rare_kinds_keep_their_threshold_among_many_copies(spark):
    # Made-up numbers and addresses: few cards and phones among many copies of one e-mail address.
    rng = random.Random(6)

    def card(good: bool) -> str:
        digits = [rng.randrange(10) for _ in range(15)]
        total = sum(d if k % 2 else d * 2 - 9 * (d > 4) for k, d in enumerate(digits))
        return "".join(map(str, [*digits, (-total + (not good)) % 10]))

    rows = [("email", "a@b.example", True)] * 3000 + [("email", f"u{k}@b.example", True) for k in range(600)]
    rows += [("card", card(k % 2 == 0), k % 2 == 0) for k in range(120)]
    matches = spark.createDataFrame([(*r, k, "pay ", " now") for k, r in enumerate(rows)],
                                    "kind string, value string, valid boolean, start long, before string, after string")
    trees, least = pii.train_span_model(matches, max_rows=100)
    assert trees is not None and set(least) == {"email", "card"}


def test_quality_reaches_held_out_accuracy(spark):
    rng = random.Random(1)
    good, bad = [f"g{k}" for k in range(300)], [f"b{k}" for k in range(300)]
    data = [(k, " ".join(rng.choices(good + bad[:150] if k % 2 else bad + good[:150], k=60)), k % 2) for k in range(600)]
    frame = spark.createDataFrame([*data, (600, None, 1), (None, "x", 0)], "doc_id long, text string, label int").repartition(3)
    labels = frame.filter(~quality.held_out(F.col("doc_id"))).select("doc_id", "label")
    out = quality.score(frame, quality.train(frame, labels)).filter(quality.held_out(F.col("doc_id")) & F.col("text").isNotNull()).collect()
    assert len(out) > 100 and np.mean([(r.score >= 0.5) == r.label for r in out]) > 0.95


def test_vectors_match_the_full_matrix(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(40, 8))
    x = np.concatenate([base, base[:25] + 0.1 * rng.normal(size=(25, 8)), base[:5], 3 * base[:2]]).astype("f4")
    odd = [None, [], [0.0] * 8, [float("nan")] * 8, [1.0, None], [1.0, 2.0]]
    data = [(k, v.tolist()) for k, v in enumerate(x)] + [(100 + k, v) for k, v in enumerate(odd)]
    unit = x.astype("f8") / np.linalg.norm(x.astype("f8"), axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    label = np.arange(len(x))
    for _ in x:
        label = np.minimum(label, np.where(near, label, len(x)).min(1))
    out = {r.vec_id: (r.n_links, r.component_id) for r in embedding_join.near_vectors(
        spark.createDataFrame(data, "vec_id long, embedding array<float>")).collect()}
    assert near.any() and out == {k: (near[k].sum(), label[k]) for k in range(len(x))} | {100 + k: (0, 100 + k) for k in range(len(odd))}


def test_mix_meets_its_targets(docs, rows):
    out = mixing.mix_sources(docs).toPandas()
    assert len(out) == len(rows) and (out["taken"] <= 2 * out["size"]).all()
    assert sorted(out["size"]) == sorted(len(words_of(t)) for _, t, _ in rows)
    for _, group in out.groupby("source", dropna=False):
        assert group["size"].sum() == group["source_size"].iloc[0]
        assert abs(group["taken"].sum() - group["target"].iloc[0]) <= 0.05 * group["target"].iloc[0]
    assert abs(out.groupby("source", dropna=False)["target"].first().sum() - 1.5 * out["size"].sum()) < 1e-6 * out["size"].sum()
    again = mixing.mix_sources(docs).toPandas()
    assert sorted(zip(out["doc_id"], out["taken"])) == sorted(zip(again["doc_id"], again["taken"]))


def test_packing_is_gapless_and_near_its_bound(docs, rows):
    from tokenizers import Tokenizer
    exact = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    total = sum(len(exact.encode(t or "", add_special_tokens=False).ids) + 1 for _, t, _ in rows)
    out = packing.pack(packing.token_pieces(docs), partition_pieces=40).toPandas().sort_values(["sequence_id", "offset"])
    assert out["length"].sum() == total and out["length"].max() <= 1024
    ends = out.groupby("sequence_id")["length"].cumsum()
    assert (ends - out["length"] == out["offset"]).all() and ends.max() <= 1024
    assert out["sequence_id"].nunique() <= packing.least_bins(out["length"].to_numpy(), 1024) + 4


def test_shards_fit_even_for_one_repeated_id(spark):
    data = [(k, "x" * (k % 50)) for k in range(2000)] + [(7, "y" * 40)] * 1000 + [(5000, "z" * 9000), (None, None)]
    out = sharding.assign_shards(spark.createDataFrame(data, "doc_id long, text string"), 3000).toPandas()
    sizes = out.groupby("shard").agg(bytes=("bytes", "sum"), docs=("bytes", "size"), said=("shard_bytes", "first"))
    assert len(out) == len(data) and (sizes["bytes"] == sizes["said"]).all()
    assert ((sizes["bytes"] <= 3000) | (sizes["docs"] == 1)).all()
    names = sorted(sizes.index)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]))  # no shard's bits begin another's


def test_urls_follow_the_longest_rule(spark):
    rules = [("block", "net", "/"), ("allow", "example.net", "/en/")]
    urls = ["http://A.example.NET/en/1?x=/de/", "http://example.net/de/", "http://planet/en/", "http://x.org/a#b", "none", None, "a://b://c/d"]
    urls += [f"http://site{k}.example.net/{'en' if k % 2 else 'de'}/{k}" for k in range(40)]
    out = {r.page_id: r for r in url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()}
    assert len(out) == len(urls) and {r.verdict for r in out.values()} <= {"allow", "block"}
    assert [(out[k].host, out[k].path, out[k].rule) for k in range(7)] == [
        ("a.example.net", "/en/1", "example.net/en/"), ("example.net", "/de/", "net/"), ("planet", "/en/", None),
        ("x.org", "/a", None), ("", "", None), ("", "", None), ("b:", "//c/d", None)]


def test_rows_without_an_id_keep_their_place(spark):
    text = " ".join(f"w{k}" for k in range(60))
    data = [(None, text), (None, text), (None, None), (1, text), (2, text + " x"), (3, None)]
    docs = spark.createDataFrame([(*r, "s") for r in data], "doc_id long, text string, source string").coalesce(1)
    out = [(r.doc_id, r.n_shingles, r.component_id) for r in ngram_join.near_duplicates(docs).collect()]
    assert sorted(out, key=str) == sorted([(None, 56, None), (None, 56, None), (None, 0, None), (1, 56, 1), (2, 57, 1), (3, 0, 3)], key=str)
    assert sorted(str(r.doc_id) for r in ngram_join.drop_near_duplicates(docs).collect()) == ["1", "3", "None", "None", "None"]
    equal = exact_dedup.exact_duplicates(docs).collect()
    assert len(equal) == 6 and sorted(r.group_size for r in equal) == [1, 2, 2, 3, 3, 3]
    assert exact_dedup.drop_exact_duplicates(docs).count() == 3
    assert substring_dedup.remove_repeated_passages(docs).count() == 6
    assert mixing.mix_sources(docs).count() == 6
    assert packing.pack(packing.token_pieces(docs)).count() == 6


def test_empty_tables_give_empty_results(spark, empty):
    assert exact_dedup.exact_duplicates(empty).count() == 0
    assert ngram_join.near_duplicates(empty).count() == 0
    assert substring_dedup.remove_repeated_passages(empty).count() == 0
    assert pii.find_personal_data(empty).count() == 0
    assert quality.score(empty, quality.train(empty, empty.select("doc_id", F.lit(1).alias("label")))).count() == 0
    assert mixing.mix_sources(empty).count() == 0
    assert packing.pack(packing.token_pieces(empty)).count() == 0
    assert sharding.assign_shards(empty).count() == 0
    assert embedding_join.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
    assert url_filter.judge_urls(spark.createDataFrame([], "page_id long, url string"), [("block", "net", "/")]).count() == 0
