"""The mix of sources: targets computed another way, and draws that only the documents and the seed decide."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from meridian.llm import mixing

DDL = "doc_id long, text string, source string, lang string, own string, copies string"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    made = [(k, " ".join(["w"] * rng.choice([0, 1, 5, 20, 90])), rng.choice(["a", "a", "a", "b", "é", None]), "x", "own", "c") for k in range(900)]
    return [*made, (5000, None, "a", "x", "", ""), made[3], made[3], (None, "w w w", "b", "x", "", "")]


def expected_targets(sizes: dict, share: float = 1.5, most: float = 2.0) -> dict:
    """Hand out the total by weight; what a full source cannot take is dealt again among the others."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(order)}
    target, left, open_sources = dict.fromkeys(sizes, 0.0), share * sum(sizes.values()), set(sizes)
    while left > 1e-9 and open_sources:
        unit = left / sum(weight[s] for s in open_sources)
        left = 0.0
        for s in sorted(open_sources, key=order.index):
            target[s] += unit * weight[s]
            if target[s] > most * sizes[s]:
                left += target[s] - most * sizes[s]
                target[s] = most * sizes[s]
                open_sources.discard(s)
    return target


def taken(frame) -> Counter:
    return Counter((r.doc_id, r.size, r.taken) for r in frame.collect())


def test_targets(spark, rows):
    sizes, reached, said = defaultdict(int), defaultdict(int), {}
    for _, text, source, *_ in rows:
        sizes[source] += len((text or "").split())
    for r in mixing.mix_sources(spark.createDataFrame(rows, DDL)).collect():
        reached[r.source] += r.taken
        said[r.source] = r.target
        assert r.taken in (0, r["size"], 2 * r["size"]) and r.source_size == sizes[r.source]
    want = expected_targets(sizes)
    assert said == pytest.approx(want)
    assert reached == pytest.approx(want, rel=0.02)


def test_storage_does_not_change_the_mix(spark, rows):
    docs = spark.createDataFrame(rows, DDL)
    first = taken(mixing.mix_sources(docs.coalesce(1)))
    assert first == taken(mixing.mix_sources(docs.repartition(7, "text"))) == taken(mixing.mix_sources(spark.createDataFrame(rows[::-1], DDL)))


def test_another_seed_draws_other_documents_of_every_sampled_source(spark):
    docs = spark.createDataFrame([(k, "w " * (k % 9 + 1), "ab"[k % 2]) for k in range(80)], "doc_id long, text string, source string")
    one, other = ({(r.doc_id, r.source, r.copies) for r in mixing.mix_sources(docs, seed=s).collect()} for s in (1, 2))
    assert {source for _, source, _ in one - other} == {"a", "b"} - {s for s in "ab" if len({c for _, x, c in one if x == s}) == 1}
    assert one != other


def test_rows_are_repeated_with_all_columns(spark, rows):
    docs = spark.createDataFrame(rows, DDL)
    want = Counter()
    for r in mixing.mix_sources(docs).collect():
        want[r.doc_id] += r.copies
    repeated = mixing.repeat_by_mix(docs)
    assert repeated.columns == docs.columns
    assert Counter(r.doc_id for r in repeated.collect()) == +want
