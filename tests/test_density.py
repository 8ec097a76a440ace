"""DBSCAN against a brute-force reference on small point sets built here."""

from __future__ import annotations

import random

import numpy as np
import pytest

from meridian.models.density import dbscan


def brute_force(points, eps, min_samples):
    ids = [p[0] for p in points]
    xy = np.array([[p[1], p[2]] for p in points])
    d2 = ((xy[:, None, :] - xy[None, :, :]) ** 2).sum(axis=2)
    near = d2 <= eps * eps
    core = near.sum(axis=1) >= min_samples
    label = {}
    for i in sorted(range(len(ids)), key=lambda i: ids[i]):
        if not core[i] or i in label:
            continue
        stack, comp = [i], []
        seen = {i}
        while stack:
            j = stack.pop()
            comp.append(j)
            for k in np.nonzero(near[j] & core)[0]:
                if k not in seen:
                    seen.add(k)
                    stack.append(k)
        name = min(ids[j] for j in comp)
        for j in comp:
            label[j] = name
    out = {}
    for i in range(len(ids)):
        if core[i]:
            out[ids[i]] = label[i]
        else:
            adj = [label[k] for k in np.nonzero(near[i] & core)[0]]
            out[ids[i]] = min(adj) if adj else "-1"
    return out


def _run(spark, points, eps, min_samples):
    df = spark.createDataFrame(points, "id string, x double, y double")
    return {r["id"]: r["cluster"] for r in dbscan(df, eps, min_samples).collect()}


@pytest.mark.parametrize("min_samples", [2, 4])
def test_matches_brute_force_on_random_points(spark, min_samples):
    rng = random.Random(7)
    pts = [(f"t{i:04d}", rng.uniform(0, 120), float(rng.randint(0, 400))) for i in range(300)]
    pts += [("far1", 5000.0, 0.0), ("far2", 5009.0, 0.0), ("far3", 9000.0, 9000.0)]
    pts += [("dup1", 10.0, 10.0), ("dup2", 10.0, 10.0)]  # the same point twice
    pts += [("edge1", 2000.0, 0.0), ("edge2", 2010.0, 0.0)]  # exactly eps apart
    assert _run(spark, pts, 10.0, min_samples) == brute_force(pts, 10.0, min_samples)


def test_chain_across_many_cells_is_one_cluster(spark):
    pts = [(f"c{i:04d}", float(i * 9), 0.0) for i in range(200)]  # neighbours 9 apart, 1800 long
    out = _run(spark, pts, 10.0, 2)
    assert set(out.values()) == {"c0000"}


def test_border_point_takes_smallest_cluster(spark):
    pts = [("a1", 0.0, 0.0), ("a2", 1.0, 0.0), ("a3", 2.0, 0.0),
           ("b1", 30.0, 0.0), ("b2", 31.0, 0.0), ("b3", 32.0, 0.0),
           ("m", 16.0, 0.0)]  # within 14-16 of both groups: a border of neither at eps 10
    out = _run(spark, pts, 10.0, 3)
    assert out == brute_force(pts, 10.0, 3)
    pts2 = pts[:-1] + [("m", 11.0, 0.0), ("n", 21.0, 0.0)]
    assert _run(spark, pts2, 10.0, 3) == brute_force(pts2, 10.0, 3)


def test_cells_with_many_places_match_brute_force(spark):
    rng = random.Random(3)
    pts = [(f"p{i:04d}", rng.choice([0, 14, 28, 42]) + rng.uniform(0, 4.1), rng.uniform(0, 30)) for i in range(900)]
    pts += [(f"q{i:04d}", 100 + 10.02 * (i % 2) + 0.05 * rng.random(), rng.uniform(0, 0.5)) for i in range(300)]
    pts += [(f"r{i:04d}", rng.uniform(0, 0.5), 100 + 10.02 * (i % 2) + 0.05 * rng.random()) for i in range(300)]
    assert _run(spark, pts, 10.0, 5) == brute_force(pts, 10.0, 5)
    assert _run(spark, pts, 1.0, 4) == brute_force(pts, 1.0, 4)


def test_no_grouped_call_grows_with_the_points(spark, monkeypatch):
    from pyspark.sql.pandas.group_ops import PandasCogroupedOps

    largest, apply = [], PandasCogroupedOps.applyInPandas

    def measured(self, func, schema):
        largest.extend(max([r["count"] for r in g.count().collect()], default=0) for g in (self._gd1, self._gd2))
        return apply(self, func, schema)

    monkeypatch.setattr(PandasCogroupedOps, "applyInPandas", measured)
    pts = [(f"t{i:04d}", 3.0 * (i % 7) + i / 1e4, float(i % 3)) for i in range(3000)]
    assert set(_run(spark, pts, 10.0, 2).values()) == {"t0000"}
    assert largest and max(largest) < 50


def test_transaction_job_matches_brute_force(spark):
    from conftest import data_dir
    from meridian.jobs import segments
    from meridian.jobs.common import source_table

    src = data_dir("sf0.001")
    pts = segments.transaction_points(source_table(spark, src, "card_transactions")) \
        .dropDuplicates(["transaction_id"]).collect()
    expected = brute_force([(r["transaction_id"], r["x"], r["y"]) for r in pts], 10.0, 2)
    got = {r["transaction_id"]: r["cluster"] for r in segments.transaction_dbscan(spark, src).collect()}
    assert got == expected
