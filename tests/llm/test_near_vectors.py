"""Near-duplicate embeddings against a comparison of all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest

from lapse.llm import near_vectors as nv


def slow(rows: list[tuple], threshold: float) -> list[tuple]:
    def usable(v):
        return v and all(x is not None and math.isfinite(x) for x in v) and any(v)

    n = len(rows)
    links = [[] for _ in rows]
    for i in range(n):
        for j in range(n):
            (_, a, g), (_, b, h) = rows[i], rows[j]
            if i != j and g is not None and g == h and usable(a) and usable(b) and len(a) == len(b):
                x, y = (np.array(v) / max(map(abs, v)) for v in (a, b))
                if x @ y / math.sqrt((x @ x) * (y @ y)) >= threshold:
                    links[i].append(j)
    out = []
    for i in range(n):
        seen, todo = {i}, [i]
        while todo:
            for j in links[todo.pop()]:
                if j not in seen:
                    seen.add(j)
                    todo.append(j)
        out.append((rows[i][0], len(links[i]), min((rows[j][0] for j in seen if rows[j][0] is not None), default=None)))
    return sorted(out, key=repr)


def clustered(seed: int, size: int) -> list[tuple]:
    """Vectors around a few centres, so that cosines lie on both sides of the threshold."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(12, size))
    rows = []
    for i in range(300):
        v = centres[rng.integers(12)] + rng.normal(size=size) * rng.choice([0.02, 0.1, 0.16, 1.0])
        rows.append((i, (v * rng.choice([0.001, 1, 1e200])).tolist(), int(rng.integers(3)) or None))
    return rows + [(900 + i, rows[5][1], rows[5][2] or 1) for i in range(4)] + [(7, rows[7][1], 2)] * 2


ODD = [(1000, None, 1), (1001, [], 1), (1002, [0.0] * 6, 1), (1003, [1.0, None, 1.0], 1), (1004, [float("nan"), 1.0], 1),
       (1005, [float("inf"), 1.0], 1), (1006, [1.0, 2.0], 1), (1007, [1.0, 2.0], 1), (None, [2.0, 4.0], 1), (1008, [1.0, 2.0, 0.0], 1),
       (1009, [5.0], 2), (1010, [7.0], 2), (1011, [-7.0], 2)]


@pytest.mark.parametrize("size, together", [(24, 4096), (64, 20), (2, 20)])
def test_links_match_a_comparison_of_all_pairs(spark, monkeypatch, size, together):
    monkeypatch.setattr(nv, "TOGETHER", together)
    rows = clustered(size, size) + ODD
    df = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, label int, node string")
    got = [tuple(r) for r in nv.near_vectors(df.repartition(5)).collect()]
    assert sorted(got, key=repr) == slow(rows, 0.98)


def test_no_vectors(spark):
    assert nv.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
