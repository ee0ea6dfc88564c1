"""Links between vectors against the cosine of every pair."""

from __future__ import annotations

import numpy as np

from tonetide.llm.vectors import near_duplicate_vectors, quantise


def brute_force(vectors: dict, least: float) -> dict:
    sound = {
        i: np.array(v, float)
        for i, v in vectors.items()
        if v and all(x is not None and np.isfinite(x) for x in v) and any(v)
    }
    links = {i: set() for i in vectors}
    for i, a in sound.items():
        for j, b in sound.items():
            if i != j and len(a) == len(b) and a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= least:
                links[i].add(j)
    out = {}
    for i in vectors:
        seen, todo = {i}, [i]
        while todo:
            new = links[todo.pop()] - seen
            seen |= new
            todo += new
        out[i] = (len(links[i]), min(seen), min(seen) == i)
    return out


def made_up_vectors() -> dict:
    rng = np.random.default_rng(1)
    out: list = [None, [], [0.0] * 8, [None, 1.0], [float("nan")] * 8, [float("inf")] * 8, [1.0], [2.0], [-1.0]]
    for _ in range(12):
        base = rng.normal(size=8)
        out += [(base + rng.normal(size=8) * s).tolist() for s in (0, 0.1, 0.2, 0.3, 0.4)] + [(base * 3).tolist()]
    out += [[1.0] * 8] * 40 + [(1 + rng.normal(size=8) * 0.15).tolist() for _ in range(60)] + [[-0.0, 1.0], [0.0, 1.0]]
    return {5 * i: v for i, v in enumerate(out)}


def test_links_and_groups(spark):
    vectors = made_up_vectors()
    df = spark.createDataFrame([(i, v, i) for i, v in vectors.items()], "vec_id long, embedding array<double>, rep long")
    for tile in (4096, 30):
        got = near_duplicate_vectors(df, 0.95, tile=tile).collect()
        assert len(got) == len(vectors)
        assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == brute_force(vectors, 0.95)
    assert near_duplicate_vectors(df.limit(0)).count() == 0


def test_rounding_is_bounded():
    x = np.random.default_rng(2).normal(size=(500, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    q, scale, lost = quantise(x)
    y = q * scale[:, None]
    assert (np.abs(x @ x.T - y @ y.T) <= lost[:, None] + lost * (1 + lost[:, None]) + 1e-12).all()
