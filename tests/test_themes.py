"""Themes of stored vectors against k-means in NumPy, and of fewer vectors than themes."""

import numpy as np

from threadmill.operators import themes

SCHEMA = "post_id string, model string, embedding array<float>"


def _lowest_cost(x, k, runs=10):
    """The least sum of squared distances of several k-means runs from random starting vectors."""
    best, rng = np.inf, np.random.default_rng(8)
    for _ in range(runs):
        centres = x[rng.choice(len(x), k, replace=False)]
        for _ in range(50):
            own = ((x[:, None] - centres) ** 2).sum(-1).argmin(1)
            centres = np.stack([x[own == i].mean(0) if (own == i).any() else centres[i] for i in range(k)])
        best = min(best, ((x - centres[own]) ** 2).sum())
    return best


def test_themes_are_as_tight_as_the_best_of_ten_runs(spark):
    rng = np.random.default_rng(9)
    x = rng.normal(size=(6, themes.DIMENSION))[rng.integers(0, 6, 150)] + rng.normal(size=(150, themes.DIMENSION)) * 0.8
    rows = [(f"p{i}", "a", v.tolist()) for i, v in enumerate(x)]
    odd = [("null", "a", None), ("zero", "a", [0.0] * 384), ("nan", "a", [float("nan")] * 384), ("short", "a", [1.0])]
    few = [("q1", "b", x[0].tolist()), ("q2", "b", x[0].tolist()), ("q3", "b", x[1].tolist())]
    posts, centres = themes.post_themes(spark.createDataFrame(rows + odd + few, SCHEMA), k=6, starts=4)
    found = {(r.post_id, r.model): r for r in posts.collect()}
    assert set(found) == {(i, m) for i, m, _ in rows + few}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    own = np.array([found[f"p{i}", "a"].distance for i in range(150)])
    assert (own**2).sum() <= 1.1 * _lowest_cost(unit, 6)
    means = np.array([r.centre for r in centres.where("model = 'a'").collect()])
    nearest = np.sqrt(((unit[:, None] - means) ** 2).sum(-1)).min(1)
    assert len(means) == 6 and (own <= nearest + 0.01).mean() >= 0.99
    assert found["q1", "b"].theme == found["q2", "b"].theme != found["q3", "b"].theme and found["q1", "b"].distance < 1e-6


def test_no_vectors_no_themes(spark):
    assert themes.post_themes(spark.createDataFrame([], SCHEMA))[0].count() == 0


def test_all_runs_share_their_passes_over_the_vectors(spark, monkeypatch):
    passes = []
    one_pass = themes._one_pass
    monkeypatch.setattr(themes, "_one_pass", lambda blocks, centres: passes.append(len(centres)) or one_pass(blocks, centres))
    rng = np.random.default_rng(4)
    x = rng.normal(size=(4, themes.DIMENSION))[rng.integers(0, 4, 80)] + rng.normal(size=(80, themes.DIMENSION)) * 0.1
    posts, _ = themes.post_themes(spark.createDataFrame([(f"p{i}", "a", v.tolist()) for i, v in enumerate(x)], SCHEMA), k=4, starts=5)
    assert posts.select("theme").distinct().count() == 4
    assert passes[0] == 5 and len(passes) < 20
