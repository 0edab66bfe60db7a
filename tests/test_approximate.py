"""Approximate reports and searches stay inside their stated error bounds."""

from collections import Counter

import pandas as pd
import pytest

from tests.compare import duckdb_rows
from threadmill.plans import layers, reports


@pytest.fixture(scope="module")
def gold_rows(spark, tables):
    return duckdb_rows(tables, layers.GOLD_POSTS_SQL)


def test_score_quantiles_within_one_percent_rank_error(spark, tables, gold_rows):
    got = {r.subreddit: r for r in reports.engagement_score_quantiles(spark, tables).collect()}
    scored = gold_rows[gold_rows.score.notna()]
    assert set(got) == set(scored.subreddit)
    for sub, values in scored.groupby("subreddit").score:
        values, n = sorted(int(v) for v in values), len(values)
        row = got[sub]
        assert row.rows == n
        for q, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert value in values
            below = sum(v < value for v in values)
            at_most = sum(v <= value for v in values)
            assert below <= q * n + 0.01 * n and at_most >= q * n - 0.01 * n


def test_distinct_authors_within_five_percent(spark, tables, gold_rows):
    exact = gold_rows.groupby(["subreddit", "year", "month"], dropna=False).agg(
        authors=("author", "nunique"), posts=("post_id", "size")
    )
    got = {(r.subreddit, r.year, r.month): r for r in reports.approx_distinct_authors(spark, tables).collect()}
    assert len(got) == len(exact)
    for (sub, year, month), row in exact.iterrows():
        key = (sub, None if pd.isna(year) else int(year), None if pd.isna(month) else int(month))
        assert got[key].posts == row.posts
        allowed = 2 if row.authors < 40 else 0.05 * row.authors
        assert abs(got[key].authors - row.authors) <= allowed


def _recall(approx_rows, exact_rows, group):
    found = Counter((tuple(r[g] for g in group), round(r["similarity"], 6)) for r in approx_rows)
    hit = 0
    for r in exact_rows:
        key = (tuple(r[g] for g in group), round(r["similarity"], 6))
        if found[key] > 0:
            found[key] -= 1
            hit += 1
    return hit / max(len(exact_rows), 1)
