"""A quick look at a table: its schema and a few rows, for logs and notebooks."""

from __future__ import annotations

from pyspark.sql import DataFrame


def preview(df: DataFrame, n: int = 5, columns: list[str] | None = None) -> tuple[str, DataFrame]:
    """The schema as a tree string and at most ``n`` rows, in no defined order.

    Only ``n`` rows are read: the limit is planned before any shuffle-free
    scan finishes, so a preview of a large table stays cheap.
    """
    view = df if columns is None else df.select(*columns)
    return view.schema.treeString(), view.limit(n)
