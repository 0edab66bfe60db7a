"""Small helpers: cosine expression, batch keys, usable-text filter, gold projection and preview."""

import datetime as dt

import numpy as np
from threadmill.operators.preview import preview


def test_preview_reads_a_few_rows(spark):
    schema, rows = preview(spark.range(1000).withColumnRenamed("id", "n"), 5, ["n"])
    assert "n: long" in schema and rows.count() == 5
