"""Streams stopped and restarted from their checkpoints neither lose nor repeat rows."""

import datetime as dt

import pytest

from tests.compare import differences
from threadmill.operators.silver import silver_posts
from threadmill.schemas import CHECKPOINT, LISTING, SILVER
from threadmill.sources.tables import read_table
from threadmill.streaming import ingest as SI
from threadmill.streaming import layers as SL
from threadmill.streaming import requests as SR


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_silver_stream_restart_equals_batch(spark, odd_tables, tmp_path):
    root = str(tmp_path)
    bronze = read_table(spark, odd_tables, "bronze_posts")
    first, second = bronze.randomSplit([0.5, 0.5], seed=7)
    first.write.parquet(f"{root}/bronze/part=1")
    _run(SL.start_silver_stream(spark, f"{root}/bronze", f"{root}/silver", f"{root}/ck", source_format="parquet"))
    # a second run from the same checkpoint picks up only the files that arrived since
    second.write.parquet(f"{root}/bronze/part=2")
    _run(SL.start_silver_stream(spark, f"{root}/bronze", f"{root}/silver", f"{root}/ck", source_format="parquet"))
    _run(SL.start_silver_stream(spark, f"{root}/bronze", f"{root}/silver", f"{root}/ck", source_format="parquet"))
    streamed = spark.read.schema(SILVER).parquet(f"{root}/silver").select(*SILVER.fieldNames()).toPandas()
    batch = silver_posts(bronze).select(*SILVER.fieldNames()).toPandas()
    assert differences(streamed, batch) == []


def test_a_batch_adds_one_file_a_day(spark, odd_tables, tmp_path):
    root = str(tmp_path)
    read_table(spark, odd_tables, "bronze_posts").repartition(5).write.parquet(f"{root}/bronze")
    _run(SL.start_silver_stream(spark, f"{root}/bronze", f"{root}/silver", f"{root}/ck", source_format="parquet", max_bytes=1 << 30))
    files = spark.read.parquet(f"{root}/silver").inputFiles()
    assert len({file.rpartition("/")[0] for file in files}) == len(files) > 1


def test_many_small_files_of_requests_are_answered_in_one_batch(spark, tmp_path):
    root = str(tmp_path)
    vectors = [(f"p{i}", "a", [1.0, float(i)]) for i in range(6)]
    spark.createDataFrame(vectors, "post_id string, model string, embedding array<float>").write.parquet(f"{root}/vectors")
    asked = [(i, "a", [1.0, float(i)], 1, T0) for i in range(6)]
    columns = "request_id long, model string, query_embedding array<float>, k int, requested_at timestamp"
    spark.createDataFrame(asked, columns).repartition(6).write.parquet(f"{root}/requests")
    _run(SR.start_request_stream(spark, f"{root}/requests", f"{root}/vectors", f"{root}/answers", f"{root}/ck", max_bytes=1 << 30))
    assert [p.name for p in (tmp_path / "answers").iterdir()] == ["batch_id=0"]
    assert {(r.request_id, r.post_id) for r in SR.read_answers(spark, f"{root}/answers").collect()} == {(i, f"p{i}") for i in range(6)}


T0 = dt.datetime(2024, 2, 20)


def _polls(spark):
    """A function that makes polls up, and a mark of 50 for their community."""

    def poll(rows, hours):
        fetched = T0 + dt.timedelta(hours=hours)
        return spark.createDataFrame(
            [(i, c, "t", "", 1, 0, "u", f"/r/a/comments/{i}/", "a", fetched) for i, c in rows], LISTING
        )

    return poll, spark.createDataFrame([("a", 50, T0)], CHECKPOINT)


def test_ingest_state_sees_one_row_for_each_poll_of_a_task(spark):
    poll, _ = _polls(spark)
    listing = poll([(f"p{i}", float(i)) for i in range(5000)], 0).unionByName(poll([("q", 7.5)], 1)).coalesce(1)
    times = listing.selectExpr("subreddit", "unix_micros(fetched_at) as poll", "cast(created_utc as long) as newest")
    assert sorted(r.newest for r in times.mapInPandas(SI._poll_maxima, SI._POLL_MAX).collect()) == [7, 4999]


def test_a_poll_without_a_mark_is_never_dropped(spark):
    poll, _ = _polls(spark)
    marks = spark.createDataFrame([("a", int(T0.timestamp()) * 1_000_000, 50)], SI._POLL_MARK)
    with pytest.raises(Exception, match="start the ingest again"):
        SI.kept_listing(poll([("p1", 60.0)], 9), marks).collect()
