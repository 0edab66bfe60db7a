"""Stored sentiment labels: each text is sent once, and again only after a failure."""

from threadmill.operators.silver import silver_posts
from threadmill.plans import labels
from threadmill.schemas import BRONZE


def test_only_new_and_failed_texts_are_sent(spark, tmp_path):
    # Made-up posts; the model fails on one of them at first.
    def posts(*titles):
        rows = [(f"p{i}", 1, t, "", 0, 0, "u", "/r/a/", "a", 1, None, "2024/02/01/00") for i, t in enumerate(titles)]
        return silver_posts(spark.createDataFrame(rows, BRONZE))

    def model(answer, failing=None):
        def score(texts):
            if failing in texts:
                raise RuntimeError("made up for the test")
            return [answer] * len(texts)

        return lambda: score

    root = str(tmp_path)
    labels.backfill_sentiment(spark, posts("one", "two", "two"), root, model("A", failing="two "))
    everything = posts("one", "two", "two", "three", " ")
    for answer in ("B", "C"):
        labels.backfill_sentiment(spark, everything, root, model(answer))
    found = {(r.text, r.sentiment, r.calls, r.posts) for r in labels.labelled_texts(spark, everything, root).collect()}
    assert found == {("one ", "A", 1, 1), ("two ", "B", 2, 2), ("three ", "B", 1, 1)}
