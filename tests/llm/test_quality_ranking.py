import os

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from affil.llm.quality_ranking import document_ranking, fit_ranking, learn_ranking, rank_quality


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = document_ranking(spark, folder).collect()
    assert len(rows) == spark.read.parquet(f"{folder}/documents.parquet").count()
    held = [r for r in rows if r.held_out and labels.get(r.doc_id) is not None]
    good, bad = ([r.score for r in held if labels[r.doc_id] == k] for k in (1, 0))
    assert np.mean(np.array(good)[:, None] > np.array(bad)) > 0.9
    assert np.mean([r.predicted == labels[r.doc_id] for r in held]) > 0.85


def test_ranking_follows_preferences():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(500, 6)).astype(np.float32)
    good = x[:, 2] - x[:, 4] > 0.5
    ranking = fit_ranking(x, good)
    assert np.mean((ranking.scores(x) >= 0.5) == good) > 0.95
    assert (fit_ranking(x, np.ones(500, bool)).scores(x) > 0.5).all()
    assert (fit_ranking(x, np.zeros(500, bool)).scores(x) < 0.5).all()


def test_odd_rows(spark):
    docs = spark.createDataFrame(
        [(1, "Good words.", "a"), (2, "### $$$", "b"), (2, "### $$$", "c"), (3, None, "d"), (None, "", "e")],
        "doc_id long, text string, score string")
    labels = spark.createDataFrame([(1, 1), (2, 0), (9, 1), (None, 1), (3, None)], "doc_id long, quality int")
    rows = rank_quality(docs, labels).collect()
    assert len(rows) == 5 and all(0 <= r.score <= 1 for r in rows)
    score = {r.doc_id: r.score for r in rows}
    assert score[1] > score[2]
    assert rank_quality(docs.limit(0), labels.limit(0)).count() == 0


def test_every_label_counts(spark):
    # Made-up texts.  The bad ones come last by the hash of their id, behind more than 20,000 good ones.
    docs = spark.range(20200).withColumn("last", F.row_number().over(Window.orderBy(F.xxhash64("id"))) > 20100)
    docs = docs.select(F.col("id").alias("doc_id"), F.when(F.col("last"), "### $$$").otherwise("Good words.").alias("text"),
                       F.when(F.col("last"), 0).otherwise(1).alias("quality"))
    found = rank_quality(docs.select("doc_id", "text"), docs.select("doc_id", "quality"))
    assert {(r.text, r.predicted) for r in found.select("text", "predicted").distinct().collect()} == {
        ("### $$$", 0), ("Good words.", 1)}


def test_parts_give_the_ranking_of_the_whole():
    rng = np.random.default_rng(2)
    x = rng.normal(size=(300, 5)).astype(np.float32)
    good = x[:, 0] + rng.normal(size=300) > 0
    whole = fit_ranking(x, good)
    parts = learn_ranking(lambda f: sum(f(x[i::3], good[i::3]) for i in range(3)))
    assert np.allclose(whole.scores(x), parts.scores(x), atol=1e-3)
    # The weights are those of the loss over all pairs, listed here one by one.
    pairs = (x[good][:, None] - x[~good]).reshape(-1, 5).astype(np.float64)
    loss = [np.logaddexp(0, -pairs @ w).mean() for w in (whole.weights, whole.weights * 1.3, whole.weights * 0.7)]
    assert loss[0] == min(loss)
