import os

import numpy as np
from pyspark.sql import functions as F

from mercalake.llm.quality import STATISTICS, describe, fit, keep_good_texts, quality_scores


def test_statistics_of_odd_texts_are_finite():
    for text in (None, "", " ", "\n\n", "a" * 200_000, "😀é", "\x00", "!!"):
        values = describe(text)
        assert len(values) == len(STATISTICS) and np.isfinite(values).all()


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = quality_scores(spark, folder).where("held_out").join(labels, "doc_id").where("quality is not null").collect()
    right = [int(r.predicted == r.quality) for r in rows]
    assert len(rows) > 50 and np.mean(right) > 0.95


def test_densities_follow_the_formula(spark):
    rng = np.random.default_rng(1)
    size = len(STATISTICS)
    rows = [(rng.normal(label * 3, 1 + label, size).tolist(), label) for label in (0, 1) for _ in range(300)]
    rows += [(rng.normal(0, 1, size).tolist(), None)]
    model = fit(spark.createDataFrame(rows, "statistics array<double>, label int"))
    scores = model.probabilities(np.array([r[0] for r in rows[:-1]]))
    assert scores[:300].max() < 0.5 < scores[300:].min()
    for mean, factor, share in model.classes:
        assert np.allclose(factor, np.tril(factor)) and np.isclose(share, np.log(0.5)) and len(mean) == size


def test_one_label_or_no_rows_score_alike(spark):
    docs = spark.createDataFrame([(1, "a text", 1), (None, None, 2), (2, "", 3), (2, "", 3)], "doc_id long, text string, label int")
    good = spark.createDataFrame([(1, 1), (2, 1), (3, None)], "doc_id long, quality int")
    assert keep_good_texts(docs, good).count() == 4
    assert keep_good_texts(docs, good.limit(0)).columns == docs.columns
    assert keep_good_texts(docs.where(F.lit(False)), good).count() == 0
