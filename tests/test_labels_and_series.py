"""Label remapping, thresholds and the weekly emotion series."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from emopulse.functions.labels import coarse_classes
from emopulse.functions.scoring import Head, threshold_labels
from emopulse.operators import series, taxonomy
from emopulse.operators.scoring import Classifier
from emopulse.operators.corpus import equal_width_histogram, text_length_stats

# fine id -> coarse class, as in the released taxonomy (24 is "no emotion"; 31 and 38 are unmapped)
MAPPING = {0: 0, 1: 2, 6: 0, 9: 7, 24: -1, 31: None, 38: None, 43: 3}
NAMES = ("Anger", "Anticipation", "Joy", "Trust", "Fear", "Surprise", "Sadness", "Disgust")
NAMES_KO = ("분노", "기대", "기쁨", "신뢰", "공포", "놀람", "슬픔", "혐오")
CLF = Classifier(Head(tuple(range(8)), tuple((0.0,) for _ in range(8)), (0.0,) * 8), NAMES, NAMES_KO)


def test_remap_cases(spark):
    rows = [("1", "train", "t", [0, 6, 24, 31]), ("2", "train", "t", [43, 9, 1]), ("3", "test", "t", [24]),
            ("4", "test", "t", [31, 38]), ("5", "test", "t", None), ("6", "test", "t", [99, 1, 1])]
    df = spark.createDataFrame(rows, "ID string, split string, text string, labels array<int>")
    got = {r.ID: r.c for r in df.select("ID", coarse_classes(F.col("labels"), MAPPING).alias("c")).collect()}
    assert got == {"1": [0], "2": [2, 3, 7], "3": [], "4": [], "5": None, "6": [2]}
    kept = taxonomy.build_coarse_corpus(df, MAPPING).orderBy("ID").collect()
    assert [r.ID for r in kept] == ["1", "2", "6"] and kept[2].original_labels == [99, 1, 1]


def test_threshold_is_inclusive_on_float_probabilities(spark):
    probs = [[0.8, 0.1, 0.1, 0.1, 0.1, 0.1, 0.1, 0.1], [0.79] * 8, [0.7] * 8]
    df = spark.createDataFrame([(p,) for p in probs], "p array<float>")
    got = [r.l for r in df.select(threshold_labels(F.col("p"), NAMES_KO, 0.8).alias("l")).collect()]
    assert got == [["분노"], ["other"], ["other"]]
    at_07 = df.select(threshold_labels(F.col("p"), NAMES, 0.7, fallback=None).alias("l")).collect()[2].l
    assert at_07 == list(NAMES)


def scored(spark, week, label_lists):
    return spark.createDataFrame([(i, week, labels) for i, labels in enumerate(label_lists)],
                                 "comment_row long, comment_week date, pred_labels array<string>")


def test_weekly_ratios_weights_and_support(spark):
    week = dt.date(2024, 1, 8)
    df = scored(spark, week, [["혐오"], ["분노", "혐오"], ["기쁨"], ["other"]])
    ratios = {r.emotion: r for r in series.weekly_emotion_ratios(df, CLF, min_support=1).collect()}
    assert ratios["Disgust"].support == 3
    assert ratios["Disgust"].ratio == pytest.approx(50.0)
    assert ratios["Anger"].ratio == pytest.approx(100 / 6)
    assert ratios["Joy"].ratio == pytest.approx(100 / 3)
    assert sum(r.ratio for r in ratios.values()) == pytest.approx(100.0)
    counts = series.weekly_emotion_counts(df, CLF, min_support=1).first()
    assert (counts.disgust, counts.anger, counts.joy, counts.total_comments) == (2, 1, 1, 3)


def test_weeks_below_support_are_dropped(spark):
    thin = scored(spark, dt.date(2024, 1, 1), [["혐오"]] * 49 + [["other"]] * 10)
    full = scored(spark, dt.date(2024, 1, 8), [["혐오"]] * 50)
    got = series.weekly_emotion_ratios(thin.unionByName(full), CLF).select("week_start").distinct().collect()
    assert [r.week_start for r in got] == [dt.date(2024, 1, 8)]


def test_ratios_do_not_depend_on_partitioning(spark):
    week = dt.date(2024, 1, 8)
    lists = [["분노", "기대", "기쁨"], ["혐오"], ["슬픔", "혐오"], ["공포", "놀람", "신뢰", "기쁨", "분노", "혐오", "슬픔"]] * 40
    df = scored(spark, week, lists)
    a = sorted((r.emotion, r.ratio) for r in series.weekly_emotion_ratios(df.repartition(1), CLF).collect())
    b = sorted((r.emotion, r.ratio) for r in series.weekly_emotion_ratios(df.repartition(7), CLF).collect())
    assert a == b


def test_length_median_and_histogram(spark):
    df = spark.createDataFrame([("a",), ("ab",), ("abc",), ("abcdefghij",)], "text string")
    assert text_length_stats(df).first().median_chars == 2.5
    hist = equal_width_histogram(df.select(F.length("text").alias("x")), "x", 3).orderBy("bin").collect()
    assert [r.n for r in hist] == [3, 0, 1] and hist[0].bin_lo == 1.0 and hist[-1].bin_hi == 10.0
    const = equal_width_histogram(spark.createDataFrame([(5,), (5,)], "x int"), "x", 2).orderBy("bin").collect()
    assert [(r.bin_lo, r.bin_hi, r.n) for r in const] == [(4.5, 5.0, 0), (5.0, 5.5, 2)]


def test_arrow_scoring_matches_column_expression(spark):
    import numpy as np

    from emopulse.functions.scoring import probabilities, score_frame

    rng = np.random.default_rng(11)
    head = Head(tuple(range(8)), tuple(tuple(rng.normal(size=16).tolist()) for _ in range(8)),
                tuple(rng.normal(size=8).tolist()))
    vecs = [(i, rng.normal(scale=3, size=16).astype("float32").tolist()) for i in range(300)]
    df = spark.createDataFrame(vecs, "k long, cls_vec array<float>")
    arrow = {r.k: r.pred_probs for r in score_frame(df, head, ["k"]).collect()}
    expr = {r.k: r.p for r in df.select("k", probabilities(F.col("cls_vec"), head).alias("p")).collect()}
    assert arrow.keys() == expr.keys()
    for k in arrow:
        assert arrow[k] == pytest.approx(expr[k], rel=1e-6, abs=1e-7)


def test_arrow_scoring_rejects_wrong_vector_length(spark):
    from emopulse.functions.scoring import score_frame

    df = spark.createDataFrame([(1, [1.0, 2.0])], "k long, cls_vec array<float>")
    with pytest.raises(Exception, match="must hold 16 values"):
        score_frame(df, CLF.head.__class__((0,), ((0.0,) * 16,), (0.0,)), ["k"]).collect()


def test_cardinality_histogram_fills_gaps(spark):
    from emopulse.operators.corpus import cardinality_distribution, cardinality_histogram

    df = spark.createDataFrame([([1],), ([1, 2, 3, 4],), (None,), ([],), ([5],)], "labels array<int>")
    assert sorted(tuple(r) for r in cardinality_distribution(df).collect()) == [(0, 2), (1, 2), (4, 1)]
    assert [tuple(r) for r in cardinality_histogram(df).orderBy("n_labels").collect()] == [(1, 2), (2, 0), (3, 0), (4, 1)]
