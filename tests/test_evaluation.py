"""Multi-label metrics, BCE and the head training loop."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from emopulse.functions.scoring import Head
from emopulse.operators import evaluation as E
from emopulse.operators import training as TR

# a two-feature head that predicts class c exactly when feature c of the vector is large
DIM = 8


def identity_head() -> Head:
    w = tuple(tuple(20.0 if i == c else 0.0 for i in range(DIM)) for c in range(8))
    return Head(tuple(range(8)), w, (-10.0,) * 8)


def rows_for(spark, pairs, head=None):
    coarse, vectors = [], []
    for i, (truth, pred) in enumerate(pairs):
        coarse.append((f"{i:03d}", "test", truth))
        vectors.append((f"{i:03d}", [1.0 if c in pred else 0.0 for c in range(DIM)]))
    return E.with_vectors(spark.createDataFrame(coarse, "ID string, split string, coarse_labels array<int>"),
                          spark.createDataFrame(vectors, "ID string, cls_vec array<float>"),
                          head or identity_head())


PAIRS = [({0, 7}, {0}), ({2}, {2, 3}), ({6}, set())]


def test_hamming_jaccard_and_averages(spark):
    sums = E.classification_sums(rows_for(spark, [(sorted(t), p) for t, p in PAIRS]), identity_head())
    row = sums.select(E.hamming(sums, 8).alias("h"), E.jaccard(sums).alias("j")).first()
    assert row.h == pytest.approx(0.125) and row.j == pytest.approx(1 / 3)
    avgs = {r.average: r for r in E.report_averages(sums, 8).collect()}
    assert avgs["micro"].f1 == pytest.approx(4 / 7)
    assert avgs["macro"].f1 == pytest.approx(0.25)
    assert avgs["weighted"].f1 == pytest.approx(0.5)
    assert avgs["samples"].f1 == pytest.approx(4 / 9)
    assert all(r.support == 4 for r in avgs.values())
    per = E.per_class_report(sums, tuple(range(8)), tuple(str(c) for c in range(8))).collect()
    assert len(per) == 8 and per[1].precision == 0.0 and per[1].support == 0


def test_bce_of_zero_logits_is_ln2(spark):
    zero = Head(tuple(range(8)), tuple((0.0,) * DIM for _ in range(8)), (0.0,) * 8)
    out = E.bce_per_split(rows_for(spark, [(sorted(t), p) for t, p in PAIRS], zero), zero).first()
    assert out.bce == pytest.approx(math.log(2))


def test_gradient_matches_numpy(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(30, 4)).astype(np.float32)
    y = (rng.random((30, 3)) < 0.3).astype(np.float32)
    df = spark.createDataFrame([(f"{i}", 1, x[i].tolist(), y[i].tolist()) for i in range(30)],
                               "ID string, epoch int, cls_vec array<float>, target array<float>")
    w = rng.normal(size=(3, 4))
    b = rng.normal(size=3)
    s = TR.gradient_sums(df, w, b, dropout=0.0, seed=1)
    z = x.astype(float) @ w.T + b
    g = 1 / (1 + np.exp(-z)) - y
    assert np.allclose(s["grad_w"], g.T @ x.astype(float))
    assert np.allclose(s["grad_b"], g.sum(axis=0))
    assert s["n"] == 30
    loss = np.maximum(z, 0) - z * y + np.log1p(np.exp(-np.abs(z)))
    assert s["loss"] == pytest.approx(loss.sum())


def test_batches_are_exact_and_repeatable(spark):
    df = spark.createDataFrame([(f"{i:05d}",) for i in range(203)], "ID string")
    a = TR.assign_batches(df.repartition(3), epochs=3, batch_size=16, seed=9)
    b = TR.assign_batches(df.repartition(7), epochs=3, batch_size=16, seed=9)
    assert sorted(a.collect()) == sorted(b.collect())
    sizes = a.groupBy("epoch", "batch").count().collect()
    for e in (1, 2, 3):
        per = sorted((r.batch, r["count"]) for r in sizes if r.epoch == e)
        assert [n for _, n in per[:-1]] == [16] * 12 and per[-1] == (12, 11)
    assert a.groupBy("ID", "epoch").count().where("count > 1").count() == 0
    orders = [[r.ID for r in a.where(F.col("epoch") == e).orderBy("batch", "ID").collect()] for e in (1, 2)]
    assert orders[0] != orders[1]


def test_best_epoch_is_earliest_lowest_validation_loss():
    history = [{"epoch": 1, "val_loss": 0.5}, {"epoch": 2, "val_loss": 0.4}, {"epoch": 3, "val_loss": 0.4}]
    assert TR.select_best_epoch(history) == 2
