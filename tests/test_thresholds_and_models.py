"""Thresholds against every candidate, published models, and training sums."""

import random

import numpy as np
import pytest

from emopulse.functions.scoring import Head
from emopulse.operators.thresholds import best_thresholds, f1_at
from emopulse.operators.training import gradient_sums
from emopulse.plans.corpus import retrain_and_compare_head
from emopulse.sources.model_store import load_current_head, publish_head, save_head

HEAD = Head((0, 1, 2), ((0.0,),) * 3, (0.0,) * 3)
SCORED = "pred_probs array<float>, coarse_labels array<int>"
MODEL = "class_id int, weights array<double>, bias double"


def f1(rows, c, t):
    tp = sum(p[c] >= t and c in y for p, y in rows)
    wrong = sum((p[c] >= t) != (c in y) for p, y in rows)
    return 2 * tp / (2 * tp + wrong) if tp or wrong else 0.0


def test_thresholds_equal_trying_all(spark, tmp_path):
    rng = random.Random(7)
    rows = [([float(np.float32(rng.choice([rng.random(), 0.25, 0.5]))) for _ in range(3)], [c for c in (0, 1) if rng.random() < 0.4]) for _ in range(500)]
    got = {r.class_id: r for r in best_thresholds(spark.createDataFrame(rows, SCORED), HEAD, str(tmp_path)).collect()}
    for c in range(3):
        score, threshold = max((f1(rows, c, p[c]), p[c]) for p, _ in rows)
        assert (got[c].threshold, got[c].val_f1) == (threshold, pytest.approx(score, abs=1e-15))
    at = {r.class_id: r.f1 for r in f1_at(spark.createDataFrame(rows, SCORED), HEAD, {0: 0.25, 1: 0.5, 2: 0.9}).collect()}
    assert at == pytest.approx({0: f1(rows, 0, 0.25), 1: f1(rows, 1, 0.5), 2: 0.0})


def test_no_rows_no_thresholds(spark, tmp_path):
    none = spark.createDataFrame([], SCORED)
    assert best_thresholds(none, HEAD, str(tmp_path)).collect() == []
    assert [r.f1 for r in f1_at(none, HEAD, dict.fromkeys(range(3), 0.5)).collect()] == [0.0] * 3


def test_the_latest_committed_model_is_current(spark, tmp_path):
    heads = [spark.createDataFrame([(0, [float(i)], 0.5)], MODEL) for i in range(3)]
    models = str(tmp_path / "models")
    with pytest.raises(FileNotFoundError):
        load_current_head(spark, models)
    assert [publish_head(h, models) for h in heads[:2]] == [1, 2]
    # A job that dies after writing its head and before its commit changes nothing.
    save_head(heads[2], f"{models}/heads/unfinished")
    assert load_current_head(spark, models).first().weights == [1.0]


def test_better_head_becomes_current(spark, sf001, tmp_path):
    rows = {r.model: r for r in retrain_and_compare_head(spark, sf001, str(tmp_path)).collect()}
    released, retrained = rows["released"], rows["retrained"]
    assert released.is_best != retrained.is_best and released.is_best == (released.val_loss <= retrained.val_loss)
    assert released.n_test == retrained.n_test > 0 and 0 < retrained.val_loss < 0.6931
    current = {tuple(r.weights) for r in load_current_head(spark, str(tmp_path)).collect()}
    old = {tuple(r.weights) for r in spark.read.parquet(f"{sf001}/emotion_head.parquet").collect()}
    assert (current == old) == released.is_best


def test_gradient_sums_do_not_depend_on_partitions(spark):
    rng = np.random.default_rng(3)
    x, y = rng.normal(size=(50, 2)), rng.integers(0, 2, (50, 3))
    w, b = rng.normal(size=(3, 2)), rng.normal(size=3)
    rows = spark.createDataFrame([(str(i), 1, x[i].tolist(), y[i].tolist()) for i in range(50)], "ID string, epoch int, cls_vec array<float>, target array<int>")
    error = 1 / (1 + np.exp(-(x.astype(np.float32) @ w.T + b))) - y
    for parts in (1, 7):
        sums = gradient_sums(rows.repartition(parts), w, b, 0.0, 1)
        assert sums["n"] == 50
        assert np.allclose(sums["grad_w"], error.T @ x, atol=1e-5) and np.allclose(sums["grad_b"], error.sum(axis=0), atol=1e-5)
