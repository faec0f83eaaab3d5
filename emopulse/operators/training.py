"""Training the eight-emotion head on encoder vectors, and batch assignment.

The model is a linear layer with eight independent sigmoids over a vector of
``dim`` values.  Each optimisation step is one Spark job: every partition of
the step's batch computes its partial sums of the binary cross-entropy
gradient with one Arrow-batched matrix product, Spark adds them up, and the
driver gets one row and applies the AdamW update to the few hundred weights.  The weights change every step, so they
travel in the task closure rather than as literals in generated code, which
would force a fresh compilation per step.

Randomness - batch membership, input dropout - comes from hashes of (seed,
epoch, row id, feature), so results do not depend on partitioning or on
which executor ran a task, and a retried task recomputes the same values.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..runtime import ship_by_value, write_table

ship_by_value(__name__)

ROWS_PER_RANK_GROUP = 50_000


# ------------------------------------------------------------------ batches

def assign_batches(rows: DataFrame, epochs: int = 3, batch_size: int = 16, seed: int = 42,
                   id_col: str = "ID") -> DataFrame:
    """``ID, epoch, batch``: a seeded random order per epoch, cut into batches of ``batch_size``.

    The random order is that of ``xxhash64(seed, epoch, id)`` read as unsigned.  Exact
    consecutive batches need a global rank per epoch; instead of one window
    over a whole epoch (one task), rows are split into hash-range buckets
    (uniform, since the ids are unique), ranked inside each bucket, and
    offset by the sizes of the buckets before them.  The bucket-size table
    has at most ``epochs * 2**bits`` rows and is broadcast.
    """
    n = rows.select(id_col).count()
    bits = max(1, min(20, math.ceil(math.log2(max(1, n) / ROWS_PER_RANK_GROUP))))
    keyed = (rows.select(id_col)
                 .withColumn("epoch", F.explode(F.sequence(F.lit(1), F.lit(epochs))))
                 .withColumn("_key", F.xxhash64(F.lit(seed), F.col("epoch"), F.col(id_col))))
    keyed = keyed.withColumn("_bucket", F.shiftrightunsigned(F.col("_key"), 64 - bits))
    sizes = keyed.groupBy("epoch", "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy("epoch").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("epoch", "_bucket", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    inner = Window.partitionBy("epoch", "_bucket").orderBy("_key", id_col)
    ranked = (keyed.join(F.broadcast(offsets), ["epoch", "_bucket"])
                   .withColumn("_rank", F.col("_offset") + F.row_number().over(inner) - 1))
    return ranked.select(id_col, F.col("epoch").cast("int"),
                         F.floor(F.col("_rank") / F.lit(batch_size)).cast("int").alias("batch"))


# ------------------------------------------------------------------ partial sums

def _dropped(dim: int, p: float, seed: int) -> Column:
    """Input dropout as an expression: each value kept with probability ``1 - p``, scaled by ``1 / (1 - p)``.

    The keep decision is a hash of (seed, epoch, row id, feature), so a retried
    task drops the same values.
    """
    vec = F.transform(F.col("cls_vec"), lambda x: x.cast("double"))
    if p <= 0:
        return vec
    cut = int(round(p * 1_000_000))
    scale = 1.0 / (1.0 - p)
    return F.transform(vec, lambda x, i: F.when(
        F.pmod(F.xxhash64(F.lit(seed), F.col("epoch"), F.col("ID"), i), F.lit(1_000_000)) >= cut,
        x * F.lit(scale)).otherwise(F.lit(0.0)))


_PARTIAL_SCHEMA = "n long, loss double, grad array<double>, tp long, fp long, fn long"


def _partial_sums(w: np.ndarray, b: np.ndarray, with_grad: bool, t: float):
    """A ``mapInPandas`` function: per-partition sums of loss, gradient and confusion counts.

    The weights travel in the closure (a few hundred numbers); each Arrow
    batch is one matrix product.
    """
    n_classes, dim = w.shape
    t32 = np.float32(t)

    def run(batches):
        n, loss, tp, fp, fn = 0, 0.0, 0, 0, 0
        grad = np.zeros((n_classes, dim + 1))
        for pdf in batches:
            if len(pdf) == 0:
                continue
            x = np.stack(pdf["x"].to_numpy()).astype(float)
            y = np.stack(pdf["target"].to_numpy()).astype(float)
            z = x @ w.T + b
            loss += float((np.maximum(z, 0) - z * y + np.log1p(np.exp(-np.abs(z)))).sum())
            prob = 1.0 / (1.0 + np.exp(-z))
            if with_grad:
                g = prob - y
                grad[:, :dim] += g.T @ x
                grad[:, dim] += g.sum(axis=0)
            pred = prob.astype(np.float32) >= t32
            truth = y > 0.5
            tp += int((pred & truth).sum())
            fp += int((pred & ~truth).sum())
            fn += int((~pred & truth).sum())
            n += len(pdf)
        yield pd.DataFrame({"n": [n], "loss": [loss], "grad": [grad.ravel().tolist()],
                            "tp": [tp], "fp": [fp], "fn": [fn]})

    return run


def _sum_partials(rows: DataFrame, w: np.ndarray, b: np.ndarray, with_grad: bool, t: float) -> dict:
    """Sum the per-partition partials in one task, batch by batch; the driver gets one row."""
    n_classes, dim = w.shape
    names = ("n", "loss", "tp", "fp", "fn")

    def add(batches):
        total, grad = dict.fromkeys(names, 0), np.zeros(n_classes * (dim + 1))
        for pdf in batches:
            for k in names:
                total[k] += pdf[k].sum()
            grad += np.sum(pdf["grad"].to_list(), axis=0) if len(pdf) else 0.0
        yield pd.DataFrame({**{k: [v] for k, v in total.items()}, "grad": [grad.tolist()]})

    parts = rows.mapInPandas(_partial_sums(w, b, with_grad, t), _PARTIAL_SCHEMA)
    row, = parts.repartition(1).mapInPandas(add, _PARTIAL_SCHEMA).collect()
    out = {k: row[k] for k in names}
    grad = np.array(row.grad).reshape(n_classes, dim + 1)
    out["grad_w"], out["grad_b"] = grad[:, :dim], grad[:, dim]
    return out


def gradient_sums(batch: DataFrame, w: np.ndarray, b: np.ndarray, dropout: float, seed: int) -> dict:
    """Sums over ``batch`` of per-cell BCE gradients (``grad_w``, ``grad_b``) and losses at ``w, b``."""
    rows = batch.select(_dropped(w.shape[1], dropout, seed).alias("x"), "target")
    return _sum_partials(rows, w, b, True, 0.5)


def validation_summary(rows: DataFrame, w: np.ndarray, b: np.ndarray, t: float = 0.5) -> dict:
    """Mean BCE (rows x classes) and micro F1 at ``t`` of ``rows`` without dropout."""
    s = _sum_partials(rows.select(F.transform("cls_vec", lambda x: x.cast("double")).alias("x"), "target"),
                      w, b, False, t)
    n, n_classes = s["n"], w.shape[0]
    prec = s["tp"] / (s["tp"] + s["fp"]) if s["tp"] + s["fp"] else 0.0
    rec = s["tp"] / (s["tp"] + s["fn"]) if s["tp"] + s["fn"] else 0.0
    f1 = 2 * prec * rec / (prec + rec) if prec + rec else 0.0
    return {"n": n, "loss": s["loss"] / (n * n_classes) if n else float("nan"), "micro_f1": f1}


@dataclass
class AdamW:
    """Decoupled weight decay Adam, updating numpy arrays in place."""

    lr: float
    weight_decay: float = 0.01
    betas: tuple[float, float] = (0.9, 0.999)
    eps: float = 1e-8
    step: int = 0
    state: dict = field(default_factory=dict)

    def update(self, name: str, param: np.ndarray, grad: np.ndarray) -> None:
        m, v = self.state.get(name, (np.zeros_like(param), np.zeros_like(param)))
        b1, b2 = self.betas
        param *= 1.0 - self.lr * self.weight_decay
        m = b1 * m + (1 - b1) * grad
        v = b2 * v + (1 - b2) * grad * grad
        self.state[name] = (m, v)
        m_hat = m / (1 - b1 ** self.step)
        v_hat = v / (1 - b2 ** self.step)
        param -= self.lr * m_hat / (np.sqrt(v_hat) + self.eps)


def select_best_epoch(history: list[dict]) -> int:
    """The epoch with the lowest validation loss; the earliest wins a tie."""
    return min(history, key=lambda h: (h["val_loss"], h["epoch"]))["epoch"]


@dataclass
class TrainResult:
    history: list[dict]
    best_epoch: int
    weights: np.ndarray
    bias: np.ndarray


def train_head(train: DataFrame, val: DataFrame, workdir: str, n_classes: int = 8, dim: int | None = None,
               epochs: int = 3, lr: float = 0.05, weight_decay: float = 0.01, dropout: float = 0.3,
               batches_per_epoch: int = 8, seed: int = 42, threshold: float = 0.5) -> TrainResult:
    """Minimise mean BCE with AdamW from a zero start; validate after each epoch.

    ``train`` and ``val`` hold ``ID, cls_vec, target``.  The training rows are
    written once, partitioned by (epoch, batch), so each step reads only its
    own batch.  The best epoch has the lowest validation loss (earliest on
    ties).
    """
    if dim is None:
        dim = train.select(F.size("cls_vec")).first()[0]
    batch_of = F.pmod(F.xxhash64(F.lit(seed), F.col("epoch"), F.col("ID")), F.lit(batches_per_epoch))
    staged = (train.select("ID", "cls_vec", "target")
                   .withColumn("epoch", F.explode(F.sequence(F.lit(1), F.lit(epochs))))
                   .withColumn("batch", batch_of.cast("int")))
    staged = write_table(staged, f"{workdir}/train_batches", partition_by=["epoch", "batch"])
    val = write_table(val.select("ID", "cls_vec", "target"), f"{workdir}/validation")

    w = np.zeros((n_classes, dim))
    b = np.zeros(n_classes)
    opt = AdamW(lr=lr, weight_decay=weight_decay)
    history, snapshots = [], {}
    for epoch in range(1, epochs + 1):
        loss_sum, n_rows = 0.0, 0
        for batch in range(batches_per_epoch):
            rows = staged.where((F.col("epoch") == epoch) & (F.col("batch") == batch))
            s = gradient_sums(rows, w, b, dropout, seed)
            n = s["n"]
            if n == 0:
                continue
            denom = float(n * n_classes)
            gw, gb = s["grad_w"] / denom, s["grad_b"] / denom
            opt.step += 1
            opt.update("w", w, gw)
            opt.update("b", b, gb)
            loss_sum += s["loss"]
            n_rows += n
        v = validation_summary(val, w, b, threshold)
        history.append({"epoch": epoch, "train_loss": loss_sum / (n_rows * n_classes) if n_rows else float("nan"),
                        "val_loss": v["loss"], "val_micro_f1": v["micro_f1"]})
        snapshots[epoch] = (w.copy(), b.copy())
    best = select_best_epoch(history)
    for h in history:
        h["is_best"] = h["epoch"] == best
    return TrainResult(history, best, *snapshots[best])
