"""The eight-emotion classifier head: probabilities, thresholds and labels.

The head is a fixed-size parameter (one weight vector and bias per class, a
few hundred numbers), not data, so it is read once with a proven row bound.
Probabilities ``p_c = 1 / (1 + exp(-(w_c . v + b_c)))`` are computed by
:func:`score_frame`: an Arrow-batched ``mapInArrow`` step that turns each
batch of vectors into one matrix product.  The same arithmetic written as
Column expressions (:func:`probabilities`) compiles into one generated method
too large for the JVM to JIT-compile once there are eight classes of sixteen
terms, which made it several times slower.  Thresholds and labels stay
Column expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..runtime import bounded_rows, ship_by_value

ship_by_value(__name__)

MAX_CLASSES = 1_000


@dataclass(frozen=True)
class Head:
    """Per-class weights and biases, ordered by class id."""

    class_ids: tuple[int, ...]
    weights: tuple[tuple[float, ...], ...]
    biases: tuple[float, ...]

    @property
    def dim(self) -> int:
        return len(self.weights[0]) if self.weights else 0


def read_head(head: DataFrame) -> Head:
    rows = bounded_rows(head.select("class_id", "weights", "bias").orderBy("class_id"), MAX_CLASSES, "classifier head")
    dims = {len(r.weights) for r in rows}
    if len(dims) > 1:
        raise ValueError(f"classifier head has weight vectors of lengths {sorted(dims)}")
    return Head(
        tuple(r.class_id for r in rows),
        tuple(tuple(float(w) for w in r.weights) for r in rows),
        tuple(float(r.bias) for r in rows),
    )


def logit(vec: Column, weights: Sequence[float], bias: float) -> Column:
    """``w . v + b`` in double, summed left to right."""
    total = None
    for i, w in enumerate(weights):
        term = vec.getItem(i).cast("double") * F.lit(float(w))
        total = term if total is None else total + term
    return (total if total is not None else F.lit(0.0)) + F.lit(float(bias))


def sigmoid(x: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-x))


def probabilities(vec: Column, head: Head) -> Column:
    """``array<float>`` of class probabilities in class-id order, as Column arithmetic.

    Jobs use :func:`score_frame`; this form serves small inline uses and
    cross-checks the Arrow scorer.
    """
    return F.array(*[
        sigmoid(logit(vec, w, b)).cast("float") for w, b in zip(head.weights, head.biases)
    ])


def float_threshold(t: float) -> Column:
    """The float nearest ``t``: probabilities are float, and comparing them
    with a double threshold would make 0.7f >= 0.7 false."""
    return F.lit(float(t)).cast("float")


def predicted(probs: Column, n_classes: int, t: float) -> list[Column]:
    """One boolean per class: probability at least ``t`` (inclusive)."""
    thr = float_threshold(t)
    return [probs.getItem(c) >= thr for c in range(n_classes)]


def threshold_labels(probs: Column, names: Sequence[str], t: float, fallback: str | None = "other") -> Column:
    """Names of the classes at or above ``t`` in class order.

    With a ``fallback`` an empty result becomes ``[fallback]``.
    """
    flags = predicted(probs, len(names), t)
    # array_remove of an empty-string placeholder keeps the expression code-generated;
    # a lambda filter (or array_compact) would force interpreted evaluation
    picked = F.array_remove(F.array(*[F.when(f, F.lit(n)).otherwise(F.lit("")) for f, n in zip(flags, names)]), "")
    if fallback is None:
        return picked
    return F.when(F.size(picked) == 0, F.array(F.lit(fallback))).otherwise(picked)


def binarize(probs: Column, n_classes: int, t: float) -> Column:
    """``array<int>`` 0/1 prediction vector at threshold ``t``."""
    return F.array(*[f.cast("int") for f in predicted(probs, n_classes, t)])


def _arrow_scorer(weights: np.ndarray, biases: np.ndarray, keep: list[str], vec: str, with_logits: bool):
    n_classes, dim = weights.shape

    def run(batches):
        for rb in batches:
            n = rb.num_rows
            col = rb.column(vec)
            if n and (col.null_count or pc.min(pc.list_value_length(col)).as_py() != dim
                      or pc.max(pc.list_value_length(col)).as_py() != dim):
                raise ValueError(f"every {vec} must hold {dim} values")
            x = col.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(n, dim)
            z = x @ weights.T + biases
            with np.errstate(over="ignore"):
                p = (1.0 / (1.0 + np.exp(-z))).astype(np.float32)
            offsets = pa.array(np.arange(0, n * n_classes + 1, n_classes, dtype=np.int32))
            arrays = [rb.column(k) for k in keep]
            arrays.append(pa.ListArray.from_arrays(offsets, pa.array(p.ravel(), pa.float32())))
            names = [*keep, "pred_probs"]
            if with_logits:
                arrays.append(pa.ListArray.from_arrays(offsets, pa.array(z.ravel(), pa.float64())))
                names.append("logits")
            yield pa.RecordBatch.from_arrays(arrays, names=names)

    return run


def score_frame(df: DataFrame, head: Head, keep: Sequence[str], vec: str = "cls_vec",
                with_logits: bool = False) -> DataFrame:
    """``keep`` columns plus ``pred_probs`` (``array<float>``, class-id order) and optionally ``logits``.

    Logits are computed in double and probabilities stored as float.  Only the
    ``keep`` columns and the vector travel through Python, so select narrow
    inputs: score the vector table, then join.
    """
    fields = [df.schema[k] for k in keep] + [T.StructField("pred_probs", T.ArrayType(T.FloatType()))]
    if with_logits:
        fields.append(T.StructField("logits", T.ArrayType(T.DoubleType())))
    fn = _arrow_scorer(np.array(head.weights, dtype=float), np.array(head.biases, dtype=float), list(keep), vec,
                       with_logits)
    return df.select(*keep, vec).mapInArrow(fn, T.StructType(fields))
