"""Multi-label evaluation of the classifier head.

All metrics come from one aggregation pass: per-class TP/FP/FN sums and
per-row Hamming, Jaccard and sample-averaged precision/recall/F1 sums.  The
report rows are then derived from that single row with expressions.  Metrics
always span every class, and every 0/0 is 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.scoring import Head, predicted, score_frame


def _safe_div(a: Column, b: Column) -> Column:
    return F.coalesce(F.try_divide(a.cast("double"), F.when(b != 0, b).cast("double")), F.lit(0.0))


def with_vectors(coarse: DataFrame, vectors: DataFrame, head: Head, split: str | None = None) -> DataFrame:
    """Remapped rows (optionally one split) that have an encoder vector, with the head's
    ``pred_probs`` (float) and ``logits`` (double)."""
    rows = coarse if split is None else coarse.where(F.col("split") == F.lit(split))
    return rows.join(score_frame(vectors, head, ["ID"], with_logits=True), "ID", "inner")


def bce_per_split(rows: DataFrame, head: Head) -> DataFrame:
    """Mean binary cross-entropy over rows and classes, each row weighted equally, per split."""
    n = len(head.class_ids)
    x = F.col("logits")
    cells = [
        (lambda xc, yc: F.greatest(xc, F.lit(0.0)) - xc * yc + F.log1p(F.exp(-F.abs(xc))))(
            F.col("_x").getItem(i),
            F.when(F.array_contains("coarse_labels", F.lit(cid)), F.lit(1.0)).otherwise(F.lit(0.0)))
        for i, cid in enumerate(head.class_ids)
    ]
    row_loss = sum(cells[1:], cells[0]) / F.lit(float(n))
    return (rows.withColumn("_x", x).groupBy("split")
                .agg(F.count(F.lit(1)).alias("n_rows"), F.avg(row_loss).alias("bce")))


def classification_sums(rows: DataFrame, head: Head, t: float = 0.5) -> DataFrame:
    """One row of sums over ``rows``: ``n_rows``, per-class ``tp_i/fp_i/fn_i`` and per-row metric sums."""
    df = rows
    pred = predicted(F.col("pred_probs"), len(head.class_ids), t)
    truth = [F.array_contains("coarse_labels", F.lit(cid)) for cid in head.class_ids]
    as_int = lambda b: F.when(b, 1).otherwise(0)
    n_pred = sum((as_int(p) for p in pred[1:]), as_int(pred[0]))
    n_true = sum((as_int(y) for y in truth[1:]), as_int(truth[0]))
    n_both = sum((as_int(p & y) for p, y in list(zip(pred, truth))[1:]), as_int(pred[0] & truth[0]))
    n_union = n_pred + n_true - n_both
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for i, (p, y) in enumerate(zip(pred, truth)):
        aggs += [F.sum(as_int(p & y)).alias(f"tp_{i}"), F.sum(as_int(p & ~y)).alias(f"fp_{i}"),
                 F.sum(as_int(~p & y)).alias(f"fn_{i}")]
    aggs += [
        F.sum(n_union - n_both).alias("wrong_cells"),
        F.sum(_safe_div(n_both, n_union)).alias("jaccard_sum"),
        F.sum(_safe_div(n_both, n_pred)).alias("sp_sum"),
        F.sum(_safe_div(n_both, n_true)).alias("sr_sum"),
        F.sum(_safe_div(2 * n_both, n_pred + n_true)).alias("sf_sum"),
    ]
    return df.agg(*aggs)


def _class_metrics(i: int) -> tuple[Column, Column, Column, Column]:
    tp, fp, fn = F.col(f"tp_{i}"), F.col(f"fp_{i}"), F.col(f"fn_{i}")
    p = _safe_div(tp, tp + fp)
    r = _safe_div(tp, tp + fn)
    return p, r, _safe_div(2 * p * r, p + r), (tp + fn)


def _with_class_metrics(sums: DataFrame, n_classes: int) -> DataFrame:
    """Add ``p_i, r_i, f1_i, s_i`` columns, so later expressions reference them instead of re-deriving them."""
    cols = []
    for i in range(n_classes):
        p, r, f1, support = _class_metrics(i)
        cols += [p.alias(f"p_{i}"), r.alias(f"r_{i}"), f1.alias(f"f1_{i}"), support.alias(f"s_{i}")]
    return sums.select("*", *cols)


def hamming(sums: DataFrame, n_classes: int) -> Column:
    return _safe_div(F.col("wrong_cells"), F.col("n_rows") * F.lit(n_classes))


def jaccard(sums: DataFrame) -> Column:
    return _safe_div(F.col("jaccard_sum"), F.col("n_rows"))


def per_class_report(sums: DataFrame, class_ids: tuple[int, ...], names: tuple[str, ...]) -> DataFrame:
    """Precision, recall, F1 and support per class, every class listed."""
    metrics = _with_class_metrics(sums, len(class_ids))
    rows = [F.struct(F.lit(cid).cast("int").alias("class_id"), F.lit(name).alias("class_name"),
                     F.col(f"p_{i}").alias("precision"), F.col(f"r_{i}").alias("recall"),
                     F.col(f"f1_{i}").alias("f1"), F.col(f"s_{i}").cast("bigint").alias("support"))
            for i, (cid, name) in enumerate(zip(class_ids, names))]
    return metrics.select(F.inline(F.array(*rows)))


def _averages(n_classes: int) -> tuple[dict[str, tuple[Column, Column, Column]], Column]:
    """Precision, recall and F1 per average kind over a frame with per-class metric columns."""

    def add(cols):
        return sum(cols[1:], cols[0])

    def each(prefix):
        return [F.col(f"{prefix}_{i}") for i in range(n_classes)]

    tp, fp, fn = (add(each(k)) for k in ("tp", "fp", "fn"))
    support = add(each("s"))
    micro_p, micro_r = _safe_div(tp, tp + fp), _safe_div(tp, tp + fn)
    weighted = [_safe_div(add([m * s for m, s in zip(each(k), each("s"))]), support) for k in ("p", "r", "f1")]
    return {
        "micro": (micro_p, micro_r, _safe_div(2 * micro_p * micro_r, micro_p + micro_r)),
        "macro": tuple(add(each(k)) / F.lit(float(n_classes)) for k in ("p", "r", "f1")),
        "weighted": tuple(weighted),
        "samples": tuple(_safe_div(F.col(c), F.col("n_rows")) for c in ("sp_sum", "sr_sum", "sf_sum")),
    }, support


def report_averages(sums: DataFrame, n_classes: int) -> DataFrame:
    """Micro, macro, support-weighted and per-sample averages; ``support`` is the total."""
    kinds, support = _averages(n_classes)
    return _with_class_metrics(sums, n_classes).select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("average"), p.alias("precision"), r.alias("recall"),
                 f1.alias("f1"), support.cast("bigint").alias("support"))
        for name, (p, r, f1) in kinds.items()
    ])))


def headline_metrics(sums: DataFrame, n_classes: int) -> DataFrame:
    """One row: n_rows, Hamming loss, Jaccard and the four F1 averages."""
    kinds, _ = _averages(n_classes)
    return _with_class_metrics(sums, n_classes).select(
        F.col("n_rows").cast("bigint"), hamming(sums, n_classes).alias("hamming"), jaccard(sums).alias("jaccard"),
        *[kinds[k][2].alias(f"{k}_f1") for k in ("micro", "macro", "weighted", "samples")],
    )
