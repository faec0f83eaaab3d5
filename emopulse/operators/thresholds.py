"""A probability threshold for each class, chosen by its F1 on validation rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.scoring import Head, float_threshold
from ..runtime import write_table


def f1(tp: Column, predicted: Column, actual: Column) -> Column:
    """``2 tp / (2 tp + fp + fn)``, 0 where nothing is predicted or true."""
    return F.coalesce(F.try_divide(2.0 * tp, predicted + actual), F.lit(0.0))


def class_cells(rows: DataFrame, head: Head) -> DataFrame:
    """``class_id, p, actual`` (0 or 1) for every row of ``rows (pred_probs, coarse_labels)`` and class."""
    cells = F.array(*[F.struct(F.lit(c).cast("int").alias("class_id"), F.col("pred_probs")[i].alias("p"),
                               F.array_contains("coarse_labels", F.lit(c)).cast("int").alias("actual")) for i, c in enumerate(head.class_ids)])
    return rows.select(F.inline(cells))


def best_thresholds(validation: DataFrame, head: Head, workdir: str) -> DataFrame:
    """``class_id, threshold, val_f1``: of all probabilities that a class has on ``validation``, the one with the highest F1.

    Ties go to the largest.  Every candidate is judged in one pass: equal probabilities are counted together, dealt out in
    falling order to as many tasks as Spark likes, and each task adds the counts of those before it to its own running sums.
    """
    counts = class_cells(validation, head).groupBy("class_id", "p").agg(F.count("*").alias("n"), F.sum("actual").alias("tp"))
    # Written, so that a part keeps its number.
    dealt = counts.repartitionByRange("class_id", F.desc("p")).withColumn("part", F.spark_partition_id())
    dealt = write_table(dealt, f"{workdir}/candidates")
    before = Window.partitionBy("class_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = dealt.groupBy("class_id", "part").agg(F.sum("n").alias("n"), F.sum("tp").alias("tp"))
    parts = parts.select("class_id", "part", F.sum("tp").over(Window.partitionBy("class_id")).alias("actual"),
                         *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in ("n", "tp")])
    falling = Window.partitionBy("class_id", "part").orderBy(F.desc("p"))
    running = dealt.join(parts, ["class_id", "part"]).select(
        "class_id", "p", f1(F.col("tp_before") + F.sum("tp").over(falling), F.col("n_before") + F.sum("n").over(falling), F.col("actual")).alias("f1"))
    return running.groupBy("class_id").agg(F.max(F.struct("f1", "p")).alias("best")).select("class_id", F.col("best.p").alias("threshold"), F.col("best.f1").alias("val_f1"))


def f1_at(rows: DataFrame, head: Head, thresholds: Mapping[int, float]) -> DataFrame:
    """``class_id, f1`` of every class of ``head`` on ``rows`` at its own threshold."""
    sums = []
    for i, c in enumerate(head.class_ids):
        hit = (F.col("pred_probs")[i] >= float_threshold(thresholds[c])).cast("int")
        actual = F.array_contains("coarse_labels", F.lit(c)).cast("int")
        sums += [F.coalesce(F.sum(x), F.lit(0)).alias(f"{name}_{i}") for name, x in (("tp", hit * actual), ("hit", hit), ("actual", actual))]
    per_class = [F.struct(F.lit(c).cast("int").alias("class_id"), f1(*(F.col(f"{n}_{i}") for n in ("tp", "hit", "actual"))).alias("f1")) for i, c in enumerate(head.class_ids)]
    return rows.agg(*sums).select(F.inline(F.array(*per_class)))
