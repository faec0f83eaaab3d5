"""A many-to-one join that salts hot keys.

One article can carry a large share of all comments.  In a shuffle join all
of its comments would meet in one task.  ``hot_keys`` finds the keys holding
at least ``hot_share`` of the rows - at most ``1 / hot_share`` keys by
construction, so the list has a proven bound - from any frame with the key
column (the raw key column is enough: a one-column scan).
``join_salting_hot_keys`` then spreads each hot key's fact rows over
``salts`` sub-keys, chosen by a hash of a row id so a retried task picks the
same ones, and replicates only the hot dimension rows once per sub-key.  The
fact table is read once; Spark still picks broadcast or sort-merge by size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..runtime import bounded_rows


def hot_keys(keys: DataFrame, key: str, hot_share: float = 0.01) -> list:
    """Non-null keys holding at least ``hot_share`` of ``keys``' rows (never more than ``1 / hot_share``)."""
    counts = keys.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = counts.select(F.sum("_n")).scalar()
    hot = counts.where(F.col(key).isNotNull() & (F.col("_n") >= total * F.lit(hot_share))).select(key)
    return [r[key] for r in bounded_rows(hot, int(1 / hot_share), "hot keys")]


def join_salting_hot_keys(fact: DataFrame, dim: DataFrame, key: str, row_id: str, hot: Sequence,
                          how: str = "inner", salts: int = 32) -> DataFrame:
    """``fact.join(dim, key, how)`` for a ``dim`` unique on ``key``, with the ``hot`` keys salted.

    ``how`` is ``inner`` or ``left``; the result equals the plain join.
    """
    if how not in ("inner", "left"):
        raise ValueError("only inner and left joins are supported")
    if not hot:
        return fact.join(dim, key, how)
    is_hot = F.col(key).isin(*hot)
    salted = fact.withColumn(
        "_salt", F.when(is_hot, F.pmod(F.xxhash64(F.col(row_id)), F.lit(salts))).otherwise(F.lit(0)).cast("int"))
    spread_dim = dim.withColumn(
        "_salt", F.explode(F.when(is_hot, F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))))
    return salted.join(spread_dim, [key, "_salt"], how).drop("_salt")
