"""Turning text into hashed word vectors.

``embed_texts`` is the built-in encoder: hashed Hangul keyword counts,
L2-normalised, computed by MLlib's ``HashingTF`` - a pluggable stand-in when no
encoder vectors are available.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import keyword_tokens

def embed_texts(df: DataFrame, text: str, stopwords: Sequence[str] = (), dim: int = 16,
                out: str = "cls_vec") -> DataFrame:
    """Add ``out``: an ``array<float>`` of ``dim`` hashed, L2-normalised keyword counts of ``text``."""
    tokens = df.withColumn("_tokens", keyword_tokens(F.col(text), stopwords))
    tf = HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=dim).transform(tokens)
    normed = Normalizer(inputCol="_tf", outputCol="_vec", p=2.0).transform(tf)
    return (normed.withColumn(out, vector_to_array(F.col("_vec"), "float32"))
                  .drop("_tokens", "_tf", "_vec"))
