"""Text vectors from a table of word vectors: the mean over a text's known words."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import token_parts


def mean_word_vectors(texts: DataFrame, word_vectors: DataFrame, dim: int, key: str = "comment_row", text: str = "content") -> DataFrame:
    """``key, cls_vec`` (in double) for every row of ``texts``, whose ``key`` is unique.

    Words are the runs of Hangul syllables; each occurrence of a word that ``word_vectors (word, vec)`` holds counts
    once.  A text without a known word, a null one too, gets ``dim`` zeros.

    A text's words are summed up where they were split, so one row for each text is shuffled, not one for each
    word.  Spark broadcasts the vocabulary while it is small; a word that many texts share is no hot key then, and
    its rows are split by Spark otherwise.
    """
    words = texts.select(key, F.explode(F.coalesce(token_parts(F.col(text)), F.array(F.lit("")))).alias("word"))
    known = words.join(word_vectors.select("word", "vec"), "word", "left")
    sums = known.groupBy(key).agg(F.count("vec").alias("n"), *[F.sum(F.col("vec")[i].cast("double")).alias(f"s{i}") for i in range(dim)])
    mean = F.array(*[F.coalesce(F.try_divide(F.col(f"s{i}"), F.col("n")), F.lit(0.0)) for i in range(dim)])
    return sums.select(key, mean.alias("cls_vec"))
