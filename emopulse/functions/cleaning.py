"""Null tokens, strict wall-clock timestamps, article ids and vote counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The strings a pandas CSV reader treats as missing by default, exact and
# case-sensitive.  The exports were produced for that reader, so these values
# mean "no value" in every string column.
NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Accepted time layouts: "yyyy-MM-dd HH:mm:ss" or "yyyy-MM-ddTHH:mm:ss".
_TIME_SHAPE = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}\z"

_ARTICLE_MARKER = "/article/"


def null_token_to_null(c: Column) -> Column:
    """``NULL`` for a null token, else the value unchanged."""
    return F.when(c.isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(c)


def nullify_tokens(df: DataFrame) -> DataFrame:
    """Apply :func:`null_token_to_null` to every string column of ``df``."""
    return df.select(*[
        null_token_to_null(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in df.schema.fields
    ])


def strict_timestamp(c: Column) -> Column:
    """Parse one of the two accepted layouts as wall-clock ``timestamp_ntz``.

    Anything else - other layouts, surrounding spaces, impossible dates such as
    02-30 or 0000-00-00, hour 24 - becomes null.  No time-zone conversion takes
    place, so the result does not depend on the session time zone.
    """
    return F.when(c.rlike(_TIME_SHAPE), c.try_cast(T.TimestampNTZType()))


def article_id_from_url(url: Column) -> Column:
    """Text after the first ``/article/``, cut at the next marker or the first ``?``.

    Inner slashes and ``#fragments`` are kept and the result may be empty; it is
    null when ``url`` is null or has no marker.
    """
    after = F.get(F.split(url, _ARTICLE_MARKER), 1)
    return F.substring_index(after, "?", 1)


def strict_count(c: Column, name: str) -> Column:
    """A vote count: spaces trimmed, a base-10 integer that fits in a bigint; the job fails otherwise."""
    trimmed = F.trim(c)
    value = trimmed.try_cast("bigint")
    return F.when(trimmed.rlike(r"^[+-]?[0-9]+\z") & value.isNotNull(), value).otherwise(
        F.raise_error(F.concat(F.lit(f"{name} is not an integer: "), F.coalesce(c, F.lit("null"))))
    ).cast("bigint")
