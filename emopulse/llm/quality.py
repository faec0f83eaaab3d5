"""Quality rules for documents: a table of thresholds, compiled into one projection.

Every measure is a built-in expression over the whole text, so the rules run inside
the scan, without a shuffle and without user functions.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"
WINDOW = 5

# Frequent function words of English, French, German and Spanish, in lower case.
STOP_WORDS = (
    "the of and to in is that was for on with as are at by a it he be this from or an have not "
    "le la les de des du et en un une est que qui dans pour pas sur au avec il par ce se "
    "der die das und ist von den mit zu auf für nicht ein eine im dem sich auch als es an "
    "el los las del y que se por con una para su al lo como más o pero"
).split()
STOP_WORD_LANGUAGES = ("en", "fr", "de", "es")


class Rule(NamedTuple):
    measure: str
    low: float | None
    high: float | None


RULES = (
    Rule("word_length", 2.0, 20.0),
    Rule("symbol_ratio", None, 0.3),
    Rule("stop_word_ratio", 0.03, None),
    Rule("dup_line_ratio", None, 0.5),
)
"""Lowest and highest value of each measure in a document that is kept.

``stop_word_ratio`` counts one stop word more than there are, so that a short text without any passes.  It is not judged in languages that have no stop words here.
"""


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once for each row, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _covered(starts: Column) -> Column:
    """Words covered by windows that begin at the ascending ``starts``."""
    gap = F.transform(starts, lambda p, k: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, k + 1) - p, F.lit(WINDOW))))
    return F.aggregate(gap, F.lit(0).cast("long"), lambda total, n: total + n)


def repeated_words(words: Column) -> Column:
    """Words inside five-word windows that stand at least twice in the text, the first place included."""
    at = F.sequence(F.lit(0), F.size(words) - WINDOW)
    hashes = F.transform(at, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)]))

    def starts(h: Column) -> Column:
        ordered = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))

        def again(s: Column) -> Column:
            def place(x: Column, k: Column) -> Column:
                same = (F.get(s, k - 1)["h"] == x["h"]) | (F.get(s, k + 1)["h"] == x["h"])
                return F.when(same, x["i"])
            return F.sort_array(F.array_compact(F.transform(s, place)))

        return _let(ordered, again)

    # Most texts repeat no window; only the others are sorted.
    counted = _let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("long")).otherwise(_let(starts(h), _covered)))
    return F.when(F.size(words) > WINDOW, counted).otherwise(F.lit(0).cast("long"))


def measures(text: Column) -> dict[str, Column]:
    """The counts that the rules are built from; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counts = _let(F.array_remove(F.split(text, SPACES), ""), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        repeated_words(words).alias("n_repeat_words"),
        F.size(F.filter(words, lambda w: F.lower(w).isin(*STOP_WORDS))).cast("long").alias("n_stop_words")))
    return {
        "words": counts,
        "word_chars": F.length(F.regexp_replace(text, SPACES, "")).cast("long"),
        "n_symbols": F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long"),
        "lines": _let(lines, lambda x: F.struct(F.size(x).cast("long").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))),
    }


def quality_verdicts(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", rules: tuple[Rule, ...] = RULES, min_words: int = 10,
                     max_repeat_percent: int = 20) -> DataFrame:
    """``docs`` with its quality measures and ``kept``, false for a document that breaks a rule.

    Adds the struct column ``quality``: counts, ``base_failed`` (fewer than
    ``min_words`` words, or more than ``max_repeat_percent`` of them inside repeated
    windows), ``broken`` (names of the broken rules) and ``kept``.  A column of that
    name is replaced.  ``lang_col`` holds the language's two-letter code; where it is null or missing,
    a text is taken to be in one of the languages with stop words.  Null, empty and blank texts have no words and fail.
    """
    counts = F.struct(*[c.alias(n) for n, c in measures(F.col(text_col)).items()])
    lang = F.lower(F.col(lang_col)) if lang_col in docs.columns else F.lit(None).cast("string")
    has_stop_words = lang.isNull() | lang.isin(*STOP_WORD_LANGUAGES)
    # One expression that counts once, so that a filter on the verdict does not repeat the counts.
    return docs.withColumn("quality", _let(counts, lambda q: _verdict(q, has_stop_words, rules, min_words, max_repeat_percent)))


def _verdict(q: Column, has_stop_words: Column, rules: tuple[Rule, ...], min_words: int, max_repeat_percent: int) -> Column:
    n_words, n_lines = q["words"]["n_words"], q["lines"]["n_lines"]
    ratios = {
        "word_length": q["word_chars"] / F.nullif(n_words, F.lit(0)),
        "symbol_ratio": q["n_symbols"] / F.nullif(n_words, F.lit(0)),
        "stop_word_ratio": F.when(has_stop_words, (q["words"]["n_stop_words"] + 1) / F.nullif(n_words, F.lit(0))),
        "dup_line_ratio": q["lines"]["n_dup_lines"] / F.nullif(n_lines, F.lit(0)),
    }
    broken = F.array_compact(F.array(*[
        F.when(((ratios[r.measure] < r.low) if r.low is not None else F.lit(False)) | ((ratios[r.measure] > r.high) if r.high is not None else F.lit(False)), F.lit(r.measure))
        for r in rules]))
    base_failed = (n_words < min_words) | (100 * q["words"]["n_repeat_words"] > max_repeat_percent * n_words)
    return F.struct(
        n_words.alias("n_words"), q["word_chars"].alias("word_chars"), q["n_symbols"].alias("n_symbols"),
        q["words"]["n_stop_words"].alias("n_stop_words"), n_lines.alias("n_lines"), q["lines"]["n_dup_lines"].alias("n_dup_lines"),
        q["words"]["n_repeat_words"].alias("n_repeat_words"), base_failed.alias("base_failed"), broken.alias("broken"),
        (~base_failed & (F.size(broken) == 0)).alias("kept"))
