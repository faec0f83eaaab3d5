"""Scoring comments with the eight-emotion head.

Vectors come from a text encoder, one per comment row.  The join to vectors
is one-to-one on ``comment_row``; the head itself is inlined (see
``functions.scoring``), so scoring adds only a projection to the plan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.labels import class_name_maps
from ..functions.scoring import Head, binarize, predicted, read_head, score_frame, threshold_labels
from ..functions.text import strip_unicode_space

BULK_THRESHOLD = 0.8
EVAL_THRESHOLD = 0.5
INTERACTIVE_THRESHOLD = 0.7


@dataclass(frozen=True)
class Classifier:
    """The head plus the class names that go with its class ids."""

    head: Head
    names: tuple[str, ...]
    names_ko: tuple[str, ...]

    @property
    def n_classes(self) -> int:
        return len(self.head.class_ids)

    def name_of(self, class_id: int) -> str:
        return self.names[self.head.class_ids.index(class_id)]


def load_classifier(head: DataFrame, emotion_classes: DataFrame | None = None) -> Classifier:
    h = read_head(head)
    if emotion_classes is None:
        en = ko = {c: str(c) for c in h.class_ids}
    else:
        en, ko = class_name_maps(emotion_classes, ("class_name", "class_name_ko"))
    return Classifier(h, tuple(en[c] for c in h.class_ids), tuple(ko[c] for c in h.class_ids))


def score_vectors(vectors: DataFrame, clf: Classifier, key: str = "comment_row") -> DataFrame:
    """``key, pred_probs`` for every vector: a narrow map, no shuffle."""
    return score_frame(vectors, clf.head, [key])


def attach_probabilities(rows: DataFrame, vectors: DataFrame, clf: Classifier, key: str = "comment_row") -> DataFrame:
    """Inner-join ``rows`` to their scored vectors; rows without a vector drop out.

    The vector table (key and vector only) is scored before the join, so the
    Python step never carries the wide comment columns and Catalyst can
    still prune those columns down to what the caller uses.
    """
    return rows.join(score_vectors(vectors, clf, key), key, "inner")


def score_emotions(comments: DataFrame, vectors: DataFrame, clf: Classifier, t: float = BULK_THRESHOLD) -> DataFrame:
    """``comment_row, pred_probs, pred_labels`` for every comment that has a vector.

    ``comment_row`` is unique in the export, so the inner join emits each
    comment at most once.

    ``pred_labels`` are the Korean class names at or above ``t``, or ``["other"]``.
    """
    scored = attach_probabilities(comments.select("comment_row"), vectors, clf)
    return scored.withColumn("pred_labels", threshold_labels(F.col("pred_probs"), clf.names_ko, t))


SECTION_SCORED_COLUMNS = [
    "comment_row", "article_id", "title", "content", "section_code",
    "comment_day", "comment_week", "comment_month", "pred_probs", "pred_labels",
]


def score_enriched(enriched: DataFrame, vectors: DataFrame, clf: Classifier, t: float = BULK_THRESHOLD,
                   section: str | None = None) -> DataFrame:
    """Enriched comments (optionally one section) with probabilities and labels."""
    rows = enriched if section is None else enriched.where(F.col("section_code") == F.lit(section))
    scored = attach_probabilities(rows, vectors, clf)
    return scored.withColumn("pred_labels", threshold_labels(F.col("pred_probs"), clf.names_ko, t))


def binarize_predictions(scored: DataFrame, clf: Classifier, t: float = EVAL_THRESHOLD) -> DataFrame:
    """``comment_row, pred_flags`` with 0/1 per class at threshold ``t``."""
    return scored.select("comment_row", binarize(F.col("pred_probs"), clf.n_classes, t).alias("pred_flags"))


def predict_emotions(comments: DataFrame, vectors: DataFrame, clf: Classifier,
                     t: float = INTERACTIVE_THRESHOLD) -> DataFrame:
    """One row per (non-blank comment text, class): probability and flag at ``t``.

    The text is stripped of all edge whitespace; blank and null texts are
    skipped; there is no fallback label.
    """
    texts = (comments.select("comment_row", strip_unicode_space(F.col("content")).alias("text"))
                     .where(F.col("text").isNotNull() & (F.length("text") > 0)))
    scored = attach_probabilities(texts, vectors, clf)
    flags = predicted(F.col("pred_probs"), clf.n_classes, t)
    per_class = F.array(*[
        F.struct(F.lit(cid).alias("class_id"), F.lit(name).alias("class_name"),
                 F.col("pred_probs").getItem(i).alias("probability"), flags[i].alias("flagged"))
        for i, (cid, name) in enumerate(zip(clf.head.class_ids, clf.names))
    ])
    return scored.select("comment_row", "text", F.inline(per_class))
