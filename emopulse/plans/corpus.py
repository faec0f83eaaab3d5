"""Labelled-corpus jobs: loading, profiling, remapping, evaluation and training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import labels as L
from ..functions.scoring import read_head, score_frame
from ..operators import corpus as C
from ..operators import evaluation as E
from ..operators import taxonomy as X
from ..operators import thresholds as TH
from ..operators import training as TR
from ..runtime import new_workspace, write_table
from ..sources.model_store import load_head, publish_head, save_head
from ..sources.tables import read_table


def corpus(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "labeled_comments")


def taxonomy(spark: SparkSession, base: str) -> tuple[dict, dict, dict]:
    fine = read_table(spark, base, "fine_labels")
    classes = read_table(spark, base, "emotion_classes")
    return L.fine_to_coarse(fine), L.fine_names(fine), L.class_names(classes)


def coarse_corpus(spark: SparkSession, base: str) -> DataFrame:
    return X.build_coarse_corpus(corpus(spark, base), L.fine_to_coarse(read_table(spark, base, "fine_labels")))


# ------------------------------------------------------------------ loading and profiling

def load_labeled_corpus(spark: SparkSession, base: str) -> DataFrame:
    """The corpus read with its declared schema and written as one table with a split column."""
    out = new_workspace(spark, "load_labeled_corpus")
    return write_table(corpus(spark, base), f"{out}/corpus")


def split_profile(spark: SparkSession, base: str) -> DataFrame:
    return C.split_profile(corpus(spark, base))


def label_overview(spark: SparkSession, base: str) -> DataFrame:
    return C.label_overview(corpus(spark, base))


def top_fine_labels(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    return C.top_fine_labels(corpus(spark, base), L.fine_names(read_table(spark, base, "fine_labels")), k)


def text_length_stats(spark: SparkSession, base: str) -> DataFrame:
    return C.text_length_stats(corpus(spark, base))


def label_cardinality_stats(spark: SparkSession, base: str) -> DataFrame:
    return C.label_cardinality_stats(corpus(spark, base))


def text_length_histogram(spark: SparkSession, base: str, bins: int = 50) -> DataFrame:
    lengths = corpus(spark, base).select(F.length("text").alias("len"))
    return C.equal_width_histogram(lengths, "len", bins)


def cardinality_distribution(spark: SparkSession, base: str) -> DataFrame:
    return C.cardinality_distribution(corpus(spark, base))


# ------------------------------------------------------------------ taxonomy

def decode_label_names(spark: SparkSession, base: str) -> DataFrame:
    mapping, fine_names, class_names = taxonomy(spark, base)
    return X.decode_label_names(corpus(spark, base), mapping, fine_names, class_names)


def build_coarse_corpus(spark: SparkSession, base: str) -> DataFrame:
    """The remapped corpus, written and read back."""
    out = new_workspace(spark, "build_coarse_corpus")
    return write_table(coarse_corpus(spark, base), f"{out}/coarse_corpus")


def taxonomy_summary(spark: SparkSession, base: str) -> DataFrame:
    return X.taxonomy_summary(read_table(spark, base, "fine_labels"), read_table(spark, base, "emotion_classes"))


def remap_retention(spark: SparkSession, base: str) -> DataFrame:
    return X.remap_retention(corpus(spark, base), L.fine_to_coarse(read_table(spark, base, "fine_labels")))


def coarse_class_distribution(spark: SparkSession, base: str) -> DataFrame:
    return X.coarse_class_distribution(coarse_corpus(spark, base), read_table(spark, base, "emotion_classes"))


def top_label_combinations(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    _, _, class_names = taxonomy(spark, base)
    return X.top_label_combinations(coarse_corpus(spark, base), class_names, k)


def cardinality_shift(spark: SparkSession, base: str, bins: int = 20) -> DataFrame:
    return X.cardinality_shift(corpus(spark, base), coarse_corpus(spark, base), bins)


def remap_preview(spark: SparkSession, base: str, n: int = 3) -> DataFrame:
    mapping, fine_names, class_names = taxonomy(spark, base)
    return X.remap_preview(corpus(spark, base), mapping, fine_names, class_names, n)


def multi_hot_targets(spark: SparkSession, base: str) -> DataFrame:
    return X.multi_hot_targets(coarse_corpus(spark, base))


# ------------------------------------------------------------------ evaluation

def _vectors(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "labeled_vectors")


def _test_sums(spark: SparkSession, base: str, head_df: DataFrame | None = None) -> tuple[DataFrame, tuple]:
    head = read_head(head_df if head_df is not None else read_table(spark, base, "emotion_head"))
    rows = E.with_vectors(coarse_corpus(spark, base), _vectors(spark, base), head, "test")
    return E.classification_sums(rows, head, 0.5), head.class_ids


def bce_loss(spark: SparkSession, base: str) -> DataFrame:
    head = read_head(read_table(spark, base, "emotion_head"))
    rows = E.with_vectors(coarse_corpus(spark, base), _vectors(spark, base), head)
    return E.bce_per_split(rows, head)


def hamming_loss(spark: SparkSession, base: str) -> DataFrame:
    sums, ids = _test_sums(spark, base)
    return sums.select(F.col("n_rows").cast("bigint"), E.hamming(sums, len(ids)).alias("hamming"))


def jaccard_samples(spark: SparkSession, base: str) -> DataFrame:
    sums, _ = _test_sums(spark, base)
    return sums.select(F.col("n_rows").cast("bigint"), E.jaccard(sums).alias("jaccard"))


def per_class_report(spark: SparkSession, base: str) -> DataFrame:
    sums, ids = _test_sums(spark, base)
    names = L.class_names(read_table(spark, base, "emotion_classes"))
    return E.per_class_report(sums, ids, tuple(names[i] for i in ids))


def report_averages(spark: SparkSession, base: str) -> DataFrame:
    sums, ids = _test_sums(spark, base)
    return E.report_averages(sums, len(ids))


def model_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    """The head written as a weight table and read back unchanged."""
    out = new_workspace(spark, "model_roundtrip")
    path = save_head(read_table(spark, base, "emotion_head"), f"{out}/model")
    return load_head(spark, path)


def evaluate_test_split(spark: SparkSession, base: str) -> DataFrame:
    """Headline test metrics of the head loaded from the stored model table."""
    out = new_workspace(spark, "evaluate_test_split")
    path = save_head(read_table(spark, base, "emotion_head"), f"{out}/model")
    sums, ids = _test_sums(spark, base, load_head(spark, path))
    return E.headline_metrics(sums, len(ids))


# ------------------------------------------------------------------ training

def assign_training_batches(spark: SparkSession, base: str, epochs: int = 3, batch_size: int = 16,
                            seed: int = 42) -> DataFrame:
    train = coarse_corpus(spark, base).where(F.col("split") == "train")
    return TR.assign_batches(train, epochs, batch_size, seed)


def _train(spark: SparkSession, base: str, out: str, epochs: int = 3, lr: float = 0.05,
           batches_per_epoch: int = 8, seed: int = 42) -> tuple[list[dict], DataFrame]:
    """History of each epoch, and the best epoch's head."""
    rows = X.multi_hot_targets(coarse_corpus(spark, base)).join(_vectors(spark, base), "ID", "inner")
    n_classes = len(L.class_names(read_table(spark, base, "emotion_classes")))
    result = TR.train_head(rows.where(F.col("split") == "train"), rows.where(F.col("split") == "validation"),
                           out, n_classes=n_classes, epochs=epochs, lr=lr,
                           batches_per_epoch=batches_per_epoch, seed=seed)
    model = spark.createDataFrame(
        [(c, [float(x) for x in result.weights[c]], float(result.bias[c])) for c in range(n_classes)],
        "class_id int, weights array<double>, bias double")
    return result.history, model


def train_coarse_emotion_head(spark: SparkSession, base: str, epochs: int = 3, lr: float = 0.05,
                              batches_per_epoch: int = 8, seed: int = 42) -> DataFrame:
    """Per-epoch history of training the head; the best epoch's weights are written as a model table."""
    out = new_workspace(spark, "train_coarse_emotion_head")
    history, model = _train(spark, base, out, epochs, lr, batches_per_epoch, seed)
    save_head(model, f"{out}/model")
    return spark.createDataFrame(
        [(h["epoch"], float(h["train_loss"]), float(h["val_loss"]), float(h["val_micro_f1"]), h["is_best"])
         for h in history],
        "epoch int, train_loss double, val_loss double, val_micro_f1 double, is_best boolean")


def retrain_and_compare_head(spark: SparkSession, base: str, models: str | None = None) -> DataFrame:
    """Train a new head, compare it with the released one, and make the better one the current model.

    The lower loss on the validation split decides, the released head winning a tie; the other metrics come from the test
    split, which nothing is learned from.  The model is published in the folder ``models``, by default one of this run
    (see ``sources.model_store``).
    """
    out = new_workspace(spark, "retrain_and_compare_head")
    released = read_table(spark, base, "emotion_head")
    heads = {"released": released, "retrained": _train(spark, base, out)[1]}
    rows = write_table(coarse_corpus(spark, base).join(_vectors(spark, base), "ID").where("split != 'train'"), f"{out}/held_out")
    results = []
    for name, table in heads.items():
        head = read_head(table)
        scored = score_frame(rows, head, ["split", "coarse_labels"], with_logits=True)
        loss = E.bce_per_split(scored.where("split = 'validation'"), head).first()
        metrics = E.headline_metrics(E.classification_sums(scored.where("split = 'test'"), head), len(head.class_ids)).first()
        results.append((name, loss.bce if loss else 0.0, *metrics[:5]))
    best = min(results, key=lambda r: r[1])[0]
    publish_head(heads[best], models or f"{out}/models")
    return spark.createDataFrame([(*r, r[0] == best) for r in results], "model string, val_loss double, n_test bigint, hamming double, "
                                 "jaccard double, micro_f1 double, macro_f1 double, is_best boolean")


def tune_class_thresholds(spark: SparkSession, base: str, default: float = 0.5) -> DataFrame:
    """Each class's best threshold on the validation split, and its F1 on the test split there and at ``default``."""
    out = new_workspace(spark, "tune_class_thresholds")
    head = read_head(read_table(spark, base, "emotion_head"))
    names = L.class_names(read_table(spark, base, "emotion_classes"))
    rows = write_table(E.with_vectors(coarse_corpus(spark, base), _vectors(spark, base), head).select("split", "coarse_labels", "pred_probs"), f"{out}/scored")
    tuned = {r.class_id: r for r in TH.best_thresholds(rows.where("split = 'validation'"), head, out).collect()}
    test = rows.where("split = 'test'")
    at_default = {r.class_id: r.f1 for r in TH.f1_at(test, head, dict.fromkeys(head.class_ids, default)).collect()}
    chosen = {c: tuned[c].threshold if c in tuned else default for c in head.class_ids}
    at_chosen = {r.class_id: r.f1 for r in TH.f1_at(test, head, chosen).collect()}
    return spark.createDataFrame(
        [(c, names[c], chosen[c], tuned[c].val_f1 if c in tuned else 0.0, at_chosen[c], at_default[c]) for c in head.class_ids],
        "class_id int, class_name string, threshold float, val_f1 double, test_f1 double, test_f1_default double")
