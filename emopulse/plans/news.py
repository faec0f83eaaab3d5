"""News pipeline jobs: cleaning, enrichment, keywords, scoring, weekly series, anomalies."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import (anomaly, backtest, enrich, evaluation, influence, ingest, joins, keywords, nouns, outliers, prevalence,
                         scoring, series, taxonomy, typical, word_emotions, word_vectors)
from ..functions.labels import fine_to_coarse
from ..functions.scoring import score_frame, threshold_labels
from ..runtime import checkpoint_root, new_workspace, write_table
from ..sources.files import scan_csv_strings
from ..sources.tables import ARTICLES_RAW, COMMENTS_RAW, read_table

POLITICS = "100"
DISGUST = "Disgust"


# ------------------------------------------------------------------ inputs

def raw_articles(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "news_articles")


def raw_comments(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "news_comments")


def cleaned_articles(spark: SparkSession, base: str) -> DataFrame:
    return ingest.clean_articles(raw_articles(spark, base))


def cleaned_comments(spark: SparkSession, base: str) -> DataFrame:
    return ingest.clean_comments(raw_comments(spark, base))


def hot_articles(spark: SparkSession, base: str) -> list:
    """Article ids carrying at least 1% of the export's comments, counted from the key column alone."""
    return joins.hot_keys(raw_comments(spark, base).select("article_id"), "article_id")


def enriched_comments(spark: SparkSession, base: str) -> DataFrame:
    return enrich.enrich_comments(cleaned_comments(spark, base), cleaned_articles(spark, base),
                                  hot_articles(spark, base))


def stopwords(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "keyword_stopwords")


def classifier(spark: SparkSession, base: str) -> scoring.Classifier:
    return scoring.load_classifier(read_table(spark, base, "emotion_head"), read_table(spark, base, "emotion_classes"))


def vectors(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "comment_vectors")


def section_scored(spark: SparkSession, base: str, enriched: DataFrame | None = None,
                   section: str = POLITICS) -> DataFrame:
    rows = enriched if enriched is not None else enriched_comments(spark, base)
    return scoring.score_enriched(rows, vectors(spark, base), classifier(spark, base), section=section)


# ------------------------------------------------------------------ cleaning

def normalize_null_tokens(spark: SparkSession, base: str) -> DataFrame:
    """The raw comment export with null tokens turned into nulls."""
    return ingest.normalize_null_tokens(raw_comments(spark, base))


def extract_article_id(spark: SparkSession, base: str) -> DataFrame:
    """Article id of every raw article line."""
    return ingest.extract_article_id(raw_articles(spark, base))


def ingest_articles(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned article table (one row per article id), written and read back."""
    out = new_workspace(spark, "ingest_articles")
    return write_table(cleaned_articles(spark, base), f"{out}/articles")


def ingest_comments(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned comment table, written and read back; fails on a non-integer vote count."""
    out = new_workspace(spark, "ingest_comments")
    return write_table(cleaned_comments(spark, base), f"{out}/comments")


def enrich_comments(spark: SparkSession, base: str) -> DataFrame:
    """Enriched comment table (comments x articles + calendar), written and read back."""
    out = new_workspace(spark, "enrich_comments")
    return write_table(enriched_comments(spark, base), f"{out}/enriched")


def enrich_csv_exports(spark: SparkSession, articles_path: str, comments_path: str) -> DataFrame:
    """Enriched comment table from the portal's CSV exports, written and read back.

    Each path names one or many CSV files.  Row numbers are compared as numbers, and ``crawled_at`` keeps the
    instant that its text and zone offset name.
    """
    out = new_workspace(spark, "enrich_csv_exports")
    raw = []
    for path, schema in ((articles_path, ARTICLES_RAW), (comments_path, COMMENTS_RAW)):
        text = scan_csv_strings(spark, path, schema)
        raw.append(text.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]))
    articles, comments = raw
    hot = joins.hot_keys(comments.select("article_id"), "article_id")
    enriched = enrich.enrich_comments(ingest.clean_comments(comments), ingest.clean_articles(articles), hot)
    return write_table(enriched, f"{out}/enriched")


def unmatched_comments(spark: SparkSession, base: str) -> DataFrame:
    """Quarantine of cleaned comments that enrichment drops, written and read back."""
    out = new_workspace(spark, "unmatched_comments")
    table = enrich.unmatched_comments(cleaned_comments(spark, base), cleaned_articles(spark, base),
                                      hot_articles(spark, base))
    return write_table(table, f"{out}/unmatched")


def section_summary(spark: SparkSession, base: str, section: str = POLITICS) -> DataFrame:
    return enrich.section_summary(enriched_comments(spark, base), section)


def approx_distinct_articles_per_section(spark: SparkSession, base: str) -> DataFrame:
    return enrich.distinct_articles_estimate(enriched_comments(spark, base))


def approx_comment_length_quantiles(spark: SparkSession, base: str,
                                    quantiles: tuple[float, ...] = (0.25, 0.5, 0.75, 0.9, 0.99)) -> DataFrame:
    """Approximate code-point length quantiles of cleaned comment texts (rank error 1e-4)."""
    lengths = cleaned_comments(spark, base).select(F.length("content").alias("len"))
    qs = F.array(*[F.lit(q) for q in quantiles])
    est = lengths.agg(F.percentile_approx("len", qs, 10_000).alias("v"))
    return est.select(F.inline(F.arrays_zip(qs.alias("q"), F.col("v").alias("length")))) \
              .select(F.col("q").cast("double"), F.col("length").cast("int"))


# ------------------------------------------------------------------ keywords

def title_keyword_tokens(spark: SparkSession, base: str) -> DataFrame:
    return keywords.title_keyword_tokens(cleaned_articles(spark, base), keywords.stopword_list(stopwords(spark, base)))


def daily_headline_keywords(spark: SparkSession, base: str) -> DataFrame:
    return keywords.daily_headline_keywords(enriched_comments(spark, base), stopwords(spark, base))


def weekly_top_keywords(spark: SparkSession, base: str) -> DataFrame:
    return keywords.weekly_top_keywords(daily_headline_keywords(spark, base))


def keyword_digest(spark: SparkSession, base: str, n_days: int = 3) -> DataFrame:
    """Readable keyword lines for the first days.

    The daily table (days x 20 rows) is read twice - to find the first days
    and to format them - so it is checkpointed once instead of recomputing
    the enrichment behind it.
    """
    checkpoint_root(spark)
    daily = daily_headline_keywords(spark, base).checkpoint(eager=True)
    return keywords.keyword_digest(daily, n_days)


def weekly_keyword_shift(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    return keywords.weekly_keyword_shift(enriched_comments(spark, base), stopwords(spark, base), k)


def corpus_word_frequency(spark: SparkSession, base: str, k: int = 100) -> DataFrame:
    return keywords.corpus_word_frequency(enriched_comments(spark, base), stopwords(spark, base), k)


def monthly_keyword_trend(spark: SparkSession, base: str, k: int = 100) -> DataFrame:
    """Monthly counts of the most frequent comment words; comments are tokenized once and the counts written."""
    counts = keywords.monthly_word_counts(enriched_comments(spark, base), stopwords(spark, base))
    return keywords.monthly_keyword_trend(write_table(counts, f"{new_workspace(spark, 'monthly_keyword_trend')}/counts"), k)


def approx_top_keywords(spark: SparkSession, base: str, k: int = 100) -> DataFrame:
    return keywords.top_headline_words(enriched_comments(spark, base), stopwords(spark, base), k)


def noun_trend(spark: SparkSession, articles: DataFrame, enriched: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Monthly noun counts in the titles of ``articles`` and in ``enriched`` comments with their article's title.

    A title is split once a month, weighted by its comments.  The word counts are written and read back.
    """
    titles = articles.where("pub_datetime is not null").select(F.date_format("pub_datetime", "yyyy-MM").alias("month"), F.col("title").alias("text"), F.lit(1).alias("n"))
    contents = enriched.select(F.col("comment_month").alias("month"), F.col("content").alias("text"), F.lit(1).alias("n"))
    under = enriched.groupBy("comment_month", "article_id", "title").agg(F.count(F.lit(1)).alias("n"))
    comments = contents.unionByName(under.select(F.col("comment_month").alias("month"), F.col("title").alias("text"), "n"))
    counts = nouns.monthly_words(titles, "n_headlines").join(nouns.monthly_words(comments, "n_comments"), ["month", "word"], "full")
    return nouns.noun_monthly_trend(write_table(counts, f"{new_workspace(spark, 'noun_monthly_trend')}/counts"), stopwords)


def noun_monthly_trend(spark: SparkSession, base: str) -> DataFrame:
    """Monthly counts of nouns in headlines and comments, whatever particle follows them."""
    return noun_trend(spark, cleaned_articles(spark, base), enriched_comments(spark, base), stopwords(spark, base))


# ------------------------------------------------------------------ scoring

def score_emotions(spark: SparkSession, base: str) -> DataFrame:
    return scoring.score_emotions(raw_comments(spark, base), vectors(spark, base), classifier(spark, base))


def score_comment_texts(spark: SparkSession, base: str) -> DataFrame:
    """Emotions of every cleaned comment from its text alone: word vectors, their mean, the released head.

    The vectors and the scored comments are written as tables; the latter is returned.
    """
    out = new_workspace(spark, "score_comment_texts")
    clf = classifier(spark, base)
    texts = cleaned_comments(spark, base).select("comment_row", "content")
    encoded = write_table(word_vectors.mean_word_vectors(texts, read_table(spark, base, "word_vectors"), clf.head.dim), f"{out}/vectors")
    scored = score_frame(encoded.withColumn("vec", F.col("cls_vec")), clf.head, ["comment_row", "cls_vec"], vec="vec")
    labels = threshold_labels(F.col("pred_probs"), clf.names_ko, scoring.BULK_THRESHOLD)
    scored = scored.select("comment_row", F.col("cls_vec").cast("array<float>"), "pred_probs", labels.alias("pred_labels"))
    return write_table(scored, f"{out}/scored")


def headline_word_emotions(spark: SparkSession, base: str, min_comments: int = 50) -> DataFrame:
    """For every headline word with enough emotional comments, the share of each emotion and its lift over the average."""
    clf = classifier(spark, base)
    scored = scoring.score_enriched(enriched_comments(spark, base), vectors(spark, base), clf)
    return word_emotions.headline_word_emotions(scored, clf, stopwords(spark, base), min_comments)


def score_section_comments(spark: SparkSession, base: str, section: str = POLITICS) -> DataFrame:
    """Scored comments of one section, written and read back."""
    out = new_workspace(spark, "score_section_comments")
    scored = section_scored(spark, base, section=section).select(*scoring.SECTION_SCORED_COLUMNS)
    return write_table(scored, f"{out}/scored")


def binarize_predictions(spark: SparkSession, base: str) -> DataFrame:
    clf = classifier(spark, base)
    probs = scoring.score_emotions(raw_comments(spark, base), vectors(spark, base), clf)
    return scoring.binarize_predictions(probs, clf)


def predict_emotions(spark: SparkSession, base: str) -> DataFrame:
    return scoring.predict_emotions(raw_comments(spark, base), vectors(spark, base), classifier(spark, base))


def article_daily_emotion_counts(spark: SparkSession, base: str) -> DataFrame:
    clf = classifier(spark, base)
    scored = scoring.score_enriched(enriched_comments(spark, base), vectors(spark, base), clf)
    aggs = [F.count(F.lit(1)).alias("n_comments")] + [
        F.sum(F.when(F.array_contains("pred_labels", ko), 1).otherwise(0)).alias(f"n_{i}")
        for i, ko in enumerate(clf.names_ko)
    ]
    per_pair = scored.groupBy("article_id", "comment_day").agg(*aggs)
    per_class = F.array(*[
        F.struct(F.lit(name).alias("class_name"), F.col(f"n_{i}").cast("bigint").alias("n_emotion"))
        for i, name in enumerate(clf.names)
    ])
    return per_pair.select("article_id", "comment_day", F.inline(per_class), F.col("n_comments").cast("bigint")) \
                   .select("article_id", "comment_day", "class_name", "n_comments", "n_emotion")


def top_disgust_articles_weekly(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """Per week, the politics articles with the most Disgust-labelled comments."""
    clf = classifier(spark, base)
    disgust_ko = clf.names_ko[clf.names.index(DISGUST)]
    scored = section_scored(spark, base)
    counts = (scored.where(F.array_contains("pred_labels", disgust_ko))
                    .groupBy("comment_week", "article_id", "title")
                    .agg(F.count(F.lit(1)).alias("n_disgust")))
    from pyspark.sql import Window
    w = Window.partitionBy("comment_week").orderBy(F.col("n_disgust").desc(), F.col("article_id").asc())
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
                  .select(F.col("comment_week").alias("week_start"), F.col("rank").cast("int"),
                          "article_id", "title", F.col("n_disgust").cast("bigint")))


# ------------------------------------------------------------------ weekly series

def weekly_emotion_counts(spark: SparkSession, base: str, min_support: int = series.MIN_SUPPORT) -> DataFrame:
    return series.weekly_emotion_counts(section_scored(spark, base), classifier(spark, base), min_support)


def section_ratios(spark: SparkSession, base: str, min_support: int = series.MIN_SUPPORT,
                   section: str = POLITICS) -> DataFrame:
    return series.weekly_emotion_ratios(section_scored(spark, base, section=section), classifier(spark, base), min_support)


def weekly_emotion_ratios(spark: SparkSession, base: str, min_support: int = series.MIN_SUPPORT) -> DataFrame:
    """Weekly politics emotion ratios, written and read back."""
    out = new_workspace(spark, "weekly_emotion_ratios")
    return write_table(section_ratios(spark, base, min_support), f"{out}/ratios")


def composite_emotion_series(spark: SparkSession, base: str,
                             emotions: tuple[str, ...] = ("Anger", "Disgust")) -> DataFrame:
    return series.composite_series(section_ratios(spark, base), emotions)


def section_weekly_ratios(spark: SparkSession, base: str, min_support: int = series.MIN_SUPPORT) -> DataFrame:
    clf = classifier(spark, base)
    scored = scoring.score_enriched(enriched_comments(spark, base), vectors(spark, base), clf)
    return series.weekly_emotion_ratios(scored, clf, min_support, by=["section_code"])


def section_zscore_anomalies(spark: SparkSession, base: str) -> DataFrame:
    ratios = section_weekly_ratios(spark, base)
    flagged = anomaly.zscore_anomalies(ratios, "ratio", by=["section_code", "emotion"])
    return flagged.select("section_code", "emotion", "week_start", "ratio", "z", "is_anomaly")


def disgust_zscore_anomalies(spark: SparkSession, base: str, section: str = POLITICS, emotion: str = DISGUST) -> DataFrame:
    ratios = section_ratios(spark, base, section=section)
    return anomaly.zscore_anomalies(series.emotion_series(ratios, emotion)) \
                  .select("week_start", "ratio", "z", "is_anomaly")


def disgust_iforest_anomalies(spark: SparkSession, base: str, section: str = POLITICS, emotion: str = DISGUST) -> DataFrame:
    ratios = section_ratios(spark, base, section=section)
    return anomaly.iforest_anomalies(series.emotion_series(ratios, emotion), ["ratio"]) \
                  .select("week_start", "ratio", "score", "is_anomaly")


def multi_emotion_iforest(spark: SparkSession, base: str,
                          emotions: tuple[str, ...] = ("Anger", DISGUST)) -> DataFrame:
    feats = series.emotion_features(section_ratios(spark, base), emotions)
    names = [e.lower() for e in emotions]
    return anomaly.iforest_anomalies(feats, names).select("week_start", *names, "score", "is_anomaly")


def comment_outlier_scores(spark: SparkSession, base: str, contamination: float = 0.01) -> DataFrame:
    """Isolation-forest scores of every comment vector; the top ``contamination`` share is flagged."""
    return outliers.comment_outlier_scores(vectors(spark, base), contamination=contamination)


def annotated_disgust_series(spark: SparkSession, base: str, section: str = POLITICS, emotion: str = DISGUST) -> DataFrame:
    ratios = write_table(section_ratios(spark, base, section=section), f"{new_workspace(spark, 'annotated_series')}/ratios")
    return anomaly.detect_anomalies(ratios, emotion)


def section_anomaly_weeks(spark: SparkSession, base: str, emotion: str = DISGUST) -> DataFrame:
    """The weeks in which either detector finds ``emotion`` unusual, for every section judged on its own."""
    ratios = write_table(section_weekly_ratios(spark, base), f"{new_workspace(spark, 'section_anomaly_weeks')}/ratios")
    return anomaly.detect_anomalies(ratios, emotion, by=["section_code"]).where("z_anomaly or if_anomaly")


def anomaly_week_report(spark: SparkSession, base: str, min_support: int = series.MIN_SUPPORT,
                        section: str = POLITICS, emotion: str = DISGUST) -> DataFrame:
    """Raw exports -> weeks with an unusual share of ``emotion`` in ``section``, with their headline keywords.

    Each stage is written as a table and the next stage reads it back, so a
    lost executor costs at most one stage, and the cleaned, scored and ratio
    tables are available to other consumers.
    """
    out = new_workspace(spark, "anomaly_week_report")
    articles = write_table(cleaned_articles(spark, base), f"{out}/articles")
    comments = write_table(cleaned_comments(spark, base), f"{out}/comments")
    enriched = write_table(enrich.enrich_comments(comments, articles, hot_articles(spark, base)), f"{out}/enriched")
    clf = classifier(spark, base)
    scored = write_table(
        scoring.score_enriched(enriched, vectors(spark, base), clf, section=section)
               .select(*scoring.SECTION_SCORED_COLUMNS),
        f"{out}/scored")
    ratios = write_table(series.weekly_emotion_ratios(scored, clf, min_support), f"{out}/ratios")
    annotated = write_table(anomaly.detect_anomalies(ratios, emotion), f"{out}/annotated")
    # Only the flagged weeks' comments need keywords.
    unusual = keywords.days_in_weeks(enriched, anomaly.anomalous_weeks(annotated))
    weekly = keywords.weekly_top_keywords(keywords.daily_headline_keywords(unusual, stopwords(spark, base)))
    report = anomaly.anomaly_report(annotated, weekly)
    return write_table(report, f"{out}/report").orderBy("week_start")


def section_anomaly_report(spark: SparkSession, base: str, sections: Sequence[str] | None = None,
                           emotions: Sequence[str] = ("Anger", DISGUST)) -> DataFrame:
    """Raw exports -> the weeks in which the chosen emotions are unusual in a section, with that week's headline keywords.

    ``sections`` are all by default.  The z-score test judges the sum of the emotions' ratios, the isolation forest each
    ratio as a feature; either sees one section's weeks alone.  Enriched comments, ratios and the report are written as tables.
    """
    out = new_workspace(spark, "section_anomaly_report")
    enriched = write_table(enriched_comments(spark, base), f"{out}/enriched")
    clf = classifier(spark, base)
    chosen = enriched if sections is None else enriched.where(F.col("section_code").isin(*sections))
    scored = scoring.score_enriched(chosen, vectors(spark, base), clf)
    by = ["section_code"]
    ratios = write_table(series.weekly_emotion_ratios(scored, clf, by=by), f"{out}/ratios")
    total = series.composite_series(ratios, emotions, by)
    features = series.emotion_features(ratios, emotions, by)
    flags = anomaly.annotated_series(total, anomaly.zscore_anomalies(total, "value", by),
                                     anomaly.iforest_anomalies(features, [e.lower() for e in emotions], by), "value", by)
    flagged = write_table(flags.where("z_anomaly or if_anomaly"), f"{out}/flagged")
    # Only the flagged weeks' comments need keywords.
    daily = keywords.daily_headline_keywords(keywords.days_in_weeks(enriched, flagged), stopwords(spark, base))
    words = (keywords.weekly_top_keywords(daily).groupBy("week_start")
             .agg(F.array_sort(F.collect_list(F.struct("rank", "word")))["word"].alias("keywords")))
    report = flagged.join(words, "week_start", "left").select(
        "section_code", "week_start", F.col("ratio").alias("value"), "z_anomaly", "if_anomaly",
        F.coalesce("keywords", F.array().cast("array<string>")).alias("keywords"))
    return write_table(report, f"{out}/report")


def weekly_article_influence(spark: SparkSession, base: str) -> DataFrame:
    """For each section, emotion and week: the article that moves the ratio most, and the verdict without its comments."""
    clf = classifier(spark, base)
    scored = scoring.score_enriched(enriched_comments(spark, base), vectors(spark, base), clf)
    articles = write_table(influence.article_sums(scored, clf), f"{new_workspace(spark, 'weekly_article_influence')}/articles")
    return influence.weekly_article_influence(articles, clf)


def anomaly_alarm_backtest(spark: SparkSession, base: str) -> DataFrame:
    """Which weeks' alarms came in time, came late or were withdrawn, had the report been made every Monday."""
    clf = classifier(spark, base)
    scored = scoring.score_enriched(enriched_comments(spark, base), vectors(spark, base), clf)
    arrived = write_table(backtest.arrivals(scored, clf), f"{new_workspace(spark, 'anomaly_alarm_backtest')}/arrivals")
    last = arrived.agg(F.max("report")).first()[0]
    replayed = backtest.replay_alarms(arrived, last or dt.date.min, clf)
    return replayed.select("section_code", "emotion", "week_start", "first_ratio", "first_alarm", "alarm_at", "final_ratio", "final_alarm")


def corrected_emotion_prevalence(spark: SparkSession, base: str) -> DataFrame:
    """What share of each section's weekly comments truly carries each emotion, by the errors made on labelled texts."""
    clf = classifier(spark, base)
    labelled = taxonomy.build_coarse_corpus(read_table(spark, base, "labeled_comments"), fine_to_coarse(read_table(spark, base, "fine_labels")))
    tested = evaluation.with_vectors(labelled, read_table(spark, base, "labeled_vectors"), clf.head, "test")
    rates = prevalence.error_rates(evaluation.classification_sums(tested, clf.head, scoring.BULK_THRESHOLD), clf)
    scored = scoring.score_enriched(enriched_comments(spark, base), vectors(spark, base), clf)
    return prevalence.corrected_prevalence(scored, rates, clf)


def weekly_typical_comments(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """The most typical comments of every emotion per section and week; scored comments are written first."""
    clf = classifier(spark, base)
    probs = score_frame(vectors(spark, base).withColumn("vec", F.col("cls_vec")), clf.head, ["comment_row", "cls_vec"], vec="vec")
    labels = threshold_labels(F.col("pred_probs"), clf.names_ko, scoring.BULK_THRESHOLD)
    scored = (enriched_comments(spark, base).select("comment_row", "section_code", "comment_week", "content")
              .join(probs.select("comment_row", "cls_vec", labels.alias("pred_labels")), "comment_row"))
    scored = write_table(scored, f"{new_workspace(spark, 'weekly_typical_comments')}/scored")
    return typical.weekly_typical_comments(scored, clf, k)


def emotion_vote_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per section and emotion: labelled comments and their mean up- and down-votes.

    Shows which emotions readers reward or punish in each section.  All
    sections' enriched comments are scored at the bulk threshold; a comment
    counts once for each emotion it carries.  One conditional aggregation per
    section, then one row per emotion.
    """
    clf = classifier(spark, base)
    scored = scoring.score_enriched(enriched_comments(spark, base), vectors(spark, base), clf)
    aggs = []
    for i, ko in enumerate(clf.names_ko):
        has = F.array_contains("pred_labels", ko)
        aggs += [F.sum(F.when(has, 1).otherwise(0)).alias(f"n_{i}"),
                 F.sum(F.when(has, F.col("recommend_count")).otherwise(0)).alias(f"up_{i}"),
                 F.sum(F.when(has, F.col("unrecommend_count")).otherwise(0)).alias(f"down_{i}")]
    per_section = scored.groupBy("section_code").agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(name).alias("emotion"), F.col(f"n_{i}").cast("bigint").alias("n_comments"),
                 F.try_divide(F.col(f"up_{i}").cast("double"), F.col(f"n_{i}")).alias("mean_recommend"),
                 F.try_divide(F.col(f"down_{i}").cast("double"), F.col(f"n_{i}")).alias("mean_unrecommend"))
        for i, name in enumerate(clf.names)
    ])
    return per_section.select("section_code", F.inline(rows)).where(F.col("n_comments") > 0)
