"""Every job by name, for the command line and for tests."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from . import corpus, news, streams

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # news export: cleaning and enrichment
    "normalize_null_tokens": news.normalize_null_tokens,
    "extract_article_id": news.extract_article_id,
    "ingest_articles": news.ingest_articles,
    "ingest_comments": news.ingest_comments,
    "enrich_comments": news.enrich_comments,
    "unmatched_comments": news.unmatched_comments,
    "section_summary": news.section_summary,
    "approx_distinct_articles_per_section": news.approx_distinct_articles_per_section,
    "approx_comment_length_quantiles": news.approx_comment_length_quantiles,
    # keywords
    "title_keyword_tokens": news.title_keyword_tokens,
    "daily_headline_keywords": news.daily_headline_keywords,
    "weekly_top_keywords": news.weekly_top_keywords,
    "keyword_digest": news.keyword_digest,
    "weekly_keyword_shift": news.weekly_keyword_shift,
    "corpus_word_frequency": news.corpus_word_frequency,
    "monthly_keyword_trend": news.monthly_keyword_trend,
    "approx_top_keywords": news.approx_top_keywords,
    "noun_monthly_trend": news.noun_monthly_trend,
    # scoring and weekly series
    "score_emotions": news.score_emotions,
    "score_comment_texts": news.score_comment_texts,
    "score_section_comments": news.score_section_comments,
    "binarize_predictions": news.binarize_predictions,
    "predict_emotions": news.predict_emotions,
    "article_daily_emotion_counts": news.article_daily_emotion_counts,
    "top_disgust_articles_weekly": news.top_disgust_articles_weekly,
    "weekly_emotion_counts": news.weekly_emotion_counts,
    "weekly_emotion_ratios": news.weekly_emotion_ratios,
    "composite_emotion_series": news.composite_emotion_series,
    "section_weekly_ratios": news.section_weekly_ratios,
    "headline_word_emotions": news.headline_word_emotions,
    "emotion_vote_profile": news.emotion_vote_profile,
    "corrected_emotion_prevalence": news.corrected_emotion_prevalence,
    "weekly_typical_comments": news.weekly_typical_comments,
    # anomalies
    "disgust_zscore_anomalies": news.disgust_zscore_anomalies,
    "section_zscore_anomalies": news.section_zscore_anomalies,
    "section_anomaly_weeks": news.section_anomaly_weeks,
    "disgust_iforest_anomalies": news.disgust_iforest_anomalies,
    "multi_emotion_iforest": news.multi_emotion_iforest,
    "annotated_disgust_series": news.annotated_disgust_series,
    "comment_outlier_scores": news.comment_outlier_scores,
    "weekly_article_influence": news.weekly_article_influence,
    "anomaly_alarm_backtest": news.anomaly_alarm_backtest,
    "section_anomaly_report": news.section_anomaly_report,
    "anomaly_week_report": news.anomaly_week_report,
    # labelled corpus
    "load_labeled_corpus": corpus.load_labeled_corpus,
    "split_profile": corpus.split_profile,
    "label_overview": corpus.label_overview,
    "top_fine_labels": corpus.top_fine_labels,
    "text_length_stats": corpus.text_length_stats,
    "label_cardinality_stats": corpus.label_cardinality_stats,
    "text_length_histogram": corpus.text_length_histogram,
    "cardinality_distribution": corpus.cardinality_distribution,
    "decode_label_names": corpus.decode_label_names,
    "build_coarse_corpus": corpus.build_coarse_corpus,
    "taxonomy_summary": corpus.taxonomy_summary,
    "remap_retention": corpus.remap_retention,
    "coarse_class_distribution": corpus.coarse_class_distribution,
    "top_label_combinations": corpus.top_label_combinations,
    "cardinality_shift": corpus.cardinality_shift,
    "remap_preview": corpus.remap_preview,
    "multi_hot_targets": corpus.multi_hot_targets,
    # model
    "model_roundtrip": corpus.model_roundtrip,
    "bce_loss": corpus.bce_loss,
    "hamming_loss": corpus.hamming_loss,
    "jaccard_samples": corpus.jaccard_samples,
    "per_class_report": corpus.per_class_report,
    "report_averages": corpus.report_averages,
    "evaluate_test_split": corpus.evaluate_test_split,
    "assign_training_batches": corpus.assign_training_batches,
    "train_coarse_emotion_head": corpus.train_coarse_emotion_head,
    "retrain_and_compare_head": corpus.retrain_and_compare_head,
    "tune_class_thresholds": corpus.tune_class_thresholds,
    # streaming and incremental
    "merge_article_dimension": streams.merge_article_dimension,
    "stream_ingest_comments": streams.stream_ingest_comments,
    "stream_score_comments": streams.stream_score_comments,
    "stream_daily_keywords": streams.stream_daily_keywords,
    "stream_weekly_emotion_counts": streams.stream_weekly_emotion_counts,
}
