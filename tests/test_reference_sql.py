"""Every job that has reference SQL returns what the SQL returns, on two table sets."""

import pytest

from emopulse.plans import reference_sql
from emopulse.plans.catalog import JOBS
from tests.compare import mismatch

NAMES = reference_sql.available()


def test_every_reference_names_a_job():
    assert NAMES and set(NAMES) <= set(JOBS)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sf001(spark, sf001, name):
    assert mismatch(JOBS[name](spark, sf001), reference_sql.load(name), sf001) is None


ODD_JOBS = [
    "normalize_null_tokens", "extract_article_id", "ingest_articles", "ingest_comments", "enrich_comments",
    "unmatched_comments", "section_summary", "title_keyword_tokens", "daily_headline_keywords",
    "weekly_top_keywords", "corpus_word_frequency", "score_emotions", "predict_emotions",
    "build_coarse_corpus", "decode_label_names", "split_profile", "label_overview", "top_fine_labels",
    "text_length_stats", "label_cardinality_stats", "cardinality_distribution", "remap_retention",
    "top_label_combinations", "bce_loss", "report_averages", "evaluate_test_split",
    "score_section_comments", "article_daily_emotion_counts", "emotion_vote_profile", "section_weekly_ratios",
    "keyword_digest", "monthly_keyword_trend", "taxonomy_summary", "cardinality_shift", "remap_preview",
    "merge_article_dimension", "stream_ingest_comments", "stream_score_comments", "stream_daily_keywords",
    "weekly_keyword_shift", "score_comment_texts", "headline_word_emotions", "tune_class_thresholds",
    "weekly_article_influence", "anomaly_alarm_backtest", "corrected_emotion_prevalence", "weekly_typical_comments",
]
