"""Jobs without reference SQL, checked against their laws and brute-force exact versions."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from emopulse.operators import keywords
from emopulse.plans import corpus, news


@pytest.fixture(scope="module")
def enriched(spark, sf001):
    return news.enriched_comments(spark, sf001).cache()


def test_distinct_article_estimates_within_five_percent(spark, sf001, enriched):
    est = {(r.section_code, r.comment_month): r.n_articles_est
           for r in news.approx_distinct_articles_per_section(spark, sf001).collect()}
    exact = {(r.section_code, r.comment_month): r.n for r in
             enriched.groupBy("section_code", "comment_month").agg(F.count_distinct("article_id").alias("n")).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_length_quantiles_are_observed_lengths_within_rank_error(spark, sf001):
    lengths = np.sort(np.array([r.n for r in news.cleaned_comments(spark, sf001)
                                .select(F.length("content").alias("n")).collect()]))
    n = len(lengths)
    for r in news.approx_comment_length_quantiles(spark, sf001).collect():
        assert r.length in set(lengths.tolist())
        lo = np.searchsorted(lengths, r.length, side="left") + 1
        hi = np.searchsorted(lengths, r.length, side="right")
        target = r.q * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_top_headline_words_error_bounds(spark, sf001, enriched):
    stop = keywords.stopword_list(news.stopwords(spark, sf001))
    words = enriched.select(F.explode(keywords.keyword_tokens(F.col("title"), stop)).alias("w"))
    exact = {r.w: r.n for r in words.groupBy("w").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(exact.values())
    got = {r.word: r.n_est for r in news.approx_top_keywords(spark, sf001).collect()}
    assert len(got) <= 100
    assert all(abs(got[w] - exact[w]) <= 0.001 * total for w in got)
    hundredth = sorted(exact.values(), reverse=True)[min(99, len(exact) - 1)]
    assert {w for w, n in exact.items() if n > hundredth + 0.002 * total} <= set(got)


def check_forest(rows, n_features_key):
    scores = np.array([r.score for r in rows])
    n = len(rows)
    assert np.all((scores > 0) & (scores <= 1))
    if n >= 2:
        cut = np.quantile(scores, 0.9)
        assert [r.is_anomaly for r in rows] == list(scores > cut)
        if len(set(scores.tolist())) == n:
            assert sum(r.is_anomaly for r in rows) == n - 1 - math.floor(0.9 * (n - 1))


def test_forest_jobs_follow_the_flag_rule(spark, sf001):
    single = news.disgust_iforest_anomalies(spark, sf001).orderBy("week_start").collect()
    check_forest(single, 1)
    ratios = {r.week_start: r.ratio for r in news.disgust_zscore_anomalies(spark, sf001).collect()}
    assert {r.week_start: r.ratio for r in single} == ratios
    multi = news.multi_emotion_iforest(spark, sf001).orderBy("week_start").collect()
    check_forest(multi, 2)


def test_annotated_series_lines_up_both_detectors(spark, sf001):
    ann = {r.week_start: r for r in news.annotated_disgust_series(spark, sf001).collect()}
    z = {r.week_start: r.is_anomaly for r in news.disgust_zscore_anomalies(spark, sf001).collect()}
    assert ann.keys() == z.keys() and all(ann[w].z_anomaly == z[w] for w in z)
    assert all(isinstance(r.if_anomaly, bool) for r in ann.values())


def test_training_batches_laws(spark, sf001):
    train_ids = {r.ID for r in corpus.coarse_corpus(spark, sf001).where("split = 'train'").select("ID").collect()}
    rows = corpus.assign_training_batches(spark, sf001).collect()
    for epoch in (1, 2, 3):
        mine = [r for r in rows if r.epoch == epoch]
        assert sorted(r.ID for r in mine) == sorted(train_ids)
        sizes = np.bincount([r.batch for r in mine])
        assert np.all(sizes[:-1] == 16) and 1 <= sizes[-1] <= 16


def test_training_history_laws(spark, sf001):
    hist = corpus.train_coarse_emotion_head(spark, sf001).orderBy("epoch").collect()
    assert [h.epoch for h in hist] == [1, 2, 3]
    assert sum(h.is_best for h in hist) == 1
    best = next(h for h in hist if h.is_best)
    assert best.val_loss == min(h.val_loss for h in hist) and best.val_loss < 0.6931
    assert all(h.train_loss > 0 and h.val_loss > 0 and 0 <= h.val_micro_f1 <= 1 for h in hist)


def test_report_agrees_with_its_components(spark, sf001):
    report = {r.week_start: r for r in news.anomaly_week_report(spark, sf001).collect()}
    ann = {r.week_start: r for r in news.annotated_disgust_series(spark, sf001).collect()}
    flagged = {w for w, r in ann.items() if r.z_anomaly or r.if_anomaly}
    assert set(report) == flagged
    weekly = {}
    for r in news.weekly_top_keywords(spark, sf001).orderBy("week_start", "rank").collect():
        weekly.setdefault(r.week_start, []).append(r.word)
    for w, r in report.items():
        assert r.ratio == f"{ann[w].ratio:.1f}%"
        assert r.z_anomaly == ("✔" if ann[w].z_anomaly else "")
        assert r.if_anomaly == ("✔" if ann[w].if_anomaly else "")
        assert r.top_keywords == ", ".join(weekly.get(w, []))
