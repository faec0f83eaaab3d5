"""Anomalies per section, and monthly word trends, on small built rows."""

import datetime as dt
from emopulse.operators.keywords import monthly_keyword_trend, monthly_word_counts


def test_monthly_trend_keeps_wordless_months_and_breaks_ties_by_word(spark):
    rows = [("2024-01", "나라 나라 사람"), ("2024-02", "사람 가방 정치"), ("2024-02", "정치 the"), ("2024-03", "!!"), ("2024-03", None)]
    enriched = spark.createDataFrame(rows, "comment_month string, content string")
    stopwords = spark.createDataFrame([("정치",)], "word string")
    got = {(r.comment_month, r.word): r.n for r in monthly_keyword_trend(monthly_word_counts(enriched, stopwords), k=2).collect()}
    assert got == {("2024-01", "나라"): 2, ("2024-01", "사람"): 1, ("2024-02", "나라"): 0, ("2024-02", "사람"): 1,
                   ("2024-03", "나라"): 0, ("2024-03", "사람"): 0}
