"""Headline keyword tokens and top-k rules."""

import datetime as dt

from pyspark.sql import functions as F

from emopulse.functions.text import clean_hangul, keyword_tokens
from emopulse.operators import keywords

STOP = ["속보", "관련"]


def stop_table(spark):
    return spark.createDataFrame([(w,) for w in STOP], "word string")


def test_clean_and_tokens(spark):
    df = spark.createDataFrame([("[속보] AI규제 ㅋㅋ 3대 법안!",), (None,), ("😀😀",)], "t string")
    got = df.select(clean_hangul(F.col("t")).alias("c"), keyword_tokens(F.col("t"), STOP).alias("k")).collect()
    assert got[0].c == "속보 규제 대 법안" and got[0].k == ["규제", "법안"]
    assert got[1].c is None and got[1].k == []
    assert got[2].c == "" and got[2].k == []


def enriched(spark, rows):
    return spark.createDataFrame(rows, "comment_row long, article_id string, title string, comment_day date")


def test_daily_counts_title_once_per_comment_and_ties_by_first_occurrence(spark):
    d = dt.date(2024, 1, 8)
    rows = [(1, "a", "예산 국회", d), (2, "a", "예산 국회", d), (3, "a", "예산 국회", d), (4, "b", "국회 표결", d)]
    got = [(r.rank, r.word, r.n) for r in keywords.daily_headline_keywords(enriched(spark, rows), stop_table(spark)).orderBy("rank").collect()]
    assert got == [(1, "국회", 4), (2, "예산", 3), (3, "표결", 1)]
    tie = [(1, "x", "나중 먼저", d), (2, "y", "먼저 나중", d)]
    got = [r.word for r in keywords.daily_headline_keywords(enriched(spark, tie), stop_table(spark)).orderBy("rank").collect()]
    assert got == ["나중", "먼저"]


def test_weekly_sums_truncated_daily_lists(spark):
    # on each of seven days, 20 words occur twice and one word once: the single word is 21st every day
    rows, row = [], 0
    for day in range(7):
        d = dt.date(2024, 1, 8) + dt.timedelta(days=day)
        top = " ".join(f"단어{chr(0xAC00 + i)}" for i in range(20))
        for _ in range(2):
            row += 1
            rows.append((row, f"a{day}", top, d))
        row += 1
        rows.append((row, f"b{day}", "외톨이", d))
    daily = keywords.daily_headline_keywords(enriched(spark, rows), stop_table(spark))
    assert daily.where(F.col("word") == "외톨이").count() == 0
    weekly = keywords.weekly_top_keywords(daily).collect()
    assert len(weekly) == 10 and all(r.score == 14 for r in weekly) and "외톨이" not in {r.word for r in weekly}
    assert {r.week_start for r in weekly} == {dt.date(2024, 1, 8)}


def test_digest_format(spark):
    daily = spark.createDataFrame(
        [(dt.date(2024, 1, 2), 1, "국회", 4), (dt.date(2024, 1, 2), 2, "예산", 3), (dt.date(2024, 1, 1), 1, "표결", 1),
         (dt.date(2024, 1, 3), 1, "가", 1), (dt.date(2024, 1, 4), 1, "나", 1)],
        "comment_day date, rank int, word string, n long")
    got = {r.comment_day: r.digest for r in keywords.keyword_digest(daily, 3).collect()}
    assert got == {dt.date(2024, 1, 1): "표결(1)", dt.date(2024, 1, 2): "국회(4), 예산(3)", dt.date(2024, 1, 3): "가(1)"}


def test_weekly_keyword_shift_against_previous_weeks(spark):
    w0, w1, w5 = dt.date(2024, 1, 1), dt.date(2024, 1, 8), dt.date(2024, 2, 5)
    rows = [
        (1, "a", "국회 예산", w0), (2, "a", "국회 예산", w0),          # week 0: 국회 2, 예산 2
        (3, "b", "국회 표결", w1), (4, "c", "표결 여당", w1),          # week 1: 국회 1, 표결 2, 여당 1
        (5, "d", "여당 야당", w5),                                      # week 5: only week 1 is within four weeks
    ]
    df = spark.createDataFrame(rows, "comment_row long, article_id string, title string, comment_week date")
    got = [(r.week_start, r.rank, r.word, r.n, round(r.share, 6), round(r.prev_share, 6), round(r.rise, 6))
           for r in keywords.weekly_keyword_shift(df, stop_table(spark)).orderBy("week_start", "rank").collect()]
    assert got == [
        (w1, 1, "표결", 2, 0.5, 0.0, 0.5),
        (w1, 2, "여당", 1, 0.25, 0.0, 0.25),
        (w5, 1, "야당", 1, 0.5, 0.0, 0.5),
        (w5, 2, "여당", 1, 0.5, 0.25, 0.25),
    ]
