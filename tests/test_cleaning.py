"""Cleaning rules on small hand-built exports."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from emopulse.functions.cleaning import article_id_from_url, strict_timestamp
from emopulse.operators import enrich, ingest
from emopulse.sources.tables import ARTICLES_RAW, COMMENTS_RAW, check_schema

CRAWL = dt.datetime(2024, 1, 2, 3, 4, 5)


def articles(spark, rows):
    return spark.createDataFrame(rows, ARTICLES_RAW)


def comments(spark, rows):
    return spark.createDataFrame(rows, COMMENTS_RAW)


def test_article_id_cases(spark):
    urls = [("h/article/001/22#x?a=1",), ("h/article/1/article/2",), ("h/article/?a",), ("abc",), (None,),
            ("h/article/9?x/article/3",)]
    got = [r.a for r in spark.createDataFrame(urls, "url string").select(article_id_from_url(F.col("url")).alias("a")).collect()]
    assert got == ["001/22#x", "1", "", None, None, "9"]


def test_strict_timestamp(spark):
    texts = ["2024-01-07 23:59:59", "2024-01-07T08:00:00", "2023-02-30 00:00:00", "0000-00-00 00:00:00",
             "2023.06.14. 오후 3:07", " 2024-01-07 23:59:59", "2024-01-07 24:00:00", "-", None, "2024-01-07"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r.t for r in df.select(strict_timestamp(F.col("s")).alias("t")).collect()]
    assert got[:2] == [dt.datetime(2024, 1, 7, 23, 59, 59), dt.datetime(2024, 1, 7, 8, 0, 0)]
    assert got[2:] == [None] * 8


def test_null_tokens_only_exact_values(spark):
    rows = [(1, "NA", " NA", "null", "  ", "N/A", "x NA", CRAWL), (2, "", "nan", "None", "1", "2", "100", CRAWL)]
    out = ingest.normalize_null_tokens(comments(spark, rows)).orderBy("comment_row").collect()
    assert out[0].article_id is None and out[0].content == " NA" and out[0].comment_date is None
    assert out[0].recommend_count == "  " and out[0].unrecommend_count is None and out[0].section_code == "x NA"
    assert out[1].article_id is None and out[1].content is None and out[1].comment_date is None
    assert out[1].recommend_count == "1"


def test_first_copy_with_bad_time_shadows_later_good_copy(spark):
    # made-up article lines: a bad first copy, a null-token title, two list pages
    rows = [
        (1, "h/article/001/1?sid=100", "제목 하나", "100", "2024-02-30 00:00:00", "p"),
        (2, "m/article/001/1", "제목 둘", "100", "2024-01-08 10:00:00", "p"),
        (3, "h/article/001/2", "NA", "100", "2024-01-08 10:00:00", "p"),
        (4, "h/article/001/2", "제목 셋", "100", "2024-01-08 10:00:00", "p"),
        (5, "h/list?page=1", "목록", "100", "2024-01-08 10:00:00", "p"),
        (6, "h/list?page=2", "목록", "100", "2024-01-08 10:00:00", "p"),
    ]
    out = {r.article_row: r for r in ingest.clean_articles(articles(spark, rows)).collect()}
    assert sorted(out) == [1, 4, 5]
    assert out[1].pub_datetime is None and out[4].title == "제목 셋" and out[5].article_id is None

    cmts = comments(spark, [(10, "001/1", "좋다", "2024-01-08 11:00:00", "1", "0", "100", CRAWL),
                            (11, "001/2", "싫다", "2024-01-08 11:00:00", " 16 ", "0", "101", CRAWL)])
    enriched = enrich.enrich_comments(ingest.clean_comments(cmts), ingest.clean_articles(articles(spark, rows)))
    assert [r.comment_row for r in enriched.collect()] == [11]
    unmatched = enrich.unmatched_comments(ingest.clean_comments(cmts), ingest.clean_articles(articles(spark, rows)))
    assert [(r.comment_row, r.reason) for r in unmatched.collect()] == [(10, "bad_pub_datetime")]


def test_vote_counts_trimmed_and_strict(spark):
    ok = comments(spark, [(1, "a/1", "x", "2024-01-01 00:00:00", " 12 ", "0", "100", CRAWL)])
    assert ingest.clean_comments(ok).first().recommend_count == 12
    big = comments(spark, [(1, "a/1", "x", "2024-01-01 00:00:00", "9223372036854775807", "+3", "100", CRAWL)])
    assert ingest.clean_comments(big).first()[4:6] == (9223372036854775807, 3)
    for text in ("3.0", "1,234", "9223372036854775808", "12a"):
        bad = comments(spark, [(1, "a/1", "x", "2024-01-01 00:00:00", text, "0", "100", CRAWL)])
        with pytest.raises(Exception, match="not an integer"):
            ingest.clean_comments(bad).collect()


def test_comment_rows_with_any_null_are_dropped_and_section_removed(spark):
    rows = [(1, "a/1", "x", "2024-01-01 00:00:00", "1", "0", "NA", CRAWL),
            (2, "a/1", "x", "bad date", "1", "0", "100", CRAWL),
            (3, "a/1", "None", "2024-01-01 00:00:00", "1", "0", "100", CRAWL)]
    out = ingest.clean_comments(comments(spark, rows))
    assert "section_code" not in out.columns
    got = out.collect()
    assert [r.comment_row for r in got] == [2] and got[0].comment_date is None


def test_calendar_buckets_monday_weeks(spark):
    times = [dt.datetime(2024, 1, 7, 23, 59, 59), dt.datetime(2024, 1, 8), dt.datetime(2025, 1, 1, 12)]
    df = spark.createDataFrame([(t,) for t in times], "comment_date timestamp_ntz")
    got = enrich.calendar_buckets(df).collect()
    assert [r.comment_week for r in got] == [dt.date(2024, 1, 1), dt.date(2024, 1, 8), dt.date(2024, 12, 30)]
    assert [r.comment_month for r in got] == ["2024-01", "2024-01", "2025-01"]


def test_declared_schema_rejects_missing_or_retyped_columns(spark):
    with pytest.raises(ValueError, match="missing column press"):
        check_schema(spark.createDataFrame([], "article_row long, url string").schema, ARTICLES_RAW, "t")
    with pytest.raises(ValueError, match="article_row is string"):
        check_schema(spark.createDataFrame([], ARTICLES_RAW.simpleString().replace("article_row:bigint", "article_row:string")).schema,
                     ARTICLES_RAW, "t")
