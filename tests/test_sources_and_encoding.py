"""CSV and per-split readers, token encoding and the built-in text embedding."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from emopulse.operators.encoding import embed_texts
from emopulse.operators.keywords import days_in_weeks
from emopulse.sources.files import scan_csv_strings, scan_labeled_splits
from emopulse.sources.tables import ARTICLES_RAW


def test_csv_strings_quoted_newline_and_null_tokens(spark, tmp_path):
    # made-up export lines
    path = tmp_path / "articles.csv"
    path.write_text(
        'article_row,url,title,section_code,pub_datetime,press\n'
        '1,h/article/001/1,"두 줄\n제목",100,2024-01-01 00:00:00,p\n'
        '2,h/article/001/2,NA,100,2024-01-01 00:00:00,\n'
        '3,h/article/001/3,"쉼표, 포함",101,2024-01-01 00:00:00,"따옴표 ""인용"""\n',
        encoding="utf-8")
    rows = scan_csv_strings(spark, str(path), ARTICLES_RAW).orderBy("article_row").collect()
    assert len(rows) == 3
    assert rows[0].title == "두 줄\n제목" and rows[0].article_row == "1"
    assert rows[1].title is None and rows[1].press is None
    assert rows[2].title == "쉼표, 포함" and rows[2].press == '따옴표 "인용"'


def test_csv_missing_column_is_rejected(spark, tmp_path):
    path = tmp_path / "bad.csv"
    path.write_text("article_row,url\n1,x\n", encoding="utf-8")
    with pytest.raises(ValueError, match="missing column title"):
        scan_csv_strings(spark, str(path), ARTICLES_RAW)


def test_split_files_become_one_corpus(spark, tmp_path):
    schema = "ID string, text string, labels array<int>"
    spark.createDataFrame([("1", "a", [1])], schema).write.parquet(str(tmp_path / "train"))
    spark.createDataFrame([("2", "b", None)], schema).write.parquet(str(tmp_path / "test"))
    df = scan_labeled_splits(spark, {"train": str(tmp_path / "train"), "test": str(tmp_path / "test")})
    assert df.columns == ["ID", "split", "text", "labels"]
    assert sorted((r.ID, r.split) for r in df.collect()) == [("1", "train"), ("2", "test")]


def test_embed_texts_shape_norm_and_repeatability(spark):
    df = spark.createDataFrame([("국회 예산 표결",), ("국회 국회",), ("",)], "t string")
    rows = embed_texts(df, "t", dim=16).collect()
    again = embed_texts(df.repartition(3), "t", dim=16).collect()
    assert sorted(map(tuple, (r.cls_vec for r in rows))) == sorted(map(tuple, (r.cls_vec for r in again)))
    for r in rows:
        assert len(r.cls_vec) == 16
        norm = math.sqrt(sum(v * v for v in r.cls_vec))
        assert norm == pytest.approx(1.0, abs=1e-6) or (r.t == "" and norm == 0.0)


def test_days_in_weeks(spark):
    daily = spark.createDataFrame([(dt.date(2024, 1, 7), 1, "가", 1), (dt.date(2024, 1, 8), 1, "나", 1)],
                                  "comment_day date, rank int, word string, n long")
    weeks = spark.createDataFrame([(dt.date(2024, 1, 8),)], "week_start date")
    assert [r.word for r in days_in_weeks(daily, weeks).collect()] == ["나"]
