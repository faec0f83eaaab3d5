"""Splittable CSV reading: every value survives, wherever a file is cut.  The records are made up for the test."""

import csv
import random

import pytest

from emopulse.plans.news import enrich_csv_exports
from emopulse.sources.csv_export import read_csv_export

VALUES = ["", " edge ", "a,b", 'say "hi"', '"', '""', "back\\slash", '\\"', "one\ntwo", "one\r\ntwo", "\r", "\n\n", "가나다", "NA", " \x0b\x85", "x" * 300, "tab\t"]


def write(path, names, rows, quoting=csv.QUOTE_MINIMAL, end="\r\n"):
    with open(path, "w", encoding="utf-8", newline="") as file:
        writer = csv.writer(file, quoting=quoting, lineterminator=end)
        writer.writerow(names)
        writer.writerows([row[n] for n in names] for row in rows)


@pytest.fixture(params=[50, 700, 10**8])
def small_splits(spark, request):
    spark.conf.set("spark.sql.files.maxPartitionBytes", request.param)
    spark.conf.set("spark.sql.files.openCostInBytes", 0)
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


def test_all_records_survive_any_split(spark, tmp_path, small_splits):
    rng = random.Random(4)
    rows = [{"id": str(i), "a": rng.choice(VALUES), "b": rng.choice(VALUES)} for i in range(300)]
    write(tmp_path / "1.csv", ["id", "a", "b"], rows[:200])
    write(tmp_path / "2.csv", ["b", "id", "a"], rows[200:], csv.QUOTE_ALL, "\n")
    (tmp_path / "3.csv").write_text("﻿id,extra,a,b\n")
    got = {r.id: (r.a, r.b) for r in read_csv_export(spark, str(tmp_path), ["id", "a", "b"]).collect()}
    assert got == {r["id"]: (r["a"], r["b"]) for r in rows}


def test_broken_files_are_refused(spark, tmp_path):
    (tmp_path / "open.csv").write_text('id,a\n1,"never closed\n2,b\n')
    with pytest.raises(ValueError, match="never closed"):
        read_csv_export(spark, str(tmp_path / "open.csv"))
    (tmp_path / "short.csv").write_text("id,a\n1\n")
    with pytest.raises(Exception, match="Expected 2 columns"):
        read_csv_export(spark, str(tmp_path / "short.csv")).collect()


def test_exports_become_enriched_comments(spark, tmp_path):
    articles = [{"article_row": n, "url": f"h/article/001/{i}?x", "title": t, "section_code": "100", "pub_datetime": "2024-01-01 00:00:00", "press": "p"}
                for n, i, t in ((10, 1, "later copy"), (9, 1, " first,\n\"copy\" "), (11, 2, "NA"))]
    comments = [{"comment_row": n, "article_id": a, "content": c, "comment_date": "2024-01-07 23:59:59", "recommend_count": " 3 ", "unrecommend_count": v,
                 "section_code": "100", "crawled_at": "2024-01-08T09:00:00.123456+09:00"} for n, a, c, v in ((1, "001/1", "좋\r\n아요", "0"), (2, "001/2", "x", "0"), (3, "001/1", "", "0"))]
    for name, rows in (("articles", articles), ("comments", comments)):
        write(tmp_path / f"{name}.csv", list(rows[0]), rows)
    rows = enrich_csv_exports(spark, str(tmp_path / "articles.csv"), str(tmp_path / "comments.csv")).selectExpr("*", "unix_micros(crawled_at) as micros").collect()
    assert [(r.comment_row, r.article_row, r.title, r.content, r.recommend_count, str(r.comment_week)) for r in rows] == [
        (1, 9, " first,\n\"copy\" ", "좋\r\n아요", 3, "2024-01-01")]
    assert rows[0].micros == 1704672000123456
    comments[0]["unrecommend_count"] = "3.0"
    write(tmp_path / "bad.csv", list(comments[0]), comments)
    with pytest.raises(Exception, match="not an integer"):
        enrich_csv_exports(spark, str(tmp_path / "articles.csv"), str(tmp_path / "bad.csv"))
