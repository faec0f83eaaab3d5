"""Streaming jobs survive restarts, keep late rows and end equal to the batch jobs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from emopulse.functions.scoring import Head
from emopulse.operators import ingest, keywords, scoring, series
from emopulse.operators.enrich import enrich_comments
from emopulse.operators.scoring import Classifier
from emopulse.sources.tables import ARTICLES_RAW, COMMENTS_RAW
from emopulse.streaming import article_merge, comments

NAMES = ("Anger", "Anticipation", "Joy", "Trust", "Fear", "Surprise", "Sadness", "Disgust")
NAMES_KO = ("분노", "기대", "기쁨", "신뢰", "공포", "놀람", "슬픔", "혐오")


def head() -> Head:
    # class c fires when feature c of the vector is large
    w = tuple(tuple(20.0 if i == c else 0.0 for i in range(8)) for c in range(8))
    return Head(tuple(range(8)), w, (-10.0,) * 8)


CLF = Classifier(head(), NAMES, NAMES_KO)

ARTICLES = [
    (1, "h/article/001/1?sid=100", "국회 예산 표결", "100", "2024-01-01 09:00:00", "p"),
    (2, "h/article/001/2?sid=101", "환율 급등 예산", "101", "2024-01-02 09:00:00", "p"),
]


def export_rows(start_row: int, day: int, n: int, late_day: int | None = None):
    rows = []
    for i in range(n):
        row = start_row + i
        d = late_day if (late_day is not None and i == 0) else day
        rows.append((row, f"001/{1 + row % 2}", f"댓글 {row}", f"2024-01-{d:02d} 1{i % 10}:00:00",
                     str(row % 5), " 0 ", "100", dt.datetime(2024, 1, day, 12) + dt.timedelta(minutes=i)))
    rows.append((start_row + n, "001/1", "NA", "2024-01-05 10:00:00", "1", "0", "100", dt.datetime(2024, 1, day, 13)))
    return rows


def land(spark, folder, rows, name):
    spark.createDataFrame(rows, COMMENTS_RAW).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")


def all_rows():
    return export_rows(1, 3, 20) + export_rows(100, 10, 20) + export_rows(200, 17, 20, late_day=4)


def vectors(spark):
    data = [(r[0], [1.0 if c == r[0] % 8 or c == (r[0] // 3) % 8 else 0.0 for c in range(8)]) for r in all_rows()]
    return spark.createDataFrame(data, "comment_row long, cls_vec array<float>")


def test_ingest_stream_restarts_without_loss_or_duplicates(spark, tmp_path):
    land_dir, out = str(tmp_path / "landing"), str(tmp_path / "out")
    land(spark, land_dir, export_rows(1, 3, 20), "part=0")
    land(spark, land_dir, export_rows(100, 10, 20), "part=1")
    comments.start_ingest(spark, f"{land_dir}/*", f"{out}/table", f"{out}/ckpt", max_files_per_trigger=1).awaitTermination()
    comments.start_ingest(spark, f"{land_dir}/*", f"{out}/table", f"{out}/ckpt", max_files_per_trigger=1).awaitTermination()
    land(spark, land_dir, export_rows(200, 17, 20, late_day=4), "part=2")
    comments.start_ingest(spark, f"{land_dir}/*", f"{out}/table", f"{out}/ckpt", max_files_per_trigger=1).awaitTermination()
    got = spark.read.parquet(f"{out}/table")
    want = ingest.clean_comments(spark.createDataFrame(all_rows(), COMMENTS_RAW))
    assert sorted(got.collect()) == sorted(want.collect())


def test_keyword_and_weekly_streams_equal_batch_after_restart(spark, tmp_path):
    land_dir, out = str(tmp_path / "landing"), str(tmp_path / "out")
    arts = ingest.clean_articles(spark.createDataFrame(ARTICLES, ARTICLES_RAW))
    vecs = vectors(spark)
    land(spark, land_dir, export_rows(1, 3, 20), "part=0")
    land(spark, land_dir, export_rows(100, 10, 20), "part=1")

    def run():
        comments.start_daily_keywords(spark, f"{land_dir}/*", arts, spark.createDataFrame([("관련",)], "word string"), f"{out}/daily", f"{out}/ck1",
                                      k=2, max_files_per_trigger=1).awaitTermination()
        comments.start_weekly_counts(spark, f"{land_dir}/*", arts, vecs, CLF, f"{out}/weekly", f"{out}/ck2",
                                     max_files_per_trigger=1).awaitTermination()
        comments.start_scoring(spark, f"{land_dir}/*", vecs, CLF, f"{out}/scored", f"{out}/ck3",
                               max_files_per_trigger=1).awaitTermination()

    run()
    land(spark, land_dir, export_rows(200, 17, 20, late_day=4), "part=2")
    run()

    enriched = enrich_comments(ingest.clean_comments(spark.createDataFrame(all_rows(), COMMENTS_RAW)), arts)
    want_daily = keywords.daily_headline_keywords(enriched, spark.createDataFrame([("관련",)], "word string"), k=2)
    got_daily = comments.read_daily_keywords(spark, f"{out}/daily")
    assert sorted(got_daily.collect()) == sorted(want_daily.collect())
    assert dt.date(2024, 1, 4) in {r.comment_day for r in got_daily.collect()}

    scored = scoring.score_enriched(enriched, vecs, CLF)
    agg = series.weekly_aggregates(scored, CLF, by=["section_code"])
    want_weekly = sorted(
        (r.section_code, r.week_start, name, r.support, r[f"n_{i}"])
        for r in agg.collect() for i, name in enumerate(NAMES))
    got_weekly = sorted(tuple(r) for r in comments.read_weekly_counts(spark, f"{out}/weekly").collect())
    assert got_weekly == want_weekly

    want_scored = scoring.score_emotions(spark.createDataFrame(all_rows(), COMMENTS_RAW), vecs, CLF)
    got_scored = comments.read_scored(spark, f"{out}/scored")
    assert sorted(got_scored.collect()) == sorted(want_scored.collect())


def test_article_merge_resumes_is_idempotent_and_equals_batch(spark, tmp_path):
    rows = [
        (1, "h/article/001/1", "제목", "100", "2024-02-30 00:00:00", "p"),
        (2, "h/article/001/2", "NA", "100", "2024-01-01 00:00:00", "p"),
        (3, "h/article/001/1", "다시", "100", "2024-01-01 00:00:00", "p"),
        (4, "h/list", "목록", "101", "2024-01-01 00:00:00", "p"),
        (5, "h/article/001/2", "둘째", "100", "2024-01-01 00:00:00", "p"),
        (6, "h/list2", "목록", "101", "2024-01-01 00:00:00", "p"),
        (7, "h/article/001/3", "셋째", "102", "2024-01-01 00:00:00", None),
        (8, "h/article/001/3", "셋째", "102", "2024-01-01 00:00:00", "q"),
    ]
    raw = spark.createDataFrame(rows, ARTICLES_RAW)
    root = str(tmp_path / "articles")
    article_merge.merge_in_batches(spark, raw, root, n_batches=4, stop_after=2)
    assert article_merge.last_commit(spark, root) == 1
    merged = article_merge.merge_in_batches(spark, raw, root, n_batches=4)
    want = sorted(ingest.clean_articles(raw).collect())
    assert sorted(merged.collect()) == want
    again = article_merge.merge_batch(spark, raw.where("article_row between 3 and 4"), root, 1)
    assert sorted(again.collect()) == want
    # a batch folder written without its commit record is ignored, then overwritten on re-run
    spark.createDataFrame([rows[0]], ARTICLES_RAW).withColumn("article_id", F.lit("001/9")).select(
        "article_row", "article_id", "url", "title", "section_code", F.lit(None).cast("timestamp_ntz").alias("pub_datetime"),
        "press").write.parquet(f"{root}/parts/batch=00000009")
    assert sorted(article_merge.current_table(spark, root).collect()) == want
    out_of_order = article_merge.merge_batch(spark, raw.where("article_row <= 2"), root, 9)
    assert sorted(out_of_order.collect()) == want


def test_export_as_single_file_or_folder(spark, tmp_path):
    import shutil

    rows = export_rows(1, 3, 5)
    folder = str(tmp_path / "as_folder.parquet")
    spark.createDataFrame(rows, COMMENTS_RAW).repartition(2).write.parquet(folder)
    staging = str(tmp_path / "staging")
    spark.createDataFrame(rows, COMMENTS_RAW).coalesce(1).write.parquet(staging)
    part = next(p for p in (tmp_path / "staging").iterdir() if p.name.endswith(".parquet"))
    single_dir = tmp_path / "single"
    single_dir.mkdir()
    shutil.copy(part, single_dir / "export.parquet")
    shutil.copy(part, single_dir / "other.parquet")
    want = sorted(ingest.clean_comments(spark.createDataFrame(rows, COMMENTS_RAW)).collect())
    for i, src in enumerate([folder, str(single_dir / "export.parquet")]):
        out = str(tmp_path / f"out{i}")
        comments.start_ingest(spark, src, f"{out}/t", f"{out}/ck").awaitTermination()
        assert sorted(spark.read.parquet(f"{out}/t").collect()) == want


def test_article_merge_keeps_all_rows_when_the_export_grows(spark, tmp_path):
    rows = [(k, f"h/article/001/{k % 7}", f"제목{k}", "100", "2024-01-01 00:00:00", "p") for k in range(1, 21)]
    root = str(tmp_path / "articles")
    article_merge.merge_in_batches(spark, spark.createDataFrame(rows[:5], ARTICLES_RAW), root, n_batches=4, stop_after=2)
    merged = article_merge.merge_in_batches(spark, spark.createDataFrame(rows, ARTICLES_RAW), root, n_batches=3)
    assert sorted(merged.collect()) == sorted(ingest.clean_articles(spark.createDataFrame(rows, ARTICLES_RAW)).collect())


def test_streams_survive_a_batch_that_fails_while_it_writes(spark, tmp_path, monkeypatch):
    land_dir, out = str(tmp_path / "landing"), str(tmp_path / "out")
    arts, vecs = ingest.clean_articles(spark.createDataFrame(ARTICLES, ARTICLES_RAW)), vectors(spark)

    def run():
        comments.start_daily_keywords(spark, f"{land_dir}/*", arts, spark.createDataFrame([("관련",)], "word string"), f"{out}/daily", f"{out}/ck1", k=2).awaitTermination()
        comments.start_weekly_counts(spark, f"{land_dir}/*", arts, vecs, CLF, f"{out}/weekly", f"{out}/ck2").awaitTermination()

    land(spark, land_dir, export_rows(1, 3, 20), "part=0")
    run()
    land(spark, land_dir, export_rows(100, 10, 20), "part=1")
    land(spark, land_dir, export_rows(200, 17, 20, late_day=4), "part=2")
    write = comments.append_batch

    def half_written(batch, path, batch_id):
        write(batch.limit(1), path, batch_id)
        raise RuntimeError("stopped while writing")

    monkeypatch.setattr(comments, "append_batch", half_written)
    for start in (lambda: comments.start_daily_keywords(spark, f"{land_dir}/*", arts, spark.createDataFrame([("관련",)], "word string"), f"{out}/daily", f"{out}/ck1", k=2),
                  lambda: comments.start_weekly_counts(spark, f"{land_dir}/*", arts, vecs, CLF, f"{out}/weekly", f"{out}/ck2")):
        with pytest.raises(Exception, match="stopped while writing"):
            start().awaitTermination()
    monkeypatch.undo()
    run()

    enriched = enrich_comments(ingest.clean_comments(spark.createDataFrame(all_rows(), COMMENTS_RAW)), arts)
    want = keywords.daily_headline_keywords(enriched, spark.createDataFrame([("관련",)], "word string"), k=2)
    assert sorted(comments.read_daily_keywords(spark, f"{out}/daily").collect()) == sorted(want.collect())
    weekly = series.weekly_aggregates(scoring.score_enriched(enriched, vecs, CLF), CLF, by=["section_code"])
    want = sorted((r.section_code, r.week_start, name, r.support, r[f"n_{i}"]) for r in weekly.collect() for i, name in enumerate(NAMES))
    assert sorted(tuple(r) for r in comments.read_weekly_counts(spark, f"{out}/weekly").collect()) == want


def test_a_batch_reads_only_the_vectors_in_its_range(spark, tmp_path, capsys):
    from emopulse.streaming.comments import vectors_in_range

    spark.range(100).selectExpr("id as comment_row", "array(0f) as cls_vec").write.parquet(str(tmp_path / "vectors"))
    found = vectors_in_range(spark.read.parquet(str(tmp_path / "vectors")).repartition(3), spark.createDataFrame([(7,), (5,)], "comment_row long"))
    assert sorted(r.comment_row for r in found.collect()) == [5, 6, 7]
    found.explain()
    assert "GreaterThanOrEqual(comment_row,5), LessThanOrEqual(comment_row,7)" in capsys.readouterr().out
    assert vectors_in_range(found, spark.createDataFrame([], "comment_row long")).count() == 0
