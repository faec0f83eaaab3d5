"""Jobs that question the weekly report, on hand-built comments: late alarms, single articles, error rates, typical texts, nouns."""

import datetime as dt

import pytest

from emopulse.functions.scoring import Head
from emopulse.operators.backtest import arrivals, replay_alarms
from emopulse.operators.influence import article_sums, weekly_article_influence
from emopulse.operators.nouns import noun_monthly_trend, noun_of_words
from emopulse.operators.prevalence import corrected_prevalence, error_rates
from emopulse.operators.scoring import Classifier
from emopulse.operators.typical import weekly_typical_comments

CLF = Classifier(Head((0, 1), ((0.0, 0.0),) * 2, (0.0,) * 2), ("Anger", "Joy"), ("분노", "기쁨"))
MONDAY = dt.date(2024, 1, 1)


def week(i):
    return MONDAY + dt.timedelta(weeks=i)


def test_one_article_makes_an_unusual_week(spark):
    rows = [("100", week(i), "a", ["기쁨"]) for i in range(8) for _ in range(4)]
    rows += [("100", week(7), "b", ["분노"])] * 12 + [("100", week(7), "c", ["기쁨"]), ("100", week(7), "d", ["other"])]
    rows += [("101", week(0), "z", ["분노", "기쁨"])] * 4
    scored = spark.createDataFrame(rows, "section_code string, comment_week date, article_id string, pred_labels array<string>")
    got = {(r.section_code, r.week_start, r.emotion): r for r in weekly_article_influence(article_sums(scored, CLF), CLF, 4).collect()}
    assert len(got) == 18
    top = got["100", week(7), "Anger"]
    assert (top.article_id, top.n_comments, top.is_anomaly, top.ratio_without, top.anomaly_without) == ("b", 12, True, 0.0, False)
    alone = got["101", week(0), "Joy"]
    assert (alone.article_id, alone.n_comments, alone.ratio_without, alone.anomaly_without) == ("z", 4, None, False)
    assert sum(r.is_anomaly for r in got.values()) == 2


def test_equal_changes_go_to_the_smallest_id(spark):
    rows = [("100", MONDAY, a, ["분노"]) for a in "cab"]
    scored = spark.createDataFrame(rows, "section_code string, comment_week date, article_id string, pred_labels array<string>")
    assert {r.article_id for r in weekly_article_influence(article_sums(scored, CLF), CLF, 1).collect()} == {"a"}


def replay(spark, rows):
    scored = spark.createDataFrame(rows, "section_code string, comment_week date, crawled_at timestamp, pred_labels array<string>")
    arrived = arrivals(scored, CLF)
    last = max(r.report for r in arrived.collect())
    return {r.week_start: r for r in replay_alarms(arrived, last, CLF, 4).where("emotion = 'Anger'").collect()}


def test_late_comments_raise_and_withdraw_alarms(spark):
    def crawled(i):
        return dt.datetime.combine(week(i), dt.time(12))

    rows = [("100", week(i), crawled(i), ["기쁨"]) for i in range(9) for _ in range(4)]
    angry = ("100", week(8), crawled(8), ["분노"])
    in_time = replay(spark, rows + [angry] * 4)[week(8)]
    assert in_time.first_alarm and in_time.final_alarm and in_time.alarm_at == week(9) and in_time.first_ratio == 50.0
    late = replay(spark, rows + [(*angry[:2], crawled(10), angry[3])] * 4)[week(8)]
    assert (late.first_ratio, late.first_alarm, late.alarm_at, late.final_alarm) == (0.0, False, week(11), True)
    # The same anger in every earlier week, crawled later, makes the week an ordinary one.
    calm = [("100", week(i), crawled(12), ["분노"]) for i in range(8) for _ in range(4)]
    withdrawn = replay(spark, rows + [angry] * 4 + calm)[week(8)]
    assert withdrawn.first_alarm and withdrawn.alarm_at == week(9) and not withdrawn.final_alarm
    # Crawled at midnight on a Monday is too late for that day's report.
    midnight = replay(spark, [("100", week(0), dt.datetime.combine(week(1), dt.time()), ["분노"])] * 4)[week(0)]
    assert midnight.first_ratio is None and midnight.final_ratio == 100.0


def test_prevalence_undoes_known_errors(spark):
    sums = spark.createDataFrame([(10, 4, 1, 1, 0, 0, 0)], "n_rows long, tp_0 long, fp_0 long, fn_0 long, tp_1 long, fp_1 long, fn_1 long")
    rates = error_rates(sums, CLF)
    assert [(r.hit_rate, r.false_rate) for r in rates.collect()] == [(0.8, 0.2), (None, 0.0)]
    scored = spark.createDataFrame([("100", MONDAY, ["분노"])] * 5 + [("100", MONDAY, ["other"])] * 5, "section_code string, comment_week date, pred_labels array<string>")
    got = {r.emotion: r for r in corrected_prevalence(scored, rates, CLF).collect()}
    assert got["Anger"].prevalence == pytest.approx(0.5) and got["Anger"].n_comments == 10 and got["Joy"].prevalence is None
    exact = spark.createDataFrame([("Anger", 1.0, 0.0), ("Joy", 0.5, 0.5)], "emotion string, hit_rate double, false_rate double")
    assert {r.emotion: r.prevalence for r in corrected_prevalence(scored.limit(7), exact, CLF).collect()}["Joy"] is None


def test_typical_texts_are_distinct_and_near_the_mean(spark):
    rows = [(1, "좋다", [1.0, 0.0]), (2, " 좋다　", [1.0, 0.1]), (3, "나쁘다", [0.0, 1.0]), (4, "그저", [0.0, 0.0]), (5, "또", [1.0, 0.1])]
    scored = spark.createDataFrame([("100", MONDAY, *r, ["기쁨"]) for r in rows] + [("101", MONDAY, 9, "혼자", [1.0, 1.0], ["기쁨"])],
                                   "section_code string, comment_week date, comment_row long, content string, cls_vec array<float>, pred_labels array<string>")
    got = sorted(weekly_typical_comments(scored, CLF, 4, 2).collect(), key=lambda r: r["rank"])
    assert [(r["rank"], r.comment_row, r.content) for r in got] == [(1, 2, " 좋다　"), (2, 5, "또"), (3, 3, "나쁘다"), (4, 4, "그저")]
    assert got[3].similarity == 0.0 and {r.emotion for r in got} == {"Joy"}


def test_particle_forms_count_as_one_noun(spark):
    forms = ["국회", "국회는", "국회가", "국회에서", "나라", "나라의", "나라에", "이", "학교도"]
    nouns = {r.word: r.noun for r in noun_of_words(spark.createDataFrame([(w,) for w in forms], "word string")).collect()}
    assert nouns == {**dict.fromkeys(forms[:4], "국회"), **dict.fromkeys(forms[4:7], "나라")}
    counts = spark.createDataFrame([("2024-01", w, 1, None) for w in forms] + [("2024-02", "국회는", None, 5)], "month string, word string, n_headlines long, n_comments long")
    trend = noun_monthly_trend(counts, spark.createDataFrame([("나라",)], "word string")).collect()
    assert {tuple(r) for r in trend} == {("2024-01", "국회", 4, 0), ("2024-02", "국회", 0, 5)}
