"""Emotions from text alone, and emotions by headline word, on hand-built rows."""

import pytest

from emopulse.functions.scoring import Head
from emopulse.operators.scoring import Classifier
from emopulse.operators.word_emotions import headline_word_emotions
from emopulse.operators.word_vectors import mean_word_vectors

CLF = Classifier(Head((0, 1), ((0.0,),) * 2, (0.0,) * 2), ("Anger", "Joy"), ("분노", "기쁨"))


def test_mean_counts_each_known_occurrence(spark):
    words = spark.createDataFrame([("가나", [1.0, 0.0]), ("다", [0.0, 4.0])], "word string, vec array<float>")
    texts = {1: "가나 다 모름", 2: "다!!가나ㅋㅋ", 3: "가나 가나abc다 가나", 4: None, 5: "", 6: "모름", 7: "가나다", 8: "가나 다 모름 가나 다 모름"}
    got = {r.comment_row: r.cls_vec for r in mean_word_vectors(spark.createDataFrame(list(texts.items()), "comment_row long, content string"), words, 2).collect()}
    none, both = [0.0, 0.0], [0.5, 2.0]
    assert got == {1: both, 2: both, 3: [0.75, 1.0], 4: none, 5: none, 6: none, 7: none, 8: both}


def test_word_shares_and_lift(spark):
    rows = ([("a", "국회 예산 국회", ["분노"])] * 3 + [("a", "국회 예산 국회", ["분노", "기쁨"])] + [("b", "국회 표결", ["기쁨"])] * 2
            + [("b", "국회 표결", ["other"])] * 5 + [("c", "123", ["기쁨"])] * 2)
    scored = spark.createDataFrame(rows, "article_id string, title string, pred_labels array<string>")
    stop = spark.createDataFrame([("표결",)], "word string")
    got = {(r.word, r.emotion): r for r in headline_word_emotions(scored, CLF, stop, min_comments=4).collect()}
    assert set(got) == {(w, e) for w in ("국회", "예산") for e in CLF.names}
    assert got["국회", "Anger"].n_comments == 6 and got["국회", "Anger"].ratio == pytest.approx(100 * 3.5 / 6)
    assert got["예산", "Joy"].ratio == pytest.approx(12.5) and got["예산", "Joy"].overall_ratio == pytest.approx(100 * 4.5 / 8)
    assert got["예산", "Joy"].lift == pytest.approx(12.5 / 56.25)
    nobody = headline_word_emotions(scored.where("array_contains(pred_labels, '기쁨') and size(pred_labels) = 1"), CLF, stop, 1).collect()
    assert {r.lift for r in nobody if r.emotion == "Anger"} == {None}
