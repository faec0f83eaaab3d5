"""Toxicity scores: disguised words are restored, and held-out labels predicted.  The insults and texts are invented."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from emopulse.llm.queries import document_toxicity
from emopulse.llm.toxicity import LETTERS, Reader, fit_weights, letter_counts, letter_model, restore, score_toxicity

COMMON = "the weather is nice today and my sister made a good cake for all of us in the garden".split()
INSULTS = ["idiot", "moron", "loser"]
DISGUISES = {"1d1ot": "idiot", "i.d.i.o.t": "idiot", "i d i o t": "idiot", "m0r0n": "moron", "looooser": "loser", "l0$er": "loser", "mo-ron": "moron"}


@pytest.fixture(scope="module")
def prices():
    return letter_model(letter_counts(np.frombuffer((" ".join((COMMON + INSULTS) * 20) + " ").encode(), np.uint8)))


def test_letters_are_counted_within_words():
    counts = letter_counts(np.frombuffer(b" ab,  ab a\xc3\xa9 ", np.uint8)).reshape((LETTERS,) * 3)
    assert (counts[0, 0, 1], counts[0, 1, 2], counts[1, 2, 0], counts[0, 1, 27], counts[1, 27, 27]) == (3, 2, 2, 1, 1)


def test_disguises_come_off(prices):
    assert {word: restore(word, prices.tolist()) for word in DISGUISES} == DISGUISES
    assert restore("nice/garden", prices.tolist()) == "nice garden"


def test_disguised_texts_read_like_plain_ones(prices):
    reader = Reader(prices)
    for word, plain in DISGUISES.items():
        (_, a), (_, b) = (reader.features([f"the {w} is nice."]) for w in (word, plain))
        assert set(a.tolist()) == set(b.tolist()), word
    texts, _ = reader.features([None, "", "a b", "c d", "漢字 " * 9, "!!! 123"])
    assert set(texts.tolist()) == {2, 3, 4}


def test_weights_separate_texts():
    rows = [([0, 1], 1), ([1], 0), ([0], 1), ([], 0)] * 10
    weights = fit_weights(rows, 2)
    assert weights[0] + weights[-1] > 0 > weights[1] + weights[-1]


def test_scores_follow_the_text_alone(spark):
    rng = random.Random(2)
    rows = []
    for i in range(600):
        words = rng.choices(COMMON, k=20)
        if i % 5 == 0:
            words[rng.randrange(20)] = rng.choice(INSULTS if i % 2 or i < 300 else list(DISGUISES))
        rows.append((i, " ".join(words), "x", 0.5))
    odd = [(1000, None, None, 0.1), (1001, "", "x", None), (1002, " \n", "y", 0.2), (7, rows[7][1], "z", 0.3), (None, "idiot", "x", 0.4), (1003, "word " * 100_000 + "moron", "x", 0.1)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, toxic string, score double").repartition(3)
    labels = spark.createDataFrame([(i, int(i % 5 == 0), 9) for i in range(300)] + [(3, None, 9), (5, 1, 9)], "doc_id long, toxic int, text int")
    scored = score_toxicity(docs, labels, F.col("doc_id") % 4 == 2)
    assert scored.columns == ["doc_id", "held_out", "score"]
    got = sorted((r.doc_id if r.doc_id is not None else -1, r.score) for r in scored.collect())
    assert len(got) == len(rows) + len(odd)
    scores = dict(got)
    assert all((scores[i] >= 0.3) == (i % 5 == 0) for i in range(600))
    assert scores[1000] == scores[1001] == scores[1002] < 0.3 < scores[-1]
    assert scores[1003] >= 0.3 and [s for i, s in got if i == 7] == [scores[7]] * 2
    untaught = score_toxicity(docs, labels.limit(0), F.lit(False)).select("score").distinct().collect()
    assert [r.score for r in untaught] == [0.5]
    assert score_toxicity(docs.limit(0), labels, F.lit(False)).count() == 0


def test_held_out_documents(spark, data_dir):
    base = f"{data_dir}/sf0.1"
    marks = spark.read.parquet(f"{base}/labels.parquet").select("doc_id", "toxic")
    rows = document_toxicity(spark, base).where("held_out").join(marks, "doc_id").where("toxic is not null").collect()
    hits = sum(r.predicted == r.toxic == 1 for r in rows)
    assert hits >= 0.85 * sum(r.toxic for r in rows) and hits >= 0.95 * sum(r.predicted for r in rows)
