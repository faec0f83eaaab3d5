"""Quality rules, url rules, shards and language-model scores on small invented rows."""

import math
import random
from pathlib import Path

import numpy as np
from pyspark.sql import functions as F

from emopulse.llm.pitman_yor import score_documents, seat
from emopulse.llm.quality import quality_verdicts
from emopulse.llm.shards import balanced_parts, shard_documents
from emopulse.llm.url_rules import judge_urls
from emopulse.runtime import checkpoint_root


def test_repeated_windows_and_lines(spark):
    window = "one two three four five"
    rows = [(1, f"{window} six {window} seven", 10, 0), (2, " ".join(["a"] * 9), 9, 0), (3, None, 0, 0), (4, "", 0, 0), (5, "x y\nx y\n\n \nx y", 0, 2), (6, f"{window} x", 0, 0), (7, window, 0, 0)]
    docs = spark.createDataFrame([(i, t, "clash") for i, t, _, _ in rows], "doc_id long, text string, quality string")
    got = {r.doc_id: r.quality for r in quality_verdicts(docs).collect()}
    assert {i: (q.n_repeat_words, q.n_dup_lines) for i, q in got.items()} == {i: (r, d) for i, _, r, d in rows}
    assert got[1].base_failed and got[3].base_failed and got[3].n_words == 0


def test_thresholds_decide(spark):
    good = "the people of this town have gone to the sea and they will be back in the evening"
    docs = spark.createDataFrame([(1, good), (2, good.replace(" ", "### ")), (3, "qwxz bvnm plkj hgfd " + " ".join(f"zxqw{k}" for k in range(60)))], "doc_id long, text string")
    got = {r.doc_id: r.quality for r in quality_verdicts(docs).collect()}
    assert [got[k].broken for k in (1, 2, 3)] == [[], ["symbol_ratio"], ["stop_word_ratio"]]
    assert [got[k].kept for k in (1, 2, 3)] == [True, False, False]


def test_longest_url_rule_wins(spark):
    rules = spark.createDataFrame([("org", "/", "allow"), ("a.org", "/x/", "block"), ("a.org", "/x/y", "allow"), ("a.org", "/x/y", "block"), (None, "/", "block")], "host string, path string, verdict string")
    cases = {"http://a.org/x/z": "a.org/x/", "https://www.A.org/x/yes?q#f": "a.org/x/y", "http://ba.org/x/y": "org/", "http://a.org": None, "a.org/x/": None, None: None, "http://a.net/": None,
             "http://a.org/x": "org/", "http://": None, "http://org/?x": "org/"}
    pages = spark.createDataFrame([(k, url, "clash") for k, url in enumerate(cases)] + [(0, "http://a.org/x/z", "clash")], "page_id long, url string, rule string")
    got = judge_urls(pages, rules, salts=3).collect()
    assert len(got) == len(cases) + 1
    assert {r.url: r.rule for r in got} == cases
    assert {r.verdict for r in got if r.rule in ("a.org/x/", "a.org/x/y")} == {"block"}
    assert judge_urls(pages, rules.limit(0), default="block").where("verdict = 'block'").count() == len(got)


def test_differencing_balances_and_shards_keep_equal_texts(spark):
    rng = random.Random(4)
    sizes = [rng.randint(1, 1000) for _ in range(500)]
    sums = np.bincount(balanced_parts(sizes, 7), sizes, 7)
    assert sums.max() - sums.min() <= 2
    assert balanced_parts([], 3) == [] and sorted(balanced_parts([5, 5, 5], 3)) == [0, 1, 2]
    texts = [None, "", "é"] + ["x" * (n % 90) for n in sizes]
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string")
    got = shard_documents(docs, 4).collect()
    assert len(got) == len(texts) and {r.doc_id: r.size for r in got}[2] == 10
    for shard in range(4):
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert len({(r.text_crc32, r.shard) for r in got}) == len({r.text_crc32 for r in got})
    assert shard_documents(docs.limit(0), 4).count() == 0


def test_tables_follow_the_seating_law():
    """The mean number of tables without discount is the sum of the chances of opening one."""
    customers = np.full(4000, 200)
    tables = seat(customers, np.full(4000, 3.0), 0.0, np.random.default_rng(1))
    assert abs(tables.mean() - sum(3 / (k + 3) for k in range(200))) < 0.5
    assert (seat(np.array([0, 1]), np.ones(2), 0.5, np.random.default_rng(1)) == [0, 1]).all()


def test_model_learns_word_order_and_handles_odd_rows(spark):
    rng, rows = random.Random(8), []
    follows = {"of": ["cats", "dogs"], "to": ["go", "run"], "cats": ["to", "of"], "dogs": ["to"], "go": ["of"], "run": ["of"]}
    for k in range(300):
        words = [rng.choice(list(follows))]
        while len(words) < 30:
            words.append(rng.choice(follows[words[-1]]))
        rows.append((k, " ".join(words), 1.0))
    rows += [(300, None, 1.0), (310, "", 1.0), (None, "never seen", 1.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double")
    got = score_documents(docs, F.col("doc_id") % 10 == 0).collect()
    held = [r for r in got if r.held_out and r.n_tokens > 1]
    assert sum(r.score for r in held) > 0.8 * sum(r.base_score for r in held)
    assert {r.n_tokens for r in got if r.doc_id in (300, 310)} == {1} and all(math.isfinite(r.score) and r.score < 0 for r in got)
    assert len({r.train_tokens for r in got}) == 1 and len(got) == len(rows)
    assert score_documents(docs.limit(0), F.lit(False)).count() == 0


def test_each_previous_word_has_its_own_followers(spark):
    """Previous words that end alike are told apart: what follows one is unlikely after the other."""
    rows = [(k, "walking home" if k % 2 else "talking loud") for k in range(1, 400)] + [(400, "walking home"), (410, "walking loud")]
    got = {r.doc_id: r for r in score_documents(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") >= 400).collect()}
    assert got[400].score > got[410].score + 1
    assert abs(got[400].base_score - got[410].base_score) < 0.01


def test_tables_of_the_model_stay_small(spark):
    """All tables that a run leaves take less than twice the texts (made-up words, some of them frequent)."""
    rng = np.random.default_rng(5)
    rows = [(k, " ".join(f"w{n}" for n in rng.zipf(1.3, 300) % 100_000)) for k in range(6000)]
    folder = Path(checkpoint_root(spark).removeprefix("file:"), "emopulse/language-model")
    before = set(folder.glob("*"))
    assert score_documents(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") % 10 == 0).count() == len(rows)
    [run] = set(folder.glob("*")) - before
    assert sum(path.stat().st_size for path in run.rglob("*.parquet")) < 2 * sum(len(text) for _, text in rows)


def test_languages_without_stop_words_are_not_judged_by_them(spark):
    korean = "오늘 아침 국회에서 새로운 예산안이 통과되었고 여야 의원들은 각자 다른 평가를 내놓으며 앞으로의 일정을 논의하기로 했다 " \
             "시민들은 이번 결정이 물가와 일자리에 어떤 영향을 줄지 지켜보고 있으며 전문가들은 내년 상반기에 효과가 나타날 것으로 본다"
    russian = "Сегодня утром парламент принял новый бюджет, и депутаты разных партий по-разному оценили это решение. " \
              "Жители города ждут, как изменятся цены и зарплаты, а эксперты говорят, что первые результаты появятся только через год после начала реформы."
    junk = " ".join(f"zq{i}x" for i in range(60))
    rows = [("ko", korean), ("RU", russian), ("ko", "가 " * 80), ("en", junk), (None, junk)]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, lang string, text string")
    assert [r.quality.kept for r in quality_verdicts(docs).orderBy("doc_id").collect()] == [True, True, False, False, False]
    assert not quality_verdicts(docs.drop("lang")).where("doc_id = 3").first().quality.kept
