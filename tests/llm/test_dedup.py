"""Near copies, repeated passages and benchmark leaks, against brute force on small invented rows."""

import random
from collections import Counter
from itertools import combinations

import pytest

from corpus_pipeline import keep_one_of_near_copies
from emopulse.llm.components import connected_components
from emopulse.llm.decontamination import alignment_scores, benchmark_leaks
from emopulse.llm.near_duplicates import near_duplicates, telling_pairs
from emopulse.llm.repeated_spans import remove_repeated_spans
from emopulse.llm.wordhash import split_words

SCHEMA = "doc_id long, text string, component string"


def sentences(rng, n, words=9):
    return [" ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(words)).capitalize() + "." for _ in range(n)]


def test_components_of_a_path_and_a_pair(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(20)] + [(40, 31), (5, 5)], "a long, b long")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {**{k: 0 for k in range(1, 21)}, 40: 31}


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(3)
    rows = []
    for base in range(12):
        words = [rng.choice("abcdefgh") + str(rng.randint(0, 400)) for _ in range(rng.choice([3, 12, 60]))]
        for _ in range(6):
            copy = list(words)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = "x" + str(rng.randint(0, 99))
            rows.append((len(rows), " ".join(copy), "clash"))
    rows += [(len(rows) + k, text, None) for k, text in enumerate([None, "", " \n ", "one", "ONE", "one"])]
    sets = {i: {tuple(w[k:k + 2]) for k in range(max(1, len(w) - 1))} if (w := (t or "").lower().split()) else set() for i, t, _ in rows}
    root = {i: i for i in sets}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            x, y = sorted((top(a), top(b)))
            root[y] = x
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA), shingle_words=2).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in got} == {(i, len(s), top(i), top(i) == i) for i, s in sets.items()}


def test_texts_from_one_template_are_told_apart(spark):
    # Alike enough to share buckets, but linked only where two of them share most of their own words too.
    rng = random.Random(9)
    template = " ".join(sentences(rng, 12)).split()
    rows = []
    for i in range(300):
        own = [f"own{i}x{k}" for k in range(26)] if i % 10 else [*(f"own{i - 10}x{k}" for k in range(24)), "a", "b"]
        rows.append((i, " ".join(template + own)))
    groups = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), shingle_words=1).where("not kept").collect()
    sets = [set(t.lower().split()) for _, t in rows]
    linked = {b for a, b in combinations(range(300), 2) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])}
    assert {r.doc_id for r in groups} == linked


def test_separately_edited_copies_are_not_compared_with_each_other(spark, tmp_path):
    # 120 invented copies of one text, each with edits of its own; every twelfth also repeats the edits of the copy before it.
    rng = random.Random(4)
    base, rows, edits = [f"w{k}" for k in range(200)], [], {}
    for i in range(120):
        edits = {k: f"e{i}x{k}" for k in rng.sample(range(200), 20)} if i % 12 else {**edits, 7: "again"}
        rows.append((i, " ".join(edits.get(k, word) for k, word in enumerate(base))))
    sets = [set(t.split()) for _, t in rows]
    alike = {(a, b) for a, b in combinations(range(120), 2) if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])}
    members = spark.createDataFrame([(i, i, 0, len(sets[i]), t) for i, t in rows], "member long, component long, family long, n_shingles long, text string")
    pairs = {(r.a, r.b) for r in telling_pairs(members, str(tmp_path), 1, 85).collect()}
    assert alike <= pairs and 9 <= len(alike) <= len(pairs) < 200


def test_rows_with_one_id_are_judged_by_their_texts(spark):
    long_, other = (" ".join(sentences(random.Random(seed), 8)) for seed in (1, 2))
    rows = [(5, long_), (5, other), (3, f"{long_} end"), (9, other)]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.component_id) for r in got) == [(3, 3), (5, 3), (5, 5), (9, 5)]


def test_near_duplicates_without_rows_or_ids(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
    got = near_duplicates(spark.createDataFrame([(None, "a b", "x"), (4, "a b", "x"), (4, "a b", "x"), (None, None, "x")], SCHEMA)).collect()
    assert sorted((r.doc_id or -1, r.component_id or -1, r.kept) for r in got) == [(-1, -1, True), (-1, 4, True), (4, 4, True), (4, 4, True)]


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    a, b, c = (" ".join(sentences(random.Random(seed), 6)) for seed in (11, 12, 13))
    rows = [(None, a), (5, f"{a} more"), (1, a), (1, a), (None, b), (None, b), (5, c), (7, None), (8, "")]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in rows], "doc_id long, text string, row string")
    got = keep_one_of_near_copies(spark, docs, "")
    assert got.columns == docs.columns
    assert Counter(map(tuple, got.collect())) == Counter((i, t, "kept") for i, t in [(1, a), (None, b), (5, c), (7, None), (8, "")])


def test_repeated_passage_stays_only_in_its_first_place(spark):
    rng = random.Random(5)
    passage, own = " ".join(sentences(rng, 6)), [" ".join(sentences(rng, 4)) for _ in range(3)]
    rows = [(1, f"{own[0]} {passage}"), (2, f"{passage.upper()}\n{own[1]}"), (3, f"{own[2]} {passage}"), (4, None), (5, ""), (6, "Short. Short. Short."), (7, "Short. Short. Short.")]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in rows], "doc_id long, text string, others string")
    got = {r.doc_id: r for r in remove_repeated_spans(docs).collect()}
    assert {i: r.text for i, r in got.items()} == {**dict(rows), 2: own[1], 3: own[2]}
    assert [got[i].n_removed for i in range(1, 8)] == [0, 6, 6, 0, 0, 0, 0]
    assert {r.others for r in got.values()} == {"kept"}
    assert remove_repeated_spans(docs.limit(0)).count() == 0


def test_a_passage_repeated_inside_one_text_is_cut_there(spark):
    passage = " ".join(sentences(random.Random(6), 5))
    docs = spark.createDataFrame([(1, f"{passage} {passage}"), (1, f"{passage} {passage}")], "doc_id long, text string")
    assert [r.text for r in remove_repeated_spans(docs).collect()] == [passage, passage]


@pytest.mark.parametrize("lengths", [(30, 2, 20), (20, 2, 30), (60, 3), (3, 60), (10, 10, 10), (12, 14, 1, 24, 24, 7, 30, 5, 5)])
def test_both_ends_of_a_repeated_passage_are_cut(spark, lengths):
    rng = random.Random(10)
    passage, own = " ".join(sentences(rng, 1, n)[0] for n in lengths), sentences(rng, 4)
    texts = [f"{own[0]} {passage} {own[1]}", f"{own[2]} {passage} {own[3]}", passage]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.text for r in remove_repeated_spans(docs).collect()}
    assert got == {0: texts[0], 1: f"{own[2]} {own[3]}", 2: ""}


@pytest.mark.parametrize("block_chars", [8_000_000, 100])
def test_leaks_found_when_edited_and_in_every_document(spark, block_chars):
    rng = random.Random(7)
    items = [" ".join(sentences(rng, 4)) for _ in range(5)]
    edited = items[1].split()
    for k in (4, 11, 19, 27):
        edited[k] = "changed"
    clean = [" ".join(sentences(rng, 8)) for _ in range(4)]
    docs = [(k, f"{clean[0]} {items[0]}", "s") for k in range(6)] + [(10, f"{' '.join(edited)} {clean[1]}", "s"), (11, clean[2], "s"), (12, None, "s"), (13, "", "s")]
    bench = spark.createDataFrame([*enumerate(items), (9, None), (10, "too short")], "item_id long, text string")
    got = benchmark_leaks(spark.createDataFrame(docs, "doc_id long, text string, score string"), bench, block_chars=block_chars).collect()
    assert sorted((r.doc_id, r.item_id) for r in got) == [*((k, 0) for k in range(6)), (10, 1)]
    assert all(r.score == 1 for r in got if r.item_id == 0) and all(0.5 < r.score < 1 for r in got if r.item_id == 1)
    assert benchmark_leaks(spark.createDataFrame(docs, "doc_id long, text string, score string"), bench.limit(0)).count() == 0


def test_leaks_equal_the_alignment_of_every_item_with_every_document(spark):
    """Copies with words replaced, dropped and added, made up for the test; every sixth, every third, and one after each word too."""
    rng = random.Random(9)
    items = [" ".join(sentences(rng, n)) for n in (1, 2, 4, 4)] + ["of the sea", "he said that it was the end of the day and of the week"]
    copies = [[w for k, w in enumerate(items[2].split()) for w in edit(k, w)] for edit in (
        lambda k, w: ["new" if k % 6 == 5 else w], lambda k, w: ["new" if k % 3 == 2 else w], lambda k, w: [w, "new"], lambda k, w: [w] * (k % 4 > 0))]
    for _ in range(150):
        share = rng.uniform(0.1, 0.4)
        copies.append([w for old in rng.choice(items).split() for w in (rng.choice([[], ["new"], [old, "the"]]) if rng.random() < share else [old])])
    texts = [" ".join([*sentences(rng, rng.randint(0, 9)), *copy, *sentences(rng, rng.randint(0, 9))]) for copy in copies]
    texts += [f"{t} {items[2]}" for t in texts[:3]]
    hashes = [[words.hashes[a:b] for a, b in zip(words.first, words.first[1:])] for words in (split_words(items), split_words(texts))]
    wanted = {(d, i): s for i, item in enumerate(hashes[0]) for d, s in enumerate(alignment_scores([item] * len(texts), hashes[1])) if s >= 0.5}
    got = benchmark_leaks(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"), spark.createDataFrame([*enumerate(items)], "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id): r.score for r in got} == wanted and len(got) == len(wanted)
    assert {(k, 2) for k in range(4)} <= wanted.keys()
