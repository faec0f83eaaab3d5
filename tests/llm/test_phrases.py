"""Collocations against a count of every phrase in plain Python."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from emopulse.llm import phrases
from emopulse.llm.phrases import collocations, pack_planes, unpack_planes

COLUMNS = "lang string, text string, phrase int, word string"


def expected(rows, min_count, longest, top):
    """Ranked phrases by counting them all; ``rows`` are ``(lang, text)``."""
    counts, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(found)
            for n in range(1, longest + 1):
                counts[lang].update(tuple(found[i:i + n]) for i in range(len(found) - n + 1))
    out = []
    for lang, count in counts.items():
        often = {p: a for p, a in count.items() if len(p) > 1 and a >= min_count}
        ranked = []
        for p, a in often.items():
            if any(len(q) > len(p) and 100 * b >= 50 * a and any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1)) for q, b in often.items()):
                continue
            score, k = min((1000000 * a * a // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, words[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(ranked)[:top])]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    vocabulary = ["a", "B", "cc", "dé", "é", "the", "of", "漢字", "x" * 300, "y\x00z"]
    texts = ["".join(rng.choice(vocabulary) + rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r\n"]) for _ in range(rng.randint(0, 60))) for _ in range(150)]
    odd = [(None, "a b"), ("en", None), ("en", ""), ("en", " \t\n.,"), ("xx", "a b. a b")] + [(None, "stop here Now")] * 12 + [("en", "long tail " * 3000)]
    return [(rng.choice(["en", "de", None]), t) for t in texts] + odd


def check(spark, rows, **options):
    docs = spark.createDataFrame([(*r, 1, "w") for r in rows], COLUMNS).repartition(3)
    got = sorted(tuple(r) for r in collocations(docs, **options).collect())
    assert got == expected(rows, options.get("min_count", 10), options.get("longest", 3), options.get("top", 2000))
    return got


def test_equals_counting_every_phrase(spark, rows):
    assert len(check(spark, rows)) > 50


def test_longer_phrases_and_short_lists(spark, rows):
    check(spark, rows, longest=4, min_count=5, top=20)


def test_unlike_phrases_with_one_fingerprint_and_many_buckets(spark, rows, monkeypatch):
    # Fingerprints of a few bits, which every phrase shares with others, dealt out one bit at a time.
    monkeypatch.setattr(phrases, "SPARE_BITS", -8)
    monkeypatch.setattr(phrases, "BITS_AT_ONCE", 1)
    monkeypatch.setattr(phrases, "BUCKET_ENTRIES", 5_000)
    monkeypatch.setattr(phrases, "BLOCK_BYTES", 2_000)
    check(spark, rows)


def test_no_rows(spark):
    assert check(spark, []) == []


def test_large_counts_stay_exact(spark):
    a, left, right = 3_000_000_019, 3_000_000_037, 9_000_000_000_001
    score = spark.sql(f"select (cast({a} as decimal(16, 0)) * cast({a} as decimal(16, 0)) * 1000000BD) div (cast({left} as decimal(16, 0)) * cast({right} as decimal(16, 0)))").first()[0]
    assert score == 1000000 * a * a // (left * right)


def test_planes_round_trip():
    columns = np.array([[0, 1, 2**63], [5, 6, 7]], np.uint64)
    assert (unpack_planes(pack_planes(*columns), 2) == columns).all()
