"""Hashes of words and runs: equal for equal text, different for words that polynomials modulo a power of two confuse."""

import os

import numpy as np
import pytest

from emopulse.llm.wordhash import byte_slice_hashes, slice_hashes, split_words


def alternating(doublings: int) -> tuple[str, str]:
    """The Thue-Morse word of two letters and its complement."""
    word, other = "a", "b"
    for _ in range(doublings):
        word, other = word + other, other + word
    return word, other


def test_words_and_runs_with_balanced_letters_differ():
    word, other = alternating(11)
    assert len(set(split_words([f"{word} {other}"]).hashes.tolist())) == 2
    symbols = np.frombuffer((word + other).encode(), np.uint8).astype(np.uint64)
    runs = slice_hashes(symbols, np.array([0, 2048]), np.array([2048, 4096]))
    assert runs[0] != runs[1]


def test_equal_slices_and_only_they_share_a_hash():
    rng = np.random.default_rng(1)
    joined = rng.integers(97, 99, 30_000).astype(np.uint8)
    starts = rng.integers(0, 29_000, 20_000)
    ends = starts + rng.choice([0, 1, 7, 8, 9, 16, 300, 700], 20_000)
    text = joined.tobytes()
    slices = [text[a:b] for a, b in zip(starts, ends)]
    for hashes in (byte_slice_hashes(joined, starts, ends), slice_hashes(joined.astype(np.uint64), starts, ends)):
        assert len(set(zip(slices, hashes.tolist()))) == len(set(slices)) == len(set(hashes.tolist()))


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_balanced_words_survive_encoding():
    from emopulse.llm.byte_bpe import ByteBpe, Vocabulary, read_ranks, vocabulary_path

    ranks = read_ranks(vocabulary_path("byte_bpe_multi_50k.tiktoken"))
    text = " ".join(alternating(11))
    ids, first = ByteBpe(ranks).encode([text])
    assert Vocabulary(ranks).decode(ids[first[0]:first[1]]).decode() == text
