"""Tokens, counts and token files against the tokenizer libraries; packing and pieces against exact round trips."""

import os
import random

import numpy as np
import pytest

from emopulse.llm.byte_bpe import ByteBpe, Vocabulary, decode_documents, encode_documents, read_ranks, vocabulary_path
from emopulse.llm.plain_words import WordEncoder, read_settings
from emopulse.llm.simple8b import pack, unpack
from emopulse.llm.token_counts import count_tokens, read_byte_level_tokenizer
from emopulse.llm.token_files import read_token_files, write_token_files

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TEXTS = [None, "", " ", "a", "It's 're'll !'d  two\n\n lines\t", "aaaaaaaaaaaaaaa", "漢字 かな　ㅋㅋ é́", "x <|endoftext|> y<|endoftext|>",
         "Long " + "word" * 3000, "the cat the cat", "the cat the cat"]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(20 - i, t, i) for i, t in enumerate(TEXTS)], "doc_id long, text string, others long")


def test_byte_bpe_equals_the_library_on_random_text():
    import tiktoken

    ranks = read_ranks(vocabulary_path("byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(1)
    texts = ["".join(rng.choices("ab sstremdvl'' \n\t  1２!?é　漢\xa0'", k=rng.randint(0, 40))) for _ in range(3000)] + [t for t in TEXTS if t]
    ids, first = ByteBpe(ranks).encode(texts)
    for k, text in enumerate(texts):
        assert ids[first[k]:first[k + 1]].tolist() == library.encode_ordinary(text), repr(text)
        assert Vocabulary(ranks).decode(ids[first[k]:first[k + 1]]) == text.encode() if k % 500 == 0 else True


def test_documents_round_trip(docs):
    ranks = read_ranks(vocabulary_path("byte_bpe_multi_50k.tiktoken"))
    encoded = encode_documents(docs, ranks)
    assert encoded.columns == ["doc_id", "others", "ids"]
    got = {r.doc_id: bytes(r.decoded).decode() for r in decode_documents(encoded, ranks).collect()}
    assert got == {20 - i: t or "" for i, t in enumerate(TEXTS)}
    assert encode_documents(docs.limit(0), ranks).count() == 0


def test_counts_equal_the_library(docs):
    from tokenizers import Tokenizer

    path = vocabulary_path("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    got = {r.doc_id: r.n_tokens for r in count_tokens(docs, read_byte_level_tokenizer(path)).collect()}
    assert got == {20 - i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(TEXTS)}
    with pytest.raises(ValueError):
        read_byte_level_tokenizer(vocabulary_path("word_bpe_49k.json"))


def test_packed_ids_round_trip():
    rng = np.random.default_rng(2)
    sizes = np.array([0, 1, 3, 4, 5, 0, 700, 61, 1])
    for high in (1, 2, 9, 300, 32766, 32768, 2**20 - 1, 2**20, 2**32 - 1):
        ids = rng.integers(0, high, sizes.sum(), dtype=np.uint32, endpoint=True)
        first = np.concatenate(([0], np.cumsum(sizes)))
        words, first_word, escaped = pack(ids, first)
        assert (unpack(words, first_word, sizes, escaped) == ids).all()
        if high == 1:
            assert len(words) < len(ids) / 20


def test_token_files_keep_order_and_ids(spark, docs, tmp_path):
    from tokenizers import Tokenizer

    path = vocabulary_path("word_bpe_49k.json")
    library, start = Tokenizer.from_file(path), 0
    write_token_files(docs, path, str(tmp_path / "tokens"), end_id=2)
    got = {r.doc_id: r for r in read_token_files(spark, str(tmp_path / "tokens")).collect()}
    for doc_id, text in sorted((20 - i, t or "") for i, t in enumerate(TEXTS)):
        ids = library.encode(text, add_special_tokens=False).ids + [2]
        assert (got[doc_id].start, got[doc_id].token_ids) == (start, ids)
        start += len(ids)
    packed = {r.doc_id: np.frombuffer(r.token_ids, "<u4").tolist() for r in read_token_files(spark, str(tmp_path / "tokens"), as_bytes=True).collect()}
    assert packed == {k: r.token_ids for k, r in got.items()}


def test_words_equal_the_library_on_both_ways():
    from tokenizers import Tokenizer

    path = vocabulary_path("word_bpe_49k.json")
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdeSTRinß'éÉñ12½.,!#<|>&~日J̌ǅİ×÷ªº\x7f", k=rng.randint(1, 12))) for _ in range(5000)]
    words += ["a<|endoftext|>b", "<|startoftext|>", "don't", "THE", "word" * 3000]
    library = Tokenizer.from_file(path)
    ids, count = WordEncoder(read_settings(open(path, encoding="utf-8").read())).encode(words)
    ends = np.cumsum(count)
    for word, a, b in zip(words, ends - count, ends):
        assert ids[a:b].tolist() == library.encode(word, add_special_tokens=False).ids, repr(word)
