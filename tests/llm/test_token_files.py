import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clinicalflow.llm.token_files import WaveletMatrix, WordEncoder, written_and_read

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
TEXTS = ["Hello, World!", "don't 'S x'll ÀÉ é ΑΣ ΑΣ. σ", None, "", " \n\t", "<|endoftext|> a<|endoftext|>B <|ENDOFTEXT|>", "a b c \x1c\x85d",
         "12 345 $$$,a.b", "日本語 text 🙂👍🏽", "́accent ́", "İI ıi ǅ", "x" * 3000,
         "the'' a.b', \u00e9t\u00e9!? <|the|>, #tag() it's. IT'S' a&& b$ \u0160\u0142o- --- ...a _b_ 'tis' the\u2019s,"]


@pytest.mark.parametrize("top", [1, 2, 300, 70_000])
def test_wavelet_matrix_answers(top):
    tokens = np.random.default_rng(top).integers(0, top, 1003).astype(np.uint32)
    built = WaveletMatrix.of(tokens)
    matrix = WaveletMatrix(built.length, [built.length - z for z in built.zeros], [p.tobytes() for p in built.planes])
    assert (matrix.tokens() == tokens).all()
    assert all(matrix[i] == tokens[i] for i in range(0, 1003, 17))
    for token in {*tokens[:20].tolist(), top + 5}:
        places = np.flatnonzero(tokens == token)
        assert matrix.count(token) == len(places) and matrix.count(token, 500) == (places < 500).sum()
        assert [matrix.find(token, n) for n in range(min(5, len(places)))] == places[:5].tolist()
        with pytest.raises(IndexError):
            matrix.find(token, len(places))


def test_wavelet_matrix_of_many_blocks():
    tokens = np.random.default_rng(1).integers(0, 49_000, 100_001).astype(np.uint16)
    matrix = WaveletMatrix.of(tokens)
    assert (matrix.tokens() == tokens).all() and all(matrix[i] == tokens[i] for i in range(0, 100_001, 999))


def test_words_encode_like_whole_texts():
    with open(PATH, encoding="utf-8") as file:
        encoder = WordEncoder(file.read())
    ids, sizes = encoder.encode_all(TEXTS, 1)
    want = [[*encoder.encode(t or ""), 1] for t in TEXTS]
    assert sizes.tolist() == [len(x) for x in want] and ids.tolist() == [i for x in want for i in x]


def test_files_hold_all_documents_in_order(spark):
    r, tokenizer = random.Random(2), Tokenizer.from_file(PATH)
    rows = [(i * 3, r.choice(TEXTS)) for i in range(300)]
    docs = spark.createDataFrame([(*x, 5) for x in rows], "doc_id long, text string, shard int")
    got = sorted(map(tuple, written_and_read(docs.orderBy(F.rand(1)), PATH, [F.col("doc_id")]).collect()))
    start, want = 0, []
    for i, text in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        want.append((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert got == want
    assert written_and_read(docs.limit(0), PATH, [F.col("doc_id")]).count() == 0


def test_a_full_word_cache_changes_nothing(monkeypatch):
    monkeypatch.setattr("clinicalflow.llm.token_files.CACHED_WORDS", 5)
    with open(PATH, encoding="utf-8") as file:
        encoder = WordEncoder(file.read())
    for text in ["a b c d e f, g.", "h i a b j", "f g, k l m n o p q", "a b c d q r s t u v w"] * 2:
        assert encoder.encode_all([text], 1)[0].tolist() == [*encoder.encode(text), 1]
