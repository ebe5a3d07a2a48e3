"""Token files and SentencePiece ids against the libraries that define them."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest

from lodestar.llm import token_files
from lodestar.llm.piece_encoding import PieceEncoder, decode_pieces, encode_pieces
from lodestar.llm.workers import tokenizer_file
from tests.llm.texts import ODD_TEXTS, prose


def random_texts(n: int) -> list[str]:
    pick = random.Random(17)
    pieces = [" ", " ", "  ", "\n", "the", "un", "believ", "able", "ing", "'s", "'", "ß", "É", "½", "7", "2024", "_", "-", ".", "...", "▁", "東", "🙂", "​", "é", "\t", "\x1c", "\x85", "<s>", "x"]
    return ["".join(pick.choice(pieces) for _ in range(pick.randint(1, 25))) for _ in range(n)]


def test_pieces_equal_the_library():
    import sentencepiece

    file = tokenizer_file("piece_bpe_32k.model")
    encoder, library = PieceEncoder(file), sentencepiece.SentencePieceProcessor(model_file=file)
    for text in [*(t or "" for t in ODD_TEXTS), *random_texts(5000), *map(prose, range(20))]:
        assert np.frombuffer(encoder.encode(text), np.int32).tolist() == library.encode(text), text


def test_piece_columns_round_trip(spark):
    file = tokenizer_file("piece_bpe_32k.model")
    docs = spark.createDataFrame([(k, t) for k, t in enumerate([*ODD_TEXTS[:6], prose(3)])], "doc_id long, text string")
    for row in docs.select("text", decode_pieces(encode_pieces("text", file), file).alias("back")).collect():
        assert row["back"] == (row["text"] or "")


@pytest.mark.parametrize("values", [[], [0], [5], [0, 0, 0, 1], list(range(1, 5000, 7)), [3, 3, 10**9, 10**12]])
def test_boundaries_round_trip(values):
    coded = token_files.EliasFano.of(np.array(values, np.int64))
    stored = token_files.EliasFano(coded.low_bits, coded.lows.tobytes(), coded.highs.tobytes())
    assert stored.values().tolist() == values
    assert [stored.select(k) for k in range(len(values))] == values


def test_boundaries_take_little_space():
    ends = np.cumsum(np.random.default_rng(1).integers(1, 1000, 10_000))
    coded = token_files.EliasFano.of(ends)
    assert 8 * (len(coded.lows) + len(coded.highs)) <= len(ends) * (2 + np.ceil(np.log2(ends[-1] / len(ends))))


def test_token_files_equal_the_library(spark, tmp_path, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_files, "BLOCK_IDS", 500)
    file = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(file)
    texts = [*ODD_TEXTS, *random_texts(800), *map(prose, range(10)), "a<|endoftext|>b", "<|endoftext|>"]
    ids = random.Random(4).sample(range(10_000), len(texts))
    path = os.path.join(tmp_path, "tokens")
    token_files.write_token_files(spark.createDataFrame([(k, t, "x") for k, t in zip(ids, texts)], "doc_id long, text string, shard string"), path, file)
    found = {r["doc_id"]: (r["start"], bytes(r["ids"])) for r in token_files.read_token_files(spark, path).collect()}
    start = 0
    for doc_id, text in sorted(zip(ids, texts)):
        expected = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert found[doc_id][0] == start and zlib.crc32(found[doc_id][1]) == zlib.crc32(expected.tobytes()), text
        start += len(expected)


def test_rows_that_share_an_id_stay_side_by_side(spark, tmp_path):
    rows = [(7, f"text {k % 50}") for k in range(400)] + [(None, "x"), (None, None), (3, "y")]
    path = os.path.join(tmp_path, "tokens")
    token_files.write_token_files(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), path, tokenizer_file("byte_bpe_50k.json"))
    found = token_files.read_token_files(spark, path).orderBy("start").collect()
    assert [r["doc_id"] for r in found] == [None, None, 3] + [7] * 400
    ends = [r["start"] + len(r["ids"]) // 4 for r in found]
    assert [r["start"] for r in found[1:]] == ends[:-1]


def test_token_files_of_an_empty_table(spark, tmp_path):
    path = os.path.join(tmp_path, "tokens")
    token_files.write_token_files(spark.createDataFrame([], "doc_id long, text string"), path, tokenizer_file("byte_bpe_50k.json"))
    assert token_files.read_token_files(spark, path).count() == 0
