"""BPE codes against another implementation of the same vocabulary."""

from __future__ import annotations

import os
import random
import sys

import numpy as np
import pytest

pytest.importorskip("ngramkb.llm")
tiktoken = pytest.importorskip("tiktoken")

from ngramkb.llm import byte_pairs


@pytest.fixture(scope="module")
def ranks() -> dict[bytes, int]:
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR names no folder of vocabularies")
    return byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def other(ranks):
    return tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT, mergeable_ranks=ranks, special_tokens={})


def codes(encoder, text: str) -> list[int]:
    return np.frombuffer(encoder(text), "<u4").tolist()


def test_codes_equal_those_of_the_other_implementation(ranks, other):
    encoder, rng = byte_pairs.Encoder(byte_pairs.Codes(ranks)), random.Random(1)
    texts = ["", " ", "a", "  two  spaces\n\n\t x ", "<|endoftext|> it's DON'T 1234 ...!!", "é é אב 中文 \U0001f600",
             "x" * 5000, "ab" * 3000 + " " * 300 + "9" * 999, "\x00\x1c\x1d \x1f\x85\xa0 ​ y"]
    texts += ["".join(rng.choice("abcdefgh eE'st.,12\né中") for _ in range(rng.randrange(400))) for _ in range(300)]
    for text in texts:
        assert codes(encoder, text) == other.encode_ordinary(text)


def test_every_character_is_cut_alike(ranks, other):
    encoder = byte_pairs.Encoder(byte_pairs.Codes(ranks))
    characters = [chr(c) for c in range(0x3100) if not 0xD800 <= c < 0xE000]
    different = [c for c in characters if codes(encoder, f"a {c}b {c} {c}") != other.encode_ordinary(f"a {c}b {c} {c}")]
    assert different == []


def test_long_texts_are_cut_where_no_piece_spans():
    rng = random.Random(2)
    text = "".join(rng.choice("ab1. \n") for _ in range(5000))
    parts = list(byte_pairs.stretches(text, 50))
    split = byte_pairs.regex.compile(byte_pairs.SPLIT).findall
    assert len(parts) > 50 and "".join(parts) == text and [p for part in parts for p in split(part)] == split(text)


def test_tables_round_trip(spark, ranks):
    rows = [(1, "Some words, some more words.", "x"), (2, None, "x"), (3, "", None), (1, "א again", "y"), (None, "no id", "z")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, codes string")
    found = byte_pairs.decode(byte_pairs.encode(docs, ranks), ranks).collect()
    assert sorted((str(r.doc_id), r.decoded.decode()) for r in found) == sorted((str(i), t or "") for i, t, _ in rows)
    assert {len(r.codes) for r in found if r.doc_id in (2, 3)} == {0}
    assert byte_pairs.encode(docs.limit(0), ranks).count() == 0
