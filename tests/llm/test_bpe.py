import random

import numpy as np
import pytest

from affil.llm import bpe
from affil.llm.bpe import Encoder, tokenizer_file

PARTS = ["the", "The", " ", "  ", "\n", "\t", "\r\n", "don't", "we'LL", "'s", "''re", "é", "Ñandú", "ß", "µ", "º",
         "12", "3½", "²", "!", "?!", "...", "\xa0", "\x85", "\x1c", "\x1f", "\x00", "×", "÷", "_", "a_b", "日本", "Σας",
         "é", "İ", "😀", "<|endoftext|>", "<|", "|>", "<|startoftext|>", " ", "\xad", "É"]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_equal_the_library(name):
    fast = Encoder(tokenizer_file(name))
    rng = random.Random(3)
    texts = ["", *PARTS, *map(chr, range(256)), *(f"a{chr(i)}b {chr(i)} {chr(i)}" for i in range(256))]
    texts += ["".join(rng.choice(PARTS[:rng.choice([31, 43])]) for _ in range(rng.randint(1, 40))) for _ in range(4000)]
    for text in texts:
        want = fast.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(fast.ids(text), "<u4").tolist() == want, repr(text)


def test_null_has_no_ids():
    assert Encoder(tokenizer_file("byte_bpe_50k.json")).ids(None) == b""


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_texts_of_any_script_have_pre_tokens(name):
    coder = Encoder(tokenizer_file(name))
    for text in ("“Don’t” — said 12 times…", "Привет, мир! 世界 2024", "naïve İé́ 😀 Σας"):
        pieces = coder.pre_tokens(text)
        assert len(pieces) > 3
        assert sum(map(coder.count, pieces)) == len(coder.tokenizer.encode(text, add_special_tokens=False).ids)


def test_a_full_memory_of_pieces_keeps_ids_right(monkeypatch):
    monkeypatch.setattr(bpe, "KNOWN_PIECES", 50)
    coder, rng = Encoder(tokenizer_file("byte_bpe_50k.json")), random.Random(4)
    for alphabet in ("abcdefgh", "стуфхцч"):
        for _ in range(120):
            text = " ".join("".join(rng.choice(alphabet) for _ in range(3)) for _ in range(10_000 if _ > 60 else 5))
            if rng.random() < 0.1:
                assert np.frombuffer(coder.ids(text), "<u4").tolist() == coder.tokenizer.encode(text, add_special_tokens=False).ids
            else:
                coder.ids(text)
            assert len(coder.pieces) <= 50
