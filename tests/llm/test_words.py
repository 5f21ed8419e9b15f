"""Word-wise ids equal those of the whole text, on made-up texts."""

from __future__ import annotations

import random
import unicodedata

import numpy as np
import pytest

from ledgerline.llm.tokens import WordTokenizer, tokenizer_file


@pytest.fixture(scope="module")
def words():
    return WordTokenizer(tokenizer_file("word_bpe_49k.json"))


def whole(words, text):
    return np.array(words.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def test_every_letter_and_mark_before_stops_and_commas(words):
    wrong = []
    for code in range(1, 0x110000):
        letter = chr(code)
        if 0x3400 <= code < 0x9FFF or 0xAC00 <= code < 0xD7A0 or unicodedata.category(letter) in ("Cn", "Cs", "Co"):
            continue
        if code > 0xFFFF and code % 7:
            continue
        text = f"A{letter}. b{letter}, J{letter}'s {letter}. d"
        if words.ids(text) != whole(words, text):
            wrong.append(hex(code))
    assert not wrong


def test_random_mixtures(words):
    rng = random.Random(4)
    parts = ["a", "É", "J", "̌", "̇", ".", ", ", ". ", "'", "s", "<|endoftext|>", "<|ENDOFTEXT|>", "İ", "Σ", "\n", "\t", " ", " ", "9", "ड़", "$$", "_", "日", "ẞ", "\x01", "\x85", "<", "|"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 12)))
        assert words.ids(text) == whole(words, text), text


def test_long_texts_are_taken_in_stretches(words, monkeypatch):
    text = "One, two. Three's " * 50 + "x" * 300 + " end."
    monkeypatch.setattr(WordTokenizer, "STRETCH", 40)
    assert words.ids(text) == whole(words, text)
