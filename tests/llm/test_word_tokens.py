"""Word-wise encoding equals encoding whole texts."""

import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cellarflow.llm.batches import split_words, text_groups
from cellarflow.llm.word_tokens import WordEncoder, tokenizer_definition, tokens_per_text

# Texts made up for the test, among them odd spellings.
ODD = ["", " ", "It's a Test, isn't it?!", "a\tb\n\nc\x0bd\x0ce\r\nf", "ΟΔΟΣ Σ. İstanbul ǅ", "été École. È,",
       "x²³ 12,5 kg; a.b|c ...!? !a", "<|endoftext|> a<|endoftext|>b", "😀😀 ok。中文 字", "a b  c a​b", "word " * 50, "é" * 300]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def assert_same(texts, tokenizer):
    words = split_words(pa.array(texts, pa.string()))
    sizes, ids, spans = WordEncoder(tokenizer_definition(None), offsets=True).encode(words)
    assert np.array_equal(ids, WordEncoder(tokenizer_definition(None)).encode(words)[1])
    assert len(spans) == len(ids)
    starts = tokens_per_text(words, sizes)
    for text, a, b in zip(texts, starts[:-1], starts[1:]):
        assert ids[a:b].tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_odd_texts(tokenizer):
    assert_same(ODD, tokenizer)


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text(max_size=40), max_size=4))
def test_any_text(tokenizer, texts):
    assert_same(texts, tokenizer)


def test_forgetting_changes_nothing():
    texts = [pa.array([f"word{i} again{i % 3}." for i in range(k, k + 20)]) for k in range(0, 100, 20)]
    small, large = WordEncoder(tokenizer_definition(None), most_parts=5), WordEncoder(tokenizer_definition(None))
    for group in texts:
        words = split_words(group)
        assert all(np.array_equal(a, b) for a, b in zip(small.encode(words)[:2], large.encode(words)[:2]))


def test_words_and_groups():
    texts = pa.array(["a  b", None, "", "\x1c x\x1f y ", "long " * 100])
    words = split_words(texts.fill_null(""))
    assert words.counts.tolist() == [2, 0, 0, 2, 100]
    assert [words.distinct[c].as_py() for c in words.codes[2:4]] == ["\x1c", "x\x1f y"]
    assert list(text_groups(texts, 10)) == [(0, 3), (3, 1), (4, 1)]
