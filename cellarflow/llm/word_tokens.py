"""Encode texts with a tokenizer that works word by word, each different word only once."""

from __future__ import annotations

import functools
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from cellarflow.llm.batches import Words

MARKS = ".,!?;:|"
#: Letters that normalization leaves alone and that have one small letter each: Latin, Cyrillic, Chinese.
PLAIN = "^[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u024f\u0410-\u044f\u4e00-\u9fff]+$"


def tokenizer_definition(path: str | None, name: str = "word_bpe_49k.json") -> str:
    """The JSON text of a tokenizer file; without a path, of `name` in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def byte_letters() -> dict[int, int]:
    """The printable character that stands for each byte in a byte-level vocabulary, where it isn't the byte's own."""
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    return {byte: 0x100 + n for n, byte in enumerate(b for b in range(0x100) if b not in own)}


@functools.lru_cache(maxsize=4)
def _load(definition: str) -> tuple[Tokenizer, Tokenizer]:
    """The tokenizer, and one that takes each text as a single run of letters in lower case."""
    whole, letters = Tokenizer.from_str(definition), Tokenizer.from_str(definition)
    letters.normalizer = None
    letters.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    return whole, letters


class WordEncoder:
    """Token ids and character offsets of texts, put together from those of their words.

    The result equals encoding the whole text, for byte-level tokenizers that lower-case, drop white
    space, and split runs of letters from runs of marks. Most words are letters and then perhaps marks. Their two parts are
    looked up apart, and since letters need no further splitting, they go straight to the tokenizer's
    merges. Other words are encoded as they are. About `most_parts` different parts are remembered at a time.
    """

    def __init__(self, definition: str, offsets: bool = False, most_parts: int = 450_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task for each core already
        self.tokenizer, self.letters = _load(definition)
        self.offsets, self.most_parts = offsets, most_parts
        self._forget()

    def _forget(self) -> None:
        #: Numbers of parts. No part is both a plain run of letters in lower case and something else.
        self.parts: dict[str, int] = {}
        self.sizes, self.firsts, self.ids, self.begins, self.ends = (np.zeros(0, np.int32) for _ in range(5))

    def _number(self, parts: pa.Array, letters: np.ndarray) -> np.ndarray:
        """The numbers of different parts, of which some are runs of letters. New ones are encoded."""
        texts = parts.to_pylist()
        for kind in (True, False):
            self._encode_parts([s for s, k in zip(texts, letters.tolist()) if k == kind and s not in self.parts], kind)
        return np.fromiter(map(self.parts.__getitem__, texts), np.int32, len(texts))

    def _encode_parts(self, parts: list[str], letters: bool) -> None:
        self.parts.update(zip(parts, range(len(self.parts), len(self.parts) + len(parts))))
        merge, table = self.letters.model.tokenize, byte_letters()
        for start in range(0, len(parts), 5000):
            some, sizes, ids, offsets = parts[start : start + 5000], [], [], []
            if letters and not self.offsets:
                for part in some:
                    tokens = merge(part if part.isascii() else part.encode().decode("latin-1").translate(table))
                    sizes.append(len(tokens))
                    ids += [token.id for token in tokens]
            else:
                for found in (self.letters if letters else self.tokenizer).encode_batch(some, add_special_tokens=False):
                    sizes.append(len(found))
                    ids += found.ids
                    offsets += found.offsets if self.offsets else []
            sizes = np.array(sizes, np.int32)
            self.firsts = np.concatenate([self.firsts, len(self.ids) + np.cumsum(sizes, dtype=np.int32) - sizes])
            self.sizes = np.concatenate([self.sizes, sizes])
            self.ids = np.concatenate([self.ids, np.array(ids, np.int32)])
            if offsets:
                begins, ends = np.array(offsets, np.int32).T
                self.begins, self.ends = np.concatenate([self.begins, begins]), np.concatenate([self.ends, ends])

    def encode(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray | None]:
        """(for each word its number of tokens, the ids of all tokens, with `offsets` the (first character, end) of each in its word)."""
        if len(self.parts) > self.most_parts:
            self._forget()
        stems = pc.utf8_rtrim(words.distinct, characters=MARKS)
        plain = pc.match_substring_regex(stems, PLAIN)
        marks = pc.struct_field(pc.extract_regex(words.distinct, f"(?P<marks>[{MARKS}]*)$"), "marks")
        first = pc.if_else(plain, pc.utf8_lower(stems), words.distinct).dictionary_encode()
        second = pc.if_else(plain, marks, "").dictionary_encode()
        codes, letters = np.asarray(first.indices), np.zeros(len(first.dictionary), bool)
        letters[codes[np.asarray(plain)]] = True
        of_word = np.empty((len(codes), 2), np.int32)
        of_word[:, 0] = self._number(first.dictionary, letters)[codes]
        of_word[:, 1] = self._number(second.dictionary, np.zeros(len(second.dictionary), bool))[np.asarray(second.indices)]

        parts = of_word[words.codes].ravel()
        sizes = self.sizes[parts]
        ends = np.cumsum(sizes, dtype=np.int64)
        tokens = np.repeat((self.firsts[parts] - (ends - sizes)).astype(np.int32), sizes)
        tokens += np.arange(len(tokens), dtype=np.int32)
        spans = None
        if self.offsets:
            shifts = np.zeros(len(parts), np.int32)
            shifts[1::2] = np.asarray(pc.utf8_length(stems))[words.codes]
            spans = np.column_stack([self.begins[tokens], self.ends[tokens]]) + np.repeat(shifts, sizes)[:, None]
        return sizes[::2] + sizes[1::2], self.ids[tokens], spans


@functools.lru_cache(maxsize=2)
def shared_encoder(definition: str, offsets: bool = False) -> WordEncoder:
    """This process's encoder, so that a worker's later tasks know the words of its earlier ones."""
    return WordEncoder(definition, offsets)


def tokens_per_text(words: Words, sizes: np.ndarray) -> np.ndarray:
    """Where each text's tokens start in the tokens of all, with the end of the last."""
    return np.concatenate([[0], np.cumsum(sizes)])[words.starts]
