"""Token ids of many texts, encoding each distinct word once."""

from __future__ import annotations

import unicodedata

import numpy as np
from tokenizers import Tokenizer

from pricelens.llm import wordarrays


def _all_letters(word: str) -> bool:
    """Whether a word is all letters in the form that tokenizers split: some letters become a letter and a mark."""
    return word.isalpha() and (word.isascii() or unicodedata.normalize("NFC", word).lower().isalpha())


class WordEncoder:
    """Encodes texts with a lower-casing tokenizer of words, which marks word ends ``</w>``.

    Such a tokenizer never joins characters across white space, and words repeat far more
    often than texts, so the ids of words are kept, found by the word's 64-bit hash.  The
    store is emptied at ``max_words`` words, which bounds memory and changes no result.
    """

    def __init__(self, tokenizer_json: str, max_words: int = 2_000_000):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.markers = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for t, i in vocabulary.items() if t.endswith("</w>")]] = True
        self.max_words = max_words
        self._forget()

    def _forget(self) -> None:
        self.hashes = np.empty(0, np.uint64)  # sorted
        self.offsets = self.lengths = np.empty(0, np.int64)  # of each word's ids
        self.ids = np.empty(0, "<u4")

    def _encode_one(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _learn(self, hashes: np.ndarray, words: list[bytes]) -> None:
        texts = [w.decode("utf-8") for w in words]
        # what is all letters is one word to the tokenizer, with or without a full stop or comma behind it
        stems = [t[:-1] if t[-1] in ".," else t for t in texts]
        plain = np.array([_all_letters(s) for s in stems], bool)
        joined = self._encode_one(" ".join(t for t, p in zip(texts, plain, strict=True) if p))
        marks = np.array([1 + (len(s) < len(t)) for s, t in zip(stems, texts, strict=True)], np.int64)[plain]
        stops = np.r_[0, np.flatnonzero(self.ends[joined]) + 1]
        if len(stops) != 1 + marks.sum():  # the tokenizer sees other words in these letters
            plain[:], joined, marks, stops = False, joined[:0], marks[:0], stops[:1]
        stops = stops[np.cumsum(marks)]
        others = [self._encode_one(t) for t, p in zip(texts, plain, strict=True) if not p]
        lengths = np.empty(len(words), np.int64)
        lengths[plain] = np.diff(np.r_[0, stops])
        lengths[~plain] = [len(o) for o in others]
        order = np.r_[np.flatnonzero(plain), np.flatnonzero(~plain)]  # as the ids are stored
        offsets = np.empty(len(words), np.int64)
        offsets[order] = len(self.ids) + np.cumsum(lengths[order]) - lengths[order]
        self.ids = np.concatenate([self.ids, joined, *others])
        at = np.searchsorted(self.hashes, hashes)
        self.hashes = np.insert(self.hashes, at, hashes)
        self.offsets = np.insert(self.offsets, at, offsets)
        self.lengths = np.insert(self.lengths, at, lengths)

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text as little-endian unsigned 32-bit integers; NULL is empty."""
        out: list[np.ndarray] = []
        for part in wordarrays.batches(texts):
            out += self._encode(texts[part])
        return out

    def _encode(self, texts: list[str | None]) -> list[np.ndarray]:
        if len(self.hashes) > self.max_words:
            self._forget()
        words = wordarrays.split(texts)
        distinct, example, inverse = np.unique(words.hashes, return_index=True, return_inverse=True)
        new = np.flatnonzero(~np.isin(distinct, self.hashes, assume_unique=True))
        if len(new):
            spans = zip(words.starts[example[new]].tolist(), words.ends[example[new]].tolist(), strict=True)
            self._learn(distinct[new], [words.data[s:e] for s, e in spans])
        at = np.searchsorted(self.hashes, distinct)
        lengths = self.lengths[at][inverse]
        ids = self.ids[wordarrays.ragged(self.offsets[at][inverse], lengths)]
        ends = np.r_[0, np.cumsum(lengths)][words.bounds].tolist()
        return [
            # the tokenizer's markers hold for the text as written
            self._encode_one(t) if t and any(m in t for m in self.markers) else ids[s:e]
            for t, s, e in zip(texts, ends[:-1], ends[1:], strict=True)
        ]

