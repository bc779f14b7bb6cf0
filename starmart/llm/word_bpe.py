"""BPE with word ends: lower-cased words without white space, as token ids."""

from __future__ import annotations

import hashlib
import unicodedata

import numpy as np
import regex

from starmart.llm.byte_bpe import PairMerges, look_up

# Contractions, runs of letters, single digits and runs of other signs; the space stands
# between the words that are split together.
PIECES = r" |'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+"


def normal(text: str) -> str:
    """Composed and lower-cased character by character (a capital sigma has one small form)."""
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


class WordBpe(PairMerges):
    """Encodes whole texts; remembers the words it has encoded lately."""

    def __init__(self, spec: str, remembered: int = 500_000):
        super().__init__(spec, end="</w>")
        self.pieces = regex.compile(PIECES)
        self.remembered, self.words = remembered, {}

    def _learn_words(self, words: set[bytes]) -> None:
        new, special = [], []
        for word in words:
            (special if b"<|" in word and self.specials.search(word.decode()) else new).append(word)
        for word in special:
            parts = self.specials.split(word.decode())
            rest = [p.encode() for p in parts if p and p not in self.added]
            self._learn_words({p for p in rest if p not in self.words})
            self.words[word] = b"".join(self.added[p] if p in self.added else self.words[p.encode()] for p in parts if p)
        if new:
            pieces = self.pieces.findall(" " + normal(b" ".join(new).decode()))
            starts = np.flatnonzero([p == " " for p in pieces])
            counts = np.diff(np.r_[starts, len(pieces)]) - 1
            self.words.update(zip(new, self.encode_pieces([p for p in pieces if p != " "], counts)))

    def encode_batch(self, texts: list[bytes]) -> list[bytes]:
        """Each UTF-8 text's ids as little-endian 32-bit bytes; every distinct word is encoded once."""
        if len(self.words) > self.remembered:
            self.words = {}
        return [b"".join(values) for values in look_up(self.words, [t.split() for t in texts], self._learn_words)]


_LOADED: dict[str, WordBpe] = {}


def loaded(spec: str, remembered: int) -> WordBpe:
    """The vocabulary of ``spec``, built once in each Python worker."""
    key = hashlib.sha256(spec.encode()).hexdigest()
    if key not in _LOADED:
        _LOADED[key] = WordBpe(spec)
    _LOADED[key].remembered = remembered
    return _LOADED[key]
