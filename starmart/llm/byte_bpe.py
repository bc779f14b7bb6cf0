"""Byte-level BPE: encode texts to token ids and back, many words at a time.

Every distinct piece of text is encoded once per batch in numpy: the symbols of all new
pieces lie in one flat array, each round looks up the rank of every neighbouring pair by
binary search over the sorted pair keys, and merges the lowest-ranked pair of each piece.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.storage import map_text, prepare_workers

# The byte-level split pattern: contractions, then words, numbers and other signs with one
# leading space, then white space.
PIECES = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: Bytes of text to encode at a time: more share the encoding of their words.
SLICE = 2_000_000
NO_RANK = np.iinfo(np.int64).max


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    characters from 256 on, in byte order.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class PairMerges:
    """A BPE vocabulary that merges many byte-level pieces at a time.

    ``end`` marks the last symbol of a piece in vocabularies with word ends.
    """

    def __init__(self, spec: str, end: str = ""):
        loaded = json.loads(spec)
        vocab, merges = loaded["model"]["vocab"], loaded["model"]["merges"]
        added = {t["content"]: t["id"] for t in loaded["added_tokens"]}
        self.to_byte = byte_characters()
        self.vocab = vocab | added
        # The symbol of each byte, then of each byte as the last of its piece.
        self.first = np.zeros(512, np.int64)
        for char, byte in self.to_byte.items():
            self.first[byte], self.first[256 + byte] = vocab[char], vocab[char + end]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order.astype(np.int64)
        self.joined = np.array([vocab[a + b] for a, b in pairs], np.int64)
        left, right = np.divmod(np.arange(256 * 512), 512)
        self.byte_ranks = self._ranks(self.first[left], self.first[right])
        self.added = {t: np.array([i], "<u4").tobytes() for t, i in added.items()}
        self.specials = regex.compile("(" + "|".join(map(regex.escape, sorted(added, key=len, reverse=True))) + ")") if added else None

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair, by binary search; NO_RANK where it never merges."""
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, pair), len(self.keys) - 1)
        return np.where(self.keys[at] == pair, self.ranks[at], NO_RANK)

    def _merge(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces in one array, and the number of ids up to each piece's end."""
        letters = np.frombuffer(b"".join(pieces), np.uint8).astype(np.int64)
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        letters[np.cumsum(lengths) - 1] += 256
        symbols = self.first[letters]
        piece = np.repeat(np.arange(len(pieces)), lengths)
        rank = np.full(len(symbols), NO_RANK)
        rank[:-1] = np.where(piece[:-1] == piece[1:], self.byte_ranks[(letters[:-1] & 255) << 9 | letters[1:]], NO_RANK)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            starts = np.flatnonzero(np.r_[True, piece[1:] != piece[:-1]])
            lowest = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.r_[starts, len(piece)]))
            over = lowest == NO_RANK
            if over.any():
                done.append((piece[over], symbols[over]))
                symbols, piece, rank, lowest = (x[~over] for x in (symbols, piece, rank, lowest))
            hits = np.flatnonzero(rank == lowest)
            if not len(hits):
                break
            # In a run of one repeated symbol the pairs overlap: every second one merges.
            new_run = np.r_[True, np.diff(hits) != 1]
            run_start = np.maximum.accumulate(np.where(new_run, np.arange(len(hits)), 0))
            hits = hits[(np.arange(len(hits)) - run_start) % 2 == 0]
            symbols[hits] = self.joined[rank[hits]]
            keep = np.ones(len(symbols), bool)
            keep[hits + 1] = False
            at = np.cumsum(keep)[hits] - 1
            symbols, piece, rank = symbols[keep], piece[keep], rank[keep]
            # Only pairs that hold a new symbol have a new rank.
            changed = np.r_[at, at[at > 0] - 1]
            rank[changed] = NO_RANK
            changed = changed[changed + 1 < len(symbols)]
            changed = changed[piece[changed] == piece[changed + 1]]
            rank[changed] = self._ranks(symbols[changed], symbols[changed + 1])
        piece, symbols = (np.concatenate(x) for x in zip(*done))
        return symbols[np.argsort(piece, kind="stable")], np.cumsum(np.bincount(piece, minlength=len(pieces)))

    def encode_pieces(self, pieces: list[str], counts: np.ndarray) -> list[bytes]:
        """The ids of consecutive groups of non-empty pieces, ``counts`` pieces in each."""
        if not pieces:
            return [b""] * len(counts)
        ids, ends = self._merge([p.encode() for p in pieces])
        raw, stops = ids.astype("<u4").tobytes(), (np.r_[0, ends][np.cumsum(counts)] * 4).tolist()
        return [raw[a:b] for a, b in zip([0, *stops[:-1]], stops)]


def look_up(known: dict, split: list[list], learn: Callable[[set], None]) -> list[list]:
    """The value of every word in every list; ``learn`` first adds those that ``known`` lacks.

    Words that it doesn't add have the value None.
    """
    found = [list(map(known.get, words)) for words in split]
    short = [i for i, values in enumerate(found) if None in values]
    learn({w for i in short for w, v in zip(split[i], found[i]) if v is None})
    for i in short:
        found[i] = [known.get(w) if v is None else v for w, v in zip(split[i], found[i])]
    return found


class ByteBpe(PairMerges):
    """Byte-level BPE; remembers the words it has encoded lately."""

    def __init__(self, spec: str, remembered: int = 500_000):
        super().__init__(spec)
        self.token_bytes = [b""] * (max(self.vocab.values()) + 1)
        for token, i in self.vocab.items():
            self.token_bytes[i] = token.encode() if token in self.added else bytes(self.to_byte[c] for c in token)
        self.decimals = [str(i) for i in range(len(self.token_bytes))]
        self.pieces = regex.compile(PIECES)
        self.remembered, self.words, self.plain = remembered, {}, dict(self.added)

    def _learn_words(self, words: set[str]) -> None:
        """Encode new words with the space before them; words that begin with white space are left out."""
        new = [w for w in words if w and not w[0].isspace()]
        if new:
            pieces = self.pieces.findall(" " + " ".join(new))
            starts = np.flatnonzero([p[0] == " " for p in pieces])
            self.words.update(zip(new, self.encode_pieces(pieces, np.diff(np.r_[starts, len(pieces)]))))

    def _encode_whole(self, text: str) -> bytes:
        """The ids of a text cut into its pieces as a whole, its added tokens kept apart."""
        parts = self.specials.split(text) if self.specials else [text]
        pieces = [p for part in parts for p in ([part] if part in self.added else self.pieces.findall(part))]
        new = [p for p in dict.fromkeys(pieces) if p not in self.plain]
        if new:
            self.plain.update(zip(new, self.encode_pieces(new, np.ones(len(new), np.int64))))
        return b"".join(map(self.plain.__getitem__, pieces))

    def encode_batch(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian 32-bit bytes; added tokens in a text keep their own id.

        No piece reaches over a space that a visible character follows, so texts are cut
        there and each distinct word is encoded once, with that space. Texts with
        longer white space or added tokens are cut into pieces as a whole instead.
        """
        if len(self.words) + len(self.plain) > self.remembered:
            self.words, self.plain = {}, dict(self.added)
        split = [text.split(" ") for text in texts]
        firsts = [words.pop(0) for words in split]
        out = []
        for text, first, values in zip(texts, firsts, look_up(self.words, split, self._learn_words)):
            whole = None in values or any(t in text for t in self.added)
            out.append(self._encode_whole(text) if whole else b"".join([self._encode_whole(first), *values]))
        return out

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.token_bytes.__getitem__, ids)).decode("utf-8", "replace")


_LOADED: dict[str, ByteBpe] = {}


def loaded(spec: str) -> ByteBpe:
    """The vocabulary of ``spec``, built once in each Python worker."""
    key = hashlib.sha256(spec.encode()).hexdigest()
    if key not in _LOADED:
        _LOADED[key] = ByteBpe(spec)
    return _LOADED[key]


def read_spec(path: str) -> str:
    """The text of a tokenizer file (a few MB), which tasks receive as a broadcast."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def encode_texts(df: DataFrame, spec: str, text_col: str = "text", out: str = "ids") -> DataFrame:
    """``df`` with each whole text's token ids in ``out`` (array of int; NULL text: no ids)."""
    shared = df.sparkSession.sparkContext.broadcast(spec)

    def make():
        codec = loaded(shared.value)
        return lambda texts: [[np.frombuffer(ids, "<i4") for ids in codec.encode_batch(texts.to_pylist())]]

    return map_text(df, text_col, df.columns, f"`{out}` array<int>", make, SLICE)


def token_digests(df: DataFrame, spec: str, text_col: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Encode each whole text, decode its ids again, and return digests of both.

    Adds ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by commas) and
    ``decoded_sha256`` (of the decoded text in UTF-8), in lowercase hex, to the columns
    ``keep``. A NULL text counts as empty. Repeated rows give repeated results.
    """
    shared = df.sparkSession.sparkContext.broadcast(spec)

    def make():
        codec = loaded(shared.value)

        def digests(texts: pa.Array) -> list[list]:
            n_tokens, ids_sha, decoded_sha = [], [], []
            for encoded in codec.encode_batch(texts.to_pylist()):
                ids = np.frombuffer(encoded, "<u4").tolist()
                n_tokens.append(len(ids))
                ids_sha.append(hashlib.sha256(",".join(map(codec.decimals.__getitem__, ids)).encode()).hexdigest())
                decoded_sha.append(hashlib.sha256(codec.decode(ids).encode()).hexdigest())
            return [n_tokens, ids_sha, decoded_sha]

        return digests

    return map_text(df, text_col, list(keep), "n_tokens long, ids_sha256 string, decoded_sha256 string", make, SLICE)


def decode_ids(df: DataFrame, spec: str, ids_col: str = "ids", out: str = "text") -> DataFrame:
    """``df`` with the text of each row's token ids in ``out``; NULL ids give an empty text.

    Ids are joined as bytes and read as UTF-8, so a character cut between two ids is whole again.
    """
    prepare_workers(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(spec)

    @F.pandas_udf("string")
    def decoded(ids: pd.Series) -> pd.Series:
        codec = loaded(shared.value)
        return ids.map(lambda x: "" if x is None else codec.decode(x.tolist()))

    return df.withColumn(out, decoded(F.col(ids_col)))


def document_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Token ids and decoded text of every document, as digests; the vocabulary lies in ``$TOKENIZER_DIR``."""
    spec = read_spec(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return token_digests(spark.read.parquet(f"{root}/documents.parquet"), spec)
