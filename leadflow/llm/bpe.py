"""Byte-level BPE by prefix dynamic programming.

Of every prefix of a piece of text, exactly one token can be the last one of its BPE encoding. Storing
that token per prefix gives the whole encoding by walking back from the end. The table of a longer piece
starts with the table of the shorter one, so bytes can be appended and edited without starting over.

Whether token ``b`` may follow token ``a`` depends on the two alone: no merge across their border may
come before the merges that formed them.
"""

from __future__ import annotations

import base64
import hashlib
import os
from dataclasses import dataclass, field
from functools import lru_cache

import ahocorasick
import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession

from leadflow.llm.columns import read_documents, with_text_columns

#: How texts are split before encoding; white space is Unicode's property, not Python's wider idea of it.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
         r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: Encoded words and pairs of tokens that a worker remembers, and the longest such word in characters. Together
#: they bound its memory. A full memory is emptied, which costs time and changes nothing.
REMEMBERED = 400_000
LONGEST_REMEMBERED = 64


@dataclass
class Prefixes:
    """The last token of every non-empty prefix of ``data``."""

    data: bytes = b""
    last: list[int] = field(default_factory=list)


class BytePairEncoder:
    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {r: t for t, r in ranks.items()}
        self.longest = max(map(len, ranks))
        self._spines: dict[tuple[int, bool], list[tuple[bytes, int]]] = {}
        self._follows: dict[tuple[int, int], bool] = {}
        # Finds the tokens that end at each byte, the longest first.
        self._ends = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self._ends.add_word(token.decode("latin-1"), (len(token), rank))
        self._ends.make_automaton()
        sizes = np.zeros(max(self.tokens) + 1, np.int64)
        sizes[list(self.tokens)] = [len(t) for t in self.tokens.values()]
        self._sizes, self._starts = sizes, np.cumsum(sizes) - sizes
        self._bytes = np.frombuffer(b"".join(self.tokens[r] for r in sorted(self.tokens)), np.uint8)

    @classmethod
    def from_file(cls, path: str) -> BytePairEncoder:
        with open(path, "rb") as lines:
            return cls({base64.b64decode(t): int(r) for t, r in (x.split() for x in lines if x.strip())})

    def _halves(self, token: bytes) -> tuple[bytes, bytes] | None:
        """The two parts whose merge makes the token; None for a single byte."""
        parts = [token[i:i + 1] for i in range(len(token))]
        while len(parts) > 2:
            merged = [self.ranks.get(a + b, self.ranks[token]) for a, b in zip(parts, parts[1:])]
            at = merged.index(min(merged))
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return (parts[0], parts[1]) if len(parts) == 2 else None

    def _spine(self, token: int, right: bool) -> list[tuple[bytes, int]]:
        """What stands at one edge of the token, from whole to single byte, each with the rank of the
        merge that swallows it."""
        if (spine := self._spines.get((token, right))) is None:
            part, until, spine = self.tokens[token], 1 << 40, []
            while True:
                spine.append((part, until))
                if not (halves := self._halves(part)):
                    break
                until, part = self.ranks[part], halves[right]
            self._spines[token, right] = spine
        return spine

    def can_follow(self, a: int, b: int) -> bool:
        """Whether the encoding of the two tokens' bytes is again these two tokens."""
        if (known := self._follows.get((a, b))) is None:
            if len(self._follows) >= REMEMBERED:
                self._follows.clear()
            known = self._follows[a, b] = self._stay_apart(self._spine(a, True), self._spine(b, False))
        return known

    def _stay_apart(self, left: list[tuple[bytes, int]], right: list[tuple[bytes, int]]) -> bool:
        i, j = len(left) - 1, len(right) - 1
        while True:
            (x, x_until), (y, y_until) = left[i], right[j]
            # Of equal ranks the merge further left comes first.
            across = self.ranks.get(x + y, 1 << 41)
            if across < x_until and across <= y_until:
                return False
            if i == j == 0:
                return True
            if x_until <= y_until:
                i -= 1
            else:
                j -= 1

    def extend(self, prefixes: Prefixes, more: bytes) -> Prefixes:
        """The table of ``prefixes.data + more``; only the new bytes cost time."""
        data, last = prefixes.data + more, list(prefixes.last)
        follows = self._follows
        for at, (size, token) in self._ends.iter(data.decode("latin-1"), max(0, len(last) + 1 - self.longest)):
            if at == len(last):  # else this prefix has its token
                if size > at:
                    last.append(token)
                    continue
                pair = last[at - size], token
                if follows[pair] if pair in follows else self.can_follow(*pair):
                    last.append(token)
        if len(last) < len(data):
            raise ValueError("the vocabulary lacks a single byte")
        return Prefixes(data, last)

    def splice(self, prefixes: Prefixes, start: int, stop: int, new: bytes) -> Prefixes:
        """The table after ``data[start:stop]`` gives way to ``new``. Behind the edit it is worked out
        only until as many tokens as the longest token has bytes agree with the old table: what follows
        depends on no more than those."""
        old, size = prefixes.last, self.longest
        done = self.extend(Prefixes(prefixes.data[:start], old[:start]), new)
        while stop < len(old):
            done = self.extend(done, prefixes.data[stop:stop + size])
            stop += size
            if done.last[-size:] == old[stop - size:stop]:
                break
        return Prefixes(done.data + prefixes.data[stop:], done.last + old[stop:])

    def tokens_of(self, prefixes: Prefixes) -> list[int]:
        out, end = [], len(prefixes.data)
        while end:
            out.append(prefixes.last[end - 1])
            end -= len(self.tokens[out[-1]])
        return out[::-1]

    def encode_piece(self, piece: bytes) -> list[int]:
        return self.tokens_of(self.extend(Prefixes(), piece))

    def decode(self, ids: np.ndarray) -> bytes:
        sizes = self._sizes[ids]
        ends = np.cumsum(sizes)
        shift = np.repeat(self._starts[ids] - ends + sizes, sizes)
        return self._bytes[shift + np.arange(len(shift))].tobytes()


class TextEncoder(dict):
    """Splits texts and encodes each piece on its own. As a dictionary it holds the little-endian
    32-bit ids of the words met so far, each with the space before it."""

    def __init__(self, encoder: BytePairEncoder, remembered: int = REMEMBERED):
        super().__init__()
        self.encoder, self.remembered = encoder, remembered
        self.pieces = regex.compile(SPLIT).findall
        self.spaces = regex.compile(r" (?:\s|$)|\0").search

    def __missing__(self, word: str) -> bytes:
        if len(word) > LONGEST_REMEMBERED:
            return self._encode(word)
        if len(self) >= self.remembered:
            self.clear()
        self[word] = out = self._encode(word)
        return out

    def _encode(self, text: str) -> bytes:
        ids = [i for x in self.pieces(text) for i in self.encoder.encode_piece(x.encode("utf-8", "replace"))]
        return np.array(ids, "<u4").tobytes()

    def encode(self, text: str) -> np.ndarray:
        # A space before anything but white space always starts a piece, so words can be looked up whole.
        odd = self.spaces(text)
        words = regex.split(r"(?= \S)", text, flags=regex.V1) if odd else text.replace(" ", "\0 ").split("\0")
        return np.frombuffer(b"".join(map(self.__getitem__, words)), "<u4")


@lru_cache(maxsize=1)
def text_encoder(rank_file: str) -> TextEncoder:
    """One encoder per worker process, so that what it remembers outlives a task."""
    return TextEncoder(BytePairEncoder.from_file(rank_file))


def with_tokens(docs: DataFrame, rank_file: str, text_col: str = "text") -> DataFrame:
    """``docs`` with ``token_ids``; an empty or null text has none. Executors read ``rank_file``."""
    def prepare():
        encoder = text_encoder(rank_file)
        return lambda texts: [[encoder.encode(x) for x in texts]]

    return with_text_columns(docs, "token_ids array<int>", prepare, text_col)


def round_trip_digests(docs: DataFrame, rank_file: str) -> DataFrame:
    """Encodes each text, decodes the ids, and returns the digests of both."""
    def prepare():
        encoder = text_encoder(rank_file)

        def compute(texts):
            ids = [encoder.encode(x) for x in texts]
            return [[len(x) for x in ids], [hashlib.sha256(x).hexdigest() for x in ids],
                    [hashlib.sha256(encoder.encoder.decode(x)).hexdigest() for x in ids]]
        return compute

    return with_text_columns(docs, "n_tokens long, ids_sha256 string, decoded_sha256 string", prepare, keep=["doc_id"])


def encode_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's token count and the digests of its ids and of their decoding.

    ``tokenizer_dir`` (else the environment variable TOKENIZER_DIR) holds the rank file."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return round_trip_digests(read_documents(spark, data_dir, "doc_id", "text"), os.path.join(folder, RANK_FILE))
