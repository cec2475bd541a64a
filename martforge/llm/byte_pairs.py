"""Byte-pair encoding by dynamic programming over prefixes, and decoding.

Every prefix of a piece of text has exactly one possible last token: a token that
ends there and is compatible with the last token of the prefix before it. An
automaton over the vocabulary lists the tokens that end at each position, a test
on the merge ranks picks the compatible one, and the back-pointers give the ids.
The work grows with the length of the piece, also for very long ones.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import chain, islice

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from martforge.llm.batches import joined_values, with_text_columns
from martforge.llm.remembered import Remembered

# Characters with the Unicode property White_Space.
SPACES = r"\t-\r \x85\xa0  -     　"
# Runs that no piece of the pattern below crosses; few distinct ones cover a text.
RUNS = re.compile(f" ?[^{SPACES}]+|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+")
# The split pattern of byte-level vocabularies.
PIECES = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACES}\p{{L}}\p{{N}}]+|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+"
)
# Runs, and pieces, that a worker remembers before those not met lately make room. Pieces take longer to encode.
CACHED_RUNS = 150_000
CACHED_PIECES = 400_000
# Tested token pairs that it remembers before it starts afresh.
CACHED_PAIRS = 500_000


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabulary files."""
    printable = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairs:
    """A byte-level BPE vocabulary, read from the JSON text of its tokenizer file."""

    def __init__(self, tokenizer_json: str):
        data = json.loads(tokenizer_json)
        letters = byte_letters()
        vocab = data["model"]["vocab"]
        self.token_bytes = {i: bytes(letters[c] for c in t) for t, i in vocab.items()}
        self.merges: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(data["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair = vocab[left], vocab[right]
            self.merges[pair] = rank
            self.parts[vocab[left + right]] = rank, *pair
        self.automaton = ahocorasick.Automaton()
        for i, token in self.token_bytes.items():
            if len(token) == 1 or i in self.parts:
                self.automaton.add_word(token.decode("latin-1"), (i, len(token)))
        self.automaton.make_automaton()
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.token_bytes |= {i: t.encode() for t, i in self.special.items()}
        self.special_split = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.fits: dict[tuple[int, int], bool] = {}
        self.pieces = Remembered(self._encode_pieces, CACHED_PIECES)
        self.runs = Remembered(self._encode_runs, CACHED_RUNS)
        self.table = pa.array(map(self.token_bytes.get, range(max(self.token_bytes) + 1)), pa.large_binary())

    def compatible(self, left: int, right: int) -> bool:
        """Whether the two tokens stay apart when their joined bytes are encoded.

        Takes their merges back one by one, the latest first. The tokens stay apart
        unless, at some point, the two parts that touch would have merged before
        the part's own next merge; of equal ranks, the leftmost merges first.
        """
        left_until = right_until = len(self.merges)
        while True:
            rank = self.merges.get((left, right))
            if rank is not None and rank < left_until and rank <= right_until:
                return False
            left_born = self.parts[left][0] if left in self.parts else -1
            right_born = self.parts[right][0] if right in self.parts else -1
            if left_born < 0 and right_born < 0:
                return True
            if left_born > right_born:
                left_until, left = left_born, self.parts[left][2]
            else:
                right_until, right = right_born, self.parts[right][1]

    def encode_piece(self, piece: bytes) -> list[int]:
        last: list[tuple[int, int] | None] = [None] * (len(piece) + 1)
        fits = self.fits
        for end, found in self.automaton.iter(piece.decode("latin-1")):
            end += 1
            if last[end] is not None:
                continue
            start = end - found[1]
            if start:
                before = last[start]
                if before is None:
                    continue
                pair = before[0], found[0]
                fit = fits.get(pair)
                if fit is None:
                    fit = fits[pair] = self.compatible(*pair)
                if not fit:
                    continue
            last[end] = found
        ids, end = [], len(piece)
        while end:
            token, length = last[end]
            ids.append(token)
            end -= length
        return ids[::-1]

    def _encode_pieces(self, pieces: list[str]) -> Iterator[bytes]:
        return (np.array(self.encode_piece(piece.encode()), np.int32).tobytes() for piece in pieces)

    def _encode_runs(self, runs: list[str]) -> list[bytes]:
        if len(self.fits) > CACHED_PAIRS:
            self.fits.clear()
        split = [PIECES.findall(run) for run in runs]
        ids = iter(self.pieces.of(list(chain.from_iterable(split))))
        return [b"".join(islice(ids, len(own))) for own in split]

    def _encode_plain(self, text: str) -> bytes:
        return b"".join(self.runs.of(RUNS.findall(text)))

    def encode(self, text: str | None) -> np.ndarray:
        """Token ids of a whole text; special tokens written out in it get their own ids."""
        text = text or ""
        if self.special_split is None or not any(s in text for s in self.special):
            return np.frombuffer(self._encode_plain(text), np.int32)
        parts = [
            np.array([self.special[part]], np.int32).tobytes() if part in self.special else self._encode_plain(part)
            for part in self.special_split.split(text)
        ]
        return np.frombuffer(b"".join(parts), np.int32)

    def decode(self, rows: pa.Array) -> pa.Array:
        """The texts of lists of token ids."""
        edges = np.concatenate(([0], np.cumsum(pc.fill_null(pc.list_value_length(rows), 0).to_numpy())))
        joined, ends = joined_values(self.table, rows.flatten(), edges)
        found = pa.Array.from_buffers(pa.large_binary(), len(rows), [None, pa.py_buffer(ends), pa.py_buffer(joined)])
        try:
            return found.cast(pa.string())
        except pa.ArrowInvalid:  # bytes that are no UTF-8
            return pa.array([text.decode("utf-8", "replace") for text in found.to_pylist()], pa.string())


@lru_cache(maxsize=2)
def vocabulary(tokenizer_json: str) -> BytePairs:
    """One vocabulary per worker process, kept between tasks."""
    return BytePairs(tokenizer_json)


def _encode(tokenizer_json: str, texts: pa.Array) -> list[pa.Array]:
    words = vocabulary(tokenizer_json)
    ids = [words.encode(text) for text in texts.to_pylist()]
    offsets = np.concatenate(([0], np.cumsum([len(i) for i in ids]))).astype(np.int32)
    values = np.concatenate(ids) if ids else np.empty(0, np.int32)
    return [pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, pa.int32()))]


def _decode(tokenizer_json: str, rows: pa.Array) -> list[pa.Array]:
    return [vocabulary(tokenizer_json).decode(rows)]


def encode_texts(df: DataFrame, tokenizer_json: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """df with the token ids of each whole text, as array<int>.

    tokenizer_json is the content of a byte-level BPE tokenizer file. NULL and empty
    texts get an empty array; an existing column named like `ids` is replaced.
    """
    added = StructType([StructField(ids, ArrayType(IntegerType(), False))])
    return with_text_columns(df, text, added, partial(_encode, tokenizer_json))


def decode_tokens(df: DataFrame, tokenizer_json: str, ids: str = "token_ids", text: str = "decoded_text") -> DataFrame:
    """df with the text that the token ids stand for, special tokens written out.

    Bytes that are no valid UTF-8 become the replacement character; NULL and empty
    arrays give an empty text. An existing column named like `text` is replaced.
    """
    return with_text_columns(df, ids, StructType([StructField(text, StringType())]), partial(_decode, tokenizer_json))
