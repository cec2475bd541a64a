"""Encoding pieces of text between spaces with a tokenizer that drops white space.

Such a tokenizer never joins text across a space, so a text's ids are those of its
pieces in order, and each worker needs to encode a repeated piece only once.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from martforge.llm.batches import joined_values
from martforge.llm.remembered import Remembered

# Pieces that a worker remembers before those not met lately make room.
CACHED_PIECES = 500_000
# Marks that often follow a word and are tokens of their own.
MARKS = ".,;:!?"


def pieces(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The text between ASCII white space, for all texts in a row, and where each text begins and ends there.

    Some pieces may be empty; a NULL text is like an empty one.
    """
    rows = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    return rows.flatten().dictionary_encode(), rows.offsets.to_numpy()


class PieceEncoder:
    """Ids of pieces, from the JSON text of a tokenizer file."""

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task on each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        suffix = json.loads(tokenizer_json)["model"].get("end_of_word_suffix")
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends_word[[i for t, i in self.tokenizer.get_vocab().items() if suffix and t.endswith(suffix)]] = True
        self.known = Remembered(self.encode, CACHED_PIECES)

    def _encode_all(self, some: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(some, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    def encode(self, some: list[str]) -> list[bytes]:
        """Ids of each piece, as little-endian unsigned 32-bit integers.

        Pieces of letters only, but for marks at their end, are single words. Each
        word is encoded once, all of them as one text, which is faster, and they are
        taken apart after the tokens that end a word.
        """
        stems = [p.rstrip(MARKS) for p in some]
        words = list({s for s in stems if s.isalpha()})
        joined = self._encode_all([" ".join(words)])[0]
        cuts = 4 * (np.flatnonzero(self.ends_word[np.frombuffer(joined, "<u4")]) + 1)
        if len(cuts) != len(words):  # a letter that the tokenizer's normal form takes apart
            return self._encode_all(some)
        edges = [0, *cuts.tolist()]
        found = {w: joined[a:b] for w, a, b in zip(words, edges, edges[1:])}
        rests = [p[len(s) :] if s in found else p for p, s in zip(some, stems)]
        others = list(set(rests))
        rest_ids = dict(zip(others, self._encode_all(others)))
        return [found.get(s, b"") + rest_ids[r] for s, r in zip(stems, rests)]

    def encode_texts(self, texts: pa.Array) -> list[np.ndarray]:
        """Ids of each whole text."""
        found, edges = pieces(texts)
        ids = pa.array(self.known.of(found.dictionary.to_pylist()), pa.large_binary())
        joined, ends = joined_values(ids, found.indices, edges)
        ends = (ends // 4).tolist()
        flat = np.frombuffer(joined, "<u4")
        return [flat[a:b] for a, b in zip(ends, ends[1:])]


@lru_cache(maxsize=2)
def piece_encoder(tokenizer_json: str) -> PieceEncoder:
    """One encoder per worker process, kept between tasks."""
    return PieceEncoder(tokenizer_json)
