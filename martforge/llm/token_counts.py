"""Counting the tokens of whole texts without shuffling their pieces.

A small table with the token counts of the corpus' most frequent pieces goes to
every worker. Pieces outside it are encoded where they are met and remembered in
the worker's own cache.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from martforge.llm.batches import text_slices, with_text_columns
from martforge.llm.stored import stored
from martforge.llm.word_pieces import piece_encoder, pieces

# A piece with this share of all pieces is in the table; no more than 1 / SHARE pieces can have it.
SHARE = 1 / 20_000


def _frequent_in_slices(share: float, column: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, column):
            found, _ = pieces(part.column(column))
            counts = np.bincount(found.indices, minlength=len(found.dictionary))
            often = np.flatnonzero((counts >= share * len(found)) & (counts > 1))
            # The row without a piece holds the number of all pieces.
            names = pa.concat_arrays([pa.nulls(1, pa.string()), found.dictionary.take(pa.array(often))])
            yield pa.RecordBatch.from_arrays([names, pa.array([len(found), *counts[often].tolist()])], names=["piece", "n"])


def frequent_pieces(df: DataFrame, text: str = "text", share: float = SHARE) -> list[str]:
    """The pieces that make up at least `share` of all pieces of all texts, so at most 1 / share of them.

    A piece with that share of the corpus has it in some slice of the corpus too, so
    each task reports only its slices' frequent pieces: at most 1 / share rows each.
    """
    found = df.select(text).mapInArrow(partial(_frequent_in_slices, share, text), "piece string, n long")
    sums = stored(found.groupBy("piece").agg(F.sum("n").alias("n")), "frequent-pieces")
    total = sums.where("piece IS NULL").first()
    often = sums.where(F.col("piece").isNotNull() & (F.col("n") >= share * (total["n"] if total else 0)))
    return sorted(row["piece"] for row in often.select("piece").collect())


class TokenLengths:
    """Token count by piece: the shared table first, then what this worker has met."""

    def __init__(self, tokenizer_json: str, table: tuple[tuple[str, int], ...]):
        self.table = dict(table)
        self.known = piece_encoder(tokenizer_json).known

    def count(self, texts: pa.Array) -> np.ndarray:
        found, edges = pieces(texts)
        distinct = found.dictionary.to_pylist()
        others = [p for p in distinct if p not in self.table]
        lengths = self.table | {p: len(ids) // 4 for p, ids in zip(others, self.known.of(others))}
        each = np.array([lengths[p] for p in distinct], np.int64)[found.indices]
        return np.diff(np.concatenate(([0], np.cumsum(each)))[edges])


@lru_cache(maxsize=1)
def token_lengths(tokenizer_json: str, table: tuple[tuple[str, int], ...]) -> TokenLengths:
    return TokenLengths(tokenizer_json, table)


def _count(tokenizer_json: str, table: tuple[tuple[str, int], ...], texts: pa.Array) -> list[pa.Array]:
    return [pa.array(token_lengths(tokenizer_json, table).count(texts))]


def count_tokens(df: DataFrame, tokenizer_json: str, text: str = "text", n_tokens: str = "n_tokens") -> DataFrame:
    """df with the number of tokens of each whole text.

    tokenizer_json is the content of a tokenizer file whose tokenizer drops white
    space. Special tokens are counted where a text spells them out, none are added.
    NULL and empty texts count 0; a column named like `n_tokens` is replaced.
    """
    often = frequent_pieces(df, text)
    table = tuple(zip(often, (len(ids) // 4 for ids in piece_encoder(tokenizer_json).encode(often))))
    added = StructType([StructField(n_tokens, LongType())])
    return with_text_columns(df, text, added, partial(_count, tokenizer_json, table))
