"""Ready-to-run jobs over a folder with the tables documents, benchmark, labels and embeddings.

Each takes (SparkSession, folder) and returns a small row per document or vector, with
counts and digests that tell whether two runs agree.
"""

from __future__ import annotations

import hashlib
import os
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm import (
    benchmark_leaks,
    byte_pairs,
    fill_in_middle,
    integer_clusters,
    line_duplicates,
    line_quality,
    secrets,
    shingle_groups,
    source_mix,
    token_counts,
    token_files,
    toxicity,
    vector_duplicates,
)
from martforge.session import scratch_path

BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
TOKEN_LIMIT = 2048


@lru_cache(maxsize=4)
def tokenizer_text(name: str, folder: str | None = None) -> str:
    """Content of a tokenizer file in `folder`, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encodes every document, decodes the ids again, and gives digests of both."""
    tokenizer = tokenizer_text(BYTE_LEVEL_TOKENIZER)
    documents = read(spark, folder, "documents").select("doc_id", "text")
    encoded = byte_pairs.encode_texts(documents, tokenizer).drop("text").select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        "token_ids",
    )
    decoded = byte_pairs.decode_tokens(encoded, tokenizer)
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded_text", 256).alias("decoded_sha256"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 2,048 tokens."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    counted = token_counts.count_tokens(documents, tokenizer_text(WORD_TOKENIZER))
    return counted.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document; its source stands for its host."""
    judged = line_quality.judge_documents(read(spark, folder, "documents").select("doc_id", "source", "text"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "boilerplate_words",
    )


def _listed(spans: Column) -> Column:
    text = F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))
    return F.array_join(text, ",")


def documents_with_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document, as kind:start:end."""
    found = secrets.find_secrets(read(spark, folder, "documents").select("doc_id", "text"))
    of = lambda name: F.size(F.filter("secrets", lambda s: s["kind"] == name)).cast("long").alias(f"n_{name}")
    strong = F.filter("secrets", lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.select(
        "doc_id", of("assign"), of("access"), of("hex"),
        F.sha2(_listed(strong), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"),
    )


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the training mixture takes of every document."""
    mixed = source_mix.mix_sources(read(spark, folder, "documents"))
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies"
    )


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the token ids of every document to files and gives what is read back from them."""
    path = scratch_path(spark, "token-files")
    documents = read(spark, folder, "documents")
    token_files.write_token_files(documents, tokenizer_text(WORD_TOKENIZER), path, END_OF_DOCUMENT)
    stored = token_files.read_token_files(spark, path)
    return stored.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def linked_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate embeddings, with one kept vector each."""
    return vector_duplicates.link_vectors(read(spark, folder, "embeddings"))


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85% of their four-word shingles."""
    return shingle_groups.link_documents(read(spark, folder, "documents"), width=4, percent=85)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity of toxic language in every document."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(documents, read(spark, folder, "labels"))
    return scored.select("doc_id", "severity", "is_toxic")


def documents_with_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Which lines of every document repeat an earlier line of the corpus."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    cleaned = line_duplicates.remove_repeated_lines(documents)
    return cleaned.select("doc_id", F.size("removed_lines").cast("long").alias("n_removed"), "removed_lines")


def leaked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats passages of benchmark items, and of how many items."""
    found = benchmark_leaks.find_leaks(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_item_ids").cast("long").alias("n_near_items"),
    )


def clustered_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest of 16 centroids for every usable embedding, with the spread around each."""
    found = integer_clusters.cluster_vectors(read(spark, folder, "embeddings"))
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in found.centroids]
    by_cluster = lambda values, kind: F.lit(values).cast(f"array<{kind}>")[F.col("cluster")]
    return found.assigned.select(
        F.col("id").alias("vec_id"),
        "cluster",
        "distance",
        by_cluster(found.inertia, "bigint").alias("cluster_inertia"),
        F.lit(sum(found.inertia)).cast("long").alias("inertia"),
        by_cluster(digests, "string").alias("centroid_sha256"),
    )


def rearranged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Rearranges every document to fill in its middle, rebuilds the text, and gives digests of both."""
    rearranged = fill_in_middle.fill_in_middle(read(spark, folder, "documents"))
    restored = fill_in_middle.restore_texts(rearranged)
    digests = [F.sha2(name, 256).alias(f"{name}_sha256") for name in ("output", "restored")]
    return restored.select("doc_id", F.col("n_lines").alias("n"), "form", "prefix_chars", "middle_chars", *digests)
