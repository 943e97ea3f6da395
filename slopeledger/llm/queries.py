"""The corpus operators as jobs over a folder with ``documents.parquet`` and ``pages.parquet``.

These jobs report digests in place of texts and tokens, so that two runs are cheap to compare.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, sha2

from slopeledger.llm import (
    bpe,
    exact_dedup,
    jaccard,
    line_dedup,
    packing,
    quality,
    sharding,
    substring_dedup,
    token_counts,
    url_filter,
)
from slopeledger.llm.chunks import resolve_tokenizer_path

SEQUENCE_LENGTH = 2048
TOKEN_LIMIT = 4096

URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's count of dropped duplicate lines and a digest of the remaining text."""
    documents = read_documents(spark, folder)
    deduped_df = line_dedup.apply_bitmaps(
        documents, line_dedup.build_keep_bitmaps(documents)
    )
    return deduped_df.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring ASCII case."""
    groups_df = exact_dedup.find_exact_duplicates(read_documents(spark, folder))
    return groups_df.withColumnRenamed("digest", "text_sha256")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page as allowed or blocked by ``URL_RULES``. Unmatched pages are allowed."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    return url_filter.classify_urls(pages, url_filter.create_rules_df(spark, URL_RULES))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text statistics, filter result and probability of good quality."""
    scores_df, _ = quality.score_quality(read_documents(spark, folder))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return scores_df.select("doc_id", *count_cols, "base_failed", "kept", "p_good")


def encoded_and_decoded(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count and digests of its ids and decoded text."""
    tokenizer_path = resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    return bpe.encode(
        read_documents(spark, folder), tokenizer_path, round_trip=True
    ).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_sequences(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document pieces into ``SEQUENCE_LENGTH``-token sequences and return their positions."""
    pieces_df = training_pieces(read_documents(spark, folder), tokenizer_dir)
    return packing.pack_pieces(pieces_df.drop("ids"), SEQUENCE_LENGTH)


def training_pieces(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Split documents into pieces that fit a sequence, with token ``ids`` and their checksum."""
    tokenizer_path = resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    pieces_df = packing.split_into_pieces(documents, tokenizer_path, SEQUENCE_LENGTH)
    return pieces_df.withColumn("ids_crc32", crc32("ids"))


def document_token_counts(
    spark: SparkSession,
    folder: str,
    tokenizer_dir: str | None = None,
    cache_dir: str | None = None,
) -> DataFrame:
    """Count bytes and SentencePiece tokens per document, and flag those over ``TOKEN_LIMIT``."""
    tokenizer_path = resolve_tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    counts_df = token_counts.count_tokens(
        read_documents(spark, folder), tokenizer_path, cache_dir
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate connected component and edges.

    The threshold is 75% Jaccard similarity over five-word shingles.
    """
    return jaccard.find_near_duplicates(read_documents(spark, folder))


def removed_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents; return counts and a digest of the rest."""
    deduped_df = substring_dedup.remove_duplicate_spans(read_documents(spark, folder))
    return deduped_df.withColumn("kept_sha256", sha2("kept", 256)).drop("kept")


def balanced_shards(spark: SparkSession, folder: str, shards: int = 24) -> DataFrame:
    """Assign each document a shard and slot, balancing the shards by byte size.

    Boundaries are recomputed when the shard count changes, so ``grown_shard`` is always null.
    """
    return sharding.assign_shards(read_documents(spark, folder), shards).select(
        "doc_id",
        "size",
        crc32(coalesce("text", lit("")).cast("binary")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )
