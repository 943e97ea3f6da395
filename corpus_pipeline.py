"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. All stages except the last return documents with
the input schema. Every stage treats null text as empty, drops rows with a null id, deduplicates
rows by id, passes extra columns through, and returns an empty result for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from slopeledger import build_session
from slopeledger.llm import (
    corpus,
    exact_dedup,
    jaccard,
    packing,
    quality,
    queries,
    substring_dedup,
)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null, empty and very short texts."""
    return quality.drop_low_quality(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the largest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per cluster linked by 75% Jaccard similarity of five-word shingles."""
    return jaccard.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove substrings of 50+ bytes that also occur under a smaller id; drop emptied documents."""
    return substring_dedup.deduplicate_substrings(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into tokenized pieces and assign each a position in a training sequence."""
    return packing.pack_pieces(queries.training_pieces(docs), queries.SEQUENCE_LENGTH)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each to shared storage."""
    docs = queries.read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = corpus.settle(stage(spark, docs, sf_dir), docs)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument("input_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output_dir", help="a new folder for the sequences")
    args = parser.parse_args()
    packing.assemble_sequences(run(build_session(), args.input_dir)).write.parquet(
        args.output_dir
    )


if __name__ == "__main__":
    main()
