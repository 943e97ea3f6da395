"""Find exact duplicate documents with a three-stage salted aggregation that tolerates skew.

Every stage groups by the full text as well as its digest, so hash collisions never merge different
texts. No Python code runs on the executors.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    sha2,
    spark_partition_id,
    when,
)

from slopeledger.llm import corpus


def sha256(text: Column) -> Column:
    return sha2(text, 256)


def find_exact_duplicates(
    documents: DataFrame,
    normalise: Callable[[Column], Column] = corpus.ascii_lower,
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` for each document.

    Documents with equal normalised texts form a group, in which the largest id is kept. Null and
    empty texts form one group. Null and duplicate ids, extra columns and empty tables are handled
    as described in ``slopeledger.llm``, so a repeated row does not count towards ``group_size``.
    """
    contents = corpus.texts(documents).select(
        "doc_id", normalise(col("text")).alias("content")
    )
    contents = contents.withColumn("digest", digest(col("content")))
    groups = corpus.settle(_aggregate_salted(contents))
    resolved = groups.join(_merge_salted_groups(groups), "winner", "left").select(
        explode("members").alias("doc_id"),
        coalesce("overall_winner", "winner").alias("keep_id"),
        coalesce("overall_size", "size").alias("group_size"),
        "digest",
    )
    is_kept = col("doc_id") == col("keep_id")
    return resolved.select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "digest"
    )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Return the documents that ``find_exact_duplicates`` marks as kept, preserving all columns."""
    return corpus.exclude_documents(
        documents, find_exact_duplicates(documents).filter(~col("kept"))
    )


def _aggregate_salted(contents: DataFrame) -> DataFrame:
    """Aggregate duplicates within each task, then by salt (stages one and two).

    The salt is constant within a task, so the partial aggregate emits each text once per task. A
    hot digest gets one salt per shuffle partition, which limits ``members`` to one partition's
    rows. All other digests get a null salt and are fully aggregated here, so nearly all text is
    shuffled only once.
    """
    salt = when(
        corpus.is_hot_key(contents, col("digest")),
        spark_partition_id() % corpus.get_shuffle_partitions(contents),
    )
    aggregated = (
        contents.withColumn("salt", salt)
        .groupBy("digest", "salt", "content")
        .agg(
            F.max("doc_id").alias("winner"),
            count("*").alias("size"),
            collect_list("doc_id").alias("members"),
        )
    )
    return aggregated.withColumn(
        "content", when(col("salt").isNotNull(), col("content"))
    )


def _merge_salted_groups(groups: DataFrame) -> DataFrame:
    """Map each salted group's ``winner`` to the overall winner and group size (stage three)."""
    merged = (
        groups.filter(col("salt").isNotNull())
        .groupBy("digest", "content")
        .agg(
            F.max("winner").alias("overall_winner"),
            F.sum("size").alias("overall_size"),
            collect_list("winner").alias("winners"),
        )
    )
    return merged.select(
        explode("winners").alias("winner"), "overall_winner", "overall_size"
    )
