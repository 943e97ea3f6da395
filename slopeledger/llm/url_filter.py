"""Classify URLs against a list of allow and block rules of any size, using an equi-join.

Each URL is expanded into the lookup expressions that a rule could match: a host suffix followed by
a path prefix. The first four bytes of an expression's digest are the join key for candidate rules,
and the full digest confirms the match. No Python code runs on the executors.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    conv,
    explode,
    explode_outer,
    flatten,
    left,
    length,
    lit,
    octet_length,
    regexp_extract,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
    zeroifnull,
)

from slopeledger.llm import corpus
from slopeledger.operators.grouping import skew_join

VERDICTS = ("allow", "block")

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_BYTES_PER_RULE = 200


def create_rules_df(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a rules DataFrame from a short list of ``(verdict, host, path)`` tuples."""
    rules_array = lit([list(rule) for rule in rules]).cast("array<array<string>>")
    exploded_df = spark.range(1, numPartitions=1).select(
        explode(rules_array).alias("rule")
    )
    return exploded_df.selectExpr(
        "rule[0] AS verdict", "rule[1] AS host", "rule[2] AS path"
    )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    prefix_bytes: int = 4,
    broadcast_bytes: int = 32 << 20,
) -> DataFrame:
    """Return each page's ``page_id``, ``host``, ``path``, best matching ``rule`` and ``verdict``.

    ``rules`` has ``verdict``, ``host`` and ``path`` columns. A rule matches its host and all
    subdomains if the URL's path starts with the rule's path. The longest rule takes precedence;
    ties go to the longer host, then to block. If no rule matches, ``rule`` is null and the verdict
    is ``default``.

    A URL that is null or has no ``://`` has an empty host and path. A null ``page_id`` is treated
    like any other id, and rows are deduplicated by id, host and path. Other columns are ignored.
    Rules without a host or a known verdict are ignored, and a null path matches the whole host.
    Either table may be empty. Rules are broadcast if their estimated size is at most
    ``broadcast_bytes``.
    """
    if default not in VERDICTS or not 1 <= prefix_bytes <= 7:
        raise ValueError("default must be allow or block, and prefix_bytes from 1 to 7")
    rules = _filter_valid_rules(rules)
    label_counts, path_lengths, estimated_bytes = rules.agg(
        collect_set(size(split("host", r"\."))),
        collect_set(length("path")),
        zeroifnull(F.sum(octet_length("rule") + _BYTES_PER_RULE)),
    ).first()
    digest_prefix = conv(F.hex(substring("digest", 1, prefix_bytes)), 16, 10).cast(
        "long"
    )

    precedence = struct(length("rule"), length("host"), "verdict", "rule")
    rule_index_df = (
        rules.select(
            _host_path_digest(col("host"), col("path")).alias("digest"),
            precedence.alias("fit"),
        )
        .groupBy("digest")
        .agg(F.max("fit").alias("fit"))
        .select(
            digest_prefix.alias("prefix"), col("digest").alias("rule_digest"), "fit"
        )
    )
    expressions_df = (
        _parse_urls(pages)
        .withColumn(
            "digest", explode_outer(_expression_digests(label_counts, path_lengths))
        )
        .withColumn("prefix", digest_prefix)
    )
    if estimated_bytes <= broadcast_bytes:
        candidates_df = expressions_df.join(broadcast(rule_index_df), "prefix", "left")
    else:
        candidates_df = skew_join(expressions_df, rule_index_df, "prefix", "left")

    best_match = F.max(when(col("digest") == col("rule_digest"), col("fit")))
    return candidates_df.groupBy("page_id", "host", "path").agg(
        best_match["rule"].alias("rule"),
        coalesce(best_match["verdict"], lit(default)).alias("verdict"),
    )


def _filter_valid_rules(rules: DataFrame) -> DataFrame:
    valid_df = rules.filter(
        (col("host") != "") & col("verdict").isin(*VERDICTS)
    ).select(
        "verdict",
        corpus.ascii_lower(col("host")).alias("host"),
        coalesce("path", lit("")).alias("path"),
    )
    return valid_df.withColumn("rule", concat("host", "path"))


def _parse_urls(pages: DataFrame) -> DataFrame:
    url = coalesce("url", lit(""))
    return pages.select(
        "page_id",
        corpus.ascii_lower(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias(
            "host"
        ),
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
    )


def _host_path_digest(host: Column, path: Column) -> Column:
    # A URL's host and path cannot contain "#", so it is an unambiguous delimiter.
    return unhex(sha2(concat(host, lit("#"), path), 256))


def _expression_digests(label_counts: list[int], path_lengths: list[int]) -> Column:
    """Return the digests of a URL's host suffix and path prefix combinations.

    Only label counts and path lengths used by some rule are generated, which bounds the fan-out
    even for very long URLs.
    """
    counts, lengths = (
        lit(sorted(values)).cast("array<int>")
        for values in (label_counts, path_lengths)
    )
    host_suffixes = transform(
        counts, lambda n: call_function("substring_index", col("host"), lit("."), -n)
    )
    path_prefixes = array_distinct(transform(lengths, lambda n: left(col("path"), n)))
    return flatten(
        transform(
            array_distinct(host_suffixes),
            lambda host: transform(
                path_prefixes, lambda path: _host_path_digest(host, path)
            ),
        )
    )
