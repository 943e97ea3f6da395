"""Tests for line dedup, exact dedup and URL filtering. All texts and URLs are synthetic."""

import re
from importlib.resources import files
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, size
from pyspark.sql.pandas.types import from_arrow_schema

from slopeledger.llm import corpus as helpers
from slopeledger.llm import exact_dedup, line_dedup, queries, url_filter
from tests.llm import corpora
from tests.support.tables import (
    to_multiset,
    get_physical_plan,
    query,
    collect_sorted_rows,
)


def assert_matches_sql(job, spark, folder: str, reference_folder: str) -> None:
    statement = (files("slopeledger.llm") / "sql" / f"{job.__name__}.sql").read_text(
        "utf-8"
    )
    expected = query(reference_folder, statement).to_arrow_table()

    result = job(spark, folder)

    assert (
        result.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    assert to_multiset(result.collect()) == to_multiset(expected.to_pylist())


@pytest.mark.parametrize("job", [queries.deduplicated_lines, queries.exact_copies])
def test_deduplication_matches_reference_sql(spark, corpus, tmp_path, job):
    clean_documents = corpora.table(spark, corpus.texts).toArrow().to_pandas()
    clean_documents.astype({"text": "string"}).to_parquet(
        tmp_path / "documents.parquet"
    )

    assert_matches_sql(job, spark, corpus.folder, str(tmp_path))


@pytest.mark.parametrize(
    "job", [queries.deduplicated_lines, queries.exact_copies, queries.url_verdicts]
)
def test_plans_have_no_python_udfs_or_cross_joins(spark, sample, written_plans, job):
    session = spark.newSession()

    plans = "".join([get_physical_plan(job(session, sample)), *written_plans[session]])

    assert not re.search("Python|Pandas|Arrow|RDD|Cartesian|NestedLoop", plans)


def test_line_dedup_keeps_all_occurrences_in_first_document_only(spark):
    documents = corpora.table(
        spark,
        {
            7: "top\n  BACK TO TOP \nown line of seven\nown line of seven\nback to top",
            3: "back to top\ntop\nback to top",
            9: "Back to top",
        },
    )

    bitmaps = line_dedup.build_keep_bitmaps(documents)

    assert collect_sorted_rows(bitmaps) == [
        (3, 3, 0, [(0, 3)]),
        (7, 5, 2, [(0, 1), (2, 2)]),
        (9, 1, 1, []),
    ]
    assert collect_sorted_rows(
        line_dedup.apply_bitmaps(documents, bitmaps), "doc_id", "text"
    ) == [
        (3, "back to top\ntop\nback to top"),
        (7, "top\nown line of seven\nown line of seven"),
        (9, ""),
    ]


@pytest.fixture(scope="module")
def lopsided(spread_out):
    """Return 3,000 skewed documents: a third share one text and the rest are duplicate pairs."""
    text_expr = (
        "if(id % 3 = 1, 'The same old line', concat('Document number ', id div 3))"
    )
    return spread_out.range(0, 3000, 1, 8).selectExpr(
        "id AS doc_id", f"{text_expr} AS text"
    )


def test_line_dedup_keeps_skewed_line_once(lopsided):
    unchanged_documents = line_dedup.build_keep_bitmaps(lopsided).where("n_dropped = 0")

    assert collect_sorted_rows(unchanged_documents, "doc_id") == sorted(
        (n,) for n in [1, *range(0, 3000, 3)]
    )


def test_large_duplicate_group_is_not_collected_into_one_row(lopsided, monkeypatch):
    materialized_dfs = []
    original_settle = helpers.settle
    monkeypatch.setattr(
        helpers,
        "settle",
        lambda df: materialized_dfs.append(original_settle(df)) or materialized_dfs[-1],
    )

    groups = exact_dedup.find_exact_duplicates(lopsided)

    assert collect_sorted_rows(groups, "doc_id", "keep_id", "group_size") == [
        (n, 2998, 1000) if n % 3 == 1 else (n, n // 3 * 3 + 2, 2) for n in range(3000)
    ]
    assert materialized_dfs[0].agg(F.max(size("members"))).first()[0] == 1000 // 8


def test_hash_collisions_are_resolved_by_comparing_content(odd):
    result = exact_dedup.find_exact_duplicates(
        odd.rows, digest=lambda text: length(text) % 2
    )

    expected = exact_dedup.find_exact_duplicates(odd.rows)
    assert collect_sorted_rows(result.drop("digest")) == collect_sorted_rows(
        expected.drop("digest")
    )


def test_url_verdicts_match_reference_sql(spark, larger_sample):
    assert_matches_sql(queries.url_verdicts, spark, larger_sample, larger_sample)


def test_classify_urls_handles_edge_cases(spark):
    long_host = "." * 9999 + "net"
    long_path = "/es" * 9999
    expected = {
        None: ("", "", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "http://example.com": ("example.com", "", None, "allow"),
        "http://example.com?x=/en/": ("example.com", "", None, "allow"),
        "http://A.Example.COM/en/#a/b": (
            "a.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "://x.www.example.com/en/": (
            "x.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "a://É.net/fr/\nb://c": ("É.net", "/fr/\nb://c", "net/fr/", "block"),
        "a://net:80/fr/": ("net:80", "/fr/", None, "allow"),
        f"a://{long_host}{long_path}": (long_host, long_path, "net/es/", "block"),
    }
    rows = [(page_id or None, url, "clash") for page_id, url in enumerate(expected)]
    pages = spark.createDataFrame(rows * 2, "page_id long, url string, host string")
    rules = url_filter.create_rules_df(spark, queries.URL_RULES)

    assert [
        row[1:] for row in collect_sorted_rows(url_filter.classify_urls(pages, rules))
    ] == [*expected.values()]
    assert url_filter.classify_urls(pages.limit(0), rules).isEmpty()
    result_without_rules = url_filter.classify_urls(
        pages, url_filter.create_rules_df(spark, []), default="block"
    )
    assert set(collect_sorted_rows(result_without_rules, "rule", "verdict")) == {
        (None, "block")
    }


def test_resolves_prefix_collisions_and_rule_ties_without_broadcast(spread_out):
    rng = Random(2)

    def generate_host_and_path(max_length: int) -> tuple[str, str]:
        host = ".".join(rng.choices("abc", k=rng.randint(2, max_length)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(1, max_length)))

    rules = [
        (rng.choice(url_filter.VERDICTS), *generate_host_and_path(4))
        for _ in range(300)
    ]
    pages = [generate_host_and_path(5) for _ in range(300)]
    urls = [f"https://{host}{path}" for host, path in pages]

    def build_expected_row(host: str, path: str) -> tuple:
        matching_rules = [
            (len(suffix + prefix), len(suffix), verdict, suffix + prefix)
            for verdict, suffix, prefix in rules
            if f".{host}".endswith(f".{suffix}") and path.startswith(prefix)
        ]
        _, _, verdict, rule = max(matching_rules, default=(0, 0, "allow", None))
        return host, path, rule, verdict

    result = url_filter.classify_urls(
        spread_out.createDataFrame(enumerate(urls), ["page_id", "url"]),
        spread_out.createDataFrame(
            [*rules, (None, None, None)], ["verdict", "host", "path"]
        ),
        prefix_bytes=1,
        broadcast_bytes=0,
    )

    assert [row[1:] for row in collect_sorted_rows(result)] == [
        build_expected_row(*page) for page in pages
    ]
