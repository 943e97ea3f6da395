import zlib

import pytest

from slopeledger.llm import queries, sharding
from tests.support.tables import collect_sorted_rows


def assert_balanced(sharded_df, num_shards: int) -> None:
    rows = sharded_df.select("shard", "slot", "size").toPandas()
    target_size = rows["size"].sum() / num_shards
    assert set(rows.shard) <= set(range(num_shards))
    for shard in range(num_shards):
        assert sorted(rows.slot[rows.shard == shard]) == list(
            range(sum(rows.shard == shard))
        )
        boundary_error = abs(
            rows["size"][rows.shard < shard].sum() - shard * target_size
        )
        assert boundary_error <= 1 + max(0.001 * target_size, *(rows["size"] / 2), 0)


def test_assigns_each_document_one_slot_in_a_balanced_shard(spark, corpus):
    sharded_df = queries.balanced_shards(spark, corpus.folder)

    assert collect_sorted_rows(sharded_df.drop("shard", "slot")) == [
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()), "bytes", None)
        for doc_id, text in corpus.texts.items()
    ]
    assert_balanced(sharded_df, 24)


@pytest.mark.parametrize("shards", [1, 3, 10])
def test_splits_only_groups_that_must_span_a_shard_boundary(spread_out, shards):
    text_expr = "if(id % 3 = 1, 'a third of all rows', repeat(string(id div 3), 1 + id div 3 % 5))"
    documents_df = spread_out.range(60_000).selectExpr(
        "id AS doc_id", f"{text_expr} AS text"
    )

    sharded_df = sharding.assign_shards(documents_df, shards)

    assert_balanced(sharded_df, shards)
    split_groups_df = (
        sharded_df.select("text", "shard")
        .distinct()
        .groupBy("text")
        .count()
        .where("count > 1")
    )
    assert set(collect_sorted_rows(split_groups_df, "text")) <= {
        ("a third of all rows",)
    }


def test_written_shards_are_complete_and_independent_of_partitioning(
    spark, odd, tmp_path
):
    sharded_df = sharding.assign_shards(odd.rows, 3)
    sharding.write_shards(
        sharding.assign_shards(odd.rows.repartition(5), 3), str(tmp_path / "out")
    )

    written_df = spark.read.parquet(str(tmp_path / "out"))

    assert collect_sorted_rows(written_df, *sharded_df.columns) == collect_sorted_rows(
        sharded_df
    )
    assert_balanced(written_df, 3)
