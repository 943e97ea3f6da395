"""Corpus pipeline tests. All texts are synthetic; low-quality ones are deliberately corrupted."""

from random import Random

import pytest

import corpus_pipeline
from slopeledger.llm.corpus import settle
from tests.llm import corpora
from tests.support.tables import collect_sorted_rows


def test_each_stage_processes_previous_stage_output(spark):
    rng = Random(8)
    first, second, third, passage = (corpora.generate_prose(rng, 200) for _ in range(4))
    texts = {
        1: first,
        2: first.replace("The", "the"),
        3: corpora.apply_random_edits(rng, first, 2),
        4: f"{second}\n{passage}",
        5: f"{passage} {third}",
        6: third.replace(" ", "### "),
        7: None,
    }
    df, doc_ids_by_stage = corpora.table(spark, texts), []

    for _, stage in corpus_pipeline.STAGES:
        previous_df, df = df, settle(stage(spark, df, ""))
        doc_ids_by_stage.append(
            [doc_id for (doc_id,) in collect_sorted_rows(df, "doc_id")]
        )

    assert doc_ids_by_stage == [
        [1, 2, 3, 4, 5],
        [2, 3, 4, 5],
        [2, 4, 5],
        [2, 4, 5],
        [2, 4, 5],
    ]
    assert collect_sorted_rows(previous_df) == [
        (2, texts[2]),
        (4, texts[4]),
        (5, f" {third}"),
    ]


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES[:-1]).values())
def test_stage_preserves_columns_and_unique_ids_for_edge_case_documents(
    spark, odd, stage
):
    result_df = stage(spark, odd.rows, odd.folder)

    rows = collect_sorted_rows(result_df.drop("text"))
    assert result_df.dtypes == odd.rows.dtypes
    assert (
        0
        < len(rows)
        == len({row[0] for row in rows} & odd.texts.keys())
        < len(odd.texts)
    )
    assert set(rows) <= set(collect_sorted_rows(odd.rows.drop("text")))


def test_empty_corpus_produces_no_sequences(spark, no_documents):
    assert corpus_pipeline.run(spark, no_documents.folder).collect() == []
