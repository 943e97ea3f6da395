"""Quality filter tests. The low-quality texts are synthetic and deliberately corrupted."""

from random import Random

import numpy as np
import pytest

from slopeledger.llm import quality, queries
from tests.llm import by_hand, corpora
from tests.support.tables import collect_sorted_rows


def test_base_counts_match_brute_force(spark, corpus):
    verdicts = collect_sorted_rows(queries.quality_verdicts(spark, corpus.folder))

    expected = [
        (doc_id, *by_hand.compute_base_counts(text))
        for doc_id, text in corpus.texts.items()
    ]
    assert [row[:-2] for row in verdicts] == expected
    assert all(
        kept == (not base_failed and p_good >= 0.5)
        for *_, base_failed, kept, p_good in verdicts
    )


def test_verdicts_match_held_out_labels(spark, larger_sample):
    labels_df = spark.read.parquet(f"{larger_sample}/labels.parquet")
    verdicts_df = queries.quality_verdicts(spark, larger_sample).where(
        "NOT base_failed"
    )

    keep_rate_by_label = (
        verdicts_df.join(labels_df, "doc_id").toPandas().groupby("quality").kept.mean()
    )

    assert keep_rate_by_label[1] >= 0.99 and keep_rate_by_label[0] <= 0.05


def test_label_model_recovers_accuracies_from_unlabeled_votes():
    rng = np.random.default_rng(0)
    accuracy_on_good = np.array([0.95, 0.9, 0.9, 0.6, 0.55])
    accuracy_on_bad = np.array([0.9, 0.85, 0.6, 0.5, 0.55])
    is_good = rng.random((50_000, 1)) < 0.7
    is_correct = rng.random((len(is_good), 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct == is_good, quality.GOOD, quality.BAD) * (
        rng.random(is_correct.shape) < 0.8
    )

    model = quality.fit_label_model(
        *np.unique(votes, axis=0, return_counts=True), belief=0
    )

    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert np.allclose(
        [model.on_good, model.on_bad], [accuracy_on_good, accuracy_on_bad], atol=0.03
    )
    majority_vote_accuracy = np.mean((votes.sum(axis=1) >= 0) == is_good.ravel())
    assert (
        np.mean((model.posterior(votes) >= 0.5) == is_good.ravel())
        > majority_vote_accuracy + 0.03
    )


@pytest.mark.parametrize("junk", [0, 12])
def test_keeps_clean_documents_and_tolerates_one_failed_rule(spark, junk):
    rng = Random(3)
    clean_texts = [corpora.generate_prose(rng, 100) for _ in range(60)]
    unfinished_text = clean_texts[0].replace("\n", " ") + " and so"
    corrupted_texts = [
        text.replace(" ", rng.choice([" | ", "### "])) for text in clean_texts[:junk]
    ]
    documents_df = corpora.table(
        spark, dict(enumerate([unfinished_text, *clean_texts, *corrupted_texts]))
    )

    scores_df, _ = quality.score_quality(documents_df)

    rows = collect_sorted_rows(scores_df, "doc_id", "kept", "votes")
    assert rows[0][2].count(quality.BAD) == 1
    assert [kept for _, kept, _ in rows] == [True] * 61 + [False] * junk
