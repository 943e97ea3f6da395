from fractions import Fraction
from random import Random

import pytest

from slopeledger.llm import cliques, jaccard, queries
from tests.llm import by_hand, corpora
from tests.support.tables import collect_sorted_rows


def test_components_and_degrees_match_brute_force(spark, corpus):
    result = queries.near_copies(spark, corpus.folder)

    assert collect_sorted_rows(result) == by_hand.find_similar_documents(corpus.texts)


def test_threshold_is_inclusive_and_long_chain_forms_one_component(spark):
    # Each text shares six of its seven words with the next: a Jaccard similarity of exactly 6 / 8.
    ids = Random(6).sample(range(60), 60)
    texts = {
        doc_id: " ".join(map(str, range(n, n + 7))) for n, doc_id in enumerate(ids)
    }

    result = jaccard.find_near_duplicates(corpora.table(spark, texts), n=1)

    assert collect_sorted_rows(result) == [
        (n, 7, 0, 1 if n in (ids[0], ids[-1]) else 2) for n in range(60)
    ]


@pytest.mark.parametrize(
    "least, group_size", [(Fraction(3, 4), 7), (Fraction(2, 5), 64)]
)
def test_finds_all_edges_when_cluster_spans_many_groups(spread_out, least, group_size):
    rng = Random(group_size)
    texts = [corpora.generate_prose(rng, 40) for _ in range(3)]
    while len(texts) < 300:
        parent = rng.choice([texts[0], rng.choice(texts)])
        texts.append(
            corpora.apply_random_edits(rng, parent, rng.randint(0, 4))[
                : rng.randint(200, 400)
            ]
        )
    texts = dict(enumerate(texts))

    documents = corpora.table(spread_out, texts)
    result = jaccard.find_near_duplicates(documents, 2, float(least), group_size)

    assert collect_sorted_rows(result) == by_hand.find_similar_documents(
        texts, 2, least
    )


@pytest.mark.parametrize("with_blank_form", [False, True])
def test_templated_documents_match_only_when_threshold_is_met(spark, with_blank_form):
    # Documents with long suffixes are too dissimilar to each other, but some match the bare template.
    template = corpora.generate_prose(Random(2), 100)
    suffix_lengths = [2, 2, 2, 30, 30, 30, 32, 32, 40, 40] + [0] * with_blank_form
    texts = {
        doc_id: " ".join(
            [template, *(f"entry{doc_id}.{index}" for index in range(length))]
        )
        for doc_id, length in enumerate(suffix_lengths)
    }

    result = jaccard.find_near_duplicates(corpora.table(spark, texts))

    assert collect_sorted_rows(result) == by_hand.find_similar_documents(texts)
    assert collect_sorted_rows(result)[7][2:] == ((0, 1) if with_blank_form else (7, 0))


def test_edges_within_between_and_outside_cliques_match_brute_force(spark, monkeypatch):
    rng = Random(3)
    original_find_cliques = cliques.find_cliques
    members = []
    words = [f"word{number}" for number in range(400)]
    # Five overlapping originals, each with many lightly edited and a few heavily edited variants.
    originals = [" ".join(words[start : start + 100]) for start in range(0, 125, 25)]
    edit_counts = [0, 0, *[1, 2, 3] * 8, 10, 14, 18]
    texts = dict(
        enumerate(
            corpora.apply_random_edits(rng, text, n)
            for text in originals
            for n in edit_counts
        )
    )

    def find_and_record(*args):
        cliques_df = original_find_cliques(*args)
        members.extend(cliques_df.collect())
        return cliques_df

    monkeypatch.setattr(cliques, "find_cliques", find_and_record)
    result = jaccard.find_near_duplicates(
        corpora.table(spark, texts), 2, 0.5, group_size=6
    )

    assert collect_sorted_rows(result) == by_hand.find_similar_documents(
        texts, 2, Fraction(1, 2)
    )
    assert len({member.clique for member in members}) > 1
