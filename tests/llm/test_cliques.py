from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from slopeledger.llm import cliques
from tests.support.tables import collect_sorted_rows


@pytest.mark.parametrize(
    "least", [Fraction(1, 5), Fraction(1, 2), Fraction(3, 4), Fraction(1)]
)
def test_all_pairs_of_near_core_sets_meet_jaccard_threshold(least):
    core = set(range(8))
    all_sets = (
        set(tokens) for size in range(13) for tokens in combinations(range(12), size)
    )

    near_core_sets = [
        tokens
        for tokens in all_sets
        if cliques.is_near_core(len(tokens), len(tokens & core), 8, least)
    ]

    assert core in near_core_sets
    assert all(
        len(a & b) >= least * len(a | b) for a, b in combinations(near_core_sets, 2)
    )


def test_clique_includes_similar_sets_across_signatures_and_excludes_dissimilar_sets(
    spark,
):
    # Node n lacks token n of 40, so node 0 has a unique signature. Node 99 lacks ten tokens.
    tokens_by_node = {node: np.delete(np.arange(40), node) for node in range(20)} | {
        99: np.arange(30)
    }
    token_sets = spark.createDataFrame(
        [
            (node, 2, len(tokens), tokens.tobytes(), int(tokens[0]))
            for node, tokens in tokens_by_node.items()
        ],
        "node long, copies long, size long, tokens binary, signature long",
    )

    result = cliques.find_cliques(token_sets, Fraction(3, 4), family_size=10)

    assert collect_sorted_rows(result) == [(node, 0, 38) for node in range(20)]
