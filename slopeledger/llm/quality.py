"""Score document quality by weak supervision: rules vote, and their accuracies are learned.

No labels are needed. Each rule labels a document good or bad, or abstains. Expectation-maximisation
over the votes on the whole corpus estimates each rule's accuracy on good and on bad documents
(Dawid and Skene, 1979). A document is kept based on its posterior probability of being good given
all its votes, so an incorrect rule can be outvoted by the others.
"""

import string
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, lit, try_divide, when

from slopeledger.llm import corpus
from slopeledger.llm.tasks import map_partitions

GOOD, ABSTAIN, BAD = 1, 0, -1

# The model is fitted on the driver, over at most 3 ** MAX_RULES distinct vote patterns.
MAX_RULES = 12

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset(
    b"the of and to in a is that it for with was der die das und den von zu mit ist nicht "
    b"le la les de des et un une que est el los las y en por con del".split()
)

_WHITESPACE_BYTES = corpus.WHITESPACE.encode()
_SYMBOLS = b"#*$%&|<>"
_NON_LETTERS = bytes(code for code in range(128) if not chr(code).isalpha())
_PROSE_BYTES = (string.ascii_letters + ".,;:!?'\"()-").encode() + bytes(range(128, 256))
_UTF8_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_SENTENCE_END_TABLE = bytes.maketrans(
    b"!?" + _WHITESPACE_BYTES, b".." + b" " * len(_WHITESPACE_BYTES)
)


class QualitySignals(NamedTuple):
    """Text statistics used by the quality rules. Words are delimited by ASCII whitespace."""

    n_words: int
    word_chars: int  # code points in words
    n_symbols: int  # characters among # * $ % & | < >
    n_dup_lines: int  # non-blank lines that duplicate an earlier line
    n_repeat_words: int  # words in a trigram that occurs more than once
    n_lines: int  # non-blank lines
    n_finished_lines: int  # lines ending in terminal punctuation
    n_sentences: int
    n_letters: int  # ASCII letters and all non-ASCII code points
    n_capitals: int
    n_odd_words: int  # words containing a digit or another non-prose character
    n_stop_words: int
    n_distinct_words: int
    n_top_word: int  # occurrences of the most frequent word


def measure(text: bytes) -> QualitySignals:
    """Compute the quality signals of a complete UTF-8 text."""

    def count_bytes(byte_set: bytes) -> int:
        return len(text) - len(text.translate(None, byte_set))

    words = text.split()
    word_counts = Counter(words)
    lines = [line for line in text.split(b"\n") if line.strip()]
    n_code_points = len(text) - count_bytes(_UTF8_CONTINUATION_BYTES)
    return QualitySignals(
        n_words=len(words),
        word_chars=n_code_points - count_bytes(_WHITESPACE_BYTES),
        n_symbols=count_bytes(_SYMBOLS),
        n_dup_lines=len(lines) - len(set(lines)),
        n_repeat_words=_count_repeated_words(words),
        n_lines=len(lines),
        n_finished_lines=sum(line.rstrip()[-1] in b'.!?"' for line in lines),
        n_sentences=(text.translate(_SENTENCE_END_TABLE) + b" ").count(b". "),
        n_letters=n_code_points - count_bytes(_NON_LETTERS),
        n_capitals=count_bytes(string.ascii_uppercase.encode()),
        n_odd_words=len(text.translate(None, _PROSE_BYTES).split()),
        n_stop_words=sum(word_counts.get(word, 0) for word in STOP_WORDS),
        n_distinct_words=len(word_counts),
        n_top_word=max(word_counts.values(), default=0),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    if len(trigram_counts) == len(trigrams):
        return 0
    starts = [
        start for start, trigram in enumerate(trigrams) if trigram_counts[trigram] > 1
    ]
    return len({start + offset for start in starts for offset in range(3)})


def vote(bad: Column, good: Column) -> Column:
    """Build a rule that votes ``BAD`` if ``bad``, else ``GOOD`` if ``good``, else ``ABSTAIN``."""
    return when(bad, BAD).when(good, GOOD).otherwise(ABSTAIN)


def prose_rules() -> dict[str, Column]:
    """Return the default rules, which favour prose over menus, tables, spam and repetition."""

    def prefer_low_ratio(
        numerator: str, denominator: str, good: float, bad: float
    ) -> Column:
        ratio = try_divide(numerator, denominator)
        return vote(bad=ratio > bad, good=ratio <= good)

    def prefer_high_ratio(
        numerator: str, denominator: str, good: float, bad: float
    ) -> Column:
        ratio = try_divide(numerator, denominator)
        return vote(bad=ratio < bad, good=ratio >= good)

    mean_word_length = try_divide("word_chars", "n_words")
    return {
        "word_length": vote(
            bad=~mean_word_length.between(3, 10), good=mean_word_length.between(4, 7)
        ),
        "symbols": prefer_low_ratio("n_symbols", "n_words", good=0.02, bad=0.1),
        "odd_words": prefer_low_ratio("n_odd_words", "n_words", good=0.1, bad=0.3),
        "letters": prefer_high_ratio("n_letters", "word_chars", good=0.9, bad=0.7),
        "capitals": prefer_low_ratio("n_capitals", "n_letters", good=0.1, bad=0.5),
        "stop_words": prefer_high_ratio("n_stop_words", "n_words", good=0.1, bad=0.02),
        "sentences": prefer_high_ratio("n_sentences", "n_words", good=0.04, bad=0.005),
        "finished_lines": prefer_high_ratio(
            "n_finished_lines", "n_lines", good=0.9, bad=0.2
        ),
        "repeated_lines": prefer_low_ratio("n_dup_lines", "n_lines", good=0.1, bad=0.4),
        "repeated_words": prefer_low_ratio(
            "n_repeat_words", "n_words", good=0.2, bad=0.5
        ),
        "vocabulary": prefer_high_ratio(
            "n_distinct_words", "n_words", good=0.4, bad=0.2
        ),
        "top_word": prefer_low_ratio("n_top_word", "n_words", good=0.12, bad=0.25),
    }


@dataclass(frozen=True)
class LabelModel:
    """The class prior of good documents, and each rule's accuracy on good and on bad documents."""

    good_share: float
    on_good: np.ndarray
    on_bad: np.ndarray

    def log_odds(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log odds and each rule's log-likelihood ratios for good and bad votes."""
        return (
            float(np.log(self.good_share / (1 - self.good_share))),
            np.log(self.on_good / (1 - self.on_bad)),
            np.log((1 - self.on_good) / self.on_bad),
        )

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        bias, good_weights, bad_weights = self.log_odds()
        return 1 / (
            1
            + np.exp(
                -(bias + (votes == GOOD) @ good_weights + (votes == BAD) @ bad_weights)
            )
        )

    def posterior_column(self, votes: Column) -> Column:
        bias, good_weights, bad_weights = self.log_odds()
        logit = lit(bias)
        for rule_idx, (good_weight, bad_weight) in enumerate(
            zip(good_weights.tolist(), bad_weights.tolist())
        ):
            logit += lit([bad_weight, 0.0, good_weight])[votes[rule_idx] - BAD]
        return 1 / (1 + exp(-logit))


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, belief: float = 0.05
) -> LabelModel:
    """Fit the label model by EM from vote patterns (one per row) and their document counts.

    The fit is initialised at, and regularised towards, a prior in which each rule passes nearly all
    good documents and catches only some kinds of bad ones. ``belief`` is the prior's weight as a
    fraction of the corpus size. Without the prior, a clean corpus would still be split in two.
    """
    n_rules = votes.shape[1]
    model = prior = LabelModel(0.7, np.full(n_rules, 0.93), np.full(n_rules, 0.4))
    prior_weight = belief * counts.sum() + 10
    voted = votes != ABSTAIN
    voted_good = votes == GOOD
    voted_bad = votes == BAD

    def estimate_accuracy(
        class_counts: np.ndarray,
        correct: np.ndarray,
        prior_accuracy: np.ndarray,
        class_prior: float,
    ):
        return (
            class_counts @ correct + prior_weight * class_prior * prior_accuracy
        ) / (class_counts @ voted + prior_weight * class_prior)

    good_counts = counts * model.posterior(votes)
    for _ in range(500):
        model = LabelModel(
            (good_counts.sum() + prior_weight * prior.good_share)
            / (counts.sum() + prior_weight),
            estimate_accuracy(good_counts, voted_good, prior.on_good, prior.good_share),
            estimate_accuracy(
                counts - good_counts, voted_bad, prior.on_bad, 1 - prior.good_share
            ),
        )
        good_counts, prev_good_counts = counts * model.posterior(votes), good_counts
        if np.abs(good_counts - prev_good_counts).sum() <= 1e-9 * counts.sum():
            break
    return model


def score_quality(
    documents: DataFrame,
    rules: Mapping[str, Column] | None = None,
    threshold: float = 0.5,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> tuple[DataFrame, LabelModel]:
    """Score each document and return the scores along with the fitted label model.

    Each row has the ``QualitySignals`` fields, ``votes``, ``p_good``, ``base_failed`` and ``kept``.
    ``rules`` are ``vote`` expressions over the signals and default to ``prose_rules``. A document
    is kept if ``p_good`` is at least ``threshold``, unless it is ``base_failed``: shorter than
    ``min_words``, or with more than ``max_repeat_percent`` of its words in repeated trigrams.

    Null and empty texts have no words and are not kept. Null and duplicate ids, extra columns and
    empty tables are handled as described in ``slopeledger.llm``.
    """
    rules = prose_rules() if rules is None else rules
    if not 1 <= len(rules) <= MAX_RULES:
        raise ValueError(f"there must be 1 to {MAX_RULES} rules")
    schema = ", ".join(f"{name} long" for name in ("doc_id", *QualitySignals._fields))
    signals = corpus.settle(
        map_partitions(corpus.select_text_bytes(documents), _compute_signals, schema)
    )
    with_votes = signals.withColumn("votes", array(*rules.values()))

    pattern_counts = sorted(with_votes.groupBy("votes").count().collect())
    model = fit_label_model(
        np.array([votes for votes, _ in pattern_counts], int).reshape(-1, len(rules)),
        np.array([count for _, count in pattern_counts], float),
    )
    is_repetitive = 100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    scored = with_votes.select(
        "*",
        model.posterior_column(col("votes")).alias("p_good"),
        ((col("n_words") < min_words) | is_repetitive).alias("base_failed"),
    )
    return (
        scored.withColumn("kept", ~col("base_failed") & (col("p_good") >= threshold)),
        model,
    )


def drop_low_quality(documents: DataFrame) -> DataFrame:
    """Return the documents that ``score_quality`` marks as kept, preserving all columns."""
    scores, _ = score_quality(documents)
    return corpus.exclude_documents(documents, scores.filter(~col("kept")))


def _compute_signals(rows: Iterator[tuple]) -> Iterator[tuple]:
    return ((doc_id, *measure(text)) for doc_id, text in rows)
