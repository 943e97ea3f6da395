"""Brute-force reference implementations of the operators that cannot be expressed in SQL.

Input texts must be ordered by document ID.
"""

import re
from fractions import Fraction
from itertools import combinations

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def ascii_lower(text: str) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text)


def compute_base_counts(text: str) -> tuple:
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigram_starts = {}
    for start in range(len(words) - 2):
        trigram_starts.setdefault(" ".join(words[start : start + 3]), []).append(start)
    repeated_positions = {
        pos + n
        for starts in trigram_starts.values()
        if starts[1:]
        for pos in starts
        for n in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        sum(line in lines[:index] for index, line in enumerate(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def find_similar_documents(
    texts: dict[int, str], n: int = 5, threshold=Fraction(3, 4)
) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = WORD_PATTERN.findall(ascii_lower(text))
        starts = range(max(len(words) - n + 1, 1)) if words else ()
        shingles[doc_id] = {" ".join(words[start : start + n]) for start in starts}
    degrees = dict.fromkeys(texts, 0)
    components = {doc_id: {doc_id} for doc_id in texts}
    for a, b in combinations(texts, 2):
        min_size, max_size = sorted((len(shingles[a]), len(shingles[b])))
        if (
            not min_size
            or min_size * threshold.denominator < max_size * threshold.numerator
        ):
            continue
        overlap = len(shingles[a] & shingles[b])
        if overlap and Fraction(overlap, min_size + max_size - overlap) >= threshold:
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingles[doc_id]), min(components[doc_id]), degrees[doc_id])
        for doc_id in texts
    ]


def remove_duplicate_substrings(texts: dict[int, str], length: int = 50) -> list[tuple]:
    seen, rows = set(), []
    for doc_id, text in texts.items():
        data = text.encode()
        windows = [
            data[start : start + length] for start in range(len(data) - length + 1)
        ]
        removal_mask = bytearray(len(data))
        for start, window in enumerate(windows):
            if window in seen:
                removal_mask[start : start + length] = b"x" * length
        seen.update(windows)
        deduplicated = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        rows.append(
            (
                doc_id,
                len(data),
                removal_mask.count(b"x"),
                len(re.findall(b"x+", removal_mask)),
                deduplicated,
            )
        )
    return rows
