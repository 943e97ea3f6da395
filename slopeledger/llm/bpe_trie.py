"""Batch byte-pair encoding using a depth-first traversal of a trie of words.

Removing the last token from an encoding leaves the encoding of the remaining prefix. Each trie node
therefore only stores the last token of its prefix, shared by all words below that node. It is the
unique token that ends at the node and that no merge would have joined with the preceding token
(Berglund and van der Merwe, 2023).
"""

from array import array
from collections.abc import Iterable, Iterator, Mapping, Sequence

_START = -1
_MAX_CACHE_SIZE = 1_000_000


def iter_trie_branches(words: Iterable[str]) -> Iterator[tuple[int, str]]:
    """Yield ``(common prefix length with the previous word, word)`` for each sorted word.

    Sorted order is a depth-first traversal of the words' trie. Each word adds one branch, whose
    nodes are the word's symbols after the common prefix.
    """
    prev_word = ""
    for word in words:
        prefix_len = 0
        for char, prev_char in zip(word, prev_word):
            if char != prev_char:
                break
            prefix_len += 1
        yield prefix_len, word
        prev_word = word


class TrieEncoder:
    """Encodes words using a BPE vocabulary and merge list. Each character is one symbol."""

    def __init__(
        self, vocabulary: Mapping[str, int], merges: Sequence[tuple[str, str]]
    ):
        merged_ids = [vocabulary[left + right] for left, right in merges]
        pairs = [(vocabulary[left], vocabulary[right]) for left, right in merges]
        symbol_ids = [token for text, token in vocabulary.items() if len(text) == 1]
        if merged_ids != sorted(set(merged_ids)) or any(
            token <= max(pair)
            for token, pair in zip(merged_ids[:1] + merged_ids, [symbol_ids, *pairs])
        ):
            raise ValueError(
                "token ids must ascend in the order of the merges that make them"
            )
        self._parts = dict(zip(merged_ids, pairs))
        self._merged = dict(zip(pairs, merged_ids))

        reachable = set(symbol_ids)
        for token, (left, right) in self._parts.items():
            if (
                left in reachable
                and right in reachable
                and self._apart(left, right, token)
            ):
                reachable.add(token)
        self._tokens = {
            text: token for text, token in vocabulary.items() if token in reachable
        }
        self._prefixes = {
            text[:end] for text in self._tokens for end in range(len(text) + 1)
        }
        self._forget()

    def encode(self, words: Iterable[str]) -> Iterator[bytes]:
        """Yield each word's token ids as packed uint32s. The words must be sorted."""
        if self._remembered > _MAX_CACHE_SIZE:
            self._forget()
        # One (matcher state, last token, token length) entry per node on the current trie path.
        path = [(self._state(""), _START, 0)]
        for depth, word in iter_trie_branches(words):
            del path[depth + 1 :]
            state = path[depth][0]
            for symbol in word[depth:]:
                state = state[0].get(symbol) or self._advance(state, symbol)
                for length, token, compatibility_cache in state[1]:
                    prev_token = path[-length][1]
                    is_compatible = compatibility_cache.get(prev_token)
                    if is_compatible is None:
                        is_compatible = compatibility_cache[prev_token] = self._apart(
                            prev_token, token
                        )
                        self._remembered += 1
                    if is_compatible:
                        break
                path.append((state, token, length))

            ids = array("I")
            depth = len(word)
            while depth:
                _, token, length = path[depth]
                ids.append(token)
                depth -= length
            ids.reverse()
            yield ids.tobytes()

    def _apart(self, left: int, right: int, rank_limit: float = float("inf")) -> bool:
        """Check that no merge ranked below ``rank_limit`` crosses the boundary between two tokens.

        The merges that built the tokens are undone in reverse order. For equal ranks, the leftmost
        merge applies first.
        """
        while self._merged.get((left, right), rank_limit) >= rank_limit:
            parts = self._parts.get(max(left, right))
            if parts is None:
                return True
            if left > right:
                rank_limit, left = left, parts[1]
            else:
                rank_limit, right = right + 1, parts[0]
        return False

    def _state(self, text: str) -> tuple[dict, list, str]:
        """Return the matcher state for ``text``, the path's longest suffix that is a token prefix.

        A state holds its cached transitions, the tokens that end there (longest first) and ``text``.
        """
        if text not in self._states:
            matches = self._state(self._longest_start(text[1:]))[1] if text else []
            if text in self._tokens:
                matches = [(len(text), self._tokens[text], {_START: True}), *matches]
            self._states[text] = ({}, matches, text)
        return self._states[text]

    def _advance(
        self, state: tuple[dict, list, str], symbol: str
    ) -> tuple[dict, list, str]:
        if symbol not in self._tokens:
            raise ValueError(f"the vocabulary has no symbol {symbol!r}")
        transitions, _, text = state
        transitions[symbol] = self._state(self._longest_start(text + symbol))
        self._remembered += 1
        return transitions[symbol]

    def _longest_start(self, text: str) -> str:
        while text not in self._prefixes:
            text = text[1:]
        return text

    def _forget(self) -> None:
        self._states = {}
        self._remembered = 0
