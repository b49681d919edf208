"""Vectorized fuzzy matching against a trie of terms using Levenshtein automata."""

from collections.abc import Iterable, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playlens.llm.disguises import deobfuscate_words
from playlens.llm.ragged import (
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
)
from playlens.llm.texts import code_points, map_characters

STEM_WILDCARD = "*"
# Automaton states are stored in a 64-bit mask, which limits the term length.
MAX_TERM_LENGTH = 48
_MAX_EDITS = 2
_EDIT_DISCOUNT = 0.7
_WORD_BATCH_SIZE = 4096
_ONE = np.uint64(1)


def max_edits_for_term(term: str) -> int:
    """Return the allowed edits: 0 for stems and very short terms, 2 for long terms, otherwise 1."""
    return 0 if term.endswith(STEM_WILDCARD) else (len(term) >= 4) + (len(term) >= 9)


class Lexicon:
    """Weighted lowercase terms, with an allowlist (``innocent``) of words that never match.

    A term ending in ``*`` is a stem and matches by prefix. Other terms also match misspellings,
    with the weight discounted for each insertion, deletion, substitution or adjacent
    transposition. Obfuscated words, such as ``l0o0ser``, are also matched in normalized form.
    """

    def __init__(self, terms: Mapping[str, float], innocent: Iterable[str] = ()):
        self.terms = dict(terms)
        self.innocent = pa.array(sorted(innocent), pa.string())
        literals = {term: term.removesuffix(STEM_WILDCARD) for term in self.terms}
        if not all(
            0 < len(literal) <= MAX_TERM_LENGTH for literal in literals.values()
        ):
            raise ValueError(f"a term must have 1 to {MAX_TERM_LENGTH} characters")
        prefixes = {
            word[:n] for word in literals.values() for n in range(1, len(word) + 1)
        }
        # Sort by length, then lexicographically, so each node's children get consecutive ids.
        paths = ["", *sorted(prefixes, key=lambda prefix: (len(prefix), prefix))]
        node_ids = {path: node_id for node_id, path in enumerate(paths)}
        self._symbols = {
            char: i for i, char in enumerate(sorted({p[-1] for p in prefixes}), 1)
        }
        self._symbol = np.array([self._symbols.get(path[-1:], 0) for path in paths])
        parents = np.array([node_ids[path[:-1]] for path in paths[1:]], np.int64)
        self._children = np.bincount(parents, minlength=len(paths))
        self._first_child = 1 + lengths_to_offsets(self._children)
        # Per node: match weight by edit count, stem weight, and max edits allowed in its subtree.
        self._word_weight = np.zeros((_MAX_EDITS + 1, len(paths)))
        self._stem_weight = np.zeros(len(paths))
        self._reach = np.zeros(len(paths), np.int64)
        for term, literal in literals.items():
            max_edits = max_edits_for_term(term)
            weight = self.terms[term]
            if term.endswith(STEM_WILDCARD):
                self._stem_weight[node_ids[literal]] = weight
            else:
                discounts = _EDIT_DISCOUNT ** np.arange(max_edits + 1)
                self._word_weight[: max_edits + 1, node_ids[literal]] = (
                    weight * discounts
                )
            path = [node_ids[literal[:n]] for n in range(len(literal) + 1)]
            self._reach[path] = np.maximum(self._reach[path], max_edits)

    def match(self, words: pa.Array) -> np.ndarray:
        """Return the weight of the best match for each lowercase word, or 0 if there is none."""
        weights = self._weights(words)
        indices, normalized = deobfuscate_words(words)
        weights[indices] = np.maximum(
            weights[indices], self._excused(normalized, self._weights(normalized))
        )
        return self._excused(words, weights)

    def _weights(self, words: pa.Array) -> np.ndarray:
        starts = range(0, len(words), _WORD_BATCH_SIZE)
        return np.concatenate(
            [[], *(self._walk(words.slice(i, _WORD_BATCH_SIZE)) for i in starts)]
        )

    def _excused(self, words: pa.Array, weights: np.ndarray) -> np.ndarray:
        """Zero the weights of allowlisted words in place and return ``weights``."""
        matched = np.flatnonzero(weights)
        is_allowlisted = pc.is_in(words.take(matched).cast(pa.string()), self.innocent)
        weights[matched[is_allowlisted.to_numpy(zero_copy_only=False)]] = 0
        return weights

    def _transitions(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the transition bitmask for each word and symbol, and each word's final state."""
        # Truncation is safe: no term can reach the 62nd character or match a whole word that long.
        codes, offsets = code_points(pc.utf8_slice_codeunits(words, 0, 62))
        word_ids = offsets_to_row_indices(offsets)
        symbols = map_characters(
            codes, lambda char: self._symbols.get(char, 0), np.int64
        )
        transitions = np.zeros((len(words), len(self._symbols) + 1), np.uint64)
        states = _ONE << (np.arange(1, len(codes) + 1) - offsets[word_ids]).astype(
            np.uint64
        )
        np.add.at(
            transitions.ravel(), word_ids * transitions.shape[1] + symbols, states
        )
        return transitions, _ONE << np.diff(offsets).astype(np.uint64)

    def _walk(self, words: pa.Array) -> np.ndarray:
        """Traverse the trie breadth-first with each word's automaton, pruning dead branches.

        Bit i of ``states[e]`` is set if the current path is within e edits of the word's first i
        characters (Wu and Manber, 1992). ``pending_swaps[e]`` holds the states of ``states[e + 1]``
        reached if the next symbol completes a transposition (Hyyrö, 2003).
        """
        transitions, final_states = self._transitions(words)
        best_weights = np.zeros(len(words))
        word = np.arange(len(words))
        node = np.zeros(len(words), np.int64)
        states = [
            np.full(len(words), (2 << e) - 1, np.uint64)
            for e in range(self._reach[0] + 1)
        ]
        pending_swaps = [np.zeros_like(state) for state in states[1:]]
        while len(word):
            fanout = self._children[node]
            word = word.repeat(fanout)
            node = concat_ranges(self._first_child[node], fanout)
            prev_states = [state.repeat(fanout) for state in states]
            match_mask = transitions.take(
                word * transitions.shape[1] + self._symbol[node]
            )
            valid_mask = (final_states[word] << _ONE) - _ONE
            states = [prev_states[0] << _ONE & match_mask]
            for fewer_edits, same_edits, pending in zip(
                prev_states, prev_states[1:], pending_swaps
            ):
                swapped = pending.repeat(fanout) & match_mask << _ONE
                edited = fewer_edits | (fewer_edits | states[-1]) << _ONE | swapped
                states.append((same_edits << _ONE & match_mask | edited) & valid_mask)
            active = np.flatnonzero(np.choose(self._reach[node], states))
            pending_swaps = [
                state[active] << _ONE << _ONE & match_mask[active]
                for state in prev_states[:-1]
            ]
            word, node, states = (
                word[active],
                node[active],
                [state[active] for state in states],
            )
            weights = self._stem_weight[node] * (states[0] != 0)
            for state, node_weights in zip(states, self._word_weight):
                weights = np.maximum(
                    weights, node_weights[node] * (state & final_states[word] != 0)
                )
            np.maximum.at(best_weights, word, weights)
        return best_weights
