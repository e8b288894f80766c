"""Fuzzy-match words against a lexicon by intersecting Levenshtein automata with its trie.

Each word's automaton uses bit-parallel simulation (Wu and Manber, 1992): bit i of row e is set if the current trie
prefix matches the word's first i letters within e edits. A branch is pruned as soon as no bits are set. Words
are processed in batches, one trie level per step. Transposing two adjacent letters counts as one edit.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from storkline.llm.batches import group_positions

MAX_EDITS = 2
# Ensures the states of a word up to MAX_EDITS letters longer still fit in 32 bits.
MAX_TERM_LETTERS = 29
# Minimum word lengths for allowing one and two edits. Shorter words are too similar to match reliably.
_LETTERS_FOR_EDITS = (5, 9)
_STATE_BATCH_SIZE = 1 << 16


def allowed_edits(lengths: np.ndarray) -> np.ndarray:
    """Return the maximum edit distance allowed for each word length."""
    return np.searchsorted(_LETTERS_FOR_EDITS, lengths, side="right")


def _advance_states(
    states: list[np.ndarray], match_masks: np.ndarray
) -> list[np.ndarray]:
    """Advance the rows and pending transpositions by one letter. `match_masks` marks its positions in each word."""
    rows = states[: MAX_EDITS + 1]
    transpositions = states[MAX_EDITS + 1 :]
    next_rows = [rows[0] << 1 & match_masks]
    for prev_row, row, transposition in zip(rows, rows[1:], transpositions):
        edit_states = (
            prev_row
            | (prev_row | next_rows[-1]) << 1
            | transposition & match_masks << 1
        )
        next_rows.append(row << 1 & match_masks | edit_states)
    return next_rows + [prev_row << 2 & match_masks for prev_row in rows[:-1]]


class LexiconTrie:
    """Array-backed trie of distinct terms. Nodes are numbered in breadth-first order, so siblings are contiguous."""

    def __init__(self, terms: Sequence[str]):
        if not all(0 < len(term) <= MAX_TERM_LETTERS for term in terms):
            raise ValueError(f"terms must have 1 to {MAX_TERM_LETTERS} letters")
        prefixes = {
            "",
            *(term[:end] for term in terms for end in range(1, len(term) + 1)),
        }
        nodes = {
            prefix: node
            for node, prefix in enumerate(
                sorted(prefixes, key=lambda text: (len(text), text))
            )
        }
        parents = np.array([nodes[prefix[:-1]] for prefix in nodes if prefix], np.int64)
        self._child_counts = np.bincount(parents, minlength=len(nodes))
        self._first_children = 1 + np.cumsum(self._child_counts) - self._child_counts
        last_letters = [ord(prefix[-1:] or " ") for prefix in nodes]
        self._alphabet, self._letters = np.unique(last_letters, return_inverse=True)
        self._terms = np.full(len(nodes), -1)
        self._terms[[nodes[term] for term in terms]] = np.arange(len(terms))
        self._term_lengths = sorted({len(term) for term in terms})
        self._widest_level = int(np.bincount([len(prefix) for prefix in nodes]).max())

    def nearest(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's nearest term index (-1 if unmatched) and edit distance. Ties go to the first term."""
        lengths = pc.utf8_length(words).to_numpy()
        term_indices = np.full(len(words), -1)
        distances = np.zeros(len(words), np.int64)
        length_diffs = np.abs(lengths[:, None] - np.array(self._term_lengths, np.int32))
        candidates = np.flatnonzero(
            (length_diffs <= allowed_edits(lengths)[:, None]).any(axis=1)
        )
        batch_size = max(1, _STATE_BATCH_SIZE // self._widest_level)
        for batch in (
            candidates[start : start + batch_size]
            for start in range(0, len(candidates), batch_size)
        ):
            matches = self._intersect(
                self._letter_masks(words.take(batch), lengths[batch]), lengths[batch]
            )
            matches = matches[:, np.lexsort(matches[::-1])]
            word_index, distance, term_index = matches[
                :, np.unique(matches[0], return_index=True)[1]
            ]
            term_indices[batch[word_index]], distances[batch[word_index]] = (
                term_index,
                distance,
            )
        return term_indices, distances

    def _letter_masks(self, words: pa.Array, lengths: np.ndarray) -> np.ndarray:
        """Build a bitmask per word and alphabet letter, with bit i set if the letter is at position i (one-based)."""
        code_points = np.frombuffer(
            "".join(words.to_numpy(zero_copy_only=False)).encode("utf-32-le"), "<u4"
        )
        letters = np.minimum(
            np.searchsorted(self._alphabet, code_points), len(self._alphabet) - 1
        )
        word_indices, offsets = group_positions(lengths)
        bits = np.where(self._alphabet[letters] == code_points, 2 << offsets, 0)
        masks = np.bincount(
            word_indices * len(self._alphabet) + letters,
            bits,
            len(words) * len(self._alphabet),
        )
        return masks.astype(np.uint32).reshape(len(words), -1)

    def _intersect(self, masks: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return a (word index, edit distance, term index) column for each term accepted by a word's automaton."""
        words, nodes = np.arange(len(lengths)), np.zeros(len(lengths), np.int64)
        # Words allowed fewer than MAX_EDITS edits start with the difference already counted.
        initial_edits = MAX_EDITS - allowed_edits(lengths)
        accept_masks = np.uint32(1) << lengths.astype(np.uint32)
        states = [
            ((1 << np.maximum(row + 1 - initial_edits, 0)) - 1).astype(np.uint32)
            for row in range(MAX_EDITS + 1)
        ]
        states += [np.zeros(len(lengths), np.uint32)] * MAX_EDITS
        matches = []
        while len(words):
            parents, offsets = group_positions(self._child_counts[nodes])
            words, nodes = (
                words[parents],
                self._first_children[nodes][parents] + offsets,
            )
            states = _advance_states(
                [state[parents] for state in states], masks[words, self._letters[nodes]]
            )
            active = np.flatnonzero(states[MAX_EDITS] != 0)
            words, nodes, states = (
                words[active],
                nodes[active],
                [state[active] for state in states],
            )

            accepted = np.flatnonzero(
                (self._terms[nodes] >= 0)
                & (states[MAX_EDITS] & accept_masks[words] != 0)
            )
            edits = sum(
                row[accepted] & accept_masks[words[accepted]] == 0
                for row in states[:MAX_EDITS]
            )
            matches.append(
                np.stack(
                    [
                        words[accepted],
                        edits - initial_edits[words[accepted]],
                        self._terms[nodes[accepted]],
                    ]
                )
            )
        return np.hstack(matches)
