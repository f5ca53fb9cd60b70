"""An n-gram model as a weighted automaton with failure arcs (Allauzen, Mohri and Roark, ACL 2003).

Each state represents a history. An arc consumes a word, is weighted by its log-probability, and leads to
the longest known history ending in that word. If a state has no arc for a word, its failure arc backs off
to the history without its oldest word and applies the state's backoff weight.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view

from tallyhouse.llm.token_blocks import ROOT, TokenBlock, extend_ngram_keys

# Long texts are split into lanes of this many tokens for vectorized traversal.
_LANE_SIZE = 128

# Arcs are built in chunks of this many tokens to bound memory usage.
_CHUNK_SIZE = 2**15


@dataclass(frozen=True)
class Smoothing:
    """Interpolated absolute discounting over add-one-half smoothed unigram frequencies.

    Attributes:
        order: Maximum n-gram length.
        discount: Subtracted from the count of each n-gram of two or more words. Counts at or below it get no arc.
        train_tokens: Total number of training tokens.
        train_types: Number of distinct training tokens.
    """

    order: int
    discount: float
    train_tokens: int
    train_types: int

    def word_probability(self, counts: np.ndarray) -> np.ndarray:
        return (counts + 0.5) / (self.train_tokens + 0.5 * (self.train_types + 1))

    def reserve(self, counts: np.ndarray, repeat_corrections: np.ndarray) -> np.ndarray:
        """Return each state's backoff mass: the total discount if no next word repeated, corrected for repeats."""
        return counts * min(self.discount, 1) - repeat_corrections


class BackoffAutomaton:
    """The subset of a model that is reachable from one block of documents.

    Each known n-gram is an arc and, unless it has the maximum order or ends a text, also that arc's target
    state; both share one index. Index -1 is the root state, and the root's arc for out-of-vocabulary words.

    Args:
        keys: Keys of the n-grams in ``block`` that are present in the model.
        counts: Training count of each n-gram.
        backoff_mass: The part of each count that is discounted from its outgoing arcs and given to its failure arc.
        ngram_indices: One row per n-gram length of indices into ``keys``, or -1 if absent. The first row has an
            entry per word in the block's vocabulary; later rows have one for the n-gram starting at each position.
    """

    def __init__(
        self,
        block: TokenBlock,
        keys: np.ndarray,
        counts: np.ndarray,
        backoff_mass: np.ndarray,
        ngram_indices: np.ndarray,
        smoothing: Smoothing,
    ):
        self._order = smoothing.order
        self._state_key = np.append(keys, np.uint64(ROOT))
        self._find = pd.Index(self._state_key[:-1], copy=False).get_indexer
        self._counts = np.append(counts, 0)
        backoff = np.append(backoff_mass / counts, 1)
        self._failure = np.full(len(self._counts), -1, np.int32)
        self._target = np.full(len(self._counts), -1, np.int32)
        if self._order > 1:
            self._target[:-1] = np.arange(len(keys))

        # Links between n-grams are derived from the block's tokens, so only their counts need to be fetched.
        probability = smoothing.word_probability(self._counts)
        lower_order = ngram_indices[0].take(block.codes)
        for length, higher_order in enumerate(ngram_indices[1:], 2):
            for offset in range(0, len(higher_order), _CHUNK_SIZE):
                starts = offset + np.flatnonzero(
                    higher_order[offset : offset + _CHUNK_SIZE] >= 0
                )
                arcs = higher_order[starts]
                source = lower_order[starts]
                failure = lower_order[starts + 1]
                discounted = (self._counts[arcs] - smoothing.discount) / self._counts[
                    source
                ]
                probability[arcs], self._failure[arcs] = (
                    discounted + backoff[source] * probability[failure],
                    failure,
                )
                is_terminal = block.is_end(starts + (length - 1)) | (
                    length == self._order
                )
                self._target[arcs[is_terminal]] = self._target[failure[is_terminal]]
            lower_order = higher_order
        self._weight = np.log10(probability, out=probability)
        self._failure_weight = np.log10(backoff, out=backoff)

    def count_of(self, words: np.ndarray) -> np.ndarray:
        return self._counts[self._find(words)]

    def traverse(self, words: np.ndarray) -> np.ndarray:
        """Consume ``words`` from left to right and return the log10 probability of each.

        A state depends only on the last ``order - 1`` words, so overlapping the lanes by that many
        words puts each lane in the correct state at its first scored word.
        """
        overlap = self._order - 1
        padded = np.pad(words, (overlap, -len(words) % _LANE_SIZE))
        steps = np.ascontiguousarray(
            sliding_window_view(padded, overlap + _LANE_SIZE)[::_LANE_SIZE].T
        )
        states = np.full(steps.shape[1], -1)
        weights = np.empty(steps.shape)
        for step, next_words in enumerate(steps):
            states, weights[step] = self._read(states, next_words)
        return weights[overlap:].T.ravel()[: len(words)]

    def _read(
        self, states: np.ndarray, words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume one word per state, following failure arcs as needed, and return the next states and weights."""
        arcs = self._find(extend_ngram_keys(self._state_key[states], words))
        targets = self._target[arcs]
        weights = self._weight[arcs]
        failed = np.flatnonzero((arcs < 0) & (states >= 0))
        if len(failed):
            targets[failed], weights[failed] = self._read(
                self._failure[states[failed]], words[failed]
            )
            weights[failed] += self._failure_weight[states[failed]]
        return targets, weights
