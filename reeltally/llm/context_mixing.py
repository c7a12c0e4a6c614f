"""Logistic context mixing over the bits of a word code (after Mahoney, 2005).

A symbol is encoded as its path through a binary tree, and each branch decision is predicted:

1. Predictors look up branch counts in four contexts: the previous word, the previous two words and
   the last common word (all counted over the corpus), and the current document so far.
2. Their logits are combined using weights that are selected by tree depth and gated by each
   predictor's observation count.
3. An adaptive probability map calibrates the sum using the outcomes of similar predictions.

An out-of-vocabulary word is encoded as ``RARE`` followed by its bytes and a space. Bytes have their
own tree and weights. Their contexts are the current word's prefix, with and without the previous
word, and the last two bytes.

Learning is online: each slice of text is predicted before it is used for training. Since each
branch gets a probability, the probabilities of all symbols sum to 1 in every context.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np

from reeltally.llm.boosting import sigmoid
from reeltally.llm.words import SpanHashes, counts_to_offsets, mix64, is_run_start

END, RARE, FIRST_WORD = range(3)

COMMON_SYMBOLS = 96
NUM_HASHED_PREDICTORS = 3
NUM_PREDICTORS = NUM_HASHED_PREDICTORS + 1

# Number of depths per tree with their own weights and adaptive map. Deeper nodes share the last.
NUM_DEPTHS = 16
MAP_BINS = 32

# Each predictor has a second weight, scaled by a gate that falls to 0.5 at this count.
NUM_INPUTS = 2 * NUM_PREDICTORS
GATE_COUNT = 32.0

# Pseudocount that smooths each predictor toward the node's prior branch probability.
PRIOR_COUNT = 2.0

LEARNING_RATE = 0.7
DECAY_RATE = 0.85
DAMPING = 20.0

# The gradient uses every decision. The curvature only scales the step, so a sample is enough.
CURVATURE_SAMPLE_SIZE = 2048

# Maps (tokens, depth) to per-context counts of symbols sharing each token's path up to that depth.
CountLookup = Callable[[np.ndarray, int], np.ndarray]


@dataclass(frozen=True)
class WordCode:
    """An order-preserving binary code tree that balances symbol weights at each node.

    A node's id is the first symbol in its right subtree, so words that sort together share nodes.
    ``children[2 * node + bit]`` is 0 at a leaf, and ``chances`` holds the right-branch priors.
    The symbols from ``first_byte`` on form a second tree; ``children[:2]`` are the two roots.
    """

    first_byte: int
    children: np.ndarray
    lengths: np.ndarray
    chances: np.ndarray
    is_common: np.ndarray

    @classmethod
    def of(
        cls, word_weights: np.ndarray, byte_weights: Sequence[float] = ()
    ) -> WordCode:
        """Build a code from positive weights for at least two word symbols and optional bytes."""
        weights = np.append(word_weights, byte_weights)
        first_byte = len(word_weights)
        prefix_sums = list(accumulate(weights.tolist(), initial=0))
        children = np.zeros(2 * len(weights), np.intp)
        priors = np.zeros(len(weights), np.float32)
        lengths = np.zeros(len(weights), np.intp)
        stack = [(0, 0, first_byte), (1, first_byte, len(weights))]
        while stack:
            child_slot, low, high = stack.pop()
            if high - low > 1:
                midpoint = (prefix_sums[low] + prefix_sums[high]) / 2
                node = bisect_left(prefix_sums, midpoint, low + 1, high - 1)
                node -= (
                    node > low + 1
                    and prefix_sums[node] + prefix_sums[node - 1] > 2 * midpoint
                )
                children[child_slot] = node
                lengths[low:high] += 1
                priors[node] = (prefix_sums[high] - prefix_sums[node]) / (
                    prefix_sums[high] - prefix_sums[low]
                )
                stack += [(2 * node, low, node), (2 * node + 1, node, high)]
        is_common = np.zeros(len(weights), bool)
        is_common[np.argsort(-word_weights, kind="stable")[:COMMON_SYMBOLS]] = True
        is_common[[END, RARE]] = True, False
        return cls(
            first_byte, children, lengths, priors.clip(1e-6, 1 - 1e-6), is_common
        )

    @property
    def mask(self) -> np.uint64:
        """A mask of the low bits, wide enough to hold any symbol."""
        return np.uint64(2 ** len(self.lengths).bit_length() - 1)

    def roots(self, symbols: np.ndarray) -> np.ndarray:
        """Return the root node of each symbol's tree."""
        return np.where(symbols < self.first_byte, *self.children[:2])

    def contexts(
        self, symbols: np.ndarray, word_hashes: np.ndarray | None = None
    ) -> np.ndarray:
        """Hash each word's contexts. Contexts never cross document boundaries.

        ``word_hashes`` distinguishes words that map to the same symbol.
        """
        word_hashes = (
            mix64(symbols.astype(np.uint64)) if word_hashes is None else word_hashes
        )
        prev_symbols = np.roll(symbols, 1)
        prev_hashes = np.roll(word_hashes, 1)
        prev2_hashes = np.where(
            prev_symbols == END, prev_hashes, np.roll(word_hashes, 2)
        )
        is_common = self.is_common[prev_symbols]
        last_common = take(prev_hashes.compress(is_common), np.cumsum(is_common) - 1)
        return _salt_by_kind(
            [prev_hashes, prev_hashes + mix64(prev2_hashes + 1), last_common], 1
        )


def hash_byte_contexts(
    data: np.ndarray, word_lengths: np.ndarray, prev_hashes: np.ndarray
) -> np.ndarray:
    """Hash each byte's contexts, given each word's length and the hash of the preceding word."""
    starts = counts_to_offsets(word_lengths)[:-1].repeat(word_lengths)
    ends = np.arange(len(data))
    spans = SpanHashes(take(mix64(np.arange(1, 257, dtype=np.uint64)), data))
    prefix = spans.of(starts, ends)
    last_two = spans.of(np.maximum(starts, ends - 2), ends)
    return _salt_by_kind(
        [prefix, prefix + prev_hashes.repeat(word_lengths), last_two],
        1 + NUM_HASHED_PREDICTORS,
    )


def _salt_by_kind(contexts: list[np.ndarray], first_kind: int) -> np.ndarray:
    return np.array(
        [mix64(row + (kind << 60)) for kind, row in enumerate(contexts, first_kind)]
    )


@dataclass(frozen=True)
class _BranchDecisions:
    """The branches taken by ``tokens`` at one depth, with the model's inputs and predictions."""

    depth: int
    tokens: np.ndarray
    taken: np.ndarray
    inputs: np.ndarray
    bins: np.ndarray
    logits: np.ndarray


class ContextMixer:
    """Models the concatenated symbols of whole documents, each terminated by ``END``.

    The mixer stores only weights. Context counts are supplied through ``count_lookup``.
    """

    def __init__(self, code: WordCode):
        self.code = code
        self.weights = np.zeros((2 * NUM_DEPTHS, NUM_INPUTS + MAP_BINS), np.float32)
        self._curvature = np.zeros((2 * NUM_DEPTHS, NUM_INPUTS, NUM_INPUTS))
        self._map_curvature = np.zeros((2 * NUM_DEPTHS, MAP_BINS))
        self._turns = np.zeros((2 * NUM_DEPTHS, 1), np.float32)

    def summary(self) -> np.ndarray:
        """Return the learned state as a flat vector that can be summed across mixers."""
        return np.hstack(
            [*(part * self._turns for part in self._state()), self._turns]
        ).ravel()

    def adopt(self, summary: np.ndarray) -> None:
        """Load summed summaries, averaged by decision count, for prediction or further training.

        Depths with no decisions in any summary are left unchanged.
        """
        summary = summary.reshape(len(self.weights), -1)
        state = self._state()
        has_decisions = summary[:, -1] > 0
        widths = [part.shape[1] for part in state]
        *sums, decision_counts = np.split(
            summary[has_decisions], np.cumsum(widths), axis=1
        )
        for part, total in zip(state, sums):
            part[has_decisions] = total / decision_counts

    def _state(self) -> list[np.ndarray]:
        """Return views of the weights and curvature estimates, with one row per depth."""
        return [
            self.weights,
            self._curvature.reshape(len(self.weights), -1),
            self._map_curvature,
        ]

    def learn(self, symbols: np.ndarray, count_lookup: CountLookup) -> None:
        """Predict the symbols and update the weights with a damped Newton step."""
        for decisions in self._predict(symbols, count_lookup):
            self._turns[decisions.depth] += len(decisions.taken)
            self.weights[decisions.depth] += LEARNING_RATE * self._newton_step(
                decisions
            )

    def log_probabilities(
        self, symbols: np.ndarray, count_lookup: CountLookup
    ) -> np.ndarray:
        """Return each symbol's natural log probability, given the preceding text in its document."""
        log_probs = np.zeros(len(symbols))
        for decisions in self._predict(symbols, count_lookup):
            neg_margins = decisions.logits * (
                1 - 2 * decisions.taken.astype(np.float32)
            )
            np.subtract.at(
                log_probs, decisions.tokens, np.log1p(np.exp(neg_margins)).astype(float)
            )
        return log_probs

    def _newton_step(self, decisions: _BranchDecisions) -> np.ndarray:
        probs = sigmoid(decisions.logits)
        error = decisions.taken - probs
        curvature = probs * (1 - probs)
        stride = 1 + len(error) // CURVATURE_SAMPLE_SIZE
        sample = decisions.inputs[:, ::stride].copy()
        hessian = self._curvature[decisions.depth]
        map_hessian = self._map_curvature[decisions.depth]
        hessian[:] = (
            DECAY_RATE * hessian + stride * (sample * curvature[::stride]) @ sample.T
        )
        map_hessian[:] = DECAY_RATE * map_hessian + np.bincount(
            decisions.bins, curvature, MAP_BINS
        )
        damped_hessian = hessian + np.diag(DAMPING + hessian.diagonal() / 10)
        mixer_step = np.linalg.solve(damped_hessian, decisions.inputs @ error)
        map_step = np.bincount(decisions.bins, error, MAP_BINS) / (
            2 * map_hessian + DAMPING
        )
        return np.append(mixer_step, map_step).clip(-1, 1)

    def _predict(
        self, symbols: np.ndarray, count_lookup: CountLookup
    ) -> Iterator[_BranchDecisions]:
        is_byte = symbols >= self.code.first_byte
        yield from self._descend(symbols, count_lookup, np.flatnonzero(~is_byte), 0)
        yield from self._descend(
            symbols, count_lookup, np.flatnonzero(is_byte), NUM_DEPTHS
        )

    def _descend(
        self,
        symbols: np.ndarray,
        count_lookup: CountLookup,
        tokens: np.ndarray,
        depth_offset: int,
    ) -> Iterator[_BranchDecisions]:
        """Traverse the tree level by level. Tokens at the same node stay adjacent and in order."""
        documents = document_indices(symbols)
        nodes = self.code.roots(symbols[tokens])
        level = 0
        node_counts = count_lookup(tokens, 0)
        while len(tokens):
            depth = depth_offset + min(level, NUM_DEPTHS - 1)
            is_right = take(symbols, tokens) >= nodes
            priors = take(self.code.chances, nodes)
            child_counts = count_lookup(tokens, level + 1)
            inputs = np.empty((NUM_INPUTS, len(tokens)), np.float32)
            residuals = inputs[:NUM_PREDICTORS]
            counts = inputs[NUM_PREDICTORS:]
            counts[:-1], residuals[:-1] = node_counts, branchless_where(
                is_right, child_counts, node_counts - child_counts
            )
            counts[-1], residuals[-1] = _count_prior_branches(
                is_run_start(nodes, take(documents, tokens)), is_right
            )
            residuals -= counts * priors
            _compute_inputs_in_place(residuals, counts, priors)

            weights = self.weights[depth, :NUM_INPUTS]
            corrections = self.weights[depth, NUM_INPUTS:]
            mixed_logits = np.log(priors / (1 - priors)) + weights @ inputs
            bins = (3 * mixed_logits + MAP_BINS / 2).clip(0, MAP_BINS - 1).astype(int)
            logits = (mixed_logits + take(corrections, bins)).clip(-16, 16)
            yield _BranchDecisions(depth, tokens, is_right, inputs, bins, logits)

            nodes = take(self.code.children, 2 * nodes + is_right)
            is_internal = nodes > 0
            order = np.append(
                np.flatnonzero(is_internal & ~is_right),
                np.flatnonzero(is_internal & is_right),
            )
            tokens = take(tokens, order)
            nodes = take(nodes, order)
            node_counts = take(child_counts, order)
            level += 1


def document_indices(symbols: np.ndarray) -> np.ndarray:
    """Return the document index of each symbol."""
    return np.cumsum(np.roll(symbols, 1) == END, dtype=np.int32)


def _count_prior_branches(
    run_start_mask: np.ndarray, is_right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each decision, count the earlier decisions in its run and how many branched right."""
    indices = np.arange(len(run_start_mask), dtype=np.int32)
    starts = np.maximum.accumulate(indices * run_start_mask)
    bits = is_right.astype(np.int32)
    right_counts = bits.cumsum(dtype=np.int32) - bits
    return indices - starts, right_counts - take(right_counts, starts)


def _compute_inputs_in_place(
    residuals: np.ndarray, counts: np.ndarray, priors: np.ndarray
) -> None:
    """Overwrite ``residuals`` with offsets from the prior logit and ``counts`` with gated offsets."""
    counts += PRIOR_COUNT
    left = residuals * (1 / (priors - 1))
    residuals *= 1 / priors
    floor = np.full_like(priors, PRIOR_COUNT)
    for side in (residuals, left):
        side += counts
        np.maximum(side, floor, out=side)
    residuals /= left
    np.log(residuals, out=residuals)
    counts *= 1 / GATE_COUNT
    counts += 1
    np.divide(residuals, counts, out=counts)


def branchless_where(
    condition: np.ndarray, if_true: np.ndarray, if_false: np.ndarray
) -> np.ndarray:
    """Compute ``np.where`` for integers arithmetically to avoid branch mispredictions."""
    return if_false + (if_true - if_false) * condition.astype(if_false.dtype)


def take(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Index the last axis using the fastest mode. Indices just out of bounds wrap around."""
    return values.take(indices, axis=-1, mode="wrap")
