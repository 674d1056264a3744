"""A linear-chain conditional random field with two labels, in numpy.

An item is the list of its feature numbers.  Training maximises the regularised
likelihood of the labels; decoding finds the best label sequence by Viterbi.
"""

from __future__ import annotations

import numpy as np


class ChainModel:
    def __init__(self, n_features: int):
        self.weights = np.zeros((n_features + 1, 2))  # the last row stays zero and pads short items
        self.moves = np.zeros((2, 2))

    def fit(self, sequences: list[list[list[int]]], labels: list[list[int]], steps: int = 150,
            rate: float = 0.1, decay: float = 1e-3) -> ChainModel:
        """Full-batch gradient steps with per-weight scaling; the result is deterministic."""
        longest, widest = max(map(len, sequences)), max(len(x) for s in sequences for x in s)
        pad = len(self.weights) - 1
        items = np.full((len(sequences), longest, widest), pad)
        truth = np.zeros((len(sequences), longest, 2))
        real = np.zeros((len(sequences), longest, 1))
        for i, (sequence, own) in enumerate(zip(sequences, labels)):
            for t, (features, label) in enumerate(zip(sequence, own)):
                items[i, t, :len(features)] = features
                truth[i, t, label] = real[i, t] = 1
        seen = np.einsum("ita,itb->ab", truth[:, :-1], truth[:, 1:])
        first, second = [0.0, 0.0], [0.0, 0.0]
        for step in range(1, steps + 1):
            single, pairs = self._expected(self.weights[items].sum(axis=2), real)
            gradient = np.zeros_like(self.weights)
            for label in range(2):
                miss = np.broadcast_to((truth - single)[:, :, label, None], items.shape)
                gradient[:, label] = np.bincount(items.ravel(), miss.ravel(), len(self.weights))
            gradient[pad] = 0
            for k, (value, g) in enumerate(((self.weights, gradient), (self.moves, seen - pairs))):
                g = g / len(sequences) - decay * value
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.999 * second[k] + 0.001 * g * g
                value += rate * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)
        return self

    def _expected(self, scores: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Label probabilities of each item and expected label pairs, by the forward-backward algorithm."""
        emit = np.exp(scores - scores.max(axis=2, keepdims=True))
        move = np.exp(self.moves - self.moves.max())
        n, length, _ = emit.shape
        ahead, behind = np.zeros_like(emit), np.ones_like(emit)
        ahead[:, 0] = emit[:, 0] / emit[:, 0].sum(axis=1, keepdims=True)
        for t in range(1, length):
            x = ahead[:, t - 1] @ move * emit[:, t]
            ahead[:, t] = x / x.sum(axis=1, keepdims=True)
        for t in range(length - 2, -1, -1):
            x = (behind[:, t + 1] * emit[:, t + 1]) @ move.T
            behind[:, t] = np.where(real[:, t + 1] > 0, x / x.sum(axis=1, keepdims=True), 1.0)
        single = ahead * behind
        single *= real / single.sum(axis=2, keepdims=True)
        pairs = ahead[:, :-1, :, None] * move * (emit * behind)[:, 1:, None, :]
        pairs *= real[:, 1:, :, None] / pairs.sum(axis=(2, 3), keepdims=True)
        return single, pairs.sum(axis=(0, 1))

    def decode(self, sequence: list[list[int]]) -> list[int]:
        """The most probable labels of one sequence."""
        if not sequence:
            return []
        (same0, to1), (to0, same1) = self.moves.tolist()
        scores = [self.weights[x].sum(axis=0).tolist() for x in sequence]
        zero, one = scores[0]
        back = []
        for a, b in scores[1:]:
            back.append((zero + same0 < one + to0, zero + to1 < one + same1))
            zero, one = max(zero + same0, one + to0) + a, max(zero + to1, one + same1) + b
        labels = [int(one > zero)]
        for step in reversed(back):
            labels.append(int(step[labels[-1]]))
        return labels[::-1]
