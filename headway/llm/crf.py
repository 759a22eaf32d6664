"""A linear-chain conditional random field in numpy: training, and Viterbi in batches."""

from __future__ import annotations

import numpy as np


def _sum_exp(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis=axis, keepdims=True))).squeeze(axis)


class ChainField:
    """Scores tag sequences by features of each token and by pairs of neighbouring tags.

    The first tag is the outside one, which also stands before and after each chain.
    """

    def __init__(self, tags: list[str], features: dict[str, int], emit: np.ndarray, step: np.ndarray):
        self.tags, self.features, self.emit, self.step = tags, features, emit, step

    def _scores(self, chains: list[list[list[str]]]) -> np.ndarray:
        """Emission scores, chains by places by tags; places beyond a chain score 0."""
        out = np.zeros((len(chains), max(map(len, chains)), len(self.tags)))
        for c, chain in enumerate(chains):
            for k, token in enumerate(chain):
                out[c, k] = self.emit[[self.features[f] for f in token if f in self.features]].sum(axis=0)
        return out

    @classmethod
    def fit(cls, tags, chains, labels, rounds: int = 300, rate: float = 0.2, prior: float = 0.02) -> "ChainField":
        """Maximise the penalised likelihood of ``labels`` (tag numbers) by Adam steps."""
        features = {f: k for k, f in enumerate(sorted({f for c in chains for t in c for f in t}))}
        n = len(tags)
        field = cls(tags, features, np.zeros((len(features), n)), np.zeros((n, n)))
        moments = [np.zeros_like(p) for p in (field.emit, field.emit, field.step, field.step)]
        for at in range(1, rounds + 1):
            emit, step = -prior * field.emit, -prior * field.step
            for chain, gold in zip(chains, labels):
                s = field._scores([chain])[0]
                fore, back = np.zeros_like(s), np.zeros_like(s)
                fore[0] = s[0] + field.step[0]
                for k in range(1, len(s)):
                    fore[k] = s[k] + _sum_exp(fore[k - 1][:, None] + field.step, 0)
                back[-1] = field.step[:, 0]
                for k in range(len(s) - 2, -1, -1):
                    back[k] = _sum_exp(field.step + (s[k + 1] + back[k + 1])[None], 1)
                total = _sum_exp(fore[-1] + back[-1], 0)
                off = -np.exp(fore + back - total)
                off[np.arange(len(s)), gold] += 1
                for k, token in enumerate(chain):
                    emit[[features[f] for f in token]] += off[k]
                path = [0, *gold, 0]
                np.add.at(step, (path[:-1], path[1:]), 1)
                step[0] -= np.exp(fore[0] + back[0] - total)
                step[:, 0] -= np.exp(fore[-1] + back[-1] - total)
                for k in range(1, len(s)):
                    step -= np.exp(fore[k - 1][:, None] + field.step + (s[k] + back[k])[None] - total)
            for weights, slope, m, v in ((field.emit, emit, *moments[:2]), (field.step, step, *moments[2:])):
                m += 0.1 * (slope - m)
                v += 0.01 * (slope**2 - v)
                weights += rate * (m / (1 - 0.9**at)) / (np.sqrt(v / (1 - 0.99**at)) + 1e-8)
        return field

    def decode(self, chains: list[list[list[str]]]) -> list[list[int]]:
        """The best tags of each chain. All chains advance together, longest first."""
        if not chains:
            return []
        order = np.argsort([-len(c) for c in chains], kind="stable")
        out: list[list[int]] = [[] for _ in chains]
        # Chains of like length share a batch, so that padding stays small.
        for group in np.split(order, np.flatnonzero(np.diff([len(chains[c]).bit_length() for c in order])) + 1):
            size = np.array([len(chains[c]) for c in group])
            scores = self._scores([chains[c] for c in group])
            best, came = scores[:, 0] + self.step[0], np.zeros(scores.shape, np.int16)
            for k in range(1, scores.shape[1]):
                live = int(np.searchsorted(-size, -k))  # chains longer than k stand first
                ways = best[:live, :, None] + self.step[None]
                came[:live, k] = ways.argmax(axis=1)
                best[:live] = ways.max(axis=1) + scores[:live, k]
            tag = (best + self.step[:, 0]).argmax(axis=1)
            for row, c in enumerate(group):
                path = [int(tag[row])]
                for k in range(size[row] - 1, 0, -1):
                    path.append(int(came[row, k, path[-1]]))
                out[c] = path[::-1]
        return out
