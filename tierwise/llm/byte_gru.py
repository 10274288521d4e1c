"""A bidirectional gated recurrent network that labels every byte of short strings."""

from __future__ import annotations

import numpy as np

HIDDEN = 12


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class ByteGru:
    """Weights of the network; strings of one length are run together."""

    def __init__(self, classes: int, hidden: int = HIDDEN, seed: int = 3):
        rng = np.random.default_rng(seed)
        self.hidden = hidden
        self.weights = {"out": rng.normal(0, 0.2, (2 * hidden, classes)), "bias": np.zeros(classes)}
        for way in "fb":
            self.weights["in" + way] = rng.normal(0, 0.3, (256, 3 * hidden))
            self.weights["own" + way] = rng.normal(0, hidden ** -0.5, (hidden, 3 * hidden))
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}

    def _run(self, way: str, x: np.ndarray, trace: list | None = None) -> np.ndarray:
        table, own, n = self.weights["in" + way], self.weights["own" + way], self.hidden
        state = np.zeros((len(x), n), np.float32)
        out = np.empty((*x.shape, n), np.float32)
        for t in range(x.shape[1]) if way == "f" else reversed(range(x.shape[1])):
            given, past = table[x[:, t]], state @ own
            gates = _sigmoid(given[:, :2 * n] + past[:, :2 * n])
            keep, reset = gates[:, :n], gates[:, n:]
            new = np.tanh(given[:, 2 * n:] + reset * past[:, 2 * n:])
            if trace is not None:
                trace.append((t, state, keep, reset, new, past[:, 2 * n:]))
            state = new + keep * (state - new)
            out[:, t] = state
        return out

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        """Class probabilities of each byte of ``x`` (strings by places)."""
        return self._odds(np.concatenate([self._run("f", x), self._run("b", x)], axis=2))

    def _odds(self, states: np.ndarray) -> np.ndarray:
        score = states @ self.weights["out"] + self.weights["bias"]
        score = np.exp(score - score.max(-1, keepdims=True))
        return score / score.sum(-1, keepdims=True)

    def gradients(self, x: np.ndarray, label: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean loss over all places and its gradients, by backpropagation through time."""
        traces: dict[str, list] = {"f": [], "b": []}
        states = np.concatenate([self._run(w, x, traces[w]) for w in "fb"], axis=2)
        odds = self._odds(states)
        right = odds[np.arange(len(x))[:, None], np.arange(x.shape[1]), label[:, None]]
        slope = odds.copy()
        slope[np.arange(len(x)), :, label] -= 1
        slope /= x.size
        grads = {"out": np.einsum("btk,btc->kc", states, slope), "bias": slope.sum((0, 1))}
        back = slope @ self.weights["out"].T
        n = self.hidden
        for way, part in (("f", back[:, :, :n]), ("b", back[:, :, n:])):
            own = self.weights["own" + way]
            table, own_slope = np.zeros_like(self.weights["in" + way]), np.zeros_like(own)
            later = np.zeros((len(x), n), np.float32)
            for t, before, keep, reset, new, past in reversed(traces[way]):
                total = part[:, t] + later
                to_new = total * (1 - keep) * (1 - new ** 2)
                to_keep = total * (before - new) * keep * (1 - keep)
                to_reset = to_new * past * reset * (1 - reset)
                given = np.concatenate([to_keep, to_reset, to_new], axis=1)
                through = np.concatenate([to_keep, to_reset, to_new * reset], axis=1)
                np.add.at(table, x[:, t], given)
                own_slope += before.T @ through
                later = total * keep + through @ own.T
            grads["in" + way], grads["own" + way] = table, own_slope
        return float(-np.log(right + 1e-9).mean()), grads

    def fit(self, groups: list[tuple[np.ndarray, np.ndarray]], rounds: int, batch: int = 256,
            rate: float = 0.01, seed: int = 4) -> ByteGru:
        """Train by Adam on groups ``(strings of one length, labels)``."""
        rng = np.random.default_rng(seed)
        moment = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.weights.items()}
        step, total = 0, rounds * sum(-(-len(x) // batch) for x, _ in groups)
        for _ in range(rounds):
            batches = [(g, rows) for g, (x, _) in enumerate(groups)
                       for rows in np.split(rng.permutation(len(x)), range(batch, len(x), batch))]
            for k in rng.permutation(len(batches)):
                g, rows = batches[k]
                _, grads = self.gradients(groups[g][0][rows], groups[g][1][rows])
                step += 1
                for name, slope in grads.items():
                    mean, square = moment[name]
                    mean += 0.1 * (slope - mean)
                    square += 0.01 * (slope ** 2 - square)
                    scale = rate * (1.05 - step / total) * np.sqrt(1 - 0.99 ** step) / (1 - 0.9 ** step)
                    self.weights[name] -= (scale * mean / (np.sqrt(square) + 1e-8)).astype(np.float32)
        return self
