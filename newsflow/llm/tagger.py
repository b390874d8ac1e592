"""A bidirectional LSTM with a linear-chain CRF over characters, in numpy.

Each character's gate inputs come straight from a table, so one step costs a small
matrix product.  Sequences of equal length are processed as a batch.
"""

from __future__ import annotations

import numpy as np

# ASCII characters keep their own row; others share one for letters, one for white space
# and one for the rest.
CHARACTERS = 131


def encode(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    for at in np.flatnonzero(codes > 127):
        char = chr(codes[at])
        codes[at] = 128 if char.isalpha() else 129 if char.isspace() else 130
    return codes


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis=axis, keepdims=True))).squeeze(axis)


class Tagger:
    """Weights of the network; ``tags`` counts the labels, 0 being "nothing"."""

    def __init__(self, tags: int, hidden: int = 20, seed: int = 0):
        rng = np.random.default_rng(seed)

        def draw(*shape: int, scale: float) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        self.hidden = hidden
        self.weights = {"out": draw(2 * hidden, tags, scale=0.1), "bias": np.zeros(tags, np.float32),
                        "move": np.zeros((tags, tags), np.float32)}
        for way in ("right", "left"):
            self.weights[f"{way}_in"] = draw(CHARACTERS, 4 * hidden, scale=0.3)
            self.weights[f"{way}_in"][:, :hidden] += 0.5  # remember at first
            self.weights[f"{way}_back"] = draw(hidden, 4 * hidden, scale=hidden ** -0.5)

    def _read(self, chars: np.ndarray, way: str) -> tuple[np.ndarray, list]:
        """Hidden states of one direction, and what its gradient needs."""
        table, back, n = self.weights[f"{way}_in"], self.weights[f"{way}_back"], self.hidden
        state = cell = np.zeros((len(chars), n), np.float32)
        states, kept = [], []
        for t in range(chars.shape[1]):
            gates = table[chars[:, t]] + state @ back
            gates[:, :3 * n] = _sigmoid(gates[:, :3 * n])  # forget, write, show
            gates[:, 3 * n:] = np.tanh(gates[:, 3 * n:])
            new = gates[:, :n] * cell + gates[:, n:2 * n] * gates[:, 3 * n:]
            shown = np.tanh(new)
            kept.append((gates, state, cell, shown))
            cell, state = new, gates[:, 2 * n:3 * n] * shown
            states.append(state)
        return np.stack(states, 1), kept

    def _read_gradient(self, chars: np.ndarray, way: str, kept: list, wanted: np.ndarray,
                       gradient: dict[str, np.ndarray]) -> None:
        back, n = self.weights[f"{way}_back"], self.hidden
        state_g = cell_g = np.zeros((len(chars), n), np.float32)
        table_g, back_g = np.zeros_like(self.weights[f"{way}_in"]), np.zeros_like(back)
        for t in range(chars.shape[1] - 1, -1, -1):
            gates, state, cell, shown = kept[t]
            forget, write, show, value = np.split(gates, 4, axis=1)
            state_g = state_g + wanted[:, t]
            cell_g = cell_g + state_g * show * (1 - shown ** 2)
            gates_g = np.concatenate((cell_g * cell * forget * (1 - forget),
                                      cell_g * value * write * (1 - write),
                                      state_g * shown * show * (1 - show),
                                      cell_g * write * (1 - value ** 2)), axis=1)
            np.add.at(table_g, chars[:, t], gates_g)
            back_g += state.T @ gates_g
            state_g, cell_g = gates_g @ back.T, cell_g * forget
        gradient[f"{way}_in"], gradient[f"{way}_back"] = table_g, back_g

    def _scores(self, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray, list, list]:
        right, kept_right = self._read(chars, "right")
        left, kept_left = self._read(chars[:, ::-1], "left")
        both = np.concatenate((right, left[:, ::-1]), axis=2)
        return both @ self.weights["out"] + self.weights["bias"], both, kept_right, kept_left

    def gradient(self, chars: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log-likelihood of the tags, and its gradient."""
        scores, both, kept_right, kept_left = self._scores(chars)
        move, (count, length, kinds) = self.weights["move"], scores.shape
        ahead = np.empty_like(scores)
        behind = np.zeros_like(scores)
        ahead[:, 0] = scores[:, 0]
        for t in range(1, length):
            ahead[:, t] = scores[:, t] + _log_sum(ahead[:, t - 1][:, :, None] + move, 1)
        for t in range(length - 2, -1, -1):
            behind[:, t] = _log_sum(move + (scores[:, t + 1] + behind[:, t + 1])[:, None, :], 2)
        total = _log_sum(ahead[:, -1], 1)
        chance = np.exp(ahead + behind - total[:, None, None])
        pairs = np.exp(ahead[:, :-1, :, None] + move + (scores + behind)[:, 1:, None, :]
                       - total[:, None, None, None]).sum(axis=(0, 1))
        np.subtract.at(pairs, (tags[:, :-1], tags[:, 1:]), 1)
        true = (np.take_along_axis(scores, tags[:, :, None], 2).sum(axis=(1, 2))
                + move[tags[:, :-1], tags[:, 1:]].sum(axis=1))
        scores_g = (chance - np.eye(kinds, dtype=np.float32)[tags]) / count
        flat = scores_g.reshape(-1, kinds)
        found = {"out": both.reshape(len(flat), -1).T @ flat, "bias": flat.sum(0), "move": pairs / count}
        both_g = scores_g @ self.weights["out"].T
        self._read_gradient(chars, "right", kept_right, both_g[:, :, :self.hidden], found)
        self._read_gradient(chars[:, ::-1], "left", kept_left, both_g[:, ::-1, self.hidden:], found)
        return float((total - true).mean()), found

    def fit(self, chars: np.ndarray, tags: np.ndarray, steps: int = 300, batch: int = 96,
            rate: float = 0.02, seed: int = 1) -> float:
        """Adam over random batches; returns the last losses' mean."""
        rng = np.random.default_rng(seed)
        first = {k: np.zeros_like(w) for k, w in self.weights.items()}
        second = {k: np.zeros_like(w) for k, w in self.weights.items()}
        losses = []
        for step in range(1, steps + 1):
            rows = rng.integers(0, len(chars), batch)
            loss, gradient = self.gradient(chars[rows], tags[rows])
            losses.append(loss)
            size = np.sqrt(sum(float((g.astype(np.float64) ** 2).sum()) for g in gradient.values()))
            now = rate * min(1.0, 3 * (1 - step / (steps + 1)))
            for k, g in gradient.items():
                g = g * min(1.0, 5 / max(size, 1e-9))
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.99 * second[k] + 0.01 * g * g
                self.weights[k] = (self.weights[k] - now * (first[k] / (1 - 0.9 ** step))
                                   / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-6)).astype(np.float32)
        return float(np.mean(losses[-20:]))

    def decode(self, chars: np.ndarray) -> np.ndarray:
        """The most likely tags of each row, by Viterbi."""
        scores, *_ = self._scores(chars)
        move, length = self.weights["move"], chars.shape[1]
        best, came = scores[:, 0], []
        for t in range(1, length):
            reach = best[:, :, None] + move
            came.append(reach.argmax(axis=1))
            best = reach.max(axis=1) + scores[:, t]
        tags = np.empty(chars.shape, np.int64)
        tags[:, -1] = best.argmax(axis=1)
        for t in range(length - 2, -1, -1):
            tags[:, t] = np.take_along_axis(came[t], tags[:, t + 1][:, None], 1)[:, 0]
        return tags
