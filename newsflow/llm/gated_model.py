"""A gated recurrent language model with a class-factored softmax, in numpy.

A token's probability is that of its class times that of the token in its class.
Frequent tokens have a softmax within their class.  The other classes only have their
own probability here; what a token has within them is up to the caller.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

MEMBERS = 64
NONE = -1e9


def _sigmoid(x: np.ndarray) -> np.ndarray:
    found = np.negative(x)
    np.exp(np.minimum(found, 80, out=found), out=found)
    found += 1
    return np.divide(1, found, out=found)


def _log_chosen(logits: np.ndarray, wanted: np.ndarray, slopes: bool) -> np.ndarray:
    """Log-softmax of every column at its ``wanted`` row.  ``logits`` are overwritten; with
    ``slopes``, by the gradient of the negative log-likelihood."""
    every = np.arange(len(wanted))
    logits -= logits.max(axis=0)
    found = logits[wanted, every]
    np.exp(logits, out=logits)
    total = logits.sum(axis=0)
    if slopes:
        logits /= total
        logits[wanted, every] -= 1
    return found - np.log(total)


def _sum_rows(rows: np.ndarray, places: np.ndarray, size: int) -> np.ndarray:
    """A table of ``size`` rows, each the sum of the ``rows`` with its place."""
    table = np.zeros((size, rows.shape[1]), rows.dtype)
    # Small integers are sorted much faster.
    places = places.astype(np.min_scalar_type(size))
    order = np.argsort(places, kind="stable")
    placed = places[order]
    starts = np.flatnonzero(np.diff(placed.astype(np.int64), prepend=-1))
    table[placed[starts]] = np.add.reduceat(rows[order], starts, axis=0)
    return table


class GatedModel:
    """Token codes 0 to ``len(frequent) - 1`` are the frequent tokens, the end of a text
    being 0; the codes after them are the open classes.  ``frequent`` and ``open_classes``
    hold counts, from which the model starts as a plain frequency model."""

    def __init__(self, frequent: np.ndarray, open_classes: np.ndarray, hidden: int = 24, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.frequent, self.hidden = len(frequent), hidden
        self.closed = -(-len(frequent) // MEMBERS)
        counts = np.zeros(self.closed * MEMBERS)
        counts[:len(frequent)] = frequent
        counts = counts.reshape(-1, MEMBERS)
        classes = np.concatenate((counts.sum(1), open_classes)) + 1
        with np.errstate(divide="ignore"):
            members = np.log(counts + (np.arange(counts.size) < len(frequent)).reshape(counts.shape))
        shapes = {"in": (len(frequent) + len(open_classes), 3 * hidden), "back": (hidden, 3 * hidden),
                  "class": (hidden, len(classes)), "member": (self.closed, hidden, MEMBERS)}
        scale = {"in": 0.3, "back": hidden ** -0.5, "class": 0.01, "member": 0.01}
        self.weights = {k: rng.normal(0, scale[k], s).astype(np.float32) for k, s in shapes.items()}
        self.weights["class_bias"] = np.log(classes / classes.sum()).astype(np.float32)
        self.weights["member_bias"] = np.maximum(members, NONE).astype(np.float32)

    def read(self, state: np.ndarray, codes: np.ndarray, kept: list | None = None) -> np.ndarray:
        """States after each column of ``codes``, from the ``state`` before.  An end of text
        forgets what came before it."""
        n, back = self.hidden, self.weights["back"].T.copy()
        given, goes_on = self.weights["in"].take(codes.T, axis=0), (codes.T != 0).astype(state.dtype)
        states = np.empty((codes.shape[1], *state.shape), state.dtype)
        # Texts lie side by side in here, so every gate is one piece of memory.
        state = state.T
        for t in range(codes.shape[1]):
            state = state * goes_on[t]
            own, new = back @ state, given[t].T.copy()
            new[:2 * n] += own[:2 * n]
            gates = _sigmoid(new[:2 * n])
            hold, use = gates[:n], gates[n:]
            # The hyperbolic tangent, which is slower by its own function.
            new = new[2 * n:] + use * own[2 * n:]
            new *= 2
            new = _sigmoid(new)
            new *= 2
            new -= 1
            if kept is not None:
                kept.append((state, hold, use, new, own[2 * n:]))
            state = new + hold * (state - new)
            states[t] = state.T
        return states

    def log_chance(self, states: np.ndarray, codes: np.ndarray,
                   gradient: dict[str, np.ndarray] | None = None) -> np.ndarray:
        """Natural log probability of each next token (its class only, if that is open).
        With ``gradient``, adds the gradients of the summed negative log-likelihood;
        the one for the states is under ``states``."""
        w, slopes = self.weights, gradient is not None
        group = np.where(codes < self.frequent, codes // MEMBERS, codes - self.frequent + self.closed)
        group = group.astype(np.min_scalar_type(len(w["class_bias"])))
        logits = w["class"].T @ states.T
        logits += w["class_bias"][:, None]
        found = _log_chosen(logits, group, slopes)
        if slopes:
            gradient["class"], gradient["class_bias"] = (logits @ states).T, logits.sum(axis=1)
            gradient["states"] = logits.T @ w["class"].T
            gradient["member"], gradient["member_bias"] = np.zeros_like(w["member"]), np.zeros_like(w["member_bias"])
        # Tokens of one class lie side by side, so only the products go class by class.
        order = np.argsort(group, kind="stable")
        ends = np.searchsorted(group[order], np.arange(self.closed + 1)).tolist()
        order = order[:ends[-1]]
        parts = [(c, slice(*ends[c:c + 2])) for c in range(self.closed) if ends[c] < ends[c + 1]]
        inner = states[order]
        logits = np.empty((MEMBERS, len(order)), logits.dtype)
        for c, own in parts:
            np.add(w["member"][c].T @ inner[own].T, w["member_bias"][c][:, None], out=logits[:, own])
        found[order] += _log_chosen(logits, codes[order] % MEMBERS, slopes)
        if slopes:
            back = np.empty_like(inner)
            for c, own in parts:
                off = logits[:, own]
                gradient["member"][c], gradient["member_bias"][c] = (off @ inner[own]).T, off.sum(axis=1)
                back[own] = off.T @ w["member"][c].T
            gradient["states"][order] += back
        return found

    def gradient(self, state: np.ndarray, codes: np.ndarray) -> tuple[float, dict[str, np.ndarray], np.ndarray]:
        """Loss of each token after the first column given those before, back through this
        window only; also returns the state to carry into the next window."""
        kept: list = []
        states = self.read(state, codes[:, :-1], kept)
        found: dict[str, np.ndarray] = {}
        n, length = self.hidden, len(states)
        loss = -self.log_chance(states.reshape(-1, n), codes[:, 1:].T.ravel(), found).mean()
        wanted = found.pop("states").reshape(states.shape)
        # What each step's gates pass back is known before the way back begins.
        before, hold, use, new, own = map(np.stack, zip(*kept))
        to_new = (1 - hold) * (1 - new ** 2)
        slopes = np.stack(((before - new) * hold * (1 - hold), to_new * own * use * (1 - use), to_new * use), axis=1)
        own_g, total = np.empty_like(slopes), wanted.transpose(0, 2, 1).copy()
        back, goes_on = self.weights["back"], (codes.T != 0).astype(state.dtype)
        state_g = np.zeros_like(total[0])
        for t in range(length - 1, -1, -1):
            total[t] += state_g
            np.multiply(total[t], slopes[t], out=own_g[t])
            state_g = (total[t] * hold[t] + back @ own_g[t].reshape(3 * n, -1)) * goes_on[t]
        by_token = own_g.reshape(length, 3 * n, -1).transpose(0, 2, 1).reshape(-1, 3 * n)
        found["back"] = before.transpose(1, 0, 2).reshape(n, -1) @ by_token
        by_token[:, 2 * n:] = (total * to_new).transpose(0, 2, 1).reshape(-1, n)
        found["in"] = _sum_rows(by_token, codes[:, :-1].T.ravel(), len(self.weights["in"]))
        count = codes[:, 1:].size
        return float(loss), {k: g / count for k, g in found.items()}, states[-1]

    def fit(self, streams: Iterable[np.ndarray], rate: float = 0.01, batch: int = 128, window: int = 32) -> int:
        """Truncated backpropagation over all ``streams``, each the codes of texts one after the
        other, read at up to ``batch`` places at once.  Returns the number of tokens learned from."""
        first = {k: np.zeros_like(w) for k, w in self.weights.items()}
        second = {k: np.zeros_like(w) for k, w in self.weights.items()}
        step = total = 0
        for stream in streams:
            total += len(stream)
            places = max(1, min(batch, len(stream) // window))
            length = -(-len(stream) // places)
            # Every token is predicted once; the last place is filled up from the start.
            line = np.append(0, np.resize(stream, places * length))
            rows = line[np.arange(places)[:, None] * length + np.arange(length + 1)]
            state = np.zeros((places, self.hidden), np.float32)
            for at in range(0, length, window):
                step += 1
                _, gradient, state = self.gradient(state, rows[:, at:at + window + 1])
                # Moments are kept as plain discounted sums and scaled with the step.  In place,
                # since new arrays of this size take longer than the sums.
                scale = (0.01 / (1 - 0.99 ** step)) ** 0.5
                size = rate * 0.1 / (1 - 0.9 ** step) / scale
                for k, g in gradient.items():
                    mean, spread = first[k], second[k]
                    mean *= 0.9
                    mean += g
                    spread *= 0.99
                    g *= g
                    spread += g
                    np.sqrt(spread, out=g)
                    g += 1e-6 / scale
                    np.divide(mean, g, out=g)
                    g *= size
                    self.weights[k] -= g
        return total

    def score(self, texts: list[np.ndarray], together: int = 512, window: int = 32) -> np.ndarray:
        """Natural log probability of each text (codes ending with 0), whole.  The state is
        carried from window to window; texts of similar length are read side by side."""
        total = np.zeros(len(texts))
        order = np.argsort([-len(t) for t in texts], kind="stable")
        for begin in range(0, len(order), together):
            chosen = order[begin:begin + together]
            lengths = np.array([len(texts[i]) for i in chosen])
            state = np.zeros((len(chosen), self.hidden), np.float32)
            for at in range(0, int(lengths.max(initial=0)), window):
                active = int((lengths > at).sum())  # longest first
                width = min(window, int(lengths[0]) - at)
                codes = np.zeros((active, width + 1), np.int64)
                for row, i in enumerate(chosen[:active]):
                    part = texts[i][max(0, at - 1):at + width]
                    codes[row, (at == 0):(at == 0) + len(part)] = part
                inside = np.arange(at, at + width)[:, None] < lengths[:active]
                states = self.read(state[:active], codes[:, :-1])
                state = states[-1]
                found = self.log_chance(states[inside], codes[:, 1:].T[inside])
                rows = np.broadcast_to(np.arange(active), inside.shape)[inside]
                total[chosen[:active]] += np.bincount(rows, found, active)
        return total
