"""A small recurrent network for short sequences, in numpy.

Gated recurrent units read each sequence from both ends.  Attention weighs their states, and the weighted mean gives
one score.  Both directions are computed at once: arrays have them as the first axis.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Rows run through the network at a time, so that the states stay in the processor's cache.
ROWS = 1024


@dataclass
class Network:
    """``w`` (2, inputs, 3 units), ``u`` (2, units, 3 units) and ``b`` (2, 3 units) hold update, reset and new state of
    each direction; ``look`` and ``out`` (2, units) weigh the states for the attention and the score."""

    w: np.ndarray
    u: np.ndarray
    b: np.ndarray
    look: np.ndarray
    out: np.ndarray
    bias: np.ndarray

    @classmethod
    def new(cls, inputs: int, units: int, seed: int) -> Network:
        rng = np.random.default_rng(seed)

        def draw(*shape: int) -> np.ndarray:
            return (rng.standard_normal(shape) / np.sqrt(shape[-2])).astype(np.float32)

        return cls(draw(2, inputs, 3 * units), draw(2, units, 3 * units), np.zeros((2, 3 * units), np.float32),
                   draw(2, units) * 0.1, draw(2, units), np.zeros(1, np.float32))

    def parts(self) -> list[np.ndarray]:
        return [self.w, self.u, self.b, self.look, self.out, self.bias]

    def projected(self, inputs: np.ndarray) -> np.ndarray:
        """What each input adds to the gates, as (2, inputs + 1, 3 units).

        The last row stands for no input at all: it keeps the state as it is.
        """
        units = self.u.shape[1]
        none = np.zeros((2, 1, 3 * units), np.float32)
        none[:, :, :units] = 60
        return np.concatenate([inputs @ self.w + self.b[:, None], none], 1)

    def run(self, projected: np.ndarray, at: np.ndarray, keep: list | None = None) -> np.ndarray:
        """The states (2, rows, steps, units) for sequences ``at`` of rows of ``projected``; -1 is no input."""
        units, (rows, steps) = self.u.shape[1], at.shape
        state = np.zeros((2, rows, units), np.float32)
        states = np.empty((2, rows, steps, units), np.float32)
        for t in range(steps):
            x = np.stack([projected[0][at[:, t]], projected[1][at[:, steps - 1 - t]]])
            h = state @ self.u
            gates = np.tanh((x[..., :2 * units] + h[..., :2 * units]) * np.float32(0.5)) * np.float32(0.5)
            gates += np.float32(0.5)
            update, reset = gates[..., :units], gates[..., units:]
            fresh = np.tanh(x[..., 2 * units:] + reset * h[..., 2 * units:])
            if keep is not None:
                keep.append((state, h, update, reset, fresh))
            state = fresh + update * (state - fresh)
            states[0, :, t], states[1, :, steps - 1 - t] = state
        return states

    def pooled(self, states: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Attention over the steps (rows, steps) and each step's own score."""
        looked = np.einsum("drtu,du->rt", states, self.look, optimize=True)
        looked[at < 0] = -1e9
        weight = np.exp(looked - looked.max(1, keepdims=True))
        return weight / weight.sum(1, keepdims=True), np.einsum("drtu,du->rt", states, self.out, optimize=True)

    def scores(self, inputs: np.ndarray, at: np.ndarray) -> np.ndarray:
        """One score (log-odds) for each row of ``at``, a sequence of rows of ``inputs`` padded with -1."""
        projected, found = self.projected(inputs), [np.zeros(0, np.float32)]
        for i in range(0, len(at), ROWS):
            part = at[i:i + ROWS]
            weight, said = self.pooled(self.run(projected, part), part)
            found.append((weight * said).sum(1) + self.bias)
        return np.concatenate(found)

    def slopes(self, inputs: np.ndarray, at: np.ndarray, goals: np.ndarray) -> tuple[float, list[np.ndarray]]:
        """The mean log loss of the scores against ``goals`` (0 or 1), and its slope for each of :meth:`parts`."""
        units, keep = self.u.shape[1], []
        steps = at.shape[1]
        states = self.run(self.projected(inputs), at, keep)
        weight, said = self.pooled(states, at)
        score = (weight * said).sum(1) + self.bias
        error = ((1 / (1 + np.exp(-score)) - goals) / len(at)).astype(np.float32)[:, None]
        loss = float(np.logaddexp(0, np.where(goals > 0, -score, score)).mean())
        by_said = error * weight
        by_look = by_said * (said - (weight * said).sum(1, keepdims=True))
        out, look = (np.einsum("drtu,rt->du", states, by, optimize=True) for by in (by_said, by_look))
        down = by_said[None, :, :, None] * self.out[:, None, None] + by_look[None, :, :, None] * self.look[:, None, None]
        w, u, b = np.zeros_like(self.w), np.zeros_like(self.u), np.zeros_like(self.b)
        inputs = np.concatenate([inputs, np.zeros((1, inputs.shape[1]), np.float32)])
        back = np.zeros_like(keep[0][0])
        for t in reversed(range(steps)):
            before, h, update, reset, fresh = keep[t]
            back = back + np.stack([down[0, :, t], down[1, :, steps - 1 - t]])
            new = back * (1 - update) * (1 - fresh * fresh)
            gates = np.concatenate([back * (before - fresh) * update * (1 - update),
                                    new * h[..., 2 * units:] * reset * (1 - reset)], 2)
            by_h = np.concatenate([gates, new * reset], 2)
            by_x = np.concatenate([gates, new], 2)
            real = np.stack([at[:, t], at[:, steps - 1 - t]]) >= 0
            x = np.stack([inputs[at[:, t]], inputs[at[:, steps - 1 - t]]])
            w += x.transpose(0, 2, 1) @ by_x
            b += (by_x * real[..., None]).sum(1)
            u += before.transpose(0, 2, 1) @ by_h
            back = back * update + by_h @ self.u.transpose(0, 2, 1)
        return loss, [w, u, b, look, out, error.sum(0)]


def train(network: Network, inputs: np.ndarray, at: np.ndarray, goals: np.ndarray, *, steps: int, rows: int = 256,
          rate: float = 0.01, seed: int = 0) -> list[float]:
    """Fit ``network`` in place by Adam on random batches, half of them from each class; returns the losses."""
    rng, losses = np.random.default_rng(seed), []
    classes = [np.flatnonzero(goals == g) for g in (0, 1)]
    if not all(map(len, classes)):
        return losses
    first, second = ([np.zeros_like(p) for p in network.parts()] for _ in range(2))
    for step in range(1, steps + 1):
        pick = np.concatenate([rng.choice(c, rows // 2) for c in classes])
        loss, slopes = network.slopes(inputs, at[pick], goals[pick])
        losses.append(loss)
        pace = rate * min(1, 2 * (1 - step / (steps + 1)))
        for part, slope, one, two in zip(network.parts(), slopes, first, second):
            one += 0.1 * (slope - one)
            two += 0.01 * (slope * slope - two)
            part -= pace * (one / (1 - 0.9 ** step)) / (np.sqrt(two / (1 - 0.99 ** step)) + 1e-7)
    return losses
