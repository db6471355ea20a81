"""A small bidirectional LSTM that labels every item of a sequence, in numpy."""

from __future__ import annotations

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Lstm:
    """One direction: gates are computed together, from the input, the last output and 1."""

    def __init__(self, rng: np.random.Generator, inputs: int, hidden: int):
        self.hidden = hidden
        self.w = rng.normal(0, 1 / np.sqrt(inputs + hidden), (inputs + hidden + 1, 4 * hidden)).astype(np.float32)
        self.w[-1, hidden:2 * hidden] = 1  # remember at first

    def forward(self, x: np.ndarray, inside: np.ndarray, keep: bool = False) -> np.ndarray:
        """Outputs for ``x`` (time, sequence, inputs); where ``inside`` is false the state stays as it is."""
        steps, count, _ = x.shape
        n = self.hidden
        from_input = x @ self.w[:-n - 1] + self.w[-1]
        h = c = np.zeros((count, n), np.float32)
        out = np.zeros((steps, count, n), np.float32)
        self.saved = []
        for t in range(steps):
            gates = from_input[t] + h @ self.w[-n - 1:-1]
            i, f, o = (_sigmoid(gates[:, k * n:(k + 1) * n]) for k in range(3))
            g = np.tanh(gates[:, 3 * n:])
            m = inside[t][:, None]
            new = f * c + i * g
            if keep:
                self.saved.append((h, c, i, f, o, g, new, m))
            h, c = np.where(m, o * np.tanh(new), h), np.where(m, new, c)
            out[t] = h
        return out

    def backward(self, x: np.ndarray, slope: np.ndarray) -> np.ndarray:
        """Gradient of the weights, for the gradient of the outputs."""
        n = self.hidden
        grad = np.zeros_like(self.w)
        dh = dc = np.zeros(slope.shape[1:], np.float32)
        for t in reversed(range(len(x))):
            h, c, i, f, o, g, new, m = self.saved[t]
            dh = dh + slope[t]
            out = np.tanh(new)
            into = m * (dc + dh * o * (1 - out ** 2))
            gates = np.concatenate([into * g * i * (1 - i), into * c * f * (1 - f),
                                    m * dh * out * o * (1 - o), into * i * (1 - g ** 2)], axis=1)
            grad += np.concatenate([x[t], h, np.ones((len(h), 1), np.float32)], axis=1).T @ gates
            dh = gates @ self.w[-n - 1:-1].T + np.where(m, 0, dh)
            dc = into * f + np.where(m, 0, dc)
        return grad


class SequenceLabeller:
    """Two LSTMs, one from each end, and a logistic output for each item."""

    def __init__(self, inputs: int, hidden: int = 24, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.ahead, self.back = Lstm(rng, inputs, hidden), Lstm(rng, inputs, hidden)
        self.out = rng.normal(0, 0.1, 2 * hidden + 1).astype(np.float32)

    @staticmethod
    def _padded(sequences: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        lengths = np.array([len(s) for s in sequences])
        x = np.zeros((lengths.max(), len(sequences), sequences[0].shape[1]), np.float32)
        for i, s in enumerate(sequences):
            x[:len(s), i] = s
        return x, np.arange(len(x))[:, None] < lengths

    def _outputs(self, x: np.ndarray, inside: np.ndarray, keep: bool = False) -> tuple[np.ndarray, np.ndarray]:
        states = np.concatenate([self.ahead.forward(x, inside, keep),
                                 self.back.forward(x[::-1], inside[::-1], keep)[::-1]], axis=2)
        return states, _sigmoid(states @ self.out[:-1] + self.out[-1])

    def fit(self, sequences: list[np.ndarray], labels: list[np.ndarray], epochs: int = 6, batch: int = 16,
            rate: float = 0.01, seed: int = 1) -> SequenceLabeller:
        rng = np.random.default_rng(seed)
        weights = [self.ahead.w, self.back.w, self.out]
        means, squares = ([np.zeros_like(w) for w in weights] for _ in range(2))
        step = 0
        for _ in range(epochs):
            order = rng.permutation(len(sequences))
            for chosen in np.array_split(order, -(-len(order) // batch)):
                x, inside = self._padded([sequences[i] for i in chosen])
                y = self._padded([labels[i][:, None] for i in chosen])[0][:, :, 0]
                states, p = self._outputs(x, inside, keep=True)
                error = (np.where(inside, p - y, 0) / inside.sum()).astype(np.float32)
                slope = error[:, :, None] * self.out[:-1]
                n = self.ahead.hidden
                grads = [self.ahead.backward(x, slope[:, :, :n]), self.back.backward(x[::-1], slope[::-1, :, n:]),
                         np.append(np.tensordot(error, states, 2), error.sum())]
                step += 1
                for w, g, mean, square in zip(weights, grads, means, squares):  # Adam
                    mean += 0.1 * (g - mean)
                    square += 0.001 * (g * g - square)
                    w -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
        return self

    def predict(self, sequences: list[np.ndarray], cells: int = 1 << 14) -> list[np.ndarray]:
        """Probability of each item; sequences of like length are run together."""
        found: list[np.ndarray] = [np.zeros(0, np.float32)] * len(sequences)
        order = sorted((i for i, s in enumerate(sequences) if len(s)), key=lambda i: len(sequences[i]))
        while order:
            count = max(1, cells // len(sequences[order[-1]]))
            chosen, order = order[-count:], order[:-count]
            p = self._outputs(*self._padded([sequences[i] for i in chosen]))[1]
            for k, i in enumerate(chosen):
                found[i] = p[:len(sequences[i]), k]
        return found
