"""A small convolutional text classifier in numpy: embeddings, filters of several widths, max pooling, softmax."""

from __future__ import annotations

import numpy as np


class ConvNet:
    """Classifies fixed-length windows of symbols below 256; symbol 0 is padding.

    Training follows gradients only through the position that won the pooling.
    For prediction the filters are folded into tables indexed by pairs of
    symbols, so a window costs a few table rows per symbol and no products.
    """

    def __init__(self, classes: int, widths: tuple[int, ...] = (2, 3, 4), filters: int = 16, dim: int = 8, seed: int = 7):
        rng = np.random.default_rng(seed)
        normal = lambda *shape, scale: rng.normal(0, scale, shape).astype(np.float32)
        self.widths, self.filters = widths, filters
        self.params = {"embed": normal(256, dim, scale=0.5),
                       "out": normal(filters * len(widths), classes, scale=0.1),
                       "out_bias": np.zeros(classes, np.float32)}
        for w in widths:
            self.params[f"filter{w}"] = normal(w, dim, filters, scale=(w * dim) ** -0.5)
            self.params[f"bias{w}"] = np.zeros(filters, np.float32)
        self._tables = None

    def __getstate__(self) -> dict:
        return {**self.__dict__, "_tables": None}

    def fit(self, windows: np.ndarray, labels: np.ndarray, epochs: int = 4, batch: int = 64, rate: float = 4e-3, seed: int = 7) -> ConvNet:
        """Adam on the cross-entropy, in an order drawn from `seed`."""
        rng = np.random.default_rng(seed)
        first = {k: np.zeros_like(v) for k, v in self.params.items()}
        second = {k: np.zeros_like(v) for k, v in self.params.items()}
        step, total = 0, epochs * -(-len(windows) // batch)
        for _ in range(epochs):
            order = rng.permutation(len(windows))
            for i in range(0, len(order), batch):
                rows = order[i:i + batch]
                gradients = self._gradients(windows[rows], labels[rows])
                step += 1
                pace = rate * (1 - 0.9 * step / total)
                for k, g in gradients.items():
                    first[k] += 0.1 * (g - first[k])
                    second[k] += 0.001 * (g * g - second[k])
                    self.params[k] -= pace * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)
        self._tables = None
        return self

    def _gradients(self, windows: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        p, n = self.params, len(windows)
        x = p["embed"][windows]
        pooled, where = [], []
        for w in self.widths:
            steps = windows.shape[1] - w + 1
            view = np.concatenate([x[:, j:j + steps] for j in range(w)], axis=2)
            response = view @ p[f"filter{w}"].reshape(-1, self.filters)
            at = response.argmax(axis=1)
            where.append(at)
            pooled.append(np.take_along_axis(response, at[:, None], axis=1)[:, 0] + p[f"bias{w}"])
        hidden = np.maximum(np.concatenate(pooled, axis=1), 0)
        error = _softmax(hidden @ p["out"] + p["out_bias"])
        error[np.arange(n), labels] -= 1
        error /= n
        gradients = {"out": hidden.T @ error, "out_bias": error.sum(axis=0), "embed": np.zeros_like(p["embed"])}
        back = (error @ p["out"].T) * (hidden > 0)
        for k, (w, at) in enumerate(zip(self.widths, where)):
            g = back[:, k * self.filters:(k + 1) * self.filters]
            symbols = windows[np.arange(n)[:, None, None], at[:, :, None] + np.arange(w)]
            gradients[f"filter{w}"] = np.einsum("nf,nfwd->wdf", g, p["embed"][symbols], optimize=True)
            gradients[f"bias{w}"] = g.sum(axis=0)
            np.add.at(gradients["embed"], symbols, np.einsum("nf,wdf->nfwd", g, p[f"filter{w}"], optimize=True))
        return gradients

    def predict(self, windows: np.ndarray, rows: int = 256) -> np.ndarray:
        """Class probabilities of each window, computed `rows` windows at a time."""
        if self._tables is None:
            self._tables = self._fold()
        out = np.empty((len(windows), len(self.params["out_bias"])), np.float32)
        for i in range(0, len(windows), rows):
            x = windows[i:i + rows].astype(np.int32)
            pairs = x[:, :-1] * 256 + x[:, 1:]
            pooled = []
            for w, tables in zip(self.widths, self._tables):
                steps = x.shape[1] - w + 1
                response = None
                for offset, table in tables:
                    symbols = pairs if len(table) > 256 else x
                    part = table.take(symbols[:, offset:offset + steps], axis=0)
                    response = part if response is None else np.add(response, part, out=response)
                pooled.append(response.max(axis=1) + self.params[f"bias{w}"])
            hidden = np.maximum(np.concatenate(pooled, axis=1), 0)
            out[i:i + rows] = _softmax(hidden @ self.params["out"] + self.params["out_bias"])
        return out

    def _fold(self) -> list[list[tuple[int, np.ndarray]]]:
        folded = []
        for w in self.widths:
            single = [self.params["embed"] @ self.params[f"filter{w}"][j] for j in range(w)]
            tables = [(j, (single[j][:, None] + single[j + 1][None]).reshape(65536, -1)) for j in range(0, w - 1, 2)]
            folded.append(tables + ([(w - 1, single[-1])] if w % 2 else []))
        return folded


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)
