"""Character tagger: a bidirectional LSTM with CRF transitions, in NumPy.

Windows of characters go in, one tag per character comes out. The two directions read the
window at once for a whole batch; the CRF scores tag sequences, so training sums over all of
them and decoding finds the best one.
"""

from __future__ import annotations

import numpy as np

LETTER, OTHER, PAD = 127, 128, 129
CLASSES = 130


def char_classes(text: str, size: int) -> np.ndarray:
    """Input classes of a window: ASCII as it is, other letters and other characters as one class each."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
    out = np.full(size, PAD)
    out[: len(codes)] = np.where(codes < 127, codes, np.where((codes > 0xBF) & (codes < 0x2000) | (codes > 0x2FFF), LETTER, OTHER))
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


class CharTagger:
    """Tags ``0..tags-1`` per character; tag 0 is outside of any span."""

    def __init__(self, tags: int, hidden: int = 20, seed: int = 3):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: rng.standard_normal(shape) * 0.15
        self.hidden = hidden
        self.p = {"out": draw(2 * hidden, tags), "bias": np.zeros(tags), "move": draw(tags, tags)}
        for d in ("fwd", "bwd"):
            self.p[f"{d}_in"] = draw(CLASSES, 4 * hidden)
            self.p[f"{d}_in"][:, hidden : 2 * hidden] += 1.0  # keep memory at first
            self.p[f"{d}_rec"] = draw(hidden, 4 * hidden)
        self.p = {k: v.astype(np.float32) for k, v in self.p.items()}

    def _read(self, x: np.ndarray, d: str, keep: bool) -> tuple[np.ndarray, list]:
        n, length, h_size = len(x), x.shape[1], self.hidden
        h = c = np.zeros((n, h_size), np.float32)
        states, trace = np.empty((length, n, h_size), np.float32), []
        for t in range(length) if d == "fwd" else range(length - 1, -1, -1):
            z = self.p[f"{d}_in"][x[:, t]] + h @ self.p[f"{d}_rec"]
            gates, g = _sigmoid(z[:, : 3 * h_size]), np.tanh(z[:, 3 * h_size :])
            i, f, o = gates[:, :h_size], gates[:, h_size : 2 * h_size], gates[:, 2 * h_size :]
            last_h, last_c = h, c
            c = f * last_c + i * g
            squashed = np.tanh(c)
            h = o * squashed
            states[t] = h
            if keep:
                trace.append((t, i, f, o, g, last_h, last_c, squashed))
        return states, trace

    def _unread(self, x: np.ndarray, d: str, trace: list, grad: np.ndarray, out: dict) -> None:
        d_rec, inputs = np.zeros_like(self.p[f"{d}_rec"]), np.empty((x.shape[1], len(x), 4 * self.hidden), np.float32)
        dh = dc = np.zeros_like(grad[0])
        for t, i, f, o, g, last_h, last_c, squashed in reversed(trace):
            dh = dh + grad[t]
            dc = dc + dh * o * (1 - squashed**2)
            dz = np.concatenate([dc * g * i * (1 - i), dc * last_c * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - g**2)], axis=1)
            inputs[t] = dz
            d_rec += last_h.T @ dz
            dh, dc = dz @ self.p[f"{d}_rec"].T, dc * f
        seen = (np.arange(CLASSES)[:, None] == x.T.reshape(1, -1)).astype(np.float32)
        out[f"{d}_in"], out[f"{d}_rec"] = seen @ inputs.reshape(-1, 4 * self.hidden), d_rec

    def _loss(self, x: np.ndarray, y: np.ndarray) -> tuple[float, dict]:
        """Mean negative log-likelihood of the tag sequences ``y`` and its gradient."""
        fwd, fwd_trace = self._read(x, "fwd", True)
        bwd, bwd_trace = self._read(x, "bwd", True)
        states = np.concatenate([fwd, bwd], axis=2)
        score = states @ self.p["out"] + self.p["bias"]
        length, n, tags = score.shape
        move, rows = self.p["move"], np.arange(n)
        alpha, beta = np.empty_like(score), np.zeros_like(score)
        alpha[0] = score[0]
        for t in range(1, length):
            alpha[t] = score[t] + _log_sum(alpha[t - 1][:, :, None] + move, 1)
        for t in range(length - 2, -1, -1):
            beta[t] = _log_sum(move + (score[t + 1] + beta[t + 1])[:, None, :], 2)
        total = _log_sum(alpha[-1], 1)
        gold = score[np.arange(length)[:, None], rows, y.T].sum(axis=0) + move[y[:, :-1], y[:, 1:]].sum(axis=1)
        d_score = np.exp(alpha + beta - total[None, :, None])
        d_score[np.arange(length)[:, None], rows, y.T] -= 1
        pair = alpha[:-1, :, :, None] + move + (score[1:] + beta[1:])[:, :, None, :] - total[None, :, None, None]
        d_move = np.exp(pair).sum(axis=(0, 1))
        np.subtract.at(d_move, (y[:, :-1], y[:, 1:]), 1)
        d_score, grads = d_score / n, {"move": d_move / n}
        grads["out"] = np.tensordot(states, d_score, ([0, 1], [0, 1]))
        grads["bias"] = d_score.sum(axis=(0, 1))
        d_states = d_score @ self.p["out"].T
        self._unread(x, "fwd", fwd_trace, d_states[..., : self.hidden], grads)
        self._unread(x, "bwd", bwd_trace, d_states[..., self.hidden :], grads)
        return float((total - gold).mean()), grads

    def fit(self, x: np.ndarray, y: np.ndarray, epochs: int = 10, batch: int = 64, rate: float = 0.02, seed: int = 5) -> list[float]:
        """Train on windows ``x`` with tags ``y`` (Adam, falling rate); the mean loss of every epoch."""
        rng, losses, step = np.random.default_rng(seed), [], 0
        first, second = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        steps = epochs * -(-len(x) // batch)
        for _ in range(epochs):
            order, seen = rng.permutation(len(x)), []
            for at in range(0, len(x), batch):
                rows = order[at : at + batch]
                loss, grads = self._loss(x[rows], y[rows])
                seen.append(loss)
                step += 1
                norm = np.sqrt(sum(float((g**2).sum()) for g in grads.values()))
                now = rate * (1 - step / (steps + 1)) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
                for k, g in grads.items():
                    g = g * min(1.0, 5.0 / (norm + 1e-9))
                    first[k] = 0.9 * first[k] + 0.1 * g
                    second[k] = 0.999 * second[k] + 0.001 * g**2
                    self.p[k] = (self.p[k] - now * first[k] / (np.sqrt(second[k]) + 1e-8)).astype(np.float32)
            losses.append(float(np.mean(seen)))
        return losses

    def decode(self, x: np.ndarray) -> np.ndarray:
        """Best tag sequence of every window."""
        score = np.concatenate([self._read(x, d, False)[0] for d in ("fwd", "bwd")], axis=2) @ self.p["out"] + self.p["bias"]
        length, n, _ = score.shape
        best, back = score[0], np.zeros(score.shape, np.int8)
        for t in range(1, length):
            paths = best[:, :, None] + self.p["move"]
            back[t] = paths.argmax(axis=1)
            best = paths.max(axis=1) + score[t]
        tags = np.empty((n, length), np.int64)
        tags[:, -1] = best.argmax(axis=1)
        for t in range(length - 1, 0, -1):
            tags[:, t - 1] = back[t][np.arange(n), tags[:, t]]
        return tags
