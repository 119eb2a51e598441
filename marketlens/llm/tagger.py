"""A tagger of characters: a bidirectional LSTM whose scores a conditional random field turns into spans.

Both are trained together, in numpy, on windows of text with labelled spans. Windows are processed side by
side, so every step is a few matrix products.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np

HIDDEN = 24
NEVER = -1e4

#: Characters told apart: letters without their case, digits as one, marks one by one. 0 pads windows, 1 is any other character.
KNOWN = " \n\t" + string.ascii_lowercase + string.punctuation
CLASSES = len(KNOWN) + 4
DIGIT, OTHER_LETTER = len(KNOWN) + 2, len(KNOWN) + 3
_CODES = np.full(0x180, OTHER_LETTER, dtype=np.uint8)
_CODES[:0x80] = 1
_CODES[[ord(c) for c in KNOWN]] = np.arange(2, len(KNOWN) + 2)
_CODES[[ord(c) for c in string.ascii_uppercase]] = _CODES[[ord(c) for c in string.ascii_lowercase]]
_CODES[[ord(c) for c in string.digits]] = DIGIT


def codes(text: str) -> np.ndarray:
    """The class of every character."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")
    return _CODES[np.minimum(points, len(_CODES) - 1)]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


@dataclass
class Tagger:
    """Weights; tags are 0 for no span, then 2k + 1 where a span of kind k begins and 2k + 2 within it."""

    kinds: tuple[str, ...]
    weights: dict[str, np.ndarray]

    @staticmethod
    def new(kinds: tuple[str, ...], seed: int = 0) -> Tagger:
        random, tags = np.random.default_rng(seed), 2 * len(kinds) + 1
        # Both directions are computed side by side: the first axis of what they use.
        shapes = {"in": (2, CLASSES, 4 * HIDDEN), "loop": (2, HIDDEN, 4 * HIDDEN), "out": (2 * HIDDEN, tags), "tags": (tags,), "next": (tags, tags), "first": (tags,)}
        return Tagger(kinds, {name: random.normal(0, 0.15, shape).astype(np.float32) for name, shape in shapes.items()})

    def allowed(self) -> np.ndarray:
        """Which tag may follow which: the inside of a span only follows the same span."""
        tags = 2 * len(self.kinds) + 1
        may = np.ones((tags, tags), dtype=bool)
        may[:, 2::2] = False
        for tag in range(2, tags, 2):
            may[[tag - 1, tag], tag] = True
        return may

    def _next(self) -> np.ndarray:
        return np.where(self.allowed(), self.weights["next"], NEVER).astype(np.float32)

    def _first(self) -> np.ndarray:
        return np.where(self.allowed()[0], self.weights["first"], NEVER).astype(np.float32)

    def _read(self, x: np.ndarray) -> tuple[np.ndarray, list]:
        """Hidden states (time, window, unit) of both directions, and what the way back needs."""
        given = np.stack([self.weights["in"][0][x], self.weights["in"][1][x[::-1]]])
        h = c = np.zeros((2, x.shape[1], HIDDEN), dtype=np.float32)
        states, kept = np.empty((2, *x.shape, HIDDEN), dtype=np.float32), []
        for t in range(len(x)):
            z = given[:, t] + h @ self.weights["loop"]
            gates, new = _sigmoid(z[..., : 3 * HIDDEN]), np.tanh(z[..., 3 * HIDDEN :])
            i, f, o = gates[..., :HIDDEN], gates[..., HIDDEN : 2 * HIDDEN], gates[..., 2 * HIDDEN :]
            before, old = c, h
            c = f * c + i * new
            shown = np.tanh(c)
            h = states[:, t] = o * shown
            kept.append((i, f, o, new, before, shown, old))
        return np.concatenate([states[0], states[1][::-1]], axis=2), kept

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Scores of every tag for character classes (time, window)."""
        return self._read(x)[0] @ self.weights["out"] + self.weights["tags"]

    def _sums(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Forward and backward sums over all paths, scaled step by step, the scores they use, and log(total)."""
        top = scores.max(axis=2, keepdims=True)
        local, move = np.exp(scores - top), np.exp(self._next())
        ahead, back = np.empty_like(scores), np.ones_like(scores)
        total = top.sum(axis=(0, 2)).astype(np.float64)
        for t in range(len(scores)):
            ahead[t] = local[t] * (np.exp(self._first()) if t == 0 else ahead[t - 1] @ move)
            scale = ahead[t].sum(axis=1, keepdims=True)
            ahead[t] /= scale
            total += np.log(scale[:, 0])
        for t in range(len(scores) - 2, -1, -1):
            back[t] = (back[t + 1] * local[t + 1]) @ move.T
            back[t] /= back[t].sum(axis=1, keepdims=True)
        return ahead, back, local, total

    def certainty(self, scores: np.ndarray) -> np.ndarray:
        """The probability of every tag at every place, over all paths."""
        ahead, back, _, _ = self._sums(scores)
        both = ahead * back
        return both / both.sum(axis=2, keepdims=True)

    def decode(self, scores: np.ndarray) -> np.ndarray:
        """The most likely path of tags for each window (time, window)."""
        move, best = self._next(), scores[0] + self._first()
        came = np.zeros(scores.shape, dtype=np.int8)
        for t in range(1, len(scores)):
            ways = best[:, :, None] + move
            came[t] = ways.argmax(axis=1)
            best = ways.max(axis=1) + scores[t]
        path = np.empty(scores.shape[:2], dtype=np.int8)
        path[-1] = best.argmax(axis=1)
        for t in range(len(scores) - 1, 0, -1):
            path[t - 1] = np.take_along_axis(came[t], path[t][:, None].astype(np.int64), axis=1)[:, 0]
        return path

    def loss(self, x: np.ndarray, y: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """The negative log-likelihood of tags `y` per window, and its gradient for every weight."""
        w, windows = self.weights, x.shape[1]
        hidden, kept = self._read(x)
        scores = hidden @ w["out"] + w["tags"]
        ahead, back, local, total = self._sums(scores)
        at = np.eye(scores.shape[2], dtype=np.float32)[y]
        said = (scores * at).sum() + self._first()[y[0]].sum() + self._next()[y[:-1], y[1:]].sum()

        both = ahead * back
        slope = (both / both.sum(axis=2, keepdims=True) - at) / windows
        step = back[1:] * local[1:]
        move = np.exp(self._next())
        pairs = np.einsum("tbi,ij,tbj->tb", ahead[:-1], move, step, optimize=True)[:, :, None]
        moves = np.einsum("tbi,tbj->ij", ahead[:-1], step / pairs, optimize=True) * move
        np.subtract.at(moves, (y[:-1].ravel(), y[1:].ravel()), 1)
        flat = slope.reshape(-1, slope.shape[2])
        result = {"out": hidden.reshape(-1, 2 * HIDDEN).T @ flat, "tags": flat.sum(axis=0), "next": moves / windows * self.allowed(), "first": slope[0].sum(axis=0)}

        given = slope @ w["out"].T
        given = np.stack([given[..., :HIDDEN], given[::-1, :, HIDDEN:]])
        dh = dc = np.zeros((2, windows, HIDDEN), dtype=np.float32)
        dz = np.empty((2, *x.shape, 4 * HIDDEN), dtype=np.float32)
        back_loop = w["loop"].transpose(0, 2, 1)
        for t in range(len(x) - 1, -1, -1):
            i, f, o, new, before, shown, _ = kept[t]
            dh = dh + given[:, t]
            dc = dc + dh * o * (1 - shown * shown)
            dz[:, t] = np.concatenate([dc * new * i * (1 - i), dc * before * f * (1 - f), dh * shown * o * (1 - o), dc * i * (1 - new * new)], axis=2)
            dh, dc = dz[:, t] @ back_loop, dc * f
        flat = dz.reshape(2, -1, 4 * HIDDEN)
        old = np.stack([k[-1] for k in kept], axis=1).reshape(2, -1, HIDDEN)
        seen = np.eye(CLASSES, dtype=np.float32)[np.stack([x, x[::-1]]).reshape(2, -1)]
        result |= {"loop": old.transpose(0, 2, 1) @ flat, "in": seen.transpose(0, 2, 1) @ flat}
        return float((total.sum() - said) / windows), result


def train(kinds: tuple[str, ...], x: np.ndarray, y: np.ndarray, rounds: int, batch: int = 32, rate: float = 0.02, seed: int = 0) -> Tagger:
    """A tagger for windows `x` of character classes with tags `y` (both: window, time), by Adam steps."""
    tagger, random = Tagger.new(kinds, seed), np.random.default_rng(seed)
    mean = {name: np.zeros_like(w) for name, w in tagger.weights.items()}
    square = {name: np.zeros_like(w) for name, w in tagger.weights.items()}
    step, steps = 0, rounds * -(-len(x) // batch)
    for _ in range(rounds):
        order = random.permutation(len(x))
        for start in range(0, len(x), batch):
            chosen = order[start : start + batch]
            _, slope = tagger.loss(x[chosen].T, y[chosen].T)
            step += 1
            size = np.sqrt(sum(float((g * g).sum()) for g in slope.values()))
            for name, g in slope.items():
                g = g * min(1.0, 5 / (size + 1e-9))
                mean[name] += 0.1 * (g - mean[name])
                square[name] += 0.01 * (g * g - square[name])
                fall = rate * (1 - step / (steps + 1)) * (mean[name] / (1 - 0.9**step)) / (np.sqrt(square[name] / (1 - 0.99**step)) + 1e-8)
                tagger.weights[name] -= fall.astype(np.float32)
    return tagger
