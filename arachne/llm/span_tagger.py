"""A character-level tagger: a bidirectional LSTM with CRF transitions, in numpy.

It learns from windows of text with one tag per character.  Training maximises
the probability of the whole tag sequence (forward-backward over the
transitions) with Adam.  A long text is read in overlapping windows; where
they overlap, the scores are averaged with more weight on a window's middle,
and one Viterbi pass over the joined scores decides for the whole text at once.
"""

from __future__ import annotations

import numpy as np

#: Characters in a window, and how far apart windows start.
WINDOW, STRIDE = 64, 32
HIDDEN = 16

_GROUPS = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "@", ".", "-", " ", "+", "(", ")", "_%", "\t\n\r\x0b\f", ",;:!?")
#: One more class for all other characters, and one for padding.
CLASSES = len(_GROUPS) + 2
_CLASS = np.full(128, len(_GROUPS))
for _i, _chars in enumerate(_GROUPS):
    _CLASS[[ord(c) for c in _chars]] = _i


def classes(text: str) -> np.ndarray:
    """The class of each character."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.where(points < 128, _CLASS[np.minimum(points, 127)], len(_GROUPS))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _logsum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


def _lstm(x: np.ndarray, w: dict, side: str) -> tuple[np.ndarray, list]:
    """Hidden states for windows of classes, ``(time, window)`` in and ``(time, window, HIDDEN)`` out."""
    h = c = np.zeros((x.shape[1], HIDDEN))
    out, kept = [], []
    for t in range(len(x)):
        i, f, o, g = np.split(w["in" + side][x[t]] + h @ w["own" + side], 4, axis=1)
        i, f, o, g = _sigmoid(i), _sigmoid(f + 1), _sigmoid(o), np.tanh(g)
        kept.append((h, c, i, f, o, g))
        c = f * c + i * g
        h = o * np.tanh(c)
        out.append(h)
    return np.stack(out), kept


def _lstm_back(x: np.ndarray, kept: list, above: np.ndarray, w: dict, side: str, grad: dict) -> None:
    dh = dc = 0.0
    for t in range(len(x) - 1, -1, -1):
        h, c, i, f, o, g = kept[t]
        now = np.tanh(f * c + i * g)
        dh = dh + above[t]
        dc = dc + dh * o * (1 - now**2)
        gates = np.concatenate([dc * g * i * (1 - i), dc * c * f * (1 - f), dh * now * o * (1 - o), dc * i * (1 - g**2)], axis=1)
        np.add.at(grad["in" + side], x[t], gates)
        grad["own" + side] += h.T @ gates
        dh, dc = gates @ w["own" + side].T, dc * f


def _emissions(x: np.ndarray, w: dict) -> tuple[np.ndarray, np.ndarray, list, list]:
    ahead, kept_a = _lstm(x, w, "a")
    behind, kept_b = _lstm(x[::-1], w, "b")
    both = np.concatenate([ahead, behind[::-1]], axis=2)
    return both @ w["out"] + w["bias"], both, kept_a, kept_b


def _crf(scores: np.ndarray, tags: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the negative log-likelihood for the scores and the transitions."""
    steps, n, k = scores.shape
    ahead, behind = np.empty_like(scores), np.zeros_like(scores)
    ahead[0] = scores[0]
    for t in range(1, steps):
        ahead[t] = scores[t] + _logsum(ahead[t - 1][:, :, None] + moves, 1)
        behind[steps - 1 - t] = _logsum(moves + (scores[steps - t] + behind[steps - t])[:, None, :], 2)
    total = _logsum(ahead[-1], 1)
    d_scores = np.exp(ahead + behind - total[:, None]) - np.eye(k)[tags]
    pairs = np.exp(ahead[:-1][..., None] + moves + (scores[1:] + behind[1:])[:, :, None, :] - total[:, None, None]).sum((0, 1))
    np.add.at(pairs, (tags[:-1].ravel(), tags[1:].ravel()), -1)
    return d_scores / n, pairs / n


def train(windows: np.ndarray, tags: np.ndarray, n_tags: int, steps: int = 160, rate: float = 0.02) -> dict:
    """Weights learned from ``(window, WINDOW)`` arrays of character classes and tags."""
    random = np.random.default_rng(5)
    w = {"out": random.normal(0, 0.2, (2 * HIDDEN, n_tags)), "bias": np.zeros(n_tags), "moves": np.zeros((n_tags, n_tags))}
    for side in "ab":
        w["in" + side] = random.normal(0, 0.3, (CLASSES, 4 * HIDDEN))
        w["own" + side] = random.normal(0, HIDDEN**-0.5, (HIDDEN, 4 * HIDDEN))
    first, second = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    for turn in range(1, steps + 1):
        rows = random.integers(0, len(windows), 48)
        x, y = windows[rows].T, tags[rows].T
        scores, both, kept_a, kept_b = _emissions(x, w)
        grad = {k: np.zeros_like(v) for k, v in w.items()}
        d_scores, grad["moves"] = _crf(scores, y, w["moves"])
        grad["out"], grad["bias"] = np.einsum("tnh,tnk->hk", both, d_scores), d_scores.sum((0, 1))
        above = d_scores @ w["out"].T
        _lstm_back(x, kept_a, above[..., :HIDDEN], w, "a", grad)
        _lstm_back(x[::-1], kept_b, above[::-1, :, HIDDEN:], w, "b", grad)
        for k, g in grad.items():
            g = np.clip(g, -5, 5)
            first[k] = 0.9 * first[k] + 0.1 * g
            second[k] = 0.99 * second[k] + 0.01 * g**2
            w[k] = w[k] - rate * (first[k] / (1 - 0.9**turn)) / (np.sqrt(second[k] / (1 - 0.99**turn)) + 1e-8)
    return w


def _best(scores: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """The best tag sequence for one text's scores (Viterbi)."""
    back = np.zeros(scores.shape, int)
    best = scores[0]
    for t in range(1, len(scores)):
        ways = best[:, None] + moves
        back[t] = ways.argmax(0)
        best = ways.max(0) + scores[t]
    tags = np.full(len(scores), best.argmax())
    for t in range(len(scores) - 1, 0, -1):
        tags[t - 1] = back[t][tags[t]]
    return tags


def decode(parts: list[str], w: dict | None, together: int = 512) -> list[np.ndarray]:
    """The best tag of each character of each text, decided over the whole text; empty texts have none."""
    coded = [classes(p) for p in parts]
    windows = [1 + max(0, -(-(len(x) - WINDOW) // STRIDE)) for x in coded]
    room = [(n - 1) * STRIDE + WINDOW for n in windows]
    first = np.cumsum([0, *room])
    flat = np.concatenate([np.empty(0, int), *(np.pad(x, (0, r - len(x)), constant_values=CLASSES - 1) for x, r in zip(coded, room, strict=True))])
    starts = np.concatenate([np.empty(0, int), *(a + STRIDE * np.arange(n) for a, n in zip(first, windows, strict=False))])
    weight = 1.0 + np.minimum(np.arange(WINDOW), np.arange(WINDOW)[::-1])
    scores, sums = np.zeros((len(flat), len(w["bias"]) if w else 1)), np.zeros(len(flat))
    for at in range(0, len(starts), together):
        places = starts[at : at + together, None] + np.arange(WINDOW)
        np.add.at(scores, places.T, _emissions(flat[places].T, w)[0] * weight[:, None, None])
        sums += np.bincount(places.ravel(), np.tile(weight, len(places)), len(sums))
    scores /= np.maximum(sums, 1)[:, None]
    return [_best(scores[a : a + len(x)], w["moves"]) if len(x) else x for a, x in zip(first, coded, strict=False)]
