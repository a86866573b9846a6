"""A small gated recurrent network over words, in numpy, with a class-factored output.

Each word has a class; the network gives the probability of the next class and, within it, of the next
word. The last class stands for all words the network has no output for.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

HIDDEN = 16
CLASS_WORDS = 128
WINDOW = 20

Params = dict[str, np.ndarray]


def initial(counts: np.ndarray, rest: int, seed: int = 0) -> Params:
    """Parameters for words with these counts, most frequent first, and ``rest`` other occurrences.

    The output begins at the words' own frequencies, which training then improves on.
    """
    n_classes = -(-len(counts) // CLASS_WORDS)
    padded = np.full(n_classes * CLASS_WORDS, 1e-6)
    padded[: len(counts)] = counts
    padded = padded.reshape(n_classes, CLASS_WORDS)
    by_class = np.append(padded.sum(axis=1), rest + 1.0)
    rng = np.random.default_rng(seed)
    shapes = {"inputs": (len(counts) + 1, 3 * HIDDEN), "state": (HIDDEN, 3 * HIDDEN),
              "classes": (HIDDEN, n_classes + 1), "words": (n_classes, HIDDEN, CLASS_WORDS)}
    out = {name: rng.normal(0, 0.1 if name in ("inputs", "state") else 0.01, shape) for name, shape in shapes.items()}
    out |= {"class_bias": np.log(by_class / by_class.sum()), "word_bias": np.log(padded / padded.sum(axis=1, keepdims=True))}
    return {name: value.astype(np.float32) for name, value in out.items()}


@dataclass
class Lanes:
    """Texts laid end to end in lanes, the longest lane first; the lanes are read in step."""

    words: np.ndarray  # step, lane
    before: np.ndarray  # the word before each, ``end`` at the start of a text
    text: np.ndarray  # the text each word is of, -1 after a lane's end
    end: int

    @classmethod
    def of(cls, words: np.ndarray, bounds: np.ndarray, n_lanes: int, end: int) -> Lanes:
        sizes = np.diff(bounds)
        load = [(0, lane) for lane in range(min(n_lanes, len(sizes)))]
        inside: list[list[int]] = [[] for _ in load]
        for text in np.argsort(-sizes, kind="stable").tolist():
            size, lane = heapq.heappop(load)
            inside[lane].append(text)
            heapq.heappush(load, (size + int(sizes[text]), lane))
        load.sort(reverse=True)
        steps = load[0][0] if load else 0
        out = np.full((steps, len(load)), end, dtype=np.int32)
        whose = np.full((steps, len(load)), -1, dtype=np.int32)
        for column, (size, lane) in enumerate(load):
            texts = np.array(inside[lane], dtype=np.int64)
            whose[:size, column] = np.repeat(texts, sizes[texts])
            out[:size, column] = np.concatenate([words[bounds[t] : bounds[t + 1]] for t in texts])
        before = np.full_like(out, end)
        before[1:] = np.where(whose[1:] == whose[:-1], out[:-1], end)
        return cls(out, before, whose, end)

    def windows(self) -> Iterator[slice]:
        for start in range(0, len(self.words), WINDOW):
            yield np.s_[start : start + WINDOW, : np.count_nonzero(self.text[start] >= 0)]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _read(p: Params, before: np.ndarray, fresh: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, list]:
    """States after each step of a window, and what the way back needs."""
    states, kept = np.empty((*before.shape, HIDDEN), np.float32), []
    inputs = p["inputs"][before]
    for step in range(len(before)):
        state = np.where(fresh[step, :, None], np.float32(0), state)
        moved = state @ p["state"]
        gates = _sigmoid(inputs[step, :, : 2 * HIDDEN] + moved[:, : 2 * HIDDEN])
        reset, keep = gates[:, :HIDDEN], gates[:, HIDDEN:]
        new = np.tanh(inputs[step, :, 2 * HIDDEN :] + reset * moved[:, 2 * HIDDEN :])
        kept.append((state, moved[:, 2 * HIDDEN :], reset, keep, new))
        state = new + keep * (state - new)
        states[step] = state
    return states, kept


def _choose(states: np.ndarray, weights: np.ndarray, bias: np.ndarray, chosen: np.ndarray, learn: bool) -> tuple[np.ndarray, np.ndarray]:
    """Log probability of the chosen outputs and, to learn from, the gradient of all outputs."""
    out = states @ weights
    out += bias
    out -= out.max(axis=1, keepdims=True)
    at = np.arange(len(chosen)), chosen
    score = out[at]
    np.exp(out, out=out)
    total = out.sum(axis=1, keepdims=True)
    score -= np.log(total[:, 0])
    if learn:
        out /= total
        out[at] -= 1
    return score, out


def _write(p: Params, states: np.ndarray, words: np.ndarray, grads: Params | None) -> tuple[np.ndarray, np.ndarray | None]:
    """Log probability of each word after its state; with ``grads``, also the gradient of the states."""
    n_classes, learn = len(p["words"]), grads is not None
    own = np.minimum(words // CLASS_WORDS, n_classes)
    own = np.where(words == len(p["inputs"]) - 1, n_classes, own)
    # in order of class, the words of each are a slice
    order = np.argsort(own.astype(np.int16), kind="stable")
    own, states, within = own[order], states[order], words[order] % CLASS_WORDS
    cuts = np.searchsorted(own, np.arange(n_classes + 1)).tolist()
    score, errors = _choose(states, p["classes"], p["class_bias"], own, learn)
    back = None
    if grads is not None:
        grads["classes"], grads["class_bias"] = states.T @ errors, errors.sum(axis=0)
        back = errors @ p["classes"].T
        grads["words"], grads["word_bias"] = np.zeros_like(p["words"]), np.zeros_like(p["word_bias"])
    for k, (start, end) in enumerate(zip(cuts, cuts[1:])):
        if start == end:
            continue
        part, errors = _choose(states[start:end], p["words"][k], p["word_bias"][k], within[start:end], learn)
        score[start:end] += part
        if grads is not None:
            grads["words"][k], grads["word_bias"][k] = states[start:end].T @ errors, errors.sum(axis=0)
            back[start:end] += errors @ p["words"][k].T
    there = np.argsort(order)
    return score[there], None if back is None else back[there]


def _back(p: Params, before: np.ndarray, fresh: np.ndarray, kept: list, back: np.ndarray, grads: Params) -> np.ndarray:
    """Gradients through the steps of one window; the state it began with counts as given.

    Returns the words read; ``grads["inputs"]`` has a row for each of these only.
    """
    into = np.empty((*before.shape, 3 * HIDDEN), np.float32)
    moving = np.empty_like(into)
    later = np.zeros_like(back[0])
    for step in range(len(before) - 1, -1, -1):
        state, moved, reset, keep, new = kept[step]
        out = back[step] + later
        d_new = out * (1 - keep) * (1 - new * new)
        into[step, :, :HIDDEN] = d_new * moved * reset * (1 - reset)
        into[step, :, HIDDEN : 2 * HIDDEN] = out * (state - new) * keep * (1 - keep)
        into[step, :, 2 * HIDDEN :] = d_new
        moving[step] = into[step]
        moving[step, :, 2 * HIDDEN :] *= reset
        later = np.where(fresh[step, :, None], np.float32(0), out * keep + moving[step] @ p["state"].T)
    grads["state"] = np.concatenate([state for state, *_ in kept]).T @ moving.reshape(-1, 3 * HIDDEN)
    flat, rows = before.ravel(), into.reshape(-1, 3 * HIDDEN)
    order = np.argsort(flat.astype(np.int16), kind="stable")
    seen, first = np.unique(flat[order], return_index=True)
    grads["inputs"] = np.add.reduceat(rows[order], first, axis=0)
    return seen


def log_likelihoods(p: Params, lanes: Lanes, n_texts: int) -> np.ndarray:
    """Natural log probability of each whole text; the state is carried from window to window."""
    out, state = np.zeros(n_texts), np.zeros((lanes.words.shape[1], HIDDEN), np.float32)
    for window in lanes.windows():
        before, words, text = lanes.before[window], lanes.words[window], lanes.text[window]
        fresh = _fresh(lanes, window)
        states, _ = _read(p, before, fresh, state[: before.shape[1]])
        state = states[-1]
        there = text.ravel() >= 0
        score, _ = _write(p, states.reshape(-1, HIDDEN)[there], words.ravel()[there], None)
        out += np.bincount(text.ravel()[there], score, n_texts)
    return out


def _fresh(lanes: Lanes, window: tuple[slice, slice]) -> np.ndarray:
    """Where a text begins."""
    text = lanes.text[window]
    start = window[0].start
    above = lanes.text[start - 1, window[1]][None] if start else np.full((1, text.shape[1]), -2)
    return text != np.concatenate((above, text[:-1]))


def train(p: Params, lanes: Lanes, rate: float, moments: dict[str, list] | None = None) -> dict[str, list]:
    """One pass over the texts by truncated backpropagation, updating ``p`` in place (Adam).

    Inputs of words that a window doesn't read stay as they are.
    """
    moments = moments if moments is not None else {k: [np.zeros_like(v), np.zeros_like(v), 0] for k, v in p.items()}
    state = np.zeros((lanes.words.shape[1], HIDDEN), np.float32)
    for window in lanes.windows():
        before, words, text = lanes.before[window], lanes.words[window], lanes.text[window]
        fresh = _fresh(lanes, window)
        states, kept = _read(p, before, fresh, state[: before.shape[1]])
        state = states[-1]
        there = text.ravel() >= 0
        grads: Params = {}
        back = np.zeros((there.size, HIDDEN), np.float32)
        _, back[there] = _write(p, states.reshape(-1, HIDDEN)[there], words.ravel()[there], grads)
        seen = _back(p, before, fresh, kept, back.reshape(states.shape), grads)
        scale = np.float32(1 / np.count_nonzero(there))
        for name, grad in grads.items():
            at = seen if name == "inputs" else np.s_[:]
            first, second, n = moments[name][0][at], moments[name][1][at], moments[name][2]
            grad *= scale
            first *= np.float32(0.9)
            first += np.float32(0.1) * grad
            np.square(grad, out=grad)
            second *= np.float32(0.99)
            second += np.float32(0.01) * grad
            moments[name][2] = n = n + 1
            step = rate * np.sqrt(1 - 0.99**n) / (1 - 0.9**n)
            np.sqrt(second, out=grad)
            grad += np.float32(1e-8)
            np.divide(first, grad, out=grad)
            p[name][at] -= np.float32(step) * grad
            if name == "inputs":
                moments[name][0][at], moments[name][1][at] = first, second
    return moments
