"""A hidden Markov language model in numpy: expected counts of Baum-Welch and exact likelihoods.

Texts are sequences of class numbers. Sequences are laid out in columns of ``SPAN``
positions, filled up with a class of their own that every state emits with
probability 1, so that filling changes neither a likelihood nor an expected count.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SPAN = 128


@dataclass
class HiddenMarkov:
    """start (states), moves (states, states) and emits (states, classes + 1; the last column is the filler's)."""

    start: np.ndarray
    moves: np.ndarray
    emits: np.ndarray

    @classmethod
    def initial(cls, states: int, class_share: np.ndarray, seed: int = 7) -> "HiddenMarkov":
        """States that tend to stay, each emitting the classes' shares with random weights."""
        emits = class_share * np.random.default_rng(seed).uniform(0.3, 1.7, (states, len(class_share)))
        moves = np.full((states, states), 0.1 / max(1, states - 1)) if states > 1 else np.zeros((1, 1))
        np.fill_diagonal(moves, 0.9 if states > 1 else 1.0)
        return cls(np.full(states, 1 / states), moves, with_filler(emits / emits.sum(1, keepdims=True)))

    @classmethod
    def from_counts(cls, start: np.ndarray, moves: np.ndarray, emits: np.ndarray, class_share: np.ndarray) -> "HiddenMarkov":
        """The next model from expected counts; class shares smooth the emissions, so none is zero."""
        states = len(start)
        start = (start + 1) / (start.sum() + states)
        moves = (moves + 0.1) / (moves + 0.1).sum(1, keepdims=True)
        emits = emits + 10 * class_share
        return cls(start, moves, with_filler(emits / emits.sum(1, keepdims=True)))


def with_filler(emits: np.ndarray) -> np.ndarray:
    return np.hstack([emits, np.ones((len(emits), 1))])


def in_columns(sequences: list[np.ndarray], filler: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequences cut into columns of SPAN classes, and how many columns each takes."""
    columns = np.array([-(-len(s) // SPAN) for s in sequences], dtype=np.int64)
    laid = np.full(int(columns.sum()) * SPAN, filler, dtype=np.int64)
    at = 0
    for sequence, n in zip(sequences, columns):
        laid[at : at + len(sequence)] = sequence
        at += int(n) * SPAN
    return np.ascontiguousarray(laid.reshape(-1, SPAN).T), columns


def through_columns(model: HiddenMarkov, laid: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each column the probabilities of its classes and last state (second axis) given its first state, and the log of what they were divided by."""
    states, width = len(model.start), laid.shape[1]
    through, ahead = np.zeros((2, states, states, width), model.emits.dtype)  # last state, first state, column
    first = model.emits[:, laid[0]]
    for k in range(states):
        through[k, k] = first[k]
    logs = np.zeros(width)
    for t in range(1, SPAN):
        np.matmul(model.moves.T, through.reshape(states, -1), out=ahead.reshape(states, -1))
        np.multiply(ahead, model.emits.take(laid[t], 1)[:, None], out=through)
        if t % 8 == 7:
            top = through.reshape(-1, width).max(0)
            through /= top
            logs += np.log(top)
    return through.transpose(1, 0, 2), logs


def around_columns(model: HiddenMarkov, laid: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What the rest of a text says about each of its columns: the last state before it, and weights of its own last state.

    Both are (states, columns); a text's first column has zeros before it, its last one equal weights after it.
    """
    before, after = np.zeros((len(model.start), laid.shape[1])), np.ones((len(model.start), laid.shape[1]))
    long, last = np.repeat(columns > 1, columns), np.cumsum(columns) - 1
    if not long.any():
        return before, after
    # only the proportions between states count here: with each class's largest emission as 1, single precision is enough
    scaled = HiddenMarkov(model.start, model.moves.astype(np.float32), (model.emits / model.emits.max(0)).astype(np.float32))
    through = np.zeros((len(model.start), len(model.start), laid.shape[1]))
    through[:, :, long] = through_columns(scaled, laid[:, long])[0]
    for step in range(1, int(columns.max())):
        own = (last - columns + 1)[columns > step] + step
        entering = np.where(before[:, own - 1].sum(0) > 0, model.moves.T @ before[:, own - 1], model.start[:, None])
        ended = np.einsum("in,ijn->jn", entering, through[:, :, own - 1])
        before[:, own] = ended / ended.sum(0)
        own = last[columns > step] - step
        ahead = model.moves @ np.einsum("ijn,jn->in", through[:, :, own + 1], after[:, own + 1])
        after[:, own] = ahead / ahead.sum(0)
    return before, after


def expected_counts(model: HiddenMarkov, sequences: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expected start, move and emission counts of whole sequences (none is empty)."""
    states, classes = model.emits.shape
    laid, columns = in_columns(sequences, classes - 1)
    steps, width = laid.shape
    before, after = (x.astype(np.float32) for x in around_columns(model, laid, columns))
    begins = before.sum(0) == 0
    emits, moves = model.emits.astype(np.float32), model.moves.astype(np.float32)
    live = (laid != classes - 1).astype(np.float32)
    alpha, scale = np.empty((steps, states, width), np.float32), np.empty((steps, width), np.float32)
    entering = np.where(begins, model.start.astype(np.float32)[:, None], moves.T @ before)
    for t in range(steps):
        now = (moves.T @ alpha[t - 1] if t else entering) * emits.take(laid[t], 1)
        scale[t] = now.sum(0)
        alpha[t] = now / scale[t]
    beta, pairs = after / (alpha[-1] * after).sum(0), np.zeros((states, states))
    for t in range(steps - 1, -1, -1):
        ahead = emits.take(laid[t], 1) * (beta / scale[t])
        pairs += (alpha[t - 1] if t else before) @ (ahead * live[t]).T
        alpha[t] *= beta
        beta = moves @ ahead
    flat = laid.ravel()
    emitted = np.stack([np.bincount(flat, alpha[:, k].ravel(), classes)[:-1] for k in range(states)])
    return alpha[0][:, begins].sum(1, dtype=float), pairs * model.moves, emitted


def log_likelihoods(model: HiddenMarkov, sequences: list[np.ndarray]) -> np.ndarray:
    """Natural log-likelihood of each whole sequence (none is empty), exact whatever its length.

    The scaled forward recursion runs on all columns at once, from every state that a
    column may begin in; a sequence's columns are then multiplied in their order.
    """
    laid, columns = in_columns(sequences, model.emits.shape[1] - 1)
    through, logs = through_columns(model, laid)
    at = np.cumsum(columns) - columns
    out, ahead = np.zeros(len(sequences)), np.tile(model.start, (len(sequences), 1))
    for step in range(int(columns.max(initial=0))):
        own = np.flatnonzero(columns > step)
        column = at[own] + step
        entering = ahead[own] @ model.moves if step else ahead[own]
        now = np.einsum("ni,ijn->nj", entering, through[:, :, column])
        total = now.sum(1)
        out[own] += np.log(total) + logs[column]
        ahead[own] = now / total[:, None]
    return out
