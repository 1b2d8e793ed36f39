"""A small gated recurrent language model in numpy.

The model reads words as numbers.  Its softmax has two factors, the class of the next word
and the word within its class, so a word costs a few dozen outputs and not one for every
word.  Documents run side by side in lanes, one after another, window by window; the state
goes on from window to window and starts anew with each document.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np

#: Size of the state.
STATE = 32
#: Documents read side by side, and how many words of each one window holds.
SCORING_LANES, SCORING_WINDOW = 512, 64
#: Words scored at once, a longer document aside.
SCORING_WORDS = 1 << 20
LEARNING_LANES, LEARNING_WINDOW = 256, 32
LEARNING_RATE = 0.1
#: Outputs are kept within this distance of 0, where their exponentials are finite and not 0.
MOST = 80


def class_borders(counts: np.ndarray, classes: int) -> np.ndarray:
    """Borders of classes of consecutive words, frequent words in small ones; the last word is a class alone."""
    weight = np.cumsum(np.sqrt(counts[:-1]))
    inner = np.searchsorted(weight, weight[-1] * np.arange(1, classes) / classes) if len(weight) else []
    return np.unique(np.concatenate([[0], inner, [len(counts) - 1, len(counts)]])).astype(np.int64)


class RecurrentModel:
    """Weights of the model: one flat array, and a view of it for each part."""

    def __init__(self, borders: np.ndarray, flat: np.ndarray):
        self.borders, self.flat = borders, flat
        self.class_of = np.repeat(np.arange(len(borders) - 1), np.diff(borders)).astype(np.int16)
        self.parts = self._views(flat)

    @classmethod
    def from_counts(cls, counts: np.ndarray, classes: int = 64) -> RecurrentModel:
        """A model that, before it learns, gives every word its share of ``counts``."""
        counts = np.maximum(counts, 0.5)
        borders = class_borders(counts, classes)
        words, classes = len(counts), len(borders) - 1
        model = cls(borders, np.zeros(words * (4 * STATE + 1) + classes * (STATE + 1) + 3 * STATE * STATE, dtype=np.float32))
        rng = np.random.default_rng(5)
        inputs, recur, _, class_bias, _, word_bias = model.parts
        inputs[:] = rng.normal(size=inputs.shape) * 0.1
        recur[:] = rng.normal(size=recur.shape) / np.sqrt(STATE)
        total = np.add.reduceat(counts, borders[:-1])
        class_bias[:] = np.log(total / total.sum())
        word_bias[:] = np.log(counts / total[model.class_of])
        return model

    def _views(self, flat: np.ndarray) -> list[np.ndarray]:
        words, classes = self.borders[-1], len(self.borders) - 1
        shapes = [(words, 3 * STATE), (STATE, 3 * STATE), (STATE, classes), (classes,), (words, STATE), (words,)]
        ends = np.cumsum([int(np.prod(s)) for s in shapes])
        return [part.reshape(shape) for part, shape in zip(np.split(flat, ends[:-1]), shapes, strict=True)]

    # ------------------------------------------------------------ reading

    def _read(self, state: np.ndarray, words: np.ndarray, fresh: np.ndarray):
        """States before each word of a window, the state after it, and the gates passed on the way."""
        inputs, recur = self.parts[:2]
        states = np.empty((len(words), *state.shape), dtype=np.float32)
        gates = []
        for k in range(len(words)):
            if fresh[k].any():
                state = np.where(fresh[k][:, None], np.float32(0), state)
            states[k] = state
            own, back = inputs.take(words[k], axis=0), state @ recur
            # the logistic function, by way of a faster one
            both = np.tanh((own[:, : 2 * STATE] + back[:, : 2 * STATE]) * np.float32(0.5))
            both += 1
            both *= np.float32(0.5)
            keep, reset, past = both[:, :STATE], both[:, STATE:], back[:, 2 * STATE :]
            new = np.tanh(own[:, 2 * STATE :] + reset * past)
            gates.append((keep, reset, past, new))
            state = new + keep * (state - new)
        return states, state, gates

    def _by_class(self, targets: np.ndarray) -> Iterator[tuple[np.ndarray, int, int]]:
        """Places of the targets of each class of several words, with the class's borders."""
        kinds = self.class_of[targets]
        order = np.argsort(kinds, kind="stable")
        ends = np.searchsorted(kinds[order], np.arange(len(self.borders)))
        for kind in np.flatnonzero((np.diff(ends) > 0) & (np.diff(self.borders) > 1)):
            yield order[ends[kind] : ends[kind + 1]], self.borders[kind], self.borders[kind + 1]

    def log_probabilities(self, states: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Natural logarithm of the probability of each target after its state."""
        _, _, classes, class_bias, words, word_bias = self.parts
        found = _log_share(states @ classes + class_bias, self.class_of[targets])
        for place, low, high in self._by_class(targets):
            found[place] += _log_share(states[place] @ words[low:high].T + word_bias[low:high], targets[place] - low)
        return found

    def score(self, words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Natural log-likelihood of each whole document; ``words`` holds them one after another."""
        ends = np.cumsum(lengths)
        # documents that end within the same stretch of words are read side by side
        first = np.flatnonzero(np.diff((ends - 1) // SCORING_WORDS, prepend=-1))
        runs = zip(np.split(words, (ends - lengths)[first[1:]]), np.split(lengths, first[1:]), strict=True)
        return np.concatenate([self._score(*run) for run in runs])

    def _score(self, words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        grid, fresh, place = _lanes(words, lengths, SCORING_LANES)
        found = np.zeros(grid.shape, dtype=np.float32)
        state = np.zeros((grid.shape[1], STATE), dtype=np.float32)
        with np.errstate(over="ignore"):
            for start in range(0, len(grid), SCORING_WINDOW):
                part = grid[start : start + SCORING_WINDOW]
                states, state, _ = self._read(state, np.maximum(part, 0), fresh[start : start + SCORING_WINDOW])
                real = part >= 0
                found[start : start + SCORING_WINDOW][real] = self.log_probabilities(states[real], part[real])
        return np.add.reduceat(found.ravel()[place], np.cumsum(lengths) - lengths, dtype=np.float64)

    # ------------------------------------------------------------ learning

    def learn(self, words: np.ndarray, lengths: np.ndarray) -> None:
        """One pass of truncated backpropagation over documents, a step for every window."""
        grid, fresh, _ = _lanes(words, lengths, LEARNING_LANES)
        state = np.zeros((grid.shape[1], STATE), dtype=np.float32)
        squares = np.full(len(self.flat), 0.01, dtype=np.float32)
        with np.errstate(over="ignore"):
            for start in range(0, len(grid), LEARNING_WINDOW):
                part = grid[start : start + LEARNING_WINDOW]
                slope, state = self._slope(state, part, fresh[start : start + LEARNING_WINDOW])
                squares += slope * slope
                self.flat -= LEARNING_RATE * slope / np.sqrt(squares)

    def _slope(self, state: np.ndarray, grid: np.ndarray, fresh: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradient of the mean loss of one window, and the state after it."""
        seen, real = np.maximum(grid, 0), grid >= 0
        states, after, gates = self._read(state, seen, fresh)
        _, recur, classes, class_bias, words, word_bias = self.parts
        slope = np.zeros_like(self.flat)
        d_inputs, d_recur, d_classes, d_class_bias, d_words, d_word_bias = self._views(slope)
        before, targets = states[real], grid[real]
        error = _share_error(before @ classes + class_bias, self.class_of[targets])
        d_classes += before.T @ error
        d_class_bias += error.sum(axis=0)
        d_before = error @ classes.T
        for place, low, high in self._by_class(targets):
            error = _share_error(before[place] @ words[low:high].T + word_bias[low:high], targets[place] - low)
            d_words[low:high] += error.T @ before[place]
            d_word_bias[low:high] += error.sum(axis=0)
            d_before[place] += error @ words[low:high]
        d_states = np.zeros_like(states)
        d_states[real] = d_before
        d_state = np.zeros_like(state)
        # slopes of what each gate gets from its word, and from the state before
        d_own, d_back = np.empty((2, *grid.shape, 3 * STATE), dtype=np.float32)
        for k in reversed(range(len(grid))):
            keep, reset, past, new = gates[k]
            rest, back = 1 - keep, d_back[k]
            d_new = d_state * rest * (1 - new * new)
            d_own[k, :, 2 * STATE :] = d_new
            back[:, :STATE] = d_state * (states[k] - new) * keep * rest
            d_new *= reset
            back[:, STATE : 2 * STATE] = d_new * past * (1 - reset)
            back[:, 2 * STATE :] = d_new
            d_state = d_state * keep + back @ recur.T + d_states[k]
            d_state[fresh[k]] = 0
        d_own[:, :, : 2 * STATE] = d_back[:, :, : 2 * STATE]
        d_recur += states.reshape(-1, STATE).T @ d_back.reshape(-1, 3 * STATE)
        # the class of all other words is the most frequent one; numbers are added up faster one by one than row by row
        words_read, d_own = seen.ravel(), d_own.reshape(-1, 3 * STATE)
        other = words_read == len(d_inputs) - 1
        d_inputs[-1] += other.astype(np.float32) @ d_own
        places = words_read[~other, None] * np.int64(3 * STATE) + np.arange(3 * STATE)
        np.add.at(d_inputs.reshape(-1), places.ravel(), d_own[~other].ravel())
        slope /= grid.shape[1]
        return np.clip(slope, -1, 1, out=slope), after


def _log_share(values: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Logarithm of the chosen column's share of each row; ``values`` is overwritten."""
    np.clip(values, -MOST, MOST, out=values)
    found = values[np.arange(len(values)), chosen]
    return found - np.log(_row_sums(np.exp(values, out=values)))


def _share_error(values: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Slope of the negative log share of the chosen columns; ``values`` is overwritten."""
    np.clip(values, -MOST, MOST, out=values)
    share = np.exp(values, out=values)
    share /= _row_sums(share)[:, None]
    share[np.arange(len(share)), chosen] -= 1
    return share


def _row_sums(values: np.ndarray) -> np.ndarray:
    return values @ np.ones(values.shape[1], dtype=values.dtype)


def _lanes(words: np.ndarray, lengths: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deal whole documents into lanes of about equal length.

    Returns the words by step and lane (-1 where a lane has ended), where documents begin,
    and the place of each word in that grid.
    """
    lanes = int(np.clip(len(words) // max(lengths.max(), LEARNING_WINDOW), 1, min(most, len(lengths))))
    lane, start = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    free = [(0, k) for k in range(lanes)]
    for doc in np.argsort(-lengths, kind="stable").tolist():
        begin, k = free[0]
        lane[doc], start[doc] = k, begin
        heapq.heapreplace(free, (begin + int(lengths[doc]), k))
    # a word's step grows by one from its document's start; small numbers save much memory here
    small = np.int32 if len(words) < 1 << 29 else np.int64
    place = np.arange(len(words), dtype=small)
    place += np.repeat((start - np.cumsum(lengths) + lengths).astype(small), lengths)
    place *= lanes
    place += np.repeat(lane.astype(small), lengths)
    grid = np.full((max(f[0] for f in free), lanes), -1, dtype=np.int32)
    grid.ravel()[place] = words
    fresh = np.zeros(grid.shape, dtype=bool)
    fresh[start, lane] = True
    return grid, fresh, place
