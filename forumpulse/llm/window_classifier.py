"""Classifies texts by the most suspect of their overlapping windows of words.

Each word enters a recurrent network as two vectors: one for the word, and one summed over short runs of its
characters (as UTF-8 bytes), which carries over to unseen forms of it. Both are looked up by hash, so the
model has the same few megabytes for any vocabulary.
"""

from __future__ import annotations

import io
import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from forumpulse.llm.arrays import bounds_of, mix, spread
from forumpulse.llm.recurrent import initial_weights, run_network, sigmoid
from forumpulse.llm.words import bare_words, bytes_at, text_slices

WINDOW_WORDS = 64
WINDOW_STRIDE = 56

_WORD_BITS, _GRAM_BITS = 17, 17
_VECTOR_SIZE = 8
_UNITS = 8

# Unknown words must not count as evidence. So training starts from a low logit, and this share of the windows
# with label 0 is shown as if all their words were unknown.
_LOGIT_WITHOUT_EVIDENCE = -4
_BLANKED_SHARE = 0.05

_WINDOWS_AT_A_TIME = 512
_WINDOWS_PER_UPDATE = 64
_MIN_UPDATES_PER_EPOCH = 40
_NETWORK_RATE, _VECTOR_RATE = 0.003, 0.05

# Texts with label 1 are few and show it only here and there, so more of their windows are drawn.
_DRAWS_BY_LABEL = np.array([1, 4])

# Every window is one more chance of a false alarm, so a text gives one hard example for this many of them.
_WINDOWS_PER_HARD_EXAMPLE = 4


class Spellings(NamedTuple):
    """Some words by the rows that they have in the model's tables: one each, and ``n_grams`` for their runs."""

    word_rows: np.ndarray
    gram_rows: np.ndarray
    n_grams: np.ndarray

    @property
    def gram_divisors(self) -> np.ndarray:
        """What the sum over a word's runs is divided by. It keeps the sum bounded however long the word."""
        return np.maximum(np.sqrt(self.n_grams), self.n_grams / 4).astype(np.float32)


class Windows:
    """All windows of some texts. A text without words has none."""

    def __init__(self, texts: pa.Array) -> None:
        self._words = words = bare_words(texts)
        beyond_first = np.maximum(words.per_text - WINDOW_WORDS, 0)
        self.owners, numbers = spread(
            np.where(words.per_text > 0, 1 - (-beyond_first // WINDOW_STRIDE), 0)
        )
        self._starts = words.bounds[self.owners] + numbers * WINDOW_STRIDE
        self._ends = np.minimum(
            self._starts + WINDOW_WORDS, words.bounds[self.owners + 1]
        )

        codes, distinct = pd.factorize(words.hashes)
        places = self._starts + np.arange(WINDOW_WORDS)[:, None]
        self.present = places < self._ends
        self.codes = codes.take(places, mode="clip")
        examples = np.empty(len(distinct), np.int64)
        examples[codes] = np.arange(len(codes))
        self.spellings = self._spell(examples)

    def text_of(self, window: int) -> bytes:
        last = self._ends[window] - 1
        words = self._words
        return words.data[
            words.starts[self._starts[window]] : words.starts[last]
            + words.lengths[last]
        ].tobytes()

    def _spell(self, examples: np.ndarray) -> Spellings:
        """A word's runs are its first four to eight bytes, and any four in a row with the spaces around it."""
        words = self._words
        starts = words.starts[examples]
        lengths = words.lengths[examples]
        n_stems = np.clip(lengths - 3, 1, 5)
        n_grams = n_stems + lengths - 1
        owners, places = spread(n_grams)
        past_stems = places - n_stems[owners]
        is_stem = past_stems < 0
        # A stem ends with the space after its word, or a window's score would depend on the text around it.
        n_bytes = np.where(is_stem, np.minimum(4 + places, lengths[owners] + 1), 4)
        grams = bytes_at(
            words.data, starts[owners] + (past_stems - 1) * ~is_stem, n_bytes
        )
        gram_rows = mix(grams + grams + is_stem) >> (64 - _GRAM_BITS)
        word_rows = words.hashes[examples] >> (64 - _WORD_BITS)
        return Spellings(word_rows.view(np.int64), gram_rows.view(np.int64), n_grams)


class WindowClassifier:
    """An untrained model; ``fit`` trains it. Those of one ``seed`` start alike, and each ``stream`` draws anew."""

    def __init__(self, seed: int = 0, stream: int = 0) -> None:
        rng = np.random.default_rng(seed)
        self._weights = initial_weights(2 * _VECTOR_SIZE, _UNITS, rng)
        self._rng = np.random.Generator(rng.bit_generator.jumped(stream))
        self._weights["output_bias"][:] = _LOGIT_WITHOUT_EVIDENCE
        self._word_vectors = np.zeros((_VECTOR_SIZE, 1 << _WORD_BITS), np.float32)
        self._gram_vectors = np.zeros((_VECTOR_SIZE, 1 << _GRAM_BITS), np.float32)

    @classmethod
    def from_bytes(cls, saved: bytes) -> WindowClassifier:
        """The model that ``to_bytes`` saved."""
        model = cls()
        arrays = dict(np.load(io.BytesIO(saved)))
        model._word_vectors, model._gram_vectors, model._weights = (
            arrays.pop("words"),
            arrays.pop("grams"),
            arrays,
        )
        return model

    def to_bytes(self) -> bytes:
        """All that the model has learned, as a NumPy archive."""
        saved = io.BytesIO()
        np.savez(
            saved, words=self._word_vectors, grams=self._gram_vectors, **self._weights
        )
        return saved.getvalue()

    @property
    def parameters(self) -> np.ndarray:
        """All that the model has learned, as one matrix: a row for each vector, and then the network's weights."""
        network = np.concatenate([values.ravel() for values in self._weights.values()])
        network = np.pad(network, (0, -len(network) % _VECTOR_SIZE)).reshape(
            -1, _VECTOR_SIZE
        )
        return np.concatenate([self._word_vectors.T, self._gram_vectors.T, network])

    @parameters.setter
    def parameters(self, matrix: np.ndarray) -> None:
        arrays = [self._word_vectors.T, self._gram_vectors.T, *self._weights.values()]
        for values, cells in zip(
            arrays,
            np.split(matrix.ravel(), np.cumsum([values.size for values in arrays])),
        ):
            values[:] = cells.reshape(values.shape)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The highest probability among the windows of each text; 0 for a text that is null or has no words."""
        scores = np.zeros(len(texts))
        for rows in text_slices(texts, 2 << 20):
            windows = Windows(texts[rows])
            np.maximum.at(scores[rows], windows.owners, sigmoid(self._logits(windows)))
        return scores

    def fit(
        self,
        texts: pa.Array,
        labels: np.ndarray,
        epochs: int,
        only: Sequence[int] | None = None,
    ) -> None:
        """Learn from labels of whole texts, which do not say which window earned them.

        At first, random windows take their text's label. In the last epoch, each text is stood for by the
        windows that score highest: the few likeliest causes of a 1, and the hardest cases of a 0, of which
        a longer text gives more. ``only`` names the epochs to run now, if other calls run the rest.
        """
        optimizer = _Adam(self._weights)
        for epoch in range(epochs) if only is None else only:
            examples, targets = self._examples(
                texts, labels, at_random=epoch < epochs - 1
            )
            n_passes = math.ceil(
                _MIN_UPDATES_PER_EPOCH * _WINDOWS_PER_UPDATE / max(len(targets), 1)
            )
            order = self._rng.permutation(np.tile(np.arange(len(targets)), n_passes))
            for start in range(0, len(order), _WINDOWS_PER_UPDATE):
                chosen = order[start : start + _WINDOWS_PER_UPDATE]
                self._update(Windows(examples.take(chosen)), targets[chosen], optimizer)

    def _examples(
        self, texts: pa.Array, labels: np.ndarray, at_random: bool
    ) -> tuple[pa.Array, np.ndarray]:
        """The words and label of each text's highest windows, or of random ones: more if the texts are few."""
        n_draws = _DRAWS_BY_LABEL[labels] * math.ceil(
            _MIN_UPDATES_PER_EPOCH * _WINDOWS_PER_UPDATE / max(len(texts), 1)
        )
        examples, targets = [], []
        for rows in text_slices(texts, 2 << 20):
            windows = Windows(texts[rows])
            priorities = (
                self._rng.random(len(windows.owners))
                if at_random
                else self._logits(windows)
            )
            n_windows = np.bincount(windows.owners, minlength=len(labels[rows]))
            n_hard = -(-n_windows // _WINDOWS_PER_HARD_EXAMPLE)
            n_hard = np.where(
                labels[rows] == 1, np.minimum(n_hard, _DRAWS_BY_LABEL[1]), n_hard
            )
            _, places = spread(n_windows)
            is_taken = places < (n_draws[rows] if at_random else n_hard)[windows.owners]
            chosen = np.lexsort([-priorities, windows.owners])[is_taken]
            examples += map(windows.text_of, chosen)
            targets += labels[rows][windows.owners[chosen]].tolist()
        return pa.array(examples, pa.string()), np.array(targets, np.float32)

    def _update(self, windows: Windows, targets: np.ndarray, optimizer: _Adam) -> None:
        """One step down the cross-entropy.

        Vectors take plain gradient steps. Adaptive ones would let a word that occurs once explain its text.
        """
        word_rows, gram_rows, n_grams = windows.spellings
        is_shown = ((targets == 1) | (self._rng.random(len(targets)) > _BLANKED_SHARE))[
            :, None
        ]
        inputs = self._embed(windows.spellings)[windows.codes] * is_shown
        logits, backward = run_network(self._weights, inputs, windows.present)
        gradients, at_inputs = backward(sigmoid(logits) - targets)
        optimizer.step(gradients)
        codes, at_inputs = (
            windows.codes.ravel(),
            (at_inputs * is_shown).reshape(-1, 2 * _VECTOR_SIZE).T,
        )
        at_words = np.stack(
            [np.bincount(codes, feature, len(word_rows)) for feature in at_inputs]
        )
        steps = (
            _VECTOR_RATE * at_words / np.maximum(np.linalg.norm(at_words, axis=0), 1)
        ).astype(np.float32)
        gram_steps = np.repeat(
            steps[_VECTOR_SIZE:] / windows.spellings.gram_divisors, n_grams, axis=1
        )
        for feature in range(_VECTOR_SIZE):
            np.subtract.at(self._word_vectors[feature], word_rows, steps[feature])
            np.subtract.at(self._gram_vectors[feature], gram_rows, gram_steps[feature])

    def _logits(self, windows: Windows) -> np.ndarray:
        vectors = self._embed(windows.spellings)
        logits = np.zeros(len(windows.owners), np.float32)
        for start in range(0, len(logits), _WINDOWS_AT_A_TIME):
            some = slice(start, start + _WINDOWS_AT_A_TIME)
            inputs = vectors.take(windows.codes[:, some], axis=0)
            logits[some], _ = run_network(
                self._weights, inputs, windows.present[:, some]
            )
        return logits

    def _embed(self, spellings: Spellings) -> np.ndarray:
        word_rows, gram_rows, n_grams = spellings
        grams = np.add.reduceat(
            self._gram_vectors.take(gram_rows, axis=1), bounds_of(n_grams)[:-1], axis=1
        )
        return np.concatenate(
            [
                self._word_vectors.take(word_rows, axis=1),
                grams / spellings.gram_divisors,
            ]
        ).T.copy()


class _Adam:
    """The optimizer of Kingma and Ba (2015). It changes the weights in place."""

    def __init__(self, weights: dict[str, np.ndarray]) -> None:
        self._weights = weights
        self._moments = {
            name: np.zeros((2, *values.shape), np.float32)
            for name, values in weights.items()
        }
        self._n_steps = 0

    def step(self, gradients: dict[str, np.ndarray]) -> None:
        self._n_steps += 1
        rate = (
            _NETWORK_RATE
            * math.sqrt(1 - 0.999**self._n_steps)
            / (1 - 0.9**self._n_steps)
        )
        for name, gradient in gradients.items():
            mean, square = self._moments[name]
            mean += 0.1 * (gradient - mean)
            square += 0.001 * (gradient**2 - square)
            self._weights[name] -= rate * mean / (np.sqrt(square) + 1e-8)
