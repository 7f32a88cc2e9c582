"""A recurrent classifier of windows of text, learned from labels on whole documents.

A document is as toxic as its worst window, and a label does not say which that is. Gradients alone
would take very long to find the few telling words, so one channel of the embeddings starts from a
noisy-or model of the labels. Then the whole network is trained on each document's worst window.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from gangway.llm.arrays import (
    Ragged,
    iter_chunks,
    mix64,
    lengths_to_offsets,
    lengths_to_row_indices,
)
from gangway.llm.gru import Reading, Weights, initialize_weights, sigmoid
from gangway.llm.text_features import (
    NGRAM_LENGTHS,
    Features,
    Windows,
    character_ngrams,
    iter_word_batches,
    split_lowercase_words,
)

_WINDOWS_PER_BATCH = 512
_FEATURES_PER_BATCH = 2**18
_NOISY_OR_ITERATIONS = 60
# Against chance: a feature is taken to occur in this many more negative documents than were seen, and in
# each pass it forfeits the blame for this many positive ones, divided by the number of its documents.
_UNSEEN, _FORFEIT = 1.0, 3.0
_EPSILON = 1e-5
_ADAM_BETAS = (0.9, 0.99)


@dataclass(frozen=True)
class TrainingConfig:
    """The shape of the network, and how long and fast it learns.

    It knows up to `features` words and as many n-grams of each length: the commonest, and those most
    typical of positive documents.
    """

    window: int = 128
    stride: int = 96
    embedding: int = 8
    hidden: int = 8
    features: int = 4096
    steps: int = 150
    documents_per_step: int = 32
    learning_rate: float = 0.05
    seed: int = 0


@dataclass(frozen=True)
class Classifier:
    """A trained network. `weights` also has the `embeddings` of all `features`."""

    features: Features
    weights: Weights
    window: int
    stride: int

    def scores(self, texts: pa.Array) -> np.ndarray:
        """For each whole text, the probability that the network gives to its worst window."""
        words, numbered = split_lowercase_words(texts)
        windows = Windows.over(numbered, self.window, self.stride)
        logits = self.window_logits(windows, self.word_vectors(self.features.of(words)))
        return np.exp(
            -np.logaddexp(
                0, -np.maximum.reduceat(logits, windows.offsets[:-1]).astype(np.float64)
            )
        )

    def word_vectors(self, features: Ragged) -> np.ndarray:
        """For each word, its own embedding next to the sum of those of its n-grams. A last row of zeros is padding."""
        embeddings = self.weights["embeddings"]
        vectors = np.zeros(
            (len(features) + 1, 2, embeddings.shape[1]), embeddings.dtype
        )
        for words in iter_chunks(features.offsets, _FEATURES_PER_BATCH):
            part = features.take(np.arange(words.start, words.stop))
            slots = 2 * lengths_to_row_indices(part.lengths) + (
                part.values >= len(self.features.words)
            )
            for channel, values in enumerate(embeddings.T):
                vectors[words, :, channel] = np.bincount(
                    slots, values[part.values], 2 * len(part)
                ).reshape(-1, 2)
        return vectors.reshape(len(vectors), -1)

    def read(
        self, words: np.ndarray, vectors: np.ndarray, *, training: bool = False
    ) -> Reading:
        """Run the network over windows that are given as columns of word numbers."""
        return Reading.of(
            self.weights, vectors.take(words, axis=0).mT, words < 0, training=training
        )

    def window_logits(self, windows: Windows, vectors: np.ndarray) -> np.ndarray:
        """The logit of every window."""
        lots = (
            slice(first, first + _WINDOWS_PER_BATCH)
            for first in range(0, len(windows), _WINDOWS_PER_BATCH)
        )
        return np.concatenate(
            [self.read(windows.words(lot), vectors).logits for lot in lots]
        )


def _top_feature_indices(
    positive: np.ndarray, total: np.ndarray, count: int
) -> np.ndarray:
    """The places of the commonest features, and of those that most significantly favour positive documents."""
    surplus = (positive - total * positive.sum() / max(total.sum(), 1)) / np.sqrt(
        total + 1
    )
    chosen = np.union1d(
        *(np.argsort(-merit, kind="stable")[: count // 2] for merit in (total, surplus))
    )
    return chosen[total[chosen] > 1]


def _sum_by_key(keys: np.ndarray, *counts: np.ndarray) -> list[np.ndarray]:
    """The distinct keys, and then the sums of each array of counts."""
    encoded = pa.array(keys).dictionary_encode()
    return [
        encoded.dictionary.to_numpy(),
        *(np.bincount(encoded.indices.to_numpy(), some) for some in counts),
    ]


def _count_ngrams(
    words: pa.Array, positive: np.ndarray, total: np.ndarray, length: int
) -> list[np.ndarray]:
    grams, numbers = character_ngrams(words, length)
    return _sum_by_key(grams, positive[numbers], total[numbers])


def _select_features(
    words: pa.Array, positive: np.ndarray, total: np.ndarray, count: int
) -> Features:
    """Choose features, given in how many positive documents and how many in all each word occurs."""
    grams = [pa.array([], pa.uint64())]
    for length in NGRAM_LENGTHS:
        if tallies := [
            _count_ngrams(words[lot], positive[lot], total[lot], length)
            for lot in iter_word_batches(words)
        ]:
            distinct, *counts = _sum_by_key(*map(np.concatenate, zip(*tallies)))
            grams.append(pa.array(distinct[_top_feature_indices(*counts, count)]))
    return Features(
        words.take(_top_feature_indices(positive, total, count)),
        pa.concat_arrays(grams),
    )


def _fit_noisy_or(
    features: Ragged, feature_count: int, positive_texts: Ragged, total: np.ndarray
) -> np.ndarray:
    """For each feature, the chance that it alone makes a document positive, by expectation maximisation.

    A rare feature that only occurs beside better explanations ends at 0.
    """
    in_positives = np.bincount(positive_texts.values, minlength=len(features))
    trials = np.full(feature_count, _UNSEEN)
    successes = np.zeros(feature_count)
    for words in iter_chunks(features.offsets, _FEATURES_PER_BATCH):
        part = features.take(np.arange(words.start, words.stop))
        trials += np.bincount(
            part.values, np.repeat(total[words], part.lengths), feature_count
        )
        successes += np.bincount(
            part.values, np.repeat(in_positives[words], part.lengths), feature_count
        )
    blame = 0.5 * (successes / trials) ** 16
    blame[blame < _EPSILON] = 0

    suspects = np.flatnonzero((blame > 0)[features.values])
    word = np.searchsorted(features.offsets, suspects, "right") - 1
    feature = features.values[suspects]
    text = lengths_to_row_indices(positive_texts.lengths)
    for _ in range(_NOISY_OR_ITERATIONS):
        alive = np.flatnonzero((blame[feature] > 0) & (in_positives[word] > 0))
        word, feature = word[alive], feature[alive]
        harmless = np.bincount(word, np.log1p(-blame)[feature], len(features))
        explained = -np.expm1(
            np.bincount(text, harmless[positive_texts.values], len(positive_texts))
            - 1e-3
        )
        credit = np.bincount(
            positive_texts.values, (1 / explained)[text], len(features)
        )
        blame = (
            np.maximum(
                blame * np.bincount(feature, credit[word], feature_count)
                - _FORFEIT / trials,
                0,
            )
            / trials
        )
    return blame


def _deduplicate_texts(texts: Ragged, labels: np.ndarray) -> np.ndarray:
    """One text per label and lowest hash of three words, as near copies would make all their words look telling."""
    firsts = {}
    for number, label in enumerate(labels):
        words = texts[number].astype(np.uint64) + 1
        triples = mix64(mix64(mix64(words[:-2]) + words[1:-1]) + words[2:])
        firsts.setdefault(
            (label, triples.min() if len(triples) else words.tobytes()), number
        )
    return np.array(list(firsts.values()), np.int64)


def _initialize_model(
    words: pa.Array, texts: Ragged, labels: np.ndarray, training: TrainingConfig
) -> Classifier:
    """A network whose first hidden unit passes the blame of each word on to the attention and the output."""
    distinct = [np.unique(texts[number]) for number in range(len(texts))]
    distinct = Ragged(
        np.concatenate([texts.values[:0], *distinct]),
        lengths_to_offsets(list(map(len, distinct))),
    )
    positive_texts = distinct.take(np.flatnonzero(labels))
    positive, total = (
        np.bincount(part.values, minlength=len(words))
        for part in (positive_texts, distinct)
    )
    features = _select_features(words, positive, total, training.features)

    random = np.random.default_rng(training.seed)
    weights = initialize_weights(2 * training.embedding, training.hidden, random)
    weights["embeddings"] = random.normal(
        0, 0.01, (len(features), training.embedding)
    ).astype(np.float32)
    weights["embeddings"][:, 0] = _fit_noisy_or(
        features.of(words), len(features), positive_texts, total
    )
    weights["input"][:, 2 * training.hidden, :: training.embedding] = 3
    weights["bias"][:, [training.hidden, 2 * training.hidden], 0] = 1, 0
    weights["attention"][:: training.hidden] = weights["output"][:: training.hidden] = 8
    weights["offset"][:] = -4
    return Classifier(features, weights, training.window, training.stride)


def _compute_gradients(
    model: Classifier, features: Ragged, texts: Ragged, labels: np.ndarray
) -> Weights:
    """The gradient of the mean cross-entropy between the labels and each text's worst window."""
    words, numbers = np.unique(texts.values, return_inverse=True)
    features = features.take(words)
    windows = Windows.over(Ragged(numbers, texts.offsets), model.window, model.stride)
    vectors = model.word_vectors(features)
    by_text_and_logit = np.lexsort(
        (
            model.window_logits(windows, vectors),
            lengths_to_row_indices(np.diff(windows.offsets)),
        )
    )
    worst = by_text_and_logit[windows.offsets[1:] - 1]

    read_words = windows.words(worst)
    reading = model.read(read_words, vectors, training=True)
    gradients, d_inputs = reading.gradients(
        (sigmoid(reading.logits) - labels) / len(labels)
    )
    d_vectors = np.zeros_like(vectors)
    np.add.at(d_vectors, read_words, d_inputs.mT)
    used = np.unique(read_words[read_words >= 0])
    features = features.take(used)
    d_halves = d_vectors[used].reshape(-1, vectors.shape[1] // 2)
    slots = 2 * lengths_to_row_indices(features.lengths) + (
        features.values >= len(model.features.words)
    )
    np.add.at(gradients["embeddings"], features.values, d_halves[slots])
    return gradients


def train(
    texts: pa.Array,
    labels: np.ndarray,
    prior: float,
    training: TrainingConfig = TrainingConfig(),
) -> Classifier:
    """Learn boolean labels of texts, for a corpus in which a share `prior` is positive.

    Each step of Adam sees as many positive as negative texts, and the odds are set right at the end.
    Without texts of both kinds there is nothing to learn, and every text scores `prior`.
    """
    words, numbered = split_lowercase_words(texts)
    originals = _deduplicate_texts(numbered, labels)
    numbered = numbered.take(originals)
    labels = labels[originals]
    model = _initialize_model(words, numbered, labels, training)
    classes = (np.flatnonzero(~labels), np.flatnonzero(labels))
    weights = model.weights
    features = model.features.of(words)
    random = np.random.default_rng(training.seed)
    if not all(map(len, classes)):
        weights["output"][:] = weights["offset"][:] = 0
    else:
        fast, slow = _ADAM_BETAS
        means = dict.fromkeys(weights, 0)
        squares = dict.fromkeys(weights, 0)
        for step in range(1, training.steps + 1):
            batch = np.concatenate(
                [
                    random.choice(members, training.documents_per_step // 2)
                    for members in classes
                ]
            )
            rate = (
                training.learning_rate
                * (1 - (step - 1) / training.steps)
                * np.sqrt(1 - slow**step)
                / (1 - fast**step)
            )
            for name, gradient in _compute_gradients(
                model, features, numbered.take(batch), labels[batch]
            ).items():
                # One scale for all embeddings keeps rare features from moving as fast as common ones.
                square = (
                    np.square(gradient).max(initial=0)
                    if name == "embeddings"
                    else np.square(gradient)
                )
                means[name] = fast * means[name] + (1 - fast) * gradient
                squares[name] = slow * squares[name] + (1 - slow) * square
                weights[name] -= rate * means[name] / (np.sqrt(squares[name]) + 1e-8)
    weights["offset"] += np.log(prior / (1 - prior))
    return model
