"""A text classifier based on subword embeddings (Joulin et al., EACL 2017).

Words and their character n-grams are hashed into an embedding table. A text is represented by the
mean of its feature embeddings, which a softmax layer maps to class probabilities. The embeddings
and the layer are trained by stochastic gradient descent on a bounded sample of the labelled texts;
scoring then runs on the executors.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatledger.llm.arrays import offsets_to_row_indices
from chatledger.llm.words import NON_WHITESPACE, Words, to_code_points, encode_utf8
from chatledger.llm.workers import with_arrow_columns

_NUM_CLASSES = 2
_NGRAM_MULTIPLIER = np.uint32(0x9E3779B1)
_SPACE = ord(" ")
_WHITESPACE_TO_SPACES = bytes.maketrans(b"\t\n\v\f\r", b"     ")
# This feature occurs once per text, so its relative frequency encodes the text's length.
_END_OF_TEXT = 0
_SLICE_BYTES = 128 << 10


@dataclass(frozen=True)
class SubwordFeaturizer:
    """Extracts hashed features: words, and the character n-grams of each space-padded word.

    Mean pooling cannot detect local repetition. A word that repeats one of the previous
    ``echo_distance`` words therefore also emits a marker feature, one per distance, whose embedding
    is learned like any other.
    """

    hash_bits: int = 19
    shortest: int = 3
    longest: int = 5
    echo_distance: int = 3

    def of(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, per feature type, the text index and feature id of every occurrence."""
        yield np.arange(len(texts)), np.full(len(texts), _END_OF_TEXT)
        words = Words.split(texts, NON_WHITESPACE)
        text_idx = offsets_to_row_indices(words.bounds)
        hashes = words.hashes
        yield text_idx, (hashes >> (64 - self.hash_bits)).view(np.int64)
        for lag in range(1, self.echo_distance + 1):
            repeats = text_idx[lag:][
                (hashes[lag:] == hashes[:-lag]) & (text_idx[lag:] == text_idx[:-lag])
            ]
            yield repeats, np.full(len(repeats), _END_OF_TEXT + lag)
        yield from self._ngrams(texts)

    def shares(self, text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct feature ids of a single text and their relative frequencies."""
        feature_ids, counts = np.unique(
            np.concatenate([ids for _, ids in self.of(text)]), return_counts=True
        )
        return feature_ids.astype(np.int32), (counts / counts.sum()).astype(np.float32)

    def _ngrams(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        padded = (
            b" %b " % text.translate(_WHITESPACE_TO_SPACES)
            for text in encode_utf8(texts)
        )
        code_points, offsets = to_code_points(
            [text.decode(errors="replace") for text in padded]
        )
        text_idx = offsets_to_row_indices(offsets)
        is_word_char = code_points != _SPACE
        hashes = (
            code_points[:-1] * _NGRAM_MULTIPLIER + code_points[1:]
        ) * _NGRAM_MULTIPLIER
        within_word = np.ones(len(hashes), bool)
        for length in range(3, self.longest + 1):
            hashes = (hashes[:-1] + code_points[length - 1 :]) * _NGRAM_MULTIPLIER
            within_word = within_word[:-1] & is_word_char[length - 2 : -1]
            if length >= self.shortest:
                starts = np.flatnonzero(within_word)
                yield text_idx[starts], hashes[starts] >> (32 - self.hash_bits)


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and hyperparameters for training a classifier.

    Training uses a pseudo-random sample of at most ``max_examples`` untruncated texts, totalling at
    most ``max_bytes``. Fitting needs about ten times the sample's size in memory.
    """

    max_examples: int = 4000
    max_bytes: int = 8 << 20
    dimensions: int = 8
    epochs: int = 4
    learning_rate: float = 0.1
    seed: int = 0


@dataclass(frozen=True, eq=False)
class QualityClassifier:
    """A binary classifier that applies a softmax layer to mean-pooled feature embeddings."""

    subwords: SubwordFeaturizer
    vectors: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_column: str = "quality",
        id_column: str = "doc_id",
        text_column: str = "text",
        featurizer: SubwordFeaturizer = SubwordFeaturizer(),
        config: TrainingConfig = TrainingConfig(),
    ) -> "QualityClassifier":
        """Train on ``docs`` joined by id to binary ``labels``, using only the text as input.

        Labels other than 0 or 1, null ids and labels without a matching document are ignored. Null
        text is treated as empty. With no training examples, every text scores 0.5. Training is
        deterministic for the same input rows.
        """
        texts_df = docs.select(id_column, F.coalesce(text_column, F.lit(""))).toDF(
            "id", "text"
        )
        labels_df = labels.select(id_column, label_column).toDF("id", "label")
        sample = _sample_examples(
            texts_df, labels_df.filter(F.col("label").isin(0, 1)), config
        ).toArrow()
        texts = sample["text"].combine_chunks()
        examples = [
            featurizer.shares(texts[row : row + 1]) for row in range(len(texts))
        ]
        return cls.fit(examples, sample["label"].to_pylist(), featurizer, config)

    @classmethod
    def fit(
        cls,
        examples: list[tuple[np.ndarray, np.ndarray]],
        labels: list[int],
        featurizer: SubwordFeaturizer,
        config: TrainingConfig,
    ) -> "QualityClassifier":
        """Minimise cross-entropy by per-example SGD, decaying the learning rate linearly to zero."""
        rng = np.random.default_rng(config.seed)
        embeddings = np.zeros(
            (1 << featurizer.hash_bits, config.dimensions), np.float32
        )
        weights = rng.normal(
            0, config.dimensions**-0.5, (config.dimensions, _NUM_CLASSES)
        )
        bias = np.zeros(_NUM_CLASSES)
        order = [
            i for _ in range(config.epochs) for i in rng.permutation(len(examples))
        ]
        for lr, index in zip(np.linspace(config.learning_rate, 0, len(order)), order):
            feature_ids, freqs = examples[index]
            vectors = embeddings.take(feature_ids, axis=0)
            pooled = freqs @ vectors
            step = lr * (
                np.eye(_NUM_CLASSES)[labels[index]] - _softmax(pooled @ weights + bias)
            )
            # Normalise so that the pooled embedding's update is independent of the feature count.
            embeddings[feature_ids] = vectors + np.outer(
                freqs / (freqs @ freqs), np.float32(weights @ step)
            )
            weights += np.outer(pooled, step) / (1 + pooled @ pooled)
            bias += step
        return cls(featurizer, embeddings, weights, bias)

    def score(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add ``score`` (the probability of label 1) and ``predicted`` (1 if ``score >= 0.5``).

        The score depends only on the full text, so identical texts get identical scores. Null text
        is treated as empty. All rows are preserved, and empty input gives an empty result.
        """
        # The output layer is linear, so it can be applied to each embedding before pooling.
        # A two-class softmax depends only on the difference between the logits.
        weight_diff = self.output[:, 1] - self.output[:, 0]
        feature_logits = docs.sparkSession.sparkContext.broadcast(
            self.vectors @ weight_diff
        )
        featurizer, bias = self.subwords, self.bias

        def score_batch(texts: pa.Array) -> list[np.ndarray]:
            sums, counts = np.zeros((2, len(texts)))
            for text_idx, feature_ids in featurizer.of(texts):
                sums += np.bincount(
                    text_idx, feature_logits.value.take(feature_ids), len(texts)
                )
                counts += np.diff(np.searchsorted(text_idx, np.arange(len(texts) + 1)))
            scores = _softmax(np.outer(sums / counts, [0, 1]) + bias)[:, 1]
            return [scores, (scores >= 0.5).astype(np.int32)]

        result_schema = "score double, predicted int"
        return with_arrow_columns(
            docs, text_column, score_batch, result_schema, _SLICE_BYTES
        )


def _sample_examples(
    texts: DataFrame, labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Sample ``text`` and ``label`` rows for training. Only the sampled texts are shuffled."""
    sample_key = F.xxhash64(F.lit(config.seed), "id")
    matched_labels = labels.join(texts.select("id"), "id", "left_semi")
    sampled_labels = matched_labels.orderBy(sample_key, "label").limit(
        config.max_examples
    )
    eligible_texts = texts.filter(F.octet_length("text") <= config.max_bytes)
    examples = eligible_texts.join(F.broadcast(sampled_labels), "id")
    running_window = Window.orderBy(sample_key, "label", "text").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return (
        examples.orderBy(sample_key, "label", "text")
        .limit(config.max_examples)
        .withColumn("bytes", F.sum(F.octet_length("text")).over(running_window))
        .filter(F.col("bytes") <= config.max_bytes)
        .select("text", F.col("label").cast("int"))
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
