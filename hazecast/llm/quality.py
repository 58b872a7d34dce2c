"""A fastText-style document quality classifier using supervised subword embeddings.

Words, word bigrams and character n-grams are hashed to learned embeddings. A document is represented
by its mean embedding, which a softmax layer maps to the probability of label 1. See Joulin et al.,
"Bag of Tricks for Efficient Text Classification". Each task runs stochastic gradient descent on its
own shard of the training sample, and the resulting models are averaged after every pass.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, pmod, xxhash64

from hazecast.llm.corpus import document_id, sanitized_text
from hazecast.llm.hashing import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_offsets,
    run_starts,
    small_slices,
    word_hashes,
)
from hazecast.llm.tasks import configure_arrow_batch_size, release_memory
from hazecast.operators.dedup import keep_first
from hazecast.storage.scratch import staged, staging_scope

MIN_SCORE = 0.7

_BUCKET_BITS = 17
_NGRAM_SIZES = (3, 4)
_NGRAM_MULTIPLIER = np.uint32(0x9E3779B1)
# Words repeated within this distance share one feature, so keyword stuffing is detected regardless of the word.
_REPEAT_DISTANCE = 4
_ECHO_BUCKET, _END_BUCKET = 0, 1


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. At most ``max_documents`` labelled documents are used, sampled by id hash."""

    max_documents: int = 12_000
    dimensions: int = 8
    n_shards: int = 6
    n_passes: int = 2
    epochs_per_pass: int = 2
    min_steps_per_pass: int = 800
    embedding_rate: float = 60.0
    output_rate: float = 0.02
    seed: int = 0


def hashed_features(rows: pa.Table | pa.RecordBatch) -> Iterator[np.ndarray]:
    """For each ``text``, yield the hash bucket of every feature occurrence, including an end-of-text feature."""
    for batch in small_slices(rows):
        padded = [f" {text} " for text in batch["text"].to_pylist()]
        char_offsets = lengths_to_offsets(list(map(len, padded)))
        char_ngrams = _hash_ngrams(
            np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
        )
        words, word_offsets = word_hashes(batch["text"])
        unigrams = (words >> (64 - _BUCKET_BITS)).astype(np.uint32)
        bigrams = (
            mix64(words[:-1] * GOLDEN_RATIO_64 + words[1:]) >> (64 - _BUCKET_BITS)
        ).astype(np.uint32)
        for doc_idx in range(len(batch)):
            (char_start, char_end), (word_start, word_end) = (
                char_offsets[doc_idx : doc_idx + 2],
                word_offsets[doc_idx : doc_idx + 2],
            )
            doc_words = words[word_start:word_end]
            n_repeats = sum(
                np.count_nonzero(doc_words[lag:] == doc_words[:-lag])
                for lag in range(1, _REPEAT_DISTANCE + 1)
            )
            special_buckets = np.repeat(
                np.uint32([_ECHO_BUCKET, _END_BUCKET]), [n_repeats, 1]
            )
            doc_ngrams = (
                buckets[char_start : max(char_end - size + 1, char_start)]
                for size, buckets in char_ngrams.items()
            )
            yield np.concatenate(
                (
                    special_buckets,
                    unigrams[word_start:word_end],
                    bigrams[word_start : max(word_end - 1, word_start)],
                    *doc_ngrams,
                )
            )


def _hash_ngrams(code_points: np.ndarray) -> dict[int, np.ndarray]:
    buckets = {}
    hashes = code_points * _NGRAM_MULTIPLIER
    for size in range(2, max(_NGRAM_SIZES) + 1):
        hashes = (hashes[:-1] + code_points[size - 1 :]) * _NGRAM_MULTIPLIER
        if size in _NGRAM_SIZES:
            buckets[size] = hashes >> (32 - _BUCKET_BITS)
    return buckets


@dataclass(frozen=True)
class QualityModel:
    """Classifier stored as a single ``weights`` matrix: one row per bucket, one per class, and one for the biases."""

    weights: np.ndarray

    @classmethod
    def untrained(cls, dimensions: int, seed: int) -> "QualityModel":
        """Create an untrained model that scores every text 0.5."""
        model = cls(np.zeros((2**_BUCKET_BITS + 3, dimensions), np.float32))
        model.output[:] = np.linalg.qr(
            np.random.default_rng(seed).standard_normal((dimensions, 2))
        )[0].T
        return model

    @property
    def embeddings(self) -> np.ndarray:
        """The embedding of each hash bucket."""
        return self.weights[:-3]

    @property
    def output(self) -> np.ndarray:
        """The softmax layer's weights for each class."""
        return self.weights[-3:-1]

    @property
    def biases(self) -> np.ndarray:
        """The softmax layer's bias for each class."""
        return self.weights[-1, :2]

    def descended(
        self, shard: pa.Table, config: TrainingConfig, pass_idx: int
    ) -> "QualityModel":
        """Return a copy of the model after one SGD pass over the shard's ``text`` and ``label``.

        The learning rate decays linearly to 0 over the full training run.
        """
        model = QualityModel(self.weights.copy())
        embeddings = model.embeddings
        output = model.output
        biases = model.biases
        bags = list(map(_bag_of_features, hashed_features(shard)))
        labels = shard["label"].to_numpy()
        rng = np.random.default_rng([config.seed, pass_idx])
        n_epochs = max(
            config.epochs_per_pass, -(-config.min_steps_per_pass // len(bags))
        )
        order = np.concatenate([rng.permutation(len(bags)) for _ in range(n_epochs)])
        for step, doc_idx in enumerate(order):
            buckets, frequencies = bags[doc_idx]
            vectors = embeddings.take(buckets, axis=0)
            doc_embedding = frequencies @ vectors
            logits = output @ doc_embedding + biases
            error = np.exp(logits - np.logaddexp(*logits))
            error[labels[doc_idx]] -= 1
            error *= 1 - (pass_idx + step / len(order)) / config.n_passes
            embeddings[buckets] = vectors - np.outer(
                frequencies, config.embedding_rate * (error @ output)
            )
            output -= config.output_rate * np.outer(error, doc_embedding)
            biases -= config.output_rate * error
        return model

    def scores(self, rows: pa.Table | pa.RecordBatch) -> np.ndarray:
        """Return the probability of label 1 for each ``text``.

        The output layer is linear, so it is applied before averaging.
        """
        margins = (self.embeddings * (self.output[1] - self.output[0])).sum(axis=1)
        mean_margins = np.fromiter(
            (
                margins.take(buckets).mean(dtype=np.float64)
                for buckets in hashed_features(rows)
            ),
            np.float64,
        )
        return 0.5 + 0.5 * np.tanh(
            (mean_margins + (self.biases[1] - self.biases[0])) / 2
        )


def _bag_of_features(features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a document's distinct buckets and their relative frequencies."""
    features = np.sort(features)
    starts = run_starts(features)
    return features[starts], (
        np.diff(starts, append=len(features)) / len(features)
    ).astype(np.float32)


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig | None = None
) -> QualityModel:
    """Train a model to predict ``labels.quality`` from texts joined on ``doc_id``. Training is deterministic.

    Labels other than 0 and 1 are ignored, and duplicate ids are deduplicated to their lowest label.
    If no documents are labelled, an untrained model is returned.
    """
    configure_arrow_batch_size(docs.sparkSession)
    config = config or TrainingConfig()
    model = QualityModel.untrained(config.dimensions, config.seed)
    with staging_scope():
        sample = staged(_sample_training_data(docs, labels, config))
        # Initialize the biases from the class priors so that texts with unseen features score near the base rate.
        class_counts = dict(sample.groupBy("label").count().collect())
        model.biases[:] = np.log1p([class_counts.get(label, 0) for label in (0, 1)])
        for pass_idx in range(config.n_passes):
            model = _train_averaged_epoch(model, sample, config, pass_idx)
    return model


def with_quality_score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` column between 0 and 1, computed solely from each row's full text.

    Null texts are scored as empty. All rows are preserved, including those with null or duplicate ids.
    """
    return docs.withColumn("score", _score(docs, model))


def filter_by_quality_score(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows that score at least ``min_score``, without modifying them."""
    return docs.filter(_score(docs, model) >= min_score)


def _score(docs: DataFrame, model: QualityModel) -> Column:
    configure_arrow_batch_size(docs.sparkSession)
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(model.weights)

    @arrow_udf("double")
    def quality_score(texts: pa.Array) -> pa.Array:
        return pa.array(
            QualityModel(broadcast_weights.value).scores(pa.table({"text": texts}))
        )

    return quality_score(sanitized_text())


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    id_hash = xxhash64("doc_id", lit(config.seed))
    label = F.min("quality").cast("int").alias("label")
    valid_labels = (
        labels.filter(col("quality").isin(0, 1)).groupBy(document_id()).agg(label)
    )
    matched_labels = valid_labels.join(
        docs.select(document_id()), "doc_id", "left_semi"
    )
    sampled_labels = matched_labels.orderBy(id_hash, "doc_id").limit(
        config.max_documents
    )
    labelled_docs = (
        docs.select(document_id(), "text")
        .join(broadcast(sampled_labels), "doc_id")
        .withColumn("text", sanitized_text())
    )
    shard_id = pmod(id_hash, lit(config.n_shards)).cast("int")
    return keep_first(labelled_docs, ["doc_id"], ["text"]).withColumn("shard", shard_id)


def _train_averaged_epoch(
    model: QualityModel, sample: DataFrame, config: TrainingConfig, pass_idx: int
) -> QualityModel:
    """Train one model per shard, then average them in a single task, since their size and number are fixed."""
    broadcast_weights = sample.sparkSession.sparkContext.broadcast(model.weights)

    def train_shard(shard: pa.Table) -> pa.Table:
        fitted = QualityModel(broadcast_weights.value).descended(
            shard.sort_by("doc_id"), config, pass_idx
        )
        release_memory()
        return pa.table(
            {
                "shard": shard["shard"][:1],
                "size": [len(shard)],
                "weights": [fitted.weights.tobytes()],
            }
        )

    def average_weights(shard_models: pa.Table) -> pa.Table:
        shard_models = shard_models.sort_by("shard")
        sizes = shard_models["size"].to_pylist()
        shard_weights = (
            np.frombuffer(serialized.as_py(), np.float32)
            for serialized in shard_models["weights"]
        )
        weighted_mean = sum(
            weights * (size / sum(sizes))
            for weights, size in zip(shard_weights, sizes, strict=True)
        )
        return pa.table({"weights": [weighted_mean.tobytes()]})

    shards = sample.repartitionById(config.n_shards, "shard").groupBy("shard")
    models = shards.applyInArrow(train_shard, "shard int, size bigint, weights binary")
    averaged = (
        models.groupBy().applyInArrow(average_weights, "weights binary").collect()
    )
    broadcast_weights.destroy()
    if not averaged:
        return model
    return QualityModel(
        np.frombuffer(averaged[0].weights, np.float32).reshape(model.weights.shape)
    )
