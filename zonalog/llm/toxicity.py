"""Score toxicity using logistic regression over hashed word n-grams and skip-grams, trained with FTRL-Proximal.

FTRL-Proximal (McMahan et al., 2013) uses per-feature learning rates and keeps a weight at exactly zero until its
accumulated gradient exceeds the L1 penalty, so the model is sparse and cheap to broadcast. Examples are sharded and
hashed once. In each epoch, every shard trains on its own examples starting from the shared state, and the resulting
states are averaged (iterative parameter mixing; McDonald, Hall and Mann, 2010).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, spark_partition_id, xxhash64

from zonalog.llm.labelled import sample_labelled_documents
from zonalog.llm.sharing import broadcast_model
from zonalog.llm.words import chain, distinct, apply_text_udf, split_normalized_words
from zonalog.workspace import stage, temporary_stages

# The bias feature is present in every text and is exempt from the L1 penalty.
_BIAS_INDEX = 0
# States are averaged in this many slices, so that no task holds the full state of multiple shards.
_STATE_SLICES = 64


@dataclass(frozen=True)
class FeatureConfig:
    """Hashed unigrams, bigrams and skip-grams that skip up to ``max_skip`` words, each counted once per text.

    Word pairs far outnumber informative unigrams and are mostly noise, so ``pair_value`` is below the unigram value of 1.
    """

    bits: int = 21
    max_skip: int = 1
    pair_value: float = 0.5

    def of(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct feature indices. Unigrams use the lower half of the table, pairs the upper."""
        half_size = 1 << (self.bits - 1)
        words = split_normalized_words(texts)
        hashes = words.hashes()
        unigrams = (hashes % np.uint64(half_size - 1) + np.uint64(1)).astype(np.int32)
        gaps = range(1, self.max_skip + 2)
        pairs_by_gap = [
            (
                chain(hashes[:-gap] + np.uint64(gap), hashes[gap:])
                % np.uint64(half_size)
            ).astype(np.int32)
            + half_size
            for gap in gaps
        ]
        bias = np.array([_BIAS_INDEX], np.int32)
        return [
            distinct(
                np.concatenate(
                    [
                        bias,
                        unigrams[start:stop],
                        *(
                            pairs[start : max(stop - gap, start)]
                            for gap, pairs in zip(gaps, pairs_by_gap)
                        ),
                    ]
                )
            )
            for start, stop in pairwise(words.bounds)
        ]

    def values(self, features: np.ndarray) -> np.ndarray:
        return np.where(
            features >> (self.bits - 1), np.float32(self.pair_value), np.float32(1)
        )


@dataclass(frozen=True)
class FtrlParams:
    """Hyperparameters for the learning rate ``alpha / (beta + sqrt(n))`` and for regularization.

    Benign words should not offset toxic ones, but a long text has enough of them for their spurious weights to dominate
    the score. Negative weights therefore have a separate, much stronger L1 penalty, ``negative_l1``.
    """

    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 2.5
    negative_l1: float = 20.0
    l2: float = 0.1

    def weights(self, features: np.ndarray, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        penalty = np.where(z > 0, np.float32(self.negative_l1), np.float32(self.l1)) * (
            features != _BIAS_INDEX
        )
        excess = np.maximum(np.abs(z) - penalty, 0)
        return -np.copysign(excess, z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )

    def learn(
        self, state: np.ndarray, features: np.ndarray, values: np.ndarray, label: int
    ) -> None:
        """Apply one FTRL update in place to ``state``, which has one (z, n) row per feature."""
        z, n = state[features].T
        weights = self.weights(features, z, n)
        gradient = (_sigmoid(float(weights @ values)) - label) * values
        updated_n = n + gradient * gradient
        state[features, 0] = (
            z + gradient - (np.sqrt(updated_n) - np.sqrt(n)) / self.alpha * weights
        )
        state[features, 1] = updated_n


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse model that stores only the nonzero weights and their feature indices."""

    features: FeatureConfig
    active: np.ndarray
    weights: np.ndarray

    @cached_property
    def _table(self) -> np.ndarray:
        table = np.zeros(1 << self.features.bits, np.float32)
        table[self.active] = self.weights * self.features.values(self.active)
        return table

    def score(self, texts: pa.Array) -> list[float]:
        return [
            _sigmoid(float(self._table[indices].sum(dtype=np.float64)))
            for indices in self.features.of(texts)
        ]


def _sigmoid(margin: float) -> float:
    return 0.5 + 0.5 * math.tanh(margin / 2)


def _average_states(slices: pa.Table) -> pa.Table:
    # Sum in shard order so that floating-point rounding is deterministic.
    states = [
        np.frombuffer(state.as_buffer(), np.float32)
        for state in slices.sort_by("shard")["state"]
    ]
    return pa.table(
        {"slice": slices["slice"][:1], "state": [np.mean(states, axis=0).tobytes()]}
    )


def _train_epoch(
    shards: DataFrame, state: np.ndarray, features: FeatureConfig, ftrl: FtrlParams
) -> np.ndarray:
    """Train one pass over each partition, starting from the shared state, and return the mean of the resulting states.

    A state holds two values per hash table slot, so its size is fixed by ``features.bits``.
    """
    broadcast_state = shards.sparkSession.sparkContext.broadcast(state)

    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_state = broadcast_state.value.copy()
        for batch in batches:
            for label, feature_bytes in zip(
                batch["label"].to_pylist(), batch["features"]
            ):
                indices = np.frombuffer(feature_bytes.as_buffer(), np.int32)
                ftrl.learn(local_state, indices, features.values(indices), label)
        for slice_id, state_slice in enumerate(
            np.array_split(local_state, _STATE_SLICES)
        ):
            yield pa.record_batch(
                {"slice": [slice_id], "state": [state_slice.tobytes()]}
            )

    schema = "slice long, state binary"
    shard_states = shards.mapInArrow(train_shard, schema).withColumn(
        "shard", spark_partition_id()
    )
    mean_slices = (
        shard_states.groupBy("slice").applyInArrow(_average_states, schema).collect()
    )
    broadcast_state.destroy()
    return np.frombuffer(
        b"".join(state_slice for _, state_slice in sorted(mean_slices)), np.float32
    ).reshape(-1, 2)


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 40_000,
    shard_examples: int = 7000,
    epochs: int = 5,
    features: FeatureConfig = FeatureConfig(),
    ftrl: FtrlParams = FtrlParams(),
    seed: int = 0,
) -> ToxicityModel:
    """Train a model on at most ``max_examples`` documents labelled 0 or 1 in ``labels`` (doc_id, label).

    The seed determines shard assignment and the order within each shard, so the model does not depend on input
    partitioning. See ``sample_labelled_documents`` for how invalid and duplicate labels are handled.
    """
    state = np.zeros((1 << features.bits, 2), np.float32)
    with temporary_stages(documents.sparkSession):
        examples = stage(
            sample_labelled_documents(documents, labels, max_examples, seed)
        )
        num_shards = max(math.ceil(examples.count() / shard_examples), 1)
        hashed_features = apply_text_udf(
            lambda texts: pa.array(
                [indices.tobytes() for indices in features.of(texts)]
            ),
            "binary",
        )
        partitioned = examples.repartitionById(
            num_shards, pmod("draw", lit(num_shards)).cast("int")
        )
        shards = partitioned.select(
            "draw", "label", hashed_features.alias("features")
        ).persist()
        try:
            for epoch in range(epochs):
                epoch_examples = shards.sortWithinPartitions(
                    xxhash64(lit(epoch), "draw")
                )
                state = _train_epoch(
                    epoch_examples.select("label", "features"), state, features, ftrl
                )
        finally:
            shards.unpersist()
    weights = ftrl.weights(np.arange(len(state), dtype=np.int32), *state.T)
    active = np.flatnonzero(weights).astype(np.int32)
    return ToxicityModel(features, active, weights[active])


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the predicted probability that a text is toxic.

    Only the text column is used, and it is never truncated. A null or empty text is scored on the bias alone, and a
    model trained on no examples always returns 0.5. An existing ``score`` column is replaced.
    """
    # A fresh copy has no cached dense table, so only the sparse arrays are broadcast.
    model_broadcast = broadcast_model(documents.sparkSession, replace(model))
    return documents.withColumn(
        "score",
        apply_text_udf(
            lambda texts: pa.array(model_broadcast.value.score(texts)), "double"
        ),
    )
