"""Score text quality with a k-nearest-neighbour classifier in a latent semantic space.

Each text is a TF-IDF vector over hashed terms: words, word shapes and shape bigrams. Shapes capture symbols, all-caps
text, menus and repeated words in any language. A truncated SVD of the labelled texts defines the latent space.
Their vectors are broadcast, and each document's exact cosine similarity to all of them is computed in blocks.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import posexplode

from zonalog.llm.labelled import sample_labelled_documents
from zonalog.llm.sharing import broadcast_model
from zonalog.llm.words import (
    blocks,
    chain,
    hash_strings,
    apply_text_udf,
    normalize_words,
    split_words,
    sanitized_text,
)

# Each run of characters from the same class collapses to one character of the word shape.
_WORD_SHAPE_PATTERNS = (
    (r"\p{Lu}{2,}", "U"),
    (r"[\p{Ll}\p{Lo}\p{M}]+", "a"),
    (r"\p{Lu}a", "Ca"),
    (r"\p{N}+", "9"),
)
_POWER_ITERATIONS = 2


@dataclass(frozen=True)
class NeighbourModel:
    """Fitted k-NN model. Its size is bounded by the parameters of ``fit_neighbours``, regardless of corpus size."""

    idf: np.ndarray
    basis: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    def embed(self, texts: pa.Array) -> np.ndarray:
        return _l2_normalize(
            _tf_idf(term_counts(texts, len(self.idf)), self.idf) @ self.basis
        )

    def score(self, texts: pa.Array) -> np.ndarray:
        if not len(self.labels):
            return np.full(len(texts), 0.5)
        similarities = self.embed(texts) @ self.vectors.T
        kth = max(len(self.labels) - self.neighbours, 0)
        threshold = np.partition(similarities, kth, axis=1)[:, kth : kth + 1]
        rows, columns = np.nonzero((similarities >= threshold) & (similarities > 0))
        weights = similarities[rows, columns].astype(np.float64)
        total_weight = np.bincount(rows, weights, len(texts))
        positive_weight = np.bincount(rows, weights * self.labels[columns], len(texts))
        return np.divide(
            positive_weight,
            total_weight,
            out=np.full(len(texts), self.labels.mean()),
            where=total_weight > 0,
        )


def term_counts(texts: pa.Array, terms: int) -> np.ndarray:
    """Return hashed term counts per text, with words in the first half of the columns and shapes in the second."""
    words = split_words(texts)
    shapes = words.vocabulary
    for pattern, replacement in _WORD_SHAPE_PATTERNS:
        shapes = pc.replace_substring_regex(shapes, pattern, replacement)
    shapes = pc.dictionary_encode(shapes)
    shape_hashes = hash_strings(shapes.dictionary)[shapes.indices.to_numpy()][
        words.codes
    ]
    word_hashes = hash_strings(normalize_words(words.vocabulary))[words.codes]
    text_indices = words.owners()
    same_text = text_indices[1:] == text_indices[:-1]
    bigram_hashes = chain(
        shape_hashes[:-1] + (word_hashes[1:] == word_hashes[:-1]), shape_hashes[1:]
    )[same_text]

    half = terms // 2
    flat_indices = [
        rows * terms + offset + (hashes % np.uint64(half)).astype(np.int64)
        for rows, offset, hashes in (
            (text_indices, 0, word_hashes),
            (text_indices, half, shape_hashes),
            (text_indices[1:][same_text], half, bigram_hashes),
        )
    ]
    return (
        np.bincount(np.concatenate(flat_indices), minlength=len(texts) * terms)
        .reshape(-1, terms)
        .astype(np.float32)
    )


def _l2_normalize(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def _tf_idf(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Apply TF-IDF weighting, normalising word and shape features separately so that they contribute equally."""
    return np.hstack(
        [_l2_normalize(half) for half in np.hsplit(np.sqrt(counts) * idf, 2)]
    )


def _compute_corpus_idf(documents: DataFrame, terms: int) -> np.ndarray:
    """Compute each term's smoothed IDF over all documents. Each task emits one partial count per term."""

    def count_document_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        doc_counts = np.zeros(terms + 1, np.int64)
        for batch in batches:
            for block in blocks(batch["text"]):
                doc_counts += np.append(
                    np.count_nonzero(term_counts(block, terms), axis=0), len(block)
                )
        yield pa.record_batch({"found": [doc_counts]})

    partial_counts = documents.select(sanitized_text().alias("text")).mapInArrow(
        count_document_frequencies, "found array<long>"
    )
    doc_counts = np.zeros(terms + 1)
    for term, count in (
        partial_counts.select(posexplode("found")).groupBy("pos").sum("col").collect()
    ):
        doc_counts[term] = count
    return (np.log((doc_counts[-1] + 1) / (doc_counts[:-1] + 1)) + 1).astype(np.float32)


def _fit_svd_basis(features: np.ndarray, dimensions: int, seed: int) -> np.ndarray:
    """Find the leading right singular vectors by randomised subspace iteration (Halko, Martinsson and Tropp, 2011)."""
    basis = np.random.default_rng(seed).standard_normal(
        (features.shape[1], 2 * dimensions), np.float32
    )
    for _ in range(_POWER_ITERATIONS + 1):
        basis = np.linalg.qr(features.T @ (features @ basis))[0]
    return (
        basis @ np.linalg.svd(features @ basis, full_matrices=False)[2][:dimensions].T
    )


def fit_neighbours(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 6000,
    terms: int = 4096,
    dimensions: int = 64,
    neighbours: int = 15,
    seed: int = 0,
) -> NeighbourModel:
    """Fit a k-NN model on at most ``max_examples`` documents labelled 0 or 1 in ``labels`` (doc_id, label).

    Document frequencies come from all documents. Fitting holds ``max_examples`` times ``terms`` floats in memory.
    See ``sample_labelled_documents`` for how invalid and duplicate labels are handled.
    """
    if terms % 2:
        raise ValueError("terms must be even")
    idf = _compute_corpus_idf(documents, terms)

    def to_sparse_vectors(texts: pa.Array) -> pa.Array:
        rows = _tf_idf(term_counts(texts, terms), idf)
        return pa.array(
            [{"terms": np.flatnonzero(row), "weights": row[row != 0]} for row in rows],
            sparse_type,
        )

    sparse_type = pa.struct(
        {"terms": pa.list_(pa.int32()), "weights": pa.list_(pa.float32())}
    )
    vector = apply_text_udf(to_sparse_vectors, "terms array<int>, weights array<float>")
    sample = sample_labelled_documents(documents, labels, max_examples, seed).select(
        "draw", "label", vector.alias("vector")
    )
    examples = sample.toArrow().sort_by("draw")

    features = np.zeros((len(examples), terms), np.float32)
    for row, sparse_vector in zip(features, examples["vector"]):
        row[sparse_vector["terms"].values.to_numpy()] = sparse_vector[
            "weights"
        ].values.to_numpy()
    basis = (
        _fit_svd_basis(features, dimensions, seed)
        if len(examples)
        else np.zeros((terms, 0), np.float32)
    )
    return NeighbourModel(
        idf,
        basis,
        _l2_normalize(features @ basis),
        examples["label"].to_numpy(),
        neighbours,
    )


def score_quality(documents: DataFrame, model: NeighbourModel) -> DataFrame:
    """Add ``score``: the fraction of a text's nearest neighbours with label 1, weighted by cosine similarity.

    Only the text column is used, without truncation. Examples tied with the k-th neighbour are included. A null or
    empty text has no neighbours and gets the mean label of all examples, or 0.5 if there are none. An existing
    ``score`` column is replaced.
    """
    model_broadcast = broadcast_model(documents.sparkSession, model)
    return documents.withColumn(
        "score",
        apply_text_udf(
            lambda texts: pa.array(model_broadcast.value.score(texts)), "double"
        ),
    )
