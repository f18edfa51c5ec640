"""Vectorized word tokenization and hashing, for operators that run NumPy inside their tasks."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from zonalog.llm.columns import text_or_empty

# Texts are processed in blocks of about this size, which bounds task memory regardless of Spark's batch size.
_BLOCK_BYTES = 2**20
_BLOCK_TEXTS = 512


class Words(NamedTuple):
    """Dictionary-encoded words of a batch of texts. Text ``i`` has ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def respelt(self, vocabulary: pa.Array) -> "Words":
        """Replace the vocabulary and drop the words whose new entry is empty."""
        keep_mask = (pc.binary_length(vocabulary).to_numpy() > 0)[self.codes]
        dropped_before = np.searchsorted(np.flatnonzero(~keep_mask), self.bounds)
        return Words(vocabulary, self.codes[keep_mask], self.bounds - dropped_before)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, in order."""
        return hash_strings(self.vocabulary)[self.codes]

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def split_words(texts: pa.Array) -> Words:
    """Tokenize texts on ASCII whitespace."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = pc.dictionary_encode(tokens.flatten())
    offsets = tokens.offsets.to_numpy().astype(np.int64)
    words = Words(encoded.dictionary, encoded.indices.to_numpy(), offsets - offsets[0])
    return words.respelt(words.vocabulary)


def normalize_words(words: pa.Array) -> pa.Array:
    """Apply NFKC normalization, lowercase, and keep only letters, marks and digits."""
    return pc.replace_substring_regex(
        pc.utf8_lower(pc.utf8_normalize(words, "NFKC")), r"[^\p{L}\p{M}\p{N}]+", ""
    )


def split_normalized_words(texts: pa.Array) -> Words:
    words = split_words(texts)
    return words.respelt(normalize_words(words.vocabulary))


def hash_strings(strings: pa.Array) -> np.ndarray:
    as_bytes = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_bytes), np.uint64, len(as_bytes)
    )


def mix(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit integers with the SplitMix64 finalizer."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def chain(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two arrays of hashes element-wise. The result depends on the argument order."""
    return mix(first * np.uint64(0x9E3779B97F4A7C15) + second)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. For integers, sorting is several times faster than ``np.unique``."""
    ordered = np.sort(values)
    return (
        ordered[np.append(True, ordered[1:] != ordered[:-1])]
        if len(ordered)
        else ordered
    )


def find(sorted_keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``sorted_keys``, or -1 if it is not found."""
    if not len(sorted_keys):
        return np.full(len(values), -1)
    indices = np.minimum(np.searchsorted(sorted_keys, values), len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == values, indices, -1)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for all starts and lengths."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(
        ends[-1] if len(ends) else 0
    )


def blocks(
    texts: pa.Array, max_bytes: int = _BLOCK_BYTES, max_texts: int = _BLOCK_TEXTS
) -> Iterator[pa.Array]:
    """Split texts into consecutive blocks of bounded size. A text larger than ``max_bytes`` gets its own block."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(texts):
        stop_by_bytes = int(
            np.searchsorted(
                ends, (ends[start - 1] if start else 0) + max_bytes, "right"
            )
        )
        stop = min(max(stop_by_bytes, start + 1), start + max_texts)
        yield texts[start:stop]
        start = stop


def release_memory() -> None:
    """Release unused memory to the OS. Workers are reused across tasks and would otherwise hold it in later stages."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def sanitized_text() -> Column:
    """Return the text column with nulls as '' and invalid UTF-8 replaced, as Arrow's Unicode kernels require."""
    return make_valid_utf8(text_or_empty())


def apply_text_udf(func: Callable[[pa.Array], pa.Array], result_type: str) -> Column:
    """Apply an Arrow UDF that maps a block of texts to one value per text. Only the text column leaves the JVM."""

    def process_batch(texts: pa.Array) -> pa.Array:
        results = pa.concat_arrays([func(block) for block in blocks(texts)])
        release_memory()
        return results

    return arrow_udf(process_batch, result_type)(sanitized_text())
