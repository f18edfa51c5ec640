"""Detect benchmark items in training texts using BM25 retrieval with block-max WAND, then verify the overlap.

Terms are word bigrams. Items are split into short chunks ("pieces") and texts into passages with 50% overlap, so any
sufficiently long quote from an item contains a complete piece, and that piece falls entirely within some passage.
Each passage is a query against an inverted index of the pieces. A piece's BM25 scores are normalized by its
self-score so that a single threshold applies to all pieces, and every piece that reaches it is retrieved.

Retrieval uses block-max WAND (Ding and Suel, 2011) with blocks aligned on piece ids (Dimopoulos, Nepomnyachiy and
Suel, 2013). Block maxima are summed for a batch of passages to find the live blocks, and the WAND cursors traverse
only those blocks. Each retrieved item is compared with the full text, with separate question and answer overlaps.
"""

import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    left,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    posexplode,
    regexp_extract,
    sha2,
    sort_array,
    struct,
    substr,
    unhex,
    when,
    xxhash64,
)

from zonalog.functions.basics import zero_if_null
from zonalog.llm.columns import temp_column_name, text_or_empty
from zonalog.llm.sharing import broadcast_model
from zonalog.llm.words import (
    Words,
    blocks,
    chain,
    distinct,
    find,
    apply_text_udf,
    split_normalized_words,
    concat_ranges,
)
from zonalog.operators.joining import broadcast_if_small, union_by_name
from zonalog.workspace import settled, stage

_HITS_TYPE = "array<struct<item_id long, score double, question_overlap double, answer_overlap double>>"
_HITS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "item_id": pa.int64(),
            "score": pa.float64(),
            "question_overlap": pa.float64(),
            "answer_overlap": pa.float64(),
        }
    )
)
_MAXIMA_AT_ONCE = 2**19
_ID_BYTES = 8
# Upper bounds and scores are summed in different orders, so allow for floating-point rounding error.
_FLOAT_TOLERANCE = 1e-9
# Scripts written without spaces between words. Each of their characters is tokenized as a word.
_UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}]"
)


@dataclass(frozen=True)
class SearchConfig:
    """Parameters for retrieving and verifying benchmark items.

    An item word overlaps if it is part of an n-gram of ``gram_words`` words that also occurs in the text. An item has
    leaked if at least ``min_overlap`` of all its words overlap; if its question or answer alone reaches that fraction
    with at least ``telling_words`` overlapping words; or if the text quotes ``telling_words`` consecutive words of it.
    Such a quote is guaranteed to be retrieved as long as a piece has at most half as many terms as the quote, and no
    more than ``stride``.
    """

    piece_terms: int = 6
    stride: int = 32
    min_score: float = 0.5
    k1: float = 1.2
    b: float = 0.75
    block_pieces: int = 4
    gram_words: int = 4
    min_overlap: float = 0.7
    telling_words: int = 13
    index_bytes: int = 4 * 2**20


class BM25Statistics(NamedTuple):
    """BM25 collection statistics: piece count, bigram count and each indexed term's document frequency (``having``)."""

    pieces: int
    pairs: int
    having: np.ndarray


def _tokenize(texts: pa.Array) -> Words:
    return split_normalized_words(
        pc.replace_substring_regex(texts, _UNSPACED_SCRIPT_PATTERN, r" \0 ")
    )


class ItemIndex:
    """An inverted index of item pieces that stores each term's maximum score per block of pieces.

    When indexing one shard of the items, pass ``global_stats`` so that scores match those of an unsharded index.
    """

    def __init__(
        self,
        items: pa.Table,
        search: SearchConfig,
        global_stats: BM25Statistics | None = None,
    ):
        self.search = search
        self.item_ids = items["item_id"].to_pylist()
        tokenized = [
            _tokenize(items[name].combine_chunks()) for name in ("question", "answer")
        ]
        self.questions, self.answers = (
            np.split(field.hashes(), field.bounds[1:-1]) for field in tokenized
        )
        pieces = [
            (item_idx, piece)
            for item_idx, words in enumerate(
                map(np.concatenate, zip(self.questions, self.answers))
            )
            if len(words) > 1
            for piece in np.array_split(
                _ngram_hashes(words, 2),
                math.ceil((len(words) - 1) / search.piece_terms),
            )
        ]
        self.item_of = [item_idx for item_idx, _ in pieces]
        self.blocks = math.ceil(len(pieces) / search.block_pieces)
        lengths = np.array([len(piece) for _, piece in pieces], np.int64)
        bigrams = np.concatenate(
            [np.zeros(0, np.uint64), *(piece for _, piece in pieces)]
        )
        self.terms, bigram_term_ids = np.unique(bigrams, return_inverse=True)

        n_pieces = max(len(pieces), 1)
        postings, term_freq = np.unique(
            bigram_term_ids * n_pieces + np.repeat(np.arange(len(pieces)), lengths),
            return_counts=True,
        )
        term_ids, piece_ids = np.divmod(postings, n_pieces)
        self.statistics = BM25Statistics(
            len(pieces), len(bigrams), np.bincount(term_ids)
        )
        global_stats = global_stats or self.statistics
        idf = np.log1p(
            (global_stats.pieces - global_stats.having[term_ids] + 0.5)
            / (global_stats.having[term_ids] + 0.5)
        )
        length_norm = search.k1 * (
            1
            - search.b
            + search.b
            * lengths[piece_ids]
            * global_stats.pieces
            / max(global_stats.pairs, 1)
        )
        bm25 = idf * term_freq * (search.k1 + 1) / (term_freq + length_norm)
        scores = bm25 / np.bincount(piece_ids, bm25)[piece_ids]
        self.posting_starts = np.searchsorted(
            term_ids, np.arange(len(self.terms) + 1)
        ).tolist()
        self.posting_pieces = piece_ids.tolist()
        self.posting_scores = scores.tolist()

        block_ids = piece_ids // search.block_pieces
        block_starts = np.flatnonzero(
            np.diff(term_ids * n_pieces + block_ids, prepend=-1)
        )
        self.maximum_starts = np.searchsorted(
            term_ids[block_starts], np.arange(len(self.terms) + 1)
        )
        self.maximum_blocks = block_ids[block_starts]
        self.maxima = (
            np.maximum.reduceat(scores, block_starts) if len(block_starts) else scores
        )

    def live_blocks(
        self, passage_ids: np.ndarray, term: np.ndarray
    ) -> Iterator[tuple[int, int, list[int]]]:
        """Yield (passage, block, passage terms) for each passage and block whose upper bound reaches the threshold.
        The inputs are parallel arrays of sorted, distinct (passage, term) pairs for a batch of queries.
        """
        starts = self.maximum_starts[term]
        lengths = self.maximum_starts[term + 1] - starts
        batch_splits = np.flatnonzero(np.diff(np.cumsum(lengths) // _MAXIMA_AT_ONCE))
        for low, high in pairwise(
            [
                0,
                *np.searchsorted(passage_ids, passage_ids[batch_splits]),
                len(passage_ids),
            ]
        ):
            entries = concat_ranges(starts[low:high], lengths[low:high])
            keys = (
                np.repeat(passage_ids[low:high] * self.blocks, lengths[low:high])
                + self.maximum_blocks[entries]
            )
            keys, inverse = np.unique(keys, return_inverse=True)
            for key in keys[
                np.bincount(inverse, self.maxima[entries])
                >= self.search.min_score - _FLOAT_TOLERANCE
            ]:
                passage_id, block_id = divmod(int(key), self.blocks)
                yield passage_id, block_id, term[
                    slice(*np.searchsorted(passage_ids, [passage_id, passage_id + 1]))
                ].tolist()

    def wand(self, terms: list[int], block_id: int) -> Iterator[tuple[int, float]]:
        """Run WAND over one block and yield (piece, score) for each piece that reaches the threshold."""
        pieces = self.posting_pieces
        scores = self.posting_scores
        threshold = self.search.min_score
        first_piece = block_id * self.search.block_pieces
        cursors = []
        for term in terms:
            pos = bisect_left(
                pieces,
                first_piece,
                self.posting_starts[term],
                self.posting_starts[term + 1],
            )
            end = bisect_left(
                pieces,
                first_piece + self.search.block_pieces,
                pos,
                self.posting_starts[term + 1],
            )
            if pos < end:
                cursors.append((pieces[pos], pos, end, max(scores[pos:end])))
        while cursors:
            cursors.sort()
            upper_bound = 0.0
            for pivot, _, _, max_score in cursors:
                upper_bound += max_score
                if upper_bound >= threshold - _FLOAT_TOLERANCE:
                    break
            else:
                return
            # No piece before the pivot can reach the threshold. Score the pivot once no cursor is behind it.
            if cursors[0][0] == pivot:
                score = sum(
                    scores[pos] for piece, pos, _, _ in cursors if piece == pivot
                )
                if score >= threshold:
                    yield pivot, score
                pivot += 1
            advanced = (
                (bisect_left(pieces, pivot, pos, end), end, max_score)
                for _, pos, end, max_score in cursors
            )
            cursors = [
                (pieces[pos], pos, end, max_score)
                for pos, end, max_score in advanced
                if pos < end
            ]

    def retrieve(
        self, word_hashes: np.ndarray, bounds: np.ndarray
    ) -> dict[int, dict[int, float]]:
        """Query the index with every passage in a batch of hashed texts. Return {text: {item: best score}}."""
        stride = self.search.stride
        # Passage n of a text spans strides n - 1 and n.
        passage_offsets = np.append(0, np.cumsum(-(-np.diff(bounds) // stride)))
        term_ids = find(self.terms, _ngram_hashes(word_hashes, 2))
        positions = np.flatnonzero(term_ids >= 0)
        positions = positions[find(bounds, positions + 1) < 0]
        text_ids = np.searchsorted(bounds, positions, "right") - 1
        passage_ids = (
            passage_offsets[text_ids] + (positions - bounds[text_ids]) // stride
        )
        keys = passage_ids * len(self.terms) + term_ids[positions]
        keys = distinct(
            np.append(
                keys,
                keys[passage_ids + 1 < passage_offsets[text_ids + 1]] + len(self.terms),
            )
        )

        scores_by_text = defaultdict(dict)
        for passage_id, block_id, query_terms in self.live_blocks(
            *np.divmod(keys, max(len(self.terms), 1))
        ):
            for piece, score in self.wand(query_terms, block_id):
                best_scores = scores_by_text[
                    int(np.searchsorted(passage_offsets, passage_id, "right")) - 1
                ]
                best_scores[self.item_of[piece]] = max(
                    score, best_scores.get(self.item_of[piece], 0.0)
                )
        return scores_by_text

    def verify(
        self, item: int, text_words: np.ndarray
    ) -> dict[str, float | None] | None:
        """Return the overlap of an item's question and answer with a text, or None if the item has not leaked."""
        item_words = np.append(self.questions[item], self.answers[item])
        ngram_size = min(self.search.gram_words, len(item_words))
        ngram_matches = np.isin(
            _ngram_hashes(item_words, ngram_size), _ngram_hashes(text_words, ngram_size)
        )
        covered = np.convolve(ngram_matches, np.ones(ngram_size)) > 0
        question_mask, answer_mask = np.split(covered, [len(self.questions[item])])
        eligible_masks = [
            mask
            for mask in (question_mask, answer_mask)
            if mask.sum() >= self.search.telling_words
        ]
        quoted = np.isin(
            _ngram_hashes(item_words, self.search.telling_words),
            _ngram_hashes(text_words, self.search.telling_words),
        )
        if not quoted.any() and not any(
            mask.mean() >= self.search.min_overlap
            for mask in (covered, *eligible_masks)
        ):
            return None
        return {
            "question_overlap": _coverage_fraction(question_mask),
            "answer_overlap": _coverage_fraction(answer_mask),
        }

    def hits(self, texts: pa.Array) -> pa.Array:
        words = _tokenize(texts)
        return self.hits_among(words.hashes(), words.bounds)

    def hits_among(self, hashes: np.ndarray, bounds: np.ndarray) -> pa.Array:
        candidates = self.retrieve(hashes, bounds)
        hits = [[] for _ in bounds[1:]]
        for text_idx, (start, stop) in enumerate(pairwise(bounds)):
            for item, score in candidates.get(text_idx, {}).items():
                if overlap := self.verify(item, hashes[start:stop]):
                    hits[text_idx].append(
                        {
                            "item_id": self.item_ids[item],
                            "score": min(score, 1.0),
                            **overlap,
                        }
                    )
        return pa.array(hits, _HITS_ARROW_TYPE)


def _ngram_hashes(word_hashes: np.ndarray, size: int) -> np.ndarray:
    count = max(len(word_hashes) - size + 1, 0)
    ngrams = word_hashes[:count]
    for offset in range(1, size):
        ngrams = chain(ngrams, word_hashes[offset : offset + count])
    return ngrams


def _coverage_fraction(covered: np.ndarray) -> float | None:
    return float(covered.mean()) if len(covered) else None


def items_from_text(benchmark_df: DataFrame) -> DataFrame:
    """Split (item_id, text) into question and answer. The answer is the last sentence, unless it is the only one."""
    text = coalesce("text", lit(""))
    question = regexp_extract(text, r"(?s)^(.*(?:[.?!](?=\s)|[。？！]))\s*\S", 1)
    split_pos = when(question == "", length(text)).otherwise(length(question))
    return benchmark_df.select(
        "item_id",
        left(text, split_pos).alias("question"),
        substr(text, split_pos + 1).alias("answer"),
    )


def _hash_words(texts: pa.Array) -> pa.Array:
    words = _tokenize(texts)
    return pa.array(
        [hashes.tobytes() for hashes in np.split(words.hashes(), words.bounds[1:-1])],
        pa.binary(),
    )


def _search_hashed(texts: DataFrame, index: ItemIndex) -> DataFrame:
    """Search (fingerprint, words) rows against one index, materialize the hits, then destroy the index broadcast."""
    broadcast_index = broadcast_model(texts.sparkSession, index)

    def search_block(block: pa.Array) -> pa.Array:
        word_hashes = [np.frombuffer(text.as_buffer(), np.uint64) for text in block]
        return broadcast_index.value.hits_among(
            np.concatenate(word_hashes), np.cumsum([0, *map(len, word_hashes)])
        )

    def search_batch(hashed_texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(list(map(search_block, blocks(hashed_texts))))

    hits_df = stage(
        texts.select(
            "fingerprint",
            explode(arrow_udf(search_batch, _HITS_TYPE)("words")).alias("hit"),
        )
    )
    broadcast_index.destroy()
    return hits_df


@settled
def _leaks_by_shard(
    documents: DataFrame, items: DataFrame, shards: int, search: SearchConfig
) -> DataFrame:
    """Return (fingerprint, leaks) for contaminated texts, searching the corpus with one index shard at a time."""

    def compute_shard_stats(shard: pa.Table) -> pa.Table:
        index = ItemIndex(shard, search)
        stats = index.statistics._asdict() | {
            "shard": shard["shard"][0].as_py(),
            "term": index.terms.view(np.int64),
        }
        return pa.table({name: [value] for name, value in stats.items()})

    items = stage(
        items.withColumn(
            "shard", pmod(xxhash64(*items.columns), lit(shards))
        ).repartition("shard")
    )
    stats_df = stage(
        items.groupBy("shard").applyInArrow(
            compute_shard_stats,
            "pieces long, pairs long, having array<long>, shard long, term array<long>",
        )
    )
    n_pieces, n_bigrams = stats_df.agg(F.sum("pieces"), F.sum("pairs")).first()
    terms_df = stats_df.select(
        "shard", posexplode(arrays_zip("term", "having")).alias("place", "entry")
    )
    doc_freq = F.sum("entry.having").over(Window.partitionBy("entry.term"))
    terms_df = stage(terms_df.select("shard", "place", doc_freq.alias("having")))

    word_hashes = apply_text_udf(_hash_words, "binary")
    hashed_df = stage(
        documents.select(
            _fingerprint().alias("fingerprint"), word_hashes.alias("words")
        )
    )
    hit_dfs = []
    for (shard,) in stats_df.select("shard").collect():
        shard_items, shard_terms = (
            df.filter(col("shard") == shard).toArrow() for df in (items, terms_df)
        )
        global_stats = BM25Statistics(
            n_pieces, n_bigrams, shard_terms.sort_by("place")["having"].to_numpy()
        )
        hit_dfs.append(
            _search_hashed(hashed_df, ItemIndex(shard_items, search, global_stats))
        )
    return (
        union_by_name(*hit_dfs)
        .distinct()
        .groupBy("fingerprint")
        .agg(collect_list("hit").alias("leaks"))
    )


def _fingerprint() -> Column:
    return unhex(sha2(text_or_empty(), 256))


def find_leaks(
    documents: DataFrame, items: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Add ``leaks``: the benchmark items (item_id, question, answer) found in each text, sorted by item id.

    Each leak has its best retrieval ``score``, ``question_overlap`` and ``answer_overlap``; an overlap is null if that
    field has no words. Matching ignores case and punctuation, and ``min_score`` is inclusive.

    The total size of the items is computed first. If it fits in ``index_bytes``, a single index is built and the
    corpus is scanned once without a shuffle. Otherwise the items are hash-partitioned into shards of about that size,
    which are broadcast one at a time, and the corpus is tokenized once and searched with each shard. All shards use
    global BM25 statistics, so the result is the same.

    ``leaks`` is empty if the text is null or empty, or if there are no items. Items with fewer than two words never
    match, items are deduplicated, and a null item id is reported as null. An existing ``leaks`` column is replaced.
    """
    text_cols = [
        make_valid_utf8(coalesce(name, lit(""))).alias(name)
        for name in ("question", "answer")
    ]
    items = items.select(col("item_id").cast("long"), *text_cols).distinct()
    item_bytes = octet_length("question") + octet_length("answer") + _ID_BYTES
    n_shards = math.ceil(
        items.agg(zero_if_null(F.sum(item_bytes))).first()[0] / search.index_bytes
    )
    empty_hits = array().cast(_HITS_TYPE)
    if n_shards == 0:
        return documents.withColumn("leaks", empty_hits)
    if n_shards == 1:
        sorted_items = items.toArrow().sort_by(
            [(name, "ascending") for name in items.columns]
        )
        index = broadcast_model(items.sparkSession, ItemIndex(sorted_items, search))
        return documents.withColumn(
            "leaks",
            sort_array(
                apply_text_udf(lambda texts: index.value.hits(texts), _HITS_TYPE)
            ),
        )
    join_key = temp_column_name("fingerprint")
    leaks_col = temp_column_name("leaks")
    leaks_df = broadcast_if_small(
        _leaks_by_shard(documents, items, n_shards, search).toDF(join_key, leaks_col)
    )
    joined_df = documents.join(leaks_df, _fingerprint() == col(join_key), "left")
    return joined_df.withColumn(
        "leaks", sort_array(coalesce(leaks_col, empty_hits))
    ).drop(join_key, leaks_col)


def drop_contaminated(
    documents: DataFrame, items: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Drop rows that contain leaked benchmark items, preserving all input columns."""
    row_col = temp_column_name("row")
    packed_df = documents.select(struct("*").alias(row_col), "text")
    return (
        find_leaks(packed_df, items, search)
        .filter(F.size("leaks") == 0)
        .select(f"{row_col}.*")
    )
