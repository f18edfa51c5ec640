import math
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, create_df, random_prose, has_shuffle
from zonalog.llm import decontamination
from zonalog.llm.decontamination import (
    ItemIndex,
    SearchConfig,
    drop_contaminated,
    find_leaks,
    items_from_text,
)
from zonalog.llm.words import split_normalized_words

ITEM_SCHEMA = "item_id long, question string, answer string"


def exhaustive_retrieval(items, texts, config):
    """Score every passage against every item chunk with BM25 and return the best qualifying score per (text, item)."""
    items, texts = (
        [[f"{left} {right}" for left, right in pairwise(words)] for words in group]
        for group in (items, texts)
    )
    chunks = [
        (item_idx, list(chunk))
        for item_idx, item in enumerate(items)
        if item
        for chunk in np.array_split(item, math.ceil(len(item) / config.piece_terms))
    ]
    doc_freq = Counter(term for _, chunk in chunks for term in set(chunk))
    mean_length = np.mean([len(chunk) for _, chunk in chunks])
    best_scores = {}
    for item_idx, chunk in chunks:
        length_norm = config.k1 * (1 - config.b + config.b * len(chunk) / mean_length)
        bm25 = {
            term: math.log1p(
                (len(chunks) - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5)
            )
            * tf
            / (tf + length_norm)
            for term, tf in Counter(chunk).items()
        }
        for text_idx, terms in enumerate(texts):
            for start in range(0, len(terms), config.stride):
                passage = set(
                    terms[max(start - config.stride, 0) : start + config.stride]
                )
                score = sum(
                    value for term, value in bm25.items() if term in passage
                ) / sum(bm25.values())
                if score >= config.min_score:
                    best_scores[text_idx, item_idx] = max(
                        score, best_scores.get((text_idx, item_idx), 0)
                    )
    return best_scores


@pytest.mark.parametrize("block_pieces", [1, 4, 64])
def test_wand_retrieval_matches_exhaustive_scoring(block_pieces, monkeypatch):
    monkeypatch.setattr(decontamination, "_MAXIMA_AT_ONCE", 500)
    rng = random.Random(block_pieces)
    vocabulary = [f"w{n}" for n in range(9)]
    weights = [1 / (n + 3) for n in range(9)]
    items, texts = (
        [rng.choices(vocabulary, weights, k=rng.randint(low, high)) for _ in range(40)]
        for low, high in ((1, 25), (0, 70))
    )
    config = SearchConfig(stride=10, min_score=0.6123, block_pieces=block_pieces)
    table = pa.table(
        {
            "item_id": range(40),
            "question": [" ".join(item) for item in items],
            "answer": [""] * 40,
        }
    )
    index = ItemIndex(table, config)
    words = split_normalized_words(pa.array([" ".join(text) for text in texts]))
    retrieved = index.retrieve(words.hashes(), words.bounds)
    actual = {
        (text, item): score
        for text, scores in retrieved.items()
        for item, score in scores.items()
    }
    assert len(actual) > 50 and actual == pytest.approx(
        exhaustive_retrieval(items, texts, config)
    )


@pytest.mark.parametrize("index_bytes", [2**20, 1500])
def test_detects_quotes_at_any_position_and_ignores_reordered_words(spark, index_bytes):
    rng = random.Random(7)
    items = [(n, random_prose(rng, 4), random_prose(rng, 1)) for n in range(20)]
    quotes = [f"{question} {answer}" for _, question, answer in items]
    edited = quotes[2].split()
    edited[9] = "changed"
    rows = [
        (1, f"{random_prose(rng, 9000)} {quotes[0]}"),
        (
            2,
            f"{quotes[1].upper().replace('.', ' ?')}\n{random_prose(rng, 5)} {quotes[5]}",
        ),
        (3, " ".join(edited)),
        (4, f"{random_prose(rng, 3)} {items[3][1]} {random_prose(rng, 3)}"),
        (5, " ".join(rng.sample(quotes[4].split(), len(quotes[4].split())))),
        (6, random_prose(rng, 200)),
        *EDGE_CASE_ROWS,
    ]
    items_df = create_df(
        spark, [*items, items[0], (30, None, None), (31, "?!", "")], ITEM_SCHEMA
    )
    result_df = find_leaks(
        create_df(spark, rows), items_df, SearchConfig(index_bytes=index_bytes)
    )
    assert not has_shuffle(result_df)
    leaks = {row.doc_id: row.leaks for row in result_df.collect() if row.leaks}
    assert {
        doc_id: [leak.item_id for leak in doc_leaks]
        for doc_id, doc_leaks in leaks.items()
    } == {1: [0], 2: [1, 5], 3: [2], 4: [3]}
    assert (
        leaks[4][0].question_overlap,
        leaks[4][0].answer_overlap,
        leaks[1][0].answer_overlap,
    ) == (1, 0, 1)


def test_scores_are_independent_of_index_sharding(spark):
    rng = random.Random(9)
    vocabulary = [f"w{n}" for n in range(12)]
    weights = [1 / (n + 1) for n in range(12)]
    items = [rng.choices(vocabulary, weights, k=7) for _ in range(60)]
    documents_df = create_df(
        spark,
        [(n, " ".join(item[n % 3 : n % 3 + 5])) for n, item in enumerate(items * 2)],
    )
    items_df = create_df(
        spark,
        [(n, " ".join(item[:4]), " ".join(item[4:])) for n, item in enumerate(items)],
        ITEM_SCHEMA,
    )
    unsharded, sharded = (
        {
            (row.doc_id, leak.item_id): leak.score
            for row in find_leaks(documents_df, items_df, config).collect()
            for leak in row.leaks
        }
        for config in (SearchConfig(), SearchConfig(index_bytes=500))
    )
    assert len(set(unsharded.values())) > 40 and sharded == pytest.approx(
        unsharded, abs=1e-12
    )


def test_overlaps_match_brute_force():
    def ngrams(words, size):
        return [tuple(words[i : i + size]) for i in range(len(words) - size + 1)]

    rng, outcome_counts = random.Random(10), Counter()
    for _ in range(300):
        item = [f"w{rng.randrange(50)}" for _ in range(rng.randint(8, 40))]
        split_idx, text = rng.randint(1, len(item) - 1), [
            word if rng.random() > 0.12 else "other" for word in item
        ]
        covered = {
            i + n
            for i, ngram in enumerate(ngrams(item, 4))
            if ngram in ngrams(text, 4)
            for n in range(4)
        }
        overlaps = [
            (len(covered & set(part)), len(part))
            for part in (range(split_idx), range(split_idx, len(item)))
        ]
        is_leak = (
            bool(set(ngrams(item, 13)) & set(ngrams(text, 13)))
            or len(covered) / len(item) >= 0.7
            or any(hits >= 13 and hits / size >= 0.7 for hits, size in overlaps)
        )
        table = pa.table(
            {
                "item_id": [1],
                "question": [" ".join(item[:split_idx])],
                "answer": [" ".join(item[split_idx:])],
            }
        )
        actual = ItemIndex(table, SearchConfig()).verify(
            0, split_normalized_words(pa.array([" ".join(text)])).hashes()
        )
        assert (actual and list(actual.values())) == (
            [hits / size for hits, size in overlaps] if is_leak else None
        )
        outcome_counts[is_leak] += 1
    assert min(outcome_counts.values()) > 50


def test_detects_leaks_in_cjk_text_without_spaces(spark):
    # The question and documents are synthetic test data.
    item = "一个水池有两根进水管，同时打开需要几小时注满？答案是三小时。"
    documents_df = create_df(
        spark,
        [
            (1, f"今天的练习如下：{item}明天见。"),
            (2, "水池旁边有两根管子，注满需要很长时间。"),
        ],
    )
    leaks_df = find_leaks(
        documents_df,
        items_from_text(create_df(spark, [(7, item)], "item_id long, text string")),
    )
    assert [row.leaks for row in leaks_df.orderBy("doc_id").collect()] == [
        [(7, pytest.approx(1), 1, 1)],
        [],
    ]


def test_detects_all_13_gram_quotes_and_no_12_gram_quotes():
    rng = random.Random(8)
    item = random_prose(rng, 8).split()
    index = ItemIndex(
        pa.table(
            {
                "item_id": [1],
                "question": [" ".join(item[:-9])],
                "answer": [" ".join(item[-9:])],
            }
        ),
        SearchConfig(),
    )
    for size, expected in ((13, True), (12, False)):
        quotes = (
            " ".join(item[start : start + size])
            for start in range(len(item) - size + 1)
        )
        texts = [
            f"{random_prose(rng, i % 9)} {quote} {random_prose(rng, 2)}"
            for i, quote in enumerate(quotes)
        ]
        assert {bool(hits) for hits in index.hits(pa.array(texts)).to_pylist()} == {
            expected
        }


def test_items_from_text_splits_before_last_sentence(spark):
    rows = [(1, "What is it? Think.\nIt is four."), (2, "Just one."), (3, None)]
    actual = items_from_text(
        create_df(spark, rows, "item_id long, text string")
    ).collect()
    assert list(map(tuple, actual)) == [
        (1, "What is it? Think.", "\nIt is four."),
        (2, "Just one.", ""),
        (3, "", ""),
    ]


def test_handles_empty_inputs_and_column_name_collisions(spark):
    documents_df = create_df(
        spark,
        [(1, "two plus two is four", "mine"), (2, None, "mine")],
        "doc_id long, text string, leaks string",
    )
    items_df = create_df(spark, [(None, "Two plus two?", "Is four.")], ITEM_SCHEMA)
    assert list(map(tuple, drop_contaminated(documents_df, items_df).collect())) == [
        (2, None, "mine")
    ]
    assert (
        drop_contaminated(documents_df, create_df(spark, [], ITEM_SCHEMA)).count() == 2
    )
    assert (
        drop_contaminated(
            documents_df, create_df(spark, [(1, "", None), (2, "!", "")], ITEM_SCHEMA)
        ).count()
        == 2
    )
    assert find_leaks(create_df(spark, []), items_df).collect() == []
