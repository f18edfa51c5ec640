import random
import re
import string
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import create_df
from zonalog.llm import source_divergence
from zonalog.llm.source_divergence import SCALE, audit_sources, probability, term_counts
from zonalog.operators.joining import BROADCAST_LIMIT_SETTING

SCHEMA = "lang string, source string, text string"
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def extract_terms(text):
    return re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def brute_force_divergence(rows, min_documents=3, smoothing=1, top_terms=200):
    """Compute the expected audit by tokenizing every row, duplicates included, and building dense per-source distributions."""
    docs_by_lang = defaultdict(list)
    for lang, source, text in rows:
        docs_by_lang[lang or ""].append((source or "", extract_terms(text)))
    results = []
    for lang, documents in docs_by_lang.items():
        doc_frequency = Counter(term for _, terms in documents for term in set(terms))
        vocabulary = [
            term for term, count in doc_frequency.items() if count >= min_documents
        ]
        counts_by_source = defaultdict(Counter)
        for source, terms in documents:
            counts_by_source[source].update(terms)

        def to_probabilities(counts):
            total = sum(counts[term] + smoothing for term in vocabulary)
            return {
                term: 1 + SCALE * (counts[term] + smoothing) // total
                for term in vocabulary
            }

        overall_probs, probs_by_source = to_probabilities(
            sum(counts_by_source.values(), Counter())
        ), {s: to_probabilities(counts) for s, counts in counts_by_source.items()}
        for source, p in probs_by_source.items():
            pair_divergences = {
                s: sum((p[t] - q[t]) ** 2 // q[t] for t in vocabulary)
                for s, q in probs_by_source.items()
                if s != source
            }
            terms = {
                t: (p[t] - q) ** 2 // q
                for t, q in overall_probs.items()
                if counts_by_source[source][t] and p[t] > q
            }
            for part, scores, limit in (
                ("pair", pair_divergences, None),
                ("term", terms, top_terms),
            ):
                ranked = sorted(
                    scores, key=lambda item: (-scores[item], item.encode())
                )[:limit]
                results += [
                    (lang, source, part, item, scores[item], rank)
                    for rank, item in enumerate(ranked, 1)
                ]
    return sorted(results)


def make_corpus():
    """Build a synthetic corpus with skewed word frequencies, duplicates within and across sources and languages, and edge cases."""
    rng = random.Random(4)
    vocabulary = [
        "Éa",
        "éa",
        "ÉA",
        "😀",
        "￮",
        "a b",
        *(a + b for a in "abcDEF" for b in "ghijKLm"),
    ]
    weights = [1 / rank for rank in range(1, len(vocabulary) + 1)]
    word_lists = [
        rng.choices(vocabulary, weights, k=rng.randint(0, 9)) for _ in range(90)
    ]
    texts = [
        "".join(word + rng.choice(" \n7_@[`{\0\x7f") for word in words)
        for words in word_lists
    ]
    rows = [
        tuple(map(rng.choice, (["en", "fr", None, ""], [*"abcde", None], texts)))
        for _ in range(250)
    ]
    rows += [("en", "a", "flood of copies")] * 120 + [("en", "b", "flood of copies")]
    rows += [
        ("en", "silent", None),
        ("en", "digits", "123"),
        ("en", "c", "long " * 300_000),
        ("en", "d", "long"),
    ] * 2
    return rows + [
        ("no terms", "a", "once"),
        ("no terms", "b", ""),
        *[("alone", "a", "thrice said")] * 3,
    ]


@pytest.mark.parametrize(
    "options", [{}, {"min_documents": 1, "smoothing": 2, "top_terms": 3}], ids=str
)
def test_audit_matches_brute_force(spark, settings, options):
    if options:
        settings(
            {
                BROADCAST_LIMIT_SETTING: "-1",
                "spark.sql.autoBroadcastJoinThreshold": "-1",
            }
        )
    conflicting_df = create_df(spark, make_corpus(), SCHEMA).withColumns(
        dict.fromkeys(["count", "term", "rank", "p"], lit("x"))
    )
    assert sorted(
        map(tuple, audit_sources(conflicting_df, **options).collect())
    ) == brute_force_divergence(make_corpus(), **options)


def test_duplicates_are_tokenized_once_but_fully_counted(spark):
    docs_df = create_df(
        spark,
        [("en", "a", "b a B")] * 500 + [("en", "c", "b a B"), ("fr", "a", "b a B")],
        SCHEMA,
    )
    deduplicated_rows = source_divergence._deduplicate_texts(docs_df).collect()
    assert sorted((row.lang, sorted(row.holders)) for row in deduplicated_rows) == [
        ("en", [("a", 500), ("c", 1)]),
        ("fr", [("a", 1)]),
    ]
    assert sorted(
        term_counts(docs_df)
        .select("source", "term", "count", "documents", "lang_count")
        .collect()
    ) == [
        ("a", "a", 500, 500, 501),
        ("a", "b", 1000, 500, 1002),
        ("c", "a", 1, 1, 501),
        ("c", "b", 2, 1, 1002),
    ]


def test_text_shared_by_many_sources_is_counted_in_bounded_batches(monkeypatch):
    monkeypatch.setattr(source_divergence, "_COUNTS_AT_ONCE", 100)
    source_counts = [{"source": str(i), "copies": i} for i in range(1, 41)]
    input_batch = pa.record_batch(
        {
            "lang": ["en"],
            "text": [" ".join(string.ascii_letters)],
            "holders": [source_counts],
        }
    )
    batch_counts = [
        batch["count"].flatten().to_pylist()
        for batch in source_divergence._count_weighted_terms(input_batch, 3)
    ]
    assert max(map(len, batch_counts)) <= 140 and sum(
        map(sum, batch_counts)
    ) == 52 * sum(range(41))


def test_probabilities_are_exact_for_large_counts(spark):
    cases = [
        (count, total)
        for total in (10**13 + 7, 2**62)
        for count in (1, 2**63 // SCALE, total // 3, total - 1, total)
    ]
    result_df = create_df(spark, cases, "count long, mass long").select(
        probability(col("count"), col("mass"))
    )
    assert [row[0] for row in result_df.collect()] == [
        1 + SCALE * count // total for count, total in cases
    ]


def test_empty_input_returns_no_rows(spark):
    audit_df = audit_sources(create_df(spark, [], SCHEMA))
    assert audit_df.collect() == [] and audit_df.dtypes[-2:] == [
        ("value", "bigint"),
        ("rank", "int"),
    ]
