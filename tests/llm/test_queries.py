"""Check queries with no SQL equivalent against brute-force implementations, using the stored tables."""

import re
from collections import Counter

import pytest

from tests.llm.corpus import get_data_dir, create_df, load_documents, split_words
from tests.llm.test_line_dedup import brute_force_line_dedup
from tests.llm.test_mixing import exact_targets
from zonalog.llm import queries
from zonalog.llm.license_templates import standard_templates


def normalize_words(text):
    return [
        word
        for word in (re.sub(r"[\W_]", "", word.lower()) for word in split_words(text))
        if word
    ]


def runs(words, size):
    return set(zip(*(words[offset:] for offset in range(size))))


def test_lines_are_deduplicated(spark):
    result_rows = queries.deduplicated_lines(spark, get_data_dir("sf0.001")).collect()
    expected = brute_force_line_dedup(load_documents(spark, "sf0.001"), 8)
    assert {
        row.doc_id: (row.text, row.n_removed_lines) for row in result_rows
    } == expected


def test_contamination_flags_all_13gram_overlaps_and_requires_4gram_overlap(spark):
    benchmark_items = [
        normalize_words(row.text)
        for row in spark.read.parquet(f"{get_data_dir()}/benchmark.parquet").collect()
    ]
    words_by_doc = {
        doc_id: normalize_words(text) for doc_id, text in load_documents(spark)
    }

    def find_overlapping_docs(ngram_size):
        benchmark_ngrams = set().union(
            *(runs(item, ngram_size) for item in benchmark_items)
        )
        return {
            doc_id
            for doc_id, words in words_by_doc.items()
            if runs(words, ngram_size) & benchmark_ngrams
        }

    result_rows = queries.benchmark_leaks(spark, get_data_dir()).collect()
    assert len(result_rows) == len(words_by_doc)
    assert (
        set()
        < find_overlapping_docs(13)
        <= {row.doc_id for row in result_rows if row.contaminated}
        <= find_overlapping_docs(4)
    )


def test_licenses_match_brute_force_window_search(spark):
    templates = [
        (
            template.license,
            runs(normalize_words(template.text), 2),
            set().union(
                *(runs(normalize_words(phrase), 2) for phrase in template.telling)
            ),
        )
        for template in standard_templates()
    ]

    def find_best_license(words):
        matches, bigrams = [], list(zip(words, words[1:]))
        doc_bigrams = set(bigrams)
        for name, template_bigrams, required_bigrams in templates:
            # Prune the search: a window of only the shared bigrams bounds the score, and an unshared endpoint never improves it.
            if 3 * len(template_bigrams & doc_bigrams) >= 2 * len(template_bigrams):
                endpoints = [
                    i for i, bigram in enumerate(bigrams) if bigram in template_bigrams
                ]
                for window in (
                    set(bigrams[first : last + 1])
                    for first in endpoints
                    for last in endpoints
                ):
                    dice = (
                        2
                        * len(window & template_bigrams)
                        / (len(window) + len(template_bigrams))
                    )
                    if dice >= 0.8 and required_bigrams <= window:
                        matches.append(
                            (-(dice**2) * len(window & template_bigrams), name)
                        )
        return min(matches)[1] if matches else None

    expected = {
        doc_id: find_best_license(normalize_words(text))
        for doc_id, text in load_documents(spark)
    }
    assert (
        dict(
            queries.document_licenses(spark, get_data_dir())
            .select("doc_id", "license")
            .collect()
        )
        == expected
    )
    assert len(set(expected.values())) > 3


def test_each_source_is_sampled_to_its_target_size(spark):
    result_rows = queries.source_mix(spark, get_data_dir()).collect()
    source_sizes = Counter()
    sampled_sizes = Counter()
    assert {row.doc_id: row.size for row in result_rows} == {
        n: len(split_words(text)) for n, text in load_documents(spark)
    }
    for row in result_rows:
        source_sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    assert sampled_sizes == pytest.approx(
        {
            source: float(target)
            for source, target in exact_targets(source_sizes).items()
        },
        rel=0.01,
    )
    assert all(row.taken <= 3 * row.size for row in result_rows)


@pytest.mark.parametrize(
    "query", [queries.deduplicated_lines, queries.source_mix, queries.near_duplicates]
)
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    create_df(spark, [], "doc_id long, text string, source string").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert query(spark, str(tmp_path)).collect() == []
