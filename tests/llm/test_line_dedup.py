import random

import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_df,
    uses_python_udf,
    load_documents,
    split_words,
)
from zonalog.llm.line_dedup import remove_repeated_runs, build_suffix_array
from zonalog.operators.joining import BROADCAST_LIMIT_SETTING, HOT_KEY_SETTING


def brute_force_line_dedup(rows, min_words):
    """Deduplicate lines by checking every run of consecutive non-blank lines, in document ID order."""
    seen, cleaned = set(), {}
    for doc_id, text in sorted(rows):
        lines = text.split("\n")
        line_indices = [i for i, line in enumerate(lines) if split_words(line)]
        duplicate_indices = set()
        for start in range(len(line_indices)):
            run_hash, n_words = 0, 0
            for stop in range(start, len(line_indices)):
                run_hash = hash((run_hash, lines[line_indices[stop]]))
                n_words = n_words + len(split_words(lines[line_indices[stop]]))
                if run_hash in seen and n_words >= min_words:
                    duplicate_indices.update(line_indices[start : stop + 1])
                seen.add(run_hash)
        cleaned[doc_id] = "\n".join(
            line for i, line in enumerate(lines) if i not in duplicate_indices
        ), len(duplicate_indices)
    return cleaned


def make_repetitive_rows(seed):
    rng = random.Random(seed)
    lines = ["a", "b", " c", "d d", "e e e ", "", " \t", "f f f f f f f f f"]
    rows = [
        (n, "\n".join(rng.choices([*lines, f"only {n}"], k=rng.randrange(30))))
        for n in range(60)
    ]
    return [
        *rows,
        (60, "\n".join(["again"] * 300)),
        (61, rows[7][1]),
        (-1, "a\nb\na\nb\na\nb\na\nb\na\nb\na"),
    ]


@pytest.mark.parametrize("min_words", [1, 3, 8])
def test_matches_brute_force(spark, min_words):
    rows = make_repetitive_rows(min_words)
    if min_words == 8:
        rows += [(100 + doc_id, text) for doc_id, text in load_documents(spark)]
    result_df = remove_repeated_runs(create_df(spark, rows), min_words)
    assert not uses_python_udf(result_df)
    actual = {
        row.doc_id: (row.clean_text, row.n_removed_lines) for row in result_df.collect()
    }
    assert actual == brute_force_line_dedup(rows, min_words)


def test_handles_hot_key_line_and_very_long_document(spark, settings):
    settings({HOT_KEY_SETTING: "100", BROADCAST_LIMIT_SETTING: "-1"})
    footer = "a footer"
    rows = [(n, f"own {n}\n{footer}") for n in range(1500)]
    rows.append((-1, "\n".join(f"line {n % 20_000}" for n in range(30_000))))
    cleaned = {
        row.doc_id: row.clean_text
        for row in remove_repeated_runs(create_df(spark, rows), 2).collect()
    }
    assert (
        cleaned.pop(-1) == "\n".join(f"line {n}" for n in range(20_000))
        and cleaned.pop(0) == rows[0][1]
    )
    assert cleaned == {n: f"own {n}" for n in range(1, 1500)}


def test_suffix_array_is_sorted_lexicographically(spark):
    rng = random.Random(3)
    texts = [rng.choices(range(3), k=rng.randint(1, 20)) for _ in range(20)]
    lines = [
        (doc_id, pos, line, 1)
        for doc_id, text in enumerate(texts)
        for pos, line in enumerate(text)
    ]
    _, suffix_array_df = build_suffix_array(
        create_df(spark, lines, "doc long, at int, line long, words int"), 8
    )
    expected = sorted(
        {tuple(text[pos : pos + 8]) for text in texts for pos in range(len(text))}
    )
    assert [
        tuple(row.head) for row in suffix_array_df.orderBy("rank").collect()
    ] == expected


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    passage = "one two\nthree four"
    rows = [
        *EDGE_CASE_ROWS,
        (None, f"{passage}\nlast"),
        (5, passage),
        (5, passage),
        (6, f"x\n{passage}\ny\n{passage}"),
    ]
    df = create_df(
        spark,
        [(*row, "mine", "old") for row in rows],
        "doc_id long, text string, at string, n_lines string",
    )
    actual = remove_repeated_runs(df, 4).collect()
    changed = {
        (row.doc_id, row.clean_text, row.n_removed_runs)
        for row in actual
        if row.clean_text != (row.text or "")
    }
    assert changed == {(None, "last", 1), (6, "x\ny", 2)}
    assert len(actual) == len(rows) and all(
        row.at == "mine" and row.n_lines >= 0 for row in actual
    )
