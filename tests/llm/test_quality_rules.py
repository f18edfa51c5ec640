import random
import re
from collections import Counter

from pyspark.sql.functions import avg, col

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    get_data_dir,
    create_df,
    random_prose,
    uses_python_udf,
    has_shuffle,
    load_documents,
    split_words,
)
from zonalog.llm import queries
from zonalog.llm.quality_rules import apply_quality_rules, line_failure_reason

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_metrics(text):
    words = split_words(text)
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_metrics_match_brute_force(spark):
    rng = random.Random(1)
    repetitive_rows = [
        (n, "".join(rng.choices(["a", "b ", "c ", "\n", "# ", "\r"], k=n)))
        for n in range(80)
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *repetitive_rows,
        (99, random_prose(rng, 6000)),
        (100, "x" * 200_000),
        *load_documents(spark, "sf0.001"),
    ]
    for row in apply_quality_rules(create_df(spark, rows)).collect():
        assert tuple(row[name] for name in METRIC_COLUMNS) == reference_metrics(
            row.text
        )
        assert not (row.base_failed and row.kept)


def test_each_line_gets_expected_failure_reason(spark):
    expected_reasons = {
        "Home | News | Sport | About": "navigation",
        "Back to top": "navigation",
        "© 2020 Example. All Rights Reserved.": "boilerplate",
        "a heading without an end": "punctuation",
        "BUY!! NOW!! CHEAP!!": "punctuation",
        "It### is$$$ fine.": "punctuation",
        "A sentence. And a stray word": None,
        '"Does this end well?"': None,
        "这是一个句子。": None,
        "  ": None,
    }
    result_df = create_df(
        spark, [(line,) for line in expected_reasons], "line string"
    ).select("line", line_failure_reason(col("line")))
    assert dict(result_df.collect()) == expected_reasons


def test_removes_failing_lines_and_rejects_documents_over_loss_threshold(spark):
    valid_line = random_prose(random.Random(2), 30)[:699] + "."
    rows = [
        (1, f"Home | News | Sport\n{valid_line}\n\nRead more"),
        (2, f"{valid_line}\n{'x' * 300}"),
        (3, f"{valid_line}\n{'x' * 301}"),
    ]
    rows_by_id = {
        row.doc_id: row for row in apply_quality_rules(create_df(spark, rows)).collect()
    }
    assert (
        rows_by_id[1].clean_text == f"{valid_line}\n"
        and rows_by_id[1].n_navigation_lines == 2
    )
    assert [rows_by_id[n].kept for n in (1, 2, 3)] == [True, True, False]


def test_kept_flag_and_clean_text_match_brute_force(spark):
    rng = random.Random(3)
    invalid_lines = [
        "Home | News | Sport",
        "Read more",
        "We use cookies.",
        "no end " * 20,
        "BUY!! NOW!!",
    ]
    doc_lines = [
        [
            rng.choice(
                [
                    random_prose(rng, 1),
                    random_prose(rng, 2),
                    " ",
                    rng.choice(invalid_lines),
                ]
            )
            for _ in range(n % 15)
        ]
        for n in range(300)
    ]
    result_rows = apply_quality_rules(
        create_df(spark, [(n, "\n".join(lines)) for n, lines in enumerate(doc_lines)])
    ).collect()
    for row in result_rows:
        lines = doc_lines[row.doc_id]
        removed_chars = sum(len(line) for line in lines if line in invalid_lines)
        assert row.clean_text == "\n".join(
            line for line in lines if line not in invalid_lines
        )
        assert row.kept == (
            not reference_metrics(row.text)[-1]
            and 100 * removed_chars <= 30 * sum(map(len, lines))
        )
    assert len({(row.base_failed, row.kept) for row in result_rows}) == 3


def test_matches_labels_without_python_udf_or_shuffle(spark):
    verdicts_df = queries.quality_verdicts(spark, get_data_dir())
    assert not uses_python_udf(verdicts_df) and not has_shuffle(verdicts_df)
    labelled_df = verdicts_df.join(
        spark.read.parquet(f"{get_data_dir()}/labels.parquet"), "doc_id"
    ).filter("not base_failed")
    assert (
        labelled_df.agg(
            avg((col("kept") == (col("quality") == 1)).cast("int"))
        ).first()[0]
        > 0.98
    )


def test_handles_empty_input_and_conflicting_columns(spark):
    df = create_df(
        spark,
        [(1, "a b", "old", "mine")],
        "doc_id long, text string, kept string, `words.x` string",
    )
    row = apply_quality_rules(df).first()
    assert (row.kept, row["words.x"], row.n_words) == (False, "mine", 2)
    assert apply_quality_rules(create_df(spark, [])).collect() == []
