import random
from collections import Counter

from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_ROWS, create_df, random_prose, split_words
from zonalog.workspace import stage

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, leaks string"


def write_input_tables(spark, data_dir, rows, benchmark_items):
    docs_df = create_df(
        spark,
        [
            (n, text, None, f"s{(n or 0) % 3}", len(text or ""), "mine", None)
            for n, text in rows
        ],
        SCHEMA,
    )
    docs_df.write.parquet(str(data_dir / "documents.parquet"))
    create_df(spark, benchmark_items, "item_id long, text string").write.parquet(
        str(data_dir / "benchmark.parquet")
    )
    return docs_df


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    rng = random.Random(15)
    clean_docs = {n: random_prose(rng, 20) for n in range(30)} | {
        30: random_prose(rng, 4000),
        None: random_prose(rng, 20),
    }
    benchmark_text = random_prose(rng, 4)
    unique_text = random_prose(rng, 20)
    dirty_docs = {
        101: "BUY!! " + random_prose(rng, 20).replace(" ", "!! "),
        102: clean_docs[1],
        103: f"Home | News | Sport\n{unique_text}\n{clean_docs[2]}",
        104: f"Slightly changed. {clean_docs[3]}",
        105: f"{random_prose(rng, 10)} {benchmark_text} {random_prose(rng, 10)}",
    }
    docs_df = write_input_tables(
        spark,
        tmp_path,
        [*clean_docs.items(), *dirty_docs.items(), *EDGE_CASE_ROWS],
        [(1, benchmark_text)],
    )
    input_dtypes = docs_df.dtypes
    remaining_ids = {*clean_docs, *dirty_docs}
    for (_, stage_fn), removed_id in zip(corpus_pipeline.STAGES, (101, 102, 104, 105)):
        docs_df = stage(stage_fn(spark, docs_df, str(tmp_path)))
        remaining_ids.remove(removed_id)
        assert docs_df.dtypes == input_dtypes and Counter(
            row.doc_id for row in docs_df.collect()
        ) == Counter(remaining_ids)
    assert {row.doc_id: row.text for row in docs_df.collect()} == clean_docs | {
        103: unique_text
    }
    assert all(
        row.n_chars == len(row.text) and row.kept == "mine" for row in docs_df.collect()
    )

    mixed_rows = corpus_pipeline.STAGES[-1][1](spark, docs_df, str(tmp_path)).collect()
    assert {row.doc_id for row in mixed_rows} <= remaining_ids and {
        row.epoch for row in mixed_rows
    } == {1, 2, 3}


def test_near_duplicates_with_one_edited_line_are_fully_removed(spark, tmp_path):
    rng = random.Random(16)
    originals = {n: [random_prose(rng, 2 + n) for _ in range(8)] for n in range(12)}
    near_duplicates = {
        100
        + n: [f"Edited {line}" if i == n % 8 else line for i, line in enumerate(lines)]
        for n, lines in originals.items()
    }
    rows = [(n, "\n".join(lines)) for n, lines in (originals | near_duplicates).items()]
    conflicting_columns = dict.fromkeys(
        ["source", "size", "epoch", "target", "copies", "source_size"], lit("mine")
    )
    create_df(spark, rows).withColumns(conflicting_columns).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    create_df(spark, [], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )

    mixed_rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(tuple(row[:2]) for row in mixed_rows) == rows[: len(originals)]
    assert all(
        row[2:] == (*["mine"] * 6, len(split_words(row.text)), 1) and row.mix_size >= 50
        for row in mixed_rows
    )


def test_empty_input_returns_empty_mix(spark, tmp_path):
    write_input_tables(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
