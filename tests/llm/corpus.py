"""Small test corpora. All words, addresses and numbers in them are synthetic."""

import os
import random
import re

DOCUMENT_SCHEMA = "doc_id long, text string"
# Null, empty and whitespace-only texts, a duplicate row, an id with two texts, a null id, and non-BMP Unicode text.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\r\x0b\x0c"),
    (9004, "the same row twice."),
    (9004, "the same row twice."),
    (9005, "one id"),
    (9005, "another text"),
    (None, "no id at all"),
    (9006, "İ ß 😀     \x00 end."),
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(rng: random.Random, count: int) -> list[str]:
    return [
        "".join(rng.choices("bcdfglmnprst", k=2)) + rng.choice(("a", "eo", "in", "ur"))
        for _ in range(count)
    ]


def random_prose(rng: random.Random, num_sentences: int) -> str:
    return " ".join(
        " ".join(random_words(rng, rng.randint(6, 14))).capitalize() + "."
        for _ in range(num_sentences)
    )


def create_df(spark, rows, schema=DOCUMENT_SCHEMA):
    return spark.createDataFrame(rows, schema)


def get_data_dir(scale="sf0.01"):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def load_documents(spark, scale="sf0.01"):
    documents_df = spark.read.parquet(f"{get_data_dir(scale)}/documents.parquet")
    return [tuple(row) for row in documents_df.select("doc_id", "text").collect()]


def uses_python_udf(df) -> bool:
    return bool(
        re.search(
            "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )


def has_shuffle(df) -> bool:
    return bool(
        re.search(
            "(?<!Broadcast)Exchange", df._jdf.queryExecution().executedPlan().toString()
        )
    )


def roc_auc(scores_and_labels) -> float:
    positive_scores, negative_scores = (
        [score for score, label in scores_and_labels if label == target_label]
        for target_label in (1, 0)
    )
    return (
        sum((p > n) + (p == n) / 2 for p in positive_scores for n in negative_scores)
        / len(positive_scores)
        / len(negative_scores)
    )
