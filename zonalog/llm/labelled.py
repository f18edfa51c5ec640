"""Sample a bounded set of labelled texts for training a classifier."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from zonalog.llm.columns import text_or_empty


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_examples: int, seed: int = 0
) -> DataFrame:
    """Return (draw, label, text) for at most ``max_examples`` documents, sampled by ``draw``, a seeded hash sort key.

    ``labels`` has ``doc_id`` and ``label`` columns. Rows with a null id or a label other than 0 or 1 are ignored, as
    are ids with conflicting labels. Duplicate rows count once; if an id has several texts, the minimum is used.
    """
    valid_labels_df = (
        labels.filter(col("label").cast("int").isin(0, 1))
        .groupBy("doc_id")
        .agg(
            F.min(col("label").cast("int")).alias("label"),
            F.max(col("label").cast("int")).alias("highest"),
        )
        .filter(col("label") == col("highest"))
        .join(documents.select("doc_id").distinct(), "doc_id")
    )
    hashed_df = valid_labels_df.select(
        "doc_id", "label", xxhash64(lit(seed), "doc_id").alias("draw")
    )
    # The limit bounds the sample size, so it is safe to broadcast.
    sample_df = broadcast(hashed_df.orderBy("draw", "doc_id").limit(max_examples))
    texts_df = documents.select("doc_id", text_or_empty().alias("text")).join(
        sample_df, "doc_id"
    )
    return texts_df.groupBy("draw", "label").agg(F.min("text").alias("text"))
