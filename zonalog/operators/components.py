"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from zonalog.operators.joining import get_hot_key_threshold
from zonalog.workspace import stage


def _choose_representatives(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each node to the lowest-ranked of itself and its neighbours, using a different ranking in each iteration."""
    bidirectional_edges = array(
        struct(col("one").alias("node"), col("other").alias("neighbour")),
        struct(col("other").alias("node"), col("one").alias("neighbour")),
    )

    def rank_key(column: str) -> Column:
        # The first iteration ranks by node ID, which collapses a star centred on its smallest node in one step.
        # Later iterations randomise the ranking, so that a long chain shrinks by a constant fraction each time.
        rank = xxhash64(lit(iteration), column) if iteration else lit(0)
        return struct(rank.alias("rank"), col(column).alias("node"))

    representative = F.min(least(rank_key("node"), rank_key("neighbour")))["node"]
    return (
        edges.select(inline(bidirectional_edges))
        .groupBy("node")
        .agg(representative.alias("component"))
    )


def _relabel_nodes(df: DataFrame, column: str, representatives: DataFrame) -> DataFrame:
    mapping = representatives.toDF(column, "_replacement")
    relabelled = df.join(mapping, column, "left").withColumn(
        column, coalesce("_replacement", column)
    )
    return relabelled.select(*df.columns)


def connected_components(
    edges: DataFrame, finalize: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """Given edges (one, other), return (node, component), labelling each component with one of its nodes.

    Each iteration contracts nodes into a neighbour and drops the resulting self-loops, so the work shrinks
    geometrically and the iteration count is logarithmic in the size of the largest component. Each iteration is
    materialized as a table, because a checkpoint would propagate its ever-growing size estimates to the next.

    An iteration costs several shuffles no matter how few edges remain. If ``finalize`` is given, contraction
    therefore stops at ``spark.zonalog.hotKeyRows`` edges or fewer, and ``finalize`` returns (node, component) for
    the remaining edges, which may contain duplicates.
    """

    def canonicalize_edges(pairs: DataFrame) -> DataFrame:
        ordered = pairs.select(
            least("one", "other").alias("one"), greatest("one", "other").alias("other")
        )
        return ordered.filter(col("one") != col("other"))

    edges = stage(
        canonicalize_edges(edges) if finalize else canonicalize_edges(edges).distinct()
    )
    mappings = []
    edge_threshold = get_hot_key_threshold(edges.sparkSession) if finalize else 0
    while (num_edges := edges.count()) > edge_threshold:
        representatives = stage(_choose_representatives(edges, len(mappings)))
        mappings.append(representatives)
        # Relabelling one endpoint turns a hub's many edges into duplicates, which are dropped before joining on the hub.
        half_relabelled = _relabel_nodes(edges, "other", representatives).distinct()
        edges = stage(
            canonicalize_edges(
                _relabel_nodes(half_relabelled, "one", representatives)
            ).distinct()
        )
    if num_edges:
        mappings.append(stage(finalize(edges)))

    # Compose the mappings in reverse, starting with the smallest, so each mapping's nodes are processed only once.
    components = mappings.pop() if mappings else edges.toDF("node", "component")
    while mappings:
        components = _relabel_nodes(mappings.pop(), "component", components)
    return components
