"""Entity resolution: identifying the same person across the ids of different runs.

Both the exact and the fuzzy method avoid all-pairs comparison. Records are reduced to match keys, where key
equality is the matching rule, and each record is linked to just one record with the same key. This yields the
same connected components as all pairs would, with one link per record and key.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    greatest,
    inline,
    least,
    left,
    length,
    levenshtein,
    lit,
    lower,
    nullif,
    sequence,
    struct,
    substr,
    transform,
    trim,
    when,
    xxhash64,
)

from zonalog.functions.basics import all_of, digest, sort_prefix_hash
from zonalog.functions.text import fold_to_ascii, canonicalize_value
from zonalog.operators.components import connected_components
from zonalog.operators.joining import (
    broadcast_if_small,
    get_hot_key_threshold,
    join_lookup,
    join_salted,
)
from zonalog.operators.merging import has_valid_person_key
from zonalog.schema import PERSON_KEY
from zonalog.vocabulary import CATEGORIES
from zonalog.workspace import checkpoint, settled, stage

_NAME_FIELDS = ("nombre", "apellido")
_CAREER_FIELDS = ("ocupacion", "nivel_estudios", "antiguedad_anos")
# Weight of each field in the match score. Rare, stable values are the most discriminative.
_SCORE_WEIGHTS = {
    "name": 4.0,
    "ingreso_mensual": 2.0,
    "ciudad": 1.5,
    "edad": 1.0,
    "antiguedad_anos": 1.0,
    "estado": 0.5,
    "ocupacion": 0.5,
    "nivel_estudios": 0.5,
}
# Block members per task, low enough that a task can sort all their name variants in memory.
_MEMBERS_PER_TASK = 250_000
# Expected number of sampled members for a block just over the hot key threshold, when detecting large blocks.
_SAMPLES_PER_LARGE_BLOCK = 200


def _positive_or_null(name: str) -> Column:
    return when(col(name) > 0, col(name))


def _link_to_min_member(members_df: DataFrame, member_col: str) -> DataFrame:
    """Link each member (``one``) to the minimum member with the same match ``key`` (``other``)."""
    groups_df = members_df.groupBy(sort_prefix_hash("key"), "key").agg(
        F.min(member_col).alias("other"), count("*").alias("size")
    )
    min_members_df = groups_df.filter(col("size") > 1).select("key", "other")
    links_df = join_salted(members_df, min_members_df, ["key"], col(member_col)).select(
        col(member_col).alias("one"), "other"
    )
    return links_df.filter(col("one") != col("other"))


def _cluster_links(links_df: DataFrame) -> DataFrame:
    """Return each linked node with the minimum node (``least``) and ``size`` of its connected component."""
    components_df = checkpoint(connected_components(links_df))
    component_stats_df = components_df.groupBy("component").agg(
        F.min("node").alias("least"), count("*").alias("size")
    )
    return join_lookup(components_df, component_stats_df, ["component"]).drop(
        "component"
    )


@settled
def identity_clusters(people: DataFrame) -> DataFrame:
    """Cluster ids whose rows match transitively, identifying each cluster by its minimum (label, id).

    Rows match if both names are equal, along with either city and age, or income. Case and leading or trailing
    spaces are ignored. Nulls, empty strings and non-positive numbers never match.
    """

    def normalize_text(name: str) -> Column:
        return nullif(lower(trim(name)), lit(""))

    normalized_df = people.filter(has_valid_person_key()).select(
        struct(*PERSON_KEY).alias("node"),
        *(normalize_text(name).alias(name) for name in (*_NAME_FIELDS, "ciudad")),
        *(_positive_or_null(name).alias(name) for name in ("edad", "ingreso_mensual")),
    )

    def build_match_key(*match_fields: str) -> Column:
        key_cols = [
            col(name) if name in match_fields else lit(None).alias(name)
            for name in ("ciudad", "edad", "ingreso_mensual")
        ]
        return when(
            all_of(col(name).isNotNull() for name in (*_NAME_FIELDS, *match_fields)),
            struct(*_NAME_FIELDS, *key_cols),
        )

    match_keys = explode(
        array(build_match_key("ciudad", "edad"), build_match_key("ingreso_mensual"))
    )
    members_df = normalized_df.select("node", match_keys.alias("key")).filter(
        col("key").isNotNull()
    )
    clusters_df = _cluster_links(_link_to_min_member(members_df, "node")).select(
        "node.*", "least", "size"
    )

    nodes_df = people.filter(has_valid_person_key()).select(*PERSON_KEY).distinct()
    return nodes_df.join(clusters_df, list(PERSON_KEY), "left").select(
        *PERSON_KEY,
        *(
            coalesce(f"least.{name}", name).alias(f"cluster_{name}")
            for name in PERSON_KEY
        ),
        coalesce("size", lit(1)).alias("cluster_size"),
    )


def _build_profiles(people: DataFrame) -> DataFrame:
    """Normalize and deduplicate rows with a valid person key, adding a content hash as the profile id (``number``)."""

    def null_if_missing(name: str) -> Column:
        return when(~col(name).isin("", "none"), col(name))

    text_fields = (*_NAME_FIELDS, "ciudad")
    categorical_fields = ("estado", "ocupacion", "nivel_estudios")
    ascii_folded_df = people.filter(has_valid_person_key()).withColumns(
        {name: fold_to_ascii(col(name)) for name in text_fields}
    )
    profiles_df = ascii_folded_df.select(
        *PERSON_KEY,
        *(null_if_missing(name).alias(name) for name in text_fields),
        *(
            canonicalize_value(col(name), CATEGORIES[name]).alias(name)
            for name in categorical_fields
        ),
        *(
            _positive_or_null(name).alias(name)
            for name in ("edad", "antiguedad_anos", "ingreso_mensual")
        ),
    ).distinct()
    return stage(profiles_df.withColumn("number", digest(profiles_df.columns)[0]))


def _blocking_keys() -> list[Column]:
    """Return the blocking keys, at least one of which matching records must share. A key is null if any part is."""
    age = col("edad").cast("long")
    city = col("ciudad")
    career = [col(name) for name in _CAREER_FIELDS]
    blocking_rules = [
        ("income", col("ingreso_mensual")),
        ("home and age", city, age),
        ("home and career", city, *career),
        # Ages that are at most a year apart share one of these two keys.
        ("career and age", age, *career),
        ("career and age", age + 1, *career),
    ]
    return [
        when(
            all_of(part.isNotNull() for part in parts), xxhash64(lit(rule_name), *parts)
        )
        for rule_name, *parts in blocking_rules
    ]


def _single_deletion_variants(text: Column) -> Column:
    """Return a string and its single-character deletions. Strings that are one typo apart share a variant."""
    positions = sequence(lit(1), length(text) + 1)
    return transform(
        positions, lambda pos: concat(left(text, pos - 1), substr(text, pos + 1))
    )


def _match_score() -> Column:
    """Score a pair of profiles from 0 to 1 as the weighted mean similarity of the fields present in both."""

    def get_column_pair(name: str) -> tuple[Column, Column]:
        return col(f"one.{name}"), col(f"other.{name}")

    full_names = [
        concat_ws(" ", *(f"{side}.{name}" for name in _NAME_FIELDS))
        for side in ("one", "other")
    ]
    income, other_income = get_column_pair("ingreso_mensual")
    age, other_age = get_column_pair("edad")
    income_ratio = (least(income, other_income) / greatest(income, other_income)).cast(
        "double"
    )
    similarities = {
        name: (get_column_pair(name)[0] == get_column_pair(name)[1]).cast("double")
        for name in _SCORE_WEIGHTS
        if name != "name"
    }
    similarities.update(
        name=1 - levenshtein(*full_names) / greatest(*map(length, full_names)),
        ingreso_mensual=when(income == other_income, 1.0).when(
            income != other_income, income_ratio / 2
        ),
        edad=1 / (1 + F.abs(age - other_age).cast("double")),
    )
    weighted_sum = sum(
        coalesce(similarities[name] * weight, lit(0.0))
        for name, weight in _SCORE_WEIGHTS.items()
    )
    total_weight = sum(
        when(similarities[name].isNotNull(), weight).otherwise(0.0)
        for name, weight in _SCORE_WEIGHTS.items()
    )
    return weighted_sum / total_weight


def _assign_blocks(profiles_df: DataFrame) -> DataFrame:
    """Assign each profile to one ``block`` per blocking key and name field.

    That name must match exactly. The other name is returned as ``loose`` for fuzzy matching.
    """
    blocks = [
        struct(
            when(
                blocking_key.isNotNull(),
                xxhash64(lit(exact_field), exact_field, blocking_key),
            ).alias("block"),
            col(fuzzy_field).alias("loose"),
        )
        for exact_field, fuzzy_field in (_NAME_FIELDS, _NAME_FIELDS[::-1])
        for blocking_key in _blocking_keys()
    ]
    return (
        profiles_df.dropna(subset=list(_NAME_FIELDS))
        .select("number", inline(array(*blocks)))
        .dropna(subset=["block"])
    )


def _link_small_blocks(blocks_df: DataFrame, num_partitions: int) -> DataFrame:
    """Link the members of blocks that each fit in one task, without shuffling their many name variants."""
    block_window = Window.partitionBy("block")
    fuzzy_name = col("loose")
    multi_member_df = (
        blocks_df.repartition(num_partitions, "block")
        .withColumns(
            {
                "size": count("*").over(block_window),
                "is_mixed": F.min(fuzzy_name).over(block_window)
                < F.max(fuzzy_name).over(block_window),
            }
        )
        .filter(col("size") > 1)
    )
    variants = when(col("is_mixed"), _single_deletion_variants(fuzzy_name)).otherwise(
        array(fuzzy_name)
    )
    members_df = multi_member_df.withColumn("form", explode(variants)).withColumn(
        "key", xxhash64("block", "form")
    )
    # The key determines the block, but partitioning by both lets the window reuse the existing partitioning.
    min_member = F.min("number").over(Window.partitionBy("key", "block"))
    return members_df.select(col("number").alias("one"), min_member.alias("other"))


def _link_large_blocks(blocks_df: DataFrame) -> DataFrame:
    """Link the members of blocks of any size, at the cost of several shuffles."""
    name_hash = xxhash64("loose")
    block_stats_df = blocks_df.groupBy("block").agg(
        count("*").alias("size"),
        F.min("number").alias("other"),
        (F.min(name_hash) < F.max(name_hash)).alias("is_mixed"),
    )
    multi_member_df = stage(
        join_salted(
            blocks_df,
            block_stats_df.filter(col("size") > 1).drop("size"),
            ["block"],
            col("number"),
        )
    )

    # Nearly all blocks contain a single spelling, so deletion variants are only generated for the rest.
    exact_links_df = multi_member_df.filter(~col("is_mixed")).select(
        col("number").alias("one"), "other"
    )
    variants_df = multi_member_df.filter("is_mixed").withColumn(
        "form", explode(_single_deletion_variants(col("loose")))
    )
    fuzzy_links_df = _link_to_min_member(
        variants_df.select("number", xxhash64("block", "form").alias("key")), "number"
    )
    return exact_links_df.union(fuzzy_links_df)


def _generate_candidate_links(profiles_df: DataFrame) -> DataFrame:
    """Link profile ids (one, other) that share a blocking key and one name, with at most one typo in the other name.

    Blocks too large for one task are detected by sampling. This only selects the strategy: both give the same links.
    """
    spark = profiles_df.sparkSession
    blocks_df = _assign_blocks(profiles_df)
    hot_key_threshold = get_hot_key_threshold(spark)
    sample_interval = max(1, hot_key_threshold // _SAMPLES_PER_LARGE_BLOCK)
    sample_counts_df = (
        _assign_blocks(profiles_df.filter(col("number") % sample_interval == 0))
        .groupBy("block")
        .count()
    )
    large_block_ids_df = broadcast_if_small(
        sample_counts_df.filter(
            col("count") * sample_interval > hot_key_threshold
        ).select("block")
    )
    estimated_members = profiles_df.count() * len(_NAME_FIELDS) * len(_blocking_keys())
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(estimated_members / _MEMBERS_PER_TASK),
    )
    if large_block_ids_df.isEmpty():
        links_df = _link_small_blocks(blocks_df, num_partitions)
    else:
        large_blocks_df, small_blocks_df = (
            blocks_df.join(large_block_ids_df, "block", how) for how in ("semi", "anti")
        )
        links_df = _link_small_blocks(small_blocks_df, num_partitions).union(
            _link_large_blocks(large_blocks_df)
        )
    return links_df.filter(col("one") != col("other")).distinct()


@settled
def probable_matches(people: DataFrame) -> DataFrame:
    """Link ids to lower ids that probably belong to the same person, with a match score from 0 to 1.

    Two records match if one name is equal, the other differs by at most one typo (a character inserted, deleted,
    substituted or moved), and they share an income, a city and age, a city and career, or a career and an age
    within one year. Case, accents and whitespace are ignored. Matching ids are always connected, but not
    always by a direct link, so each link also includes its group: the minimum id in its connected component.
    """
    profiles_df = _build_profiles(people)
    pairs_df = stage(_generate_candidate_links(profiles_df).toDF("_one", "_other"))
    # A profile can have any number of incoming links but only a few outgoing ones, so only that first join is salted.
    endpoint_dfs = [
        profiles_df.select(col("number").alias(f"_{side}"), struct("*").alias(side))
        for side in ("one", "other")
    ]
    pairs_df = join_salted(pairs_df, endpoint_dfs[1], ["_other"], col("_one")).join(
        endpoint_dfs[0], "_one"
    )
    left_key, right_key = (
        struct(*(f"{side}.{name}" for name in PERSON_KEY)) for side in ("one", "other")
    )
    # Candidates were matched on hashes, so recheck the names to drop false positives from hash collisions.
    has_similar_names = (
        sum(levenshtein(f"one.{name}", f"other.{name}") for name in _NAME_FIELDS) <= 2
    )
    scored_df = stage(
        pairs_df.filter((left_key != right_key) & has_similar_names)
        .groupBy(
            greatest(left_key, right_key).alias("node"),
            least(left_key, right_key).alias("match"),
        )
        .agg(F.max(_match_score()).alias("score"))
    )
    clusters_df = _cluster_links(
        scored_df.select(col("node").alias("one"), col("match").alias("other"))
    )
    return join_salted(scored_df, clusters_df, ["node"], col("match")).select(
        "node.*",
        *(col(f"match.{name}").alias(f"match_{name}") for name in PERSON_KEY),
        "score",
        *(col(f"least.{name}").alias(f"group_{name}") for name in PERSON_KEY),
    )
