"""Routing rules that map a record's id to its topic, zone and message key."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, get, lit, pmod, try_element_at

from zonalog.functions.basics import array_of, map_of
from zonalog.vocabulary import UNKNOWN_ZONE, ZONE_BY_TOPIC, ZONE_TOPICS


def topic_for_id(person_id: Column, topics: Sequence[str] = ZONE_TOPICS) -> Column:
    """Assign ids to topics round-robin, with id 1 on the first topic. Zero and negative ids follow the same cycle."""
    topic_index = pmod(person_id % len(topics) - 1, lit(len(topics)))
    return get(array_of(topics), topic_index.cast("int"))


def zone_for_topic(topic: Column) -> Column:
    """Look up a topic's zone. Names must match exactly, so ``...zona6`` maps to the unknown zone."""
    return coalesce(try_element_at(map_of(ZONE_BY_TOPIC), topic), lit(UNKNOWN_ZONE))


def key_for_id(person_id: Column) -> Column:
    """Return the message key for an id: its decimal string encoded as UTF-8."""
    return person_id.cast("string").cast("binary")
