"""Bitsets of ids, for counting distinct ids without shuffling every id.

Ids are dense within a run. Grouping by ``id_word_index`` and aggregating with ``id_bitset_agg`` packs up to 50 ids,
and any duplicates, into one bigint word before the shuffle. Word 1 holds ids 1 to 50, in bits 0 to 49.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bitwise_not,
    call_function,
    getbit,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    struct,
    transform,
    when,
    zip_with,
)

from zonalog.functions.basics import ceil_div, zero_if_null

# A divisor of 1,000, so that word boundaries align with the progress reporting interval.
IDS_PER_WORD = 50


def _bit_mask(position: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("long"), position.cast("int"))


def _word_base_id(word_index: Column) -> Column:
    return (word_index - 1) * IDS_PER_WORD


def id_word_index(person_id: Column) -> Column:
    return ceil_div(person_id, IDS_PER_WORD)


def id_bitset_agg(person_id: Column, only: Column | None = None) -> Column:
    """Aggregate the ids of one word into a bitset, optionally filtering rows by the ``only`` condition."""
    mask = _bit_mask(pmod(person_id % IDS_PER_WORD - 1, lit(IDS_PER_WORD)))
    return bit_or(mask if only is None else when(only, mask))


def count_ids(bitset: Column | str) -> Column:
    """Aggregate the bitsets of distinct words into a total id count."""
    return zero_if_null(F.sum(bit_count(bitset)))


def clip_id_bitset(bitset: Column, word_index: Column, max_id: Column) -> Column:
    """Mask a word's bitset to the ids from 1 to ``max_id``, inclusive."""
    num_bits = greatest(
        least(max_id - _word_base_id(word_index), lit(IDS_PER_WORD)), lit(0)
    )
    return when(word_index >= 1, bitset.bitwiseAND(_bit_mask(num_bits) - 1)).otherwise(
        0
    )


def consecutive_id_ranges(bitset: Column, word_index: Column) -> Column:
    """Return the ranges of consecutive ids in a word's bitset, as an array of (first_id, last_id) structs."""

    def bits_to_ids(bits: Column) -> Column:
        positions = F.filter(
            sequence(lit(0), lit(IDS_PER_WORD - 1)), lambda pos: getbit(bits, pos) == 1
        )
        return transform(positions, lambda pos: _word_base_id(word_index) + pos + 1)

    starts = bitset.bitwiseAND(bitwise_not(shiftleft(bitset, 1)))
    ends = bitset.bitwiseAND(bitwise_not(shiftright(bitset, 1)))
    return zip_with(
        bits_to_ids(starts),
        bits_to_ids(ends),
        lambda first, last: struct(first.alias("first_id"), last.alias("last_id")),
    )
