"""A filter of bounded size that tells before a join which rows can have a partner."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of one of Spark's bitmaps, and of the whole filter at most: 8 MB, whatever the number of members.
PART, MOST_BITS = 1 << 15, 1 << 26
#: Bits for each member, while they fit, and how many of them it sets, all in one word of the filter.
BITS_PER_MEMBER, MARKS, WORD = 64, 3, 32


def filter_bits(members: int) -> int:
    """Bits of the filter for so many members, a power of 2.

    The filter travels with every task, and the driver holds several copies of it meanwhile.
    """
    return min(MOST_BITS, max(PART, 1 << (BITS_PER_MEMBER * members - 1).bit_length()))


def likely_among(value: Column, members: DataFrame, member: str) -> Column:
    """Whether ``value`` is among the members: true for all that are, and for some others.

    With up to a few million members hardly any other row passes; with many more
    the filter lets ever more rows through, but never leaves out a member.
    ``members`` is read twice, first to count it.
    """
    bits = filter_bits(members.count())

    def word(of: Column) -> Column:
        return F.pmod(F.xxhash64(of), F.lit(bits // WORD))

    def marks(of: Column) -> list[Column]:
        return [F.pmod(F.xxhash64(F.lit(i), of), F.lit(WORD)) for i in range(MARKS)]

    own = F.col(member)
    # Spark counts the bits of its bitmaps from 1.
    set_bits = members.select(F.explode(F.array(*[word(own) * WORD + mark + 1 for mark in marks(own)])).alias("bit"))
    parts = set_bits.groupBy(F.bitmap_bucket_number("bit").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
    every = members.sparkSession.range(1, bits // PART + 1).join(parts, F.col("id") == F.col("part"), "left")
    ordered = F.sort_array(F.collect_list(F.struct("id", F.coalesce("bits", F.lit(b"")).alias("bits"))))["bits"]
    at = word(value) * WORD
    part = F.get(every.agg(ordered).scalar(), F.floor(at / PART).cast("int"))
    found = F.conv(F.hex(F.substring(part, (F.floor(at % PART / 8) + 1).cast("int"), F.lit(WORD // 8))), 16, 10).cast("long")
    # A bitmap's first byte is the last of a number's, hence the exchanged places.
    wanted = reduce(Column.bitwiseOR, [F.call_function("shiftleft", F.lit(1).cast("long"), mark.bitwiseXOR(WORD - 8).cast("int")) for mark in marks(value)])
    return F.coalesce(found.bitwiseAND(wanted) == wanted, F.lit(False))
