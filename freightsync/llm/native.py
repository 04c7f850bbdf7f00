"""Column expressions that several of the SQL-only operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: ASCII white space, the only characters that part words.
SPACE = r"[\x20\x09-\x0D]+"


def text_of(name: str) -> Column:
    """A text column; null is an empty text."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def text_key(name: str) -> Column:
    """A 128-bit key that equal texts share."""
    return F.unhex(F.md5(text_of(name)))


def free_name(df: DataFrame, name: str) -> str:
    """`name`, with underscores before it until no column of df has that name in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


#: Words of 64 bits in the bitmap of possible_members: a broadcast of some ten megabytes.
BITMAP_WORDS = 1 << 18


def possible_members(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows whose key may be among `keys`, so that a join after it shuffles little else.

    The keys set bits of a bitmap of fixed size.  All members pass; of the other
    rows, the more pass the more keys there are.
    """
    code = F.xxhash64(key)
    word, bit = F.pmod(code, F.lit(BITMAP_WORDS)), F.pmod(F.shiftright(code, 32), F.lit(64)).cast("int")
    bitmap = keys.groupBy(word.alias("_word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("_bits"))
    return rows.join(F.broadcast(bitmap), word == F.col("_word")).filter(F.getbit("_bits", bit) == 1).select(rows.columns)
