"""Column expressions and joins that the text operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A word is a run of characters other than space, tab, line feed, vertical tab, form feed and return.
SPACES = r"[\x20\x09-\x0D]+"

#: Rows of one key that a join leaves together; larger groups are dealt out in pieces of this size.
PIECE_ROWS = 10_000
#: The largest groups of a table that are looked at for dealing out. Any other group holds less than
#: a thousandth of the rows.
HOT_GROUPS = 1_000


def words(text: Column) -> Column:
    """The words of a text; none for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def uniform(seed: int | Column, *cols: Column) -> Column:
    """A number from 0 (included) to 1 (excluded) that depends on the seed and the columns alone."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *cols), 11) / F.lit(float(1 << 53))


def deal_out(rows: DataFrame, groups: DataFrame, key: str, size: str, spread_by: str) -> tuple[DataFrame, DataFrame]:
    """Give both sides of a join on ``key`` a column ``piece``, so that no key's rows meet in one task.

    ``groups`` has one row for each key, with the number of rows in ``size``. Its row is repeated
    for each piece; a row of ``rows`` goes to one piece by the hash of ``spread_by``. Only the
    largest groups need it, so the table of piece counts has ``HOT_GROUPS`` rows at most and can be
    broadcast whatever the input's size. Keys must not be NULL.
    """
    hot = F.broadcast(
        groups.select(key, size).where(F.col(size) > PIECE_ROWS).orderBy(F.desc(size), key).limit(HOT_GROUPS)
        .select(key, F.ceil(F.col(size) / PIECE_ROWS).cast("int").alias("pieces"))
    )
    spread = F.pmod(F.xxhash64(spread_by), F.coalesce("pieces", F.lit(1))).cast("int")
    many = rows.join(hot, key, "left").withColumn("piece", spread).drop("pieces")
    one = groups.join(hot, key, "left").withColumn(
        "piece", F.explode(F.sequence(F.lit(0), F.coalesce("pieces", F.lit(1)) - 1))
    ).drop("pieces")
    return many, one


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, spread_by: str) -> DataFrame:
    """Inner join of rows with the one row of their group, safe for groups of any size."""
    many, one = deal_out(rows, groups, key, size, spread_by)
    return many.join(one, [key, "piece"]).drop("piece")
