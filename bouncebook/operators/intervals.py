"""Point-in-time lookups into validity intervals and weekly series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bouncebook.functions.calendar import midnight
from bouncebook.operators.top1 import top1

_BUCKET = "__day_bucket"


#: Block sizes grow eightfold; the last ones hold every date that Spark knows.
_SIZES = 8

#: Days of the smallest block in lookups. An interval meets each day of its blocks once at most,
#: so large blocks cost few comparisons, and most intervals share one size: days are sent once.
BLOCK_DAYS = 240


def day_blocks(day: Column, days: int) -> Column:
    """The block of each size, from ``days`` days up, that holds ``day``."""
    return F.array(*[F.floor(F.unix_date(day) / F.lit(days * 8**k)) * _SIZES + k for k in range(_SIZES)])


def span_blocks(first: Column, last: Column, days: int) -> Column:
    """The one or two blocks that cover the days from ``first`` to ``last``.

    They have the smallest size that is no shorter than the span, so short and
    long spans alike take at most two, and each day within shares just one of them
    with the span.
    """
    lo, hi = F.unix_date(first), F.unix_date(last)
    k = sum((F.when(hi - lo >= days * 8**i, 1).otherwise(0) for i in range(_SIZES - 1)), F.lit(0))
    size = F.element_at(F.array(*[F.lit(days * 8**i).cast("long") for i in range(_SIZES)]), k + 1)
    return F.when(lo <= hi, F.transform(F.sequence(F.floor(lo / size), F.floor(hi / size)), lambda block: block * _SIZES + k))


def only_used_sizes(blocks: DataFrame, used: DataFrame, block: str) -> DataFrame:
    """``blocks`` without those of a size that no row of ``used`` has.

    At most ``_SIZES`` values are broadcast, and days are no longer shuffled once for every
    size that intervals could have.
    """
    size = F.pmod(F.col(block), F.lit(_SIZES))
    return blocks.join(F.broadcast(used.select(size.alias("__size")).distinct()), size == F.col("__size"), "left_semi")


def interval_lookup(
    keys: DataFrame,
    key: str,
    day: str,
    intervals: DataFrame,
    start: str,
    end: str,
    pick: Sequence[Column],
    *,
    open_ended: bool,
    bucket_days: int = BLOCK_DAYS,
) -> DataFrame:
    """Interval of the same ``key`` in force on each ``(key, day)`` pair.

    An interval row covers a day when ``start <= midnight(day) <= end``; with
    ``open_ended`` a NULL ``end`` means the interval is still current, otherwise
    it never matches.  Among several covering rows the first under ``pick``
    wins.  Only pairs with a covering interval are returned, with the interval's
    columns; ``keys`` has just these two columns, without NULLs.

    A plain equi-join on ``key`` with a range condition compares every day of a
    loan with every version of it, which is quadratic for a loan with a long
    history.  Intervals are therefore joined on the key and a block of days about
    as long as they are, ``bucket_days`` at least; a current one reaches to the
    last day that is looked up.
    """
    candidates = covering_intervals(keys, key, day, intervals, start, end, pick, open_ended=open_ended, bucket_days=bucket_days)
    return top1(candidates, [key, day], pick)


def covering_intervals(
    keys: DataFrame,
    key: str,
    day: str,
    intervals: DataFrame,
    start: str,
    end: str,
    pick: Sequence[Column],
    *,
    open_ended: bool,
    bucket_days: int = BLOCK_DAYS,
) -> DataFrame:
    """The intervals among which ``interval_lookup`` picks: for each pair, the first of every block size.

    Here ``keys`` may repeat: equal pairs are merged where they meet the intervals.
    """
    at = midnight(F.col(day))
    lookups = keys.select(key, day, F.explode(day_blocks(F.col(day), bucket_days)).alias(_BUCKET))

    start_day = F.to_date(F.col(start))
    first_day = F.when(midnight(start_day) == F.col(start), start_day).otherwise(F.date_add(start_day, 1))
    last_day, covered = F.to_date(F.col(end)), at <= F.col(end)
    if open_ended:
        # Only the part between the first and the last day looked up counts: without it, current
        # intervals would need the largest blocks, and every day would be sent once more for them.
        asked = keys.agg(F.struct(F.min(day).alias("first"), F.max(day).alias("last"))).scalar()
        intervals = intervals.withColumn("__asked", asked)
        first_day, last_day = F.greatest(first_day, "__asked.first"), F.least(last_day, "__asked.last")
        covered = F.col(end).isNull() | covered
    blocks = intervals.withColumn(_BUCKET, F.explode(span_blocks(first_day, last_day, bucket_days))).drop("__asked")
    # Partitioned once for merging equal pairs, for the join and for the choice within a block.
    lookups = only_used_sizes(lookups, blocks, _BUCKET).repartition(key, _BUCKET).distinct()
    covering = lookups.join(blocks, on=[key, _BUCKET], how="inner").where((F.col(start) <= at) & covered)
    return top1(covering, [key, _BUCKET, day], pick).drop(_BUCKET)


def weekly_cover(snapshots: DataFrame, as_of: str, days: int = 7) -> DataFrame:
    """For each calendar day D, the latest ``as_of`` row with D <= as_of < D + days.

    Each snapshot covers the ``days`` days ending on its date, so the keyless
    range join becomes an equi-join on the day.  Returns ``posted_date``,
    ``as_of`` and the other columns of the winning row.  The result has at most
    ``days`` rows per snapshot.
    """
    covered = snapshots.where(F.col(as_of).isNotNull()).withColumn(
        "posted_date", F.explode(F.sequence(F.date_sub(F.col(as_of), days - 1), F.col(as_of)))
    )
    return top1(covered, ["posted_date"], [F.col(as_of).desc()])


def earliest_start_ending_after(
    keys: DataFrame, key: str, day: str, intervals: DataFrame, start: str, last_day: str
) -> DataFrame:
    """For each ``(key, day)``, the earliest ``start`` of an interval whose ``last_day`` is ``day`` or later.

    A NULL ``last_day`` never ends.  Returns ``key``, ``day`` and ``start`` (NULL without such an
    interval).  Intervals are reduced to one per key and last day, then a running minimum from
    the latest day backwards answers all days at once, so a key costs at most one row for each
    calendar day, however many intervals it has.
    """
    forever = F.lit("9999-12-31").cast("date")
    ends = intervals.groupBy(key, F.coalesce(last_day, forever).alias(day)).agg(F.min(start).alias("__start"))
    merged = keys.select(key, day, F.lit(None).cast("date").alias("__start"), F.lit(True).alias("__asked")).unionByName(
        ends.withColumn("__asked", F.lit(False))
    )
    later = Window.partitionBy(key).orderBy(F.col(day).desc()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return merged.withColumn(start, F.min("__start").over(later)).where("__asked").select(key, day, start)
