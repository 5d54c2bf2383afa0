"""Data-quality checks run on the raw sources before the report is built."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bouncebook.operators.intervals import day_blocks, only_used_sizes, span_blocks
from bouncebook.sources.schemas import SOURCE_KEYS
from bouncebook.sources.tables import Sources


def row_digest(df: DataFrame) -> Column:
    """SHA-256 of a whole row: the same for two rows only if GROUP BY takes them for equal."""
    values = [(F.col(c) + F.lit(0.0) if kind == "double" else F.col(c)).cast("string") for c, kind in df.dtypes]  # -0.0 equals 0.0
    return F.unhex(F.sha2(F.concat(*[F.coalesce(F.concat(F.length(v), F.lit(":"), v), F.lit("-")) for v in values]), 256))


def key_quality(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """Row count, NULL keys, distinct non-NULL keys and exact duplicate rows of one table.

    Copies are counted per distinct row first -- partial aggregation folds
    them before the shuffle, however many there are -- and every
    figure is then taken from that smaller table: one shuffle per table.  Rows are
    told apart by key and digest, so no task holds whole rows, however wide they are.
    """
    copies = df.groupBy(key, row_digest(df).alias("__row")).agg(F.count(F.lit(1)).alias("__copies"))
    return copies.agg(
        F.sum("__copies").alias("row_count"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("__copies"))), F.lit(0)).alias("null_key_rows"),
        F.count_distinct(F.col(key)).alias("distinct_keys"),
        F.count(F.lit(1)).alias("__distinct_rows"),
    ).select(
        F.lit(table_name).alias("table_name"),
        F.lit(key).alias("key_column"),
        F.coalesce(F.col("row_count"), F.lit(0)).cast("long").alias("row_count"),
        F.col("null_key_rows").cast("long").alias("null_key_rows"),
        "distinct_keys",
        (F.coalesce(F.col("row_count"), F.lit(0)) - F.col("__distinct_rows")).cast("long").alias("duplicate_rows"),
    )


def source_key_quality(sources: Sources) -> DataFrame:
    """One quality row per source table; a missing source fails the run."""
    frames = [key_quality(sources.table(name), name, key) for name, key in SOURCE_KEYS.items()]
    return reduce(DataFrame.unionByName, frames)


_SNAPSHOT_ROW = (
    "dbt_valid_from", "dbt_valid_to", "dbt_updated_at", "state", "overridden_dpd", "final_delinquency",
    "account_status", "total_nsfs", "provision_rate", "arrears_balance", "outstanding_balance",
    "principal_balance", "new_cash", "beacon_score", "loan_deposited_at",
)


def snapshot_interval_overlaps(snapshots: DataFrame, bucket_days: int = 30) -> DataFrame:
    """Pairs of versions of one loan whose validity intervals overlap beyond a shared end point.

    x comes before y when it starts earlier, then when it was updated earlier,
    then when it ends earlier (NULL counting as latest each time); the pair
    overlaps when y starts before x ends.  Every row is a version of its own, so n
    copies of a row form n(n-1)/2 pairs among themselves, and each copy pairs with
    every other version that it overlaps.

    Identical rows are first collapsed with a multiplicity, so no row id is
    needed.  A bounded version meets only those starting in a block of days about
    as long as its own span; open versions, a handful per loan, join on the loan
    alone.  A loan with a long history is therefore never compared all against all.
    """
    rows = (
        snapshots.where(F.col("driven_ubl_guid").isNotNull())
        .groupBy("driven_ubl_guid", *_SNAPSHOT_ROW)
        .agg(F.count(F.lit(1)).alias("copies"))
        .withColumn("row", F.struct(*_SNAPSHOT_ROW))
    )

    first = rows.select(
        "driven_ubl_guid", F.col("row").alias("x"), F.col("copies").alias("x_copies"),
        F.col("dbt_valid_from").alias("x_from"), F.col("dbt_valid_to").alias("x_to"),
    )
    second = rows.select(
        "driven_ubl_guid", F.col("row").alias("y"), F.col("copies").alias("y_copies"),
        F.col("dbt_valid_from").alias("y_from"),
    )
    blocks = span_blocks(F.to_date("x_from"), F.to_date("x_to"), bucket_days)
    bounded = first.withColumn("__block", F.explode(blocks))
    starts = second.withColumn("__block", F.explode(day_blocks(F.to_date("y_from"), bucket_days)))
    starts = only_used_sizes(starts, bounded, "__block")
    # y starts inside x: x_from <= y_from < x_to (NULL x_to unbounded).
    inside = (F.col("x_from") <= F.col("y_from")) & (
        F.col("x_to").isNull() | (F.col("y_from") < F.col("x_to"))
    )
    pairs = bounded.join(starts, on=["driven_ubl_guid", "__block"], how="inner").where(inside).drop("__block")
    current = first.where(F.col("x_to").isNull())
    pairs = pairs.unionByName(current.join(second, on="driven_ubl_guid", how="inner").where(inside))
    order = lambda v: F.struct(
        F.col(f"{v}.dbt_valid_from"), F.col(f"{v}.dbt_updated_at").isNull(), F.col(f"{v}.dbt_updated_at"),
        F.col(f"{v}.dbt_valid_to").isNull(), F.col(f"{v}.dbt_valid_to"), F.col(v),
    )
    same = F.col("x") == F.col("y")
    among_copies = (F.col("x_copies") * (F.col("x_copies") - 1) / 2).cast("long")
    out = pairs.where(same | (order("x") < order("y"))).select(
        "driven_ubl_guid", "x", "y", F.when(same, among_copies).otherwise(F.col("x_copies") * F.col("y_copies")).alias("__n")
    ).where("__n > 0")
    return out.withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__n").cast("int")))).select(
        "driven_ubl_guid",
        F.col("x.dbt_valid_from").alias("first_valid_from"),
        F.col("x.dbt_valid_to").alias("first_valid_to"),
        F.col("x.dbt_updated_at").alias("first_updated_at"),
        F.col("y.dbt_valid_from").alias("second_valid_from"),
        F.col("y.dbt_valid_to").alias("second_valid_to"),
        F.col("y.dbt_updated_at").alias("second_updated_at"),
    )
