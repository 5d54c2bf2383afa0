"""Episode flags of bounces, kept current while all their sources arrive.

Any arriving row can change flags that were written before: a late cure decides whether the
loan's next bounce opens an episode, an earlier bounce moves the loan's first one, a late
snapshot version changes the state a bounce is judged by, and a first platform B bounce removes
the loan's platform A rows.  All of these stay within a loan.  A micro-batch therefore finds the
loans it can touch, reads back everything that has arrived for them, flags their bounces
with the batch functions and replaces those loans in the result.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bouncebook.config import ReportConfig
from bouncebook.plans import nsf_events as events
from bouncebook.plans.episodes import FLAG_VERSION_COLUMNS, FLAGGED_COLUMNS, flagged_nsfs
from bouncebook.sources.schemas import SOURCE_SCHEMAS
from bouncebook.sources.store import KeyedTable
from bouncebook.streaming.streams import NSF_SCHEMA, StreamSettings, append_arrived, arrived_for, foreach_batch, source_stream

FLAGGED_SCHEMA = NSF_SCHEMA.replace("nsf_source", "is_first_nsf BOOLEAN, nsf_source")

#: What is kept of arrived rows: (source schema or columns, key that lookups use).
_ARRIVED = {
    "charges_a": (SOURCE_SCHEMAS["charges_a"], "money_transfer_id"),
    "reversals": (SOURCE_SCHEMAS["ledger"], "money_transfer_id"),
    "ids_a": ("ario_transaction_id STRING, money_transfer_id STRING, loan_id STRING", "ario_transaction_id"),
    "loans_a": ("loan_id STRING, ario_transaction_id STRING", "loan_id"),
    "charges_b": (SOURCE_SCHEMAS["charges_b"], "transaction_guid"),
    "loans_b": ("loan_id STRING, transaction_guid STRING", "loan_id"),
    "charge_details_b": (SOURCE_SCHEMAS["charge_details_b"], "nsf_transaction_guid"),
    "postings_b": (SOURCE_SCHEMAS["ledger"], "tk_transaction_guid"),
    "loan_snapshots": (SOURCE_SCHEMAS["loan_snapshots"], "driven_ubl_guid"),
}


def flagged_table(spark: SparkSession, settings: StreamSettings) -> KeyedTable:
    return KeyedTable(spark, f"{settings.root}/result", FLAGGED_SCHEMA, ("loan_id",))


def stream_flagged_nsfs(
    spark: SparkSession, paths: Mapping[str, str], settings: StreamSettings, cfg: ReportConfig | None = None,
) -> DataFrame:
    """Process what has arrived and return the flagged bounces of both platforms.

    ``paths`` names the locations of charges_a, charges_b, charge_details_b, ledger and
    loan_snapshots.  Once all rows have arrived the result equals ``flagged_nsfs`` over the whole
    tables, whatever their order, the size of the batches or restarts between them.  Rows may
    be of any age.  Bounces without a loan form one loan.
    """
    cfg = cfg or ReportConfig()
    table = flagged_table(spark, settings)
    stream = lambda name: source_stream(spark, paths[name], name, settings.max_files_per_trigger)
    ledger = stream("ledger")
    streams = {
        "charges_a": events.history_charges_a(stream("charges_a"), cfg),
        "charges_b": events.history_charges_b(stream("charges_b"), cfg),
        "charge_details_b": stream("charge_details_b"),
        # Most postings are neither; a batch keeps no more of the ledger than bounces need.
        "reversals": events.reversal_legs(ledger, cfg),
        "postings_b": events.platform_b_postings(ledger),
        # Flags are judged by closed versions only.
        "loan_snapshots": stream("loan_snapshots").where(F.col("dbt_valid_to").isNotNull()).select(*FLAG_VERSION_COLUMNS),
    }

    def arrived(name: str, keys: DataFrame) -> DataFrame:
        schema, key = _ARRIVED[name]
        return arrived_for(spark, name, schema, key, keys, settings, nulls=True)

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = {name: batch.where(F.col("__source") == name).select(f"{name}.*") for name in streams}
        new["ids_a"] = new["reversals"].select(
            F.col("correlation_guid").alias("ario_transaction_id"), "money_transfer_id", events.posting_loan().alias("loan_id")
        )
        new["loans_a"] = new["ids_a"].select("loan_id", "ario_transaction_id")
        new["loans_b"] = new["charges_b"].select(F.col("driven_loan_guid").alias("loan_id"), "transaction_guid")
        for name, rows in new.items():
            append_arrived(rows, name, _ARRIVED[name][1], batch_id, settings)

        bounces = _bounces_of(_touched_loans(new, arrived), arrived, cfg)
        if bounces:
            loans, rows = bounces
            flagged = flagged_nsfs(rows, arrived("loan_snapshots", loans), cfg)
            table.upsert(loans, flagged.select(*FLAGGED_COLUMNS), batch_id)
            loans.unpersist()
            rows.unpersist()
        batch.unpersist()

    foreach_batch(spark, streams, settings, handle)
    return table.read()


def _touched_loans(new: Mapping[str, DataFrame], arrived) -> DataFrame:
    """Loans whose bounces or snapshots a batch can change, including those a bounce moves away from.

    A bounce always belongs to a loan that one of its arrived rows names, so no earlier
    result has to be read.
    """
    transfers = new["charges_a"].select("money_transfer_id").union(new["reversals"].select("money_transfer_id"))
    ids = arrived("reversals", transfers).select("correlation_guid")
    transactions = (
        new["charges_b"].select("transaction_guid")
        .union(new["charge_details_b"].select("nsf_transaction_guid"))
        .union(new["postings_b"].select("tk_transaction_guid"))
    )
    return (
        arrived("ids_a", ids).select("loan_id")
        .union(arrived("charges_b", transactions).select("driven_loan_guid"))
        .union(new["loan_snapshots"].select("driven_ubl_guid"))
        .distinct()
    )


def _bounces_of(loans: DataFrame, arrived, cfg: ReportConfig) -> tuple[DataFrame, DataFrame] | None:
    """Those of ``loans`` that may have bounces, and all their bounces; None without such a loan."""
    loans = loans.persist()
    of_a, of_b = arrived("loans_a", loans).persist(), arrived("loans_b", loans).persist()
    bounced = of_a.select("loan_id").union(of_b.select("loan_id")).distinct().persist()
    found = None
    if not bounced.isEmpty():
        ids = of_a.select("ario_transaction_id").distinct()
        transfers = arrived("ids_a", ids).select("money_transfer_id").distinct()
        rows_a = events.platform_a_nsfs(arrived("charges_a", transfers), arrived("reversals", transfers), cfg)
        # The transfers also carry other ids, of which only a part of the legs was read.
        rows_a = rows_a.join(ids.toDF("__id"), F.col("ario_transaction_id").eqNullSafe(F.col("__id")), "left_semi")
        guids = of_b.select("transaction_guid").distinct()
        rows_b = events.platform_b_nsfs(
            arrived("charges_b", guids), arrived("charge_details_b", guids), arrived("postings_b", guids), cfg
        )
        rows = rows_a.select(*events.NSF_COLUMNS).unionByName(rows_b.select(*events.NSF_COLUMNS))
        rows = rows.join(bounced.toDF("__loan"), F.col("loan_id").eqNullSafe(F.col("__loan")), "left_semi").persist()
        rows.count()  # stored before the lookups that it is built from are released
        found = bounced, rows
    for frame in (loans, of_a, of_b):
        frame.unpersist()
    return found
