"""Maintain billing totals per encounter, including late-arriving claims.

Late claims are scattered across the table, so updating it would mean a full rewrite per batch.
Instead, each batch appends new totals for the affected encounters, which supersede the old ones.
Processed claims are stored in a table sharded by encounter id range, so the query is stateless.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wardhouse.model.source import BILLING, ENCOUNTERS
from wardhouse.model.table import BIGINT, DATE, MONEY_SUM, Field, Layout, Table
from wardhouse.operators.joins import semi_join, lacking_key
from wardhouse.operators.keys import first_per_key, last_per_key
from wardhouse.operators.screening import accepted, not_null_rules, screen
from wardhouse.plans import quarantine
from wardhouse.plans.maintenance import crowded_folders
from wardhouse.plans.measures import billing_totals
from wardhouse.session import run_concurrently
from wardhouse.sources.warehouse import Draft, Snapshot, Warehouse
from wardhouse.streaming.runner import publish_batches, read_landing, read_batch_state

SEEN_CLAIMS = Table(
    "seen_claims",
    "The claims that the billing stream has totalled.",
    BILLING.pick(
        "billing_id", "encounter_id", "claim_amount", "allowed_amount", "claim_date"
    ),
    layout=Layout(shard_by="encounter_id", sort_by=("encounter_id",)),
)

BILLING_TOTALS = Table(
    "encounter_billing_totals",
    "Billing totals per encounter. Of an encounter's rows, the one with most claims is current.",
    (
        *ENCOUNTERS.pick("encounter_id"),
        Field("claim_count", BIGINT, "Claims of any status."),
        Field("total_claim_amount", MONEY_SUM, "Amount asked."),
        Field("total_allowed_amount", MONEY_SUM, "Amount granted."),
        Field(
            "last_claim_date", DATE, "Date of the latest dated claim.", required=False
        ),
    ),
)


def stream_late_billing_totals(
    spark: SparkSession, landing_dir: str, warehouse_dir: str, every: str | None = None
) -> DataFrame:
    """Add incoming claims to the per-encounter totals and return the current totals."""
    warehouse = Warehouse(spark, warehouse_dir)
    claims = read_landing(spark, landing_dir, "billing")
    start_billing_totals(claims, warehouse, every).awaitTermination()
    return current_billing_totals(warehouse.current())


def start_billing_totals(
    claims: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start a query that deduplicates claims on ``billing_id`` and aggregates them per encounter.

    Claims with a null ``encounter_id`` are quarantined.
    """
    return publish_batches(
        claims,
        warehouse,
        "billing_totals",
        total_claims,
        every=every,
        growing=[SEEN_CLAIMS],
    )


def current_billing_totals(snapshot: Snapshot) -> DataFrame:
    """Return one row per billed encounter, as of the last published batch."""
    return _latest_totals(snapshot.read(BILLING_TOTALS))


def total_claims(draft: Draft, claims: DataFrame) -> None:
    """Append updated totals for a micro-batch's encounters, skipping claims already processed."""
    validated_claims = screen(claims, not_null_rules(["encounter_id"]))
    valid_claims = accepted(validated_claims).select(*SEEN_CLAIMS.columns)
    seen_claims = read_batch_state(
        draft, SEEN_CLAIMS, valid_claims.select("encounter_id")
    )
    new_claims = lacking_key(
        first_per_key(valid_claims, ["billing_id"], []),
        seen_claims.select("billing_id"),
    )
    new_claims = draft.append(SEEN_CLAIMS, new_claims).select(*SEEN_CLAIMS.columns)
    claims_to_sum = semi_join(
        seen_claims, new_claims.select("encounter_id").distinct()
    ).unionByName(new_claims)
    run_concurrently(
        draft.spark,
        [
            partial(draft.append, BILLING_TOTALS, billing_totals(claims_to_sum)),
            partial(quarantine.add, draft, BILLING, validated_claims),
        ],
    )
    folders_to_compact = crowded_folders(draft, BILLING_TOTALS.name)
    if folders_to_compact:
        draft.rewrite(BILLING_TOTALS, folders_to_compact, _latest_totals)


def _latest_totals(totals: DataFrame) -> DataFrame:
    return last_per_key(totals, ["encounter_id"], ["claim_count"])
