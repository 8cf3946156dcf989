"""Streaming diagnosis-procedure pair counts from two link streams that may arrive months apart."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardhouse.model.source import DIAGNOSIS_CODES, ENCOUNTERS, PROCEDURE_CODES
from wardhouse.model.table import BIGINT, BOOLEAN, Field, Layout, Table
from wardhouse.operators.frames import union_all
from wardhouse.operators.joins import lacking_key
from wardhouse.operators.pairs import add_counts, count_pair_changes
from wardhouse.reports.codes import COUNT, tagged_links
from wardhouse.session import run_concurrently
from wardhouse.sources.scratch import materialize
from wardhouse.sources.warehouse import Draft, Warehouse
from wardhouse.streaming.runner import publish_batches, read_landing, read_batch_state

SEEN_LINKS = Table(
    "seen_code_links",
    "The distinct links that the pair stream has counted.",
    (
        *ENCOUNTERS.pick("encounter_id"),
        Field("code_id", BIGINT, "The diagnosis or the procedure."),
        Field("is_diagnosis", BOOLEAN, "Which of the two it is."),
    ),
    layout=Layout(shard_by="encounter_id", sort_by=("encounter_id",)),
)

LINKED_PAIRS = Table(
    "linked_code_pairs",
    "How many encounter ids are linked to both a diagnosis and a procedure.",
    (
        *DIAGNOSIS_CODES.pick("diagnosis_id"),
        *PROCEDURE_CODES.pick("procedure_id"),
        Field(COUNT, BIGINT, "Distinct encounter ids."),
    ),
)


def stream_pair_counts(
    spark: SparkSession, landing_dir: str, warehouse_dir: str, every: str | None = None
) -> DataFrame:
    """Update pair counts from the landing directory and return all counts when the query ends."""
    warehouse = Warehouse(spark, warehouse_dir)
    diagnoses = read_landing(spark, landing_dir, "encounter_diagnoses")
    procedures = read_landing(spark, landing_dir, "encounter_procedures")
    start_pair_counts(diagnoses, procedures, warehouse, every).awaitTermination()
    return warehouse.current().read(LINKED_PAIRS)


def start_pair_counts(
    diagnoses: DataFrame,
    procedures: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Start the query that updates pair counts. Referenced encounters and codes need not exist."""

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        link_dfs = (
            batch_df.select("encounter_id", c) for c in ("diagnosis_id", "procedure_id")
        )
        count_links(draft, tagged_links(*link_dfs).dropna())

    links = union_all([diagnoses, procedures])
    return publish_batches(
        links,
        warehouse,
        "pair_counts",
        process_batch,
        every=every,
        growing=[SEEN_LINKS],
    )


def count_links(draft: Draft, links: DataFrame) -> None:
    """Increment pair counts from a batch of links, ignoring duplicate and already seen links."""
    seen_links = read_batch_state(draft, SEEN_LINKS, links.select("encounter_id"))
    new_links = materialize(lacking_key(links.distinct(), seen_links))
    before = _split_links_by_type(seen_links)
    after = _split_links_by_type(seen_links.unionByName(new_links))
    count_deltas = count_pair_changes(before, after, "encounter_id", COUNT)
    counts = add_counts([draft.read(LINKED_PAIRS), count_deltas], COUNT)
    run_concurrently(
        draft.spark,
        [
            partial(draft.replace, LINKED_PAIRS, counts),
            partial(draft.append, SEEN_LINKS, new_links),
        ],
    )


def _split_links_by_type(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    is_diagnosis = F.col("is_diagnosis")
    code_id = F.col("code_id")
    return (
        links.filter(is_diagnosis).select(
            "encounter_id", code_id.alias("diagnosis_id")
        ),
        links.filter(~is_diagnosis).select(
            "encounter_id", code_id.alias("procedure_id")
        ),
    )
