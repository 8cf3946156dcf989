"""Incrementally update the monthly encounter report as encounters arrive for any month.

Structured Streaming has no exact distinct count, and its ``dropDuplicates`` shuffles every
duplicate of a key to one task. Instead, counted encounters are stored partitioned by month, and
each micro-batch adds only the patients not yet counted in the affected months.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from wardhouse.functions.dates import date_key, month_start
from wardhouse.functions.numbers import coalesce_zero
from wardhouse.model.source import ENCOUNTERS, SPECIALTIES
from wardhouse.model.table import BIGINT, DATE, INT, Field, Layout, Table
from wardhouse.operators.frames import union_all
from wardhouse.operators.joins import lacking_key, unseen
from wardhouse.reports.common import with_specialty_name
from wardhouse.reports.source import MONTHLY_GROUP
from wardhouse.session import run_concurrently
from wardhouse.sources.reader import Source, SourceLike, open_source
from wardhouse.sources.scratch import materialize
from wardhouse.sources.warehouse import Draft, Warehouse
from wardhouse.streaming.runner import publish_batches, read_landing

MONTHLY_ENCOUNTERS = Table(
    "monthly_encounters",
    "Encounters and distinct patients per month, specialty and type. Nulls form groups.",
    (
        Field("month_start", DATE, "First day of the start month.", required=False),
        *SPECIALTIES.pick("specialty_name"),
        *ENCOUNTERS.pick("encounter_type"),
        Field("total_encounters", BIGINT, "Encounters."),
        Field("unique_patients", BIGINT, "Distinct patients, exactly."),
    ),
)

_GROUP_TYPE = StructType([MONTHLY_ENCOUNTERS.schema[name] for name in MONTHLY_GROUP])

COUNTED_ENCOUNTERS = Table(
    "counted_encounters",
    "The encounters that the monthly report has counted.",
    (
        *ENCOUNTERS.pick("encounter_id", "patient_id"),
        Field(
            "report_row",
            _GROUP_TYPE,
            "Its group, as a struct so that nulls match in joins.",
        ),
        Field(
            "month_key", INT, "Date key of the month's first day; 0 without a start."
        ),
    ),
    layout=Layout(partition_by="month_key", sort_by=("encounter_id",)),
)


def stream_monthly_encounters(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str,
    source: SourceLike,
    every: str | None = None,
) -> DataFrame:
    """Aggregate incoming encounters into the monthly report and return the report."""
    warehouse = Warehouse(spark, warehouse_dir)
    encounters = read_landing(spark, landing_dir, "encounters")
    source_tables = open_source(spark, source)
    start_monthly_encounters(
        encounters, source_tables, warehouse, every
    ).awaitTermination()
    return warehouse.current().read(MONTHLY_ENCOUNTERS)


def start_monthly_encounters(
    encounters: DataFrame,
    source: Source,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that updates the report with encounters whose provider and specialty exist."""

    def process_batch(draft: Draft, batch: DataFrame) -> None:
        count_encounters(draft, with_specialty_name(batch, source))

    return publish_batches(
        encounters,
        warehouse,
        "monthly_encounters",
        process_batch,
        every=every,
        growing=[COUNTED_ENCOUNTERS],
    )


def count_encounters(draft: Draft, encounters: DataFrame) -> None:
    """Add a micro-batch to the report, skipping encounters that were already counted."""
    deduplicated = materialize(
        encounters.withColumn("month_start", month_start("encounter_date"))
        .withColumn("report_row", F.struct(*MONTHLY_GROUP))
        .withColumn("month_key", coalesce_zero(date_key("month_start")))
        .select(*COUNTED_ENCOUNTERS.columns)
        .distinct()
    )
    new_encounters = unseen(
        deduplicated, draft.read(COUNTED_ENCOUNTERS).select("encounter_id")
    )
    patient_group_keys = deduplicated.drop("encounter_id").dropna().distinct()
    seen_keys = (
        draft.matching(COUNTED_ENCOUNTERS, patient_group_keys)
        .select(*patient_group_keys.columns)
        .distinct()
    )
    increments = union_all(
        [
            new_encounters.selectExpr("report_row.*", "1 AS total_encounters"),
            lacking_key(patient_group_keys, seen_keys).selectExpr(
                "report_row.*", "1 AS unique_patients"
            ),
        ]
    )
    report = (
        union_all([draft.read(MONTHLY_ENCOUNTERS), increments])
        .groupBy(*MONTHLY_GROUP)
        .agg(
            F.sum("total_encounters").alias("total_encounters"),
            coalesce_zero(F.sum("unique_patients")).alias("unique_patients"),
        )
    )
    run_concurrently(
        draft.spark,
        [
            partial(draft.replace, MONTHLY_ENCOUNTERS, report),
            partial(draft.append, COUNTED_ENCOUNTERS, new_encounters),
        ],
    )
