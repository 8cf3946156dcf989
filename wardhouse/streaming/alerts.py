"""Emit one alert per inpatient stay once both the stay and a return encounter have arrived.

A stream-stream join would pair every stay of a high-volume patient with each of their return
encounters. Instead, each micro-batch is matched against its patients' state for the same and
adjacent periods. It adds only its stays without an alert, and the first and last encounter start
per patient and period, to that state.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardhouse.defaults import READMISSION_DAYS
from wardhouse.functions.clinical import is_discharged_stay
from wardhouse.functions.dates import period_number
from wardhouse.model.source import ENCOUNTERS
from wardhouse.model.table import BIGINT, BOOLEAN, INT, TIMESTAMP, Field, Layout, Table
from wardhouse.operators.intervals import with_follow_up
from wardhouse.operators.joins import lacking_key, unseen
from wardhouse.session import run_concurrently
from wardhouse.sources.scratch import materialize
from wardhouse.sources.warehouse import Draft, Warehouse
from wardhouse.streaming.runner import publish_batches, read_landing, read_batch_state

SEEN_PATIENT_EVENTS = Table(
    "seen_patient_moments",
    "The starts and inpatient discharges that a later batch may complete an alert with.",
    (
        *ENCOUNTERS.pick("encounter_id", "patient_id"),
        Field("moment", TIMESTAMP, "The start or the discharge."),
        Field("is_discharge", BOOLEAN, "Which of the two it is."),
        Field(
            "period",
            INT,
            "Number of the readmission-length period that holds the moment.",
        ),
    ),
    layout=Layout(partition_by="period", sort_by=("patient_id",)),
)

ALERTS = Table(
    "readmission_alerts",
    "The readmitted stays, each with one encounter by which the patient came back.",
    (
        *ENCOUNTERS.pick("encounter_id", "patient_id", "discharge_date"),
        Field("return_encounter_id", BIGINT, "The later encounter."),
        Field("return_date", TIMESTAMP, "Its start."),
    ),
)


def stream_readmission_alerts(
    spark: SparkSession, landing_dir: str, warehouse_dir: str, every: str | None = None
) -> DataFrame:
    """Generate readmission alerts from incoming encounters and return all alerts."""
    warehouse = Warehouse(spark, warehouse_dir)
    encounters = read_landing(spark, landing_dir, "encounters")
    start_readmission_alerts(encounters, warehouse, every).awaitTermination()
    return warehouse.current().read(ALERTS)


def start_readmission_alerts(
    encounters: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start a query that appends one alert per readmitted stay, regardless of arrival order."""
    return publish_batches(
        encounters,
        warehouse,
        "readmission_alerts",
        raise_alerts,
        every=every,
        growing=[SEEN_PATIENT_EVENTS, ALERTS],
    )


def raise_alerts(draft: Draft, encounters: DataFrame) -> None:
    """Append a micro-batch's new alerts and store the events that later batches may need."""
    events = materialize(
        _boundary_start_events(encounters).unionByName(_discharge_events(encounters))
    )
    lookup_periods = F.explode(
        F.sequence(F.col("period") - 1, F.col("period") + 1)
    ).alias("period")
    seen_events = read_batch_state(
        draft, SEEN_PATIENT_EVENTS, events.select("patient_id", lookup_periods)
    )
    new_events = lacking_key(events, seen_events.select("encounter_id", "is_discharge"))
    readmissions = materialize(_find_readmissions(seen_events.unionByName(new_events)))
    new_alerts = unseen(readmissions, draft.read(ALERTS).select("encounter_id"))
    alerted_discharges = readmissions.select(
        "encounter_id", F.lit(True).alias("is_discharge")
    )
    run_concurrently(
        draft.spark,
        [
            partial(draft.append, ALERTS, new_alerts),
            partial(
                draft.append,
                SEEN_PATIENT_EVENTS,
                lacking_key(new_events, alerted_discharges),
            ),
        ],
    )


def _find_readmissions(events: DataFrame) -> DataFrame:
    stays = events.filter("is_discharge").withColumnRenamed("moment", "discharge_date")
    return_encounters = events.filter("NOT is_discharge").selectExpr(
        "patient_id", "encounter_id AS return_encounter_id", "moment AS return_date"
    )
    return with_follow_up(
        stays,
        return_encounters,
        "patient_id",
        "discharge_date",
        "return_date",
        READMISSION_DAYS,
    ).dropna()


def _boundary_start_events(encounters: DataFrame) -> DataFrame:
    """Return each patient's first and last encounter start per period.

    The starts in between are redundant: none can be the only match in a readmission window.
    """
    start_event = F.struct("moment", "encounter_id")
    return (
        _patient_events(encounters, "encounter_date")
        .groupBy("patient_id", "period")
        .agg(
            F.array_distinct(F.array(F.min(start_event), F.max(start_event))).alias(
                "ends"
            )
        )
        .select(
            "patient_id", "period", F.inline("ends"), F.lit(False).alias("is_discharge")
        )
    )


def _discharge_events(encounters: DataFrame) -> DataFrame:
    stays = encounters.filter(is_discharged_stay())
    return (
        _patient_events(stays, "discharge_date")
        .distinct()
        .withColumn("is_discharge", F.lit(True))
    )


def _patient_events(encounters: DataFrame, time_column: str) -> DataFrame:
    period = period_number(time_column, READMISSION_DAYS).alias("period")
    events = encounters.select(
        "encounter_id", "patient_id", F.col(time_column).alias("moment"), period
    )
    return events.dropna()
