"""Generate synthetic source tables of any size for demos and load tests.

Every random value is derived from a hash of the seed, column and row ID, so the output is
deterministic regardless of partitioning or task retries.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.functions.clinical import (
    CLAIM_STATUSES,
    EMERGENCY,
    ENCOUNTER_TYPES,
    OUTPATIENT,
)
from wardhouse.functions.dates import start_of_day
from wardhouse.model.source import BASE_TABLES
from wardhouse.model.table import Table
from wardhouse.operators.frames import empty_frame, row_counts
from wardhouse.sources.reader import Source, open_source

# Format strings applied to the row ID. Widths are minimums, so large IDs never collide.
TEXT_FORMATS = {
    "patients": {"first_name": "First%d", "last_name": "Last%d", "mrn": "MRN%06d"},
    "specialties": {"specialty_name": "Specialty %d", "specialty_code": "SP%d"},
    "departments": {"department_name": "Department %d"},
    "providers": {
        "first_name": "ProvFirst%d",
        "last_name": "ProvLast%d",
        "credential": "MD",
    },
    "diagnosis_codes": {"icd10_code": "D%05d", "icd10_description": "Diagnosis %d"},
    "procedure_codes": {"cpt_code": "P%05d", "cpt_description": "Procedure %d"},
}

# Sampling ranges for birth and event dates, as (start date, length in days).
BIRTH_DATE_SPAN = (date(1950, 1, 1), 20_000)
EVENT_DATE_SPAN = (date(2023, 1, 1), 730)

# Maximum encounter duration in hours for outpatient, emergency and all other types.
OUTPATIENT_HOURS = 6
EMERGENCY_HOURS = 12
STAY_HOURS = 240

# Sampling ranges for claim and allowed amounts.
CLAIMED, ALLOWED = (50, 10_050), (20, 8_020)


@dataclass(frozen=True)
class _RandomColumns:
    """Deterministic random columns derived from the row's ``id``, independent for each label."""

    seed: int
    table: str

    def uniform(self, label: str, low: float, high: float | Column) -> Column:
        hashed = F.xxhash64(F.lit(f"{self.seed}/{self.table}/{label}"), "id")
        return low + F.shiftrightunsigned(hashed, 11) / 2.0**53 * (high - low)

    def whole(self, label: str, low: int, high: int) -> Column:
        """Round a uniform sample to the nearest integer; the endpoints are half as likely."""
        return F.rint(self.uniform(label, low, high)).cast("long")

    def choice(self, label: str, options: tuple[str, ...]) -> Column:
        return F.get(
            F.lit(list(options)), self.whole(label, 0, len(options) - 1).cast("int")
        )

    def day(self, label: str, start_date: date, days: int) -> Column:
        return F.date_add(F.lit(start_date), self.whole(label, 0, days).cast("int"))

    def moment(self, label: str, start: Column, hours: int | Column) -> Column:
        return start + F.make_dt_interval(secs=self.uniform(label, 0, hours * 3600))


def synthetic_source(spark: SparkSession, rows: int = 10_000, seed: int = 0) -> Source:
    """Generate the ten base tables with ``rows`` rows each, plus empty change logs.

    The data contains no nulls or orphaned foreign keys.
    """

    def generate(table: Table) -> DataFrame:
        if table not in BASE_TABLES:
            return empty_frame(spark, table.schema)
        draws = _RandomColumns(seed, table.name)
        columns = {
            table.primary_key: F.col("id"),
            **{
                field.name: draws.whole(field.name, 1, rows)
                for field in table.foreign_keys
            },
            **generate_text_columns(table.name),
        }
        if table.name in _ATTRIBUTES:
            columns |= _ATTRIBUTES[table.name](draws)
        return spark.range(1, rows + 1).withColumns(columns).to(table.schema)

    return Source(spark, generate)


def generate_source(
    spark: SparkSession, target_dir: str, rows: int = 10_000, seed: int = 0
) -> DataFrame:
    """Write synthetic source tables to a new folder and return their row counts."""
    for name, df in synthetic_source(spark, rows, seed).items():
        df.write.parquet(f"{target_dir}/{name}.parquet")
    written_tables = open_source(spark, target_dir)
    return row_counts(
        spark, {name: {"row_count": df} for name, df in written_tables.items()}
    )


def generate_text_columns(table_name: str) -> dict[str, Column]:
    """Build a table's string columns from the ``id`` column."""
    formats = TEXT_FORMATS.get(table_name, {})
    return {
        column: F.format_string(pattern, "id") for column, pattern in formats.items()
    }


def _patients(draws: _RandomColumns) -> dict[str, Column]:
    return {
        "date_of_birth": draws.day("birth", *BIRTH_DATE_SPAN),
        "gender": draws.choice("gender", ("M", "F")),
    }


def _departments(_: _RandomColumns) -> dict[str, Column]:
    return {"floor": F.col("id") % 10 + 1, "capacity": F.col("id") % 100 + 10}


def _encounters(draws: _RandomColumns) -> dict[str, Column]:
    first_day, days = EVENT_DATE_SPAN
    encounter_type = draws.choice("type", ENCOUNTER_TYPES)
    start = draws.moment("start", start_of_day(first_day), days * 24)
    max_hours = (
        F.when(encounter_type == OUTPATIENT, OUTPATIENT_HOURS)
        .when(encounter_type == EMERGENCY, EMERGENCY_HOURS)
        .otherwise(STAY_HOURS)
    )
    return {
        "encounter_type": encounter_type,
        "encounter_date": start,
        "discharge_date": draws.moment("end", start, max_hours),
        "arrived_at": start,
    }


def _encounter_diagnoses(draws: _RandomColumns) -> dict[str, Column]:
    return {
        "diagnosis_sequence": draws.whole("sequence", 1, 4),
        "arrived_at": draws.day("arrival", *EVENT_DATE_SPAN),
    }


def _encounter_procedures(draws: _RandomColumns) -> dict[str, Column]:
    procedure_date = draws.day("done", *EVENT_DATE_SPAN)
    return {"procedure_date": procedure_date, "arrived_at": procedure_date}


def _billing(draws: _RandomColumns) -> dict[str, Column]:
    claim_date = draws.day("claimed", *EVENT_DATE_SPAN)
    return {
        "claim_amount": draws.uniform("asked", *CLAIMED),
        "allowed_amount": draws.uniform("granted", *ALLOWED),
        "claim_date": claim_date,
        "claim_status": draws.choice("status", CLAIM_STATUSES),
        "arrived_at": claim_date,
    }


_ATTRIBUTES = {
    "patients": _patients,
    "departments": _departments,
    "encounters": _encounters,
    "encounter_diagnoses": _encounter_diagnoses,
    "encounter_procedures": _encounter_procedures,
    "billing": _billing,
}
