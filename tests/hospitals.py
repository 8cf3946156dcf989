"""Source tables for the tests. All people, record numbers and claims are synthetic."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from wardhouse.model.source import SOURCE_TABLES

HospitalTables = dict[str, list[dict]]

ARRIVAL_TIME = datetime(2024, 3, 25)


def at(text: str) -> datetime:
    """Parse "MM-DD" or "MM-DD HH:MM" as a datetime in 2024."""
    return datetime.fromisoformat(f"2024-{text}")


def on(text: str) -> date:
    return at(text).date()


def row(table: str, *values: object, **overrides: object) -> dict:
    """Build a row from positional values in schema order, plus keyword overrides.

    ``arrived_at`` defaults to ``ARRIVAL_TIME``; other omitted columns are null.
    """
    columns = SOURCE_TABLES[table].columns
    defaults = {
        name: ARRIVAL_TIME if name == "arrived_at" else None for name in columns
    }
    return defaults | dict(zip(columns, values)) | overrides


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(SOURCE_TABLES[table].schema)), path
    )


def write_source(source_dir: Path, hospital: HospitalTables) -> str:
    """Write all twelve tables, empty if missing from ``hospital``, and return the directory."""
    for table in SOURCE_TABLES:
        write_rows(source_dir / f"{table}.parquet", table, hospital.get(table, []))
    return str(source_dir)


def hospital_as_of(hospital: HospitalTables, day: date) -> HospitalTables:
    """Return a snapshot of the tables as of the start of ``day``.

    Rows that have not arrived yet are dropped, and future discharge dates are set to null.
    """
    cutoff = datetime.combine(day, datetime.min.time())
    snapshot = {
        table: [dict(r) for r in rows if r.get("arrived_at", datetime.min) < cutoff]
        for table, rows in hospital.items()
    }
    for encounter in snapshot["encounters"]:
        if (encounter["discharge_date"] or cutoff) >= cutoff:
            encounter["discharge_date"] = None
    return snapshot


def make_small_hospital() -> HospitalTables:
    """Build a ten-encounter dataset covering every way source and star schema results differ."""
    tables = {
        "specialties": [(1, "Cardio", "C"), (2, "Ortho", "O")],
        "departments": [(1, "Main", 1, 10)],
        "patients": [
            (1, "Ana", "One", date(2008, 2, 29), "F", "M1"),
            (2, "Ben", "Two", date(2008, 2, 28), "M", "M2"),
            (3, "Cy", "Three", date(1961, 2, 28), "M", "M3"),
            (4, "Di", "Four", date(1976, 3, 1), "F", "M4"),
            (5, "Ed", "Five", date(1961, 3, 1), "M", "M5"),
        ],
        "providers": [
            (1, "Pat", "Heart", "MD", 1, 1),
            (2, "Sam", "Bone", "DO", 2, None),
            (3, "Lee", "Loose", "MD", None, 1),
        ],
        "diagnosis_codes": [
            (1, "A01", "First"),
            (2, "B02", "Second"),
            (3, "A01", "First again"),
        ],
        "procedure_codes": [(1, "P1", "First"), (2, "P2", "Second")],
        "encounters": [
            (1, 1, 1, "Inpatient", at("01-01 08:00"), at("01-03 10:00"), 1),
            (2, 1, 2, "ER", at("01-03 20:00"), at("01-04 01:00"), 1),
            (3, 2, 2, "Inpatient", at("01-05 09:00"), at("01-10 09:00"), 1),
            (4, 2, 1, "Outpatient", at("02-09 15:00"), at("02-09 16:00"), 1),
            (5, 3, 1, "Inpatient", at("01-20 12:00"), None, 1),
            (6, 4, 2, "Inpatient", at("03-10 08:00"), at("03-12 08:00"), 1),
            (7, 4, 2, "ER", at("03-15 08:00"), at("03-14 08:00"), 1),
            (8, 5, 3, "Outpatient", at("01-15 10:00"), at("01-15 11:00"), 1),
            (9, 5, 1, "Outpatient", at("01-16 10:00"), at("01-16 11:00"), None),
            (10, 3, 1, "Inpatient", at("01-02 00:00"), at("01-04 00:00"), 1),
        ],
        "encounter_diagnoses": [
            (1, 1, 1, 1),
            (2, 1, 1, 2),
            (3, 1, 2, 3),
            (4, 3, 1, 1),
            (5, 3, 3, 2),
        ],
        "encounter_procedures": [
            (1, 1, 1, on("01-02")),
            (2, 3, 1, None),
            (3, 3, 2, on("01-06")),
        ],
        "billing": [
            (1, 1, 100, 80, on("01-05"), "Paid"),
            (2, 1, 50, 40, on("02-02"), "Denied"),
            (3, 3, 200, 150, on("03-20"), "Pending"),
            (4, 4, 30, None, on("03-01"), "Pending"),
            (5, 9, 10, 5, on("01-17"), "Paid"),
        ],
    }
    return {
        table: [row(table, *values) for values in rows]
        for table, rows in tables.items()
    }


def make_dirty_hospital(seed: int = 7) -> HospitalTables:
    """Generate deliberately dirty, low-cardinality tables with many ties and boundary cases.

    Any column may be null, ids include the int64 minimum and maximum, and each choice is skewed
    so that its first value gets about a third of the rows.
    """
    rng = random.Random(seed)

    def pick(*options: object) -> object:
        u = rng.random()
        return None if u < 0.04 else options[0] if u < 0.33 else rng.choice(options)

    def random_ids(count: int) -> list[int]:
        return [*rng.sample(range(-count, 3 * count), count - 2), 2**63 - 1, -(2**63)]

    def random_ts() -> datetime:
        days = rng.choice(
            (0, 1, 7, 30, 31, 60, 90, 357, 364, 365)
        ) + 30 * rng.randrange(3)
        jitter = timedelta(microseconds=rng.choice((0, 0, 0, 1, -1)))
        return (
            datetime(2025, 1, 8) + timedelta(days, hours=rng.choice((0, 2.5))) + jitter
        )

    def random_date() -> date | None:
        return pick(random_ts().date())

    def random_amount() -> Decimal | None:
        return pick(*map(Decimal, _AMOUNTS))

    def random_patient() -> tuple:
        birth_date = pick(*map(date.fromisoformat, _BIRTHS))
        mrn = pick(f"M{rng.randrange(40)}", f" m{rng.randrange(40)}", "", "M" * 21)
        return pick(*_NAMES), pick(*_NAMES[2:]), birth_date, pick("F", "M", "f"), mrn

    def random_encounter() -> tuple:
        start = random_ts()
        end = start + timedelta(hours=rng.choice((0, 2.5, 24, 168, 720, -24, -2.5)))
        encounter_type = pick(
            "Inpatient", "ER", "ER", "Outpatient", "inpatient", "", "T" * 51
        )
        foreign_keys = pick(*patients, 901, 902), pick(*providers, 900)
        return (
            *foreign_keys,
            encounter_type,
            pick(start),
            pick(end, end, end, None),
            pick(*departments, 900),
        )

    def random_bridge_keys(code_ids: list[int]) -> tuple:
        return pick(*encounters[:120], 9001), pick(*code_ids, 900)

    specialties = random_ids(6)
    departments = random_ids(6)
    providers = random_ids(12)
    patients = random_ids(40)
    diagnoses = random_ids(9)
    procedures = random_ids(7)
    encounters = random_ids(400)
    operations = ("update", "insert", "delete", "UPDATE")
    tables = {
        "specialties": [(i, name, "S") for i, name in zip(specialties, _SPECIALTIES)],
        "departments": [
            (i, "Ward", -1, capacity)
            for i, capacity in zip(departments, (3, 0, -1, 1, 2, None))
        ],
        "providers": [
            (
                i,
                pick(*_NAMES),
                "Doc",
                pick("MD", " "),
                pick(*specialties, 900),
                pick(*departments),
            )
            for i in providers
        ],
        "patients": [(i, *random_patient()) for i in patients],
        "diagnosis_codes": [
            (i, code, pick("Text")) for i, code in zip(diagnoses, _CODES)
        ],
        "procedure_codes": [
            (i, code, pick("Text")) for i, code in zip(procedures, _CODES)
        ],
        "encounters": [(i, *random_encounter(), random_ts()) for i in encounters],
        "encounter_diagnoses": [
            (i, *random_bridge_keys(diagnoses), pick(1, 2, 0, 99, -1), random_ts())
            for i in random_ids(700)
        ],
        "encounter_procedures": [
            (i, *random_bridge_keys(procedures), random_date(), random_ts())
            for i in random_ids(500)
        ],
        "billing": [
            (
                i,
                pick(*encounters, 9001),
                random_amount(),
                random_amount(),
                random_date(),
                pick(*_STATUSES),
                random_ts(),
            )
            for i in random_ids(600)
        ],
        "patient_changes": [
            (i, pick(*patients, 901), *random_patient(), pick(random_ts()), random_ts())
            for i in random_ids(150)
        ],
        "encounter_changes": [
            (
                i,
                pick(*encounters[1:60], 9001),
                pick(*operations),
                *random_encounter(),
                pick(random_ts()),
                random_ts(),
            )
            for i in random_ids(150)
        ],
    }
    for change_log in ("patient_changes", "encounter_changes"):
        tables[change_log] += rng.choices(tables[change_log], k=20)
    return {
        table: [row(table, *values) for values in rows]
        for table, rows in tables.items()
    }


_NAMES = ("Ana", " ana ", "Ánä", "", "𠮷" * 100, "N" * 101, "Bo", "Cy", "Di")
_BIRTHS = (
    "1980-06-15",
    "2008-02-29",
    "2008-02-28",
    "1961-01-08",
    "1901-01-01",
    "2028-02-29",
)
_CODES = ("A01.1", "A01.1", " a01.2", None, "Ｂ02", "𠮷02", "", "C03", "D" * 11)
_SPECIALTIES = ("Heart", "Heart", "heart ", "É", "", None)
_AMOUNTS = ("100.00", "100.01", "-100.00", "0.00", "0.07", "-0.05", "9999999")
_STATUSES = ("Paid", "Denied", "Pending", " DENIED ", "Appealed", "")
