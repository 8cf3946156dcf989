"""The star schema: eight dimensions, the encounter fact, two bridge tables and the pair counts."""

from wardhouse.model import source
from wardhouse.model.table import (
    BIGINT,
    BOOLEAN,
    DATE,
    INT,
    MONEY,
    SMALLINT,
    TEXT,
    TIMESTAMP,
    Field,
    Layout,
    Table,
)

FACT_KEY = "fact_encounter_key"
MONTH = "encounter_month"

_MONTH_FIELD = Field(
    MONTH, DATE, "First day of the month in which the encounter started."
)
_FACT_KEY_FIELD = Field(
    FACT_KEY, BIGINT, "The encounter's fact.", parent="fact_encounters"
)


def _surrogate_key_field(name: str) -> Field:
    return Field(name, BIGINT, "Surrogate key.")


DIM_DATE = Table(
    "dim_date",
    "Every day from the first event to the last.",
    (
        Field("date_key", INT, "The day as the number yyyyMMdd."),
        Field("calendar_date", DATE, "The day."),
        Field("year", SMALLINT, "Calendar year, not the ISO week's year."),
        Field("quarter", SMALLINT, "Quarter of the year.", between=(1, 4)),
        Field("month_number", SMALLINT, "Month of the year.", between=(1, 12)),
        Field("month_name", TEXT, "English three-letter name.", max_length=15),
        Field("day_of_month", SMALLINT, "Day of the month.", between=(1, 31)),
        Field("day_of_week", SMALLINT, "Monday is 1 and Sunday 7.", between=(1, 7)),
        Field("week_of_year", SMALLINT, "ISO week.", between=(1, 53)),
        Field("is_weekend", BOOLEAN, "True on Saturday and Sunday."),
    ),
    natural_key=("date_key",),
)

DIM_PATIENT = Table(
    "dim_patient",
    "Each patient registration with its current attributes.",
    (
        _surrogate_key_field("patient_key"),
        *source.PATIENTS.pick(
            "patient_id", "mrn", "first_name", "last_name", "date_of_birth", "gender"
        ),
        Field("age_years", SMALLINT, "Completed years on the load's as-of date."),
        Field("age_group", TEXT, "0-17, 18-34, 35-49, 50-64 or 65+.", max_length=20),
        Field(
            "last_changed_at", TIMESTAMP, "Time of the change in force.", required=False
        ),
        Field("last_change_id", BIGINT, "Id of the change in force.", required=False),
    ),
    natural_key=("patient_id",),
    surrogate_key="patient_key",
    layout=Layout(shard_by="patient_id", sort_by=("patient_id",)),
)

DIM_PROVIDER = Table(
    "dim_provider",
    "Clinicians. Their specialty is a dimension of its own.",
    (
        _surrogate_key_field("provider_key"),
        *source.PROVIDERS.pick("provider_id", "first_name", "last_name"),
        Field(
            "provider_name", TEXT, "First name, a space and last name.", max_length=201
        ),
        *source.PROVIDERS.pick("credential"),
    ),
    natural_key=("provider_id",),
    surrogate_key="provider_key",
    layout=Layout(sort_by=("provider_id",)),
)

DIM_SPECIALTY = Table(
    "dim_specialty",
    "Medical specialties.",
    (_surrogate_key_field("specialty_key"), *source.SPECIALTIES.fields),
    natural_key=("specialty_id",),
    surrogate_key="specialty_key",
    layout=Layout(sort_by=("specialty_id",)),
)

DIM_DEPARTMENT = Table(
    "dim_department",
    "Wards and clinics.",
    (
        _surrogate_key_field("department_key"),
        *source.DEPARTMENTS.pick("department_id", "department_name"),
        Field("floor", SMALLINT, "Floor, negative below ground."),
        *source.DEPARTMENTS.pick("capacity"),
    ),
    natural_key=("department_id",),
    surrogate_key="department_key",
    layout=Layout(sort_by=("department_id",)),
)

DIM_ENCOUNTER_TYPE = Table(
    "dim_encounter_type",
    "Every type that an encounter has used, exactly as written.",
    (
        _surrogate_key_field("encounter_type_key"),
        Field(
            "encounter_type_name",
            TEXT,
            "Mostly Outpatient, Inpatient or ER.",
            max_length=50,
        ),
    ),
    natural_key=("encounter_type_name",),
    surrogate_key="encounter_type_key",
    layout=Layout(sort_by=("encounter_type_name",)),
)

DIM_DIAGNOSIS = Table(
    "dim_diagnosis",
    "The ICD-10 code list.",
    (_surrogate_key_field("diagnosis_key"), *source.DIAGNOSIS_CODES.fields),
    natural_key=("diagnosis_id",),
    surrogate_key="diagnosis_key",
    layout=Layout(sort_by=("diagnosis_id",)),
)

DIM_PROCEDURE = Table(
    "dim_procedure",
    "The CPT code list.",
    (_surrogate_key_field("procedure_key"), *source.PROCEDURE_CODES.fields),
    natural_key=("procedure_id",),
    surrogate_key="procedure_key",
    layout=Layout(sort_by=("procedure_id",)),
)

FACT = Table(
    "fact_encounters",
    "One row per encounter, with its code counts, billing totals and length of stay.",
    (
        _surrogate_key_field(FACT_KEY),
        *source.ENCOUNTERS.pick("encounter_id"),
        Field("encounter_date_key", INT, "Day of the start.", parent="dim_date"),
        Field(
            "discharge_date_key",
            INT,
            "Day of the end.",
            required=False,
            parent="dim_date",
        ),
        Field("patient_key", BIGINT, "Who was seen.", parent="dim_patient"),
        Field("provider_key", BIGINT, "Who saw the patient.", parent="dim_provider"),
        Field(
            "specialty_key", BIGINT, "The provider's specialty.", parent="dim_specialty"
        ),
        Field(
            "department_key", BIGINT, "Where it took place.", parent="dim_department"
        ),
        Field(
            "encounter_type_key",
            BIGINT,
            "Kind of encounter.",
            parent="dim_encounter_type",
        ),
        Field("diagnosis_count", INT, "Diagnosis links, repeats included.", default=0),
        Field("procedure_count", INT, "Procedure links, repeats included.", default=0),
        Field("total_claim_amount", MONEY, "Asked in claims of any status.", default=0),
        Field(
            "total_allowed_amount", MONEY, "Granted in claims of any status.", default=0
        ),
        Field(
            "length_of_stay_days",
            INT,
            "Discharge day minus start day, or 0.",
            default=0,
        ),
        Field("has_billing", BOOLEAN, "Whether there is any claim.", default=False),
        _MONTH_FIELD,
    ),
    natural_key=("encounter_id",),
    surrogate_key=FACT_KEY,
    layout=Layout(
        partition_by=MONTH,
        sort_by=("encounter_date_key", "specialty_key", "patient_key", "encounter_id"),
        bloom_filters=("patient_key", "encounter_id"),
        dense=True,
    ),
)

BRIDGE_DIAGNOSES = Table(
    "bridge_encounter_diagnoses",
    "Each diagnosis once per fact.",
    (
        _surrogate_key_field("bridge_encounter_diagnosis_key"),
        _FACT_KEY_FIELD,
        Field("diagnosis_key", BIGINT, "The diagnosis.", parent="dim_diagnosis"),
        *source.ENCOUNTER_DIAGNOSES.pick("diagnosis_sequence"),
        _MONTH_FIELD,
    ),
    natural_key=(FACT_KEY, "diagnosis_key"),
    surrogate_key="bridge_encounter_diagnosis_key",
    layout=Layout(
        partition_by=MONTH,
        sort_by=("diagnosis_key", FACT_KEY),
        bloom_filters=(FACT_KEY,),
        dense=True,
    ),
)

BRIDGE_PROCEDURES = Table(
    "bridge_encounter_procedures",
    "Each procedure once per fact.",
    (
        _surrogate_key_field("bridge_encounter_procedure_key"),
        _FACT_KEY_FIELD,
        Field("procedure_key", BIGINT, "The procedure.", parent="dim_procedure"),
        Field(
            "procedure_date_key",
            INT,
            "First day done.",
            required=False,
            parent="dim_date",
        ),
        _MONTH_FIELD,
    ),
    natural_key=(FACT_KEY, "procedure_key"),
    surrogate_key="bridge_encounter_procedure_key",
    layout=Layout(
        partition_by=MONTH,
        sort_by=("procedure_key", FACT_KEY),
        bloom_filters=(FACT_KEY,),
        dense=True,
    ),
)

PAIR_COUNTS = Table(
    "fact_diag_proc_pairs",
    "How many facts have both a diagnosis and a procedure.",
    (
        Field("diagnosis_key", BIGINT, "The diagnosis.", parent="dim_diagnosis"),
        Field("procedure_key", BIGINT, "The procedure.", parent="dim_procedure"),
        Field("encounter_count", BIGINT, "Facts bridged to both."),
    ),
    natural_key=("diagnosis_key", "procedure_key"),
    layout=Layout(sort_by=("diagnosis_key", "procedure_key")),
)

STAR_TABLES = {
    table.name: table
    for table in (
        DIM_DATE,
        DIM_PATIENT,
        DIM_PROVIDER,
        DIM_SPECIALTY,
        DIM_DEPARTMENT,
        DIM_ENCOUNTER_TYPE,
        DIM_DIAGNOSIS,
        DIM_PROCEDURE,
        FACT,
        BRIDGE_DIAGNOSES,
        BRIDGE_PROCEDURES,
        PAIR_COUNTS,
    )
}
