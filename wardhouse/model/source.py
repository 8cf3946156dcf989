"""Schemas for the encounter system's ten tables and two change logs.

All source columns except ids are nullable. ``required`` marks those that the warehouse needs to
be non-null.
"""

from dataclasses import replace

from wardhouse.model.table import (
    BIGINT,
    DATE,
    INT,
    MONEY,
    TEXT,
    TIMESTAMP,
    Field,
    Layout,
    Table,
)

ARRIVED_AT = Field(
    "arrived_at", TIMESTAMP, "When the row first landed.", required=False
)

SPECIALTIES = Table(
    "specialties",
    "Medical specialties.",
    (
        Field("specialty_id", BIGINT, "Id of the specialty in the source."),
        Field(
            "specialty_name", TEXT, "Name; several ids may share one.", max_length=100
        ),
        Field("specialty_code", TEXT, "Short code.", max_length=10),
    ),
    natural_key=("specialty_id",),
)

DEPARTMENTS = Table(
    "departments",
    "Wards and clinics.",
    (
        Field("department_id", BIGINT, "Id of the department in the source."),
        Field(
            "department_name", TEXT, "Name; several ids may share one.", max_length=100
        ),
        Field("floor", INT, "Floor, negative below ground.", between=(-32768, 32767)),
        Field("capacity", INT, "Patients it can hold at once."),
    ),
    natural_key=("department_id",),
)

DIAGNOSIS_CODES = Table(
    "diagnosis_codes",
    "The ICD-10 code list.",
    (
        Field("diagnosis_id", BIGINT, "Id of the diagnosis in the source."),
        Field(
            "icd10_code", TEXT, "ICD-10 code; several ids may share one.", max_length=10
        ),
        Field("icd10_description", TEXT, "What the code means.", max_length=200),
    ),
    natural_key=("diagnosis_id",),
)

PROCEDURE_CODES = Table(
    "procedure_codes",
    "The CPT code list.",
    (
        Field("procedure_id", BIGINT, "Id of the procedure in the source."),
        Field("cpt_code", TEXT, "CPT code; several ids may share one.", max_length=10),
        Field("cpt_description", TEXT, "What the code means.", max_length=200),
    ),
    natural_key=("procedure_id",),
)

PATIENTS = Table(
    "patients",
    "Patient registrations; one person may have several.",
    (
        Field("patient_id", BIGINT, "Id of the registration in the source."),
        Field("first_name", TEXT, "First name, as registered.", max_length=100),
        Field("last_name", TEXT, "Last name, as registered.", max_length=100),
        Field("date_of_birth", DATE, "Date of birth."),
        Field("gender", TEXT, "Gender, as one letter.", max_length=1),
        Field("mrn", TEXT, "Medical record number.", max_length=20),
    ),
    natural_key=("patient_id",),
)

PROVIDERS = Table(
    "providers",
    "Clinicians.",
    (
        Field("provider_id", BIGINT, "Id of the provider in the source."),
        Field("first_name", TEXT, "First name.", max_length=100),
        Field("last_name", TEXT, "Last name.", max_length=100),
        Field("credential", TEXT, "Credential, such as MD.", max_length=20),
        Field(
            "specialty_id", BIGINT, "The provider's specialty.", parent="specialties"
        ),
        Field(
            "department_id",
            BIGINT,
            "Home department.",
            required=False,
            parent="departments",
        ),
    ),
    natural_key=("provider_id",),
)

ENCOUNTERS = Table(
    "encounters",
    "Visits and stays.",
    (
        Field("encounter_id", BIGINT, "Id of the encounter in the source."),
        Field("patient_id", BIGINT, "Who was seen.", parent="patients"),
        Field("provider_id", BIGINT, "Who saw the patient.", parent="providers"),
        Field(
            "encounter_type", TEXT, "Mostly Outpatient, Inpatient or ER.", max_length=50
        ),
        Field("encounter_date", TIMESTAMP, "The start."),
        Field("discharge_date", TIMESTAMP, "The end, filled in later.", required=False),
        Field("department_id", BIGINT, "Where it took place.", parent="departments"),
        ARRIVED_AT,
    ),
    natural_key=("encounter_id",),
    layout=Layout(sort_by=("encounter_date",)),
)

ENCOUNTER_DIAGNOSES = Table(
    "encounter_diagnoses",
    "Links from an encounter to its diagnoses.",
    (
        Field("encounter_diagnosis_id", BIGINT, "Id of the link."),
        Field("encounter_id", BIGINT, "The encounter.", parent="encounters"),
        Field("diagnosis_id", BIGINT, "The diagnosis.", parent="diagnosis_codes"),
        Field(
            "diagnosis_sequence", INT, "Rank in the encounter; 1 is the main diagnosis."
        ),
        ARRIVED_AT,
    ),
    natural_key=("encounter_diagnosis_id",),
)

ENCOUNTER_PROCEDURES = Table(
    "encounter_procedures",
    "Links from an encounter to the procedures done.",
    (
        Field("encounter_procedure_id", BIGINT, "Id of the link."),
        Field("encounter_id", BIGINT, "The encounter.", parent="encounters"),
        Field("procedure_id", BIGINT, "The procedure.", parent="procedure_codes"),
        Field("procedure_date", DATE, "When it was done.", required=False),
        ARRIVED_AT,
    ),
    natural_key=("encounter_procedure_id",),
)

BILLING = Table(
    "billing",
    "Claims; an encounter has any number of them.",
    (
        Field("billing_id", BIGINT, "Id of the claim."),
        Field(
            "encounter_id",
            BIGINT,
            "The encounter.",
            required=False,
            parent="encounters",
        ),
        Field("claim_amount", MONEY, "Amount asked.", required=False),
        Field(
            "allowed_amount",
            MONEY,
            "Amount granted, which is the revenue.",
            required=False,
        ),
        Field("claim_date", DATE, "When the claim was made.", required=False),
        Field(
            "claim_status",
            TEXT,
            "Paid, Denied or Pending.",
            required=False,
            max_length=50,
        ),
        ARRIVED_AT,
    ),
    natural_key=("billing_id",),
    layout=Layout(sort_by=("claim_date",)),
)

CHANGE_ID = Field("change_id", BIGINT, "Id of the change, in landing order.")
CHANGED_AT = Field("changed_at", TIMESTAMP, "When the change was made.")

PATIENT_CHANGES = Table(
    "patient_changes",
    "Each change holds the whole registration as it was afterwards.",
    (CHANGE_ID, *PATIENTS.fields, CHANGED_AT, ARRIVED_AT),
    natural_key=("change_id",),
)

ENCOUNTER_CHANGES = Table(
    "encounter_changes",
    "Each insert or update holds the whole encounter as it was afterwards.",
    (
        CHANGE_ID,
        *ENCOUNTERS.pick("encounter_id"),
        Field("change_type", TEXT, "One of insert, update and delete."),
        *(
            replace(field, required=False, parent=None)
            for field in ENCOUNTERS.fields
            if field.name not in ("encounter_id", "arrived_at")
        ),
        CHANGED_AT,
        ARRIVED_AT,
    ),
    natural_key=("change_id",),
)

# Child tables of encounters: each row belongs to one encounter.
CHILD_TABLES = (ENCOUNTER_DIAGNOSES, ENCOUNTER_PROCEDURES, BILLING)

# Foreign keys in each level reference only tables in earlier levels.
TABLES_BY_DEPENDENCY_LEVEL = (
    (SPECIALTIES, DEPARTMENTS, DIAGNOSIS_CODES, PROCEDURE_CODES, PATIENTS),
    (PROVIDERS,),
    (ENCOUNTERS,),
    CHILD_TABLES,
)

BASE_TABLES = tuple(table for level in TABLES_BY_DEPENDENCY_LEVEL for table in level)
SOURCE_TABLES = {
    table.name: table for table in (*BASE_TABLES, PATIENT_CHANGES, ENCOUNTER_CHANGES)
}
