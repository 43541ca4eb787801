"""Schema, CSV ingestion and cleaning for the hospital encounters table."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.scores import binarize_label
from tallyloom.operators.cleaning import drop_incomplete_rows, drop_sparse_columns
from tallyloom.operators.features import FeatureColumns
from tallyloom.sources.csv_exports import (
    LINE_COLUMNS,
    CsvLayout,
    ParsedLines,
    scan_csv_null_tokens,
)
from tallyloom.sources.tables import Table

log = logging.getLogger(__name__)

KEY = "encounter_id"

# Only '?' marks a missing value; 'None' and 'NA' are valid test results. Empty strings count towards
# column sparsity, but do not make a row incomplete.
MISSING = "?"
SPARSE_TOKENS = (MISSING, "")
MAX_MISSING_SHARE = 0.5

# Value of ``readmitted`` that indicates readmission within 30 days.
EARLY_READMISSION = "<30"

# Source columns, grouped by feature type.
COUNT_COLUMNS = (
    "time_in_hospital",
    "num_lab_procedures",
    "num_procedures",
    "num_medications",
    "number_outpatient",
    "number_emergency",
    "number_inpatient",
    "number_diagnoses",
)
DIAGNOSIS_COLUMNS = ("diag_1", "diag_2", "diag_3")
CATEGORICAL_COLUMNS = (
    "race",
    "gender",
    "age",
    "admission_type_id",
    "discharge_disposition_id",
    "admission_source_id",
    "payer_code",
    "medical_specialty",
    "max_glu_serum",
    "a1cresult",
    "metformin",
    "repaglinide",
    "nateglinide",
    "chlorpropamide",
    "glimepiride",
    "acetohexamide",
    "glipizide",
    "glyburide",
    "tolbutamide",
    "pioglitazone",
    "rosiglitazone",
    "acarbose",
    "miglitol",
    "troglitazone",
    "tolazamide",
    "examide",
    "citoglipton",
    "insulin",
    "glyburide_metformin",
    "glipizide_metformin",
    "glimepiride_pioglitazone",
    "metformin_rosiglitazone",
    "metformin_pioglitazone",
    "med_change",
    "diabetesmed",
)

FEATURE_COLUMNS = FeatureColumns(
    COUNT_COLUMNS, CATEGORICAL_COLUMNS, DIAGNOSIS_COLUMNS, share_suffix="_freq"
)

ENCOUNTERS = Table(
    "hospital_encounters",
    {
        KEY: "bigint",
        "patient_nbr": "bigint",
        "weight": "string",
        **dict.fromkeys(COUNT_COLUMNS, "int"),
        **dict.fromkeys(DIAGNOSIS_COLUMNS, "string"),
        **{
            name: "int" if name.endswith("_id") else "string"
            for name in CATEGORICAL_COLUMNS
        },
        "readmitted": "string",
    },
)
ENCOUNTER_LINES = Table("encounter_csv_lines", LINE_COLUMNS)
ENCOUNTER_CSV = CsvLayout(
    ENCOUNTERS.columns, [MISSING], header_aliases={"change": "med_change"}
)


@dataclass(frozen=True)
class CleanEncounters:
    """Complete, labeled encounters and the names of the sparse columns dropped during cleaning."""

    rows: DataFrame
    removed_columns: list[str]


def read_encounters(
    spark: SparkSession, path: str, multi_line: bool = False
) -> ParsedLines:
    """Read an encounter export from CSV files with a header row."""
    return scan_csv_null_tokens(spark, path, ENCOUNTER_CSV, multi_line)


def label() -> Column:
    """Return the ``label`` column: 1 for readmission within 30 days, otherwise 0."""
    return binarize_label(F.col("readmitted"), EARLY_READMISSION).alias("label")


def with_missing_as_null(encounters_df: DataFrame) -> DataFrame:
    """Replace every '?' with null."""
    return encounters_df.replace(MISSING, None)


def clean_encounters(encounters_df: DataFrame) -> CleanEncounters:
    """Drop sparse columns, then incomplete rows, so that mostly empty columns do not cause rows to be dropped.

    ``readmitted`` is replaced with ``label``, and the key is the only identifier retained.
    """
    dense_df = drop_sparse_columns(
        encounters_df.select("*", label()), SPARSE_TOKENS, MAX_MISSING_SHARE
    )
    if sparse_cols := [
        name for name in encounters_df.columns if name not in dense_df.columns
    ]:
        log.warning(
            "Removed the columns that are more than half missing: %s",
            ", ".join(sparse_cols),
        )
    complete_df = drop_incomplete_rows(dense_df, [MISSING])
    return CleanEncounters(complete_df.drop("patient_nbr", "readmitted"), sparse_cols)
