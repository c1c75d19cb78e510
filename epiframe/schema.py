"""Schemas, column roles and category spellings of the case data.

Sources are always read with these explicit schemas, so a change in the landed
files surfaces as nulls or a read error instead of a silently re-typed column.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Category spellings the jobs rely on, as the source publishes them.
YES = "SI"
NO = "NO"
UNKNOWN = "SE IGNORA"
NOT_APPLICABLE = "NO APLICA"
FEMALE = "MUJER"
MALE = "HOMBRE"
HOSPITALISED = "HOSPITALIZADO"
AMBULATORY = "AMBULATORIO"
POSITIVE_RESULT = "Positivo SARS-CoV-2"
NEGATIVE_RESULT = "No positivo SARS-CoV-2"
PENDING_RESULT = "Resultado pendiente"

# The ten condition flags, in the order the models encode them.
CONDITION_FLAGS = [
    "diabetes",
    "copd",
    "asthma",
    "immunosuppression",
    "hypertension",
    "other_condition",
    "cardiovascular",
    "obesity",
    "chronic_kidney",
    "smoking",
]

# Conditions whose outcome rate is profiled: pregnancy and the ten flags.
RATE_CONDITIONS = ["pregnancy", *CONDITION_FLAGS]

# Categorical predictors of the risk models, in encoding order, then the numeric ones.
CATEGORICAL_PREDICTORS = ["sex", "pregnancy", *CONDITION_FLAGS]
NUMERIC_PREDICTORS = ["age"]
LABEL_COLUMN = "patient_type"

# Columns a cohort row must have filled: the modelling projection.
MODELLING_COLUMNS = [*CATEGORICAL_PREDICTORS[:2], "age", *CONDITION_FLAGS, LABEL_COLUMN]
REQUIRED_FOR_COHORT = ["sex", "age", "pregnancy", *CONDITION_FLAGS, LABEL_COLUMN]

# Output column order of a cohort row.
COHORT_COLUMNS = ["case_id", "sex", "age", "pregnancy", *CONDITION_FLAGS, LABEL_COLUMN]

DATE_TEXT_COLUMNS = ["symptom_date", "admission_date", "death_date"]

CASE_COLUMNS: list[tuple[str, T.DataType]] = [
    ("case_id", T.LongType()),
    ("extract_date", T.DateType()),
    ("updated_at", T.TimestampType()),
    ("sex", T.StringType()),
    ("age", T.IntegerType()),
    ("pregnancy", T.StringType()),
    *[(c, T.StringType()) for c in CONDITION_FLAGS],
    ("pneumonia", T.StringType()),
    ("patient_type", T.StringType()),
    ("test_result", T.StringType()),
    ("state", T.StringType()),
    ("municipality", T.StringType()),
    ("symptom_date", T.StringType()),
    ("admission_date", T.StringType()),
    ("death_date", T.StringType()),
]
CASE_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in CASE_COLUMNS])
CASE_COLUMN_NAMES = [n for n, _ in CASE_COLUMNS]

# Case columns that describe a version (everything but the extract that carried it).
VERSION_COLUMNS = [c for c in CASE_COLUMN_NAMES if c != "extract_date"]

# Feed field names and the case column each one carries, in the feed's order.
FEED_FIELD_TO_CASE_COLUMN = [
    ("sexo", "sex"),
    ("edad", "age"),
    ("embarazo", "pregnancy"),
    ("diabetes", "diabetes"),
    ("epoc", "copd"),
    ("asma", "asthma"),
    ("inmusupr", "immunosuppression"),
    ("hipertension", "hypertension"),
    ("otra_com", "other_condition"),
    ("cardiovascular", "cardiovascular"),
    ("obesidad", "obesity"),
    ("renal_cronica", "chronic_kidney"),
    ("tabaquismo", "smoking"),
    ("neumonia", "pneumonia"),
    ("tipo_paciente", "patient_type"),
    ("resultado", "test_result"),
    ("entidad_res", "state"),
    ("fecha_sintomas", "symptom_date"),
    ("fecha_ingreso", "admission_date"),
    ("fecha_def", "death_date"),
]

FEED_FIELDS_SCHEMA = T.StructType(
    [
        T.StructField("id_registro", T.LongType(), True),
        T.StructField("fecha_actualizacion", T.StringType(), True),
        *[
            T.StructField(f, T.IntegerType() if f == "edad" else T.StringType(), True)
            for f, _ in FEED_FIELD_TO_CASE_COLUMN
        ],
    ]
)

FEED_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("datasetid", T.StringType(), True),
        T.StructField("recordid", T.StringType(), True),
        T.StructField("record_timestamp", T.TimestampType(), True),
        T.StructField("fields", FEED_FIELDS_SCHEMA, True),
    ]
)

API_PAGE_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType(), True),
        T.StructField("fetch_id", T.LongType(), True),
        T.StructField("fetched_at", T.TimestampType(), True),
        T.StructField("start", T.LongType(), True),
        T.StructField("rows", T.IntegerType(), True),
        T.StructField("nhits", T.LongType(), True),
        T.StructField("records", T.ArrayType(FEED_RECORD_SCHEMA, True), True),
    ]
)

SUBJECT_SCHEMA = T.StructType(
    [
        T.StructField("subject_id", T.LongType(), True),
        T.StructField("submitted_at", T.TimestampType(), True),
        T.StructField("sex", T.StringType(), True),
        T.StructField("age", T.IntegerType(), True),
        T.StructField("pregnancy", T.StringType(), True),
        *[T.StructField(c, T.StringType(), True) for c in CONDITION_FLAGS],
    ]
)

MODEL_SPEC_SCHEMA = T.StructType(
    [
        T.StructField("spec_id", T.LongType(), True),
        T.StructField("name", T.StringType(), True),
        T.StructField("categorical", T.ArrayType(T.StringType(), True), True),
        T.StructField("numeric", T.ArrayType(T.StringType(), True), True),
        T.StructField("label", T.StringType(), True),
        T.StructField("positive_label", T.StringType(), True),
        T.StructField("class_weighted", T.BooleanType(), True),
        T.StructField("selection", T.StringType(), True),
        T.StructField("fpr", T.DoubleType(), True),
        T.StructField("top_k", T.IntegerType(), True),
        T.StructField("scaled", T.BooleanType(), True),
        T.StructField("cohort", T.StringType(), True),
    ]
)
