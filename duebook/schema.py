"""Column names, types and roles for the obligations dataset.

Schemas are declared explicitly, never inferred. Deliveries are read as strings so that
invalid values can be counted and reported instead of failing the load.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Delivery columns, in source system order.
RAW_COLUMNS = (
    "anio",
    "mes",
    "tipo_de_registro",
    "tipo_de_sujeto",
    "nombre_completo",
    "identificacion6",
    "identificacion2",
    "fecha_de_nacimiento",
    "sexo",
    "tipo_de_obligacion",
    "moneda",
    "numero_de_obligacion",
    "fecha_de_otorgamiento",
    "fecha_de_vencimiento",
    "periodo_de_pago",
    "estado",
    "sub_estado",
    "calificacion",
    "numero_dias_mora",
    "valor_limite",
    "valor_saldo_total",
    "valor_mora_total",
    "valor_cuota",
    "tipo_de_deudor",
    "cod_activo",
    "fecha_inicio_mora_k",
    "fecha_inicio_mora_i",
    "destino",
    "tipo_prestamo",
    "fecha_ultimo_pago_k",
    "fecha_ultimo_pago_i",
    "fecha_de_cancelacion",
)

PERIOD_COLUMNS = ("anio", "mes")
OBLIGATION_KEY = ("numero_de_obligacion", *PERIOD_COLUMNS)

INTEGER_COLUMNS = (*PERIOD_COLUMNS, "numero_dias_mora")
AMOUNT_COLUMNS = tuple(name for name in RAW_COLUMNS if name.startswith("valor_"))
DATE_COLUMNS = tuple(name for name in RAW_COLUMNS if name.startswith("fecha_"))
TYPED_COLUMNS = (*INTEGER_COLUMNS, *AMOUNT_COLUMNS, *DATE_COLUMNS)

# PII columns that identify a person or a loan. They must not appear in reports, models or scores.
PERSONAL_COLUMNS = (
    "nombre_completo",
    "identificacion6",
    "identificacion2",
    "numero_de_obligacion",
)

CODE_COLUMNS = tuple(
    name for name in RAW_COLUMNS if name not in TYPED_COLUMNS + PERSONAL_COLUMNS
)

# Lender-assigned codes for an obligation's repayment status.
STATUS_COLUMNS = ("estado", "sub_estado", "calificacion")

LABEL_COLUMN = "label"

# Columns that define the risk label or follow from it; using them as predictors would cause target leakage.
LEAKAGE_COLUMNS = (
    *STATUS_COLUMNS,
    "numero_dias_mora",
    "valor_mora_total",
    "fecha_inicio_mora_k",
    "fecha_inicio_mora_i",
    "fecha_ultimo_pago_k",
    "fecha_ultimo_pago_i",
    "fecha_de_cancelacion",
)

# Model inputs, in feature vector order.
CATEGORICAL_PREDICTORS = (
    "sexo",
    "tipo_de_registro",
    "tipo_de_sujeto",
    "tipo_de_obligacion",
    "moneda",
    "periodo_de_pago",
    "tipo_de_deudor",
    "cod_activo",
    "destino",
    "tipo_prestamo",
)
NUMERIC_PREDICTORS = (
    "valor_limite",
    "valor_saldo_total",
    "valor_cuota",
    "edad_cliente",
    "antiguedad_credito_meses",
    "meses_hasta_vencimiento",
    "ratio_utilizacion",
    "ratio_cuota_saldo",
)
PREDICTORS = (*CATEGORICAL_PREDICTORS, *NUMERIC_PREDICTORS)

# Placeholder used where null codes must be treated as a separate category.
MISSING_CATEGORY = "__MISSING__"

# Sentinel value in numero_dias_mora. Its meaning is unknown, and it is not a day count.
SPECIAL_DAYS_CODE = 999

LOGISTIC_REGRESSION = "logistic_regression"
RANDOM_FOREST = "random_forest"
MODELS = (LOGISTIC_REGRESSION, RANDOM_FOREST)


def _build_schema(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


_CLEANED_TYPES = {
    **dict.fromkeys(RAW_COLUMNS, StringType()),
    **dict.fromkeys(INTEGER_COLUMNS, IntegerType()),
    **dict.fromkeys(AMOUNT_COLUMNS, DoubleType()),
    **dict.fromkeys(DATE_COLUMNS, DateType()),
}

RAW_SCHEMA = _build_schema(**dict.fromkeys(RAW_COLUMNS, StringType()))

TRUSTED_SCHEMA = _build_schema(
    **_CLEANED_TYPES,
    fecha_corte=DateType(),
    credito_cerrado=BooleanType(),
    edad_cliente=LongType(),
    antiguedad_credito_meses=LongType(),
    meses_hasta_vencimiento=LongType(),
    ratio_utilizacion=DoubleType(),
    ratio_cuota_saldo=DoubleType(),
)
TRUSTED_COLUMNS = tuple(TRUSTED_SCHEMA.names)

LINE_SCHEMA = _build_schema(
    file_id=LongType(),
    line_no=LongType(),
    landed_at=TimestampNTZType(),
    line=StringType(),
)

# Source lineage of a loaded row. Sorting by these columns, in this order, puts the latest correction last.
LINEAGE_COLUMNS = ("landed_at", "file_id", "line_no")

SHEET_SCHEMA = _build_schema(
    workbook_id=LongType(), row_no=LongType(), cells=ArrayType(StringType())
)

SCORE_SCHEMA = _build_schema(
    run_id=StringType(),
    model=StringType(),
    record_key=StringType(),
    actual_label=IntegerType(),
    prediction=DoubleType(),
    risk_probability=DoubleType(),
)
SCORE_COLUMNS = tuple(SCORE_SCHEMA.names)
RUN_MODEL_KEY = ("run_id", "model")

# Evaluation needs the balance to compute the exposure of misclassified records.
SCORE_WITH_BALANCE_SCHEMA = StructType(
    [*SCORE_SCHEMA, TRUSTED_SCHEMA["valor_saldo_total"]]
)


def name_pattern(name: str) -> str:
    """Return a case-insensitive regex that matches ``name`` with or without its underscores."""
    return f"(?i:{name.replace('_', '_?')})"


def normalize_column_name(source_name: str) -> str:
    """Map a source column name such as ``NumeroDiasMora`` to its canonical name, leaving unknown names unchanged."""
    return next(
        (
            name
            for name in TRUSTED_COLUMNS
            if re.fullmatch(name_pattern(name), source_name)
        ),
        source_name,
    )


def require_columns(
    df: DataFrame, required_columns: Iterable[str], role: str = "columns"
) -> None:
    """Raise ``ValueError`` listing any ``required_columns`` missing from ``df``."""
    available_columns = set(df.columns)
    missing_columns = [
        name for name in required_columns if name not in available_columns
    ]
    if missing_columns:
        raise ValueError(f"The input lacks these {role}: {', '.join(missing_columns)}")


def refuse_unsafe_predictors(predictors: Sequence[str]) -> None:
    """Raise ``ValueError`` listing any ``predictors`` that contain PII or cause target leakage."""
    rejected_by_reason = {
        "are personal data": [
            name for name in predictors if name.lower() in PERSONAL_COLUMNS
        ],
        "give the label away": [
            name
            for name in predictors
            if name.lower() in (LABEL_COLUMN, *LEAKAGE_COLUMNS)
        ],
    }
    errors = [
        f"These predictors {reason}: {', '.join(columns)}"
        for reason, columns in rejected_by_reason.items()
        if columns
    ]
    if errors:
        raise ValueError(". ".join(errors))
