"""Data contract, additional columns and plausible value ranges for the birth register."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from storkline.contract import Contract, Range

SHEET_NAME = "Nacimientos"
SOURCE_NAME = "Nacimientos.xlsx"

# Silver data contract for a birth sheet: column names, type groups and the two range rules.
BIRTHS = Contract(
    required=(
        "ano",
        "periodo_de_reporte",
        "sexo",
        "fecha_nacimiento",
        "edad_madre",
        "municipio_residencia",
        "edad_padre",
    ),
    optional=(
        "nivel_educativo_madre",
        "nivel_educativo_padre",
        "profesion_certificador",
    ),
    integers=("ano", "periodo_de_reporte", "edad_madre", "edad_padre"),
    categoricals=(
        "sexo",
        "nivel_educativo_madre",
        "nivel_educativo_padre",
        "profesion_certificador",
    ),
    ranges=(Range("edad_madre", 10, 60), Range("ano", 2000, 2035)),
)

REGISTER_COLUMNS = BIRTHS.columns
TEXT_COLUMNS = (*REGISTER_COLUMNS, "tipo_parto", "observaciones")
MEASURES = ("peso_gramos", "talla_cm", "semanas_gestacion", "consultas_prenatales")

CERTIFICATE = "numero_certificado"
VERSION_ORDER = ("ingest_date", "row_id")

# Normalised education level labels, from lowest to highest.
EDUCATION_LEVELS = (
    "ninguno",
    "basica_primaria",
    "basica_secundaria",
    "media_academica",
    "tecnica",
    "tecnologica",
    "profesional",
    "posgrado",
)

# Out-of-range values (sentinel codes such as 99, weights in kilograms) stay in silver but are excluded from statistics.
PLAUSIBLE_RANGES = {
    "edad_padre": (10, 90),
    "peso_gramos": (300, 7000),
    "talla_cm": (20, 65),
    "semanas_gestacion": (20, 45),
    "consultas_prenatales": (0, 30),
}
LOW_WEIGHT_THRESHOLD_GRAMS = 2500
PRETERM_THRESHOLD_WEEKS = 37
TEEN_AGE_THRESHOLD = 20
ADVANCED_MATERNAL_AGE = 35


def plausible_or_null(name: str) -> Column:
    """Return the cleaned column with values outside its plausible range set to null."""
    return F.when(F.col(name).between(*PLAUSIBLE_RANGES[name]), F.col(name))
