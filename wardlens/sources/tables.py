"""Explicit schemas of the six input tables and a reader that checks them.

Reading by schema keeps types fixed no matter what a file writer inferred, and
lets Spark prune columns and push filters into the parquet scan. The file's
own schema is compared first, so a missing column fails loudly by name instead
of turning into a column of nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
RATE = T.DecimalType(18, 6)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "hospital": _schema(
        ("hospital_id", T.LongType()),
        ("hospital_name", T.StringType()),
        ("site_code", T.StringType()),
        ("archetype", T.StringType()),
        ("region", T.StringType()),
        ("beds", T.IntegerType()),
        ("opened_on", T.DateType()),
    ),
    "financials": _schema(
        ("hospital_id", T.LongType()),
        ("year", T.IntegerType()),
        ("month", T.IntegerType()),
        ("revenue", MONEY),
        ("operational_cost", MONEY),
        ("government_funding", MONEY),
        ("equipment_investment", MONEY),
        ("profit_margin", RATE),
        ("staffing_cost", MONEY),
        ("emergency_department_cost", MONEY),
        ("icu_cost", MONEY),
        ("expansion_projects_flag", T.IntegerType()),
        ("bed_occupancy_rate", RATE),
        ("avg_wait_time_minutes", RATE),
        ("readmission_rate", RATE),
        ("avg_burnout_index", RATE),
    ),
    "staffing": _schema(
        ("hospital_id", T.LongType()),
        ("year", T.IntegerType()),
        ("month", T.IntegerType()),
        ("burnout_index", RATE),
        ("overtime_hours", MONEY),
        ("headcount", T.IntegerType()),
        ("submitted_at", T.TimestampType()),
    ),
    "patients": _schema(
        ("patient_id", T.LongType()),
        ("birth_date", T.DateType()),
        ("sex", T.StringType()),
        ("postcode_district", T.StringType()),
        ("chronic_condition", T.StringType()),
        ("home_hospital_id", T.LongType()),
        ("registered_at", T.TimestampType()),
    ),
    "visits": _schema(
        ("visit_id", T.LongType()),
        ("patient_id", T.LongType()),
        ("hospital_id", T.LongType()),
        ("arrival_ts", T.TimestampType()),
        ("severity", T.IntegerType()),
        ("triage_priority", T.StringType()),
        ("icu_flag", T.IntegerType()),
        ("emergency_flag", T.IntegerType()),
        ("wait_time_minutes", T.DoubleType()),
        ("treatment_delay_minutes", T.DoubleType()),
        ("triage_note", T.StringType()),
        ("satisfaction", T.DoubleType()),
        ("satisfied", T.IntegerType()),
        ("outcome", T.StringType()),
        ("chronic_risk", T.StringType()),
        ("complaint_flag", T.IntegerType()),
        ("loaded_at", T.TimestampType()),
    ),
    "flow_events": _schema(
        ("event_id", T.LongType()),
        ("visit_id", T.LongType()),
        ("patient_id", T.LongType()),
        ("hospital_id", T.LongType()),
        ("kind", T.StringType()),
        ("ts", T.TimestampType()),
        ("severity", T.IntegerType()),
        ("note", T.StringType()),
        ("ingest_ts", T.TimestampType()),
    ),
}


class SchemaError(ValueError):
    """An input lacks columns a job needs."""


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def check_columns(found: T.StructType | list[str], name: str, needed: T.StructType | None = None) -> None:
    """Raise SchemaError naming every column of ``needed`` that ``found`` lacks."""
    needed = needed or SCHEMAS[name]
    have = {c.lower() for c in (found.fieldNames() if isinstance(found, T.StructType) else found)}
    missing = [f.name for f in needed.fields if f.name.lower() not in have]
    if missing:
        raise SchemaError(f"table {name} lacks column(s): {', '.join(missing)}")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table by its explicit schema after checking the file's columns."""
    path = table_path(base_dir, name)
    check_columns(spark.read.parquet(path).schema, name)
    return spark.read.schema(SCHEMAS[name]).parquet(path)


class Tables:
    """Lazily opened input tables of one data folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base_dir, name)
        return self._cache[name]
