"""Parquet sources with declared schemas.

Each source table is declared as a list of canonical columns.  A canonical
column may be found under several names (the first one present wins, decided
per table, never per row); optional columns that are absent become typed nulls,
and a missing required column fails the job before any data is read.
Timestamps and measures that arrive as text are parsed, with bad values
becoming null.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carecast.functions.text import parse_decimal, quoted, strip_space


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    dtype: str  # "string", "timestamp", "double", "long", "raw" (kept as text)
    candidates: tuple = ()
    required: bool = False
    row_id: bool = False  # absent id column: every row is its own event

    @property
    def names(self) -> tuple:
        return self.candidates or (self.name,)


def _spec(*cols: ColumnSpec) -> tuple:
    return tuple(cols)


TABLE_SPECS = {
    "residents": _spec(
        ColumnSpec("resident_id", "string", required=True),
        ColumnSpec("facility_id", "string"),
        ColumnSpec("admission_date", "timestamp", required=True),
        ColumnSpec("discharge_date", "timestamp"),
        ColumnSpec("deceased_date", "timestamp"),
        ColumnSpec("date_of_birth", "timestamp"),
    ),
    "vitals": _spec(
        ColumnSpec("vital_id", "long", row_id=True),
        ColumnSpec("resident_id", "string", required=True),
        ColumnSpec("facility_id", "string"),
        ColumnSpec("measured_at", "timestamp", ("measured_at", "created_at"), required=True),
        ColumnSpec("created_at", "timestamp"),
        ColumnSpec("vital_type", "string", required=True),
        ColumnSpec("value", "raw", required=True),
        ColumnSpec("dystolic_value", "double"),
    ),
    "incidents": _spec(
        ColumnSpec("incident_id", "string", required=True),
        ColumnSpec("resident_id", "string", required=True),
        ColumnSpec("facility_id", "string"),
        ColumnSpec("occurred_at", "timestamp", ("occurred_at", "reported_at", "created_at"), required=True),
        ColumnSpec("reported_at", "timestamp"),
        ColumnSpec("incident_type", "string"),
        ColumnSpec("incident_location", "string"),
    ),
    "injuries": _spec(
        ColumnSpec("injury_id", "string", row_id=True),
        ColumnSpec("incident_id", "string"),
    ),
    "hospital_admissions": _spec(
        ColumnSpec("admission_id", "string", ("admission_id", "hospital_admission_id"), row_id=True),
        ColumnSpec("resident_id", "string", required=True),
        ColumnSpec("facility_id", "string"),
        ColumnSpec("effective_date", "timestamp",
                   ("effective_date", "admitted_at", "start_at", "created_at"), required=True),
        ColumnSpec("ineffective_date", "timestamp", ("ineffective_date", "discharged_at", "end_at")),
    ),
    "hospital_transfers": _spec(
        ColumnSpec("transfer_id", "string", ("transfer_id", "hospital_transfer_id"), row_id=True),
        ColumnSpec("resident_id", "string", required=True),
        ColumnSpec("facility_id", "string"),
        ColumnSpec("effective_date", "timestamp",
                   ("effective_date", "transferred_at", "start_at", "created_at"), required=True),
        ColumnSpec("ineffective_date", "timestamp", ("ineffective_date", "end_at")),
    ),
    "adl_responses": _spec(
        ColumnSpec("adl_response_id", "long", row_id=True),
        ColumnSpec("resident_id", "string", required=True),
        ColumnSpec("facility_id", "string"),
        ColumnSpec("assessment_date", "timestamp", required=True),
        ColumnSpec("activity", "string", required=True),
        ColumnSpec("category", "string", required=True),
        ColumnSpec("response", "raw"),
        ColumnSpec("adl_change", "double"),
        ColumnSpec("response_status", "string"),
    ),
}

_SPARK_TYPES = {
    "string": T.StringType(), "timestamp": T.TimestampNTZType(), "double": T.DoubleType(),
    "long": T.LongType(), "raw": T.StringType(),
}


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def table_path(spark: SparkSession, source_dir: str, name: str) -> str:
    """Location of table ``name``: ``<dir>/<name>.parquet`` if present, else ``<dir>/<name>``."""
    candidate = f"{source_dir.rstrip('/')}/{name}.parquet"
    if path_exists(spark, candidate):
        return candidate
    return f"{source_dir.rstrip('/')}/{name}"


def read_table(spark: SparkSession, source_dir: str, name: str, columns=None) -> DataFrame:
    """Scan one Parquet table, optionally projected to ``columns``."""
    df = spark.read.parquet(table_path(spark, source_dir, name))
    return df.select(*columns) if columns else df


def _coerce(c: Column, dtype: T.DataType, target: str) -> Column:
    if target == "timestamp":
        if isinstance(dtype, T.TimestampNTZType):
            return c
        if isinstance(dtype, (T.TimestampType, T.DateType)):
            return c.cast("timestamp_ntz")
        text = strip_space(c.cast("string"))
        return F.coalesce(text.try_cast("timestamp_ntz"),
                          F.try_to_timestamp(text, F.lit("MM/dd/yyyy")).cast("timestamp_ntz"))
    if target == "double":
        if isinstance(dtype, (T.DoubleType, T.FloatType)):
            return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c.cast("double"))
        if isinstance(dtype, T.NumericType):
            return c.cast("double")
        return parse_decimal(c)
    if target == "long":
        if isinstance(dtype, T.IntegralType):
            return c.cast("long")
        return c.cast("string").try_cast("long")
    if target == "raw":
        return c.cast("string")
    return c.cast("string")


def resolve_columns(df: DataFrame, specs, table: str = "table", keep_others: bool = False) -> DataFrame:
    """Project ``df`` onto the canonical columns of ``specs``.

    The first candidate name present in the schema is used for each column;
    absent optional columns become typed nulls (or a row id for id columns), and
    an absent required column raises ``ValueError``. ``keep_others`` appends the
    columns that no spec uses, unless a canonical column has their name.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    lowered = {k.lower(): k for k in present}
    out, used = [], {spec.name.lower() for spec in specs}
    for spec in specs:
        found = next((lowered[n.lower()] for n in spec.names if n.lower() in lowered), None)
        if found is None:
            if spec.required:
                raise ValueError(f"{table}: required column {spec.name!r} not found "
                                 f"(looked for {', '.join(spec.names)})")
            if spec.row_id:
                expr = F.monotonically_increasing_id().cast(_SPARK_TYPES[spec.dtype])
            else:
                expr = F.lit(None).cast(_SPARK_TYPES[spec.dtype])
        else:
            expr = _coerce(F.col(quoted(found)), present[found], spec.dtype)
            used.add(found.lower())
        out.append(expr.alias(spec.name))
    if keep_others:
        out += [F.col(quoted(c)) for c in present if c.lower() not in used]
    return df.select(*out)


def load_table(spark: SparkSession, source_dir: str, name: str, keep_others: bool = False) -> DataFrame:
    """Read a source table and project it onto its declared canonical schema."""
    raw = read_table(spark, source_dir, name)
    return resolve_columns(raw, TABLE_SPECS[name], name, keep_others)


def write_table(df: DataFrame, path: str, partition_by=()) -> None:
    """Write ``df`` as Parquet at ``path``, replacing what was there."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
