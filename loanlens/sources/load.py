"""Schema-checked loading of the raw tables with a quarantine for broken rows.

A file must hold every declared column with a compatible type; otherwise the
job fails and names the table.  Rows with NULL in a promised never-NULL
column are written to a quarantine table and not counted as read.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .schemas import REQUIRED, SCHEMAS
from .tables import table_path


class SourceSchemaError(ValueError):
    """A source file lacks a declared column or stores it with another type."""


_INTEGRAL_WIDTH = {T.ByteType: 1, T.ShortType: 2, T.IntegerType: 4, T.LongType: 8}


def compatible(found: T.DataType, declared: T.DataType) -> bool:
    """Whether values stored as ``found`` read losslessly as ``declared``."""
    if found == declared:
        return True
    if type(found) in _INTEGRAL_WIDTH and type(declared) in _INTEGRAL_WIDTH:
        return _INTEGRAL_WIDTH[type(found)] <= _INTEGRAL_WIDTH[type(declared)]
    if isinstance(found, T.DecimalType) and isinstance(declared, T.DecimalType):
        return found.scale == declared.scale and found.precision <= declared.precision
    if isinstance(found, T.StructType) and isinstance(declared, T.StructType):
        got = {f.name: f.dataType for f in found.fields}
        return all(f.name in got and compatible(got[f.name], f.dataType) for f in declared.fields)
    if isinstance(found, T.ArrayType) and isinstance(declared, T.ArrayType):
        return compatible(found.elementType, declared.elementType)
    return False


# Files whose columns are looked at side by side.
FILES_AT_ONCE = 32


def check_schema(spark: SparkSession, source_dir: str, name: str) -> None:
    """Fail with the table named when one of its files misses or mistypes a declared column.

    Spark reads each file's footer, so the table may lie on any file system
    that Spark can read.
    """
    files = [unquote(path) for path in spark.read.parquet(table_path(source_dir, name)).inputFiles()]
    with ThreadPoolExecutor(FILES_AT_ONCE) as pool:
        found = pool.map(lambda path: _file_problem(path, spark.read.parquet(path).schema, SCHEMAS[name]), files)
        if problem := next(filter(None, found), None):
            raise SourceSchemaError(f"table {name}: {problem}")


def _file_problem(path: str, found: T.StructType, declared: T.StructType) -> str | None:
    """What is wrong with the columns of one Parquet file."""
    types = {f.name: f.dataType for f in found.fields}
    for field in declared.fields:
        if field.name not in types:
            return f"column {field.name} is missing in {path}"
        if not compatible(types[field.name], field.dataType):
            return (f"column {field.name} is {types[field.name].simpleString()} in {path}, "
                    f"declared {field.dataType.simpleString()}")
    return None


def required_present(name: str) -> F.Column:
    cond = F.lit(True)
    for c in REQUIRED[name]:
        cond = cond & F.col(c).isNotNull()
    return cond


def load_table(spark: SparkSession, source_dir: str, name: str) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows) of one table after the schema check."""
    check_schema(spark, source_dir, name)
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(source_dir, name))
    ok = required_present(name)
    return df.where(ok), df.where(~ok)


def write_quarantine(spark: SparkSession, source_dir: str, target: str) -> None:
    """Write every table's broken rows, as JSON text with the table name, to ``target``."""
    parts = []
    for name in SCHEMAS:
        _, bad = load_table(spark, source_dir, name)
        parts.append(bad.select(F.lit(name).alias("table_name"), F.to_json(F.struct("*")).alias("row")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    out.write.mode("overwrite").partitionBy("table_name").parquet(target)


def source_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per table: rows read, distinct values of the first column, repeated rows."""
    out = None
    for name in SCHEMAS:
        clean, _ = load_table(spark, source_dir, name)
        first = SCHEMAS[name].fields[0].name
        counts = clean.agg(F.count(F.lit(1)).alias("rows_read"), F.countDistinct(first).alias("distinct_first"))
        # Nearly all rows differ, so they are dealt out before repeats are looked for.
        distinct_rows = clean.repartition(*clean.columns).distinct().agg(F.count(F.lit(1)).alias("_distinct_rows"))
        part = (
            counts.withColumn("_k", F.lit(1))
            .join(distinct_rows.withColumn("_k", F.lit(1)), "_k")
            .select(
                F.lit(name).alias("table_name"), "rows_read", "distinct_first",
                (F.col("rows_read") - F.col("_distinct_rows")).alias("repeated_rows"),
            )
        )
        out = part if out is None else out.unionByName(part)
    return out
