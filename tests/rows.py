"""Build small typed tables for hand-computed cases."""

from decimal import Decimal

from pyspark.sql.types import DecimalType

from loanlens.sources.schemas import SCHEMAS


def table(spark, name, rows):
    """A DataFrame with the declared schema of ``name``; unspecified columns are NULL, money may be whole numbers."""
    schema = SCHEMAS[name]

    def value(row, field):
        given = row.get(field.name)
        return Decimal(given) if isinstance(field.dataType, DecimalType) and isinstance(given, int) else given

    return spark.createDataFrame([tuple(value(r, f) for f in schema.fields) for r in rows], schema)
