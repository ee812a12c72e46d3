"""JSON documents holding an array: one output row per element."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillflow.operators.parse import payload, text


def json_array_explode(df: DataFrame, column: str, schema: T.StructType, array_field: str,
                       element_name: str) -> DataFrame:
    """Parse ``column`` with ``schema`` and emit one row per element of ``array_field``.

    A document whose array is empty, null or missing (or that does not parse)
    still gives one row, with a null element; other fields come along as parsed.
    A value of another JSON type than the schema's is null.
    """
    parsed = df.select(payload(column, schema).alias("_doc"))

    def typed(value: Column, kind: T.DataType) -> Column:
        return text(value) if isinstance(kind, T.StringType) else value

    others = [typed(F.col("_doc")[f.name], f.dataType).alias(f.name) for f in schema.fields if f.name != array_field]
    exploded = parsed.select(*others, F.explode_outer(F.col("_doc")[array_field]).alias("_element"))
    return exploded.select(*[f.name for f in schema.fields if f.name != array_field],
                           typed(F.col("_element"), schema[array_field].dataType.elementType).alias(element_name))
