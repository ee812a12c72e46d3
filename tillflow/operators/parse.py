"""Parse broker payloads into typed rows.

Parsing is a narrow projection (``from_json`` runs inside whole-stage codegen),
so it is done before any shuffle: only typed columns travel across the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillflow.schemas import (EMPLOYEE_CHANGE, EMPLOYEE_IMAGE, EXPENSE, IMAGE_FIELDS, JSON_OPTIONS, RECORD_KEY,
                              REGION, SALE)

ENVELOPE = RECORD_KEY + ["timestamp"]


def _with_raw_text(kind: T.DataType) -> T.DataType:
    """The type with every text as a variant, which keeps the JSON type that was sent."""
    if isinstance(kind, T.StructType):
        return T.StructType([T.StructField(f.name, _with_raw_text(f.dataType)) for f in kind.fields])
    if isinstance(kind, T.ArrayType):
        return T.ArrayType(_with_raw_text(kind.elementType))
    return T.VariantType() if isinstance(kind, T.StringType) else kind


def _is_one_document(v: Column) -> Column:
    """Whether a text holds one JSON value and nothing behind it, which ``from_json`` alone lets pass.

    Where the first closing brace ends the text, nothing can follow.  Any other text is parsed as
    the element of an array: more text after the first value then breaks the array or adds to it.
    """
    as_array = F.from_json(F.concat(F.lit("["), v, F.lit("]")), "array<struct<none:int>>", JSON_OPTIONS)
    return (F.instr(v, "}") == F.length(v)) | (F.size(as_array) == 1)


def payload(value: str | Column, schema: T.StructType) -> Column:
    """The JSON object in a UTF-8 payload; bad fields are null, bad documents all-null.

    Text fields are variants: read them with :func:`text`.
    """
    v = (F.col(value) if isinstance(value, str) else value).cast("string")
    return F.from_json(F.when(_is_one_document(v), v), _with_raw_text(schema), JSON_OPTIONS)


def text(field: Column) -> Column:
    """A text field of a payload; a number, a boolean or an object in its place is null."""
    return F.when(F.schema_of_variant(field) == "STRING", field.cast("string"))


def _fields(parent: Column, schema: T.StructType, names: list[str], prefix: str = "") -> list[Column]:
    """Fields of a parsed object as columns of their own."""
    return [(text(parent[n]) if isinstance(schema[n].dataType, T.StringType) else parent[n]).alias(prefix + n) for n in names]


def _parsed(messages: DataFrame, schema: T.StructType, fields: list[str], keep: list[str] | tuple[str, ...]) -> DataFrame:
    """One ``from_json`` per row of the ``fields`` of ``schema``, kept as a struct column ``_p``.

    Extracting several fields straight from one ``from_json`` expression would
    parse the document once per field; a separate projection is parsed once
    (Catalyst does not inline an expensive expression used more than once).
    Catalyst does not prune its schema either, so name only the fields that are
    read: a text or a time costs as much as all numbers of a sale.
    """
    return messages.select(payload("value", T.StructType([schema[f] for f in fields])).alias("_p"), *keep)


def parse_sales(messages: DataFrame, keep_envelope: bool = True, extra: tuple[str, ...] = (),
                times: tuple[str, ...] = ("event_time", "ingestion_time")) -> DataFrame:
    """Sale payloads with ``sales_amount`` renamed to ``amount`` and the ``times`` named; ``extra`` columns pass through."""
    keep = [*(ENVELOPE if keep_envelope else []), *extra]
    names = ["sales_id", "employee_id", "region_id", "product_id", "quantity", "sales_amount", *times]
    cols = [F.col("_p")[n].alias("amount" if n == "sales_amount" else n) for n in names]
    return _parsed(messages, SALE, names, keep).select(*cols, *keep)


def parse_expenses(messages: DataFrame, keep_envelope: bool = True,
                   extra: tuple[str, ...] = ()) -> DataFrame:
    """Expense payloads: id, employee, region, type, amount and times; ``extra`` columns pass through."""
    keep = [*(ENVELOPE if keep_envelope else []), *extra]
    names = ["expense_id", "employee_id", "region_id", "expense_type", "expense_amount",
             "event_time", "ingestion_time"]
    return _parsed(messages, EXPENSE, names, keep).select(*_fields(F.col("_p"), EXPENSE, names), *keep)


def parse_regions(messages: DataFrame, keep_envelope: bool = True) -> DataFrame:
    """Region payloads: id, name, operation and times."""
    keep = ENVELOPE if keep_envelope else []
    names = ["region_id", "region_name", "operation", "event_time", "ingestion_time"]
    return _parsed(messages, REGION, names, keep).select(*_fields(F.col("_p"), REGION, names), *keep)


def flatten_cdc(messages: DataFrame, now: Column | None = None, keep_envelope: bool = False,
                keep_payload: bool = False) -> DataFrame:
    """Flatten employee change events into before_* and after_* columns.

    An absent or null image leaves its six columns null; text is not altered.
    ``processed_time`` is the processing time.
    """
    keep = list(ENVELOPE) if keep_envelope else []
    if keep_payload:
        keep.append("value")
    p = F.col("_p")
    cols = [p["employee_id"].alias("employee_id")]
    cols += _fields(p["before"], EMPLOYEE_IMAGE, IMAGE_FIELDS, "before_") + _fields(p["after"], EMPLOYEE_IMAGE, IMAGE_FIELDS, "after_")
    cols += [text(p["operation"]).alias("operation"), p["event_time"].alias("event_time"),
             p["ingestion_time"].alias("ingestion_time"),
             (now if now is not None else F.current_timestamp()).alias("processed_time")]
    extra = [c for c in keep if c != "value"]
    if keep_payload:
        extra.append(F.col("value").cast("string").alias("payload"))
    return _parsed(messages, EMPLOYEE_CHANGE, ["employee_id", "before", "after", "operation", "event_time", "ingestion_time"], keep).select(*cols, *extra)
