"""The control table: per-topic progress marks read and advanced by batch loads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def mark_literal(control: DataFrame, topic: str, column: str = "last_ingestion_time") -> Column | None:
    """The stored mark of ``topic`` as a literal column, or None when absent or null.

    The control table holds one row per topic, so this reads at most one value
    to the driver; as a literal the mark folds into the plan and can be pushed
    down to scans.
    """
    kind = dict(control.dtypes)[column]
    shown = (F.date_format(F.col(column), "yyyy-MM-dd HH:mm:ss.SSSSSS")
             if kind == "timestamp" else F.col(column).cast("string"))
    rows = (control.filter(F.col("topic_name") == F.lit(topic))
            .select(shown.alias("mark")).limit(2).collect())
    if len(rows) > 1:
        raise ValueError(f"control table holds more than one row for {topic!r}")
    if not rows or rows[0]["mark"] is None:
        return None
    if kind == "timestamp":
        return F.to_timestamp(F.lit(rows[0]["mark"]))
    return F.lit(rows[0]["mark"]).cast(kind)


def newer_than_mark(df: DataFrame, column: str, mark: Column | None) -> DataFrame:
    """Rows strictly newer than the mark; with no mark every row is read."""
    if mark is None:
        return df
    return df.filter(F.col(column) > mark)


def advance_marks(control: DataFrame, batch_marks: DataFrame,
                  columns: tuple[str, ...] = ("last_ingestion_time",)) -> DataFrame:
    """Upsert marks by topic_name, only ever moving each column forward.

    ``batch_marks`` has topic_name plus the candidate value of each column in
    ``columns`` (null: nothing new).  A stored value is replaced when the
    candidate is not null and the stored one is null or older; a topic without a
    row gets one when it has a candidate.  Other rows are copied unchanged, so
    an empty batch changes nothing and a rerun equals one run.
    """
    stored = control.alias("s")
    new = batch_marks.alias("b")
    joined = stored.join(new, F.col("s.topic_name") == F.col("b.topic_name"), "full_outer")
    out = [F.coalesce(F.col("s.topic_name"), F.col("b.topic_name")).alias("topic_name")]
    for name in control.columns:
        if name == "topic_name":
            continue
        if name in columns:
            old, cand = F.col(f"s.{name}"), F.col(f"b.{name}")
            moved = cand.isNotNull() & (old.isNull() | (cand > old))
            out.append(F.when(moved, cand).otherwise(old).alias(name))
        else:
            out.append(F.col(f"s.{name}").alias(name))
    has_candidate = F.lit(False)
    for name in columns:
        has_candidate = has_candidate | F.col(f"b.{name}").isNotNull()
    # A topic seen only in the batch gets a row only when it brings a value.
    return joined.filter(F.col("s.topic_name").isNotNull() | has_candidate).select(*out)
