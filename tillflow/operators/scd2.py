"""Type-2 slowly changing dimension from change-data-capture rows.

Changes are applied per key in a given order with these rules:

* U or D closes the key's current version at ``d``, the change's date raised to
  the current version's start date when earlier; D also flags it deleted.
* I or U then opens a version from the after image, starting at ``d``; an I on a
  live key therefore acts as a U, and a U on a key without a current version
  just opens one.
* D on a key without a current version changes nothing.

Applied in order, the rules reduce to window functions over each key's changes:
a D ends a *segment*; within a segment every I or U opens a version that the
next change closes, and ``d`` is the running maximum of the change dates in the
segment.  No Python runs per row and no key's history is collected anywhere.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.text import title_case
from tillflow.operators.dedup import earliest_per_key, latest_per_key
from tillflow.schemas import IMAGE_FIELDS

KEY = "employee_id"
OPERATIONS = ("I", "U", "D")


def cdc_changes(flat: DataFrame) -> DataFrame:
    """Change rows usable for the dimension: a key and a known operation."""
    return flat.filter(F.col(KEY).isNotNull() & F.col("operation").isin(*OPERATIONS))


def latest_change_per_key(changes: DataFrame, keys: Sequence[str] = (KEY,)) -> DataFrame:
    """The latest change per key (event time, then payload ingestion time)."""
    return latest_per_key(changes, list(keys), ["event_time", "ingestion_time"])


def apply_changes(changes: DataFrame, order_by: Sequence[str | Column],
                  current: DataFrame | None = None, bucket: Column | None = None, buckets: int = 1) -> DataFrame:
    """Versions produced by applying ``changes`` in ``order_by`` order per key.

    ``changes`` has employee_id, operation, event_time and after_<field> columns.
    ``current`` (optional) holds the dimension's open versions (employee_id, the
    image fields, start_date and any extra columns); they are treated as the
    first change of their key, so they are closed by the first U, I or D.
    With ``bucket``, an expression of employee_id, the rows are dealt to ``buckets`` tasks
    by it and have it as ``bucket``: a writer by bucket then needs no further shuffle.

    Returns employee_id, the image fields, start_date, end_date, is_current,
    is_deleted, plus ``_prior`` (true for a version that came from ``current``),
    ``_was`` (that version's stored row), ``_change`` (the change struct that
    opened the version) and ``_closed_by`` (the change that closed it).
    """
    rows = changes.select(
        F.col(KEY), F.col("operation").alias("_op"),
        F.to_date("event_time").alias("_date"),
        *[F.col(f"after_{f}").alias(f) for f in IMAGE_FIELDS],
        F.lit(False).alias("_prior"),
        F.lit(1).alias("_rank"),
        *([F.lit(None).cast(current.select(F.struct(*current.columns)).schema[0].dataType).alias("_was")]
          if current is not None else [F.lit(None).alias("_was")]),
        F.struct(*[(F.col(c) if isinstance(c, str) else c).alias(f"_o{i}")
                   for i, c in enumerate(order_by)]).alias("_order"),
        F.struct(*[F.col(c) for c in changes.columns]).alias("_change"))
    if current is not None:
        prior = current.select(
            F.col(KEY), F.lit("C").alias("_op"), F.col("start_date").alias("_date"),
            *[F.col(f) for f in IMAGE_FIELDS], F.lit(True).alias("_prior"), F.lit(0).alias("_rank"),
            F.struct(*[F.col(c) for c in current.columns]).alias("_was"),
            F.lit(None).cast(rows.schema["_order"].dataType).alias("_order"),
            F.lit(None).cast(rows.schema["_change"].dataType).alias("_change"))
        rows = prior.unionByName(rows)
    group = [KEY]
    if bucket is not None:
        rows = rows.withColumn("bucket", bucket).repartition(buckets, "bucket")
        group = ["bucket", KEY]

    by_key = Window.partitionBy(*group).orderBy("_rank", "_order")
    is_delete = (F.col("_op") == "D").cast("int")
    rows = rows.withColumn(
        "_seg", F.coalesce(F.sum(is_delete).over(by_key.rowsBetween(Window.unboundedPreceding, -1)),
                           F.lit(0)))
    by_seg = Window.partitionBy(*group, "_seg").orderBy("_rank", "_order")
    rows = rows.withColumn("_eff", F.max("_date").over(by_seg.rowsBetween(Window.unboundedPreceding, 0)))
    rows = (rows.withColumn("_next_op", F.lead("_op").over(by_seg))
                .withColumn("_next_eff", F.lead("_eff").over(by_seg))
                .withColumn("_closed_by", F.lead("_change").over(by_seg)))
    versions = rows.filter(F.col("_op") != "D")
    return versions.select(
        KEY, *IMAGE_FIELDS,
        F.col("_eff").alias("start_date"),
        F.col("_next_eff").alias("end_date"),
        F.col("_next_op").isNull().alias("is_current"),
        F.coalesce(F.col("_next_op") == "D", F.lit(False)).alias("is_deleted"),
        "_prior", "_was", "_change", "_closed_by", *group[:-1])


def history_versions(flat: DataFrame, bucket: str = "hour") -> DataFrame:
    """Every version from the whole change log, one change at a time.

    The log is first reduced to one row per distinct payload (a re-sent payload
    parses to the same row, so whole-row ``distinct`` does it); changes apply in
    order of event time, then payload ingestion time (payload text breaks ties).

    In that order change dates never decrease, so each I or U opens a version
    that ends on the date of the key's next change (flagged deleted when that
    change is a D), and stays open when there is none; a D opens nothing.
    Finding the next change is split so that no key's whole history lands in
    one task: a window over (employee, event-time ``bucket``) finds the next
    change inside each bucket, and a per-(employee, bucket) summary, at most
    one row per bucket, supplies the first change of the next non-empty bucket.
    """
    envelope = [c for c in ("topic", "partition", "offset", "timestamp") if c in flat.columns]
    changes = cdc_changes(flat).drop(*envelope).distinct()
    order = ["event_time", "ingestion_time", "payload"]
    rows = changes.select(
        F.col(KEY), F.col("operation").alias("_op"), F.to_date("event_time").alias("_date"),
        F.coalesce(F.date_trunc(bucket, "event_time"), F.lit("0001-01-01").cast("timestamp")).alias("_b"),
        *[F.col(f"after_{f}").alias(f) for f in IMAGE_FIELDS],
        F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)]).alias("_order"),
        F.struct(*[F.col(c) for c in changes.columns]).alias("_change"))
    step = F.struct(F.col("_op").alias("op"), F.col("_date").alias("date"))
    in_bucket = Window.partitionBy(KEY, "_b").orderBy("_order")
    rows = rows.withColumn("_next", F.lead(step).over(in_bucket))
    firsts = (rows.groupBy(KEY, "_b").agg(F.min_by(step, F.col("_order")).alias("_first"))
              .withColumn("_next_bucket", F.lead("_first").over(Window.partitionBy(KEY).orderBy("_b")))
              .select(KEY, "_b", "_next_bucket"))
    rows = rows.join(firsts, [KEY, "_b"]).withColumn("_next", F.coalesce("_next", "_next_bucket"))
    return rows.filter(F.col("_op") != "D").select(
        KEY, *IMAGE_FIELDS, F.col("_date").alias("start_date"), F.col("_next.date").alias("end_date"),
        F.col("_next").isNull().alias("is_current"),
        F.coalesce(F.col("_next.op") == "D", F.lit(False)).alias("is_deleted"), "_change")


def batch_versions(flat: DataFrame) -> DataFrame:
    """One batch applied as all inserts, then all updates, then all deletes.

    Only the latest change per (employee, operation) takes part.
    """
    latest = latest_change_per_key(cdc_changes(flat), [KEY, "operation"])
    op_rank = (F.when(F.col("operation") == "I", 0).when(F.col("operation") == "U", 1)
               .otherwise(2))
    return apply_changes(latest, [op_rank])


def merge_changes(stored: DataFrame, flat: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One batch of changes against the stored dimension: (stored rows, versions to add).

    The latest change per (employee, operation) counts; all inserts apply first, then all
    updates, then all deletes.  Inserts and updates end the employee's current versions and
    add one; deletes only end them, and mark them deleted.  A version never ends before it
    began.  All other stored rows come back as they are.

    ``stored`` has employee_id, from_date, to_date, is_current and is_deleted.  The added
    versions have these, the image fields and the operation that opened them.
    """
    latest = latest_change_per_key(cdc_changes(flat), [KEY, "operation"])
    image = F.struct(F.to_date("event_time").alias("date"), *[F.col(f"after_{f}").alias(f) for f in IMAGE_FIELDS])
    changes = latest.groupBy(KEY).agg(*[F.max(F.when(F.col("operation") == op, image)).alias(op) for op in OPERATIONS])
    begun = stored.filter("is_current").groupBy(KEY).agg(F.max("from_date").alias("begun"))
    # greatest() skips nulls, so an operation's date counts only where the operation occurs.
    dates = (changes.join(begun, KEY, "left")
             .withColumn("i_date", F.when(F.col("I").isNotNull(), F.greatest("I.date", "begun")))
             .withColumn("u_date", F.when(F.col("U").isNotNull(), F.greatest("U.date", "i_date", "begun")))
             .withColumn("d_date", F.when(F.col("D").isNotNull(), F.greatest("D.date", "u_date", "i_date", "begun"))))
    inserted, updated, deleted = (F.col(op).isNotNull() for op in OPERATIONS)

    ends = dates.select(F.col(KEY).alias("_key"), (~inserted & ~updated).alias("_deleted"),
                        F.when(inserted, F.col("i_date")).when(updated, F.col("u_date")).otherwise(F.col("d_date")).alias("_end"))
    ended = F.col("is_current") & F.col("_key").isNotNull()
    kept = stored.join(ends, F.col(KEY) == F.col("_key"), "left").withColumns({
        "to_date": F.when(ended, F.col("_end")).otherwise(F.col("to_date")),
        "is_deleted": F.when(ended & F.col("_deleted"), True).otherwise(F.col("is_deleted")),
        "is_current": F.when(ended, False).otherwise(F.col("is_current"))}).select(*stored.columns)

    def opened(op: str, start: str, end: Column, replaced: Column) -> DataFrame:
        return dates.filter(F.col(op).isNotNull()).select(
            KEY, *[F.col(f"{op}.{f}").alias(f) for f in IMAGE_FIELDS], F.col(start).alias("from_date"), end.alias("to_date"),
            (~replaced & ~deleted).alias("is_current"), (~replaced & deleted).alias("is_deleted"), F.lit(op).alias("operation"))

    added = opened("I", "i_date", F.when(updated, F.col("u_date")).otherwise(F.col("d_date")), updated).unionByName(
        opened("U", "u_date", F.col("d_date"), F.lit(False)))
    return kept, added


def daily_run_versions(flat: DataFrame, run_col: str = "run_date") -> DataFrame:
    """Versions a micro-batch stream builds when each ``run_col`` value is one batch.

    A batch applies only each employee's latest change (event time, then
    payload ingestion time), in batch order, with the usual rules; so the whole
    history is the latest change per (employee, batch) applied in batch order.
    Computed in one job, it rebuilds the streaming dimension, for example after
    its checkpoint or storage is lost.
    """
    latest = latest_change_per_key(cdc_changes(flat), [KEY, run_col])
    return apply_changes(latest, [run_col])


def current_state(flat: DataFrame) -> DataFrame:
    """Current attributes of every employee whose latest change is not a delete."""
    latest = latest_change_per_key(cdc_changes(flat))
    return latest.filter(F.col("operation") != "D").select(
        KEY, *[F.col(f"after_{f}").alias(f) for f in IMAGE_FIELDS],
        F.col("operation").alias("last_operation"), F.col("event_time").alias("last_change_time"))


def initial_versions(flat: DataFrame) -> DataFrame:
    """The earliest insert per employee: by joining date, then event and ingestion time."""
    inserts = flat.filter(F.col(KEY).isNotNull() & (F.col("operation") == "I"))
    first = earliest_per_key(inserts, [KEY], ["after_joining_date", "event_time", "ingestion_time"])
    return first.select(
        KEY, title_case("after_employee_name").alias("employee_name"),
        title_case("after_role").alias("role"), title_case("after_department").alias("department"),
        F.col("after_region_id").alias("region_id"), F.col("after_joining_date").alias("joining_date"),
        F.to_date("event_time").alias("from_date"), F.lit(None).cast("date").alias("to_date"),
        F.lit(True).alias("is_current"))


def attribute_to_versions(facts: DataFrame, versions: DataFrame, date_col: str = "event_date",
                          attributes: Sequence[str] = ("role", "department")) -> DataFrame:
    """Each fact row with the attributes of the employee version valid on its date.

    A version is valid on dates ``start_date <= date < end_date`` (no end: still
    open); versions of one employee never overlap, so a fact matches at most one.
    Facts with no valid version (before the employee's first version, after a
    delete, or without an employee) keep null attributes.  The join is an
    equi-join on employee_id with the date range as a filter; a hot employee's
    partition is split by adaptive skew-join handling.
    """
    v = versions.select(F.col(KEY).alias("_emp"), "start_date", "end_date",
                        *[F.col(a).alias(f"_v_{a}") for a in attributes])
    d = F.col(date_col)
    cond = ((F.col(KEY) == F.col("_emp")) & (F.col("start_date") <= d)
            & (F.col("end_date").isNull() | (d < F.col("end_date"))))
    joined = facts.join(v, cond, "left")
    return joined.select(*facts.columns, *[F.col(f"_v_{a}").alias(a) for a in attributes])
