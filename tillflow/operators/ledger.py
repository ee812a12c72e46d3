"""Keyed upsert of a sale ledger, its row-change feed, and feed consumers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEDGER_KEY = ["sale_id", "sale_date"]
LEDGER_VALUES = ["product_id", "amount", "ingestion_time"]
LEDGER_COLUMNS = ["sale_id", "product_id", "amount", "sale_date", "ingestion_time"]


def latest_updates(updates: DataFrame, keys: Sequence[str] = LEDGER_KEY) -> DataFrame:
    """The latest incoming row per ledger key by ingestion time.

    A grouped ``max_by``: hot keys (a sale corrected many times) are reduced in
    every task before the shuffle.
    """
    row = F.struct(*[F.col(c) for c in updates.columns])
    return (updates.groupBy(*keys).agg(F.max_by(row, F.col("ingestion_time")).alias("_r"))
            .select("_r.*"))


def upsert(ledger: DataFrame, source: DataFrame, keys: Sequence[str] = LEDGER_KEY,
           values: Sequence[str] = LEDGER_VALUES) -> DataFrame:
    """The ledger after merging ``source`` (one row per key): matches take the
    source's values (nulls included), new keys are inserted, the rest stay."""
    t, s = ledger.alias("t"), source.select(*keys, *values, F.lit(True).alias("_src")).alias("s")
    cond = None
    for k in keys:
        c = F.col(f"t.{k}") == F.col(f"s.{k}")
        cond = c if cond is None else cond & c
    j = t.join(s, cond, "full_outer")
    matched = F.col("s._src").isNotNull()
    out = {k: F.coalesce(F.col(f"s.{k}"), F.col(f"t.{k}")) for k in keys}
    out.update({v: F.when(matched, F.col(f"s.{v}")).otherwise(F.col(f"t.{v}")) for v in values})
    return j.select(*[out[c].alias(c) for c in ledger.columns])


def merge_changes(ledger: DataFrame, source: DataFrame, keys: Sequence[str] = LEDGER_KEY,
                  values: Sequence[str] = LEDGER_VALUES) -> DataFrame:
    """Row changes of :func:`upsert`, with a ``_change_type`` column.

    An 'insert' per new key, and an 'update_preimage' plus 'update_postimage'
    per key whose values change (nulls compare equal).  Only source keys can
    change, so the source is joined to the ledger instead of diffing two
    snapshots of the whole ledger; unchanged keys emit nothing.
    """
    s = source.alias("s")
    t = ledger.withColumn("_old", F.lit(True)).alias("t")
    cond = None
    for k in keys:
        c = F.col(f"s.{k}") == F.col(f"t.{k}")
        cond = c if cond is None else cond & c
    j = s.join(t, cond, "left")
    types = dict(ledger.dtypes)

    def image(side: str, kind: str) -> Column:
        return F.struct(*[F.col(f"{side}.{c}").cast(types[c]).alias(c) for c in ledger.columns],
                        F.lit(kind).alias("_change_type"))

    same = None
    for v in values:
        c = F.col(f"s.{v}").eqNullSafe(F.col(f"t.{v}"))
        same = c if same is None else same & c
    changes = (F.when(F.col("t._old").isNull(), F.array(image("s", "insert")))
               .when(~same, F.array(image("t", "update_preimage"), image("s", "update_postimage"))))
    return j.select(F.explode(changes).alias("_c")).select("_c.*")


def net_change_by_date(feed: DataFrame, measure: str = "amount",
                       date_col: str = "sale_date") -> DataFrame:
    """Net change of ``measure`` per date: inserts and post-images add,
    pre-images and deletes subtract, other change types are ignored.  A date whose
    rows carry no amount gets null."""
    kind = F.col("_change_type")
    signed = (F.when(kind.isin("insert", "update_postimage"), F.col(measure))
              .when(kind.isin("update_preimage", "delete"), -F.col(measure)))
    return feed.groupBy(date_col).agg(F.sum(signed).alias("total_sale"))


def feed_after(feed: DataFrame, version: Column | None) -> DataFrame:
    """Feed rows with a commit version after ``version`` (all when None)."""
    return feed if version is None else feed.filter(F.col("_commit_version") > version)


def as_of_version(feed: DataFrame, version: Column | None) -> DataFrame:
    """The ledger as the feed left it at a commit version: each key's newest row, unless that deletes it.

    Pre-images and later commits play no part.  Without a version nothing was consumed, and no row comes back.
    """
    seen = feed.filter(F.col("_change_type").isin("insert", "update_postimage", "delete"))
    seen = seen.limit(0) if version is None else seen.filter(F.col("_commit_version") <= version)
    row = F.struct("product_id", "amount", "ingestion_time", "_change_type", F.col("_commit_version").alias("last_changed_version"))
    newest = seen.groupBy("sale_id", "sale_date").agg(F.max_by(row, F.col("_commit_version")).alias("_row")).filter(F.col("_row._change_type") != "delete")
    return newest.select("sale_id", "_row.product_id", "_row.amount", "sale_date", "_row.ingestion_time", "_row.last_changed_version")
