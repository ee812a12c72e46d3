"""Mix overlapping sources to target weights by a min-cost flow.

Documents are aggregated by membership pattern, the set of sources that hold them.  A small
flow network routes each pattern's words to the quotas of its sources; reading a document
again costs more each time, so repeats are spread before they pile up.  Each pattern then
takes whole documents in a seeded order until its share of the flow is used.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.llm.arrow import saved

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
MOST_PATTERNS = 5_000
BINS = 4_096


def targets(sizes: Mapping, weights: Mapping, total: float, most_repeats: int = MOST_REPEATS) -> dict:
    """Share ``total`` by weight; a source stops at ``most_repeats`` times its size and the rest share the excess."""
    out: dict = {}
    free, left = dict(weights), float(total)
    while free:
        unit = left / sum(free.values())
        full = [s for s, w in free.items() if unit * w > most_repeats * sizes[s]]
        if not full:
            return out | {s: unit * w for s, w in free.items()}
        for s in full:
            out[s] = float(most_repeats * sizes[s])
            left -= out[s]
            del free[s]
    return out


def route(capacity: Sequence[int], members: Sequence[Sequence[int]], quotas: Sequence[int],
          most_repeats: int = MOST_REPEATS) -> list[int]:
    """Words to take from each pattern so that the sources' quotas are met at least cost.

    Pattern ``p`` offers ``capacity[p]`` words up to ``most_repeats`` times, the n-th time at
    cost 2n - 1 a word, to the sources in ``members[p]``.  Quotas that can't be met are met as
    far as possible.
    """
    patterns, sources = len(capacity), len(quotas)
    start, end = patterns + sources, patterns + sources + 1
    heads: list[int] = []
    room: list[int] = []
    costs: list[int] = []
    leaving: list[list[int]] = [[] for _ in range(end + 1)]

    def edge(a: int, b: int, most: int, cost: int) -> None:
        for x, y, r, c in ((a, b, most, cost), (b, a, 0, -cost)):
            leaving[x].append(len(heads))
            heads.append(y)
            room.append(r)
            costs.append(c)

    for p in range(patterns):
        for n in range(1, most_repeats + 1):
            edge(start, p, capacity[p], 2 * n - 1)
        for s in members[p]:
            edge(p, patterns + s, most_repeats * capacity[p], 0)
    for s in range(sources):
        edge(patterns + s, end, quotas[s], 0)
    while True:
        far = [float("inf")] * (end + 1)
        by, waiting, queue = [-1] * (end + 1), [False] * (end + 1), deque([start])
        far[start] = 0
        while queue:
            a = queue.popleft()
            waiting[a] = False
            for e in leaving[a]:
                if room[e] and far[a] + costs[e] < far[heads[e]]:
                    far[heads[e]], by[heads[e]] = far[a] + costs[e], e
                    if not waiting[heads[e]]:
                        waiting[heads[e]] = True
                        queue.append(heads[e])
        if by[end] < 0:
            break
        path, node = [], end
        while node != start:
            path.append(by[node])
            node = heads[by[node] ^ 1]
        step = min(room[e] for e in path)
        for e in path:
            room[e] -= step
            room[e ^ 1] += step
    return [sum(room[e ^ 1] for e in leaving[p] if e % 2 == 0) for p in range(patterns)]


def mix(docs: DataFrame, weights: Sequence[int] = WEIGHTS, key: str = "doc_id", text: str = "text",
        sources: str = "source", seed: int = 0) -> DataFrame:
    """How many words of each document the mix takes.

    ``sources`` is a source name or an array of them.  Sources by code point, null last, get
    the ``weights`` in turn and share the size of the whole corpus.  Returns ``key``, the
    pattern (``sources`` as an array), ``size`` in words, ``source_size`` and ``target``
    (summed over the document's sources) and ``taken``: ``size`` times 0 to 3.  A document
    without words takes part with nothing; an empty table gives an empty result.  At most
    5,000 different patterns are allowed: they are the only thing sent to the driver.
    """
    spark = docs.sparkSession
    given = F.col(sources)
    pattern = F.array_sort(F.array_distinct(given)) if dict(docs.dtypes)[sources].startswith("array") else F.array(given)
    sized = docs.select(F.col(key).alias("key"), pattern.alias("pattern"),
                        F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                        F.xxhash64(F.col(key), F.lit(seed)).alias("draw"))
    sized = sized.withColumn("bin", F.pmod("draw", F.lit(BINS)).cast("int")).transform(saved)
    rows = sized.groupBy("pattern").agg(F.sum("size").alias("size")).limit(MOST_PATTERNS + 1).collect()
    if len(rows) > MOST_PATTERNS:
        raise ValueError(f"more than {MOST_PATTERNS} combinations of sources")
    names = sorted({s for r in rows for s in r.pattern or [None]}, key=lambda s: (s is None, s or ""))
    held = {s: sum(r.size for r in rows if s in (r.pattern or [None])) for s in names}
    goal = targets(held, {s: weights[i % len(weights)] for i, s in enumerate(names)}, sum(r.size for r in rows))
    at = {s: i for i, s in enumerate(names)}
    flow = route([r.size for r in rows], [[at[s] for s in r.pattern or [None]] for r in rows], [round(goal[s]) for s in names])
    plan = spark.createDataFrame(
        [(r.pattern, sum(held[s] for s in r.pattern or [None]), float(sum(goal[s] for s in r.pattern or [None])),
          f // r.size if r.size else 0, f % r.size if r.size else 0) for r, f in zip(rows, flow, strict=True)],
        "plan_pattern array<string>, source_size long, target double, repeats long, rest long")
    same = F.col("pattern").eqNullSafe(F.col("plan_pattern"))
    by_bin = Window.partitionBy("pattern").orderBy("bin")
    # Where the bins before this one leave off; a pattern has few bins, whatever its size.
    bins = (sized.groupBy("pattern", "bin").agg(F.sum("size").alias("in_bin"))
            .withColumn("before", F.sum("in_bin").over(by_bin) - F.col("in_bin"))
            .join(F.broadcast(plan), same)
            .select("plan_pattern", "source_size", "target", "repeats", F.col("bin").alias("plan_bin"), (F.col("rest") - F.col("before")).alias("left")))
    inside = Window.partitionBy("pattern", "bin").orderBy("draw", "key").rowsBetween(Window.unboundedPreceding, 0)
    taken = (sized.withColumn("until", F.sum("size").over(inside))
             .join(bins, same & (F.col("bin") == F.col("plan_bin"))))
    extra = (2 * F.col("until") - F.col("size") <= 2 * F.col("left")) & (F.col("left") > 0)
    return taken.select(F.col("key").alias(key), F.col("pattern").alias("sources"), "size", "source_size", "target",
                        (F.col("size") * (F.col("repeats") + extra.cast("long"))).alias("taken"))


def source_mix(spark, root: str) -> DataFrame:
    """The words that a mix of all documents takes from each, at weights 5, 2 and 1 in turn."""
    return mix(spark.read.parquet(f"{root}/documents.parquet")).drop("sources")
