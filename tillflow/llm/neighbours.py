"""Nearest neighbours along shifted space-filling curves.

Vectors are projected to six dimensions, several times with other directions and shifts, and
sorted along a Hilbert curve each time.  A query's neighbours on the curves are ranked by their
true distance; the k-th of them bounds how far its nearest ones can be.  A second pass adds what
the curves missed: it goes through the vectors in the order of the first curve, in pieces that
lie close together, and skips every piece that is farther from a query than this bound.
Clustered vectors need few pieces, while vectors without structure need most of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.llm.arrow import drawn, map_batches, saved

CURVES = 4
AXES = 6
BITS = 10
WINDOW = 100
PIECE_ROWS = 1_000
QUERY_BYTES = 32 << 20
SAMPLE_ROWS = 5_000
FOUND = "query_id long, id long, score double"


def hilbert(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place on the Hilbert curve of points with whole coordinates below 2 ** ``bits``, one row each."""
    x = points.astype(np.int64).T.copy()
    axes = len(x)
    for level in range(bits - 1, 0, -1):  # undo the turns of the larger cubes, from the largest on
        bit, below = 1 << level, (1 << level) - 1
        for i in range(axes):
            upper = (x[i] & bit) > 0
            swap = np.where(upper, 0, (x[0] ^ x[i]) & below)
            x[0] ^= np.where(upper, below, swap)
            x[i] ^= swap
    for i in range(1, axes):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0)
    x ^= turn
    place = np.zeros_like(turn)
    for level in range(bits - 1, -1, -1):
        for i in range(axes):
            place = place << 1 | (x[i] >> level & 1)
    return place


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)


def usable(vectors: DataFrame, key: str, embedding: str) -> DataFrame:
    """id and vector of rows whose vector has a value other than zero and only finite ones."""
    v = F.col(embedding).cast("array<double>")
    sound = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    return vectors.filter(F.col(key).isNotNull() & F.col(embedding).isNotNull() & sound).select(F.col(key).cast("long").alias("id"), v.alias("vector"))


def _on_curves(points: DataFrame, width: int) -> DataFrame:
    """Each point once for each curve: curve, place, id, asked, vector."""
    sample = drawn(points, SAMPLE_ROWS, points.count(), "id").select("vector").collect()
    draw = np.random.default_rng(0)
    directions = [np.linalg.qr(draw.normal(size=(width, min(AXES, width))))[0] for _ in range(CURVES)]
    known = np.array([r.vector for r in sample]).reshape(-1, width)
    spans = []
    for d in directions:
        seen = known @ d if len(known) else np.zeros((1, d.shape[1]))
        low, high = seen.min(axis=0), seen.max(axis=0)
        size = np.maximum(high - low, 1e-12) * 1.5
        spans.append((low - size * draw.uniform(0, 1 / 3, len(low)), size))  # the shift

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("vector"), width)
            for curve, (d, (low, size)) in enumerate(zip(directions, spans, strict=True)):
                cells = np.clip((x @ d - low) / size * (1 << BITS), 0, (1 << BITS) - 1)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(x), curve, np.int32)), pa.array(hilbert(cells)), *(batch.column(c) for c in ("id", "asked", "vector"))],
                                                 ["curve", "place", "id", "asked", "vector"])

    return map_batches(points.select("id", "asked", "vector"), place, "curve int, place long, id long, asked boolean, vector array<double>")


def _rank(query: int, ids: np.ndarray, distances: np.ndarray, k: int) -> list[tuple[int, int, float]]:
    return [(query, int(ids[i]), float(distances[i])) for i in np.lexsort((ids, distances))[:k]]


def _rows(rows: list[tuple[int, int, float]]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [()] * 3
    return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.float64())], ["query_id", "id", "score"])


def _distances(x: np.ndarray, q: np.ndarray) -> np.ndarray:
    return np.sqrt(((x - q) ** 2).sum(axis=1))


def _of_width(points: DataFrame, width: int, k: int) -> DataFrame:
    """The nearest neighbours among vectors of one width."""
    placed = _on_curves(points, width).repartitionByRange("curve", "place").sortWithinPartitions("curve", "place").transform(saved)

    def answers(rows: pa.RecordBatch, start: int, end: int) -> pa.RecordBatch:
        x, ids = _matrix(rows.column("vector"), width), rows.column("id").to_numpy()
        out = []
        for i in start + np.flatnonzero(rows.column("asked").to_numpy(zero_copy_only=False)[start:end]):
            window = slice(max(0, i - WINDOW), i + WINDOW + 1)
            other = ids[window] != ids[i]
            out += _rank(ids[i], ids[window][other], _distances(x[window][other], x[i]), k)
        return _rows(out)

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, start = None, 0  # rows that the windows of the next batch still need, and the first one not answered
        for batch in batches:
            held = batch if held is None else pa.concat_batches([held, batch])
            end = held.num_rows - WINDOW
            if end > start:
                yield answers(held, start, end)
                past = max(0, end - WINDOW)
                held, start = held.slice(past), end - past
        if held is not None:
            yield answers(held, start, held.num_rows)

    on_curves = (map_batches(placed, near, FOUND).groupBy("query_id", "id").agg(F.min("score").alias("score"))
                 .groupBy("query_id").agg(F.array_sort(F.collect_list(F.struct("score", "id"))).alias("found")).transform(saved))
    bound = F.when(F.size("found") >= k, F.col("found")[k - 1]["score"])
    known = on_curves.select(F.col("query_id").alias("id"), bound.alias("bound"), F.col("found.id").alias("known"))
    asked = (placed.filter("curve = 0 and asked").join(known, "id", "left")
             .select("id", "vector", F.coalesce("bound", F.lit(float("inf"))).alias("bound"), F.coalesce("known", F.array().cast("array<long>")).alias("known")).transform(saved))
    blocks = max(1, -(-asked.count() * width * 8 // QUERY_BYTES))
    found = [on_curves.select("query_id", F.explode("found").alias("near")).select("query_id", "near.id", "near.score")]
    for block in range(blocks):  # the queries are read block by block, each against all vectors
        rows = asked.filter(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).collect()
        vectors = np.array([r.vector for r in rows]).reshape(-1, width)
        shared = points.sparkSession.sparkContext.broadcast((np.array([r.id for r in rows]), vectors, np.array([r.bound for r in rows]), [r.known for r in rows]))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            queries, q, bounds, known = shared.value
            for batch in batches:
                for start in range(0, batch.num_rows, PIECE_ROWS):
                    piece = batch.slice(start, PIECE_ROWS)
                    x, ids = _matrix(piece.column("vector"), width), piece.column("id").to_numpy()
                    middle = x.mean(axis=0)
                    radius = _distances(x, middle).max()
                    # Asked the other way round, so that distances beyond a double's range leave a piece open.
                    open_ = np.flatnonzero(~(_distances(q, middle) - radius > bounds * (1 + 1e-9))) if len(q) else np.zeros(0, int)
                    rows = []
                    for low in range(0, len(open_), 500):
                        some = open_[low:low + 500]
                        squares = (q[some] ** 2).sum(axis=1)[:, None] + (x ** 2).sum(axis=1) - 2 * q[some] @ x.T
                        size = squares.max(initial=1.0)
                        within = ~(squares > (bounds[some] ** 2)[:, None] * (1 + 1e-9) + 1e-9 * size)
                        for j in np.flatnonzero(within.any(axis=1)):
                            close = within[j] & (ids != queries[some[j]]) & ~np.isin(ids, known[some[j]])
                            rows += _rank(queries[some[j]], ids[close], _distances(x[close], q[some[j]]), k)
                    yield _rows(rows)

        found.append(map_batches(placed.filter("curve = 0"), search, FOUND))
    return reduce(DataFrame.union, found)


def nearest(vectors: DataFrame, is_query, k: int = 10, key: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """The ``k`` nearest vectors of each query: query_id, rank (from 1), ``key`` and score, their distance.

    ``is_query`` is a condition on ``vectors``; a query is no neighbour of itself, and all
    other rows are candidates.  The distance is Euclidean in double precision; equal distances
    go to the smaller key.  Vectors that are null, zero or hold a null or a value that isn't
    finite take no part, and only vectors of the same length are compared.
    """
    flagged = vectors.withColumn("asked", F.coalesce(is_query, F.lit(False)))
    sound = usable(flagged, key, embedding)
    asked = flagged.filter("asked").select(F.col(key).cast("long").alias("id")).distinct().withColumn("asked", F.lit(True))
    # Of equal vectors only k + 1 can be among anybody's nearest; queries stay all.
    order = Window.partitionBy("vector").orderBy("id")
    first = sound.dropDuplicates(["id"]).withColumn("copy", F.row_number().over(order)).filter(F.col("copy") <= k + 1).select("id", "vector")
    points = first.union(sound.join(asked, "id", "left_semi")).dropDuplicates(["id"]).join(asked, "id", "left").withColumn("asked", F.coalesce("asked", F.lit(False))).transform(saved)
    widths = [r[0] for r in points.groupBy(F.size("vector")).count().limit(101).collect()]
    if len(widths) > 100:
        raise ValueError("vectors of more than 100 lengths")
    none = points.sparkSession.createDataFrame([], FOUND)
    found = reduce(DataFrame.union, [_of_width(points.filter(F.size("vector") == w), w, k) for w in widths], none)
    best = Window.partitionBy("query_id").orderBy("score", "id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(key), "score")


def nearest_embeddings(spark, root: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding among all others."""
    return nearest(spark.read.parquet(f"{root}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
