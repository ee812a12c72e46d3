"""How differently the sources of a corpus use words, per language, and which words set a source apart.

Each source gives every common term of its language a smoothed share of its words, in whole
billionths.  Two sources differ by the sum of the differences of these shares.  A share depends
on the term's count alone, so it is enough to know how many terms have count x in one source
and y in another: the joint table of the two.  Let each pair (source, count) be an indicator
column over the terms; the columns' matrix multiplied by its own transpose then holds the joint
tables of all sources at once.  Every number in it is a whole one, so blocks of terms add up
exactly, whatever their order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.llm.arrow import map_batches, saved
from tillflow.llm.packing import runs_of_equal
from tillflow.llm.tokens import by_size, text_buffers, word_spans

LEAST_DOCUMENTS = 30
TOP_TERMS = 50
SMOOTHING = 5
SCALE = 1_000_000_000
MOST_COLUMNS = 512
BATCH_BYTES = 16 << 20

# Letters are A to Z in either case and every byte of a character beyond ASCII.
_NO_LETTER = np.ones(256, bool)
_NO_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = False


def _counted(batch: pa.RecordBatch) -> pa.RecordBatch:
    """lang, source, term, occurrences and documents of the terms of a batch of documents."""
    data, at = text_buffers(batch.column("text"))
    starts, ends, first = word_spans(data, at, _NO_LETTER)
    data = np.where((data >= 65) & (data <= 90), data | 32, data)
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    terms = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data[~_NO_LETTER[data]])).dictionary_encode()
    langs, sources = batch.column("lang").dictionary_encode(), batch.column("source").dictionary_encode()
    group = langs.indices.to_numpy().astype(np.int64) * len(sources.dictionary) + sources.indices.to_numpy()
    # Sorted by group, term and document, equal terms of a group stand together, and so do those of one document.
    document = np.repeat(np.arange(len(group)), np.diff(first))
    key = group[document] * max(1, len(terms.dictionary)) + terms.indices.to_numpy()
    fits = (int(key.max(initial=0)) + 1) * len(group) < 1 << 62
    order = np.argsort(key * len(group) + document) if fits else np.lexsort((document, key))
    key, document = key[order], document[order]
    begin, end = runs_of_equal(key)
    new_document = np.append(True, (document[1:] != document[:-1]) | (key[1:] != key[:-1]))[:len(key)]
    so_far = np.concatenate([[0], np.cumsum(new_document)])
    group, term = np.divmod(key[begin], max(1, len(terms.dictionary)))
    lang, source = np.divmod(group, max(1, len(sources.dictionary)))
    return pa.RecordBatch.from_arrays([langs.dictionary.take(pa.array(lang)), sources.dictionary.take(pa.array(source)), terms.dictionary.take(pa.array(term)),
                                       pa.array(end - begin), pa.array(so_far[end] - so_far[begin])], ["lang", "source", "term", "occurrences", "documents"])


def common_terms(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """The terms that stand in at least so many documents of their language.

    Columns: lang, term, total (occurrences), and for each source that has the term, its name
    in ``names`` and its occurrences in ``counts``, in the same order.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, most=BATCH_BYTES):
            yield _counted(batch)

    counted = map_batches(docs.select("lang", "source", "text"), run, "lang string, source string, term string, occurrences long, documents long")
    by_source = counted.groupBy("lang", "source", "term").agg(F.sum("occurrences").alias("n"), F.sum("documents").alias("documents"))
    return (by_source.groupBy("lang", "term").agg(F.sum("n").alias("total"), F.sum("documents").alias("documents"), F.collect_list(F.struct("source", "n")).alias("uses"))
            .filter(F.col("documents") >= least_documents)
            .select("lang", "term", "total", F.col("uses.source").alias("names"), F.col("uses.n").alias("counts")))


def source_sizes(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Every group lang, source with n, its occurrences of common terms, and terms, how many the language has."""
    uses = terms.select("lang", F.inline(F.arrays_zip("names", "counts"))).groupBy("lang", F.col("names").alias("source")).agg(F.sum("counts").alias("n"))
    number = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"))
    return docs.select("lang", "source").distinct().join(uses, ["lang", "source"], "left").join(number, "lang", "left").fillna(0, ["n", "terms"])


def share(count: Column, size: Column, terms: Column) -> Column:
    """1 and the smoothed share of a term in whole billionths, rounded down; exact for any counts."""
    whole = "decimal(19,0)"
    return F.lit(1) + F.call_function("div", F.lit(SCALE).cast("decimal(10,0)") * (count.cast(whole) + F.lit(SMOOTHING)), size.cast(whole) + terms.cast(whole) * F.lit(SMOOTHING))


def shares(counts: np.ndarray, sizes: np.ndarray, terms: int) -> np.ndarray:
    """The same for a matrix of terms and sources, by long division in steps that 64 bits hold."""
    rest, whole, divisor = counts + SMOOTHING, np.zeros_like(counts), sizes + SMOOTHING * terms
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, divisor)
        whole = whole * 1000 + digits
    return whole + 1


def differences(counts: np.ndarray, prices: np.ndarray) -> np.ndarray:
    """For every two sources (columns), the sum over terms (rows) of the differences of their prices.

    Terms are halved until a block has at most ``MOST_COLUMNS`` different pairs (source, count),
    or one term.  A block's joint tables are then multiplied by the price differences.
    """
    rows, sources = counts.shape
    order = np.argsort(counts, axis=0)
    ordered = np.take_along_axis(counts, order, axis=0)
    level = np.zeros_like(order)
    np.put_along_axis(level, order, np.cumsum(np.concatenate([np.zeros((1, sources), bool), ordered[1:] != ordered[:-1]]), axis=0), axis=0)
    levels = level.max(axis=0) + 1
    if rows > 1 and levels.sum() > MOST_COLUMNS:
        return differences(counts[:rows // 2], prices[:rows // 2]) + differences(counts[rows // 2:], prices[rows // 2:])
    first = np.cumsum(levels) - levels
    columns = level + first
    indicators = np.zeros((rows, int(levels.sum())), np.float32)
    indicators[np.arange(rows)[:, None], columns] = 1
    price = np.zeros(indicators.shape[1], np.int64)
    price[columns] = prices
    result = np.empty((sources, sources), np.int64)
    done = 0
    while done < sources:  # as many sources at once as MOST_COLUMNS columns hold
        until = max(done + 1, int(np.searchsorted(first + levels, first[done] + MOST_COLUMNS, side="right")))
        block = slice(int(first[done]), int(first[until - 1] + levels[until - 1]))
        joint = (indicators[:, block].T @ indicators).astype(np.int64)
        joint *= np.abs(price[block, None] - price)
        result[done:until] = np.add.reduceat(np.add.reduceat(joint, first, axis=1), first[done:until] - first[done], axis=0)
        done = until
    return result


def _matrix(names: pa.Array, counts: pa.Array, sources: list[str]) -> np.ndarray:
    """Counts of a run of terms, one row each, with a column for every source."""
    found = names.flatten().dictionary_encode()
    place = {s: i for i, s in enumerate(sources)}
    column = np.array([place[s] for s in found.dictionary.to_pylist()], np.int64)[found.indices.to_numpy()]
    out = np.zeros((len(names), len(sources)), np.int64)
    out[np.repeat(np.arange(len(names)), names.value_lengths().to_numpy()), column] = counts.flatten().to_numpy()
    return out


def source_distances(terms: DataFrame, sizes: DataFrame) -> DataFrame:
    """lang, source, other and distance for every two sources of a language that has common terms.

    Terms stay where they are; each task adds up its own and sends one number for every two sources.
    """
    every = (sizes.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("source", "n"))).alias("all"), F.first("terms").alias("terms"))
             .select("lang", F.col("all.source").alias("sources"), F.col("all.n").alias("sizes"), "terms"))
    rows = terms.join(every, "lang").sortWithinPartitions("lang", "total").select("lang", "names", "counts", "sources", "sizes", "terms")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, tuple[list[str], np.ndarray]] = {}
        for batch in batches:
            for start, end in zip(*runs_of_equal(batch.column("lang").dictionary_encode().indices.to_numpy()), strict=True):
                lang, sources, size, number = (batch.column(c)[int(start)].as_py() for c in ("lang", "sources", "sizes", "terms"))
                part = batch.slice(start, end - start)
                counts = _matrix(part.column("names"), part.column("counts"), sources)
                found = differences(counts, shares(counts, np.array(size, np.int64), number))
                sums[lang] = (sources, found + (sums[lang][1] if lang in sums else 0))
        for lang, (sources, found) in sums.items():
            for i, source in enumerate(sources):
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(sources)), pa.array([source] * len(sources)), pa.array(sources), pa.array(found[i])],
                                                 ["lang", "source", "other", "distance"])

    partial = map_batches(rows, run, "lang string, source string, other string, distance long")
    return partial.groupBy("lang", "source", "other").agg(F.sum("distance").alias("distance"))


def distinctive_terms(terms: DataFrame, sizes: DataFrame, most: int = TOP_TERMS) -> DataFrame:
    """lang, source, term, excess and rank of the terms whose share in a source exceeds that in its language, the ``most`` largest."""
    whole = sizes.groupBy("lang").agg(F.sum("n").alias("lang_n"))
    uses = terms.select("lang", "term", "total", F.inline(F.arrays_zip("names", "counts"))).withColumnRenamed("names", "source")
    excess = share(F.col("counts"), F.col("n"), F.col("terms")) - share(F.col("total"), F.col("lang_n"), F.col("terms"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("excess"), "term"))
    return (uses.join(sizes, ["lang", "source"]).join(whole, "lang").select("lang", "source", "term", excess.alias("excess"))
            .filter("excess > 0").withColumn("rank", rank).filter(F.col("rank") <= most))


def source_divergence(docs: DataFrame) -> DataFrame:
    """lang, source, part, item, value and rank, for every source of every language.

    Part 'pair' ranks the other sources of the language by distance, part 'term' the source's
    most distinctive terms; equal values are ranked by item.  Null texts, languages and sources
    count as ''.  In a language without common terms all distances are 0.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    terms = saved(common_terms(docs))
    sizes = saved(source_sizes(docs, terms))
    pairs = sizes.select("lang", "source").join(sizes.select("lang", F.col("source").alias("other")), "lang").filter("source != other")
    pairs = pairs.join(source_distances(terms, sizes), ["lang", "source", "other"], "left").withColumn("value", F.coalesce("distance", F.lit(0)))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "other"))
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), F.col("other").alias("item"), "value", rank.alias("rank"))
    top = distinctive_terms(terms, sizes).select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.col("excess").alias("value"), "rank")
    return pairs.unionByName(top)


def document_source_divergence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The audit of the documents table."""
    return source_divergence(spark.read.parquet(f"{sf_dir}/documents.parquet"))
