"""Turn raw documents into a training corpus: a list of stages, each saved as Parquet for the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.arrow import small_enough
from tillflow.llm.decontamination import drop_leaks
from tillflow.llm.language import UNKNOWN, fit, identify
from tillflow.llm.lines import drop_repeated_lines
from tillflow.llm.mixing import mix
from tillflow.llm.near_duplicates import near_duplicates
from tillflow.session import scratch_path

LEAST_SCORE = 0.5


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that can be told; texts without letters go.

    If no document names its language, none can be learned, and all texts with letters stay.
    """
    model = fit(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    own = {c: f"own {c}" for c in ("lang_pred", "score") if c in docs.columns}  # columns that the result would replace
    found = identify(docs.withColumnsRenamed(own), model).filter((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_SCORE))
    return found.drop("lang_pred", "score").withColumnsRenamed({new: c for c, new in own.items()}).select(*docs.columns)


def new_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that stand earlier in the corpus; n_chars follows the text."""
    return drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long"))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near-duplicates."""
    others = near_duplicates(docs).filter("not kept").select("doc_id")
    return docs.join(small_enough(others), "doc_id", "left_anti")


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the mix takes, with taken, the words it takes of each, and repeats, how often it reads them.

    Columns of these names are replaced.
    """
    taken = mix(docs).filter("taken > 0").select("doc_id", "taken", (F.col("taken") / F.col("size")).cast("int").alias("repeats"))
    return docs.drop("taken", "repeats").join(taken, "doc_id")


STAGES = [
    ("language", known_language),
    ("lines", new_lines),
    ("near_duplicates", one_of_each),
    ("decontamination", without_benchmark),
    ("mixing", mixed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
