"""The operators applied to a folder of corpus tables: one function per job.

Every function takes the session and a folder that holds ``documents``,
``pages``, ``labels`` and ``benchmark`` as Parquet, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.benchmark_leaks import find_leaks
from riskloom.llm.byte_bpe import round_trip_digests
from riskloom.llm.count_vector_join import overlapping_documents
from riskloom.llm.main_text import extract_main_text
from riskloom.llm.near_duplicates import near_duplicates
from riskloom.llm.passage_quality import score_quality, train_quality
from riskloom.llm.periodic_runs import find_periodic_runs
from riskloom.llm.rendezvous_shards import shard_documents
from riskloom.llm.toxicity_chain import score_toxicity, train_toxicity

#: Label columns of the chain, in order: what junk looks like helps to judge wording.
CATEGORIES = ["low_quality", "toxic"]


def _read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every page and its length in characters."""
    return extract_main_text(_read(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    return round_trip_digests(_read(spark, folder, "documents"))


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item or a close paraphrase of one."""
    return find_leaks(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place among 40 shards, and its shard if there were 41."""
    return shard_documents(_read(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document by a model fitted on the labelled ones."""
    documents = _read(spark, folder, "documents")
    return score_quality(documents, train_quality(documents, _read(spark, folder, "labels")))


def toxicity(documents: DataFrame, spark: SparkSession, folder: str, id_column: str = "doc_id") -> DataFrame:
    """Category probabilities of ``documents`` by a chain fitted on the folder's labelled ones."""
    labels = _read(spark, folder, "labels").withColumn("low_quality", 1 - F.col("quality"))
    chain = train_toxicity(_read(spark, folder, "documents"), labels, CATEGORIES)
    return score_toxicity(documents, chain, CATEGORIES, id_column)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document and whether it is judged toxic."""
    return toxicity(_read(spark, folder, "documents"), spark, folder).withColumn("toxic", F.col("p_toxic") >= 0.5)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return near_duplicates(_read(spark, folder, "documents"), shingle_words=4)


def shingle_overlap_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their five-word shingles, every pair found."""
    return overlapping_documents(_read(spark, folder, "documents"))


def run_digests(documents: DataFrame) -> DataFrame:
    """Number of periodic runs of every document, its longest run, and digests of all runs and of the collapsed text."""
    found = find_periodic_runs(documents)
    # The longest comes first, then the earliest, then the one with the shortest period.
    longest = F.array_min(F.transform("runs", lambda run: F.struct((-run.length).alias("shorter"), run.start.alias("start"),
                                                                   run.period.alias("period"))))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run.start, run.length, run.period), F.lit("\n")))
    return (found.withColumn("longest", longest)
            .select("doc_id", F.size("runs").cast("bigint").alias("n_runs"), F.col("longest.start").alias("start"),
                    (-F.col("longest.shorter")).alias("length"), F.col("longest.period").alias("period"),
                    F.floor(-1000 * F.col("longest.shorter") / F.col("longest.period")).alias("exponent_milli"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))
