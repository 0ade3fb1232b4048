"""From raw documents to token ids: filter, deduplicate, decontaminate, encode.

``STAGES`` lists the stages in order. Each takes the session, the documents that
the stage before it kept and the folder of tables, and returns a DataFrame. All
but the last return the columns of ``documents``. ``run`` writes every stage as
Parquet below the shared folder and reads it again for the next one, so a lost
executor costs at most one stage's work.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.benchmark_leaks import find_leaks
from riskloom.llm.byte_bpe import encode_documents
from riskloom.llm.near_duplicates import near_duplicates
from riskloom.llm.passage_quality import score_quality, train_quality
from riskloom.llm.queries import toxicity
from riskloom.plans.common import work_path
from riskloom.sources.stages import checkpoint


ROW = "__row"
BROADCAST_ROWS = 1_000_000


def _without(docs: DataFrame, rejected: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``docs`` without the rows whose number ``rejected`` returns for them.

    Ids may be missing or repeated, so each row is judged under a number of its
    own. The numbered rows are written first: read again, they keep their numbers.
    """
    rows = checkpoint(docs.withColumn(ROW, F.monotonically_increasing_id()))
    gone = checkpoint(rejected(rows).select(ROW).distinct())
    if gone.count() <= BROADCAST_ROWS:
        gone = F.broadcast(gone)
    return rows.join(gone, ROW, "left_anti").drop(ROW)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, fitted on the labelled ones, rejects."""
    model = train_quality(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return _without(docs, lambda rows: score_quality(rows, model, ROW).where("predicted = 0"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier chain judges toxic."""
    return _without(docs, lambda rows: toxicity(rows, spark, sf_dir, ROW).where("p_toxic >= 0.5"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of every group of near-duplicates."""
    return _without(docs, lambda rows: near_duplicates(rows, ROW).where("not kept"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return _without(docs, lambda rows: find_leaks(rows, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), ROW))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids of every document's whole text."""
    return encode_documents(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near-duplicates", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents and return what the last one wrote."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = work_path(spark, "corpus", uuid.uuid4().hex)
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
