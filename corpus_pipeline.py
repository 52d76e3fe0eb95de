"""From raw documents to training tokens, in five stages.

Low-quality documents go first, then exact copies, near copies, and documents that hold
benchmark passages; what is left is encoded into subword pieces.  Each stage is a function
of (spark, docs, data_dir) and works on all that the stage before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citypulse.llm.decontaminate import without_benchmark
from citypulse.llm.exact_dedup import new_index, without_copies
from citypulse.llm.jaccard_join import one_of_each_class
from citypulse.llm.quality import good_documents
from citypulse.llm.storage import intermediates, saved, table
from citypulse.llm.subwords import Vocabulary, default_model, sample_encodings


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return good_documents(docs, table(spark, data_dir, "labels"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return without_copies(docs, new_index(spark))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return one_of_each_class(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return without_benchmark(docs, table(spark, data_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return sample_encodings(docs.select("doc_id", "text"), F.col("doc_id"), Vocabulary(default_model()))


STAGES = [
    ("quality", keep_good),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The encoded documents of data_dir.

    The result of each stage stays in the shared folder; what it needed on the way goes.
    """
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        with intermediates():
            docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"), result=True)
    return docs
