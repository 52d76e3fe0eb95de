"""Exact de-duplication against a persistent index of text digests.

Two texts are equal when they agree after all white space is deleted.  The index is
a table bucketed and sorted by digest; a new batch is reduced to one row per digest,
compared with the index by a sort-merge anti-join, and what is new is appended.  Each
digest carries the name of its batch, so a batch that is run again after a failure finds its
own texts new, as it did the first time.

Null texts count as empty, and all empty texts are copies of each other.  The longest
original text of a group stays, then the smallest doc_id; a null doc_id comes last.
Rows that repeat a doc_id and its text share one mark; without_copies leaves one of them.
Other columns of the input are ignored, and may have any names.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citypulse.llm.storage import on_end, saved, table

# Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = " \t\n\v\f\r"

LEAST_BUCKETS = 64
BUCKET_ROWS = 2_000_000


def text_digest(text: Column) -> Column:
    """SHA-256 (32 bytes) of the text in UTF-8 without its white space."""
    return F.unhex(F.sha2(F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, ""), 256))


class DigestIndex:
    """Digests of all texts kept so far: (digest, keep_id, batch), one row for each digest.

    The table is made with the first batch, whose size sets the number of buckets unless it
    is given.  Every batch adds a file to each bucket; compacted starts a table afresh.
    """

    def __init__(self, spark: SparkSession, name: str, buckets: int | None = None):
        self.spark, self.name, self.buckets = spark, name, buckets

    def _write(self, rows: DataFrame) -> None:
        (rows.select("digest", "keep_id", "batch").write.bucketBy(self.buckets, "digest").sortBy("digest")
         .mode("append").format("parquet").saveAsTable(self.name))

    def _open(self, expected_rows: int) -> None:
        if self.spark.catalog.tableExists(self.name):
            stated = {r.col_name: r.data_type for r in self.spark.sql(f"DESCRIBE EXTENDED {self.name}").collect()}
            self.buckets = int(stated["Num Buckets"])
        else:
            self.buckets = self.buckets or max(LEAST_BUCKETS, -(-expected_rows // BUCKET_ROWS))
            self._write(self.spark.createDataFrame([], "digest binary, keep_id bigint, batch string"))

    def rows(self) -> DataFrame:
        return self.spark.table(self.name)

    def add(self, groups: DataFrame, batch: str) -> DataFrame:
        """Append the groups (digest, keep_id, group_size) whose digest is new.

        Returns all groups with a column known; a known one has the keep_id of the earlier
        batch that it came from.
        """
        self._open(groups.count())
        index = self.rows().hint("merge")
        earlier = F.col("batch") != batch
        old = saved(groups.withColumnRenamed("keep_id", "own_id").join(index, "digest").select(
            "digest", F.when(earlier, F.col("keep_id")).otherwise(F.col("own_id")).alias("keep_id"), "group_size",
            earlier.alias("known")), "digests-known")
        new = saved(groups.join(index, "digest", "left_anti").select(
            "digest", "keep_id", "group_size", F.lit(False).alias("known")), "digests-new")
        self._write(new.withColumn("batch", F.lit(batch)).repartition(self.buckets, "digest"))
        return new.unionByName(old)

    def compacted(self, name: str) -> DigestIndex:
        """The same digests in a new table, with one file for each bucket and buckets for their number."""
        index, rows = DigestIndex(self.spark, name), self.rows()
        index._open(rows.count())
        index._write(rows.repartition(index.buckets, "digest"))
        return index


def mark_copies(docs: DataFrame, index: DigestIndex, batch: str | None = None) -> DataFrame:
    """doc_id, keep_id, group_size, kept and text_sha256 for every row of docs.

    group_size counts the rows of this batch with the text.  If the index knew the
    text from another batch, keep_id is the earlier document's and no row of this one is
    kept.  Without a name the batch is a new one.
    """
    marks = saved(
        docs.select("doc_id", text_digest(F.col("text")).alias("digest"),
                    F.coalesce(F.length("text"), F.lit(0)).alias("n")), "digests")
    best = F.min(F.struct(-F.col("n"), F.col("doc_id").isNull(), F.col("doc_id")))
    groups = saved(marks.groupBy("digest").agg(best["doc_id"].alias("keep_id"),
                                               F.count("*").alias("group_size")), "digest-groups")
    owners = index.add(groups, batch or uuid.uuid4().hex)
    kept = ~F.col("known") & F.col("doc_id").eqNullSafe(F.col("keep_id"))
    return marks.join(owners, "digest", "left").select(
        "doc_id", "keep_id", "group_size", kept.alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def new_index(spark: SparkSession) -> DigestIndex:
    """An empty index for one run, under a name of its own in the session's warehouse."""
    name = f"text_digests_{uuid.uuid4().hex}"
    on_end(lambda: spark.sql(f"DROP TABLE IF EXISTS {name}"))
    return DigestIndex(spark, name)


def without_copies(docs: DataFrame, index: DigestIndex, batch: str | None = None) -> DataFrame:
    """docs without the copies of texts that the index had or that stay in another row."""
    marks = saved(mark_copies(docs, index, batch).groupBy("doc_id", "text_sha256")
                  .agg(F.first("kept").alias("kept"), F.count("*").alias("n")).filter("not kept or n > 1"), "copies")
    rows = docs.select(F.struct("*").alias("row"))  # no column of docs can clash with a mark's
    same = F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & (F.lower(F.hex(text_digest(F.col("row.text")))) == F.col("text_sha256"))
    single = rows.join(marks.hint("merge"), same, "left_anti")  # marks grow with docs
    repeated = marks.filter("kept")
    if not repeated.isEmpty():
        longest = F.max_by("row", F.struct(F.length("row.text"), F.col("row.text"))).alias("row")
        single = single.union(rows.join(repeated, same).groupBy("doc_id", "text_sha256").agg(longest).select("row"))
    return single.select("row.*")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copies among all documents, found with a new index."""
    return mark_copies(table(spark, data_dir, "documents"), new_index(spark))


TEXT_COPIES_SQL = """
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS n,
           sha256(regexp_replace(coalesce(text, ''), '[\\x20\\x09-\\x0D]', '', 'g')) AS text_sha256
    FROM documents),
ranked AS (
    SELECT *, first_value(doc_id) OVER (PARTITION BY text_sha256 ORDER BY n DESC, doc_id) AS keep_id,
           count(*) OVER (PARTITION BY text_sha256) AS group_size
    FROM texts)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, text_sha256 FROM ranked
"""
