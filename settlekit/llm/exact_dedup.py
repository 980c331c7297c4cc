"""Exact de-duplication with a stream whose keyed state never expires.

Documents pass as a stream of digests.  Per digest the state, kept on disk by
the RocksDB state store, holds the number of documents seen, the identifier of
the one that stays and the file that holds its text.  Digests that hit a stored
one are then checked on their full bytes.  Everything runs as built-in
DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from settlekit.llm.text import documents
from settlekit.session import new_work_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
    # Many small stores: no megabytes of log space reserved ahead for each.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def normalised(text: str = "text") -> Column:
    """The text by which documents are equal: A-Z lower-cased, null as empty."""
    return F.translate(F.coalesce(F.col(text), F.lit("")), UPPER, LOWER)


def digest_groups(digests: DataFrame) -> DataFrame:
    """Per digest of a stream of (doc_id, digest, locator): count, kept document and its file."""
    return digests.groupBy("digest").agg(
        F.count("*").alias("group_size"), F.max(F.struct("doc_id", "locator")).alias("keeper"))


def stream_digests(spark: SparkSession, digest_dir: str, work_dir: str) -> DataFrame:
    """Feed the digests of a folder through the keyed state; return the state's newest row per digest.

    The state lives in ``work_dir``: a call after new files have come to
    ``digest_dir`` reads only those, and a stopped call resumes.
    """
    session = spark.newSession()
    for key, value in STATE_SETTINGS.items():
        session.conf.set(key, value)
    session.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    stream = session.readStream.schema(spark.read.parquet(digest_dir).schema).parquet(digest_dir)

    def save(changed: DataFrame, batch: int) -> None:
        changed.write.mode("overwrite").parquet(f"{work_dir}/groups/batch={batch}")

    (digest_groups(stream).writeStream.outputMode("update").foreachBatch(save)
     .option("checkpointLocation", f"{work_dir}/state").trigger(availableNow=True).start().awaitTermination())
    return (spark.read.schema("digest string, group_size long, keeper struct<doc_id: long, locator: string>, batch int")
            .parquet(f"{work_dir}/groups").groupBy("digest").agg(F.max_by(F.struct("group_size", "keeper"), "batch").alias("last"))
            .select("digest", "last.group_size", F.col("last.keeper.doc_id").alias("keep_id")))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document of ``docs`` (doc_id, text): which of the equal texts stays.

    Of equal texts the largest doc_id stays.  Null counts as empty, so null
    and empty texts are equal to each other.  An empty table gives no rows; a
    repeated row is a further member of its group, different texts under one
    doc_id are told apart, and other columns are ignored.
    """
    spark = docs.sparkSession
    work_dir = new_work_dir(spark, "exact-dedup")
    own = docs.select("doc_id", normalised().alias("text"), F.input_file_name().alias("locator"))
    own.select("doc_id", F.sha2("text", 256).alias("digest"), "locator").write.parquet(f"{work_dir}/digests")
    digests = spark.read.parquet(f"{work_dir}/digests").select("doc_id", "digest")
    if digests.isEmpty():
        return digests.select("doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
                              F.lit(True).alias("kept"), F.col("digest").alias("text_sha256"))
    groups = stream_digests(spark, f"{work_dir}/digests", work_dir)
    members = digests.join(groups, "digest")

    hits = members.where("group_size > 1").select("doc_id", "digest").distinct()
    texts = own.select("doc_id", "text", F.sha2("text", 256).alias("digest")).join(hits, ["doc_id", "digest"])
    differing = (texts.groupBy("digest").agg((F.min("text") != F.max("text")).alias("differs"))
                 .where("differs").select("digest"))
    differing.write.parquet(f"{work_dir}/differing")
    differing = spark.read.parquet(f"{work_dir}/differing")

    if not differing.isEmpty():
        split = texts.join(differing, "digest")
        exact = split.groupBy("text").agg(F.count("*").alias("group_size"), F.max("doc_id").alias("keep_id"))
        members = members.join(differing, "digest", "left_anti").unionByName(
            split.join(exact, "text").select("digest", "doc_id", "group_size", "keep_id"))
    return members.select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"),
                          F.col("digest").alias("text_sha256"))


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of equal texts of every document, and the document that stays of it."""
    return exact_duplicates(documents(spark, data_dir))


DOCUMENT_DUPLICATES_SQL = """
WITH t AS (
  SELECT doc_id, sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS text_sha256
  FROM documents)
SELECT doc_id, max(doc_id) OVER g AS keep_id, count(*) OVER g AS group_size,
       doc_id = max(doc_id) OVER g AS kept, text_sha256
FROM t WINDOW g AS (PARTITION BY text_sha256)
"""
