"""Find credentials in texts and tell them from look-alikes.

A pattern names every long run of token characters that holds a digit, and every
value assigned to a credential's name.  A random
forest, trained on labelled findings, then removes the false positives by length,
character changes, known words inside, place in a path, and neighbouring words.
Everything runs as built-in DataFrame operations.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from settlekit.llm.text import documents
from settlekit.session import new_work_dir

# What is assigned to a credential's name counts from four characters on, with or without a digit.
NAMED = (r"(?<=[=:>\s\"'])(?<=[=:>]\s{0,8}[\"']?)"
         r"(?<=(?i:token|secret|passw(?:or)?d|pwd|api_?key|access_?key|private_?key|credential|auth)[\"']?\s{0,8}[=:>]{1,2}\s{0,8}[\"']?)"
         r"[^\s\"'`,;&<>(){}\[\]=:][^\s\"'`,;&<>(){}\[\]]{3,}")
LONG_RUN = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{16,}(?:={1,2}(?![A-Za-z0-9+/_=-]))?"
CANDIDATE = f"{NAMED}|{LONG_RUN}"
NEIGHBOUR_CHARS = 48
CREDENTIAL_WORDS = r"(?i)(token|secret|passw(or)?d|pwd|api_?key|access_?key|private_?key|credential|bearer|auth)"
REFERENCE_WORDS = r"(?i)(sha\d*|md5|commit|checksum|digest|revision|uuid|hash|order|invoice|card|account|phone)"
ASSIGNED = r"[=:]\s*[\"']?$"
DICTIONARY_WORDS = 1000
THRESHOLD = 0.5
MASK = "[secret]"

FEATURES = ["n_chars", "digit_share", "letter_share", "change_share", "different_share", "known_share",
            "in_path", "assigned", "quoted", "near_credential", "near_reference"]


def candidates(docs: DataFrame) -> DataFrame:
    """(doc_id, start, finding, before, after) of every run in ``docs`` that may be a credential."""
    found = docs.select("doc_id", "text").where(F.col("text").rlike(CANDIDATE)).select(
        "doc_id", F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)).alias("runs"),
        F.split("text", CANDIDATE, -1).alias("between"))
    step = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts"))
    starts = F.aggregate(
        F.arrays_zip("between", "runs"), step,
        lambda sofar, pair: F.struct(
            (sofar["at"] + F.length(pair["between"]) + F.coalesce(F.length(pair["runs"]), F.lit(0))).alias("at"),
            F.concat(sofar["starts"], F.array(sofar["at"] + F.length(pair["between"]))).alias("starts")),
        lambda sofar: sofar["starts"])
    following = F.slice("between", F.lit(2), F.size("runs"))
    # The name that a value is assigned to may be a run itself.
    preceding = F.zip_with(F.concat(F.array(F.lit("")), "runs"), "between", lambda run, text: F.right(F.concat(run, text), F.lit(NEIGHBOUR_CHARS)))
    return (found.select("doc_id", F.explode(F.arrays_zip(
                F.col("runs").alias("finding"), F.slice(starts, F.lit(1), F.size("runs")).alias("start"),
                F.slice(preceding, F.lit(1), F.size("runs")).alias("before"),
                F.transform(following, lambda t: F.left(t, F.lit(NEIGHBOUR_CHARS))).alias("after"))).alias("c"))
            .select("doc_id", "c.start", "c.finding", "c.before", "c.after"))


def common_words(docs: DataFrame) -> list[str]:
    """The most frequent words of four letters or more in all of ``docs``, candidates left out."""
    words = (docs.select(F.explode(F.split(F.lower(F.regexp_replace("text", CANDIDATE, " ")), r"[^a-z]+")).alias("word"))
             .where(F.length("word").between(4, 30)))
    return [row.word for row in words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(DICTIONARY_WORDS).collect()]


def with_features(findings: DataFrame, dictionary: list[str]) -> DataFrame:
    size = F.length("finding").cast("double")
    known = F.array_intersect(F.regexp_extract_all(F.lower("finding"), F.lit("[a-z]{4,}"), F.lit(0)),
                              F.array(*map(F.lit, dictionary)) if dictionary else F.array().cast("array<string>"))
    changes = r"(?<=[a-z])(?=[A-Z0-9])|(?<=[A-Z])(?=[a-z0-9])|(?<=[0-9])(?=[A-Za-z])"

    def flag(column: Column) -> Column:
        return column.cast("double")

    return findings.withColumns({
        "n_chars": size,
        "digit_share": F.regexp_count("finding", F.lit("[0-9]")) / size,
        "letter_share": F.regexp_count("finding", F.lit("[A-Za-z]")) / size,
        "change_share": F.regexp_count("finding", F.lit(changes)) / size,
        "different_share": F.size(F.array_distinct(F.split("finding", ""))) / size,
        "known_share": F.aggregate(known, F.lit(0), lambda n, word: n + F.length(word)) / size,
        "in_path": flag(F.col("before").rlike(r"[/.@\\][^\s]*$") | F.col("finding").contains("/") & F.col("before").rlike(r"[/.]$")),
        "assigned": flag(F.col("before").rlike(ASSIGNED)),
        "quoted": flag(F.col("before").rlike("[\"']$") & F.col("after").rlike("^[\"']")),
        "near_credential": flag(F.col("before").rlike(CREDENTIAL_WORDS)),
        "near_reference": flag(F.col("before").rlike(REFERENCE_WORDS))})


def context_labels(findings: DataFrame) -> DataFrame:
    """Label the findings whose surroundings settle the matter: 1 for an assigned credential, 0 for plain prose.

    Stands in for reviewed findings where none are given; the others stay unlabelled.
    An assigned value made of common words ("password: required") is prose.
    """
    secret = F.col("before").rlike(CREDENTIAL_WORDS.replace("(?i)", r"(?i)\b") + r"\W{0,3}" + ASSIGNED)
    plain = (F.col("digit_share") == 0) & (F.col("known_share") > 0.5)
    prose = (F.col("assigned") == 0) & (F.col("near_credential") == 0) | plain
    return findings.withColumn("label", F.when(secret & (F.col("letter_share") > 0) & ~plain, 1.0).when(prose, 0.0)).where("label is not null")


def find_secrets(docs: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """(doc_id, start, finding, score, is_secret) of every candidate in ``docs`` (doc_id, text).

    ``start`` counts characters from 0; ``score`` is the forest's share of
    votes for a credential.  ``labelled`` holds reviewed findings (finding,
    before, after, label 0/1); without it, findings whose surroundings settle
    the matter are learnt from.  Where the labels are all alike there is nothing
    to learn, and the surroundings decide.  Null and empty texts hold no finding, a
    repeated row yields its findings again, other columns are ignored.
    """
    spark = docs.sparkSession
    path = f"{new_work_dir(spark, 'secrets')}/findings"
    dictionary = common_words(docs)
    with_features(candidates(docs), dictionary).write.parquet(path)
    findings = spark.read.parquet(path)
    reviewed = context_labels(findings) if labelled is None else with_features(labelled, dictionary)
    training = reviewed.select(*FEATURES, F.col("label").cast("double").alias("label"))
    if training.select("label").distinct().count() < 2:
        score = ((F.col("near_credential") == 1) & (F.col("assigned") == 1)).cast("double")
        scored = findings.withColumn("score", score)
    else:
        vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
        forest = RandomForestClassifier(numTrees=30, maxDepth=6, seed=5).fit(vectors.transform(training))
        scored = forest.transform(vectors.transform(findings)).withColumn("score", vector_to_array("probability")[1])
    return scored.select("doc_id", "start", "finding", "score", (F.col("score") >= THRESHOLD).alias("is_secret"))


def mask_secrets(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """``docs`` with the secrets of ``findings`` replaced by a mask in ``text``; rows and columns stay.

    A short secret is replaced where it stands alone, not inside other words.
    """
    longest_first = F.reverse(F.array_sort(F.collect_set(F.struct(F.length("finding").alias("n"), "finding"))))
    secrets = findings.where("is_secret").groupBy(F.col("doc_id").alias("secret_doc")).agg(longest_first.alias("secrets_found"))

    def hidden(text: Column, secret: Column) -> Column:
        quoted = F.replace(secret["finding"], F.lit("\\E"), F.lit("\\E\\\\E\\Q"))
        alone = F.concat(F.lit(r"(?<![A-Za-z0-9])\Q"), quoted, F.lit(r"\E(?![A-Za-z0-9])"))
        return F.when(secret["n"] < 16, F.regexp_replace(text, alone, F.lit(MASK))).otherwise(
            F.replace(text, secret["finding"], F.lit(MASK)))

    masked = F.aggregate("secrets_found", F.col("text"), hidden)
    return (docs.join(secrets, docs.doc_id.eqNullSafe(secrets.secret_doc), "left")
            .select(*[F.when(F.col("secrets_found").isNull(), F.col("text")).otherwise(masked).alias("text") if name == "text"
                      else docs[name] for name in docs.columns]))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every candidate for a credential in the documents, with the forest's verdict."""
    return find_secrets(documents(spark, data_dir))
