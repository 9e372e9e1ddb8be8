"""Prepare a text corpus for training: five filters and transformations, each over all that the one before kept.

Every stage takes (spark, docs, folder) and returns a DataFrame; ``run`` writes each result as Parquet in the shared
folder of the session and reads it again, so that a lost executor never costs more than one stage.

Rows are told apart by themselves, never by ``doc_id``: rows with a NULL or repeated id are each judged by their own
text, and of equal rows the near-copy stage keeps one. NULL and empty texts have no language, so the first stage drops
them. An empty table stays empty with its columns, and further columns, whatever their names, are passed on.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rallyframe.llm import benchmarks, encoding, fingerprints, languages, private
from rallyframe.llm.queries import table, tokenizer_path
from rallyframe.sources.tables import keep, shared_work_dir


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters and those that fit no language; set ``lang`` to the language found."""
    rows = docs.select(F.struct("*").alias("row"), "text")
    named = languages.name_languages(rows, languages.learn_languages(docs), key="row").where(~F.col("rejected"))
    return named.select(*[F.col("lang_pred" if c == "lang" else f"row.`{c}`").alias(c) for c in docs.columns])


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    # The numbers are written once, as they could differ if a lost task ran again.
    numbered = keep(docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("number")), "numbered")
    groups = fingerprints.near_duplicates(numbered.select("number", "row.text"), shingle=4, distance=4, key="number")
    return numbered.join(groups.where("number = component_id").select("number"), "number", "left_semi").select("row.*")


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    # Equal texts share the decision, so a digest of the text stands for the row.
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    texts = docs.select(digest.alias("digest"), "text")
    clean = benchmarks.find_passages(texts, table(spark, folder, "benchmark"), width=10, key="digest").where("n_hit = 0")
    clean = clean.select(F.col("digest").alias("_digest")).distinct()
    return docs.join(clean, digest == F.col("_digest"), "left_semi")


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask personal data in the texts."""
    return private.mask_private(docs).withColumn("n_chars", F.length("text").cast("long"))


def as_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the texts: ``doc_id``, ``ids``, and the ``text`` that the ids decode to."""
    return encoding.encode(docs, tokenizer_path(), back="text")


STAGES = [
    ("language", known_language),
    ("near copies", one_of_each),
    ("benchmarks", without_benchmarks),
    ("personal data", without_personal_data),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs, work = table(spark, folder, "documents"), f"{shared_work_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for n, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{work}/{n}")
        docs = spark.read.parquet(f"{work}/{n}")
    return docs
