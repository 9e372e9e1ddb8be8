"""Corpus jobs over the tables of a folder: each reads its tables, applies one operator and derives digests.

Every function takes the session and the folder and returns one row for each document, page or found neighbour.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rallyframe.llm import addressable, benchmarks, encoding, fingerprints, languages, licenses, markov, neighbours, phrases, private, repeats
from rallyframe.sources.tables import new_work_path


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def tokenizer_path() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices of each document: places of plain mentions, and all labels."""
    found = licenses.find_notices(table(spark, folder, "documents"))
    base = F.filter("spans", lambda s: s["notice"].isin(*licenses.BASE))
    labels = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")
    return found.withColumn("base", base).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min(F.transform("base", lambda s: s["start"])).cast("long").alias("first_word"),
        F.array_max(F.transform("base", lambda s: s["start"])).cast("long").alias("last_word"),
        labels(F.col("base")).alias("base_labels"),
        labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["share"])), F.lit(0.0)).alias("score"),
    )


def text_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of each document by a hidden Markov model, and by token counts alone."""
    return markov.score_texts(table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, by models learnt from three quarters of the labelled ones."""
    docs, fold = table(spark, folder, "documents"), (4, 2)
    named = languages.name_languages(docs, languages.learn_languages(docs, fold))
    return named.select("doc_id", languages.in_fold("doc_id", fold).alias("held_out"), "lang_pred", "score", "rejected")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of plainly written identifiers in each document, a digest of their places, and all places."""
    found = private.find_private(table(spark, folder, "documents"))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    plain = F.filter("spans", lambda s: ~s["disguised"])
    counts = [F.expr(f"CAST(size(filter(plain, s -> s.kind = '{k}')) AS long) AS n_{k}") for k in private.KINDS]
    return found.withColumn("plain", plain).select("doc_id", *counts, digest(joined(F.col("plain"))).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of each document and the smallest document linked to it."""
    return fingerprints.near_duplicates(table(spark, folder, "documents"), shingle=4, distance=4)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that stand in passages of benchmark items, and the items."""
    found = benchmarks.find_passages(table(spark, folder, "documents"), table(spark, folder, "benchmark"), width=10)
    items = digest(F.array_join("items", ",")).alias("items_sha256")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), items, (F.col("n_hit") > 0).alias("contaminated"))


def encoded_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the text that they decode to."""
    back = encoding.encode(table(spark, folder, "documents"), tokenizer_path(), back="text")
    return back.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), digest(F.array_join(F.col("ids").cast("array<string>"), ",")).alias("ids_sha256"), digest(F.col("text")).alias("decoded_sha256"))


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's token ids stand in the stored corpus, and a checksum of them as read back."""
    path = new_work_path(spark, "tokens")
    addressable.write_tokens(table(spark, folder, "documents"), path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return addressable.read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document repeat passages of earlier ones, and a digest of the words kept."""
    found = repeats.remove_repeats(table(spark, folder, "documents"), width=50)
    return found.select("doc_id", "n_words", "n_removed", digest(F.col("text")).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = table(spark, folder, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of each language, with the counts that rank them."""
    return phrases.find_collocations(table(spark, folder, "documents"))
