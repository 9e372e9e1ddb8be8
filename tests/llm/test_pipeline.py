"""Each stage of the corpus pipeline on rows made up here, odd ones included."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest

import corpus_pipeline



COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, lang_pred string, number int, `row` string, `a b` string"
EN, DE = "the house of this thing that with other".split(), "das haus über nicht schön und ich weiß".split()


def row(key, text, lang=None):
    return (key, text, lang, "web", None if text is None else len(text), "own", 5, "r", "odd name")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    items = [(1, " ".join(f"question{n}" for n in range(12))), (2, None)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    rnd = random.Random(2)
    rows = [row(n, " ".join(rnd.choices((EN, DE)[n % 2], k=30)), ("en", "de")[n % 2]) for n in range(200)]
    rows += [row(None, rows[0][1]), row(None, " ".join(rnd.choices(EN, k=40))), row(7, " ".join(rnd.choices(DE, k=40))), row(7, None), row(8, ""), rows[3], rows[3]]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{path}/documents.parquet")
    return path


@pytest.fixture(scope="module")
def docs(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet")


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_no_documents(spark, docs, folder, name, stage):
    found = stage(spark, docs.limit(0), folder)
    assert found.count() == 0 and (name == "tokens" or found.columns == docs.columns)


def test_documents_without_language_go(spark, docs, folder):
    found = corpus_pipeline.known_language(spark, docs, folder)
    want = Counter(map(tuple, docs.where("text <> ''").drop("lang").collect()))
    assert found.columns == docs.columns and Counter(map(tuple, found.drop("lang").collect())) == want
    assert {r["lang"] for r in found.where("doc_id IS NULL").collect()} == {"en"}


def test_one_of_equal_and_near_documents_stays(spark, docs, folder):
    found = corpus_pipeline.one_of_each(spark, docs, folder).collect()
    texts = Counter(r["text"] or "" for r in found)
    assert set(texts) == {r["text"] or "" for r in docs.collect()} and max(texts.values()) == 1


def test_documents_with_benchmark_passages_go(spark, docs, folder):
    item = " ".join(f"Question{n}" for n in range(12))
    more = spark.createDataFrame([row(7, f"x {item}"), row(None, f"{item} y"), row(None, f"x {item[:60]}")], COLUMNS)
    found = corpus_pipeline.without_benchmarks(spark, docs.union(more), folder)
    want = Counter(map(tuple, docs.union(more.where("text LIKE 'x%' AND doc_id IS NULL")).collect()))
    assert Counter(map(tuple, found.collect())) == want


def test_personal_data_is_masked(spark, docs, folder):
    more = spark.createDataFrame([row(None, "to me@example.com"), row(7, "é 1.2.3.4")], COLUMNS)  # made-up addresses
    found = corpus_pipeline.without_personal_data(spark, docs.union(more), folder)
    assert Counter((r["doc_id"], r["text"], r["n_chars"]) for r in found.collect()) == Counter(
        [(r["doc_id"], r["text"], r["n_chars"]) for r in docs.collect()] + [(None, "to <EMAIL>", 10), (7, "é <IP>", 6)]
    )


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the tokenizer files")
def test_whole_pipeline(spark, docs, folder):
    kept = {r["text"] for r in docs.where("text <> ''").collect()}
    found = corpus_pipeline.run(spark, folder).collect()
    assert {r["text"] for r in found} == kept and len(found) == len(kept) and all(len(r["ids"]) > 0 for r in found)
