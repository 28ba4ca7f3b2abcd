"""Every corpus job and pipeline stage on empty tables, and on tables with nulls, copies and clashing columns.

All rows are made up for the tests, the credential in them too.
"""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from carecast.llm import (byte_pairs, credentials, decontamination, language, near_duplicates, neighbours, packing,
                          quality, sharding, top_products, toxicity, vector_codes, whitening)
from carecast.llm.frames import read_table

DOCUMENT_JOBS = [packing.packed_sequences, byte_pairs.document_tokens, quality.quality_scores,
                 language.document_languages, toxicity.toxicity_scores, credentials.document_secrets,
                 near_duplicates.document_groups, sharding.document_shards,
                 decontamination.document_contamination]
VECTOR_JOBS = [neighbours.embedding_neighbours, top_products.embedding_products,
               whitening.whitened_embeddings, vector_codes.embedding_codes]
TABLES = ["documents", "labels", "embeddings", "benchmark"]
# names that the operators use inside
CLASHING = ["doc", "text_key", "stays", "copy", "group", "set_id", "rank", "length", "quality", "toxic", "p"]
SENTENCE = "The nurse on the late shift wrote down what every resident had eaten and how they slept. "


@pytest.fixture(scope="module")
def empty_dir(spark, small_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name in TABLES:
        read_table(spark, small_dir, name).where("false").write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def odd_documents(spark, small_dir):
    docs = read_table(spark, small_dir, "documents")
    texts = [(90001, None), (90002, ""), (90003, " \n\t"), (90004, SENTENCE * 4000), (90005, SENTENCE * 4000),
             (90006, SENTENCE + "The password: hunter2xyz was on a note beside the door of the office."),
             (90006, SENTENCE + "The password: hunter2xyz was on a note beside the door of the office."),
             (None, None), (None, "A row without an id still has a text that somebody may want to read.")]
    odd = spark.createDataFrame(texts, "doc_id long, text string")
    rows = docs.unionByName(odd, allowMissingColumns=True)
    return rows.withColumns({c: F.lit(c) for c in CLASHING})


@pytest.fixture(scope="module")
def odd_dir(spark, small_dir, odd_documents, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("odd"))
    odd_documents.write.parquet(f"{folder}/documents.parquet")
    labels = read_table(spark, small_dir, "labels")
    nulls = spark.createDataFrame([(None,), (90001,)], "doc_id long")
    labels.union(labels).unionByName(nulls, allowMissingColumns=True).write.parquet(f"{folder}/labels.parquet")
    read_table(spark, small_dir, "benchmark").write.parquet(f"{folder}/benchmark.parquet")
    return folder


@pytest.mark.parametrize("job", DOCUMENT_JOBS + VECTOR_JOBS, ids=lambda job: job.__name__)
def test_empty_tables_give_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


@pytest.mark.parametrize("job", DOCUMENT_JOBS, ids=lambda job: job.__name__)
def test_every_odd_document_has_a_result(spark, odd_dir, odd_documents, job):
    rows = job(spark, odd_dir)
    # long documents give several pieces, each with its number
    if "piece" in rows.columns:
        rows = rows.where("piece = 0")
    want = sorted((r.doc_id is None, r.doc_id or 0) for r in odd_documents.select("doc_id").collect())
    assert sorted((r.doc_id is None, r.doc_id or 0) for r in rows.select("doc_id").collect()) == want


def test_pipeline_takes_empty_tables(spark, empty_dir):
    assert corpus_pipeline.run(spark, empty_dir).collect() == []


def test_each_stage_on_odd_documents(spark, odd_dir, odd_documents):
    stages = dict(corpus_pipeline.STAGES)
    kept = {}
    for name in list(stages)[:-1]:
        out = stages[name](spark, odd_documents, odd_dir)
        assert out.columns == odd_documents.columns
        kept[name] = out.where("doc_id is null or doc_id > 90000").select("doc_id", "text").collect()
    ids = [r.doc_id for r in kept["near_duplicates"]]
    assert ids.count(90004) == 1 and 90005 not in ids and ids.count(90006) == 1 and ids.count(None) == 2
    assert {90001, 90002, 90003} <= set(ids)
    assert len(kept["secrets"]) == 9 and not any("hunter2xyz" in (r.text or "") for r in kept["secrets"])
    assert len(kept["toxicity"]) == 9
    packed = stages["packing"](spark, odd_documents, odd_dir)
    assert packed.where("piece = 0").count() == odd_documents.count()
