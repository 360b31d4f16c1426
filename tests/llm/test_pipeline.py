"""End-to-end tests for the corpus pipeline. The secret and low-quality texts are synthetic."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import length, lit
from tokenizers import Tokenizer

import corpus_pipeline
from linklex.llm.batch_encoding import TOKEN_TYPE, tokenizer_path
from linklex.llm.queries import PACKING_TOKENIZER
from tests.llm.support import documents, prose, replace_random_words

CLEAN_DOCS = {
    doc_id: prose(doc_id, 60 + 3 * doc_id, 15 + doc_id % 40) for doc_id in range(80)
}
CLEAN_DOCS[80] = prose(80, 100_000, 30)
LOW_QUALITY_DOCS = {
    doc_id: prose(doc_id).upper().replace(" ", "!! ") for doc_id in range(100, 130)
}
INJECTED_DOCS = {
    200: CLEAN_DOCS[20],
    201: prose(21, 60 + 3 * 21, 36).replace("\n", " ").replace(" the ", " the\n", 3),
    202: f"{prose(202)}\n{CLEAN_DOCS[0]}",
    203: f"{prose(203)} token=abcdef123",
    204: CLEAN_DOCS[22].replace(" the ", " The ").replace(" of ", "  of "),
    205: f"{prose(205)} {CLEAN_DOCS[3].replace(chr(10), ' ')} {prose(206)}",
    206: replace_random_words(CLEAN_DOCS[45], 3, seed=0),
}


def write_corpus(spark, output_dir, records):
    extra_cols = {
        "n_chars": length("text").cast("bigint"),
        "score": lit("mine"),
        "row": lit(1),
    }
    documents(spark, records).withColumns(extra_cols).write.parquet(
        f"{output_dir}/documents.parquet"
    )
    labels = [
        (doc_id, int(doc_id in CLEAN_DOCS)) for doc_id in CLEAN_DOCS | LOW_QUALITY_DOCS
    ]
    labels = spark.createDataFrame(labels, "doc_id BIGINT, quality INT")
    labels.coalesce(1).write.parquet(f"{output_dir}/labels.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    records = [
        *(CLEAN_DOCS | LOW_QUALITY_DOCS | INJECTED_DOCS).items(),
        (5, CLEAN_DOCS[5]),
        (None, prose(300)),
    ]
    return write_corpus(spark, tmp_path_factory.mktemp("corpus"), records)


def test_each_stage_affects_only_expected_documents(spark, corpus, tmp_path):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    input_dtypes, before, affected = docs.dtypes, set(docs.collect()), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, corpus).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        after = set(docs.collect())
        assert docs.dtypes == input_dtypes
        assert all(
            row.n_chars == len(row.text) and row.score == "mine" for row in after
        )
        affected[name], before = {row.doc_id for row in before - after}, after
    assert affected == {
        "quality_classifier": set(LOW_QUALITY_DOCS),
        "line_dedup": {200, 201, 202, 205, 206},
        "minhash_near_dedup": {204},
        "secret_scan": {203},
    }


def test_packed_pieces_decode_to_retained_documents(spark, corpus):
    tokens = defaultdict(list)
    for piece in (
        corpus_pipeline.run(spark, corpus).orderBy("doc_id", "start").collect()
    ):
        tokens[piece.doc_id] += np.frombuffer(piece.ids, TOKEN_TYPE).tolist()
    tokenizer = Tokenizer.from_file(tokenizer_path(PACKING_TOKENIZER))
    decoded = {doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in tokens.items()}
    changed = {
        202: prose(202),
        203: f"{prose(203)} [ASSIGN]",
        205: f"{prose(205)} {prose(206)}",
    }
    assert decoded == CLEAN_DOCS | changed | {None: prose(300)}


@pytest.mark.parametrize("table", [[], [(900, None), (901, "")]])
def test_handles_corpus_without_text(spark, tmp_path, table):
    pieces = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, table))
    assert sorted(pieces.select("doc_id", "length").collect()) == [
        (i, 1) for i, _ in table
    ]
