"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output, and all but the last preserve the input schema.
Stages that modify the text recompute ``n_chars``. Handling of nulls, duplicate rows and empty input
is documented by the operator each stage calls. Extra columns are passed through regardless of their
names. Every stage processes the full text without truncation, and ties between documents are broken
by keeping the smaller id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from linklex.llm.batch_encoding import tokenizer_path
from linklex.llm.credentials import redact_secrets
from linklex.llm.line_dedup import remove_repeated_blocks
from linklex.llm.near_duplicates import drop_near_duplicates
from linklex.llm.packing import pack_documents
from linklex.llm.quality import fit_quality_model, keep_good_documents
from linklex.llm.queries import PACKING_TOKENIZER, read_table, training_labels
from linklex.scratch import create_scratch_dir, scratch_scope


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and drop the documents it rejects."""
    return keep_good_documents(
        docs, fit_quality_model(docs, training_labels(spark, sf_dir))
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove blocks that appear in an earlier document, and drop documents left empty.

    Edited copies are dropped too, since later stages could not identify their remaining fragments
    as duplicates.
    """
    return _recompute_n_chars(
        remove_repeated_blocks(docs, drop_emptied=True, copy_percent=80)
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (80% five-word shingle overlap), keeping the first of each group."""
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets and their associated names and hosts with placeholders."""
    return _recompute_n_chars(redact_secrets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into 1,024-token sequences, one row per segment."""
    return pack_documents(docs, tokenizer_path(PACKING_TOKENIZER))


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", deduplicate_lines),
    ("minhash_near_dedup", deduplicate_documents),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a corpus directory's ``documents`` table and return the packed segments.

    Each stage's output is checkpointed to the shared scratch directory, so losing an executor never
    recomputes an earlier stage. Only the latest checkpoint is kept on disk.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_dir = None
    for name, stage in STAGES:
        stage_dir = create_scratch_dir(spark, name)
        with scratch_scope(spark):
            result = stage(spark, docs, sf_dir)
            result.write.mode("append").parquet(stage_dir.path)
        if previous_dir is not None:
            previous_dir.discard()
        docs = spark.read.schema(result.schema).parquet(stage_dir.path)
        previous_dir = stage_dir
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", length("text").cast("bigint"))
