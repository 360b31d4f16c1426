"""Predefined queries that run each operator on a full table in a corpus directory.

The directory contains ``documents`` (``doc_id, text, lang, source``), ``labels``
(``doc_id, quality``), ``embeddings`` (``vec_id, embedding``) and ``benchmark`` (``item_id, text``),
each stored as ``<name>.parquet``. Queries that can be expressed in plain SQL also have a constant
with the equivalent DuckDB SQL.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, col, crc32, length, size, zeroifnull

from linklex.llm import (
    best_fit,
    credentials,
    divergence,
    lexical_search,
    line_dedup,
    near_duplicates,
    nearest,
    packing,
    personal_data,
    quality,
    sentence_pieces,
    vector_duplicates,
)
from linklex.llm.batch_encoding import tokenizer_path
from linklex.llm.spans import audit_columns
from linklex.sizing import repartition_if_few_row_groups

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "byte_bpe_50k.json"
BEST_FIT_TOKENIZER = "word_bpe_49k.json"


def read_table(spark: SparkSession, corpus_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table, repartitioning it if too few row groups would limit parallelism."""
    return repartition_if_few_row_groups(
        spark.read.parquet(f"{corpus_dir}/{table_name}.parquet")
    )


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the deterministic 25% holdout set excluded from training."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def training_labels(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the quality labels in the training split."""
    return read_table(spark, corpus_dir, "labels").filter(~is_held_out())


def deduplicated_lines(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove blocks seen in earlier documents from each ``text`` and report ``removed_chars``."""
    docs = read_table(spark, corpus_dir, "documents")
    with_length_df = docs.select("doc_id", "text", length("text").alias("chars_before"))
    removed_chars = zeroifnull(col("chars_before") - length("text")).cast("bigint")
    deduplicated_df = line_dedup.remove_repeated_blocks(with_length_df)
    return deduplicated_df.select(
        "doc_id", "text", removed_chars.alias("removed_chars")
    )


def piece_encodings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's SentencePiece ``ids`` with ``parity`` and ``round_trip`` checks."""
    docs = read_table(spark, corpus_dir, "documents")
    encoded_df = sentence_pieces.encode_verified(
        docs, tokenizer_path(SENTENCEPIECE_MODEL)
    )
    n_tokens = size("encoding.ids").cast("bigint").alias("n_tokens")
    return encoded_df.select("doc_id", n_tokens, "encoding.*")


def personal_data_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return PII counts and spans for each document."""
    docs = read_table(spark, corpus_dir, "documents")
    pii_df = personal_data.find_personal_data(docs, personal_data.train_tagger(docs))
    report_cols = audit_columns(col("personal_data"), personal_data.PATTERN_KINDS)
    return pii_df.select("doc_id", *report_cols)


def secret_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return secret counts, spans and the number of distinct credentials for each document."""
    secrets_df = credentials.find_secrets(read_table(spark, corpus_dir, "documents"))
    n_credentials = size(array_distinct("secrets.credential")).cast("bigint")
    report_cols = audit_columns(col("secrets"), credentials.STRONG_KINDS)
    return secrets_df.select(
        "doc_id", *report_cols, n_credentials.alias("n_credentials")
    )


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's quality ``score``, ``predicted`` label and ``held_out`` flag."""
    docs = read_table(spark, corpus_dir, "documents")
    model = quality.fit_quality_model(docs, training_labels(spark, corpus_dir))
    scored_df = quality.score_quality(docs, model)
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def nearest_embeddings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every 20th id, excluding self-matches."""
    embeddings = read_table(spark, corpus_dir, "embeddings")
    return nearest.nearest_neighbours(
        embeddings, embeddings.filter(col("vec_id") % 20 == 0), k=20
    )


def near_duplicate_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's near-duplicate group at 85% similarity on three-word shingles."""
    similarity_config = near_duplicates.SimilarityConfig(shingle_words=3, percent=85)
    docs = read_table(spark, corpus_dir, "documents")
    return near_duplicates.find_near_duplicates(docs, similarity_config)


def near_duplicate_embeddings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each vector's match count and group at a cosine similarity threshold of 0.9."""
    embeddings = read_table(spark, corpus_dir, "embeddings")
    return vector_duplicates.find_near_duplicate_vectors(embeddings, cosine=0.9)


def packed_pieces(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each chunk's position and checksum."""
    docs = read_table(spark, corpus_dir, "documents")
    packed_df = packing.pack_documents(docs, tokenizer_path(PACKING_TOKENIZER))
    checksum = crc32("ids").alias("ids_crc32")
    return packed_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def best_fit_pieces(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return document positions in 2,048-token sequences, splitting only oversized documents."""
    docs = read_table(spark, corpus_dir, "documents")
    packed_df = best_fit.pack_whole_documents(docs, tokenizer_path(BEST_FIT_TOKENIZER))
    checksum = crc32("ids").alias("ids_crc32")
    return packed_df.select(
        "doc_id",
        "piece",
        "start",
        "length",
        checksum,
        "sequence_id",
        "offset",
        "is_dominant",
    )


def source_divergences(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return pairwise source divergences per language and each source's top 10 overused terms."""
    return divergence.audit_sources(read_table(spark, corpus_dir, "documents"))


_LOWERED_SQL = f"translate(text, '{ascii_uppercase}', '{ascii_lowercase}')"

SOURCE_DIVERGENCES_SQL = rf"""
WITH docs AS (
  SELECT row_number() OVER () AS row, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
         regexp_extract_all({_LOWERED_SQL}, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
  FROM documents),
uses AS (SELECT row, lang, source, unnest(terms) AS term FROM docs),
kept AS (
  SELECT lang, term,
         1 + 1000000000 * (count(*) + 2) // sum(count(*) + 2) OVER (PARTITION BY lang) AS q
  FROM uses GROUP BY lang, term HAVING count(DISTINCT row) >= 10),
shares AS (
  SELECT lang, source, term, q, count(row) AS cnt,
         1 + 1000000000 * (cnt + 2) // sum(cnt + 2) OVER (PARTITION BY lang, source) AS p
  FROM (SELECT DISTINCT lang, source FROM docs) JOIN kept USING (lang)
  LEFT JOIN uses USING (lang, source, term) GROUP BY lang, source, term, q),
sums AS (
  SELECT lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)) AS value
  FROM shares a JOIN shares b USING (lang, term) GROUP BY ALL),
parts AS (
  SELECT lang, source, 'pair' AS part, item, coalesce(value, 0)::BIGINT AS value
  FROM (SELECT DISTINCT lang, source FROM docs)
  JOIN (SELECT DISTINCT lang, source AS item FROM docs) USING (lang)
  LEFT JOIN sums USING (lang, source, item) WHERE source <> item
  UNION ALL
  SELECT lang, source, 'term', term, ((p - q) * (p - q) // (p + q))::BIGINT
  FROM shares WHERE cnt > 0 AND p > q)
SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM parts QUALIFY part = 'pair' OR rank <= 10"""


def benchmark_matches(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the top 10 documents by BM25 score for each benchmark item."""
    index = lexical_search.SignatureIndex(read_table(spark, corpus_dir, "documents"))
    return index.search(read_table(spark, corpus_dir, "benchmark"), k=10)


_TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_TERM_SQL = f"unnest(regexp_extract_all({_LOWERED_SQL}, '{_TERM_PATTERN}'))"

BENCHMARK_MATCHES_SQL = f"""
WITH uses AS (SELECT doc_id, {_TERM_SQL} AS term FROM documents),
corpus AS (SELECT count(DISTINCT doc_id) AS docs, count(*) AS terms FROM uses),
postings AS (
  SELECT doc_id, term, tf, 25 + 75 * sum(tf) OVER (PARTITION BY doc_id) * docs // terms AS m,
         floor(1000 * ln((2 * docs + 2) / (2 * count(*) OVER (PARTITION BY term) + 1)))::BIGINT AS w
  FROM (SELECT doc_id, term, count(*) AS tf FROM uses GROUP BY ALL), corpus),
scores AS (
  SELECT item_id, doc_id, sum(w * (1000000000 * tf // (1000 * tf + 8 * m)))::BIGINT AS score
  FROM (SELECT item_id, {_TERM_SQL} AS term FROM benchmark) JOIN postings USING (term) GROUP BY ALL)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank,
       doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10"""
