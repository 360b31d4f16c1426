"""An on-disk inverted index, sharded and sorted so that word lookups scan little data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, lit, pmod

from linklex.operators.skew import SaltingPlan
from linklex.scratch import materialize
from linklex.sizing import choose_partition_count
from linklex.sources.sinks import write_table

_PARTITION_COLUMNS = ["shards", "shard"]
_ADDED_COLUMNS = "page_count BIGINT, shards INT, shard INT"
_SCHEMA = (
    f"word STRING, page_id BIGINT, cnt BIGINT, first_line BIGINT, {_ADDED_COLUMNS}"
)


def index_sink(
    postings: DataFrame, path: str, num_shards: int | None = None
) -> DataFrame:
    """Write materialized postings with each word's ``page_count``, and read them back.

    Words are hash-partitioned into ``num_shards`` directories (by default one per write task) and
    sorted within each. The shard count is stored with the index. A single shuffle both sorts and
    counts the postings. Hot words span multiple tasks and files, so their counts are precomputed.
    """
    salting = SaltingPlan(postings, "word")
    shuffle_keys = [*_PARTITION_COLUMNS, *salting.join_columns]
    # Safe to broadcast: there are fewer than two hot words per shuffle partition.
    hot_counts = broadcast(postings.filter(salting.is_hot()).groupBy("word").count())
    unbounded_frame = Window.unboundedPreceding, Window.unboundedFollowing
    salted_word_window = (
        Window.partitionBy(*shuffle_keys)
        .orderBy("page_id")
        .rowsBetween(*unbounded_frame)
    )
    page_count = coalesce("count", count("*").over(salted_word_window)).alias(
        "page_count"
    )
    sorted_df = (
        salting.deal(postings)
        .join(hot_counts, "word", "left")
        .withColumn("shards", lit(num_shards or choose_partition_count(postings)))
        .withColumn("shard", _compute_shard(col("word")))
        .repartitionByRange(*shuffle_keys)
        .select(*postings.columns, page_count, *_PARTITION_COLUMNS)
    )
    return write_table(sorted_df, path, folders=_PARTITION_COLUMNS).drop(
        *_PARTITION_COLUMNS
    )


def index_lookup(spark: SparkSession, path: str, word: str) -> DataFrame:
    """Return the postings for ``word``, reading only the matching row groups of its shard."""
    index = spark.read.schema(_SCHEMA).parquet(path)
    predicate = (col("shard") == _compute_shard(lit(word))) & (col("word") == word)
    return index.filter(predicate).drop(*_PARTITION_COLUMNS)


def index_scan(
    spark: SparkSession, path: str, schema: str, words: DataFrame
) -> DataFrame:
    """Return the postings for each ``word`` in ``words``, pruning all other shards.

    ``schema`` is the schema of the postings passed to ``index_sink``.
    """
    index = spark.read.schema(f"{schema}, {_ADDED_COLUMNS}").parquet(path)
    lookup_words = materialize(words.select("word").distinct())
    with_shard_count = lookup_words.withColumn(
        "shards", index.select("shards").limit(1).scalar()
    )
    shard_ids = [
        shard
        for (shard,) in with_shard_count.select(_compute_shard(col("word")))
        .distinct()
        .collect()
    ]
    pruned_index = index.filter(col("shard").isin(shard_ids)).drop(*_PARTITION_COLUMNS)
    return pruned_index.join(lookup_words, "word", "left_semi")


def _compute_shard(word: Column) -> Column:
    return pmod(F.hash(word), col("shards"))
