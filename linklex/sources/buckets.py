"""Bucketed Parquet directories that need no permanent catalog entry.

Joins on the bucket key do not shuffle the stored rows, and a lookup of a few keys opens only the
matching bucket files. Spark reads bucketing metadata only from its catalog, so a directory is
registered as an external table just while it is written or its scan is planned. Dropping an
external table does not delete its files.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, regexp_extract

from linklex import files
from linklex.sizing import get_input_bytes

# Input bytes per bucket.
BUCKET_BYTES = 128 * 2**20

# A scan runs one task per bucket, so tables with fewer buckets than this are written unbucketed.
MIN_BUCKETS = 16

_MAX_BUCKETS_SETTING = "spark.sql.sources.bucketing.maxBuckets"
_COUNT_FILE = "_BUCKETS"
_BUCKET_IN_FILE_NAME = r"_(\d+)\.[^_]*$"

Observer = Callable[[DataFrame], DataFrame]


def write_bucketed(
    rows: DataFrame, path: str, key: Sequence[str], observer: Observer | None = None
) -> None:
    """Write ``rows`` to a new directory, as one sorted file per bucket or unbucketed if small.

    ``observer`` can collect metrics. It runs in the final stage, where a retried task counts once.
    """
    spark = rows.sparkSession
    observer = observer or (lambda df: df)
    num_buckets = min(
        get_input_bytes(rows) // BUCKET_BYTES, int(spark.conf.get(_MAX_BUCKETS_SETTING))
    )
    if num_buckets < MIN_BUCKETS:
        observer(rows).write.parquet(path)
        return
    writer = (
        observer(rows.repartition(num_buckets, *key))
        .write.bucketBy(num_buckets, *key)
        .sortBy(*key)
    )
    with _temp_table_name(spark) as table_name:
        writer.saveAsTable(
            table_name, format="parquet", path=_to_absolute_path(spark, path)
        )
    files.create_file(spark, f"{path}/{_COUNT_FILE}", str(num_buckets).encode())


def scan_bucketed(
    spark: SparkSession,
    path: str,
    schema: str,
    key: Sequence[str],
    keys: DataFrame | None = None,
) -> DataFrame:
    """Scan the output of ``write_bucketed``, pruning buckets that cannot contain any ``keys``."""
    if not files.exists(spark, f"{path}/{_COUNT_FILE}"):
        return spark.read.schema(schema).parquet(path)
    num_buckets = int(files.read_first_bytes(spark, f"{path}/{_COUNT_FILE}", 16))
    bucket_columns = ", ".join(key)
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema}) USING parquet CLUSTERED BY ({bucket_columns}) "
            f"SORTED BY ({bucket_columns}) INTO {num_buckets} BUCKETS LOCATION {{folder}}",
            folder=_to_absolute_path(spark, path),
        )
        df = spark.table(table_name)
    if keys is None:
        return df
    # Cast to the stored types, because equal numbers of different widths hash differently.
    key_bucket_id = pmod(
        F.hash(*(col(column).cast(df.schema[column].dataType) for column in key)),
        num_buckets,
    )
    bucket_ids = [
        bucket_id for (bucket_id,) in keys.select(key_bucket_id).distinct().collect()
    ]
    if len(bucket_ids) == num_buckets:
        return df
    file_bucket_id = regexp_extract(
        "_metadata.file_name", _BUCKET_IN_FILE_NAME, 1
    ).cast("int")
    return df.filter(file_bucket_id.isin(bucket_ids))


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"spark_catalog.default.linklex_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _to_absolute_path(spark: SparkSession, path: str) -> str:
    """Make ``path`` absolute, since the catalog resolves relative paths against its warehouse."""
    return "/".join(files.split_path(spark, path))
