"""Publish results as directories of text or Parquet files.

Output is written to a hidden staging directory next to its destination, renamed into place and
only then marked with ``_SUCCESS``. A failed or interrupted run therefore leaves no output that
appears complete or blocks the next run.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    spark_partition_id,
    when,
)

from linklex import files
from linklex.sizing import choose_partition_count
from linklex.sources.link_dump import format_adjacency

SUCCESS_MARKER = "_SUCCESS"

# In-progress marker: created once the output is staged, then renamed to the success marker.
_PUBLISHING_MARKER = "_PUBLISHING"

BYTE_ORDER_MARK = "\ufeff"


def format_count_line(key: str, value: str) -> Column:
    """Format two columns as a tab-separated count file line."""
    return concat_ws("\t", col(key).cast("string"), col(value).cast("string"))


def counts_sink(
    counts: DataFrame,
    path: str,
    key: str,
    value: str = "cnt",
    *,
    order: Sequence[str | Column] | None = None,
    file_count: int | None = None,
    replace: bool = False,
) -> None:
    """Write ``key<TAB>value`` lines without header, quoting or trimming.

    Lines are globally sorted by ``order`` (the key by default) when files are read in name order.
    Spark chooses the number of files unless ``file_count`` is given.
    """
    sorted_df = _sort_into_partitions(counts, order or [key], file_count)
    write_lines(sorted_df.select(format_count_line(key, value)), path, replace=replace)


def top_list_sink(top_df: DataFrame, path: str, key: str) -> None:
    """Write a top-N list as a single file, sorted by ``pos``."""
    counts_sink(top_df, path, key, order=["pos"], file_count=1)


def ranking_sink(
    ranking: DataFrame, path: str, *, replace: bool = False, parts: int = 1
) -> None:
    """Write ``page<TAB>rank`` lines in rank order, as one file or as up to ``parts`` ordered files.

    Range partitions are sorted and written in parallel, then concatenated for single-file output.
    """
    if parts < 1:
        raise ValueError(f"a ranking needs at least one part, got {parts}")
    sorted_df = _sort_into_partitions(ranking, ["rank"], parts if parts > 1 else None)
    lines = sorted_df.select(format_count_line("page", "rank"))
    if parts > 1:
        write_lines(lines, path, replace=replace)
    else:
        writer = lines.write.format("text").option("compression", "none")
        _publish(ranking.sparkSession, writer, path, replace, as_one_file=True)


def keys_sink(keys: DataFrame, path: str, key: str, *, replace: bool = False) -> None:
    """Write one key per line, in key order and without a tab."""
    write_lines(
        keys.orderBy(key).select(col(key).cast("string")), path, replace=replace
    )


def dump_sink(adjacency: DataFrame, path: str) -> None:
    """Write an adjacency table as a link dump."""
    write_lines(format_adjacency(adjacency), path)


def write_lines(lines: DataFrame, path: str, *, replace: bool = False) -> None:
    """Write a single string column as text files."""
    # The low 33 bits of the id are the row index within a partition; each partition is one file.
    is_first_line = monotonically_increasing_id() % 2**33 == 0
    escaped_df = lines.toDF("line").select(_escape_leading_bom(is_first_line))
    _publish(lines.sparkSession, escaped_df.write.format("text"), path, replace)


def write_partitioned_lines(
    lines: DataFrame, path: str, folders: Sequence[str], order: str | None = None
) -> None:
    """Write the ``line`` column as text files, partitioned by the columns in ``folders``.

    With ``order``, each partition directory contains one file, sorted by that column.
    """
    num_partitions = choose_partition_count(lines)
    partition_id = pmod(
        F.hash(*folders) if order else spark_partition_id(), lit(num_partitions)
    )
    file_window = Window.partitionBy("_task", *folders).orderBy(order or "line")
    escaped_df = (
        lines.withColumn("_task", partition_id)
        .repartitionById(num_partitions, "_task")
        .withColumn("_place", row_number().over(file_window))
        .sortWithinPartitions(*folders, "_place")
        .select(*folders, _escape_leading_bom(col("_place") == 1))
    )
    _publish(
        lines.sparkSession,
        escaped_df.write.format("text").partitionBy(*folders),
        path,
        False,
    )


def write_table(
    df: DataFrame, path: str, *, folders: Sequence[str] = (), replace: bool = False
) -> DataFrame:
    """Write ``df`` as Parquet and return a DataFrame that reads the output."""
    spark = df.sparkSession
    _publish(spark, df.write.format("parquet").partitionBy(*folders), path, replace)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


@contextmanager
def staged_folder(
    spark: SparkSession, path: str, replace: bool = False
) -> Iterator[str]:
    """Yield a hidden staging directory and publish it as ``path`` if the block succeeds."""
    check_output_path(spark, path, replace)
    parent, name = files.split_path(spark, path)
    staging_dir = files.ManagedFolder(spark, parent, f".{name}.staging")
    try:
        yield staging_dir.path
        files.create_marker(spark, f"{staging_dir.path}/{_PUBLISHING_MARKER}")
        if replace or _is_partially_published(spark, path):
            move_to_backup(spark, path)
        files.rename(spark, staging_dir.path, path)
    except Exception:
        staging_dir.discard()
        raise
    # Some committers write their own success marker regardless of configuration.
    final_marker = "_PUBLISHED" if is_complete(spark, path) else SUCCESS_MARKER
    files.rename(spark, f"{path}/{_PUBLISHING_MARKER}", f"{path}/{final_marker}")


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` contains the complete output of a finished job."""
    return files.exists(spark, f"{path}/{SUCCESS_MARKER}")


def check_output_path(spark: SparkSession, path: str, replace: bool = False) -> None:
    """Raise if ``path`` exists, unless ``replace`` is set or it is only partially published."""
    if (
        not replace
        and files.exists(spark, path)
        and not _is_partially_published(spark, path)
    ):
        raise FileExistsError(f"output folder {path} already exists")


def move_to_backup(spark: SparkSession, path: str) -> None:
    """Move ``path``, if it exists, to a hidden sibling directory. Nothing is deleted."""
    if files.exists(spark, path):
        parent, name = files.split_path(spark, path)
        files.rename(spark, path, f"{parent}/.{name}.replaced-{uuid.uuid4().hex}")


def _is_partially_published(spark: SparkSession, path: str) -> bool:
    return files.exists(spark, f"{path}/{_PUBLISHING_MARKER}")


def _escape_leading_bom(is_first_line: Column) -> Column:
    """Double a byte order mark that starts a file's data, since readers strip the first one."""
    line = col("line")
    needs_escape = is_first_line & line.startswith(BYTE_ORDER_MARK)
    return (
        when(needs_escape, concat(lit(BYTE_ORDER_MARK), line))
        .otherwise(line)
        .alias("line")
    )


def _sort_into_partitions(
    df: DataFrame, order: Sequence[str | Column], file_count: int | None
) -> DataFrame:
    if file_count is None:
        return df.orderBy(*order)
    return df.repartitionByRange(file_count, *order).sortWithinPartitions(*order)


def _save_as_single_file(
    spark: SparkSession, writer: DataFrameWriter, output_dir: str
) -> None:
    """Write and concatenate part files in task order. Only the first line needs BOM escaping."""
    parts_dir = files.ManagedFolder(spark, output_dir, "ranges")
    writer.save(parts_dir.path)
    part_names = [
        name
        for name in files.list_names(spark, parts_dir.path)
        if name.startswith("part-")
    ]
    part_names.sort(key=lambda name: int(name.split("-")[1]))
    part_paths = [f"{parts_dir.path}/{name}" for name in part_names]
    bom = BYTE_ORDER_MARK.encode()
    leading_bytes = (
        files.read_first_bytes(spark, part_path, len(bom)) for part_path in part_paths
    )
    prefix = bom if next(filter(None, leading_bytes), None) == bom else b""
    files.concat_files(spark, part_paths, f"{output_dir}/part-00000.txt", prefix)
    parts_dir.discard()


def _publish(
    spark: SparkSession,
    writer: DataFrameWriter,
    path: str,
    replace: bool,
    as_one_file: bool = False,
) -> None:
    no_marker_writer = writer.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    with staged_folder(spark, path, replace) as staging_path:
        if as_one_file:
            _save_as_single_file(spark, no_marker_writer.mode("append"), staging_path)
        else:
            no_marker_writer.mode("append").save(staging_path)
