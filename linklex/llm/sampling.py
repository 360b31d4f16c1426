"""Bounded sampling for training small models. Results are always computed on the full dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64


def bounded_sample(df: DataFrame, sample_size: int, row_count: int) -> DataFrame:
    """Deterministically sample up to ``sample_size`` distinct rows by content hash.

    ``row_count`` is the number of input rows. Only about twice ``sample_size`` rows are shuffled in
    total, regardless of the number of tasks.
    """
    normalized_hash = pmod(xxhash64(*df.columns), lit(2**52)) / 2**52
    fraction = (2 * sample_size + 100) / max(row_count, 1)
    return (
        df.filter(normalized_hash < fraction)
        .distinct()
        .orderBy(normalized_hash)
        .limit(sample_size)
    )
