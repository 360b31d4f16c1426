"""A sharded minimal perfect hash over strings, built with the hash-and-displace algorithm.

The keys of each shard are hashed into small buckets. Each bucket gets a *pilot*, a displacement
value that maps all its keys to free slots (Belazzougui, Botelho and Dietzfelbinger, ESA 2009).
Thus n keys fill exactly n slots, and a lookup takes a single probe. Each slot stores its key so
that lookups can reject unknown keys.
"""

from __future__ import annotations

import zlib
from itertools import count, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import crc32

from linklex.llm.words import combine_hashes
from linklex.llm.workers import to_list_array, lengths_to_offsets, prepare_session

KEYS_PER_SHARD = 2**16

# Per-key storage overhead: the key's offset plus its share of the bucket's pilot.
OVERHEAD_BYTES = 6

_KEYS_PER_BUCKET = 2


def build_shards(keys: DataFrame, shard_count: int) -> DataFrame:
    """Build one ``shard, seed, pilots, keys`` row per non-empty shard from distinct ``key`` rows."""

    def build_shard_row(shard_rows: pa.Table) -> pa.Table:
        seed, pilots, keys_by_slot = _build_shard(shard_rows["key"].combine_chunks())
        return pa.table(
            {
                "shard": shard_rows["shard"][:1],
                "seed": [seed],
                "pilots": to_list_array(pilots, [len(pilots)]),
                "keys": to_list_array(keys_by_slot, [len(shard_rows)]),
            }
        )

    prepare_session()
    sharded = keys.select("key", (crc32("key") % shard_count).alias("shard"))
    schema = "shard bigint, seed bigint, pilots array<int>, keys array<string>"
    return sharded.groupBy("shard").applyInArrow(build_shard_row, schema)


class PerfectHash:
    """Lookup table of concatenated ``build_shards`` rows. Shard ``i`` starts at ``first_slots[i]``."""

    def __init__(self, shards: pa.Table, shard_count: int):
        shards = shards.sort_by("shard")

        def scatter_by_shard(values: pa.ChunkedArray) -> np.ndarray:
            dense = np.zeros(shard_count, np.int64)
            dense[shards["shard"].to_numpy()] = values.to_numpy()
            return dense

        self.first_slots = lengths_to_offsets(
            scatter_by_shard(pc.list_value_length(shards["keys"]))
        )
        self._first_buckets = lengths_to_offsets(
            scatter_by_shard(pc.list_value_length(shards["pilots"]))
        )
        self._seeds = scatter_by_shard(shards["seed"])
        self._pilots = pc.list_flatten(shards["pilots"]).to_numpy()
        self._keys = pc.list_flatten(shards["keys"]).combine_chunks()

    def __len__(self) -> int:
        return len(self._keys)

    def find(self, keys: pa.Array) -> np.ndarray:
        """Return the slot of each key, or -1 if the key is not stored."""
        key_bytes = _spellings(keys)
        result = np.full(len(keys), -1)
        shards = np.fromiter(map(zlib.crc32, key_bytes), np.int64, len(keys)) % len(
            self._seeds
        )
        candidates = np.flatnonzero(np.diff(self.first_slots)[shards])
        shards = shards[candidates]
        hashes = _hash_keys(key_bytes[candidates], self._seeds[shards].tolist())
        buckets = _reduce_to_range(hashes, np.diff(self._first_buckets)[shards])
        pilots = self._pilots[self._first_buckets[shards] + buckets]
        slots = self.first_slots[shards] + _slots(
            hashes, pilots, np.diff(self.first_slots)[shards]
        )
        is_stored = np.asarray(pc.equal(self._keys.take(slots), keys.take(candidates)))
        result[candidates[is_stored]] = slots[is_stored]
        return result


def _build_shard(keys: pa.Array) -> tuple[int, np.ndarray, pa.Array]:
    """Return a collision-free hash seed, the bucket pilots, and the keys in slot order."""
    if pc.count_distinct(keys).as_py() != len(keys):
        raise ValueError("the keys of a perfect hash must be distinct and not null")
    for seed in count():
        hashes = _hash_keys(_spellings(keys), repeat(seed))
        if len(np.unique(hashes)) == len(keys):
            break
    pilots = np.zeros(1 + len(keys) // _KEYS_PER_BUCKET, np.int32)
    buckets = _reduce_to_range(hashes, len(pilots))
    is_occupied = np.zeros(len(keys), bool)
    bucket_sizes = np.bincount(buckets)[buckets]

    # Place the largest buckets first, while most slots are free. Buckets of the same size try each
    # pilot in one vectorized step.
    for size in range(bucket_sizes.max(), 1, -1):
        key_indices = np.flatnonzero(bucket_sizes == size)
        pending = key_indices[np.argsort(buckets[key_indices])].reshape(-1, size)
        while len(pending):
            slots = _slots(hashes[pending], pilots[buckets[pending]], len(keys))
            is_first_claim = np.zeros(slots.shape, bool)
            is_first_claim.flat[np.unique(slots, return_index=True)[1]] = True
            fits = (is_first_claim & ~is_occupied[slots]).all(axis=1)
            is_occupied[slots[fits]] = True
            pending = pending[~fits]
            pilots[buckets[pending[:, 0]]] += 1
    pilots[buckets[bucket_sizes == 1]] = ~np.flatnonzero(~is_occupied)
    return (
        seed,
        pilots,
        keys.take(np.argsort(_slots(hashes, pilots[buckets], len(keys)))),
    )


def _slots(
    hashes: np.ndarray, pilots: np.ndarray, sizes: np.ndarray | int
) -> np.ndarray:
    """Map hashes to slots. A negative pilot is the bitwise NOT of a single-key bucket's slot."""
    return np.where(
        pilots < 0, ~pilots, _reduce_to_range(combine_hashes(hashes, pilots), sizes)
    )


def _reduce_to_range(hashes: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
    return (hashes % np.asarray(sizes, np.uint64)).astype(np.int64)


def _spellings(keys: pa.Array) -> np.ndarray:
    return keys.cast(pa.binary()).to_numpy(zero_copy_only=False)


def _hash_keys(key_bytes: np.ndarray, seeds) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, key_bytes, seeds), np.uint64, len(key_bytes)
    )
