"""Bucketed shuffle for records that are too small and numerous to store one per Spark row.

A corpus has about as many n-grams or fingerprints as words. Each slice of the corpus packs its
records into one compressed block per bucket, and Spark shuffles the blocks. This takes a fraction
of the bytes and time needed to shuffle one row per record.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoalmesh.llm.arrays import splitmix64, run_start_mask, sort_with_indices
from shoalmesh.llm.batches import (
    Columns,
    BatchFunction,
    map_slices,
    to_record_batch,
    to_arrow,
)

BLOCK_SCHEMA = "bucket long, block binary"

# With more buckets than this, a slice would have too few records per bucket, so records are shuffled
# in two stages, first into this many bucket groups. The session config override is meant for tests.
_FAN_OUT = 4096
_FAN_OUT_CONFIG_KEY = "spark.shoalmesh.bucketFanOut"
_REPACK_BYTES = 32 << 20
_MAX_BUCKETS_PER_TASK = 64
_KEYS_PER_BUCKET = 500_000


def compute_bucket_count(spark: SparkSession, total: float, per_bucket: int) -> int:
    """Return `total / per_bucket` rounded up to a positive multiple of the shuffle partition count."""
    n_partitions = get_shuffle_partitions(spark)
    return n_partitions * max(1, math.ceil(total / per_bucket / n_partitions))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


class BucketPartitioner:
    """Partitions records with the given `schema` into about `n_buckets` buckets.

    Records sent to a bucket by a single `pack` call stay contiguous and keep their order.
    """

    def __init__(self, spark: SparkSession, schema: str, n_buckets: int):
        self.n_buckets = n_buckets
        self._schema = to_arrow(f"bucket long, {schema}")
        self._fan_out = int(spark.conf.get(_FAN_OUT_CONFIG_KEY, str(_FAN_OUT)))

    def of_hashes(self, hashes: np.ndarray) -> np.ndarray:
        """Return the bucket id of each 64-bit hash."""
        return (hashes.view(np.uint64) % self.n_buckets).view(np.int64)

    def pack(self, buckets: np.ndarray, *columns: np.ndarray | pa.Array) -> Columns:
        """Serialize records into compressed `BLOCK_SCHEMA` rows. Runs inside a task."""
        records = to_record_batch([buckets, *columns], self._schema)
        if self.n_buckets > self._fan_out:
            buckets = splitmix64(buckets.astype(np.uint64)) % self._fan_out
        return _compress_blocks(records, buckets)

    def unpack(
        self, blocks: Iterable[bytes], max_bytes: float = math.inf
    ) -> Iterator[pa.Table]:
        """Deserialize blocks into one table, or tables of about `max_bytes`. Runs inside a task."""
        decompressor = zstandard.ZstdDecompressor()
        pending = []
        n_bytes = 0
        for block in blocks:
            message = decompressor.decompress(block)
            pending.append(pa.ipc.read_record_batch(message, self._schema))
            n_bytes += len(message)
            if n_bytes >= max_bytes:
                yield pa.Table.from_batches(pending)
                pending, n_bytes = [], 0
        if pending:
            yield pa.Table.from_batches(pending)

    def addressed(self, blocks: DataFrame) -> DataFrame:
        """Repack blocks if needed so that each holds a single bucket and is keyed by its id."""
        if self.n_buckets <= self._fan_out:
            return blocks
        return _map_groups(blocks, self._fan_out, self._repack, BLOCK_SCHEMA)

    def reduce(
        self,
        blocks: DataFrame,
        reduce_fn: Callable[[int, pa.Table], Columns],
        schema: str,
        max_bytes: float = math.inf,
    ) -> DataFrame:
        """Apply `reduce_fn` to each bucket's id and records, and return the resulting rows.

        Bucket ids start at 0, and empty buckets are skipped. If `reduce_fn` does not need the whole
        bucket at once, set `max_bytes` to the approximate amount of data to pass per call.
        """

        def reduce_bucket(
            bucket: int, bucket_blocks: Iterator[bytes]
        ) -> Iterator[Columns]:
            return (
                reduce_fn(bucket, records)
                for records in self.unpack(bucket_blocks, max_bytes)
            )

        n_tasks = compute_bucket_count(
            blocks.sparkSession, self.n_buckets, _MAX_BUCKETS_PER_TASK
        )
        return _map_groups(self.addressed(blocks), n_tasks, reduce_bucket, schema)

    def _repack(self, group: int, blocks: Iterator[bytes]) -> Iterator[Columns]:
        for records in self.unpack(blocks, _REPACK_BYTES):
            for batch in records.combine_chunks().to_batches():
                yield _compress_blocks(batch, batch["bucket"].to_numpy())


def find_duplicate_key_records(
    df: DataFrame, emit: BatchFunction, schema: str, n_records: float
) -> DataFrame:
    """Return the records with duplicate keys among the roughly `n_records` that `emit` produces.

    `emit` is applied to each slice, and its first output column is the key, a 64-bit hash. Very
    rarely, a record with a unique key is also returned. A slice sends at most two records per key
    to that key's bucket. Any others are known duplicates and are salted across all buckets to
    avoid skew from hot keys.
    """
    partitioner = BucketPartitioner(
        df.sparkSession,
        f"known boolean, {schema}",
        compute_bucket_count(df.sparkSession, n_records, _KEYS_PER_BUCKET),
    )
    # Sort so that a retried task assigns its records to the same buckets.
    sorted_df = df.sortWithinPartitions(*df.columns)
    blocks = map_slices(
        sorted_df,
        partial(_partition_by_key, partitioner, emit),
        BLOCK_SCHEMA,
        slice_bytes=4 << 20,
    )
    return partitioner.reduce(blocks, _filter_duplicate_keys, schema)


def _partition_by_key(
    buckets: BucketPartitioner, emit: BatchFunction, *columns: pa.Array
) -> Columns:
    keys, *value_columns = emit(*columns)
    prefixes, order = _sort_by_hash_prefix(keys)
    is_known_duplicate = np.zeros(len(keys), dtype=bool)
    is_known_duplicate[order[2:]] = prefixes[2:] == prefixes[:-2]
    salted_keys = keys + is_known_duplicate * np.arange(len(keys))
    return buckets.pack(
        buckets.of_hashes(salted_keys), is_known_duplicate, keys, *value_columns
    )


def _filter_duplicate_keys(bucket: int, records: pa.Table) -> Columns:
    _, is_known_duplicate, *columns = (
        column.combine_chunks() for column in records.columns
    )
    prefixes, order = _sort_by_hash_prefix(columns[0].to_numpy())
    is_duplicate = is_known_duplicate.to_numpy(zero_copy_only=False).copy()
    match_indices = np.flatnonzero(prefixes[1:] == prefixes[:-1])
    is_duplicate[order[match_indices]] = is_duplicate[order[match_indices + 1]] = True
    return [column.filter(is_duplicate) for column in columns]


def _sort_by_hash_prefix(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort hashes by the longest bit prefix that still allows a fast sort."""
    return sort_with_indices(keys.view(np.uint64) >> (len(keys).bit_length() + 1))


def _compress_blocks(records: pa.RecordBatch, bucket_ids: np.ndarray) -> Columns:
    """Return the distinct bucket ids and one compressed block of records for each."""
    bucket_ids, order = sort_with_indices(bucket_ids)
    records, run_starts = records.take(order), np.flatnonzero(
        run_start_mask(bucket_ids)
    )
    compressor = zstandard.ZstdCompressor(level=1)
    bounds = pairwise([*run_starts.tolist(), len(bucket_ids)])
    return [
        bucket_ids[run_starts],
        [compressor.compress(records[a:b].serialize()) for a, b in bounds],
    ]


def _map_groups(
    blocks: DataFrame,
    n_tasks: int,
    group_fn: Callable[[int, Iterator[bytes]], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Distribute buckets evenly across tasks and stream each bucket's blocks through `group_fn`."""
    arrow_schema = to_arrow(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(batch[0].to_pylist(), batch[1]))
        for bucket, bucket_rows in groupby(rows, key=itemgetter(0)):
            for columns in group_fn(
                bucket, (block.as_py() for _, block in bucket_rows)
            ):
                yield to_record_batch(columns, arrow_schema)

    partitioned_df = blocks.repartitionById(n_tasks, F.col("bucket").cast("int"))
    return partitioned_df.sortWithinPartitions("bucket").mapInArrow(
        process_partition, schema
    )
