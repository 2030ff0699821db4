"""A read-only map from 64-bit hashes to count vectors, backed by memory-mapped sorted arrays.

Keys are partitioned into shards. Each shard is one Arrow file containing four arrays:

- ``directory`` holds the start offset of each bucket. Keys are bucketed by their high bits, with
  about eight keys per bucket.
- ``checks`` holds the sorted keys. When rare false positives are acceptable, only the 32 bits after
  the bucket prefix are stored, giving a false positive rate of about two in a billion.
- ``rows`` and ``codes`` dictionary-encode the counts: ``rows`` holds the few distinct count
  vectors, and ``codes`` holds each key's index into them.

This takes five to seven bytes per key. All tasks on a machine share the same mapped pages.
"""

import os
import uuid
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles
from xxhash import xxh3_128_hexdigest

from tripflow.llm.arrays import sizes_to_offsets, mix64, stable_argsort


@dataclass(frozen=True)
class ShardedHashMap:
    """A handle to a sharded map stored in ``folder``, with ``width`` counts per key."""

    folder: str
    shards: int
    width: int
    exact: bool

    def shard_of(self, keys: np.ndarray) -> np.ndarray:
        """Return the shard id of each key, computed from its low bits."""
        return (keys.astype(np.uint32) % np.uint32(self.shards)).astype(np.int64)

    def by_shard(self, keys: np.ndarray) -> list[tuple[int, np.ndarray]]:
        """Group keys by shard, returning ``(shard, key_indices)`` for each non-empty group."""
        shard_ids = self.shard_of(keys)
        order = stable_argsort(shard_ids)
        offsets = sizes_to_offsets(np.bincount(shard_ids)).tolist()
        return [
            (shard, order[a:b])
            for shard, (a, b) in enumerate(pairwise(offsets))
            if a < b
        ]

    def write(self, shard: int, keys: np.ndarray, counts: np.ndarray) -> None:
        """Write a shard from keys in ascending order, with one column of ``counts`` per key.

        The write is atomic, so task retries are safe.
        """
        hash_weights = mix64(np.arange(1, self.width + 1, dtype=np.uint64)).view(
            np.int64
        )
        encoded = pa.array(hash_weights @ counts).dictionary_encode()
        codes = encoded.indices.to_numpy().astype(
            np.min_scalar_type(len(encoded.dictionary))
        )
        unique_indices = np.empty(len(encoded.dictionary), np.int64)
        unique_indices[codes] = np.arange(len(codes))
        prefix_bits = max(len(keys).bit_length() - 3, 1)
        buckets, checks = self._split(keys, prefix_bits)
        directory = sizes_to_offsets(np.bincount(buckets, minlength=1 << prefix_bits))
        arrays = {
            "directory": directory.astype(np.min_scalar_type(len(keys))),
            "checks": checks,
            "codes": codes,
            "rows": counts[:, unique_indices].T.ravel(),
        }
        columns = {
            name: pa.LargeListArray.from_arrays([0, len(a)], a)
            for name, a in arrays.items()
        }
        batch = pa.record_batch(columns)
        sink = pa.BufferOutputStream()
        with pa.ipc.new_file(sink, batch.schema) as writer:
            writer.write_batch(batch)
        write_file_atomic(self._path(shard), sink.getvalue())

    def reader(self):
        """Return a function that looks up each key's count vector, or zeros for a missing key."""
        shard_cache = {}

        def look_up(keys: np.ndarray) -> np.ndarray:
            counts = np.zeros((len(keys), self.width), np.int64)
            for shard, indices in self.by_shard(keys):
                if shard not in shard_cache:
                    shard_cache[shard] = _memory_map_shard(self._path(shard))
                directory, checks, codes, rows = shard_cache[shard]
                if len(checks):
                    found, offsets = self._search(directory, checks, keys[indices])
                    counts[indices[found]] = rows.reshape(-1, self.width).take(
                        codes[offsets], axis=0
                    )
            return counts

        return look_up

    def _search(self, directory: np.ndarray, checks: np.ndarray, keys: np.ndarray):
        """Binary search a shard, returning the matched keys' indices and offsets in ``checks``."""
        buckets, targets = self._split(keys, len(directory).bit_length() - 1)
        offsets = directory[buckets].astype(np.int64)
        ends = directory[1:][buckets].astype(np.int64)
        for power in reversed(range(int((ends - offsets).max()).bit_length())):
            probes = np.minimum(offsets + (1 << power), ends)
            offsets = np.where(checks[probes - 1] < targets, probes, offsets)
        found = np.flatnonzero(
            (offsets < ends) & (checks.take(offsets, mode="clip") == targets)
        )
        return found, offsets[found]

    def _split(
        self, keys: np.ndarray, prefix_bits: int
    ) -> tuple[np.ndarray, np.ndarray]:
        checks = (
            keys
            if self.exact
            else (keys >> np.uint64(32 - prefix_bits)).astype(np.uint32)
        )
        return (keys >> np.uint64(64 - prefix_bits)).view(np.int64), checks

    def _path(self, shard: int) -> str:
        return f"{self.folder}/{shard:05}.arrow"


def write_file_atomic(uri: str, content) -> None:
    """Write bytes to a temporary file and rename it to ``uri``. Skip if the target exists."""
    filesystem, path = _resolve_filesystem(uri)
    if filesystem.get_file_info(path).is_file:
        return
    temp_path = f"{path}.{uuid.uuid4().hex}"
    filesystem.create_dir(os.path.dirname(path))
    with filesystem.open_output_stream(temp_path) as file:
        file.write(content)
    filesystem.move(temp_path, path)


def read_file(uri: str) -> bytes:
    filesystem, path = _resolve_filesystem(uri)
    with filesystem.open_input_stream(path) as file:
        return file.read()


def _memory_map_shard(uri: str) -> list[np.ndarray]:
    """Memory-map a shard, first caching it in the executor's SparkFiles directory if remote."""
    filesystem, path = _resolve_filesystem(uri)
    if not isinstance(filesystem, fs.LocalFileSystem):
        path = os.path.abspath(SparkFiles.get(xxh3_128_hexdigest(uri.encode())))
        if not os.path.exists(path):
            write_file_atomic(path, read_file(uri))
    with pa.memory_map(path) as file:
        return [
            column.values.to_numpy()
            for column in pa.ipc.open_file(file).get_batch(0).columns
        ]


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    # Arrow uses the s3:// scheme where Hadoop uses s3a://.
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
