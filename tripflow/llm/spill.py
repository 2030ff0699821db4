"""Arrays and priority queues that spill to disk when they exceed their memory budget.

Spill files are private to a task, like those of Spark's own sorts, and use the same local
directories. They are anonymous and are deleted when the task ends, so nothing depends on an
executor staying alive.
"""

import mmap
import os
import tempfile
from collections.abc import Iterable, Iterator

import numpy as np

from tripflow.llm.arrays import stable_argsort


class SpillableArray:
    """An append-only flat array that spills to a memory-mapped file above ``memory`` bytes."""

    def __init__(self, dtype, memory: int):
        self._dtype, self._memory = dtype, memory
        self._file = tempfile.SpooledTemporaryFile(memory + 1, dir=_get_spill_dir())

    def append(self, chunk: np.ndarray) -> None:
        self._file.write(
            np.ascontiguousarray(chunk, self._dtype).ravel().view(np.uint8)
        )

    def finish(self) -> np.ndarray:
        with self._file as file:
            if file.tell() <= self._memory:
                file.seek(0)
                return np.frombuffer(file.read(), self._dtype)
            file.rollover()
            file.flush()
            return np.frombuffer(mmap.mmap(file.fileno(), 0), self._dtype)


def concat_with_spill(chunks: Iterable[np.ndarray], dtype, memory: int) -> np.ndarray:
    """Concatenate chunks into a flat array using a ``SpillableArray``."""
    buffer = SpillableArray(dtype, memory)
    for chunk in chunks:
        buffer.append(chunk)
    return buffer.finish()


def zeros(length: int, dtype, memory: int) -> np.ndarray:
    """Return a zero-filled array, backed by a memory-mapped file if it exceeds ``memory`` bytes."""
    n_bytes = length * np.dtype(dtype).itemsize
    if n_bytes <= memory:
        return np.zeros(length, dtype)
    with tempfile.TemporaryFile(dir=_get_spill_dir()) as file:
        file.truncate(n_bytes)
        return np.frombuffer(mmap.mmap(file.fileno(), 0), dtype)


def steps(length: int, chunk_size: int) -> Iterator[slice]:
    """Yield slices for chunked iteration over an array that may not fit in memory."""
    return (
        slice(start, min(start + chunk_size, length))
        for start in range(0, length, chunk_size)
    )


class ExternalPriorityQueue:
    """A stable priority queue of tuples, pushed and popped as the columns of integer matrices.

    A tuple's first field is its non-negative priority. Each push adds a sorted run. When in-memory
    runs exceed the budget, they are merged into one run on disk, which is only read from the front.
    """

    def __init__(self, n_fields: int, dtype, memory: int):
        self._nothing = np.empty((n_fields, 0), dtype)
        self._memory = memory
        self._on_disk: list[np.ndarray] = []
        self._in_memory: list[np.ndarray] = []
        self._held = 0

    def push(self, tuples: np.ndarray) -> None:
        """Add tuples that are already sorted by priority."""
        if tuples.shape[1]:
            self._in_memory.append(np.ascontiguousarray(tuples, self._nothing.dtype))
            self._held += self._in_memory[-1].nbytes
        if self._held > self._memory:
            merged = np.hstack(self._in_memory)
            order = stable_argsort(merged[0])
            run = concat_with_spill(
                (field[order] for field in merged), merged.dtype, memory=0
            )
            self._on_disk.append(run.reshape(merged.shape))
            self._in_memory, self._held = [], 0

    def least(self) -> float:
        """Return the minimum priority, or infinity if the queue is empty."""
        return min(
            (run.item(0) for run in self._on_disk + self._in_memory), default=np.inf
        )

    def pop(self, upper_bound: int, limit: int) -> np.ndarray:
        """Pop up to ``limit`` tuples with a priority below ``upper_bound``, oldest runs first."""
        popped = [self._nothing]
        upper_bound = self._nothing.dtype.type(upper_bound)
        for runs in (self._on_disk, self._in_memory):
            for index, run in enumerate(runs):
                if limit and run.item(0) < upper_bound:
                    count = int(run[0, :limit].searchsorted(upper_bound))
                    popped.append(run[:, :count])
                    runs[index], limit = run[:, count:], limit - count
            runs[:] = [run for run in runs if run.size]
        return np.concatenate(popped, axis=1)


def _get_spill_dir() -> str | None:
    local_dirs = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")
    return local_dirs[os.getpid() % len(local_dirs)] or None
