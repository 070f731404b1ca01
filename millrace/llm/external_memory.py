"""External-memory tapes and a priority queue for NumPy records, which spill to files to bound a task's memory use.

I/O is done in whole blocks and each block is read once, so any file system works, including object stores.
"""

from __future__ import annotations

import uuid
from collections import Counter, deque
from collections.abc import Callable, Iterable, Iterator
from itertools import count

import numpy as np
from pyarrow.fs import FileSystem

Blocks = Iterable[np.ndarray]
SortKey = Callable[[np.ndarray], np.ndarray]

MERGE_FAN_IN = 16


class BlockStore:
    """Block storage that buffers up to `memory_bytes` in memory, then spills to a unique subdirectory of `folder`."""

    def __init__(self, filesystem: FileSystem, folder: str, memory_bytes: int):
        self.memory_bytes = memory_bytes
        self.block_rows = max(memory_bytes >> 13, 4)
        self.spilled_bytes = 0
        self._filesystem = filesystem
        self._folder = f"{folder}/{uuid.uuid4().hex}"
        self._tickets = count()
        self._held = {}
        self._held_bytes = 0
        self._filed, self._unread = {}, Counter()

    def put(self, block: np.ndarray) -> int:
        """Store a copy of a block and return its id."""
        block_id = next(self._tickets)
        self._held[block_id] = block.copy()
        self._held_bytes += block.nbytes
        if self._held_bytes > self.memory_bytes:
            self._spill(f"{self._folder}/{block_id}")
        return block_id

    def take(self, block_id: int) -> np.ndarray:
        """Remove a block from the store and return it."""
        if block_id in self._held:
            self._held_bytes -= self._held[block_id].nbytes
            return self._held.pop(block_id)
        path, offset, size, dtype, shape = self._filed.pop(block_id)
        with self._filesystem.open_input_file(path) as file:
            block = np.frombuffer(bytearray(file.read_at(size, offset)), dtype).reshape(
                shape
            )
        self._unread[path] -= 1
        if not self._unread[path]:
            self._filesystem.delete_file(path)
        return block

    def close(self) -> None:
        """Delete this store's spill directory, if it created one."""
        if self.spilled_bytes:
            self._filesystem.delete_dir(self._folder)

    def _spill(self, path: str) -> None:
        self._filesystem.create_dir(self._folder)
        self.spilled_bytes += self._held_bytes
        with self._filesystem.open_output_stream(path) as file:
            for block_id, block in self._held.items():
                self._filed[block_id] = (
                    path,
                    file.tell(),
                    block.nbytes,
                    block.dtype,
                    block.shape,
                )
                file.write(block.tobytes())
        self._unread[path], self._held, self._held_bytes = len(self._held), {}, 0


class Tape:
    """An append-only sequence of records that can be read once, forward or backward."""

    def __init__(self, store: BlockStore, blocks: Blocks = ()):
        self.store = store
        self.length = 0
        self._tickets = deque()
        self._tail, self._tail_rows = [], 0
        for block in blocks:
            self.append(block)

    def append(self, records: np.ndarray) -> None:
        """Append records. The tape takes ownership of the array, so the caller must not modify it afterwards."""
        if len(records):
            self._tail.append(records)
            self._tail_rows += len(records)
            self.length += len(records)
        if self._tail_rows >= self.store.block_rows:
            self._flush()

    def forward(self) -> Iterator[np.ndarray]:
        """Consume the tape, yielding blocks of records in insertion order."""
        self._flush()
        while self._tickets:
            yield self.store.take(self._tickets.popleft())

    def backward(self) -> Iterator[np.ndarray]:
        """Consume the tape, yielding blocks of records in reverse order."""
        self._flush()
        while self._tickets:
            yield self.store.take(self._tickets.pop())[::-1]

    def _flush(self) -> None:
        if self._tail:
            blocks = np.array_split(
                np.concatenate(self._tail),
                max(self._tail_rows // self.store.block_rows, 1),
            )
            self._tickets.extend(map(self.store.put, blocks))
            self._tail, self._tail_rows = [], 0


class BlockReader:
    """A buffered reader that returns batches of any size from a stream of blocks."""

    def __init__(self, blocks: Blocks):
        self._blocks, self._rest = iter(blocks), ()

    def read(self, n_rows: int) -> np.ndarray:
        """Return the next `n_rows` records. `n_rows` must be at least 1."""
        parts = []
        while n_rows:
            if not len(self._rest):
                self._rest = next(self._blocks)
            parts.append(self._rest[:n_rows])
            self._rest, n_rows = self._rest[n_rows:], n_rows - len(parts[-1])
        return np.concatenate(parts)


class _SortedRun:
    """A sorted run that loads only its current block, `head`, into memory."""

    def __init__(self, blocks: Blocks, key: SortKey, merges: int = 0):
        self._blocks = filter(len, blocks)
        self._key = key
        self.merges = merges
        self._load()

    def cut(self, n_rows: int) -> tuple[np.ndarray, np.ndarray]:
        records_and_keys = self.head[:n_rows], self.keys[:n_rows]
        self.head, self.keys = self.head[n_rows:], self.keys[n_rows:]
        if not len(self.head):
            self._load()
        return records_and_keys

    def _load(self) -> None:
        self.head = next(self._blocks, ())
        self.keys = np.ascontiguousarray(self._key(self.head)) if len(self.head) else ()


class PriorityQueue:
    """An external-memory priority queue that returns records by ascending key, breaking ties by insertion order.

    The smallest records are kept in a sorted in-memory buffer, the `front`. The rest are stored in sorted runs on
    tapes. Every `MERGE_FAN_IN` runs at the same merge level are merged into one, which limits the number of head blocks
    in memory. `presorted` records count as inserted first.
    """

    def __init__(self, store: BlockStore, key: SortKey, presorted: Blocks = ()):
        self._store, self._key = store, key
        self._runs = [_SortedRun(presorted, key, merges=-1)]
        self._front = ()
        self._arrivals = []
        self._arrival_bytes = 0

    def push(self, records: np.ndarray) -> None:
        """Insert records with arbitrary keys, in any order."""
        if len(self._front):
            belongs_in_front = self._key(records) < self._key(self._front[-1:])
            if belongs_in_front.any():
                front = np.concatenate(
                    [self._front, records.compress(belongs_in_front, axis=0)]
                )
                self._front = front.take(
                    self._key(front).argsort(kind="stable"), axis=0
                )
                records = records.compress(~belongs_in_front, axis=0)
        if len(records):
            self._arrivals.append(records)
            self._arrival_bytes += records.nbytes
        if self._arrival_bytes > self._store.memory_bytes // 8:
            self._file_arrivals()

    def front(self) -> np.ndarray:
        """Peek at a sorted batch of the smallest records. The batch is empty if the queue is empty."""
        if not len(self._front):
            self._file_arrivals()
            self._runs = [run for run in self._runs if len(run.head)]
            self._front = next(_merge_runs(self._runs), ())
        return self._front

    def pop(self, n_rows: int) -> np.ndarray:
        """Remove and return the first `n_rows` records of the front buffer."""
        popped, self._front = self._front[:n_rows], self._front[n_rows:]
        return popped

    def _file_arrivals(self) -> None:
        if not self._arrivals:
            return
        records = np.concatenate(self._arrivals)
        sorted_tape = Tape(
            self._store, [records.take(_stable_argsort(self._key(records)), axis=0)]
        )
        self._runs.append(_SortedRun(sorted_tape.forward(), self._key))
        self._arrivals, self._arrival_bytes = [], 0
        while (
            len(self._runs) >= MERGE_FAN_IN
            and self._runs[-MERGE_FAN_IN].merges == self._runs[-1].merges
        ):
            merged_tape = Tape(self._store, _merge_runs(self._runs[-MERGE_FAN_IN:]))
            self._runs[-MERGE_FAN_IN:] = [
                _SortedRun(merged_tape.forward(), self._key, self._runs[-1].merges + 1)
            ]


def external_sort(
    store: BlockStore, blocks: Blocks, key: SortKey
) -> Iterator[np.ndarray]:
    """Yield blocks of records in ascending key order, using a stable external merge sort."""
    queue = PriorityQueue(store, key)
    for block in blocks:
        queue.push(block)
    while n_rows := len(queue.front()):
        yield queue.pop(n_rows)


def _merge_runs(runs: list[_SortedRun]) -> Iterator[np.ndarray]:
    """Merge sorted runs, which must be passed oldest first for the merge to be stable.

    Each step stops once a head block is exhausted, because that run's unread records may come next in sort order.
    """
    while runs := [run for run in runs if len(run.head)]:
        cutoff_key, cutoff_idx = min((run.keys[-1], i) for i, run in enumerate(runs))
        counts = [
            run.keys.searchsorted(cutoff_key, "right" if i <= cutoff_idx else "left")
            for i, run in enumerate(runs)
        ]
        records, keys = zip(
            *(run.cut(n_rows) for run, n_rows in zip(runs, counts) if n_rows)
        )
        yield np.concatenate(records).take(
            _stable_argsort(np.concatenate(keys)), axis=0
        )


def _stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort `keys`.

    When they fit, row indices are packed into the keys' low bits, as NumPy's plain sort is much faster than argsort.
    """
    row_bits = len(keys).bit_length()
    min_key = keys.min()
    total_bits = (int(keys.max()) - int(min_key)).bit_length() + row_bits
    if total_bits > 63:
        return keys.argsort(kind="stable")
    packed_keys = (keys - min_key).astype(
        np.int32 if total_bits < 32 else np.int64
    ) << row_bits
    packed_keys |= np.arange(len(keys), dtype=packed_keys.dtype)
    packed_keys.sort()
    return packed_keys & (1 << row_bits) - 1
