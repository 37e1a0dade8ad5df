"""Range-partitioned shuffles for large numbers of small rows, packed into compressed blocks.

One Spark row per token or byte would cost about 40 bytes each. Instead, each input *chunk* sorts
its distinct rows, partitions them at shared splitters and sends one block to each *shard*. A hot
key is therefore shuffled only once per chunk, and shards stay balanced regardless of key skew.
Shards return responses in request order, so responses need no keys.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourmill.llm.arrays import lengths_to_offsets, run_start_mask

BLOCK_SCHEMA = "shard long, chunk long, block binary"
# Caps the number of splitters sent to tasks. Past this limit, shards grow in size instead.
MAX_SHARDS = 1 << 16
_SAMPLES_PER_SHARD = 64

type Columns = Sequence[np.ndarray]


def pack(columns: Columns) -> bytes:
    """Compress int64 arrays into a block, grouping bytes of equal significance into planes."""
    columns = [np.ascontiguousarray(column, "<i8") for column in columns]
    widths = [
        (int(column.view("<u8").max(initial=0)).bit_length() + 7) // 8
        for column in columns
    ]
    planes = b"".join(
        column.view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()
        for column, width in zip(columns, widths)
    )
    header = np.array([len(columns), *map(len, columns), *widths], "<u4")
    return header.tobytes() + pa.Codec("zstd", 1).compress(planes, asbytes=True)


def unpack(block: bytes) -> list[np.ndarray]:
    """Decompress a block created by :func:`pack` into its arrays."""
    n_columns = int.from_bytes(block[:4], "little")
    shapes = np.frombuffer(block, "<u4", 2 * n_columns, 4).reshape(2, -1).T.tolist()
    size = sum(length * width for length, width in shapes)
    planes = pa.Codec("zstd").decompress(memoryview(block)[4 + 8 * n_columns :], size)
    columns, offset = [], 0
    for length, width in shapes:
        column = np.zeros((length, 8), np.uint8)
        for plane in range(width):
            column[:, plane] = np.frombuffer(
                planes, np.uint8, length, offset + plane * length
            )
        columns.append(column.reshape(-1).view("<i8"))
        offset += length * width
    return columns


def delta_encode(rows: Columns) -> list[np.ndarray]:
    """Delta-encode sorted rows, restarting a column's deltas when any preceding column changes."""
    deltas = [np.diff(rows[0], prepend=0)]
    for index, column in enumerate(rows[1:], 1):
        deltas.append(
            np.where(run_start_mask(*rows[:index]), column, np.diff(column, prepend=0))
        )
    return deltas


def delta_decode(deltas: Columns) -> list[np.ndarray]:
    """Reconstruct the rows encoded by :func:`delta_encode`."""
    rows = [np.cumsum(deltas[0])]
    for column in deltas[1:]:
        totals = np.cumsum(column)
        run_starts = np.flatnonzero(run_start_mask(*rows))
        totals -= np.repeat(
            totals[run_starts] - column[run_starts],
            np.diff(run_starts, append=len(column)),
        )
        rows.append(totals)
    return rows


def generate_chunk_ids() -> Iterator[int]:
    """Generate chunk IDs for the current task, increasing monotonically in input order."""
    return count(TaskContext.get().partitionId() << 32)


def sample_rows(rows: Columns, rows_per_shard: int, chunk_id: int) -> list[list[int]]:
    """Sample evenly spaced rows from a chunk for :func:`choose_splitters`."""
    stride = max(rows_per_shard // _SAMPLES_PER_SHARD, 1)
    start = np.random.default_rng(chunk_id).integers(stride)
    return np.stack([column[start::stride] for column in rows], axis=1).tolist()


def choose_splitters(chunks: DataFrame) -> list[list[int]]:
    """Choose the lower bound of every shard except the first from the ``sample`` column."""
    samples = chunks.select(F.explode("sample"))
    fraction = min(1.0, MAX_SHARDS * _SAMPLES_PER_SHARD / max(samples.count(), 1))
    sorted_samples = sorted(
        row[0] for row in samples.sample(fraction=fraction, seed=0).collect()
    )
    return sorted_samples[_SAMPLES_PER_SHARD::_SAMPLES_PER_SHARD]


def partition_rows(
    chunk_id: int,
    rows: Columns,
    splitters: list[list[int]],
    extra_columns: Columns = (),
) -> pa.RecordBatch:
    """Range-partition a chunk's sorted rows and extra columns into a block per non-empty shard."""
    indices = range(len(rows[0]))
    boundaries = [
        bisect_left(
            indices, splitter, key=lambda index: [column[index] for column in rows]
        )
        for splitter in splitters
    ]
    blocks = {
        shard_id: pack(
            delta_encode([column[start:stop] for column in rows])
            + [column[start:stop] for column in extra_columns]
        )
        for shard_id, (start, stop) in enumerate(
            pairwise([0, *boundaries, len(indices)])
        )
        if start < stop
    }
    return build_block_batch(
        list(blocks), [chunk_id] * len(blocks), list(blocks.values())
    )


def build_block_batch(
    shard_ids: Sequence[int], chunk_ids: Sequence[int], blocks: list[bytes]
) -> pa.RecordBatch:
    """Build a record batch that matches ``BLOCK_SCHEMA``."""
    schema = pa.schema({"shard": pa.int64(), "chunk": pa.int64(), "block": pa.binary()})
    return pa.record_batch([shard_ids, chunk_ids, blocks], schema)


class Shard:
    """The decoded rows of one shard, concatenated in chunk ID order."""

    def __init__(self, blocks: pa.Table, key_columns: int) -> None:
        blocks = blocks.sort_by("chunk")
        self.number: int = blocks["shard"][0].as_py()
        self._chunks = blocks["chunk"].to_pylist()
        parts = (unpack(block.as_py()) for block in blocks["block"])
        parts = [
            delta_decode(part[:key_columns]) + part[key_columns:] for part in parts
        ]
        self._offsets = lengths_to_offsets([len(part[0]) for part in parts])
        columns = [np.concatenate(column) for column in zip(*parts)]
        self.rows = columns[:key_columns]
        self.extra = columns[key_columns:]

    def answer(self, columns: Columns) -> pa.Table:
        """Pack per-row result columns into one response block for each source chunk."""
        blocks = [
            pack([column[start:stop] for column in columns])
            for start, stop in pairwise(self._offsets)
        ]
        return pa.table(
            build_block_batch([self.number] * len(blocks), self._chunks, blocks)
        )


def cogroup_responses(
    chunks: DataFrame,
    responses: DataFrame,
    process_chunk: Callable[[pa.Table, list[np.ndarray]], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``process_chunk`` to each chunk's record and the responses to all rows it sent."""

    def process_group(chunk: pa.Table, blocks: pa.Table) -> pa.Table:
        parts = [unpack(block.as_py()) for block in blocks.sort_by("shard")["block"]]
        columns = [np.concatenate(column) for column in zip(*parts)]
        parts.clear()
        return process_chunk(chunk, columns)

    cogrouped = chunks.groupBy("chunk").cogroup(responses.groupBy("chunk"))
    return cogrouped.applyInArrow(process_group, schema)
