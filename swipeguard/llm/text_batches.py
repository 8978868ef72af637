"""Helpers for operators that work on the raw bytes of a text column, one Arrow batch at a time.

A run is a stretch of consecutive rows whose texts lie in one byte array, so numpy
can treat many short texts at once. Runs stay small (one long text may exceed the
limit, since texts are never cut), which bounds a task's memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

# A run of this size and numpy's arrays for it stay in the processor's cache.
RUN_BYTES = 1 << 18
# Rows of a batch that are computed, and sent back, at once.
STEP_ROWS = 2048


def text_runs(texts: pa.Array, run_bytes: int = RUN_BYTES, run_rows: int = 4096) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, bounds): row ``first + i`` holds ``bytes[bounds[i]:bounds[i + 1]]``; null counts as empty."""
    if len(texts) == 0:
        return
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + run_bytes, "right")) - 1
        last = min(max(last, first + 1), first + run_rows, len(texts))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def add_from_text(docs: DataFrame, compute: Callable[[pa.Array], list], new: str | T.StructType,
                  text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add columns computed from the text column, a batch at a time and without a shuffle.

    ``compute`` gets the batch's texts and returns one array for each new column.
    New columns replace kept ones of the same name.
    """
    new = new if isinstance(new, T.StructType) else T._parse_datatype_string(new)
    taken = {name.lower() for name in new.names}
    kept = [name for name in (docs.columns if keep is None else keep) if name.lower() not in taken]
    frame = docs.select(*(docs[f"`{name}`"] for name in kept), docs[f"`{text}`"].alias("__text"))
    types = to_arrow_schema(new)

    def batches(source):
        for batch in source:
            for first in range(0, batch.num_rows, STEP_ROWS):
                part = batch.slice(first, STEP_ROWS)
                made = compute(part.column(len(kept)))
                made = [x if isinstance(x, pa.Array) else pa.array(x, t.type) for x, t in zip(made, types, strict=True)]
                made = [x if x.type == t.type else x.cast(t.type) for x, t in zip(made, types, strict=True)]
                yield pa.RecordBatch.from_arrays([*part.columns[:len(kept)], *made], [*kept, *new.names])
        # Python workers outlive a task; what they keep would add up over the stages of a job.
        pa.default_memory_pool().release_unused()

    schema = T.StructType([*(frame.schema[name] for name in kept), *new.fields])
    return frame.mapInArrow(batches, schema)


def lowered_bytes() -> np.ndarray:
    """A table that maps A-Z to a-z and every other byte to itself."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


def word_bounds(inside: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the stretches where ``inside`` holds, cut at text bounds, and each one's row in the run."""
    n = len(inside)
    edge = np.zeros(n + 1, bool)
    edge[bounds] = True
    before = np.concatenate(([False], inside[:-1])) & ~edge[:n]
    after = np.concatenate((inside[1:], [False])) & ~edge[1:]
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(bounds, starts, "right") - 1
