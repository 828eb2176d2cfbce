"""Running numpy code over whole groups of rows, many groups at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def _starts(batch: pa.RecordBatch, keys: list[str]) -> np.ndarray:
    """Where each run of equal keys starts."""
    new = np.zeros(batch.num_rows, dtype=bool)
    new[0] = True
    for key in keys:
        values = batch.column(key).to_numpy(zero_copy_only=False)
        new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new)


def map_groups(
    df: DataFrame,
    keys: list[str],
    function: Callable[[pa.RecordBatch, np.ndarray], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply a function to record batches of whole groups.

    It gets the rows of one or more groups side by side, and where each group
    starts, with one more entry for the end. Groups are kept whole in memory, so
    callers bound their size. The keys are numbers without nulls.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            starts = _starts(batch, keys)
            if held and all(held[0].column(k)[0] == batch.column(k)[0] for k in keys):
                if len(starts) == 1:  # the group goes on
                    held.append(batch)
                    continue
                held.append(batch.slice(0, starts[1]))
                starts = starts[1:]
            if held:
                group = pa.concat_batches(held)
                yield from function(group, np.array([0, group.num_rows]))
            first, last = int(starts[0]), int(starts[-1])
            if last > first:
                yield from function(batch.slice(first, last - first), starts - first)
            held = [batch.slice(last)]
        if held:
            group = pa.concat_batches(held)
            yield from function(group, np.array([0, group.num_rows]))

    return df.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, schema)
