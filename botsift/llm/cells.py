"""Comparing the rows that share a cell, however many there are."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botsift.llm.common import join_by_size, written

#: Rows that one task compares with each other; cells with more are shared out in tiles.
TILE = 20_000


def compare_in_cells(
    rows: DataFrame, key: list[str], compare: Callable[[np.ndarray, np.ndarray], pa.RecordBatch], schema: str,
    folder: str, tile: int = TILE,
) -> DataFrame:
    """What ``compare`` finds among the rows of each cell.

    ``rows`` has long columns, of which ``key`` names the cell; it is read
    twice.  ``compare`` gets a matrix with a row for each other column and, in
    order, the number of each row's cell; it compares rows of equal numbers.
    Cells with over ``tile`` rows are cut into tiles, and each pair of tiles
    makes a cell of its own, so every pair of rows meets and no task gets more
    than about twice ``tile`` rows of a cell.
    """
    rest = [c for c in rows.columns if c not in key]
    hot = written(rows.groupBy(*key).count().where(F.col("count") > tile), folder, "hot-cells")
    tiles = F.coalesce(F.ceil(F.col("count") / tile), F.lit(1)).cast("int")
    own = F.pmod(F.xxhash64(*rest), tiles)
    pairs = F.transform(F.sequence(F.lit(0), tiles - 1), lambda t: (F.least(t, own) * tiles + F.greatest(t, own)).cast("long"))
    cell = [*key, "tile"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_rows = np.zeros((len(cell) + len(rest), 0), np.int64)
        for batch in batches:
            table = np.concatenate([open_rows, [c.to_numpy(zero_copy_only=False) for c in batch.columns]], axis=1)
            new = (table[:len(cell), 1:] != table[:len(cell), :-1]).any(axis=0)
            last = int(np.flatnonzero(new)[-1]) + 1 if new.any() else 0  # this cell may go on in the next batch
            open_rows = table[:, last:]
            yield compare(table[len(cell):, :last], np.concatenate([[0], np.cumsum(new)])[:last])
        yield compare(open_rows[len(cell):], np.zeros(open_rows.shape[1], np.int64))

    tiled = join_by_size(rows, hot, key, "left").select(*key, F.explode(pairs).alias("tile"), *rest)
    return tiled.repartition(*cell).sortWithinPartitions(*cell).mapInArrow(run, schema)
