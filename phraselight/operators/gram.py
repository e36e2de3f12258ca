"""Column inner products (the Gram matrix) of a tall sparse matrix of bounded width."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_WIDTH = 4096
"""Maximum number of columns. Limits each task's square matrix to 128 MiB."""

_BLOCK_ROWS = 1024


def compute_column_products(rows: DataFrame, width: int) -> DataFrame:
    """Return the non-zero inner `product` of each pair of columns `i` < `j`.

    Each input row has an array of distinct indices below `width` in `columns`, and an array of the
    corresponding `values`. Each task accumulates its rows into one matrix, so rows are never
    exploded into pairs of entries and the shuffle size does not grow with the row count.
    """
    if width > MAX_WIDTH:
        raise ValueError(f"At most {MAX_WIDTH} columns can be compared, not {width}.")

    def accumulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((width, width))
        for batch in batches:
            for start in range(0, batch.num_rows, _BLOCK_ROWS):
                columns, values = batch.slice(start, _BLOCK_ROWS).columns
                block = np.zeros((len(columns), width))
                row_indices = np.repeat(
                    np.arange(len(columns)), columns.value_lengths()
                )
                block[row_indices, columns.flatten().to_numpy()] = (
                    values.flatten().to_numpy()
                )
                products += block.T @ block
        i, j = np.nonzero(np.triu(products, 1))
        yield pa.record_batch({"i": i, "j": j, "product": products[i, j]})

    multi_entry_rows = rows.filter(F.size("columns") > 1).select("columns", "values")
    partial_products = multi_entry_rows.mapInArrow(
        accumulate, "i bigint, j bigint, product double"
    )
    return partial_products.groupBy("i", "j").agg(F.sum("product").alias("product"))
