"""Distributed summation of NumPy arrays computed per partition."""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame


def sum_over_rows(
    rows: DataFrame, contribution: Callable[[pd.DataFrame], np.ndarray], shape: tuple
) -> np.ndarray:
    """Sum ``contribution`` over all batches of ``rows``. Spark merges the per-partition sums element-wise."""

    def sum_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = sum(map(contribution, batches), np.zeros(shape)).ravel()
        nonzero_indices = np.flatnonzero(total)
        yield pd.DataFrame({"cell": nonzero_indices, "amount": total[nonzero_indices]})

    cell_sums = (
        rows.mapInPandas(sum_partition, "cell BIGINT, amount DOUBLE")
        .groupBy("cell")
        .sum("amount")
        .toArrow()
    )
    total = np.zeros(shape)
    total.flat[cell_sums[0].to_numpy()] = cell_sums[1].to_numpy()
    return total
