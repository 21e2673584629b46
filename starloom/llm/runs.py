"""Groups of rows inside a task, from partitions sorted by the group's columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame


def complete_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """Joins batches so that no group is cut. Yields rows, and where each group starts, with the end as the last value."""
    rest: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        values = batch[keys]
        starts = np.flatnonzero((values != values.shift()).any(axis=1).to_numpy())
        if rest and (rest[0][keys].iloc[0] == values.iloc[0]).all():
            starts = starts[1:]
        if len(starts):
            whole = pd.concat([*rest, batch[: starts[-1]]], ignore_index=True)
            if len(whole):
                own = whole[keys]
                yield whole, np.append(np.flatnonzero((own != own.shift()).any(axis=1).to_numpy()), len(whole))
            rest = [batch[starts[-1] :]]
        else:
            rest.append(batch)
    if rest:
        yield pd.concat(rest, ignore_index=True), np.array([0, sum(map(len, rest))])


def map_groups(rows: DataFrame, keys: list[str], function: Callable[[pd.DataFrame, np.ndarray], pd.DataFrame], schema: str, order: tuple[str, ...] = ()) -> DataFrame:
    """Brings the rows of each group together, sorted by ``order``, and calls ``function`` on many groups at a time.

    For millions of small groups this costs far less than one call for each.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for whole, starts in complete_groups(batches, keys):
            yield function(whole, starts)

    return rows.repartition(*keys).sortWithinPartitions(*keys, *order).mapInPandas(run, schema)
