"""Handing whole groups of rows to a task without one call per group."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame


def _whole_groups(batches: Iterator[pd.DataFrame], key: str) -> Iterator[tuple[pd.DataFrame, list[int]]]:
    """The sorted rows again, cut between groups only, with the place where each
    group starts and the number of rows."""
    held: list[pd.DataFrame] = []

    def whole(frames: list[pd.DataFrame]) -> tuple[pd.DataFrame, list[int]]:
        rows = pd.concat(frames, ignore_index=True)
        keys = rows[key].to_numpy()
        return rows, [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(rows)]

    for batch in batches:
        if batch.empty:
            continue
        keys = batch[key].to_numpy()
        last = int(np.searchsorted(keys, keys[-1]))  # the last group may go on in the next batch
        if last or (held and held[-1][key].iloc[-1] != keys[0]):
            yield whole([*held, batch.iloc[:last]])
            held = []
        held.append(batch.iloc[last:])
    if held:
        yield whole(held)


def _together(batches: Iterator[pd.DataFrame], key: str, work: Callable[[pd.DataFrame, list[int]], pd.DataFrame | None], columns: list[str]) -> Iterator[pd.DataFrame]:
    for rows, cuts in _whole_groups(batches, key):
        if (out := work(rows, cuts)) is not None:
            yield out[columns]


def _one_by_one(rows: pd.DataFrame, cuts: list[int], work: Callable[[pd.DataFrame], pd.DataFrame | None]) -> pd.DataFrame | None:
    done = [out for a, b in zip(cuts, cuts[1:]) if (out := work(rows.iloc[a:b])) is not None]
    return pd.concat(done) if done else None


def map_many_groups(rows: DataFrame, key: str, work: Callable[[pd.DataFrame, list[int]], pd.DataFrame | None], schema: str) -> DataFrame:
    """Applies ``work`` to many groups at once: their rows, and the places where
    groups start and the last one ends. Groups are the rows of one value of the
    whole-number column ``key``; callers split large ones into blocks first."""
    columns = [column.split()[0] for column in schema.split(", ")]
    return rows.repartition(key).sortWithinPartitions(key).mapInPandas(partial(_together, key=key, work=work, columns=columns), schema)


def map_groups(rows: DataFrame, key: str, work: Callable[[pd.DataFrame], pd.DataFrame | None], schema: str) -> DataFrame:
    """``map_many_groups`` for work that takes the rows of one group."""
    return map_many_groups(rows, key, partial(_one_by_one, work=work), schema)
