"""Searching a large table for every row of another without listing their pairs.

The searched rows, the stock, are dealt to shelves of bounded size.  A question
visits shelves, and only its best answers of each are sent on.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelmart.session import ship_package

#: Shelves that even a small stock is dealt to, so that many tasks share the work.
LEAST_SHELVES = 32


def search_shelves(stock: DataFrame, asked: DataFrame, load: Callable[[pd.DataFrame], Callable[[pd.DataFrame], pd.DataFrame]], schema: str) -> DataFrame:
    """Answers to the rows of ``asked`` from the stock on their ``shelf``.

    Both sides have the columns ``shelf`` and ``id``.  ``load`` gets the stock of
    one shelf and returns the function that answers a batch of questions.  A task
    holds one shelf at a time while its questions stream past.
    """
    ship_package(stock.sparkSession)
    own, theirs = stock.columns, asked.columns
    rows = stock.withColumn("asks", F.lit(False)).unionByName(asked.withColumn("asks", F.lit(True)), allowMissingColumns=True)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shelf, held, answer = None, [], None
        for batch in batches:
            for (at, asks), part in batch.groupby(["shelf", "asks"]):
                if at != shelf:
                    shelf, held, answer = at, [], None
                if not asks:
                    held.append(part[own])
                    continue
                if held:
                    answer, held = load(pd.concat(held, ignore_index=True)), []
                if answer is not None:
                    yield answer(part[theirs])

    return rows.repartition("shelf").sortWithinPartitions("shelf", "asks").mapInPandas(search, schema)


def foremost(rows: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` greatest scores of each row, ties by smallest id."""
    order = np.lexsort((ids, -scores, rows))
    first = np.searchsorted(rows[order], rows[order])
    return order[np.arange(len(order)) - first < k]
