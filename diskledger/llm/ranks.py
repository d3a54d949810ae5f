"""Positions and running totals over a whole table in a given order.

A window without partitions would put the table into one task. Here the rows
are range partitioned, numbered inside each partition, and written once; the
partitions' own counts (one row each) then say where each partition starts.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from diskledger.sources.catalog import materialize

_PLACE = "__place"
_PARTITION_BITS = 33  # monotonically_increasing_id keeps the partition above these


def _partition() -> Column:
    return F.shiftright(_PLACE, _PARTITION_BITS).alias("__part")


def _starts(per_partition: DataFrame) -> DataFrame:
    """__part, __start: the sum of ``held`` over all earlier partitions."""
    earlier = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    return per_partition.select("__part", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("__start"))


def ranked(df: DataFrame, by: list[str | Column], name: str = "rank") -> DataFrame:
    """``df`` with ``name``: each row's position from 0, without gaps, in the order ``by``.

    End ``by`` with columns that tell rows apart, so that no run of equal keys
    has to stay in one partition. Rows equal in all of ``by`` take neighbouring
    positions in any order; the positions are written once and stay the same.
    """
    placed = materialize(
        df.repartitionByRange(*by).sortWithinPartitions(*by).withColumn(_PLACE, F.monotonically_increasing_id()),
        "ranks",
    )
    starts = _starts(placed.groupBy(_partition()).agg(F.count("*").alias("held")))
    inside = F.col(_PLACE) - F.shiftleft("__part", _PARTITION_BITS)
    return (
        placed.withColumn("__part", _partition())
        .join(F.broadcast(starts), "__part")
        .withColumn(name, inside + F.col("__start"))
        .drop("__part", "__start", _PLACE)
    )


def running_total(df: DataFrame, by: list[str | Column], amount: str, name: str = "before") -> DataFrame:
    """``df`` with ``name``: the sum of ``amount`` over all rows before it in the order ``by``.

    The order is as in :func:`ranked`. ``amount`` is a whole number, never null.
    """
    ordered = df.repartitionByRange(*by).sortWithinPartitions(*by).withColumn(_PLACE, F.monotonically_increasing_id())
    schema = T.StructType([*ordered.schema.fields, T.StructField(name, T.LongType())])

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0
        for rows in batches:
            upto = rows[amount].cumsum() + total
            yield rows.assign(**{name: upto - rows[amount]})
            total = int(upto.iloc[-1]) if len(upto) else total

    placed = materialize(ordered.mapInPandas(add_up, schema), "running_totals")
    starts = _starts(placed.groupBy(_partition()).agg(F.sum(amount).alias("held")))
    return (
        placed.withColumn("__part", _partition())
        .join(F.broadcast(starts), "__part")
        .withColumn(name, F.col(name) + F.col("__start"))
        .drop("__part", "__start", _PLACE)
    )
