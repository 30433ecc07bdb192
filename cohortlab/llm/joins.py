"""Keeping rows without a partner out of a join's shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def possibly_in(rows: DataFrame, keys: DataFrame, column: str, bits: int = 25) -> DataFrame:
    """Rows whose ``column`` may be among that of ``keys``, and few others.

    A table of ``2 ** bits`` bits, one per hash of a key, goes to every executor: at most half a
    million rows, however many keys there are. The columns of ``rows`` stay as they are.
    """
    mark = F.pmod(F.xxhash64(column), F.lit(1 << bits))
    slot, bit = F.shiftright(mark, 6).alias("_slot"), (mark % 64).cast("int").alias("_bit")
    held = keys.select(slot, bit).distinct().groupBy("_slot").agg(F.bit_or(F.expr("shiftleft(1L, _bit)")).alias("_held"))
    marked = rows.withColumns({"_slot": slot, "_bit": bit}).join(F.broadcast(held), "_slot")
    return marked.where("shiftrightunsigned(_held, _bit) & 1 = 1").select(*rows.columns)
