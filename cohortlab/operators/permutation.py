"""How much a model leans on each feature: what it loses when the feature's values are mixed up.

Persons are dealt by their key into blocks of a bounded size. Within a block every person gets the
value of the next one in an order that the feature and the keys decide, so nothing is sorted as a
whole, nobody keeps their own value, and reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.operators.imputation import uniforms

#: Name of the rows that keep all their values.
UNCHANGED = "unchanged"


def with_shuffled_features(rows: DataFrame, features: Sequence[str], key: str, label: str, block: int = 4000, seed: int = 1) -> DataFrame:
    """``rows`` once as they are and once per feature with that feature mixed up.

    Returns ``name`` (the feature, or `UNCHANGED`), ``key``, ``label`` and the features. Blocks have
    about ``block`` rows, one at least; a row alone in its block keeps its value.
    """
    features = list(features)
    plain = rows.select(F.col(key).cast("long").alias("key"), F.col(label).cast("int").alias("label"), *[F.col(f).cast("double") for f in features])
    blocks = max(1, round(plain.count() / block))

    def shuffle(group: pa.Table) -> pa.Table:
        group = group.drop_columns(["block"]).sort_by([(c, "ascending") for c in ("key", "label", *features)])
        keys = group.column("key").to_numpy().view(np.uint64)
        for i, feature in enumerate(features):
            order = np.argsort(uniforms(keys, seed, i), kind="stable")
            source = np.empty_like(order)
            source[order] = np.roll(order, -1)
            group = group.append_column(f"mixed {i}", group.column(feature).take(pa.array(source)))
        return group

    values = [*features, *(f"mixed {i}" for i in range(len(features)))]
    schema = "key long, label int, " + ", ".join(f"`{v}` double" for v in values)
    blocked = plain.where("key IS NOT NULL").withColumn("block", F.pmod(F.xxhash64("key"), F.lit(blocks)))
    # Each row leaves its block once, with its own and its mixed values; Spark then makes a row per name.
    wide = blocked.groupBy("block").applyInArrow(shuffle, schema)
    turns = wide.select(F.posexplode(F.array(*[F.lit(n) for n in (*features, UNCHANGED)])).alias("turn", "name"), "*")
    return turns.select("name", "key", "label", *[F.when(F.col("turn") == i, F.col(f"mixed {i}")).otherwise(F.col(f"`{f}`")).alias(f) for i, f in enumerate(features)])
