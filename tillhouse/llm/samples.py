"""Size-bounded sampling of labelled rows for training small models."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.toolkit.scratch import materialize, scratch_scope


def bounded_sample(
    df: DataFrame, row_size: Column, max_rows: int, max_bytes: int
) -> pa.Table:
    """Collect the rows with the lowest hashes that fit within ``max_rows`` and ``max_bytes``.

    The rows of ``df`` must be distinct. They are returned untruncated, in a deterministic order.
    """
    hashed_df = df.withColumns({"_draw": F.xxhash64(*df.columns), "_size": row_size})
    with scratch_scope():
        eligible_df = materialize(
            hashed_df.filter(F.col("_size") <= max_bytes), "examples"
        )
        head = (
            eligible_df.select("_draw", "_size")
            .orderBy("_draw")
            .limit(max_rows)
            .toArrow()
        )
        sample_hashes = head["_draw"].to_numpy()[
            np.cumsum(head["_size"].to_numpy()) <= max_bytes
        ]
        max_hash = F.lit(int(sample_hashes[-1]) if len(sample_hashes) else None)
        sample = eligible_df.filter(F.col("_draw") <= max_hash).toArrow()
    return sample.sort_by("_draw").select(df.columns)
