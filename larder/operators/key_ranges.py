"""Key-range data skipping: scan only the parts of a large table that can match a batch of keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_RANGES = 32
# Keys are grouped into buckets that widen with their distance from the median; about 6,000 buckets
# cover all 64-bit ids.
_CELL_RESOLUTION = 64


def near_keys(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Filter `table` to a few ranges of an integer `key` that cover every key in `batch`.

    The range predicates are pushed down to the scan. If the table is stored in key order, Parquet
    min/max statistics skip everything else, so the cost of a subsequent join scales with the batch.
    """
    keys = batch.select(key).dropna()
    median = (
        keys.agg(F.percentile_approx(F.col(key).cast("double"), 0.5, 100)).first()[0]
        or 0.0
    )
    bucket = F.floor(F.asinh(F.col(key) - median) * _CELL_RESOLUTION)
    bounds = sorted(
        row[1:] for row in keys.groupBy(bucket).agg(F.min(key), F.max(key)).collect()
    )
    if not bounds:
        return table.limit(0)
    widest_gaps = sorted(
        range(1, len(bounds)), key=lambda i: bounds[i - 1][1] - bounds[i][0]
    )
    split_points = sorted(widest_gaps[: MAX_RANGES - 1])
    predicates = [
        f"{key} >= {bounds[start][0]}L AND {key} <= {bounds[stop - 1][1]}L"
        for start, stop in zip(
            [0, *split_points], [*split_points, len(bounds)], strict=True
        )
    ]
    return table.filter(" OR ".join(predicates))
