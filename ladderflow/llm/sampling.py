"""Bounded samples of labelled documents, for fitting the classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Share of rows that a draw may exceed its expected size by before the limit cuts it.
_SLACK = 1.1
_STEPS = 1_000_000


def sample_per_label(rows: DataFrame, label: str, per_label: int, key: Column) -> DataFrame:
    """About ``per_label`` rows of each label, fewer where there are fewer.

    Rows are drawn by a hash of ``key``, so equal tables give equal samples.
    Labels are few (languages, classes): their counts pass through the
    session's own process. Rows without a label are left out.
    """
    counts = rows.where(F.col(label).isNotNull()).groupBy(label).count().collect()
    drawn = F.pmod(F.xxhash64(key, F.lit(0)), F.lit(_STEPS))
    chosen = F.lit(False)
    for value, n in counts:
        share = min(_STEPS, int(_STEPS * per_label / n) + 1)
        chosen = chosen | ((F.col(label) == F.lit(value)) & (drawn < share))
    return rows.where(chosen).limit(int(_SLACK * per_label * len(counts)) + 100)
