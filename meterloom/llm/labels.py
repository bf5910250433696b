"""Join quality labels to documents and collect size-limited samples for model training."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64


def with_label(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Inner-join ``labels`` on ``doc_id``, adding a ``quality`` of 0 or 1 as column ``label``.

    Other quality values are ignored. Conflicting labels for a document resolve to 0.
    """
    valid_labels = labels.filter(col("quality").isin(0, 1))
    return df.join(
        valid_labels.groupBy("doc_id").agg(F.min("quality").alias("label")), "doc_id"
    )


def collect_training_sample(
    labelled_df: DataFrame, columns: Sequence[str], max_rows: int
) -> np.ndarray:
    """Collect up to ``max_rows`` rows as a matrix. The sample does not depend on partitioning."""
    sample_df = labelled_df.orderBy(xxhash64("doc_id"), *columns).limit(max_rows)
    table = sample_df.select(*(col(name).cast("double") for name in columns)).toArrow()
    return np.column_stack([column.to_numpy() for column in table.columns])
