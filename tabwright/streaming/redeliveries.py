"""Deduplicate streaming records, regardless of how late or how often they are redelivered."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_by_id(df: DataFrame, id_column: str) -> DataFrame:
    """Keep the first record for each ID. Only the IDs are held in the state store."""
    return drop_local_duplicates(df, id_column).dropDuplicates([id_column])


def drop_local_duplicates(df: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate by ID within each Arrow batch (a few thousand rows), without state or a shuffle.

    Streaming ``dropDuplicates`` does no partial aggregation before its shuffle. Without this step, all duplicates
    from a producer stuck in a retry loop would be shuffled to a single task.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(
                batch[id_column].to_numpy(zero_copy_only=False), return_index=True
            )
            yield batch.take(first_indices)

    return df.mapInArrow(deduplicate_batches, df.schema)
