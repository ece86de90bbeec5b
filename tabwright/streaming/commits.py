"""Exactly-once micro-batch output, with a commit cost that does not grow with the number of earlier batches."""

import json
from bisect import bisect_left
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tabwright import filesystem
from tabwright.sources.outputs import make_version_dir_name


@dataclass(frozen=True)
class CommitLog:
    """Records each committed batch in a small JSON file named by batch ID, which avoids directory listings."""

    spark: SparkSession
    path: str

    def commit(
        self, batch_df: DataFrame, batch_id: int, write_batch: Callable[[str], dict]
    ) -> None:
        """Call ``write_batch`` with a new directory name and record its result, unless already committed."""
        if self.entry(batch_id) is not None:
            # The stream stopped right after this commit. Spark only saves state if the replayed batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        entry = write_batch(make_version_dir_name(batch_id))
        filesystem.write_text(
            self.spark, self._file(batch_id), json.dumps(entry), overwrite=True
        )

    def entry(self, batch_id: int) -> dict | None:
        """Return the batch's commit metadata, or None if the commit file is missing or partially written."""
        if not filesystem.is_file(self.spark, self._file(batch_id)):
            return None
        try:
            return json.loads(filesystem.read_text(self.spark, self._file(batch_id)))
        except json.JSONDecodeError:
            return None

    def n_committed(self) -> int:
        """Count committed batches by exponential search, which relies on batch IDs being contiguous from 0."""
        upper_bound = 1
        while self.entry(upper_bound) is not None:
            upper_bound *= 2
        return bisect_left(
            range(upper_bound), True, key=lambda batch_id: self.entry(batch_id) is None
        )

    def _file(self, batch_id: int) -> str:
        return f"{self.path}/commits/{batch_id}.json"
