"""Versioned output directories with atomic publishing.

Each run writes a new version directory under the output path and adds a completion marker once all files are written.
It then writes the directory name to ``_LATEST``, a stable pointer file for external tools. Readers never see partial
or mixed output, an interrupted run leaves the previous version current, and nothing is renamed or deleted.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from tabwright import filesystem
from tabwright.errors import MissingArtifactError

COMPLETION_MARKER = "_COMPLETE"
LATEST_POINTER = "_LATEST"
COMPLETE_VERSION_PATTERN = re.compile(
    rf"(?P<folder>.*/v(?P<number>\d+)-[0-9a-f]+)/{COMPLETION_MARKER}"
)


@contextmanager
def publish(spark: SparkSession, output: str) -> Iterator[str]:
    """Yield a new version path to write to, and commit it as the latest version if the block succeeds."""
    dir_name = make_version_dir_name(
        max(_list_complete_versions(spark, output), default=0) + 1
    )
    yield f"{output}/{dir_name}"
    filesystem.write_text(spark, f"{output}/{dir_name}/{COMPLETION_MARKER}", "")
    filesystem.write_text(spark, f"{output}/{LATEST_POINTER}", dir_name, overwrite=True)


def get_latest_version_path(
    spark: SparkSession, output: str, artifact_name: str = "output"
) -> str:
    """Return the path of the latest complete version, raising if there is none."""
    complete_versions = _list_complete_versions(spark, output)
    if not complete_versions:
        raise MissingArtifactError(
            f"No {artifact_name} is saved at {output}. Run the job that writes it first."
        )
    return complete_versions[max(complete_versions)]


def make_version_dir_name(version: int) -> str:
    """Return a unique directory name for one attempt at writing ``version``."""
    return f"v{version:06d}-{uuid.uuid4().hex[:8]}"


def _list_complete_versions(spark: SparkSession, output: str) -> dict[int, str]:
    matches = map(
        COMPLETE_VERSION_PATTERN.fullmatch,
        filesystem.glob(spark, f"{output}/v*/{COMPLETION_MARKER}"),
    )
    return dict(
        sorted((int(match["number"]), match["folder"]) for match in matches if match)
    )
