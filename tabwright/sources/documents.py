"""Read and write small JSON documents and JSON Lines datasets."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright import filesystem
from tabwright.errors import MissingArtifactError
from tabwright.operators.spec import FeatureSpec
from tabwright.runtime import create_small_df


def write_document(spark: SparkSession, path: str, document: dict | list) -> None:
    """Create an indented UTF-8 JSON file."""
    filesystem.write_text(
        spark, path, json.dumps(document, indent=2, ensure_ascii=False) + "\n"
    )


def read_document(spark: SparkSession, path: str, artifact_name: str) -> dict | list:
    """Parse the JSON file at ``path``. If it is missing, the error message includes ``artifact_name``."""
    return json.loads(
        filesystem.read_text(spark, require_existing_path(spark, path, artifact_name))
    )


def require_existing_path(spark: SparkSession, path: str, artifact_name: str) -> str:
    """Return ``path`` if it exists; otherwise raise ``MissingArtifactError`` naming the expected artifact."""
    if not filesystem.exists(spark, path):
        raise MissingArtifactError(
            f"No {artifact_name} is saved at {path}. Run the training job first."
        )
    return path


def save_feature_list(spark: SparkSession, model_dir: str, spec: FeatureSpec) -> None:
    """Save the feature order and roles used in training so that scoring can apply them to new rows."""
    write_document(spark, f"{model_dir}/features.json", spec.to_document())


def load_feature_list(spark: SparkSession, model_dir: str) -> FeatureSpec:
    """Load the spec written by ``save_feature_list``, raising if it is missing."""
    return FeatureSpec.from_document(
        read_document(spark, f"{model_dir}/features.json", "feature list")
    )


def read_feature_list(spark: SparkSession, model_dir: str) -> DataFrame:
    """Read the saved feature list as rows of ``position``, ``name`` and ``role``, raising if it is missing."""
    path = require_existing_path(spark, f"{model_dir}/features.json", "feature list")
    spec_df = spark.read.json(
        path,
        "features array<struct<name: string, role: string>>",
        multiLine=True,
        mode="FAILFAST",
    )
    return spec_df.select(F.posexplode("features").alias("position", "feature")).select(
        "position", "feature.*"
    )


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write ``df`` as UTF-8 JSON Lines, including null fields."""
    df.write.json(path, ignoreNullFields=False)


def read_json_lines(spark: SparkSession, paths: list[str], schema: str) -> DataFrame:
    """Read JSON Lines from ``paths``, skipping missing paths and failing on malformed records."""
    existing_paths = [path for path in paths if filesystem.exists(spark, path)]
    return (
        spark.read.json(existing_paths, schema, mode="FAILFAST")
        if existing_paths
        else create_small_df(spark, [], schema)
    )
