"""Distance-weighted k-nearest neighbours (k-NN) classifier."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.operators.neighbours import NeighbourIndex
from tabwright.operators.pivots import Pivots
from tabwright.operators.points import PointSet
from tabwright.runtime import SEED
from tabwright.sources.documents import read_document, write_document


@dataclass(frozen=True)
class NearestNeighbours:
    """k-NN learner with inverse-distance weights. If any neighbours are at distance 0, only they vote, equally."""

    name: ClassVar[str] = "knn"

    k: int = 15
    seed: int = SEED

    def fit(self, points: PointSet, class_sizes: Sequence[int]) -> NeighbourVote:
        return NeighbourVote(
            NeighbourIndex.build(points, self.k, ["class_no"], self.seed),
            len(class_sizes),
        )


@dataclass(frozen=True)
class NeighbourVote:
    """Fitted k-NN model backed by the indexed training table, which stays distributed and is saved as Parquet."""

    index: NeighbourIndex
    n_classes: int

    def probabilities(self, rows: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return class probabilities, plus ``nearest`` (minimum distance) and ``n_voters`` (voting neighbours)."""
        has_exact_match = "min(distance) = 0"

        def build_weight_sql(predicate: str) -> str:
            inverse_distance_sum = f"sum(if({predicate}, try_divide(1D, distance), 0D))"
            return f"if({has_exact_match}, count_if({predicate} AND distance = 0), {inverse_distance_sum})"

        prob_exprs = [
            f"{build_weight_sql(f'neighbour.class_no = {i}')} / {build_weight_sql('true')}"
            for i in range(self.n_classes)
        ]
        return (
            self.index.search(rows, keep_cols)
            .groupBy(*keep_cols)
            .agg(
                F.expr(f"array({', '.join(prob_exprs)})").alias("probabilities"),
                F.min("distance").alias("nearest"),
                F.expr(
                    f"int(if({has_exact_match}, count_if(distance = 0), count(*)))"
                ).alias("n_voters"),
            )
        )

    def save(self, spark: SparkSession, path: str) -> None:
        self.index.rows.write.parquet(f"{path}/rows")
        cell_metadata = {
            "pivots": self.index.pivots.to_document(),
            "cell_sizes": self.index.cell_sizes,
        }
        write_document(
            spark,
            f"{path}/index.json",
            {"k": self.index.k, "n_classes": self.n_classes, **cell_metadata},
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> NeighbourVote:
        metadata = read_document(spark, f"{path}/index.json", "neighbour index")
        index_df = spark.read.parquet(f"{path}/rows")
        pivots = Pivots.from_document(metadata["pivots"])
        return cls(
            NeighbourIndex(index_df, metadata["k"], pivots, metadata["cell_sizes"]),
            metadata["n_classes"],
        )
