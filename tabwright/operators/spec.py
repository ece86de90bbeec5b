"""Feature specifications: a model's input columns, their order and their roles."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.errors import InvalidInput
from tabwright.functions.columns import all_finite

CONTINUOUS = "continuous"
NUMERIC = "numeric"
BINARY = "binary"
CATEGORICAL = "categorical"
ROLES = (CONTINUOUS, NUMERIC, BINARY, CATEGORICAL)


@dataclass(frozen=True)
class FeatureSpec:
    """Feature roles in training order, and the target columns, which must not be used as features.

    Continuous and numeric features are standardised, binary ones pass through unscaled so that a rare
    flag does not dominate distances, and categorical ones are one-hot encoded.
    """

    roles: Mapping[str, str]
    targets: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if leaked_targets := [name for name in self.targets if name in self.roles]:
            raise InvalidInput(
                f"A target cannot be a feature: {', '.join(leaked_targets)}."
            )
        if unknown_roles := sorted(set(self.roles.values()) - set(ROLES)):
            raise InvalidInput(f"Unknown feature roles: {', '.join(unknown_roles)}.")

    @property
    def names(self) -> list[str]:
        return list(self.roles)

    @property
    def columns(self) -> list[str]:
        """Feature column names followed by target column names."""
        return [*self.roles, *self.targets]

    @property
    def scaled(self) -> list[str]:
        return self._with_role(CONTINUOUS, NUMERIC)

    @property
    def flags(self) -> list[str]:
        return self._with_role(BINARY)

    @property
    def categories(self) -> list[str]:
        return self._with_role(CATEGORICAL)

    @property
    def numbers(self) -> list[str]:
        return self._with_role(CONTINUOUS, NUMERIC, BINARY)

    def is_usable(self, label_col: str | None = None) -> Column:
        """Return a predicate that all numeric features are finite and ``label_col``, if given, is not null."""
        is_finite = all_finite(self.numbers)
        return is_finite & F.col(label_col).isNotNull() if label_col else is_finite

    def in_order_of(self, df: DataFrame) -> FeatureSpec:
        """Return a copy reordered to match the columns of ``df``, which must contain every feature."""
        require_columns(df, self.names)
        return FeatureSpec(
            {name: self.roles[name] for name in df.columns if name in self.roles},
            self.targets,
        )

    def to_document(self) -> dict:
        features = [
            {"position": i, "name": name, "role": role}
            for i, (name, role) in enumerate(self.roles.items())
        ]
        return {"features": features, "targets": list(self.targets)}

    @classmethod
    def from_document(cls, document: dict) -> FeatureSpec:
        features = sorted(document["features"], key=lambda feature: feature["position"])
        return cls(
            {feature["name"]: feature["role"] for feature in features},
            tuple(document["targets"]),
        )

    def _with_role(self, *roles: str) -> list[str]:
        return [name for name, role in self.roles.items() if role in roles]


def require_columns(
    df: DataFrame, required_cols: Iterable[str], *, allow_extra: bool = True
) -> None:
    """Raise an error listing any missing or disallowed extra columns. Unlike in Spark, matching is case-sensitive."""
    required_cols = list(required_cols)
    errors = []
    if missing := [name for name in required_cols if name not in df.columns]:
        errors.append(f"lacks the columns {', '.join(missing)}")
    if not allow_extra and (
        extra := [name for name in df.columns if name not in required_cols]
    ):
        errors.append(f"has the unexpected columns {', '.join(extra)}")
    if errors:
        raise InvalidInput(f"The input {' and '.join(errors)}.")


def build_training_views(
    df: DataFrame, id_cols: Sequence[str], spec: FeatureSpec
) -> DataFrame:
    """Unpivot the targets and drop null labels, returning only the IDs, ``target``, ``label`` and features."""
    require_columns(df, [*id_cols, *spec.columns])
    unpivoted_df = df.unpivot(
        [*id_cols, *spec.names], list(spec.targets), "target", "label"
    )
    return unpivoted_df.filter(F.col("label").isNotNull()).select(
        *id_cols, "target", "label", *spec.names
    )
