"""Validation and alignment of free-form JSON records against a model's training schema."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.functions.columns import with_column_once
from tabwright.functions.json_records import as_number, as_text, with_json_object
from tabwright.operators.spec import FeatureSpec, require_columns
from tabwright.operators.validation import ERROR


@dataclass(frozen=True)
class RecordFormat:
    """The expected schema of the JSON object in a ``payload`` column.

    ``renamed`` maps feature names to JSON keys where they differ. ``allowed`` restricts numeric features to
    the listed values. Keys must match exactly, and a key with a null value counts as present.
    """

    spec: FeatureSpec
    renamed: Mapping[str, str] = field(default_factory=dict)
    allow_extra: bool = True
    allowed: Mapping[str, Sequence[float]] = field(default_factory=dict)

    @property
    def keys(self) -> dict[str, str]:
        """Mapping of feature name to JSON key, in training order."""
        return {name: self.renamed.get(name, name) for name in self.spec.names}

    def key_violations(self, records: DataFrame, ids: Sequence[str]) -> DataFrame:
        """Return one row per missing key, disallowed extra key or malformed payload."""

        def to_violations(names: Column, rule: str) -> Column:
            return F.transform(
                names,
                lambda name: F.struct(
                    name.alias("column_name"), F.lit(rule).alias("rule")
                ),
            )

        key_errors = F.concat(
            to_violations(self._missing(), "missing_column"),
            to_violations(self._extra(), "extra_column"),
        )
        violations = F.coalesce(
            key_errors, to_violations(F.lit(["payload"]), "unreadable")
        )
        return self._parsed(records).select(
            *ids, F.inline(violations), F.lit(ERROR).alias("severity")
        )

    def align(self, records: DataFrame) -> DataFrame:
        """Keep records with valid keys and add a typed column per feature. Values of the wrong type become null."""
        valid_records = self._parsed(records).filter(self._has_right_keys())
        return self._with_values(valid_records).drop("_record", "payload")

    def gate(self, records: DataFrame) -> DataFrame:
        """Add typed feature columns and validation results to every record.

        ``error_rule`` is the first rule that fails, in order: 'unreadable', 'columns', the name of a feature
        with a disallowed value, and 'missing' for a numeric feature that is null or non-numeric.
        ``missing_keys`` and ``extra_keys`` list the offending keys for 'columns', and ``empty_keys`` for 'missing'.
        """
        empty_keys = [
            F.when(F.isnull(name), self.keys[name]) for name in self.spec.numbers
        ]
        rule = F.when(F.isnull("_record"), "unreadable").when(
            ~self._has_right_keys(), "columns"
        )
        for name, values in self.allowed.items():
            rule = rule.when(F.isnull(name) | ~F.col(name).isin(*values), name)
        rule = rule.when(F.coalesce(*empty_keys, F.lit(None)).isNotNull(), "missing")

        def format_error_keys(error_rule: str, *keys: Column) -> Column:
            return F.when(F.col("error_rule") == error_rule, F.concat_ws(",", *keys))

        validation_cols = {
            "accepted": F.isnull("error_rule"),
            "missing_keys": format_error_keys("columns", F.sort_array(self._missing())),
            "extra_keys": format_error_keys("columns", F.sort_array(self._extra())),
            "empty_keys": format_error_keys("missing", *empty_keys),
        }
        parsed = self._with_values(self._parsed(records))
        return (
            parsed.withColumn("error_rule", rule)
            .withColumns(validation_cols)
            .drop("_record")
        )

    def _parsed(self, records: DataFrame) -> DataFrame:
        require_columns(records, ["payload"])
        return with_json_object(records, "_record", F.col("payload"))

    def _with_values(self, parsed: DataFrame) -> DataFrame:
        typed_cols = [
            (as_text if name in self.spec.categories else as_number)(
                F.col("_record")[key]
            ).alias(name)
            for name, key in self.keys.items()
        ]
        return with_column_once(parsed, "_typed", F.struct(*typed_cols)).select(
            *parsed.columns, "_typed.*"
        )

    def _expected(self) -> Column:
        return F.lit(list(self.keys.values()))

    def _missing(self) -> Column:
        return F.array_except(self._expected(), F.map_keys("_record"))

    def _extra(self) -> Column:
        if self.allow_extra:
            return F.array().cast("array<string>")
        return F.array_except(F.map_keys("_record"), self._expected())

    def _has_right_keys(self) -> Column:
        return F.array_size(self._missing()) + F.array_size(self._extra()) == 0
