"""Explicit table schemas for all reads and writes. Schemas are never inferred from files."""

from collections import Counter
from collections.abc import Collection, Iterable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from featureloom.errors import SettingsError


def require_known(names: Iterable[str], known: Collection[str], label: str) -> None:
    """Raise `SettingsError` if any of `names` is not in `known`."""
    unknown = [name for name in names if name not in known]
    if unknown:
        raise SettingsError(
            f"unknown {label}: {unknown}; expected any of {list(known)}"
        )


def require_distinct(names: Iterable[str], label: str) -> None:
    """Raise `SettingsError` on duplicate names, ignoring case as Spark does for column names."""
    duplicates = [
        name for name, count in Counter(map(str.lower, names)).items() if count > 1
    ]
    if duplicates:
        raise SettingsError(f"repeated {label}: {duplicates}")


def require_plain_name(name: str) -> None:
    """Raise `SettingsError` unless `name` is safe to use as a column or directory name.

    Leading underscores are reserved for the library's internal columns.
    """
    if not name.isidentifier() or name.startswith("_"):
        raise SettingsError(
            f"{name!r} must be a letter followed by letters, digits or underscores"
        )


@dataclass(frozen=True)
class Field:
    """A column definition: name, Spark SQL type and nullability."""

    name: str
    type: str
    required: bool = False
    description: str = ""

    def __post_init__(self) -> None:
        require_plain_name(self.name)

    @property
    def optional(self) -> "Field":
        """A nullable copy of this field."""
        return replace(self, required=False)


@dataclass(frozen=True)
class Table:
    """A named table schema."""

    name: str
    fields: tuple[Field, ...]

    def __post_init__(self) -> None:
        require_plain_name(self.name)
        require_distinct(self.columns, f"columns of {self.name}")

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def required(self) -> list[str]:
        return [field.name for field in self.fields if field.required]

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{field.name}` {field.type}" for field in self.fields)

    def pick(self, names: Collection[str]) -> tuple[Field, ...]:
        """Return the named fields in the requested order."""
        require_known(names, self.columns, f"columns of {self.name}")
        fields_by_name = {field.name: field for field in self.fields}
        return tuple(fields_by_name[name] for name in names)

    def extended(self, *fields: Field) -> "Table":
        """Return a copy of this schema with `fields` appended."""
        return replace(self, fields=(*self.fields, *fields))

    def conform(self, df: DataFrame) -> DataFrame:
        """Select only the schema's columns from `df`, in order and cast to their declared types."""
        require_known(self.columns, df.columns, f"columns in the rows for {self.name}")
        return df.selectExpr(
            *(
                f"CAST(`{field.name}` AS {field.type}) AS `{field.name}`"
                for field in self.fields
            )
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with this schema that the optimizer treats as an empty relation."""
        null_exprs = (
            f"CAST(NULL AS {field.type}) AS `{field.name}`" for field in self.fields
        )
        return spark.range(0).selectExpr(*null_exprs).filter("false")
