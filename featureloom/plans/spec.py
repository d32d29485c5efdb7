"""Feature definitions shared by batch, streaming and serving jobs.

Keeping separate copies of a feature definition causes training-serving skew. A `FeatureSpec` is
the single source of truth for which events to count per entity, which ratios and scores to derive,
and which features each view serves.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import date, timedelta
from zoneinfo import ZoneInfo, ZoneInfoNotFoundError

from featureloom.errors import SettingsError
from featureloom.plans.schema import Field, Table, require_distinct, require_known

EVENT_DATE = "event_date"
FEATURE_TIME = "feature_timestamp"
LOG_DATE = "log_date"


@dataclass(frozen=True)
class Count:
    """A per-entity count of log rows matching the SQL predicate `where`.

    The count is null rather than 0 for an entity with no rows in the log, to distinguish "never
    observed" from "observed but never converted". When a table holds several event types, the SQL
    predicate `among` selects the rows treated as the log for this count. The count is persisted
    in the feature history only if `stored` is true.
    """

    name: str
    where: str = "true"
    among: str = "true"
    stored: bool = False
    description: str = ""


@dataclass(frozen=True)
class EventLog:
    """An event table. `keys` lists its entity key columns in the same order as the spec's keys."""

    table: Table
    keys: tuple[str, ...]
    counts: tuple[Count, ...]
    time_column: str = "timestamp"

    def __post_init__(self) -> None:
        time_field, *_ = self.table.pick([self.time_column, *self.keys])
        if time_field.type != "timestamp" or not time_field.required:
            raise SettingsError(
                f"{self.name}.{self.time_column} must be a required timestamp"
            )

    @property
    def name(self) -> str:
        return self.table.name


@dataclass(frozen=True)
class Ratio:
    """A ratio of two counts or attributes; null if either is null or the denominator is 0."""

    name: str
    numerator: str
    denominator: str
    description: str = ""


@dataclass(frozen=True)
class Score:
    """A weighted sum of ratios, counts or attributes, treating nulls as 0."""

    name: str
    weights: Mapping[str, float]
    description: str = ""


@dataclass(frozen=True)
class DistinctCount:
    """A count of distinct, non-empty `column` values in the `days` before the feature timestamp."""

    name: str
    log: str
    column: str
    days: int
    description: str = ""

    @property
    def field(self) -> Field:
        return Field(self.name, "bigint", description=self.description)


@dataclass(frozen=True)
class FeatureView:
    """A registered group of features and their descriptions, for online serving and export."""

    table: Table
    keys: tuple[str, ...]

    @property
    def name(self) -> str:
        return self.table.name

    @property
    def features(self) -> list[str]:
        return [name for name in self.table.columns if name not in self.keys]

    @property
    def feature_fields(self) -> tuple[Field, ...]:
        return self.table.pick(self.features)

    @property
    def record_order(self) -> list[str]:
        """The sort columns for exported records: keys first, then features as tie-breakers."""
        return [*self.keys, *self.features]

    @property
    def only_key(self) -> Field:
        """The single key field, for text formats that do not support composite keys."""
        if len(self.keys) != 1:
            raise SettingsError(
                f"{self.name} has the keys {self.keys}; this needs a single one"
            )
        return self.table.pick(self.keys)[0]


@dataclass(frozen=True)
class FeatureSpec:
    """The daily feature definitions for one entity type.

    `attributes` are master columns copied unchanged into the history. `views` maps each view name
    to its features. `zone` is the time zone that determines a run's business date. `added` lists
    features rolled out later; they are computed whenever a daily partition is written.
    """

    name: str
    master: Table
    keys: tuple[str, ...]
    logs: tuple[EventLog, ...]
    lookback_days: int
    attributes: tuple[str, ...] = ()
    ratios: tuple[Ratio, ...] = ()
    scores: tuple[Score, ...] = ()
    views: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    zone: str = "UTC"
    added: tuple[DistinctCount, ...] = ()

    def __post_init__(self) -> None:
        self._check_window()
        self._check_logs()
        self._check_features()

    @property
    def counts(self) -> list[Count]:
        return [count for log in self.logs for count in log.counts]

    @property
    def count_names(self) -> list[str]:
        return [count.name for count in self.counts]

    @property
    def derived_names(self) -> list[str]:
        """The derived feature names: ratios first, then scores."""
        return [feature.name for feature in (*self.ratios, *self.scores)]

    @property
    def key_fields(self) -> tuple[Field, ...]:
        return tuple(replace(key, required=True) for key in self.master.pick(self.keys))

    @property
    def log_tables(self) -> list[Table]:
        return [log.table for log in self.logs]

    @property
    def raw_tables(self) -> list[Table]:
        return [self.master, *self.log_tables]

    @property
    def history(self) -> Table:
        """The feature history schema. The intended grain is one row per day and entity."""
        return self.built.extended(*(feature.field for feature in self.added))

    @property
    def built(self) -> Table:
        """The history schema produced by a build or load, excluding `added` features."""
        return Table(
            f"{self.name}_daily",
            (
                Field(EVENT_DATE, "date", required=True),
                Field(FEATURE_TIME, "timestamp"),
                *self.key_fields,
                *self._feature_fields(),
            ),
        )

    @property
    def delivery(self) -> Table:
        """The schema of upstream precomputed features, before validation and date assignment."""
        return Table(
            "precomputed_features", (*self._optional_keys(), *self._feature_fields())
        )

    def counts_table(self, name: str, date_column: str) -> Table:
        """Return the schema of a table holding all counts per day and entity."""
        count_fields = (Field(count_name, "bigint") for count_name in self.count_names)
        return Table(
            name, (Field(date_column, "date"), *self._optional_keys(), *count_fields)
        )

    def log(self, name: str) -> EventLog:
        """Return the event log with the given table name."""
        logs_by_name = {log.name: log for log in self.logs}
        require_known([name], logs_by_name, f"logs of {self.name}")
        return logs_by_name[name]

    def view(self, name: str | None = None) -> FeatureView:
        """Return the named feature view, defaulting to the first one declared."""
        name = name or next(iter(self.views), "")
        require_known([name], self.views, f"views of {self.name}")
        fields = self.history.pick([*self.keys, *self.views[name]])
        return FeatureView(Table(name, fields), self.keys)

    def with_feature(self, feature: DistinctCount) -> "FeatureSpec":
        """Return a spec with `feature` added to the history and all views, if not yet present."""
        if feature in self.added:
            return self
        views = {
            name: (*features, feature.name) for name, features in self.views.items()
        }
        return replace(self, added=(*self.added, feature), views=views)

    def window_start(self, day: date) -> date:
        """Return the first UTC date in the lookback window for `day`."""
        return day - timedelta(days=self.lookback_days)

    def _optional_keys(self) -> list[Field]:
        return [key.optional for key in self.key_fields]

    def _feature_fields(self) -> list[Field]:
        stored = [count for count in self.counts if count.stored]
        derived = [*self.ratios, *self.scores]
        return [
            *self.master.pick(self.attributes),
            *(
                Field(count.name, "bigint", description=count.description)
                for count in stored
            ),
            *(
                Field(feature.name, "double", description=feature.description)
                for feature in derived
            ),
        ]

    def _check_window(self) -> None:
        if not isinstance(self.lookback_days, int) or self.lookback_days < 1:
            raise SettingsError(
                f"lookback_days must be a positive integer: {self.lookback_days!r}"
            )
        try:
            ZoneInfo(self.zone)
        except (ZoneInfoNotFoundError, ValueError) as error:
            raise SettingsError(f"unknown time zone: {self.zone!r}") from error

    def _check_logs(self) -> None:
        if not self.keys or not self.counts:
            raise SettingsError(f"{self.name} needs at least one key and one count")
        require_distinct([self.master.name, *(log.name for log in self.logs)], "tables")
        key_types = [key.type for key in self.key_fields]
        for log in self.logs:
            if [key.type for key in log.table.pick(log.keys)] != key_types:
                raise SettingsError(
                    f"the keys of {log.name} must have the types {key_types}"
                )

    def _check_features(self) -> None:
        inputs = [*self.attributes, *self.count_names]
        reserved = [EVENT_DATE, FEATURE_TIME, LOG_DATE, *self.keys]
        reserved += [feature.name for feature in self.added]
        require_distinct(
            [*reserved, *inputs, *self.derived_names], f"columns of {self.name}"
        )
        for ratio in self.ratios:
            require_known(
                [ratio.numerator, ratio.denominator], inputs, f"terms of {ratio.name}"
            )
        score_inputs = [*inputs, *(ratio.name for ratio in self.ratios)]
        for score in self.scores:
            if not score.weights:
                raise SettingsError(f"the score {score.name} has no weights")
            require_known(score.weights, score_inputs, f"terms of {score.name}")
        for feature in self.added:
            self.log(feature.log).table.pick([feature.column])
            if feature.days < 1:
                raise SettingsError(f"{feature.name} must look back at least one day")
        stored_names = [
            feature.name for feature in (*self._feature_fields(), *self.added)
        ]
        for name, features in self.views.items():
            require_known(features, stored_names, f"features of the view {name}")
            if not self.view(name).features:
                raise SettingsError(f"the view {name} has no features")
