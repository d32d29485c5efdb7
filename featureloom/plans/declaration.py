"""Load a `FeatureSpec` from a TOML file, so features can be defined without writing Python.

See `listing_engagement.toml` in this directory for a complete example.
"""

import tomllib
from collections.abc import Mapping
from pathlib import Path
from typing import Any

from featureloom.errors import SettingsError
from featureloom.plans.schema import Field, Table
from featureloom.plans.spec import Count, EventLog, FeatureSpec, Ratio, Score

EXAMPLE_DECLARATION = Path(__file__).with_name("listing_engagement.toml")


def load_spec(path: str | Path) -> FeatureSpec:
    """Load a `FeatureSpec` from the TOML file at `path`."""
    try:
        return parse_spec(tomllib.loads(Path(path).read_text(encoding="utf-8")))
    except (OSError, tomllib.TOMLDecodeError) as error:
        raise SettingsError(f"cannot read the declaration {path}: {error}") from error


def parse_spec(config: Mapping[str, Any]) -> FeatureSpec:
    """Build a spec from plain dicts and lists. Raise `SettingsError` on missing or unknown keys."""
    try:
        keys = tuple(config["keys"])
        parsed_fields = {
            "master": _parse_table(**config["master"]),
            "keys": keys,
            "attributes": tuple(config.get("attributes", ())),
            "logs": tuple(
                _parse_log(**{"keys": keys, **log}) for log in config["logs"]
            ),
            "ratios": tuple(Ratio(**ratio) for ratio in config.get("ratios", ())),
            "scores": tuple(Score(**score) for score in config.get("scores", ())),
            "views": {
                name: tuple(features)
                for name, features in config.get("views", {}).items()
            },
        }
        return FeatureSpec(**{**config, **parsed_fields})
    except KeyError as error:
        raise SettingsError(f"the declaration lacks {error}") from error
    except (AttributeError, TypeError) as error:
        raise SettingsError(f"the declaration is malformed: {error}") from error


def _parse_table(name: str, columns: list[dict]) -> Table:
    return Table(name, tuple(Field(**column) for column in columns))


def _parse_log(
    name: str, columns: list[dict], keys: list[str], counts: list[dict], **kwargs
) -> EventLog:
    parsed_counts = tuple(Count(**count) for count in counts)
    return EventLog(_parse_table(name, columns), tuple(keys), parsed_counts, **kwargs)
