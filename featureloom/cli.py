"""Command-line interface with one subcommand per job, for interactive and scheduled runs.

Each completed job prints one line of JSON. The exit status is 0 on success, 1 if the job fails
validation, and 2 for a missing or unknown command or option.
"""

import argparse
import json
import logging
import sys
from collections.abc import Sequence
from datetime import date, datetime

from featureloom.commands import COMMANDS, CommandContext
from featureloom.errors import FeatureloomError
from featureloom.jobs.export import SOURCES
from featureloom.jobs.store import JobResult
from featureloom.queries.catalog import all_queries

_OPTIONS = {
    "root": {"help": "root folder of the feature store"},
    "spec": {
        "help": "TOML declaration of the features (default: the listing features)"
    },
    "now": {
        "type": datetime.fromisoformat,
        "help": "run instant with a zone (default: the clock)",
    },
    "view": {"help": "name of a feature view of the spec"},
    "input": {"help": "folder of source tables, each a file or folder <table>.parquet"},
    "tables": {
        "nargs": "+",
        "help": "names of the tables (default: the master and the logs)",
    },
    "day": {"type": date.fromisoformat, "help": "a business day"},
    "first": {"type": date.fromisoformat, "help": "first day"},
    "last": {"type": date.fromisoformat, "help": "last day, included"},
    "destination": {"help": "folder or bucket that consumers read"},
    "prefix": {"help": "folder within the destination (default: exports)"},
    "source": {
        "type": str.lower,
        "choices": SOURCES,
        "help": "what to export (default: offline)",
    },
    "keys": {
        "help": "comma-separated keys (default for an online export: all of the day)"
    },
    "every": {
        "help": "trigger interval such as '1 hour' (default: catch up once and stop)"
    },
    "batch-files": {
        "type": int,
        "help": "most files per stream and batch (default: 1000)",
    },
    "max-lateness": {
        "help": "ignore events later than this interval (default: ignore none)"
    },
    "name": {
        "choices": sorted(all_queries()),
        "metavar": "QUERY",
        "help": "one of: %(choices)s",
    },
    "output": {
        "help": "new folder for the result as Parquet (default: show its first rows)"
    },
    "minutes": {"type": float, "help": "minutes between syncs (default: 60)"},
    "count": {"type": int, "help": "how many runs to list (default: 5)"},
    "feature": {"help": "name of the new feature"},
    "description": {"help": "what the new feature means"},
    "distinct": {
        "metavar": "LOG.COLUMN",
        "help": "the column whose distinct values are counted",
    },
    "days": {
        "type": int,
        "help": "how far the new feature looks back (default: as the spec does)",
    },
    "views": {
        "type": int,
        "help": "distinct views that make a crawler's burst (default: 15)",
    },
    "seconds": {"type": int, "help": "span within which they lie (default: 60)"},
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = vars(_build_parser().parse_args(argv))
    command = COMMANDS[options.pop("command")]
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        results = command.run(CommandContext(**options))
    except FeatureloomError as error:
        print(f"featureloom: {error}", file=sys.stderr)
        return 1
    for result in [results] if isinstance(results, JobResult) else results:
        print(json.dumps(result.summary(), default=str, ensure_ascii=False), flush=True)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="featureloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, command in COMMANDS.items():
        help_text = command.run.__doc__
        subparser = subparsers.add_parser(
            name,
            help=help_text,
            description=help_text,
            argument_default=argparse.SUPPRESS,
        )
        for option in (*command.required, *command.optional):
            is_required = option in command.required
            subparser.add_argument(
                f"--{option}", required=is_required, **_OPTIONS[option]
            )
    return parser
