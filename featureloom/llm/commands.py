"""The corpus operators as commands that read Parquet tables and write one to a new folder.

A finished command prints one line of JSON. The exit status is 0 for success, 1 for a job that was
refused, and 2 for a missing or unknown command or option.
"""

import argparse
import inspect
import json
import sys
from collections.abc import Sequence
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession

from featureloom.errors import FeatureloomError, MissingTableError, SettingsError
from featureloom.llm.bottom_k import SimilarityConfig
from featureloom.llm.chat import expand_examples
from featureloom.llm.decontamination import drop_contaminated, find_contamination
from featureloom.llm.documents import filter_kept_documents
from featureloom.llm.exact_dedup import DigestIndex
from featureloom.llm.html_extraction import extract_main_text, infer_wrappers
from featureloom.llm.licenses import scan_licenses
from featureloom.llm.near_dedup import find_near_duplicates
from featureloom.llm.pieces import decode_documents, encode_documents
from featureloom.llm.pii import fit_span_model, redact_pii
from featureloom.llm.toxicity import filter_toxic_documents, fit_toxicity
from featureloom.llm.url_filter import classify_captures
from featureloom.session import build_session
from featureloom.sources.files import exists
from featureloom.sources.parquet import write_and_read_back


def _classify_urls(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Judge captures (page_id, url, fetched_at) by lists (pattern, action, category, listed_at)."""
    return classify_captures(captures, entries)


def _extract_text(pages: DataFrame) -> DataFrame:
    """Turn pages (page_id, url, html) into documents (doc_id, url, text, n_chars)."""
    return extract_main_text(pages, infer_wrappers(pages)).withColumnRenamed(
        "page_id", "doc_id"
    )


def _drop_toxic(
    docs: DataFrame, examples: DataFrame, threshold: float = 0.5
) -> DataFrame:
    """Drop the documents that a model of labelled examples (doc_id, text, toxic) finds toxic."""
    return filter_toxic_documents(
        docs, fit_toxicity(examples, labels=examples), threshold
    )


def _drop_exact_duplicates(docs: DataFrame, index: str, buckets: int = 0) -> DataFrame:
    """Drop exact copies within the batch and of earlier batches, which the index folder recalls."""
    with closing(DigestIndex(docs.sparkSession, index, buckets)) as digest_index:
        return filter_kept_documents(docs, digest_index.deduplicate(docs))


def _drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one document of each group of near copies."""
    return filter_kept_documents(
        docs, find_near_duplicates(docs, SimilarityConfig(shingle_words, threshold))
    )


def _decontaminate(
    docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.2
) -> DataFrame:
    """Drop the documents that hold an item of the benchmark (item_id, text)."""
    return drop_contaminated(docs, find_contamination(docs, benchmark, error_rate))


def _redact(docs: DataFrame) -> DataFrame:
    """Replace the personal data in documents by its kind."""
    return redact_pii(docs, fit_span_model(docs))


def _scan_licenses(docs: DataFrame) -> DataFrame:
    """List the licence names and notices of each document."""
    return scan_licenses(docs)


def _format_chats(turns: DataFrame) -> DataFrame:
    """Make one training example per reply from turns (conv_id, turn, role, text)."""
    return expand_examples(turns)


def _encode(docs: DataFrame, model: str) -> DataFrame:
    """Turn documents into the ids of a SentencePiece model file."""
    return encode_documents(docs, model)


def _decode(encoded: DataFrame, model: str) -> DataFrame:
    """Turn the result of `encode` back into documents."""
    return decode_documents(encoded, model)


# Each handler's parameters become its CLI options, and its docstring becomes its help text.
# DataFrame parameters are passed as table paths.
COMMANDS = {
    "judge-urls": _classify_urls,
    "extract-text": _extract_text,
    "drop-toxic": _drop_toxic,
    "drop-copies": _drop_exact_duplicates,
    "drop-near-copies": _drop_near_duplicates,
    "drop-leaks": _decontaminate,
    "redact": _redact,
    "scan-licenses": _scan_licenses,
    "format-chats": _format_chats,
    "encode": _encode,
    "decode": _decode,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = vars(_build_parser().parse_args(argv))
    spark = SparkSession.getActiveSession() or build_session("featureloom")
    try:
        row_count = _run(spark, **options).count()
    except FeatureloomError as error:
        print(f"featureloom: {error}", file=sys.stderr)
        return 1
    print(
        json.dumps(
            {"job": options["command"], "rows": row_count, "path": options["output"]}
        )
    )
    return 0


def _run(
    spark: SparkSession, command: str, output: str, **options: object
) -> DataFrame:
    if exists(spark, output):
        raise SettingsError(f"{output} exists already")
    for name, parameter in inspect.signature(COMMANDS[command]).parameters.items():
        if parameter.annotation is DataFrame:
            if not exists(spark, options[name]):
                raise MissingTableError(f"there is no table at {options[name]}")
            options[name] = spark.read.parquet(options[name])
    return write_and_read_back(COMMANDS[command](**options), output, "errorifexists")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog=__package__, description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for command, handler in COMMANDS.items():
        subparser = subparsers.add_parser(
            command, help=handler.__doc__, description=handler.__doc__
        )
        for name, parameter in inspect.signature(handler).parameters.items():
            flag = f"--{name.replace('_', '-')}"
            arg_type = parameter.annotation
            if parameter.default is parameter.empty:
                subparser.add_argument(flag, required=True, metavar="PATH")
            else:
                help_text = f"default: {parameter.default or 'automatic'}"
                subparser.add_argument(
                    flag, type=arg_type, default=parameter.default, help=help_text
                )
        subparser.add_argument(
            "--output", required=True, metavar="PATH", help="a new folder"
        )
    return parser
