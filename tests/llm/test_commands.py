"""Tests for the CLI commands. Pages, addresses, chat turns and the toxic word are synthetic."""

import json
import os
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from featureloom.llm import commands
from featureloom.llm.pieces import DEFAULT_MODEL
from tests.llm.corpus import DOCUMENT_SCHEMA, random_words
from tests.support import make_arrow_table, at, collect_tuples


@pytest.fixture
def new_path(tmp_path):
    paths = (str(tmp_path / f"table-{i}") for i in count())
    return lambda: next(paths)


@pytest.fixture
def table(new_path):
    def write_table(schema, rows):
        pq.write_table(make_arrow_table(schema, rows), path := new_path())
        return path

    return write_table


@pytest.fixture
def run(spark, new_path):
    def run_command(command, **options):
        flags = [
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        ]
        assert (
            commands.main([command, *flags, "--output", output_path := new_path()]) == 0
        )
        return output_path

    return run_command


def stored(path, *columns):
    return sorted(collect_tuples(pq.read_table(path), *columns))


def test_each_command_reads_previous_command_output(run, table):
    article = " ".join(random_words(0, 60))
    benchmark_item = " ".join(random_words(1, 20))
    texts = [
        article,
        article + " again",
        f"so {benchmark_item}",
        "you blarg",
        "mail jo@site.test",
    ]
    pages = [
        (i, f"http://{i}.test", f"<nav>x</nav><p>{text}")
        for i, text in enumerate(texts)
    ]
    examples = [(i, "fine" if i % 4 else "blarg", int(i % 4 == 0)) for i in range(40)]
    model_path = Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    docs_path = run(
        "extract-text", pages=table("page_id bigint, url string, html string", pages)
    )
    docs_path = run(
        "drop-toxic",
        docs=docs_path,
        examples=table(f"{DOCUMENT_SCHEMA}, toxic int", examples),
    )
    docs_path = run("drop-near-copies", docs=docs_path, shingle_words=3)
    docs_path = run(
        "drop-leaks",
        docs=docs_path,
        benchmark=table("item_id bigint, text string", [(0, benchmark_item)]),
    )
    encoded_path = run("encode", docs=run("redact", docs=docs_path), model=model_path)
    decoded_path = run("decode", encoded=encoded_path, model=model_path)
    assert stored(decoded_path, "doc_id", "text") == [(0, article), (4, "mail [EMAIL]")]


def test_dedup_index_persists_across_runs(run, table, tmp_path, capsys):
    run(
        "drop-copies",
        docs=table(DOCUMENT_SCHEMA, [(5, "old")]),
        index=tmp_path / "index",
        buckets=2,
    )
    batch_path = table(DOCUMENT_SCHEMA, [(1, "old"), (2, "new"), (3, "new")])
    output_path = run("drop-copies", docs=batch_path, index=tmp_path / "index")
    assert stored(output_path) == [(2, "new")]
    summary = json.loads(capsys.readouterr().out.splitlines()[-1])
    assert summary == {"job": "drop-copies", "rows": 1, "path": output_path}


def test_license_chat_and_url_commands(run, table):
    scanned_path = run(
        "scan-licenses", docs=table(DOCUMENT_SCHEMA, [(1, "The MIT License")])
    )
    assert stored(scanned_path, "matches")[0][0][0]["label"] == "mit"
    turns_path = table(
        "conv_id bigint, turn int, role string, text string",
        [(1, 0, "assistant", "Hi")],
    )
    assert stored(run("format-chats", turns=turns_path), "loss_start", "loss_end") == [
        (22, 24)
    ]
    captures = [(1, "a.test", at("2024-01-01")), (2, "a.test", at("2024-03-01"))]
    blocklist = [("a.test", "block", "spam", at("2024-02-01"))]
    decisions_path = run(
        "judge-urls",
        captures=table("page_id bigint, url string, fetched_at timestamp", captures),
        entries=table(
            "pattern string, action string, category string, listed_at timestamp",
            blocklist,
        ),
    )
    assert stored(decisions_path, "page_id", "blocked") == [(1, False), (2, True)]


def test_rejects_missing_input_and_existing_output(spark, table, new_path):
    docs_path = table(DOCUMENT_SCHEMA, [(1, "kept")])
    assert commands.main(["redact", "--docs", new_path(), "--output", new_path()]) == 1
    assert commands.main(["redact", "--docs", docs_path, "--output", docs_path]) == 1
    assert stored(docs_path) == [(1, "kept")]


def test_readme_lists_every_command():
    readme = Path(commands.__file__).with_name("README.md").read_text(encoding="utf-8")
    assert [name for name in commands.COMMANDS if f"`{name}`" not in readme] == []
