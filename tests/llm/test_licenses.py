import random

import pytest

from featureloom.errors import SettingsError
from featureloom.llm.license_templates import (
    LICENSE_NAMES,
    LICENSE_NOTICES,
    LicenseTemplate,
)
from featureloom.llm.licenses import scan_licenses
from tests.llm.corpus import make_documents_df, random_words
from tests.support import assert_same_rows, physical_plan, collect_tuples


def detect_labels(spark, texts, **options):
    results = sorted(
        collect_tuples(
            scan_licenses(make_documents_df(spark, enumerate(texts)), **options)
        )
    )
    return [{match["label"] for match in matches} for _, _, matches in results]


def test_finds_every_occurrence_of_license_names(spark):
    rng = random.Random(0)
    fragments = [
        "GNU general public",
        "license",
        "License",
        "mit",
        "apache",
        "cc",
        "by",
        "ccé",
        "x",
    ]
    texts = [
        " ".join(rng.choices(fragments, k=rng.randint(0, 40))).split()
        for _ in range(200)
    ]
    separators = ["-", "\n", " (", "_"]
    rows = [
        (doc_id, rng.choice(separators).join(text)) for doc_id, text in enumerate(texts)
    ]
    for doc_id, n_words, matches in collect_tuples(
        scan_licenses(make_documents_df(spark, rows))
    ):
        words = [word.lower() for word in texts[doc_id]]
        assert n_words == len(words)
        assert [
            (match["start"], match["label"]) for match in matches if match["is_name"]
        ] == [
            (start, name.label)
            for start in range(len(words))
            for name in LICENSE_NAMES
            if words[start:][: len(name.text.split())] == name.text.lower().split()
        ]


def test_non_ascii_letters_do_not_match_license_names(spark):
    texts = [
        "MİT LICENSE",
        "mıt license",
        "MIT LICENſE",
        "ÉMIT LICENSE",
        "É MIT LICENSE",
    ]
    assert detect_labels(spark, texts) == [set()] * 4 + [{"mit"}]


def test_every_notice_template_matches_its_own_text(spark):
    detected = detect_labels(
        spark, [f"# Copyright 2024. {notice.text}." for notice in LICENSE_NOTICES]
    )
    assert all(
        notice.label in labels for notice, labels in zip(LICENSE_NOTICES, detected)
    )


def test_reworded_notice_matches_only_with_key_phrases_in_place(spark):
    mit_notice = LICENSE_NOTICES[0].text
    texts = [
        mit_notice.replace("any person", "each and every person").replace(
            "associated ", ""
        ),
        mit_notice.replace("free of charge", "for a charge"),
        mit_notice.replace(",", " " + " ".join(random_words(0, 30))),
        "Licensed under the GNU General Public License, version 3.",
    ]
    assert detect_labels(spark, texts) == [{"mit"}, set(), set(), {"gpl", "gpl-3.0"}]


def test_matches_notice_with_suffix_offset_from_rarest_words(spark):
    # The reworded notices are synthetic test data.
    prefix = "GNU General Public License as published by the Free Software Foundation"
    texts = [f"{prefix}, Inc., Boston; either (at your option) version 2"]
    texts += [f"{prefix} {'x ' * offset} either version 2" for offset in range(8)]
    background_texts = ["GNU General Public License as by the free software"] * 40 + [
        "either version 2"
    ] * 5
    detected = detect_labels(spark, texts + background_texts)[: len(texts)]
    assert ["gpl-2.0" in labels for labels in detected] == [True] * 8 + [False]


def test_verbatim_notice_is_reported_once_at_start_offset(spark):
    ((_, _, matches),) = collect_tuples(
        scan_licenses(make_documents_df(spark, [(1, "x y All rights reserved z")]))
    )
    assert [(match["start"], match["score"]) for match in matches] == [(2, 1.0)]


def test_selects_rare_words_by_corpus_frequency(spark):
    options = {
        "templates": [LicenseTemplate("own", "alpha beta terms", ("terms",))],
        "rare_words": 1,
    }
    texts = ["alpha x terms", "x beta terms"]
    assert detect_labels(spark, texts + ["alpha terms"] * 5, **options)[:2] == [
        set(),
        {"own"},
    ]
    assert detect_labels(spark, texts + ["beta terms"] * 5, **options)[:2] == [
        {"own"},
        set(),
    ]


def test_scan_handles_null_empty_duplicate_and_long_documents(spark):
    long_doc = random_words(0, 200_000) + ["MIT license"] * 2000
    docs_df = make_documents_df(
        spark,
        [(1, None), (2, ""), (None, "CC BY"), (3, "by"), (3, "by"), (4, long_doc)],
    )
    scanned_df = scan_licenses(docs_df).selectExpr("doc_id", "n_words", "size(matches)")
    expected = [
        (1, 0, 0),
        (2, 0, 0),
        (None, 2, 1),
        (3, 1, 0),
        (3, 1, 0),
        (4, 204_000, 2000),
    ]
    assert_same_rows(scanned_df, expected)


def test_scan_plan_has_no_shuffle_or_python_udf(spark, data_dir):
    docs_df = spark.read.parquet(str(data_dir / "sf0.001" / "documents.parquet"))
    plan = physical_plan(scan_licenses(docs_df))
    assert not [
        keyword
        for keyword in ("Exchange", "Python", "Arrow", "from_json")
        if keyword in plan
    ]
    assert plan.count("regexp_extract_all") == 1


def test_empty_input_returns_no_rows_and_empty_template_raises(spark):
    assert scan_licenses(make_documents_df(spark, [])).isEmpty()
    with pytest.raises(SettingsError):
        scan_licenses(make_documents_df(spark, []), [LicenseTemplate("none", "...")])
