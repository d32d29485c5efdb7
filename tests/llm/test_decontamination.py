import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from featureloom.errors import SettingsError
from featureloom.llm.decontamination import (
    ItemMatcher,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpus import (
    make_documents_df,
    replace_random_words,
    random_words,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df

ITEM = random_words(1, 20)
OTHER_ITEM = random_words(2, 100)
WORD_LISTS = st.lists(st.sampled_from(["a", "b", "ab"]), max_size=90)


def make_benchmark_df(spark, rows):
    return with_conflicting_columns(make_df(spark, "item_id bigint, text string", rows))


def reference_overlap(item, words):
    column = list(range(len(item) + 1))
    best = (column[-1], 0)
    for end, word in enumerate(words, 1):
        previous, column = column, [0]
        for i, item_word in enumerate(item):
            column.append(
                min(
                    previous[i] + (word != item_word),
                    previous[i + 1] + 1,
                    column[i] + 1,
                )
            )
        best = min(best, (column[-1], end))
    return best


@settings(max_examples=600)
@given(WORD_LISTS.filter(bool), WORD_LISTS, st.sampled_from([0, 10, 25, 50]))
def test_search_matches_reference_edit_distance(item, words, error_percent):
    edits, end = reference_overlap(item, words)
    expected = (
        [(7, edits, len(item), end)] if 100 * edits <= error_percent * len(item) else []
    )
    assert (
        ItemMatcher([(7, " ".join(item))], error_percent / 100, 1).search(
            " ".join(words)
        )
        == expected
    )


@pytest.mark.parametrize("block_chars", [4_000_000, 200])
def test_finds_items_within_max_edit_distance_for_any_block_size(spark, block_chars):
    rows = [
        (1, ",\n ".join(ITEM).upper()),
        (2, ITEM[:5] + ["four", "more", "words", "here"] + ITEM[5:]),
        (3, replace_random_words(ITEM, 0, 5)),
        (4, random_words(3, 300_000) + OTHER_ITEM[:40] + OTHER_ITEM[50:]),
        (None, ITEM),
        (5, None),
        (6, ""),
        (7, "too short"),
    ]
    items = [
        (10, " ".join(ITEM)),
        (None, " ".join(OTHER_ITEM)),
        (11, None),
        (12, "too short"),
    ]
    input_dfs = make_documents_df(spark, rows), make_benchmark_df(spark, items)
    matches_df = find_contamination(*input_dfs, block_chars=block_chars)
    assert_same_rows(
        matches_df.drop("doc_key"),
        [(1, 10, 0, 20, 20), (2, 10, 4, 20, 24)]
        + [(4, None, 10, 100, 300_090), (None, 10, 0, 20, 20)],
    )


def test_drops_only_contaminated_rows_when_ids_are_duplicated(spark):
    docs_df = make_documents_df(
        spark, [(1, ITEM), (1, ITEM), (1, "fine"), (None, ITEM)] + [(None, None)] * 2
    )
    matches_df = find_contamination(
        docs_df, make_benchmark_df(spark, [(0, " ".join(ITEM))] * 2)
    )
    clean_df = drop_contaminated(docs_df, matches_df)
    assert clean_df.columns == docs_df.columns
    assert_same_rows(
        clean_df.select("doc_id", "text"), [(1, "fine"), (None, None), (None, None)]
    )


def test_text_without_spaces_is_matched_by_character():
    matcher = ItemMatcher([(0, "日本で一番高い山は何ですか")], 0.2, 5)
    assert matcher.search("問題：日本で一番低い山は何ですか。") == [(0, 1, 13, 15)]


def test_matches_item_containing_very_long_word():
    long_word = "x" * 2_000_000
    matcher = ItemMatcher([(0, f"a b c d y{long_word}")], 0.2, 5)
    assert matcher.search(f"a z c d y{long_word}") == [(0, 1, 5, 5)]
    assert matcher.search(f"a z c d z{long_word}") == []


def test_empty_corpus_or_benchmark_returns_no_matches(spark):
    assert find_contamination(
        make_documents_df(spark, [(1, ITEM)]), make_benchmark_df(spark, [])
    ).isEmpty()
    assert find_contamination(
        make_documents_df(spark, []), make_benchmark_df(spark, [(1, "a b c d e")])
    ).isEmpty()


def test_rejects_error_rate_that_matches_everything(spark):
    with pytest.raises(SettingsError):
        find_contamination(
            make_documents_df(spark, []), make_benchmark_df(spark, []), error_rate=1
        )
