import re

from hypothesis import given, settings
from hypothesis import strategies as st

from featureloom.llm.documents import split_words, text_or_empty
from featureloom.llm.workers import row_udf
from tests.support import make_df, collect_tuples


@settings(max_examples=1000)
@given(
    st.text(st.characters(max_codepoint=0x24F))
    | st.text(st.characters(max_codepoint=0x2FFF))
)
def test_splits_space_delimited_scripts_into_alphanumeric_words(text):
    assert split_words(text) == re.findall(r"[^\W_]+", text.casefold())


def test_invalid_utf8_reaches_udf_as_replacement_characters(spark):
    # The corrupted text is synthetic test data.
    docs_df = make_df(spark, "text binary", [(b"caf\xe9 au lait",), (None,)])
    uppercased_df = docs_df.select(row_udf(str.upper, "string")(text_or_empty()))
    assert collect_tuples(uppercased_df) == [("CAF\ufffd AU LAIT",), ("",)]
