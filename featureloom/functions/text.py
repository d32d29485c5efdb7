"""Text normalization for user input such as key lists and search queries."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property. By default, Spark's `trim` only strips ASCII spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def is_non_empty(col_name: str) -> Column:
    """Return true where the column is neither null nor empty. Supports predicate pushdown."""
    return F.col(col_name) != ""


def split_keys(key_list: Column) -> Column:
    """Split and trim comma-separated keys, dropping blanks and preserving order and duplicates."""
    keys = F.transform(
        F.split(key_list, ","), lambda key: F.btrim(key, F.lit(WHITE_SPACE))
    )
    return F.array_remove(keys, "")


def lower_case(text: Column) -> Column:
    """Lowercase non-null `text` using locale-independent Unicode rules.

    Spark's `lower` returns the same result, but on the first non-ASCII letter it stalls every
    executor for several seconds to build a lookup table that is only needed for title casing.
    """
    return _call_java("org.apache.commons.lang3.StringUtils", "toRootLowerCase", text)


def normalize_text(text: Column) -> Column:
    """Normalize `text` to Unicode NFKC, lowercase it, and collapse and trim whitespace.

    Null becomes the empty string. Spark has no Unicode normalization function, but it bundles
    ICU. Calling ICU in the JVM avoids the serialization overhead of a Python UDF.
    """
    non_null_text = F.coalesce(text, F.lit(""))
    compatibility = F.lit(True)
    normalized = _call_java(
        "com.ibm.icu.text.Normalizer", "compose", non_null_text, compatibility
    )
    return F.trim(F.regexp_replace(lower_case(normalized), r"\p{IsWhite_Space}+", " "))


def _call_java(class_name: str, method: str, *args: Column) -> Column:
    return F.java_method(F.lit(class_name), F.lit(method), *args)
