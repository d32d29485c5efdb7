"""JSON parsing with strict type validation.

`from_json` coerces any value to a string when the schema specifies one. To avoid this, documents are
parsed with a schema whose leaf fields are variants, which preserve the JSON type. Each field is
then validated before it is cast.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from featureloom.functions.records import bind

_STANDARD_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_ISO_DATE = r"\d{4}-\d{2}-\d{2}"
_ISO_TIME = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})"

# Column types encoded as JSON strings, mapped to the regex the string must match.
_TEXT_FORMS = {"date": _ISO_DATE, "timestamp": f"{_ISO_DATE}T{_ISO_TIME}"}
# The remaining column types, mapped to the variant types they accept.
_ACCEPTED_TYPES = {
    "string": ["STRING"],
    "boolean": ["BOOLEAN"],
    "int": ["BIGINT"],
    "bigint": ["BIGINT"],
    "double": ["BIGINT", "DECIMAL", "DOUBLE"],
}
JSON_COLUMN_TYPES = (*_ACCEPTED_TYPES, *_TEXT_FORMS)


def parse_json_object(text: Column, schema: str) -> Column:
    """Parse `text` as a struct, returning null unless it is exactly one JSON object matching `schema`.

    Field names are case-sensitive. Missing fields are null and extra fields are ignored. Spark's
    parser ignores trailing content after the first value, so the text is parsed in an array between
    two sentinel objects. The sentinels hold the text's own hash, which the text cannot contain, so
    it cannot close the array early or inject a replacement without being detected.
    """
    element_schema = schema.replace("struct<", "struct<_seal: string, ", 1)
    envelope_schema = f"documents array<{element_schema}>, corrupt string"

    def parse(digest: Column) -> Column:
        sentinel = F.concat(F.lit('{"_seal":"'), digest, F.lit('"}'))
        items = F.concat_ws(",", sentinel, F.coalesce(text, F.lit("")), sentinel)
        envelope = F.concat(F.lit('{"documents":['), items, F.lit("]}"))
        return bind(
            F.from_json(envelope, envelope_schema, _STANDARD_JSON),
            lambda x: _unwrap_envelope(x, digest),
        )

    return bind(F.sha2(text, 256), parse)


def _unwrap_envelope(envelope: Column, digest: Column) -> Column:
    first, payload, last = (F.get(envelope["documents"], index) for index in range(3))
    is_well_formed = envelope["corrupt"].isNull() & (F.size(envelope["documents"]) == 3)
    sentinels_match = (first["_seal"] == digest) & (last["_seal"] == digest)
    return F.when(is_well_formed & sentinels_match, payload.dropFields("_seal"))


def is_present(value: Column) -> Column:
    """Return whether a variant field is present and is not a JSON null."""
    return value.isNotNull() & ~F.is_variant_null(value)


def cast_variant(value: Column, column_type: str) -> Column:
    """Cast a variant to `column_type`; return null if missing, out of range or the wrong JSON type."""
    if column_type in _TEXT_FORMS:
        return cast_string_variant(value, _TEXT_FORMS[column_type], column_type)
    variant_type = F.substring_index(F.schema_of_variant(value), "(", 1)
    return F.when(
        variant_type.isin(_ACCEPTED_TYPES[column_type]), value.try_cast(column_type)
    )


def cast_string_variant(value: Column, pattern: str, column_type: str) -> Column:
    """Cast a variant to `column_type` if it is a JSON string that fully matches `pattern`."""
    return F.regexp_extract(
        cast_variant(value, "string"), rf"\A{pattern}\z", 0
    ).try_cast(column_type)
