"""Parse the JSON documents in the raw tables into typed columns.

Missing fields and mistyped numeric or array fields become null without affecting other fields. A number, array
or object in a string field is kept as JSON text, so category 7 becomes "7". Duplicate keys use the last value.
Input that is not exactly one JSON object gives null for every field. These rules hold for any document size.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    from_json,
    lit,
    regexp_extract_all,
    regexp_replace,
    struct,
    substring_index,
    when,
    zip_with,
)

from tillscope.functions.columns import let

SUMMARY_SCHEMA = "average_price DOUBLE, purchase_frequency INT"
ITEM_TYPE = "STRUCT<id: BIGINT>"
PURCHASE_SCHEMA = f"average_price DOUBLE, category STRING, items ARRAY<{ITEM_TYPE}>"
PRODUCT_TYPE = "STRUCT<id: BIGINT, category: STRING, price: DOUBLE>"
CATALOG_SCHEMA = f"products ARRAY<{PRODUCT_TYPE}>"

# Spark stores the raw text in this field when a document does not fully match its schema.
CORRUPT_RECORD_COLUMN = "_unfit"
# By default, Spark accepts single quotes and parses "NaN" as a number.
JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
}

# The most common purchase format in the source data. Any matching string is valid JSON.
_FAST_PATH_ITEM_PATTERN = r'\{"id": ?[1-9]\d{0,17}+\}'
_FAST_PATH_PURCHASE_PATTERN = (
    r'^\{"average_price": ?[1-9]\d*+(?:\.\d++)?+, ?'
    r'"category": ?"(?:[一-鿿]|\\u\p{XDigit}{4})*+", ?'
    rf'"items": ?\[{_FAST_PATH_ITEM_PATTERN}(?:, ?{_FAST_PATH_ITEM_PATTERN})*+\]\}}\z'
)


def parse_json_document(text: Column, schema: str) -> Column:
    """Parse the JSON object in ``text`` into a struct with the fields of ``schema``; null if malformed.

    Assign the result to a column before selecting multiple fields, so that the JSON is parsed only once.
    """
    # Spark ignores content after the first object. A sentinel field before the final brace confirms a full parse.
    with_sentinel = regexp_replace(text, r"\}[ \t\r\n]*\z", ',"_whole":true}')
    parsed = from_json(
        with_sentinel,
        f"{schema}, _whole BOOLEAN, {CORRUPT_RECORD_COLUMN} STRING",
        JSON_OPTIONS,
    )
    return let(
        parsed,
        lambda document: when(
            document["_whole"] & _is_well_formed(document[CORRUPT_RECORD_COLUMN]),
            document,
        ),
    )


def parse_array_field(document: Column, field: str, element_type: str) -> Column:
    """Extract the array ``field`` from a :func:`parse_json_document` result; non-object elements become null.

    Spark discards an entire array of structs if any element is not an object. Those rare documents
    are reparsed element by element to preserve the valid elements.
    """

    def parse_string_array(text: Column) -> Column:
        return from_json(text, f"{field} ARRAY<STRING>")[field]

    def parse_element(element: Column, stripped_element: Column) -> Column:
        return when(
            stripped_element.contains('"'),
            from_json(element, element_type, JSON_OPTIONS),
        )

    # Parsed as strings, objects and double-encoded objects look identical.
    # After stripping escaped quotes, only real objects still contain quotes.
    stripped_json = regexp_replace(
        document[CORRUPT_RECORD_COLUMN], r'\\(?:[\\"]|u0022)', ""
    )
    return coalesce(
        document[field],
        zip_with(
            parse_string_array(document[CORRUPT_RECORD_COLUMN]),
            parse_string_array(stripped_json),
            parse_element,
        ),
    )


def item_ids(purchase: Column) -> Column:
    """Return the item ids of a ``purchase`` parsed with ``PURCHASE_SCHEMA``; missing ids are null."""
    return parse_array_field(purchase, "items", ITEM_TYPE)["id"]


def parse_item_ids(text: Column) -> Column:
    """Extract the :func:`item_ids` from purchase JSON, bypassing the JSON parser where possible.

    JSON parsing dominates the cost of most analyses. For the common format, a regex fast path extracts
    the ids from the items array. Other formats fall back to the parser.
    """
    parsed = let(parse_json_document(text, PURCHASE_SCHEMA), item_ids)
    return when(
        text.rlike(_FAST_PATH_PURCHASE_PATTERN), _extract_item_ids_fast(text)
    ).otherwise(parsed)


def parse_purchase_json(text: Column) -> Column:
    """Parse purchase JSON into a struct of ``average_price, category, item_ids``.

    Like :func:`parse_item_ids`, uses a fast path for the common format, unless the text has escape sequences.
    """

    def build_struct(price: Column, category: Column, ids: Column) -> Column:
        return struct(
            price.alias("average_price"),
            category.alias("category"),
            ids.alias("item_ids"),
        )

    def extract_fields(purchase: Column) -> Column:
        return build_struct(
            purchase["average_price"], purchase["category"], item_ids(purchase)
        )

    price = substring_index(substring_index(text, ",", 1), ":", -1).cast("double")
    category = substring_index(substring_index(text, '",', 1), '"', -1)
    fast_path = when(
        ~text.contains("\\") & text.rlike(_FAST_PATH_PURCHASE_PATTERN),
        build_struct(price, category, _extract_item_ids_fast(text)),
    )
    return fast_path.otherwise(
        let(parse_json_document(text, PURCHASE_SCHEMA), extract_fields)
    )


def _extract_item_ids_fast(text: Column) -> Column:
    return regexp_extract_all(substring_index(text, "[", -1), lit(r"\d+"), 0).cast(
        "array<bigint>"
    )


def _is_well_formed(corrupt_record: Column) -> Column:
    """Check whether a document with the sentinel field is valid JSON, given its ``CORRUPT_RECORD_COLUMN`` value.

    Spark treats some syntax errors as type mismatches and keeps parsing. The few corrupt records are therefore
    reparsed with a sentinel-only schema: all other fields are skipped, and a syntax error in any fails the parse.
    """
    return (
        corrupt_record.isNull()
        | from_json(corrupt_record, "_whole BOOLEAN", JSON_OPTIONS)["_whole"]
    )
