"""Parse boolean flags, addresses and numbers from free text."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    struct,
    translate,
    when,
)

from tillscope.functions.columns import let

TRUE_VALUES = ("true", "t", "yes", "y", "1")
FALSE_VALUES = ("false", "f", "no", "n", "0")

# Matches the shortest prefix of an address's first line that ends in 省 (province).
PROVINCE_PATTERN = "^(.*?省)"
# Name suffixes for regions (provinces, autonomous regions and municipalities), cities and districts.
REGION_SUFFIXES = ("省", "自治区", "市")
CITY_ENDING, DISTRICT_ENDING = "市", "区"


def parse_flag(value: Column) -> Column:
    """Parse a yes/no value as a boolean, ignoring case and surrounding whitespace; null if unrecognised."""
    text = value.cast("string")
    return when(_is_one_of(text, TRUE_VALUES), True).when(
        _is_one_of(text, FALSE_VALUES), False
    )


def extract_province(address: Column, pattern: str = PROVINCE_PATTERN) -> Column:
    """Extract the first capture group of ``pattern``; empty if there is no match, e.g. for a municipality."""
    return regexp_extract(address, pattern, 1)


def split_address(
    address: Column, region_suffixes: Sequence[str] = REGION_SUFFIXES
) -> Column:
    """Parse the start of an address into a struct of ``region``, ``city`` and ``district``.

    The last character of each suffix is a delimiter. The first line containing a delimiter is stripped of spaces
    and split after each one. A missing or misplaced component is null, as are all lower levels.
    A municipality is used as both the region and the city.
    """
    delimiters = re.escape(
        "".join(
            suffix[-1] for suffix in (*region_suffixes, CITY_ENDING, DISTRICT_ENDING)
        )
    )
    line = translate(
        regexp_extract(address, f"(?md)^[^{delimiters}\n]*+[{delimiters}].*", 0),
        " 　",
        "",
    )

    def match_suffix(token: Column, suffixes: Sequence[str]) -> Column:
        return when(token.rlike(rf"(?:{'|'.join(map(re.escape, suffixes))})\z"), token)

    def parse_tokens(tokens: Column) -> Column:
        region = match_suffix(get(tokens, 0), region_suffixes)
        city_index = (~region.endswith(CITY_ENDING)).cast("int")
        city = match_suffix(get(tokens, city_index), [CITY_ENDING])
        district = when(
            city.isNotNull(),
            match_suffix(get(tokens, city_index + 1), [DISTRICT_ENDING]),
        )
        return struct(
            region.alias("region"), city.alias("city"), district.alias("district")
        )

    return let(
        regexp_extract_all(line, lit(rf"\G[^{delimiters}]*+[{delimiters}]"), 0),
        parse_tokens,
    )


def extract_number(text: Column, prefix: str) -> Column:
    """Extract the first digit sequence directly after ``prefix`` as a double; null if there is no match."""
    return regexp_extract(text, re.escape(prefix) + r"(\d+)", 1).try_cast("double")


def _is_one_of(text: Column, words: Sequence[str]) -> Column:
    return text.rlike(rf"(?i)^\s*(?:{'|'.join(words)})\s*\z")
