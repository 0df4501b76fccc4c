"""Parsers for the locale-formatted numbers of listing pages.

Dots group thousands and a comma marks decimals. Each parser comes in the
loader's historical form ("historical" mode, which keeps its known quirks so
new rows agree with stored ones) and a corrected form. None raises on bad
text: anything unparseable becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from casafeed.functions.text import _col, ustrip

# Area: a run of digits, commas and dots, optional white space, then a unit.
# The run gives characters back when the unit needs them ('120' -> 12, '0').
AREA_PATTERN = r"(?U)^([\d,.]+)\s*(\S+)"
# Corrected area: the run is taken whole and the unit is optional.
AREA_PATTERN_CORRECTED = r"(?U)^([\d,.]++)\s*(\S*)"
# Money: a non-digit prefix, then digits with at most one separator and digits.
MONEY_PATTERN = r"(?U)^(\D+)(\d+(?:[,.]\d+)?)"
# Corrected money: a non-digit prefix, then every digit, dot and comma.
MONEY_PATTERN_CORRECTED = r"(?U)^(\D+)([\d.,]*\d[\d.,]*)"

# Text of a whole count: optional sign and ASCII digits, white space around it.
_COUNT = r"(?U)^[\s\x1c-\x1f]*([+-]?[0-9]+)[\s\x1c-\x1f]*$"
# A decimal number once dots are removed and the comma became a point.
_DECIMAL = r"^([0-9]+\.?[0-9]*|\.[0-9]+)$"


def _extract(c: Column, pattern: str, group: int) -> Column:
    """Group of a match, NULL when the text is NULL or does not match.

    Every group read here is non-empty whenever the pattern matches (an empty
    optional unit means no unit), so an empty extract means no match and one
    regex evaluation suffices.
    """
    return F.nullif(F.regexp_extract(c, pattern, group), F.lit(""))


def parse_count(c: Column | str) -> Column:
    """Whole count of a feature value: stripped, optional sign, ASCII digits, int range."""
    return _extract(_col(c), _COUNT, 1).try_cast("int")


def local_decimal_text(number: Column | str) -> Column:
    """Number text in the local format turned into a plain decimal text, or NULL."""
    plain = F.translate(_col(number), ",.", ".")
    return F.when(plain.rlike(_DECIMAL), plain)


def parse_local_number(number: Column | str) -> Column:
    """Value of a local-format number, truncated toward zero, as a long."""
    plain = local_decimal_text(number)
    whole = F.substring_index(plain, ".", 1)
    return F.when(plain.isNotNull(), F.when(whole == "", F.lit(0).cast("long")).otherwise(whole.try_cast("long")))


def area_number_text(text: Column | str) -> Column:
    """The matched number run of an area text, after any giving back."""
    return _extract(_col(text), AREA_PATTERN, 1)


def area_groups(text: Column | str, corrected: bool = False) -> tuple[Column, Column]:
    """(number run, unit) of an area text, each '' when the text does not match."""
    pattern = AREA_PATTERN_CORRECTED if corrected else AREA_PATTERN
    t = _col(text)
    return F.regexp_extract(t, pattern, 1), F.regexp_extract(t, pattern, 2)


def area_from_groups(number: Column, unit: Column, corrected: bool = False) -> Column:
    """struct<value, unit> from the groups of area_groups.

    Reading the groups from columns computed once keeps each regex to a
    single evaluation: conditionals would otherwise evaluate it again.
    """
    number = F.nullif(number, F.lit(""))
    if corrected:
        value = local_decimal_text(number).try_cast("decimal(18,2)")
    else:
        value = parse_local_number(number)
    return F.struct(value.alias("value"), F.when(value.isNotNull(), F.nullif(unit, F.lit(""))).alias("unit"))


def parse_area(text: Column | str) -> Column:
    """struct<value long, unit string>; both NULL on no match or an invalid number."""
    return area_from_groups(*area_groups(text))


def parse_area_corrected(text: Column | str) -> Column:
    """struct<value decimal(18,2), unit string>; the unit is NULL when absent."""
    return area_from_groups(*area_groups(text, corrected=True), corrected=True)


def money_groups(text: Column | str, corrected: bool = False) -> tuple[Column, Column]:
    """(prefix, number) of a money text, each '' when the text does not match."""
    pattern = MONEY_PATTERN_CORRECTED if corrected else MONEY_PATTERN
    t = _col(text)
    return F.regexp_extract(t, pattern, 1), F.regexp_extract(t, pattern, 2)


def money_from_groups(prefix: Column, number: Column, corrected: bool = False) -> Column:
    """struct<amount, prefix> from the groups of money_groups."""
    prefix = F.nullif(prefix, F.lit(""))
    number = F.nullif(number, F.lit(""))
    if corrected:
        plain = F.when(F.size(F.split(number, ",")) <= 2, F.translate(number, ",.", "."))
        amount = F.when(plain.rlike(_DECIMAL), plain).try_cast("decimal(18,2)")
    else:
        amount = F.translate(number, ",.", "").try_cast("long")
    return F.struct(amount.alias("amount"), prefix.alias("prefix"))


def parse_money(text: Column | str) -> Column:
    """struct<amount long, prefix string>: the one separator is removed, not read."""
    return money_from_groups(*money_groups(text))


def parse_money_corrected(text: Column | str) -> Column:
    """struct<amount decimal(18,2), prefix string>: dots group thousands, one comma decimals."""
    return money_from_groups(*money_groups(text, corrected=True), corrected=True)


def normalize_currency(prefix: Column | str) -> Column:
    """Strip the prefix and replace every '$' by 'ARS' ('U$S ' becomes 'UARSS')."""
    return F.replace(ustrip(_col(prefix)), F.lit("$"), F.lit("ARS"))


def normalize_currency_corrected(prefix: Column | str) -> Column:
    """Map the prefix's last white-space separated token: '$' to ARS; U$S, US$, USD to USD."""
    token = F.element_at(F.split(ustrip(_col(prefix)), r"(?U)[\s\x1c-\x1f]+"), -1)
    return (
        F.when(token == "$", F.lit("ARS"))
        .when(token.isin("U$S", "US$", "USD"), F.lit("USD"))
        .otherwise(token)
    )
