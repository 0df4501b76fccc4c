"""Raw listing records to typed clean listings.

mode="historical" reproduces the historical loader's values, quirks included,
so new rows agree with rows already in history. mode="corrected" reads every
thousands group, keeps decimals, maps currencies by token, reads 'No' flags
as false, gives bare count labels NULL and lists its findings in `issues`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casafeed import profile
from casafeed.functions import numbers as N
from casafeed.functions.text import truncate
from casafeed.functions.time import utc_date, whole_seconds
from casafeed.operators.features import amenity_flag, is_bare, label_value
from casafeed.schemas import CLEAN_COLUMNS

MODES = ("historical", "corrected")
LABEL = dict(profile.FEATURE_LABELS)


def _f() -> Column:
    return F.col("features")


def count_value(column: str, corrected: bool = False) -> Column:
    """A count column: the parsed value, 1 for a bare label (NULL when corrected)."""
    label = LABEL[column]
    parsed = N.parse_count(label_value(_f(), label))
    bare = F.lit(None).cast("int") if corrected else F.lit(1)
    return F.when(is_bare(_f(), label), bare).otherwise(parsed)


def money_fields(parsed: Column, corrected: bool = False, hidden: Column | None = None) -> tuple[Column, Column, Column]:
    """(disclosed flag, amount, units) of a parsed money value (struct<amount, prefix>).

    hidden, when given, is a condition under which the amount is withheld even
    if it parses (a displayed price that asks the reader to enquire).
    """
    norm = N.normalize_currency_corrected if corrected else N.normalize_currency
    shown = parsed["amount"].isNotNull()
    if hidden is not None:
        shown = shown & ~F.coalesce(hidden, F.lit(False))
    return shown, F.when(shown, parsed["amount"]), F.when(shown, norm(parsed["prefix"]))


def _parse_money(text: Column, corrected: bool) -> Column:
    return N.parse_money_corrected(text) if corrected else N.parse_money(text)


def _hidden() -> Column:
    return F.col("listing_price") == F.lit(profile.HIDDEN_PRICE_TEXT)


def price_columns(corrected: bool = False, parsed: Column | None = None) -> tuple[Column, Column, Column]:
    if parsed is None:
        parsed = _parse_money(label_value(_f(), LABEL["price_amt"]), corrected)
    return money_fields(parsed, corrected, _hidden())


def expense_columns(corrected: bool = False, parsed: Column | None = None) -> tuple[Column, Column, Column]:
    if parsed is None:
        parsed = _parse_money(label_value(_f(), LABEL["expenses_amt"]), corrected)
    return money_fields(parsed, corrected)


def area_columns(column: str, corrected: bool = False) -> tuple[Column, Column]:
    text = label_value(_f(), LABEL[column])
    parsed = N.parse_area_corrected(text) if corrected else N.parse_area(text)
    return parsed["value"], parsed["unit"]


def with_groups(df: DataFrame, corrected: bool = False) -> DataFrame:
    """df plus the regex groups of its area and money texts, one column each.

    Later expressions read these columns, so each pattern runs once per text.
    """
    cols = []
    for c in ("area_built", "area_not_built"):
        number, unit = N.area_groups(label_value(_f(), LABEL[c]), corrected)
        cols += [number.alias(f"_gn_{c}"), unit.alias(f"_gu_{c}")]
    for c in ("price_amt", "expenses_amt"):
        prefix, number = N.money_groups(label_value(_f(), LABEL[c]), corrected)
        cols += [prefix.alias(f"_gp_{c}"), number.alias(f"_gn_{c}")]
    return df.select("*", *cols)


def _grouped_area(column: str, corrected: bool) -> tuple[Column, Column]:
    parsed = N.area_from_groups(F.col(f"_gn_{column}"), F.col(f"_gu_{column}"), corrected)
    return parsed["value"], parsed["unit"]


def _grouped_money(column: str, corrected: bool) -> Column:
    return N.money_from_groups(F.col(f"_gp_{column}"), F.col(f"_gn_{column}"), corrected)


def stamp_columns(started_at: Column) -> tuple[Column, Column]:
    """(process_dt, process_dttm) of a run: its UTC date and its start in whole seconds."""
    return utc_date(started_at), whole_seconds(started_at)


def _issues() -> Column:
    """What corrected mode found odd in a row, as readable notes (reads the with_groups columns)."""
    notes = []
    for col in profile.COUNT_COLUMNS:
        label = LABEL[col]
        value = label_value(_f(), label)
        notes.append(F.when(is_bare(_f(), label), F.lit(f"{col}: label without a value")))
        notes.append(F.when(value.isNotNull() & N.parse_count(value).isNull(), F.concat(F.lit(f"{col}: not a whole number: "), value)))
    for col in ("area_built", "area_not_built"):
        value = label_value(_f(), LABEL[col])
        notes.append(F.when(value.isNotNull() & _grouped_area(col, True)[0].isNull(), F.concat(F.lit(f"{col}: unreadable area: "), value)))
    for col in ("price_amt", "expenses_amt"):
        label = LABEL[col]
        value = label_value(_f(), label)
        notes.append(F.when(is_bare(_f(), label), F.lit(f"{col}: label without an amount")))
        notes.append(F.when(value.isNotNull() & _grouped_money(col, True)["amount"].isNull(), F.concat(F.lit(f"{col}: unreadable amount: "), value)))
    return F.array_compact(F.array(*notes))


def clean_listings(raw: DataFrame, runs: DataFrame, mode: str = "historical", keep=("fetch_id",)) -> DataFrame:
    """The 37 clean columns of every raw listing, stamped with its run, plus `keep`.

    runs is the crawl_runs table (run_id, started_at); it has one row per run
    and is joined on run_id, so Spark broadcasts it when its size allows.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}")
    corrected = mode == "corrected"
    stamped = with_groups(raw.join(runs.select("run_id", "started_at"), "run_id", "left"), corrected)
    informs, price, price_units = price_columns(corrected, _grouped_money("price_amt", corrected))
    has_exp, expenses, exp_units = expense_columns(corrected, _grouped_money("expenses_amt", corrected))
    built, built_units = _grouped_area("area_built", corrected)
    not_built, not_built_units = _grouped_area("area_not_built", corrected)
    process_dt, process_dttm = stamp_columns(F.col("started_at"))
    values = {
        "listing_id": F.col("listing_id"),
        "listing_url": F.col("listing_url"),
        "title_address": truncate("title_address", profile.TITLE_LIMIT),
        "title_desc_short": truncate("title_desc_short", profile.TITLE_LIMIT),
        "description_title": F.col("description_title"),
        "description_content": truncate("description_content", profile.DESCRIPTION_LIMIT),
        "listing_price": F.col("listing_price"),
        "address_detail": F.col("address_detail"),
        "address_zone": F.col("address_zone"),
        "area_built": built,
        "area_not_built": not_built,
        "expenses_amt": expenses,
        "price_amt": price,
        "process_dt": process_dt,
        "process_dttm": process_dttm,
        "area_built_units": built_units,
        "area_not_built_units": not_built_units,
        "informs_price_ind": informs,
        "price_amt_units": price_units,
        "expenses_ind": has_exp,
        "expenses_amt_units": exp_units,
    }
    for col in profile.COUNT_COLUMNS:
        values[col] = count_value(col, corrected)
    for col in ("property_conditions", "building_conditions", "sell_or_rent_ind", "unit_type"):
        values[col] = label_value(_f(), LABEL[col])
    for col, label in profile.AMENITY_LABELS:
        values[col] = amenity_flag(_f(), label, corrected)
    out = [values[c].alias(c) for c in CLEAN_COLUMNS]
    if corrected:
        out.append(_issues().alias("issues"))
    return stamped.select(*out, *keep)


def price_fields(raw: DataFrame, corrected: bool = False) -> DataFrame:
    informs, amount, units = price_columns(corrected, _grouped_money("price_amt", corrected))
    return with_groups(raw, corrected).select(
        "fetch_id", informs.alias("informs_price_ind"), amount.alias("price_amt"), units.alias("price_amt_units")
    )


def expense_fields(raw: DataFrame, corrected: bool = False) -> DataFrame:
    has, amount, units = expense_columns(corrected, _grouped_money("expenses_amt", corrected))
    return with_groups(raw, corrected).select(
        "fetch_id", has.alias("expenses_ind"), amount.alias("expenses_amt"), units.alias("expenses_amt_units")
    )


def parse_counts(raw: DataFrame, corrected: bool = False) -> DataFrame:
    return raw.select("fetch_id", *[count_value(c, corrected).alias(c) for c in profile.COUNT_COLUMNS])


def parse_areas(raw: DataFrame, corrected: bool = False) -> DataFrame:
    cols = []
    for c in ("area_built", "area_not_built"):
        value, unit = _grouped_area(c, corrected)
        cols += [value.alias(c), unit.alias(f"{c}_units")]
    return with_groups(raw, corrected).select("fetch_id", *cols)


def _money_texts(raw: DataFrame) -> DataFrame:
    """One row per listing and money field with a value: fetch_id, field, text."""
    fields = F.array(
        F.struct(F.lit("price").alias("field"), label_value(_f(), LABEL["price_amt"]).alias("text")),
        F.struct(F.lit("expenses").alias("field"), label_value(_f(), LABEL["expenses_amt"]).alias("text")),
    )
    return raw.select("fetch_id", F.inline(fields)).where(F.col("text").isNotNull())


def parse_money_table(raw: DataFrame, corrected: bool = False) -> DataFrame:
    parser = N.parse_money_corrected if corrected else N.parse_money
    texts = _money_texts(raw)
    parsed = parser(F.col("text"))
    return texts.select("fetch_id", "field", parsed["amount"].alias("amount"), parsed["prefix"].alias("prefix"))


def normalize_currency_table(raw: DataFrame, corrected: bool = False) -> DataFrame:
    norm = N.normalize_currency_corrected if corrected else N.normalize_currency
    parsed = parse_money_table(raw, corrected).where(F.col("prefix").isNotNull())
    return parsed.select("fetch_id", "field", "prefix", norm(F.col("prefix")).alias("units"))


def local_numbers(raw: DataFrame) -> DataFrame:
    """The matched number of every area text, read in the local format."""
    fields = F.array(
        F.struct(F.lit("area_built").alias("field"), label_value(_f(), LABEL["area_built"]).alias("text")),
        F.struct(F.lit("area_not_built").alias("field"), label_value(_f(), LABEL["area_not_built"]).alias("text")),
    )
    texts = raw.select("fetch_id", F.inline(fields)).where(F.col("text").rlike(N.AREA_PATTERN))
    number = N.area_number_text(F.col("text"))
    return texts.select("fetch_id", "field", number.alias("number_text"), N.parse_local_number(number).alias("value"))


def truncate_text(raw: DataFrame) -> DataFrame:
    return raw.select(
        "fetch_id",
        truncate("title_address", profile.TITLE_LIMIT).alias("title_address"),
        truncate("title_desc_short", profile.TITLE_LIMIT).alias("title_desc_short"),
        truncate("description_content", profile.DESCRIPTION_LIMIT).alias("description_content"),
    )


def stamp_run(raw: DataFrame, runs: DataFrame) -> DataFrame:
    process_dt, process_dttm = stamp_columns(F.col("started_at"))
    return raw.join(runs.select("run_id", "started_at"), "run_id").select(
        "fetch_id", "run_id", process_dt.alias("process_dt"), process_dttm.alias("process_dttm")
    )
