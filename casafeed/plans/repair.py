"""Values that the historical rules misread: found on pages, and repaired in history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casafeed import profile
from casafeed.functions import numbers as N
from casafeed.operators.features import pivot_features
from casafeed.plans.market import with_rent
from casafeed.sources.published import publish
from casafeed.sources.sinks import PARTITION_COLUMN

AREAS = ("area_built", "area_not_built")
AMOUNTS = ("price_amt", "expenses_amt")


def repaired_prices(history: DataFrame) -> DataFrame:
    """History with price_amt, price_amt_units and informs_price_ind read again from the displayed price.

    Amounts lose their fraction, as the column holds whole numbers. A text without an amount or a currency clears all
    three. repaired tells whether any of them changed; repairing the result again changes nothing.
    """
    read = with_rent(history.select("*"))
    values = {
        "price_amt": F.col("amount").cast("long"),
        "price_amt_units": F.col("currency"),
        "informs_price_ind": F.col("amount").isNotNull(),
    }
    same = F.lit(True)
    for name, value in values.items():
        same = same & value.eqNullSafe(F.col(name))
    return read.select(*[values.get(c, F.col(c)).alias(c) for c in history.columns], (~same).alias("repaired"))


def repair_history(history: DataFrame, name: str, folder: str) -> DataFrame:
    """Replace the published history table `name` by its repaired rows; see casafeed.sources.published.

    Returns the new table with the column repaired, which tells the rows that changed in this repair.
    """
    return publish(repaired_prices(history), name, folder, PARTITION_COLUMN)


def _reading(corrected: bool) -> tuple[Column, Column]:
    """(number, units) of the column text, read by the rules of the column it belongs to."""
    text, of = F.col("text"), F.col("column_name")
    area = N.parse_area_corrected(text) if corrected else N.parse_area(text)
    money = N.parse_money_corrected(text) if corrected else N.parse_money(text)
    currency = (N.normalize_currency_corrected if corrected else N.normalize_currency)(money["prefix"])
    kind = "decimal(18,2)" if corrected else "long"
    number = (F.when(of.isin(*AREAS), area["value"].cast(kind)).when(of.isin(*AMOUNTS), money["amount"].cast(kind))
              .otherwise(N.parse_count(text).cast(kind)))
    units = F.when(of.isin(*AREAS), area["unit"]).when(of.isin(*AMOUNTS) & money["amount"].isNotNull(), currency)
    return number, units


def misread_values(raw: DataFrame) -> DataFrame:
    """Texts of number columns that the load can't read or reads wrongly, with the pages that show them.

    Each text is read by the historical and by the corrected rules. A fraction that the load cuts off is no error.
    Pages are counted per text first, so every distinct text is read once, however many pages show it.
    """
    columns = (*profile.COUNT_COLUMNS, *AREAS, *AMOUNTS)
    texts = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("text")) for c in columns])
    shown = pivot_features(raw).select("fetch_id", F.inline(texts)).where("text is not null")
    counted = shown.groupBy("column_name", "text").agg(F.count(F.lit(1)).alias("pages"), F.min("fetch_id").alias("example_fetch_id"))
    (loaded, loaded_units), (correct, correct_units) = _reading(False), _reading(True)
    read = counted.select("column_name", "text", loaded.alias("loaded"), loaded_units.alias("loaded_units"),
                          correct.alias("correct"), correct_units.alias("correct_units"), "pages", "example_fetch_id")
    right = F.col("loaded").eqNullSafe(F.col("correct").cast("long")) & F.col("loaded_units").eqNullSafe(F.col("correct_units"))
    return read.where(F.col("correct").isNull() | ~right)
