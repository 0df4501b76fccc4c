"""The feature bag of a listing: item texts to a label map, labels to columns.

A bag maps each label to its value; a NULL value marks a bare flag (an item
without exactly one colon). A later repeat of a label replaces an earlier one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casafeed import profile
from casafeed.functions.text import ustrip


def split_feature(text: Column) -> Column:
    """struct<key, value>: exactly one ':' splits and strips; otherwise a bare flag."""
    parts = F.split(text, ":")
    single = F.size(parts) == 2
    key = F.when(single, ustrip(F.get(parts, 0))).otherwise(text)
    value = F.when(single, ustrip(F.get(parts, 1)))
    return F.struct(key.alias("key"), value.alias("value"))


def feature_entries(items: Column) -> Column:
    """array<struct<key, value>> of an item array, in item order."""
    return F.transform(items, split_feature)


def last_wins(entries: Column, latest: Column) -> Column:
    """map<label, value> of an entry array; the last occurrence of a label wins.

    latest holds the labels of entries, last first. Entries with a later entry
    of the same label are dropped before building the map, so no duplicate key
    reaches map_from_entries. Both should be plain columns: the check refers to
    them once per element.
    """
    keep = F.filter(entries, lambda e, i: F.array_position(latest, e["key"]) + i == F.size(latest))
    return F.map_from_entries(keep)


def with_feature_map(df: DataFrame, items: str = "members", out: str = "features") -> DataFrame:
    """df plus the feature bag of its item array.

    The entries and their labels are computed in their own projections, which
    Spark keeps apart because the bag refers to them per element, so each item
    is split once.
    """
    split = df.withColumn("_entries", feature_entries(F.col(items))).withColumn("_latest", F.reverse(F.col("_entries.key")))
    return split.withColumn(out, last_wins(F.col("_entries"), F.col("_latest"))).drop("_entries", "_latest")


def split_items(items: DataFrame) -> DataFrame:
    """One row per feature item: fetch_id, pos, key, value."""
    return items.select("fetch_id", F.posexplode("items").alias("pos", "text")).select(
        "fetch_id", F.col("pos").cast("int").alias("pos"), split_feature(F.col("text")).alias("kv")
    ).select("fetch_id", "pos", "kv.key", "kv.value")


def label_value(features: Column, label: str) -> Column:
    """The value of a label; NULL when absent or a bare flag."""
    return F.try_element_at(features, F.lit(label))


def is_bare(features: Column, label: str) -> Column:
    return F.map_contains_key(features, F.lit(label)) & label_value(features, label).isNull()


def pivot_features(listings: DataFrame, labels=profile.FEATURE_LABELS) -> DataFrame:
    """The known labels as text columns, plus the labels present as bare flags."""
    f = F.col("features")
    bare = F.array_compact(F.array(*[F.when(is_bare(f, label), F.lit(label)) for _, label in labels]))
    return listings.select(
        "fetch_id", *[label_value(f, label).alias(col) for col, label in labels], bare.alias("bare_labels")
    )


def amenity_flag(features: Column, label: str, corrected: bool = False) -> Column:
    """True when the label is present; corrected mode reads a value of 'No' as false."""
    present = F.coalesce(F.map_contains_key(features, F.lit(label)), F.lit(False))
    if not corrected:
        return present
    said_no = F.coalesce(ustrip(label_value(features, label)) == "No", F.lit(False))
    return present & ~said_no


def amenity_flags(listings: DataFrame, corrected: bool = False, labels=profile.AMENITY_LABELS) -> DataFrame:
    f = F.col("features")
    return listings.select("fetch_id", *[amenity_flag(f, label, corrected).alias(col) for col, label in labels])
