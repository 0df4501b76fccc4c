"""Column lists and types of the tables the engine reads and writes."""

from __future__ import annotations

from pyspark.sql import types as T

# The clean listing, in the order the load builds it; also the history table's layout.
CLEAN_FIELDS = (
    ("listing_id", T.StringType()),
    ("listing_url", T.StringType()),
    ("title_address", T.StringType()),
    ("title_desc_short", T.StringType()),
    ("description_title", T.StringType()),
    ("description_content", T.StringType()),
    ("listing_price", T.StringType()),
    ("address_detail", T.StringType()),
    ("address_zone", T.StringType()),
    ("room_qty", T.IntegerType()),
    ("dorms_qty", T.IntegerType()),
    ("baths_qty", T.IntegerType()),
    ("parking_qty", T.IntegerType()),
    ("property_conditions", T.StringType()),
    ("property_age", T.IntegerType()),
    ("building_conditions", T.StringType()),
    ("sell_or_rent_ind", T.StringType()),
    ("unit_type", T.StringType()),
    ("area_built", T.LongType()),
    ("area_not_built", T.LongType()),
    ("expenses_amt", T.LongType()),
    ("price_amt", T.LongType()),
    ("elevator_ind", T.BooleanType()),
    ("pets_ind", T.BooleanType()),
    ("gym_ind", T.BooleanType()),
    ("rooftop_ind", T.BooleanType()),
    ("pool_ind", T.BooleanType()),
    ("grill_ind", T.BooleanType()),
    ("solarium_ind", T.BooleanType()),
    ("process_dt", T.DateType()),
    ("process_dttm", T.TimestampType()),
    ("area_built_units", T.StringType()),
    ("area_not_built_units", T.StringType()),
    ("informs_price_ind", T.BooleanType()),
    ("price_amt_units", T.StringType()),
    ("expenses_ind", T.BooleanType()),
    ("expenses_amt_units", T.StringType()),
)
CLEAN_COLUMNS = tuple(name for name, _ in CLEAN_FIELDS)
CLEAN_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in CLEAN_FIELDS])

# Columns a stored listing must always carry.
REQUIRED_COLUMNS = (
    "listing_id",
    "listing_url",
    "title_address",
    "title_desc_short",
    "description_title",
    "listing_price",
    "elevator_ind",
    "pets_ind",
    "gym_ind",
    "rooftop_ind",
    "pool_ind",
    "grill_ind",
    "solarium_ind",
    "process_dt",
    "process_dttm",
    "informs_price_ind",
    "expenses_ind",
)

# Columns that hold counts, areas or amounts and must not be negative.
NON_NEGATIVE_COLUMNS = (
    "room_qty",
    "dorms_qty",
    "baths_qty",
    "parking_qty",
    "property_age",
    "area_built",
    "area_not_built",
    "expenses_amt",
    "price_amt",
)

# The nine columns a digest shows.
DIGEST_COLUMNS = (
    "listing_id",
    "title_address",
    "title_desc_short",
    "listing_price",
    "expenses_amt",
    "area_built",
    "dorms_qty",
    "baths_qty",
    "listing_url",
)

# Position of a detail page in its run's crawl.
POSITION_COLUMNS = ("run_id", "search_id", "page_no", "card_pos")

REJECT_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType(), True),
        T.StructField("stage", T.StringType(), False),
        T.StructField("url", T.StringType(), True),
        T.StructField("reasons", T.ArrayType(T.StringType(), True), True),
    ]
)
