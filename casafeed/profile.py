"""Site profile: everything that ties the engine to one listings site.

The operators take these values as arguments with these defaults, so another
site with other markup or labels needs a new profile, not new operators.
"""

from __future__ import annotations

# Base of every absolute URL on the site; links are appended to it verbatim.
BASE_URL = "https://www.alquileres-demo.example"

# Numbered result-page URL of a saved search: BASE + prefix + search + infix + page.
INDEX_PATH_PREFIX = "/departamentos-alquiler-busqueda-"
INDEX_PATH_INFIX = "-orden-masnuevos-pagina-"

# Class tokens of the index page: one item per listing, its link anchor.
ITEM_CLASS = "listing__item"
LINK_CLASS = "card"

# Class tokens of a detail page, in the order the required-field check reports them.
REQUIRED_CLASSES = (
    "titlebar__address",
    "titlebar__title",
    "section-description--title",
    "titlebar__price",
)
DESCRIPTION_CLASS = "section-description--content"
LOCATION_CLASS = "location-container"
LOCATION_TAG = "p"
FEATURES_CLASS = "property-features"
FEATURE_TAG = "li"

# Feature labels that become text columns, as (column, label) in output order.
FEATURE_LABELS = (
    ("room_qty", "Cant. Ambientes"),
    ("dorms_qty", "Cant. Dormitorios"),
    ("baths_qty", "Cant. Baños"),
    ("parking_qty", "Cant. Cocheras"),
    ("property_conditions", "Estado"),
    ("property_age", "Antiguedad"),
    ("building_conditions", "Estado Edificio"),
    ("sell_or_rent_ind", "Tipo de operación"),
    ("unit_type", "Tipo de Unidad"),
    ("area_built", "Sup. Cubierta"),
    ("area_not_built", "Sup. Descubierta"),
    ("expenses_amt", "Expensas"),
    ("price_amt", "Precio"),
)

# Amenity labels that become flags, as (column, label).
AMENITY_LABELS = (
    ("elevator_ind", "Ascensor"),
    ("pets_ind", "Permite Mascotas"),
    ("gym_ind", "Gimnasio"),
    ("rooftop_ind", "Terraza"),
    ("pool_ind", "Pileta"),
    ("grill_ind", "Parrilla"),
    ("solarium_ind", "Solarium"),
)

# Feature columns parsed as whole counts.
COUNT_COLUMNS = ("room_qty", "dorms_qty", "baths_qty", "parking_qty", "property_age")

# Displayed price of a listing that hides its amount.
HIDDEN_PRICE_TEXT = "Consultar precio"

# Character limits of the stored text columns.
TITLE_LIMIT = 150
DESCRIPTION_LIMIT = 5000

# The standard alert preferences: minimum bathrooms, bedrooms and built area in m2.
STANDARD_PREFERENCES = {"baths_qty": 2, "dorms_qty": 2, "area_built": 100}

# Within one crawl, listings equal in these columns are one listing.
BUSINESS_KEY = ("title_desc_short", "title_address", "listing_price")

# Crawl order of the rows of one run.
CRAWL_ORDER = ("search_id", "page_no", "card_pos", "fetch_id")

# A card's crawl position: page number times this, plus its position on the page.
PAGE_STRIDE = 1 << 20
