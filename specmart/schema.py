"""Column names and fixed value lists of the specification catalogue."""

from __future__ import annotations

# The 14 figures the feed carries as text, in feed order.
FIGURE_COLUMNS = [
    "top_speed_kmh",
    "battery_capacity_kWh",
    "number_of_cells",
    "torque_nm",
    "efficiency_wh_per_km",
    "range_km",
    "acceleration_0_100_s",
    "fast_charging_power_kw_dc",
    "towing_capacity_kg",
    "cargo_volume_l",
    "seats",
    "length_mm",
    "width_mm",
    "height_mm",
]

# Feed columns in file order, as the catalogue scraper writes them.
FEED_COLUMNS = [
    "row_id",
    "brand",
    "model",
    "top_speed_kmh",
    "battery_capacity_kWh",
    "battery_type",
    "number_of_cells",
    "torque_nm",
    "efficiency_wh_per_km",
    "range_km",
    "acceleration_0_100_s",
    "fast_charging_power_kw_dc",
    "fast_charge_port",
    "towing_capacity_kg",
    "cargo_volume_l",
    "seats",
    "drivetrain",
    "segment",
    "length_mm",
    "width_mm",
    "height_mm",
    "car_body_type",
    "source_url",
    "scraped_at",
]

# Columns the cleaning step derives and appends.
DERIVED_COLUMNS = ["segment_category", "range_per_kwh", "power_to_weight_ratio"]

# The 16 value columns of the summary export: the figures and the two ratios.
SUMMARY_COLUMNS = FIGURE_COLUMNS + ["range_per_kwh", "power_to_weight_ratio"]

# Missing-value tokens of the common CSV readers; a field exactly equal to one
# of these (case and spaces matter) is read as missing.
NA_TOKENS = [
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
]

# A figure is a plain decimal number: optional sign, digits with an optional
# point (or a point and digits), optional exponent.  Anything else is not a
# number, so units, thousands or decimal commas, underscores and words fail.
NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"

# Unicode white space (tab, line breaks, space, no-break spaces, the wide and
# narrow spaces, ideographic space), as a character class that both Java and
# RE2 regular expressions accept.
WHITESPACE_CLASS = (
    r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

# The same white space as a plain list of characters, for trimming without a
# regular expression.
WHITESPACE_CHARS = (
    "\t\n\x0b\f\r \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# Characters a plain decimal number can contain.
NUMBER_CHARS = "0123456789+-.eE"

# Separator between a segment's code and its label, as in "JC - Medium".
SEGMENT_SEPARATOR = " - "

# Short names of the figures used by the reports.
RANGE = "range_km"
SPEED = "top_speed_kmh"
BATTERY = "battery_capacity_kWh"
EFFICIENCY = "efficiency_wh_per_km"
ACCELERATION = "acceleration_0_100_s"
CHARGING = "fast_charging_power_kw_dc"
TORQUE = "torque_nm"

# Features of the market segmentation, in centroid order.
CLUSTER_FEATURES = [RANGE, SPEED, BATTERY, EFFICIENCY]
