"""Column expressions: payload scrubbing, number grammar, times and cells."""

from shipwx.functions.geo import great_circle_km, signed_degrees, truncate_cell, text_to_cell
from shipwx.functions.text import NUMBER_GRAMMAR, is_json, parse_unsigned_number, scrub_noise
from shipwx.functions.time import (
    epoch_micros,
    epoch_text_to_timestamp,
    hour_key_to_timestamp,
    hour_start,
    iso_text_to_timestamp,
)

__all__ = [
    "NUMBER_GRAMMAR",
    "epoch_micros",
    "epoch_text_to_timestamp",
    "great_circle_km",
    "hour_key_to_timestamp",
    "hour_start",
    "is_json",
    "iso_text_to_timestamp",
    "parse_unsigned_number",
    "scrub_noise",
    "signed_degrees",
    "text_to_cell",
    "truncate_cell",
]
