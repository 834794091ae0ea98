"""Column-to-Column functions: parsing, type conformance, rates and keys."""

from roadledger.functions.numeric import (
    blank_to_null,
    concat_key,
    conform_number,
    fails_conformance,
    rate,
    round_half_away,
)
from roadledger.functions.timestamps import (
    iso_day_of_week,
    ntz_micros,
    parse_day_first_timestamp,
    whole_days_between,
)

__all__ = [
    "blank_to_null",
    "concat_key",
    "conform_number",
    "fails_conformance",
    "iso_day_of_week",
    "ntz_micros",
    "parse_day_first_timestamp",
    "rate",
    "round_half_away",
    "whole_days_between",
]
