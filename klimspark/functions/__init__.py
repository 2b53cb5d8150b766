"""Column expressions used across the library (all JVM-side, codegen-able)."""

from klimspark.functions.columns import (
    EXACT,
    calendar_parts,
    day_offset,
    exact,
    exact_to_double,
    gauss,
    haversine_km,
    is_usable,
    round_half_away,
    second_of_day,
    within_years,
    year_month_label,
)
