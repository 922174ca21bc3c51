"""Column expressions used by the listing jobs; all run inside the JVM."""

from rentlens.functions.listing import (
    amenity_text,
    days_since_epoch,
    flatten_string_arrays,
    format_coordinate,
    hash_bucket,
    log_offset,
    normalize_postal_code,
    parse_percent,
    parse_ymd,
    policy_rank,
    postal_code_shape_ok,
    price_from_log,
    yes_no_flag,
)
