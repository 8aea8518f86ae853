"""Column expressions shared by the jobs; all are built-in Spark SQL functions."""

from marquee.functions.columns import (
    blank,
    iso_micros,
    minmax_scaled,
    parse_genre_list,
    round6,
    strip_ws,
    tokens,
    truncate_text,
)
