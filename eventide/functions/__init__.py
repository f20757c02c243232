"""Column expressions shared by the operators: text, numbers and time."""

from eventide.functions.text import (
    java_split,
    java_trim,
    parse_java_long,
    tokens,
)
from eventide.functions.time import (
    epoch_millis,
    parse_local_time,
    parse_time_millis,
    utc_day,
    utc_format,
    utc_hour_start,
    utc_minute_key,
    window_bounds,
)
