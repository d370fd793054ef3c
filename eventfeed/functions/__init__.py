"""Column expressions: time text and arithmetic, strict value parsing, field access."""

from eventfeed.functions.fields import field, field_names, fields_map, is_dynamic
from eventfeed.functions.times import (
    add_seconds,
    epoch_ms,
    floor_to_window,
    format_bound,
    format_event_time,
    parse_bound,
    parse_event_time,
    seconds_between,
)
from eventfeed.functions.values import serial_number, strict_decimal, strict_int

__all__ = [
    "add_seconds", "epoch_ms", "field", "field_names", "fields_map", "floor_to_window",
    "format_bound", "format_event_time", "is_dynamic", "parse_bound", "parse_event_time",
    "seconds_between", "serial_number", "strict_decimal", "strict_int",
]
