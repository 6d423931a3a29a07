"""Column expressions: event-time parsing, measures and the message codec.

Everything here returns a ``Column`` built from Spark's own functions, so it
runs inside whole-stage generated code with no Python in the data path.
"""

from roadpulse.functions.event_time import (
    ISO_EVENT_TIME,
    RUSH_HOURS,
    event_date,
    event_hour,
    format_iso,
    hour_of_day,
    hour_start,
    is_rush_hour,
    utc_date,
    utc_micros,
    wall_clock,
)
from roadpulse.functions.measures import (
    OCCUPANCY_CAP,
    OCCUPANCY_FACTOR,
    estimated_occupancy,
    rounded_speed,
    exact_speed,
    speed_mean,
)
from roadpulse.functions.messages import (
    decoded_fields,
    decoded_reading,
    encoded_reading,
    event_time_text,
    is_object,
    line_member,
    message_text,
    one_line,
    parse_document,
    parse_line,
    routing_reason,
    zone_text,
)

__all__ = [
    "ISO_EVENT_TIME",
    "OCCUPANCY_CAP",
    "OCCUPANCY_FACTOR",
    "RUSH_HOURS",
    "decoded_fields",
    "decoded_reading",
    "encoded_reading",
    "estimated_occupancy",
    "event_date",
    "event_hour",
    "event_time_text",
    "format_iso",
    "hour_of_day",
    "hour_start",
    "is_object",
    "is_rush_hour",
    "line_member",
    "message_text",
    "one_line",
    "parse_document",
    "parse_line",
    "rounded_speed",
    "routing_reason",
    "exact_speed",
    "speed_mean",
    "utc_date",
    "utc_micros",
    "wall_clock",
    "zone_text",
]
