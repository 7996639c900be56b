"""Column expressions used across the jobs (all JVM-side built-ins)."""

from larkspur.functions.columns import (bitmap_offset, event_ts, floor_div,
                                        hour_end, is_exactly, is_view,
                                        plain_integer, utc_day, utc_text)

__all__ = ["bitmap_offset", "event_ts", "floor_div", "hour_end", "is_exactly",
           "is_view", "plain_integer", "utc_day", "utc_text"]
