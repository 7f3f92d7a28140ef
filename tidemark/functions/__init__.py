"""Column expressions shared by the jobs. All are built-in Spark expressions."""

from tidemark.functions.text import (clean_event_type, clean_region, page_path, url_param,
                                     url_path)
from tidemark.functions.time import (elapsed_days, elapsed_hours, elapsed_seconds, format_day,
                                     format_instant, utc_midnight)

__all__ = ["clean_event_type", "clean_region", "page_path", "url_param", "url_path",
           "elapsed_days", "elapsed_hours", "elapsed_seconds", "format_day",
           "format_instant", "utc_midnight"]
