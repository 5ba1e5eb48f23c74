"""Column-level functions: JVM-side expressions, no Python per row."""

from .barrier import pinned
from .parsing import DATE_FORMATS, parse_date, parse_decimal, parse_int, split_fields
from .text import (
    NO_PROTOCOL,
    SPECIAL_CHARS,
    clean_text,
    composite_key,
    register_text_cleaner,
    render_line,
    tokenize,
    url_protocol,
)

__all__ = [
    "DATE_FORMATS",
    "NO_PROTOCOL",
    "SPECIAL_CHARS",
    "clean_text",
    "composite_key",
    "parse_date",
    "parse_decimal",
    "parse_int",
    "pinned",
    "register_text_cleaner",
    "render_line",
    "split_fields",
    "tokenize",
    "url_protocol",
]
