"""Column expressions shared by the operators; all run inside the JVM."""

from stratus.functions.columns import (
    city_code_from_file,
    epoch_micros,
    epoch_seconds,
    format_figure,
    is_document_time,
    is_landing_file,
    nan_to_null,
    ntz_literal,
    parse_document_time,
    resume_date,
    timestamp_text,
)

__all__ = [
    "city_code_from_file",
    "epoch_micros",
    "epoch_seconds",
    "format_figure",
    "is_document_time",
    "is_landing_file",
    "nan_to_null",
    "ntz_literal",
    "parse_document_time",
    "resume_date",
    "timestamp_text",
]
