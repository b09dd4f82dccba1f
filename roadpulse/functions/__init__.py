"""Scalar Column functions shared by batch and streaming jobs."""

from roadpulse.functions.scalars import (
    decode_payload,
    encode_json,
    epoch_to_timestamp,
    format_reading,
    is_blank,
    percent_slow,
    text_to_timestamp,
    time_key,
)

__all__ = [
    "decode_payload",
    "encode_json",
    "epoch_to_timestamp",
    "format_reading",
    "is_blank",
    "percent_slow",
    "text_to_timestamp",
    "time_key",
]
