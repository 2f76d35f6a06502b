"""Code tables decoded with plain CASE expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Registration source codes of the member registration log.
REG_SOURCE_NAMES = {"1": "PC", "2": "Mobile", "3": "App", "4": "WeChat"}
# Channel codes of the registration topic (not the same codes as above).
STREAM_CHANNEL_NAMES = {"1": "pc", "2": "APP"}
# Score bands of the paper reports: (lower bound exclusive except the first, upper inclusive, label).
SCORE_BANDS = [(0, 20, "0-20"), (20, 40, "20-40"), (40, 60, "40-60"), (60, 80, "60-80"), (80, 100, "80-100")]


def _decode(code: Column, names: dict[str, str], other: str) -> Column:
    expr = None
    for key, name in names.items():
        expr = F.when(code == key, name) if expr is None else expr.when(code == key, name)
    return expr.otherwise(other)


def decode_reg_source(regsource: Column) -> Column:
    """Name of a registration source; unknown codes and NULL give ``other``."""
    return _decode(regsource, REG_SOURCE_NAMES, "other")


def decode_stream_channel(code: Column) -> Column:
    """Name of a registration-topic channel; anything else gives ``other``."""
    return _decode(code, STREAM_CHANNEL_NAMES, "other")


def score_segment(score: Column) -> Column:
    """Band label of a score: [0,20], (20,40], ... (80,100]; otherwise NULL."""
    low, high, label = SCORE_BANDS[0]
    expr = F.when((score >= low) & (score <= high), label)
    for low, high, label in SCORE_BANDS[1:]:
        expr = expr.when((score > low) & (score <= high), label)
    return expr
