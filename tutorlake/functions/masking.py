"""Masking of personal fields in member records.

This hides names, phone numbers and passwords from casual readers of the
cleaned tables.  It is masking, not anonymization: e-mail, address, QQ id and
IP stay in clear, as in the source system.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def mask_fullname(name: Column) -> Column:
    """First character followed by ``XX``; an empty name gives ``XX``."""
    return F.when(name.isNotNull(), F.concat(F.substring(name, 1, 1), F.lit("XX")))


def mask_phone(phone: Column) -> Column:
    """Each run of 11 digits, left to right, keeps its first 3 and last 4."""
    return F.regexp_replace(phone, r"([0-9]{3})[0-9]{4}([0-9]{4})", r"$1****$2")


def mask_password(password: Column) -> Column:
    """Any password becomes six stars."""
    return F.when(password.isNotNull(), F.lit("******"))
