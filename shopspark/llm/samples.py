"""Which rows models learn from."""

from __future__ import annotations

from pyspark.sql import functions as F


def held_out(column: str, folds: int):
    """Whether a row is kept from training: the CRC-32 of its id's text is a multiple of ``folds``."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit(""))) % folds == 0
