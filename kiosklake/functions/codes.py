"""Code to label lookups, applied as native map lookups inside generated code."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from kiosklake.functions.columns import col_of

# Order channel codes.
CHANNELS = {0: "Kiosk", 1: "OnlineOrdering", 2: "External"}

# Organisation status and kiosk mode codes that mean live.
ORGANIZATION_STATUS = {2: "Live"}
KIOSK_MODES = {1: "Live"}


def decode(c, mapping: dict) -> Column:
    """Label of a code from ``mapping``; unknown codes and NULL give NULL."""
    lookup = F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])
    return F.try_element_at(lookup, col_of(c))
