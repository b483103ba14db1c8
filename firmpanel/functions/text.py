"""Text helpers."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def source_tag(archive: Column) -> Column:
    """First two dash-separated parts of an archive name: ``data-10012024-structure-1.zip`` -> ``data-10012024``."""
    return F.substring_index(archive, "-", 2)
