"""Register members to typed monthly rows, rejects and delivery reports.

A member (one ``(archive, member)`` pair) is read once even when it was delivered several times:
the copy received first is used. A member is rejected whole when its body is not well-formed XML
(``not_xml``) or when a record that passes the keep rules carries an impossible status date or a
non-empty impossible inclusion date (``bad_date``). Records are kept when they describe a legal
entity (kind ``1``), have a status date and a first legal-entity child with a taxpayer id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F
from firmpanel.functions.text import source_tag
from firmpanel.sources.members import parse_members

# Numbers as Python's float() reads them after trimming: decimals, exponents, nan and infinities.
_NUMBER = r"(?i)^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|nan|inf|infinity)$"


def _nonempty(c: Column) -> Column:
    return F.coalesce(c != F.lit(""), F.lit(False))


def _kept(r: Column) -> Column:
    return F.coalesce(r["kind"] == F.lit("1"), F.lit(False)) & _nonempty(r["status_date"]) & _nonempty(r["inn"])


def parse_headcount(text: Column) -> Column:
    """Headcount text to a number: surrounding whitespace ignored, anything else unreadable is null."""
    trimmed = F.regexp_replace(text, r"^\s+|\s+$", "")
    return F.when(trimmed.rlike(_NUMBER), trimmed.try_cast("double"))


def rejects(outcomes: DataFrame) -> DataFrame:
    """Rejected members with the kind of failure and the parser message."""
    return (outcomes.where(F.col("reason").isNotNull())
            .select("archive", "member", "reason", "error", "received_at", "source_tag"))


def archive_summary(outcomes: DataFrame) -> DataFrame:
    """Per archive: source tag, distinct members, rejected members, ingested rows, first arrival."""
    kept_rows = F.when(F.col("reason").isNull(), F.size(F.filter("records", _kept))).otherwise(0)
    return (outcomes.groupBy("archive")
            .agg(F.count("*").alias("members"),
                 F.count("reason").alias("rejected"),
                 F.sum(kept_rows).cast("bigint").alias("rows"),
                 F.min("received_at").alias("first_received"))
            .select("archive", source_tag(F.col("archive")).alias("source_tag"),
                    "members", "rejected", "rows", "first_received"))
