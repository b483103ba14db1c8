"""Declared layouts of the register and statement datasets."""

from __future__ import annotations

from pyspark.sql import types as T

# Monthly register row as the ingest writes it: nine typed columns.
SNAPSHOT_CORE = T.StructType([
    T.StructField("inn", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("inclusion_date", T.DateType()),
    T.StructField("category", T.StringType()),
    T.StructField("sign_new", T.StringType()),
    T.StructField("sign_social", T.StringType()),
    T.StructField("headcount", T.DoubleType()),
    T.StructField("license", T.StringType()),
])

# The wide register layout: the core columns plus region and industry codes, in this order.
SNAPSHOT_WIDE = T.StructType([
    T.StructField("inn", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("inclusion_date", T.DateType()),
    T.StructField("region", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("sign_new", T.StringType()),
    T.StructField("sign_social", T.StringType()),
    T.StructField("headcount", T.DoubleType()),
    T.StructField("main_OKVED", T.StringType()),
    T.StructField("other_OKVED", T.ArrayType(T.StringType())),
    T.StructField("license", T.StringType()),
])

SNAPSHOT_COLUMNS = [f.name for f in SNAPSHOT_WIDE.fields] + ["source_tag"]

# Ingest output: the core columns and the tag of the archive they came from.
INGEST_COLUMNS = [f.name for f in SNAPSHOT_CORE.fields] + ["source_tag"]

# One delivered archive member.
MEMBER_SCHEMA = T.StructType([
    T.StructField("archive", T.StringType()),
    T.StructField("member", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("body", T.BinaryType()),
])

# Statement descriptors kept by the cohort extract, in output order.
STATEMENT_DESCRIPTORS = [
    "year", "inn", "region", "creation_date", "dissolution_date", "age", "okved_section", "okved",
    "okopf", "okfc", "oktmo", "filed", "imputed", "simplified", "articulated", "totals_adjustment",
    "outlier",
]

# Statement line codes kept by the cohort extract (balance sheet 1xxx, income statement 2xxx).
STATEMENT_LINE_CODES = [
    1100, 1110, 1120, 1130, 1140, 1150, 1160, 1170, 1180, 1190, 1200, 1210, 1220, 1230, 1240, 1250,
    1260, 1300, 1370, 1400, 1410, 1420, 1430, 1450, 1500, 1510, 1520, 1530, 1540, 1550, 1600, 1700,
    2100, 2110, 2120, 2200, 2210, 2220, 2300, 2330, 2340, 2350, 2400,
]
STATEMENT_LINES = [f"line_{code}" for code in STATEMENT_LINE_CODES]
COHORT_COLUMNS = STATEMENT_DESCRIPTORS + STATEMENT_LINES

# Firm-year roll-up, in output order.
FIRM_YEAR_COLUMNS = [
    "inn", "year", "first_month", "last_month", "previous_start_date", "region", "prefer_category",
    "category_trend", "sign_new", "sign_social", "headcount_1h", "headcount_2h", "main_okved",
    "has_license",
]

# Taxpayer id used in the register for records without a real id.
PLACEHOLDER_INN = "0000000000"
