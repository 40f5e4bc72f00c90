"""Schemas and fixed vocabulary of the container-movement data model."""

from __future__ import annotations

from pyspark.sql import types as T

# The fourteen columns every status-log export must carry (all kept as text).
RAW_COLUMNS = (
    "NO_HISTORY",
    "NO_CONTAINER",
    "BOOKNO",
    "CTGLSTATUS",
    "CTSTAMP",
    "PREV_TGLSTATUS",
    "PREV_STATE",
    "CURRSTATE",
    "CURRPORT",
    "CURRCY",
    "CONT_TYPE",
    "CONTGRADE",
    "CARGOALIAS",
    "VVOY_",
)

# Row lineage carried next to the raw columns: export file name and line number.
LINEAGE_COLUMNS = ("source_file", "source_line")

RAW_SCHEMA = T.StructType(
    [T.StructField("source_file", T.StringType()), T.StructField("source_line", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in RAW_COLUMNS]
)

# The stored event fact, in stored column order.
FACT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("container_no", T.StringType()),
        T.StructField("booking_no", T.StringType()),
        T.StructField("activity_date", T.TimestampNTZType()),
        T.StructField("activity_month", T.StringType()),
        T.StructField("updated_at", T.TimestampNTZType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("previous_date", T.TimestampNTZType()),
        T.StructField("port", T.StringType()),
        T.StructField("cy", T.StringType()),
        T.StructField("vessel_voyage", T.StringType()),
        T.StructField("prev_state", T.StringType()),
        T.StructField("curr_state", T.StringType()),
        T.StructField("cargo", T.StringType()),
        T.StructField("container_type", T.StringType()),
        T.StructField("size_ft", T.ShortType()),
        T.StructField("size_group", T.StringType()),
        T.StructField("grade", T.StringType()),
        T.StructField("quantity", T.ByteType()),
        T.StructField("teu", T.ByteType()),
        T.StructField("activity_name", T.StringType()),
        T.StructField("activity_group", T.StringType()),
        T.StructField("load_condition", T.StringType()),
        T.StructField("is_transshipment", T.BooleanType()),
        T.StructField("movement_scope", T.StringType()),
        T.StructField("is_vessel_arrival", T.BooleanType()),
    ]
)
FACT_COLUMNS = tuple(f.name for f in FACT_SCHEMA.fields)
MONTH_COLUMN = "activity_month"

RULES_SCHEMA = T.StructType(
    [
        T.StructField("prev_state", T.StringType()),
        T.StructField("curr_state", T.StringType()),
        T.StructField("activity_name", T.StringType()),
        T.StructField("activity_group", T.StringType()),
        T.StructField("load_condition", T.StringType()),
        T.StructField("is_transshipment", T.BooleanType()),
    ]
)

# Defaults for text that is missing after cleaning.
UNKNOWN = "UNKNOWN"
UNKNOWN_CARGO = "UNKNOWN CARGO"

# Values that count as missing in export text (besides empty and "-").
NULL_TOKENS = ("NA", "N/A", "NULL", "null", "nan", "NaN", "None")

# Attributes of a status transition that no rule classifies.
UNMAPPED_ACTIVITY = ("UNMAPPED", "Unmapped", "Unknown", False)

# The eight loading/discharge KPIs: column name -> activity name.
KPI_ACTIVITIES = (
    ("muat_full", "MUAT FULL"),
    ("muat_empty", "MUAT MT"),
    ("muat_full_trans", "MUAT FULL TRANSHIPMENT"),
    ("muat_empty_trans", "MUAT MT TRANSHIPMENT"),
    ("bongkar_full", "BONGKAR FULL"),
    ("bongkar_empty", "BONGKAR MT"),
    ("bongkar_full_trans", "BONGKAR FULL TRANSHIPMENT"),
    ("bongkar_empty_trans", "BONGKAR MT TRANSHIPMENT"),
)
KPI_COLUMNS = tuple(k for k, _ in KPI_ACTIVITIES) + ("vessel_arrivals",)

# Discharge activities; an event of one of these marks a vessel arrival.
ARRIVAL_ACTIVITIES = (
    "BONGKAR FULL",
    "BONGKAR MT",
    "BONGKAR FULL TRANSHIPMENT",
    "BONGKAR MT TRANSHIPMENT",
)

# Short Indonesian month names, January to December.
MONTH_NAMES = ("Jan", "Feb", "Mar", "Apr", "Mei", "Jun", "Jul", "Agu", "Sep", "Okt", "Nov", "Des")

# Trend directions (activity groups) and their series.
TREND_MODES = ("Muat", "Bongkar")
TREND_SERIES = ("Full", "Empty", "Transhipment")

# Container states shown in the composition panels, and their buckets.
COMPOSITION_STATES = ("FXD", "MXD", "FOB", "MOB")
GRADE_BUCKETS = (("A", "Grade A"), ("B", "Grade B"), ("C", "Grade C"), ("Other", "Other/Unknown"))
SIZE_BUCKETS = (("20", "20 ft"), ("40", "40 ft"), ("Other", "Other/Unknown"))

# Label for "all ports" in reports, and the word that selects all ports in filters.
ALL_PORTS_LABEL = "Semua cabang"
ALL_PORTS_WORD = "Semua"

# Catalogue wording for published / not yet published months and legacy rows.
PUBLISHED_STATUS = "Sudah refresh"
UNPUBLISHED_STATUS = "Belum refresh"
LEGACY_SOURCE = "Data lama"

# Upload screening limits.
MAX_UPLOAD_BYTES = 30_000_000
UPLOAD_EXTENSIONS = (".csv", ".xlsx")
