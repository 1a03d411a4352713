"""Parse raw daily CSV lines into typed reports, with a quarantine of bad lines.

Input is one row per raw line: ``line_id, src_file, line_no, line``. Parsing
is built-in column expressions only (regular expressions and ``from_csv``),
so it runs in generated code on every executor and never infers a schema.

Rules: strip one trailing carriage return and a leading byte order mark;
skip header and empty lines; split on commas outside double quotes (a
doubled quote is a quote). A line is good with exactly 17 fields, an MMSI of
digits, a real time written YYYY-MM-DDTHH:MM:SS (UTC), LAT in [-90, 91] and
LON in [-180, 181] as plain decimals. Other numbers that are not plain
decimals become NULL; type, status and cargo go through a number to int.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wakeline.sources.tables import REPORT_SCHEMA

# Column names of a daily report file, in file order.
HEADER = ("MMSI,BaseDateTime,LAT,LON,SOG,COG,Heading,VesselName,IMO,CallSign,VesselType,Status,"
          "Length,Width,Draft,Cargo,TransceiverClass")
FIELDS = HEADER.split(",")
NUMBER = r"^-?[0-9]+(\.[0-9]+)?\z"
TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# Possessive, so that a long quoted field takes no stack.
QUOTED = r'"(?:[^"]++|"")*+"'

PARSED_COLUMNS = ["line_id", "src_file"] + FIELDS
_RAW_SCHEMA = ", ".join(f"`{f}` STRING" for f in FIELDS)


def _clean(line: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(line, "\r\\z", ""), "^\ufeff", "")


def _field_count(text: Column) -> Column:
    unquoted = F.regexp_replace(text, QUOTED, "")
    return F.length(unquoted) - F.length(F.regexp_replace(unquoted, ",", "")) + F.lit(1)


def _number(c: Column) -> Column:
    return F.when(c.rlike(NUMBER), c.cast("double"))


def _utc_time(c: Column) -> Column:
    # An explicit zone makes the result independent of the session time zone.
    return F.when(c.rlike(TIME), F.try_to_timestamp(F.concat(c, F.lit("Z")), F.lit("yyyy-MM-dd'T'HH:mm:ssX")))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every non-header, non-empty line with its raw fields and the first failing check (or NULL)."""
    text = _clean(F.col("line"))
    staged = (
        lines.select("line_id", "src_file", "line_no", text.alias("_text"))
        .where((F.col("_text") != "") & (F.col("_text") != HEADER))
        .withColumn("_nfields", _field_count(F.col("_text")))
    )
    # A generator, as Spark would otherwise parse the line again for each field.
    fields = F.from_csv(F.col("_text"), _RAW_SCHEMA, {"quote": '"', "escape": '"', "mode": "PERMISSIVE"})
    staged = staged.select("*", F.explode(F.array(fields)).alias("_raw"))
    raw = {f: F.col(f"_raw.{f}") for f in FIELDS}
    lat, lon = _number(raw["LAT"]), _number(raw["LON"])
    reason = (
        F.when(F.col("_nfields") != len(FIELDS), "fields")
        .when(~F.coalesce(raw["MMSI"].rlike(r"^[0-9]+$"), F.lit(False)) | raw["MMSI"].try_cast("bigint").isNull(), "mmsi")
        .when(_utc_time(raw["BaseDateTime"]).isNull(), "time")
        .when(lat.isNull() | (lat < -90.0) | (lat > 91.0), "lat")
        .when(lon.isNull() | (lon < -180.0) | (lon > 181.0), "lon")
    )
    return staged.withColumn("reason", reason)


def _typed(raw: dict[str, Column]) -> list[Column]:
    out = []
    for field in REPORT_SCHEMA.fields:
        c = raw[field.name]
        if field.name == "MMSI":
            v = c.try_cast("bigint")
        elif field.name == "BaseDateTime":
            v = _utc_time(c)
        elif isinstance(field.dataType, T.DoubleType):
            v = _number(c)
        elif isinstance(field.dataType, T.IntegerType):
            v = _number(c).try_cast("int")
        else:
            v = c
        out.append(v.cast(field.dataType).alias(field.name))
    return out


def typed_lines(lines: DataFrame) -> DataFrame:
    """All lines parsed once: ids, the 17 typed report columns, and the reason for rejecting a line or NULL."""
    classified = classify_lines(lines)
    return classified.select("line_id", "src_file", "line_no", *_typed({f: F.col(f"_raw.{f}") for f in FIELDS}), "reason")


def parse_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(parsed reports, quarantine) from raw lines.

    Parsed rows carry ``line_id, src_file`` and the 17 typed report columns;
    the quarantine holds ``line_id, src_file, line_no, reason``.
    """
    return split_lines(typed_lines(lines))


def split_lines(typed: DataFrame) -> tuple[DataFrame, DataFrame]:
    good = typed.where("reason is null").select(*PARSED_COLUMNS)
    bad = typed.where("reason is not null").select("line_id", "src_file", "line_no", "reason")
    return good, bad
