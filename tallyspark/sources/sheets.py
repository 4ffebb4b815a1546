"""Tally sheet files: discovery, file-name parsing, decoding and CSV records.

Sheets arrive as a table of files (`path`, `content` bytes, ...), as a
`binaryFile` scan of a folder produces. Everything is a built-in expression but
one: files with quotes (quoted commas and newlines) are split into CSV records
by Python's csv module, one small file per value.
"""

from __future__ import annotations

import csv
import io

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import udf
from pyspark.sql.types import ArrayType, StringType

from tallyspark import labels
from tallyspark.functions.columns import base_name, let, remove_all, strip
from tallyspark.sources.files import list_files, read_files
from tallyspark.sources.tables import spread


def read_sheet_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The `.csv` files below a folder as (path below it, size, modified_at, content)."""
    return read_files(list_files(spark, folder).where(F.col("path").endswith(".csv")), folder)


def load_priority(source_file: Column) -> Column:
    """0 for party-list score sheets, 1 for other party-list sheets, 2 for the rest."""
    return (
        F.when(source_file.contains(f"{labels.PARTY_LIST}_{labels.SCORES}"), F.lit(0))
        .when(source_file.contains(labels.PARTY_LIST), F.lit(1))
        .otherwise(F.lit(2))
    )


def discover_sheets(sheet_files: DataFrame) -> DataFrame:
    """CSV sheets (path ends with `.csv`, case-sensitive) with base name and load priority."""
    csvs = sheet_files.where(F.col("path").endswith(".csv")).select("path", base_name("path").alias("source_file"))
    return csvs.withColumn("priority", load_priority(F.col("source_file")).cast("int"))


def parse_sheet_names(discovered: DataFrame, year: str = labels.DEFAULT_YEAR) -> DataFrame:
    """Location, ballot type and sheet kind from each sheet's base name.

    The name minus `.csv` is split on `_`; fewer than 5 parts is not `ok` and
    gives NULL fields. Domestic names with fewer than 7 parts parse but are
    `suspect`, since their fields land in the wrong places.
    """
    return with_name_fields(discovered.select("path", "source_file"), year)


def with_name_fields(files: DataFrame, year: str = labels.DEFAULT_YEAR) -> DataFrame:
    """`files` with the fields that `parse_sheet_names` reads from each `source_file`."""
    stem = F.regexp_replace(F.col("source_file"), r"\.csv$", "")
    fields = let(F.split(stem, "_", -1), lambda parts: _name_fields(parts, year))
    return files.select("*", fields.alias("__f")).select(*files.columns, "__f.*")


def _name_fields(parts: Column, year: str) -> Column:
    n = F.size(parts)

    def part(i: int) -> Column:
        return F.get(parts, F.lit(i))

    def from_end(k: int) -> Column:
        return F.get(parts, n - F.lit(k))

    ok = n >= 5
    outside = part(2) == F.lit(labels.OUTSIDE_MARK)
    fields = {
        "province": strip(remove_all(part(0), labels.PROVINCE_PREFIXES)),
        "area": strip(remove_all(part(1), labels.AREA_PREFIXES)),
        "district": F.when(outside, F.lit("")).otherwise(strip(remove_all(part(2), labels.DISTRICT_PREFIXES))),
        "subdistrict": F.when(outside, F.lit("")).otherwise(strip(remove_all(part(3), labels.SUBDISTRICT_PREFIXES))),
        "unit": F.when(outside, strip(remove_all(from_end(3), labels.OUTSIDE_UNIT_PREFIXES))).otherwise(
            strip(remove_all(part(4), labels.UNIT_PREFIXES))
        ),
        "election_type": strip(from_end(2)),
        "file_type": strip(from_end(1)),
        "is_outside": outside,
        "year": F.lit(year),
    }
    cols = [F.when(ok, expr).alias(name) for name, expr in fields.items()]
    return F.struct(ok.alias("ok"), *cols, (ok & ~outside & (n < 7)).alias("suspect"))


def decode_sheets(sheet_files: DataFrame) -> DataFrame:
    """Each file's text as UTF-8 with a leading BOM removed; NULL when the bytes are not UTF-8."""
    raw = F.col("content").cast("string")
    valid = F.expr("is_valid_utf8(cast(content as string))")
    return sheet_files.select("path", F.when(valid, F.regexp_replace(raw, "^\ufeff", "")).alias("text"))


@udf(ArrayType(ArrayType(StringType())), useArrow=False)
def _quoted_records(text):
    if text is None:
        return None
    csv.field_size_limit(1 << 31)  # a cell may be as long as its file
    return [rec for rec in csv.reader(io.StringIO(text, newline="")) if rec]


def csv_records(text: Column) -> Column:
    """CSV records of each text (comma, double quotes, quoted newlines); blank lines skipped.

    Only texts with a quote need Python, which gets few of them at a time, so
    its memory does not depend on the number of files.
    """
    lines = F.filter(F.split(text, r"\r\n|\r|\n", -1), lambda line: line != "")
    plain = F.transform(lines, lambda line: F.split(line, ",", -1))
    return F.coalesce(_quoted_records(F.when(text.contains('"'), text)), plain)


# Column names each sheet layout binds, by exact header text.
_CHECK_BINDING = {"label": labels.CHECK_LABEL_COL, "value": labels.CHECK_VALUE_COL}
_PARTY_BINDING = {"number": labels.NUMBER_COL, "name": labels.PARTY_NAME_COL, "value": labels.SCORE_COL}
_CANDIDATE_BINDING = {
    "number": labels.NUMBER_COL,
    "name": labels.CANDIDATE_NAME_COL,
    "party": labels.PARTY_COL,
    "value": labels.SCORE_COL,
}
LINE_FIELDS = ("label", "number", "name", "party", "value")


def sheet_kind(source_file: Column) -> Column:
    """Last `_` part of the base name minus `.csv`."""
    return F.regexp_extract(source_file, r"([^_]*)\.csv$", 1)


def sheet_type(source_file: Column) -> Column:
    """Second-last `_` part of the base name."""
    return F.regexp_extract(source_file, r"([^_]*)_[^_]*\.csv$", 1)


def sheet_records(sheet_files: DataFrame) -> DataFrame:
    """One row per discovered sheet: kind, type, decoded flag, header and data records."""
    decoded = decode_sheets(spread(sheet_files.where(F.col("path").endswith(".csv")), "path"))
    name = base_name("path").alias("source_file")
    recs = decoded.select("path", name, F.col("text").isNotNull().alias("decodable"), csv_records(F.col("text")).alias("records"))
    return recs.select(
        "path",
        "source_file",
        load_priority(F.col("source_file")).cast("int").alias("priority"),
        sheet_kind(F.col("source_file")).alias("kind"),
        sheet_type(F.col("source_file")).alias("type"),
        "decodable",
        F.get(F.col("records"), 0).alias("header"),
        F.slice(F.col("records"), 2, F.greatest(F.size("records") - 1, F.lit(0))).alias("data"),
    )


def _bound(header: Column, record: Column, column_name: str) -> Column:
    idx = F.array_position(header, F.lit(column_name))
    cell = F.when(idx > 0, F.get(record, (idx - 1).cast("int")))
    return F.when(cell != "", cell)


def _binding_expr(field: str) -> Column:
    check = _CHECK_BINDING.get(field)
    party = _PARTY_BINDING.get(field)
    cand = _CANDIDATE_BINDING.get(field)
    h, r = F.col("header"), F.col("rec")
    null = F.lit(None).cast("string")
    return (
        F.when(F.col("kind") == labels.CHECK, _bound(h, r, check) if check else null)
        .when(
            (F.col("kind") == labels.SCORES) & (F.col("type") == labels.PARTY_LIST), _bound(h, r, party) if party else null
        )
        .when(F.col("kind") == labels.SCORES, _bound(h, r, cand) if cand else null)
    )


def sheet_lines(records: DataFrame, *also: str) -> DataFrame:
    """Data records bound to (label, number, name, party, value) by header name; other kinds give no rows.

    `also` names further columns of `records` to keep.
    """
    known = records.where(F.col("kind").isin(labels.CHECK, labels.SCORES))
    exploded = known.select(
        "source_file", "path", "priority", "kind", "type", "header", *also, F.posexplode("data").alias("row_no", "rec")
    )
    return exploded.select(
        "source_file",
        "path",
        "priority",
        "kind",
        "type",
        F.col("row_no").cast("int").alias("row_no"),
        *[_binding_expr(f).alias(f) for f in LINE_FIELDS],
        *also,
    )


def read_sheets(sheet_files: DataFrame) -> DataFrame:
    """Every discovered sheet's data records as all-string rows bound by header name."""
    return sheet_lines(sheet_records(sheet_files)).select("source_file", "path", "row_no", *LINE_FIELDS)


def required_columns_missing(kind: Column, type_: Column, header: Column, n_data: Column) -> Column:
    """True when a sheet lacks a column its kind needs (scores sheets only when they have data)."""

    def lacks(*names: str) -> Column:
        cond = F.lit(False)
        for name in names:
            cond = cond | ~F.coalesce(F.array_contains(header, F.lit(name)), F.lit(False))
        return cond

    return (
        F.when(kind == labels.CHECK, lacks(*labels.CHECK_HEADER))
        .when((kind == labels.SCORES) & (n_data > 0) & (type_ == labels.PARTY_LIST), lacks(*labels.PARTY_LIST_HEADER))
        .when((kind == labels.SCORES) & (n_data > 0), lacks(*labels.CONSTITUENCY_HEADER))
        .otherwise(F.lit(False))
    )
