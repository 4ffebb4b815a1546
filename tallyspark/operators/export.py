"""Rendering validated OCR forms back into CHECK and SCORES CSV sheets, placing
them in a district/subdistrict folder tree, and reporting missing sheets.

A sheet is rendered by grouping one form's entries (a template's worth of
rows) and joining its lines in item order, so every form is one small group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark import labels
from tallyspark.functions.columns import remove_all

BOM = "\ufeff"


def csv_field(c: Column) -> Column:
    """A CSV field: quoted (with doubled quotes) only when it holds a comma, quote or newline; NULL is empty."""
    v = F.coalesce(c.cast("string"), F.lit(""))
    quoted = F.concat(F.lit('"'), F.replace(v, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(v.rlike('[,"\r\n]'), quoted).otherwise(v)


def sheet_name(unit_id: Column, election_type: Column, kind: str | Column) -> Column:
    """Conventional sheet name `<unit_id>_<type>_<kind>.csv`, the same for export and publishing."""
    k = F.lit(kind) if isinstance(kind, str) else kind
    return F.concat(unit_id, F.lit("_"), election_type, F.lit("_"), k, F.lit(".csv"))


def unit_of_form(form_id: Column) -> Column:
    return F.regexp_replace(form_id, r"_[^_]*$", "")


def export_sheets(read_entries: DataFrame) -> DataFrame:
    """Per form, a CHECK and a SCORES sheet: BOM, header, one line per template item by item_no, LF endings."""
    typ = F.col("election_type")
    is_check = F.col("section") == labels.CHECK
    line = (
        F.when(is_check, F.concat_ws(",", csv_field(F.col("label")), csv_field(F.col("digit"))))
        .when(typ == labels.PARTY_LIST, F.concat_ws(",", csv_field(F.col("item_no")), csv_field(F.col("label")), csv_field(F.col("digit"))))
        .otherwise(
            F.concat_ws(",", csv_field(F.col("item_no")), csv_field(F.col("label")), csv_field(F.col("party")), csv_field(F.col("digit")))
        )
    )
    kinds = F.array(F.lit(labels.CHECK), F.lit(labels.SCORES))
    forms = read_entries.select("form_id", "election_type").distinct().select("form_id", "election_type", F.explode(kinds).alias("kind"))
    lines = read_entries.select(
        "form_id", F.when(is_check, F.lit(labels.CHECK)).otherwise(F.lit(labels.SCORES)).alias("kind"), "item_no", line.alias("line")
    )
    bodies = lines.groupBy("form_id", "kind").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("item_no", "line"))), lambda x: F.concat(x["line"], F.lit("\n"))), "").alias("body")
    )
    header = (
        F.when(F.col("kind") == labels.CHECK, F.lit(",".join(labels.CHECK_HEADER)))
        .when(F.col("election_type") == labels.PARTY_LIST, F.lit(",".join(labels.PARTY_LIST_HEADER)))
        .otherwise(F.lit(",".join(labels.CONSTITUENCY_HEADER)))
    )
    j = forms.join(bodies, ["form_id", "kind"], "left")
    return j.select(
        "form_id",
        F.concat(F.col("form_id"), F.lit("_"), F.col("kind"), F.lit(".csv")).alias("source_file"),
        F.concat(F.lit(BOM), header, F.lit("\n"), F.coalesce(F.col("body"), F.lit(""))).alias("content"),
    )


def target_path(unit_id: Column, source_file: Column) -> Column:
    """`<district>/<subdistrict>/<sheet>` for a domestic unit id; out-of-area sets go under the out-of-area mark."""
    parts = F.split(unit_id, "_", -1)
    district = remove_all(F.get(parts, 2), labels.DISTRICT_PREFIXES)
    subdistrict = remove_all(F.get(parts, 3), labels.SUBDISTRICT_PREFIXES)
    domestic = (F.size(parts) == 5) & F.get(parts, 2).startswith(labels.DISTRICT_PREFIXES[0])
    return F.when(domestic, F.concat_ws("/", district, subdistrict, source_file)).otherwise(
        F.concat_ws("/", F.lit(labels.OUTSIDE_MARK), source_file)
    )


def expected_sheets(manifest: DataFrame) -> DataFrame:
    """Every manifest unit times the two ballot types and two sheet kinds."""
    units = manifest.select("unit_id").distinct()
    types = F.array(*[F.lit(t) for t in labels.BALLOT_TYPES])
    kinds = F.array(*[F.lit(k) for k in labels.SHEET_KINDS])
    per_type = units.select("unit_id", F.explode(types).alias("election_type"))
    per_kind = per_type.select("unit_id", "election_type", F.explode(kinds).alias("kind"))
    return per_kind.select("unit_id", sheet_name(F.col("unit_id"), F.col("election_type"), F.col("kind")).alias("source_file"))


def publish_sheets(manifest: DataFrame, exported: DataFrame) -> DataFrame:
    """Each expected sheet of each manifest unit, whether it was exported, and its target path."""
    made = exported.select("source_file", F.lit(True).alias("found"))
    j = expected_sheets(manifest).join(made, "source_file", "left")
    return j.select(
        "unit_id", "source_file", F.coalesce(F.col("found"), F.lit(False)).alias("found"), target_path(F.col("unit_id"), F.col("source_file")).alias("target_path")
    )


def forms_to_sheets(manifest: DataFrame, form_ids: DataFrame, exported: DataFrame) -> DataFrame:
    """Expected sheets with whether they were exported and their content (NULL when missing).

    Expected: every manifest unit times two ballot types and two kinds, and
    both kinds of every form that has OCR responses (`form_ids`).
    """
    kinds = F.array(*[F.lit(k) for k in labels.SHEET_KINDS])
    per_kind = form_ids.select("form_id").distinct().select("form_id", F.explode(kinds).alias("kind"))
    of_forms = per_kind.select(
        unit_of_form(F.col("form_id")).alias("unit_id"),
        F.concat(F.col("form_id"), F.lit("_"), F.col("kind"), F.lit(".csv")).alias("source_file"),
    )
    expected = expected_sheets(manifest).unionByName(of_forms).dropDuplicates(["source_file"])
    made = exported.select("source_file", "content")
    j = expected.join(made, "source_file", "left")
    return j.select("unit_id", "source_file", F.col("content").isNotNull().alias("found"), "content")
