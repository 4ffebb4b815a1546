"""Set-based loading of tally sheets into the stored tables.

Where a row-at-a-time loader would look up each location, party and
candidate, these functions resolve whole sets with joins: pending files by an
anti join against the ledger, names by joins against the dimension tables,
and first-wins rules by `min_by` over an explicit order (priority, file,
line), so results never depend on task timing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark import labels
from tallyspark.functions.columns import remove_all, strip
from tallyspark.functions.counts import coerce_count, count_was_coerced, parse_integer
from tallyspark.sources.sheets import load_priority, parse_sheet_names, required_columns_missing, with_name_fields


def skip_processed_files(discovered: DataFrame, ledger: DataFrame, pick: Column | None = None) -> DataFrame:
    """Files still to load: base name not in the ledger, one path per base name.

    The lowest path wins unless `pick` (a column of `discovered`) orders the
    copies, e.g. by arrival.
    """
    # The ledger grows with every load, so its names are not broadcast.
    done = ledger.select(F.col("filename").alias("source_file")).hint("merge")
    pending = discovered.join(done, "source_file", "left_anti")
    chosen = F.min("path") if pick is None else F.min_by("path", pick)
    per_name = pending.groupBy("source_file").agg(chosen.alias("path"))
    return per_name.select("source_file", "path", load_priority(F.col("source_file")).cast("int").alias("priority"))


def quarantine_failed_files(pending: DataFrame, records: DataFrame) -> DataFrame:
    """Pending files that cannot be loaded, with the first rule they break."""
    names = parse_sheet_names(pending).select("source_file", "path", "ok")
    recs = records.select("path", "kind", "type", "decodable", "header", F.size("data").alias("n_data"))
    j = names.join(recs, "path", "left")
    kind = (
        F.when(~F.col("ok"), F.lit("bad_name"))
        .when(~F.coalesce(F.col("decodable"), F.lit(False)), F.lit("undecodable"))
        .when(required_columns_missing(F.col("kind"), F.col("type"), F.col("header"), F.col("n_data")), F.lit("missing_column"))
    )
    return j.select("source_file", "path", kind.alias("error_kind")).where(F.col("error_kind").isNotNull())


ERROR_TEXT = {
    "bad_name": "file name has fewer than 5 '_'-separated parts",
    "undecodable": "content is not valid UTF-8",
    "missing_column": "header lacks a column the sheet kind needs",
}


def failure_rows(failed: DataFrame) -> DataFrame:
    """Failure log rows (ts, filename, path, error)."""
    text = F.lit(None).cast("string")
    for k, v in ERROR_TEXT.items():
        text = F.when(F.col("error_kind") == k, F.lit(f"{k}: {v}")).otherwise(text)
    return failed.select(F.current_timestamp().alias("ts"), F.col("source_file").alias("filename"), "path", text.alias("error"))


def loadable_files(pending: DataFrame, failed: DataFrame, file_order: Column | None = None) -> DataFrame:
    """Pending files that pass quarantine, with parsed name fields, location key and `forder`.

    `forder` orders files for first-wins rules: (priority, source_file) unless
    `file_order` (a column of `pending`) is given.
    """
    ok = pending.join(failed.select("path"), "path", "left_anti")
    ok = ok.withColumn("forder", file_order if file_order is not None else F.struct("priority", "source_file"))
    j = with_name_fields(ok)
    outside = (F.col("district") == "") & (F.col("subdistrict") == "")
    parts = [F.nullif(F.col(c), F.lit("")) for c in ("year", "province", "area", "district", "subdistrict", "unit")]
    return j.withColumn("outside", outside).withColumn("lid", F.concat_ws("-", *parts))


def location_rows(files: DataFrame) -> DataFrame:
    """One candidate location row per file."""
    return files.select(
        "lid",
        "year",
        "province",
        "area",
        "unit",
        F.when(F.col("outside"), F.lit(labels.OUTSIDE)).otherwise(F.lit(labels.DOMESTIC)).alias("location_type"),
        F.when(~F.col("outside"), F.col("district")).alias("district"),
        F.when(~F.col("outside"), F.col("subdistrict")).alias("subdistrict"),
        "forder",
    )


def build_locations(files: DataFrame, locations: DataFrame) -> DataFrame:
    """New locations named by loadable files; the first file (by `forder`) supplies the values."""
    rows = location_rows(files)
    attrs = ["year", "province", "area", "unit", "location_type", "district", "subdistrict"]
    first = rows.groupBy("lid").agg(F.min_by(F.struct(*attrs), F.col("forder")).alias("v"))
    new = first.join(locations.select("lid"), "lid", "left_anti")
    return new.select("lid", *[F.col(f"v.{a}").alias(a) for a in attrs])


def _label_table(spark) -> DataFrame:
    rows = [(label, item, rank) for item, lbls in labels.CHECK_ITEMS for rank, label in enumerate(lbls)]
    return spark.createDataFrame(rows, "label string, item string, label_rank int")


def pivot_check_sheets(check_files: DataFrame, check_lines: DataFrame) -> DataFrame:
    """One row of eight coerced counts per CHECK file; for each item the first label present wins."""
    last = check_lines.groupBy("path", "label").agg(F.max_by("value", "row_no").alias("value"))
    lab = last.join(F.broadcast(_label_table(check_lines.sparkSession)), "label")
    picks = lab.groupBy("path").agg(
        *[F.min_by(F.col("value"), F.when(F.col("item") == item, F.col("label_rank"))).alias(item) for item in labels.CHECK_ITEM_NAMES]
    )
    j = check_files.select("source_file", "path").join(picks, "path", "left")
    return j.select("source_file", "path", *[coerce_count(F.col(item)).alias(item) for item in labels.CHECK_ITEM_NAMES])


def build_ballot_stats(pivot: DataFrame, files: DataFrame) -> DataFrame:
    """One ballot-statistics fact per CHECK file with the turnout and eligibility rules."""
    meta = files.select("path", "lid", F.col("election_type").alias("type"), "outside")
    j = pivot.join(meta, "path")
    turnout = F.when(F.col("outside"), F.col("used")).when(F.col("showed") == 0, F.col("used")).otherwise(F.col("showed"))
    total = F.when(F.col("outside"), F.col("used")).otherwise(F.col("eligible"))
    return j.select(
        F.col("lid").alias("location_key"),
        "type",
        total.alias("total_voters"),
        turnout.alias("voters_turnout"),
        F.col("valid").alias("valid_ballots"),
        F.col("invalid").alias("invalid_ballots"),
        F.col("blank").alias("blank_ballots"),
        F.col("remaining").alias("remaining_ballots"),
        "source_file",
    )


def clean_name(c: Column) -> Column:
    """Trimmed cell text; a missing cell reads as `nan`."""
    return F.coalesce(strip(c), F.lit("nan"))


def build_parties(party_lines: DataFrame, parties: DataFrame) -> DataFrame:
    """Parties for ballot numbers not yet stored; the first line by (source_file, row_no) names them."""
    lines = party_lines.select(coerce_count("number").alias("pid"), clean_name(F.col("name")).alias("name"), "forder", "row_no")
    first = lines.groupBy("pid").agg(F.min_by("name", F.struct("forder", "row_no")).alias("name"))
    return first.join(parties.select("pid"), "pid", "left_anti")


def parties_containing(cores: DataFrame, parties: DataFrame) -> DataFrame:
    """For each distinct text `core`, the party with the shortest name that contains it, then the lowest number.

    Distinct texts and parties are few, and a name of any length is read once
    for each text. Spark broadcasts the smaller side while it is small.
    """
    names = parties.select("pid", "name")
    found = cores.select("core").distinct().join(names, F.contains("name", "core"))
    return found.groupBy("core").agg(F.min_by("pid", F.struct(F.length("name"), "pid")).alias("found_pid"))


def resolve_party_texts(texts: DataFrame, parties: DataFrame) -> DataFrame:
    """Party number per party text: exact name (lowest pid), else containment of the text without the party word."""
    names = parties.select("pid", "name")
    exact = texts.join(names, texts["party_text"] == names["name"]).groupBy("party_text").agg(F.min("pid").alias("exact_pid"))
    core = texts.select("party_text", strip(remove_all(F.col("party_text"), (labels.PARTY_WORD,))).alias("core")).where(
        F.col("core") != ""
    )
    contains = core.join(parties_containing(core, names), "core").select("party_text", F.col("found_pid").alias("contains_pid"))
    j = texts.join(exact, "party_text", "left").join(contains, "party_text", "left")
    kind = F.when(F.col("exact_pid").isNotNull(), F.lit("exact")).when(F.col("contains_pid").isNotNull(), F.lit("contains")).otherwise(
        F.lit("none")
    )
    return j.select("party_text", F.coalesce("exact_pid", "contains_pid").cast("bigint").alias("pid"), kind.alias("match_kind"))


def resolve_party_names(candidate_lines: DataFrame, parties: DataFrame) -> DataFrame:
    """Distinct party cells of constituency score lines matched to party numbers."""
    texts = candidate_lines.select(clean_name(F.col("party")).alias("party_text")).distinct()
    return resolve_party_texts(texts, parties)


def candidate_key(name: Column, number: Column) -> Column:
    """A stable key derived from the candidate identity (name, number) only, UUID-shaped."""
    h = F.sha2(F.concat_ws("\u001f", name, number.cast("string")), 256)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4), F.substring(h, 17, 4), F.substring(h, 21, 12))


def candidate_number(number: str) -> Column:
    """A ballot number as a whole count; 0 where it is too large to be one."""
    return F.coalesce(coerce_count(number).try_cast("int"), F.lit(0))


def candidate_identity_lines(candidate_lines: DataFrame, resolved: DataFrame) -> DataFrame:
    """Constituency lines with identity (trimmed name, coerced number) and the resolved line party."""
    lines = candidate_lines.select(
        clean_name(F.col("name")).alias("name"),
        candidate_number("number").alias("candidate_number"),
        clean_name(F.col("party")).alias("party_text"),
        "forder",
        "row_no",
    )
    return lines.join(resolved.select("party_text", "pid"), "party_text", "left")


def build_candidates(identity_lines: DataFrame, candidates: DataFrame) -> DataFrame:
    """New candidates, and stored ones whose missing party a line fills; known parties never change."""
    order = F.struct("forder", "row_no")
    per = identity_lines.groupBy("name", "candidate_number").agg(
        F.min_by(F.col("pid"), F.when(F.col("pid").isNotNull(), order)).alias("line_party")
    )
    stored = candidates.select("cid", "name", "candidate_number", F.col("party_number").alias("stored_party"))
    j = per.join(stored, ["name", "candidate_number"], "left")
    is_new = F.col("cid").isNull()
    filled = ~is_new & F.col("stored_party").isNull() & F.col("line_party").isNotNull()
    out = j.where(is_new | filled).select(
        F.when(is_new, candidate_key(F.col("name"), F.col("candidate_number"))).otherwise(F.col("cid")).alias("cid"),
        "name",
        "candidate_number",
        F.col("line_party").cast("bigint").alias("party_number"),
        F.when(is_new, F.lit("new")).otherwise(F.lit("filled")).alias("action"),
    )
    return out


def build_party_votes(party_lines: DataFrame, files: DataFrame) -> DataFrame:
    """One vote fact per party-list score line, keyed by party number."""
    j = party_lines.join(files.select("path", "lid"), "path")
    return j.select(
        F.col("lid").alias("location_key"),
        F.lit(labels.PARTY_LIST).alias("election_type"),
        F.lit(None).cast("string").alias("candidate_key"),
        coerce_count("number").alias("party_key"),
        coerce_count("value").alias("votes_received"),
        "source_file",
        "row_no",
    )


def build_candidate_votes(candidate_lines: DataFrame, files: DataFrame, candidates_after: DataFrame) -> DataFrame:
    """One vote fact per constituency score line, keyed by the candidate of its identity."""
    j = candidate_lines.join(files.select("path", "lid"), "path").select(
        "lid",
        "type",
        clean_name(F.col("name")).alias("name"),
        candidate_number("number").alias("candidate_number"),
        "value",
        "source_file",
        "row_no",
    )
    keys = candidates_after.select("cid", "name", "candidate_number")
    k = j.join(keys, ["name", "candidate_number"], "left")
    return k.select(
        F.col("lid").alias("location_key"),
        F.col("type").alias("election_type"),
        F.col("cid").alias("candidate_key"),
        F.lit(None).cast("bigint").alias("party_key"),
        coerce_count("value").alias("votes_received"),
        "source_file",
        "row_no",
    )


def coerce_counts(lines: DataFrame) -> DataFrame:
    """Each raw sheet value as a whole count, flagging values that fell back to 0."""
    return lines.select(
        "source_file", "path", "row_no", "value", coerce_count("value").alias("count"), count_was_coerced("value").alias("coerced")
    )


def relink_candidate_parties(
    candidates: DataFrame, parties: DataFrame, records: DataFrame
) -> DataFrame:
    """Parties for stored candidates without one, from the party column of every candidate sheet.

    Lines match by literal containment only; among a candidate's matching
    lines the last by (path, line) wins.
    """
    h = F.col("header")
    has_cols = F.coalesce(
        F.array_contains(h, F.lit(labels.CANDIDATE_NAME_COL)) & F.array_contains(h, F.lit(labels.PARTY_COL)), F.lit(False)
    )
    sheets = records.where(F.col("decodable") & has_cols)

    def cell(name: str) -> Column:
        idx = F.array_position(h, F.lit(name))
        return F.when(idx > 0, F.get(F.col("rec"), (idx - 1).cast("int")))

    lines = sheets.select("path", "header", F.posexplode("data").alias("row_no", "rec")).select(
        "path",
        "row_no",
        clean_name(cell(labels.CANDIDATE_NAME_COL)).alias("name"),
        parse_integer(cell(labels.NUMBER_COL)).alias("number"),
        strip(remove_all(F.coalesce(cell(labels.PARTY_COL), F.lit("")), (labels.PARTY_WORD,))).alias("core"),
    ).where(F.col("number").isNotNull() & (F.col("core") != ""))
    matched = lines.join(parties_containing(lines, parties), "core")
    last = matched.groupBy("name", "number").agg(F.max_by("found_pid", F.struct("path", "row_no")).alias("found"))
    orphans = candidates.where(F.col("party_number").isNull()).select("cid", "name", "candidate_number")
    j = orphans.join(last, (orphans["name"] == last["name"]) & (orphans["candidate_number"].cast("bigint") == last["number"]), "left")
    return j.select(orphans["cid"], orphans["name"], orphans["candidate_number"], F.col("found").cast("bigint").alias("party_number"))
