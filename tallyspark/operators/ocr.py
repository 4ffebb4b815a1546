"""OCR responses of scanned tally forms to readings laid over blank templates.

Every step runs over all forms at once, keyed by `form_id` (`<unit_id>_<ballot
type>`): routing scans to OCR pages, unwrapping response JSON, choosing each
page's latest usable text, splitting it into free text and table markup, and
reading check lines and score rows with regular expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, StringType, StructField, StructType

from tallyspark import labels
from tallyspark.functions.columns import let, remove_all, strip, thai_to_ascii_digits
from tallyspark.sources.tables import dealt_out

RESPONSE_SCHEMA = StructType(
    [
        StructField(
            "results",
            ArrayType(
                StructType(
                    [
                        StructField("success", BooleanType()),
                        StructField("filename", StringType()),
                        StructField("error", StringType()),
                        StructField(
                            "message",
                            StructType(
                                [
                                    StructField(
                                        "choices",
                                        ArrayType(StructType([StructField("message", StructType([StructField("content", StringType())]))])),
                                    )
                                ]
                            ),
                        ),
                    ]
                )
            ),
        )
    ]
)


def form_type(form_id: Column) -> Column:
    """Ballot type of a form: the text after the last `_` of its id."""
    return F.substring_index(form_id, "_", -1)


def form_place(form_id: Column) -> tuple[Column, Column]:
    """(province, area) parsed from a form id like a sheet name."""
    parts = F.split(form_id, "_", -1)
    province = strip(remove_all(F.get(parts, 0), labels.PROVINCE_PREFIXES))
    area = strip(remove_all(F.get(parts, 1), labels.AREA_PREFIXES))
    return province, area


def route_documents(manifest: DataFrame) -> DataFrame:
    """Pages to OCR: each unit's 4-page PDF is its party-list form (pages 1-3), any other its constituency form (page 1)."""
    pdfs = manifest.where(F.col("n_pages").isNotNull()).select("unit_id", "path", "n_pages").distinct()
    typed = pdfs.withColumn(
        "election_type", F.when(F.col("n_pages") == 4, F.lit(labels.PARTY_LIST)).otherwise(F.lit(labels.CONSTITUENCY))
    )
    chosen = typed.groupBy("unit_id", "election_type").agg(F.max("path").alias("path"))
    pages = F.when(F.col("election_type") == labels.PARTY_LIST, F.sequence(F.lit(1), F.lit(3))).otherwise(F.array(F.lit(1)))
    return chosen.select(
        F.concat_ws("_", "unit_id", "election_type").alias("form_id"),
        "unit_id",
        "election_type",
        "path",
        F.explode(pages).alias("page_no"),
    )


def unwrap_ocr_responses(ocr_responses: DataFrame) -> DataFrame:
    """Recognised text and reported errors of every response (repeats kept)."""
    is_json = F.get_json_object(F.col("body"), "$").isNotNull()
    usable = (F.col("status") == 200) & F.col("body").isNotNull() & is_json
    results = F.coalesce(F.from_json(F.col("body"), RESPONSE_SCHEMA)["results"], F.array())

    def content(r):
        c = F.get(r["message"]["choices"], 0)["message"]["content"]
        return F.coalesce(F.get_json_object(c, "$.natural_text"), c)

    ok = F.filter(results, lambda r: F.coalesce(r["success"], F.lit(False)) & r["message"].isNotNull())
    text = F.array_join(F.transform(ok, content), "\n")
    bad = F.filter(results, lambda r: ~F.coalesce(r["success"], F.lit(False)))
    errors = F.transform(
        bad, lambda r: F.concat(F.coalesce(r["filename"], F.lit("unknown")), F.lit(": "), F.coalesce(r["error"], F.lit("unknown")))
    )
    return ocr_responses.select(
        "form_id",
        "page_no",
        "requested_at",
        F.when(usable, text).alias("text"),
        F.when(usable, errors).otherwise(F.array().cast("array<string>")).alias("errors"),
    )


def ocr_request_status(routed: DataFrame, unwrapped: DataFrame) -> DataFrame:
    """Per routed or answered page: attempts, state (ok, failed, missing) and last request time."""
    asked = routed.select("form_id", "page_no", F.lit(0).alias("n"), F.lit(False).alias("has_text"), F.lit(None).cast("timestamp").alias("t"))
    answered = unwrapped.select("form_id", "page_no", F.lit(1).alias("n"), F.col("text").isNotNull().alias("has_text"), F.col("requested_at").alias("t"))
    per = asked.unionByName(answered).groupBy("form_id", "page_no").agg(
        F.sum("n").cast("bigint").alias("attempts"), F.max("has_text").alias("has_text"), F.max("t").alias("last_requested_at")
    )
    state = F.when(F.col("has_text"), F.lit("ok")).when(F.col("attempts") > 0, F.lit("failed")).otherwise(F.lit("missing"))
    return per.select("form_id", "page_no", "attempts", state.alias("state"), "last_requested_at")


def usable_texts(unwrapped: DataFrame) -> DataFrame:
    """Responses that hold text: form_id, page_no, requested_at, text."""
    # Exploded, each text is taken from its JSON once; a filter on the plain column would do it again, and before any shuffle.
    text = F.explode(F.array("text")).alias("text")
    return unwrapped.select("form_id", "page_no", "requested_at", text).where(F.col("text").isNotNull())


def latest_page_text(unwrapped: DataFrame, partitions: int | None = None) -> DataFrame:
    """Each page's text from its latest request with usable text (ties: the greater text).

    With `partitions`, responses are first hash-partitioned by form: the
    per-page choice then needs no further shuffle, and every later per-form
    step (templates, verdicts, sheets) finds its rows already together.
    """
    usable = usable_texts(unwrapped)
    if partitions:
        usable = usable.repartition(partitions, "form_id")
    return usable.groupBy("form_id", "page_no").agg(F.max_by("text", F.struct("requested_at", "text")).alias("text"))


def split_ocr_pages(pages: DataFrame) -> DataFrame:
    """Free text before the first `<table` tag and the table markup from it on."""
    has = F.col("text").rlike(r"(?i)<table[\s>]")
    before = F.regexp_extract("text", r"(?is)^(.*?)<table[\s>]", 1)
    head = F.when(has, before).when(F.col("page_no") == 1, F.col("text")).otherwise(F.lit(""))
    html = F.when(has, F.substr(F.col("text"), F.length(before) + 1)).when(F.col("page_no") == 1, F.lit("")).otherwise(F.col("text"))
    return pages.select("form_id", "page_no", head.alias("head"), html.alias("html"))


# A check line: จำนวน, digits and commas, คน or บัตร, and the number in words.
CHECK_LINE = r"(?U)จำนวน\s+([\d,]+)\s+(?:คน|บัตร)\s*\(([^)]+)\)"


def extract_check_items(split_pages: DataFrame, max_items: int = 8) -> DataFrame:
    """The i-th check line of a form's first page fills item i (up to 8)."""
    first = split_pages.where(F.col("page_no") == 1)
    found = first.select(
        "form_id",
        F.regexp_extract_all(F.col("head"), F.lit(CHECK_LINE), 1).alias("digits"),
        F.regexp_extract_all(F.col("head"), F.lit(CHECK_LINE), 2).alias("words"),
    )
    items = found.select(
        "form_id",
        F.size("digits").cast("int").alias("n_matches"),
        F.posexplode(F.arrays_zip("digits", "words")).alias("i", "m"),
    ).where(F.col("i") < max_items)
    digit_text = thai_to_ascii_digits(F.regexp_replace(F.col("m.digits"), ",", ""))
    return items.select(
        "form_id",
        (F.col("i") + 1).cast("int").alias("item_no"),
        F.when(digit_text.rlike(r"^[0-9]+$"), digit_text.try_cast("bigint")).alias("digit"),
        F.col("m.words").alias("word"),
        "n_matches",
    )


_ENTITIES = (("&nbsp;", " "), ("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&apos;", "'"), ("&amp;", "&"))


def cell_text(raw: Column) -> Column:
    """Text of a cell: inner tags removed, common entities decoded, white space stripped."""
    t = F.when(F.contains(raw, F.lit("<")), F.regexp_replace(raw, r"<[^>]*>", "")).otherwise(raw)
    decoded = t
    for ent, ch in _ENTITIES:
        decoded = F.replace(decoded, F.lit(ent), F.lit(ch))
    return strip(F.when(F.contains(raw, F.lit("&")), decoded).otherwise(t))


def _pieces_after(text: Column, opening: str) -> Column:
    """Pieces of `text` that follow each opening tag (`<tr`, `<td`), in document order."""
    parts = F.split(text, rf"(?i)<{opening}\b", -1)
    return let(parts, lambda p: F.slice(p, F.lit(2), F.greatest(F.size(p) - 1, F.lit(0))))


def _cell(piece: Column) -> Column:
    """(text, colspan) of what follows a `<td`, up to its `</td>` or the end of the row."""
    upto = F.substring_index(piece, "</td>", 1)
    # Other spellings of a closing tag may come before the first `</td>`.
    cut = F.when(F.contains(upto, F.lit("</")), F.regexp_replace(upto, r"(?is)</t[dr]\s*>.*$", "")).otherwise(upto)
    return let(cut, _cut_cell)


def _cut_cell(cut: Column) -> Column:
    bare = F.startswith(cut, F.lit(">"))  # no attributes
    text = F.when(bare, F.substr(cut, F.lit(2))).otherwise(F.regexp_replace(cut, r"^[^>]*>", ""))
    colspan = F.when(~bare, F.regexp_extract(cut, r"(?is)^[^>]*?colspan\s*=\s*[\"']?(\d+)", 1).try_cast("int"))
    return F.struct(let(text, cell_text).alias("text"), F.coalesce(colspan, F.lit(1)).alias("colspan"))


def extract_table_rows(split_pages: DataFrame) -> DataFrame:
    """Score rows of each page: rows without a header cell, with enough cells and a line number first.

    A row runs from its `<tr` to the next `<tr` or the end of the table; a
    cell from its `<td` to its `</td>`, the next `<td` or the end of the row.
    Splitting on the opening tags keeps the scan linear in the page length.
    """
    rows = split_pages.select(
        "form_id",
        "page_no",
        F.posexplode(_pieces_after(F.col("html"), "tr")).alias("row_no", "row"),
    ).withColumn("row", F.regexp_replace(F.col("row"), r"(?is)</table\s*>.*$", ""))
    row = F.struct(F.col("row").rlike(r"(?i)<th\b").alias("has_th"), F.transform(_pieces_after(F.col("row"), "td"), _cell).alias("cell"))
    # Exploded, each row is read once; as plain columns its cells would be read anew for every use below.
    parsed = rows.select("form_id", "page_no", F.col("row_no").cast("int").alias("row_no"), F.inline(F.array(row))).select(
        "form_id", "page_no", "row_no", "has_th", F.col("cell.text").alias("cells"), F.col("cell.colspan").alias("colspans")
    )
    min_cells = F.when(form_type(F.col("form_id")) == labels.PARTY_LIST, F.lit(3)).otherwise(F.lit(4))
    first = thai_to_ascii_digits(F.replace(F.get(F.col("cells"), 0), F.lit("."), F.lit("")))
    item = F.when(first.rlike(r"^[+-]?[0-9]+$"), first.try_cast("int"))
    return (
        parsed.where(~F.col("has_th") & (F.size("cells") >= min_cells))
        .withColumn("item_no", item)
        .where(F.col("item_no").isNotNull())
        .select("form_id", "page_no", "row_no", "item_no", "cells", "colspans")
    )


_SCORE_WITH_WORD = r"(?U)^([0-9]+)\s*\(([^)]+)\)"


def extract_scores(table_rows: DataFrame) -> DataFrame:
    """Score digits and number word of each row; a merged cell may hold both."""
    idx = F.when(form_type(F.col("form_id")) == labels.PARTY_LIST, F.lit(2)).otherwise(F.lit(3))
    cell = F.get(F.col("cells"), idx)
    span = F.get(F.col("colspans"), idx)
    nxt = F.get(F.col("cells"), idx + 1)
    full = F.regexp_replace(thai_to_ascii_digits(cell), r"^[^0-9]+", "")
    apart = F.when((span == 1) & nxt.isNotNull(), F.regexp_replace(nxt, r"^[()]+|[()]+$", "")).otherwise(F.lit(""))

    def reading(full: Column) -> Column:
        both = F.contains(full, F.lit("(")) & full.rlike(_SCORE_WITH_WORD)
        digit_text = F.when(both, F.regexp_extract(full, _SCORE_WITH_WORD, 1)).otherwise(full)
        word = F.when(both, F.regexp_extract(full, _SCORE_WITH_WORD, 2)).otherwise(apart)
        return F.struct(digit_text.alias("digit_text"), strip(word).alias("word"))

    return table_rows.select("form_id", "page_no", "row_no", "item_no", F.inline(F.transform(F.array(full), reading)))


def form_templates(templates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(check items per ballot type, score items keyed by type, province and area)."""
    t = templates.dropDuplicates(["election_type", "province", "area", "section", "item_no"])
    check = t.where(F.col("section") == labels.CHECK).select("election_type", "item_no", "label", "party")
    scores = t.where(F.col("section") == labels.SCORES).select(
        "election_type",
        F.when(F.col("election_type") == labels.PARTY_LIST, F.lit("")).otherwise(F.coalesce("province", F.lit(""))).alias("t_province"),
        F.when(F.col("election_type") == labels.PARTY_LIST, F.lit("")).otherwise(F.coalesce("area", F.lit(""))).alias("t_area"),
        "item_no",
        "label",
        "party",
    )
    return check, scores


def fill_templates(split_pages: DataFrame, templates: DataFrame, check_items: DataFrame, scores: DataFrame) -> DataFrame:
    """Every form's template items with the reading kept for each (digits `0` and empty word if unread)."""
    forms = dealt_out(split_pages.select("form_id"), "form_id").distinct()
    province, area = form_place(F.col("form_id"))
    typ = form_type(F.col("form_id"))
    forms = forms.select(
        "form_id",
        typ.alias("election_type"),
        F.when(typ == labels.PARTY_LIST, F.lit("")).otherwise(province).alias("t_province"),
        F.when(typ == labels.PARTY_LIST, F.lit("")).otherwise(area).alias("t_area"),
    )
    check_t, score_t = form_templates(templates)
    # Templates are the blank forms: bounded by parties and rosters, so broadcast.
    check_rows = forms.join(F.broadcast(check_t), "election_type").select(
        "form_id", F.lit(labels.CHECK).alias("section"), "item_no", "label", "party"
    )
    score_rows = forms.join(F.broadcast(score_t), ["election_type", "t_province", "t_area"]).select(
        "form_id", F.lit(labels.SCORES).alias("section"), "item_no", "label", "party"
    )
    # A check line's number run without any digit (only commas) reads as empty text.
    check_read = check_items.select(
        "form_id",
        F.lit(labels.CHECK).alias("section"),
        "item_no",
        F.coalesce(F.col("digit").cast("string"), F.lit("")).alias("r_digit"),
        F.col("word").alias("r_word"),
    )
    last = scores.groupBy("form_id", "item_no").agg(F.max_by(F.struct("digit_text", "word"), F.struct("page_no", "row_no")).alias("r"))
    score_read = last.select("form_id", F.lit(labels.SCORES).alias("section"), "item_no", F.col("r.digit_text").alias("r_digit"), F.col("r.word").alias("r_word"))
    items = check_rows.unionByName(score_rows)
    reads = check_read.unionByName(score_read)
    j = items.join(reads, ["form_id", "section", "item_no"], "left")
    read = F.col("r_digit").isNotNull() | F.col("r_word").isNotNull()
    return j.select(
        "form_id",
        "section",
        "item_no",
        "label",
        "party",
        F.when(read, F.col("r_digit")).otherwise(F.lit("0")).alias("digit_text"),
        F.coalesce(F.col("r_word"), F.lit("")).alias("word"),
    )


def clean_ocr_digit(digit_text: Column) -> Column:
    """Whole number of a digit text: zero words, `0` and empty give 0; a signed integer its value; else NULL."""
    t = thai_to_ascii_digits(strip(digit_text))
    return (
        F.when(t.isin(*labels.ZERO_WORDS, "0", ""), F.lit(0).cast("bigint"))
        .when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("bigint"))
    )
