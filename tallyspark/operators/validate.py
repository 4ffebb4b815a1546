"""Validation of OCR form entries: digit cleaning, number-word correction,
digit recovery, digit/word cross-checks, ballot-arithmetic verdicts, repair
suggestions and per-form findings. Findings are advisory: no entry is
dropped because of them.

Entries are the output of `operators.ocr.fill_templates`: (form_id, section,
item_no, label, party, digit_text, word). Per-form aggregates group by
form_id, so a form's work stays in one small group of template size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark import labels
from tallyspark.functions.thai_numbers import correct_number_word, spell_number, strip_word, words_to_number
from tallyspark.operators.ocr import clean_ocr_digit, form_type
from tallyspark.sources.tables import dealt_out

KEY = ["form_id", "section", "item_no"]


def clean_ocr_digits(entries: DataFrame) -> DataFrame:
    return entries.select(*KEY, "digit_text", clean_ocr_digit(F.col("digit_text")).alias("digit"))


def word_corrections(words: DataFrame) -> DataFrame:
    """Per distinct raw word: the stripped original, its correction and the corrected word's value.

    Written number words repeat endlessly across forms, so correcting each
    distinct word once and joining the result back is far cheaper than
    correcting every entry; the table of distinct words stays small.
    """
    distinct = dealt_out(words.select("word").distinct())
    corrected = distinct.select(
        "word", strip_word(F.col("word")).alias("original"), correct_number_word(F.col("word")).alias("corrected")
    )
    return corrected.select("*", words_to_number(F.col("corrected")).alias("word_value"))


def correct_number_words(entries: DataFrame) -> DataFrame:
    """Distinct non-empty words of the entries with their corrected spelling."""
    words = entries.where(~((F.col("section") == labels.SCORES) & (F.col("word") == "")))
    c = word_corrections(words)
    return c.select("word", "corrected", (F.col("corrected") != F.col("original")).alias("changed"))


def words_to_numbers(corrections: DataFrame) -> DataFrame:
    return corrections.select("corrected").distinct().select("corrected", words_to_number(F.col("corrected")).alias("word_value"))


def checked_entries(entries: DataFrame) -> DataFrame:
    """Entries with cleaned digit, corrected word, its value and every per-entry finding."""
    e = entries.join(word_corrections(entries), "word", "left").withColumn("clean_digit", clean_ocr_digit(F.col("digit_text")))
    d = F.col("clean_digit")
    wv = F.col("word_value")
    blank_score = (F.col("section") == labels.SCORES) & (F.col("word") == "")
    # The word used for recovery and the digit/word check: empty score words are not considered.
    rec_word = F.when(blank_score, F.lit("")).otherwise(F.col("corrected"))
    rec_value = F.when(blank_score, F.lit(None).cast("bigint")).otherwise(wv)
    digit = F.coalesce(d, rec_value)
    # A score cell holding no digits reads as 0 and is not cross-checked.
    no_digit_cell = (F.col("section") == labels.SCORES) & (F.trim(F.col("digit_text")) == "")
    return e.select(
        *KEY,
        "label",
        "party",
        "digit_text",
        "original",
        "corrected",
        "clean_digit",
        "word_value",
        digit.alias("digit"),
        rec_word.alias("rec_word"),
        (d.isNull() & rec_value.isNotNull()).alias("recovered"),
        (F.col("corrected") != F.col("original")).alias("spelling_fixed"),
        (d.isNull() & wv.isNull()).alias("unreadable"),
        (d.isNotNull() & wv.isNotNull() & (d != wv) & ~no_digit_cell).alias("value_mismatch"),
        (d.isNull() & wv.isNotNull()).alias("cc_recovered"),
        F.when(d.isNull(), wv).otherwise(d).alias("cc_digit"),
    )


def recover_digits(checked: DataFrame) -> DataFrame:
    return checked.select(*KEY, "digit", F.col("rec_word").alias("word"), "recovered")


def digit_word_mismatches(checked: DataFrame) -> DataFrame:
    """Entries whose digit, spelled in standard Thai, differs as text from the corrected word."""
    rows = checked.where(F.col("digit").isNotNull() & (F.col("digit") != 0)).select(*KEY, "digit", F.col("rec_word").alias("word"))
    # Each distinct count is spelled once; the set of counts is small. As an aggregate's result, the spelling
    # can't move below the grouping with a filter on it, where it would run for every entry.
    spelled = rows.groupBy("digit").agg(spell_number(F.max("digit")).alias("expected"))
    return rows.join(spelled, "digit").where(F.col("expected") != F.col("word")).select(*KEY, "digit", "word", "expected")


def cross_check_entries(checked: DataFrame) -> DataFrame:
    return checked.select(
        *KEY,
        "corrected",
        F.col("cc_digit").alias("digit"),
        "word_value",
        "spelling_fixed",
        F.col("cc_recovered").alias("recovered"),
        "unreadable",
        "value_mismatch",
        (F.col("unreadable") | F.col("value_mismatch")).alias("mismatch"),
    )


def _form_quantities(recovered: DataFrame) -> DataFrame:
    def item(n: int) -> Column:
        return F.max(F.when((F.col("section") == labels.CHECK) & (F.col("item_no") == n), F.col("digit")))

    per = recovered.groupBy("form_id").agg(
        F.coalesce(F.sum(F.when(F.col("section") == labels.SCORES, F.coalesce(F.col("digit"), F.lit(0)))), F.lit(0))
        .cast("bigint")
        .alias("vote_sum"),
        *[item(n).alias(f"i{n}") for n in range(1, 9)],
    )
    z = {n: F.coalesce(F.col(f"i{n}"), F.lit(0)) for n in (4, 5, 6, 7)}
    expected_valid = z[4] - z[6] - z[7]
    internal_ok = F.coalesce((expected_valid == z[5]) & ((z[4] + F.col("i8")) == F.col("i3")), F.lit(False))
    return per.select(
        "form_id",
        "vote_sum",
        z[5].cast("bigint").alias("valid"),
        (F.col("vote_sum") - z[5]).cast("bigint").alias("diff"),
        expected_valid.cast("bigint").alias("expected_valid"),
        internal_ok.alias("internal_ok"),
        (F.col("vote_sum") == z[5]).alias("match"),
        (F.col("i2") <= F.col("i1")).alias("showed_le_eligible"),
    )


def diagnose_party_forms(recovered: DataFrame) -> DataFrame:
    """Ballot arithmetic and vote total of each party-list form, with a verdict."""
    q = _form_quantities(recovered.where(form_type(F.col("form_id")) == labels.PARTY_LIST))
    ok, m = F.col("internal_ok"), F.col("match")
    verdict = F.when(ok & m, "OK").when(m, "case1").when(ok, "case2").otherwise("case3")
    return q.select(
        "form_id", "vote_sum", "valid", "diff", "expected_valid", "internal_ok", "match", verdict.alias("verdict"), "showed_le_eligible"
    )


def diagnose_candidate_forms(recovered: DataFrame) -> DataFrame:
    """Ballot arithmetic and vote total of each constituency form, with a verdict and a suggested valid count."""
    q = _form_quantities(recovered.where(form_type(F.col("form_id")) != labels.PARTY_LIST))
    ok, m = F.col("internal_ok"), F.col("match")
    verdict = (
        F.when(ok & m, "OK")
        .when(~ok & (F.col("vote_sum") == F.col("expected_valid")), "case1")
        .when(ok & ~m, "case2")
        .when(~ok & m, "case3")
        .otherwise("case4")
    )
    return q.select(
        "form_id",
        "vote_sum",
        "valid",
        "diff",
        "expected_valid",
        "internal_ok",
        "match",
        verdict.alias("verdict"),
        F.when(verdict == "case1", F.col("expected_valid")).alias("suggested_valid"),
    )


def _repair_candidates(s: Column, v: Column) -> Column:
    """Distinct values of the proper prefixes and suffixes of the digit text that are <= v, ascending."""
    n = F.length(s)
    idx = F.filter(F.sequence(F.lit(0), F.greatest(n - 1, F.lit(0))), lambda i: i >= 1)
    prefixes = F.transform(idx, lambda i: F.substr(s, F.lit(1), i))
    suffixes = F.transform(idx, lambda i: F.substr(s, n - i + 1, i))
    values = F.transform(F.concat(prefixes, suffixes), lambda x: x.try_cast("bigint"))
    return F.array_sort(F.array_distinct(F.filter(values, lambda x: x.isNotNull() & (x <= v))))


def suggest_digit_repairs(recovered: DataFrame, party_diagnosis: DataFrame) -> DataFrame:
    """For party-list forms in case 2 or 3: repairs for scores above the valid count."""
    forms = party_diagnosis.where(F.col("verdict").isin("case2", "case3")).select("form_id", F.col("valid").alias("v"))
    scores = recovered.where(F.col("section") == labels.SCORES).join(forms, "form_id")
    big = scores.where(F.coalesce(F.col("digit"), F.lit(0)) > F.col("v"))
    return big.select(
        "form_id", "item_no", "digit", _repair_candidates(F.col("digit").cast("string"), F.col("v")).alias("candidates")
    )


def form_verdicts(recovered: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(party-list diagnosis, constituency diagnosis, both as (form_id, verdict, vote_sum, valid))."""
    pl = diagnose_party_forms(recovered)
    con = diagnose_candidate_forms(recovered)
    both = pl.select("form_id", "verdict", "vote_sum", "valid").unionByName(con.select("form_id", "verdict", "vote_sum", "valid"))
    return pl, con, both


def validate_forms(checked: DataFrame) -> DataFrame:
    """One row per form of the checked entries: verdict and counts of each kind of finding."""
    recovered = recover_digits(checked)
    pl, _con, verdicts = form_verdicts(recovered)
    words = digit_word_mismatches(checked).groupBy("form_id").agg(F.count(F.lit(1)).alias("n_word_mismatches"))
    repairs = suggest_digit_repairs(recovered, pl).groupBy("form_id").agg(F.count(F.lit(1)).alias("n_repairs"))
    per_entry = checked.groupBy("form_id").agg(
        F.sum(F.col("recovered").cast("int")).alias("n_recovered"),
        F.sum(F.col("digit").isNull().cast("int")).alias("n_unreadable"),
        F.sum(F.col("value_mismatch").cast("int")).alias("n_value_mismatches"),
    )
    j = per_entry.join(verdicts, "form_id", "left").join(words, "form_id", "left").join(repairs, "form_id", "left")
    return j.select(
        "form_id",
        form_type(F.col("form_id")).alias("election_type"),
        "verdict",
        "vote_sum",
        "valid",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("n_recovered", "n_unreadable", "n_word_mismatches", "n_value_mismatches", "n_repairs")],
    )


def read_forms(checked: DataFrame) -> DataFrame:
    """Validated entries from the checked entries: label, recovered digit, corrected word, mismatch flag and verdict."""
    recovered = recover_digits(checked)
    _pl, _con, verdicts = form_verdicts(recovered)
    flagged = digit_word_mismatches(checked).select(*KEY, F.lit(True).alias("mismatch"))
    j = checked.join(flagged, KEY, "left").join(verdicts.select("form_id", "verdict"), "form_id", "left")
    return j.select(
        "form_id",
        form_type(F.col("form_id")).alias("election_type"),
        "section",
        "item_no",
        "label",
        "digit",
        F.col("rec_word").alias("word"),
        "recovered",
        F.coalesce(F.col("mismatch"), F.lit(False)).alias("mismatch"),
        "verdict",
        "party",
    )
