"""Ready-to-run OCR jobs over a folder holding `ocr_responses`, `manifest` and
`templates`: from stored OCR responses to validated form entries, findings,
verdict summaries and exported sheets.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.operators import export, ocr, repairs, validate
from tallyspark.session import new_work_folder
from tallyspark.sources.files import write_text_files
from tallyspark.sources.tables import open_tables

#: Frames with several uses, in the order in which they build on each other.
SHARED = ("pages", "entries", "checked")


@dataclass
class OcrPlan:
    """Derived frames of reading every stored OCR response."""

    ocr_responses: DataFrame | None
    manifest: DataFrame
    templates: DataFrame
    page_texts: DataFrame | None = None

    @cached_property
    def routed(self) -> DataFrame:
        return ocr.route_documents(self.manifest)

    @cached_property
    def unwrapped(self) -> DataFrame:
        return ocr.unwrap_ocr_responses(self.ocr_responses)

    @cached_property
    def request_status(self) -> DataFrame:
        return ocr.ocr_request_status(self.routed, self.unwrapped)

    @cached_property
    def pages(self) -> DataFrame:
        """Each page's latest usable text, split; given `page_texts` (form_id, page_no, text) are used as they are."""
        spark = self.templates.sparkSession
        n = int(spark.conf.get("spark.sql.shuffle.partitions"))
        if self.page_texts is not None:
            texts = self.page_texts.repartition(n, "form_id")
        else:
            texts = ocr.latest_page_text(self.unwrapped, n)
        return ocr.split_ocr_pages(texts)

    @cached_property
    def check_items(self) -> DataFrame:
        return ocr.extract_check_items(self.pages)

    @cached_property
    def table_rows(self) -> DataFrame:
        return ocr.extract_table_rows(self.pages)

    @cached_property
    def scores(self) -> DataFrame:
        return ocr.extract_scores(self.table_rows)

    @cached_property
    def entries(self) -> DataFrame:
        return ocr.fill_templates(self.pages, self.templates, self.check_items, self.scores)

    @cached_property
    def checked(self) -> DataFrame:
        return validate.checked_entries(self.entries)

    @cached_property
    def recovered(self) -> DataFrame:
        return validate.recover_digits(self.checked)

    @cached_property
    def party_diagnosis(self) -> DataFrame:
        return validate.diagnose_party_forms(self.recovered)

    @cached_property
    def candidate_diagnosis(self) -> DataFrame:
        return validate.diagnose_candidate_forms(self.recovered)

    @cached_property
    def read_entries(self) -> DataFrame:
        return validate.read_forms(self.checked)

    @cached_property
    def form_findings(self) -> DataFrame:
        return validate.validate_forms(self.checked)

    @cached_property
    def exported(self) -> DataFrame:
        return export.export_sheets(self.read_entries)

    def materialize(self, folder: str) -> OcrPlan:
        """Write the frames that others use more than once under `folder` and read them back.

        So each page's text is unwrapped, split and matched once, and each
        number word corrected once, whatever the outputs.
        """
        for name in SHARED:
            getattr(self, name).write.mode("overwrite").parquet(f"{folder}/{name}")
            self.__dict__[name] = self.templates.sparkSession.read.parquet(f"{folder}/{name}")
        return self


def _plan(spark: SparkSession, folder: str) -> OcrPlan:
    t = open_tables(spark, folder)
    return OcrPlan(t.ocr_responses, t.manifest, t.templates)


def _written_plan(spark: SparkSession, folder: str) -> OcrPlan:
    """A plan whose shared frames are written once, to a fresh work folder."""
    return _plan(spark, folder).materialize(new_work_folder(spark, "ocr-plan"))


def route_documents(spark: SparkSession, folder: str) -> DataFrame:
    return _plan(spark, folder).routed


def unwrap_ocr_responses(spark: SparkSession, folder: str) -> DataFrame:
    return _plan(spark, folder).unwrapped


def ocr_request_status(spark: SparkSession, folder: str) -> DataFrame:
    return _plan(spark, folder).request_status


def split_ocr_pages(spark: SparkSession, folder: str) -> DataFrame:
    return _plan(spark, folder).pages


def extract_check_items(spark: SparkSession, folder: str) -> DataFrame:
    return _plan(spark, folder).check_items


def extract_table_rows(spark: SparkSession, folder: str) -> DataFrame:
    return _plan(spark, folder).table_rows


def extract_scores(spark: SparkSession, folder: str) -> DataFrame:
    return _plan(spark, folder).scores


def fill_templates(spark: SparkSession, folder: str) -> DataFrame:
    return _plan(spark, folder).entries


def clean_ocr_digits(spark: SparkSession, folder: str) -> DataFrame:
    return validate.clean_ocr_digits(_plan(spark, folder).entries)


def correct_number_words(spark: SparkSession, folder: str) -> DataFrame:
    return validate.correct_number_words(_plan(spark, folder).entries)


def words_to_numbers(spark: SparkSession, folder: str) -> DataFrame:
    return validate.words_to_numbers(validate.correct_number_words(_plan(spark, folder).entries))


def recover_digits(spark: SparkSession, folder: str) -> DataFrame:
    return _written_plan(spark, folder).recovered


def digit_word_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    return validate.digit_word_mismatches(_written_plan(spark, folder).checked)


def cross_check_entries(spark: SparkSession, folder: str) -> DataFrame:
    return validate.cross_check_entries(_written_plan(spark, folder).checked)


def diagnose_party_forms(spark: SparkSession, folder: str) -> DataFrame:
    return _written_plan(spark, folder).party_diagnosis


def diagnose_candidate_forms(spark: SparkSession, folder: str) -> DataFrame:
    return _written_plan(spark, folder).candidate_diagnosis


def suggest_digit_repairs(spark: SparkSession, folder: str) -> DataFrame:
    p = _written_plan(spark, folder)
    return validate.suggest_digit_repairs(p.recovered, p.party_diagnosis)


def repair_form_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The smallest repair of every form whose counts do not agree."""
    p = _plan(spark, folder).materialize(new_work_folder(spark, "form-repairs"))
    return repairs.repair_form_counts(p.checked, validate.form_verdicts(p.recovered)[2])


def _write_and_read(spark: SparkSession, folder: str, df: DataFrame) -> DataFrame:
    df.write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder)


def validate_forms(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the validated entries and the per-form findings; returns the findings."""
    out = new_work_folder(spark, "ocr-validation")
    p = _plan(spark, folder).materialize(f"{out}/_work")
    _write_and_read(spark, f"{out}/entries", p.read_entries)
    return _write_and_read(spark, f"{out}/findings", p.form_findings)


def read_ocr_forms(spark: SparkSession, folder: str) -> DataFrame:
    """Writes entries, mismatches, verdicts and repair suggestions; returns the entries."""
    out = new_work_folder(spark, "ocr-forms")
    p = _plan(spark, folder).materialize(f"{out}/_work")
    _write_and_read(spark, f"{out}/request_status", p.request_status)
    _write_and_read(spark, f"{out}/mismatches", validate.digit_word_mismatches(p.checked))
    _write_and_read(spark, f"{out}/verdicts", p.form_findings)
    _write_and_read(spark, f"{out}/repairs", validate.suggest_digit_repairs(p.recovered, p.party_diagnosis))
    return _write_and_read(spark, f"{out}/entries", p.read_entries.drop("party"))


def verdict_summary_by_area(spark: SparkSession, folder: str) -> DataFrame:
    findings = _written_plan(spark, folder).form_findings
    province, area = ocr.form_place(F.col("form_id"))
    per = findings.groupBy(province.alias("province"), area.alias("area"), "election_type", "verdict").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_forms")
    )
    group = Window.partitionBy("province", "area", "election_type")
    return per.withColumn("share", F.col("n_forms") / F.sum("n_forms").over(group))


def export_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Writes every rendered sheet under its exact name; returns the sheets."""
    p = _written_plan(spark, folder)
    out = new_work_folder(spark, "exported-sheets")
    sheets = _write_and_read(spark, f"{out}/_index", p.exported)
    write_text_files(sheets.withColumnRenamed("source_file", "target_path"), out).count()
    return sheets


def publish_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Copies found sheets into a district/subdistrict tree; returns one row per expected sheet."""
    p = _written_plan(spark, folder)
    out = new_work_folder(spark, "published-sheets")
    sheets = _write_and_read(spark, f"{out}/_sheets", p.exported)
    report = _write_and_read(spark, f"{out}/_index", export.publish_sheets(p.manifest, sheets))
    found = report.where("found").join(sheets.select("source_file", "content"), "source_file")
    write_text_files(found, out).count()
    return report


def ocr_forms_to_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Exports found sheets into a district/subdistrict tree and lists every expected sheet."""
    p = _written_plan(spark, folder)
    out = new_work_folder(spark, "ocr-sheets")
    report = _write_and_read(spark, f"{out}/_index", export.forms_to_sheets(p.manifest, p.ocr_responses, p.exported))
    found = report.where("found").withColumn("target_path", export.target_path(F.col("unit_id"), F.col("source_file")))
    write_text_files(found, out).count()
    return report
