"""Ready-to-run loading jobs over a folder holding `sheet_files.parquet` and the
stored tables.

The read-only jobs show what a load would do (pending files, quarantine,
new dimension rows, facts) without writing. The writing jobs open a store
whose base is the given folder's tables and whose new batches go to a fresh
folder under the session's shared work root, so the given tables are never
changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators import history
from tallyspark.operators import load as L
from tallyspark.plans import place_votes
from tallyspark.plans.loading import SHARED, LoadPlan
from tallyspark.plans.store import TallyStore
from tallyspark.session import new_work_folder
from tallyspark.sources import sheets
from tallyspark.sources.tables import open_tables


def _plan(spark: SparkSession, folder: str, *frames: str) -> LoadPlan:
    """The load the folder's sheets would make, with `frames` written to a fresh work folder."""
    t = open_tables(spark, folder)
    plan = LoadPlan(t.sheet_files, t.ledger, t.locations, t.parties, t.candidates)
    return plan.materialize(new_work_folder(spark, "load-plan"), frames)


def discover_sheets(spark: SparkSession, folder: str) -> DataFrame:
    return sheets.discover_sheets(open_tables(spark, folder).sheet_files)


def read_sheets(spark: SparkSession, folder: str) -> DataFrame:
    return sheets.read_sheets(open_tables(spark, folder).sheet_files)


def parse_sheet_names(spark: SparkSession, folder: str) -> DataFrame:
    return sheets.parse_sheet_names(sheets.discover_sheets(open_tables(spark, folder).sheet_files))


def coerce_counts(spark: SparkSession, folder: str) -> DataFrame:
    return L.coerce_counts(sheets.read_sheets(open_tables(spark, folder).sheet_files))


def skip_processed_files(spark: SparkSession, folder: str) -> DataFrame:
    return _plan(spark, folder).pending


def quarantine_failed_files(spark: SparkSession, folder: str) -> DataFrame:
    return _plan(spark, folder, "pending").failed


def build_locations(spark: SparkSession, folder: str) -> DataFrame:
    return _plan(spark, folder, "pending").new_locations


def pivot_check_sheets(spark: SparkSession, folder: str) -> DataFrame:
    return _plan(spark, folder, "pending", "records", "files").check_pivot.drop("path")


def build_ballot_stats(spark: SparkSession, folder: str) -> DataFrame:
    return _plan(spark, folder, "pending", "records", "files").ballot_stats


def build_parties(spark: SparkSession, folder: str) -> DataFrame:
    return _plan(spark, folder, *SHARED[:4]).new_parties


def resolve_party_names(spark: SparkSession, folder: str) -> DataFrame:
    return _plan(spark, folder, *SHARED[:4]).resolved_parties


def build_candidates(spark: SparkSession, folder: str) -> DataFrame:
    return _plan(spark, folder, *SHARED[:4]).candidate_changes


def build_party_votes(spark: SparkSession, folder: str) -> DataFrame:
    return _plan(spark, folder, *SHARED[:4]).party_votes


def build_candidate_votes(spark: SparkSession, folder: str) -> DataFrame:
    return _plan(spark, folder, *SHARED).candidate_votes


def open_store(spark: SparkSession, folder: str, root: str | None = None) -> TallyStore:
    """A store over the folder's tables that keeps its batches in `root`, or in a fresh shared folder.

    Jobs given the same `root` work on one lasting store: what one loads,
    another can delete, reload or relink.
    """
    return TallyStore(spark, root or new_work_folder(spark, "store"), base=folder)


def load_sheet_folder(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    return open_store(spark, folder, root).load(open_tables(spark, folder).sheet_files)


def import_sheet_folder(spark: SparkSession, folder: str, sheets_in: str, root: str | None = None) -> DataFrame:
    """Loads every sheet found below the folder `sheets_in` into the store; returns path, source_file, status and n_rows."""
    status = open_store(spark, folder, root).load(sheets.read_sheet_folder(spark, sheets_in))
    return status.select("path", "source_file", "status", "n_rows")


def refresh_corrected_sheets(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    return open_store(spark, folder, root).refresh_corrected(open_tables(spark, folder).sheet_files)


def init_store(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    return open_store(spark, folder, root).init()


def delete_sheet_file(spark: SparkSession, folder: str, root: str | None = None, name: str | None = None) -> DataFrame:
    """Deletes sheet `name` from the store, by default the first one (by name) with votes."""
    store = open_store(spark, folder, root)
    if name is None:
        name = store.table("votes").agg(F.min("source_file")).first()[0] or ""
    return store.delete_file(name)


def relink_candidate_parties(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    return open_store(spark, folder, root).relink_candidate_parties(open_tables(spark, folder).sheet_files)


def compact_store(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Rewrites the store's visible rows into few files; returns n_rows per table."""
    store = open_store(spark, folder, root)
    place_votes.refresh_if_kept(store)
    return store.compact()


def current_place_votes(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Votes per ballot type, place and party, kept in the store and brought up to date from the batches since."""
    return place_votes.refresh_place_votes(open_store(spark, folder, root))


def failure_resolution(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Whether each failed sheet file was loaded later, from the given log and what jobs on the store `root` added to it."""
    store = open_store(spark, folder, root)
    return history.failure_resolution(store.table("failures"), store.table("ledger"))
