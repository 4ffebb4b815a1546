"""One load of pending tally sheets, as a set of DataFrames derived from the
same pending sheets: what to skip, what fails, and the new dimension rows,
facts, ledger rows, failures and per-file status of the batch.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark import labels
from tallyspark.operators import load as L
from tallyspark.sources.sheets import discover_sheets, sheet_lines, sheet_records


#: Frames that several outputs of a load use, in the order in which they build on each other.
SHARED = ("pending", "records", "files", "lines", "candidate_changes")


@dataclass
class LoadPlan:
    """A load of `sheet_files`, as frames derived from each other.

    The ledger decides by file name which sheets are pending; only their
    content is read and parsed. By default copies of one base name resolve to
    the lowest path and first-wins rules follow (priority, file name, line).
    With `by_arrival` both follow arrival order (modified_at, path), and base
    names in `seen` (source_file) count as already taken by an earlier arrival.
    """

    sheet_files: DataFrame
    ledger: DataFrame
    locations: DataFrame
    parties: DataFrame
    candidates: DataFrame
    by_arrival: bool = False
    seen: DataFrame | None = None

    def materialize(self, folder: str, frames: tuple[str, ...] = SHARED) -> LoadPlan:
        """Write `frames` to tables under `folder` and read them back.

        Each output then plans against a few written tables instead of
        repeating the whole derivation of files, lines and candidates, which
        keeps plans small and cuts lineage before the batch's many writes.
        """
        for name in frames:
            getattr(self, name).write.mode("overwrite").parquet(f"{folder}/{name}")
            self.__dict__[name] = self.sheet_files.sparkSession.read.parquet(f"{folder}/{name}")
        return self

    def _arrival(self) -> F.Column | None:
        return F.struct("modified_at", "path") if self.by_arrival else None

    @cached_property
    def discovered(self) -> DataFrame:
        found = discover_sheets(self.sheet_files)
        return found.join(self.sheet_files.select("path", "modified_at"), "path") if self.by_arrival else found

    @cached_property
    def taken(self) -> DataFrame:
        """Base names already loaded or pending in the ledger, plus names seen earlier."""
        done = self.ledger.select("filename")
        if self.seen is not None:
            done = done.unionByName(self.seen.select(F.col("source_file").alias("filename")))
        return done

    @cached_property
    def pending(self) -> DataFrame:
        return L.skip_processed_files(self.discovered, self.taken, self._arrival())

    @cached_property
    def records(self) -> DataFrame:
        """Parsed records of the pending sheets."""
        return sheet_records(self.sheet_files.join(self.pending.select("path"), "path", "left_semi"))

    @cached_property
    def failed(self) -> DataFrame:
        return L.quarantine_failed_files(self.pending, self.records)

    @cached_property
    def files(self) -> DataFrame:
        order = None
        if self.by_arrival:
            order = F.struct("modified_at", "path")
            pending = self.pending.join(self.discovered.select("path", "modified_at"), "path")
            return L.loadable_files(pending, self.failed, order).drop("modified_at")
        return L.loadable_files(self.pending, self.failed, order)

    @cached_property
    def lines(self) -> DataFrame:
        return sheet_lines(self.records.join(self.files.select("path", "forder"), "path"), "forder")

    @cached_property
    def check_lines(self) -> DataFrame:
        return self.lines.where(F.col("kind") == labels.CHECK)

    @cached_property
    def party_lines(self) -> DataFrame:
        return self.lines.where((F.col("kind") == labels.SCORES) & (F.col("type") == labels.PARTY_LIST))

    @cached_property
    def candidate_lines(self) -> DataFrame:
        return self.lines.where((F.col("kind") == labels.SCORES) & (F.col("type") != labels.PARTY_LIST))

    @cached_property
    def new_locations(self) -> DataFrame:
        return L.build_locations(self.files, self.locations)

    @cached_property
    def check_pivot(self) -> DataFrame:
        check_files = self.files.join(self.records.where(F.col("kind") == labels.CHECK).select("path"), "path", "left_semi")
        return L.pivot_check_sheets(check_files, self.check_lines)

    @cached_property
    def ballot_stats(self) -> DataFrame:
        return L.build_ballot_stats(self.check_pivot, self.files)

    @cached_property
    def new_parties(self) -> DataFrame:
        return L.build_parties(self.party_lines, self.parties)

    @cached_property
    def parties_after(self) -> DataFrame:
        return self.parties.select("pid", "name").unionByName(self.new_parties.select("pid", "name"))

    @cached_property
    def resolved_parties(self) -> DataFrame:
        return L.resolve_party_names(self.candidate_lines, self.parties_after)

    @cached_property
    def candidate_changes(self) -> DataFrame:
        ident = L.candidate_identity_lines(self.candidate_lines, self.resolved_parties)
        return L.build_candidates(ident, self.candidates)

    @cached_property
    def candidates_after(self) -> DataFrame:
        changes = self.candidate_changes.select("cid", "name", "candidate_number", "party_number")
        kept = self.candidates.select("cid", "name", "candidate_number", "party_number").join(changes.select("cid"), "cid", "left_anti")
        return kept.unionByName(changes)

    @cached_property
    def party_votes(self) -> DataFrame:
        return L.build_party_votes(self.party_lines, self.files)

    @cached_property
    def candidate_votes(self) -> DataFrame:
        return L.build_candidate_votes(self.candidate_lines, self.files, self.candidates_after)

    @cached_property
    def votes(self) -> DataFrame:
        return self.party_votes.unionByName(self.candidate_votes)

    @cached_property
    def ledger_rows(self) -> DataFrame:
        return self.files.select(F.col("source_file").alias("filename"), F.current_timestamp().alias("processed_at"))

    @cached_property
    def failures(self) -> DataFrame:
        return L.failure_rows(self.failed)

    @cached_property
    def status(self) -> DataFrame:
        """Per discovered file: skipped, duplicate, rejected, failed or loaded, with fact rows written."""
        done = self.ledger.select(F.col("filename").alias("source_file"), F.lit(True).alias("in_ledger")).distinct()
        if self.seen is not None:
            # Names taken by earlier arrivals are duplicates, not ledger skips.
            done = done.join(self.seen.select("source_file"), "source_file", "left_anti")
        winner = self.pending.select("path", F.lit(True).alias("is_pending"))
        fail = self.failed.select("path", "error_kind")
        rec = self.records.select("path", "kind", F.size("data").alias("n_data"))
        j = self.discovered.select("path", "source_file").join(done.hint("merge"), "source_file", "left")
        j = j.join(winner, "path", "left").join(fail, "path", "left").join(rec, "path", "left")
        status = (
            F.when(F.col("in_ledger"), F.lit("skipped"))
            .when(F.col("is_pending").isNull(), F.lit("duplicate"))
            .when(F.col("error_kind") == "bad_name", F.lit("rejected"))
            .when(F.col("error_kind").isNotNull(), F.lit("failed"))
            .otherwise(F.lit("loaded"))
        )
        n_rows = (
            F.when(status != "loaded", F.lit(0))
            .when(F.col("kind") == labels.CHECK, F.lit(1))
            .when(F.col("kind") == labels.SCORES, F.coalesce(F.col("n_data"), F.lit(0)))
            .otherwise(F.lit(0))
        )
        return j.select("source_file", "path", status.alias("status"), n_rows.cast("bigint").alias("n_rows"))
