"""One review over a folder of input tables, built lazily frame by frame.

A ``ReviewRun`` holds the DataFrames of a whole review: file mapping,
canonical lines, parsed lines, optional-column profile, findings of every
rule, the enriched finding table and the issue report. Each frame is
declared once and reused by every report built on it; the two frames many
reports read (file profile, distinct lines with their typed columns,
optional-column profile, fences, enriched findings, review queue) are written
to the shared checkpoint folder, so they are computed once per run and later
plans read the columns they need from there.

Shuffle map of a full run (S = shuffle):
  lines: S(line_id) of the ids alone, then of lines delivered more than once
  optional profile: S(dataset_name) partial aggregate, tiny output
  exact duplicates, duplicate references: S(hash) count, then S of the lines that may share theirs
  fences: S(dataset_name) and S(dataset_name, counterparty) of the net amounts
  cap: partial top-50 per data set, then S(dataset_name)
Everything else is narrow (one projection over the lines) or joins against
small per-file / per-group tables that are broadcast only after a size check.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import duplicates, findings, ingest, mapping, outliers, review, rules, summaries
from ledgerlens.operators.joins import is_small, join_small
from ledgerlens.session import kept
from ledgerlens.sources import tables


class ReviewRun:
    """Frames of one review over ``base_dir`` (a folder holding the input tables)."""

    def __init__(self, spark: SparkSession, base_dir: str | None, persist: bool = True):
        self.spark = spark
        self.base_dir = base_dir
        self._persist = persist
        self._frames: dict[str, DataFrame] = {}

    @classmethod
    def from_frames(cls, spark: SparkSession, persist: bool = False, **frames: DataFrame) -> ReviewRun:
        """A review over DataFrames already at hand, given by table name.

        ``ledger_rows``, ``ledger_files`` and ``rule_catalogue`` are needed for
        findings; ``review_decisions`` for the queue and history.
        """
        run = cls(spark, None, persist)
        run._frames = dict(frames)
        return run

    def _keep(self, df: DataFrame) -> DataFrame:
        """Write a frame many reports read to the shared folder, unless the run is to stay lazy."""
        return kept(df, "review") if self._persist else df

    def table(self, name: str) -> DataFrame:
        if name in self._frames:
            return self._frames[name]
        if self.base_dir is None:
            raise ValueError(f"no {name} frame was given to this review")
        return tables.read_table(self.spark, self.base_dir, name)

    def with_decisions(self, decisions: DataFrame) -> ReviewRun:
        """The same review, its lines and findings shared, under other saved decisions."""
        shared = ("files", "catalogue", "profile", "typed_lines", "optional_profile", "findings", "supported")
        other = ReviewRun.from_frames(self.spark, self._persist, **{**self._frames, tables.REVIEW_DECISIONS: decisions})
        other.base_dir = self.base_dir
        other.__dict__.update({name: getattr(self, name) for name in shared})
        return other

    def with_lines(self, lines: DataFrame) -> ReviewRun:
        """A review of other canonical lines of the same files, with the same catalogue and decisions."""
        return self.with_typed_lines(self._keep(rules.parse_lines(lines)))

    def typed_lines_without(self, datasets: DataFrame, ids: DataFrame) -> DataFrame:
        """The typed lines of ``datasets`` but those of ``ids`` (line_id), so that a second review need not parse them anew.

        With few ids, every step of that review reads this run's lines and skips them; with many, the rest is written once.
        """
        rest = join_small(join_small(self.typed_lines, datasets, "dataset_name", "left_semi"), ids, "line_id", "left_anti")
        return rest if is_small(ids) else self._keep(rest)

    def with_typed_lines(self, typed_lines: DataFrame) -> ReviewRun:
        """``with_lines`` for lines that are parsed already."""
        other = ReviewRun.from_frames(self.spark, self._persist, **self._frames)
        other.base_dir = self.base_dir
        other.__dict__.update({name: getattr(self, name) for name in ("files", "catalogue", "profile", "supported")})
        other.__dict__["typed_lines"] = typed_lines
        return other

    @cached_property
    def summary(self) -> DataFrame:
        """One row per supported data set: records, open work, decision counts and completion."""
        return summaries.review_summary(self.lines, self.findings, self.queue, self.keyed_decisions, self.supported)

    # -- inputs -------------------------------------------------------------
    @cached_property
    def files(self) -> DataFrame:
        return self.table(tables.LEDGER_FILES)

    @cached_property
    def rows(self) -> DataFrame:
        return self.table(tables.LEDGER_ROWS)

    @cached_property
    def catalogue(self) -> DataFrame:
        return self.table(tables.RULE_CATALOGUE)

    @cached_property
    def decisions(self) -> DataFrame:
        return self.table(tables.REVIEW_DECISIONS)

    # -- mapping and lines --------------------------------------------------
    @cached_property
    def profile(self) -> DataFrame:
        """Per file: mapping flags, status, period (small: one row per file)."""
        return self._keep(mapping.file_profile(self.files))

    @cached_property
    def diagnostics(self) -> DataFrame:
        return mapping.input_diagnostics(self.files)

    @cached_property
    def typed_lines(self) -> DataFrame:
        """Distinct lines of every data set with typed shadow columns, so that cells are parsed once."""
        return self._keep(rules.parse_lines(ingest.canonical_lines(self.rows, self.profile)))

    @cached_property
    def lines(self) -> DataFrame:
        """Distinct lines of every data set under the canonical columns."""
        return self.typed_lines.select(*ingest.LINE_COLUMNS, "supported")

    @cached_property
    def parsed(self) -> DataFrame:
        """Lines of supported data sets with typed shadow columns."""
        return self.typed_lines.filter("supported")

    @cached_property
    def optional_profile(self) -> DataFrame:
        return self._keep(rules.optional_profile(self.parsed, self.profile))

    # -- rules ----------------------------------------------------------------
    def line_findings(self, which=rules.LINE_RULES) -> DataFrame:
        prof = self.optional_profile if rules.needs_profile(which) else None
        return rules.line_findings(self.parsed, prof, which)

    @cached_property
    def exact_duplicates(self) -> DataFrame:
        return duplicates.exact_duplicate_findings(self.parsed)

    @cached_property
    def duplicate_references(self) -> DataFrame:
        return duplicates.duplicate_reference_findings(self.parsed, self.optional_profile)

    @cached_property
    def nets(self) -> DataFrame:
        return outliers.numeric_nets(self.parsed)

    @cached_property
    def global_fences(self) -> DataFrame:
        return self._keep(outliers.global_fences(self.nets))

    @cached_property
    def contextual_fences(self) -> DataFrame:
        return self._keep(outliers.contextual_fences(self.nets))

    @cached_property
    def fence_outliers(self) -> DataFrame:
        return outliers.iqr_candidates(self.nets, self.global_fences, self.contextual_fences)

    @cached_property
    def kept_outliers(self) -> DataFrame:
        return outliers.keep_most_severe(self.fence_outliers, self.global_fences, "anomaly_score")

    @cached_property
    def raw_findings(self) -> DataFrame:
        return findings.union_findings(
            [
                self.line_findings(),
                self.exact_duplicates,
                self.duplicate_references,
                outliers.unusual_amount_findings(self.kept_outliers),
            ]
        )

    @cached_property
    def findings(self) -> DataFrame:
        """Every finding of the run, with ids, status, risk, texts and emission order."""
        return self._keep(findings.enrich(self.raw_findings, self.catalogue))

    @cached_property
    def report(self) -> DataFrame:
        return findings.issue_report(self.findings)

    # -- reviewer workflow ----------------------------------------------------
    @cached_property
    def keyed_decisions(self) -> DataFrame:
        return review.keyed_decisions(self.decisions)

    @cached_property
    def latest_decisions(self) -> DataFrame:
        return review.latest_decisions(self.keyed_decisions)

    @cached_property
    def queue(self) -> DataFrame:
        """Every finding with its latest decision and implied states."""
        return self._keep(review.review_queue(self.findings, self.latest_decisions))

    @cached_property
    def history(self) -> DataFrame:
        return review.decision_history(self.keyed_decisions, self.findings)

    # -- counts -----------------------------------------------------------------
    @cached_property
    def supported(self) -> DataFrame:
        """Names of the data sets the review runs on."""
        return self.profile.filter("supported").select("dataset_name")

    @cached_property
    def line_counts(self) -> DataFrame:
        """(dataset_name, total_records) over distinct lines of every data set."""
        return self.lines.groupBy("dataset_name").agg(F.count(F.lit(1)).alias("total_records"))


_RUNS: dict[tuple[str, str], ReviewRun] = {}


def review_run(spark: SparkSession, base_dir: str) -> ReviewRun:
    """The session's review run over ``base_dir``, built once and shared by every report."""
    key = (spark.sparkContext.applicationId, base_dir)
    run = _RUNS.get(key)
    if run is None:
        run = ReviewRun(spark, base_dir)
        _RUNS[key] = run
    return run


def forget_run(spark: SparkSession, base_dir: str) -> None:
    """Drop the session's review run over ``base_dir``, so the next report rebuilds it.

    Use after new lines or decisions land in the input tables.
    """
    _RUNS.pop((spark.sparkContext.applicationId, base_dir), None)
