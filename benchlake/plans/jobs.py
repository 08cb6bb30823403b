"""Daily and replay jobs that read the landed tables and keep their own tables.

Each job works in a workspace below the session's shared folder (see
``benchlake.session.shared_dir``) and is safe to repeat: replaced tables are
published as new committed versions, and per-date history (ingestion verdicts,
quality reports, merge counts) is written one date partition at a time, so a
rerun or a restart after a stop leaves exactly one row per date.

The functions taking (spark, root) run a job end to end in a fresh workspace,
first bringing the workspace up to the day before the run date where the job
assumes earlier dates are done.
"""

from __future__ import annotations

import datetime as dt
import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import preset, session
from ..operators import audit, dimensions, flatten, gold, merge, quality, star, views
from ..sources import documents, manifest, registry
from ..sources.store import Warehouse
from ..sources.tables import Tables
from .pipeline import Pipeline

#: Flagged cells of every merged date, one partition a date.
CELLS = "history/cells"
#: The group of star tables, and the answers to the business questions.
STAR = "star"
ANSWERS = "report/answers"

EVENT_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("pipeline_name", T.StringType()),
    T.StructField("activity", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("run_date", T.DateType()),
    T.StructField("status", T.StringType()),
    T.StructField("error_message", T.StringType()),
])


class QualityGateError(RuntimeError):
    """A date's quality score failed the gate and the job was asked to stop."""


class Job:
    """One workspace with the input tables of a dataset folder."""

    def __init__(self, spark: SparkSession, root: str, workspace: str | None = None, name: str = "job", landed: DataFrame | None = None):
        self.spark = session.configure(spark)
        self.tables = Tables(spark, root)
        self.landed = self.tables.landed_files if landed is None else landed
        self.wh = Warehouse(spark, workspace or session.new_workspace(spark, name))

    # Run history ---------------------------------------------------------------------

    def event(self, run_id: str, pipeline: str, activity: str, kind: str, run_date, status: str,
              error: str | None = None) -> None:
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        row = [(run_id, pipeline, activity, kind, now, run_date, status, error)]
        self.wh.append(self.spark.createDataFrame(row, EVENT_SCHEMA), "history/run_events")

    def run_history(self) -> DataFrame | None:
        return self.wh.read("history/run_events")

    def step(self, run_id: str, pipeline: str, activity: str, run_date, fn):
        """Run ``fn`` between START and END events; a failure is recorded and re-raised."""
        self.event(run_id, pipeline, activity, "START", run_date, "RUNNING")
        try:
            out = fn()
        except Exception as e:
            self.event(run_id, pipeline, activity, "END", run_date, "FAILED", f"{type(e).__name__}: {e}")
            raise
        self.event(run_id, pipeline, activity, "END", run_date, "SUCCEEDED")
        return out

    # Inputs --------------------------------------------------------------------------

    def landed_on(self, run_date) -> DataFrame:
        """The landed files of one ingestion date, whichever run copied them."""
        return self.landed.where(F.col("ingestion_date") == F.lit(run_date).cast("date"))

    def last_landed_date(self):
        return self.landed.agg(F.max("ingestion_date")).first()[0]

    def landed_dates(self) -> list:
        """The distinct ingestion dates, ascending (one row per calendar day)."""
        rows = self.landed.select("ingestion_date").distinct().orderBy("ingestion_date").collect()
        return [r[0] for r in rows]

    # Steps ---------------------------------------------------------------------------

    def snapshot_ingest(self, run_date) -> DataFrame:
        """Land the run date's documents of COPY sources, unchanged, under date and source."""
        t = self.tables
        sources = registry.active_sources(t.source_registry)
        dates = self.spark.createDataFrame([(run_date,)], "run_date date")
        plan = registry.ingest_plan(sources, self.landed, dates)
        copied = plan.where(F.col("action") == "COPY").select("source_name")
        docs = self.landed.where(F.col("ingestion_date") == F.lit(run_date).cast("date")).join(
            copied, "source_name", "left_semi"
        )
        self.wh.put_partitions(docs, "bronze", ("ingestion_date", "source_name"))
        return registry.snapshot_ingest(plan, self.landed)

    def validate_input(self, run_date) -> DataFrame:
        """Manifest, profile and headers of the run date; the verdict joins the ingestion history."""
        t = self.tables
        landed = self.landed_on(run_date)
        sources = registry.active_sources(t.source_registry)
        day = self.spark.createDataFrame([(run_date,)], "ingestion_date date")
        self.wh.put_partitions(manifest.file_manifest(sources, landed, day), "ingestion/manifest")
        self.wh.put_partitions(documents.parse_profile(landed), "ingestion/profile")
        self.wh.put_partitions(documents.document_metadata(landed), "ingestion/metadata")
        summary = manifest.ingestion_summary(landed)
        zero = F.lit(0).cast("bigint")
        empty = self.spark.range(1).select(
            F.lit(run_date).cast("date").alias("ingestion_date"), zero.alias("files_bracket"),
            zero.alias("files_year"), zero.alias("parse_failures"), zero.alias("industry_keys"),
            F.lit(False).alias("all_files_present"), F.lit("FAILED").alias("status"),
        )
        verdict = summary.unionByName(empty.join(summary.select("ingestion_date"), "ingestion_date", "left_anti"))
        self.wh.put_partitions(verdict, "history/ingestion")
        return self.wh.read("history/ingestion").where(F.col("ingestion_date") == F.lit(run_date).cast("date"))

    def bronze_to_silver(self, run_date) -> DataFrame:
        """Stage the run date's cells and refresh the bracket and industry dimensions."""
        t = self.tables
        staged = flatten.staged_cells(self.landed_on(run_date))
        self.wh.publish(staged, "silver/staging")
        staged = self.wh.current("silver/staging")
        self.wh.publish(dimensions.bracket_dimension(t.bracket_spec, run_date), "silver/ev_bracket")
        self.wh.publish(dimensions.industry_dimension(staged, t.industry_rules, run_date), "silver/industry")
        self.wh.put_partitions(dimensions.bracket_domain_check(staged, t.bracket_spec), "silver/domain_check")
        return staged

    def data_quality(self, run_date, run_id: str, fail_on_gate: bool = False) -> DataFrame:
        """Flag the staged cells, store them, and write the date's quality report once.

        The score gate only reports, unless ``fail_on_gate`` makes a FAILED score stop the job.
        """
        staged = self.wh.current("silver/staging")
        self.wh.publish(quality.validate(staged), "silver/validated")
        validated = self.wh.current("silver/validated")
        now = F.current_timestamp()
        report = quality.quality_report(validated, run_id, now)
        empty = self.spark.range(1).select(*quality.empty_report(F.lit(run_date), run_id, now))
        report = report.unionByName(empty.join(report.select("ingestion_date"), "ingestion_date", "left_anti"))
        self.wh.put_partitions(report, "history/quality")
        if fail_on_gate:
            day = self.wh.read("history/quality").where(F.col("ingestion_date") == F.lit(run_date).cast("date"))
            if day.where(F.col("pipeline_status") != "PASSED").limit(1).count():
                raise QualityGateError(f"quality score below {preset.PASS_SCORE} on {run_date}")
        return validated

    def merge_valid(self, run_date) -> DataFrame:
        """Merge the date's valid cells into the canonical table and count the merge.

        A date after all merged ones is upserted. For an earlier date, or one that
        is merged again, table and counts are derived anew from the stored cells of
        every date, so they never depend on the order or number of runs.
        """
        day = F.lit(run_date).cast("date")
        validated = self.wh.current("silver/validated").where(F.col("ingestion_date") == day)
        source = quality.valid_rows(validated)
        merge.assert_unique(source, merge.KEY)
        self.wh.put_partitions(validated, CELLS)
        done, target = self.merged_through(), self.wh.current("canonical")
        if done is not None and run_date <= done:
            self._derive_canonical(done)
        else:
            if target is None:
                target = self.spark.createDataFrame([], source.schema)
            merged = session.materialize(merge.upsert(target, source), "merge")
            self.wh.put_partitions(merge.upsert_counts(merged, run_date), "history/merge_metrics")
            self.wh.publish(merged.drop("_merge"), "canonical", through=run_date)
        self.wh.put_partitions(self.landed_sizes(self.landed_on(run_date)), "history/merged_files")
        return self.wh.current("canonical")

    def _derive_canonical(self, through) -> None:
        """Publish the canonical table and the merge counts that the stored cells of all dates give."""
        upto = F.col("ingestion_date") <= F.lit(through).cast("date")  # a stopped replay may have stored later dates
        valid = quality.valid_rows(self.wh.read(CELLS).where(upto))
        dates = self.wh.read("history/quality").where(upto).select("ingestion_date")
        self.wh.put_partitions(merge.merge_metrics(valid, dates), "history/merge_metrics")
        self.wh.publish(merge.canonical_from_valid(valid), "canonical", through=through)

    def build_gold(self, source: str = "canonical", folder: str = "gold") -> DataFrame:
        """Rebuild the four benchmark tables in ``folder`` from the canonical table, or one like it."""
        cells = self.wh.current(source)
        valuation = gold.industry_valuation(cells)
        self.wh.publish(valuation, f"{folder}/{preset.GOLD_VALUATION}")
        self.wh.publish(gold.valuation_trend(gold.yearly_multiples(cells)), f"{folder}/{preset.GOLD_TREND}")
        self.wh.publish(gold.industry_ranking(cells), f"{folder}/{preset.GOLD_RANKING}")
        self.wh.publish(gold.bracket_premium(self.wh.current(f"{folder}/{preset.GOLD_VALUATION}")),
                        f"{folder}/{preset.GOLD_PREMIUM}")
        return self.wh.current(f"{folder}/{preset.GOLD_VALUATION}")

    def onboard_sources(self) -> DataFrame:
        """Judge the yearly cells of every further active source, and fill the canonical table's gaps from the valid ones.

        The result is a table of its own with its own benchmark tables; the
        canonical table stays as it is. Each source and date has a quality report.
        """
        files = self.landed.join(registry.further_sources(self.tables.source_registry), "source_name", "left_semi")
        cells = flatten.exclude_catch_all(flatten.flatten_years(files, source=None, keep=("source_name", *flatten.BASE)))
        unique = ("source_name", "ingestion_date", *preset.BUSINESS_KEY)
        # Documents of further sources are built like those of the yearly source, so its rules hold.
        staged = session.materialize(cells.withColumn("source_file", F.lit(preset.SOURCE_YEARS)), "further")
        judged = session.materialize(quality.validate(staged, unique), "onboarded")
        now = dt.datetime.now(dt.timezone.utc)
        report = quality.quality_report(judged, f"{now:%Y%m%d_%H%M%S}", F.lit(now), by=unique[:2])
        self.wh.put_partitions(report, "onboarding/quality", by=("ingestion_date", "source_name"))
        self.wh.publish(merge.fill_gaps(self.wh.current("canonical"), judged.where("is_valid")), "onboarding/extended")
        self.build_gold("onboarding/extended", "onboarding/gold")
        return self.wh.current("onboarding/extended")

    def gold_table(self, name: str) -> DataFrame:
        return self.wh.current(f"gold/{name}")

    def register(self) -> None:
        """Make every table of the workspace readable by its catalog name, all as of now."""
        at = self.wh.locations()
        versioned = {name: at[table] for table, name in (preset.TABLE_NAMES | {ANSWERS: "report_answers"}).items() if table in at}
        kept = {name: self.wh.path(table) for table, name in preset.HISTORY_NAMES.items()}
        group = {name: f"{at[STAR]}/{name}" for name in preset.STAR_TABLES if STAR in at}
        self.wh.register(versioned | kept | group)

    # Star ----------------------------------------------------------------------------

    def load_star(self, through=None, load_date=None) -> views.Star:
        """Merge all load dates up to ``through`` into the stored star and rebuild its facts.

        Dates that earlier loads merged are not merged again, and keys once given
        stay. All tables are written first and checked as written; one commit then
        shows them together, or, after a key or reference error, none of them.
        """
        stored = self.wh.members(STAR, preset.STAR_TABLES).get
        done, landed = self.wh.through(STAR), self.landed
        through = through or self.last_landed_date()
        p = Pipeline(self.spark, self.tables.root, landed=landed.where(F.col("ingestion_date") <= F.lit(through).cast("date")))
        p.valid = session.materialize(p.valid, "valid")  # dimensions, report and facts all read it
        new = F.lit(True) if done is None else F.col("ingestion_date") > F.lit(done).cast("date")
        staged, valid, spec = p.staged.where(new), p.valid.where(new), p.tables.bracket_spec
        version = self.wh.next_version()
        put = lambda df, name: self.wh.stage(df, STAR, version, name)
        industries = put(dimensions.industry_history(staged, p.tables.industry_rules, stored("dim_industry")), "dim_industry")
        brackets = put(dimensions.bracket_dim_type1(staged, spec, stored("dim_ev_bracket")), "dim_ev_bracket")
        years = put(dimensions.year_dimension(valid, stored("dim_year")), "dim_year")
        metrics = put(p.metrics, "dim_metric")
        loads = star.load_report(staged, valid, spec, industries, stored("dim_ev_bracket"), stored("dim_year"), stored("star_loads"))
        put(loads, "star_loads")
        fact = put(star.load_fact(p.feed, industries, metrics, brackets, years, load_date or through), "fact_valuation")
        problems = star.constraint_violations(industries, brackets, years, metrics, fact)
        if problems.where(F.col("rule").isin("primary_key", "unique", "one_current", "foreign_key")).limit(1).count():
            raise ValueError("star schema has key or reference violations; nothing was published")
        self.wh.commit(STAR, version, through=max(filter(None, [done, through])))
        return self.star()

    def star(self) -> views.Star:
        """The committed star; its four reporting views are readable by name."""
        t = self.wh.members(STAR, preset.STAR_TABLES)
        out = views.Star(t["fact_valuation"], t["dim_industry"], t["dim_ev_bracket"], t["dim_year"], t["dim_metric"])
        views.industry_summary(out).createOrReplaceTempView("vw_industry_valuation")
        views.size_summary(out).createOrReplaceTempView("vw_company_size_valuation")
        views.trend_summary(out).createOrReplaceTempView("vw_valuation_trend")
        views.reliability_summary(out).createOrReplaceTempView("vw_data_reliability")
        return out

    def refresh_report(self) -> DataFrame:
        """Load the star, answer all business questions from its stored tables, and replace the answers as a whole."""
        self.wh.publish(views.all_answers(self.load_star()), ANSWERS)
        self.register()
        return self.wh.current(ANSWERS)

    # Replay --------------------------------------------------------------------------

    def merged_through(self):
        """The last ingestion date that the canonical table holds, or None."""
        return self.wh.through("canonical")

    def landed_sizes(self, landed: DataFrame) -> DataFrame:
        """Number and bytes of the landed files per ingestion date, which tell when a late file has come."""
        return landed.where("ingestion_date is not null").groupBy("ingestion_date").agg(
            F.count(F.lit(1)).alias("files"), F.sum(F.coalesce(F.col("length"), F.lit(0))).cast("bigint").alias("bytes")
        )

    def pending_dates(self, until=None) -> list:
        """Landed dates that are not merged yet or got late files since, ascending; one value per calendar day."""
        sizes = self.landed_sizes(self.landed)
        if until is not None:
            sizes = sizes.where(F.col("ingestion_date") <= F.lit(until).cast("date"))
        merged = self.wh.read("history/merged_files")
        if merged is not None:
            sizes = sizes.join(merged, ["ingestion_date", "files", "bytes"], "left_anti")
        return [r[0] for r in sizes.select("ingestion_date").orderBy("ingestion_date").collect()]

    def replay(self, until=None, period: str = "%Y") -> DataFrame | None:
        """Merge every landed date up to ``until`` that is new or got late files.

        The dates' cells are validated and stored one ``period`` (a date format; a
        calendar year by default) at a time. The canonical table and all merge
        counts then follow from the stored cells in one aggregation each. A call
        after a stop does the pending dates again and ends in the same tables.
        """
        pending = self.pending_dates(until)
        if pending:
            sizes = session.materialize(
                self.landed_sizes(self.landed.where(F.col("ingestion_date").isin(pending))), "sizes")
            for _, dates in itertools.groupby(pending, lambda d: d.strftime(period)):
                self._store_cells(list(dates))
            self._derive_canonical(max(filter(None, [pending[-1], self.merged_through()])))
            self.wh.put_partitions(sizes, "history/merged_files")
        return self.wh.current("canonical")

    def catch_up(self, late) -> DataFrame:
        """Merge late files into a canonical table that holds the others, and report what each date gained and lost.

        ``late`` is a condition on landed files. A date with a late file is judged
        anew over all its files; a key that then repeats is lost and falls back to
        its latest other valid date. The report compares with the cells that the
        on-time files alone give, so a rerun or a restart writes the same one.
        """
        files = self.landed.groupBy("ingestion_date").agg(
            F.count_if(~late).alias("on_time_files"), F.count_if(late).alias("late_files")).where("late_files > 0")
        files = session.materialize(files, "late-dates")
        self.replay()
        self.build_gold()
        day = ["ingestion_date"]
        on_time = self.landed.where(~late).join(files.select(*day), day, "left_semi")
        staged = session.materialize(flatten.staged_cells(on_time), "on-time")
        before = quality.valid_rows(quality.validate(staged))
        after = quality.valid_rows(self.wh.read(CELLS)).join(files.select(*day), day, "left_semi")
        keys = [*day, *preset.BUSINESS_KEY]
        both = before.select(*keys, F.lit(-1).alias("_n")).unionByName(after.select(*keys, F.lit(1).alias("_n")))
        changed = both.groupBy(*keys).agg(F.sum("_n").alias("_n")).groupBy(*day).agg(  # a key is valid once a date
            F.count_if(F.col("_n") == 1).alias("cells_gained"), F.count_if(F.col("_n") == -1).alias("cells_lost"))
        current = self.wh.current("canonical").groupBy(*day).agg(F.count(F.lit(1)).alias("current_rows"))
        report = files.join(changed, day, "left").join(current, day, "left").fillna(0)
        self.wh.put_partitions(report, "history/late_files")
        return self.wh.read("history/late_files").select(*report.columns)

    def _store_cells(self, dates: list) -> None:
        """Store the flagged cells and the quality reports of some dates."""
        landed = self.landed.where(F.col("ingestion_date").isin(dates))
        staged = session.materialize(flatten.staged_cells(landed), "staged")  # joins are planned by the stored size
        # Rows of a date are brought together first; else every task writes a file for every date.
        self.wh.put_partitions(quality.validate(staged).hint("rebalance", "ingestion_date"), CELLS)
        validated = self.wh.read(CELLS).where(F.col("ingestion_date").isin(dates))
        now = F.current_timestamp()
        run_id = "replay_" + dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d_%H%M%S")
        report = quality.quality_report(validated, run_id, now)
        wanted = self.spark.createDataFrame([(d,) for d in dates], "ingestion_date date")
        empty = wanted.join(report.select("ingestion_date"), "ingestion_date", "left_anti").select(
            *quality.empty_report(F.col("ingestion_date"), run_id, now)
        )
        self.wh.put_partitions(report.unionByName(empty), "history/quality")


# Jobs over a dataset folder ----------------------------------------------------------


def _default_date(job: Job, run_date):
    return job.last_landed_date() if run_date is None else run_date


def _prepared(spark: SparkSession, root: str, name: str, run_date) -> tuple[Job, object]:
    """A fresh workspace with every date before ``run_date`` already merged."""
    job = Job(spark, root, name=name)
    run_date = _default_date(job, run_date)
    job.replay(until=run_date - dt.timedelta(days=1))
    return job, run_date


def daily_snapshot_ingest(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    job = Job(spark, root, name="ingest")
    run_date = _default_date(job, run_date)
    run_id = _run_id(run_date)
    return job.step(run_id, "daily_snapshot_ingest", "pipeline", run_date, lambda: job.snapshot_ingest(run_date))


def ingestion_validation_run(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    job = Job(spark, root, name="validation")
    run_date = _default_date(job, run_date)
    return job.validate_input(run_date)


def bronze_to_silver_run(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    job = Job(spark, root, name="silver")
    run_date = _default_date(job, run_date)
    return job.bronze_to_silver(run_date)


def data_quality_run(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    job = Job(spark, root, name="quality")
    run_date = _default_date(job, run_date)
    job.bronze_to_silver(run_date)
    return job.data_quality(run_date, _run_id(run_date))


def canonical_merge_run(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    job, run_date = _prepared(spark, root, "merge", run_date)
    job.bronze_to_silver(run_date)
    job.data_quality(run_date, _run_id(run_date))
    return job.merge_valid(run_date)


def silver_to_gold_run(spark: SparkSession, root: str) -> DataFrame:
    job = Job(spark, root, name="gold")
    job.replay()
    return job.build_gold()


def run_daily(job: Job, run_date, run_id: str | None = None) -> DataFrame:
    """The whole daily run for one date; every step is safe to repeat."""
    run_id = run_id or _run_id(run_date)
    name = "daily_valuation_load"
    job.event(run_id, name, "pipeline", "START", run_date, "RUNNING")
    try:
        job.step(run_id, name, "copy_sources", run_date, lambda: job.snapshot_ingest(run_date))
        job.step(run_id, name, "ingestion_validation", run_date, lambda: job.validate_input(run_date))
        job.step(run_id, name, "bronze_to_silver", run_date, lambda: job.bronze_to_silver(run_date))
        job.step(run_id, name, "data_quality", run_date, lambda: job.data_quality(run_date, run_id))
        job.step(run_id, name, "delta_merge", run_date, lambda: job.merge_valid(run_date))
        job.step(run_id, name, "silver_to_gold", run_date, job.build_gold)
    except Exception as e:
        job.event(run_id, name, "pipeline", "END", run_date, "FAILED", f"{type(e).__name__}: {e}")
        raise
    job.event(run_id, name, "pipeline", "END", run_date, "SUCCEEDED")
    job.register()
    return job.wh.current("canonical")


def daily_valuation_run(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    job, run_date = _prepared(spark, root, "daily", run_date)
    return run_daily(job, run_date)


def history_backfill(spark: SparkSession, root: str) -> DataFrame:
    job = Job(spark, root, name="backfill")
    job.replay()
    job.build_gold()
    return job.wh.current("canonical")


def layer_row_counts(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    job, run_date = _prepared(spark, root, "counts", run_date)
    run_daily(job, run_date)
    tables = {
        "staging": job.wh.current("silver/staging"),
        "validated": job.wh.current("silver/validated"),
        "canonical": job.wh.current("canonical"),
        **{g: job.gold_table(g) for g in (preset.GOLD_VALUATION, preset.GOLD_TREND, preset.GOLD_RANKING,
                                          preset.GOLD_PREMIUM)},
    }
    parts = [df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
        F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def late_file_catchup(spark: SparkSession, root: str) -> DataFrame:
    """Bring files that landed after their day into the canonical table merged from the others."""
    files = Tables(spark, root).landed_files.where(F.col("source_name").isin(preset.SOURCE_BRACKETS, preset.SOURCE_YEARS))
    late = manifest.landed_late()
    job = Job(spark, root, name="catch-up", landed=files.where(~late))
    job.replay()
    return Job(spark, root, job.wh.root, landed=files).catch_up(late)


def source_onboarding_run(spark: SparkSession, root: str) -> DataFrame:
    """Fill the gaps of the canonical table from every further active source."""
    job = Job(spark, root, name="onboarding")
    job.replay()
    return job.onboard_sources()


def star_schema_refresh(spark: SparkSession, root: str, load_date=None) -> DataFrame:
    """Load dimensions and facts, publish them only without key or reference errors, register views."""
    return Job(spark, root, name="star").load_star(load_date=load_date).fact


def star_history_load(spark: SparkSession, root: str) -> DataFrame:
    """What the load of every date inserted into the star's dimensions or changed there."""
    job = Job(spark, root, name="star-history")
    job.load_star()
    return job.wh.members(STAR, ["star_loads"])["star_loads"]


def valuation_report_run(spark: SparkSession, root: str) -> DataFrame:
    """The answers to all business questions, from one stored star."""
    return Job(spark, root, name="report").refresh_report()


def table_counts(spark: SparkSession, root: str, pattern: str = "gold_*") -> DataFrame:
    """Rows of every table whose name matches ``pattern`` after the daily run of every landed date."""
    job, run_date = _prepared(spark, root, "tables", None)
    run_daily(job, run_date)
    return job.wh.table_counts(pattern)


def _run_id(run_date) -> str:
    now = dt.datetime.now(dt.timezone.utc)
    return f"{now:%Y%m%d_%H%M%S}_{run_date:%Y%m%d}"


def _arrivals(spark: SparkSession, root: str, table: str) -> tuple[str, str | None]:
    """The folder that a stream over ``table`` watches, and the file name if the table is one file in it."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{table}.parquet")
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return (path.toString(), None) if files.getFileStatus(path).isDirectory() else (root, path.getName())


def streaming_snapshot_merge(spark: SparkSession, root: str) -> DataFrame:
    from ..streaming.snapshot_merge import run_to_completion

    job = Job(spark, root, name="stream-merge")
    source, name = _arrivals(spark, root, "landed_files")
    return run_to_completion(spark, source, job.wh, glob=name)


def streaming_run_audit(spark: SparkSession, root: str) -> DataFrame:
    from ..streaming.run_audit import run_to_completion

    job = Job(spark, root, name="stream-audit")
    source, name = _arrivals(spark, root, "run_events")
    return run_to_completion(spark, source, job.wh, glob=name)
