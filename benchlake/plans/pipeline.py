"""The batch pipeline over one dataset folder, as lazily built DataFrames.

The two stages that most later stages read, the staged cells and the canonical
cells, are written once as Parquet tables in the session's shared folder, so the
documents are parsed a single time. So is the fact table for the reporting views.
"""

from __future__ import annotations

from functools import cached_property, reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import session
from ..operators import dimensions, flatten, gold, merge, quality, star, views
from ..sources.tables import Tables


class Pipeline:
    """Every table of the pipeline for the landed files of ``root``."""

    def __init__(self, spark: SparkSession, root: str, landed: DataFrame | None = None, materialize: bool = True):
        self.spark = session.configure(spark)
        self.tables = Tables(spark, root)
        self._landed = landed
        self.materialize = materialize
        if materialize:
            session.shared_dir(spark)

    def _keep(self, df: DataFrame, name: str) -> DataFrame:
        return session.materialize(df, name) if self.materialize else df

    @cached_property
    def landed(self) -> DataFrame:
        return self._landed if self._landed is not None else self.tables.landed_files

    @cached_property
    def staged(self) -> DataFrame:
        return self._keep(flatten.staged_cells(self.landed), "staged")

    @cached_property
    def validated(self) -> DataFrame:
        return quality.validate(self.staged)

    @cached_property
    def valid(self) -> DataFrame:
        return quality.valid_rows(self.validated)

    @cached_property
    def traced(self) -> DataFrame:
        """The staged cells with the path of the file that each is from."""
        return self._keep(flatten.staged_cells(self.landed, keep=("path",)), "traced")

    @cached_property
    def traced_valid(self) -> DataFrame:
        return quality.valid_rows(quality.validate(self.traced), self.traced.columns)

    @cached_property
    def canonical(self) -> DataFrame:
        return self._keep(merge.canonical_from_valid(self.valid), "canonical")

    def snapshot(self, as_of) -> DataFrame:
        """The canonical table after ``as_of``'s merge."""
        return self.snapshots(as_of)[0]

    def snapshots(self, *dates) -> list[DataFrame]:
        """The canonical table after the merge of each of ``dates``.

        Validation is per date, so later dates can be dropped before parsing; the
        date filter then reaches the scan of the landed files. The cells are
        stored before they are validated, so each document is parsed once and
        joins are planned by the size of the stored cells.
        """
        upto = [F.col("ingestion_date") <= F.lit(d).cast("date") for d in dates]
        staged = self._keep(flatten.staged_cells(self.landed.where(reduce(or_, upto))), "staged")
        return [merge.snapshot_as_of(quality.valid_rows(quality.validate(staged.where(u))), d) for u, d in zip(upto, dates)]

    @cached_property
    def valuation(self) -> DataFrame:
        return gold.industry_valuation(self.canonical)

    @cached_property
    def yearly(self) -> DataFrame:
        return gold.yearly_multiples(self.canonical)

    @cached_property
    def trend(self) -> DataFrame:
        return gold.valuation_trend(self.yearly)

    @cached_property
    def ranking(self) -> DataFrame:
        return gold.industry_ranking(self.canonical)

    @cached_property
    def premium(self) -> DataFrame:
        return gold.bracket_premium(self.valuation)

    @cached_property
    def brackets(self) -> DataFrame:
        return dimensions.bracket_dim_type1(self.staged, self.tables.bracket_spec)

    @cached_property
    def years(self) -> DataFrame:
        return dimensions.year_dimension(self.valid)

    @cached_property
    def industries(self) -> DataFrame:
        return dimensions.industry_history(self.staged, self.tables.industry_rules)

    @cached_property
    def metrics(self) -> DataFrame:
        return dimensions.metric_dimension(self.spark)

    @cached_property
    def feed(self) -> DataFrame:
        return star.fact_feed(self.valuation, self.trend, self.ranking, self.premium)

    @cached_property
    def last_date(self):
        return self.landed.agg(F.max("ingestion_date")).scalar()

    def fact(self, load_date=None) -> DataFrame:
        when = self.last_date if load_date is None else F.lit(load_date).cast("date")
        return star.load_fact(self.feed, self.industries, self.metrics, self.brackets, self.years, when)

    @cached_property
    def star(self) -> views.Star:
        """The star with its fact table stored, so that views read it instead of building it again."""
        return views.Star(self._keep(self.fact(), "fact"), self.industries, self.brackets, self.years, self.metrics)
