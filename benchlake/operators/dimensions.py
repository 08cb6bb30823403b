"""Bracket, industry, year and metric dimensions.

Industry groups come from ordered keyword rules that change over time. Each name
is matched with all keywords once, by an equi-join of its substrings; the rules
in force then decide on every date, so one plan classifies all dates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import preset
from ..functions.keys import key_id
from ..functions.sequence import number_rows


def spec_in_force(spec: DataFrame, as_of: Column) -> DataFrame:
    """Per bracket, the spec row with the greatest ``valid_from`` not after ``as_of``."""
    rows = spec.where(F.col("valid_from") <= as_of)
    latest = rows.groupBy("ev_bracket").agg(
        F.max_by(F.struct("ev_bracket_label", "min_ev", "max_ev", "bracket_order"), "valid_from").alias("r")
    )
    return latest.select("ev_bracket", "r.*")


def bracket_dimension(spec: DataFrame, as_of) -> DataFrame:
    """The EV bracket dimension in force on ``as_of``; bounds only describe brackets."""
    rows = spec_in_force(spec, F.lit(as_of).cast("date"))
    return rows.select(
        "ev_bracket",
        "ev_bracket_label",
        F.col("min_ev").cast("bigint"),
        F.col("max_ev").cast("bigint"),
        F.col("bracket_order").cast("int"),
        key_id("ev_bracket").alias("ev_bracket_id"),
    )


def bracket_domain_check(staged: DataFrame, spec: DataFrame) -> DataFrame:
    """Per ingestion date and bracket: ok, missing (expected only) or unexpected (found only)."""
    expected = spec.select(F.array_sort(F.collect_set("ev_bracket"))).scalar()
    dates = staged.select("ingestion_date").distinct()
    wanted = dates.select("ingestion_date", F.explode(expected).alias("ev_bracket"), F.lit(True).alias("_e"))
    found = (
        staged.where(F.col("ev_bracket").isNotNull())
        .select("ingestion_date", "ev_bracket")
        .distinct()
        .withColumn("_f", F.lit(True))
    )
    both = wanted.join(found, ["ingestion_date", "ev_bracket"], "full_outer")
    status = (
        F.when(F.col("_e") & F.col("_f"), "ok").when(F.col("_e"), "missing").otherwise("unexpected")
    )
    return both.select("ingestion_date", "ev_bracket", status.alias("status"))


def _rules_by_name(names: DataFrame, rules: DataFrame) -> DataFrame:
    """Per name, all rules whose keyword it contains, whatever their dates.

    An equi-join on every substring of a name whose length some keyword has;
    a name's rules are at most the whole rule table.
    """
    lengths = rules.select(F.array_sort(F.collect_set(F.length("keyword")))).scalar()
    sized = names.select("*", F.explode(lengths).alias("_len")).where(F.length("_name") >= F.col("_len"))
    starts = sized.select("*", F.explode(F.sequence(F.lit(1), F.length("_name") - F.col("_len") + 1)).alias("_pos"))
    pieces = starts.select("_name", F.expr("substring(_name, _pos, _len)").alias("_kw")).distinct()
    rule = F.struct("group_order", "industry_group", "valid_from", "valid_to").alias("_rule")
    return pieces.join(rules.select(F.col("keyword").alias("_kw"), rule), "_kw").groupBy("_name").agg(
        F.collect_set("_rule").alias("_rules"))


def classify_keywords(
    df: DataFrame,
    col: str,
    rules: DataFrame,
    on: Column,
    out: str = "industry_group",
    default: str = preset.DEFAULT_GROUP,
) -> DataFrame:
    """Add ``out``: the first group, by ascending ``group_order``, with a keyword that is a
    case-sensitive substring of ``col`` among the rules in force on ``on``; else ``default``.

    Each distinct name is matched once, however many dates it is classified on.
    """
    found = _rules_by_name(df.select(F.col(col).alias("_name")).distinct(), rules)
    joined = df.withColumn("_on", on).join(found, F.col(col) == F.col("_name"), "left")
    in_force = F.filter("_rules", lambda r: (r["valid_from"] <= F.col("_on")) & (r["valid_to"].isNull() | (F.col("_on") < r["valid_to"])))
    first = F.array_min(in_force)["industry_group"]
    return joined.withColumn(out, F.coalesce(first, F.lit(default))).drop("_name", "_rules", "_on")


def industry_dimension(staged: DataFrame, rules: DataFrame, as_of) -> DataFrame:
    """Distinct staged industries up to ``as_of``, classified under that date's rules."""
    d = F.lit(as_of).cast("date")
    names = staged.where(F.col("ingestion_date") <= d).select("sub_vertical").distinct()
    grouped = classify_keywords(names, "sub_vertical", rules, d)
    return grouped.select(
        "sub_vertical",
        "industry_group",
        F.lit(preset.INDUSTRY_STATUS).alias("industry_status"),
        key_id("sub_vertical").alias("industry_id"),
    )


def _keys_after(new: DataFrame, name: str, order: list[str], stored: DataFrame | None) -> DataFrame:
    """Number new rows in ``order`` after the largest stored key."""
    last = 0 if stored is None else stored.agg(F.coalesce(F.max(name), F.lit(0))).first()[0]
    return number_rows(new, name, order, start=last + 1)


def industry_history(staged: DataFrame, rules: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Type-2 history of industry groups after merging the staged load dates, in one pass.

    ``stored`` is the history that earlier loads left; the staged dates come after
    it. Each industry is classified on every date it appears, under that date's
    rules; a version starts at its first appearance and wherever the group differs
    from its previous one, and ends where the next version starts. Stored rows keep
    their keys, and new versions are numbered by start date and name, so loading
    dates one by one or together gives the same keys. The windows hold one
    industry's appearances, bounded by the number of load dates.
    """
    seen = staged.select("sub_vertical", "ingestion_date").distinct()
    events = classify_keywords(seen, "sub_vertical", rules, F.col("ingestion_date")).select(
        F.lit(None).cast("int").alias("industry_key"), "sub_vertical", "industry_group", F.col("ingestion_date").alias("effective_from"))
    if stored is not None:
        events = events.unionByName(stored.where("is_current").select(*events.columns))
    by_date = Window.partitionBy("sub_vertical").orderBy("effective_from", F.col("industry_key").asc_nulls_last())
    starts = events.withColumn("_prev", F.lag("industry_group").over(by_date)).where(
        F.col("_prev").isNull() | (F.col("_prev") != F.col("industry_group"))
    )
    versions = starts.drop("_prev").withColumn("effective_to", F.lead("effective_from").over(by_date)).withColumn(
        "is_current", F.col("effective_to").isNull())
    new = versions.where("industry_key is null").drop("industry_key")
    keyed = _keys_after(new, "industry_key", ["effective_from", "sub_vertical"], stored)
    if stored is not None:
        keyed = stored.where("not is_current").unionByName(versions.where("industry_key is not null")).unionByName(keyed)
    return keyed.select(
        "industry_key", "sub_vertical", "industry_group", "effective_from", "effective_to", "is_current"
    )


def reclassifications(history: DataFrame) -> DataFrame:
    """Every closed version with the group it changed to and the date it changed."""
    closed = history.where(F.col("effective_to").isNotNull()).select(
        "sub_vertical", F.col("effective_to").alias("changed_on"), F.col("industry_group").alias("old_group")
    )
    opened = history.select(
        F.col("sub_vertical").alias("_sv"),
        F.col("effective_from").alias("_from"),
        F.col("industry_group").alias("new_group"),
    )
    joined = closed.join(
        opened, (F.col("sub_vertical") == F.col("_sv")) & (F.col("changed_on") == F.col("_from")), "left"
    )
    return joined.select("sub_vertical", "changed_on", "old_group", "new_group")


def bracket_loads(dates: DataFrame, spec: DataFrame) -> DataFrame:
    """Per load date and bracket in force on it, the attributes that the load merges.

    The spec is a short list that travels with each date, and there is one date a day.
    """
    rows = spec.select(F.collect_list(F.struct("ev_bracket", "min_ev", "max_ev", "bracket_order", "valid_from"))).scalar()
    each = dates.select("load_date", F.inline(rows)).where(F.col("valid_from") <= F.col("load_date"))
    merged = each.groupBy("load_date", "ev_bracket").agg(F.max_by(F.struct("min_ev", "max_ev", "bracket_order"), "valid_from").alias("attributes"))
    return merged.select("load_date", "ev_bracket", "attributes")


def bracket_dim_type1(staged: DataFrame, spec: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """The bracket dimension after type-1 merges of the spec in force on every load date.

    A bracket is merged once it is in force on some load date; after the last
    date it carries the attributes in force then. Brackets that ``stored`` holds
    keep their keys; new ones are numbered by first load date and name.
    """
    loads = bracket_loads(staged.select(F.col("ingestion_date").alias("load_date")).distinct(), spec)
    rows = loads.groupBy("ev_bracket").agg(F.min("load_date").alias("_first"), F.max_by("attributes", "load_date").alias("a"))
    rows = rows.select(
        "ev_bracket", "_first", F.col("a.min_ev").cast("decimal(18,2)").alias("min_ev"),
        F.col("a.max_ev").cast("decimal(18,2)").alias("max_ev"), F.col("a.bracket_order").cast("int").alias("bracket_order"))
    columns = ["ev_bracket_key", "ev_bracket", "min_ev", "max_ev", "bracket_order"]
    if stored is None:
        return _keys_after(rows, "ev_bracket_key", ["_first", "ev_bracket"], None).select(*columns)
    known = stored.select("ev_bracket_key", "ev_bracket")
    updated = rows.join(known, "ev_bracket").select(*columns)
    kept = stored.join(rows.select("ev_bracket"), "ev_bracket", "left_anti").select(*columns)
    new = _keys_after(rows.join(known, "ev_bracket", "left_anti"), "ev_bracket_key", ["_first", "ev_bracket"], stored)
    return kept.unionByName(updated).unionByName(new.select(*columns))


def year_loads(valid: DataFrame) -> DataFrame:
    """The years of the yearly benchmark tables, each with the first load date that holds it.

    Merges never delete, so a year stays once a valid cell of it was merged.
    """
    yearly = valid.where(F.col("source_year").isNotNull() & F.col("metric_type").isin(*preset.KNOWN_METRICS))
    return yearly.groupBy(F.col("source_year").alias("year")).agg(F.min("ingestion_date").alias("load_date"))


def year_dimension(valid: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Insert-only merge of the years of valid cells; known years keep their keys, new ones follow by first date and year."""
    years = year_loads(valid)
    if stored is not None:
        years = years.join(stored.select("year"), "year", "left_anti")
    keyed = _keys_after(years, "year_key", ["load_date", "year"], stored).select("year_key", F.col("year").cast("int"))
    return keyed if stored is None else stored.select("year_key", "year").unionByName(keyed)


def metric_dimension(spark: SparkSession) -> DataFrame:
    """The metric dimension: key, display name and code of each benchmark multiple."""
    rows = [(i + 1, name, code) for i, (name, code) in enumerate(preset.METRICS)]
    return spark.createDataFrame(rows, "metric_key int, metric_name string, metric_code string")
