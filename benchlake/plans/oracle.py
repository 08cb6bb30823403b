"""Expected-result SQL (DuckDB dialect) stating what the named queries return.

The input tables are registered as views under their names. Each statement is
an independent formulation of a query's result, used to check the Spark plans:
the documents are walked with ``json_each`` instead of Spark's VARIANT, and
windows stand where the Spark plans aggregate. Queries whose output carries
hash ids, run ids or wall-clock times have no statement here.
"""

from __future__ import annotations

# Rounds a double to 2 places, halves away from zero, on its shortest decimal form.
_ROUND2 = "(({x})::VARCHAR::DECIMAL(18,2))::DOUBLE"

_NUMBER = "CASE WHEN json_type({v}, '$.{f}') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN json_extract({v}, '$.{f}')::DOUBLE END"
_INTEGER = (
    "CASE WHEN json_type({v}, '$.{f}') IN ('UBIGINT', 'BIGINT') "
    "THEN TRY_CAST(json_extract({v}, '$.{f}')::BIGINT AS INTEGER) END"
)


def _stats(v: str) -> str:
    return ", ".join([
        _NUMBER.format(v=v, f="p25") + " AS p25",
        _NUMBER.format(v=v, f="p50") + " AS median_multiple",
        _NUMBER.format(v=v, f="p75") + " AS p75",
        _INTEGER.format(v=v, f="n") + " AS deal_count",
    ])


# Documents that are exactly one JSON object, with their data member.
DOCUMENTS_CTE = """
parsed AS (
    SELECT path, source_name, ingestion_date, length,
           CASE WHEN json_valid(content) THEN content END AS j
    FROM landed_files
),
docs AS (
    SELECT path, source_name, ingestion_date, length, j::JSON AS j
    FROM parsed WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'
)"""

BRACKET_CELLS_CTE = f"""
bracket_cells AS (
    SELECT d.path, d.ingestion_date, i.key AS sub_vertical, b.key AS ev_bracket, m.key AS metric_type,
           {_stats('m.value')}, CAST(NULL AS INTEGER) AS source_year
    FROM docs d, json_each(d.j, '$.data') i, json_each(i.value) b, json_each(b.value) m
    WHERE d.source_name = 'ma_multiples' AND json_type(d.j, '$.data') = 'OBJECT'
      AND i.type = 'OBJECT' AND b.type = 'OBJECT' AND m.type = 'OBJECT'
)"""

YEAR_CELLS_CTE = f"""
year_cells AS (
    SELECT d.path, d.ingestion_date, i.key AS sub_vertical, CAST(NULL AS VARCHAR) AS ev_bracket,
           m.metric_type, {_stats('m.v')},
           CASE WHEN regexp_full_match(y.key, '[0-9]{{1,4}}') THEN CAST(y.key AS INTEGER) END AS source_year
    FROM docs d, json_each(d.j, '$.data') i, json_each(i.value) y,
         (SELECT 'ev_ebitda' AS metric_type UNION ALL SELECT 'ev_revenue') mt,
         LATERAL (SELECT mt.metric_type, json_extract(y.value, '$.' || mt.metric_type) AS v) m
    WHERE d.source_name = 'ma_multiples_by_year' AND json_type(d.j, '$.data') = 'OBJECT'
      AND i.type = 'OBJECT' AND y.type = 'OBJECT' AND json_type(m.v) = 'OBJECT'
)"""

STAGED_CTE = f"""{DOCUMENTS_CTE},{BRACKET_CELLS_CTE},{YEAR_CELLS_CTE},
staged AS (
    SELECT sub_vertical, ev_bracket, metric_type, p25, median_multiple, p75, deal_count, source_year,
           source_file, ingestion_date
    FROM (
        SELECT *, 'ma_multiples' AS source_file FROM bracket_cells
        UNION ALL
        SELECT *, 'ma_multiples_by_year' AS source_file FROM year_cells
    ) u
    WHERE NOT (sub_vertical = 'other' OR starts_with(sub_vertical, 'other-'))
),
validated AS (
    SELECT *,
        COUNT(*) OVER (PARTITION BY ingestion_date, sub_vertical, ev_bracket, metric_type, source_year) AS key_count,
        CASE WHEN source_file = 'ma_multiples' THEN sub_vertical IS NOT NULL AND ev_bracket IS NOT NULL
             WHEN source_file = 'ma_multiples_by_year' THEN sub_vertical IS NOT NULL AND source_year IS NOT NULL
             ELSE false END AS is_null_valid,
        (p25 > 0 AND median_multiple > 0 AND p75 > 0) AS is_positive_valid,
        (p25 <= median_multiple AND median_multiple <= p75) AS is_percentile_valid,
        (deal_count >= 10) AS is_deal_count_valid,
        CASE WHEN metric_type = 'ev_ebitda' THEN median_multiple BETWEEN 0.5 AND 60
             WHEN metric_type = 'ev_revenue' THEN median_multiple BETWEEN 0.05 AND 25
             ELSE false END AS is_range_valid
    FROM staged
),
flagged AS (
    SELECT *, (key_count = 1) AS is_unique_valid,
           (is_null_valid AND is_positive_valid AND is_percentile_valid AND is_deal_count_valid
            AND (key_count = 1) AND is_range_valid) AS is_valid
    FROM validated
),
valid AS (SELECT * FROM flagged WHERE is_valid)"""


def _canonical_cte(as_of: str | None = None, name: str = "canonical") -> str:
    cond = f"WHERE ingestion_date <= DATE '{as_of}'" if as_of else ""
    return f"""
{name} AS (
    SELECT sub_vertical, ev_bracket, metric_type, source_year,
           arg_max(p25, ingestion_date) AS p25, arg_max(median_multiple, ingestion_date) AS median_multiple,
           arg_max(p75, ingestion_date) AS p75, arg_max(deal_count, ingestion_date) AS deal_count,
           arg_min(source_file, ingestion_date) AS source_file, max(ingestion_date) AS ingestion_date
    FROM valid {cond}
    GROUP BY sub_vertical, ev_bracket, metric_type, source_year
)"""


GOLD_CTE = f"""{_canonical_cte()},
valuation AS (
    SELECT sub_vertical, ev_bracket,
           max(CASE WHEN metric_type = 'ev_ebitda' THEN median_multiple END) AS median_ev_ebitda,
           max(CASE WHEN metric_type = 'ev_revenue' THEN median_multiple END) AS median_ev_revenue,
           max(CASE WHEN metric_type = 'ev_ebitda' THEN p25 END) AS p25_ev_ebitda,
           max(CASE WHEN metric_type = 'ev_ebitda' THEN p75 END) AS p75_ev_ebitda,
           CASE WHEN bool_or(metric_type = 'ev_ebitda')
                THEN max(CASE WHEN metric_type = 'ev_ebitda' THEN deal_count END)
                ELSE max(CASE WHEN metric_type = 'ev_revenue' THEN deal_count END) END AS deal_count
    FROM canonical WHERE ev_bracket IS NOT NULL AND metric_type IN ('ev_ebitda', 'ev_revenue')
    GROUP BY sub_vertical, ev_bracket
),
yearly AS (
    SELECT source_year AS year, sub_vertical,
           max(CASE WHEN metric_type = 'ev_ebitda' THEN median_multiple END) AS median_ev_ebitda,
           max(CASE WHEN metric_type = 'ev_revenue' THEN median_multiple END) AS median_ev_revenue,
           CASE WHEN bool_or(metric_type = 'ev_ebitda')
                THEN max(CASE WHEN metric_type = 'ev_ebitda' THEN deal_count END)
                ELSE max(CASE WHEN metric_type = 'ev_revenue' THEN deal_count END) END AS deal_count
    FROM canonical WHERE source_year IS NOT NULL AND metric_type IN ('ev_ebitda', 'ev_revenue')
    GROUP BY source_year, sub_vertical
),
yearly_p AS (SELECT *, coalesce(median_ev_ebitda, median_ev_revenue) AS primary_multiple FROM yearly)"""


def _ranking(source: str) -> str:
    pct = _ROUND2.format(x="100 - 100.0 * (rnk - 1) / (n - 1)")
    return f"""
SELECT year, industry, median_ev_ebitda, CAST(rnk AS INTEGER) AS rank,
       CASE WHEN n = 1 THEN 100.0 ELSE {pct} END AS percentile, deal_count
FROM (
    SELECT source_year AS year, sub_vertical AS industry, median_multiple AS median_ev_ebitda, deal_count,
           rank() OVER (PARTITION BY source_year ORDER BY median_multiple DESC) AS rnk,
           count(*) OVER (PARTITION BY source_year) AS n
    FROM {source}
    WHERE source_year IS NOT NULL AND metric_type = 'ev_ebitda' AND median_multiple IS NOT NULL
) r"""


def _trend(same_metric: bool) -> str:
    extra = "AND (prev_e = (median_ev_ebitda IS NOT NULL))" if same_metric else ""
    change = _ROUND2.format(x="(primary_multiple - prev) / prev * 100")
    return f"""WITH {STAGED_CTE},{GOLD_CTE}
SELECT year, sub_vertical, median_ev_ebitda, median_ev_revenue, deal_count,
       CASE WHEN prev_year = year - 1 AND prev IS NOT NULL AND prev <> 0 {extra} THEN {change} END AS yoy_change
FROM (
    SELECT *, lag(primary_multiple) OVER w AS prev, lag(year) OVER w AS prev_year,
           lag(median_ev_ebitda IS NOT NULL) OVER w AS prev_e
    FROM yearly_p WINDOW w AS (PARTITION BY sub_vertical ORDER BY year)
) t"""


ACTIVE_SOURCES_SQL = """
SELECT metadata_id, source_name, source_url, target_path, file_type, coalesce(load_type, 'FULL') AS load_type
FROM source_registry WHERE coalesce(is_active, true)"""

INGEST_PLAN_SQL = f"""
WITH a AS ({ACTIVE_SOURCES_SQL}),
d AS (SELECT DISTINCT run_date FROM run_events WHERE run_date IS NOT NULL)
SELECT d.run_date, a.metadata_id, a.source_name, a.load_type,
       CASE WHEN a.load_type = 'FULL' THEN 'COPY'
            WHEN a.load_type = 'INCREMENTAL' THEN
                CASE WHEN EXISTS (SELECT 1 FROM landed_files l
                                  WHERE l.source_name = a.source_name AND l.ingestion_date = d.run_date)
                     THEN 'SKIP' ELSE 'COPY' END
            ELSE 'SKIP' END AS action
FROM d CROSS JOIN a"""

FILE_MANIFEST_SQL = f"""
WITH a AS ({ACTIVE_SOURCES_SQL}),
d AS (SELECT DISTINCT ingestion_date FROM landed_files)
SELECT d.ingestion_date, a.source_name,
       count(l.path) AS files, coalesce(sum(l.length), 0)::BIGINT AS size_bytes, count(l.path) > 0 AS file_exists
FROM d CROSS JOIN a
LEFT JOIN landed_files l ON l.source_name = a.source_name AND l.ingestion_date = d.ingestion_date AND l.length > 0
WHERE a.file_type = 'JSON'
GROUP BY d.ingestion_date, a.source_name"""

PARSE_PROFILE_SQL = f"""
WITH {DOCUMENTS_CTE}
SELECT l.path, l.source_name, l.ingestion_date, d.path IS NOT NULL AS parse_ok,
       CAST(CASE WHEN d.path IS NOT NULL THEN json_array_length(json_keys(d.j)) END AS INTEGER) AS top_level_fields,
       CAST(CASE WHEN json_type(d.j, '$.data') = 'OBJECT' THEN json_array_length(json_keys(d.j, '$.data')) END
            AS INTEGER) AS data_keys
FROM landed_files l LEFT JOIN docs d ON d.path = l.path"""

INGESTION_SUMMARY_SQL = f"""
WITH {DOCUMENTS_CTE},
dates AS (SELECT DISTINCT ingestion_date FROM landed_files),
two AS (SELECT * FROM landed_files WHERE source_name IN ('ma_multiples', 'ma_multiples_by_year')),
c AS (
    SELECT t.ingestion_date,
           count(*) FILTER (WHERE t.source_name = 'ma_multiples' AND t.length > 0) AS files_bracket,
           count(*) FILTER (WHERE t.source_name = 'ma_multiples_by_year' AND t.length > 0) AS files_year,
           count(*) FILTER (WHERE d.path IS NULL) AS parse_failures
    FROM two t LEFT JOIN docs d ON d.path = t.path GROUP BY t.ingestion_date
),
k AS (
    SELECT d.ingestion_date, count(DISTINCT i.key) AS industry_keys
    FROM docs d, json_each(d.j, '$.data') i
    WHERE d.source_name IN ('ma_multiples', 'ma_multiples_by_year') AND json_type(d.j, '$.data') = 'OBJECT'
    GROUP BY d.ingestion_date
)
SELECT dates.ingestion_date, coalesce(files_bracket, 0) AS files_bracket, coalesce(files_year, 0) AS files_year,
       coalesce(parse_failures, 0) AS parse_failures, coalesce(industry_keys, 0) AS industry_keys,
       coalesce(files_bracket, 0) > 0 AND coalesce(files_year, 0) > 0 AS all_files_present,
       CASE WHEN coalesce(files_bracket, 0) > 0 AND coalesce(files_year, 0) > 0 AND coalesce(parse_failures, 0) = 0
            THEN 'PASSED' ELSE 'FAILED' END AS status
FROM dates LEFT JOIN c USING (ingestion_date) LEFT JOIN k USING (ingestion_date)"""

FLATTEN_BRACKET_CELLS_SQL = f"WITH {DOCUMENTS_CTE},{BRACKET_CELLS_CTE}\nSELECT * FROM bracket_cells"

FLATTEN_YEAR_CELLS_SQL = f"""WITH {DOCUMENTS_CTE},{YEAR_CELLS_CTE}
SELECT path, ingestion_date, sub_vertical, ev_bracket, metric_type, p25, median_multiple, p75, deal_count,
       source_year FROM year_cells"""

RULE_VIOLATION_COUNTS_SQL = f"""WITH {STAGED_CTE},
rules AS (
    SELECT ingestion_date, r.rule, r.flag FROM flagged,
    LATERAL (VALUES ('is_null_valid', is_null_valid), ('is_positive_valid', is_positive_valid),
                    ('is_percentile_valid', is_percentile_valid), ('is_deal_count_valid', is_deal_count_valid),
                    ('is_unique_valid', is_unique_valid), ('is_range_valid', is_range_valid)) r(rule, flag)
)
SELECT ingestion_date, rule, count(*) FILTER (WHERE flag) AS passed, count(*) FILTER (WHERE NOT flag) AS failed,
       count(*) FILTER (WHERE flag IS NULL) AS unknown
FROM rules GROUP BY ingestion_date, rule"""

_RULE_NAMES = ("is_null_valid", "is_positive_valid", "is_percentile_valid", "is_deal_count_valid",
               "is_unique_valid", "is_range_valid")
_RATES = ",\n       ".join(
    f"(count(*) FILTER (WHERE NOT {r}))::DOUBLE / count(*) AS {r}_failure_rate" for r in _RULE_NAMES
)
QUALITY_TREND_SQL = f"""WITH {STAGED_CTE},
per_date AS (
    SELECT ingestion_date, count(*) AS total_records, count(*) FILTER (WHERE is_valid) AS valid_records,
       {_RATES}
    FROM flagged GROUP BY ingestion_date
),
scored AS (
    SELECT *, {_ROUND2.format(x="valid_records::DOUBLE / total_records * 100")} AS quality_score FROM per_date
)
SELECT a.ingestion_date, a.total_records, a.valid_records, a.quality_score,
       {", ".join(f"a.{r}_failure_rate" for r in _RULE_NAMES)},
       avg(b.quality_score) AS trailing_30d_score, count(*) AS dates_in_window
FROM scored a JOIN scored b
  ON b.ingestion_date BETWEEN a.ingestion_date - 29 AND a.ingestion_date
  OR (a.ingestion_date IS NULL AND b.ingestion_date IS NULL)
GROUP BY ALL"""

INDUSTRY_COVERAGE_SQL = f"""WITH {STAGED_CTE}
SELECT sub_vertical, min(ingestion_date) AS first_date, max(ingestion_date) AS last_date,
       count(DISTINCT ingestion_date) AS dates, list_sort(list(DISTINCT source_file)) AS source_files,
       count(*) AS total_cells, count(*) FILTER (WHERE is_valid) AS valid_cells,
       (count(*) FILTER (WHERE is_valid))::DOUBLE / count(*) AS valid_share
FROM flagged GROUP BY sub_vertical"""

RULE_VIOLATIONS_SQL = f"""WITH {STAGED_CTE}
SELECT 'is_null_valid' AS rule, sub_vertical, ev_bracket, metric_type, p25, median_multiple, p75, deal_count,
       source_year, source_file, ingestion_date, key_count
FROM flagged WHERE NOT is_null_valid"""

MERGE_METRICS_SQL = f"""WITH {STAGED_CTE},
dates AS (SELECT DISTINCT ingestion_date FROM staged),
src AS (SELECT ingestion_date, count(*) AS source_rows FROM valid GROUP BY ingestion_date),
firsts AS (
    SELECT d AS ingestion_date, count(*) AS inserted_rows FROM (
        SELECT min(ingestion_date) AS d FROM valid GROUP BY sub_vertical, ev_bracket, metric_type, source_year
    ) f GROUP BY d
),
m AS (
    SELECT dates.ingestion_date, coalesce(source_rows, 0) AS source_rows, coalesce(inserted_rows, 0) AS inserted_rows
    FROM dates LEFT JOIN src USING (ingestion_date) LEFT JOIN firsts USING (ingestion_date)
)
SELECT ingestion_date, source_rows, source_rows - inserted_rows AS updated_rows, inserted_rows,
       sum(inserted_rows) OVER w - inserted_rows - (source_rows - inserted_rows) AS copied_rows,
       sum(inserted_rows) OVER w AS output_rows
FROM m WINDOW w AS (ORDER BY ingestion_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

SNAPSHOT_DIFF_SQL = f"""WITH {STAGED_CTE},{_canonical_cte('2024-12-31', 'a')},{_canonical_cte('2025-06-30', 'b')}
SELECT b.sub_vertical, b.ev_bracket, b.metric_type, b.source_year,
       CASE WHEN a.metric_type IS NULL THEN 'added'
            WHEN a.p25 IS NOT DISTINCT FROM b.p25 AND a.median_multiple IS NOT DISTINCT FROM b.median_multiple
             AND a.p75 IS NOT DISTINCT FROM b.p75 AND a.deal_count IS NOT DISTINCT FROM b.deal_count
            THEN 'unchanged' ELSE 'changed' END AS change,
       a.median_multiple AS old_median, b.median_multiple AS new_median,
       a.ingestion_date AS old_date, b.ingestion_date AS new_date
FROM b LEFT JOIN a ON a.sub_vertical IS NOT DISTINCT FROM b.sub_vertical
  AND a.ev_bracket IS NOT DISTINCT FROM b.ev_bracket AND a.metric_type IS NOT DISTINCT FROM b.metric_type
  AND a.source_year IS NOT DISTINCT FROM b.source_year"""

INDUSTRY_VALUATION_SQL = f"WITH {STAGED_CTE},{GOLD_CTE}\nSELECT * FROM valuation"

YEARLY_MULTIPLES_SQL = f"WITH {STAGED_CTE},{GOLD_CTE}\nSELECT * FROM yearly_p"

VALUATION_TREND_SQL = _trend(same_metric=False)

VALUATION_TREND_SAME_METRIC_SQL = _trend(same_metric=True)

INDUSTRY_RANKING_SQL = f"WITH {STAGED_CTE},{GOLD_CTE}" + _ranking("canonical")

RANKING_AS_OF_SQL = f"WITH {STAGED_CTE},{_canonical_cte('2025-06-30', 'snap')}" + _ranking("snap")

_PREMIUM = _ROUND2.format(x="(median_ev_ebitda - a) / a * 100")
BRACKET_PREMIUM_SQL = f"""WITH {STAGED_CTE},{GOLD_CTE}
SELECT ev_bracket, sub_vertical, median_ev_ebitda, median_ev_revenue, deal_count,
       CASE WHEN median_ev_ebitda IS NOT NULL AND a <> 0 THEN {_PREMIUM} END AS valuation_premium
FROM (SELECT *, avg(median_ev_ebitda) OVER (PARTITION BY sub_vertical) AS a FROM valuation) v"""

BRACKET_DOMAIN_CHECK_SQL = f"""WITH {STAGED_CTE},
dates AS (SELECT DISTINCT ingestion_date FROM staged),
expected AS (SELECT DISTINCT d.ingestion_date, s.ev_bracket FROM dates d CROSS JOIN bracket_spec s),
found AS (SELECT DISTINCT ingestion_date, ev_bracket FROM staged WHERE ev_bracket IS NOT NULL)
SELECT coalesce(e.ingestion_date, f.ingestion_date) AS ingestion_date, coalesce(e.ev_bracket, f.ev_bracket) AS ev_bracket,
       CASE WHEN e.ev_bracket IS NOT NULL AND f.ev_bracket IS NOT NULL THEN 'ok'
            WHEN e.ev_bracket IS NOT NULL THEN 'missing' ELSE 'unexpected' END AS status
FROM expected e FULL OUTER JOIN found f ON e.ingestion_date = f.ingestion_date AND e.ev_bracket = f.ev_bracket"""

RUN_AUDIT_SQL = """
WITH ev AS (SELECT DISTINCT * FROM run_events),
firsts AS (
    SELECT run_id, arg_min(pipeline_name, (event_time, event_id)) AS pipeline_name,
           arg_min(run_date, (event_time, event_id)) AS run_date, min(event_time) AS start_time
    FROM ev GROUP BY run_id
),
final AS (
    SELECT run_id, arg_max(event_time, (event_time, event_id)) AS end_time,
           arg_max(records_read, (event_time, event_id)) AS records_read,
           arg_max(records_written, (event_time, event_id)) AS records_written,
           arg_max(records_rejected, (event_time, event_id)) AS records_rejected,
           arg_max(status, (event_time, event_id)) AS status,
           arg_max(error_message, (event_time, event_id)) AS error_message
    FROM ev WHERE activity = 'pipeline' AND event_type = 'END' GROUP BY run_id
)
SELECT f.run_id, f.pipeline_name, f.run_date, f.start_time, e.end_time, e.records_read, e.records_written,
       e.records_rejected, coalesce(e.status, 'RUNNING') AS status, e.error_message
FROM firsts f LEFT JOIN final e USING (run_id)"""

RUN_HEALTH_SQL = f"""
WITH audit AS ({RUN_AUDIT_SQL})
SELECT pipeline_name, count(*) AS runs, count(*) FILTER (WHERE status = 'SUCCEEDED') AS succeeded,
       count(*) FILTER (WHERE status = 'FAILED') AS failed, count(*) FILTER (WHERE status = 'RUNNING') AS running,
       CASE WHEN count(*) FILTER (WHERE status IN ('SUCCEEDED', 'FAILED')) > 0 THEN
            {_ROUND2.format(x="100.0 * count(*) FILTER (WHERE status = 'SUCCEEDED') / count(*) FILTER (WHERE status IN ('SUCCEEDED', 'FAILED'))")}
       END AS success_rate,
       sum(records_read) AS records_read, sum(records_rejected) AS records_rejected,
       avg(CASE WHEN end_time IS NOT NULL THEN (epoch_us(end_time) - epoch_us(start_time)) / 1e6 END)
           AS avg_duration_seconds,
       max(CASE WHEN status = 'SUCCEEDED' THEN end_time END) AS last_success_end
FROM audit GROUP BY pipeline_name"""


LANDING_DELAYS_SQL = """
SELECT ingestion_date, source_name, count(*) AS files,
       count(*) FILTER (WHERE CAST(timezone('UTC', modification_time) AS DATE) > ingestion_date) AS late_files,
       greatest(max(date_diff('day', ingestion_date, CAST(timezone('UTC', modification_time) AS DATE))), 0)
           AS max_delay_days
FROM landed_files GROUP BY ingestion_date, source_name"""

REPEATED_LANDINGS_SQL = """
WITH f AS (SELECT *, sha256(content) AS digest FROM landed_files),
g AS (
    SELECT source_name, ingestion_date, digest, length, count(*) AS copies,
           arg_min(path, (modification_time, path)) AS original_path
    FROM f GROUP BY source_name, ingestion_date, digest, length HAVING count(*) > 1
)
SELECT f.ingestion_date, f.source_name, f.path, g.copies, g.original_path
FROM f JOIN g USING (source_name, ingestion_date, digest, length)"""


def oracle_queries() -> dict[str, str]:
    """Expected-result SQL per query name."""
    return {
        "active_sources": ACTIVE_SOURCES_SQL,
        "landing_delays": LANDING_DELAYS_SQL,
        "repeated_landings": REPEATED_LANDINGS_SQL,
        "ingest_plan": INGEST_PLAN_SQL,
        "file_manifest": FILE_MANIFEST_SQL,
        "parse_profile": PARSE_PROFILE_SQL,
        "ingestion_summary": INGESTION_SUMMARY_SQL,
        "flatten_bracket_cells": FLATTEN_BRACKET_CELLS_SQL,
        "flatten_year_cells": FLATTEN_YEAR_CELLS_SQL,
        "rule_violation_counts": RULE_VIOLATION_COUNTS_SQL,
        "quality_trend": QUALITY_TREND_SQL,
        "industry_coverage": INDUSTRY_COVERAGE_SQL,
        "rule_violations": RULE_VIOLATIONS_SQL,
        "merge_metrics": MERGE_METRICS_SQL,
        "snapshot_diff": SNAPSHOT_DIFF_SQL,
        "industry_valuation": INDUSTRY_VALUATION_SQL,
        "yearly_multiples": YEARLY_MULTIPLES_SQL,
        "valuation_trend": VALUATION_TREND_SQL,
        "valuation_trend_same_metric": VALUATION_TREND_SAME_METRIC_SQL,
        "industry_ranking": INDUSTRY_RANKING_SQL,
        "ranking_as_of": RANKING_AS_OF_SQL,
        "bracket_premium": BRACKET_PREMIUM_SQL,
        "bracket_domain_check": BRACKET_DOMAIN_CHECK_SQL,
    }
