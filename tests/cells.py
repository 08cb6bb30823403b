"""Building small cell tables for tests."""

import datetime as dt

STAGED_SCHEMA = (
    "valuation_id bigint, sub_vertical string, ev_bracket string, metric_type string, p25 double, "
    "median_multiple double, p75 double, deal_count int, source_year int, source_file string, ingestion_date date"
)

D1 = dt.date(2024, 1, 1)
D2 = dt.date(2024, 2, 1)


def cell(sv="saas", bracket=None, metric="ev_ebitda", p25=1.0, med=2.0, p75=3.0, n=20, year=2020,
         source=None, date=D1, vid=0):
    source = source or ("ma_multiples" if bracket is not None else "ma_multiples_by_year")
    return (vid, sv, bracket, metric, p25, med, p75, n, year, source, date)


def frame(spark, rows):
    return spark.createDataFrame(rows, STAGED_SCHEMA)
