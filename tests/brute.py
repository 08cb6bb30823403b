"""Plain-Python restatements of what some queries return, for checking the Spark plans."""

from __future__ import annotations

import json
import math
import re


class _Invalid(ValueError):
    pass


def _reject(token):
    raise _Invalid(token)


def load_object(text: str):
    """The document as a dict when it is exactly one JSON object, else None."""
    try:
        value = json.loads(text, parse_constant=_reject)
    except (ValueError, RecursionError):
        return None
    return value if isinstance(value, dict) else None


def _number(v):
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        return None
    f = float(v)
    return None if math.isinf(f) else f


def _integer(v):
    if isinstance(v, bool) or not isinstance(v, int):
        return None
    return v if -(2**31) <= v < 2**31 else None


def _stats(m):
    return (_number(m.get("p25")), _number(m.get("p50")), _number(m.get("p75")), _integer(m.get("n")))


def bracket_cells(rows):
    """rows: (path, source_name, ingestion_date, content)."""
    out = []
    for path, source, date, content in rows:
        if source != "ma_multiples":
            continue
        doc = load_object(content)
        if doc is None or not isinstance(doc.get("data"), dict):
            continue
        for i, iv in doc["data"].items():
            if not isinstance(iv, dict):
                continue
            for b, bv in iv.items():
                if not isinstance(bv, dict):
                    continue
                for m, mv in bv.items():
                    if isinstance(mv, dict):
                        out.append((path, date, i, b, m, *_stats(mv), None))
    return out


def year_cells(rows):
    out = []
    for path, source, date, content in rows:
        if source != "ma_multiples_by_year":
            continue
        doc = load_object(content)
        if doc is None or not isinstance(doc.get("data"), dict):
            continue
        for i, iv in doc["data"].items():
            if not isinstance(iv, dict):
                continue
            for y, yv in iv.items():
                if not isinstance(yv, dict):
                    continue
                year = int(y) if re.fullmatch(r"[0-9]{1,4}", y, flags=re.ASCII) else None
                for m in ("ev_ebitda", "ev_revenue"):
                    mv = yv.get(m)
                    if isinstance(mv, dict):
                        out.append((path, date, i, None, m, *_stats(mv), year))
    return out
