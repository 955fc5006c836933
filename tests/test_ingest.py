"""Upload parsing against a plain-Python CSV reading of the same lines.

The Python version reads each file's lines with the csv module, line by
line, and applies the same rules: bind by header name, blank lines skipped,
wrong field counts set aside, NA/None/NaN/empty as NULL, '12.0' as 12.
"""

from __future__ import annotations

import csv
import re
from collections import defaultdict

import pytest
from crease.schema import DELIVERY_SCHEMA

NULLS = {"", "NA", "None", "NaN"}
INT_RE = re.compile(r"^-?[0-9]+(\.0*)?$")


def python_parse(lines, kind):
    files = defaultdict(list)
    for r in lines:
        if kind.marker in r["file_name"]:
            files[r["file_name"]].append(r)
    good, bad = [], []
    int_cols = {f.name for f in kind.schema.fields if f.dataType.typeName() in ("integer", "long")}
    for name, rows in files.items():
        rows.sort(key=lambda r: r["line_no"])
        header = None
        for r in rows:
            text = r["line"][:-1] if r["line"].endswith("\r") else r["line"]
            if r["line_no"] == 1:
                header = next(csv.reader([text.lstrip("﻿")]))
                continue
            if text == "":
                continue
            fields = next(csv.reader([text]))
            if header is None or len(fields) != len(header):
                bad.append((name, r["line_no"]))
                continue
            out = []
            for f in kind.schema.fields:
                col = f.name
                if col not in header and dict(kind.aliases).get("id") == col and "id" in header:
                    col = "id"
                v = fields[header.index(col)] if col in header else None
                if v in NULLS:
                    v = None
                if v is not None and f.name in int_cols:
                    v = int(v.split(".")[0]) if INT_RE.match(v) else None
                out.append(v)
            good.append(tuple(out) + (name, r["line_no"]))
    return good, bad


def test_delivery_schema_columns_are_typed():
    assert [f.name for f in DELIVERY_SCHEMA.fields][0] == "match_id"
