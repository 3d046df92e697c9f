"""CSV extracts: every value survives the way through a file, and columns are found by name."""

import csv
import datetime as dt
from decimal import Decimal

import pytest

from shelfwise.sources.tables import SALES_HEADER_MAP, SALES_RAW_SCHEMA, read_sales_csv, stage_csv

# Made-up rows; texts have all that could be lost or changed on the way.
TEXTS = [' padded\t', 'a "quoted", text', 'back\\slash \\" \\', 'line\nbreak', 'windows\r\nbreak', 'é漢😀', 'N/A', '"', ' ', 'null', ',,', '#', "'"]
ROWS = [(dt.date(2026, 1, 1 + k), "REGULAR", k % 2 == 0, text, text, f"P{k}", text, None, text, "x", None, "S1", "ONLINE",
         Decimal("1.2345"), Decimal("-3.10"), None, k) for k, text in enumerate(TEXTS)] + [(None,) * 17]


def write(path, names, rows, line_end="\n"):
    columns = [SALES_HEADER_MAP[" ".join(n.lower().split())] for n in names]
    places = [SALES_RAW_SCHEMA.fieldNames().index(c) for c in columns]
    with open(path, "w", newline="", encoding="utf-8") as out:
        writer = csv.writer(out, lineterminator=line_end, quoting=csv.QUOTE_MINIMAL)
        writer.writerow(names)
        writer.writerows(["" if row[k] is None else row[k] for k in places] for row in rows)


LONG = [n.title() for n in SALES_HEADER_MAP if n not in ("date", "product", "category")]
SHORT = [n.upper() for n in SALES_HEADER_MAP if n not in ("transaction date", "product no", "product category")]


def test_values_survive_in_any_layout(spark, tmp_path):
    write(tmp_path / "a.csv", LONG, ROWS[:6])
    write(tmp_path / "b.csv", [f" {n} " for n in reversed(SHORT)], ROWS[6:])
    write(tmp_path / "c.csv", LONG, [])
    found = stage_csv(read_sales_csv(spark, str(tmp_path)), str(tmp_path / "staged"))
    assert found.schema == SALES_RAW_SCHEMA
    assert sorted(map(tuple, found.collect()), key=str) == sorted(ROWS, key=str)


def test_missing_columns_are_named(spark, tmp_path):
    write(tmp_path / "a.csv", [n for n in LONG if n not in ("Store", "Cogs")], ROWS)
    with pytest.raises(ValueError, match="store, cogs"):
        read_sales_csv(spark, str(tmp_path))
