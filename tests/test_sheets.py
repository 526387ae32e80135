"""Sheet landing against a plain-Python reading of the landing rules."""
import datetime as dt
import decimal
import re

import pyarrow.parquet as pq
import pytest
from conftest import data_root, norm

from tarn.plans import sheets

SCALES = ["sf0.001", "odd"]


def _grids(root):
    return pq.read_table(f"{root}/sheet_grids.parquet").to_pylist()


def _header(h):
    return None if h is None else h.strip().replace(" ", "_").lower()


def _rows(root):
    for g in _grids(root):
        cells = g["cell_values"]
        if cells is None or len(cells) < 2:
            continue
        for i, row in enumerate(cells[1:], 1):
            yield g, cells[0], row or [], i


@pytest.mark.parametrize("scale", SCALES)
def test_records(spark, scale):
    root = data_root(scale)
    want = {}
    for g, header, row, i in _rows(root):
        rec = {}
        for j, h in enumerate(header):
            k = _header(h)
            if k is not None:
                rec.pop(k, None)
                rec[k] = row[j] if j < len(row) else None
        rec.update(worksheet=g["worksheet"], range=g["cell_range"], file_name=g["worksheet"] + ".jsonl",
                   date_of_file_transfer=g["run_date"].isoformat())
        want[(g["grid_id"], i)] = norm(rec)
    got = {(r["grid_id"], r["row_number"]): norm(r["record"]) for r in sheets.sheet_grids_to_jsonl(spark, root).collect()}
    assert got == want


def _payload(header, row):
    n = max(len(header), len(row))
    cells = [(row[i] if i < len(row) else None) for i in range(n)]
    return "|".join(("" if c is None else c).replace("|", "\\|") for c in cells)


@pytest.mark.parametrize("scale", SCALES)
def test_payload_and_parse(spark, scale):
    root = data_root(scale)
    want = {(g["grid_id"], i): _payload(header, row) for g, header, row, i in _rows(root)}
    got = {(r["grid_id"], r["row_number"]): r["payload"] for r in sheets.sheet_grids_to_payload_jsonl(spark, root).collect()}
    assert got == want
    parsed = {(r["grid_id"], r["row_number"]): list(r["cells"]) for r in sheets.parse_sheet_payload(spark, root).collect()}
    for k, p in want.items():
        assert parsed[k] == [c.replace("\\|", "|") for c in re.split(r"(?<!\\)\|", p)]
    for g, header, row, i in _rows(root):
        padded = [(row[j] if j < len(row) else None) for j in range(max(len(header), len(row)))]
        if not any(c is not None and c.endswith("\\") for c in padded):
            assert parsed[(g["grid_id"], i)] == [("" if c is None else c) for c in padded]


def _dec(s):
    if s is None or not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", s):
        return None
    return float(decimal.Decimal(s).quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP))


def _date(s):
    if s is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", s):
        return None
    try:
        return dt.date.fromisoformat(s)
    except ValueError:
        return None


@pytest.mark.parametrize("scale", SCALES)
def test_conform(spark, scale):
    root = data_root(scale)
    want = {}
    for g, header, row, i in _rows(root):
        if g["worksheet"] != "Stock levels":
            continue
        rec = {}
        for j, h in enumerate(header):
            k = _header(h)
            if k is not None:
                rec[k] = row[j] if j < len(row) else None
        want[(g["grid_id"], i)] = (rec.get("sku"), rec.get("warehouse"), _dec(rec.get("qty_on_hand")),
                                   _dec(rec.get("reorder_point")), _date(rec.get("last_count_date")), g["run_date"])
    out = sheets.landed_sheet_rows_conform(spark, root)
    assert out.columns == ["grid_id", "row_number", "sku", "warehouse", "qty_on_hand", "reorder_point",
                           "last_count_date", "date_of_file_transfer"]
    got = {(r[0], r[1]): tuple(norm(x) for x in r[2:]) for r in out.collect()}
    assert got == want
