"""Spreadsheet pulls: one row per worksheet response with a ragged ``array<array<string>>`` grid.

Row 0 of a grid is the header.  ``grid_rows`` explodes data rows (with their
1-based index) so that later stages spread over many tasks; the record and
payload forms are built with array and map expressions, all JVM-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarn.operators.common import spread

LINEAGE = ["worksheet", "range", "file_name", "date_of_file_transfer"]
SEPARATOR = "|"


def normalize_header(h: Column) -> Column:
    """Strip outer white space (tabs and Unicode spaces), turn each remaining space into '_', lower-case."""
    stripped = F.regexp_replace(h, r"(?U)^\s+|\s+$", "")
    return F.lower(F.replace(stripped, F.lit(" "), F.lit("_")))


def grid_rows(grids: DataFrame, cells: str = "cell_values") -> DataFrame:
    """One row per data row of every grid with at least two rows.

    Columns: the grid's columns (without the grid itself), ``row_number``
    (1-based), ``header`` (raw), ``keys`` (normalized header) and
    ``key_positions`` (header positions kept after de-duplication: the last
    of equal names wins).  Header work is done once per grid, before the rows
    are exploded.  Grids that are NULL or have fewer than two rows yield
    nothing.
    """
    usable = grids.where(F.col(cells).isNotNull() & (F.size(cells) >= 2))
    with_keys = usable.withColumn("header", F.col(cells).getItem(0)).withColumn(
        "keys", F.transform("header", normalize_header))
    with_keys = with_keys.withColumn("key_positions", _last_positions(F.col("keys")))
    exploded = with_keys.select(*[c for c in with_keys.columns if c != cells],
                                F.posexplode(cells).alias("__pos", "row"))
    rows = exploded.where(F.col("__pos") >= 1).withColumn("row_number", F.col("__pos").cast("int")).drop("__pos")
    return spread(rows)


def _last_positions(keys: Column) -> Column:
    """Positions of non-NULL keys that do not occur again later (the later duplicate wins)."""
    n = F.size(keys)

    def last_of_its_name(i):
        later = F.slice(keys, i + 2, n - i - 1)
        return F.get(keys, i).isNotNull() & ~F.coalesce(F.array_contains(later, F.get(keys, i)), F.lit(False))

    return F.when(n > 0, F.filter(F.sequence(F.lit(0), n - 1), last_of_its_name)).otherwise(
        F.array().cast("array<int>"))


def skipped_grids(grids: DataFrame, cells: str = "cell_values") -> DataFrame:
    """Grids without data rows (NULL, header-only or empty): they are logged, not landed."""
    return grids.where(F.col(cells).isNull() | (F.size(cells) < 2)).select("grid_id", "worksheet")


def lineage_map(worksheet: Column, cell_range: Column, run_date: Column) -> Column:
    """The four lineage fields as a map (they overwrite data keys of the same name)."""
    return F.create_map(
        F.lit("worksheet"), worksheet, F.lit("range"), cell_range,
        F.lit("file_name"), F.concat(worksheet, F.lit(".jsonl")),
        F.lit("date_of_file_transfer"), F.date_format(run_date, "yyyy-MM-dd"))


def record(keys: Column, key_positions: Column, row: Column, lineage: Column) -> Column:
    """Map of normalized header -> cell (missing cells NULL, extra cells dropped), then lineage.

    ``keys`` and ``key_positions`` come from ``grid_rows`` (computed once per
    grid); lineage fields overwrite data keys of the same name.
    """
    data = F.map_from_arrays(F.transform(key_positions, lambda i: F.get(keys, i)),
                             F.transform(key_positions, lambda i: F.get(row, i)))
    lineage_keys = F.map_keys(lineage)
    kept = F.map_filter(data, lambda k, v: ~F.array_contains(lineage_keys, k))
    return F.map_concat(kept, lineage)


def payload(header: Column, row: Column, separator: str = SEPARATOR, escape_backslash: bool = False) -> Column:
    """Cells joined by ``separator``: padded to the header with NULLs, extra cells kept, NULL -> ''.

    A separator inside a cell gets a backslash before it.  Backslashes already
    present are left alone (so a cell ending in a backslash cannot be told
    apart on parsing) unless ``escape_backslash``.
    """
    n = F.greatest(F.size(header), F.size(row))

    def cell(i):
        text = F.coalesce(F.get(row, i), F.lit(""))
        if escape_backslash:
            text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
        return F.replace(text, F.lit(separator), F.lit("\\" + separator))

    cells = F.when(n > 0, F.transform(F.sequence(F.lit(0), n - 1), cell)).otherwise(F.array())
    return F.array_join(cells, separator)


def parse_payload(text: Column, separator: str = SEPARATOR) -> Column:
    """Split at every separator not preceded by a backslash, then unescape ``\\<sep>`` in each piece."""
    sep = "\\" + separator if separator in r"\^$.|?*+()[]{}" else separator
    pieces = F.split(text, r"(?<!\\)" + sep, -1)
    return F.transform(pieces, lambda p: F.replace(p, F.lit("\\" + separator), F.lit(separator)))


def conform(records: DataFrame, types: dict[str, str], keep: Sequence[str] = ()) -> DataFrame:
    """Cast landed text fields to declared types; unreadable cells become NULL and never fail the job."""
    return records.select(*[F.col(k) for k in keep], *conform_columns(types))


def conform_columns(types: dict[str, str]) -> list[Column]:
    """Typed columns for landed text fields.

    Supported types: ``string`` (unchanged), ``decimal(p,s)`` for plain
    decimals with '.' as the point, ``date`` for ``yyyy-MM-dd`` text; any
    other type is a ``try_cast``.
    """
    cols = []
    for name, t in types.items():
        c = F.col(name)
        if t == "string":
            v = c
        elif t.startswith("decimal"):
            v = F.when(c.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"), c.try_cast(t))
        elif t == "date":
            v = F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(c, "yyyy-MM-dd"))
        else:
            v = c.try_cast(t)
        cols.append(v.alias(name))
    return cols
