"""Spreadsheet workbooks (.xlsx, Office Open XML) decoded on the executors.

Input is a binary-file listing: one row per workbook with ``path`` and
``content`` (what ``spark.read.format('binaryFile')`` returns). Each task
decodes its workbooks with the standard ``zipfile`` and XML modules inside
``mapInArrow``; workbooks are independent, so decoding spreads over as
many tasks as there are input partitions. A workbook without the wanted
sheet, or one that cannot be read, yields a single row with ``problem`` set
instead of disappearing.
"""

from __future__ import annotations

import datetime as dt
import io
import math
import re
import sys
import zipfile
from collections.abc import Iterator
from functools import cached_property
from itertools import islice
from typing import IO
from xml.etree import ElementTree as ET

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Sheet column titles and the snake_case output columns they map to.
TITLE_TO_COLUMN = {
    "Row ID": "row_id",
    "Order ID": "order_id",
    "Order Date": "order_date",
    "Ship Date": "ship_date",
    "Ship Mode": "ship_mode",
    "Customer ID": "customer_id",
    "Customer Name": "customer_name",
    "Segment": "segment",
    "Country": "country",
    "City": "city",
    "State": "state",
    "Postal Code": "postal_code",
    "Region": "region",
    "Product ID": "product_id",
    "Category": "category",
    "Sub-Category": "sub_category",
    "Product Name": "product_name",
    "Sales": "sales",
    "Quantity": "quantity",
    "Discount": "discount",
    "Profit": "profit",
}
INDEX_COLUMN = "unnamed_0"
DATE_COLUMNS = ("order_date", "ship_date")
INT_COLUMNS = ("row_id", "quantity", INDEX_COLUMN)
FLOAT_COLUMNS = ("sales", "discount", "profit")
UNIX_EPOCH_SERIAL = 25569  # spreadsheet day serial of 1970-01-01
MOST_ROWS = 1_048_576  # of a sheet, by its format
BATCH_ROWS = 10_000

WORKBOOK_ROW_SCHEMA = (
    "path string, unnamed_0 bigint, row_id bigint, order_id string, order_date date, ship_date date, "
    "ship_mode string, customer_id string, customer_name string, segment string, country string, "
    "city string, state string, postal_code string, region string, product_id string, category string, "
    "sub_category string, product_name string, sales double, quantity bigint, discount double, "
    "profit double, problem string"
)
OUTPUT_COLUMNS = [c.split()[0] for c in WORKBOOK_ROW_SCHEMA.split(", ")]


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    index = 0
    for ch in letters:
        index = index * 26 + (ord(ch) - 64)
    return index - 1


def _name(node: ET.Element) -> str:
    return node.tag.rsplit("}", 1)[-1]


def _child(node: ET.Element, name: str) -> ET.Element | None:
    return next((c for c in node if _name(c) == name), None)


def _text_of(node: ET.Element) -> str:
    return "".join(t.text or "" for t in node.iter() if _name(t) == "t")


def _children(part: IO[bytes], parent: str, name: str) -> Iterator[ET.Element]:
    """The elements ``name`` inside ``parent``, one at a time; each is forgotten before the next is read."""
    around = None
    for event, node in ET.iterparse(part, ("start", "end")):
        if event == "start" and around is None and _name(node) == parent:
            around = node
        elif event == "end" and around is not None and _name(node) == name:
            yield node
            around.clear()


class _Workbook:
    """An open workbook: where its sheets are, and its shared strings once a cell needs them."""

    def __init__(self, archive: zipfile.ZipFile) -> None:
        self.archive = archive
        with archive.open("xl/_rels/workbook.xml.rels") as part:
            rels = list(ET.parse(part).getroot())
        inside = lambda target: target.lstrip("/") if target.lstrip("/").startswith("xl/") else f"xl/{target}"
        targets = {r.get("Id"): inside(r.get("Target")) for r in rels}
        strings = [inside(r.get("Target")) for r in rels if (r.get("Type") or "").endswith("/sharedStrings")]
        self.strings_part = strings[0] if strings else "xl/sharedStrings.xml"
        with archive.open("xl/workbook.xml") as part:
            sheets = [s for s in ET.parse(part).getroot().iter() if _name(s) == "sheet"]
        link = lambda sheet: next(v for k, v in sheet.attrib.items() if k.rsplit("}", 1)[-1] == "id")
        self.sheets = [(s.get("name"), targets.get(link(s))) for s in sheets]

    @cached_property
    def strings(self) -> list[str]:
        with self.archive.open(self.strings_part) as part:
            return [_text_of(si) for si in _children(part, "sst", "si")]

    def part_of(self, sheet: str | int) -> str | None:
        """The part of a sheet, by name or by position from 0; None if there is no such sheet."""
        if isinstance(sheet, int):
            found = self.sheets[sheet : sheet + 1] if sheet >= 0 else []
        else:
            found = [s for s in self.sheets if s[0] == sheet]
        if not found:
            return None
        if found[0][1] is None:
            raise KeyError("the sheet's part is not listed")
        return found[0][1]

    def value(self, cell: ET.Element) -> object:
        """A cell's text or number; None if it is empty or makes no sense."""
        kind = cell.get("t", "n")
        if kind == "inlineStr":
            node = _child(cell, "is")
            return (_text_of(node) or None) if node is not None else None
        node = _child(cell, "v")
        if node is None or not node.text:
            return None
        if kind in ("str", "e", "d"):
            return node.text
        if kind == "s":
            strings = self.strings
            place = int(node.text) if node.text.strip().isdecimal() else len(strings)
            return (strings[place] or None) if place < len(strings) else None
        return _to_float(node.text)

    def rows(self, part: str) -> Iterator[dict[int, object]]:
        """The values of each row by column number. Rows that the sheet leaves out between others are empty."""
        last = None
        with self.archive.open(part) as sheet:
            for row in _children(sheet, "sheetData", "row"):
                number = row.get("r", "")
                number = int(number) if number.isdecimal() else 0
                if last is not None:
                    number = number if last < number <= MOST_ROWS else last + 1
                    for _ in range(last + 1, number):
                        yield {}
                last = number
                values, at = {}, -1
                for cell in row:
                    if _name(cell) == "c":
                        ref = cell.get("r")
                        at = _column_index(ref) if ref else at + 1  # cells may leave out their reference
                        values[at] = self.value(cell)
                yield values


def read_sheet(content: bytes, sheet_name: str | int) -> list[list[object]] | None:
    """Rows of one sheet (by name, or by position from 0) as lists of cell values (str, float or None); None if absent."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        book = _Workbook(archive)
        part = book.part_of(sheet_name)
        return None if part is None else [[row.get(i) for i in range(max(row, default=-1) + 1)] for row in book.rows(part)]


def _to_float(value: object) -> float | None:
    """A finite number, or None."""
    try:
        number = float(value) if isinstance(value, float) or str(value).isascii() and "_" not in str(value) else None
    except ValueError:
        return None
    return number if number is not None and math.isfinite(number) else None


def _to_date(value: object) -> dt.date | None:
    try:
        if isinstance(value, float):
            return dt.date(1970, 1, 1) + dt.timedelta(days=int(value) - UNIX_EPOCH_SERIAL)
        return None if value is None else dt.date.fromisoformat(str(value).strip()[:10])
    except (ValueError, OverflowError):
        return None


def _to_int(value: object) -> int | None:
    number = None if value is None else _to_float(value)
    return int(number) if number is not None and -(2.0**63) <= number < 2.0**63 else None


def _to_text(value: object, column: str) -> str | None:
    if isinstance(value, float):
        return str(int(value)) if column == "postal_code" or value.is_integer() else repr(value)
    return value


def _convert(value: object, column: str) -> object:
    if value is None:
        return None
    if column in DATE_COLUMNS:
        return _to_date(value)
    if column in INT_COLUMNS:
        return _to_int(value)
    return _to_float(value) if column in FLOAT_COLUMNS else _to_text(value, column)


def _arrow_schema() -> pa.Schema:
    types = {"string": pa.string(), "bigint": pa.int64(), "date": pa.date32(), "double": pa.float64()}
    fields = [c.split() for c in WORKBOOK_ROW_SCHEMA.split(", ")]
    return pa.schema([pa.field(name, types[kind]) for name, kind in fields])


def _batch(path: str, columns: dict[str, list], rows: int) -> pa.RecordBatch:
    schema = _arrow_schema()
    values = {"path": [path] * rows, **columns}
    return pa.RecordBatch.from_arrays([pa.array(values.get(f.name) or [None] * rows, f.type) for f in schema], schema=schema)


def decode_workbook(path: str, content: bytes, sheet_name: str | int = "Orders") -> list[pa.RecordBatch]:
    """The sheet's data rows, mapped by column title, or one row that names the problem.

    The sheet is read row by row. Rows wait in compact batches until its end,
    since a damaged one must not give any.
    """
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            book = _Workbook(archive)
            part = book.part_of(sheet_name)
            if part is None:
                return [_batch(path, {"problem": [f"no sheet named {sheet_name}"]}, 1)]
            rows = book.rows(part)
            titles = next(rows, {})
            mapping: dict[str, int] = {}
            for i in range(max(titles, default=-1) + 1):
                title = titles.get(i)
                column = INDEX_COLUMN if title is None or not str(title).strip() else TITLE_TO_COLUMN.get(str(title))
                if column:
                    mapping.setdefault(column, i)
            batches = []
            while chunk := list(islice(rows, BATCH_ROWS)):
                columns = {column: [_convert(row.get(i), column) for row in chunk] for column, i in mapping.items()}
                batches.append(_batch(path, columns, len(chunk)))
            return batches
    except Exception as exc:  # whatever is wrong with one file, the others must load
        return [_batch(path, {"problem": [f"unreadable workbook: {type(exc).__name__}"]}, 1)]


def _decode_batches(batches: Iterator[pa.RecordBatch], sheet_name: str | int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch.column("path"), batch.column("content"), strict=True):
            yield from decode_workbook(path.as_py(), content.as_py() or b"", sheet_name)


def decode_workbooks(files: DataFrame, sheet_name: str | int = "Orders") -> DataFrame:
    """Decode the named sheet of every workbook in a binary-file listing.

    Rows carry ``problem`` = null; a workbook that lacks the sheet or cannot
    be opened gives one row with ``problem`` set and null values.
    Workbooks are spread over tasks by the listing's partitions and decoded
    one at a time, so a task holds the rows of a single workbook.
    """
    # Ship this module's decoding functions with the task, so executors need
    # only the standard library and pyarrow, not an installed copy of ledgerline.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    listing = spread_listing(files.select("path", "content"))
    return listing.mapInArrow(lambda it: _decode_batches(it, sheet_name), WORKBOOK_ROW_SCHEMA)


def spread_listing(listing: DataFrame) -> DataFrame:
    """Give each task a share of the workbooks when the listing has fewer splits than files.

    A listing stored as one file arrives as one split, which would decode
    every workbook in a single task; it is spread by path over up to four
    tasks per core. A listing that already has enough splits is left as is,
    so file contents are shuffled only when that buys parallelism.
    """
    spark = listing.sparkSession
    splits = listing.rdd.getNumPartitions()
    target = spark.sparkContext.defaultParallelism * 4
    if splits >= target:
        return listing
    files = listing.limit(target + 1).count()
    wanted = min(files, target)
    if wanted <= splits:
        return listing
    return listing.repartition(wanted, "path")


def workbook_rows(decoded: DataFrame) -> DataFrame:
    """The decoded sheet rows, without the problem column."""
    return decoded.where(F.col("problem").isNull()).drop("problem")


def workbook_problems(decoded: DataFrame) -> DataFrame:
    """Workbooks that could not be read or lack the sheet."""
    return decoded.where(F.col("problem").isNotNull()).select("path", "problem")


def read_workbook_files(spark: SparkSession, path: str, glob: str = "*.xlsx") -> DataFrame:
    """A binary-file listing of the workbooks under ``path``."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", True)
        .load(path)
        .withColumnRenamed("modificationTime", "modified_at")
    )
