"""A mixed folder of order files: CSV records against Python's csv module, and damaged or odd workbooks."""

from __future__ import annotations

import csv
import datetime as dt
import io
import random

import pytest

from ledgerline.sources.order_files import csv_records, read_order_files
from ledgerline.sources.workbook import decode_workbooks, workbook_rows
from tests.test_sources_quality import _xlsx


def _listing(spark, files: dict[str, bytes]):
    return spark.createDataFrame([(p, bytearray(c)) for p, c in files.items()], "path string, content binary")


@pytest.mark.parametrize("block_lines", [1, 3, 65_536])
def test_records_end_where_quotes_are_closed(spark, block_lines):
    draw = random.Random(3)
    texts = {}
    for i in range(60):
        fields = lambda: [draw.choice(["", "a", 'say "x"', "two\nlines", "a\r\nb", "c, d", "\n\n\n", '"'])for _ in range(draw.randint(1, 4))]
        out = io.StringIO()
        writer = csv.writer(out, lineterminator=draw.choice(["\n", "\r\n"]))
        writer.writerows(fields() for _ in range(draw.randint(1, 12)))
        texts[f"{i}"] = out.getvalue()
    found = csv_records(spark.createDataFrame(list(texts.items()), "path string, text string"), block_lines).collect()
    for path, text in texts.items():
        own = [r.record for r in sorted((r for r in found if r.path == path), key=lambda r: r.line_no)]
        expected = [row for row in csv.reader(io.StringIO(text, newline="")) if row]
        assert [next(csv.reader(io.StringIO(record, newline=""))) for record in own] == expected


def test_files_of_every_shape_load_side_by_side(spark):
    # Made-up files, some of them damaged on purpose.
    files = {
        "a.csv": '\ufeff,Sales,Product Name,Postal Code,Order Date,Quantity,Row ID\r\n0,1.5,"x, ""y""\r\nz",00123,2017-02-03,2,7\r\n\r\n1,N/A, w ,,2017-02-30,2.5,8\r\n2,3\r\n3,1,a,b,c,d,e,f\r\n'.encode(),
        "b.csv": b"",
        "c.csv": "Row ID\n\xe9".encode("latin-1"),
        "d.CSV": b"Row ID\n1\n",
        "e.xlsx": _xlsx({"Orders": [["Row ID", "Sales"], [5, 2.5]]}),
        "f.xlsx": _xlsx({"orders": [["Row ID"], [6]]}),
        "g.xlsx": _xlsx({"Orders": [["Row ID"], [6]]})[:-30],
    }
    found = read_order_files(_listing(spark, files))
    rows = {(r.path, r.row_id): r for r in found.rows.collect()}
    assert set(rows) == {("a.csv", 7), ("a.csv", 8), ("a.csv", None), ("e.xlsx", 5)}
    first = rows["a.csv", 7]
    assert (first.unnamed_0, first.sales, first.product_name, first.postal_code) == (0, 1.5, 'x, "y"\r\nz', "00123")
    assert (first.order_date, first.quantity, first.order_id) == (dt.date(2017, 2, 3), 2, None)
    second = rows["a.csv", 8]
    assert (second.sales, second.product_name, second.postal_code, second.order_date, second.quantity) == (None, " w ", None, None, None)
    assert rows["a.csv", None].sales == 3
    assert {tuple(r) for r in found.unreadable.collect()} == {
        ("b.csv", "empty"), ("c.csv", "not_utf8"), ("d.CSV", "unreadable"), ("f.xlsx", "no_orders_sheet"), ("g.xlsx", "unreadable"),
    }
    assert [tuple(r) for r in found.rejected.collect()] == [("a.csv", 7, "3,1,a,b,c,d,e,f")]
    nothing = read_order_files(_listing(spark, files).limit(0))
    assert nothing.rows.isEmpty() and nothing.unreadable.isEmpty() and nothing.rejected.isEmpty()


def test_odd_cells_are_null_and_left_out_rows_are_blank(spark):
    titles = ["Row ID", "Order Date", "Quantity", "Sales", "Postal Code"]
    rows = [titles, [1, 99999999, 1e30, 2, 3], [2, "soon", "inf", "nan", "x"], [3, 42795, 4, 5, 6]]
    book = _xlsx({"Orders": rows})
    content = io.BytesIO(book)
    import zipfile

    # The third sheet row goes, and one number is too large for any type.
    changed = io.BytesIO()
    with zipfile.ZipFile(content) as old, zipfile.ZipFile(changed, "w") as new:
        for name in old.namelist():
            text = old.read(name).decode()
            if "sheet1" in name:
                start = text.index("<row", text.index("<row", text.index("<row") + 1) + 1)
                stop = text.index("</row>", start) + len("</row>")
                text = (text[:start] + text[stop:]).replace("1e+30", "1e999")
            new.writestr(name, text)
    whole = workbook_rows(decode_workbooks(_listing(spark, {"a.xlsx": book}))).collect()
    assert [(r.row_id, r.order_date, r.quantity, r.sales, r.postal_code) for r in whole] == [
        (1, None, None, 2, "3"), (2, None, None, None, "x"), (3, dt.date(2017, 3, 1), 4, 5, "6"),
    ]
    gap = workbook_rows(decode_workbooks(_listing(spark, {"a.xlsx": changed.getvalue()}))).collect()
    assert [(r.row_id, r.quantity) for r in gap] == [(1, None), (None, None), (3, 4)]
