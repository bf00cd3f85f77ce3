"""CSV extract parsing, workbook decoding and data-quality checks."""

from __future__ import annotations

import io
import zipfile

from pyspark.sql import functions as F

from ledgerline.operators import audit, quality
from ledgerline.sources.workbook import decode_workbooks, workbook_problems, workbook_rows
from tests.helpers import line, lines_df

HEADER = (
    "Row ID,Order ID,Order Date,Ship Date,Ship Mode,Customer ID,Customer Name,Segment,Country,City,State,"
    "Postal Code,Region,Product ID,Category,Sub-Category,Product Name,Sales,Quantity,Discount,Profit"
)
GOOD = '5,NR-2017-5,2017-03-01,2017-03-04,First Class,AA-1,Ana,Consumer,Norland,Calburg,Forara,01234,East,P-1,Furniture,Chairs,"x ""y"", z",10.5,2,0.1,-1.25'


def _extract(spark, lines):
    rows = [("f.csv", i + 1, text) for i, text in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


def _xlsx(sheets: dict[str, list[list[object]]]) -> bytes:
    """Build a minimal workbook with inline strings (made up for the test)."""
    buf = io.BytesIO()
    names = list(sheets)
    with zipfile.ZipFile(buf, "w") as z:
        ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
        rns = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
        sheet_tags = "".join(f'<sheet name="{n}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, n in enumerate(names))
        z.writestr("xl/workbook.xml", f"<workbook {ns} {rns}><sheets>{sheet_tags}</sheets></workbook>")
        rels = "".join(
            f'<Relationship Id="rId{i + 1}" Target="worksheets/sheet{i + 1}.xml" Type="ws"/>' for i in range(len(names))
        )
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}</Relationships>',
        )
        for i, n in enumerate(names):
            body = ""
            for r, row in enumerate(sheets[n]):
                cells = ""
                for c, v in enumerate(row):
                    ref = f"{chr(65 + c)}{r + 1}"
                    if v is None:
                        continue
                    if isinstance(v, str):
                        cells += f'<c r="{ref}" t="inlineStr"><is><t>{v}</t></is></c>'
                    else:
                        cells += f'<c r="{ref}"><v>{v}</v></c>'
                body += f'<row r="{r + 1}">{cells}</row>'
            z.writestr(f"xl/worksheets/sheet{i + 1}.xml", f"<worksheet {ns}><sheetData>{body}</sheetData></worksheet>")
    return buf.getvalue()


def test_workbook_decoding_and_missing_sheet(spark):
    titles = [None, "Row ID", "Order Date", "Postal Code", "Sales", "Order ID"]
    book = _xlsx({"Notes": [["hello"]], "Orders": [titles, [0, 17, 42795, 4512, 10.5, "NR-1"], [1, 18, "2017-03-02", None, 3, "NR-2"]]})
    files = spark.createDataFrame(
        [("a.xlsx", bytearray(book)), ("b.xlsx", bytearray(_xlsx({"Notes": [["x"]]})))], "path string, content binary"
    )
    decoded = decode_workbooks(files)
    rows = sorted(workbook_rows(decoded).collect(), key=lambda r: r.row_id)
    assert [(r.unnamed_0, r.row_id, str(r.order_date), r.postal_code, r.sales, r.order_id) for r in rows] == [
        (0, 17, "2017-03-01", "4512", 10.5, "NR-1"),
        (1, 18, "2017-03-02", None, 3.0, "NR-2"),
    ]
    assert [(r.path, r.problem) for r in workbook_problems(decoded).collect()] == [("b.xlsx", "no sheet named Orders")]


def test_column_rules_and_duplicates(spark):
    rows = [line(row_id=1, city=None), line(row_id=2, order_id="O" * 21), line(row_id=2, order_id="O" * 21),
            line(row_id=3), line(row_id=3, sales=7, batch_id="B2017-04")]
    df = lines_df(spark, rows)
    v = {(r.column_name, r.rule): r.violations for r in quality.column_rule_violations(df).collect()}
    assert v[("city", "not_null")] == 1 and v[("order_id", "max_length")] == 2 and v[("sales", "not_null")] == 0
    assert len(v) == 35
    d = {r.row_id: (r.rows, r.versions, r.batches) for r in quality.duplicate_keys(df).collect()}
    assert d == {2: (2, 1, 1), 3: (2, 2, 2)}


def test_profile_counts_nan_as_missing(spark):
    df = spark.createDataFrame([(1.0, "a"), (float("nan"), None), (None, "c")], "x double, s string")
    got = {r.column_name: (r.position, r.data_type, r.missing, r.row_count, r.column_count) for r in quality.profile_columns(df).collect()}
    assert got == {"x": (1, "double", 2, 3, 2), "s": (2, "string", 1, 3, 2)}


def test_late_arrivals_fall_back_to_order_date(spark):
    import datetime as dt

    rows = [line(row_id=1, ship_date=None, order_date=dt.date(2017, 1, 1), received_at=dt.datetime(2017, 3, 5))]
    r = audit.late_arrivals(lines_df(spark, rows)).first()
    assert (r.late_rows, r.max_delay_days) == (1, 63)


def test_batch_reconciliation_laws(spark, sf001):
    from ledgerline.sources.tables import read_order_lines

    lines = read_order_lines(spark, sf001)
    rec = audit.batch_reconciliation(lines)
    totals = rec.agg(F.sum("new_facts"), F.sum("total_rows")).first()
    valid_ids = lines.where(quality_valid()).select("row_id").distinct().count()
    assert totals[0] == valid_ids and totals[1] == lines.count()


def quality_valid():
    from ledgerline.functions.columns import is_valid_line

    return is_valid_line()


def test_sheet_by_position(spark):
    book = _xlsx({"Notes": [["Row ID"], [1]], "Orders": [["Row ID"], [2]]})
    files = spark.createDataFrame([("a.xlsx", bytearray(book))], "path string, content binary")
    assert [r.row_id for r in workbook_rows(decode_workbooks(files, 0)).collect()] == [1]
    assert [r.row_id for r in workbook_rows(decode_workbooks(files, 1)).collect()] == [2]


def test_binary_file_listing_reads_workbooks(spark, tmp_path):
    from ledgerline.sources.workbook import read_workbook_files

    folder = tmp_path / "books"
    folder.mkdir()
    (folder / "one.xlsx").write_bytes(_xlsx({"Orders": [["Row ID"], [7]]}))
    (folder / "notes.txt").write_text("not a workbook")
    listing = read_workbook_files(spark, str(folder))
    assert [r.path.rsplit("/", 1)[-1] for r in listing.collect()] == ["one.xlsx"]
    assert [r.row_id for r in workbook_rows(decode_workbooks(listing)).collect()] == [7]


def _python_good_records(table) -> list[tuple]:
    """Line-by-line parse with the csv module and the staging rules (brute force)."""
    import csv
    import datetime as dt
    import re
    from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

    from ledgerline.functions.columns import BUSINESS_COLUMNS, STAGING_SCHEMA, TEXT_LIMITS

    out = []
    for _, group in table.sort_values(["file_name", "line_no"]).groupby("file_name"):
        header = None
        for line_no, line in zip(group.line_no, group.line):
            text = line[1:] if line.startswith("\ufeff") else line
            text = text[:-1] if text.endswith("\r") else text
            if line_no == 1:
                header = text
                continue
            if text == header or text.strip() == "":
                continue
            fields = next(csv.reader([text]))
            if len(fields) != 21 or any(f == "" for f in fields):
                continue
            row = []
            ok = True
            for name, raw in zip(BUSINESS_COLUMNS, fields):
                kind = STAGING_SCHEMA[name].dataType.typeName()
                try:
                    if kind == "date":
                        if not re.fullmatch(r"\d{4}-\d{2}-\d{2}", raw):
                            raise ValueError
                        row.append(dt.datetime.strptime(raw, "%Y-%m-%d").date())
                    elif kind in ("long", "integer"):
                        row.append(int(raw))
                    elif kind == "decimal":
                        scale = STAGING_SCHEMA[name].dataType.scale
                        value = Decimal(raw.strip()).quantize(Decimal(1).scaleb(-scale), ROUND_HALF_UP)
                        if abs(value) >= Decimal(10) ** (STAGING_SCHEMA[name].dataType.precision - scale):
                            raise ValueError
                        row.append(value)
                    else:
                        if len(raw) > TEXT_LIMITS.get(name, 10**9):
                            raise ValueError
                        row.append(raw)
                except (ValueError, InvalidOperation):
                    ok = False
                    break
            if ok:
                out.append(tuple(row))
    return out


def test_workbook_rows_match_sheet_row_elements(spark, sf001):
    import re

    import pyarrow.parquet as pq

    path = f"{sf001}/workbook_files.parquet"
    expected = {}
    for wb_path, content in zip(*pq.read_table(path, columns=["path", "content"]).to_pydict().values()):
        with zipfile.ZipFile(io.BytesIO(content)) as z:
            book = z.read("xl/workbook.xml").decode()
            rels = z.read("xl/_rels/workbook.xml.rels").decode()
            rid = re.search(r'<sheet[^>]*name="Orders"[^>]*r:id="([^"]+)"', book).group(1)
            target = re.search(rf'<Relationship[^>]*Id="{rid}"[^>]*Target="([^"]+)"', rels)
            if target is None:
                target = re.search(rf'<Relationship[^>]*Target="([^"]+)"[^>]*Id="{rid}"', rels)
            sheet = z.read("xl/" + target.group(1).lstrip("/").removeprefix("xl/")).decode()
        expected[wb_path] = len(re.findall(r"<row[ >]", sheet)) - 1
    decoded = decode_workbooks(spark.read.parquet(path))
    got = {r.path: r["count"] for r in workbook_rows(decoded).groupBy("path").count().collect()}
    assert got == expected
