"""Values right on a limit, empty totals and damaged inputs."""

from __future__ import annotations

import io
import zipfile
from decimal import Decimal

from ledgerline.functions.quantiles import exact_quantiles
from ledgerline.operators import explore
from ledgerline.sources.workbook import read_sheet


def test_values_on_the_fence_are_no_outliers(spark):
    # Quartiles 0.1 and 0.3 put the upper fence at exactly 0.6.
    rows = [("a", Decimal(v)) for v in ("0.1", "0.1", "0.2", "0.3", "0.6")]
    r = explore.profit_box_stats(spark.createDataFrame(rows, "segment string, profit decimal(10,4)")).first()
    assert (r.whisker_high, r.outliers) == (0.6, 0)


def test_breakeven_needs_a_loss(spark):
    rows = [("a", Decimal("0.1"), Decimal(v)) for v in ("-0.1", "-0.2", "0.3")]
    df = spark.createDataFrame(rows, "sub_category string, discount decimal(4,2), profit decimal(10,4)")
    assert explore.discount_breakeven(df).first().breakeven_discount is None


def test_quantile_keeps_all_digits(spark):
    df = spark.createDataFrame([(Decimal("455.9138875"),)] * 2, "v decimal(12,7)")
    assert exact_quantiles(df, "v", ["0.25"]).first().q0 == Decimal("455.9138875")


def test_undefined_kpis_are_null(spark):
    df = spark.createDataFrame([(Decimal(0), Decimal(0), "o", 1, None)], "sales decimal(10,4), profit decimal(10,4), order_id string, quantity int, shipping_days int")
    values = {r.metric: r.value for r in explore.kpi_summary(df).collect()}
    assert values["Overall Profit Margin"] is None and values["Avg Shipping Time"] is None


def test_cells_without_reference_dates_and_blank_rows():
    space = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    links = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    parts = {
        "xl/workbook.xml": f'<workbook {space} {links}><sheets><sheet name="S" sheetId="1" r:id="r1"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
        '<Relationship Id="r1" Target="worksheets/sheet1.xml" Type="t"/></Relationships>',
        "xl/worksheets/sheet1.xml": f'<worksheet {space}><sheetData><row><c><v>1</v></c><c t="d"><v>2018-01-02</v></c></row>'
        '<row/><row><c r="B3"><v>3</v></c></row></sheetData></worksheet>',
    }
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w") as book:
        for name, text in parts.items():
            book.writestr(name, text)
    assert read_sheet(data.getvalue(), "S") == [[1.0, "2018-01-02"], [], [None, 3.0]]
