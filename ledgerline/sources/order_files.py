"""A drop folder of order files: CSV files and workbooks, told apart by their suffix.

Input is a binary-file listing (``path``, ``content``). Workbooks go to the
workbook decoder. CSV text is cut at line breaks first, which spreads a long
file over many tasks. Whether a line break ends a record depends on all
quotes before it, so quotes are counted per block of lines, added up over the
few blocks of each file, and only then along the lines of each block. Lines
are joined to records, and titles decide what each field is.

Files that can't be read and records with too many fields are reported; they
never stop the others.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import cut_lineage
from ledgerline.sources.workbook import INDEX_COLUMN, TITLE_TO_COLUMN, WORKBOOK_ROW_SCHEMA, decode_workbooks, workbook_rows

#: Lines whose quotes one task counts in order.
BLOCK_LINES = 65_536
#: A field with the comma after it: quoted, with doubled quotes inside, or anything up to the comma.
FIELD = r'("[^"]*+(?:""[^"]*+)*+"(?=,)|[^,]*+),'
NUMBER = r"^[ ]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ ]*$"
TYPES = {name: kind for name, kind in (c.split() for c in WORKBOOK_ROW_SCHEMA.split(", ")) if name not in ("path", "problem")}


class OrderFiles(NamedTuple):
    """Typed rows; files that gave none, with ``reason``; rejected CSV records, with line number and text."""

    rows: DataFrame
    unreadable: DataFrame
    rejected: DataFrame


def csv_records(texts: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """``path``, ``line_no`` (from 1) and ``record`` for every record of the CSV texts (``path``, ``text``) that isn't blank.

    A line break inside double quotes belongs to its field. Line ends are LF or
    CRLF. A quote that is never closed takes in the rest of its file.
    """
    lines = texts.select("path", F.posexplode(F.split("text", "\n", -1)).alias("line_no", "line"))
    quotes = F.length("line") - F.length(F.replace("line", F.lit('"')))
    lines = lines.select("path", F.col("line_no") + 1, "line", (quotes % 2).alias("odd"), F.floor(F.col("line_no") / block_lines).alias("block"))
    lines = cut_lineage(lines.toDF("path", "line_no", "line", "odd", "block"), "csv_lines")

    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("path", "block").agg(F.sum("odd").alias("odd"))
    blocks = blocks.select("path", "block", F.coalesce(F.sum("odd").over(earlier), F.lit(0)).alias("odd_before"))
    before = Window.partitionBy("path", "block").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    inside = (F.col("odd_before") + F.coalesce(F.sum("odd").over(before), F.lit(0))) % 2 == 1
    lines = lines.join(blocks, ["path", "block"]).withColumn("begins", F.when(~inside, F.col("line_no")))

    # A record may begin in an earlier block than the line that carries it on.
    starts = lines.groupBy("path", "block").agg(F.max("begins").alias("last"))
    starts = starts.select("path", "block", F.max("last").over(earlier).alias("carried"))
    so_far = before.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lines = lines.withColumn("first", F.max("begins").over(so_far)).join(starts, ["path", "block"])
    lines = lines.withColumn("first", F.coalesce("first", "carried"))
    parts = lines.groupBy("path", "first").agg(F.sort_array(F.collect_list(F.struct("line_no", "line"))).alias("parts"))
    record = F.regexp_replace(F.array_join("parts.line", "\n"), "\r\\z", "")
    return parts.select("path", F.col("first").alias("line_no"), record.alias("record")).where(F.trim("record") != "")


def _typed(raw: Column, kind: str) -> Column:
    raw = F.nullif(raw, F.lit(""))
    if kind == "string":
        return raw
    if kind == "date":
        return F.try_to_date(raw, "yyyy-MM-dd")
    return F.when(raw.rlike(NUMBER), raw.try_cast(kind))


def _unquoted(field: Column) -> Column:
    quoted = (F.length(field) > 1) & field.startswith('"') & field.endswith('"')
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def _read_csv(files: DataFrame) -> OrderFiles:
    text = F.regexp_replace(F.col("content").cast("string"), "^\ufeff", "")
    valid = F.is_valid_utf8(F.col("content").cast("string"))
    problem = F.when(~valid, "not_utf8").when(F.trim(F.translate(text, "\r\n", "")) == "", "empty")
    checked = files.select("path", problem.alias("reason"), F.when(problem.isNull(), text).alias("text"))
    records = csv_records(checked.where("text IS NOT NULL").select("path", "text"))

    pieces = F.regexp_extract_all(F.concat("record", F.lit(",")), F.lit(FIELD), F.lit(1))
    records = cut_lineage(records.withColumn("fields", F.transform(pieces, _unquoted)), "csv_records")
    first = records.groupBy("path").agg(F.min("line_no").alias("title_line"))
    titles = records.join(first, "path").where("line_no = title_line")
    titles = titles.select("path", "title_line", F.transform("fields", lambda t: F.when(F.trim(t) == "", "").otherwise(t)).alias("titles"))
    rows = records.join(titles, "path").where("line_no > title_line")
    place = lambda title: F.nullif(F.array_position("titles", F.lit(title)), F.lit(0)).cast("int") - 1
    titled = {INDEX_COLUMN: "", **{column: title for title, column in TITLE_TO_COLUMN.items()}}
    surplus = F.size("fields") > F.size("titles")
    typed = [_typed(F.get("fields", place(titled[name])), kind).alias(name) for name, kind in TYPES.items()]
    return OrderFiles(
        rows.where(~surplus).select("path", *typed),
        checked.where("reason IS NOT NULL").select("path", "reason"),
        rows.where(surplus).select("path", "line_no", "record"),
    )


def workbook_reasons(decoded: DataFrame) -> DataFrame:
    """``path`` and ``reason`` ('unreadable' or 'no_orders_sheet') of the workbooks that gave no rows."""
    reason = F.when(F.col("problem").startswith("no sheet"), "no_orders_sheet").otherwise("unreadable")
    return decoded.where("problem IS NOT NULL").select("path", reason.alias("reason"))


def is_csv(path: str = "path") -> Column:
    """Whether a file is CSV by its suffix; its case matters."""
    return F.col(path).endswith(".csv")


def read_order_files(files: DataFrame) -> OrderFiles:
    """Typed order lines of all files of the listing, in the columns of a workbook's rows.

    Columns map by title, in any order. Empty fields and values not of their
    column's type are null; other text stays as it is. Blank CSV lines are
    skipped, blank sheet rows kept.
    """
    csv = _read_csv(files.where(is_csv()).select("path", "content"))
    decoded = cut_lineage(decode_workbooks(files.where(~is_csv())), "workbook_rows")
    return OrderFiles(
        csv.rows.unionByName(workbook_rows(decoded)), csv.unreadable.unionByName(workbook_reasons(decoded)), csv.rejected
    )
