"""Delivered CSV files, held one physical line per row, parsed into raw tables.

A delivered file can be very large, so nothing here works per file in one task: each
file's header is found by an aggregation (``min_by`` line number), every data line is
joined to its header with a skew-aware join, and fields are split and bound by name with
array expressions inside the JVM.

Line rules: a leading byte-order mark and trailing carriage returns are removed; the first
line of a file is its header; later blank lines and lines equal to the header are skipped.
Fields split on commas outside double quotes, enclosing quotes are removed (header
included), and empty fields, quoted or not, are NULL.  Missing trailing fields are NULL and
surplus fields are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlake.operators.joins import skew_join

_BOM = "\ufeff"


def clean_line(c: Column | str) -> Column:
    """Line text without a leading byte-order mark or trailing carriage returns."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(F.regexp_replace(c, f"^{_BOM}", ""), r"\r+$", "")


def split_fields(line: Column) -> Column:
    """Raw field texts of a line, enclosing quotes still on.

    Every second piece between double quotes lies inside them; a quote left open reaches to
    the end of the line.  Commas elsewhere become line breaks, which a line can't hold.
    """
    pieces = F.transform(F.split(line, '"', -1), lambda p, i: F.when(i % 2 == 0, F.translate(p, ",", "\n")).otherwise(p))
    return F.split(F.array_join(pieces, '"'), "\n", -1)


def without_quotes(field: Column) -> Column:
    """Field text without the double quotes that enclose it."""
    enclosed = (F.length(field) > 1) & field.startswith('"') & field.endswith('"')
    return F.when(enclosed, F.substring(field, F.lit(2), F.length(field) - 2)).otherwise(field)


def unquote(field: Column) -> Column:
    """Field text without enclosing double quotes; empty becomes NULL."""
    inner = without_quotes(field)
    return F.when(inner != "", inner)


def parse_fields(line: Column) -> Column:
    """Array of field values of a cleaned line."""
    return F.transform(split_fields(line), unquote)


def field_count(line: Column) -> Column:
    """Number of fields: commas outside double quotes, plus one."""
    return F.size(split_fields(line))


def _renamed(names: Column, aliases: dict[str, str]) -> Column:
    if not aliases:
        return names

    def rename(n: Column) -> Column:
        expr = None
        for old, new in aliases.items():
            expr = F.when(n == old, F.lit(new)) if expr is None else expr.when(n == old, F.lit(new))
        return expr.otherwise(n)

    return F.transform(names, rename)


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file: ``_file``, ``_header_no``, cleaned ``_header`` text and the
    unquoted header ``_names`` (quote-aware split)."""
    first = lines.groupBy(F.col("FILE_NAME").alias("_file")).agg(
        F.min("LINE_NO").alias("_header_no"),
        F.min_by("LINE", "LINE_NO").alias("_header_raw"),
    )
    header = clean_line("_header_raw")
    return first.select(
        "_file",
        "_header_no",
        header.alias("_header"),
        F.transform(split_fields(header), without_quotes).alias("_names"),
    )


def lines_beside_header(lines: DataFrame) -> DataFrame:
    """Every line with the header columns of its file attached."""
    body = lines.select("FILE_NAME", "LINE_NO", "LINE")
    return skew_join(body, file_headers(lines), ["FILE_NAME"], ["_file"], "inner")


def lines_with_header(lines: DataFrame) -> DataFrame:
    """Every line after its file's header, with the header columns attached."""
    return lines_beside_header(lines).where(F.col("LINE_NO") > F.col("_header_no"))


def bind_by_header(
    lines: DataFrame, columns: list[str], aliases: dict[str, str]
) -> DataFrame:
    """Parse data lines and bind their fields to ``columns`` by header name.

    Returns ``FILE_NAME``, ``LINE_NO``, the ``columns`` as text (NULL where the header
    lacks the column) and ``_missing``: the columns the file's header lacks.  The header
    drops out like its later repeats, by its text, so ``LINE_NO`` only has to say which line
    of a file is the first.
    """
    body = lines_beside_header(lines)
    text = clean_line("LINE")
    data = body.select(
        "FILE_NAME",
        "LINE_NO",
        text.alias("_line"),
        "_header",
        _renamed(F.col("_names"), aliases).alias("_names"),
    ).where((F.col("_line") != "") & (F.col("_line") != F.col("_header")))
    fields = data.select(
        "FILE_NAME", "LINE_NO", "_names", parse_fields(F.col("_line")).alias("_fields")
    )
    bound = []
    for c in columns:
        pos = F.array_position(F.col("_names"), c).cast("int")
        bound.append(F.when(pos > 0, F.try_element_at(F.col("_fields"), pos)).alias(c))
    expected = F.array(*[F.lit(c) for c in columns])
    missing = F.filter(expected, lambda x: ~F.array_contains(F.col("_names"), x))
    return fields.select("FILE_NAME", "LINE_NO", *bound, missing.alias("_missing"))


def rejected_files(lines: DataFrame, columns: list[str], aliases: dict[str, str]) -> DataFrame:
    """Files whose header lacks one of ``columns``: ``FILE_NAME`` and ``MISSING_COLUMNS``."""
    headers = file_headers(lines)
    expected = F.array(*[F.lit(c) for c in columns])
    names = _renamed(F.col("_names"), aliases)
    missing = F.filter(expected, lambda x: ~F.array_contains(names, x))
    return headers.select(
        F.col("_file").alias("FILE_NAME"), F.array_join(missing, ",").alias("MISSING_COLUMNS")
    ).where(F.col("MISSING_COLUMNS") != "")


def header_drift(lines: DataFrame, expected_columns: list[str]) -> DataFrame:
    """Per file: the cleaned header and its missing, extra and reordered columns.

    Names are compared exactly, without alias repair, and the header is split on plain
    commas.
    """
    first = lines.groupBy("FILE_NAME").agg(F.min_by("LINE", "LINE_NO").alias("_raw"))
    names = F.transform(
        F.split(clean_line("_raw"), ",", -1), lambda n: F.regexp_replace(n, r'^"(.*)"$', "$1")
    )
    expected = F.array(*[F.lit(c) for c in expected_columns])
    with_names = first.select("FILE_NAME", names.alias("_names"))
    n = F.col("_names")
    shared_in_header = F.filter(n, lambda x: F.array_contains(expected, x))
    shared_in_schema = F.filter(expected, lambda x: F.array_contains(n, x))
    return with_names.select(
        "FILE_NAME",
        F.array_join(n, ",").alias("HEADER"),
        F.array_join(F.filter(expected, lambda x: ~F.array_contains(n, x)), ",").alias("MISSING"),
        F.array_join(F.filter(n, lambda x: ~F.array_contains(expected, x)), ",").alias("EXTRA"),
        (shared_in_header == shared_in_schema).alias("SAME_ORDER"),
    )


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Lines after the header that are blank, repeat the header, or have too few or too
    many fields: ``FILE_NAME``, ``LINE_NO``, ``KIND``, ``FIELDS``, ``EXPECTED``."""
    body = lines_with_header(lines)
    text = clean_line("LINE")
    shaped = body.select(
        "FILE_NAME",
        "LINE_NO",
        text.alias("_line"),
        "_header",
        field_count(F.col("_header")).alias("EXPECTED"),
    )
    fields = field_count(F.col("_line"))
    kind = (
        F.when(F.col("_line") == "", "BLANK")
        .when(F.col("_line") == F.col("_header"), "REPEATED_HEADER")
        .when(fields < F.col("EXPECTED"), "SHORT")
        .when(fields > F.col("EXPECTED"), "LONG")
    )
    counted = F.when(kind.isin("SHORT", "LONG"), fields)
    return shaped.select(
        "FILE_NAME",
        "LINE_NO",
        kind.alias("KIND"),
        counted.cast("int").alias("FIELDS"),
        F.col("EXPECTED").cast("int").alias("EXPECTED"),
    ).where(F.col("KIND").isNotNull())
