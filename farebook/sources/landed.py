"""Parsing landed CSV files, held as one row per text line, into typed rows and a quarantine.

The files arrive as lines `(file_path, line_number, line)`. Each file's first line is its
header, and columns are bound by header name per file, so files that list the columns in
another order parse the same. Parsing uses only built-in expressions: a quote-aware split on
commas, unquoting of doubled quotes, and strict checks of ids, integers and dates. A line that
fails a check goes to the quarantine with its reason instead of being returned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebook.schema import CUSTOMERS_CSV_HEADER, SALES_CSV_HEADER

# Stands for a comma outside quotes while a line is split; control characters that no line holds.
_FIELD_END = "\x01\x1f\x02"
# `\\z` is the very end; `$` would also match before a final line terminator.
_INTEGER = "^-?[0-9]+\\z"
_ISO_DATE = "^[0-9]{4}-[0-9]{2}-[0-9]{2}\\z"

SALES_PATH_MARK = "/compras/"
CUSTOMERS_PATH_MARK = "/clientes/"

# Engine column -> Spark type; non-text types are checked strictly before the cast.
SALES_TYPES = {
    "sale_id": "bigint",
    "customer_id": "bigint",
    "booking_ref": "string",
    "purchase_date": "date",
    "purchase_month": "string",
    "destination": "string",
    "purchase_type": "string",
    "sale_status": "string",
}
CUSTOMERS_TYPES = {
    "customer_id": "bigint",
    "signup_date": "date",
    "signup_month": "string",
    "age": "int",
}


def clean_line(line: Column) -> Column:
    """Drop one trailing carriage return and a leading byte-order mark."""
    return F.regexp_replace(F.regexp_replace(line, "\r\\z", ""), "^\ufeff", "")


def is_blank(line: Column) -> Column:
    """Empty once a trailing carriage return is removed."""
    return F.regexp_replace(line, "\r\\z", "") == F.lit("")


def has_unclosed_quote(text: Column) -> Column:
    return ((F.length(text) - F.length(F.replace(text, F.lit('"'), F.lit("")))) % 2) == 1


def _raw_fields(text: Column) -> Column:
    """Split on the commas before which an even number of double quotes stands, in linear time."""
    pieces = F.transform(F.split(text, '"', -1), lambda piece, at: F.when(at % 2 == 0, F.replace(piece, F.lit(","), F.lit(_FIELD_END))).otherwise(piece))
    return F.split(F.array_join(pieces, '"'), _FIELD_END, -1)


def split_fields(text: Column) -> Column:
    """Fields of one CSV line: split on commas outside quotes, then unquote each field."""
    return F.transform(_raw_fields(text), _unquote_field)


def _unquote_field(f: Column) -> Column:
    """A field wrapped in double quotes loses them, and doubled quotes inside become one."""
    quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
    inner = F.substr(f, F.lit(2), F.length(f) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(f)


def _typed_check(value: Column, spark_type: str) -> Column:
    """True when an empty (NULL) value or a value that parses strictly as the type."""
    if spark_type in ("bigint", "int"):
        ok = value.rlike(_INTEGER) & value.try_cast(spark_type).isNotNull()
    elif spark_type == "date":
        ok = value.rlike(_ISO_DATE) & F.try_to_date(value, "yyyy-MM-dd").isNotNull()
    else:
        return F.lit(True)
    return value.isNull() | ok


def _typed_value(value: Column, spark_type: str) -> Column:
    if spark_type == "date":
        return F.try_to_date(value, "yyyy-MM-dd")
    if spark_type == "string":
        return value
    return value.try_cast(spark_type)


def parse_landed(lines: DataFrame, path_mark: str, header_map: dict[str, str], types: dict[str, str]) -> DataFrame:
    """All data lines of the matching files with typed columns and a `reason` (NULL when good).

    Header lines are joined back to their file's data lines on `file_path`; adaptive execution
    broadcasts the per-file header table when it is small and otherwise sort-merges it.
    """
    files = lines.where(F.col("file_path").contains(path_mark)).select(
        "file_path", "line_number", "line", clean_line(F.col("line")).alias("_text")
    )
    headers = files.where(F.col("line_number") == 1).select(
        F.col("file_path").alias("_h_file_path"), split_fields(F.col("_text")).alias("_header")
    )
    data = files.where((F.col("line_number") > 1) & (F.col("_text") != F.lit("")))
    j = data.join(headers, data["file_path"] == headers["_h_file_path"], "inner")
    # Built in stages that refer to earlier results by column name, so every value is computed
    # once per line and each generated-code unit stays small: split, pick each column's field by
    # its header position, unquote it, check it, cast it.
    j = j.select(
        "file_path",
        "line_number",
        "line",
        "_text",
        "_header",
        _raw_fields(F.col("_text")).alias("_fields"),
    )
    picks = []
    for header_name, column in header_map.items():
        idx = F.array_position(F.col("_header"), F.lit(header_name))
        picks.append(
            F.when(idx > 0, F.try_element_at(F.col("_fields"), F.greatest(idx, F.lit(1)).cast("int"))).alias(f"_r_{column}")
        )
    shape = F.when(has_unclosed_quote(F.col("_text")), F.lit("unclosed_quote")).when(
        F.size("_fields") != F.size("_header"), F.lit("field_count")
    )
    j = j.select("file_path", "line_number", "line", shape.alias("_shape"), *picks)
    j = j.select(
        "file_path",
        "line_number",
        "line",
        "_shape",
        *[_unquote_field(F.col(f"_r_{c}")).alias(f"_u_{c}") for c in types],
    )
    j = j.select(
        "file_path",
        "line_number",
        "line",
        "_shape",
        *[F.when(F.col(f"_u_{c}") == F.lit(""), F.lit(None).cast("string")).otherwise(F.col(f"_u_{c}")).alias(f"_v_{c}") for c in types],
    )
    j = j.select(
        "*",
        *[_typed_check(F.col(f"_v_{c}"), t).alias(f"_ok_{c}") for c, t in types.items() if t != "string"],
    )
    reason = F.when(F.col("_shape").isNotNull(), F.col("_shape"))
    for column, spark_type in types.items():
        if spark_type != "string":
            reason = reason.when(~F.col(f"_ok_{column}"), F.lit(f"bad_{column}"))

    return j.select(
        *[_typed_value(F.col(f"_v_{c}"), t).cast(t).alias(c) for c, t in types.items()],
        "file_path",
        "line_number",
        "line",
        reason.alias("reason"),
    )


def parse_sales_lines(lines: DataFrame) -> DataFrame:
    return parse_landed(lines, SALES_PATH_MARK, SALES_CSV_HEADER, SALES_TYPES)


def parse_customer_lines(lines: DataFrame) -> DataFrame:
    return parse_landed(lines, CUSTOMERS_PATH_MARK, CUSTOMERS_CSV_HEADER, CUSTOMERS_TYPES)


def good_rows(parsed: DataFrame, types: dict[str, str]) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select(*types.keys(), "file_path", "line_number")


def bad_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select("file_path", "line_number", "line", "reason")


def rejected_lines(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """The lines that both parsers reject, as they landed, with the reason in the sender's terms."""
    bad = bad_lines(sales).unionByName(bad_lines(customers))
    field = F.regexp_extract("reason", "^bad_.*?(id|date|age)$", 1)
    told = F.when(field != "", F.concat(F.lit("bad "), field)).otherwise(F.replace("reason", F.lit("_"), F.lit(" ")))
    return bad.withColumn("reason", told)


def ingest_manifest(lines: DataFrame) -> DataFrame:
    """One row per landed file: its kind, line count and non-blank data lines after the header."""
    kind = (
        F.when(F.col("file_path").contains(SALES_PATH_MARK), F.lit("sales"))
        .when(F.col("file_path").contains(CUSTOMERS_PATH_MARK), F.lit("customers"))
        .otherwise(F.lit("other"))
    )
    counts = lines.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_if((F.col("line_number") > 1) & ~is_blank(F.col("line"))).alias("data_rows"),
    )
    return counts.select("file_path", kind.alias("file_kind"), "line_count", "data_rows")
