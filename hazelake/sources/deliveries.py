"""Reading CSV export files that are delivered as text, one row per file.

Quoting is judged strictly: Spark's CSV reader would repair a broken quote by
swallowing the lines after it, which hides readings. A delivery that breaks off
inside a quoted field is rejected whole instead.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hazelake.functions import is_csv_path
from hazelake.functions.columns import TIMESTAMP_FORMAT
from hazelake.pollutants import RAW_COLUMNS
from hazelake.sources.headers import EXPECTED_HEADER, validate_deliveries

# How export files write times: a pattern of the text and the layout to read it by.
TIME_LAYOUTS = {
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z": TIMESTAMP_FORMAT,
    r"\A[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{2}:[0-9]{2}\z": "dd-MM-yyyy HH:mm",
}

# A quoted or a plain field, then what ends it: a comma, a line end or the end of the text.
_FIELD = re.compile(r'(?:"([^"]*(?:""[^"]*)*)"|(?!")([^,\n]*))(,|\r?\n|\Z)')


def csv_records(text: str) -> list[list[str | None]] | None:
    """The records of a CSV text, or None where its quoting is broken.

    An empty plain field is None, a quoted one ''. Records without any character
    are skipped.
    """
    records, record, at = [], [], 0
    while True:
        found = _FIELD.match(text, at)
        if found is None:
            return None
        quoted, plain, end = found.groups()
        if quoted is None and end == "\n":
            plain = plain.removesuffix("\r")
        record.append(plain or None if quoted is None else quoted.replace('""', '"'))
        at = found.end()
        if end != ",":
            if record != [None]:
                records.append(record)
            record = []
            if not end:
                return records


@F.pandas_udf(T.ArrayType(T.ArrayType(T.StringType())))
def _records(content: pd.Series) -> pd.Series:
    return content.map(lambda text: csv_records(text.removeprefix("\ufeff")))


def parsed_deliveries(deliveries: DataFrame) -> DataFrame:
    """delivery_id, source_file, records and the reason for rejection, NULL if accepted.

    Reasons: 'not_csv', 'order_differs', 'names_differ' (see `validate_deliveries`)
    and 'broken_quotes'. `records` starts with the header.
    """
    checked = validate_deliveries(deliveries).select("delivery_id", "status")
    parsed = deliveries.select("delivery_id", "source_file", _records("content").alias("records"))
    reason = (
        F.when(~is_csv_path("source_file"), "not_csv")
        .when(F.col("status") != "ok", F.col("status"))
        .when(F.col("records").isNull(), "broken_quotes")
    )
    return parsed.join(checked, "delivery_id").select("delivery_id", "source_file", "records", reason.alias("reason"))


def _after_header(records: str) -> Column:
    return F.slice(records, 2, F.greatest(F.size(records), F.lit(1)))


def time_read(text: Column, layouts: dict[str, str] = TIME_LAYOUTS) -> Column:
    """The time that a text stands for in one of the layouts, else NULL."""
    read = [F.when(text.rlike(pattern), F.try_to_timestamp(text, F.lit(layout))) for pattern, layout in layouts.items()]
    return F.coalesce(*read)


def harmonised_deliveries(deliveries: DataFrame) -> DataFrame:
    """`parsed_deliveries` for files of any layout: columns bind by their names in the header.

    Case, outer spaces and the ways to write `ug/m3` don't matter. Records get the order
    of the usual header, with NULL for columns that a file lacks, and times in one layout.
    Reasons for rejection: 'not_csv', 'broken_quotes', 'no_date_column', 'repeated_column'
    (a date or pollutant column stands twice) and 'unreadable_date'.
    """
    parsed = deliveries.select(
        "delivery_id",
        "source_file",
        _records("content").alias("records"),
        F.trim(F.regexp_extract("content", r"\A\ufeff?([^\r\n]*)", 1)).alias("first_line"),
    )

    def plain(name: Column) -> Column:
        return F.regexp_replace(F.translate(F.lower(F.trim(name)), "\u00b5\u03bc\u00b3", "uu3"), "[^a-z0-9_]", "_")

    header = F.when(F.col("first_line") != "", F.transform(F.get("records", F.lit(0)), plain))
    named = parsed.withColumn("header", F.coalesce(header, F.array().cast("array<string>")))
    places = named.withColumns({c: F.array_position("header", F.lit(c.lower())).cast("int") for c in EXPECTED_HEADER})
    date, *rest = EXPECTED_HEADER

    def repeats(column: str) -> Column:
        return F.size(F.filter("header", lambda name: name == column.lower())) > 1

    def ordered(record: Column) -> Column:
        text = F.get(record, F.col(date) - 1)
        time = F.coalesce(F.date_format(time_read(text), TIMESTAMP_FORMAT), F.when(text.isNotNull(), F.lit("unreadable")))
        return F.array(time, *(F.get(record, F.col(c) - 1) for c in rest))

    lines = places.withColumn("lines", F.transform(_after_header("records"), ordered))
    twice = [repeats(c) for c in EXPECTED_HEADER if c != "Remarks"]
    reason = (
        F.when(~is_csv_path("source_file"), "not_csv")
        .when(F.col("records").isNull(), "broken_quotes")
        .when(F.col(date) == 0, "no_date_column")
        .when(F.greatest(*twice), "repeated_column")
        .when(F.exists("lines", lambda line: F.coalesce(line[0] == "unreadable", F.lit(False))), "unreadable_date")
    )
    usual = F.array(F.array(*(F.lit(c) for c in EXPECTED_HEADER)))
    return lines.select("delivery_id", "source_file", F.concat(usual, "lines").alias("records"), reason.alias("reason"))


def lines_of(accepted: DataFrame) -> DataFrame:
    """Raw lines of every given delivery, with its delivery_id, columns bound by position."""
    lines = accepted.select("delivery_id", "source_file", F.explode(_after_header("records")).alias("fields"))
    columns = [F.get("fields", F.lit(i)).alias(c) for i, c in enumerate(RAW_COLUMNS[1:])]
    return lines.select("delivery_id", "source_file", *columns)


def delivered_lines(parsed: DataFrame) -> DataFrame:
    """Raw lines of the latest accepted delivery of every file."""
    accepted = parsed.where("reason IS NULL")
    latest = accepted.groupBy("source_file").agg(F.max("delivery_id").alias("delivery_id"))
    return lines_of(accepted.join(latest, ["source_file", "delivery_id"], "left_semi")).drop("delivery_id")
