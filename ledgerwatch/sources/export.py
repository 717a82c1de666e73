"""Delimited text exports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def delimited_fields(df: DataFrame, fields: dict[str, Column]) -> DataFrame:
    """The row key and each export field as text, null written as the empty text."""
    return df.select("source", "row_id", *[F.coalesce(c.cast("string"), F.lit("")).alias(n)
                                           for n, c in fields.items()])


def number_text(c: Column, decimals: int = 2, decimal_sep: str = ",", thousands_sep: str = "") -> Column:
    """A number written with fixed decimals and the chosen separators; null stays null."""
    grouped = F.format_number(c, decimals)
    marked = F.translate(grouped, ",.", "\u0001" + decimal_sep)
    return F.regexp_replace(marked, "\u0001", thousands_sep)


def write_delimited(df: DataFrame, path: str, sep: str) -> None:
    """Writes ``df`` as ``sep``-delimited text with a header line, replacing earlier output.

    Fields are written as they are: never quoted, trimmed or escaped, null as the empty text.
    """
    # one column per line, named after the whole header, with a separator that no field holds
    line = F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns])
    (df.select(line.alias(sep.join(df.columns))).write.mode("overwrite")
       .option("sep", "\u0001")
       .option("header", True)
       .option("quote", "\u0000")
       .option("emptyValue", "")
       .option("ignoreLeadingWhiteSpace", False)
       .option("ignoreTrailingWhiteSpace", False)
       .csv(path))
