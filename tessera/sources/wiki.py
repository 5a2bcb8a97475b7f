"""Wiki dump pages: one raw ``<page>`` element per row, parsed with an explicit schema.

Parsing uses Spark's built-in ``from_xml`` so it runs in the JVM per row.
The schema is explicit (schema inference would read a title such as 'T1'
as something other than text).  Elements that are not well-formed land in a
corrupt-record column and are counted rather than parsed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAGE_SCHEMA = (
    "title string, ns int, redirect struct<_title: string>, "
    "revision struct<timestamp: timestamp, text struct<_VALUE: string>>, _corrupt string"
)

XML_OPTIONS = {
    "rowTag": "page",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt",
    # Keep the text exactly as written between the tags.
    "ignoreSurroundingSpaces": "false",
}


def parse_pages(pages: DataFrame, id_col: str = "page_id", xml_col: str = "xml") -> DataFrame:
    """(page_id, title, ns, redirect_title, revised_at, text, malformed)."""
    p = pages.select(id_col, F.from_xml(F.col(xml_col), PAGE_SCHEMA, XML_OPTIONS).alias("p"))
    return p.select(
        id_col,
        F.col("p.title").alias("title"),
        F.col("p.ns").alias("ns"),
        F.col("p.redirect._title").alias("redirect_title"),
        F.col("p.revision.timestamp").alias("revised_at"),
        F.coalesce(F.col("p.revision.text._VALUE"), F.lit("")).alias("text"),
        (F.col("p._corrupt").isNotNull() | F.col("p").isNull()).alias("malformed"),
    )


def well_formed(parsed: DataFrame) -> DataFrame:
    return parsed.filter(~F.col("malformed")).drop("malformed")


def articles(parsed: DataFrame) -> DataFrame:
    """Real articles: main namespace, not a redirect, non-empty text, not a disambiguation page."""
    ok = well_formed(parsed)
    return ok.filter(
        (F.col("ns") == 0)
        & F.col("redirect_title").isNull()
        & (F.length(F.trim(F.regexp_replace("text", "^[ \\t\\n\\r\\f\\x0B]+|[ \\t\\n\\r\\f\\x0B]+$", ""))) > 0)
        & ~F.coalesce(F.col("title"), F.lit("")).endswith("(disambiguation)"))
