"""\\x01-delimited text: the exported feature-line format.

A line holds the seven identity/label columns followed by the features of
one feature spec, separated by \\x01, with null written as the empty string.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..spec import LABEL_COLUMNS, FeatureSpec

SEP = "\x01"


def _typed(text: Column, t: str) -> Column:
    """Field text to its column type; empty text is null, integer fields truncate fractions."""
    v = F.when(text != "", text)
    if t == "string":
        return v
    if t == "double":
        return v.try_cast("double")
    return v.try_cast("double").try_cast(t)


def parse_delimited(
    lines: DataFrame,
    spec: FeatureSpec,
    *,
    line_col: str = "line",
    check_width: bool = True,
    keep: tuple[str, ...] = ("ds",),
) -> DataFrame:
    """Split feature lines into columns in table order.

    Label columns get their table types; features are read as double,
    the type of the model's vector, so no exported value is truncated. With ``check_width`` every line must have exactly ``spec.line_width``
    fields, otherwise the job fails. The check sits in a filter, which
    column pruning never removes.
    """
    parts = F.split(F.col(line_col), SEP, -1)
    df = lines.withColumn("_f", parts)
    if check_width:
        width = spec.line_width
        df = df.where(
            F.when(
                F.size("_f") != width,
                F.raise_error(F.concat(
                    F.lit(f"feature line has wrong field count (expected {width}): "),
                    F.size("_f").cast("string"),
                )),
            ).otherwise(F.lit(True))
        )
    n_labels, table = len(LABEL_COLUMNS), spec.table_columns()
    # one function over all features: code that has a part for each of them is too long to be compiled well
    df = df.withColumn("_v", F.transform(F.slice("_f", n_labels + 1, len(table) - n_labels), lambda text: _typed(text, "double")))
    cols = [
        (_typed(F.col("_f")[i], t) if i < n_labels else F.col("_v")[i - n_labels]).alias(n)
        for i, (n, t) in enumerate(table)
    ]
    kept = [k for k in keep if k in lines.columns]
    return df.select(*cols, *kept)


def read_delimited(spark: SparkSession, path: str, spec: FeatureSpec, check_width: bool = True) -> DataFrame:
    """Read \\x01-delimited text files at ``path`` (any directory layout) into typed columns."""
    lines = spark.read.text(path).withColumnRenamed("value", "line")
    return parse_delimited(lines, spec, check_width=check_width, keep=())


def to_line(df: DataFrame, columns: list[str] | None = None) -> Column:
    """One \\x01-joined line per row: null is empty, line breaks and \\x01 in values become a space."""
    names = columns or df.columns
    fields = [
        F.coalesce(F.regexp_replace(F.col(c).cast("string"), "\r\n|[\r\n\x01]", " "), F.lit(""))
        for c in names
    ]
    return F.concat_ws(SEP, *fields)


def write_delimited(df: DataFrame, path: str, columns: list[str] | None = None) -> int:
    """Replace directory ``path`` with one \\x01-delimited line per row; return the line count.

    The count is taken from the written files, so it reports what landed.
    """
    df.select(to_line(df, columns).alias("value")).write.mode("overwrite").text(path)
    return df.sparkSession.read.text(path).count()
