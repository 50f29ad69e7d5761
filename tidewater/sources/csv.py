"""Headered CSV export and ingest with declared schemas.

Export writes every column as text with nulls as empty fields; empty
strings are quoted so they stay distinct from nulls, and white space is
written as is.  Ingest reads every field as text under the declared column
names, turns empty fields and the tokens ``NA`` and ``NaN`` into nulls and
casts to the declared types.  Rows with a field that does not parse are
counted in the same pass, and any such row fails the job -- none is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.session import written

NULL_TOKENS = ("", "NA", "NaN")

_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str, null_token: str = "") -> None:
    """Write a headered CSV folder, replacing any earlier one."""
    (df.write.mode("overwrite").options(**_OPTIONS)
     .option("nullValue", null_token).option("emptyValue", '""')
     .csv(path))


def fields_span_lines(spark: SparkSession, path: str) -> bool:
    """Whether a quoted field holds a line break: its first line has an odd number of quotes.

    Files without such fields can be split, so that large ones are read by many tasks.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return not spark.read.text(path).where(quotes % 2 == 1).isEmpty()


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType,
                   null_tokens=NULL_TOKENS) -> DataFrame:
    """Read a headered CSV folder with a declared schema.

    The typed rows are written as Parquet, and bad rows are counted on the way;
    a ValueError names their number.  Every field is first read as text, so the
    reader cannot silently turn a bad value into null.
    """
    text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields]
                               + [T.StructField("_corrupt", T.StringType())])
    raw = (spark.read.options(**_OPTIONS).option("mode", "PERMISSIVE")
           .option("multiLine", fields_span_lines(spark, path))
           .option("columnNameOfCorruptRecord", "_corrupt")
           .option("nullValue", "\u0000never\u0000").option("emptyValue", "")
           .schema(text_schema).csv(path))
    cols = []
    problems = F.col("_corrupt").isNotNull()
    for f in schema.fields:
        txt = F.col(f.name)
        is_null = txt.isNull() | txt.isin(*null_tokens) if null_tokens else txt.isNull()
        if isinstance(f.dataType, T.StringType):
            typed = F.when(~is_null, txt)
        else:
            typed = F.when(~is_null, txt.try_cast(f.dataType))
            problems = problems | (~is_null & typed.isNull())
        cols.append(typed.alias(f.name))
    seen = Observation()
    checked = raw.select(*cols, problems.alias("_bad")).observe(seen, F.count_if("_bad").alias("failed"))
    table = written(checked.drop("_bad"), "csv_rows")
    if seen.get["failed"]:
        raise ValueError(f"{seen.get['failed']} rows of {path} failed to parse")
    return table
