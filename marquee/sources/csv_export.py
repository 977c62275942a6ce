"""The raw catalog export as CSV text.

Exports quote every value and double inner quotes; a missing value is an
empty unquoted field. Reading keeps every column as text, takes column names
from the header, trims nothing and keeps line breaks inside quoted values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _quoted(value: Column) -> Column:
    return F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))


def write_csv_text(df: DataFrame, path: str) -> None:
    """Write the text columns of ``df`` as quoted CSV, each file with a header line.

    Lines are put together here because Spark's CSV writer quotes either all
    fields, missing ones included, or only those that need it.
    """
    line = F.concat_ws(",", *[F.coalesce(_quoted(F.col(f"`{name}`")), F.lit("")) for name in df.columns])
    header = F.concat_ws(",", *[_quoted(F.lit(name)) for name in df.columns])
    # The lower 33 bits of this id number the rows of a partition, which becomes one file.
    first = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) == 0
    df.select(F.when(first, F.concat(header, F.lit("\n"), line)).otherwise(line)).write.text(path)


def read_csv_text(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Read a CSV export with its header, all columns as text.

    ``multi_line`` keeps quoted line breaks inside their value; switch it off
    only for exports known to hold none, which keeps files splittable.
    """
    return (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
        .csv(path)
    )
