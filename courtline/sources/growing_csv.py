"""A CSV file that grows by new rows only and gives every value back as it was.

The file is a folder: ``header.csv`` holds the one header, and each run adds parts without one, so
``cat header.csv part-*`` is a single CSV file and no task has to write it whole.  Line breaks inside texts are written as ``\\n`` and
``\\r``, backslashes doubled and nulls as ``\\N``.  So each row is one line, and Spark can split large parts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampType

LAYOUT = {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
NULL, BROKEN = "\\N", "_line"


def _written(column: str, kind) -> Column:
    text = F.date_format(column, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX") if isinstance(kind, TimestampType) else F.col(column).cast("string")
    for plain, mark in (("\\", "\\\\"), ("\n", "\\n"), ("\r", "\\r")):
        text = F.replace(text, F.lit(plain), F.lit(mark))
    return F.coalesce(text, F.lit(NULL)).alias(column)


def _text(column: str) -> Column:
    # Doubled backslashes are split off first, so that what follows one is not taken for a mark.
    def breaks(part):
        return F.replace(F.replace(part, F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r"))
    held = F.coalesce(F.col(column), F.lit(""))
    return F.when(held != NULL, F.array_join(F.transform(F.split(held, r"\\\\"), breaks), "\\"))


def read_rows(spark: SparkSession, folder: str, schema: StructType) -> tuple[DataFrame, DataFrame]:
    """The file's rows with the types of ``schema``, and apart from them the lines that do not fit it."""
    texts = StructType()
    for name in schema.names:
        texts = texts.add(name, "string")
    lines = (spark.read.schema(texts.add(BROKEN, "string")).options(**LAYOUT, columnNameOfCorruptRecord=BROKEN, columnPruning=False)
             .option("pathGlobFilter", "part-*").csv(folder))
    texts_of = {name: _text(name) for name in schema.names}
    values = {f.name: texts_of[f.name].try_cast(f.dataType) for f in schema.fields}
    fits = F.col(BROKEN).isNull()
    for name in schema.names:
        fits = fits & (values[name].isNotNull() | texts_of[name].isNull())
    return (lines.filter(fits).select(*[values[n].alias(n) for n in schema.names]),
            lines.filter(~fits).select(F.coalesce(BROKEN, F.concat_ws(",", *schema.names)).alias("line")))


def append_rows(rows: DataFrame, folder: str) -> None:
    """Add to the file in ``folder`` those ``rows`` that it does not hold yet, null being equal to null.

    A run that was cut short is completed by the next one, which adds only what is missing."""
    spark = rows.sparkSession
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/header.csv")
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.exists(path):
        rows = rows.subtract(read_rows(spark, folder, rows.schema)[0])
    else:
        header = files.create(path, False)
        header.write(bytearray((",".join(rows.columns) + "\n").encode()))
        header.close()
    (rows.select(*[_written(f.name, f.dataType) for f in rows.schema.fields])
     .write.mode("append").options(**LAYOUT, quoteAll=True, emptyValue="").csv(folder))
