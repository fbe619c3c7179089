"""Reader for the approved shared parameter registry, a UTF-16LE TSV with variable field counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.functions.text import strip_white_space

ENCODING = "UTF-16LE"
# CRLF encoded as UTF-16LE. Spark's text source splits on raw bytes without decoding them.
LINE_ENDING = "\r\0\n\0"
_PARAMETER_TAG = "PARAM"


def read_registry_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a registry file, or a folder of them, into a decoded ``line_text`` column.

    A bare CR or LF also ends a line. A byte-order mark is not stripped from the first line.
    """
    raw_df = spark.read.text(path, lineSep=LINE_ENDING)
    text = F.decode(F.col("value").cast("binary"), ENCODING)
    return raw_df.select(F.explode(F.split(text, r"[\r\n]")).alias("line_text"))


def registered_parameters(lines: DataFrame) -> DataFrame:
    """Parse ``guid`` and ``name`` from each parameter line, keeping duplicates.

    Quotes are treated as literal characters. Empty fields stay empty and missing fields are null.
    """
    fields = F.split(strip_white_space(F.col("line_text")), "\t")
    return lines.filter(F.get(fields, 0) == _PARAMETER_TAG).select(
        F.get(fields, 1).alias("guid"), F.get(fields, 2).alias("name")
    )


def read_registry(spark: SparkSession, path: str) -> DataFrame:
    """Read the approved shared parameters from a registry file."""
    return registered_parameters(read_registry_lines(spark, path))
