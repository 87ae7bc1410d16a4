"""What the corpus operators share: table access and word splitting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


# One byte for each byte of a UTF-8 text: A-Z in lower case, and a space for every ASCII
# character that is neither letter nor digit.  Bytes of non-ASCII characters stay.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
    for b in range(256))


BATCH_ROWS = 2_000


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One of the corpus tables.

    Texts can be long, so the session hands Python functions at most ``BATCH_ROWS`` rows at a time from now
    on.  This bounds the memory of the Python workers; a lower setting stays.
    """
    rows = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(rows)) <= BATCH_ROWS:
        spark.conf.set(rows, str(BATCH_ROWS))
    return spark.read.parquet(f"{folder}/{name}.parquet")
