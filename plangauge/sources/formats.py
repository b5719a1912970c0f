"""File formats for storing results. Both round-trip rows losslessly."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source with matching options for writing and reading."""

    source: str
    write_options: Mapping[str, str] = field(default_factory=dict)
    read_options: Mapping[str, str] = field(default_factory=dict)

    def write(self, df: DataFrame, path: str) -> None:
        """Write a new directory of part files. File name order preserves the input's sort order."""
        df.write.format(self.source).options(**self.write_options).save(path)

    def read(
        self, spark: SparkSession, path: str, schema: StructType | None = None
    ) -> DataFrame:
        """Read a file or directory, taking the columns from the files if no schema is given."""
        return spark.read.load(path, self.source, schema, **self.read_options)


# RFC 4180 in UTF-8 with a header. Spark's defaults would trim whitespace and use backslash escapes.
_CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}
_CSV_WRITE_OPTIONS = {
    **_CSV_DIALECT,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
_CSV_READ_OPTIONS = {
    **_CSV_DIALECT,
    "multiLine": "true",
    "mode": "FAILFAST",
    "enforceSchema": "false",
    # Null is written as an empty field and an empty string as "". The reader distinguishes them
    # only if its nullValue is a sentinel that never appears in the data.
    "nullValue": f"null-{uuid.uuid4().hex}",
}

FORMATS = {
    "parquet": FileFormat("parquet"),
    "csv": FileFormat("csv", _CSV_WRITE_OPTIONS, _CSV_READ_OPTIONS),
}
