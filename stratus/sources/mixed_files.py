"""Parquet files of one dataset whose columns and types differ from file to file, some of them damaged.

Every file is opened once, in a task, and read to its end with the checksums of its pages. That tells
which ones are damaged and which columns the others have. Files with the same columns are then
scanned together, strictly, and the scans are stacked by column name.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus.operators.deliveries import union_batches


def _read_through(content: pa.Buffer) -> tuple[int, str]:
    """Rows and columns of one file; raises if any part of it can't be read."""
    file = pq.ParquetFile(pa.BufferReader(content), page_checksum_verification=True)
    rows = 0
    for group in range(file.num_row_groups):
        rows += len(file.read_row_group(group))
    return rows, ", ".join(f"{f.name} {f.type}" for f in file.schema_arrow)


def inspect_files(spark: SparkSession, folder: str, report_path: str) -> DataFrame:
    """Read every Parquet file under ``folder`` to its end; one row each, stored under ``report_path``.

    ``rows`` and ``columns`` describe a whole file; ``error`` says what is wrong with a damaged one. A task holds the
    files of one partition of the listing in memory, so files should stay below a few hundred MB.
    """

    def opened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content")):
                try:
                    rows, columns, error = *_read_through(content.as_buffer()), None
                except (pa.ArrowException, OSError) as e:
                    rows, columns, error = None, None, str(e)
                yield pa.RecordBatch.from_pylist([{"path": path.as_py(), "rows": rows, "columns": columns, "error": error}], schema)

    schema = pa.schema([("path", pa.string()), ("rows", pa.int64()), ("columns", pa.string()), ("error", pa.string())])
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").load(folder)
    files.select("path", "content").mapInArrow(opened, "path string, rows long, columns string, error string").write.parquet(report_path)
    return spark.read.schema("path string, rows long, columns string, error string").parquet(report_path)


def read_whole_files(report: DataFrame, schema: T.StructType) -> DataFrame:
    """The rows of all undamaged files of a report, with the columns and types of ``schema``.

    A column that only some files have is NULL for the others. Raises ``ValueError`` naming every column that no file has.
    """
    spark = report.sparkSession
    kinds = report.where("error is null").groupBy("columns").agg(F.collect_list("path").alias("paths")).orderBy("columns").collect()
    if not kinds:
        return spark.createDataFrame([], schema)
    batches = []
    for kind in kinds:
        scan = spark.read.parquet(*kind["paths"])
        batches.append(scan.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields if f.name in scan.columns]))
    rows = union_batches(*batches)
    missing = [f.name for f in schema.fields if f.name not in rows.columns]
    if missing:
        raise ValueError(f"no file has the required columns: {', '.join(missing)}")
    return rows.select(*schema.fieldNames())
