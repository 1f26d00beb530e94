"""Backfill helpers that replay a stored table, unchanged, through an incremental job."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import percentile_approx

from spokeslice.functions.columns import ColumnOrName, as_column
from spokeslice.runtime.folders import Folder
from spokeslice.sources.csv_files import (
    RECORDS_PER_DELIVERED_FILE,
    read_external_csv,
    write_csv,
)

# By default Spark skips files a week older than the newest it has seen, but a late file may keep its old timestamp.
_MAX_FILE_AGE = "1000000d"


@dataclass(frozen=True)
class FileFeed:
    """A streaming file source: a landing folder and the maximum files per micro-batch (``None`` for no limit).

    Files are read regardless of age. The trade-off is that the checkpoint retains every file name indefinitely.
    """

    folder: str
    files_per_batch: int | None = 1000
    fmt: str = "parquet"

    def stream(self, spark: SparkSession, schema: str) -> DataFrame:
        reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        if self.fmt == "csv":
            return read_external_csv(reader, self.folder, schema)
        return reader.load(self.folder, self.fmt, schema)


def compute_batch_size(total: int, min_batches: int) -> int:
    """Return a batch size that splits ``total`` items into ``min_batches`` batches or slightly more, if possible."""
    return max(
        1, min(math.ceil(total / min_batches), (total - 1) // max(min_batches - 1, 1))
    )


def replay_as_feed(
    df: DataFrame,
    row_count: int,
    folder: str,
    min_batches: int = 3,
    fmt: str = "parquet",
) -> FileFeed:
    """Write a table of ``row_count`` rows as a feed of at least ``min_batches`` micro-batches, without a shuffle."""
    rows_per_file = compute_batch_size(row_count, min_batches)
    if fmt == "csv":
        write_csv(
            df, folder, maxRecordsPerFile=min(rows_per_file, RECORDS_PER_DELIVERED_FILE)
        )
    else:
        df.write.format(fmt).option("maxRecordsPerFile", rows_per_file).save(folder)
    file_count = len(Folder(df.sparkSession, folder).names())
    return FileFeed(
        folder,
        min(compute_batch_size(file_count, min_batches), FileFeed.files_per_batch),
        fmt,
    )


def split_into_batches(
    df: DataFrame, sequence_column: ColumnOrName, num_batches: int = 3
) -> list[DataFrame]:
    """Split a table into consecutive ranges of roughly equal size by a non-null integer column, such as an id."""
    sequence = as_column(sequence_column)
    remaining_df = df
    batches = []
    # Quantiles are computed as doubles, which cannot distinguish large adjacent ids, so use offsets from the minimum.
    minimum = df.agg(F.min(sequence)).first()[0] or 0
    quantiles = [(i + 1) / num_batches for i in range(num_batches)]
    offsets = (
        df.agg(
            percentile_approx(sequence.cast("decimal(20,0)") - minimum, quantiles, 100)
        ).first()[0]
        or []
    )
    for offset in offsets[:-1]:
        batches.append(remaining_df.filter(sequence <= minimum + offset))
        remaining_df = df.filter(sequence > minimum + offset)
    return [*batches, remaining_df]
