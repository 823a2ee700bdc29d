"""File sources for Structured Streaming."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lendwatch.sources.feeds import CSV_OPTIONS


def read_file_stream(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    file_format: str = "parquet",
    max_files_per_trigger: int | None = None,
    multiline: bool = True,
) -> DataFrame:
    """Stream files from a directory and its subdirectories using an explicit schema.

    Files must appear atomically, so deliver them by moving them into the directory. A CSV header
    that does not match the schema's columns in order fails the query instead of being misread.

    With `multiline`, quoted values may contain line breaks, but each file is read by a single task
    and must use consistent line endings. Without it, files are splittable and may mix line endings.
    """
    reader = (
        spark.readStream.format(file_format)
        .schema(schema)
        .options(recursiveFileLookup=True)
    )
    if file_format == "csv":
        reader = reader.options(**CSV_OPTIONS, multiLine=multiline)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(source_dir)
