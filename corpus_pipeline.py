"""Corpus preprocessing pipeline: toxicity filtering, line dedup, near-dedup and sequence packing.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All
stages except the last preserve their input columns, including any extra ones. Every stage returns
an empty DataFrame for empty input.
"""

from argparse import ArgumentParser
from collections.abc import Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from lendwatch.llm import queries
from lendwatch.llm.line_dedup import drop_duplicate_lines
from lendwatch.llm.packing import pack_documents
from lendwatch.llm.simhash import SimHashConfig, drop_near_duplicates
from lendwatch.llm.toxicity import predict_toxicity
from lendwatch.session import build_session
from lendwatch.sources import filesystem
from lendwatch.sources.scratch import new_scratch_path, staging


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with toxicity below 0.5, using a model trained on the labels in `sf_dir`.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    model = queries.train_toxicity_model(spark, sf_dir)
    return docs.filter(
        predict_toxicity(col("text"), model)["score"] < queries.TOXICITY_THRESHOLD
    )


def clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines within edit distance 2 of an earlier line, and recompute `n_chars`.

    A document is dropped only if deduplication leaves it blank. Texts that were already null or
    blank are unchanged, and duplicate rows are cleaned identically.
    """
    return drop_duplicate_lines(docs).withColumn("n_chars", length("text").cast("long"))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Duplicate rows share a cluster, as do all null and blank texts.
    """
    return drop_near_duplicates(docs, SimHashConfig(shingle_words=3, max_distance=2))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning one row per segment with its tokens.

    A null or empty text becomes a single EOS token. Every row is packed, including duplicates.
    """
    sequences = pack_documents(
        docs, queries.get_tokenizer_path(queries.BYTE_TOKENIZER_FILE)
    )
    return queries.unpack_with_checksums(sequences)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", clean_lines),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the written segments.

    Output goes to `out_dir`, which must not exist yet and defaults to a new scratch path. Each
    intermediate table stays in the scratch directory until the next stage has written its output.
    """
    out_dir = out_dir or new_scratch_path(spark, "corpus")
    if filesystem.exists(spark, out_dir):
        raise FileExistsError(f"{out_dir} exists already")
    *cleaning_steps, final_step = (step for _, step in STAGES)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    with ExitStack() as output_stack:
        for step in cleaning_steps:
            input_stack = output_stack.pop_all()
            with input_stack:
                write_staging = output_stack.enter_context(staging(spark))
                docs = write_staging(step(spark, docs, sf_dir))
        final_step(spark, docs, sf_dir).write.parquet(out_dir)
    return spark.read.parquet(out_dir)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line, or through `spark-submit`."""
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("out_dir", help="a new folder for the packed pieces")
    options = parser.parse_args(argv)
    run(build_session("lendwatch-corpus"), options.tables, options.out_dir)


if __name__ == "__main__":
    main()
