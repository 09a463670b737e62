"""From raw documents to tokens in training order.

Each stage reads the full output of the previous stage, and its result is written as Parquet.
``sf_dir`` is the directory containing the ``documents`` and ``labels`` tables.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blogsieve.llm import byte_bpe, jobs
from blogsieve.llm.block_naming import drop_exact_duplicates
from blogsieve.llm.curriculum import mix_documents
from blogsieve.llm.jaccard_join import drop_near_duplicates
from blogsieve.llm.rows import AliasedColumns
from blogsieve.operators.skew import spread
from blogsieve.session import build_session, new_shared_path
from blogsieve.sources.folders import Folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels. Null texts are kept."""
    passthrough = AliasedColumns(docs)
    scored_df = jobs.build_toxicity_model(spark, docs, sf_dir).score(
        spread(docs).select(*passthrough.hidden, "text")
    )
    return passthrough.restore(scored_df.filter(F.col("score") < jobs.TOXIC_SCORE))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalised text, treating null and blank texts as equal."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard >= 0.8 on 5-word shingles)."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents to match the source weights, in training order.

    Repeated documents keep their id, and documents without words are dropped.
    """
    passthrough = AliasedColumns(docs)
    input_df = docs.select(*passthrough.hidden, "doc_id", "text", "source")
    return passthrough.restore(
        mix_documents(input_df, jobs.SOURCE_SCHEDULES, jobs.MIX_VOLUME, jobs.MAX_EPOCHS)
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its ``token_ids``; ``round_trip`` flags whether they decode to it.

    Spark does not guarantee file read order, so ``training_order`` records each row's position
    in the mix.
    """
    position = F.struct(
        F.substring_index(F.input_file_name(), "/", -1).alias("file"),
        F.input_file_block_start().alias("block"),
        F.monotonically_increasing_id().alias("row"),
    )
    return byte_bpe.encode(
        docs.withColumn("training_order", position), verify=True
    ).drop("text")


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix_sources),
    ("tokenisation", tokenise),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and return the final result.

    Each stage writes to a subdirectory of ``output``, which defaults to a new directory in shared
    storage. After a failure, rerun with the same ``output`` to resume from the last completed stage.
    """
    folder = Folder(spark, output or new_shared_path(spark, "pipeline"))
    docs = jobs.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_output = folder.publish(
            name, lambda dest: stage(spark, docs, sf_dir).write.parquet(dest.path)
        )
        docs = spark.read.parquet(stage_output.path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--data", required=True, help="folder with the input tables")
    parser.add_argument(
        "--output", required=True, help="folder for the stages' results"
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.data, arguments.output)
