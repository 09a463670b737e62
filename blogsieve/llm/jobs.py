"""Jobs that run the operators on a folder of Parquet tables, configured for our corpus.

``documents`` has ``doc_id``, ``text``, ``lang`` and ``source``. ``labels`` marks some of them as
``toxic``. Jobs return one row per document, with digests in place of long values, so that two runs
can be compared cheaply.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blogsieve.llm import byte_bpe
from blogsieve.llm.block_naming import find_exact_duplicates, remove_whitespace
from blogsieve.llm.curriculum import (
    plan_mix,
    round_robin_schedules,
    assign_training_steps,
)
from blogsieve.llm.divergence import evaluate_quality
from blogsieve.llm.jaccard_join import find_near_duplicates
from blogsieve.llm.kneser_ney import KneserNeyModel
from blogsieve.llm.line_dedup import drop_repeated_lines
from blogsieve.llm.rows import text_or_empty
from blogsieve.llm.secret_scan import find_secrets
from blogsieve.llm.toxicity import ToxicityModel
from blogsieve.operators.skew import spread

# Documents scoring at or above this threshold are classified as toxic.
TOXIC_SCORE = 0.7

# Sources get overall weights of 3, 1 and 2 round-robin. The highest weight decays during training.
SOURCE_SCHEDULES = round_robin_schedules((4, 3, 2), (0.5, 1, 1.5), (1.5, 2, 2.5))
MIX_VOLUME, MAX_EPOCHS = 1.5, 2


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from the folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _read_documents(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return spread(read_table(spark, folder, "documents")).select(
        "doc_id", "text", *columns
    )


def _is_held_out(num_folds: int, fold: int) -> Column:
    """Return whether a row's id hashes to the held-out fold. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def document_perplexity(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with a trigram model trained on six of seven folds."""
    docs = _read_documents(spark, folder).withColumn("held_out", _is_held_out(7, 2))
    model = KneserNeyModel.train(docs.filter("NOT held_out"), order=3)
    scored = model.score(docs).withColumn(
        "train_tokens", F.lit(model.train_tokens).cast("long")
    )
    count_columns = ["n_tokens", "n_known", "train_tokens"]
    return scored.select(
        "doc_id", "held_out", *count_columns, "base_score", "score", "perplexity"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words sampled from each document and the first training step to use it."""
    plan = plan_mix(
        _read_documents(spark, folder, "source"),
        SOURCE_SCHEDULES,
        MIX_VOLUME,
        MAX_EPOCHS,
    )
    steps = assign_training_steps(plan.select("row_key", "positions"))
    first_steps = steps.groupBy("row_key").agg(F.min("step").alias("first_step"))
    return plan.join(first_steps, "row_key", "left").select(
        "doc_id", "size", "source_size", "target", "taken", "source", "first_step"
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate each document's quality against the histograms of all documents in its language."""
    return evaluate_quality(_read_documents(spark, folder, "lang")).drop("text", "lang")


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines within an edit distance of three from an earlier line."""
    return drop_repeated_lines(_read_documents(spark, folder))


def build_toxicity_model(
    spark: SparkSession, docs: DataFrame, folder: str
) -> ToxicityModel:
    """Train a model on two thirds of the folder's ``labels``, holding out the rest for evaluation."""
    return ToxicityModel.train(
        docs, read_table(spark, folder, "labels").filter(~_is_held_out(3, 1))
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity and report the toxic spans."""
    docs = _read_documents(spark, folder)
    return (
        build_toxicity_model(spark, docs, folder)
        .score(docs)
        .select(
            "doc_id",
            _is_held_out(3, 1).alias("held_out"),
            "score",
            (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"),
            "toxic_words",
            "spans",
        )
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents whose four-word shingles have a Jaccard similarity of at least 0.85."""
    return find_near_duplicates(
        _read_documents(spark, folder), width=4, threshold=0.85
    ).drop("text")


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document, returning digests to verify the round trip is lossless."""
    encoded = byte_bpe.encode(_read_documents(spark, folder), packed=True).drop("text")
    return byte_bpe.decode(encoded).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with a count for each known kind."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    known_kinds = ["assign", "access", "hex"]
    return find_secrets(_read_documents(spark, folder)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in known_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*known_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that are identical ignoring whitespace, and flag the one to keep per group."""
    digest = F.sha2(remove_whitespace(text_or_empty()), 256)
    grouped = find_exact_duplicates(
        _read_documents(spark, folder).withColumn("text_sha256", digest)
    )
    return grouped.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
