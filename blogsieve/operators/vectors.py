"""Deduplicated sparse vector representations of documents."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blogsieve.operators.ranking import top_per_group
from blogsieve.operators.skew import fits_broadcast, join_lookup, salted_join
from blogsieve.operators.tfidf import WeightedCorpus
from blogsieve.session import materialize, materialize_partitioned

# Cosines are quantized to this step for comparison, so summation order cannot affect results.
COSINE_STEP = 1e-9

_VECTORS_PER_ANCHOR = 256

# Assumed join fan-out per duplicate, used to decide whether a vector needs salting.
_PARTNERS_PER_COPY = 1000


def postings(vectors: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode vectors to one row per ``term`` with a non-zero ``weight`` and index ``place``."""
    entries = F.posexplode(F.arrays_zip("terms", "weights")).alias("place", "entry")
    return (
        vectors.select(*passthrough_cols, entries)
        .selectExpr(
            *passthrough_cols, "place", "entry.terms AS term", "entry.weights AS weight"
        )
        .filter("weight != 0")
    )


def apply_prefix_filter(vectors: DataFrame, min_cosine: Column) -> DataFrame:
    """Truncate each vector to a prefix of rare terms that any match must overlap.

    The dropped suffix of common terms has a relative norm below ``min_cosine``, so by the
    Cauchy-Schwarz inequality it cannot reach that similarity on its own.
    """
    max_suffix_sq_norm = F.pow(
        F.greatest(min_cosine - COSINE_STEP, F.lit(0.0)) * F.col("norm"), 2
    )

    def accumulate_prefix(acc: Column, weight: Column) -> Column:
        slack = acc["left"] - weight * weight
        return F.struct(
            slack.alias("left"), (acc["kept"] + (slack < 0).cast("int")).alias("kept")
        )

    initial = F.struct(max_suffix_sq_norm.alias("left"), F.lit(0).alias("kept"))
    return (
        vectors.withColumn(
            "kept",
            F.aggregate(F.reverse("weights"), initial, accumulate_prefix)["kept"],
        )
        .withColumns(
            {name: F.slice(name, 1, F.col("kept")) for name in ("terms", "weights")}
        )
        .drop("kept")
    )


def _deduplicate_by_fingerprint(
    documents: DataFrame, fingerprint_cols: list[str]
) -> DataFrame:
    """Keep the document with the lowest ``id`` per fingerprint, with the group size as ``copies``.

    ``documents`` is already in bounded partitions by ``id`` and is not reshuffled. Only
    fingerprints and ids are shuffled, and a task's hash table has no more ids than its documents.
    """
    grouped = documents.groupBy(*fingerprint_cols)
    min_ids = grouped.agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    min_ids = materialize(min_ids.drop(*fingerprint_cols))
    # A null id never matches in the join. That document is kept only if it has no duplicates.
    copies = F.when(F.isnull("id"), min_ids.filter("id IS NULL").count()).otherwise(
        F.col("copies")
    )
    joined = documents.join(min_ids.hint("shuffle_hash"), "id", "left").withColumn(
        "copies", copies
    )
    return joined.filter("copies > 0")


@dataclass(frozen=True)
class DistinctVectors:
    """The deduplicated weight vectors of a corpus, so that duplicate texts are compared once.

    ``members`` maps each document ``id`` to its ``vector`` id. ``vectors`` has one row per vector:
    the lowest document ``id``, the number of ``copies``, the ids of its ``terms`` from rarest to
    most common, their ``weights``, the ``norm`` and an ``anchor``.

    The anchor is a blocking key: a hash of the highest-weighted term that also occurs in other
    documents, which similar vectors often share. Common terms are salted across several anchors
    to keep blocks small.
    """

    members: DataFrame
    vectors: DataFrame

    @classmethod
    def of(cls, corpus: WeightedCorpus) -> "DistinctVectors":
        """Vectorize and deduplicate all documents, including empty ones."""
        entry = F.when(
            F.col("term_id").isNotNull(), F.struct("df", "term_id", "weight")
        )
        aggregated = corpus.per_document(
            F.sort_array(F.collect_list(entry)).alias("entries"),
            F.expr("max(struct(df > 1, weight, xxhash64(term) AS hash, df))").alias(
                "heaviest"
            ),
        )
        fingerprint_cols = ["high_bits", "low_bits"]
        documents = materialize_partitioned(
            aggregated.selectExpr(
                f"`{corpus.key}` AS id",
                "entries.term_id AS terms",
                "entries.weight AS weights",
                "heaviest",
            ).selectExpr(
                "*",
                "xxhash64(terms, weights) AS high_bits",
                "xxhash64(weights, terms) AS low_bits",
            )
        )
        n_anchors_sql = f"ceil(heaviest.df / {_VECTORS_PER_ANCHOR})"
        vectors = materialize(
            _deduplicate_by_fingerprint(documents, fingerprint_cols).selectExpr(
                "* EXCEPT (heaviest)",
                "monotonically_increasing_id() AS vector",
                "sqrt(aggregate(weights, 0D, (total, weight) -> total + weight * weight)) AS norm",
                f"xxhash64(heaviest.hash, pmod(xxhash64(id), {n_anchors_sql})) AS anchor",
            )
        )
        members = join_lookup(
            documents.select("id", *fingerprint_cols),
            vectors.select("vector", *fingerprint_cols),
            fingerprint_cols,
            loads=vectors,
            load="copies",
            spread_by=["id"],
        )
        return cls(
            materialize(members.select("id", "vector")), vectors.drop(*fingerprint_cols)
        )

    @property
    def nonzero(self) -> DataFrame:
        """The vectors with a non-zero norm, for which cosine similarity is defined."""
        return self.vectors.filter("norm > 0")

    def first_members(self, k: int) -> DataFrame:
        """Return the ``k`` lowest document ids per vector, with a 1-based rank in ``place``."""
        return top_per_group(self.members, ["vector"], ["id"], k, "place")

    def to_documents(self, results: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``results``, which has a few rows per ``vector``, back to each document ``id``."""
        salt_options = {"loads": self.vectors, "load": "copies", "spread_by": ["id"]}
        joined = join_lookup(
            self.members, materialize(results), ["vector"], how, **salt_options
        )
        return joined.drop("vector")

    def to_document_pairs(self, pairs: DataFrame) -> DataFrame:
        """Expand (``vector``, ``other_vector``) pairs into (``id``, ``other_id``) pairs.

        The pairs are not shuffled if ``members`` can be broadcast and the join fan-out is low.
        """
        max_copies = self.vectors.agg(F.max("copies")).first()[0] or 0
        use_broadcast = max_copies <= _PARTNERS_PER_COPY and fits_broadcast(
            self.members
        )
        for id_col, vector_col in (("id", "vector"), ("other_id", "other_vector")):
            members = self.members.toDF(id_col, vector_col)
            if use_broadcast:
                pairs = pairs.join(F.broadcast(members), vector_col)
            else:
                loads = self.vectors.selectExpr(
                    f"vector AS {vector_col}", f"copies * {_PARTNERS_PER_COPY} AS count"
                )
                pairs = salted_join(
                    members, pairs, [vector_col], loads=loads, spread_by=[id_col]
                )
        return pairs.drop("vector", "other_vector")
