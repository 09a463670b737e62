"""Term counts, vocabularies and TF-IDF weights in long format.

*Documents* are rows with an ``array<string>`` column ``keywords``; their other columns are
passed through. The vocabulary remains a distributed table and has no size limit.
"""

import math
from dataclasses import dataclass

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blogsieve.functions.text import count_terms
from blogsieve.operators.ranking import add_row_number
from blogsieve.operators.skew import (
    MAX_TASKS,
    get_core_count,
    fits_broadcast,
    skew_aware_join,
)
from blogsieve.session import materialize

IDF_MODES = ("smooth", "floor", "collection")
HASH_BUCKETS = 1 << 20

# Number of weights a task can sort by document in memory, at about 100 bytes each.
_WEIGHTS_PER_TASK = 1_000_000

_JSON_OPTIONS = {"mode": "FAILFAST", "maxStringLen": str(2**31 - 1)}


def _pack_term_counts(documents: DataFrame) -> DataFrame:
    return documents.withColumn("keywords", count_terms("keywords"))


def _explode_term_counts(bags: DataFrame) -> DataFrame:
    # With plain inline, the optimizer infers a non-empty filter that repeats the tokenisation.
    counts = bags.select("*", F.inline_outer("keywords"))
    return counts.filter("term IS NOT NULL").drop("keywords")


def term_frequency(documents: DataFrame) -> DataFrame:
    """Return one row per document and distinct ``term`` with its count ``tf``. Does not shuffle."""
    return _explode_term_counts(_pack_term_counts(documents))


def vocabulary(term_counts: DataFrame, *group_cols: str) -> DataFrame:
    """Compute each term's document frequency ``df`` and collection frequency ``cf``."""
    return term_counts.groupBy(*group_cols, "term").agg(
        F.count("*").alias("df"), F.sum("tf").alias("cf")
    )


def idf(n_documents: int, mode: str = "smooth") -> Column:
    """Return a term's inverse document frequency over N documents, including empty ones.

    ``smooth`` is ln((N+1)/(df+1)), which is 0 for a term in every document. ``floor`` is
    ln(floor(N/(df+1))), or 0 if the quotient floors to 0. ``collection`` is ln((N+1)/(cf+1)).
    """
    if mode == "smooth":
        return F.log((n_documents + 1) / (F.col("df") + 1))
    if mode == "floor":
        return F.log(F.greatest(F.floor(n_documents / (F.col("df") + 1)), F.lit(1)))
    if mode == "collection":
        return F.log((n_documents + 1) / (F.col("cf") + 1))
    raise ValueError(f"Unknown IDF mode {mode!r}; choose from {IDF_MODES}.")


@dataclass(frozen=True)
class WeightedCorpus:
    """Documents, tokenised once, together with the vocabulary used to weight their terms.

    ``terms`` has one row per ``term`` with its ``df``, ``idf`` and a unique numeric ``term_id``.
    """

    key: str
    bags: DataFrame
    terms: DataFrame
    is_own_vocabulary: bool = True

    @classmethod
    def of(
        cls, documents: DataFrame, id_col: str, idf_mode: str = "smooth"
    ) -> "WeightedCorpus":
        """Build a corpus with a vocabulary fitted on ``documents``. ``id_col`` must be unique."""
        bags = materialize(_pack_term_counts(documents))
        terms = vocabulary(_explode_term_counts(bags)).withColumns(
            {
                "idf": idf(bags.count(), idf_mode),
                "term_id": F.monotonically_increasing_id(),
            }
        )
        return cls(id_col, bags, materialize(terms.drop("cf")))

    @classmethod
    def against(
        cls, documents: DataFrame, id_col: str, terms: DataFrame
    ) -> "WeightedCorpus":
        """Build a corpus using another corpus's ``terms``, ignoring out-of-vocabulary words."""
        bags = materialize(_pack_term_counts(documents))
        if not fits_broadcast(terms):
            # Prune a large vocabulary to avoid shuffling it for only a few documents.
            used_terms = materialize(
                _explode_term_counts(bags).select("term").distinct()
            )
            if fits_broadcast(used_terms):
                terms = materialize(
                    terms.join(F.broadcast(used_terms), "term", "left_semi")
                )
        return cls(id_col, bags, terms, is_own_vocabulary=False)

    def _weigh(self, counts: DataFrame, how: str, **options) -> DataFrame:
        load_options = (
            {"loads": self.terms, "load": "df"} if self.is_own_vocabulary else {}
        )
        joined = skew_aware_join(
            counts,
            self.terms,
            ["term"],
            "df",
            how,
            spread_by=[self.key],
            **load_options,
            **options,
        )
        passthrough_cols = [name for name in self.bags.columns if name != "keywords"]
        weight = (F.col("tf") * F.col("idf")).alias("weight")
        return joined.select(*passthrough_cols, "term", "term_id", "tf", "df", weight)

    def weights(self) -> DataFrame:
        """Return one row per document and term, with ``tf``, ``df`` and ``weight`` = tf * idf."""
        return self._weigh(_explode_term_counts(self.bags), "inner")

    def per_document(self, *aggregates: Column) -> DataFrame:
        """Aggregate weights per document. Empty documents and unknown terms appear as null rows.

        Documents are split into bounded partitions before being exploded, so their weights don't
        spill. Terms are shuffled as JSON because Spark adds an offset and padding to each element
        of a string array.
        """
        n_weights = self.bags.agg(F.sum(F.array_size("keywords"))).first()[0] or 0
        n_partitions = max(
            math.ceil(n_weights / _WEIGHTS_PER_TASK), get_core_count(self.bags)
        )

        def repartition(df: DataFrame) -> DataFrame:
            return df.repartition(min(n_partitions, MAX_TASKS), self.key)

        serialized = F.expr("struct(to_json(keywords.term) AS term, keywords.tf AS tf)")
        bags = repartition(self.bags.withColumn("keywords", serialized))
        terms = F.from_json("keywords.term", "array<string>", _JSON_OPTIONS)
        entries = F.inline_outer(F.arrays_zip(terms, "keywords.tf")).alias("term", "tf")
        weights = self._weigh(
            bags.select("*", entries).drop("keywords"), "left", deal=repartition
        )
        masked_cols = {
            name: F.when(F.isnotnull("term_id"), F.col(name)) for name in ("term", "tf")
        }
        return weights.withColumns(masked_cols).groupBy(self.key).agg(*aggregates)

    def norms(self) -> DataFrame:
        """Compute each document's ``n_terms``, Euclidean ``norm`` and ``weight_sum``."""
        weight = F.coalesce("weight", F.lit(0.0))
        return self.per_document(
            F.count("term").alias("n_terms"),
            F.sqrt(F.sum(weight * weight)).alias("norm"),
            F.sum(weight).alias("weight_sum"),
        )


def bag_of_words(documents: DataFrame, id_col: str) -> tuple[DataFrame, DataFrame]:
    """Return sparse binary vectors and the vocabulary, indexed from 0 in code point order.

    Each vector is stored as ``term_indices``, the ascending indices of its non-zero entries.
    """
    term_sets = materialize(
        documents.select(id_col, F.array_distinct("keywords").alias("terms"))
    )
    doc_terms = term_sets.select(id_col, F.explode("terms").alias("term"))
    doc_freqs = doc_terms.groupBy("term").agg(F.count("*").alias("df"))
    vocab = add_row_number(doc_freqs, ["term"], "term_index")
    salt_options = {"loads": vocab, "load": "df", "spread_by": [id_col]}
    indexed = skew_aware_join(doc_terms, vocab, ["term"], "df", **salt_options)
    vectors = (
        indexed.unionByName(term_sets.select(id_col), allowMissingColumns=True)
        .groupBy(id_col)
        .agg(F.sort_array(F.collect_list("term_index")).alias("term_indices"))
    )
    return vectors, vocab.select("term_index", "term", "df")


def hashed_counts(
    documents: DataFrame, id_col: str, n_buckets: int = HASH_BUCKETS
) -> DataFrame:
    """Compute ``tf`` per document and MurmurHash3 ``bucket``, without a vocabulary or a shuffle."""
    hashing_tf = HashingTF(
        inputCol="keywords", outputCol="vector", numFeatures=n_buckets
    )
    vectors = hashing_tf.transform(documents).select(
        id_col, F.unwrap_udt("vector").alias("vector")
    )
    entries = F.inline(F.arrays_zip("vector.indices", "vector.values")).alias(
        "bucket", "tf"
    )
    return vectors.select(id_col, entries).withColumn("tf", F.col("tf").cast("long"))
