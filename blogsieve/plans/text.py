"""Jobs that extract keywords, n-grams, TF-IDF weights and keyword topics from posts.

All read ``blog_posts`` and ``stop_words``. The corpus may also be JSON Lines, given as
``json:PATH``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blogsieve.functions.markup import clean_content
from blogsieve.functions.text import keywords, ngrams, remove_stop_words, tokenize
from blogsieve.operators import tfidf, topics
from blogsieve.operators.ranking import encode_by_frequency, top_per_group
from blogsieve.operators.skew import broadcast_if_small
from blogsieve.operators.tfidf import WeightedCorpus
from blogsieve.session import materialize
from blogsieve.sources.sinks import Output
from blogsieve.sources.tables import Inputs, Tables

TEXT_FIELDS = ("title", "post_content")

TITLE_NGRAM = 2
CONTENT_NGRAM = 10
KEYWORDS_PER_POST = 5


def build_post_documents(
    tables: Tables, fields: Sequence[str] = TEXT_FIELDS, carried: Sequence[str] = ()
) -> DataFrame:
    """Return ``post_id``, the ``carried`` columns and the ``keywords`` of ``fields``, in order."""
    keywords_col = keywords(fields, tables.stop_words()).alias("keywords")
    return tables.spread("blog_posts").select("post_id", *carried, keywords_col)


def raw_post_keywords(tables: Tables) -> Column:
    """Build the ``keywords`` column for raw posts, stripping markup from the content first."""
    fields = ["title", clean_content("post_content")]
    return keywords(fields, tables.stop_words()).alias("keywords")


def _add_field_keywords(tables: Tables, posts: DataFrame) -> DataFrame:
    stop_words = tables.stop_words()
    return posts.withColumns(
        {f"{name}_words": tokenize(name) for name in TEXT_FIELDS}
    ).withColumns(
        {
            f"{name}_keywords": remove_stop_words(f"{name}_words", stop_words)
            for name in TEXT_FIELDS
        }
    )


def post_keywords(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """List the tokens of each post's title and content, before and after stop word removal."""
    tables = Tables(spark, inputs)
    columns = [
        f"{name}_{suffix}" for name in TEXT_FIELDS for suffix in ("words", "keywords")
    ]
    return _add_field_keywords(tables, tables.spread("blog_posts")).select(
        "post_id", *columns
    )


def post_feature_table(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    title_ngram: int = TITLE_NGRAM,
    content_ngram: int = CONTENT_NGRAM,
) -> DataFrame:
    """Build the post feature table: author and URL indexes, keywords and n-grams.

    If ``output`` is set, the table is written to ``post_features``.
    """
    tables = Tables(spark, inputs)
    lower_author = {"author": F.lower("author")}
    # Compute indexes on a narrow table and join on the unique id, so text is shuffled at most once.
    indexes = encode_by_frequency(
        tables.read("blog_posts").withColumns(lower_author),
        "post_id",
        {"author": "author_index", "post_url": "post_url_index"},
    )
    posts = tables.spread("blog_posts").join(
        broadcast_if_small(materialize(indexes)), "post_id"
    )
    features = _add_field_keywords(tables, posts.withColumns(lower_author)).select(
        "post_id",
        "author",
        "author_index",
        "post_url_index",
        "title_keywords",
        "post_content_keywords",
        ngrams("title_keywords", title_ngram).alias("title_ngrams"),
        ngrams("post_content_keywords", content_ngram).alias("post_content_ngrams"),
        F.concat("title_keywords", "post_content_keywords").alias("important_keywords"),
    )
    sink = Output(
        tables, output, "post_feature_table", ngrams=[title_ngram, content_ngram]
    )
    return sink.deliver("post_features", features)


def ngram_counts(
    spark: SparkSession,
    inputs: Inputs,
    *,
    title_ngram: int = TITLE_NGRAM,
    content_ngram: int = CONTENT_NGRAM,
    min_occurrences: int = 2,
) -> DataFrame:
    """Count recurring keyword n-grams in titles and in content, to detect reused text."""
    tables = Tables(spark, inputs)
    ngrams_by_field = F.create_map(
        F.lit("title"),
        ngrams("title_keywords", title_ngram),
        F.lit("post_content"),
        ngrams("post_content_keywords", content_ngram),
    )
    posts = _add_field_keywords(tables, tables.spread("blog_posts"))
    frequencies = tfidf.term_frequency(
        posts.select(F.explode(ngrams_by_field).alias("field", "keywords"))
    )
    return (
        tfidf.vocabulary(frequencies, "field")
        .filter(F.col("cf") >= min_occurrences)
        .selectExpr("field", "term AS ngram", "cf AS n_occurrences", "df AS n_posts")
    )


def next_word_suggestions(
    spark: SparkSession, inputs: Inputs, *, k: int = 3
) -> DataFrame:
    """List the ``k`` words that most often follow each word in post content, for text prediction.

    Stop words are included. ``probability`` is the bigram estimate of P(next_word | word).
    """
    bigrams = F.explode(ngrams(tokenize("post_content"), 2)).alias("pair")
    bigram_counts = materialize(
        Tables(spark, inputs)
        .spread("blog_posts")
        .select(bigrams)
        .groupBy("pair")
        .agg(F.count("*").alias("n"))
        .select(
            F.substring_index("pair", " ", 1).alias("word"),
            F.substring_index("pair", " ", -1).alias("next_word"),
            "n",
        )
    )
    word_totals = bigram_counts.groupBy("word").agg(F.sum("n").alias("total"))
    return (
        top_per_group(
            bigram_counts, ["word"], [F.desc("n"), "next_word"], k, "suggestion_rank"
        )
        .join(word_totals, "word")
        .selectExpr(
            "word", "suggestion_rank", "next_word", "n", "n / total AS probability"
        )
    )


def binary_bag_of_words(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Encode each post's content as the vocabulary indices of its terms.

    Writes the term-to-index mapping to ``vocabulary``.
    """
    tables = Tables(spark, inputs)
    sink = Output(tables, output, "binary_bag_of_words")
    vectors, vocabulary = tfidf.bag_of_words(
        build_post_documents(tables, ["post_content"]), "post_id"
    )
    sink.write("vocabulary", vocabulary)
    vocabulary_size = F.lit(vocabulary.count()).cast("long").alias("vocabulary_size")
    return sink.deliver(
        "vectors", vectors.select("post_id", vocabulary_size, "term_indices")
    )


def hashed_term_counts(
    spark: SparkSession, inputs: Inputs, *, buckets: int = tfidf.HASH_BUCKETS
) -> DataFrame:
    """Count each post's content terms in a fixed number of hash buckets (feature hashing)."""
    documents = build_post_documents(Tables(spark, inputs), ["post_content"])
    return tfidf.hashed_counts(documents, "post_id", buckets)


def vocabulary_idf(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """List every keyword with its document frequency, collection frequency and IDF in each mode."""
    tables = Tables(spark, inputs)
    n_posts = tables.read("blog_posts").count()
    terms = tfidf.vocabulary(tfidf.term_frequency(build_post_documents(tables)))
    return terms.withColumns(
        {f"idf_{mode}": tfidf.idf(n_posts, mode) for mode in tfidf.IDF_MODES}
    )


def post_tfidf(
    spark: SparkSession, inputs: Inputs, *, idf_mode: str = "smooth"
) -> DataFrame:
    """Compute TF-IDF weights for each post's keywords, with title and content combined."""
    corpus = WeightedCorpus.of(
        build_post_documents(Tables(spark, inputs)), "post_id", idf_mode
    )
    return corpus.weights().select("post_id", "term", "tf", "weight")


def field_tfidf(
    spark: SparkSession, inputs: Inputs, *, idf_mode: str = "smooth"
) -> DataFrame:
    """Compute TF-IDF weights for titles and content separately, each with its own vocabulary."""
    tables = Tables(spark, inputs)

    def compute_weights(field: str) -> DataFrame:
        corpus = WeightedCorpus.of(
            build_post_documents(tables, [field]), "post_id", idf_mode
        )
        return corpus.weights().withColumn("field", F.lit(field))

    field_weights = compute_weights("title").unionByName(
        compute_weights("post_content")
    )
    return field_weights.select("post_id", "field", "term", "tf", "df", "weight")


def post_vector_norms(
    spark: SparkSession, inputs: Inputs, *, idf_mode: str = "smooth"
) -> DataFrame:
    """Compute the term count, L2 norm and weight sum of each post's TF-IDF vector."""
    return WeightedCorpus.of(
        build_post_documents(Tables(spark, inputs)), "post_id", idf_mode
    ).norms()


def post_top_keywords(
    spark: SparkSession, inputs: Inputs, *, k: int = KEYWORDS_PER_POST
) -> DataFrame:
    """Return the top ``k`` keywords of each post by TF-IDF weight."""
    ranked = topics.top_keywords(post_tfidf(spark, inputs), "post_id", k)
    return ranked.select("post_id", "keyword_rank", "term", "weight")


def _write_keyword_postings(
    tables: Tables, output: str | None, job_name: str, k: int
) -> DataFrame:
    """Write and return one row per top keyword and post, a layout that scales to hot terms."""
    weights = WeightedCorpus.of(build_post_documents(tables), "post_id").weights()
    postings = topics.top_keywords(weights, "post_id", k).select("term", "post_id")
    path = Output(tables, output, job_name, k=k).write("postings", postings)
    return tables.spark.read.schema(postings.schema).parquet(path)


def keyword_inverted_index(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    k: int = KEYWORDS_PER_POST,
) -> DataFrame:
    """Build an inverted index from each term to the posts with it in their top ``k`` keywords.

    Writes the index as ``(term, post_id)`` rows to ``postings``. The returned posting lists are
    computed lazily, and each must fit in a single row.
    """
    postings = _write_keyword_postings(
        Tables(spark, inputs), output, "keyword_inverted_index", k
    )
    index = topics.build_inverted_index(postings, "post_id")
    return index.selectExpr("term", "n AS n_posts", "ids AS post_ids")


def keyword_topics(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    k: int = KEYWORDS_PER_POST,
) -> DataFrame:
    """Merge top keywords with identical posting lists into topics.

    Writes the topics to ``topics`` and ``(term, post_id)`` rows to ``postings``. The returned
    posting lists are computed lazily, and each must fit in a single row.
    """
    tables = Tables(spark, inputs)
    postings = _write_keyword_postings(tables, output, "keyword_topics", k)
    topics_df = topics.merge_keywords_into_topics(postings, "post_id")
    summary = topics_df.selectExpr("term AS first_term", "terms", "size AS n_posts")
    Output(tables, output, "keyword_topics", k=k).write("topics", summary)
    topic_posts = topics.attach_topic_documents(topics_df, postings, "post_id")
    return topic_posts.selectExpr(
        "term AS first_term", "terms", "n AS n_posts", "ids AS post_ids"
    )


def blog_top_keywords(spark: SparkSession, inputs: Inputs, *, k: int = 10) -> DataFrame:
    """Return the top ``k`` keywords of each blog by total TF-IDF weight across its posts."""
    documents = build_post_documents(Tables(spark, inputs), carried=["blog_id"])
    corpus = WeightedCorpus.of(documents, "post_id")
    term_totals = (
        corpus.weights()
        .filter("blog_id IS NOT NULL")
        .groupBy("blog_id", "term")
        .agg(F.sum("weight").alias("total_weight"), F.count("*").alias("n_posts"))
    )
    ranked = topics.top_keywords(term_totals, "blog_id", k, "total_weight", decimals=6)
    return ranked.select("blog_id", "keyword_rank", "term", "total_weight", "n_posts")


def approx_vocabulary_size(
    spark: SparkSession, inputs: Inputs, *, precision: int = 14
) -> DataFrame:
    """Estimate distinct keyword counts per blog and overall, without shuffling the keywords.

    Uses HyperLogLog sketches with 2 ** ``precision`` registers. At the default precision the
    error is typically under 1%.
    """
    documents = build_post_documents(Tables(spark, inputs), carried=["blog_id"])
    # Each post has exactly one row where pos is 0 or null (no keywords), used to count posts.
    terms = documents.select(
        "blog_id", F.posexplode_outer("keywords").alias("pos", "term")
    )
    blog_stats = terms.groupBy("blog_id").agg(
        F.count_if(F.zeroifnull("pos") == 0).alias("n_posts"),
        F.count("term").alias("n_keywords"),
        F.hll_sketch_agg("term", precision).alias("sketch"),
    )
    corpus_stats = blog_stats.selectExpr(
        "NULL AS blog_id",
        "zeroifnull(sum(n_posts)) AS n_posts",
        "zeroifnull(sum(n_keywords)) AS n_keywords",
        "hll_union_agg(sketch) AS sketch",
    )
    return (
        blog_stats.selectExpr("false AS is_total", "*")
        .unionByName(corpus_stats.selectExpr("true AS is_total", "*"))
        .withColumn("n_terms", F.hll_sketch_estimate("sketch"))
        .drop("sketch")
    )
