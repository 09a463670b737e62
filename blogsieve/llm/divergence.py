"""Quality rules that compare a text's histograms with those of its language, in plain SQL.

Prose in one language uses character classes and common words in steady proportions. Menus, tables,
shouting and keyword lists don't, which the Jensen-Shannon distance measures from 0 to 1.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blogsieve.functions.columns import bind
from blogsieve.llm.rows import (
    AliasedColumns,
    with_columns_evaluated_once,
    text_or_empty,
)
from blogsieve.llm.storage import Store, scratch_tables, write_shared_table
from blogsieve.llm.words import split_words
from blogsieve.operators.ranking import top_per_group
from blogsieve.operators.skew import fits_broadcast, join_lookup

# After a-z and the space: other small or caseless letters, capitals, digits, other white space and
# the punctuation of sentences. All remaining characters form a last class.
CHARACTER_CLASSES = (
    r"\p{Ll}\p{Lm}\p{Lo}\p{M}",
    r"\p{Lu}\p{Lt}",
    r"\p{N}",
    r"\x09-\x0D\p{Z}",
    r".,;:?'\"()\p{Pd}\p{Pi}\p{Pf}",
)
_N_CLASSES = len(CHARACTER_CLASSES) + 3

# Texts of this length or more all have the same weight in a reference.
FULL_WEIGHT_WORDS, FULL_WEIGHT_CHARS = 200, 1000

# A language's words are hashed into so many buckets. For each common word that is wanted, the words
# of a few of the heaviest buckets are counted first. Neither number changes the result.
_WORD_BUCKETS, _BUCKETS_PER_WORD = 4096, 3

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5
_PLACE_BITS = (1 << 32) - 1


class QualityRules(NamedTuple):
    """The limits of ``judge_quality``."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_char_distance: float = 0.25
    max_word_distance: float = 0.3
    # Shorter texts and references have histograms that mean little, and are not compared.
    min_chars_to_compare: int = 100
    min_words_to_compare: int = 50
    min_reference_words: int = 2000


def _language_key() -> Column:
    return F.struct(F.col("lang").cast("string").alias("lang")).alias("language")


def _count_chars(text: Column, characters: str) -> Column:
    return F.length(F.regexp_replace(text, f"[^{characters}]+", "")).cast("long")


def _with_char_counts(texts: DataFrame) -> DataFrame:
    """Add ``length`` and ``char_counts``. Most classes are counted in the few ``rare_chars``."""
    text, rare = F.col("text"), F.col("rare_chars")
    texts = with_columns_evaluated_once(
        texts,
        length=F.length(text),
        rare_chars=F.regexp_replace(text, "[a-z ]+", ""),
        spaces=F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" "))),
    )
    texts = with_columns_evaluated_once(
        texts, classes=F.array(*(_count_chars(rare, own) for own in CHARACTER_CLASSES))
    )
    plain = F.array(F.col("length") - F.length(rare) - F.col("spaces"), "spaces")
    others = F.array(F.length(rare) - _array_sum(F.col("classes")))
    return with_columns_evaluated_once(
        texts, char_counts=F.concat(plain, "classes", others)
    )


def _array_sum(counts: Column) -> Column:
    return F.aggregate(
        counts, F.lit(0).cast("long"), lambda total, count: total + count
    )


def _normalize_counts(counts: Column, total: Column) -> Column:
    return F.transform(counts, lambda count: F.try_divide(count, total))


def _reference_weight(size: Column, full_size: int) -> Column:
    """What each unit of a text counts in a reference, in thousandths so that sums stay exact."""
    return F.ceil(1000 * full_size / F.greatest(size, F.lit(full_size))).alias("weight")


def _explode_weighted_words(texts: DataFrame) -> DataFrame:
    """Every ``word`` of the texts in lower case, with its ``lang``, ``weight`` and ``bucket``."""
    words = with_columns_evaluated_once(
        texts, words=split_words(F.lower("text"))
    ).select(
        "language.lang", _reference_weight(F.size("words"), FULL_WEIGHT_WORDS), "words"
    )
    words = words.select("lang", "weight", F.explode("words").alias("word"))
    return words.withColumn("bucket", F.pmod(F.hash("word"), F.lit(_WORD_BUCKETS)))


def _top_k_by_weight(weights: DataFrame, item: str, k: int) -> DataFrame:
    return top_per_group(weights, ["language"], [F.desc("weight"), item], k, "rank")


def _top_words_in_buckets(
    texts: DataFrame, buckets: DataFrame, k: int, keep: Store
) -> DataFrame:
    """Each language's ``k`` heaviest words, counting at least those of the given buckets."""
    words = _explode_weighted_words(texts)
    wanted = buckets.select(
        "language", F.xxhash64("language.lang", "bucket").alias("wanted")
    )
    if fits_broadcast(wanted):
        texts = texts.join(F.broadcast(wanted), "language", "left_semi")
        is_wanted = F.xxhash64("lang", "bucket") == F.col("wanted")
        words = _explode_weighted_words(texts).join(
            F.broadcast(wanted), is_wanted, "left_semi"
        )
    # Once stored, the weights are ranked by as few tasks as their size needs, each passing on k.
    weights = keep(words.groupBy("lang", "word").agg(F.sum("weight").alias("weight")))
    return _top_k_by_weight(
        weights.select(_language_key(), "word", "weight"), "word", k
    )


def _find_common_words(
    texts: DataFrame, buckets: DataFrame, k: int, keep: Store
) -> DataFrame:
    """Exactly each language's ``k`` heaviest words, without shuffling its whole vocabulary.

    No word outweighs its bucket. So once the words of the heaviest buckets are counted, another
    bucket matters only if it weighs as much as the last of their ``k`` best, which is rare.
    """
    counted = keep(_top_k_by_weight(buckets, "bucket", _BUCKETS_PER_WORD * k))
    top = _top_words_in_buckets(texts, counted, k, keep)
    last = top.filter(F.col("rank") == k).selectExpr("language", "weight AS needed")
    contenders = keep(
        buckets.join(last, "language", "left")
        .filter(F.col("weight") >= F.zeroifnull("needed"))
        .join(counted, ["language", "bucket"], "left_anti")
    )
    if contenders.isEmpty():
        return top
    others = _top_words_in_buckets(texts, contenders, k, keep)
    return _top_k_by_weight(top.union(others).drop("rank").distinct(), "word", k)


def build_language_references(docs: DataFrame, common_words: int = 24) -> DataFrame:
    """The histograms of each ``lang`` over all its whole texts; null counts as one more language.

    ``word_shares`` belong to the language's ``common_words`` in lower case, then to all others.
    All long texts weigh the same, so that a few huge ones of junk cannot bend a reference.
    """
    texts = docs.select(_language_key(), text_or_empty().alias("text"))
    classes = [
        F.sum(F.col("char_counts")[at] * F.col("weight")) for at in range(_N_CLASSES)
    ]
    chars = (
        with_columns_evaluated_once(
            _with_char_counts(texts),
            weight=_reference_weight(F.col("length"), FULL_WEIGHT_CHARS),
        )
        .groupBy("language")
        .agg(F.array(*classes).alias("char_counts"))
    )

    with scratch_tables(docs.sparkSession) as keep:
        buckets = keep(
            _explode_weighted_words(texts)
            .groupBy("lang", "bucket")
            .agg(F.count("*").alias("count"), F.sum("weight").alias("weight"))
        ).select(_language_key(), "bucket", "count", "weight")
        totals = buckets.groupBy("language").agg(
            F.sum("count").alias("reference_words"), F.sum("weight").alias("weight")
        )
        common = (
            _find_common_words(texts, buckets, common_words, keep)
            .groupBy("language")
            .agg(
                F.sort_array(F.collect_list(F.struct("rank", "word", "weight"))).alias(
                    "top"
                )
            )
        )
        weight = F.col("weight")
        top_weights = F.col("top.weight")
        word_shares = _normalize_counts(
            F.array_append(top_weights, weight - _array_sum(top_weights)), weight
        )
        return write_shared_table(
            chars.join(totals, "language")
            .join(common, "language")
            .select(
                "language",
                "reference_words",
                F.col("top.word").alias("common_words"),
                word_shares.alias("word_shares"),
                _normalize_counts(
                    F.col("char_counts"), _array_sum(F.col("char_counts"))
                ).alias("char_shares"),
            )
        )


def jensen_shannon_distance(left: Column, right: Column) -> Column:
    """The distance of two arrays of shares: 0 if they are equal, and 1 if they don't overlap."""

    def bits(own: Column, other: Column) -> Column:
        return F.when(own > 0, own * F.log2(2 * own / (own + other))).otherwise(0.0)

    terms = F.zip_with(left, right, lambda p, q: (bits(p, q) + bits(q, p)) / 2)
    return F.sqrt(
        F.abs(F.aggregate(terms, F.lit(0.0), lambda total, term: total + term))
    )


def _filter_duplicate_keys(ordered: Column, key: Callable[[Column], Column]) -> Column:
    """The entries of a sorted array whose ``key`` is also that of a neighbour."""

    def has_twin(entry: Column, rank: Column) -> Column:
        return key(entry).isin(*(key(F.get(ordered, rank + side)) for side in (-1, 1)))

    return F.filter(ordered, has_twin)


def _window_hashes(hashes: Column) -> Column:
    def of_window(first: Column, place: Column) -> Column:
        return F.xxhash64(
            first, *(hashes[place + shift] for shift in range(1, REPEAT_WINDOW))
        )

    n_windows = F.greatest(F.size(hashes) - REPEAT_WINDOW + 1, F.lit(0))
    return F.transform(F.slice(hashes, 1, n_windows), of_window)


def _with_repeat_candidates(texts: DataFrame) -> DataFrame:
    """Add ``suspects``: the places, from 0, of the windows of ``hashes`` that may be repeated.

    Most texts have no window hash twice. In the others, half of each hash shares one number with
    its place, since numbers sort far faster than structs.
    """

    def hash_half(number: Column) -> Column:
        return number.bitwiseAND(~_PLACE_BITS)

    texts = with_columns_evaluated_once(texts, windows=bind("hashes", _window_hashes))
    texts = with_columns_evaluated_once(
        texts, any_twins=F.size(F.array_distinct("windows")) < F.size("windows")
    )
    keys = F.transform(
        "windows", lambda window, place: hash_half(window).bitwiseOR(place)
    )
    texts = with_columns_evaluated_once(
        texts, keys=F.when(F.col("any_twins"), keys).otherwise(F.array())
    )
    texts = with_columns_evaluated_once(texts, ordered_keys=F.sort_array("keys"))
    twins = _filter_duplicate_keys(F.col("ordered_keys"), hash_half)
    places = F.transform(twins, lambda key: key.bitwiseAND(_PLACE_BITS).cast("int"))
    return with_columns_evaluated_once(texts, suspects=places)


def _count_repeated_words(words: Column, suspects: Column) -> Column:
    """The words in windows that occur more than once. Suspects are compared word for word."""

    def spelled(place: Column) -> Column:
        window = F.concat_ws(
            " ", *(F.get(words, place + shift) for shift in range(REPEAT_WINDOW))
        )
        return F.struct(window.alias("window"), place.alias("place"))

    def repeated_places(ordered: Column) -> Column:
        return F.sort_array(
            _filter_duplicate_keys(ordered, lambda entry: entry["window"])["place"]
        )

    def new_words(places: Column) -> Column:
        def since_previous(place: Column, rank: Column) -> Column:
            return F.least(place - F.get(places, rank - 1), F.lit(REPEAT_WINDOW))

        return _array_sum(F.transform(places, since_previous))

    return bind(
        bind(F.sort_array(F.transform(suspects, spelled)), repeated_places), new_words
    )


def _count_repeated_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return bind(lines, lambda own: F.size(own) - F.size(F.array_distinct(own))).cast(
        "long"
    )


def _with_word_counts(texts: DataFrame, most_common: int) -> DataFrame:
    """Add ``word_counts``: how often ``hashes`` has each of ``common_words``, then all others."""
    # Each count is a compiled loop of its own. The lambda keeps their projection out of whole-stage
    # code generation, which would put them all in one method too long for the JVM to optimise.
    wanted = F.transform("common_words", lambda word: F.xxhash64(word))
    rests = (
        F.array_remove("hashes", F.get(wanted, place)) for place in range(most_common)
    )
    texts = texts.withColumn(
        "found", F.array(*(F.size("hashes") - F.size(own) for own in rests))
    )
    found = F.slice("found", 1, F.array_size("common_words"))
    return with_columns_evaluated_once(
        texts,
        word_counts=F.concat(found, F.array(F.size("hashes") - _array_sum(found))),
    )


def _significantly_exceeds_limit(
    distance: str, limit: float, reference: str, sample_size: Column
) -> Column:
    """Whether a distance exceeds the limit by more than a sample of this size does by chance."""
    # A sample of n over k classes diverges by about 0.18 k / n bits; this allows twice that.
    chance = F.try_divide(0.36 * F.size(reference), sample_size)
    return F.coalesce(F.col(distance) ** 2 > limit**2 + chance, F.lit(False))


def evaluate_quality(
    docs: DataFrame,
    references: DataFrame | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Measure every whole text, and tell in ``kept`` whether it reads like prose of its ``lang``.

    ``references`` come from ``language_references`` of trusted texts, or by default of ``docs``.
    The default suits a corpus that is mostly prose; a third of junk bends it too far.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words`` (words in
    five-word windows that occur twice), ``base_failed`` (too few or too many repeated words),
    ``kept``, ``char_distance`` and ``word_distance``. Common words are recognised by 64-bit hashes.

    A distance is null, and rejects nothing, if the text or its reference is too short or missing.
    A null or empty text has no words and fails. Texts with a null ``lang`` are compared with each
    other. A repeated row counts again in the references and gets the same verdict. No rows give
    none.
    """
    references = build_language_references(docs) if references is None else references
    usable = references.filter(F.col("reference_words") >= rules.min_reference_words)
    carried = AliasedColumns(docs)
    texts = docs.select(
        *carried.hidden, "doc_id", _language_key(), text_or_empty().alias("text")
    )
    texts = join_lookup(texts, usable, ["language"], "left", spread_by=["doc_id"])
    texts = with_columns_evaluated_once(
        _with_char_counts(texts), words=split_words("text")
    )
    texts = with_columns_evaluated_once(
        texts, hashes=F.transform("words", lambda word: F.xxhash64(F.lower(word)))
    )
    most_common = usable.agg(F.max(F.size("common_words"))).first()[0] or 1
    texts = _with_repeat_candidates(_with_word_counts(texts, most_common))

    text = F.col("text")
    words = F.col("words")
    n_words = F.size("words").cast("long")
    has_reference = F.col("reference_words").isNotNull()
    char_shares = _normalize_counts(F.col("char_counts"), F.col("length"))
    word_shares = _normalize_counts(F.col("word_counts"), n_words)
    white_space = F.col("spaces") + _count_chars(F.col("rare_chars"), r"\x09-\x0D")
    measures = {
        "n_words": n_words,
        "word_chars": F.col("length") - white_space,
        "n_symbols": _count_chars(F.col("rare_chars"), SYMBOLS),
        "n_dup_lines": _count_repeated_lines(text),
        "n_repeat_words": _count_repeated_words(words, F.col("suspects")),
    }
    distances = {
        "char_distance": F.when(
            has_reference & (F.col("length") >= max(rules.min_chars_to_compare, 1)),
            jensen_shannon_distance(char_shares, F.col("char_shares")),
        ),
        "word_distance": F.when(
            has_reference & (n_words >= max(rules.min_words_to_compare, 1)),
            jensen_shannon_distance(word_shares, F.col("word_shares")),
        ),
    }
    measured = with_columns_evaluated_once(texts, **measures, **distances)

    base_failed = (F.col("n_words") < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col("n_words")
    )
    odd_chars = _significantly_exceeds_limit(
        "char_distance", rules.max_char_distance, "char_shares", F.col("length")
    )
    odd_words = _significantly_exceeds_limit(
        "word_distance", rules.max_word_distance, "word_shares", F.col("n_words")
    )
    verdicts = {
        "base_failed": base_failed,
        "kept": ~(base_failed | odd_chars | odd_words),
    }
    return carried.restore(
        measured.withColumns(verdicts), *measures, *verdicts, *distances
    )
