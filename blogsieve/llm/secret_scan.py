"""Finding credentials by their form and by how random they look, in plain SQL.

Patterns find the known forms. Any other long token is scored by two Markov models of characters,
one of random strings and one of ordinary identifiers, and is reported if the first fits far better.
"""

import math
import string
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blogsieve.functions.columns import bind
from blogsieve.llm.rows import text_or_empty, with_struct_fields

# The known forms: a value assigned to a telling name, a cloud access key and a long hex string.
ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_CHARS = 6
ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{16,}"
HEX_STRING_PATTERN = "[0-9a-f]{24,}"

# The characters of tokens: those of Base64 in both its spellings.
ALPHABET = string.ascii_lowercase + string.ascii_uppercase + string.digits + "+/_-"
_TOKEN_CHAR = "[A-Za-z0-9+/_-]"

# A state is a character's place in the alphabet from 1. The start and any other character are 0.
_NUM_STATES = len(ALPHABET) + 1

_PHRASES_PER_DOCUMENT = 50


def _transition_indices(token: Column) -> Column:
    """The transition that leads to each character, numbered by its two states."""
    states = F.transform(
        F.split(token, ""), lambda char: F.position(char, F.lit(ALPHABET))
    )

    def numbered(known: Column) -> Column:
        def step(state: Column, place: Column) -> Column:
            return F.coalesce(F.get(known, place - 1), F.lit(0)) * _NUM_STATES + state

        return F.transform(known, step)

    return bind(states, numbered)


def generate_labelled_samples(docs: DataFrame, max_phrases: int = 50_000) -> DataFrame:
    """Training rows of ``sample`` and ``is_random``, for those who have no labelled secrets.

    Up to ``max_phrases`` phrases of three words are drawn from the corpus. Each is spelled in one
    of the styles of identifiers, and its hash in one of the encodings of keys.
    """
    step = docs.count() * _PHRASES_PER_DOCUMENT // max_phrases + 1
    drawn = docs.filter(F.pmod(F.xxhash64("doc_id", "text"), F.lit(step)) == 0)
    found = F.regexp_extract_all(
        "text", F.lit("(?<![a-z])[a-z]{1,20}(?: [a-z]{1,20}){2}"), 0
    )
    phrases = drawn.select(F.explode(found).alias("phrase")).distinct()
    phrases = phrases.orderBy(F.xxhash64("phrase")).limit(max_phrases)

    phrase = F.col("phrase")
    number = F.crc32("phrase")
    words = F.split(phrase, " ")
    capitalised = F.split(F.initcap(phrase), " ")
    identifiers = [
        *(F.array_join(words, joint) for joint in ("", "_", "-", "/")),
        F.array_join(capitalised, ""),
        F.upper(F.array_join(words, "_")),
        F.concat_ws("_", words, number % 10_000),
    ]
    digest = F.sha2(phrase, 256)
    base64 = F.replace(F.base64(F.unhex(digest)), F.lit("="))
    plain = F.translate(base64, "+/", "")
    keys = [
        digest,
        base64,
        F.translate(base64, "+/", "-_"),
        F.upper(plain),
        F.lower(plain),
    ]

    def one_of(styles: Sequence[Column], is_random: bool) -> Column:
        sample = F.array(*styles)[(number % len(styles)).cast("int")]
        return F.struct(sample.alias("sample"), F.lit(is_random).alias("is_random"))

    return phrases.select(
        F.inline(F.array(one_of(identifiers, False), one_of(keys, True)))
    )


class RandomnessModel(NamedTuple):
    """For each transition, log2 of how much likelier random strings take it than identifiers."""

    log_ratios: Sequence[float]

    @classmethod
    def train(cls, samples: DataFrame) -> "RandomnessModel":
        """Count the transitions in each ``sample`` by ``is_random``, with add-one smoothing.

        Null and empty samples and null labels are ignored. With no samples, all ratios are 0.
        """
        labelled = samples.select("sample", "is_random").dropna().filter("sample != ''")
        steps = labelled.select(
            "is_random", F.explode(_transition_indices(F.col("sample"))).alias("step")
        )
        # At most one row for each label and pair of states.
        counts = {
            (a, b): n
            for a, b, n in steps.groupBy("is_random", "step").count().collect()
        }

        def log_probabilities(is_random: bool, state: int) -> list[float]:
            row = [
                counts.get((is_random, state * _NUM_STATES + to), 0) + 1
                for to in range(_NUM_STATES)
            ]
            return [math.log2(count / sum(row)) for count in row]

        return cls(
            [
                random - ordinary
                for state in range(_NUM_STATES)
                for random, ordinary in zip(
                    *(log_probabilities(r, state) for r in (True, False))
                )
            ]
        )

    def log_likelihood_ratio(self, token: Column) -> Column:
        """By how many bits a token is likelier to be random than to be an identifier."""
        # One string, which the optimizer turns into an array once, keeps the plan small.
        table = F.split(
            F.lit(" ".join(f"{ratio:.4f}" for ratio in self.log_ratios)), " "
        )
        ratios = table.cast("array<double>")
        return F.aggregate(
            _transition_indices(token),
            F.lit(0.0),
            lambda total, step: total + ratios[step],
        )


def _prefix_sums(numbers: Column) -> Column:
    """Sum by doubling strides. Appending sums one by one would copy the array for each."""
    doublings = F.sequence(F.lit(0), F.floor(F.log2(F.size(numbers))).cast("int"))

    def add_earlier(sums: Column, doubling: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), doubling)
        return F.transform(
            sums, lambda own, at: F.coalesce(own + F.get(sums, at - stride), own)
        )

    return F.aggregate(doublings, numbers, add_earlier)


class _DetectionRule(NamedTuple):
    kind: str
    pattern: str
    accepts: Callable[[Column], Column] = lambda match: F.lit(True)


def _spans(text: Column, rule: _DetectionRule, rank: int) -> Column:
    """The accepted matches of a rule. Their places follow from the lengths of the text between."""

    def judged(match: Column) -> Column:
        return F.struct(
            F.length(match).alias("size"), rule.accepts(match).alias("accepted")
        )

    def span(match: Column, end: Column) -> Column:
        fields = {
            "start": end - match["size"],
            "rank": rank,
            "kind": rule.kind,
            "end": end,
        }
        found = F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))
        return F.when(match["accepted"], found)

    def located(matches: Column) -> Column:
        gaps = F.slice(F.split(text, rule.pattern), 1, F.size(matches))
        advances = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + match["size"]
        )
        spans = F.array_compact(F.zip_with(matches, bind(advances, _prefix_sums), span))
        return F.when(F.array_contains(matches["accepted"], True), spans).otherwise(
            F.array()
        )

    return bind(
        F.transform(F.regexp_extract_all(text, F.lit(rule.pattern), 0), judged), located
    )


def find_secrets(
    docs: DataFrame,
    model: RandomnessModel | None = None,
    min_length: int = 20,
    min_bits_per_char: float = 0.75,
) -> DataFrame:
    """Add ``secrets``: the ``kind``, ``start`` and ``end`` of all that is found in each whole text.

    The kinds are ``assign``, ``access`` and ``hex`` for the known forms, and ``random`` for tokens
    of ``min_length`` characters or more, with a letter, that the model finds random enough. The
    model is by default trained on the ``labelled_samples`` of ``docs``. Places are code points from
    0 with the end excluded. Spans of different kinds may overlap; they are sorted by their start,
    then by kind in the order above.

    A null or empty text has no secrets. Rows are scanned on their own, so repeated rows get the
    same spans and ids may be null. No rows give none.
    """
    model = model or RandomnessModel.train(generate_labelled_samples(docs))

    def has_long_value(match: Column) -> Column:
        return (
            F.length(F.regexp_extract(match, ASSIGNMENT_PATTERN, 2))
            >= MIN_ASSIGNED_CHARS
        )

    def looks_random(token: Column) -> Column:
        enough = model.log_likelihood_ratio(token) >= min_bits_per_char * F.length(
            token
        )
        return token.rlike("[A-Za-z]") & enough

    rules = [
        _DetectionRule("assign", ASSIGNMENT_PATTERN, has_long_value),
        _DetectionRule("access", ACCESS_KEY_PATTERN),
        _DetectionRule("hex", HEX_STRING_PATTERN),
        _DetectionRule(
            "random", f"(?<!{_TOKEN_CHAR}){_TOKEN_CHAR}{{{min_length},}}", looks_random
        ),
    ]
    spans = F.concat(
        *(_spans(text_or_empty(), rule, rank) for rank, rule in enumerate(rules))
    )
    secrets = F.transform(
        F.sort_array(spans),
        lambda span: F.struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )
    return with_struct_fields(docs, F.struct(secrets.alias("secrets")))
