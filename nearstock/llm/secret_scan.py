"""Detect credentials in text using only built-in Spark functions.

Three regular expressions match well-known formats. Any other long token is scored by two first-order
character Markov models, one for random strings and one for ordinary identifiers. It is flagged if it is
significantly more likely under the random-string model.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    col,
    concat,
    decode,
    encode,
    exists,
    explode,
    flatten,
    get,
    initcap,
    inline,
    instr,
    isnotnull,
    left,
    length,
    lit,
    lower,
    make_valid_utf8,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sha2,
    sort_array,
    split,
    struct,
    substring,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from nearstock.llm.frames import let, prefix_sums, text_or_empty

# A value assigned to a credential-like name, a cloud access key, and a long hexadecimal number.
ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY_PATTERN = r"AKIA[A-Z0-9]{14,}"
HEX_NUMBER_PATTERN = r"[0-9a-f]{16,}"
MIN_ASSIGNED_VALUE_LENGTH = 12

# Tie-break order for spans with the same start offset.
PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "random")

ALPHABET = string.ascii_letters + string.digits + "+/_-"
TOKEN_CHARACTER = r"[A-Za-z0-9+/_-]"

# Pseudocount: a character's observed transitions outweigh the unigram prior after this many occurrences.
SMOOTHING = 8.0
# Clip each transition so that a single outlier, such as a typo, cannot dominate a token's score.
MAX_BITS_PER_TRANSITION = 6.0


@dataclass(frozen=True)
class RandomnessModel:
    """Log2 likelihood ratios (random string vs. identifier) for each transition between ``ALPHABET`` characters.

    A token of at least ``shortest_token`` characters is a secret if its mean log ratio is at least ``threshold``.
    """

    step_bits: tuple[float, ...]
    threshold: float = 1.0
    shortest_token: int = 16

    def score(self, token: Column) -> Column:
        """Return the mean log-likelihood ratio per transition for a token of two or more ``ALPHABET`` characters."""
        # Use one literal that Spark constant-folds into an array; thousands of literals would slow planning.
        lookup = split(
            lit(",".join(f"{bits:.2f}" for bits in self.step_bits)), ","
        ).cast("array<double>")
        total = aggregate(
            _steps(token), lit(0.0), lambda acc, transition: acc + lookup[transition]
        )
        return total / (length(token) - 1)


def _steps(token: Column) -> Column:
    """Return the transition index of each pair of adjacent characters."""

    def encode_bigrams(codes: Column) -> Column:
        next_codes = F.slice(codes, 2, F.size(codes))
        return transform(next_codes, lambda code, i: codes[i] * len(ALPHABET) + code)

    return let(
        transform(split(token, ""), lambda char: instr(lit(ALPHABET), char) - 1),
        encode_bigrams,
    )


def _transition_probabilities(counts: Counter) -> list[float]:
    size = len(ALPHABET)
    source_counts = Counter()
    target_counts = Counter()
    for transition, count in counts.items():
        source_counts[transition // size] += count
        target_counts[transition % size] += count
    priors = [
        (target_counts[code] + 1) / (target_counts.total() + size)
        for code in range(size)
    ]
    return [
        (counts[transition] + SMOOTHING * priors[transition % size])
        / (source_counts[transition // size] + SMOOTHING)
        for transition in range(size * size)
    ]


def train_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Fit both Markov models on ``sample`` text labelled by ``is_secret``. Rows with a null are ignored.

    If either class has no samples, return an all-zero model that flags nothing.
    """
    tokens = regexp_extract_all("sample", lit(f"{TOKEN_CHARACTER}{{2,}}"), 0)
    transitions = (
        samples.filter(isnotnull("is_secret"))
        .select(col("is_secret").cast("boolean"), explode(tokens).alias("token"))
        .select("is_secret", explode(_steps(col("token"))).alias("step"))
    )
    counts = {True: Counter(), False: Counter()}
    for is_secret, transition, count in (
        transitions.groupBy("is_secret", "step").count().collect()
    ):
        counts[is_secret][transition] = count
    if not all(counts.values()):
        return RandomnessModel((0.0,) * len(ALPHABET) ** 2)
    probabilities = zip(
        _transition_probabilities(counts[True]),
        _transition_probabilities(counts[False]),
    )
    ratios = (
        math.log2(p_random / p_identifier) for p_random, p_identifier in probabilities
    )
    return RandomnessModel(
        tuple(
            max(-MAX_BITS_PER_TRANSITION, min(bits, MAX_BITS_PER_TRANSITION))
            for bits in ratios
        )
    )


def build_training_samples(docs: DataFrame, max_documents: int = 400) -> DataFrame:
    """Generate synthetic training rows from at most ``max_documents`` distinct texts of an unlabelled corpus.

    Negative samples are corpus words joined in common identifier naming styles. Positive samples are
    their digests in common key encodings, which simulate random strings.
    """
    texts = docs.select(text_or_empty().alias("text")).withColumn(
        "lot", xxhash64("text")
    )
    hash_cutoff = (
        texts.select("lot")
        .distinct()
        .orderBy("lot")
        .limit(max_documents)
        .agg(F.max("lot"))
        .first()[0]
    )
    sampled_texts = texts.filter(col("lot") <= lit(hash_cutoff)).distinct()
    matches = regexp_extract_all(
        lower("text"), lit("[a-z]+[^a-z]+[a-z]+[^a-z]+[a-z]+"), 0
    )
    phrases = sampled_texts.select(explode(matches).alias("phrase")).distinct()

    phrase = regexp_replace("phrase", "[^a-z]+", " ")
    phrase_hash = xxhash64("phrase")
    identifiers = [
        translate(phrase, " ", ""),
        translate(phrase, " ", "_"),
        translate(phrase, " ", "-"),
        translate(phrase, " ", "/"),
        translate(initcap(phrase), " ", ""),
        translate(upper(phrase), " ", "_"),
        concat(
            translate(phrase, " ", "_"),
            lit("_"),
            pmod(phrase_hash, 3000).cast("string"),
        ),
    ]
    digest = sha2("phrase", 256)
    base64 = F.base64(unhex(digest))
    alphanumeric = translate(base64, "+/", "")
    keys = [
        digest,
        base64,
        translate(base64, "+/", "-_"),
        alphanumeric,
        upper(alphanumeric),
        lower(alphanumeric),
    ]

    def make_sample(styles: list[Column], is_secret: bool) -> Column:
        style = get(array(*styles), pmod(phrase_hash, len(styles)).cast("int"))
        return struct(style.alias("sample"), lit(is_secret).alias("is_secret"))

    return phrases.select(
        inline(array(make_sample(identifiers, False), make_sample(keys, True)))
    )


def _find_match_spans(
    text: Column,
    kind: str,
    pattern: str,
    predicate: Callable[[Column], Column] = isnotnull,
) -> Column:
    """Return spans for the leftmost non-overlapping matches that satisfy ``predicate``.

    Offsets are prefix sums of the lengths of the matches and the gaps before them.
    """

    def to_span(match: Column, end: Column) -> Column:
        start = (end - length(match)).alias("start")
        order = lit(KINDS.index(kind)).alias("order")
        return when(
            predicate(match),
            struct(start, order, end.alias("end"), lit(kind).alias("kind")),
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, F.size(matches))
        ends = prefix_sums(
            zip_with(gaps, matches, lambda gap, match: length(gap) + length(match))
        )
        return when(
            exists(matches, lambda match: predicate(match)),
            zip_with(matches, ends, to_span),
        )

    return let(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def secret_spans(text: Column, model: RandomnessModel) -> Column:
    """Return an array of (``start``, ``end``, ``kind``) for every secret in the text, sorted by start, then ``KINDS``.

    Offsets are zero-based code point positions with an exclusive end. A span covers the full match, so an
    assignment's span includes the name. Spans of different kinds may overlap. Null or empty text has no spans.
    """

    def has_long_value(match: Column) -> Column:
        return (
            length(regexp_extract(match, ASSIGNMENT_PATTERN, 2))
            >= MIN_ASSIGNED_VALUE_LENGTH
        )

    def looks_random(token: Column) -> Column:
        return model.score(token) >= model.threshold

    spans_by_kind = array(
        _find_match_spans(text, "assign", ASSIGNMENT_PATTERN, has_long_value),
        _find_match_spans(text, "access", ACCESS_KEY_PATTERN),
        _find_match_spans(text, "hex", HEX_NUMBER_PATTERN),
        _find_match_spans(
            text,
            "random",
            f"{TOKEN_CHARACTER}{{{max(model.shortest_token, 2)},}}",
            looks_random,
        ),
    )
    spans = sort_array(array_compact(flatten(array_compact(spans_by_kind))))
    return transform(spans, lambda span: span.dropFields("order"))


def scan_secrets(docs: DataFrame, model: RandomnessModel) -> DataFrame:
    """Add a ``secrets`` column with the :func:`secret_spans` of ``text``, keeping all rows, including duplicates.

    An existing ``secrets`` column is replaced.
    """
    return docs.withColumn("secrets", secret_spans(col("text"), model))


def redact_secrets(
    docs: DataFrame, model: RandomnessModel, mask: str = "[SECRET]"
) -> DataFrame:
    """Replace each run of overlapping or adjacent secrets in ``text`` with ``mask``, preserving all rows and nulls."""
    text = col("text")

    def mask_spans(spans: Column) -> Column:
        # With starts and ends sorted independently, text is unredacted wherever the next start lies beyond an end.
        next_starts = array_append(
            F.slice(spans["start"], 2, F.size(spans)), length(text) + 1
        )
        gaps = zip_with(
            sort_array(spans["end"]),
            next_starts,
            lambda end, start: when(
                start > end, struct(end.alias("start"), (start - end).alias("length"))
            ),
        )

        def build_segments(utf32_text: Column) -> Column:
            def to_segment(gap: Column) -> Column:
                unredacted = substring(
                    utf32_text, gap["start"] * 4 + 1, gap["length"] * 4
                )
                return decode(concat(encode(lit(mask), "UTF-32"), unredacted), "UTF-32")

            return transform(array_compact(gaps), to_segment)

        # A fixed-width encoding allows slicing a segment without scanning the text before it.
        suffix = array_join(
            let(encode(make_valid_utf8(text), "UTF-32"), build_segments), ""
        )
        return when(
            F.size(spans) > 0, concat(left(text, spans[0]["start"]), suffix)
        ).otherwise(text)

    return docs.withColumn("text", let(secret_spans(text, model), mask_spans))
