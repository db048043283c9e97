"""Statistical randomness tests for tokens, implemented with built-in Spark functions.

The null hypothesis is a generated key whose symbols are independent and uniform over its encoding's
alphabet. Each test returns a p-value under that hypothesis. Statistics are standardized using their
exact moments at the token's length, because tokens are far shorter than the usual asymptotic
approximations assume.

These tests have low power on short tokens, so passing them does not prove randomness. An additional
test takes the opposite null hypothesis, that the token is an identifier, and measures how unlikely
its character runs are for one.
"""

from __future__ import annotations

import math
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_remove,
    cbrt,
    coalesce,
    exp,
    from_json,
    instr,
    least,
    length,
    lit,
    log2,
    regexp_replace,
    signum,
    size,
    split,
    sqrt,
    struct,
    transform,
    translate,
    try_divide,
    when,
    zip_with,
)

from shiftlens.llm.expressions import array_sum, let

TOKEN_SYMBOLS = "A-Za-z0-9+/_-"

_BASE62 = digits + ascii_uppercase + ascii_lowercase

# (name, token regex, alphabet) for each encoding; the first match wins. Ordinary words are also
# single-case, so base32 and base36 are inferred only if the token contains a digit.
_ENCODINGS = (
    ("decimal", "[0-9]+", digits),
    ("hex", "[0-9a-f]+", digits + "abcdef"),
    ("hex", "[0-9A-F]+", digits + "ABCDEF"),
    ("base32", "(?=.*[2-7])[A-Z2-7]+", ascii_uppercase + "234567"),
    ("base36", "(?=.*[0-9])[0-9a-z]+", digits + ascii_lowercase),
    ("base36", "(?=.*[0-9])[0-9A-Z]+", digits + ascii_uppercase),
    ("base62", "[0-9A-Za-z]+", _BASE62),
    ("base64", ".+", _BASE62 + "+/"),
)

# Character classes in identifiers and their transition probabilities, in percent. Each row is a
# previous state: lowercase, single uppercase, digit, separator or start, and consecutive uppercase.
_CHAR_CLASSES = (ascii_lowercase, ascii_uppercase, digits, "+/_-")
_CLASS_TRANSITION_WEIGHTS = (
    (82, 10, 3, 5),
    (70, 24, 3, 3),
    (15, 15, 55, 15),
    (50, 30, 15, 5),
    (9, 80, 3, 8),
)
_CAPITAL, _START, _CAPITALS = 1, 3, 4

# Approximate frequencies of the letters a-z in European languages, per 1,000 letters.
_LETTER_FREQUENCIES = (
    *(82, 16, 34, 39, 118, 20, 20, 41, 74, 4, 10, 43, 28),
    *(70, 74, 23, 4, 64, 65, 83, 32, 12, 16, 5, 17, 6),
)

# Coefficients of the normal tail approximation in Abramowitz and Stegun, formula 26.2.17.
_NORMAL_TAIL_SCALE = 0.2316419
_NORMAL_TAIL_TERMS = (0.319381530, -0.356563782, 1.781477937, -1.821255978, 1.330274429)


def measure_randomness(token: Column) -> Column:
    """Run the randomness tests on a token of at least three `TOKEN_SYMBOLS` characters.

    Returns a struct with the inferred `encoding`, the entropy in `bits` of a random token of that
    length, the individual p-values in `tests`, and their Sidak-corrected minimum as `p_value`. A low
    `p_value` rejects randomness. `name_p_value` bounds the probability that an identifier has a
    key-to-identifier likelihood ratio at least as high as this token's.
    """

    def run_tests(encoding: Column) -> Column:
        alphabet = encoding["alphabet"]
        alphabet_size = length(encoding["alphabet"])
        symbols = split(translate(token, "-_", "+/"), "")
        tests = let(
            transform(symbols, lambda symbol: instr(alphabet, symbol) - 1),
            lambda codes: struct(
                _symbol_uniformity(codes, alphabet_size).alias("symbols"),
                _case_uniformity(token, alphabet).alias("cases"),
                _runs(codes, alphabet_size).alias("runs"),
                _serial_correlation(codes, alphabet_size).alias("serial"),
            ),
        )

        def summarize_tests(tests: Column) -> Column:
            p_values = [tests[name] for name in ("symbols", "cases", "runs", "serial")]
            entropy_bits = length(token) * log2(alphabet_size)
            return struct(
                encoding["name"].alias("encoding"),
                entropy_bits.alias("bits"),
                tests.alias("tests"),
                (1 - F.pow(1 - least(*p_values), len(p_values))).alias("p_value"),
                least(
                    F.pow(2, entropy_bits - _identifier_surprisal(token)), lit(1.0)
                ).alias("name_p_value"),
            )

        return let(tests, summarize_tests)

    return let(_detect_encoding(token), run_tests)


def _identifier_surprisal(token: Column) -> Column:
    """Return the token's surprisal in bits under a character-level Markov model of identifiers."""

    def to_surprisals(probs: list[float]) -> Column:
        return _array_literal([-math.log2(prob) for prob in probs], "double")

    letter_probs = [freq / sum(_LETTER_FREQUENCIES) for freq in _LETTER_FREQUENCIES]
    emission_bits = to_surprisals(
        2 * letter_probs
        + [1 / len(chars) for chars in _CHAR_CLASSES[2:] for _ in chars]
    )
    transition_bits = to_surprisals(
        [percent / 100 for row in _CLASS_TRANSITION_WEIGHTS for percent in row]
    )
    class_ids = _array_literal(
        [index for index, chars in enumerate(_CHAR_CLASSES) for _ in chars], "int"
    )

    def accumulate(acc: Column, code: Column) -> Column:
        state, class_id = acc["state"], class_ids[code]
        bits = (
            acc["bits"]
            + transition_bits[state * len(_CHAR_CLASSES) + class_id]
            + emission_bits[code]
        )
        in_uppercase_run = (class_id == _CAPITAL) & state.isin(_CAPITAL, _CAPITALS)
        next_state = when(in_uppercase_run, _CAPITALS).otherwise(class_id)
        return struct(next_state.alias("state"), bits.alias("bits"))

    symbols = lit("".join(_CHAR_CLASSES))
    codes = transform(split(token, ""), lambda symbol: instr(symbols, symbol) - 1)
    initial = struct(lit(_START).alias("state"), lit(0.0).alias("bits"))
    return aggregate(codes, initial, accumulate)["bits"]


def _array_literal(values: list, element_type: str) -> Column:
    return from_json(lit(str(values)), f"array<{element_type}>")


def _detect_encoding(token: Column) -> Column:
    candidates = (
        when(
            token.rlike(f"^{pattern}$"),
            struct(lit(name).alias("name"), lit(alphabet).alias("alphabet")),
        )
        for name, pattern, alphabet in _ENCODINGS
    )
    return coalesce(*candidates)


def _symbol_uniformity(codes: Column, alphabet_size: Column) -> Column:
    """Return the p-value of Pearson's chi-squared test over all symbols of the alphabet.

    With low expected counts the statistic is more skewed than its asymptotic distribution, so it is
    compared with a chi-squared distribution matched to its exact mean, variance and skewness.
    """
    n = size(codes).cast("double")
    squared_counts = transform(
        array_distinct(codes),
        lambda code: F.pow(n - size(array_remove(codes, code)), 2),
    )
    statistic = array_sum(squared_counts) * alphabet_size / n - n
    variance = 2 * (alphabet_size - 1) * (n - 1) / n
    third_moment = (
        4 * (alphabet_size - 1) * (n - 1) * (2 * n + alphabet_size - 6) / (n * n)
    )
    dof = 8 * F.pow(variance, 3) / F.pow(third_moment, 2)
    z_score = (statistic - (alphabet_size - 1)) / sqrt(variance)

    def wilson_hilferty(dof: Column) -> Column:
        ratio = 1 + z_score * sqrt(2 / dof)
        cbrt_variance = 2 / (9 * dof)
        return _normal_tail((cbrt(ratio) - 1 + cbrt_variance) / sqrt(cbrt_variance))

    return let(dof, wilson_hilferty)


def _case_uniformity(token: Column, alphabet: Column) -> Column:
    """Return the p-value of Pearson's chi-squared test over uppercase, lowercase and other symbols.

    This test readily rejects ordinary words.
    """

    def chi_squared_term(exclude_regex: str) -> Column:
        observed = length(regexp_replace(token, exclude_regex, ""))
        class_size = length(regexp_replace(alphabet, exclude_regex, ""))
        expected = class_size / length(alphabet) * length(token)
        return try_divide(F.pow(observed - expected, 2), expected)

    def compute_p_value(terms: Column) -> Column:
        statistic = array_sum(terms)
        return when(size(terms) == 3, exp(-statistic / 2)).otherwise(
            _two_tailed_p_value(sqrt(statistic))
        )

    return let(
        array_compact(array(*map(chi_squared_term, ("[^A-Z]", "[^a-z]", "[A-Za-z]")))),
        compute_p_value,
    )


def _runs(codes: Column, alphabet_size: Column) -> Column:
    """Return the p-value of a runs test on the lower and upper halves of the alphabet.

    In a random token, about half of all transitions end a run.
    """
    return _lag_one_correlation_test(
        transform(codes, lambda code: signum(2 * code - alphabet_size + 1))
    )


def _serial_correlation(codes: Column, alphabet_size: Column) -> Column:
    """Return the p-value for the lag-1 autocorrelation of the symbols' alphabet indices."""
    mean = (alphabet_size - 1) / 2
    stddev = sqrt((alphabet_size * alphabet_size - 1) / 12)
    return _lag_one_correlation_test(
        transform(codes, lambda code: (code - mean) / stddev)
    )


def _lag_one_correlation_test(scores: Column) -> Column:
    """Return the two-tailed p-value for the lag-1 autocorrelation of standardized scores.

    Under independence, products of adjacent scores also have mean 0 and variance 1.
    """

    def compute_p_value(scores: Column) -> Column:
        n_pairs = size(scores) - 1
        previous = F.slice(scores, 1, n_pairs)
        current = F.slice(scores, 2, n_pairs)
        total = array_sum(zip_with(previous, current, lambda x, y: x * y))
        return _two_tailed_p_value(total / sqrt(n_pairs))

    return let(scores, compute_p_value)


def _two_tailed_p_value(z_score: Column) -> Column:
    return least(2 * _normal_tail(F.abs(z_score)), lit(1.0))


def _normal_tail(z_score: Column) -> Column:
    """Return the probability that a standard normal variable exceeds `z_score`."""

    def survival_function(z: Column) -> Column:
        t = 1 / (1 + _NORMAL_TAIL_SCALE * F.abs(z))
        coeffs = lit(list(reversed(_NORMAL_TAIL_TERMS)))
        polynomial = aggregate(coeffs, lit(0.0), lambda acc, coeff: (acc + coeff) * t)
        tail_prob = exp(-z * z / 2) / math.sqrt(2 * math.pi) * polynomial
        return when(z >= 0, tail_prob).otherwise(1 - tail_prob)

    return let(z_score, survival_function)
