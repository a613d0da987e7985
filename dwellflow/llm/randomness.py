"""Column expressions that test whether a token could be uniformly random over the alphabet of its encoding."""

import math
import re
import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    cbrt,
    coalesce,
    create_map,
    exp,
    greatest,
    instr,
    lit,
    log,
    octet_length,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    translate,
    try_divide,
    when,
    zeroifnull,
    zip_with,
)

from dwellflow.llm.spans import let

_ALPHANUMERIC = string.digits + string.ascii_uppercase + string.ascii_lowercase
# Order matters: a token is assigned the first encoding whose alphabet contains all its characters.
ENCODINGS = {
    "hex": string.digits + "abcdef",
    "upper_hex": string.digits + "ABCDEF",
    "base32": "234567" + string.ascii_uppercase,
    "base36": string.digits + string.ascii_lowercase,
    "upper_base36": string.digits + string.ascii_uppercase,
    "base62": _ALPHANUMERIC,
    "base64": _ALPHANUMERIC + "+/",
    "base64url": _ALPHANUMERIC + "-_",
    "mixed": _ALPHANUMERIC + "+/-_",
}
RANDOMNESS_TESTS = ("symbols", "classes", "runs", "serial")

_CHARACTER_CLASSES = (
    string.digits,
    string.ascii_uppercase,
    string.ascii_lowercase,
    "+/-_",
)
_MIN_P_VALUE = 1e-30
# The runs and serial tests are highly correlated, so the combined variance is about that of three independent tests.
_EFFECTIVE_TEST_COUNT = 3


def infer_encoding(token: Column) -> Column:
    """Return the name of the token's encoding.

    Single-case encodings require both digits and letters, since plain words and numbers would otherwise fit too well.
    """
    cases = []
    for name, alphabet in ENCODINGS.items():
        lookaheads = (
            "(?=.*[0-9])(?=.*[A-Za-z])" if len(alphabet) < len(_ALPHANUMERIC) else ""
        )
        cases.append(
            when(token.rlike(f"^{lookaheads}[{re.escape(alphabet)}]++$"), name)
        )
    return coalesce(*cases)


def run_randomness_tests(token: Column, encoding: Column) -> Column:
    """Return a struct with a p-value for each of `RANDOMNESS_TESTS`. Small values are evidence against randomness.

    - ``symbols``: chi-squared test that all characters of the alphabet are equally frequent.
    - ``classes``: chi-squared test on digits, uppercase, lowercase and punctuation, with more power on short tokens.
    - ``runs``: Wald-Wolfowitz test on the runs of characters from the lower and the upper half of the alphabet.
    - ``serial``: serial correlation test on the ranks of adjacent characters.
    """
    alphabet = _build_encoding_map(
        {name: lit(chars) for name, chars in ENCODINGS.items()}
    )[encoding]

    def compute_p_values(ranks: Column, size: Column) -> Column:
        p_values = (
            _symbol_frequency_p_value(ranks, size),
            _character_class_p_value(token, encoding),
            _runs_p_value(ranks, size),
            _serial(ranks),
        )
        return struct(
            *[
                p_value.alias(name)
                for name, p_value in zip(RANDOMNESS_TESTS, p_values, strict=True)
            ]
        )

    def rank_and_test(chars: Column) -> Column:
        ranks = transform(
            split(token, ""),
            lambda character: instr(chars, character).cast("double") - 1,
        )
        return let(
            ranks,
            lambda bound_ranks: let(
                F.length(chars), lambda size: compute_p_values(bound_ranks, size)
            ),
        )

    return let(alphabet, rank_and_test)


def combined(p_values: Column) -> Column:
    """Combine the p-values using Fisher's method with Brown's correction for dependent tests."""

    def gamma_tail(x: Column) -> Column:
        return exp(-x) * sum(
            F.pow(x, power) / math.factorial(power)
            for power in range(_EFFECTIVE_TEST_COUNT)
        )

    neg_log_p_sum = -sum(
        log(greatest(p_values[name], lit(_MIN_P_VALUE))) for name in RANDOMNESS_TESTS
    )
    return let(
        neg_log_p_sum * _EFFECTIVE_TEST_COUNT / len(RANDOMNESS_TESTS), gamma_tail
    )


def normal_tail(z: Column) -> Column:
    """Approximate the standard normal P(Z > z), with about 0.3% relative error (Börjesson and Sundberg, 1979)."""

    def approximate_tail(value: Column) -> Column:
        density = exp(-value * value / 2) / math.sqrt(2 * math.pi)
        tail_probability = density / (
            0.661 * F.abs(value) + 0.339 * sqrt(value * value + 5.51)
        )
        return let(tail_probability, lambda p: when(value >= 0, p).otherwise(1 - p))

    return let(z, approximate_tail)


def chi_squared_tail(statistic: Column, degrees_of_freedom: Column) -> Column:
    """Approximate the chi-squared survival function at the given statistic (Wilson and Hilferty, 1931)."""
    return let(
        degrees_of_freedom,
        lambda k: normal_tail(
            (cbrt(statistic / k) - 1 + 2 / (9 * k)) / sqrt(2 / (9 * k))
        ),
    )


def _build_encoding_map(values: dict[str, Column]) -> Column:
    return create_map(
        *[part for name, value in values.items() for part in (lit(name), value)]
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda total, value: total + value)


def _sum_adjacent_pairs(
    values: Column, pair_fn: Callable[[Column, Column], Column]
) -> Column:
    """Sum `pair_fn` over all pairs of adjacent values."""
    return _array_sum(
        zip_with(
            F.slice(values, 1, F.size(values) - 1),
            F.slice(values, 2, F.size(values)),
            pair_fn,
        )
    )


def _two_sided_p_value(deviation: Column, variance: Column) -> Column:
    """Return the two-sided z-test p-value, or 0 (not random) for zero variance, e.g. when all characters are equal."""
    return coalesce(
        2 * normal_tail(try_divide(F.abs(deviation), sqrt(variance))), lit(0.0)
    )


def _symbol_frequency_p_value(ranks: Column, alphabet_size: Column) -> Column:
    def build_state(
        last_rank: Column, run_length: Column, sum_of_squares: Column
    ) -> Column:
        return struct(
            last_rank.alias("last"),
            run_length.alias("run"),
            sum_of_squares.alias("squares"),
        )

    def update_state(state: Column, rank: Column) -> Column:
        previous_count = when(rank == state.last, state.run).otherwise(0.0)
        return build_state(
            rank, previous_count + 1, state.squares + 2 * previous_count + 1
        )

    squared_counts = aggregate(
        sort_array(ranks), build_state(lit(-1.0), lit(0.0), lit(0.0)), update_state
    ).squares
    return chi_squared_tail(
        squared_counts * alphabet_size / F.size(ranks) - F.size(ranks),
        alphabet_size - 1,
    )


def _character_class_p_value(token: Column, encoding: Column) -> Column:
    class_probabilities = {
        name: lit(
            [
                len(set(chars) & set(alphabet)) / len(alphabet)
                for chars in _CHARACTER_CLASSES
            ]
        )
        for name, alphabet in ENCODINGS.items()
    }
    length = octet_length(token)
    counts = array(
        *[
            length - octet_length(translate(token, chars, ""))
            for chars in _CHARACTER_CLASSES
        ]
    )

    def compute_p_value(probabilities: Column) -> Column:
        terms = zip_with(
            counts,
            probabilities,
            lambda count, p: zeroifnull(try_divide(F.pow(count, 2), p)),
        )
        return chi_squared_tail(
            _array_sum(terms) / length - length,
            F.size(array_remove(probabilities, 0.0)) - 1,
        )

    return let(_build_encoding_map(class_probabilities)[encoding], compute_p_value)


def _runs_p_value(ranks: Column, alphabet_size: Column) -> Column:
    def is_upper_half(rank: Column) -> Column:
        return 2 * rank >= alphabet_size

    count = F.size(ranks).cast("double")
    transitions = _sum_adjacent_pairs(
        ranks,
        lambda left, right: (is_upper_half(left) != is_upper_half(right)).cast(
            "double"
        ),
    )
    expected = let(
        F.size(F.filter(ranks, is_upper_half)),
        lambda num_upper: 2 * (count - num_upper) * num_upper / count,
    )
    return let(
        expected,
        lambda mean: _two_sided_p_value(
            transitions - mean, mean * (mean - 1) / (count - 1)
        ),
    )


def _serial(ranks: Column) -> Column:
    count = F.size(ranks).cast("double")

    def compute_p_value(centered_ranks: Column) -> Column:
        sum_of_squares = _array_sum(
            transform(centered_ranks, lambda value: value * value)
        )
        correlation = try_divide(
            _sum_adjacent_pairs(centered_ranks, lambda left, right: left * right),
            sum_of_squares,
        )
        return _two_sided_p_value(
            correlation + 1 / count, F.pow(1 - 2 / count, 2) / (count - 1)
        )

    return let(
        let(
            _array_sum(ranks) / count,
            lambda mean: transform(ranks, lambda rank: rank - mean),
        ),
        compute_p_value,
    )
