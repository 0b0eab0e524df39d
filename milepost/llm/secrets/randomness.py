"""Statistical tests of whether a token was drawn uniformly at random from its alphabet."""

import math
import operator
from collections.abc import Callable
from functools import partial, reduce
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from milepost.llm.columns import let

# Character classes (digits, uppercase, other) of each encoding, in order of alphabet size.
ENCODINGS = {
    "hex": (digits, "", "abcdef"),
    "hex_upper": (digits, "ABCDEF", ""),
    "base32": ("234567", ascii_uppercase, ""),
    "base36": (digits, "", ascii_lowercase),
    "base36_upper": (digits, ascii_uppercase, ""),
    "base62": (digits, ascii_uppercase, ascii_lowercase),
    "base64": (digits, ascii_uppercase, ascii_lowercase + "+/"),
    "base64url": (digits, ascii_uppercase, ascii_lowercase + "_-"),
}


def detect_encoding(token: Column) -> Column:
    """Return the name of the encoding with the smallest alphabet that covers the token.

    Return null if none matches, or if the token is all digits or all letters of one case, since
    those are treated as numbers and words.
    """
    encoding = F.when(
        token.rlike("^(?:[0-9]*+|[a-z]*+|[A-Z]*+)$"), F.lit(None).cast("string")
    )
    for name, classes in ENCODINGS.items():
        encoding = encoding.when(token.rlike(f"^[{''.join(classes)}]*+$"), name)
    return encoding


def randomness_p_value(token: Column, encoding: Column) -> Column:
    """Return a token's p-value under the null hypothesis that it is random.

    The token must have at least four characters. Fisher's method combines four tests: chi-squared
    between character classes, chi-squared within them, a runs test on the classes, and serial
    correlation.
    """
    alphabet = _lookup_by_encoding(encoding, "".join)
    sizes = _lookup_by_encoding(
        encoding, lambda classes: [len(symbols) for symbols in classes]
    )

    def sum_neg_log_p(values: Column, sizes: Column) -> Column:
        def classify(value: Column) -> Column:
            return (value >= sizes[0]).cast("int") + (
                value >= sizes[0] + sizes[1]
            ).cast("int")

        def class_tests_log_p(classes: Column) -> Column:
            return let(
                _bincount(classes, F.size(sizes)),
                lambda counts: _uniformity_log_p(values, counts, sizes)
                + _runs_test_log_p(classes, counts),
            )

        return -let(
            F.transform(values, classify), class_tests_log_p
        ) - _serial_correlation_log_p(values)

    values = let(
        token.cast("binary"), lambda raw: let(alphabet, partial(_alphabet_indices, raw))
    )
    neg_log_p = let(
        values, lambda values: let(sizes, lambda sizes: sum_neg_log_p(values, sizes))
    )
    return let(neg_log_p, lambda x: F.exp(-x) * (1 + x + x**2 / 2 + x**3 / 6))


def _alphabet_indices(raw: Column, alphabet: Column) -> Column:
    """Map each byte to its index in the alphabet.

    Works on bytes because per-character strings would exhaust the heap for long tokens.
    """
    positions = F.sequence(F.lit(1), F.length(raw))
    return F.transform(
        positions, lambda pos: F.position(raw.substr(pos, F.lit(1)), alphabet) - 1
    )


def _uniformity_log_p(values: Column, class_counts: Column, sizes: Column) -> Column:
    """Sum the log p-values of Pearson's chi-squared tests between and within character classes."""
    length = F.size(values)
    alphabet_size = sizes[0] + sizes[1] + sizes[2]
    num_classes = F.size(F.array_remove(sizes, 0))

    def chi_squared(squares: Column) -> Column:
        return _array_sum(squares) * alphabet_size / length - length

    total_chi2 = chi_squared(
        F.transform(_bincount(values, alphabet_size), lambda count: count**2)
    )
    between_chi2 = chi_squared(
        F.zip_with(class_counts, sizes, lambda n, k: n**2 / F.greatest(k, F.lit(1)))
    )
    return let(
        between_chi2,
        lambda between: _log_chi_squared_tail(between, num_classes - 1)
        + _log_chi_squared_tail(total_chi2 - between, alphabet_size - num_classes),
    )


def _runs_test_log_p(classes: Column, counts: Column) -> Column:
    """Return the log p-value of the multi-class Wald-Wolfowitz runs test."""
    n = F.size(classes).cast("double")
    runs = F.size(
        F.filter(classes, lambda label, i: ~label.eqNullSafe(F.get(classes, i - 1)))
    )
    squares, cubes = (
        reduce(operator.add, (counts[i] ** p for i in range(3))) for p in (2, 3)
    )
    variance = (squares * (squares + n * (n + 1)) - 2 * n * cubes - n**3) / (
        n**2 * (n - 1)
    )
    return _two_sided_log_p(runs - (n + 1 - squares / n), variance)


def _serial_correlation_log_p(values: Column) -> Column:
    """Return the log p-value of the circular lag-1 serial correlation."""
    n = F.size(values).cast("double")
    correction = _array_sum(values) ** 2 / n
    products = _array_sum(
        F.transform(values, lambda x, i: x * values[(i + 1) % F.size(values)])
    )
    squares = _array_sum(F.transform(values, lambda x: x * x))
    correlation = F.coalesce(
        F.try_divide(products - correction, squares - correction), F.lit(1.0)
    )
    return _two_sided_log_p(
        correlation + 1 / (n - 1), n * (n - 3) / ((n + 1) * (n - 1) ** 2)
    )


def _log_chi_squared_tail(statistic: Column, dof: Column) -> Column:
    """Approximate the chi-squared log survival function with the Wilson-Hilferty transformation."""
    variance = 2 / (9 * dof)
    return _log_normal_tail((F.cbrt(statistic / dof) - 1 + variance) / F.sqrt(variance))


def _two_sided_log_p(deviation: Column, variance: Column) -> Column:
    z = F.coalesce(F.try_divide(F.abs(deviation), F.sqrt(F.abs(variance))), F.lit(0.0))
    return F.least(_log_normal_tail(z) + math.log(2), F.lit(0.0))


def _log_normal_tail(z: Column) -> Column:
    """Approximate the standard normal log survival function.

    Uses the Börjesson-Sundberg formula, which is accurate to 0.3% even in the far tail.
    """

    def log_survival(z: Column) -> Column:
        hazard = 0.661 * F.abs(z) + 0.339 * F.sqrt(z**2 + 5.51)
        log_tail = -(z**2) / 2 - F.log(math.sqrt(2 * math.pi) * hazard)
        return F.when(z >= 0, log_tail).otherwise(F.log1p(-F.exp(log_tail)))

    return let(z, log_survival)


def _lookup_by_encoding(
    encoding: Column, value_fn: Callable[[tuple[str, ...]], object]
) -> Column:
    entries = ((name, value_fn(classes)) for name, classes in ENCODINGS.items())
    return F.create_map(*(F.lit(part) for entry in entries for part in entry))[encoding]


def _bincount(values: Column, num_bins: Column) -> Column:
    """Count the occurrences of each integer in ``[0, num_bins)``."""
    bins = F.sequence(F.lit(0), num_bins - 1)
    return F.transform(
        bins, lambda x: F.size(values) - F.size(F.array_remove(values, x))
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
