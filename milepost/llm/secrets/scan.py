"""Detect secrets as text spans using regex patterns and randomness tests.

The corpus is read twice and never shuffled. The first pass builds a histogram of the p-values of
all long tokens and computes the significance thresholds; the second applies them.
"""

import operator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milepost.core.frames import unique_column_name
from milepost.llm.columns import let, prefix_scan, text_or_empty
from milepost.llm.secrets.randomness import detect_encoding, randomness_p_value

# Secret kinds detected by regex. An assignment also needs a value (capture group 2) of at least
# 12 characters.
PATTERNS = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)""",
    "access": "AKIA[A-Z0-9]{14,}",
    "hex": "[0-9a-f]{16,}",
}
MIN_ASSIGNED_CHARS = 12
RANDOM = "random"
KINDS = (*PATTERNS, RANDOM)

# Candidates for the randomness tests: long tokens and their long parts, such as a key in a path.
TOKEN = "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"
TOKEN_PART = "(?<=[+/_-])[A-Za-z0-9]{20,}|(?<![A-Za-z0-9])[A-Za-z0-9]{20,}+(?=[+/_-])"
# A token that mixes base64 and base64url special characters matches neither encoding, but its
# substrings can. Purely alphanumeric runs are already matched by TOKEN_PART.
ENCODED_RUNS = [
    f"(?<![A-Za-z0-9{chars}])(?=[A-Za-z0-9]*+[{chars}])"
    f"(?:(?<=[{delims}])[A-Za-z0-9{chars}]{{20,}}|[A-Za-z0-9{chars}]{{20,}}+(?=[{delims}]))"
    for chars, delims in (("_-", "+/"), ("+/", "_-"))
]
FALSE_DISCOVERY_RATE = 0.01

# P-values are bucketed on a log scale with this many steps per halving, down to about 1e-30.
_GRID_STEPS = 16
_GRID_END = 1600


def find_secrets(
    docs: DataFrame,
    false_discovery_rate: float = FALSE_DISCOVERY_RATE,
    text: str = "text",
) -> DataFrame:
    """Add a ``secrets`` array of (``kind``, ``start``, ``end``) spans, sorted by start and kind.

    Each of ``PATTERNS`` is matched left to right, without overlap within its kind. A token of 20 or
    more characters is classified as ``random`` unless a pattern covers it or the randomness tests
    reject it. The false discovery rate is controlled over the whole corpus, stratified by encoding
    and power-of-two length bucket: at most ``false_discovery_rate`` of the rejected tokens are
    expected to actually be random. Null and empty texts have no secrets.
    """
    temp_col = unique_column_name(docs, "_secrets")
    scanned = _with_secret_spans(docs, temp_col, text, false_discovery_rate)
    return scanned.withColumn("secrets", F.col(temp_col)).drop(temp_col)


def redact_secrets(
    docs: DataFrame,
    replacement: str = "[REDACTED]",
    false_discovery_rate: float = FALSE_DISCOVERY_RATE,
    text: str = "text",
) -> DataFrame:
    """Replace the spans detected by ``find_secrets``, merging overlaps. Null text stays null."""
    temp_col = unique_column_name(docs, "_secrets")

    def redact(spans: Column) -> Column:
        gaps = _text_between_spans(text_or_empty(text), spans)
        return F.when(F.size(spans) > 0, F.array_join(gaps, replacement)).otherwise(
            F.col(text)
        )

    scanned = _with_secret_spans(docs, temp_col, text, false_discovery_rate)
    return scanned.withColumn(text, let(F.col(temp_col), redact)).drop(temp_col)


def _with_secret_spans(
    docs: DataFrame, output_col: str, text: str, fdr: float
) -> DataFrame:
    """Add the secret spans in stages, as a single expression would be too deep for the analyser."""
    thresholds = _compute_fdr_thresholds(docs, text, fdr)
    content = text_or_empty(text)
    current = F.col(output_col)

    def is_random(score: Column) -> Column:
        return score["step"] < F.coalesce(
            thresholds[score["stratum"]], F.lit(_GRID_END + 1)
        )

    return (
        docs.withColumn(output_col, let(content, _extract_tokens))
        .withColumn(
            output_col,
            F.filter(
                current, lambda token: let(_score_token(token["text"]), is_random)
            ),
        )
        .withColumn(
            output_col,
            F.concat(let(content, _pattern_spans), _to_sortable_spans(current, RANDOM)),
        )
        .withColumn(output_col, let(F.sort_array(current), _drop_covered_tokens))
    )


def _compute_fdr_thresholds(docs: DataFrame, text: str, fdr: float) -> Column:
    """Map each stratum to its Benjamini-Hochberg threshold. There are at most 8 x 31 strata."""
    histogram = (
        docs.select(
            F.explode(let(text_or_empty(text), _extract_tokens)["text"]).alias("token")
        )
        .select(F.inline(F.array(_score_token(F.col("token")))))
        .groupBy("stratum", "step")
        .count()
    )
    stratum_window = Window.partitionBy("stratum")
    rank = F.sum("count").over(stratum_window.orderBy(F.desc("step")))
    critical_value = fdr * rank / F.sum("count").over(stratum_window)
    thresholds = (
        histogram.filter(F.col("stratum").isNotNull())
        .withColumn("holds", F.pow(2, -F.col("step") / _GRID_STEPS) <= critical_value)
        .filter("holds")
        .groupBy("stratum")
        .agg(F.min("step"))
    )
    entries = [F.lit(value) for row in thresholds.collect() for value in row]
    return F.create_map(*entries).cast("map<string, long>")


def _score_token(token: Column) -> Column:
    """Return a token's stratum and the grid step just above its p-value (null if no encoding)."""

    def score(encoding: Column) -> Column:
        stratum = F.concat_ws(" ", encoding, F.floor(F.log2(F.length(token) + 0.5)))
        p_value = F.greatest(
            randomness_p_value(token, encoding), F.lit(2 ** (-_GRID_END / _GRID_STEPS))
        )
        step = F.floor(-F.log2(p_value) * _GRID_STEPS)
        return F.when(
            encoding.isNotNull(), F.struct(stratum.alias("stratum"), step.alias("step"))
        )

    return let(detect_encoding(token), score)


def _pattern_spans(text: Column) -> Column:
    def has_long_value(match: Column) -> Column:
        value = F.regexp_extract(match["text"], PATTERNS["assign"], 2)
        return F.length(value) >= MIN_ASSIGNED_CHARS

    matches_by_kind = {
        kind: _find_matches(text, pattern) for kind, pattern in PATTERNS.items()
    }
    matches_by_kind["assign"] = F.filter(matches_by_kind["assign"], has_long_value)
    return F.concat(
        *(
            _to_sortable_spans(matches, kind)
            for kind, matches in matches_by_kind.items()
        )
    )


def _drop_covered_tokens(spans: Column) -> Column:
    def drop_covered(max_ends: Column) -> Column:
        return F.filter(
            spans, lambda span, i: (span.kind != RANDOM) | (span.end > max_ends[i])
        )

    def to_output_span(span: Column) -> Column:
        return F.struct(
            *(span[field].alias(field) for field in ("kind", "start", "end"))
        )

    return F.transform(let(_running_max_end(spans), drop_covered), to_output_span)


def _to_sortable_spans(matches: Column, kind: str) -> Column:
    def to_span(match: Column) -> Column:
        return F.struct(
            match["start"].alias("start"),
            F.lit(KINDS.index(kind)).alias("rank"),
            (match["start"] + F.length(match["text"])).alias("end"),
            F.lit(kind).alias("kind"),
        )

    return F.transform(matches, to_span)


def _extract_tokens(text: Column) -> Column:
    def has_mixed_alphabets(token: Column) -> Column:
        return token["text"].rlike("[+/]") & token["text"].rlike("[_-]")

    def with_parts(tokens: Column) -> Column:
        parts = F.when(F.size(tokens) > 0, _find_matches(text, TOKEN_PART)).otherwise(
            F.array()
        )
        runs = F.concat(*(_find_matches(text, pattern) for pattern in ENCODED_RUNS))
        runs = F.when(F.exists(tokens, has_mixed_alphabets), runs).otherwise(F.array())
        return F.concat(tokens, parts, runs)

    return let(_find_matches(text, TOKEN), with_parts)


def _find_matches(text: Column, pattern: str) -> Column:
    """Return each match's ``text`` and ``start``, using cumulative match and gap lengths."""

    def to_match_struct(match: Column, end: Column) -> Column:
        return F.struct(match.alias("text"), (end - F.length(match)).alias("start"))

    def with_offsets(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        strides = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        match_structs = F.zip_with(
            matches, prefix_scan(strides, operator.add), to_match_struct
        )
        return F.when(F.size(matches) > 0, match_structs).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), with_offsets)


def _running_max_end(spans: Column) -> Column:
    """Return the running maximum end offset before each sorted span and after the last."""
    return prefix_scan(F.array_prepend(spans["end"], 0), F.greatest)


def _text_between_spans(text: Column, spans: Column) -> Column:
    """Return the text segments before, between and after the sorted spans.

    Segments are sliced from UTF-32, which allows constant-time indexing. With UTF-8, each slice
    would scan from the start of the text.
    """

    def extract_gaps(utf32: Column, max_ends: Column) -> Column:
        def decode_slice(start: Column, end: Column) -> Column:
            # The decoder strips one byte order mark, so prepend one to preserve any in the text.
            bom = F.lit("\N{BYTE ORDER MARK}".encode("utf-32-be"))
            segment = F.concat(bom, utf32.substr(4 * start + 1, 4 * (end - start)))
            return F.when(start <= end, F.decode(segment, "UTF-32"))

        gap_ends = F.array_append(spans["start"], F.length(text))
        return F.array_compact(F.zip_with(max_ends, gap_ends, decode_slice))

    return let(
        F.encode(text, "UTF-32"),
        lambda utf32: extract_gaps(utf32, _running_max_end(spans)),
    )
