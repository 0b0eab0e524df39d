"""Licence detection using the Dice coefficient of word bigrams between passages and templates.

For bigram counts ``a`` and ``b`` with ``s`` shared, the coefficient is ``2s / (a + b)``. Since
``s <= min(a, b)``, a threshold ``t`` is reachable only if ``min(a, b) / max(a, b) >= t / (2 - t)``.
This bound prunes passages before they are exploded into rows, and passage-template pairs before
shared bigrams are aggregated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.core.frames import with_known
from milepost.core.joins import MAX_BROADCAST_BYTES, estimate_size_bytes
from milepost.core.scratch import checkpoint_df
from milepost.llm.columns import (
    indices,
    let,
    array_offsets,
    prefix_scan,
    text_digest,
    text_or_empty,
    join_by_text_digest,
)
from milepost.llm.licenses.templates import common_licenses

# Spelling variants mapped to their canonical form.
SPELLINGS = {
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "https": "http",
}

_SENTENCE = r"(?!\z)(?:[^\n.!?]++|[.!?](?! ))*+(?:\n|[.!?] |\z)"
_STRIDES = [1 << bit for bit in range(29, -1, -1)]
_ROUNDING_MARGIN = 1e-3


def find_licenses(
    docs: DataFrame,
    templates: DataFrame | None = None,
    threshold: float = 0.85,
    text: str = "text",
) -> DataFrame:
    """Add ``licenses`` (each text's matches, best first) and ``license`` (the best match's name).

    Each match has ``license``, ``dice``, ``start`` and ``end`` fields. Every span of consecutive
    sentences or lines is a candidate passage, so a licence is found whether it is hard-wrapped or
    has no line breaks. Case and punctuation are ignored. Each licence is listed at most once, and
    is dropped if a better match overlaps it. Ties are broken by earliest start, then shortest
    passage, then licence name.

    ``templates`` has ``license`` and ``text`` columns and defaults to ``common_licenses``.
    Templates with no name or fewer than two words are ignored. Unmatched texts, including null and
    empty ones, get an empty array and a null ``license``.
    """
    templates = common_licenses(docs.sparkSession) if templates is None else templates
    index = _build_bigram_index(templates)
    min_ratio = threshold / (2 - threshold) * (1 - 1e-12)

    passages = _candidate_passages(docs, text, index, min_ratio)
    passage_cols = ["digest", "copies", "start", "end", "size"]
    sizes = F.col("size"), F.col("template_size")
    matches = (
        passages.select(*passage_cols, F.inline(_bigram_counts(F.col("words"))))
        .join(F.broadcast(index), "bigram")
        .filter(F.least(*sizes) >= min_ratio * F.greatest(*sizes))
        .groupBy(*passage_cols, "license", "template", "template_size")
        .agg(F.sum(F.least("count", "template_count")).alias("shared"))
        .withColumn("dice", 2 * F.col("shared") / (sizes[0] + sizes[1]))
        .filter(F.col("dice") >= threshold)
    )
    joined_df = join_by_text_digest(docs, _best_matches(matches), text)
    return joined_df.withColumns(
        {
            "licenses": F.coalesce("licenses", F.array()),
            "license": F.get("licenses", 0)["license"],
        }
    )


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0)


def _normalise_spelling(words: Column) -> Column:
    spelling_map = F.create_map(
        *(F.lit(word) for pair in SPELLINGS.items() for word in pair)
    )
    return F.transform(words, lambda word: F.coalesce(spelling_map[word], word))


def _bigram_counts(words: Column) -> Column:
    """Return each distinct ``bigram`` in an array of words, with its ``count``."""

    def run_length_encode(bigrams: Column) -> Column:
        def with_counts(starts: Column) -> Column:
            def build_entry(start: Column, i: Column) -> Column:
                count = F.coalesce(F.get(starts, i + 1), F.size(bigrams)) - start
                return F.struct(bigrams[start].alias("bigram"), count.alias("count"))

            return F.transform(starts, build_entry)

        starts = F.filter(
            indices(bigrams), lambda i: ~bigrams[i].eqNullSafe(F.get(bigrams, i - 1))
        )
        return let(starts, with_counts)

    pairs = F.transform(
        words, lambda word, i: F.concat(word, F.lit(" "), F.get(words, i + 1))
    )
    return let(F.sort_array(F.array_compact(pairs)), run_length_encode)


def _build_bigram_index(templates: DataFrame) -> DataFrame:
    named_df = with_known(templates, "license")
    words_df = named_df.select(
        "license", _normalise_spelling(_tokenize(F.col("text"))).alias("words")
    )
    index = checkpoint_df(
        words_df.distinct().select(
            "license",
            F.xxhash64("words").alias("template"),
            (F.size("words") - 1).alias("template_size"),
            F.inline(_bigram_counts(F.col("words"))).alias("bigram", "template_count"),
        )
    )
    if estimate_size_bytes(index) > MAX_BROADCAST_BYTES:
        raise ValueError(
            "the licence templates are too large to be sent to every executor"
        )
    return index


def _candidate_passages(
    docs: DataFrame, text: str, index: DataFrame, min_ratio: float
) -> DataFrame:
    """Return passages within the template size bounds that contain enough template words.

    Passages with the same start are shuffled as one row, holding the words of the longest passage
    and an array of end positions.
    """
    [(min_size, max_size, vocabulary)] = (
        index.select("template_size", F.explode(F.split("bigram", " ")).alias("word"))
        .agg(F.min("template_size"), F.max("template_size"), F.collect_set("word"))
        .collect()
    )
    words_by_freq = _words_by_max_frequency(index)
    sentences = F.col("sentences")
    words = F.col("words")

    def find_spans(start: Column) -> Column:
        ends = _candidate_ends(
            start, F.lit(min_size) * min_ratio, F.lit(max_size) / min_ratio, min_ratio
        )
        valid_ends = let(
            ends,
            lambda ends: _filter_repetitive_passages(
                start, ends, words_by_freq, min_ratio
            ),
        )
        return F.struct(start.alias("first"), valid_ends.alias("stops"))

    def build_passage(spans: Column, offsets: Column) -> Column:
        def build_end(end: Column) -> Column:
            return F.struct(
                offsets[end].alias("end"),
                _passage_bigram_count(spans["first"], end).alias("size"),
            )

        return F.struct(
            offsets[spans["first"]].alias("start"),
            _words_between(spans["first"], F.array_max(spans["stops"])).alias("words"),
            F.transform(spans["stops"], build_end).alias("ends"),
        )

    def count_template_words(tokens: Column) -> Column:
        return F.size(
            F.filter(tokens, lambda word: word.isin([*vocabulary, *SPELLINGS]))
        )

    split_text = F.regexp_extract_all(text_or_empty(text), F.lit(_SENTENCE), 0)
    candidates = F.transform(_candidate_starts(min_ratio), find_spans)
    lengths = F.transform(sentences, lambda sentence: F.length(sentence))
    passages = let(
        array_offsets(lengths),
        lambda offsets: F.transform(
            "runs", lambda spans: build_passage(spans, offsets)
        ),
    )
    return (
        docs.select(text_digest(text).alias("digest"), split_text.alias("sentences"))
        .withColumn("words", F.transform(sentences, _tokenize))
        .withColumns(
            {
                "word_totals": array_offsets(
                    F.transform(words, lambda tokens: F.size(tokens))
                ),
                "known_totals": array_offsets(F.transform(words, count_template_words)),
            }
        )
        .withColumn(
            "runs", F.filter(candidates, lambda spans: F.size(spans["stops"]) > 0)
        )
        .select("digest", F.inline(F.when(F.size("runs") > 0, passages)))
        .groupBy("digest", "start", "words", "ends")
        .agg(F.count("*").alias("copies"))
        .select("digest", "copies", "start", "words", F.inline("ends"))
        .withColumn("words", F.slice(words, 1, F.col("size") + 1))
    )


def _words_by_max_frequency(index: DataFrame) -> dict[int, list[str]]:
    """Group template words by the maximum number of bigrams they start in any one template."""
    return dict(
        index.groupBy(
            "license", "template", F.substring_index("bigram", " ", 1).alias("word")
        )
        .agg(F.sum("template_count").alias("uses"))
        .groupBy("word")
        .agg(F.max("uses").alias("uses"))
        .groupBy("uses")
        .agg(F.collect_list("word"))
        .collect()
    )


def _candidate_starts(min_ratio: float) -> Column:
    """Return the indices of sentences that can start a passage with enough template words.

    Ordinary prose yields few candidates. Among starts separated only by sentences with no words,
    only the earliest is kept, since it would win the tie-break.
    """

    def filter_starts(surplus: Column, suffix_max: Column) -> Column:
        def is_candidate(i: Column) -> Column:
            has_enough_words = (
                suffix_max[i + 1] - surplus[i] >= 1 - min_ratio - _ROUNDING_MARGIN
            )
            return has_enough_words & ((i == 0) | _previous_sentence_has_words(i))

        return F.filter(indices(F.col("words")), is_candidate)

    def find_starts(surplus: Column) -> Column:
        suffix_max = F.reverse(prefix_scan(F.reverse(surplus), F.greatest))
        return let(suffix_max, lambda suffix_max: filter_starts(surplus, suffix_max))

    surplus = F.zip_with(
        "known_totals", "word_totals", lambda known, total: known - min_ratio * total
    )
    return let(surplus, find_starts)


def _candidate_ends(
    start: Column, min_size: Column, max_size: Column, min_ratio: float
) -> Column:
    """Return the exclusive end indices of candidate passages from sentence ``start``.

    A candidate has ``min_size`` to ``max_size`` bigrams and enough template words.
    """

    def advance(end: Column, stride: Column) -> Column:
        return F.when(
            _passage_bigram_count(start, end + stride) <= max_size, end + stride
        ).otherwise(end)

    def is_candidate(end: Column) -> Column:
        size = _passage_bigram_count(start, end)
        known_totals = F.col("known_totals")
        has_enough_words = (
            known_totals[end] - known_totals[start] - 1 >= min_ratio * size
        )
        return has_enough_words & (size >= min_size) & _previous_sentence_has_words(end)

    return F.filter(
        F.sequence(start, F.aggregate(F.lit(_STRIDES), start, advance)), is_candidate
    )


def _filter_repetitive_passages(
    start: Column, ends: Column, words_by_freq: dict[int, list[str]], min_ratio: float
) -> Column:
    """Drop the ``ends`` of passages too repetitive to share enough bigrams with a template.

    However often a word is repeated, it cannot start more shared bigrams than it starts in a
    template. Summing over the distinct words gives an upper bound on the overlap.
    """

    def add_max_freq(acc: Column, word: Column) -> Column:
        counts = (
            F.when(word.isin(words), count)
            for count, words in sorted(words_by_freq.items())
        )
        return acc + F.coalesce(*counts, F.lit(0))

    distinct_words = F.array_distinct(_words_between(start, F.array_max(ends)))
    return let(
        F.aggregate(distinct_words, F.lit(0), add_max_freq),
        lambda max_shared: F.filter(
            ends,
            lambda end: max_shared >= min_ratio * _passage_bigram_count(start, end),
        ),
    )


def _passage_bigram_count(start: Column, end: Column) -> Column:
    """Count the bigrams in sentences ``[start, end)``. Return null if ``end`` is out of bounds."""
    return F.get("word_totals", end) - F.get("word_totals", start) - 1


def _previous_sentence_has_words(sentence_index: Column) -> Column:
    return F.size(F.get("words", sentence_index - 1)) > 0


def _words_between(start: Column, end: Column) -> Column:
    sentence_words = F.transform(
        F.sequence(start, end - 1), lambda i: F.col("words")[i]
    )
    return _normalise_spelling(F.flatten(sentence_words))


def _best_matches(matches: DataFrame) -> DataFrame:
    """Keep the best match per text and licence, unless another licence's better match overlaps it.

    Matches are ranked by shared bigrams minus the unmatched bigrams on both sides, so a full
    licence text outranks one of its own sentences.
    """
    score = 3 * F.col("shared") - F.col("size") - F.col("template_size")
    match = F.struct((-score).alias("rank"), "start", "end", "license", "dice")
    copies = F.min("copies").alias("copies")
    ranked = F.col("ranked")

    def has_no_better_overlap(hit: Column) -> Column:
        return ~F.exists(
            ranked,
            lambda other: (other < hit)
            & (other.start < hit.end)
            & (hit.start < other.end),
        )

    def select_output_fields(hit: Column) -> Column:
        return F.struct(
            *(hit[field].alias(field) for field in ("license", "dice", "start", "end"))
        )

    return (
        matches.groupBy("digest", "license")
        .agg(copies, F.min(match).alias("match"))
        .groupBy("digest")
        .agg(copies, F.sort_array(F.collect_list("match")).alias("ranked"))
        .withColumn(
            "licenses",
            F.transform(F.filter(ranked, has_no_better_overlap), select_output_fields),
        )
        .drop("ranked")
    )
