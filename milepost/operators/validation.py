"""Data quality rules for readings and pings. Invalid values are flagged and never raise errors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.core.frames import with_column_evaluated_once
from milepost.core.joins import join_lookup
from milepost.core.scratch import materialize_as_parquet
from milepost.functions.dates import parse_day_first_date
from milepost.functions.numeric import is_true
from milepost.functions.pings import RISKY_LABELS, SAFE_LABEL, has_position, is_risky
from milepost.functions.status import OK, all_matching_labels, first_matching_label

MAX_VELOCITY = 120

# Number of 64-bit words in the Bloom filter of duplicate fingerprints. Small enough to broadcast.
_FILTER_WORDS = 1 << 19


def _is_missing_id() -> Column:
    return F.col("driverid").isNull() | F.col("truckid").isNull()


def with_reading_status(readings: DataFrame) -> DataFrame:
    """Add ``read_on`` (the reading date, parsed day-first) and a validation ``status``."""
    miles, gas = F.col("miles"), F.col("gas")
    status = first_matching_label(
        no_id=_is_missing_id(),
        bad_date=F.col("read_on").isNull(),
        no_figures=miles.isNull() | gas.isNull(),
        not_positive=(miles <= 0) | (gas <= 0),
    )
    parsed = with_column_evaluated_once(
        readings, "read_on", parse_day_first_date(F.col("reading_date"))
    )
    return parsed.withColumn("status", status)


def filter_valid_readings(readings: DataFrame) -> DataFrame:
    """Return the valid readings with ``read_on`` added. Duplicates are not removed."""
    return with_reading_status(readings).filter(F.col("status") == OK).drop("status")


def validate_readings(readings: DataFrame) -> DataFrame:
    """Deduplicate readings and add the parsed date, occurrence count (``copies``) and status."""
    deduplicated = readings.groupBy(*readings.columns).agg(F.count("*").alias("copies"))
    return with_reading_status(deduplicated).select(
        *readings.columns, "read_on", "copies", "status"
    )


def flag_duplicate_pings(pings: DataFrame) -> DataFrame:
    """Add ``resent``, which is true if an otherwise identical ping has a lower ``seq``.

    Only pings with a possibly duplicated fingerprint are compared in full. First occurrences are
    found by aggregation, so heavy duplication cannot overload one task, and joined back on ``seq``.
    """
    dedup_cols = pings.drop("seq").columns
    flagged = _flag_duplicate_candidates(
        pings.withColumn("fingerprint", F.xxhash64(*dedup_cols))
    )

    not_resent = F.lit(False).alias("resent")
    candidates = materialize_as_parquet(
        flagged.filter("suspect").select(*pings.columns)
    )
    originals = (
        candidates.groupBy(*dedup_cols)
        .agg(F.min("seq").alias("seq"))
        .select("seq", not_resent)
    )
    unique_pings = flagged.filter(~F.col("suspect")).select(*pings.columns, not_resent)
    return unique_pings.unionByName(
        candidates.join(originals, "seq", "left").fillna(True, "resent")
    )


def _flag_duplicate_candidates(pings: DataFrame) -> DataFrame:
    """Flag every ping with a duplicate ``fingerprint`` as ``suspect``, allowing false positives.

    Each duplicate fingerprint sets three bits in one word of a Bloom filter. The filter can be
    broadcast regardless of duplicate count, so the join neither shuffles nor sorts the pings.
    """
    word_index = F.pmod("fingerprint", F.lit(_FILTER_WORDS))
    bit_template = "shiftleft(1L, int(shiftright(fingerprint, {}) & 63))"
    bitmask = F.expr(" | ".join(map(bit_template.format, (40, 46, 52))))
    duplicate_fingerprints = (
        pings.groupBy("fingerprint").count().filter(F.col("count") > 1)
    )
    bloom_filter = duplicate_fingerprints.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits"), F.sum("count").alias("count")
    )
    keyed_pings = pings.withColumn("_word", word_index)
    joined = join_lookup(
        keyed_pings, bloom_filter, "_word", weight="count", spread_by="seq"
    )
    return joined.withColumn(
        "suspect", is_true(F.col("_bits").bitwiseAND(bitmask) == bitmask)
    )


def validate_pings(pings: DataFrame, max_velocity: int = MAX_VELOCITY) -> DataFrame:
    """Add ``issues``, a comma-separated list of failed checks that is empty for valid pings."""
    event = F.col("event")
    flags_valid = F.col("event_ind").isin(0, 1) & F.col("idling_ind").isin(0, 1)
    unlabelled_risk = (event == SAFE_LABEL) & is_risky()
    unflagged_risk = event.isin(*RISKY_LABELS) & (F.col("event_ind") == 0)
    issues = all_matching_labels(
        resent=F.col("resent"),
        no_id=_is_missing_id(),
        no_time=F.col("ts").isNull(),
        bad_position=~has_position(),
        bad_velocity=~is_true(F.col("velocity").between(0, max_velocity)),
        bad_flag=~is_true(flags_valid),
        label_conflict=unlabelled_risk | unflagged_risk,
    )
    return flag_duplicate_pings(pings).select(*pings.columns, issues.alias("issues"))
