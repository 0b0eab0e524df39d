"""Jobs that write valid input rows and quarantine invalid ones with a rejection reason.

Each job overwrites its own subfolder of the output folder, so reruns do not create duplicates.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.core import storage
from milepost.fleet import Fleet
from milepost.functions.status import OK
from milepost.jobs.support import write_job_report, require_row_count
from milepost.operators import uploads, validation
from milepost.sources.screened import ValidatedOutput, write_with_quarantine


def screen_readings(spark: SparkSession, source: str, output: str) -> ValidatedOutput:
    """Write deduplicated fuel readings with parsed dates and quarantine invalid ones by status."""
    readings = validation.validate_readings(Fleet.from_folder(spark, source).readings)
    return _write_screening_results(readings, output, "readings", "status", clean=OK)


def screen_pings(spark: SparkSession, source: str, output: str) -> ValidatedOutput:
    """Write valid pings and quarantine each invalid ping once with its validation issues."""
    pings = Fleet.from_folder(spark, source).pings
    validated_df = validation.validate_pings(pings)
    result = _write_screening_results(validated_df, output, "pings", "issues", clean="")
    require_row_count("clean and quarantined pings", result.rows.count(), pings.count())
    return result


def load_uploaded_pings(
    spark: SparkSession, source: str, output: str
) -> ValidatedOutput:
    """Write parsed lines from accepted ping files and quarantine malformed lines as raw text."""
    fleet = Fleet.from_folder(spark, source)
    parsed_lines = uploads.parse_uploads(
        fleet.uploads, fleet.upload_lines, "geolocation"
    )
    return _write_screening_results(
        parsed_lines, output, "uploaded_pings", "status", clean=OK
    )


def _write_screening_results(
    validated_df: DataFrame, output: str, name: str, reason_col: str, clean: str
) -> ValidatedOutput:
    result = write_with_quarantine(
        validated_df, storage.join(output, name), F.col(reason_col) == clean
    )
    write_job_report(
        result.quarantine.groupBy(reason_col).count(), output, f"quarantined_{name}"
    )
    return result
