"""Row status expressions. Each condition is a keyword argument whose name is used as its label."""

from pyspark.sql import Column
from pyspark.sql import functions as F

OK = "ok"


def first_matching_label(otherwise: str = OK, **conditions: Column) -> Column:
    """Return the label of the first true condition, or ``otherwise`` if none match."""
    cases = (F.when(condition, label) for label, condition in conditions.items())
    return F.coalesce(*cases, F.lit(otherwise))


def all_matching_labels(**conditions: Column) -> Column:
    """Return comma-separated labels of all true conditions, or an empty string if none match."""
    return F.concat_ws(
        ",", *(F.when(condition, label) for label, condition in conditions.items())
    )
