"""Row-level features derived from a single credit application."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskframe.functions.numbers import nan_to_null

DAYS_PER_YEAR = 365
AGE_COLUMN = "days_birth"
MAX_CHILDREN = 5
MAX_FAMILY_MEMBERS = 6

# Minimum whole years of employment for each experience band.
EXPERIENCE_BANDS = {
    "Low Experience": 1,
    "Medium Experience": 6,
    "High Experience": 11,
    "Very High Experience": 21,
}


def whole_years(days_offset: Column) -> Column:
    """Convert a day offset from today (negative for past events) to whole years elapsed."""
    return F.floor(-days_offset.cast("double") / DAYS_PER_YEAR).cast("int")


def valid_days_employed(days_employed: Column) -> Column:
    """Replace the positive sentinel values that mean "not employed" with null."""
    return F.when(days_employed <= 0, days_employed)


def experience_level(days_employed: Column) -> Column:
    """Return the experience band, or null without at least one full year of valid employment."""
    years = whole_years(days_employed)
    bands_desc = reversed(EXPERIENCE_BANDS.items())
    return F.coalesce(
        *(F.when(years >= min_years, band) for band, min_years in bands_desc)
    )


def clip_upper(value: Column, cap: int) -> Column:
    """Clip ``value`` to at most ``cap``. Unlike ``least``, this preserves nulls."""
    return F.when(value > cap, cap).otherwise(value)


def derived_features(
    max_children: int = MAX_CHILDREN,
    max_family_members: int = MAX_FAMILY_MEMBERS,
    age_column: str = AGE_COLUMN,
) -> dict[str, Column]:
    """Return the expressions for cleaned and derived features, for use with ``withColumns``."""
    return {
        "cnt_children": clip_upper(F.col("cnt_children"), max_children),
        "amt_income_total": nan_to_null(F.col("amt_income_total")),
        "cnt_fam_members": clip_upper(
            nan_to_null(F.col("cnt_fam_members")), max_family_members
        ),
        "age": whole_years(F.col(age_column)),
        "experience_level": experience_level(F.col("days_employed")),
    }
