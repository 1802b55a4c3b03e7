"""Labels for grouping listeners and tracks."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Age groups: label -> (exclusive lower bound, inclusive upper bound). Labels sort by age.
AGE_GROUPS = {
    "18-25": (0, 25),
    "26-35": (25, 35),
    "36-45": (35, 45),
    "46-55": (45, 55),
    "56-65": (55, 65),
    "66+": (65, 100),
}


def age_group(age: Column) -> Column:
    """Return the age group label, or null if the age is out of range."""
    return F.coalesce(
        *(
            F.when((age > low) & (age <= high), label)
            for label, (low, high) in AGE_GROUPS.items()
        )
    )


def country_name(country: Column) -> Column:
    """Trim and lowercase the country, returning null if the result is empty."""
    return F.nullif(F.lower(F.trim(country)), F.lit(""))


def credited_artists(credit: Column) -> Column:
    """Split a `;`-separated credit into distinct, trimmed, non-empty artist names."""
    return F.array_distinct(F.array_remove(F.split(F.trim(credit), " *; *"), ""))
