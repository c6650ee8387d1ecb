"""Text cleansing expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space, Unicode-aware (no-break and other Unicode spaces included).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space of any kind (``trim`` only removes ASCII spaces)."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def title_case(col: Column) -> Column:
    """Capitalise every letter that follows a non-letter (or starts the text); lower-case the others.

    ``initcap`` only capitalises after spaces, so ``sint-jansplein 25a`` would
    stay ``Sint-jansplein 25a``. Here the text is split into runs of letters
    and runs of non-letters; each letter run gets an upper-case first letter.
    Accented letters count as letters. NULL stays NULL.
    """
    runs = F.regexp_extract_all(col, F.lit(r"(\p{L}+|\P{L}+)"), 1)
    fixed = F.transform(
        runs,
        lambda run: F.when(run.rlike(r"^\p{L}"),
                           F.concat(F.upper(F.substring(run, 1, 1)), F.lower(F.substring(run, 2, 1 << 30))))
        .otherwise(run))
    return F.when(col.isNull(), F.lit(None).cast("string")).otherwise(F.array_join(fixed, ""))


def default_if_blank(col: Column, default: str) -> Column:
    """Replace NULL or the empty string (not white space) by a default."""
    return F.when(col.isNull() | (col == ""), F.lit(default)).otherwise(col)


def postal_address(street: Column, number: Column, zipcode: Column, city: Column) -> Column:
    """``street number`` newline ``zipcode city``; NULL parts count as empty, outer white space removed."""
    parts = [F.coalesce(street, F.lit("")), F.lit(" "), F.coalesce(number, F.lit("")), F.lit("\n"),
             F.coalesce(zipcode, F.lit("")), F.lit(" "), F.coalesce(city, F.lit(""))]
    return strip_ws(F.concat(*parts))


def street_address(street: Column, number: Column) -> Column:
    """``street number`` with a NULL number as empty; a NULL street makes the address NULL."""
    return F.concat(street, F.lit(" "), F.coalesce(number, F.lit("")))


# Four ASCII digits, a space, then the city: a run of ASCII letters and spaces.
RESIDENCE_CITY_PATTERN = r"[0-9]{4} ([A-Za-z ]+)"


def residence_city(address: Column) -> Column:
    """City from a postal address: the letters-and-spaces run after a four-digit zipcode, trimmed.

    No match gives NULL (``regexp_extract`` returns the empty string then).
    """
    return F.trim(F.nullif(F.regexp_extract(address, RESIDENCE_CITY_PATTERN, 1), F.lit("")))
