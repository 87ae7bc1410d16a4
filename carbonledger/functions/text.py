"""Text helpers that keep values exactly as delivered unless asked otherwise."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A file path ends in <SITE>/MISSION/<name>, <SITE>/INFORMATIQUE/<name> or
# <SITE>/<roster name>; the office is the <SITE> folder.
_SITE_IN_PATH = r"([^/]+)/(?:MISSION/|INFORMATIQUE/)?[^/]+$"
# Delivery files end in _<yyyyMMdd>.txt.
_DATE_IN_PATH = r"_([0-9]{8})\.txt$"


def is_blank(col: Column) -> Column:
    """True for NULL, empty or white-space-only text."""
    return col.isNull() | col.rlike(r"^\s*$")


def site_from_path(path: Column) -> Column:
    """The office folder of a delivery path, NULL when the path has no folder."""
    site = F.regexp_extract(path, _SITE_IN_PATH, 1)
    return F.when(site != "", site)


def file_date_from_path(path: Column) -> Column:
    """The delivery date written in a feed file name, NULL if absent or invalid."""
    digits = F.regexp_extract(path, _DATE_IN_PATH, 1)
    return F.when(digits != "", F.try_to_date(digits, "yyyyMMdd"))


def title_case(col: Column) -> Column:
    """Upper-case each letter that follows a non-letter, lower-case all others.

    This is Python's ``str.title`` rule ('transports en commun' gives
    'Transports En Commun', 'new-york' gives 'New-York'), which Spark's
    ``initcap`` does not follow: it only starts words after spaces.
    """
    lowered = F.lower(col)
    # Split into letter runs and the separators between them, capitalise the
    # first character of each letter run, and glue the pieces back.
    pieces = F.regexp_extract_all(lowered, F.lit(r"(\p{L}+|[^\p{L}]+)"), 1)
    capitalised = F.transform(
        pieces,
        lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, 2, 1 << 30)),
    )
    return F.when(col.isNotNull(), F.array_join(capitalised, ""))
