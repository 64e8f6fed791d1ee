"""Parsing and normalisation of Dutch postcodes: a four-digit sector followed by two letters."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    isnull,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    replace,
    rlike,
    substring,
    when,
)

FULL_POSTCODE = r"^[0-9]{4}[A-Z]{2}\z"
SECTOR_ONLY = r"^[0-9]{4}\z"
_WELL_FORMED_POSTCODE = r"^[0-9]{4} ?[A-Z]{2}\z"

# Java's \b treats accented letters as word characters, so define ASCII word boundaries explicitly.
_WORD_START = "(?<![0-9A-Za-z_])"
_WORD_END = "(?![0-9A-Za-z_])"
STRICT_POSTCODE = rf"{_WORD_START}[0-9]{{4}}\s*[A-Z]{{2}}{_WORD_END}"
LOOSE_POSTCODE = rf"{_WORD_START}[0-9]{{4}}\s*[A-Z0-9]+{_WORD_END}"

CLASSES_TO_GEOCODE = ("missing", "partial", "junk")


def normalise_postcode(text: Column | str, upper: bool = True) -> Column:
    """Keep only ASCII letters and digits, upper-cased unless ``upper`` is false. The result may be empty."""
    return _normalise_with_fast_path(text, _strip_non_alphanumeric(text, upper))


def postcode_key(text: Column | str) -> Column:
    """Return the normalised text without validating its format, or null if it is empty."""
    return _normalise_with_fast_path(
        text, nullif(_strip_non_alphanumeric(text), lit(""))
    )


def parse_full_postcode(text: Column | str) -> Column:
    """Return the normalised text if it is four digits and two letters, otherwise null."""
    return _normalise_with_fast_path(
        text, regexp_substr(_strip_non_alphanumeric(text), lit(FULL_POSTCODE))
    )


def extract_postcode(text: Column | str, strict: bool = True) -> Column:
    """Extract the first postcode in the text verbatim, or an empty string if there is none.

    Strict mode matches four digits and two upper-case letters. Loose mode matches four digits
    followed by any upper-case letters or digits.
    """
    return regexp_extract(text, STRICT_POSTCODE if strict else LOOSE_POSTCODE, 0)


def embedded_postcode(text: Column | str) -> Column:
    """Extract and normalise the postcode in text such as ``Lowlands 4821 KL``; return null if there is none."""
    return when(
        rlike(text, lit(STRICT_POSTCODE)),
        _strip_non_alphanumeric(extract_postcode(text), upper=False),
    )


def postcode_class(text: Column | str) -> Column:
    """Classify a raw postcode for cleaning as ``missing``, ``partial``, ``full``, ``embedded`` or ``junk``."""
    return (
        when(isnull(text) | (length(text) == 0), "missing")
        .when(rlike(text, lit(SECTOR_ONLY)), "partial")
        .when(parse_full_postcode(text).isNotNull(), "full")
        .when(rlike(text, lit(STRICT_POSTCODE)), "embedded")
        .otherwise("junk")
    )


def get_postcode_sector(postcode: Column | str) -> Column:
    """Return the four digits of a full postcode. A sector has at most 26 x 26 postcodes."""
    return substring(postcode, 1, 4)


def get_postcode_region(postcode: Column | str) -> Column:
    """Return the first two digits of a full postcode."""
    return substring(postcode, 1, 2)


def _strip_non_alphanumeric(text: Column | str, upper: bool = True) -> Column:
    stripped = regexp_replace(text, "[^0-9A-Za-z]+", "")
    return F.upper(stripped) if upper else stripped


def _normalise_with_fast_path(text: Column | str, fallback: Column) -> Column:
    """Remove the space from well-formed postcodes and use ``fallback`` for the rest.

    Most postcodes are well formed, and a literal replace is much cheaper than a regex replace.
    """
    without_spaces = replace(text, lit(" "))
    return when(rlike(text, lit(_WELL_FORMED_POSTCODE)), without_spaces).otherwise(
        fallback
    )
