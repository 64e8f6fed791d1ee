"""Column functions for parsing numbers from free text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    replace,
)

DIGIT_RUN = "[0-9]+"
PLAIN_DECIMAL = r"^ *-?[0-9]+(?:\.[0-9]+)? *\z"
# The thousands separator is a period and the decimal separator is a comma, as in 1.250,50.
_GROUPED_AMOUNT = r"[0-9]+(?:\.[0-9]{3})*(?:,[0-9]+)?"
_AFTER_CURRENCY = rf"(?:€|EUR)[\s\xA0]*({_GROUPED_AMOUNT})"


def first_number(text: Column | str) -> Column:
    """Extract the first run of ASCII digits as a double, or null if there is none.

    Signs and separators are not parsed: ``14 m2`` gives 14, ``-20`` gives 20 and ``€ 1.250,50`` gives 1.
    """
    return regexp_substr(text, lit(DIGIT_RUN)).cast("double")


def whole_amount(text: Column | str) -> Column:
    """Parse the first amount after a currency symbol, falling back to the first amount in the text.

    ``€ 1.250,50`` gives 1250.5 and ``2 rooms, € 900,-`` gives 900. Text without digits gives null.
    """
    currency_amount = nullif(regexp_extract(text, _AFTER_CURRENCY, 1), lit(""))
    amount = coalesce(currency_amount, regexp_substr(text, lit(_GROUPED_AMOUNT)))
    return replace(replace(amount, lit(".")), lit(","), lit(".")).cast("double")


def plain_decimal(text: Column | str) -> Column:
    """Parse a plain decimal such as ``2``, ``-1.5`` or `` 85 ``; return null for ``NaN``, ``$90`` or ``85,50``."""
    return regexp_substr(text, lit(PLAIN_DECIMAL)).cast("double")


def mask_digit_runs(text: Column | str) -> Column:
    """Replace each run of digits with a single 9, so ``€ 1.250,-`` becomes ``€ 9.9,-``."""
    return regexp_replace(text, DIGIT_RUN, "9")
