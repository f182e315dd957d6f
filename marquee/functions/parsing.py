"""Column expressions that parse and normalise raw campaign text.

All are built-in Spark expressions, so they run inside whole-stage code
generation.  Unparseable text becomes NULL (``try_*`` forms) rather than
failing the job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strict calendar-date text: four-digit year, two-digit month and day.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# An optionally signed run of ASCII digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# Audience words that name a gender, matched as whole words.
GENDER_PATTERN = r"(?i)\b(men|women|all)\b"
# The first digits-hyphen-digits run, such as 18-24.
AGE_GROUP_PATTERN = r"([0-9]+-[0-9]+)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c: Column | str) -> Column:
    """Remove leading and trailing space characters only; tabs stay."""
    return F.trim(_col(c))


def parse_currency(c: Column | str) -> Column:
    """Money text such as ``$16,174.00`` as decimal(18,2); NULL if not a number."""
    return F.regexp_replace(_col(c), r"[$,]", "").try_cast("decimal(18,2)")


def parse_date(c: Column | str) -> Column:
    """Exactly ``yyyy-MM-dd`` forming a real calendar date, else NULL."""
    text = _col(c)
    return F.when(text.rlike(DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def parse_duration(c: Column | str) -> Column:
    """Days from text such as ``30 days``: drop every ' days', then an integer.

    Surrounding spaces are ignored; anything else (``1 day``, ``30 Days``,
    ``two weeks``) is NULL.
    """
    text = strip_spaces(F.replace(_col(c), F.lit(" days"), F.lit("")))
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def normalize_label(c: Column | str) -> Column:
    """Lower-case and strip surrounding spaces."""
    return strip_spaces(F.lower(_col(c)))


def normalize_rate(c: Column | str) -> Column:
    """A rate above 1 is read as a percent and divided by 100 once."""
    rate = _col(c)
    return F.when(rate > 1, rate / 100).otherwise(rate)


def extract_gender(audience: Column | str) -> Column:
    """``Men``, ``Women`` or ``All`` for the first whole gender word, '' if none."""
    word = F.regexp_extract(_col(audience), GENDER_PATTERN, 1)
    return F.initcap(F.lower(word))


def extract_age_group(audience: Column | str) -> Column:
    """The first digits-hyphen-digits run of the audience, '' if none."""
    return F.regexp_extract(_col(audience), AGE_GROUP_PATTERN, 1)


def is_valid_metric(c: Column | str) -> Column:
    """True for a non-NULL, non-NaN value >= 0; never NULL.

    Spark orders NaN above every number, so ``NaN >= 0`` is true and NaN has
    to be excluded explicitly.
    """
    value = _col(c)
    return F.coalesce(value.isNotNull() & ~F.isnan(value) & (value >= 0), F.lit(False))


def widen_float(c: Column | str) -> Column:
    """A 32-bit float as the double its shortest decimal text denotes.

    A float 0.05 is 0.0500000007... as a double; going through its text
    restores exactly 0.05, so thresholds such as ``rate > 0.05`` behave as
    they do on the batch side.
    """
    return _col(c).cast("string").cast("double")
