"""Column expressions for ids, names, places and labels.

Every function takes and returns a :class:`pyspark.sql.Column`, so the work
stays inside Spark's generated code; nothing here runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Publication id shape: two capitals, dash, digits, dash, capital, digit.
GUID_PATTERN = r"[A-Z]{2}-[0-9]+-[A-Z][0-9]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_guid(c) -> Column:
    """Put dashes around the first digit run of an id that has no dash.

    ``US20040216465A1`` becomes ``US-20040216465-A1``; ids that already hold
    a dash, and ids without digits, are returned as stored.
    """
    c = _col(c)
    return F.when(c.contains("-"), c).otherwise(
        F.regexp_replace(c, r"^([^0-9]*)([0-9]+)", "$1-$2-")
    )


def is_valid_guid(c) -> Column:
    """True when the id holds the usual publication id shape; false for NULL."""
    return F.coalesce(_col(c).rlike(GUID_PATTERN), F.lit(False))


def application_digits(c) -> Column:
    """Application number without slashes and commas: ``16/123,456`` to ``16123456``."""
    return F.translate(_col(c), "/,", "")


def format_application_number(c, slash: bool = True) -> Column:
    """Convert between ``10612573`` and ``10/612573``.

    With ``slash`` a slash goes after the first two digits (an existing one is
    kept once); without it slashes and commas are removed.
    """
    c = _col(c)
    if slash:
        return F.regexp_replace(c, r"^(.*?[0-9]{2})/?", "$1/")
    return application_digits(c)


def normalize_number(c, series: str = "US") -> Column:
    """Strip slashes and commas and prefix ``series`` unless the id starts with two letters."""
    digits = application_digits(c)
    return F.when(digits.rlike("^[A-Za-z]{2}"), digits).otherwise(F.concat(F.lit(series), digits))


# Paragraph markers such as [0012] and figure references in document markup.
SECTION_MARKER = r"\[([0-9]+)\]"
FIGURE_REFERENCE = r'<figref idref="([^"]+)">FIG\. ([0-9]+)</figref>'


def tag_markup(c) -> Column:
    """Replace ``[0012]`` with ``SECID SEC0012`` and figure tags with plain tokens.

    ``<figref idref="X">FIG. n</figref>`` becomes ``FIGREF FIGTYPEX FIGIDn``;
    section markers are replaced first, as in the document fetcher.
    """
    sections = F.regexp_replace(_col(c), SECTION_MARKER, "SECID SEC$1")
    return F.regexp_replace(sections, FIGURE_REFERENCE, "FIGREF FIGTYPE$1 FIGID$2")


def count_matches(c, pattern: str) -> Column:
    """Number of non-overlapping matches of ``pattern`` in ``c`` (0 for NULL)."""
    return F.coalesce(F.size(F.regexp_extract_all(_col(c), F.lit(pattern), 0)), F.lit(0))


def capitalize_first(c) -> Column:
    c = _col(c)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.substring(c, 2, 1 << 30))


def name_key(c) -> Column:
    """Normalised given or family name for dictionary look-ups.

    The first word that is no initial or title, in lower case with a capital
    first letter; initials and titles are words of up to six letters that end
    in ``.`` or ``-``. ``J. K. Ann`` and ``Ann J.`` both give ``Ann``. A name of
    initials alone gives its first one; NULL gives the empty string.
    """
    words = F.split(F.lower(F.coalesce(_col(c), F.lit(""))), " ")
    names = F.filter(words, lambda word: ~((F.length(word) <= 7) & F.right(word, F.lit(1)).isin(".", "-")))
    return capitalize_first(F.coalesce(F.get(names, 0), F.get(words, 0)))


def full_name(*parts) -> Column:
    """Join the non-null name parts with single spaces; NULL when all are missing."""
    joined = F.concat_ws(" ", *[_col(p) for p in parts])
    return F.when(joined == "", F.lit(None).cast("string")).otherwise(joined)


def short_org_name(c) -> Column:
    """Organisation name up to its first character that is neither letter nor space, trimmed."""
    short = F.trim(F.regexp_extract(_col(c), r"^[\p{L} ]*", 0))
    return F.when(short == "", F.lit(None).cast("string")).otherwise(short)


def pad_fips(c, width: int) -> Column:
    """Left-pad a place code with zeros to ``width`` characters; longer codes are kept."""
    c = _col(c)
    return F.when(F.length(c) >= width, c).otherwise(F.lpad(c, width, "0"))


def state_of(county_fips5) -> Column:
    """State code of a zero-padded county code: its first two characters."""
    return F.substring(_col(county_fips5), 1, 2)


def fill_country(country, state) -> Column:
    """A null or blank country with a known state becomes ``US``."""
    country, state = _col(country), _col(state)
    blank = country.isNull() | (F.trim(country) == "")
    return F.when(blank & state.isNotNull(), F.lit("US")).otherwise(country)


def cap(c, above: int, to: int | None = None) -> Column:
    """Values above ``above`` take the value ``to`` (``above`` by default)."""
    c = _col(c)
    return F.when(c > above, F.lit(above if to is None else to)).otherwise(c)


def year_of(c) -> Column:
    """Calendar year of a date, or of the first 10 characters of an ISO text."""
    return F.year(iso_date(c))


def iso_date(c) -> Column:
    """Date of the first 10 characters of an ISO date or timestamp text; NULL if invalid."""
    c = _col(c)
    return F.try_to_date(F.substring(c.cast("string"), 1, 10), "yyyy-MM-dd")


def strict_date(c) -> Column:
    """Date of a text that is exactly ``YYYY-MM-DD`` and a real calendar day, else NULL."""
    c = _col(c)
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(c, "yyyy-MM-dd"))


def main_class(c) -> Column:
    """Characters 4 to 6 of a classification text (``H04L12/28`` gives ``L12``)."""
    return F.substring(_col(c), 4, 3)


def weighted_probability(counts: list, probs: list) -> Column:
    """Count-weighted mean of several sources' probabilities.

    A source contributes only when both its count and probability are
    present; NULL when no source does or the counts sum to zero.
    """
    num, den = F.lit(0.0), F.lit(0.0)
    for n, p in zip(counts, probs):
        n, p = _col(n).cast("double"), _col(p)
        both = n.isNotNull() & p.isNotNull()
        num = num + F.when(both, n * p).otherwise(0.0)
        den = den + F.when(both, n).otherwise(0.0)
    return F.try_divide(num, F.when(den != 0, den))


def to_label(p, above: str = "F", below: str = "M", unknown: str = "U") -> Column:
    """``above`` when ``p`` > 0.5, ``below`` when < 0.5, ``unknown`` at 0.5 or NULL."""
    p = _col(p)
    return F.when(p > 0.5, above).when(p < 0.5, below).otherwise(unknown)


def flag_probability(male_flag) -> Column:
    """Probability of the female label from an office flag: ``1 - flag``, 0.5 if missing."""
    return F.coalesce(1.0 - _col(male_flag).cast("double"), F.lit(0.5))


def label_with_fallback(primary_p, fallback_p) -> Column:
    """Label from ``primary_p`` unless it is unknown, else from ``fallback_p``."""
    primary_p = _col(primary_p)
    return F.when(primary_p == 1.0, "F").when(primary_p == 0.0, "M").otherwise(to_label(fallback_p))


def trim_space(c) -> Column:
    """Trim all leading and trailing white space (spaces, tabs, line breaks); empty becomes NULL."""
    t = F.regexp_replace(_col(c), r"^\s+|\s+$", "")
    return F.when(t == "", F.lit(None).cast("string")).otherwise(t)
