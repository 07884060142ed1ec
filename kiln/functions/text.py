"""Free-text normalisation: money, release dates, running times and ids.

Each function maps a text column to a typed column with native Spark expressions only, so
the work stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kiln.functions import patterns as P

_IGNORE_CASE = P.UNICODE + "(?i)"


def extract_imdb_id(link: Column) -> Column:
    """Leftmost ``tt`` plus seven digits in a link, NULL when there is none."""
    return F.regexp_substr(link, F.lit(P.IMDB_ID))


def record_list(text: Column, fields: str) -> Column:
    """A list of records such as ``[{'id': 18, 'name': "Children's"}]``; NULL if the text is none.

    Strings stand in single quotes, or in double ones if they hold a single one, and None
    for a missing value.  ``fields`` names the wanted fields with their types.
    """

    def parsed(value: Column) -> Column:
        return F.from_json(value, f"array<struct<{fields}>>", {"allowBackslashEscapingAnyCharacter": "true"})

    letters = F.regexp_replace(text, r"(?<!\\)\\x([0-9a-f]{2})", r"\\u00$1")
    return F.coalesce(parsed(letters), parsed(F.regexp_replace(letters, r"(?<=: )None(?=[,}])", "null")))


def title_key(title: Column) -> Column:
    """A title for comparison: case, white space and a final "(film)" don't matter; NULL if nothing is left."""
    spaced = F.trim(F.regexp_replace(F.lower(title), P.UNICODE + r"\s+", " "))
    return F.nullif(F.trim(F.regexp_replace(spaced, r"\(film\)\z", "")), F.lit(""))


def collapse_money_ranges(text: Column) -> Column:
    """Replace a money range such as ``$10–12 million`` by its upper end, ``$12 million``."""
    return F.regexp_replace(text, P.MONEY_RANGE, r"\$")


def strip_citations(text: Column) -> Column:
    """Remove citation marks such as ``[3]`` and the whitespace after them."""
    return F.regexp_replace(text, P.CITATION, "")


def money_form_one(text: Column) -> Column:
    """True when the text contains a millions or billions amount (ignoring case)."""
    return text.rlike(_IGNORE_CASE + P.MONEY_FORM_ONE)


def money_form_two(text: Column) -> Column:
    """True when the text contains a digit-grouped amount (ignoring case)."""
    return text.rlike(_IGNORE_CASE + P.MONEY_FORM_TWO)


def parse_dollars(text: Column) -> Column:
    """Dollars in free text, after range collapsing and any citation removal.

    The leftmost amount counts: a number of millions or billions, or a digit-grouped number.
    A grouped number is read without its commas, but with its dots; NULL when that is not a
    valid number.  No amount gives NULL.
    """
    scaled, unit, grouped = (F.regexp_extract(text, _IGNORE_CASE + P.MONEY_AMOUNT, i) for i in (1, 2, 3))
    scale = F.when(F.lower(unit) == "m", 1e6).when(F.lower(unit) == "b", 1e9)
    return F.coalesce(scaled.try_cast("double") * scale, F.replace(grouped, F.lit(",")).try_cast("double"))


def box_office_dollars(text: Column) -> Column:
    """Dollars of a box-office text: ranges collapsed, citations left in place."""
    return parse_dollars(collapse_money_ranges(text))


def budget_dollars(text: Column) -> Column:
    """Dollars of a budget text: ranges collapsed, then citation marks removed."""
    return parse_dollars(strip_citations(collapse_money_ranges(text)))


def date_form_matches(text: Column, form: int) -> Column:
    """True when the text contains release-date form 1 to 4 anywhere, ignoring case."""
    return text.rlike(_IGNORE_CASE + P.DATE_FORMS[form - 1])


def parse_release_date(text: Column) -> Column:
    """Calendar date of the leftmost release-date form in the text (case-sensitive).

    Forms one and two give that day, form three the first of the month, form four
    January 1 of the year.  An impossible date or no match gives NULL.
    """
    found = F.regexp_substr(text, F.lit(P.UNICODE + "(?:" + "|".join(P.DATE_FORMS) + ")"))
    spaced = F.regexp_replace(found, P.UNICODE + r"\s", " ")
    f1 = "^" + P.UNICODE + P.DATE_FORM_ONE + "$"
    f2 = "^" + P.UNICODE + P.DATE_FORM_TWO + "$"
    f3 = "^" + P.UNICODE + P.DATE_FORM_THREE + "$"
    ymd = F.concat_ws("-", F.substring(found, 1, 4), F.substring(found, 6, 2), F.substring(found, 9, 2))
    return (
        F.when(found.rlike(f1), F.try_to_date(spaced, "MMMM dd, yyyy"))
        .when(found.rlike(f2), F.try_to_date(ymd, "yyyy-MM-dd"))
        .when(found.rlike(f3), F.try_to_date(spaced, "MMMM yyyy"))
        .when(found.isNotNull(), F.try_to_date(found, "yyyy"))
    )


def parse_running_minutes(text: Column) -> Column:
    """Minutes in a running-time text, 0 when nothing matches (NULL text stays NULL).

    The leftmost match of ``hours [minutes]`` or ``minutes m`` counts; hours win at the
    same position.  ``1 hour 42 minutes`` gives 102 and ``90–95 minutes`` 95.
    """
    pattern = P.UNICODE + P.DURATION

    def group(i: int) -> Column:
        return F.coalesce(F.regexp_extract(text, pattern, i).try_cast("bigint"), F.lit(0))

    hours, minutes, plain = group(1), group(2), group(3)
    return F.when(text.isNotNull(), F.when(plain != 0, plain).otherwise(F.try_add(F.try_multiply(hours, F.lit(60)), minutes)))


def duration_minutes_only(text: Column) -> Column:
    """True for texts that are only a number and the word minutes (ignoring case)."""
    return text.rlike(_IGNORE_CASE + P.DURATION_MINUTES_ONLY)


def duration_starts_minutes(text: Column) -> Column:
    """True for texts that begin with a number and the letter m (ignoring case)."""
    return text.rlike(_IGNORE_CASE + P.DURATION_STARTS_MINUTES)
