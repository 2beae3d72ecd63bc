"""Native column steps that clean captured text into typed values.

Each function returns a ``Column`` and runs inside whole-stage code generation.
Spark runs in ANSI mode, so dirty input goes through the ``try_`` forms and
bad values become NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoptrail.schemas import RATE

# Labels the shop prints in front of values.
RATING_LABEL = "평점"  # "rating"
CURRENT_PAGE_LABEL = "현재 페이지"  # "current page"
WON = "원"  # the currency unit after a price
UNKNOWN_DATE = "1900-01-01"  # stored tables' value for an unknown date


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def digits_to_long(c: Column | str) -> Column:
    """A string of ASCII digits as bigint; anything else (or overflow) is NULL."""
    c = _col(c)
    return F.when(c.rlike("^[0-9]+$"), c.try_cast("bigint"))


def clean_number(c: Column | str) -> Column:
    """``12,900`` -> 12900: thousands separators removed, digits only, else NULL.

    White space around the digits is ignored.
    """
    return digits_to_long(F.trim(F.replace(_col(c), F.lit(","), F.lit(""))))


def clean_won_price(c: Column | str) -> Column:
    """``12,900원 (개당 430원)`` -> 12900: the text before the first 원, then a number.

    Text without 원 counts whole, so ``12,900`` is 12900.
    """
    return clean_number(F.substring_index(_col(c), WON, 1))


def strip_label(c: Column | str, label: str) -> Column:
    """Remove a printed label such as 평점 (rating) or 현재 페이지 (current page)."""
    return F.replace(_col(c), F.lit(label), F.lit(""))


def rating(c: Column | str) -> Column:
    """``평점4.8`` -> 4.8 as decimal(2,1); NULL if absent or not a number."""
    return strip_label(c, RATING_LABEL).try_cast(RATE)


def integer_text(c: Column | str) -> Column:
    """Integer text (surrounding white space allowed) as int; NULL if absent or not an integer."""
    return _col(c).try_cast("int")


def breadcrumb_parts(c: Column | str) -> Column:
    """The breadcrumb split on '>' with every part kept untrimmed."""
    return F.split(_col(c), ">", -1)


# White space as Python's str.split sees it: ASCII space and controls, the
# information separators, NEL, and every Unicode space, line and paragraph separator.
WHITESPACE = r"[\s\x{1C}-\x{1F}\x{85}\p{Z}]"


def trim_space(c: Column | str) -> Column:
    """Remove white space of any kind (tabs, newlines, Unicode spaces) at both ends."""
    return F.regexp_replace(_col(c), f"^{WHITESPACE}+|{WHITESPACE}+$", "")


def strip_quotes(c: Column | str) -> Column:
    """Delete every ASCII single and double quote."""
    return F.translate(_col(c), "'\"", "")


def month_to_date(c: Column | str) -> Column:
    """``2021.03.`` -> 2021-03-01; NULL if invalid."""
    return F.try_to_date(F.concat(F.replace(_col(c), F.lit("."), F.lit("")), F.lit("01")), "yyyyMMdd")


def short_date(c: Column | str) -> Column:
    """``22.03.15.`` -> 2022-03-15 (the century is always 20); NULL if invalid."""
    return F.try_to_date(F.concat(F.lit("20"), F.replace(_col(c), F.lit("."), F.lit(""))), "yyyyMMdd")


def strip_digits(c: Column | str) -> Column:
    """Delete every ASCII digit; commas, spaces and other characters stay."""
    return F.regexp_replace(_col(c), "[0-9]", "")


def first_line(c: Column | str) -> Column:
    """Text before the first newline."""
    return F.substring_index(_col(c), "\n", 1)


def embedded_json(c: Column | str) -> Column:
    """The JSON object in a script assignment: from the first '{' to the last '}'."""
    return F.regexp_extract(_col(c), r"(?s)(\{.*\})", 1)


def marker_page(c: Column | str) -> Column:
    """The integer right after the last ``i:`` in a pagination marker, else NULL."""
    c = _col(c)
    after = F.substring_index(c, "i:", -1)
    digits = F.regexp_extract(after, "^([0-9]+)", 1)
    return F.when(F.instr(c, "i:") > 0, F.when(digits != "", digits.try_cast("int")))


def next_marker(c: Column | str) -> Column:
    """``N=a:rev.page,i:12`` -> ``N=a:rev.page,i:13``; NULL without a page number."""
    c = _col(c)
    after = F.substring_index(c, "i:", -1)
    digits = F.regexp_extract(after, "^([0-9]+)", 1)
    page = marker_page(c)
    prefix = F.left(c, F.length(c) - F.length(after))
    rest = F.substring(after, F.length(digits) + 1, F.length(after))
    return F.when(page.isNotNull(), F.concat(prefix, (page + 1).cast("string"), rest))


def iso_year(c: Column | str) -> Column:
    """ISO week-based year: 2024-12-30 falls in 2025."""
    return F.extract(F.lit("YEAROFWEEK"), _col(c))


def iso_week(c: Column | str) -> Column:
    return F.weekofyear(_col(c))


def week_label(c: Column | str) -> Column:
    """ISO week number as two digits, as the snapshot folders name it."""
    return F.lpad(F.weekofyear(_col(c)).cast("string"), 2, "0")


def listing_url(base_url: str, param1: Column, param2: Column, page: Column,
                paging_size: int, product_set: str, sort: str) -> Column:
    """Listing request URL; NULL when either category parameter is NULL."""
    return F.concat(
        F.lit(base_url), param1, F.lit("?catId="), param2,
        F.lit("&eq=&iq=&pagingIndex="), page.cast("string"),
        F.lit(f"&pagingSize={paging_size}&productSet={product_set}&sort={sort}&viewType=list&xq="),
    )
