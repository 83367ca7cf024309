"""Scalar column functions.

Every function takes and returns a ``Column`` built only from Spark's native
expressions, so the work stays inside the JVM and whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.constants import CREDIT_PARTICULARS, DEBIT_PARTICULARS
from ledgerloom.schemas import KPI_VALUE, MONEY

ColumnOrName = Column | str

# A maximal run of Unicode letters or digits, or a maximal run of anything else.
_WORD_OR_GAP = r"[\p{L}\p{N}]+|[^\p{L}\p{N}]+"
_EMAIL = r"^[^@\s]+@[^@\s]+\.[^@\s]+\z"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_id(c: ColumnOrName, upper: bool = True) -> Column:
    """Trim spaces, upper-case (unless ``upper`` is false) and turn blank into NULL."""
    trimmed = F.trim(_col(c))
    if upper:
        trimmed = F.upper(trimmed)
    return F.nullif(trimmed, F.lit(""))


def normalize_code(c: ColumnOrName, default: str | None = None, case: str = "upper") -> Column:
    """Replace NULL (only NULL) by ``default``, trim spaces, then set the case.

    ``case`` is ``"upper"``, ``"lower"`` or ``"keep"``.  A blank value stays blank.
    """
    out = _col(c)
    if default is not None:
        out = F.coalesce(out, F.lit(default))
    out = F.trim(out)
    if case == "upper":
        return F.upper(out)
    if case == "lower":
        return F.lower(out)
    if case == "keep":
        return out
    raise ValueError(f"unknown case {case!r}")


def title_case(c: ColumnOrName) -> Column:
    """Trim spaces, lower-case, then capitalise the first character of every run of
    Unicode letters or digits, so ``mid-west`` becomes ``Mid-West``.

    Spark's ``initcap`` only capitalises after white space, which is why the value is
    split into word and gap runs and reassembled.
    """
    runs = F.regexp_extract_all(F.lower(F.trim(_col(c))), F.lit(_WORD_OR_GAP), 0)
    capped = F.transform(runs, lambda s: F.concat(F.upper(F.substring(s, 1, 1)), F.substring(s, 2, 1 << 30)))
    return F.when(_col(c).isNotNull(), F.array_join(capped, ""))


def digits_only(c: ColumnOrName) -> Column:
    """Keep only the digits 0-9; a value without digits becomes ''."""
    return F.regexp_replace(_col(c), r"[^0-9]", "")


def is_valid_phone(c: ColumnOrName) -> Column:
    """True when the cleaned phone number has exactly ten digits; NULL for NULL."""
    return F.length(_col(c)) == 10


def is_valid_email(c: ColumnOrName) -> Column:
    """True when the whole value is ``local@domain.tld`` without spaces or a second '@'.

    ``\\z`` anchors at the very end, so a trailing newline fails.  NULL for NULL.
    """
    return _col(c).rlike(_EMAIL)


def is_main_branch(c: ColumnOrName) -> Column:
    """Case-insensitive substring test for 'main' (so 'Domain' counts); NULL for NULL."""
    return F.lower(_col(c)).contains("main")


def mask_card(c: ColumnOrName) -> Column:
    """First four characters, ``-****-****-``, last four characters of the trimmed number."""
    v = F.trim(_col(c))
    return F.concat(F.substring(v, 1, 4), F.lit("-****-****-"), F.substring(v, -4, 4))


def tran_direction(
    c: ColumnOrName,
    credits: Iterable[str] = CREDIT_PARTICULARS,
    debits: Iterable[str] = DEBIT_PARTICULARS,
) -> Column:
    """CREDIT, DEBIT or OTHER from the exact (case-sensitive) description."""
    v = _col(c)
    return (
        F.when(v.isin(list(credits)), F.lit("CREDIT"))
        .when(v.isin(list(debits)), F.lit("DEBIT"))
        .otherwise(F.lit("OTHER"))
    )


def money(c: ColumnOrName, default: float | int | None = None) -> Column:
    """Cast to ``decimal(15,2)``, replacing NULL by ``default`` when one is given."""
    out = _col(c).cast(MONEY)
    if default is not None:
        out = F.coalesce(out, F.lit(default).cast(MONEY))
    return out


def signed_amount(direction: ColumnOrName, amount_npr: ColumnOrName) -> Column:
    """The NPR amount signed by direction: CREDIT +, DEBIT -, anything else 0.

    NULL whenever the amount is NULL.
    """
    d, a = _col(direction), _col(amount_npr)
    return (
        F.when(a.isNull(), F.lit(None).cast("decimal(22,2)"))
        .when(d == "CREDIT", a)
        .when(d == "DEBIT", -a)
        .otherwise(F.lit(0).cast("decimal(22,2)"))
        .cast("decimal(22,2)")
    )


def is_expired(c: ColumnOrName, as_of: str | Column | None = None) -> Column:
    """True when the date (timestamps are cast) is strictly before ``as_of``.

    ``as_of`` defaults to today; pass it explicitly for repeatable results.
    """
    ref = F.current_date() if as_of is None else (F.to_date(F.lit(as_of)) if isinstance(as_of, str) else as_of)
    return F.to_date(_col(c)) < ref


def month_label(c: ColumnOrName) -> Column:
    """Calendar month of a date as ``yyyy-MM``."""
    return F.date_format(F.trunc(F.to_date(_col(c)), "MM"), "yyyy-MM")


def safe_ratio(num: ColumnOrName, den: ColumnOrName) -> Column:
    """Exact decimal quotient rounded half away from zero to 12 places.

    Both operands are widened to ``decimal(26,2)`` so Spark's decimal division keeps
    twelve fractional digits; a zero or NULL denominator gives NULL.
    """
    q = F.try_divide(_col(num).cast("decimal(26,2)"), _col(den).cast("decimal(26,2)"))
    return q.cast(KPI_VALUE)
