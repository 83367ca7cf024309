"""Column functions on small hand-made values, odd ones included."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerloom.functions import (
    digits_only,
    is_expired,
    is_main_branch,
    is_valid_email,
    is_valid_phone,
    mask_card,
    month_label,
    normalize_code,
    normalize_id,
    safe_ratio,
    signed_amount,
    title_case,
    tran_direction,
)


def one_column(spark, values, fn, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_title_case_capitalises_every_letter_or_digit_run(spark):
    got = one_column(spark, ["  MID-WEST cluster ", "öéni vitusha", "women's  plan", "", None, "3rd ave"],
                     title_case)
    assert got == ["Mid-West Cluster", "Öéni Vitusha", "Women'S  Plan", "", None, "3rd Ave"]


def test_normalize_id_trims_spaces_only_and_blanks_to_null(spark):
    got = one_column(spark, [" ac1 ", "AC1", "   ", None, "\tac2"], normalize_id)
    assert got == ["AC1", "AC1", None, None, "\tAC2"]
    assert one_column(spark, [" 4000-aa "], lambda c: normalize_id(c, upper=False)) == ["4000-aa"]


def test_normalize_code_defaults_only_null(spark):
    got = one_column(spark, [None, "", " usd "], lambda c: normalize_code(c, default="NPR"))
    assert got == ["NPR", "", "USD"]


def test_phone_and_email_rules(spark):
    assert one_column(spark, ["98-1234-5678", "(01) 4-22", "none", None], digits_only) == [
        "9812345678", "01422", "", None]
    assert one_column(spark, ["9812345678", "981234567", None], is_valid_phone) == [True, False, None]
    emails = ["a@b.co", "a@@b.co", "a b@c.de", "a@b.co\n", "ab.co", "a@bco", None]
    assert one_column(spark, emails, is_valid_email) == [True, False, False, False, False, False, None]


def test_main_branch_is_a_substring_match(spark):
    got = one_column(spark, ["Tarakot Main Branch", "Domain Road Branch", "Extension", None], is_main_branch)
    assert got == [True, True, False, None]


def test_mask_card_keeps_first_and_last_four(spark):
    assert one_column(spark, ["4000-1234-5678-9012", " 4000 1234 5678 9012 "], mask_card) == [
        "4000-****-****-9012", "4000-****-****-9012"]


def test_direction_is_exact_and_case_sensitive(spark):
    got = one_column(spark, ["Cash Deposit", "cash deposit", "POS Purchase", "Adjustment", None], tran_direction)
    assert got == ["CREDIT", "OTHER", "DEBIT", "OTHER", "OTHER"]


def test_signed_amount_and_rounding(spark):
    df = spark.createDataFrame(
        [("CREDIT", Decimal("0.05")), ("DEBIT", Decimal("0.05")), ("OTHER", Decimal("3.00")), ("DEBIT", None)],
        "d string, a decimal(22,2)")
    got = [r[0] for r in df.select(signed_amount("d", "a")).collect()]
    assert got == [Decimal("0.05"), Decimal("-0.05"), Decimal("0.00"), None]


def test_expiry_is_strictly_before_as_of(spark):
    got = one_column(spark, [dt.date(2026, 12, 30), dt.date(2026, 12, 31), None],
                     lambda c: is_expired(c, "2026-12-31"), "date")
    assert got == [True, False, None]


def test_month_label(spark):
    assert one_column(spark, [dt.date(2024, 2, 29), None], month_label, "date") == ["2024-02", None]


def test_safe_ratio_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(5, 11), (1, 0), (2, 3), (-2, 3)], "n long, d long")
    got = [r[0] for r in df.select(safe_ratio("n", "d")).collect()]
    assert got == [Decimal("0.454545454545"), None, Decimal("0.666666666667"), Decimal("-0.666666666667")]


def _title_case_rule(value):
    """The title-case rule stated plainly: trim spaces, lower-case, then upper-case the
    first character of every maximal run of Unicode letters or digits."""
    import unicodedata

    if value is None:
        return None
    out, in_run = [], False
    for ch in value.strip(" ").lower():
        word = unicodedata.category(ch)[0] in "LN"
        out.append(ch.upper() if word and not in_run else ch)
        in_run = word
    return "".join(out)


def test_title_case_matches_the_rule_on_random_text(spark):
    import random

    rng = random.Random(7)
    alphabet = "abcXYZ09 -'_.\tøÖé ñ"
    values = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 12))) for _ in range(300)]
    got = one_column(spark, values, title_case)
    assert got == [_title_case_rule(v) for v in values]
