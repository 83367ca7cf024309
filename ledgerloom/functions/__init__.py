"""Column expressions shared by the staged, reporting and quality tables."""

from ledgerloom.functions.columns import (
    digits_only,
    is_expired,
    is_main_branch,
    is_valid_email,
    is_valid_phone,
    mask_card,
    money,
    month_label,
    normalize_code,
    normalize_id,
    safe_ratio,
    signed_amount,
    title_case,
    tran_direction,
)

__all__ = [
    "digits_only",
    "is_expired",
    "is_main_branch",
    "is_valid_email",
    "is_valid_phone",
    "mask_card",
    "money",
    "month_label",
    "normalize_code",
    "normalize_id",
    "safe_ratio",
    "signed_amount",
    "title_case",
    "tran_direction",
]
