"""Column functions: parsers for dates, money and shares, and text helpers."""

from ledgerwatch.functions.parsing import (
    MONEY,
    SHARE,
    amount_keep_null,
    amount_or_zero,
    parse_amount,
    parse_date,
    parse_long,
    parse_partner_share,
    parse_share,
    round_cents,
    whole_days,
)
from ledgerwatch.functions.text import (
    SPANISH_MONTHS,
    WHITESPACE,
    cell_address,
    cell_addresses,
    collapse_spaces,
    column_letters,
    composite_key,
    digits_only,
    month_label,
    remove_whitespace,
    strip_tabs,
)

__all__ = [
    "MONEY", "SHARE", "SPANISH_MONTHS", "WHITESPACE",
    "amount_keep_null", "amount_or_zero", "cell_address", "cell_addresses", "collapse_spaces",
    "column_letters", "composite_key", "digits_only", "month_label", "parse_amount",
    "parse_date", "parse_long", "parse_partner_share", "parse_share", "remove_whitespace",
    "round_cents", "strip_tabs", "whole_days",
]
