"""Row rules: each one states when a ledger row is valid.

A :class:`Rule` holds a name, a validity ``Column``, the cells it blames and an
optional exemption ``Column``. Rules that look values up in a list or master
declare a :class:`Lookup`; the engine adds each lookup once as a boolean column
through a join, then evaluates every rule in a single projection.

Null handling differs by rule and is part of each rule's meaning; the engine
treats a null verdict as a failure, so every builder states its null case.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions import parsing as P
from ledgerwatch.functions.parsing import try_cast
from ledgerwatch.functions.text import WHITESPACE, month_label

DIGITS = r"^[0-9]+\z"
SIGNED_INTEGER = r"^[+-]?[0-9]+\z"
# A payment filing id: year, month, office and sequence, separated by whitespace.
FILING_ID = r"^[0-9]{4}" + WHITESPACE + r"[0-9]{2}" + WHITESPACE + r"[0-9]{3}" + WHITESPACE + r"[0-9]{6}\z"
# A share typed as a decimal with one or two decimals, or two paired percentages.
SHARE_DECIMAL = r"^[0-9]+\.[0-9]{1,2}\z"
SHARE_PAIRED = r"^[0-9]{2}%;[0-9]{2}%\z"
# The unemployment line's expiry cell: date and a number of instalments.
EXPIRY = r"^[0-9]{2}/[0-9]{2}/[0-9]{4};[0-9]{1,12}\z"
# Letters, digits, the Spanish enye and whitespace.
CLEAN_TEXT_CHARS = "^[A-Za-z0-9ñÑ" + WHITESPACE[1:-1] + "]*\\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


@dataclass(eq=False)
class Lookup:
    """A boolean column ``flag``: whether ``key`` equals some ``value`` of ``values``.

    ``values`` must hold one column named ``value`` with distinct entries, so
    the join adds no rows.
    """

    flag: str
    key: Column
    values: DataFrame


@dataclass(eq=False)
class Rule:
    name: str
    valid: Column
    cells: tuple[str, ...]
    exempt: Column | None = None
    lookups: tuple[Lookup, ...] = field(default_factory=tuple)

    def failed(self) -> Column:
        """True exactly for findings: not valid (null counts as not valid) and not exempt."""
        bad = ~F.coalesce(self.valid, F.lit(False))
        if self.exempt is not None:
            bad = bad & ~F.coalesce(self.exempt, F.lit(False))
        return bad


# ---------------------------------------------------------------------------
# Presence and shape
# ---------------------------------------------------------------------------

def check_present(col: str, name: str = "present") -> Rule:
    """Valid when the cell is not null; blank text counts as present."""
    return Rule(name, F.col(col).isNotNull(), (col,))


def check_empty(col: str, name: str = "empty") -> Rule:
    """Valid when the cell is null; any text, blanks included, fails."""
    return Rule(name, F.col(col).isNull(), (col,))


def check_digits(col: str, ignore: str = "", name: str = "digits") -> Rule:
    """Valid when one or more ASCII digits remain after removing ``ignore``; null fails."""
    c = F.translate(F.col(col), ignore, "") if ignore else F.col(col)
    return Rule(name, c.rlike(DIGITS), (col,))


def check_integer(col: str, allowed: DataFrame | None = None, name: str = "integer") -> Rule:
    """Valid when a signed integer of any length, or a listed value; null fails."""
    valid = F.col(col).rlike(SIGNED_INTEGER)
    lookups: tuple[Lookup, ...] = ()
    if allowed is not None:
        flag = f"_{name}_listed"
        lookups = (Lookup(flag, F.col(col), allowed),)
        valid = valid | F.col(flag)
    return Rule(name, valid, (col,), lookups=lookups)


def check_digits_or_listed(col: str, allowed: DataFrame, name: str = "phone") -> Rule:
    """Valid when digits only, or a listed placeholder compared exactly; null fails."""
    flag = f"_{name}_listed"
    return Rule(name, F.col(col).rlike(DIGITS) | F.col(flag), (col,),
                lookups=(Lookup(flag, F.col(col), allowed),))


def check_date(col: str, name: str = "date") -> Rule:
    """Valid when the cell parses as a date; null fails."""
    return Rule(name, P.parse_date(col).isNotNull(), (col,))


def check_length(col: str, n: int, name: str = "length") -> Rule:
    """Valid when exactly ``n`` characters, spaces included; null fails."""
    return Rule(name, F.length(col) == n, (col,))


def check_range(col: str, lo: int, hi: int, name: str = "range") -> Rule:
    """Valid when the cell is a number within ``lo`` to ``hi`` inclusive; null fails."""
    v = try_cast(F.trim(F.col(col)), "decimal(38,10)")
    return Rule(name, v.between(lo, hi), (col,))


def check_pattern(col: str, regex: str, name: str = "pattern") -> Rule:
    """Valid when the whole cell matches ``regex``; null fails."""
    return Rule(name, F.col(col).rlike(regex), (col,))


def check_alphanumeric(col: str, name: str = "alphanumeric") -> Rule:
    """Valid when only ASCII letters and digits; null and the empty text pass."""
    return Rule(name, F.col(col).isNull() | F.col(col).rlike(r"^[A-Za-z0-9]*\z"), (col,))


def check_clean_text(col: str, exempt_values: DataFrame | None = None, name: str = "clean_text") -> Rule:
    """Letters, digits, enye and single inner whitespace only, or an exempt value; null passes."""
    c = F.col(col)
    valid = (
        c.isNull()
        | (c.rlike(CLEAN_TEXT_CHARS)
           & ~c.rlike(WHITESPACE + WHITESPACE)
           & ~c.rlike("^" + WHITESPACE)
           & ~c.rlike(WHITESPACE + r"\z"))
    )
    lookups: tuple[Lookup, ...] = ()
    if exempt_values is not None:
        flag = f"_{name}_exempt"
        lookups = (Lookup(flag, c, exempt_values),)
        valid = valid | F.col(flag)
    return Rule(name, valid, (col,), lookups=lookups)


def check_whitespace(col: str, mode: str = "runs", name: str = "whitespace") -> Rule:
    """``runs``: no two whitespace characters in a row. ``none``: no whitespace at all. Null passes."""
    c = F.col(col)
    bad = WHITESPACE + WHITESPACE if mode == "runs" else WHITESPACE
    return Rule(name, c.isNull() | ~c.rlike(bad), (col,))


def check_trimmed_id(col: str, exempt_null: Column | None = None, name: str = "trimmed_id") -> Rule:
    """Not null, with no leading, trailing or doubled whitespace.

    ``exempt_null`` excuses only a null cell, never bad spacing.
    """
    c = F.col(col)
    spaced = c.rlike("^" + WHITESPACE) | c.rlike(WHITESPACE + r"\z") | c.rlike(WHITESPACE + WHITESPACE)
    valid = c.isNotNull() & ~spaced
    if exempt_null is not None:
        valid = valid | (c.isNull() & F.coalesce(exempt_null, F.lit(False)))
    return Rule(name, valid, (col,))


def check_options(col: str, options: list[str], name: str = "options") -> Rule:
    """Valid when null or exactly one of ``options``."""
    return Rule(name, F.col(col).isNull() | F.col(col).isin(options), (col,))


def check_share_format(col: str, name: str = "share_format", required: bool = False) -> Rule:
    """With spaces removed: null, ``0.5``-style decimals or ``30%;20%``. A ``required`` share may be ``1`` but not null."""
    s = F.regexp_replace(F.col(col), " ", "")
    other = s == "1" if required else s.isNull()
    return Rule(name, other | s.rlike(SHARE_DECIMAL) | s.rlike(SHARE_PAIRED), (col,))


def check_prefix(col: str, prefixes: DataFrame, name: str = "prefix") -> Rule:
    """Valid when the cell starts with a listed prefix; null fails.

    Prefixes are few (a fixed list); every prefix length present is tried as an
    equality lookup, so the test stays a join rather than a per-row scan of the list.
    """
    flag = f"_{name}_listed"
    lookup = PrefixLookup(flag, F.col(col), prefixes)
    return Rule(name, F.col(flag), (col,), lookups=(lookup,))


@dataclass(eq=False)
class PrefixLookup(Lookup):
    """``flag`` is true when ``key`` starts with one of ``values``."""


def check_equal(a: str, b: str, name: str = "equal") -> Rule:
    """Equal as stored text; two nulls are equal, one null is not."""
    return Rule(name, F.col(a).eqNullSafe(F.col(b)), (a, b))


# ---------------------------------------------------------------------------
# Dates
# ---------------------------------------------------------------------------

_ORDER = {"<": lambda x, y: x < y, ">=": lambda x, y: x >= y,
          "<=": lambda x, y: x <= y, ">": lambda x, y: x > y}


def check_date_order(a: str, op: str, b: str, exempt: Column | None = None,
                     name: str = "date_order") -> Rule:
    """Valid when both cells parse and ``a op b``; null or unparsable fails."""
    valid = _ORDER[op](P.parse_date(a), P.parse_date(b))
    return Rule(name, valid, (a, b), exempt=exempt)


def check_max_elapsed(start: str, end: str, years: int = 2, name: str = "max_elapsed",
                      cells: tuple[str, ...] | None = None) -> Rule:
    """Whole days from start to end over 365.25 must not exceed ``years``; null passes."""
    days = P.whole_days(P.parse_date(start), P.parse_date(end))
    valid = days.isNull() | (days / F.lit(365.25) <= years)
    return Rule(name, valid, cells or (start, end))


def check_min_elapsed(start: str, end: str, scope: Column, years: int = 2,
                      name: str = "min_elapsed", cells: tuple[str, ...] | None = None) -> Rule:
    """In scope, whole days from start to end over 365.25 must reach ``years``; null passes."""
    days = P.whole_days(P.parse_date(start), P.parse_date(end))
    valid = ~F.coalesce(scope, F.lit(False)) | days.isNull() | (days / F.lit(365.25) >= years)
    return Rule(name, valid, cells or (start, end))


def check_month_label(date: str, label: str, exempt: Column | None = None,
                      name: str = "month_label") -> Rule:
    """The label is exactly the date's upper-case Spanish month; bad dates and null labels fail."""
    return Rule(name, F.col(label) == month_label(P.parse_date(date)), (date, label), exempt=exempt)


# ---------------------------------------------------------------------------
# Cross-cell consistency
# ---------------------------------------------------------------------------

def check_code_consistency(claim: str, policy: str, line_code: str, doc: str,
                           name: str = "code_consistency") -> Rule:
    """Claim and policy start with the line code's last two characters, or the claim is the document."""
    p = F.substring(F.col(line_code), -2, 2)
    prefixed = F.startswith(F.col(claim), p) & F.startswith(F.col(policy), p)
    valid = F.coalesce(prefixed, F.lit(False)) | F.coalesce(F.col(claim) == F.col(doc), F.lit(False))
    return Rule(name, valid, (claim, policy, line_code, doc))


def check_composed_id(id_col: str, doc: str, date: str, exempt: Column | None = None,
                      name: str = "composed_id") -> Rule:
    """The id is the document followed by the date as ``ddMMyyyy``; null or bad parts fail."""
    expected = F.concat(F.col(doc), F.date_format(P.parse_date(date), "ddMMyyyy"))
    return Rule(name, F.col(id_col) == expected, (id_col, doc, date), exempt=exempt)


def check_required_if(cond: Column, col: str, allowed: Column, cells: tuple[str, ...],
                      name: str = "required_if") -> Rule:
    """Where ``cond``, the value must be allowed; elsewhere it must be null."""
    valid = F.when(F.coalesce(cond, F.lit(False)), allowed).otherwise(F.col(col).isNull())
    return Rule(name, valid, cells)


def check_compliance_flags(flag: str, done: str, waived: str | None = None,
                           name: str = "compliance_flags") -> Rule:
    """``SI`` needs ``done = X``. Without ``waived``: any other flag needs ``done`` null.

    With ``waived``: ``NO`` needs ``done`` null and ``waived = X``; any other flag fails.
    """
    f, d = F.col(flag), F.col(done)
    yes = (f == "SI") & (d == "X")
    if waived is None:
        other = ~F.coalesce(f == "SI", F.lit(False)) & d.isNull()
        return Rule(name, F.coalesce(yes, F.lit(False)) | other, (flag, done))
    no = (f == "NO") & d.isNull() & (F.col(waived) == "X")
    return Rule(name, F.coalesce(yes, F.lit(False)) | F.coalesce(no, F.lit(False)), (flag, done, waived))


def check_credit_id(col: str, holder_mandatory: Column, policy_exempt: Column,
                    holder_alphanumeric: Column, cells: tuple[str, ...],
                    name: str = "credit_id") -> Rule:
    """Digits pass; null passes unless mandatory and not exempt; letters and digits only for listed holders."""
    v = F.trim(F.col(col))
    valid = (
        F.coalesce(v.rlike(DIGITS), F.lit(False))
        | (v.isNull() & ~(holder_mandatory & ~policy_exempt))
        | (F.coalesce(v.rlike(r"^[A-Za-z0-9]+\z"), F.lit(False)) & holder_alphanumeric)
    )
    return Rule(name, valid, cells)


def check_counterparty(share: str, company: str, company_listed: Column,
                       name: str = "counterparty") -> Rule:
    """At lead share 1 the co-insurer is null; otherwise it must be listed."""
    full = F.coalesce(P.parse_share(share) == 1, F.lit(False))
    valid = F.when(full, F.col(company).isNull()).otherwise(company_listed)
    return Rule(name, valid, (share, company))


def check_amount_if_shared(share: str, amount: str, name: str = "amount_if_shared") -> Rule:
    """At lead share 1 the partner amount is null; otherwise digits once ``;,.`` are removed."""
    full = F.coalesce(P.parse_share(share) == 1, F.lit(False))
    digits = F.translate(F.col(amount), ";,.", "").rlike(DIGITS)
    valid = F.when(full, F.col(amount).isNull()).otherwise(digits)
    return Rule(name, valid, (share, amount))


# ---------------------------------------------------------------------------
# Money
# ---------------------------------------------------------------------------

def lead_part(total: str, share: str) -> Column:
    return P.round_cents(P.parse_amount(total) * P.parse_share(share))


def partner_part(total: str, share: str) -> Column:
    return P.round_cents(P.parse_partner_share(share) * P.round_cents(P.parse_amount(total)))


def check_lead_amount(total: str, share: str, amount: str, name: str = "lead_amount") -> Rule:
    """``round2(total x share) = round2(amount)``; any null or unparsable part fails."""
    valid = lead_part(total, share) == P.round_cents(P.parse_amount(amount))
    return Rule(name, valid, (total, share, amount))


def check_partner_amount(total: str, share: str, amount: str, scope: Column,
                         name: str = "partner_amount") -> Rule:
    """In scope, ``round2(share value x round2(total)) = round2(amount)``; nulls fail."""
    ok = partner_part(total, share) == P.round_cents(P.parse_amount(amount))
    valid = ~F.coalesce(scope, F.lit(False)) | F.coalesce(ok, F.lit(False))
    return Rule(name, valid, (total, share, amount))


def check_allocation(total: str, lead_share: str, partner_share: str,
                     name: str = "allocation") -> Rule:
    """Recomputed lead and partner parts, missing ones as 0, add up to the rounded total."""
    zero = F.lit(0).cast(P.MONEY)
    parts = F.coalesce(lead_part(total, lead_share), zero) + F.coalesce(partner_part(total, partner_share), zero)
    valid = parts == P.round_cents(P.parse_amount(total))
    return Rule(name, valid, (total, lead_share, partner_share))


def check_shares_sum(a: str, b: str, name: str = "shares_sum") -> Rule:
    """Both shares parse and add up to exactly 1."""
    return Rule(name, (P.parse_share(a) + P.parse_share(b)) == 1, (a, b))
