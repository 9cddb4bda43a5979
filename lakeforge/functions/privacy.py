"""Detection and masking of personal data as native column expressions.

Masking rules keep the length of the value, turn masked characters into a mask
character, leave NULL as NULL, and mask in full any value too short or too
malformed for its rule. Lengths and positions count Unicode code points.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A phone number: three digits, a separator, three digits, the same separator,
# four digits; the separator is a dash, a space or nothing. The dashed form is
# tried first, then the spaced one, then the bare one.
PHONE_PATTERN = r"([0-9]{3}-[0-9]{3}-[0-9]{4}|[0-9]{3} [0-9]{3} [0-9]{4}|[0-9]{10})"
# A 3-2-4 digit identifier.
SSN_CORE = r"[0-9]{3}-[0-9]{2}-[0-9]{4}"


def _stars(n: Column, ch: str = "*") -> Column:
    return F.repeat(F.lit(ch), F.greatest(n, F.lit(0)).cast("int"))


def mask_all(c: Column, ch: str = "*") -> Column:
    """Every character replaced by the mask character; NULL stays NULL."""
    return F.when(c.isNotNull(), _stars(F.length(c), ch))


def mask_conditional(c: Column, condition: Column, ch: str = "*") -> Column:
    """Mask the whole value where ``condition`` holds, else keep it."""
    return F.when(F.coalesce(condition, F.lit(False)), mask_all(c, ch)).otherwise(c)


def mask_keep_edges(c: Column, lead: int = 1, trail: int = 1, ch: str = "*") -> Column:
    """Keep ``lead`` leading and ``trail`` trailing characters, mask the rest.

    Values shorter than ``lead + trail + 1`` are masked in full.
    """
    n = F.length(c)
    tail = c.substr(n - trail + 1, F.lit(trail)) if trail > 0 else F.lit("")
    kept = F.concat(c.substr(F.lit(1), F.lit(lead)), _stars(n - lead - trail, ch), tail)
    return F.when(n >= lead + trail + 1, kept).otherwise(mask_all(c, ch))


def mask_phone(c: Column, ch: str = "*") -> Column:
    """First and last character kept, everything between masked (values of 3+ characters)."""
    return mask_keep_edges(c, 1, 1, ch)


def mask_email_local(c: Column, ch: str = "*") -> Column:
    """Mask the inside of the local part: ``sample@example.com`` gives ``s****e@example.com``.

    Needs a local part of at least three characters; other values are masked in full.
    """
    at = F.instr(c, "@") - 1  # 0-based position of the first '@', -1 when absent
    kept = F.concat(c.substr(F.lit(1), F.lit(1)), _stars(at - 2, ch), c.substr(at, F.length(c)))
    return F.when(at >= 3, kept).otherwise(mask_all(c, ch))


def mask_email_domain(c: Column, ch: str = "*") -> Column:
    """Hide the local part, the '@' and most of the domain label.

    With ``at`` the position of the first '@' and ``dot`` that of the first '.'
    after it (0-based): the first character, ``at-2`` stars, ``dot-at-4`` stars,
    then everything from position ``dot-3``. By this rule the result is two
    characters shorter than the input.
    """
    at = F.instr(c, "@") - 1
    rel = F.instr(c.substr(at + 2, F.length(c)), ".")  # 1-based within the text after '@', 0 if none
    dot = at + rel
    kept = F.concat(
        c.substr(F.lit(1), F.lit(1)),
        _stars(at - 2, ch),
        _stars(dot - at - 4, ch),
        c.substr(dot - 2, F.length(c)),
    )
    return F.when((at >= 3) & (rel > 0) & (dot - at - 1 >= 3), kept).otherwise(mask_all(c, ch))


def mask_positional(c: Column, lead: int = 2, trail: int = 2, ch: str = "*") -> Column:
    """Keep ``lead`` leading and ``trail`` trailing characters of a name, mask the rest."""
    return mask_keep_edges(c, lead, trail, ch)


def looks_like_ssn(c: Column) -> Column:
    """True when the value starts with a 3-2-4 digit identifier; NULL gives false."""
    return F.coalesce(c.cast("string").rlike("^" + SSN_CORE), F.lit(False))


def contains_ssn(c: Column) -> Column:
    """True when a 3-2-4 digit identifier occurs anywhere; NULL gives false."""
    return F.coalesce(c.rlike(SSN_CORE), F.lit(False))


def extract_phones(c: Column) -> Column:
    """All phone numbers in a text, scanning left to right without word boundaries."""
    return F.regexp_extract_all(c, F.lit(PHONE_PATTERN), 1)


def is_plausible_email(c: Column) -> Column:
    """Exactly one '@' with text before it and a '.' after it; NULL gives false."""
    return F.coalesce(c.rlike(r"^[^@]+@[^@]*\.[^@]*\z"), F.lit(False))
