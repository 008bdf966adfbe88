"""Rule-based classification expressions: ordered keyword lists become ``when`` chains."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadflow import settings as S
from leadflow.functions.text import collapse_ws


def _any_contains(text: Column, words: tuple[str, ...]) -> Column:
    cond = F.lit(False)
    for w in words:
        cond = cond | text.contains(w)
    return cond


def channel(chat_page: Column, source: Column) -> Column:
    """First keyword found in 'CHAT_PAGE | SOURCE' decides; rule order wins, not column order."""
    text = F.concat(F.upper(F.coalesce(chat_page, F.lit(""))), F.lit(" | "),
                    F.upper(F.coalesce(source, F.lit(""))))
    expr = None
    for words, label in S.CHANNEL_RULES:
        cond = _any_contains(text, words)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(S.CHANNEL_OTHER))


def product(item_name: Column, interest: Column) -> Column:
    """What a journey is about: the item bought, else the lead's stated interest."""
    text = F.upper(F.coalesce(item_name, interest))
    expr = F.when(text.isNull() | (text == F.lit("")) | (text == F.lit("NAN")), F.lit(S.PRODUCT_UNKNOWN))
    for words, label in S.PRODUCT_RULES:
        expr = expr.when(_any_contains(text, words), F.lit(label))
    all_words, label = S.PRODUCT_ALL_OF
    cond = F.lit(True)
    for w in all_words:
        cond = cond & text.contains(w)
    return expr.when(cond, F.lit(label)).otherwise(F.lit(S.PRODUCT_OTHER))


def product_group(lead_group: Column, item_name: Column) -> Column:
    """The lead's normalised group wins; else training by item keyword; else service."""
    item = F.upper(item_name)
    return (
        F.when(lead_group.isNotNull(), F.upper(collapse_ws(lead_group)))
        .when(_any_contains(F.coalesce(item, F.lit("")), S.TRAINING_KEYWORDS), F.lit(S.GROUP_TRAINING))
        .otherwise(F.lit(S.GROUP_SERVICE))
    )


def entry_offer(item_name: Column, pattern: str = S.ENTRY_OFFER_PATTERN) -> Column:
    """Case-insensitive with Unicode case folding, so accented capitals match too."""
    return F.coalesce(item_name.rlike(f"(?iu){pattern}"), F.lit(False))


def segment(has_phone: Column, has_lead: Column, has_appt: Column, has_invoice: Column,
            is_lead_row: Column) -> Column:
    """Exclusive journey class from lead, appointment and invoice presence (-1 is the hole)."""
    return (
        F.when(~has_phone & is_lead_row, F.lit(0))
        .when(~has_phone, F.lit(1))
        .when(has_lead & has_appt & has_invoice, F.lit(5))
        .when(has_lead & has_appt, F.lit(4))
        .when(has_lead & has_invoice, F.lit(3))
        .when(has_lead, F.lit(2))
        .when(has_appt, F.lit(6))
        .when(has_invoice, F.lit(1))
        .otherwise(F.lit(-1))
    )


def has_appointment_status(*statuses: Column) -> Column:
    cond = F.lit(False)
    for st in statuses:
        key = F.upper(collapse_ws(F.coalesce(st, F.lit(""))))
        cond = cond | _any_contains(key, S.APPOINTMENT_STATUS_WORDS)
    return cond
