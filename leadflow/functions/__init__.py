"""Column expressions: the per-value rules of the engine, written as native Spark expressions.

Each helper takes and returns ``Column`` objects, so rules run inside whole-stage codegen and
Catalyst can push, prune and fold around them. No Python runs per row.
"""

from leadflow.functions.text import blank, collapse_ws, label_key, name_key, not_blank, slug, utrim
from leadflow.functions.phones import kind_of_key, with_phone
from leadflow.functions.amounts import amount
from leadflow.functions.dates import (
    appointment_date,
    local_date,
    month_text,
    parse_date,
    parse_iso_date,
    parse_month,
)
from leadflow.functions.rounding import round_half_even, safe_ratio

__all__ = [
    "amount", "appointment_date", "blank", "collapse_ws", "label_key", "local_date", "month_text",
    "name_key", "not_blank", "parse_date", "parse_iso_date", "parse_month", "kind_of_key",
    "with_phone", "round_half_even", "safe_ratio", "slug", "utrim",
]
