"""Column expressions: pure, JVM-side building blocks used by the operators."""

from boxflow.functions.dates import month_key, parse_event_time
from boxflow.functions.identity import is_missing_id, synthetic_event_id
from boxflow.functions.labels import month_label, period_label
from boxflow.functions.size import size_ft, size_group, teu_weight
from boxflow.functions.text import clean_text, grade, strip_text, voyage_code

__all__ = [
    "clean_text",
    "grade",
    "is_missing_id",
    "month_key",
    "month_label",
    "parse_event_time",
    "period_label",
    "size_ft",
    "size_group",
    "strip_text",
    "synthetic_event_id",
    "teu_weight",
    "voyage_code",
]
