"""Column expressions used by the cleaning, report and text jobs."""

from grantgraph.functions.fields import (
    assignee_name,
    full_name,
    year_month_key,
)
from grantgraph.functions.text import (
    ENGLISH_STOP_WORDS,
    array_to_string,
    full_text,
    remove_stop_words,
    tokenize,
)

__all__ = [
    "ENGLISH_STOP_WORDS",
    "array_to_string",
    "assignee_name",
    "full_name",
    "full_text",
    "remove_stop_words",
    "tokenize",
    "year_month_key",
]
