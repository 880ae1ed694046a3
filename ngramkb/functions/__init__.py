"""Column expressions shared by the operators."""

from ngramkb.functions.fields import (field, required_double, required_long, strict_int,
                                      strict_long, tab_fields)
from ngramkb.functions.numbers import plain_20, shortest_double_text
from ngramkb.functions.words import (context_w1, context_w2, normalized_text, pieces, trimmed_pieces,
                                     words)

__all__ = [
    "field", "required_double", "required_long", "strict_int", "strict_long", "tab_fields",
    "plain_20", "shortest_double_text",
    "context_w1", "context_w2", "normalized_text", "pieces", "trimmed_pieces",
    "words",
]
