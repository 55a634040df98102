"""Column expressions shared by the operators (hashing, text cleaning, rule metrics)."""

from tandem.functions.hashing import h32, hash_family, PRIME
from tandem.functions.metrics import with_rule_metrics, RULE_COLUMNS
from tandem.functions.text import clean_text, shingle_array, CLEAN_PATTERN

__all__ = [
    "h32",
    "hash_family",
    "PRIME",
    "with_rule_metrics",
    "RULE_COLUMNS",
    "clean_text",
    "shingle_array",
    "CLEAN_PATTERN",
]
