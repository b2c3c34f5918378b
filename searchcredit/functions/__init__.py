"""Column expressions shared by the operators; all are Spark built-ins."""

from searchcredit.functions.params import event_param
from searchcredit.functions.text import any_substring, word_pattern, word_start_pattern, WHITESPACE_CLASS
from searchcredit.functions.urls import page_key, loose_page_key, url_scheme, has_www

__all__ = [
    "event_param",
    "any_substring",
    "word_pattern",
    "word_start_pattern",
    "WHITESPACE_CLASS",
    "page_key",
    "loose_page_key",
    "url_scheme",
    "has_www",
]
