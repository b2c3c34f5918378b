"""Word-boundary tests on query text.

A word boundary here is ASCII: a word character is an ASCII letter, digit or
underscore, so accented letters end a word (``topé`` contains ``top``) while
``laptop`` does not contain ``top``. Patterns are built with explicit character
classes rather than ``\\b``, whose meaning differs between regex engines.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_CHAR = "A-Za-z0-9_"
# ASCII white space: tab, line feed, vertical tab, form feed, carriage return, space.
WHITESPACE_CLASS = "[\\t\\n\\x0B\\f\\r ]"

WORD_EDGE = f"(?:(?<=[{WORD_CHAR}])(?![{WORD_CHAR}])|(?<![{WORD_CHAR}])(?=[{WORD_CHAR}]))"


def portable_pattern(pattern: str) -> str:
    r"""``pattern`` with ``\b`` as an edge of an ASCII word and ``$`` as the very end of the text.

    Java's own ``\b`` takes accented letters for word characters, and its ``$``
    also matches before a final line break. Character classes and other escapes stay.
    """
    meant = {r"\b": WORD_EDGE, "$": r"\z"}
    return re.sub(r"\\.|\[(?:\\.|[^\]\\])*\]|\$", lambda m: meant.get(m[0], m[0]), pattern, flags=re.DOTALL)


def _alternation(words: Iterable[str]) -> str:
    return "|".join(re.escape(w) for w in words)


def word_pattern(words: Iterable[str]) -> str:
    """Regex that finds any of ``words`` as a whole word or phrase."""
    alts = _alternation(words)
    return f"(^|[^{WORD_CHAR}])({alts})($|[^{WORD_CHAR}])"


def word_start_pattern(token: str) -> str:
    """Regex that finds ``token`` at the start of a word."""
    return f"(^|[^{WORD_CHAR}]){re.escape(token)}"


def any_substring(text: Column, needles: Iterable[str]) -> Column:
    """True when ``text`` contains any needle as a plain substring (NULL text gives NULL)."""
    cond = None
    for n in needles:
        hit = text.contains(F.lit(n))
        cond = hit if cond is None else (cond | hit)
    return cond if cond is not None else F.lit(False)
