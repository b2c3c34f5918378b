"""Page keys: the value on which search pages and analytics landing pages join."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def page_key(url: Column | str) -> Column:
    """The lower-cased form of :func:`cased_page_key`."""
    return F.lower(cased_page_key(url))


def cased_page_key(url: Column | str) -> Column:
    """Cut from the first ``?`` and drop one final ``/``.

    Scheme, host, ``www``, inner slashes and a ``#`` fragment that does not
    follow a ``?`` are kept. ``substring_index`` avoids a regex on the hot path.
    """
    before_query = F.substring_index(_col(url), "?", 1)
    return F.when(
        before_query.endswith("/"), before_query.substr(F.lit(1), F.length(before_query) - 1)
    ).otherwise(before_query)


def loose_page_key(page: Column | str) -> Column:
    """A page key without scheme, a leading ``www.``, the fragment and one final ``/``.

    Used only to explain why a search page finds no analytics landing page.
    """
    no_scheme = F.regexp_replace(_col(page), r"^https?://", "")
    no_www = F.regexp_replace(no_scheme, r"^www\.", "")
    no_fragment = F.substring_index(no_www, "#", 1)
    return F.when(
        no_fragment.endswith("/"), no_fragment.substr(F.lit(1), F.length(no_fragment) - 1)
    ).otherwise(no_fragment)


def url_scheme(page: Column | str) -> Column:
    """The leading ``http://`` or ``https://`` of a page key, or the empty string."""
    return F.regexp_extract(_col(page), r"^(https?://)", 1)


def has_www(page: Column | str) -> Column:
    """Whether the page, after its scheme, starts with ``www.``."""
    return F.regexp_replace(_col(page), r"^https?://", "").startswith("www.")
