"""URL and origin matching rules.

An origin is ``scheme://host`` with no trailing slash.  Two rules tie a crawl
URL to an origin, and they deliberately differ:

* the *home-page* rule needs the URL to be the origin plus exactly one ``/``;
* the *stripped* rule removes every trailing ``/`` and compares the rest.

Neither folds case, scheme or ``www``, and neither matches inner pages.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def home_page_of(origin: Column | str) -> Column:
    """The home-page URL of an origin: the origin plus one ``/``."""
    return F.concat(_col(origin), F.lit("/"))


def origin_of_home_page(url: Column | str) -> Column:
    """The origin a URL is the home page of, or null.

    ``url == origin + '/'`` holds exactly when the URL ends in ``/`` and the
    rest equals the origin, so joining on this key is the home-page rule as an
    equi-join.
    """
    u = _col(url)
    return F.when(u.endswith("/"), u.substr(F.lit(1), F.length(u) - 1))


def strip_trailing_slashes(url: Column | str) -> Column:
    """The URL without any trailing ``/``; null stays null."""
    return F.rtrim(_col(url), F.lit("/"))


def host_of(url: Column | str) -> Column:
    """Lower-cased text after ``://`` up to the first ``/``, ``?``, ``#`` or the end."""
    u = _col(url)
    # The first '://' starts the host, even when a later part of the URL holds another one.
    with_scheme = F.regexp_extract(u, r"^.*?://([^/?#]*)", 1)
    without = F.regexp_extract(u, r"^([^/?#]*)", 1)
    return F.lower(F.when(u.contains("://"), with_scheme).otherwise(without))
