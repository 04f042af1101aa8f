"""URL parts by plain text rules, so malformed and scheme-less URLs still split.

These deliberately follow text positions rather than a URL parser: a
parameter name also matches inside a longer name ('id=' inside 'uid='), and a
'#fragment' stays attached to what precedes it.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Schemes removed before the host: web and Android app links.
URL_SCHEMES = ("http://", "https://", "android-app://")
_SCHEME_RE = "^(" + "|".join(re.escape(s) for s in URL_SCHEMES) + ")"


def _without_scheme(url: Column) -> Column:
    return F.regexp_replace(url, _SCHEME_RE, "")


def url_host(url: Column) -> Column:
    """Text after the scheme up to the first '/' or '?'."""
    return F.regexp_extract(_without_scheme(url), r"^[^/?]*", 0)


def url_path(url: Column) -> Column:
    """Text after the host's '/' up to the first '?'; '' when there is none."""
    return F.regexp_extract(_without_scheme(url), r"^[^/?]*/([^?]*)", 1)


def url_parameter(url: Column, name: str) -> Column:
    """Value after the first ``name=`` up to the next '&'; empty or absent is NULL."""
    value = F.regexp_extract(url, re.escape(name + "=") + "([^&]*)", 1)
    return F.nullif(value, F.lit(""))
