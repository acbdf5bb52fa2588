"""Column expressions to parse and normalize URLs and extract canonical and redirect links."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

_TRACKING_PARAM_PATTERN = "^(utm_[a-z]+|fbclid|gclid)(=|$)"
# Comments and scripts are matched only to skip them; an unclosed one consumes the rest of the page.
_HEAD_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*+))"
)


def host(url: Column) -> Column:
    """Extract the host with ASCII letters lowercased, or an empty string if there is none.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``.
    """
    return F.translate(
        _extract_or_empty(url, "://([^/?#]*)"), ascii_uppercase, ascii_lowercase
    )


def path(url: Column) -> Column:
    """Extract the path between the host and ``?`` or ``#``, or an empty string if there is none."""
    return _extract_or_empty(url, "://[^/?#]*([^?#]*)")


def address(url: Column) -> Column:
    """Normalize a URL so that equivalent URLs compare equal. Return null if it has no host.

    Removes the scheme, user info, ``www.``, default port, trailing slash, tracking parameters and
    fragment, and resolves dot segments.
    """

    def add_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(1)))
        appended = F.when(segment == ".", acc).otherwise(F.array_append(acc, segment))
        return F.when(segment == "..", parent).otherwise(appended)

    domain = F.regexp_replace(
        host(url), r"^(?:.*@)?(?:www\.)?|\.?(?::(?:80|443))?$", ""
    )
    segments = F.aggregate(
        F.split(path(url), "/"), F.array().cast("array<string>"), add_segment
    )
    clean_path = F.when(
        path(url).contains("/."), F.array_join(segments, "/")
    ).otherwise(path(url))
    params = F.split(_extract_or_empty(url, r"^[^?#]*\?([^#]*)"), "&")
    query = F.array_join(
        F.filter(params, lambda param: ~param.rlike(_TRACKING_PARAM_PATTERN)), "&"
    )
    return F.when(
        domain != "",
        F.concat(domain, F.rtrim(clean_path, F.lit("/")), F.lit("?"), query),
    )


def resolve_url(base: Column, reference: Column) -> Column:
    """Resolve ``reference`` to an absolute URL against ``base``."""
    origin = _extract_or_empty(base, "^([^?#]*?://[^/?#]*)")
    base_dir = F.concat(origin, _extract_or_empty(path(base), "(?s)^(.*)/"), F.lit("/"))
    prefix = (
        F.when(reference.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), "")
        .when(reference.startswith("//"), _extract_or_empty(base, "^([^:]*:)"))
        .when(reference.startswith("/"), origin)
        .when(reference.startswith("?"), _extract_or_empty(base, "^([^?#]*)"))
        .when(
            reference.startswith("#") | (reference == ""),
            _extract_or_empty(base, "^([^#]*)"),
        )
        .otherwise(base_dir)
    )
    return F.concat(prefix, reference)


def extract_alias_urls(html: Column) -> Column:
    """Extract the target URLs of a page's canonical links and meta refresh redirects."""

    def get_attr(tag: Column, name: str) -> Column:
        raw_value = _extract_or_empty(
            tag, rf"""(?i)\s{name}\s*=\s*("[^"]*"|'[^']*'|[^\s"']+)"""
        )
        return F.trim(F.regexp_replace(raw_value, """^["']|["']$""", ""))

    def extract_target(tag: Column) -> Column:
        is_canonical = tag.rlike("(?i)^link") & get_attr(tag, "rel").rlike(
            r"(?i)\bcanonical\b"
        )
        is_refresh = tag.rlike("(?i)^meta") & (
            F.lower(get_attr(tag, "http-equiv")) == "refresh"
        )
        refresh_url = _extract_or_empty(
            get_attr(tag, "content"), r"""(?i)url\s*=\s*["']?([^"']*)"""
        )
        target = F.when(is_canonical, get_attr(tag, "href")).when(
            is_refresh, F.trim(refresh_url)
        )
        return F.replace(target, F.lit("&amp;"), F.lit("&"))

    tags = F.array_remove(F.regexp_extract_all(html, F.lit(_HEAD_TAG_PATTERN), 1), "")
    return F.filter(F.transform(tags, extract_target), lambda target: target != "")


def _extract_or_empty(value: Column, pattern: str) -> Column:
    return F.coalesce(F.regexp_extract(value, pattern, 1), F.lit(""))
