"""Column expressions for parsing and normalizing URLs and extracting a page's aliases."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Tracking query parameters, which identify the traffic source rather than the page.
_TRACKING_PARAM_PATTERN = (
    r"(?i)(?<=[?&])(?:utm_[a-z]+|fbclid|gclid|msclkid|ref)=[^&]*&?"
)
# HTML comments and elements whose content is not markup. If unclosed, they extend to the end of the document.
_IGNORED_HTML_PATTERN = (
    r"(?is)<!--.*?(?:-->|\z)|<(script|style|textarea)\b.*?(?:</\1\s*>|\z)"
)
_CANONICAL_TAG_PATTERN = r"""(?i)<link\b(?=[^<>]*\srel\s*=\s*["']?canonical\b)[^<>]*>"""
_REFRESH_TAG_PATTERN = (
    r"""(?i)<meta\b(?=[^<>]*\shttp-equiv\s*=\s*["']?refresh\b)[^<>]*>"""
)
_HREF_PATTERN = r"""(?i)\shref\s*=\s*["']?\s*([^\s"'>]+)"""
_REFRESH_TARGET_PATTERN = (
    r"""(?i)\scontent\s*=\s*["']?\s*[\d.]+\s*[;,]\s*(?:url\s*=\s*)?["']?([^\s"'>]+)"""
)


def _strip_scheme(url: Column) -> Column:
    separator_pos = F.instr(url, "://")
    return F.when(separator_pos > 0, F.substr(url, separator_pos + 3)).otherwise("")


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if there is none."""
    return F.translate(
        F.regexp_extract(_strip_scheme(url), r"\A[^/?#]*", 0),
        _ASCII_UPPERCASE,
        _ASCII_UPPERCASE.lower(),
    )


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``; empty if the URL is null or has no ``://``."""
    return F.regexp_extract(_strip_scheme(url), r"\A[^/?#]*+([^?#]*)", 1)


def address_of(url: Column) -> Column:
    """Normalize a URL to host, path and query, dropping the scheme, default port and fragment; null without a host."""
    host = F.nullif(
        F.regexp_replace(extract_host(url), r"\A.*@|\.?(?::80|:443)?\z", ""), F.lit("")
    )
    path_and_query = F.regexp_extract(_strip_scheme(url), r"\A[^/?#]*+/?([^#]*)", 1)
    return F.concat(host, F.lit("/"), path_and_query)


def canonicalize_address(address: Column) -> Column:
    """Strip ``www.`` or ``m.``, tracking parameters, the index file and the trailing slash, as site redirects often do."""
    without_tracking = F.regexp_replace(
        F.regexp_replace(address, _TRACKING_PARAM_PATTERN, ""), r"[?&]\z", ""
    )
    stripped = F.regexp_replace(
        without_tracking,
        r"\A(?:www|m)\.(?=[^/]*\.)|(?<=/)index\.(?:html?|php)(?=\?|\z)",
        "",
    )
    return F.regexp_replace(stripped, r"\A([^/?]*+/[^?]+)/(?=\?|\z)", "$1")


def extract_canonical_and_refresh_targets(html: Column) -> Column:
    """Extract a page's unresolved canonical link and meta refresh targets, ignoring comments and scripts."""
    markup = F.when(
        html.rlike("(?i)canonical|refresh"),
        F.regexp_replace(html, _IGNORED_HTML_PATTERN, ""),
    )
    tags = F.regexp_extract_all(
        markup, F.lit(f"{_CANONICAL_TAG_PATTERN}|{_REFRESH_TAG_PATTERN}"), 0
    )

    def extract_target(tag: Column) -> Column:
        raw_target = F.concat(
            F.regexp_extract(tag, _HREF_PATTERN, 1),
            F.regexp_extract(tag, _REFRESH_TARGET_PATTERN, 1),
        )
        return F.replace(raw_target, F.lit("&amp;"), F.lit("&"))

    return F.array_remove(F.transform(tags, extract_target), "")


def resolve_reference(reference: Column, base: Column) -> Column:
    """Resolve a reference against the ``base`` URL; null for a fragment-only reference or a non-HTTP(S) scheme."""
    origin = F.concat(F.lit("http://"), extract_host(base))
    base_path = extract_path(base)
    base_dir = F.when(reference.startswith("/"), "").otherwise(
        F.regexp_extract(base_path, r"(?s)\A.*/", 0)
    )
    reference_path, query = (
        F.regexp_extract(reference, r"(?s)\A([^?#]*)(.*)", group) for group in (1, 2)
    )
    return (
        F.when(reference.rlike(r"(?i)\Ahttps?://"), reference)
        .when(reference.rlike(r"\A(?:#|[A-Za-z][A-Za-z0-9+.-]*:)"), None)
        .when(reference.startswith("//"), F.concat(F.lit("http:"), reference))
        .when(reference.startswith("?"), F.concat(origin, base_path, reference))
        .otherwise(
            F.concat(
                origin, _remove_dot_segments(F.concat(base_dir, reference_path)), query
            )
        )
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.regexp_extract(acc, r"(?s)\A(.*)/", 1)
        return (
            F.when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(F.concat_ws("/", acc, segment))
        )

    return F.aggregate(
        F.split(F.regexp_replace(path, r"\A/", ""), "/"), F.lit(""), apply_segment
    )
