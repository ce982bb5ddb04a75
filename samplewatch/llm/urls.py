"""URL host extraction and canonicalization using built-in Spark expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from samplewatch.llm.columns import bind_once

# Captures scheme, host, port, path and query. Ignores credentials, the fragment, and the
# angle brackets that some web archives put around URLs.
_URL_PATTERN = (
    r"^[\s<]*+([A-Za-z][A-Za-z0-9+.-]*+)://"
    r"(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:\s>]++)(?::0*(\d*))?"
    r"([^?#>]*+)\??([^#>]*+)"
)
_DEFAULT_PORTS = ("http:80", "https:443")
# Query parameters used only for campaign and click tracking.
_TRACKING_PARAM_PATTERN = r"(?i)^(utm_\w+|gclid|fbclid|msclkid)(=|$)"
# Percent-encoded unreserved characters (letters, digits and "-._~"), which are safe to decode.
_UNRESERVED_ESCAPE_PATTERN = r"(?i)^%(2[DE]|3[0-9]|[46][1-9A-F]|[57][0-9A]|5F|7E)"


def extract_host(url: Column) -> Column:
    """Return the lowercase host, or null if the input isn't an absolute URL."""
    return F.nullif(
        F.rtrim(F.lower(F.regexp_extract(url, _URL_PATTERN, 2)), F.lit(".")), F.lit("")
    )


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if the input isn't an absolute URL.

    Normalizes per RFC 3986, section 6.2, removes tracking parameters and sorts the query by parameter
    name. ``http`` and ``https`` remain distinct, as do paths with and without a trailing slash.
    """

    def build_url(parts: Column) -> Column:
        scheme, host, port, path, query = (F.get(parts, index) for index in range(5))
        is_default_port = (port == "") | F.concat_ws(":", F.lower(scheme), port).isin(
            *_DEFAULT_PORTS
        )
        origin = F.lower(F.concat(scheme, F.lit("://"), F.rtrim(host, F.lit("."))))
        port = F.when(is_default_port, "").otherwise(F.concat(F.lit(":"), port))
        return F.concat(origin, port, _remove_dot_segments(path), _sorted_query(query))

    # With the fragment removed, "#" is a safe delimiter. A URL that doesn't match yields a single part.
    normalized = bind_once(F.substring_index(F.trim(url), "#", 1), _normalize_escapes)
    return bind_once(
        F.split(
            F.regexp_replace(normalized, f"(?s){_URL_PATTERN}.*", "$1#$2#$3#$4#$5"), "#"
        ),
        build_url,
    )


def _normalize_escapes(url: Column) -> Column:
    def normalize_part(part: Column) -> Column:
        escape = F.left(part, F.lit(3))
        rest = F.substr(part, F.lit(4))
        return (
            F.when(
                part.rlike(_UNRESERVED_ESCAPE_PATTERN),
                F.concat(F.url_decode(escape), rest),
            )
            .when(part.rlike(r"^%\p{XDigit}{2}"), F.concat(F.upper(escape), rest))
            .otherwise(part)
        )

    return F.when(
        url.contains("%"),
        F.array_join(F.transform(F.split(url, "(?=%)"), normalize_part), ""),
    ).otherwise(url)


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(1)))
        return (
            F.when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(F.array_append(acc, segment))
        )

    segments = F.split(F.regexp_replace(path, r"/\.\.?$", "$0/"), "/")
    resolved = F.array_join(
        F.aggregate(segments, F.array().cast("array<string>"), apply_segment), "/"
    )
    return F.when(path == "", "/").when(path.contains("/."), resolved).otherwise(path)


def _sorted_query(query: Column) -> Column:
    """Drop tracking parameters and sort the rest by name. Repeated names keep their order, since it may matter."""
    params = F.filter(
        F.split(query, "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    keyed = F.transform(
        params,
        lambda param, index: F.struct(
            F.substring_index(param, "=", 1), index, param.alias("text")
        ),
    )
    ordered = F.array_join(F.sort_array(keyed)["text"], "&")
    return F.when(query == "", "").otherwise(F.regexp_replace(ordered, "^(?=.)", "?"))
