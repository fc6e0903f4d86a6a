"""Column expressions that extract text and metadata from a web page's HTML and URL."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    get,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    trim,
)

# An unclosed element extends to the end of the page, as in a browser, which avoids excessive backtracking.
_INVISIBLE_HTML_PATTERN = (
    r"(?is)<!--.*?(?:-->|\z)|<(script|style|template)\b.*?(?:</\1\s*>|\z)"
)
_BOILERPLATE_PATTERN = r"(?is)<(nav|footer|aside)\b.*?(?:</\1\s*>|\z)"
_MARKUP_PATTERN = r"</?[A-Za-z!?][^<>]*+>|&#?\w{1,10};"

_LANGUAGE_CODE_PATTERN = r"""\s*+=\s*+["']?\s*+([a-z]{2,3})(?![a-z])"""
_LANGUAGE_DECLARATION_PATTERNS = (
    rf"(?i)<html\b[^<>]*?[\s:]lang{_LANGUAGE_CODE_PATTERN}",
    rf"(?i)<meta\b(?=[^<>]*?(?:content-language|og:locale))[^<>]*?\scontent{_LANGUAGE_CODE_PATTERN}",
)

_HOST_PATTERN = (
    r"^\s*+(?:[a-z][a-z0-9+.-]*+://|//)?(?:[^/?#@]*+@)?([^/?#:\s]*?)\.?(?:[/?#:\s]|\z)"
)
# The top-level domain, or a common second-level domain under a country code, such as co.uk.
_PUBLIC_SUFFIX_PATTERN = (
    r"(?:(?:ac|co|com|edu|gob|gouv|gov|net|or|org)\.[a-z]{2}|[^.]++)\z"
)


def visible_text(html: Column) -> Column:
    """Extract the visible text, dropping boilerplate such as navigation unless nothing else remains."""

    def strip_markup(markup: Column) -> Column:
        return trim(
            regexp_replace(
                markup,
                rf"\s*+(?:{_MARKUP_PATTERN})(?:\s++|{_MARKUP_PATTERN})*+|\s\s++",
                " ",
            )
        )

    visible_html = regexp_replace(html, _INVISIBLE_HTML_PATTERN, " ")
    # Wrap the main text in an array so it is evaluated once for both the empty check and the result.
    main_text_array = array(
        strip_markup(regexp_replace(visible_html, _BOILERPLATE_PATTERN, " "))
    )
    return coalesce(
        get(array_remove(main_text_array, ""), 0), strip_markup(visible_html)
    )


def declared_language(html: Column) -> Column:
    """Extract the lowercase primary language code declared in the HTML, or null if there is none."""
    matches = array(
        *(
            regexp_extract(html, pattern, 1)
            for pattern in _LANGUAGE_DECLARATION_PATTERNS
        )
    )
    return lower(get(array_remove(matches, ""), 0))


def host_of(url: Column) -> Column:
    """Extract the lowercase host, or null if the URL has none."""
    return nullif(regexp_extract(lower(url), _HOST_PATTERN, 1), lit(""))


def suffix_of(host: Column) -> Column:
    """``de`` for ``www.example.de``, and ``co.uk`` for ``www.example.co.uk``."""
    return regexp_extract(host, rf"(?:^|\.)({_PUBLIC_SUFFIX_PATTERN})", 1)


def domain_of(host: Column) -> Column:
    """Extract the registrable domain: the public suffix plus the preceding label."""
    return regexp_extract(host, rf"(?:^|\.)((?:[^.]++\.)?{_PUBLIC_SUFFIX_PATTERN})", 1)
