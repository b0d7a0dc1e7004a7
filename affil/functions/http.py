"""Columns for the organisation matching service: request URLs, response bodies, status texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from affil.functions.json_fields import array_at, at, is_string, parse_whole

DEFAULT_BASE_URL = "http://localhost:9292"
SEARCH_PATH = "/v2/organizations?affiliation="

# The four request kinds: quoted or unquoted affiliation, single or multi search.
KINDS = ("q_single", "u_single", "q_multi", "u_multi")

# Standard HTTP status codes and their canonical reason phrases, used in error
# texts of the form 'HTTP <code> <reason>'.
REASON_PHRASES = {
    100: "Continue", 101: "Switching Protocols", 102: "Processing",
    200: "OK", 201: "Created", 202: "Accepted", 203: "Non Authoritative Information",
    204: "No Content", 205: "Reset Content", 206: "Partial Content", 207: "Multi-Status",
    208: "Already Reported", 226: "IM Used",
    300: "Multiple Choices", 301: "Moved Permanently", 302: "Found", 303: "See Other",
    304: "Not Modified", 305: "Use Proxy", 307: "Temporary Redirect", 308: "Permanent Redirect",
    400: "Bad Request", 401: "Unauthorized", 402: "Payment Required", 403: "Forbidden",
    404: "Not Found", 405: "Method Not Allowed", 406: "Not Acceptable",
    407: "Proxy Authentication Required", 408: "Request Timeout", 409: "Conflict", 410: "Gone",
    411: "Length Required", 412: "Precondition Failed", 413: "Payload Too Large",
    414: "URI Too Long", 415: "Unsupported Media Type", 416: "Range Not Satisfiable",
    417: "Expectation Failed", 418: "I'm a teapot", 421: "Misdirected Request",
    422: "Unprocessable Entity", 423: "Locked", 424: "Failed Dependency", 425: "Too Early",
    426: "Upgrade Required", 428: "Precondition Required", 429: "Too Many Requests",
    431: "Request Header Fields Too Large", 451: "Unavailable For Legal Reasons",
    500: "Internal Server Error", 501: "Not Implemented", 502: "Bad Gateway",
    503: "Service Unavailable", 504: "Gateway Timeout", 505: "HTTP Version Not Supported",
    506: "Variant Also Negotiates", 507: "Insufficient Storage", 508: "Loop Detected",
    510: "Not Extended", 511: "Network Authentication Required",
}

# Error texts of outcomes that carry no status: the transport failed, the
# body was not a response document, or every attempt was rate limited.
TRANSPORT_ERROR = "error sending request"
DECODE_ERROR = "error decoding response body"
MAX_RETRIES = "Max retries exceeded"
NO_MATCH = "No match found"


def status_error(status: Column) -> Column:
    """'HTTP <code> <reason>' for a status code."""
    phrases = F.create_map(*[x for code, text in REASON_PHRASES.items()
                             for x in (F.lit(code), F.lit(text))])
    reason = F.coalesce(F.try_element_at(phrases, status), F.lit("<unknown status code>"))
    return F.concat(F.lit("HTTP "), status.cast("string"), F.lit(" "), reason)


def percent_encode(text: Column) -> Column:
    """UTF-8 percent-encoding that leaves only A-Z a-z 0-9 - . _ ~ as they are.

    ``url_encode`` is form encoding: space becomes '+' (a literal '+' is
    already %2B), '*' stays and '~' is encoded; three replacements turn it
    into the unreserved-set encoding.
    """
    form = F.url_encode(text)
    return F.replace(F.replace(F.replace(form, F.lit("+"), F.lit("%20")),
                               F.lit("*"), F.lit("%2A")), F.lit("%7E"), F.lit("~"))


def request_url(base: str, affiliation: Column, kind: str) -> Column:
    """URL of one request kind for an affiliation string."""
    e = percent_encode(affiliation)
    quoted = F.concat(F.lit('"'), e, F.lit('"'))
    query = {
        "q_single": F.concat(quoted, F.lit("&single_search")),
        "u_single": F.concat(e, F.lit("&single_search")),
        "q_multi": quoted,
        "u_multi": e,
    }[kind]
    return F.concat(F.lit(base.rstrip("/") + SEARCH_PATH), query)


def _is_object(v: Column) -> Column:
    return F.schema_of_variant(v).startswith("OBJECT")


def parse_body(body: Column) -> Column:
    """A response body parsed as a JSON object (VARIANT), null when it is not one."""
    text = F.trim(body, F.lit(" \t\r\n"))
    return F.when(text.startswith("{") & text.endswith("}"), parse_whole(body))


def with_decoded_body(df, body: str, decoded: str = "decoded", ror_id: str = "ror_id"):
    """Add ``decoded`` and ``ror_id`` columns for the response body column ``body``.

    The body is parsed once into its own column first; both results are read
    from that parsed value.
    """
    parsed = df.withColumn("_parsed_body", parse_body(F.col(body)))
    ok, chosen = decode_parsed(F.col("_parsed_body"))
    return parsed.withColumn(decoded, ok).withColumn(ror_id, chosen).drop("_parsed_body")


def decode_response(body: Column) -> tuple[Column, Column]:
    """(decoded, ror_id) of a response body (see ``decode_parsed``)."""
    return decode_parsed(parse_body(body))


def decode_parsed(v: Column) -> tuple[Column, Column]:
    """(decoded, ror_id) of a parsed response body.

    decoded: the body is a JSON object whose ``items`` is an array of
    objects; in each, ``chosen`` is absent, null or boolean and
    ``organization`` is absent, null or an object with a string ``id``.
    ror_id: ``organization.id`` of the first item with ``chosen`` true (null
    when none is chosen, or that item has no organization).
    """
    items = array_at(v, "$.items")

    def item_ok(i):
        chosen = at(i, "$.chosen")
        org = at(i, "$.organization")
        chosen_ok = chosen.isNull() | F.schema_of_variant(chosen).isin("VOID", "BOOLEAN")
        org_ok = (org.isNull() | (F.schema_of_variant(org) == "VOID")
                  | (_is_object(org) & is_string(at(org, "$.id"))))
        return _is_object(i) & chosen_ok & org_ok

    decoded = F.coalesce(items.isNotNull() & F.forall(items, item_ok), F.lit(False))
    chosen_items = F.filter(items, lambda i: F.coalesce(
        F.try_variant_get(i, "$.chosen", "boolean"), F.lit(False)))
    first = F.get(chosen_items, 0)
    ror_id = F.when(decoded, F.try_variant_get(first, "$.organization.id", "string"))
    return decoded, ror_id
