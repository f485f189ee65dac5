"""Column expressions shared by the operators.

Everything here builds a Spark ``Column`` from built-in functions, so it stays
inside whole-stage code generation; nothing runs Python per row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickweave.schemas import ALLOWED_EVENT_TYPES


def lit_ts(ts: dt.datetime) -> Column:
    """A timestamp literal for an aware datetime."""
    return F.lit(ts).cast("timestamp")


def lit_day(day: dt.date | Column) -> Column:
    """A date literal, or the given column unchanged."""
    if isinstance(day, Column):
        return day
    return F.lit(day).cast("date")


def ratio(a: Column, b: Column) -> Column:
    """``a / b`` as a double, or 0.0 when ``b`` is 0."""
    return F.when(b == 0, F.lit(0.0)).otherwise(a.cast("double") / b.cast("double"))


def event_day(col: str | Column = "event_time") -> Column:
    """UTC date of a timestamp (the session time zone is pinned to UTC)."""
    return F.to_date(F.col(col) if isinstance(col, str) else col)


def text(col: str | Column) -> Column:
    """Text that treats NULL as ''."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c, F.lit(""))


def count_type(event_type: str, col: str = "event_type") -> Column:
    """Number of rows whose event type is exactly ``event_type``."""
    return F.count_if(F.col(col) == F.lit(event_type))


def is_allowed_type(col: str | Column = "event_type") -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.isin(*ALLOWED_EVENT_TYPES)


# Spellings that map onto a canonical event type after ASCII lower-casing.
EVENT_TYPE_ALIASES = {
    "page_view": "view", "pageview": "view", "view_page": "view",
    "sign_up": "signup", "register": "signup", "registration": "signup",
    "sign_in": "login",
    "sign_out": "logout",
}


def normalize_event_type(col: str | Column) -> Column:
    """Lower-case A-Z only, then map known aliases; no trimming."""
    c = F.col(col) if isinstance(col, str) else col
    low = F.translate(c, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    out = None
    for alias, canonical in EVENT_TYPE_ALIASES.items():
        cond = low == F.lit(alias)
        out = F.when(cond, F.lit(canonical)) if out is None else out.when(cond, F.lit(canonical))
    return out.otherwise(low)


def device_class(ua: str | Column = "user_agent") -> Column:
    """Mobile, Tablet or Desktop from the agent text (case-sensitive).

    'Mobile' wins over 'iPad', so an iPad agent that says Mobile counts as
    Mobile, as the dashboards have always counted it.
    """
    c = text(ua)
    mobile = c.contains("Mobile") | (c.contains("Android") & ~c.contains("Tablet"))
    tablet = c.contains("iPad") | c.contains("Tablet")
    return F.when(mobile, F.lit("Mobile")).when(tablet, F.lit("Tablet")).otherwise(F.lit("Desktop"))


def page_path(url: str | Column = "page_url") -> Column:
    """Text before the first '?', or the whole URL."""
    c = F.col(url) if isinstance(url, str) else url
    return F.substring_index(c, "?", 1)


def page_query(url: str | Column = "page_url") -> Column:
    """Text after the first '?', else ''."""
    c = F.col(url) if isinstance(url, str) else url
    pos = F.instr(c, "?")
    return F.when(pos > 0, F.substr(c, pos + 1)).otherwise(F.lit(""))


def _json_string_field(variant: Column, path: str) -> Column:
    """String value at ``path`` of a parsed JSON object, '' for other types."""
    node = F.try_variant_get(variant, path, "variant")
    return F.when(F.schema_of_variant(node) == F.lit("STRING"),
                  F.try_variant_get(variant, path, "string")).otherwise(F.lit(""))


# A cast alone would also take texts such as "7d".
NUMBER_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
JSON_END = "end of the value"


def parse_whole_json(text: Column) -> Column:
    """The text as a VARIANT if all of it is exactly one JSON value, else NULL.

    The parser itself stops after the first value. Read as the first of two elements
    of an array, a value with anything after it is malformed or leaves another count.
    """
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{JSON_END}"]')))
    last = F.try_variant_get(pair, "$[1]", "string")
    return F.when(last == JSON_END, F.try_variant_get(pair, "$[0]", "variant"))


def is_whole_json(text: Column) -> Column:
    """Whether all of the text is exactly one JSON value; repeated keys are no fault."""
    pair = F.from_json(F.concat(F.lit("["), text, F.lit(f',"{JSON_END}"]')), "array<string>",
                       {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    return F.coalesce((F.size(pair) == 2) & (F.try_element_at(pair, F.lit(2)) == JSON_END), F.lit(False))


def _json_int_field(variant: Column, path: str) -> Column:
    """Integer at ``path``: numbers and numeric text truncated toward zero.

    Values outside the int range, null, other text or a missing key give 0.
    """
    as_text = F.try_variant_get(variant, path, "string")
    num = F.when(as_text.rlike(NUMBER_PATTERN), as_text.try_cast("double"))
    whole = F.when(num >= 0, F.floor(num)).otherwise(F.ceil(num))
    in_range = whole.between(F.lit(-2147483648), F.lit(2147483647))
    return F.when(in_range, whole.cast("int")).otherwise(F.lit(0))


def props_object(props: str | Column = "props_json") -> Column:
    """The properties text parsed as a VARIANT (NULL when it is not JSON).

    Field paths such as ``$.x`` only match inside an object, so arrays and
    scalars yield the defaults without a separate type check.
    """
    c = F.col(props) if isinstance(props, str) else props
    return parse_whole_json(c)


def props_fields_of(obj: Column) -> dict[str, Column]:
    """Typed properties of a parsed object: title, element id, x and y ('' and 0 by default)."""
    return {
        "props_event_title": F.coalesce(_json_string_field(obj, "$.event_title"), F.lit("")),
        "props_element_id": F.coalesce(_json_string_field(obj, "$.element_id"), F.lit("")),
        "props_x": F.coalesce(_json_int_field(obj, "$.x"), F.lit(0)),
        "props_y": F.coalesce(_json_int_field(obj, "$.y"), F.lit(0)),
    }


def props_fields(props: str | Column = "props_json") -> dict[str, Column]:
    """Typed properties of an event straight from its text (parses once per field).

    Frames should prefer :func:`clickweave.operators.prepare.extract_props`,
    which parses the text once per row.
    """
    return props_fields_of(props_object(props))


def name_uuid(*parts: Column) -> Column:
    """A lower-case name-based UUID (version 3, MD5) of the given lineage.

    Derived only from where a delivery came from, so reruns and task retries
    give the same id.
    """
    h = F.md5(F.concat_ws("\u0001", *[F.coalesce(p.cast("string"), F.lit("")) for p in parts]))
    variant = F.substring(F.lit("89ab"), (F.conv(F.substring(h, 17, 1), 16, 10).cast("int") % 4) + 1, 1)
    return F.concat(
        F.substring(h, 1, 8), F.lit("-"), F.substring(h, 9, 4), F.lit("-3"),
        F.substring(h, 14, 3), F.lit("-"), variant, F.substring(h, 18, 3), F.lit("-"),
        F.substring(h, 21, 12),
    )


UUID_PATTERN = "^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$"


def parse_event_time(col: str | Column) -> Column:
    """Best-effort time parse, truncated to milliseconds; NULL when nothing fits.

    Accepts ISO 8601 (with or without fraction and zone), ``yyyy-MM-dd HH:mm:ss``,
    epoch seconds as digits, and ``dd/MM/yyyy HH:mm:ss``.
    """
    c = F.btrim(F.col(col) if isinstance(col, str) else col)
    epoch = F.when(c.rlike(r"^[0-9]{1,12}$"), F.timestamp_seconds(c.try_cast("bigint")))
    dmy = F.when(c.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}$"),
                 F.try_to_timestamp(c, F.lit("dd/MM/yyyy HH:mm:ss")))
    iso = F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"), c.try_cast("timestamp"))
    parsed = F.coalesce(epoch, dmy, iso)
    return F.date_trunc("millisecond", parsed)


def iso_millis(col: str | Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss.SSSZ`` text of a UTC timestamp."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")


def referrer_domain(referrer: str | Column = "referrer") -> Column:
    """Host that a referrer text names, without user, port and capitals.

    '(direct)' stands for no referrer, '(internal)' for a path of the site itself, '(other)' for
    a text without a host.
    """
    c = text(referrer)
    host = F.regexp_extract(c, "^[^/?#]*://([^/?#]*)", 1)
    host = F.regexp_replace(F.regexp_replace(host, "(?s)^.*@", ""), r":[0-9]*\z", "")
    host = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return (F.when(c == "", "(direct)").when(c.startswith("/"), "(internal)")
            .when(host == "", "(other)").otherwise(host))
