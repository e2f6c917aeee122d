"""Strict JSON decoding and JSON-type-aware field conversion.

Spark's JSON reader is lenient in two ways that matter here: it accepts text
after the first value, and ``parse_json`` rejects ``NaN`` and repeated names.
`decode_object` reads through ``from_json`` into ``map<string,variant>``, which
keeps NaN, infinities, exact decimals and every JSON type, and checks that the
value is the only thing in the text by parsing it again inside a two-element
array whose second element is a sentinel.  Everything is a native expression.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from ledgerline.functions.text import INT_MAX, INT_MIN, INTEGER_PATTERN, NUMBER_PATTERN, compact_date, strip

# Jackson caps one JSON string at 20 million characters unless told otherwise.
STRICT = {"maxStringLen": "2147483647", "allowSingleQuotes": "false"}

# Sentinel appended after a value to prove nothing but white space follows it.
_SENTINEL_JSON = '"\\u0000ledgerline:end"'
_SENTINEL = "\x00ledgerline:end"


def accept_repeated_names(df: DataFrame) -> None:
    """Let the session's variant reader take objects that repeat a name, at any depth.

    Spark has a session setting for this and no reader option.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def is_alone(text: Column) -> Column:
    """True if `text` is exactly one JSON value with only white space around it."""
    wrapped = F.from_json(F.concat(F.lit("["), text, F.lit("," + _SENTINEL_JSON + "]")),
                          "array<string>", STRICT)
    return F.coalesce((F.size(wrapped) == 2) & (F.get(wrapped, 1) == F.lit(_SENTINEL)), F.lit(False))


def last_wins(entries: Column) -> Column:
    """Drop every map entry whose key occurs again later, so the last value of a name counts."""
    keys = F.transform(entries, lambda e: e["key"])
    return F.filter(entries, lambda e, i: ~F.array_contains(F.slice(keys, i + 2, F.size(keys)), e["key"]))


def object_fields(text: Column) -> Column:
    """The top-level fields of a JSON object as map<string,variant>, last value per name.

    NULL when the text is not an object.  Values keep their JSON type.
    """
    raw = F.from_json(text, "map<string,variant>", STRICT)
    return F.when(raw.isNotNull(), F.map_from_entries(last_wins(F.map_entries(raw))))


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with the value computed once however often `use` refers to it."""
    return F.get(F.transform(F.array(value), use), 0)


def _last_values(fields: Column) -> Column:
    """A map as read from an object, with the last value of each name."""
    unique = F.size(F.array_distinct(F.map_keys(fields))) == F.size(fields)
    return F.when(unique, fields).otherwise(F.map_from_entries(last_wins(F.map_entries(fields))))


def lone_object(text: Column) -> Column:
    """The fields of a text that is one JSON object with only white space around it, from a single reading.

    NULL for most other texts; some objects that the reader takes only by themselves give NULL too.
    """
    wrapped = F.from_json(F.concat(F.lit("["), text, F.lit(",{" + _SENTINEL_JSON + ":0}]")),
                          "array<map<string,variant>>", STRICT)
    return once(wrapped, lambda w: F.when(
        (F.size(w) == 2) & F.map_contains_key(F.get(w, 1), _SENTINEL), F.get(w, 0)))


def decode_frame(df, value: str = "value"):
    """`df` with text, status and fields of its binary `value` column, each parse run once.

    The parses run inside a generator: Spark copies a projected expression into
    every filter pushed through the projection, but never into a generator.
    Only what is not plainly an object is read again, to tell why.
    """
    text = F.col(value).cast("string")
    is_object = F.ltrim(text, F.lit(" \t\r\n")).startswith("{")

    def read(found: Column) -> Column:
        alone = F.when(found.isNotNull(), True).when(is_object, is_alone_object(text)).otherwise(is_alone(text))
        raw = F.when(found.isNotNull(), found).otherwise(F.from_json(text, "map<string,variant>", STRICT))
        return F.struct(text.alias("text"), raw.alias("_raw"), alone.alias("_alone"))

    accept_repeated_names(df)
    staged = df.select("*", F.inline_outer(F.transform(F.array(lone_object(text)), read)))
    raw = F.col("_raw")
    status = (
        F.when(F.col(value).isNull(), F.lit("null_value"))
        .when(~F.is_valid_utf8("text"), F.lit("not_utf8"))
        .when(~F.col("_alone"), F.lit("not_json"))
        .when(raw.isNull(), F.lit("not_object"))
        .otherwise(F.lit("ok"))
    )
    return staged.select(*df.columns, "text", "_raw", status.alias("status")).select(
        *df.columns, "text", "status", F.when(F.col("status") == "ok", _last_values(raw)).alias("fields"))


JSON_TYPES = {"STRING": "string", "VOID": "null", "BOOLEAN": "boolean", "OBJECT": "object", "ARRAY": "array"}


def json_type(v: Column) -> Column:
    """JSON type of a variant: string, number, boolean, null, object or array (NULL if absent)."""
    kind = F.substring_index(F.schema_of_variant(v), "<", 1)
    known = F.create_map(*[F.lit(x) for pair in JSON_TYPES.items() for x in pair])
    return F.when(v.isNotNull(), F.coalesce(known[kind], F.lit("number")))


def is_integer_literal(v: Column) -> Column:
    """The variant came from a JSON integer literal."""
    return F.schema_of_variant(v).isin("BIGINT", "INT", "SMALLINT", "TINYINT") | (
        F.schema_of_variant(v).startswith("DECIMAL(") & F.schema_of_variant(v).endswith(",0)"))


# The conversions below take a value with its `json_type` as `t`, so that it is worked out once for each field.

def as_text(v: Column, t: Column, written: Column) -> Column:
    """A JSON string as is, NULL for absent or null, any other value as its JSON text in `written`."""
    return (F.when(t == "string", F.variant_get(v, "$", "string"))
            .when(t.isNull() | (t == "null"), F.lit(None).cast("string"))
            .otherwise(written))


def _number(v: Column) -> Column:
    return F.try_variant_get(v, "$", "double")


def _in_int(d: Column) -> Column:
    return (~F.isnan(d)) & (d > F.lit(INT_MIN - 1.0)) & (d < F.lit(INT_MAX + 1.0))


def _digits_int(s: Column) -> Column:
    """Optional sign and digits (outer white space allowed) as an int; NULL otherwise or on overflow."""
    t = strip(s)
    big = F.when(t.rlike(INTEGER_PATTERN), t.try_cast("decimal(38,0)"))
    return F.when((big >= INT_MIN) & (big <= INT_MAX), big.cast("int"))


def lenient_int(v: Column, t: Column, fallback: Column) -> Column:
    """Integer rule of loaded records.

    absent, null or '' give NULL; false 0 and true 1; a JSON number truncated
    toward zero; a string of sign and digits its integer; anything else, or a
    value beyond 32 bits, `fallback`.
    """
    s = F.variant_get(v, "$", "string")
    whole = once(_number(v), lambda d: F.when(_in_int(d), d.cast("int")))
    return (
        F.when(t.isNull() | (t == "null"), F.lit(None).cast("int"))
        .when((t == "string") & (s == ""), F.lit(None).cast("int"))
        .when(t == "boolean", F.variant_get(v, "$", "boolean").cast("int"))
        .when(t == "number", F.coalesce(whole, fallback))
        .when(t == "string", F.coalesce(_digits_int(s), fallback))
        .otherwise(fallback)
    )


# A string, or a number as written.
LITERALS = r'("[^"\\]*+(?:\\.[^"\\]*+)*+")|(-?(?:[0-9][0-9.eE+-]*+|Infinity|NaN))'
# Code points that are no characters mark both ends of a number while it is read as a string.
_OPEN, _CLOSE = "\ufdd0", "\ufdd1"


def _replace(c: Column, *pairs: tuple[str, str]) -> Column:
    for old, new in pairs:
        c = F.replace(c, F.lit(old), F.lit(new))
    return c


def has_other_than_text(fields: Column, unless: list[str]) -> Column:
    """True if a field of map<string,variant>, but for those named in `unless`, is neither a string nor null."""
    return F.exists(F.map_entries(fields), lambda e: ~e["key"].isin(unless)
                    & ~F.schema_of_variant(e["value"]).isin("STRING", "VOID"))


def with_object_texts(df: DataFrame, text: str, name: str, needed: Column) -> DataFrame:
    """`df` with the top-level fields of a JSON object as map<string,string>, numbers as written, last value per name.

    Only rows where `needed` is true are read; the others have NULL.

    Spark's reader writes numbers anew (1e3 as 1000.0), within objects and arrays
    too.  So they are put in quotes before it reads the text, and taken out after.
    This runs inside a generator, so that a text is read once, not once for
    each of its fields or for each column that uses them.
    """
    marked = F.regexp_replace(text, LITERALS, f"$1{_OPEN}$2{_CLOSE}")
    quoted = _replace(marked, (_OPEN + _CLOSE, ""), (_OPEN, '"' + _OPEN), (_CLOSE, _CLOSE + '"'))

    def plain(fields: Column) -> Column:
        return F.transform_values(fields, lambda k, v: _replace(
            v, ('"' + _OPEN, ""), (_CLOSE + '"', ""), (_OPEN, ""), (_CLOSE, "")))

    read = once(F.from_json(quoted, "map<string,string>", STRICT), lambda raw: plain(_last_values(raw)))
    return df.select("*", F.inline_outer(F.array(F.struct(F.when(needed, read).alias(name)))))


def strict_int(v: Column, t: Column, written: Column) -> Column:
    """A JSON integer literal within 32 bits, else NULL.

    `written` is the field's text as in the message, which tells 4 from 4.0.
    """
    big = F.try_variant_get(v, "$", "decimal(38,0)")
    literal = (t == "number") & written.rlike(INTEGER_PATTERN)
    return F.when(literal & (big >= INT_MIN) & (big <= INT_MAX), big.cast("int"))


def lenient_double(v: Column, t: Column) -> Column:
    """absent, null or '' NULL; a number as double; true 1; a numeric string its double; else NULL."""
    s = F.variant_get(v, "$", "string")
    st = strip(s)
    return (
        F.when(t == "number", _number(v))
        .when((t == "boolean") & F.variant_get(v, "$", "boolean"), F.lit(1.0))
        .when(t == "string", F.when(st.rlike(NUMBER_PATTERN), st.try_cast("double")))
    )


def one_flag(v: Column, t: Column) -> Column:
    """A JSON boolean as is; a string is true only if exactly '1'; '' and null NULL; other types false."""
    s = F.variant_get(v, "$", "string")
    return (
        F.when(t.isNull() | (t == "null"), F.lit(None).cast("boolean"))
        .when(t == "boolean", F.variant_get(v, "$", "boolean"))
        .when(t == "string", F.when(s != "", s == "1"))
        .otherwise(F.lit(False))
    )


def bool_only(v: Column, t: Column) -> Column:
    """A JSON boolean as is, anything else NULL."""
    return F.when(t == "boolean", F.variant_get(v, "$", "boolean"))


def date_text(v: Column, t: Column) -> Column:
    """A JSON string of exactly 8 digits forming a valid YYYYMMDD date, else NULL."""
    return F.when(t == "string", compact_date(F.variant_get(v, "$", "string")))


def is_alone_object(text: Column) -> Column:
    """True if `text` is exactly one JSON object with only white space around it.

    The text stands in an array before a last object that holds the sentinel;
    anything after the first object makes a third element or breaks the array.
    The parser skips the fields, so a very large text is never copied.
    """
    wrapped = F.from_json(F.concat(F.lit("["), text, F.lit(",{" + _SENTINEL_JSON + ":0}]")),
                          ArrayType(StructType([StructField(_SENTINEL, IntegerType())])), STRICT)
    return F.coalesce((F.size(wrapped) == 2) & (F.get(wrapped, 1).getField(_SENTINEL) == 0), F.lit(False))


def prefix_date_text(c: Column) -> Column:
    """A date from a text's first 8 characters as YYYYMMDD, else its first 10 as YYYY-MM-DD."""
    from ledgerline.functions.text import prefix_date

    return prefix_date(c)
