"""Strict JSON checks (RFC 8259) evaluated inside the JVM.

Spark's JSON reader is lenient by default: it accepts single quotes, NaN and
Infinity, and ignores text after the first value.  ``is_strict_json`` turns
every leniency option off and closes the last gap by wrapping the text twice:
``[text]`` must parse as an array of exactly one element and ``[text,0]`` as
an array of exactly two.  Trailing text that starts with ``]`` fails the
second test, trailing text that starts with ``,`` fails the first, and
anything else fails both.  Objects with repeated keys are valid, as the RFC
allows.

The other helpers read text that has already passed ``is_strict_json``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

# Spark JSON reader options that make it reject everything outside RFC 8259.
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowNumericLeadingZeros": "false",
    "allowUnquotedControlChars": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
    "mode": "PERMISSIVE",
}


def _c(col: "Column | str") -> Column:
    return F.col(col) if isinstance(col, str) else col


def _wrapped_size(text: Column, suffix: str) -> Column:
    wrapped = F.concat(F.lit("["), text, F.lit(suffix))
    return F.size(F.from_json(wrapped, "array<string>", STRICT_JSON_OPTIONS))


def is_strict_json(text: "Column | str") -> Column:
    """True when ``text`` is exactly one strict JSON value plus optional white space.

    False (never null) for null text, malformed text, NaN, single quotes or any
    text after the value.
    """
    t = _c(text)
    return F.coalesce((_wrapped_size(t, "]") == 1) & (_wrapped_size(t, ",0]") == 2), F.lit(False))


def strict_object(text: "Column | str", schema: StructType) -> Column:
    """The fields of ``text`` as a struct when it is one strict JSON object, null otherwise, in a single parse.

    The text is read as the first of two elements.  The second one holds a hash
    of the text, so it is found in its place only if the first is complete and
    nothing else follows it.
    """
    t = _c(text)
    marked = ArrayType(StructType([*schema.fields, StructField("_end", StringType())]))
    wrapped = F.concat(F.lit("["), t, F.lit(',{"_end":"'), F.xxhash64(t), F.lit('"}]'))
    parsed = F.from_json(wrapped, marked, STRICT_JSON_OPTIONS)
    whole = F.filter(
        F.array(parsed), lambda p: (F.size(p) == 2) & (F.get(p, F.lit(1))["_end"] == F.xxhash64(t).cast("string"))
    )
    return F.get(F.get(whole, F.lit(0)), F.lit(0))


def typed_record(written: Column, record: StructType) -> Column:
    """A record read as :func:`~ladderlake.schemas.as_written` with its declared types; what doesn't fit is null."""
    fields = F.struct(*[written[f.name].try_cast(f.dataType).alias(f.name) for f in record])
    return F.when(written.isNotNull(), fields)


def json_array_size(text: "Column | str") -> Column:
    """Element count of valid JSON text whose value is an array, null for any other value."""
    return F.json_array_length(_c(text))


def has_key(text: "Column | str", key: str) -> Column:
    """True when valid JSON text is an object with ``key``, whatever its value (null included)."""
    return F.coalesce(F.array_contains(F.json_object_keys(_c(text)), key), F.lit(False))


def first_record_has_key(text: "Column | str", key: str) -> Column:
    """True when element 0 of valid JSON array text is an object with ``key``.

    Extracting the element drops the quotes of a string, so the text itself
    must show that the element is an object.
    """
    starts_with_object = F.coalesce(_c(text).rlike(r"^[ \t\n\r]*\[[ \t\n\r]*\{"), F.lit(False))
    return starts_with_object & has_key(F.get_json_object(_c(text), "$[0]"), key)


def non_blank_lines(text: "Column | str") -> Column:
    """The lines of ``text`` that hold more than white space, in order."""
    return F.filter(F.split(_c(text), "\n"), lambda line: ~line.rlike(r"^[ \t\r]*\z"))


def parse_payload(text: "Column | str", schema, require_valid: bool = True) -> Column:
    """Named fields of a JSON text as a struct: absent fields are null, extra fields ignored.

    With ``require_valid`` the result is null unless the text is strict JSON.
    """
    t = _c(text)
    parsed = F.from_json(t, schema)
    return F.when(is_strict_json(t), parsed) if require_valid else parsed


def records_to_json(records: "Column | str", timestamp_format: str = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX") -> Column:
    """An array of record structs as one JSON array text, nulls written as JSON null."""
    options = {"ignoreNullFields": "false", "timestampFormat": timestamp_format}
    return F.to_json(_c(records), options)
