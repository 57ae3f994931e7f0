"""Decode JSON transaction payloads into typed columns, with per-field validity.

Each payload is parsed exactly once, with ``from_json`` and an explicit schema:
text fields as strings, numeric and boolean fields as VARIANT (exact numerals,
quoted integers kept as text), and the ``timestamp`` key as VARIANT so that an
absent key can be told apart from a JSON ``null``. Each typed field is then read
from its text form with one SQL expression, inside whole-stage code generation.

The payload is parsed as the first item of an array whose second item is an end
mark, so the parser itself finds text after the object. Numerals that the parser
would turn into floating point (an exponent, or more than 38 digits) are written out
as text first, so every digit reaches the typed rules.

Reading rules, per field kind:

* text: the string as given; a number or boolean becomes its text.
* long, amount: an integer, quoted or not; a fraction is truncated toward zero, also
  one that an exponent leaves; anything else (text, booleans, objects, 39 or more digits, values out of
  range) makes the field unreadable.
* bool: ``true``/``false`` (or anything Spark casts to a boolean).
* texts, records: JSON arrays of the right shape.

A payload is malformed when it is not a single JSON object, or when any field
present in it is unreadable. Unknown keys are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


CORRUPT = "_corrupt_record"


def _raw_type(kind: object) -> T.DataType:
    """Type a field is read as by ``from_json``.

    Text stays text. Numbers and booleans are read as VARIANT, which keeps a
    numeral's exact value (a fraction of 23 digits included) and a JSON null
    apart from an absent key; their text form is then read by the typed rules.
    """
    if kind == "text":
        return T.StringType()
    if kind in ("long", "amount", "bool"):
        return T.VariantType()
    if kind == "texts":
        return T.ArrayType(T.StringType())
    if isinstance(kind, tuple) and kind[0] == "records":
        return T.ArrayType(T.StructType([T.StructField(n, _raw_type(k)) for n, k in kind[1]]))
    raise ValueError(f"unknown field kind {kind!r}")


def raw_fields(fields: list[tuple[str, object]]) -> list[T.StructField]:
    """The raw fields of a transaction and the time key that its typed record does not have."""
    return [*(T.StructField(n, _raw_type(k)) for n, k in fields), T.StructField("timestamp", T.VariantType())]


# A value that starts with more than 38 digits or has an exponent, quoted or not: only payloads with one are rewritten.
_LONG_VALUE = r'[:,\[]\s*-?([0-9.]{39}|[0-9]+(\.[0-9]+)?[eE])'
# Everything up to such a numeral (strings, short numerals and other signs), or the numeral itself.
_PIECE = r'(?s)(?:[^"0-9\-]++|"(?:[^"\\]++|\\.)*+"|-?[0-9.]{1,38}+(?![0-9.eE]))++|-?[0-9][0-9.]*+(?:[eE][+-]?[0-9]++)?|.'
_NUMERAL = r'^(-?)([0-9]+)\.?([0-9]*)(?:[eE]([+-]?[0-9]+))?$'
#: No field takes numbers of so many digits, so longer ones need not be written out.
MOST_DIGITS = 400
END = "_end"


def _plain(numeral: Column) -> Column:
    """A numeral written without exponent, in quotes; a very large or small one as it is, in quotes."""
    sign, whole, part, exponent = (F.regexp_extract(numeral, _NUMERAL, i) for i in range(1, 5))
    digits, places = F.concat(whole, part), F.length(whole) + exponent.cast("double")
    zeros = F.repeat(F.lit("0"), (-places).cast("int"))
    moved = (
        F.when(places > 0, F.concat(F.rpad(F.substr(digits, F.lit(1), places.cast("int")), places.cast("int"), "0"), F.lit("."), F.substr(digits, places.cast("int") + 1)))
        .otherwise(F.concat(F.lit("0."), zeros, digits))
    )
    written = F.when((exponent != "") & (F.abs(places) <= MOST_DIGITS), F.concat(sign, F.regexp_replace(moved, r"\.$", ""))).otherwise(numeral)
    return F.concat(F.lit('"'), written, F.lit('"'))


def exact_numerals(payload: Column) -> Column:
    """The payload with numerals that the parser would round written as text."""
    pieces = F.regexp_extract_all(payload, F.lit(_PIECE), F.lit(0))
    rewritten = F.array_join(F.transform(pieces, lambda p: F.when(p.rlike(_NUMERAL), _plain(p)).otherwise(p)), "")
    return F.when(payload.rlike(_LONG_VALUE), rewritten).otherwise(payload)


def parse_payload(payload: Column, fields: list[T.StructField]) -> Column:
    """One parse of the payload: read it with ``parsed_record`` and ``not_one_object``."""
    item = T.StructType([*fields, T.StructField(END, T.StringType())])
    schema = T.StructType([T.StructField("items", T.ArrayType(item)), T.StructField(CORRUPT, T.StringType())])
    wrapped = F.concat(F.lit('{"items":['), exact_numerals(payload), F.lit(f',{{"{END}":""}}]}}'))
    return F.from_json(
        wrapped, schema, {"columnNameOfCorruptRecord": CORRUPT, "allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "mode": "PERMISSIVE"}
    )


def parsed_record(parsed: Column) -> Column:
    """The raw fields of a parsed payload."""
    return parsed.getField("items")[0]


def not_one_object(parsed: Column) -> Column:
    """Not one JSON object: unparsable, empty, ``null``, an array, several objects, other text around it, or a field of another shape."""
    items = parsed.getField("items")
    one = parsed.getField(CORRUPT).isNull() & (F.size(items) == 2) & items[0].isNotNull() & items[1].getField(END).isNotNull()
    return ~F.coalesce(one, F.lit(False))


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


# Integer part of a plain decimal numeral (sign, digits, optional fraction); '' when it is not one.
PLAIN_NUMBER = r"'^\\s*([+-]?[0-9]+)(\\.[0-9]*)?\\s*$'"

# A text with an exponent; Java also reads names and type suffixes (``12d``) as numbers, which JSON does not.
WITH_EXPONENT = r"'^\\s*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)[eE][+-]?[0-9]+\\s*$'"


def _whole_sql(s: str, type_name: str) -> str:
    """SQL: text to an integer type; fractions truncated toward zero, anything else null.

    Only a text with an exponent goes through DOUBLE; numerals come without one.
    """
    return (
        f"coalesce(try_cast(regexp_extract({s}, {PLAIN_NUMBER}, 1) AS {type_name}), "
        f"CASE WHEN {s} RLIKE {WITH_EXPONENT} THEN try_cast(try_cast({s} AS DOUBLE) AS {type_name}) END)"
    )


def _typed_sql(s: str, kind: object, depth: int = 0) -> tuple[str, str]:
    """(SQL of the typed value, SQL of the unreadable flag) of one raw field expression."""
    if kind in ("text", "texts"):
        return s, "false"
    if kind in ("long", "amount", "bool"):
        # The variant as text: a numeral's exact digits, a string's content; SQL null for a JSON null.
        s = f"try_variant_get({s}, '$', 'string')"
    if kind == "long":
        v = _whole_sql(s, "BIGINT")
    elif kind == "amount":
        v = _whole_sql(s, "DECIMAL(38,0)")
    elif kind == "bool":
        v = f"try_cast({s} AS BOOLEAN)"
    elif isinstance(kind, tuple) and kind[0] == "records":
        e = f"e{depth}"
        parts = [(n, _typed_sql(f"{e}.{_q(n)}", k, depth + 1)) for n, k in kind[1]]
        record = "named_struct(" + ", ".join(f"'{n}', {v}" for n, (v, _) in parts) + ")"
        value = f"transform({s}, {e} -> CASE WHEN {e} IS NULL THEN NULL ELSE {record} END)"
        flags = " OR ".join(f"({b})" for _, (_, b) in parts if b != "false") or "false"
        bad = f"coalesce(exists({s}, {e} -> {e} IS NOT NULL AND ({flags})), false)"
        return value, bad
    else:
        raise ValueError(f"unknown field kind {kind!r}")
    return v, f"({s} IS NOT NULL AND ({v}) IS NULL)"


def field_flags(parsed: str, fields: list[tuple[str, object]]) -> dict[str, Column]:
    """Per field, a flag that is true when the field is present but cannot be read as its type."""
    out = {}
    for name, kind in fields:
        _, bad = _typed_sql(f"{_q(parsed)}.{_q(name)}", kind)
        if bad != "false":
            out[name] = F.expr(bad)
    return out


def typed_fields(parsed: str, fields: list[tuple[str, object]]) -> tuple[dict[str, Column], Column]:
    """Typed field columns by name, and one flag: some present field is unreadable.

    ``parsed`` names the column of ``parsed_record``. Each field is
    one SQL expression, so building the plan costs a handful of calls however
    many fields a record has.
    """
    cols, flags = {}, []
    for name, kind in fields:
        value, bad = _typed_sql(f"{_q(parsed)}.{_q(name)}", kind)
        cols[name] = F.expr(value)
        if bad != "false":
            flags.append(f"({bad})")
    return cols, F.expr(" OR ".join(flags) if flags else "false")
