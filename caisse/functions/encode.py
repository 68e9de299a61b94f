"""Message encoders: JSON records, message keys and Python dict text, which is also read back."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def encode_json(record: Column) -> Column:
    """A record as UTF-8 JSON bytes; NULL fields are written as JSON null, never dropped."""
    return F.encode(F.to_json(record, {"ignoreNullFields": "false"}), "UTF-8")


def encode_key(key: Column) -> Column:
    """A message key as UTF-8 bytes of its decimal text; NULL becomes the text ``None``."""
    return F.encode(F.coalesce(key.cast("string"), F.lit("None")), "UTF-8")


def py_text(value: Column) -> Column:
    """A string written the way a Python dict prints it.

    Single quotes, or double quotes when the text holds a single quote and no
    double quote; backslash, tab, newline and carriage return escaped, and
    the quote in use escaped with a backslash; NULL is ``None``.  Non-ASCII
    letters are kept as they are.
    """
    escaped = value
    for raw, shown in (("\\", "\\\\"), ("\t", "\\t"), ("\n", "\\n"), ("\r", "\\r")):
        escaped = F.replace(escaped, F.lit(raw), F.lit(shown))
    double = F.contains(value, F.lit("'")) & ~F.contains(value, F.lit('"'))
    single_quoted = F.concat(F.lit("'"), F.replace(escaped, F.lit("'"), F.lit("\\'")), F.lit("'"))
    double_quoted = F.concat(F.lit('"'), escaped, F.lit('"'))
    return F.when(value.isNull(), F.lit("None")).when(double, double_quoted).otherwise(single_quoted)


def py_int(value: Column) -> Column:
    return F.coalesce(value.cast("string"), F.lit("None"))


def dict_text(fields: list[tuple[str, Column, str]]) -> Column:
    """``{'a': 1, 'b': 'x'}`` from ``(name, column, kind)`` with kind ``int`` or ``str``."""
    parts = []
    for i, (name, col, kind) in enumerate(fields):
        parts.append(F.lit(("" if i == 0 else ", ") + f"'{name}': "))
        parts.append(py_int(col) if kind == "int" else py_text(col))
    return F.concat(F.lit("{"), *parts, F.lit("}"))


# A value in dict text: None, a number, or text in single or double quotes with backslash escapes.
_PY_VALUES = {"bigint": r"(None|-?[0-9]+)",
              "string": r"""(None|'[^'\\]*+(?:\\[\s\S][^'\\]*+)*+'|"[^"\\]*+(?:\\[\s\S][^"\\]*+)*+")"""}


def py_text_value(shown: Column) -> Column:
    """The text that :func:`py_text` shows; ``None`` without quotes is NULL.

    JSON has the same escapes, except for quotes and two-digit codes.  Those are rewritten
    between the escaped backslashes, so that the text can be read as a JSON string.
    """
    def rewritten(part: Column) -> Column:
        for shown_quote, quote in (("\\'", "'"), ('\\"', '"'), ('"', '\\"')):
            part = F.replace(part, F.lit(shown_quote), F.lit(quote))
        return F.regexp_replace(part, r"\\x([0-9a-f]{2})", r"\\u00$1")

    body = F.substring(shown, F.lit(2), F.length(shown) - 2)
    parts = F.transform(F.split(body, r"\\\\"), rewritten)
    record = F.concat(F.lit('{"text":"'), F.array_join(parts, "\\\\"), F.lit('"}'))
    return F.when(shown != "None", F.from_json(record, "text string", {"allowUnquotedControlChars": "true"})["text"])


def dict_fields(text: Column, fields: list[tuple[str, str]]) -> list[Column]:
    """The columns of a flat dict text with these ``(name, type)`` fields in order; types are bigint and string.

    The whole text must have this form.  What looks like a field inside a quoted value
    belongs to that value.
    """
    pattern = r"^\{" + ", ".join(f"'{name}': {_PY_VALUES[kind]}" for name, kind in fields) + r"\}$"
    columns = []
    for place, (name, kind) in enumerate(fields, 1):
        shown = F.nullif(F.regexp_extract(text, pattern, place), F.lit(""))
        value = py_text_value(shown) if kind == "string" else shown.try_cast(kind)
        columns.append(value.alias(name))
    return columns
