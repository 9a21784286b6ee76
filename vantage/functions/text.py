"""Text parsing as Column expressions: CSV fields by position and strict numbers."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# One CSV field after its leading comma; lines are matched with a comma put in
# front, so every match is non-empty and an empty first field is kept. A field
# that opens with a double quote runs to its closing quote (doubled quotes stay
# inside, matched as runs of other characters so the regex never recurses per
# character) and may carry unquoted text after it; an unterminated quote runs to
# the end of the line. Any other field runs to the next comma.
CSV_FIELD = r',("[^"]*(?:""[^"]*)*(?:"[^,]*|$)|[^,]*)'

# The inside of a quoted field, and the unquoted text after its closing quote.
QUOTED_INNER = r'^"([^"]*(?:""[^"]*)*)'
QUOTED_REST = r'^"[^"]*(?:""[^"]*)*"(.*)$'

# A finite decimal number: optional sign, digits with an optional point and
# exponent, surrounded by optional white space.
FINITE_NUMBER = r'^[ \t\n\r\f]*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[ \t\n\r\f]*$'

# A line that is empty or holds only white space.
BLANK_LINE = r'^[ \t\n\r\f]*$'


def csv_fields(line: Column) -> Column:
    """The raw (still quoted) fields of one CSV line, in order."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(CSV_FIELD), 1)


def unquote(raw: Column) -> Column:
    """The value of a raw CSV field: quotes removed, doubled quotes halved."""
    inner = F.regexp_extract(raw, QUOTED_INNER, 1)
    rest = F.regexp_extract(raw, QUOTED_REST, 1)
    return F.when(raw.startswith('"'), F.concat(F.replace(inner, F.lit('""'), F.lit('"')), rest)) \
        .otherwise(raw)


def decimal_double(text: Column) -> Column:
    """The text as a double when it is a decimal number, else null (may be infinite)."""
    return F.regexp_extract(text, FINITE_NUMBER, 1).try_cast("double")


def finite(value: Column) -> Column:
    """The value when it is finite, else null (NaN compares above infinity)."""
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def finite_double(text: Column) -> Column:
    """The text as a double when it is a finite decimal number, else null."""
    return finite(decimal_double(text))


def once(*cols: Column) -> Column:
    """Evaluate ``cols`` once per row, as columns of a one-row generator.

    Filters on the results cannot be pushed below a generator, so the optimizer
    does not copy costly expressions (regular expressions here) into them.
    """
    return F.inline(F.array(F.struct(*cols)))
