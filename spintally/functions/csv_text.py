"""Split CSV text stored in a column into lines and fields.

Fields are comma-separated and may be double-quoted, with embedded quotes escaped by doubling. Lines
end in LF or CRLF. Empty lines and a leading byte-order mark are ignored. `from_csv` cannot be
used here because it needs the number and order of the fields before the header has been read.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_FIRST_LINE_PATTERN = r"\A\x{FEFF}?+(?:\r?\n)*+([^\n]*?)(?:\r?\n|\z)"
_COMMA_AND_FIELD_PATTERN = r',(?:"((?:[^"]++|"")*+)"(?=,|\z)|([^,]*+))'


def split_lines(body: Column) -> Column:
    """Split file contents into non-empty lines, without line endings."""
    return F.array_remove(F.split(body, r"\A\x{FEFF}|\r?\n"), "")


def first_line(body: Column) -> Column:
    """Return the first non-empty line, or null, without splitting the rest of the file."""
    return F.nullif(F.regexp_extract(body, _FIRST_LINE_PATTERN, 1), F.lit(""))


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields, preserving whitespace."""
    # A line never contains a line feed, so it is a safe replacement for the comma delimiter.
    delimited = F.regexp_replace(
        F.concat(F.lit(","), line), _COMMA_AND_FIELD_PATTERN, "\n$1$2"
    )
    unquoted = F.replace(F.substr(delimited, F.lit(2)), F.lit('""'), F.lit('"'))
    return F.when(line.contains('"'), F.split(unquoted, "\n")).otherwise(
        F.split(line, ",")
    )
