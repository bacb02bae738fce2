"""Column expressions that read report tables out of stored HTML.

Everything here is built from Spark's own string, regex and array functions,
so parsing runs inside the JVM next to the scan: no Python worker, no row
serialisation. The report pages are flat tables (no nested tables), which is
what makes regular expressions sufficient.

The reading rules:

* Comments and ``script`` elements are removed first, so a table inside them
  never matches.
* The first ``table`` element whose class attribute, split on whitespace, holds
  the token ``Data`` (case-sensitive) is the report table.
* Cells are its ``td`` elements in document order; ``th`` cells are ignored.
  Each value has its tags removed and character entities decoded, and is
  stripped of Unicode whitespace (no-break spaces included). Empty cells stay
  in place as ``''``.
"""

from __future__ import annotations

import html.entities

from pyspark.sql import Column
from pyspark.sql import functions as F

# Control characters that stand for "a cell starts here" and "a table row starts
# here" while a table is cut into pieces.
CELL_START = "\u0001"
ROW_START = "\u0003"

_HIDDEN = r"(?is)<!--.*?(?:-->|$)|<script\b.*?(?:</script\s*>|$)"
_DATA_CLASS = (
    r"""(?:"(?:[^"]*\s)?Data(?:\s[^"]*)?"|'(?:[^']*\s)?Data(?:\s[^']*)?'|Data(?=[\s/>]))"""
)
_DATA_TABLE = (
    r"<(?i:table)\b[^>]*?\s(?i:class)\s*=\s*" + _DATA_CLASS + r"[^>]*>(?s:.*?)(?:</(?i:table)\s*>|$)"
)
_HEADER_CELLS = r"(?is)<th\b[^>]*>.*?(?:</th\s*>|(?=<t[dhr]\b|</tr\b|</table\b))"
_CELL_OPEN = r"(?i)<td\b[^>]*>"
# A cell end and everything up to the next cell start (text between cells is not data).
_CELL_CLOSE = r"(?i)(?:</td\s*>|</?tr\b[^>]*>|</table\s*>)[^\u0001]*"
_ROW_OPEN = r"(?i)<tr\b[^>]*>"
_ANY_TAG = r"<[^>]*>"
_MAX_ARRAY = 2 ** 30
_EDGE_SPACE = r"(?U)^\s+|\s+$"
_NUMBER = r"^#(?:[0-9]+|[xX][0-9a-fA-F]+);?"
_NAME = r"^[A-Za-z][A-Za-z0-9]{0,31};"

# HTML's names of characters as the standard library lists them; the older, more frequent ones come first.
_NAMES = dict(sorted(html.entities.html5.items(), key=lambda item: item[0].rstrip(";") not in html.entities.name2codepoint))
# Names that count without a semicolon, even with letters right behind them.
_OPEN_NAME = "^(?:" + "|".join(sorted((name for name in _NAMES if name[-1] != ";"), key=len, reverse=True)) + ")"

# The numbers 128 to 159 stand for characters of windows-1252, but for five that it doesn't define.
_LATE = "".join(map(chr, range(128, 160)))
_WINDOWS = "".join(bytes([n]).decode("cp1252", "ignore") or chr(n) for n in range(128, 160))


def _number_value(ref: Column) -> Column:
    """The character of a numeric reference; ``''`` for control characters and others that don't count."""
    digits = F.translate(ref, "#;", "")
    is_hex = digits.startswith("x") | digits.startswith("X")
    number = F.when(is_hex, F.conv(F.substr(digits, F.lit(2)), 16, 10)).otherwise(digits).try_cast("int")
    valid = number.between(1, 0xD7FF) | number.between(0xE000, 0x10FFFF)
    dropped = (number.between(1, 8) | number.between(14, 31) | number.isin(11, 127) | number.between(0xFDD0, 0xFDEF)
               | (number.bitwiseAND(0xFFFE) == 0xFFFE))
    text = F.decode(F.unhex(F.lpad(F.hex(F.when(valid, number).otherwise(32)), 8, "0")), "UTF-32")
    return F.when(~F.coalesce(valid, F.lit(False)), F.lit("�")).when(dropped, F.lit("")).otherwise(F.translate(text, _LATE, _WINDOWS))


def decode_entities(text: Column) -> Column:
    """Decode named (``&Oacute;``) and numeric (``&#211;``, ``&#xD3;``) character references as browsers do.

    The text is cut at every ``&``; each piece that starts with a known reference
    has it replaced, the others get their ``&`` back. Text without ``&`` is one
    piece and comes back unchanged.
    """
    # one text of all names, since a literal for each would slow down every plan
    names = F.str_to_map(F.lit("\x01".join(f"{name}\x02{value}" for name, value in _NAMES.items())), F.lit("\x01"), F.lit("\x02"))

    def behind(part: Column, ref: Column) -> Column:
        return F.substr(part, F.length(ref) + 1)

    def piece(part: Column, index: Column) -> Column:
        number, name, open_name = (F.regexp_extract(part, pattern, 0) for pattern in (_NUMBER, _NAME, _OPEN_NAME))
        return F.coalesce(
            F.when(index == 0, part),
            F.when(number != "", F.concat(_number_value(number), behind(part, number))),
            F.when(name != "", F.concat(F.try_element_at(names, name), behind(part, name))),
            F.when(open_name != "", F.concat(F.try_element_at(names, open_name), behind(part, open_name))),
            F.concat(F.lit("&"), part),
        )

    return F.array_join(F.transform(F.split(text, "&"), piece), "")


def strip_space(text: Column) -> Column:
    """Remove leading and trailing whitespace, Unicode spaces and no-break spaces included."""
    return F.regexp_replace(text, _EDGE_SPACE, "")


def visible_html(html: Column) -> Column:
    """The page without comments and script elements."""
    return F.regexp_replace(html, _HIDDEN, "")


def data_table(html: Column) -> Column:
    """Text of the first ``Data`` table of a page, opening tag included; ``''`` when there is none."""
    return F.regexp_extract(visible_html(html), _DATA_TABLE, 0)


def fragment_cells(fragment: Column, strip: bool = True) -> Column:
    """Values of the ``td`` cells of an HTML fragment, in order.

    The fragment is rewritten with marks at cell starts and ends, text outside
    cells is dropped, the remaining tags are removed and entities decoded over
    the whole string at once; only then is it split into cells.
    """
    marked = F.regexp_replace(F.translate(fragment, CELL_START, ""), _HEADER_CELLS, "")
    marked = F.regexp_replace(marked, _CELL_OPEN, CELL_START)
    marked = F.regexp_replace(marked, _CELL_CLOSE, "")
    text = decode_entities(F.regexp_replace(marked, _ANY_TAG, ""))
    if strip:
        text = F.regexp_replace(text, r"(?U)\s*(" + CELL_START + r")\s*|\s+$", "$1")
    return _after_first(F.split(text, CELL_START))


def _after_first(pieces: Column) -> Column:
    """All elements but the first (the text before the first mark); each piece is referenced once,
    so the expression that built the array is evaluated once."""
    return F.slice(pieces, 2, _MAX_ARRAY)


def table_rows(table: Column) -> Column:
    """The ``tr`` elements of a table as HTML fragments, in order."""
    return _after_first(F.split(F.regexp_replace(F.translate(table, ROW_START, ""), _ROW_OPEN, ROW_START), ROW_START))


def stride_groups(cells: Column, size: int = 10) -> Column:
    """The flat cell list cut into consecutive groups of ``size``; a shorter tail is dropped."""
    n_groups = F.floor(F.size(cells) / size).cast("int")
    return F.when(
        n_groups >= 1,
        F.transform(F.sequence(F.lit(0), n_groups - 1), lambda k: F.slice(cells, k * size + 1, size)),
    ).otherwise(F.array().cast("array<array<string>>"))
