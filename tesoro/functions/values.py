"""Typing the text of report cells into fact values.

A report row has ten cells: 0 a radio button, 1 the label ``CODE: TEXT``,
2 to 8 the seven amounts, 9 the progress percentage. Amount text loses its
thousands commas and outer blanks; a blank amount is 0, not null.

Two typing modes exist because loaders differed in what they sent to the
database: ``strict`` accepts only an optional ``-`` followed by digits, while
``round`` accepts any decimal number and rounds it half away from zero.
Progress is stored as ``decimal(4,1)``: rounded half away from zero to one
decimal, rejected when it does not fit.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tesoro.functions.html import strip_space
from tesoro.schemas import AMOUNT_COLUMNS

MODES = ("strict", "round")


_PLAIN_INTEGER = r"^-?[0-9]+$"


def number_text(cell: Column) -> Column:
    """Cell text without thousands commas or outer blanks; blank becomes ``'0'``.

    Cells arrive stripped, so the whitespace regex runs only for text that is
    not already a plain integer.
    """
    text = F.replace(F.coalesce(cell, F.lit("")), F.lit(","), F.lit(""))
    text = F.when(text.rlike(_PLAIN_INTEGER), text).otherwise(strip_space(text))
    return F.when(text == "", F.lit("0")).otherwise(text)


def amount(cell: Column, mode: str) -> Column:
    """The bigint value of an amount cell, null when the text fails the mode's rule."""
    text = number_text(cell)
    if mode == "strict":
        return F.when(text.rlike(_PLAIN_INTEGER), text).try_cast("bigint")
    if mode == "round":
        return F.round(text.try_cast("decimal(38,10)"), 0).try_cast("bigint")
    raise ValueError(f"unknown amount mode {mode!r}")


def progress(cell: Column) -> Column:
    """The ``decimal(4,1)`` value of a progress cell, null when it is not a number or does not fit."""
    return F.round(number_text(cell).try_cast("decimal(38,10)"), 1).try_cast("decimal(4,1)")


def compact_amount(cell: Column) -> Column:
    """An extract amount: commas removed, blank 0, as a double; null when not a number."""
    return number_text(cell).try_cast("double")


def fixed_label(label: Column, tipo_gasto: Column) -> tuple[Column, Column]:
    """Code and description at fixed positions: 1-4 and 7- for categories, 1-2 and 5- for functions."""
    is_category = tipo_gasto == "c"
    codigo = F.when(is_category, F.substring(label, 1, 4)).otherwise(F.substring(label, 1, 2))
    descri = F.when(is_category, F.substr(label, F.lit(7))).otherwise(F.substr(label, F.lit(5)))
    return codigo, descri


def delimited_label(raw_label: Column) -> tuple[Column, Column]:
    """Code and description split at the first ``': '`` of the unstripped label, both stripped.

    Without a separator the whole stripped label is the code and the description is ``''``.
    """
    parts = F.split(raw_label, ": ", 2)
    codigo = strip_space(F.get(parts, 0))
    descri = F.coalesce(strip_space(F.get(parts, 1)), F.lit(""))
    return codigo, descri


def typed_row(cells: Column, tipo_gasto: Column, mode: str, label: str = "fixed",
              raw_label: Column | None = None) -> Column:
    """A struct of the typed fact values of one 10-cell row, with ``ok`` telling whether all typed.

    ``label='fixed'`` splits cell 1 at fixed positions; ``label='delimited'``
    splits ``raw_label`` (cell 1 before whitespace stripping) at ``': '`` and
    requires the code to fit the table's 10 characters.
    """
    if label == "fixed":
        codigo, descri = fixed_label(F.get(cells, 1), tipo_gasto)
        label_ok = F.lit(True)
    elif label == "delimited":
        codigo, descri = delimited_label(raw_label if raw_label is not None else F.get(cells, 1))
        label_ok = F.length(codigo) <= 10
    else:
        raise ValueError(f"unknown label rule {label!r}")
    amounts = [amount(F.get(cells, i + 2), mode).alias(name) for i, name in enumerate(AMOUNT_COLUMNS)]
    avance = progress(F.get(cells, 9))
    ok = label_ok & avance.isNotNull()
    for value in amounts:
        ok = ok & value.isNotNull()
    return F.struct(codigo.alias("codigo"), descri.alias("descri"), *amounts,
                    avance.alias("avance"), ok.alias("ok"))


def row_is_strictly_typed(cells: Column) -> Column:
    """True when every amount of a 10-cell row is strict and its progress fits."""
    ok = progress(F.get(cells, 9)).isNotNull()
    for i in range(2, 9):
        ok = ok & amount(F.get(cells, i), "strict").isNotNull()
    return ok
