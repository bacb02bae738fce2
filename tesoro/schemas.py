"""Column lists and schemas shared by the jobs.

The fact table keeps the column names and types of the published budget
execution table, since they are the public contract of every loader and query.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The seven amount columns of a report row, in cell order (cells 2 to 8).
AMOUNT_COLUMNS = ["pia", "pim", "certi", "comp_anua", "eje_aten_comp_men", "devengado", "girado"]

# The fifteen fact columns in the order of the loaders' INSERT and of the CSV exports.
FACT_COLUMNS = ["codigo", "descri", *AMOUNT_COLUMNS, "avance",
                "nivel_gobierno", "ubigeo", "tipo_gasto", "acti_proy", "anio"]

# The grain of a fact line: one value per place, classification, scope, year and code.
GRAIN_COLUMNS = ["nivel_gobierno", "ubigeo", "tipo_gasto", "acti_proy", "anio", "codigo"]

# The fact table as stored: a surrogate id followed by the columns in table order.
STORED_FACT_COLUMNS = ["id", "nivel_gobierno", "ubigeo", "tipo_gasto", "acti_proy", "anio",
                       "codigo", "descri", *AMOUNT_COLUMNS, "avance"]

AVANCE_TYPE = T.DecimalType(4, 1)

FACT_SCHEMA = T.StructType(
    [T.StructField("codigo", T.StringType()), T.StructField("descri", T.StringType())]
    + [T.StructField(c, T.LongType()) for c in AMOUNT_COLUMNS]
    + [
        T.StructField("avance", AVANCE_TYPE),
        T.StructField("nivel_gobierno", T.StringType()),
        T.StructField("ubigeo", T.StringType()),
        T.StructField("tipo_gasto", T.StringType()),
        T.StructField("acti_proy", T.StringType()),
        T.StructField("anio", T.ShortType()),
    ]
)

# Maximum text lengths of the fact table's character columns.
FACT_TEXT_LIMITS = {"nivel_gobierno": 1, "ubigeo": 6, "tipo_gasto": 1, "acti_proy": 1, "codigo": 10}

# Field names of a compact extract record, in file order.
EXTRACT_FIELDS = ["a", "g", "op", "c", "p", "d", "i", "t"]

EXTRACT_RECORD_SCHEMA = T.StructType([
    T.StructField("a", T.StringType()),
    T.StructField("g", T.StringType()),
    T.StructField("op", T.StringType()),
    T.StructField("c", T.StringType()),
    T.StructField("p", T.DoubleType()),
    T.StructField("d", T.DoubleType()),
    T.StructField("i", T.DoubleType()),
    T.StructField("t", T.StringType()),
])

PAGE_ERROR_COLUMNS = ["level", "url", "page_id", "ubigeo", "gasto", "ap", "anio", "reason", "row_no"]

# Request parameters: the classification (gasto) and scope (ap) of a report.
GASTO_VALUES = ["30=", "8="]          # category, function
AP_VALUES = ["", "Proyecto", "Actividad"]  # all, projects, activities
