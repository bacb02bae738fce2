"""Reading stored files whose whole text sits in one table column.

Directory files hold one JSON object (district ubigeo -> municipality code),
extract files one JSON array of compact records per place, and CSV export
files a semicolon-separated dump of fact rows. Each body is parsed inside the
task that reads it, by Spark's JSON functions or by regular expressions for
the CSV grammar; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tesoro.schemas import EXTRACT_FIELDS, EXTRACT_RECORD_SCHEMA, FACT_COLUMNS

_JSON_STRING = r'"[^"\\]*(?:\\.[^"\\]*)*"'
_JSON_MEMBER = r'(' + _JSON_STRING + r')\s*:\s*(' + _JSON_STRING + r'|[^,}\s]+)'


def _unquote(text: Column) -> Column:
    inner = F.regexp_replace(text, r'^"|"$', "")
    return F.when(text.startswith('"'), F.regexp_replace(inner, r'\\(["\\/])', "$1")).otherwise(text)


def directory_entries(files: DataFrame) -> DataFrame:
    """Entries of directory JSON objects: file_path, ubigeo, entity_code, member position.

    A body that is not one complete JSON object stops the job with an error
    naming the file, since loading a partial directory would silently drop
    districts.
    """
    checked = files.select(
        "file_path",
        F.when(
            # json_object_keys overlooks text after the object; codes and their values hold no braces
            F.json_object_keys(F.col("body")).isNull() | ~F.col("body").rlike(r"^\s*\{[^{}]*+\}\s*\z"),
            F.raise_error(F.concat(F.lit("directory file is not a complete JSON object: "), F.col("file_path"))),
        ).otherwise(F.col("body")).alias("body"),
    )
    members = checked.select(
        "file_path",
        F.arrays_zip(
            F.regexp_extract_all("body", F.lit(_JSON_MEMBER), 1).alias("k"),
            F.regexp_extract_all("body", F.lit(_JSON_MEMBER), 2).alias("v"),
        ).alias("_m"),
    )
    exploded = members.select("file_path", F.posexplode("_m").alias("pos", "m"))
    return exploded.select(
        "file_path", "pos",
        _unquote(F.col("m.k")).alias("ubigeo"),
        _unquote(F.col("m.v")).alias("entity_code"),
    )


def read_directory_json(files: DataFrame, file_path: str) -> DataFrame:
    """One row per district of the directory file ``file_path``; a repeated key keeps its last value.

    A path that is not among ``files`` is an error: without a directory every district would lose its code.
    """
    chosen = files.where(F.col("file_path") == file_path)
    if chosen.isEmpty():
        raise ValueError(f"no directory file {file_path}")
    entries = directory_entries(chosen)
    return entries.groupBy("ubigeo").agg(F.max_by("entity_code", "pos").alias("entity_code"))


def place_of_path(path: Column) -> Column:
    """File name without folder and ``.json``."""
    return F.regexp_replace(F.regexp_extract(path, r"([^/]*)$", 1), r"\.json$", "")


def extract_records(body: Column) -> Column:
    """The records of an extract file; null where the body isn't one complete array."""
    # The body becomes the first of two members of an object: with text after the array, the object is
    # invalid or has other members. No body holds the name of the second, its own digest.
    whole = F.concat(F.lit('{"v":'), body, F.lit(',"'), F.md5(body), F.lit('":1}'))
    records = F.from_json(whole, "v array<" + EXTRACT_RECORD_SCHEMA.simpleString() + ">")["v"]
    complete = F.json_object_keys(whole) == F.array(F.lit("v"), F.md5(body))
    return F.when(complete, records)


def read_extract_json(files: DataFrame) -> DataFrame:
    """One row per record of each extract file; empty, truncated or invalid files give no rows."""
    parsed = files.select("file_path", extract_records(F.col("body")).alias("_records"))
    rows = parsed.select("file_path", F.posexplode("_records").alias("position", "r"))
    return rows.select(
        "file_path", place_of_path(F.col("file_path")).alias("place"),
        F.col("position").cast("int").alias("position"),
        *[F.col(f"r.{f}").alias(f) for f in EXTRACT_FIELDS],
    )


# --- CSV exports -----------------------------------------------------------------------------

# A field is either quoted (doubled quotes inside, may span lines) or plain text without
# separators, quotes or line breaks. A record is fields joined by ';'.
_CSV_FIELD = r'"[^"]*+(?:""[^"]*+)*+"|[^;"\r\n]*'
_CSV_RECORD = r'(?:' + _CSV_FIELD + r')(?:;(?:' + _CSV_FIELD + r'))*'
_CSV_SPLIT = r';(' + _CSV_FIELD + r')'  # of a record with a ';' put before it


def csv_records(body: Column) -> Column:
    """The records of a CSV text (header included), each as its raw text; line breaks end records."""
    return F.filter(F.regexp_extract_all(body, F.lit(_CSV_RECORD), 0), lambda r: r != "")


def csv_fields(record: Column) -> Column:
    """Fields of one record: quoted fields unquoted with doubled quotes undone, empty plain fields null."""
    raw = F.regexp_extract_all(F.concat(F.lit(";"), record), F.lit(_CSV_SPLIT), 1)

    def value(f: Column) -> Column:
        quoted = f.startswith('"')
        inner = F.regexp_replace(F.substr(f, F.lit(2), F.length(f) - 2), '""', '"')
        return F.when(quoted, inner).when(f == "", F.lit(None).cast("string")).otherwise(f)

    return F.transform(raw, value)


FACT_CSV_HEADER = ";".join(FACT_COLUMNS)


# Reference SQL (DuckDB dialect) for ``read_extract_json``: valid JSON arrays only, one row per element.
READ_EXTRACT_JSON_SQL = r"""
WITH f AS (SELECT file_path, body FROM extract_files WHERE json_valid(body) AND json_type(body) = 'ARRAY'),
e AS (SELECT file_path, t.i AS position, json_extract(body, '$[' || t.i || ']') AS r
      FROM f, range(CAST(json_array_length(body) AS BIGINT)) AS t(i))
SELECT file_path, regexp_replace(regexp_extract(file_path, '([^/]*)$', 1), '\.json$', '') AS place,
       CAST(position AS INTEGER) AS position,
       json_extract_string(r, '$.a') AS a, json_extract_string(r, '$.g') AS g,
       json_extract_string(r, '$.op') AS op, json_extract_string(r, '$.c') AS c,
       CAST(json_extract(r, '$.p') AS DOUBLE) AS p, CAST(json_extract(r, '$.d') AS DOUBLE) AS d,
       CAST(json_extract(r, '$.i') AS DOUBLE) AS i, json_extract_string(r, '$.t') AS t
FROM e
"""


# Reference SQL (DuckDB dialect) for ``read_directory_json`` of the current directory file:
# one row per key, the value of its last occurrence.
READ_DIRECTORY_JSON_SQL = r"""
WITH f AS (SELECT body FROM directory_files WHERE file_path = 'json/distritos.json' AND json_valid(body)),
m AS (
  SELECT regexp_extract_all(body, '"([^"\\]*)"\s*:\s*("[^"\\]*"|[^,}\s]+)', 1) AS ks,
         regexp_extract_all(body, '"([^"\\]*)"\s*:\s*("[^"\\]*"|[^,}\s]+)', 2) AS vs
  FROM f
),
e AS (SELECT ks[i] AS k, vs[i] AS v, i FROM m, range(1, len(ks) + 1) AS t(i))
SELECT k AS ubigeo, trim(arg_max(v, i), '"') AS entity_code FROM e GROUP BY k
"""
