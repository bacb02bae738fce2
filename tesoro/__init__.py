"""tesoro: Spark jobs for public budget-execution reports.

Stored report pages become a typed fact table of spending by place, year and
classification; malformed pages are set aside with a reason; the directory of
district municipality codes is built from listing pages; merged JSON and CSV
extracts are published; and parameterised spending queries run as DataFrame
functions and as a SQL table function.
"""
