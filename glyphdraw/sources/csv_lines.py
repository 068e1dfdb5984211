"""Positional CSV parsing of decoded address lines, in Spark.

A line is an address when it has exactly seven fields under CSV double-quote
rules (a comma inside quotes does not split, a doubled quote is one quote).
One pattern both counts and reads the fields.  A quote that never closes runs
to the end of the line, and a quote inside an unquoted field is plain text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ADDRESS_FIELDS = ("zipcode", "prefecture_jp", "citymachi_jp", "machi_jp", "prefecture_en", "citymachi_en", "machi_en")
# A comma and the field after it.  Possessive repeats neither backtrack nor recurse, however long a field is.
FIELD = r',((?:"[^"]*+(?:""[^"]*+)*+(?:"|\z))?+[^,]*+)'
ZIPCODE_SHAPE = r"\A[0-9]{1,9}\z"


def csv_fields(line: Column) -> Column:
    """The fields of a line as written, quotes included; a last carriage return belongs to the line end."""
    return F.regexp_extract_all(F.concat(F.lit(","), F.regexp_replace(line, r"\r\z", "")), F.lit(FIELD), F.lit(1))


def field_value(field: Column) -> Column:
    """Text of a field: a quoted one loses its quotes, and a doubled quote inside becomes one."""
    pairs = F.split(F.substr(field, F.lit(2)), '""', -1)
    inner = F.array_join(F.transform(pairs, lambda part: F.replace(part, F.lit('"'), F.lit(""))), '"')
    return F.when(F.startswith(field, F.lit('"')), inner).otherwise(field)


def zipcode_value(text: Column) -> Column:
    """The postal code as an integer when it is 1 to 9 ASCII digits, else null (leading zeros drop)."""
    return F.when(text.rlike(ZIPCODE_SHAPE), text.cast("int"))


def parse_address_lines(lines: DataFrame, keep=("archive", "fetched_at", "member", "line_no")) -> DataFrame:
    """Parse the non-empty lines of members in one pass.

    Adds ``parsed`` (decodable with exactly seven fields), ``field_count``
    (null when undecodable) and the address fields.  Empty fields, quoted or
    not, are null; other text is kept exactly.
    """
    decodable = F.col("decodable")
    usable = lines.where(F.col("member").isNotNull() & (~decodable | (F.col("raw_line") != "")))
    # Behind a generator the pattern runs once a line; elsewhere the optimiser copies it into every use.
    split = usable.select(*keep, "raw_line", "decodable", F.explode(F.array(F.when(decodable, csv_fields(F.col("raw_line"))))).alias("fields"))
    seven = F.coalesce(F.size("fields") == len(ADDRESS_FIELDS), F.lit(False)) & decodable
    values = [F.when(seven, F.nullif(field_value(F.col("fields")[i]), F.lit(""))).alias(c) for i, c in enumerate(ADDRESS_FIELDS)]
    out = split.select(*keep, "raw_line", seven.alias("parsed"), F.when(decodable, F.size("fields")).alias("field_count"), *values)
    return out.withColumn("zipcode", zipcode_value(F.col("zipcode")))


def address_rows(parsed: DataFrame, keep=("archive", "fetched_at", "member", "line_no")) -> DataFrame:
    """Lines that parsed into the seven address fields."""
    return parsed.where(F.col("parsed")).select(*keep, *ADDRESS_FIELDS)


def quarantined_lines(parsed: DataFrame, keep=("archive", "fetched_at", "member", "line_no")) -> DataFrame:
    """Non-empty lines that are undecodable or do not have seven fields."""
    return parsed.where(~F.col("parsed")).select(*keep, "field_count", "raw_line")
