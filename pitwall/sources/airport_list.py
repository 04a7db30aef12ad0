"""The published airport list: comma-separated lines without a header.

Text stands in double quotes, a double quote inside it is written twice, and
a backslash is an ordinary character, so ``\\N`` stays as text.  The lines are
taken apart with regular expressions instead of Spark's CSV reader, which
treats a backslash or a short line by rules of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.sources.schemas import feed_schema

_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+)'
_NUMBERS = {"AirportID": r"[+-]?[0-9]+", "Altitude": r"[+-]?[0-9]+",
            "Latitude": r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", "Longitude": r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"}


def parse_airport_lines(lines: DataFrame) -> DataFrame:
    """The columns of ``lines`` (``line`` and others), those of an airport, and ``is_bad``.

    A line is bad when it hasn't as many fields as an airport has columns, or
    when its id, coordinates or altitude aren't numbers of their column's
    type.  Empty fields, quoted or not, are null.
    """
    columns = feed_schema("airports").fields
    whole = F.coalesce(F.col("line").rlike(rf"\A{_FIELD}(?:,{_FIELD}){{{len(columns) - 1}}}\z"), F.lit(False))
    quoted = lambda f: F.replace(F.substring(f, F.lit(2), F.char_length(f) - 2), F.lit('""'), F.lit('"'))
    plain = lambda f: F.nullif(F.when(F.startswith(f, F.lit('"')), quoted(f)).otherwise(f), F.lit(""))
    fields = F.when(whole, F.transform(F.regexp_extract_all("line", F.lit(rf"(?:\A|,)({_FIELD})"), F.lit(1)), plain))

    def text(at: int):
        return F.get("_fields", F.lit(at))

    split = lines.withColumn("_fields", fields)
    values = {c.name: F.when(text(i).rlike(rf"\A{_NUMBERS[c.name]}\z"), text(i)).try_cast(c.dataType) if c.name in _NUMBERS else text(i)
              for i, c in enumerate(columns)}
    missing = [F.col(c).isNull() for c in _NUMBERS]
    return split.withColumns(values).withColumn("is_bad", missing[0] | missing[1] | missing[2] | missing[3]).drop("_fields")
