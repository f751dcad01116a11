"""Decode tables delivered as single-quoted JSON records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.functions.numbers import decimal_to_double, whole_to_int

# JSON field names of each dimension's records: (id field, name field).
RECORD_FIELDS = {
    "sex": ("sexId", "sexName"),
    "education": ("eduId", "eduName"),
    "marriage": ("marriageId", "marriageName"),
}


def json_dimensions(code_records: DataFrame) -> DataFrame:
    """Integer-coded lookup rows ``(dimension, code, name)`` from JSON records.

    Each record is a JSON object such as ``{'eduId': '4.0', 'eduName': 'Others'}``
    (single quotes allowed, spacing free).  Only the id and name fields of the
    record's own dimension are read, each for itself: a field that the record
    lacks gives null.  So a record filed under the wrong dimension keeps its
    row and decodes nothing.  The id holds decimal text and becomes an integer code.
    """
    fields = F.from_json(F.col("record"), "map<string,string>", {"allowSingleQuotes": "true"})
    dimension = F.col("dimension")
    id_text = name = None
    for dim, (id_field, name_field) in RECORD_FIELDS.items():
        cond = dimension == F.lit(dim)
        id_value, name_value = F.element_at(fields, F.lit(id_field)), F.element_at(fields, F.lit(name_field))
        id_text = F.when(cond, id_value) if id_text is None else id_text.when(cond, id_value)
        name = F.when(cond, name_value) if name is None else name.when(cond, name_value)
    code = whole_to_int(decimal_to_double(F.trim(id_text)))
    return code_records.select("dimension", code.alias("code"), name.alias("name"))
