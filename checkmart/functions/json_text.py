"""Reading JSON text strictly: a value counts only if the text is exactly one object.

Spark's parser stops after the first value of a text, so anything may follow it unnoticed.
Here the text stands first in a list whose last element is a marker. Text behind the object
then breaks the list, adds an element or, if it closes the list early, hides the marker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MARKER = "end of the text"
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def json_object(text: Column, fields: str) -> Column:
    """The text's object as a struct of ``fields`` (and an empty ``_end``); NULL when the text is anything else.

    ``fields`` is a list like ``reason:variant,amount:variant``. The text is parsed once.
    """
    listed = F.concat(F.lit("["), text, F.lit(f',{{"_end":"{MARKER}"}}]'))
    found = F.from_json(listed, f"array<struct<{fields}{',' if fields else ''}_end:string>>", STRICT)
    whole = F.filter(F.array(found), lambda x: (F.size(x) == 2) & x[0].isNotNull() & F.coalesce(x[1]["_end"] == MARKER, F.lit(False)))
    return F.try_element_at(whole, F.lit(1))[0]


def is_json_object(text: Column) -> Column:
    """Whether the text is exactly one JSON object."""
    return json_object(text, "").isNotNull()
