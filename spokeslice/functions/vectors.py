"""Building MLlib vectors without leaving the JVM."""

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit, struct, to_json
from pyspark.sql.types import StructType


def sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """A vector from ascending indices. SQL has no constructor for one, but it can read one from its stored form."""
    fields = {"type": lit(0), "size": lit(size), "indices": indices, "values": values}
    stored_form = struct(
        struct(*[value.alias(name) for name, value in fields.items()]).alias("vector")
    )
    return from_json(to_json(stored_form), StructType().add("vector", VectorUDT()))[
        "vector"
    ]
