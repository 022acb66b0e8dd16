"""Build literal columns and DataFrames from small lists of records."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def literal_structs(records: Sequence[dict], schema_ddl: str) -> Column:
    """Return a literal array of structs with the fields in ``schema_ddl``, constant-folded by the optimizer."""
    return F.from_json(F.lit(json.dumps(list(records))), f"ARRAY<STRUCT<{schema_ddl}>>")


def literal_table(
    spark: SparkSession, records: Sequence[dict], schema_ddl: str
) -> DataFrame:
    """Return a constant DataFrame that has size statistics and can be read without a Python worker."""
    return spark.range(1, numPartitions=1).select(
        F.inline(literal_structs(records, schema_ddl))
    )
