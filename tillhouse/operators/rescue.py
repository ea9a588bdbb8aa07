"""Conform CSV records with schema drift to a fixed schema, preserving mismatched fields as rescued data."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.parsing import parse_exact

# A rescued field is keyed by its header name, or by _c<position> if the name is missing, already used or reserved.
_FIELD_LABEL_SQL = r"""if(
    array_position(header, get(header, place)) = place + 1 AND NOT get(header, place) RLIKE r'\A_c[0-9]+\z',
    get(header, place),
    '_c' || place)"""


def header_indices(schema: Mapping[str, str]) -> Column:
    """Return the zero-based index of each schema column in ``header``, or -1 if it is missing."""
    return F.transform(
        F.lit(list(schema)),
        lambda name: F.array_position("header", name).cast("int") - 1,
    )


def fit_to_schema(records: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Add the struct ``typed``, ``rescued_count`` and ``rescued_data`` to (``header``, ``slots``, ``fields``) records.

    ``schema`` maps column names to types. Every non-empty field is either parsed into its typed column or kept as raw
    text in the JSON object ``rescued_data``, which is only built for the few records that need it.
    """

    def parse_field(index: int, dtype: str) -> Column:
        field_sql = f"get(fields, get(slots, {index}))"
        return (
            F.expr(f"nullif({field_sql}, '')")
            if dtype == "string"
            else parse_exact(F.expr(field_sql), dtype)
        )

    typed = F.struct(
        *(
            parse_field(index, dtype).alias(name)
            for index, (name, dtype) in enumerate(schema.items())
        )
    )
    parsed_count = " + ".join(f"int(typed.`{name}` IS NOT NULL)" for name in schema)
    parsed_indices = ", ".join(
        f"nvl2(typed.`{name}`, get(slots, {index}), -1)"
        for index, name in enumerate(schema)
    )
    rescued_indices = f"""filter(
        array_except(sequence(0, size(fields) - 1), array({parsed_indices})), place -> get(fields, place) != '')"""
    rescued_json = f"to_json(map_from_entries(transform({rescued_indices}, place -> ({_FIELD_LABEL_SQL}, get(fields, place)))))"
    return records.withColumn("typed", typed).selectExpr(
        "*",
        f"size(array_remove(fields, '')) - ({parsed_count}) AS rescued_count",
        f"if(rescued_count > 0, {rescued_json}, NULL) AS rescued_data",
    )
