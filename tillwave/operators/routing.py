"""Fan-out routing: one read of a topic feeding several outputs.

Each route is a condition and the columns its output carries.  A record
produces one row per route it satisfies, in a single pass: an array of
optional route structs is built per record and expanded, so the input is
scanned once however many outputs there are, and no shuffle is involved.
Columns a route does not carry are null in its rows.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


@dataclass
class Route:
    name: str
    when: Column
    values: dict[str, Column] = field(default_factory=dict)


def fan_out(df: DataFrame, routes: list[Route], shared: dict[str, Column],
            schema: list[tuple[str, DataType]]) -> DataFrame:
    """Rows of every route, with a ``route`` column first.

    ``shared`` gives columns every route carries; ``Route.values`` the
    route-specific ones.  ``schema`` lists the output columns after ``route``
    in order, with their types.
    """
    structs = []
    for r in routes:
        cols = [F.lit(r.name).alias("route")]
        for name, dtype in schema:
            src = r.values.get(name, shared.get(name))
            value = F.lit(None).cast(dtype) if src is None else src.cast(dtype)
            cols.append(value.alias(name))
        structs.append(F.when(F.coalesce(r.when, F.lit(False)), F.struct(*cols)))
    chosen = F.filter(F.array(*structs), lambda s: s.isNotNull())
    return df.select(F.inline(chosen))
