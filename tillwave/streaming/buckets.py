"""Results of a stream kept by day, so that new records cost the days they touch.

Records are stored in folders by the day of their time.  A micro-batch adds its
records, computes the results of the days it touched again from all records of
those days, and stores them under its own number.  The current result of a day
is that of the last batch that touched it.  A late record thus corrects its own
day, and days without news are neither read nor written.

Where results depend on the order in a topic partition instead, records are
stored by ranges of offsets in the same way.

A batch that is repeated after a stop writes the same folders again, so no
record counts twice.  A redelivered copy has the time of its record and falls
into the same day, where the computation sees both.
"""

from __future__ import annotations

import datetime as dt
import functools
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tillwave.functions.timefmt import day_of
from tillwave.operators.quarantine import split_by_checks
from tillwave.sinks.outputs import Outputs
from tillwave.streaming.runner import run_to_end

DAY = "day"
FILES_PER_DAY = 8

#: From the records of some days, and the tables computed before it for the same days, to rows with a column ``day``.
Compute = Callable[[DataFrame, Mapping[str, DataFrame]], DataFrame]


class DayTable:
    """Rows in folders ``batch=<n>/day=<d>``, written once for each batch and day.

    Another whole number may stand in place of the day, in a column named ``part``.
    """

    def __init__(self, out: Outputs, name: str, schema: StructType, part: str = DAY):
        self.out, self.folder, self.columns, self.part = out, out.path(name), schema.names, part
        self.schema = StructType([*schema.fields, StructField("batch", LongType())])

    def put(self, rows: DataFrame, batch: int, days: Iterable[int] | None = None) -> DataFrame:
        """Writes the rows of a batch and reads them back.  With ``days``, they replace all that these days had."""
        # Gathered by day, so that not every task writes a file for every day; a large day is spread over several.
        spread = F.pmod(F.xxhash64(*[c for c in self.columns if not c.endswith("map")]), F.lit(FILES_PER_DAY))
        (rows.select(*self.columns).repartition(F.col(self.part), spread).write.mode("overwrite").partitionBy(self.part)
         .parquet(f"{self.folder}/rows/batch={batch}"))
        if days is not None:
            index = self.out.spark.createDataFrame([(day,) for day in days], f"{self.part} int")
            index.coalesce(1).write.mode("overwrite").parquet(f"{self.folder}/index/batch={batch}")
        return self._rows().where(F.col("batch") == batch).select(*self.columns)

    def of_days(self, days: Iterable[int]) -> DataFrame:
        """All rows of some days; the folders of other days are not opened."""
        return self._rows().where(F.col(self.part).isin(list(days))).select(*self.columns)

    def current(self) -> DataFrame:
        """For each day the rows of the last batch that touched it."""
        index = self.out.spark.read.schema(f"{self.part} int, batch long").parquet(f"{self.folder}/index")
        last: dict[int, list[int]] = {}
        for day, batch in index.groupBy(self.part).agg(F.max("batch")).collect():  # one row for each day
            last.setdefault(batch, []).append(day)
        live = [(F.col("batch") == batch) & F.col(self.part).isin(days) for batch, days in sorted(last.items())]
        return self._rows().where(functools.reduce(Column.__or__, live, F.lit(False))).select(*self.columns)

    def _rows(self) -> DataFrame:
        return self.out.spark.read.schema(self.schema).parquet(f"{self.folder}/rows")


def kept_by_day(out: Outputs, records: DataFrame, time: Column, tables: dict[str, Compute], *,
                near: dt.timedelta = dt.timedelta(0), checks: dict[str, Column] | None = None) -> dict[str, DataFrame]:
    """Takes up the new records of a stream and returns the current rows of ``tables``.

    A record affects the results of all days within ``near`` (a day at most) of
    its ``time``, and results of a day may depend on records that far around it.
    Records that fail one of ``checks``, or have no time, are written to the
    quarantine of their batch instead.
    """
    margin = F.make_dt_interval(secs=F.lit(near.total_seconds()))
    return kept_in_parts(out, records, DAY, day_of(time), tables, around=int(near > dt.timedelta(0)),
                         touches=F.sequence(day_of(time - margin), day_of(time + margin)),
                         checks={"time_missing": time.isNull(), **(checks or {})})


def kept_in_parts(out: Outputs, records: DataFrame, part: str, value: Column, tables: dict[str, Compute], *,
                  checks: dict[str, Column], touches: Column | None = None, around: int = 0) -> dict[str, DataFrame]:
    """As :func:`kept_by_day`, with the records in folders by any whole number ``value``, named ``part``.

    ``touches`` gives the parts whose results a record affects, if not only its
    own; results of a part may depend on the parts up to ``around`` beside it.
    """
    spark = out.spark
    placed = records.withColumn(part, value)
    log = DayTable(out, "log", placed.schema, part)
    kept, none = {}, {}
    for name, compute in tables.items():
        schema = compute(spark.createDataFrame([], placed.schema), none).schema
        kept[name], none[name] = DayTable(out, name, schema, part), spark.createDataFrame([], schema)
    # Makes the folders, so that they can be read before anything has arrived.
    for name in tables:
        none[name].select(F.lit(0).alias(part)).limit(0).write.mode("append").parquet(out.path(f"{name}/index"))
        none[name].limit(0).write.mode("append").parquet(out.path(f"{name}/rows"))

    def take(batch: DataFrame, number: int) -> None:
        split = split_by_checks(batch.withColumn(part, value), checks)
        split.rejected.drop(part).write.mode("overwrite").parquet(out.path(f"quarantine/batch_id={number}"))
        new = log.put(split.valid, number)
        touched = new.select(F.explode(F.array(part) if touches is None else touches).alias(part)).distinct()
        parts = sorted(row[0] for row in touched.collect())  # one row for each part
        if not parts:
            return
        rows, done = log.of_days({at + i for at in parts for i in range(-around, around + 1)}), {}
        for name, compute in tables.items():
            done[name] = kept[name].put(compute(rows, done).where(F.col(part).isin(parts)), number, parts)

    run_to_end(placed.drop(part), out.path("_checkpoint"), foreach_batch=take)
    return {name: table.current() for name, table in kept.items()}
