"""Stage-once tables: build and write a relation the first time, reuse it after.

A stage counts as complete only when its folder carries the committer's
``_SUCCESS`` marker, so an interrupted build is redone and a finished one is
read back instead of recomputed.  Writes never overwrite: an incomplete
folder from a stopped run is left in place and the stage is written to a new
attempt folder beside it.
"""

from __future__ import annotations

import json
import uuid
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from panelhouse.sources import fs


def _attempts(spark: SparkSession, path: str) -> list[str]:
    found = []
    for name, _, _ in fs.file_listing(spark, path):
        if name.endswith("/_SUCCESS"):
            found.append(name[: -len("/_SUCCESS")])
    return sorted(found)


def completed_stage(spark: SparkSession, path: str) -> str | None:
    """Folder of the first completed attempt of the stage at ``path``, if any."""
    done = _attempts(spark, path)
    return done[0] if done else None


def stage_once(spark: SparkSession, path: str, build: Callable[[], DataFrame],
               partition_by: list[str] | None = None) -> DataFrame:
    """Read the completed stage at ``path``, or build, write and read it back."""
    done = completed_stage(spark, path)
    if done is None:
        target = f"{path.rstrip('/')}/attempt-{uuid.uuid4().hex[:12]}"
        writer = build().write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)
        done = target
    return spark.read.parquet(done)


#: Quotes are doubled, and a NULL is written as ``\N``, which no text may therefore consist of.
_CSV = {"header": True, "escape": '"', "nullValue": "\\N", "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False, "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def stage_csv(spark: SparkSession, path: str, build: Callable[[], DataFrame]) -> DataFrame:
    """Like :func:`stage_once`, but kept as CSV files with a header, which read back with the types they had.

    The types are kept beside the files, so a later run neither guesses them nor plans the table again.
    """
    done = completed_stage(spark, f"{path}/rows")
    if done is None:
        table, done = build(), new_attempt(f"{path}/rows")
        types = spark.createDataFrame([(table.schema.json(),)], "value string")
        types.coalesce(1).write.text(done.replace("/rows/attempt-", "/types/attempt-"))
        table.write.mode("errorifexists").options(**_CSV).csv(done)
    types = spark.read.text(done.replace("/rows/attempt-", "/types/attempt-"))
    schema = StructType.fromJson(json.loads(types.first()[0]))
    return spark.read.schema(schema).options(**_CSV, multiLine=True, enforceSchema=False).csv(done)


def first_available(choices: dict[str, Callable[[], DataFrame | None]]) -> tuple[str, DataFrame]:
    """The name and rows of the first source that exists and has any; the last source if none has.

    A source that does not exist gives None.  Later sources are not built.
    """
    *earlier, last = choices
    for name in earlier:
        found = choices[name]()
        if found is not None and not found.isEmpty():
            return name, found
    return last, choices[last]()


def new_attempt(path: str) -> str:
    return f"{path.rstrip('/')}/attempt-{uuid.uuid4().hex[:12]}"
