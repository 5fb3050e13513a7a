"""Structured Streaming jobs over the employment records.

Works records arrive as Parquet files in a landing folder, late and
repeated. Each micro-batch is added to the spell table, which is read as the
latest recorded version per person and position. Adding a record again changes
nothing, so a batch that is replayed after a restart, or with a lost checkpoint,
leaves the table right, and batch merges may run between micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from talentframe.operators.grouping import count_distinct_by
from talentframe.operators.spells import current
from talentframe.plans.lookups import SPELLS_CTE
from talentframe.session import fresh_dir
from talentframe.sources.load import append_spells, read_spells
from talentframe.sources.schemas import SCHEMAS
from talentframe.sources.store import is_folder
from talentframe.sources.tables import Tables, table_path


def works_records(spark: SparkSession, folder: str, pattern: str = "works*.parquet",
                  files_per_batch: int | None = None) -> DataFrame:
    """The works files in `folder` (matching `pattern`) as a stream, in file
    order. `files_per_batch` bounds a micro-batch; without it, each takes all
    files that have arrived."""
    reader = spark.readStream.schema(SCHEMAS["works"]).option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def merge_stream(spark: SparkSession, folder: str, table: str, checkpoint: str,
                 pattern: str = "works*.parquet", available_now: bool = True,
                 interval: str = "1 minute"):
    """Keep the spell table at `table` up to date from the works stream.

    With `available_now` the job processes every file present and stops;
    otherwise it keeps running on a processing-time trigger and the running
    query is returned.
    """
    stream = works_records(spark, folder, pattern)
    writer = stream.writeStream.foreachBatch(lambda batch, _: append_spells(batch, table)).option("checkpointLocation", checkpoint)
    query = (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()
    if available_now:
        query.awaitTermination()
    return query


def headcount(spark: SparkSession, table: str, position: DataFrame) -> DataFrame:
    """(comp_id, current_workers): the people now employed at each company, by the
    spell table that `merge_stream` keeps. A spell that closes or reopens moves the
    count with the micro-batch that brings it; a replayed batch doesn't."""
    here = (current(read_spells(spark, table)).select("per_id", "pos_code")
            .join(position.where("comp_id is not null").select("pos_code", "comp_id"), "pos_code"))
    return count_distinct_by(here, ["comp_id"], "per_id", "current_workers")


# ------------------------------------------------------------------ jobs

def works_files(spark: SparkSession, path: str) -> tuple[str, str]:
    """The folder to stream the works table under `path` from, and the pattern
    of its files: the table may be one file or a folder of part files."""
    whole = table_path(path, "works")
    return (whole, "*.parquet") if is_folder(spark, whole) else (path, "works.parquet")


def _streamed(spark: SparkSession, path: str) -> str:
    """Streams the works table under `path` into a new spell table."""
    table = fresh_dir(spark, "spells-stream")
    # Written before the stream starts, so that a stream without files leaves an empty table.
    append_spells(spark.createDataFrame([], SCHEMAS["works"]), table)
    folder, pattern = works_files(spark, path)
    merge_stream(spark, folder, table, fresh_dir(spark, "spells-stream-progress"), pattern)
    return table


def works_stream_merge_job(spark: SparkSession, path: str) -> DataFrame:
    """Stream the works table under `path` into a new spell table and return it."""
    return read_spells(spark, _streamed(spark, path))


def company_headcount_stream_job(spark: SparkSession, path: str) -> DataFrame:
    """Stream the works table under `path` and return the live company counts."""
    return headcount(spark, _streamed(spark, path), Tables.read(spark, path).job_position)


COMPANY_HEADCOUNT_SQL = f"""WITH {SPELLS_CTE}
SELECT p.comp_id, count(DISTINCT s.per_id) AS current_workers FROM spells s
JOIN job_position p ON p.pos_code = s.pos_code
WHERE s.end_date IS NULL AND p.comp_id IS NOT NULL GROUP BY p.comp_id"""
