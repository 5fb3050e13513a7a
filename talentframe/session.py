"""Where jobs keep the intermediate and output tables they write.

Intermediate results that must survive an executor loss, or whose lineage
would otherwise grow with every iteration of a job, are written as
Parquet under the folder the cluster names in `spark.checkpoint.dir` and read
back. Each write goes to a new folder, so nothing existing is overwritten.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, SparkSession


#: Rows of a frame that every task may keep in memory.
FEW = 50_000

#: Rows that one task gets where it has to remember each of them.
TASK_ROWS = 200_000

#: The same where more tasks would cost more memory than they save.
MOST_TASK_ROWS = 16 * TASK_ROWS


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from `spark.checkpoint.dir`, falling back to the context's
    checkpoint directory; a session without either cannot run jobs that
    must materialise intermediates.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder name under the checkpoint root."""
    return f"{checkpoint_root(spark)}/talentframe/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write `df` once as Parquet under the checkpoint root and read it back,
    cutting its lineage: later stages start from the files, and a lost
    executor costs a re-read, not a recomputation of the whole chain."""
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def spread(df: DataFrame, *cols: str) -> DataFrame:
    """Hash-partition `df` by `cols` over twice the cluster's cores, ahead of
    a CPU-heavy expansion (explodes over arrays) whose input is small in bytes
    and would otherwise run in the one or two tasks its files fill."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism * 2, *cols)


def join_hint(rows: int) -> str:
    """How to join a stored frame of so many rows: sent to every task if they are few,
    else by a shuffle. Spark itself goes by the size of the files, and repeated
    values take a small part there of the memory that their rows need."""
    return "broadcast" if rows <= FEW else "merge"


def deal(df: DataFrame, rows: int, *cols: str) -> DataFrame:
    """Hash-partition `df` by `cols` ahead of a step that remembers every row, such as
    `distinct`. `rows`, about how many it will have to remember, sets the number of
    tasks, so that more data makes more tasks, not larger ones.

    Up to a number of tasks, 200 unless configured, the tasks before hand their rows out
    as they read them. For more, Spark keeps all rows of such a task in memory and
    sorts them, and files that compress well hold very many. So that number is only
    exceeded where tasks would get too large."""
    spark = df.sparkSession
    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
    unsorted = int(spark.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200"))
    # With the usual number, Spark may leave this shuffle out after a join and then merge tasks.
    unsorted -= unsorted == usual
    tasks = min(max(usual + 1, math.ceil(rows / TASK_ROWS)), unsorted)
    return df.repartition(max(1, tasks, math.ceil(rows / MOST_TASK_ROWS)), *cols)


def keep_among(df: DataFrame, keys: DataFrame, rows: int, col: str) -> DataFrame:
    """The rows of `df` whose `col` is among that of `keys`, dealt out by it for so many `rows`.

    The keys are made distinct where they were dealt to, and `df` follows them there.
    A join right after the dealing would let Spark deal out both anew, into its usual
    number of tasks, and then sort all rows in the memory of the tasks that read them."""
    return df.join(deal(keys.select(col), rows, col).distinct().hint("merge"), col, "left_semi")
