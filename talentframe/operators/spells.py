"""Employment spells: the latest recorded version of each (person, position)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPELL_COLUMNS = ("per_id", "pos_code", "start_date", "end_date", "recorded_at")

def version_order() -> tuple:
    """Version order of one spell: newest record first; among records made at
    the same instant the later end date wins (an open end counts lowest), then
    the later start date."""
    return (F.col("recorded_at").desc_nulls_last(),
            F.col("end_date").desc_nulls_last(),
            F.col("start_date").desc_nulls_last())


def latest_versions(works: DataFrame) -> DataFrame:
    """One row per non-null (per_id, pos_code): its latest recorded version.

    Written as `row_number() = 1` over the spell key so that Catalyst adds a
    partial per-key limit before the shuffle, and so that the output stays
    hash-partitioned by the spell key.
    """
    rank = F.row_number().over(Window.partitionBy("per_id", "pos_code").orderBy(*version_order()))
    return (works.where(F.col("per_id").isNotNull() & F.col("pos_code").isNotNull())
            .select(*SPELL_COLUMNS)
            .withColumn("_version", rank)
            .where(F.col("_version") == 1)
            .drop("_version"))


def spells(works: DataFrame, pos_codes: DataFrame | None = None,
           per_ids: DataFrame | None = None) -> DataFrame:
    """Latest spell versions, optionally only for some positions or people.

    Restricting by key before the version window is exact, because the window
    is partitioned by that key; for a lookup this turns a full shuffle of the
    works table into a broadcast semi-join on a handful of keys.
    """
    if pos_codes is not None:
        works = works.join(pos_codes.select("pos_code").distinct(), "pos_code", "left_semi")
    if per_ids is not None:
        works = works.join(per_ids.select("per_id").distinct(), "per_id", "left_semi")
    return latest_versions(works)


def current(spell_frame: DataFrame) -> DataFrame:
    """Spells still open: end_date is NULL."""
    return spell_frame.where(F.col("end_date").isNull())


def unemployed(person: DataFrame, spell_frame: DataFrame) -> DataFrame:
    """Person rows with no current spell, people who never worked included."""
    return person.join(current(spell_frame).select("per_id"), "per_id", "left_anti")


def vacant(position: DataFrame, spell_frame: DataFrame) -> DataFrame:
    """Position rows with no current spell, positions never held included."""
    return position.join(current(spell_frame).select("pos_code"), "pos_code", "left_anti")
