"""Quarantine invalid input, with its rejection reason, for later inspection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from medalshift.config import DEFAULTS, StudyConfig
from medalshift.operators.quality import damaged_lines, with_rejection_reason
from medalshift.sources.warehouse import Warehouse, schema_to_ddl

MALFORMED_LINES = "damaged_lines"
VALIDATED_ENTRIES = "checked_entries"
VALID_ENTRIES = "sound_entries"
INVALID_ENTRIES = "faulty_entries"


def quarantine_lines(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Store and return the malformed raw lines, each with its file, position and rejection reason."""
    return warehouse.replace(MALFORMED_LINES, damaged_lines(lines))


def quarantine_entries(
    warehouse: Warehouse,
    entries: DataFrame,
    regions: DataFrame,
    config: StudyConfig = DEFAULTS,
) -> DataFrame:
    """Write valid entries to ``sound_entries`` and invalid ones to ``faulty_entries``, and return the latter.

    Entries are read and validated once, as the two tables point to the two partitions of ``checked_entries``.
    """
    validated = with_rejection_reason(entries, regions, config.medal_labels)
    target_table = when(col("reason").isNull(), VALID_ENTRIES).otherwise(
        INVALID_ENTRIES
    )
    warehouse.replace(
        VALIDATED_ENTRIES, validated.withColumn("side", target_table), ["side"]
    )
    for name, df in (
        (VALID_ENTRIES, validated.drop("reason")),
        (INVALID_ENTRIES, validated),
    ):
        warehouse.forget(name)
        warehouse.declare(
            name,
            schema_to_ddl(df.schema),
            folder=f"{warehouse.folder(VALIDATED_ENTRIES)}/side={name}",
        )
    return warehouse.table(INVALID_ENTRIES)
