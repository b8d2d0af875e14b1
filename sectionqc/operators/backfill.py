"""Backfill missing tracker values from late-arriving lookup tables and masks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import min_by, struct

from sectionqc.functions.paths import last_segment
from sectionqc.operators.catalog import with_instrument, with_panel_species
from sectionqc.operators.skew import salted_join
from sectionqc.schemas import AREA_FIELDS


def fill_from_lookups(
    tracker: DataFrame, panels: DataFrame, instruments: DataFrame
) -> DataFrame:
    """Backfill missing species and instruments, flagging each in a ``<field>_filled`` column."""
    with_folder = tracker.withColumn("_folder", F.expr("nullif(experiment_id, '')"))
    enriched = with_instrument(
        with_panel_species(with_folder, panels, "_species"),
        instruments,
        "_folder",
        "_instrument",
    )
    updates = {}
    for name in ("species", "instrument"):
        stored_expr = f"nullif({name}, '')"
        lookup_expr = f"nullif(_{name}, '')"
        updates[f"{name}_filled"] = F.expr(
            f"{stored_expr} IS NULL AND {lookup_expr} IS NOT NULL"
        )
        updates[name] = F.expr(f"coalesce({stored_expr}, {lookup_expr})")
    return enriched.withColumns(updates).drop("_folder", "_species", "_instrument")


def fill_from_masks(tracker: DataFrame, areas: DataFrame) -> DataFrame:
    """Backfill missing areas and percentages from the mask whose folder matches ``experiment_id``.

    ``n_filled`` is the number of fields backfilled in each row. If several folders share a name,
    the first in path order is used.
    """
    areas_by_folder = (
        areas.groupBy(last_segment("experiment_path").alias("experiment_id"))
        .agg(min_by(struct(*AREA_FIELDS), "experiment_path").alias("_mask"))
        .filter("experiment_id != ''")
    )
    stored_exprs = {name: f"nanvl({name}, null)" for name in AREA_FIELDS}
    fill_flags = (
        f"int({expr} IS NULL AND _mask.{name} IS NOT NULL)"
        for name, expr in stored_exprs.items()
    )
    return (
        salted_join(
            tracker, areas_by_folder, ["experiment_id"], ["tracker_seq"], "left"
        )
        .withColumn("n_filled", F.expr(" + ".join(fill_flags)))
        .withColumns(
            {
                name: F.expr(f"coalesce({expr}, _mask.{name})")
                for name, expr in stored_exprs.items()
            }
        )
        .select(*tracker.columns, "n_filled")
    )
