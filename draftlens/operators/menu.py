"""All report tasks in one table, as a reader who asks for everything sees them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draftlens.operators import reports, suggest


def _rows(report: str, rows: DataFrame, value: str | None, detail: str | None = None) -> DataFrame:
    def column(name: str | None, kind: str) -> F.Column:
        return (F.lit(None) if name is None else F.col(name)).cast(kind)

    return rows.select(
        F.lit(report).alias("report"),
        "id",
        "name",
        column(detail, "string").alias("detail"),
        column(value, "double").alias("value"),
    )


def all_reports(
    champions: DataFrame, items: DataFrame, names: DataFrame, seed: str = suggest.DEFAULT_SEED
) -> DataFrame:
    """``report, id, name, detail, value``: every row of the ten reports.

    ``detail`` is the champion name or class a row is about, where a report has
    one; ``value`` is its count or score, NULL for suggested champions. Inputs
    are the stored tables (see :mod:`draftlens.operators.reports`).
    """
    scores = reports.item_champion_synergy(champions, items, names)
    parts = [
        _rows("champion_wins", reports.champion_wins(champions), "win"),
        _rows("champion_picks", reports.champion_picks(champions), "pick"),
        _rows("champion_bans", reports.champion_bans(champions), "ban"),
        _rows("champion_synergy", reports.champion_synergy(champions), "synergy"),
        _rows("item_wins", reports.item_wins(champions, items, names), "wins"),
        _rows("item_picks", reports.item_picks(champions, items, names), "pick"),
        _rows("item_champion_synergy", scores, "synergy", "championName"),
        _rows("item_class_synergy", reports.item_class_synergy(champions, items, names), "synergy", "class"),
        _rows("suggested_champions", suggest.suggested_champions(champions, scores, seed), None),
        _rows("suggested_items", suggest.suggested_items(champions, scores, seed), "synergy", "championName"),
    ]
    return reduce(DataFrame.unionByName, parts)
