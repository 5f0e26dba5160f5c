"""Profiling of source data anomalies. They are counted here, but the warehouse never corrects them."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from starwright.functions.columns import alias_columns
from starwright.operators.intervals import with_overlap_counts
from starwright.operators.joins import union_by_name

_EXACT_SUBTOTAL = "cantidad * precio_unitario * (1 - descuento)"


def promotion_overlaps(promotions: DataFrame) -> DataFrame:
    """Add ``overlap_count`` to staged promotions: the number of others in the same category with overlapping dates."""
    return with_overlap_counts(
        promotions, "fecha_inicio", "fecha_fin", "id_categoria", "overlap_count"
    )


def source_profile(
    lines: DataFrame, inventory: DataFrame, promotions: DataFrame
) -> DataFrame:
    """Return one row per ``finding`` on the staged tables, counting the rows ``checked`` and the anomalies ``found``.

    Overlapping promotions are counted as unordered pairs.
    """
    subtotal_checks = {
        "subtotal_half_even": f"count_if(subtotal <> bround({_EXACT_SUBTOTAL}, 2))",
        "subtotal_half_up": f"count_if(subtotal <> round({_EXACT_SUBTOTAL}, 2))",
    }
    inventory_checks = {
        "stock_above_maximum": "count_if(stock_disponible > stock_maximo)",
        "expired_at_own_snapshot": "count_if(fecha_vencimiento < fecha_corte)",
        "expired_at_last_snapshot": "count_if(fecha_vencimiento < last_snapshot)",
    }
    last_snapshot = inventory.selectExpr("max(fecha_corte)").scalar()
    return union_by_name(
        [
            _findings(lines, subtotal_checks),
            _findings(
                inventory.withColumn("last_snapshot", last_snapshot), inventory_checks
            ),
            _findings(
                promotion_overlaps(promotions),
                {"promotion_overlaps": "nvl(sum(overlap_count), 0) DIV 2"},
            ),
        ]
    )


def _findings(df: DataFrame, count_exprs: Mapping[str, str]) -> DataFrame:
    totals = df.agg(*alias_columns({"checked": "count(*)", **count_exprs}))
    return totals.unpivot("checked", None, "finding", "found").select(
        "finding", "checked", "found"
    )
