"""DuckDB SQL fragments equivalent to the maintenance business rules."""

from coachline.plans.common_sql import finite_or_null

NOT_ROADWORTHY = f"""coalesce(
    {finite_or_null("health_score")} < 65 OR risk_score >= 70 OR lower(inspection_result) IS DISTINCT FROM 'lulus', false)"""

FLEET_STATUS = f"""CASE WHEN {NOT_ROADWORTHY} THEN 'Tidak Layak Jalan'
    WHEN {finite_or_null("health_score")} < 78 OR risk_score >= 40 OR days_to_service <= 7 THEN 'Butuh Servis'
    ELSE 'Siap Jalan' END"""

CERTIFICATE_ALERT = """CASE
    WHEN lower(kir_status) IS DISTINCT FROM 'aktif' OR days_to_kir_expiry <= 0 THEN 'Expired/Invalid'
    WHEN days_to_kir_expiry <= 30 THEN 'Due <= 30 Days' ELSE 'OK' END"""

STOCK_ALERT = """CASE WHEN min_stock_qty <= avg_min_stock THEN 'Critical'
    WHEN avg_stock_qty <= avg_reorder_point THEN 'Reorder' ELSE 'OK' END"""


def latest(source: str = "maintenance", keys: str = "fleet_id") -> str:
    """Build a subquery that selects the latest record per ``keys`` group (per vehicle by default)."""
    return f"""(
        SELECT * FROM {source} WHERE fleet_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY date DESC, maintenance_id DESC) = 1
    )"""
