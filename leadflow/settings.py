"""Run settings: business rules, thresholds and dates.

Everything a data team tunes lives here as plain values, so that jobs stay pure
``DataFrame -> DataFrame`` functions and tests can move a date or a threshold
without touching code.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


# Channel rules: the first keyword contained in "CHAT_PAGE | SOURCE" wins, in this order.
CHANNEL_RULES: tuple[tuple[tuple[str, ...], str], ...] = (
    (("TIKTOK",), "Tiktok"),
    (("FANPAGE", "FACEBOOK", "FB CÔ LAN"), "Facebook"),
    (("INSTGRAM", "INSTAGRAM"), "Instagram"),
    (("HOTLINE", "ZALO"), "Hotline/Zalo"),
    (("KHÁCH CŨ", "DATA CŨ", "FILE CŨ"), "Khách cũ"),
    (("GIỚI THIỆU",), "Giới thiệu"),
)
CHANNEL_OTHER = "Khác"
CHANNEL_WALK_IN = "Vãng lai (không rõ nguồn)"

# Product rules over the upper-cased item name (or the lead's interest): first any-of match wins,
# then one all-of rule.
PRODUCT_UNKNOWN = "Chưa rõ"
PRODUCT_RULES: tuple[tuple[tuple[str, ...], str], ...] = (
    (("XOÁ", "XÓA"), "Xóa Laser"),
    (("MÀY", "TẠO SỢI", "ĐIÊU KHẮC"), "Làm Mày"),
    (("MÔI",), "Làm Môi"),
    (("CO2", "BÓC TÁCH"), "CO2 / Cắt đáy sẹo"),
    (("MÍ", "EYELINER"), "Làm Mí"),
)
PRODUCT_ALL_OF: tuple[tuple[str, ...], str] = (("PLASMA", "KHÓA"), "Khóa học")
PRODUCT_OTHER = "Dịch vụ/SP khác"

# Product groups: item keywords that mark training; everything else is a service.
TRAINING_KEYWORDS: tuple[str, ...] = ("KHÓA HỌC", "ĐÀO TẠO", "PLASMA ONLINE")
GROUP_TRAINING = "ĐÀO TẠO"
GROUP_SERVICE = "DỊCH VỤ"

# Cheap first services meant to lead to an upsell (case-insensitive regex on the item name).
ENTRY_OFFER_PATTERN = "GÓI TIẾT KIỆM|Xóa lần 01|CO2 Fractional"

# Funnel stage labels in order.
FUNNEL_STAGES: tuple[tuple[int, str, str], ...] = (
    (1, "Có Inbox", "f1_inbox"),
    (2, "Có SĐT", "f2_phone"),
    (3, "Có Đặt Lịch", "f3_booked"),
    (4, "Có Ra Đơn", "f4_ordered"),
)

# Status words that mean a lead has an appointment.
APPOINTMENT_STATUS_WORDS: tuple[str, ...] = ("ĐẶT HẸN", "ĐÃ LÀM DV", "DỜI LỊCH")

# The ten POS export headers, in export order, and our column names for them.
POS_HEADERS: tuple[tuple[str, str], ...] = (
    ("Mã hóa đơn", "invoice_id"),
    ("Thời gian", "invoice_time_raw"),
    ("Mã khách hàng", "customer_id"),
    ("Tên khách hàng", "customer_name"),
    ("Điện thoại", "phone_raw"),
    ("Người bán", "seller"),
    ("Khách cần trả", "invoice_total_raw"),
    ("Mã hàng", "item_code"),
    ("Tên hàng", "item_name"),
    ("Số lượng", "quantity"),
)

# The 17 business fields of a lead, in fingerprint order.
LEAD_FIELDS: tuple[str, ...] = (
    "lead_date_raw", "customer_name", "phone_raw", "no_phone_reason", "message_type",
    "product_group_raw", "chat_page", "source", "ad_id", "interest", "interaction_status",
    "status", "agent", "customer_info", "appointment_time", "appointment_date_raw", "notes",
)
# Fields an update may not change once a lead is stored.
LEAD_ORIGIN_FIELDS: tuple[str, ...] = (
    "lead_date_raw", "message_type", "chat_page", "source", "ad_id", "agent",
)
LEAD_AUDIT_FIELDS: tuple[str, ...] = ("lead_id", "revision", "batch_id", "submitted_at", "agent_id")

# DQ fix-list reasons.
FIX_REASON_DATE = "ngày nghi sai"
FIX_REASON_APPOINTMENT = "ngày hẹn sớm hơn ngày lead"

KPI_TOTAL_SCOPE = "TỔNG"


@dataclass(frozen=True)
class Settings:
    """Dates and thresholds of one run."""

    window_start: dt.date = dt.date(2026, 1, 1)
    history_start: dt.date = dt.date(2025, 7, 1)
    blank_lead_date: dt.date = dt.date(2026, 1, 1)
    valid_from: dt.date = dt.date(2025, 1, 1)
    valid_to: dt.date = dt.date(2027, 12, 31)
    as_of: dt.date = dt.date(2026, 7, 31)
    # Instant the watchdog compares against, as local wall time at local_offset.
    now_local: dt.datetime = dt.datetime(2026, 7, 31, 8, 0, 0)
    local_offset_hours: int = 7
    # When the daily intake runs, and its first day.
    daily_run_at: dt.time = dt.time(6, 15)
    first_daily_run: dt.date = dt.date(2026, 2, 1)
    known_gap_months: tuple[str, ...] = ("2025-12",)
    holidays: tuple[dt.date, ...] = tuple(dt.date(2026, 2, d) for d in range(17, 21))
    entry_offer_pattern: str = ENTRY_OFFER_PATTERN
    strict: bool = True
    # Thresholds.
    appointment_before_lead_fail_share: float = 0.05
    swap_min_leads: int = 5
    swap_max_day: int = 12
    swap_fail_months: int = 2
    freshness_days: int = 3
    source_catalog_min_pct: float = 98.0
    drift_revenue_tolerance: float = 0.01
    stale_file_days: int = 8
    quiet_run_min_days: int = 3
    volume_drop_ratio: float = 0.5
    volume_baseline_months: int = 3
    run_health_stale_hours: float = 26.0
    offer_rank_min_buyers: int = 20
    cohort_mature_days: int = 90


DEFAULT_SETTINGS = Settings()
