"""Reference SQL (DuckDB dialect) for queries whose result plain SQL can state.

The raw tables are registered as views under their names. Each statement restates a query's rules
independently of the Spark code, so tests can compare the two. Shared steps are CTE texts composed
below (phone key, date parsing, the invoice store, revenue lines, staged leads, the master).
"""

from __future__ import annotations

_WS = r"[\s\pZ]"
_VN = "0[35789][0-9]{8}|02[0-9]{8,9}"


def _trim(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _date(x: str) -> str:
    """Standard date forms: yyyy-m-d, d/m/yyyy or d-m-yyyy, optional time after white space."""
    t = _trim(x)
    iso = r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})(\s+[0-9]{1,2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?)?"
    dmy_s = r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})(\s+[0-9]{1,2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?)?"
    dmy_d = r"([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})(\s+[0-9]{1,2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?)?"
    return (
        f"(CASE WHEN regexp_full_match({t}, '{iso}') THEN try_strptime(regexp_extract({t}, '^{iso}', 1) || '-' || "
        f"regexp_extract({t}, '^{iso}', 2) || '-' || regexp_extract({t}, '^{iso}', 3), '%Y-%m-%d')::DATE "
        f"WHEN regexp_full_match({t}, '{dmy_s}') THEN try_strptime(regexp_extract({t}, '^{dmy_s}', 3) || '-' || "
        f"regexp_extract({t}, '^{dmy_s}', 2) || '-' || regexp_extract({t}, '^{dmy_s}', 1), '%Y-%m-%d')::DATE "
        f"WHEN regexp_full_match({t}, '{dmy_d}') THEN try_strptime(regexp_extract({t}, '^{dmy_d}', 3) || '-' || "
        f"regexp_extract({t}, '^{dmy_d}', 2) || '-' || regexp_extract({t}, '^{dmy_d}', 1), '%Y-%m-%d')::DATE END)"
    )


def _amount(x: str) -> str:
    s = _trim(f"replace(replace({x}, '.', ''), ',', '')")
    return f"coalesce(CASE WHEN regexp_full_match({s}, '[+-]?[0-9]+') THEN TRY_CAST({s} AS BIGINT) END, 0)"


def _key(x: str) -> str:
    return f"upper(trim(regexp_replace(coalesce({x}, ''), '{_WS}+', ' ', 'g')))"


def _phone_map(name: str, raws: str) -> str:
    """CTE ``name``(phone_raw, phone, phone_kind) over the distinct raw values of ``raws``."""
    return f"""{name} AS (
  SELECT phone_raw,
         CASE WHEN coalesce(digits, '') = '' THEN NULL ELSE coalesce(vn, CASE WHEN length(d) BETWEEN 10 AND 15 THEN '+' || d END) END AS phone,
         CASE WHEN coalesce(digits, '') = '' THEN 'empty' WHEN vn IS NOT NULL THEN 'vn'
              WHEN length(d) BETWEEN 10 AND 15 THEN 'intl' ELSE 'invalid' END AS phone_kind
  FROM (SELECT *, coalesce(CASE WHEN regexp_full_match(c1, '{_VN}') THEN c1 END,
                          CASE WHEN regexp_full_match(c2, '{_VN}') THEN c2 END,
                          CASE WHEN regexp_full_match(c3, '{_VN}') THEN c3 END) AS vn
        FROM (SELECT *, CASE WHEN length(d) = 11 AND starts_with(d, '84') THEN '0' || substr(d, 3) END AS c1,
                        CASE WHEN starts_with(d, '0') THEN d END AS c2,
                        CASE WHEN length(d) = 9 THEN '0' || d END AS c3
              FROM (SELECT *, CASE WHEN starts_with(digits, '00') THEN substr(digits, 3) ELSE digits END AS d
                    FROM (SELECT phone_raw, regexp_replace(split_part(phone_raw, '.', 1), '[^0-9]', '', 'g') AS digits
                          FROM (SELECT DISTINCT CAST(phone_raw AS VARCHAR) AS phone_raw FROM ({raws}))))))
)"""


_POS = "invoice_id, invoice_time_raw, customer_id, customer_name, phone_raw, seller, invoice_total_raw, item_code, item_name, quantity"
_HEADERS = ["Mã hóa đơn", "Thời gian", "Mã khách hàng", "Tên khách hàng", "Điện thoại", "Người bán", "Khách cần trả",
            "Mã hàng", "Tên hàng", "Số lượng"]
_HDR_LIST = ", ".join(f"'{h}'" for h in _HEADERS)

# Drops, their content fingerprint and triage.
TRIAGE_CTES = f"""
content AS (SELECT DISTINCT file_name, line_no, {_POS} FROM invoice_lines),
prof AS (
  SELECT file_name, count(*) AS lines,
         md5(string_agg(concat_ws(chr(30), line_no::VARCHAR, {", ".join(f"coalesce({c}, chr(0))" for c in _POS.split(", "))}), chr(29)
             ORDER BY concat_ws(chr(30), line_no::VARCHAR, {", ".join(f"coalesce({c}, chr(0))" for c in _POS.split(", "))}))) AS h,
         bool_or({_trim("coalesce(invoice_id, '')")} <> '') AS has_id,
         bool_or({_date("invoice_time_raw")} IS NOT NULL) AS has_date
  FROM content GROUP BY file_name),
drops AS (SELECT DISTINCT ON (dropped_at, file_name) * FROM drop_files),
d0 AS (
  SELECT d.file_name, d.dropped_at, coalesce(p.lines, 0) AS lines, p.h, coalesce(p.has_id, false) AS has_id,
         coalesce(p.has_date, false) AS has_date,
         starts_with(d.file_name, '~') AS temp, NOT ends_with(lower(d.file_name), '.csv') AS not_csv,
         (d.header_line IS NULL OR len(list_filter([{_HDR_LIST}], lambda x: NOT list_contains(
             list_transform(string_split(d.header_line, ','), lambda y: trim(y)), x))) > 0) AS missing_header
  FROM drops d LEFT JOIN prof p USING (file_name)),
first_loaded AS (
  SELECT h, min((dropped_at, file_name)) AS fl FROM d0
  WHERE NOT temp AND NOT not_csv AND lines > 0 AND NOT missing_header AND has_id AND has_date GROUP BY h),
triage AS (
  SELECT d0.file_name, d0.dropped_at, d0.lines,
         CASE WHEN temp THEN 'skipped' WHEN not_csv THEN 'error'
              WHEN fl IS NOT NULL AND (d0.dropped_at, d0.file_name) > fl THEN 'duplicate'
              WHEN lines = 0 OR missing_header OR NOT has_id OR NOT has_date THEN 'error' ELSE 'loaded' END AS status,
         CASE WHEN temp THEN 'temp_file' WHEN not_csv THEN 'not_csv'
              WHEN fl IS NOT NULL AND (d0.dropped_at, d0.file_name) > fl THEN 'duplicate'
              WHEN lines = 0 THEN 'empty' WHEN missing_header THEN 'missing_header'
              WHEN NOT has_id THEN 'no_invoice_id' WHEN NOT has_date THEN 'no_readable_date' END AS reason
  FROM d0 LEFT JOIN first_loaded USING (h)),
loaded AS (
  SELECT c.*, t.dropped_at, {_trim("c.invoice_id")} AS k_inv, coalesce({_trim("c.item_code")}, '') AS k_item,
         CAST(t.dropped_at + INTERVAL 7 HOUR AS DATE) AS loaded_on
  FROM content c JOIN triage t ON c.file_name = t.file_name AND t.status = 'loaded'),
store AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY k_inv, k_item ORDER BY dropped_at, file_name, line_no) AS rn
    FROM loaded WHERE coalesce(k_inv, '') <> '') WHERE rn = 1)"""

REVENUE_CTES = TRIAGE_CTES + f""",
{_phone_map("line_phones", "SELECT phone_raw FROM store")},
dated_store AS (
  SELECT s.*, {_date("s.invoice_time_raw")} AS invoice_date, lp.phone FROM store s
  LEFT JOIN line_phones lp ON s.phone_raw IS NOT DISTINCT FROM lp.phone_raw),
lines AS (
  SELECT k_inv AS invoice_id, k_item AS item_code, phone, customer_id, invoice_date, item_name,
         CASE WHEN row_number() OVER (PARTITION BY k_inv ORDER BY (k_item = ''), k_item) = 1
              THEN {_amount("invoice_total_raw")} ELSE 0 END AS revenue
  FROM dated_store WHERE invoice_date >= DATE '2025-07-01')"""

_LEAD_FIELDS = ["lead_date_raw", "customer_name", "phone_raw", "no_phone_reason", "message_type", "product_group_raw",
                "chat_page", "source", "ad_id", "interest", "interaction_status", "status", "agent", "customer_info",
                "appointment_time", "appointment_date_raw", "notes"]
_ANY_FILLED = " OR ".join(f"{_trim(f'coalesce(l.{c}, chr(32))')} <> ''" for c in _LEAD_FIELDS)

STAGED_CTES = f"""
aliases AS (SELECT wrong, min("right") AS "right" FROM label_aliases GROUP BY wrong),
{_phone_map("lead_phones", "SELECT phone_raw FROM lead_rows")},
staged AS (
  SELECT l.*, lp.phone, lp.phone_kind,
         CASE WHEN {_trim("coalesce(l.lead_date_raw, '')")} = '' THEN DATE '2026-01-01' ELSE {_date("l.lead_date_raw")} END AS lead_date,
         coalesce(a1."right", l.source) AS source_n, coalesce(a2."right", l.product_group_raw) AS product_group
  FROM lead_rows l
  LEFT JOIN lead_phones lp ON l.phone_raw IS NOT DISTINCT FROM lp.phone_raw
  LEFT JOIN aliases a1 ON a1.wrong = {_key("l.source")}
  LEFT JOIN aliases a2 ON a2.wrong = {_key("l.product_group_raw")}
  WHERE {_ANY_FILLED})"""

_CHANNEL = """CASE
  WHEN txt LIKE '%TIKTOK%' THEN 'Tiktok'
  WHEN txt LIKE '%FANPAGE%' OR txt LIKE '%FACEBOOK%' OR txt LIKE '%FB CÔ LAN%' THEN 'Facebook'
  WHEN txt LIKE '%INSTGRAM%' OR txt LIKE '%INSTAGRAM%' THEN 'Instagram'
  WHEN txt LIKE '%HOTLINE%' OR txt LIKE '%ZALO%' THEN 'Hotline/Zalo'
  WHEN txt LIKE '%KHÁCH CŨ%' OR txt LIKE '%DATA CŨ%' OR txt LIKE '%FILE CŨ%' THEN 'Khách cũ'
  WHEN txt LIKE '%GIỚI THIỆU%' THEN 'Giới thiệu' ELSE 'Khác' END"""

_DM = "([0-9]{1,2})/([0-9]{1,2})"

MASTER_CTES = REVENUE_CTES + "," + STAGED_CTES + f""",
ft AS (
  SELECT * FROM (SELECT phone, row_id, lead_date, source_n, chat_page, interest, product_group,
                        row_number() OVER (PARTITION BY phone ORDER BY lead_date, row_id) AS rn
                 FROM staged WHERE phone IS NOT NULL AND lead_date >= DATE '2026-01-01') WHERE rn = 1),
{_phone_map("booking_phones", "SELECT phone_raw FROM bookings")},
appt_src AS (
  SELECT phone, CASE
      WHEN regexp_full_match({_trim("appointment_date_raw")}, '{_DM}') THEN (CASE
        WHEN lead_date IS NULL THEN NULL
        WHEN try_strptime(year(lead_date)::VARCHAR || '-' || regexp_extract({_trim("appointment_date_raw")}, '^{_DM}', 2) || '-' ||
             regexp_extract({_trim("appointment_date_raw")}, '^{_DM}', 1), '%Y-%m-%d') IS NULL THEN NULL
        WHEN try_strptime(year(lead_date)::VARCHAR || '-' || regexp_extract({_trim("appointment_date_raw")}, '^{_DM}', 2) || '-' ||
             regexp_extract({_trim("appointment_date_raw")}, '^{_DM}', 1), '%Y-%m-%d')::DATE < lead_date
          THEN try_strptime((year(lead_date) + 1)::VARCHAR || '-' || regexp_extract({_trim("appointment_date_raw")}, '^{_DM}', 2) || '-' ||
             regexp_extract({_trim("appointment_date_raw")}, '^{_DM}', 1), '%Y-%m-%d')::DATE
        ELSE try_strptime(year(lead_date)::VARCHAR || '-' || regexp_extract({_trim("appointment_date_raw")}, '^{_DM}', 2) || '-' ||
             regexp_extract({_trim("appointment_date_raw")}, '^{_DM}', 1), '%Y-%m-%d')::DATE END)
      ELSE {_date("appointment_date_raw")} END AS appointment_date
  FROM staged WHERE phone IS NOT NULL AND {_trim("coalesce(appointment_date_raw, '')")} <> ''
  UNION ALL
  SELECT bp.phone, {_date("b.appointment_date_raw")} FROM bookings b
  JOIN booking_phones bp ON b.phone_raw IS NOT DISTINCT FROM bp.phone_raw WHERE bp.phone IS NOT NULL),
appts AS (SELECT phone, min(appointment_date) AS appointment_date FROM appt_src GROUP BY phone),
phones AS (
  SELECT coalesce(ft.phone, appts.phone) AS phone, ft.row_id AS lead_row_id, ft.lead_date, ft.source_n, ft.chat_page,
         ft.interest, ft.product_group, appts.appointment_date, ft.phone IS NOT NULL AS has_lead,
         appts.phone IS NOT NULL AS has_appointment
  FROM ft FULL OUTER JOIN appts ON ft.phone = appts.phone),
win_lines AS (SELECT * FROM lines WHERE invoice_date >= DATE '2026-01-01'),
journeys AS (
  SELECT l.phone, p.lead_row_id, p.lead_date, p.appointment_date, l.invoice_id, l.item_code, l.invoice_date, l.revenue,
         l.item_name, p.source_n, p.chat_page, p.interest, p.product_group,
         coalesce(p.has_lead, false) AS has_lead, coalesce(p.has_appointment, false) AS has_appointment, true AS has_invoice
  FROM win_lines l LEFT JOIN phones p ON l.phone = p.phone WHERE l.phone IS NOT NULL
  UNION ALL
  SELECT p.phone, p.lead_row_id, p.lead_date, p.appointment_date, NULL, NULL, NULL, NULL, NULL, p.source_n, p.chat_page,
         p.interest, p.product_group, p.has_lead, p.has_appointment, false
  FROM phones p WHERE p.phone NOT IN (SELECT phone FROM win_lines WHERE phone IS NOT NULL)),
m0 AS (
  SELECT phone, CASE WHEN starts_with(phone, '+') THEN 'intl' ELSE 'vn' END AS phone_kind, lead_row_id, lead_date,
         appointment_date, invoice_id, item_code, invoice_date, coalesce(revenue, 0) AS revenue, item_name, source_n,
         chat_page, interest, product_group, has_lead, has_appointment, has_invoice, false AS lead_row
  FROM journeys
  UNION ALL
  SELECT NULL, phone_kind, row_id, lead_date, NULL, NULL, NULL, NULL, 0, NULL, source_n, chat_page, interest,
         product_group, true, false, false, true
  FROM staged WHERE phone IS NULL AND lead_date >= DATE '2026-01-01'
  UNION ALL
  SELECT NULL, 'empty', NULL, NULL, NULL, invoice_id, item_code, invoice_date, revenue, item_name, NULL, NULL, NULL,
         NULL, false, false, invoice_id IS NOT NULL, false
  FROM win_lines WHERE phone IS NULL),
prior AS (SELECT DISTINCT phone FROM lines WHERE invoice_date < DATE '2026-01-01' AND phone IS NOT NULL),
m1 AS (
  SELECT m0.*,
         CASE WHEN phone IS NOT NULL THEN row_number() OVER (PARTITION BY phone ORDER BY invoice_date NULLS FIRST, invoice_id NULLS FIRST, item_code NULLS FIRST) = 1 ELSE false END AS is_first,
         CASE WHEN phone IS NULL AND NOT lead_row AND invoice_id IS NOT NULL THEN
              row_number() OVER (PARTITION BY CASE WHEN phone IS NULL AND NOT lead_row THEN invoice_id END ORDER BY (item_code = ''), item_code) = 1
              ELSE false END AS inv_first,
         upper(coalesce(chat_page, '')) || ' | ' || upper(coalesce(source_n, '')) AS txt,
         upper(coalesce(item_name, interest)) AS ptxt
  FROM m0),
master AS (
  SELECT phone, phone_kind, lead_row_id, lead_date, appointment_date, invoice_id, item_code, invoice_date, revenue,
    CASE WHEN phone IS NULL AND lead_row THEN 0 WHEN phone IS NULL THEN 1
         WHEN has_lead AND has_appointment AND has_invoice THEN 5 WHEN has_lead AND has_appointment THEN 4
         WHEN has_lead AND has_invoice THEN 3 WHEN has_lead THEN 2 WHEN has_appointment THEN 6
         WHEN has_invoice THEN 1 ELSE -1 END AS segment,
    CASE WHEN has_lead THEN {_CHANNEL}
         WHEN phone IS NULL OR (NOT has_lead AND NOT has_appointment AND has_invoice) THEN 'Vãng lai (không rõ nguồn)'
         ELSE 'Khác' END AS channel,
    CASE WHEN ptxt IS NULL OR ptxt = '' OR ptxt = 'NAN' THEN 'Chưa rõ'
         WHEN ptxt LIKE '%XOÁ%' OR ptxt LIKE '%XÓA%' THEN 'Xóa Laser'
         WHEN ptxt LIKE '%MÀY%' OR ptxt LIKE '%TẠO SỢI%' OR ptxt LIKE '%ĐIÊU KHẮC%' THEN 'Làm Mày'
         WHEN ptxt LIKE '%MÔI%' THEN 'Làm Môi'
         WHEN ptxt LIKE '%CO2%' OR ptxt LIKE '%BÓC TÁCH%' THEN 'CO2 / Cắt đáy sẹo'
         WHEN ptxt LIKE '%MÍ%' OR ptxt LIKE '%EYELINER%' THEN 'Làm Mí'
         WHEN ptxt LIKE '%PLASMA%' AND ptxt LIKE '%KHÓA%' THEN 'Khóa học' ELSE 'Dịch vụ/SP khác' END AS product,
    CASE WHEN product_group IS NOT NULL THEN {_key("product_group")}
         WHEN upper(coalesce(item_name, '')) LIKE '%KHÓA HỌC%' OR upper(coalesce(item_name, '')) LIKE '%ĐÀO TẠO%'
              OR upper(coalesce(item_name, '')) LIKE '%PLASMA ONLINE%' THEN 'ĐÀO TẠO' ELSE 'DỊCH VỤ' END AS product_group,
    coalesce(regexp_matches(item_name, '(?i)GÓI TIẾT KIỆM|Xóa lần 01|CO2 Fractional'), false) AS is_entry_offer,
    CASE WHEN invoice_date IS NOT NULL AND lead_date IS NOT NULL THEN greatest(date_diff('day', lead_date, invoice_date), 0)::DOUBLE END AS days_to_order,
    phone IS NOT NULL AND phone IN (SELECT phone FROM prior) AS bought_before_window,
    CASE WHEN (is_first AND has_lead) OR lead_row THEN 1 ELSE 0 END AS f1_inbox,
    CASE WHEN is_first AND has_lead THEN 1 ELSE 0 END AS f2_phone,
    CASE WHEN is_first AND has_lead AND has_appointment THEN 1 ELSE 0 END AS f3_booked,
    CASE WHEN is_first AND has_lead AND has_invoice THEN 1 ELSE 0 END AS f4_ordered,
    CASE WHEN (is_first AND has_invoice AND NOT has_lead) OR inv_first THEN 1 ELSE 0 END AS walkin_order,
    CASE WHEN is_first OR lead_row THEN 1 ELSE 0 END AS lead_count,
    is_first, has_lead, source_n, item_name
  FROM m1)"""


def _with(ctes: str, select: str) -> str:
    return f"WITH {ctes.strip()}\n{select}"


REFERENCE_SQL: dict[str, str] = {
    "triage_drop_files": _with(TRIAGE_CTES, "SELECT file_name, dropped_at, status, reason, lines FROM triage"),
    "invoice_drop_ingest": _with(TRIAGE_CTES, """SELECT k_inv AS invoice_id, k_item AS item_code, file_name, line_no,
        invoice_time_raw, customer_id, customer_name, phone_raw, seller, invoice_total_raw, item_name, quantity, loaded_on
        FROM store"""),
    "append_invoice_lines": _with(TRIAGE_CTES, """SELECT t.file_name, t.dropped_at,
        (SELECT count(*) FROM store s WHERE s.file_name = t.file_name AND s.dropped_at = t.dropped_at) AS added,
        (SELECT count(*) FROM loaded l WHERE l.file_name = t.file_name AND l.dropped_at = t.dropped_at AND coalesce(l.k_inv, '') <> '')
        - (SELECT count(*) FROM store s WHERE s.file_name = t.file_name AND s.dropped_at = t.dropped_at) AS skipped
        FROM triage t WHERE t.status = 'loaded'"""),
    "allocate_invoice_revenue": _with(REVENUE_CTES, "SELECT * FROM lines"),
    "build_master": _with(MASTER_CTES, """SELECT phone, phone_kind, lead_row_id, lead_date, appointment_date, invoice_id,
        item_code, invoice_date, revenue, segment, channel, product, product_group, is_entry_offer, days_to_order,
        bought_before_window, f1_inbox, f2_phone, f3_booked, f4_ordered, walkin_order, lead_count FROM master"""),
    "funnel_conversion": _with(MASTER_CTES, """, t AS (SELECT sum(f1_inbox) s1, sum(f2_phone) s2, sum(f3_booked) s3,
        sum(f4_ordered) s4, sum(revenue) rev, count(DISTINCT invoice_id) inv FROM master)
        SELECT o AS stage_order, stage, people,
          CASE WHEN prev > 0 THEN round_even(100.0 * people / prev, 1) END AS pct_of_previous,
          CASE WHEN s1 > 0 THEN round_even(100.0 * s4 / s1, 1) END AS close_rate, rev AS revenue, inv AS invoices
        FROM t, (VALUES (1, 'Có Inbox'), (2, 'Có SĐT'), (3, 'Có Đặt Lịch'), (4, 'Có Ra Đơn')) v(o, stage),
        LATERAL (SELECT CASE o WHEN 1 THEN s1 WHEN 2 THEN s2 WHEN 3 THEN s3 ELSE s4 END AS people,
                        CASE o WHEN 2 THEN s1 WHEN 3 THEN s2 WHEN 4 THEN s3 END AS prev)"""),
    "revenue_attribution": _with(MASTER_CTES, """, tot AS (SELECT sum(revenue) AS t FROM master)
        SELECT 'channel' AS dimension, channel AS value, sum(revenue) AS revenue,
               CASE WHEN (SELECT t FROM tot) > 0 THEN round_even(100.0 * sum(revenue) / (SELECT t FROM tot), 2) END AS share_pct
        FROM master GROUP BY channel
        UNION ALL
        SELECT 'segment', segment::VARCHAR, sum(revenue),
               CASE WHEN (SELECT t FROM tot) > 0 THEN round_even(100.0 * sum(revenue) / (SELECT t FROM tot), 2) END
        FROM master GROUP BY segment"""),
    "product_demand": _with(MASTER_CTES, """SELECT product, sum(f1_inbox) AS leads, sum(f4_ordered) AS buyers,
        sum(revenue) AS revenue FROM master GROUP BY product"""),
    "daily_channel_facts": _with(MASTER_CTES, """, a AS (SELECT lead_date AS day, channel, sum(f1_inbox) leads,
          sum(f2_phone) with_phone, sum(f3_booked) booked, sum(f4_ordered) buyers FROM master WHERE lead_date IS NOT NULL GROUP BY 1, 2),
        b AS (SELECT invoice_date AS day, channel, sum(revenue) revenue, count(DISTINCT invoice_id) invoices
          FROM master WHERE invoice_date IS NOT NULL GROUP BY 1, 2)
        SELECT coalesce(a.day, b.day) AS day, coalesce(a.channel, b.channel) AS channel, coalesce(leads, 0) leads,
          coalesce(with_phone, 0) with_phone, coalesce(booked, 0) booked, coalesce(buyers, 0) buyers,
          coalesce(revenue, 0) revenue, coalesce(invoices, 0) invoices
        FROM a FULL OUTER JOIN b ON a.day = b.day AND a.channel = b.channel"""),
}

_OFFER = "coalesce(regexp_matches(item_name, '(?i)GÓI TIẾT KIỆM|Xóa lần 01|CO2 Fractional'), false)"

CUSTOMER_CTES = MASTER_CTES + f""",
pay AS (SELECT * FROM lines WHERE phone IS NOT NULL AND revenue > 0),
firstline AS (
  SELECT phone, item_name AS first_item FROM (
    SELECT phone, item_name, row_number() OVER (PARTITION BY phone ORDER BY invoice_date, invoice_id, item_code) AS rn
    FROM pay) WHERE rn = 1),
cagg AS (
  SELECT phone, sum(revenue) AS revenue, count(DISTINCT invoice_id) AS invoices, min(invoice_date) AS first_purchase,
         max(invoice_date) AS last_purchase FROM pay GROUP BY phone),
mfirst AS (SELECT phone, channel, segment, CASE WHEN has_lead THEN source_n END AS source FROM master
           WHERE phone IS NOT NULL AND is_first),
customers AS (
  SELECT c.phone, c.revenue, c.invoices, c.first_purchase, c.last_purchase,
         date_diff('day', c.first_purchase, c.last_purchase) AS tenure_days, c.invoices > 1 AS is_repeat,
         c.first_purchase < DATE '2026-01-01' AS bought_before_window, strftime(c.first_purchase, '%Y-%m') AS cohort_month,
         round_even(c.revenue / c.invoices, 0)::BIGINT AS avg_order, f.first_item,
         coalesce(regexp_matches(f.first_item, '(?i)GÓI TIẾT KIỆM|Xóa lần 01|CO2 Fractional'), false) AS entered_by_offer,
         m.channel, m.segment, m.source,
         row_number() OVER (ORDER BY c.revenue, c.phone) AS r, count(*) OVER () AS n
  FROM cagg c JOIN firstline f USING (phone) LEFT JOIN mfirst m USING (phone)),
offer_lines AS (SELECT *, {_OFFER} AS is_offer FROM pay),
anchors AS (
  SELECT phone, invoice_date AS offer_date, item_name AS offer_item, revenue AS offer_revenue FROM (
    SELECT *, row_number() OVER (PARTITION BY phone ORDER BY invoice_date, invoice_id, item_code) AS rn
    FROM offer_lines WHERE is_offer) WHERE rn = 1),
follow AS (
  SELECT o.*, a.offer_date, date_diff('day', a.offer_date, o.invoice_date) AS gap
  FROM offer_lines o JOIN anchors a USING (phone) WHERE NOT o.is_offer AND o.invoice_date >= a.offer_date),
first_up AS (
  SELECT phone, gap AS days_to_upsell, item_name AS first_upsell_item FROM (
    SELECT *, row_number() OVER (PARTITION BY phone ORDER BY invoice_date, invoice_id, item_code) AS rn
    FROM follow WHERE gap >= 1) WHERE rn = 1),
offers AS (
  SELECT a.phone, a.offer_date, a.offer_item, a.offer_revenue,
         coalesce(bool_or(f.gap = 0), false) AS cross_sell,
         coalesce(sum(CASE WHEN f.gap = 0 THEN f.revenue END), 0) AS cross_sell_revenue,
         coalesce(bool_or(f.gap BETWEEN 1 AND 30), false) AS upsell_30d,
         coalesce(bool_or(f.gap BETWEEN 1 AND 60), false) AS upsell_60d,
         coalesce(bool_or(f.gap BETWEEN 1 AND 90), false) AS upsell_90d,
         coalesce(sum(CASE WHEN f.gap >= 1 THEN f.revenue END), 0) AS upsell_revenue,
         any_value(u.days_to_upsell) AS days_to_upsell, any_value(u.first_upsell_item) AS first_upsell_item
  FROM anchors a LEFT JOIN follow f USING (phone) LEFT JOIN first_up u USING (phone)
  GROUP BY a.phone, a.offer_date, a.offer_item, a.offer_revenue),
spend AS (
  SELECT row_id, m AS month, trim(channel) AS channel, coalesce(trim(ad_id), '') AS ad_id, {_amount("spend_raw")} AS spend
  FROM (SELECT *, CASE
      WHEN regexp_full_match(t, '[0-9]{{4}}[-/][0-9]{{1,2}}') THEN CASE WHEN regexp_extract(t, '[-/]([0-9]{{1,2}})$', 1)::INT BETWEEN 1 AND 12
        THEN regexp_extract(t, '^([0-9]{{4}})', 1) || '-' || lpad(regexp_extract(t, '[-/]([0-9]{{1,2}})$', 1)::INT::VARCHAR, 2, '0') END
      WHEN regexp_full_match(t, '[0-9]{{1,2}}[-/][0-9]{{4}}') THEN CASE WHEN regexp_extract(t, '^([0-9]{{1,2}})', 1)::INT BETWEEN 1 AND 12
        THEN regexp_extract(t, '([0-9]{{4}})$', 1) || '-' || lpad(regexp_extract(t, '^([0-9]{{1,2}})', 1)::INT::VARCHAR, 2, '0') END
      ELSE strftime({_date("t")}, '%Y-%m') END AS m
    FROM (SELECT *, trim(regexp_replace(coalesce(month_raw, ''), '{_WS}+', ' ', 'g')) AS t FROM ad_spend_raw))
  WHERE m IS NOT NULL AND coalesce(trim(channel), '') <> '' AND {_amount("spend_raw")} > 0)"""


def _ratio(num: str, den: str, digits: int, guard: str = "true") -> str:
    return f"(CASE WHEN ({den}) > 0 AND ({guard}) THEN round_even(({num})::DOUBLE / ({den}), {digits}) END)"


REFERENCE_SQL.update({
    "customer_lifetime_value": _with(CUSTOMER_CTES, """SELECT * EXCLUDE (r, n),
        CASE WHEN 3 * r <= n THEN 'low' WHEN 3 * r <= 2 * n THEN 'mid' ELSE 'high' END AS clv_tier FROM customers"""),
    "entry_offer_funnel": _with(CUSTOMER_CTES, "SELECT * FROM offers"),
    "clv_by_channel": _with(CUSTOMER_CTES, """SELECT channel, count(*) AS customers, sum(revenue) AS revenue,
        avg(revenue) AS mean_clv FROM customers WHERE channel IS NOT NULL GROUP BY channel"""),
    "entry_offer_by_service": _with(CUSTOMER_CTES, f"""SELECT offer_item, count(*) AS buyers,
        count(*) FILTER (WHERE cross_sell) AS cross_sells, count(*) FILTER (WHERE upsell_90d) AS upsells_90d,
        {_ratio("100.0 * count(*) FILTER (WHERE upsell_90d)", "count(*)", 1)} AS upsell_90d_pct,
        avg(days_to_upsell) AS mean_days_to_upsell, count(*) >= 20 AS rankable FROM offers GROUP BY offer_item"""),
    "revenue_scopes": _with(CUSTOMER_CTES, """SELECT 'in_window' AS scope, sum(revenue) AS revenue FROM master
        UNION ALL SELECT 'attributed', coalesce(sum(revenue), 0) FROM master WHERE lead_date IS NOT NULL
        UNION ALL SELECT 'customer_lifetime', coalesce(sum(revenue), 0) FROM customers
        UNION ALL SELECT 'closed_months', coalesce(sum(revenue), 0) FROM lines
          WHERE invoice_date >= DATE '2026-01-01' AND invoice_date < DATE '2026-07-01'"""),
    "cohort_summary": _with(CUSTOMER_CTES, f""", c AS (SELECT cohort_month AS month, count(*) customers,
          sum(revenue) revenue, count(*) FILTER (WHERE is_repeat) repeat_customers FROM customers GROUP BY 1),
        o AS (SELECT strftime(offer_date, '%Y-%m') AS month, count(*) offer_buyers,
          count(*) FILTER (WHERE upsell_90d) upsells_90d FROM offers GROUP BY 1)
        SELECT coalesce(c.month, o.month) AS month, coalesce(customers, 0) customers, coalesce(revenue, 0) revenue,
          coalesce(repeat_customers, 0) repeat_customers, coalesce(offer_buyers, 0) offer_buyers,
          coalesce(upsells_90d, 0) upsells_90d,
          {_ratio("100.0 * coalesce(upsells_90d, 0)", "coalesce(offer_buyers, 0)", 1)} AS upsell_90d_pct,
          date_diff('day', strptime(coalesce(c.month, o.month) || '-01', '%Y-%m-%d')::DATE, DATE '2026-07-31') < 90 AS immature
        FROM c FULL OUTER JOIN o ON c.month = o.month"""),
    "channel_performance": _with(CUSTOMER_CTES, f""", ls AS (
          SELECT strftime(lead_date, '%Y-%m') AS month, channel, sum(f1_inbox) leads, sum(f2_phone) with_phone,
                 sum(f3_booked) booked, sum(f4_ordered) buyers, sum(revenue) revenue
          FROM master WHERE lead_date IS NOT NULL GROUP BY 1, 2),
        sp AS (SELECT month, {_key("channel")} AS ck, sum(spend) AS spend FROM spend GROUP BY 1, 2),
        cc AS (SELECT channel, round_even(avg(revenue), 0) AS channel_clv FROM customers WHERE channel IS NOT NULL GROUP BY 1),
        j AS (SELECT ls.*, coalesce(sp.spend, 0) AS spend, cc.channel_clv FROM ls
              LEFT JOIN sp ON sp.month = ls.month AND sp.ck = {_key("ls.channel")} LEFT JOIN cc ON cc.channel = ls.channel)
        SELECT month, channel, leads, with_phone, booked, buyers, revenue, spend,
          {_ratio("spend", "leads", 0, "spend > 0")} AS cpl, {_ratio("spend", "buyers", 0, "spend > 0")} AS cac,
          {_ratio("revenue", "spend", 2, "spend > 0")} AS roas, {_ratio("100.0 * buyers", "leads", 2)} AS close_pct,
          channel_clv::DOUBLE AS channel_clv,
          {_ratio("channel_clv", _ratio("spend", "buyers", 0, "spend > 0"), 2, "spend > 0")} AS clv_to_cac FROM j"""),
    "kpi_scorecard": _with(CUSTOMER_CTES, f""", ls AS (SELECT * FROM master WHERE lead_date IS NOT NULL),
        t AS (SELECT 'TỔNG' AS scope, (SELECT sum(f1_inbox) FROM ls) leads, (SELECT sum(f2_phone) FROM ls) with_phone,
                (SELECT sum(f3_booked) FROM ls) booked, (SELECT sum(f4_ordered) FROM ls) buyers,
                (SELECT coalesce(sum(revenue), 0) FROM ls) attributed_revenue, (SELECT sum(revenue) FROM master) total_revenue,
                (SELECT coalesce(sum(spend), 0) FROM spend) spend, (SELECT avg(revenue) FROM customers) clv,
                (SELECT avg(is_repeat::INT) FROM customers) rep, (SELECT count(*) FROM offers) offer_buyers,
                (SELECT avg(cross_sell::INT) FROM offers) xs, (SELECT avg(upsell_90d::INT) FROM offers) u90),
        ch AS (SELECT channel AS scope, sum(f1_inbox) leads, sum(f2_phone) with_phone, sum(f3_booked) booked,
                 sum(f4_ordered) buyers, sum(revenue) attributed_revenue, NULL::BIGINT total_revenue,
                 coalesce((SELECT sum(spend) FROM spend s WHERE {_key("s.channel")} = {_key("ls.channel")}), 0) spend,
                 (SELECT avg(revenue) FROM customers c WHERE c.channel = ls.channel) clv,
                 (SELECT avg(is_repeat::INT) FROM customers c WHERE c.channel = ls.channel) rep,
                 NULL::BIGINT offer_buyers, NULL::DOUBLE xs, NULL::DOUBLE u90 FROM ls GROUP BY channel),
        u AS (SELECT * FROM t UNION ALL SELECT * FROM ch)
        SELECT scope, leads, with_phone, booked, buyers, {_ratio("100.0 * with_phone", "leads", 2)} phone_pct,
          {_ratio("100.0 * booked", "leads", 2)} booked_pct, {_ratio("100.0 * buyers", "leads", 2)} close_pct,
          attributed_revenue, total_revenue, spend, {_ratio("spend", "leads", 0, "spend > 0")} cpl,
          {_ratio("spend", "buyers", 0, "spend > 0")} cac, {_ratio("attributed_revenue", "spend", 2, "spend > 0")} roas,
          round_even(clv, 0) avg_clv, round_even(rep * 100, 2) repeat_pct, offer_buyers,
          CASE WHEN offer_buyers > 0 THEN round_even(xs * 100, 2) END cross_sell_pct,
          CASE WHEN offer_buyers > 0 THEN round_even(u90 * 100, 2) END upsell_90d_pct FROM u"""),
})

DATED_LEADS_CTE = f"""
dl AS (SELECT *, CASE WHEN {_trim("coalesce(lead_date_raw, '')")} = '' THEN DATE '2026-01-01' ELSE {_date("lead_date_raw")} END AS lead_date,
         {_date("appointment_date_raw")} AS appt FROM lead_rows)"""

REFERENCE_SQL.update({
    "dq_source_presence": _with(REVENUE_CTES + "," + STAGED_CTES, """SELECT 'leads_present' AS check_name,
        CASE WHEN count(*) = 0 THEN 'FAIL' ELSE 'OK' END AS status, count(*)::DOUBLE AS metric FROM staged
        UNION ALL SELECT 'invoices_present', CASE WHEN count(*) = 0 THEN 'FAIL' ELSE 'OK' END, count(*)::DOUBLE FROM lines"""),
    "dq_lead_dates": _with(DATED_LEADS_CTE, f""", early AS (SELECT lead_date, count(*) c FROM dl
          WHERE lead_date < DATE '2026-01-01' GROUP BY 1)
        SELECT 'leads_before_window' AS check_name, 'WARN' AS status, sum(c)::DOUBLE AS metric,
               strftime(arg_min(lead_date, (-c, lead_date)), '%Y-%m-%d') AS value FROM early HAVING count(*) > 0
        UNION ALL SELECT 'dates_out_of_range', CASE WHEN count(*) > 0 THEN 'WARN' ELSE 'OK' END, count(*)::DOUBLE,
               count(*)::VARCHAR FROM dl WHERE lead_date NOT BETWEEN DATE '2025-01-01' AND DATE '2027-12-31'
        UNION ALL SELECT 'dates_unreadable', CASE WHEN count(*) > 0 THEN 'WARN' ELSE 'OK' END, count(*)::DOUBLE,
               count(*)::VARCHAR FROM dl WHERE lead_date_raw IS NOT NULL AND lead_date IS NULL"""),
    "dq_appointment_before_lead": _with(DATED_LEADS_CTE, """, a AS (SELECT count(*) AS b,
          count(*) FILTER (WHERE appt < lead_date) AS n FROM dl WHERE lead_date IS NOT NULL AND appt IS NOT NULL)
        SELECT 'appointment_before_lead' AS check_name,
          CASE WHEN b > 0 AND n / b >= 0.05 THEN 'FAIL' WHEN n > 0 THEN 'WARN' ELSE 'OK' END AS status,
          CASE WHEN b > 0 THEN n / b ELSE 0.0 END AS metric, n::VARCHAR || '/' || b::VARCHAR AS value FROM a"""),
    "dq_fix_list": _with(DATED_LEADS_CTE, """SELECT row_id, lead_date_raw, customer_name, phone_raw, 'ngày nghi sai' AS reason
        FROM dl WHERE (lead_date_raw IS NOT NULL AND lead_date IS NULL AND trim(lead_date_raw) <> '')
          OR lead_date NOT BETWEEN DATE '2025-01-01' AND DATE '2027-12-31' OR lead_date < DATE '2026-01-01'
        UNION ALL SELECT row_id, lead_date_raw, customer_name, phone_raw, 'ngày hẹn sớm hơn ngày lead' FROM dl
        WHERE appt < lead_date"""),
    "dq_day_month_swap": _with(STAGED_CTES, """, m AS (SELECT strftime(lead_date, '%Y-%m') AS month, count(*) c,
          max(day(lead_date)) md FROM staged WHERE lead_date IS NOT NULL GROUP BY 1),
        s AS (SELECT month FROM m WHERE month <> '2026-07' AND c >= 5 AND md <= 12)
        SELECT 'day_month_swap' AS check_name, CASE WHEN count(*) >= 2 THEN 'FAIL' ELSE 'OK' END AS status,
          count(*)::DOUBLE AS metric, CASE WHEN count(*) > 0 THEN string_agg(month, ', ' ORDER BY month) ELSE 'none' END AS value
        FROM s"""),
    "dq_phone_quality": _with(STAGED_CTES, """SELECT 'phones_invalid' AS check_name,
          CASE WHEN count(*) FILTER (WHERE phone_kind = 'invalid') > 0 THEN 'WARN' ELSE 'OK' END AS status,
          (count(*) FILTER (WHERE phone_kind = 'invalid'))::DOUBLE AS metric FROM staged
        UNION ALL SELECT 'phones_usable_pct', 'OK', CASE WHEN count(*) > 0 THEN round_even(100.0 * count(*) FILTER
          (WHERE phone_kind NOT IN ('empty', 'invalid')) / count(*), 1) ELSE 0.0 END FROM staged"""),
    "dq_missing_months": _with(REVENUE_CTES, """, span AS (SELECT min(invoice_date) lo, max(invoice_date) hi FROM lines),
        months AS (SELECT strftime(d, '%Y-%m') AS month FROM span, generate_series(date_trunc('month', lo),
          date_trunc('month', hi), INTERVAL 1 MONTH) g(d) WHERE lo IS NOT NULL),
        miss AS (SELECT month FROM months WHERE month NOT IN (SELECT DISTINCT strftime(invoice_date, '%Y-%m') FROM lines)
          AND month <> '2025-12')
        SELECT 'invoice_month_gaps' AS check_name,
          CASE WHEN (SELECT lo FROM span) IS NULL OR count(*) > 0 THEN 'FAIL' ELSE 'OK' END AS status,
          count(*)::DOUBLE AS metric FROM miss"""),
    "dq_freshness": _with(REVENUE_CTES, """SELECT 'invoice_freshness' AS check_name,
          CASE WHEN date_diff('day', max(invoice_date), DATE '2026-07-31') > 3 THEN 'WARN' ELSE 'OK' END AS status,
          date_diff('day', max(invoice_date), DATE '2026-07-31')::DOUBLE AS metric FROM lines HAVING max(invoice_date) IS NOT NULL"""),
    "dq_conservation": _with(MASTER_CTES, """, s AS (SELECT count(DISTINCT invoice_id) i, coalesce(sum(revenue), 0) r
          FROM lines WHERE invoice_date >= DATE '2026-01-01'),
        m AS (SELECT count(DISTINCT invoice_id) i, coalesce(sum(revenue), 0) r FROM master)
        SELECT 'invoices_conserved' AS check_name, CASE WHEN m.i = s.i THEN 'OK' ELSE 'FAIL' END AS status,
          m.i::DOUBLE AS metric FROM m, s
        UNION ALL SELECT 'revenue_conserved', CASE WHEN m.r = s.r THEN 'OK' ELSE 'FAIL' END, m.r::DOUBLE FROM m, s"""),
    "dq_funnel_integrity": _with(MASTER_CTES, """, p AS (SELECT phone, greatest(sum(f1_inbox), sum(f2_phone),
          sum(f3_booked), sum(f4_ordered)) g FROM master WHERE phone IS NOT NULL GROUP BY phone),
        t AS (SELECT sum(f1_inbox) a, sum(f2_phone) b, sum(f3_booked) c, sum(f4_ordered) d FROM master)
        SELECT 'funnel_no_double_count' AS check_name, CASE WHEN coalesce(max(g), 0) > 1 THEN 'FAIL' ELSE 'OK' END AS status,
          coalesce(max(g), 0)::DOUBLE AS metric FROM p
        UNION ALL SELECT 'funnel_narrows', CASE WHEN (b > a)::INT + (c > b)::INT + (d > c)::INT > 0 THEN 'FAIL' ELSE 'OK' END,
          ((b > a)::INT + (c > b)::INT + (d > c)::INT)::DOUBLE FROM t"""),
    "dq_segment_exhaustive": _with(MASTER_CTES, """SELECT 'segments_exhaustive' AS check_name,
          CASE WHEN count(*) FILTER (WHERE segment = -1) > 0 THEN 'FAIL' ELSE 'OK' END AS status,
          (count(*) FILTER (WHERE segment = -1))::DOUBLE AS metric FROM master"""),
    "dq_source_catalog": f"""WITH s AS (SELECT source, {_key("source")} IN (SELECT wrong FROM label_aliases) AS known
          FROM lead_rows WHERE source IS NOT NULL),
        u AS (SELECT DISTINCT source FROM s WHERE NOT known ORDER BY source LIMIT 5)
        SELECT 'sources_in_catalog' AS check_name,
          CASE WHEN round_even(100.0 * count(*) FILTER (WHERE known) / count(*), 1) < 98.0 THEN 'WARN' ELSE 'OK' END AS status,
          round_even(100.0 * count(*) FILTER (WHERE known) / count(*), 1) AS metric,
          coalesce((SELECT string_agg(source, ' | ' ORDER BY source) FROM u), '') AS value
        FROM s HAVING count(*) > 0""",
    "dq_spend_coverage": _with(CUSTOMER_CTES, f""", n AS (SELECT count(*) c FROM spend),
        unk AS (SELECT DISTINCT {_key("channel")} k FROM spend WHERE {_key("channel")} NOT IN
          (SELECT {_key("value")} FROM catalog_values WHERE field = 'channel')),
        unc AS (SELECT DISTINCT strftime(lead_date, '%Y-%m') m FROM master WHERE lead_date IS NOT NULL
          AND strftime(lead_date, '%Y-%m') NOT IN (SELECT month FROM spend))
        SELECT 'spend_present' AS check_name, 'WARN' AS status, 0.0 AS metric FROM n WHERE c = 0
        UNION ALL SELECT 'spend_channels_known', CASE WHEN count(*) > 0 THEN 'WARN' ELSE 'OK' END, count(*)::DOUBLE
          FROM unk HAVING (SELECT c FROM n) > 0
        UNION ALL SELECT 'spend_months_covered', CASE WHEN count(*) > 0 THEN 'WARN' ELSE 'OK' END, count(*)::DOUBLE
          FROM unc HAVING (SELECT c FROM n) > 0"""),
    "dq_drift": _with(REVENUE_CTES + "," + STAGED_CTES, """, base AS (SELECT check_name, arg_max(metric, run_at) AS b
          FROM dq_history WHERE check_name IN ('drift_lead_count', 'drift_closed_revenue') AND metric IS NOT NULL
          AND NOT isnan(metric) GROUP BY check_name),
        cur AS (SELECT 'drift_lead_count' AS check_name, (SELECT count(*) FROM staged)::DOUBLE AS c
          UNION ALL SELECT 'drift_closed_revenue', (SELECT coalesce(sum(revenue), 0) FROM lines
          WHERE invoice_date >= DATE '2026-01-01' AND invoice_date < DATE '2026-07-01')::DOUBLE)
        SELECT cur.check_name, CASE WHEN b IS NULL THEN 'WARN'
            WHEN cur.check_name = 'drift_lead_count' AND c < b THEN 'FAIL'
            WHEN cur.check_name = 'drift_closed_revenue' AND b <> 0 AND abs(c - b) / b > 0.01 THEN 'FAIL'
            ELSE 'OK' END AS status, c AS metric FROM cur LEFT JOIN base USING (check_name)"""),
})

_CATALOG_COLS = [("source", "source"), ("product_group_raw", "product_group"), ("message_type", "message_type"),
                 ("chat_page", "chat_page"), ("interaction_status", "interaction_status"), ("status", "status"),
                 ("no_phone_reason", "no_phone_reason")]


def _BLANK(c: str) -> str:
    return f"({_trim(f'coalesce({c}, chr(32))')} = '')"


def _ISO(c: str) -> str:
    t = _trim(f"coalesce({c}, chr(32))")
    return f"(CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime({_trim(c)}, '%Y-%m-%d')::DATE END)"


def _APPT(s: str) -> str:
    return f"({_key(s)} LIKE '%ĐẶT HẸN%' OR {_key(s)} LIKE '%ĐÃ LÀM DV%' OR {_key(s)} LIKE '%DỜI LỊCH%')"


VALIDATE_SQL = f"""WITH cat AS (SELECT DISTINCT field, {_key("value")} AS k FROM catalog_values),
{_phone_map("sp", "SELECT phone_raw FROM lead_submissions")},
v AS (SELECT s.*, sp.phone,
        NOT {_BLANK("s.no_phone_reason")} AS has_reason,
        {_ISO("s.lead_date_raw")} AS lead_iso, {_ISO("s.appointment_date_raw")} AS appt_iso,
        (NOT {_BLANK("s.appointment_date_raw")} OR NOT {_BLANK("s.appointment_time")} OR {_APPT("s.interaction_status")}
         OR {_APPT("s.status")}) AS has_appt
      FROM lead_submissions s LEFT JOIN sp ON s.phone_raw IS NOT DISTINCT FROM sp.phone_raw)
SELECT row_id, phone, list_filter([
  {", ".join(f"CASE WHEN {_BLANK(c)} THEN 'REQUIRED:{c}' END" for c in ["customer_name", "source", "product_group_raw", "message_type", "chat_page"])},
  CASE WHEN NOT {_BLANK("phone_raw")} AND phone IS NULL THEN 'PHONE_INVALID:phone_raw'
       WHEN phone IS NOT NULL AND has_reason THEN 'PHONE_REASON_CONFLICT:no_phone_reason'
       WHEN phone IS NULL AND NOT has_reason THEN 'PHONE_OR_REASON_REQUIRED:phone_raw' END,
  {", ".join(f"CASE WHEN NOT {_BLANK(c)} AND {_key(c)} NOT IN (SELECT k FROM cat WHERE field = '{f}') THEN 'CATALOG_MISMATCH:{c}' END" for c, f in _CATALOG_COLS)},
  CASE WHEN lead_iso IS NULL THEN 'LEAD_DATE_INVALID:lead_date_raw' END,
  CASE WHEN has_appt AND phone IS NULL THEN 'PHONE_REQUIRED_FOR_APPOINTMENT:phone_raw' END,
  CASE WHEN has_appt AND appt_iso IS NULL THEN 'APPOINTMENT_DATE_REQUIRED:appointment_date_raw'
       WHEN has_appt AND lead_iso IS NOT NULL AND appt_iso < lead_iso THEN 'APPOINTMENT_BEFORE_LEAD:appointment_date_raw' END,
  CASE WHEN has_appt AND NOT regexp_full_match({_trim("coalesce(appointment_time, '')")}, '([01][0-9]|2[0-3]):[0-5][0-9]')
       THEN 'APPOINTMENT_TIME_REQUIRED:appointment_time' END], lambda x: x IS NOT NULL) AS errors
FROM v"""

_FP = "md5(concat_ws(chr(31), " + ", ".join(f"coalesce({{p}}{c}, '')" for c in _LEAD_FIELDS) + "))"
STORED_CTE = """stored AS (SELECT * FROM lead_rows WHERE lead_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY lead_id ORDER BY row_id DESC) = 1)"""

REFERENCE_SQL.update({
    "first_touch_leads": _with(MASTER_CTES, """SELECT phone, row_id, lead_date, source_n AS source, chat_page, interest,
        product_group FROM ft"""),
    "first_appointments": _with(MASTER_CTES, "SELECT * FROM appts"),
    "join_journeys": _with(MASTER_CTES, """SELECT phone, lead_row_id, lead_date, appointment_date, invoice_id, item_code,
        invoice_date, revenue, has_lead, has_appointment, has_invoice FROM journeys"""),
    "days_to_order": _with(MASTER_CTES, """SELECT phone, invoice_id, item_code, CASE WHEN invoice_date IS NOT NULL AND
        lead_date IS NOT NULL THEN greatest(date_diff('day', lead_date, invoice_date), 0)::DOUBLE END AS days_to_order
        FROM journeys"""),
    "flag_prior_buyers": _with(MASTER_CTES, """SELECT phone, invoice_id, item_code,
        phone IN (SELECT phone FROM prior) AS bought_before_window FROM journeys"""),
    "funnel_flags": _with(MASTER_CTES, """SELECT phone, lead_row_id, invoice_id, item_code, f1_inbox, f2_phone, f3_booked,
        f4_ordered, walkin_order, lead_count FROM master"""),
    "monthly_ingest_log": _with(TRIAGE_CTES, f""", dl AS (SELECT *, {_date("invoice_time_raw")} AS d FROM loaded),
        pi AS (SELECT file_name, dropped_at, strftime(d, '%Y-%m') AS month, NULLIF(k_inv, '') AS inv,
                 arg_min({_amount("invoice_total_raw")}, line_no) AS total FROM dl WHERE d IS NOT NULL GROUP BY ALL),
        pm AS (SELECT file_name, dropped_at, month, count(inv) AS invoices,
                 coalesce(sum(total) FILTER (WHERE inv IS NOT NULL), 0) AS revenue FROM pi GROUP BY ALL)
        SELECT month, arg_max(invoices, (dropped_at, file_name)) AS invoices, arg_max(revenue, (dropped_at, file_name)) AS revenue,
          CAST(max(dropped_at) + INTERVAL 7 HOUR AS DATE) AS loaded_on, arg_max(file_name, (dropped_at, file_name)) AS file_name
        FROM pm GROUP BY month"""),
    "file_coverage_warnings": _with(TRIAGE_CTES, f""", dl AS (SELECT file_name, dropped_at, {_date("invoice_time_raw")} AS d
          FROM loaded), s AS (SELECT file_name, dropped_at, min(d) lo, max(d) hi, list(DISTINCT strftime(d, '%Y-%m')) ms
          FROM dl WHERE d IS NOT NULL GROUP BY ALL)
        SELECT file_name, dropped_at, hi AS newest_date,
          date_diff('day', hi, CAST(dropped_at + INTERVAL 7 HOUR AS DATE)) > 8 AS stale,
          list_sort(list_filter([strftime(x, '%Y-%m') for x in generate_series(date_trunc('month', lo), date_trunc('month', hi),
            INTERVAL 1 MONTH)], lambda m: NOT list_contains(ms, m))) AS empty_months FROM s"""),
    "validate_submissions": VALIDATE_SQL.replace("SELECT row_id, phone, list_filter(",
                                                 "SELECT row_id, phone, errors, len(errors) = 0 AS ok FROM (SELECT row_id, phone, list_filter(") + ")",
    "diff_lead_versions": f"""WITH {STORED_CTE}
        SELECT s.row_id, {_FP.format(p="t.")} AS checksum_before, {_FP.format(p="s.")} AS checksum_after,
          list_filter([{", ".join(f"CASE WHEN coalesce(t.{c}, '') <> coalesce(s.{c}, '') THEN '{c}' END" for c in _LEAD_FIELDS)}],
            lambda x: x IS NOT NULL) AS changed_fields
        FROM lead_submissions s JOIN stored t ON t.lead_id = s.lead_id""",
    "resolve_revisions": f"""WITH {STORED_CTE}
        SELECT s.row_id, s.lead_id, CASE WHEN t.row_id IS NULL THEN 'APPEND'
          WHEN trim(coalesce(s.base_checksum, '')) <> '' AND trim(s.base_checksum) <> {_FP.format(p="t.")} THEN 'CONFLICT'
          WHEN coalesce(s.revision, 0) <= coalesce(t.revision, 0) THEN 'IGNORE' ELSE 'UPDATE' END AS action
        FROM lead_submissions s LEFT JOIN stored t ON t.lead_id = s.lead_id WHERE trim(coalesce(s.lead_id, '')) <> ''""",
    "audit_direct_edits": f"""SELECT row_id, CASE WHEN {_BLANK("lead_date_raw")} THEN '31/07/2026' ELSE lead_date_raw END AS lead_date_raw,
        {_BLANK("lead_date_raw")} AS dated, {_BLANK("phone_raw")} AND (NOT {_BLANK("appointment_date_raw")} OR {_APPT("status")}) AS needs_phone
        FROM lead_rows""",
    "agent_work_queue": """SELECT row_id, agent_id, lead_id, upper(trim(coalesce(sync_status, ''))) AS sync_status
        FROM lead_submissions WHERE CAST(created_at + INTERVAL 7 HOUR AS DATE) = DATE '2026-07-31'
        OR CAST(updated_at + INTERVAL 7 HOUR AS DATE) = DATE '2026-07-31'
        OR upper(trim(coalesce(sync_status, ''))) IN ('DRAFT', 'READY', 'ERROR', 'CONFLICT')""",
    "contact_drop_ingest": "WITH " + _phone_map("cp", "SELECT phone_raw FROM chat_contacts") + f""",
        c AS (SELECT c.*, cp.phone, try_strptime({_trim("c.loaded_on")}, '%d/%m/%Y')::DATE AS ld FROM chat_contacts c
              LEFT JOIN cp ON c.phone_raw IS NOT DISTINCT FROM cp.phone_raw)
        SELECT phone, row_id, customer_name, page, contact_date, ld AS loaded_on FROM c WHERE phone IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY phone ORDER BY ld IS NULL, ld, row_id) = 1""",
    "backfill_phones": _with(STAGED_CTES + ",\n" + _phone_map("cp", "SELECT phone_raw FROM chat_contacts"), f""",
        lk AS (SELECT row_id, NULLIF(lower(trim(regexp_replace(coalesce(customer_name, ''), '{_WS}+', ' ', 'g'))), '') AS k
               FROM staged WHERE phone IS NULL),
        ck AS (SELECT NULLIF(lower(trim(regexp_replace(coalesce(c.customer_name, ''), '{_WS}+', ' ', 'g'))), '') AS k, cp.phone
               FROM chat_contacts c JOIN cp ON c.phone_raw IS NOT DISTINCT FROM cp.phone_raw WHERE cp.phone IS NOT NULL),
        cc AS (SELECT k, count(*) n, min(phone) p FROM ck WHERE k IS NOT NULL GROUP BY k),
        lc AS (SELECT k, count(*) n FROM lk WHERE k IS NOT NULL GROUP BY k)
        SELECT lk.row_id, CASE WHEN lk.k IS NULL THEN 'no_name' WHEN lc.n > 1 THEN 'ambiguous_lead'
          WHEN cc.n > 1 THEN 'ambiguous_contact' WHEN cc.n IS NULL THEN 'not_found' ELSE 'filled' END AS outcome,
          CASE WHEN lk.k IS NOT NULL AND lc.n = 1 AND cc.n = 1 THEN cc.p END AS phone_backfilled
        FROM lk LEFT JOIN lc USING (k) LEFT JOIN cc USING (k)"""),
})

REFERENCE_SQL.update({
    "funnel_daily": _with(MASTER_CTES, """, a AS (SELECT lead_date AS day, channel, sum(f1_inbox) l, sum(f2_phone) p,
          sum(f3_booked) b, sum(f4_ordered) o FROM master WHERE lead_date IS NOT NULL GROUP BY 1, 2),
        i AS (SELECT DISTINCT invoice_date AS day, channel FROM master WHERE invoice_date IS NOT NULL),
        f AS (SELECT coalesce(a.day, i.day) AS day, coalesce(a.channel, i.channel) AS channel, coalesce(l, 0) l,
          coalesce(p, 0) p, coalesce(b, 0) b, coalesce(o, 0) o FROM a FULL OUTER JOIN i ON a.day = i.day AND a.channel = i.channel)
        SELECT day, channel, 'Có Inbox' AS stage, 1 AS stage_order, l AS people FROM f
        UNION ALL SELECT day, channel, 'Có SĐT', 2, p FROM f UNION ALL SELECT day, channel, 'Có Đặt Lịch', 3, b FROM f
        UNION ALL SELECT day, channel, 'Có Ra Đơn', 4, o FROM f"""),
    "dq_run_health": """WITH last AS (SELECT max(run_at) AS r FROM dq_history),
        runs AS (SELECT h.* FROM dq_history h, last WHERE h.run_at = last.r),
        t AS (SELECT max(CASE WHEN check_name = 'run_time' THEN TRY_CAST(value AS TIMESTAMPTZ) END) AS last_run,
                list_sort(list_distinct(list(check_name) FILTER (WHERE status = 'FAIL'))) AS failed FROM runs)
        SELECT CASE WHEN last_run IS NULL THEN 'NO_RUN_TIME'
            WHEN epoch(TIMESTAMPTZ '2026-07-31 08:00:00+07:00') - epoch(last_run) > 26 * 3600 THEN 'STALE'
            WHEN len(coalesce(failed, [])) > 0 THEN 'FAILED' ELSE 'OK' END AS status,
          (epoch(TIMESTAMPTZ '2026-07-31 08:00:00+07:00') - epoch(last_run)) / 3600.0 AS hours_since FROM t""",
    "append_contacts": "WITH " + _phone_map("cp", "SELECT phone_raw FROM chat_contacts") + f""",
        c AS (SELECT c.row_id, cp.phone, try_strptime({_trim("c.loaded_on")}, '%d/%m/%Y')::DATE AS ld FROM chat_contacts c
              LEFT JOIN cp ON c.phone_raw IS NOT DISTINCT FROM cp.phone_raw),
        firsts AS (SELECT * FROM c WHERE phone IS NOT NULL
              QUALIFY row_number() OVER (PARTITION BY phone ORDER BY ld IS NULL, ld, row_id) = 1)
        SELECT b.ld AS loaded_on, (SELECT count(*) FROM firsts f WHERE f.ld IS NOT DISTINCT FROM b.ld) AS added,
          count(b.phone) - (SELECT count(*) FROM firsts f WHERE f.ld IS NOT DISTINCT FROM b.ld) AS skipped
        FROM c b GROUP BY b.ld""",
    "agent_roster": """WITH reg AS (SELECT agent_id, agent, upper(trim(coalesce(active, ''))) = 'TRUE' AS active, true AS registered
          FROM sales_agents WHERE trim(coalesce(agent_id, '')) <> ''),
        names AS (SELECT DISTINCT trim(n) AS agent FROM lead_rows, unnest(string_split(agent, ',')) t(n) WHERE trim(n) <> ''),
        slugs AS (SELECT agent, regexp_replace(regexp_replace(replace(strip_accents(lower(agent)), 'đ', 'd'), '[^a-z0-9]+', '_', 'g'),
          '^_+|_+$', '', 'g') AS agent_id FROM names)
        SELECT agent_id, agent, active, registered FROM reg
        UNION ALL SELECT agent_id, min(agent), false, false FROM slugs WHERE agent_id <> ''
          AND agent_id NOT IN (SELECT agent_id FROM reg) GROUP BY agent_id""",
})

_BACKFILL_CTES = "\n" + _phone_map("cp", "SELECT phone_raw FROM chat_contacts") + f""",
lk AS (SELECT row_id, NULLIF(lower(trim(regexp_replace(coalesce(customer_name, ''), '{_WS}+', ' ', 'g'))), '') AS k
       FROM staged0 WHERE phone IS NULL),
ck AS (SELECT NULLIF(lower(trim(regexp_replace(coalesce(c.customer_name, ''), '{_WS}+', ' ', 'g'))), '') AS k, cp.phone
       FROM chat_contacts c JOIN cp ON c.phone_raw IS NOT DISTINCT FROM cp.phone_raw WHERE cp.phone IS NOT NULL),
cc AS (SELECT k, count(*) n, min(phone) p FROM ck WHERE k IS NOT NULL GROUP BY k),
lc AS (SELECT k, count(*) n FROM lk WHERE k IS NOT NULL GROUP BY k),
bf AS (SELECT lk.row_id, CASE WHEN lk.k IS NULL THEN 'no_name' WHEN lc.n > 1 THEN 'ambiguous_lead'
          WHEN cc.n > 1 THEN 'ambiguous_contact' WHEN cc.n IS NULL THEN 'not_found' ELSE 'filled' END AS outcome,
          CASE WHEN lk.k IS NOT NULL AND lc.n = 1 AND cc.n = 1 THEN cc.p END AS pb
       FROM lk LEFT JOIN lc USING (k) LEFT JOIN cc USING (k)),
staged AS (SELECT s.* REPLACE (coalesce(s.phone, bf.pb) AS phone,
          CASE WHEN bf.pb IS NULL THEN s.phone_kind WHEN starts_with(bf.pb, '+') THEN 'intl' ELSE 'vn' END AS phone_kind)
       FROM staged0 s LEFT JOIN bf USING (row_id))"""

_MASTER_REST = MASTER_CTES[len(REVENUE_CTES + "," + STAGED_CTES):]
BACKFILLED_MASTER_CTES = (REVENUE_CTES + "," + STAGED_CTES.replace("\nstaged AS (", "\nstaged0 AS (") + ","
                          + _BACKFILL_CTES + _MASTER_REST)

# The report's checks in order; each SELECT yields (check_name, status, metric) rows in its own order.
_REPORT_PARTS = ["dq_source_presence", "dq_lead_dates", "dq_appointment_before_lead", "dq_day_month_swap",
                 "dq_phone_quality", "dq_missing_months", "dq_freshness", "dq_conservation", "dq_funnel_integrity",
                 "dq_segment_exhaustive", "dq_source_catalog", "dq_spend_coverage", "dq_drift"]
_ROW_ORDER = {"leads_present": 1, "invoices_present": 2, "leads_before_window": 1, "dates_out_of_range": 2,
              "dates_unreadable": 3, "phones_invalid": 1, "phones_usable_pct": 2, "invoices_conserved": 1,
              "revenue_conserved": 2, "funnel_no_double_count": 1, "funnel_narrows": 2, "spend_present": 1,
              "spend_channels_known": 2, "spend_months_covered": 3, "drift_lead_count": 1, "drift_closed_revenue": 2}


def _report_sql() -> str:
    parts = []
    for i, name in enumerate(_REPORT_PARTS, start=1):
        parts.append(f"SELECT {i} AS c, check_name, status, metric FROM ({REFERENCE_SQL[name]})")
    order = " ".join(f"WHEN '{k}' THEN {v}" for k, v in _ROW_ORDER.items())
    body = "\nUNION ALL\n".join(parts)
    return f"""SELECT (row_number() OVER (ORDER BY c, CASE check_name {order} ELSE 1 END) + 1)::INT AS seq,
        check_name, status, metric FROM ({body})
        UNION ALL SELECT 1, 'run_time', 'OK', NULL"""


REFERENCE_SQL.update({
    "backfilled_master": _with(BACKFILLED_MASTER_CTES, """SELECT phone, lead_row_id, invoice_id, item_code, segment,
        channel, revenue, f1_inbox, f2_phone, f3_booked, f4_ordered FROM master"""),
    "backfill_stats": _with(STAGED_CTES.replace("\nstaged AS (", "\nstaged0 AS (") + "," + _BACKFILL_CTES, """SELECT
        (SELECT count(*) FROM cp JOIN chat_contacts c ON c.phone_raw IS NOT DISTINCT FROM cp.phone_raw WHERE cp.phone IS NOT NULL) AS contacts,
        count(*) AS missing, count(*) FILTER (WHERE outcome = 'no_name') AS no_name,
        count(*) FILTER (WHERE outcome = 'ambiguous_lead') AS ambiguous_lead,
        count(*) FILTER (WHERE outcome = 'ambiguous_contact') AS ambiguous_contact,
        count(*) FILTER (WHERE outcome = 'not_found') AS not_found, count(*) FILTER (WHERE outcome = 'filled') AS filled,
        CASE WHEN count(*) > 0 THEN round_even(100.0 * count(*) FILTER (WHERE outcome = 'filled') / count(*), 1) ELSE 0.0 END AS fill_pct
        FROM bf"""),
})
REFERENCE_SQL["dq_report"] = _report_sql()

_NORMALIZED_SUBMISSIONS = f"""al AS (SELECT wrong, min("right") AS r FROM label_aliases GROUP BY wrong),
ns AS (SELECT l.* REPLACE (coalesce(a1.r, l.source) AS source, coalesce(a2.r, l.product_group_raw) AS product_group_raw,
         coalesce(a3.r, l.interaction_status) AS interaction_status, coalesce(a4.r, l.status) AS status)
       FROM lead_submissions l LEFT JOIN al a1 ON a1.wrong = {_key("l.source")}
       LEFT JOIN al a2 ON a2.wrong = {_key("l.product_group_raw")} LEFT JOIN al a3 ON a3.wrong = {_key("l.interaction_status")}
       LEFT JOIN al a4 ON a4.wrong = {_key("l.status")}
       WHERE upper(trim(coalesce(l.sync_status, ''))) IN ('DRAFT', 'ERROR')),"""

REFERENCE_SQL.update({
    "clv_tiers": _with(CUSTOMER_CTES, """SELECT phone, CASE WHEN 3 * r <= n THEN 'low' WHEN 3 * r <= 2 * n THEN 'mid'
        ELSE 'high' END AS clv_tier FROM customers"""),
    "submit_drafts": "WITH " + _NORMALIZED_SUBMISSIONS + STAGED_CTES + ",\n" + VALIDATE_SQL[len("WITH "):].replace(
        "FROM lead_submissions s LEFT JOIN sp", "FROM ns s LEFT JOIN sp").replace(
        "SELECT row_id, phone, list_filter(", ", vr AS (SELECT row_id, phone, lead_iso, lead_id, duplicate_reason, revision, synced_revision, list_filter(")
        + f"""),
        dup AS (SELECT vr.row_id, min(coalesce(e.lead_id, '')) AS dup_of FROM vr JOIN staged e
                ON e.phone = vr.phone AND e.lead_date = vr.lead_iso AND coalesce(e.lead_id, '') <> coalesce(vr.lead_id, '')
                WHERE len(vr.errors) = 0 GROUP BY vr.row_id)
        SELECT vr.row_id,
          CASE WHEN len(errors) = 0 AND (dup_of IS NULL OR NOT {_BLANK("duplicate_reason")}) THEN 'READY' ELSE 'ERROR' END AS sync_status,
          CASE WHEN len(errors) = 0 AND (dup_of IS NULL OR NOT {_BLANK("duplicate_reason")})
               THEN greatest(coalesce(revision, 0), coalesce(synced_revision, 0)) + 1 ELSE revision END AS revision,
          CASE WHEN len(errors) > 0 THEN array_to_string(list_transform(errors, lambda e: replace(e, ':', ': ')), ' | ')
               WHEN dup_of IS NOT NULL AND {_BLANK("duplicate_reason")} THEN 'DUPLICATE_REASON_REQUIRED: duplicate_reason' END AS error
        FROM vr LEFT JOIN dup USING (row_id)""",
})

_DROP_MONTHS = f""", dl AS (SELECT *, {_date("invoice_time_raw")} AS d FROM loaded),
        pi AS (SELECT file_name, dropped_at, strftime(d, '%Y-%m') AS month, NULLIF(k_inv, '') AS inv,
                 arg_min({_amount("invoice_total_raw")}, line_no) AS total FROM dl WHERE d IS NOT NULL GROUP BY ALL),
        pm AS (SELECT file_name, dropped_at, month, count(inv) AS invoices FROM pi GROUP BY ALL)"""

REFERENCE_SQL.update({
    "quiet_day_runs": _with(TRIAGE_CTES, f""", dl AS (SELECT DISTINCT file_name, dropped_at, {_date("invoice_time_raw")} AS d
          FROM loaded), act AS (SELECT * FROM dl WHERE d IS NOT NULL),
        span AS (SELECT file_name, dropped_at, min(d) lo, max(d) hi FROM act GROUP BY ALL),
        days AS (SELECT s.file_name, s.dropped_at, g.day::DATE AS day FROM span s, generate_series(s.lo, s.hi, INTERVAL 1 DAY) g(day)),
        quiet AS (SELECT * FROM days q WHERE q.day NOT BETWEEN DATE '2026-02-17' AND DATE '2026-02-20'
          AND NOT EXISTS (SELECT 1 FROM act a WHERE a.file_name = q.file_name AND a.dropped_at = q.dropped_at AND a.d = q.day)),
        isl AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY file_name, dropped_at ORDER BY day) AS INTEGER) AS g FROM quiet)
        SELECT file_name, dropped_at, min(day) AS run_start, max(day) AS run_end, count(*)::INT AS days FROM isl
        GROUP BY file_name, dropped_at, g HAVING count(*) >= 3"""),
    "volume_drop_alert": _with(TRIAGE_CTES, _DROP_MONTHS + """,
        lm AS (SELECT file_name, dropped_at, max(month) AS month FROM pm GROUP BY ALL),
        cand AS (SELECT d.file_name, d.dropped_at, p.month AS m, arg_max(p.invoices, (p.dropped_at, p.file_name)) AS inv
                 FROM lm d JOIN pm p ON (p.dropped_at, p.file_name) < (d.dropped_at, d.file_name) AND p.month <> d.month
                 GROUP BY ALL),
        top3 AS (SELECT * FROM cand QUALIFY row_number() OVER (PARTITION BY file_name, dropped_at ORDER BY m DESC) <= 3),
        base AS (SELECT file_name, dropped_at, CASE WHEN count(*) = 3 THEN avg(inv) END AS baseline FROM top3 GROUP BY ALL)
        SELECT lm.file_name, lm.dropped_at, lm.month, p.invoices, base.baseline,
          coalesce(base.baseline > 0 AND p.invoices < 0.5 * base.baseline, false) AS warn
        FROM lm JOIN pm p ON p.file_name = lm.file_name AND p.dropped_at = lm.dropped_at AND p.month = lm.month
        LEFT JOIN base ON base.file_name = lm.file_name AND base.dropped_at = lm.dropped_at"""),
})

_READY = f"""al AS (SELECT wrong, min("right") AS r FROM label_aliases GROUP BY wrong),
act AS (SELECT DISTINCT trim(agent_id) AS aid FROM sales_agents WHERE upper(trim(coalesce(active, ''))) = 'TRUE'
        AND trim(coalesce(agent_id, '')) <> ''),
ready AS (SELECT s.* FROM lead_submissions s WHERE upper(trim(coalesce(s.sync_status, ''))) = 'READY'
          AND trim(coalesce(s.lead_id, '')) <> '' AND trim(s.agent_id) IN (SELECT aid FROM act)),
win AS (SELECT row_id AS wid FROM ready QUALIFY row_number() OVER (PARTITION BY lead_id
          ORDER BY coalesce(revision, 0) DESC, updated_at DESC NULLS LAST, row_id DESC) = 1),
ns AS (SELECT l.* REPLACE (coalesce(a1.r, l.source) AS source, coalesce(a2.r, l.product_group_raw) AS product_group_raw,
         coalesce(a3.r, l.interaction_status) AS interaction_status, coalesce(a4.r, l.status) AS status),
         l.row_id IN (SELECT wid FROM win) AS winner
       FROM ready l LEFT JOIN al a1 ON a1.wrong = {_key("l.source")}
       LEFT JOIN al a2 ON a2.wrong = {_key("l.product_group_raw")} LEFT JOIN al a3 ON a3.wrong = {_key("l.interaction_status")}
       LEFT JOIN al a4 ON a4.wrong = {_key("l.status")}),"""

_VAL_BODY = VALIDATE_SQL[len("WITH "):].replace("FROM lead_submissions s LEFT JOIN sp", "FROM ns s LEFT JOIN sp").replace(
    "SELECT phone_raw FROM lead_submissions", "SELECT phone_raw FROM ns").replace(
    "SELECT row_id, phone, list_filter(",
    ", vr AS (SELECT v.* EXCLUDE (has_reason, appt_iso, has_appt), list_filter(") + " AS errors FROM v)"
_VAL_BODY = _VAL_BODY.replace("], lambda x: x IS NOT NULL) AS errors\nFROM v AS errors FROM v)",
                              "], lambda x: x IS NOT NULL) AS errors FROM v)")

MERGE_CTES = "WITH " + _READY + STAGED_CTES + ",\n" + _VAL_BODY + f""",
{STORED_CTE},
dc AS (SELECT row_id, lead_id, phone, lead_iso AS day, updated_at, NOT {_BLANK("duplicate_reason")} AS has_reason
       FROM vr WHERE winner AND len(errors) = 0 AND phone IS NOT NULL AND lead_iso IS NOT NULL),
ex AS (SELECT phone, lead_date AS day, coalesce(lead_id, '') AS lid FROM staged WHERE phone IS NOT NULL AND lead_date IS NOT NULL),
dup AS (SELECT c.row_id, c.has_reason, (SELECT min(x) FROM (
          SELECT e.lid AS x FROM ex e WHERE e.phone = c.phone AND e.day = c.day AND e.lid <> c.lead_id
          UNION ALL
          SELECT f.lead_id FROM dc f WHERE f.phone = c.phone AND f.day = c.day AND f.lead_id <> c.lead_id
            AND NOT EXISTS (SELECT 1 FROM ex e WHERE e.phone = c.phone AND e.day = c.day)
            AND (f.updated_at, f.row_id) = (SELECT min((g.updated_at, g.row_id)) FROM dc g WHERE g.phone = c.phone AND g.day = c.day)
            AND (f.updated_at, f.row_id) < (c.updated_at, c.row_id)
          UNION ALL
          SELECT r.lead_id FROM dc r WHERE r.phone = c.phone AND r.day = c.day AND r.has_reason AND r.lead_id <> c.lead_id
            AND (r.updated_at, r.row_id) < (c.updated_at, c.row_id))) AS dup_of FROM dc c),
dec AS (SELECT vr.*, dup.dup_of, t.row_id AS s_row_id, t.revision AS s_revision,
          CASE WHEN t.lead_id IS NULL THEN NULL ELSE {_FP.format(p="t.")} END AS s_fp,
          CASE WHEN NOT winner THEN 'IGNORE' WHEN len(errors) > 0 THEN 'ERROR'
               WHEN dup.dup_of IS NOT NULL AND NOT dup.has_reason THEN 'DUPLICATE'
               WHEN t.lead_id IS NULL THEN 'APPEND'
               WHEN trim(coalesce(vr.base_checksum, '')) <> '' AND trim(vr.base_checksum) <> {_FP.format(p="t.")} THEN 'CONFLICT'
               WHEN coalesce(vr.revision, 0) <= coalesce(t.revision, 0) THEN 'IGNORE' ELSE 'UPDATE' END AS outcome
        FROM vr LEFT JOIN dup USING (row_id) LEFT JOIN stored t ON t.lead_id = vr.lead_id)"""

_SNAP_COLS = ["lead_date_raw", "customer_name", "phone_raw", "source", "status", "appointment_date_raw",
              "appointment_time", "notes"]
_ORIGIN = {"lead_date_raw", "message_type", "chat_page", "source", "ad_id", "agent"}


def _new(col: str, update: bool) -> str:
    if col == "phone_raw":
        return "d.phone"
    if update and col in _ORIGIN:
        return f"t.{col}"
    return f"d.{col}"


REFERENCE_SQL.update({
    "merge_lead_revisions": MERGE_CTES + f"""
        SELECT l.row_id, l.lead_id, {", ".join(f"l.{c}" for c in _SNAP_COLS)}, l.revision, l.batch_id, l.agent_id
        FROM lead_rows l WHERE l.row_id NOT IN (SELECT s_row_id FROM dec WHERE outcome = 'UPDATE')
        UNION ALL
        SELECT t.row_id, d.lead_id, {", ".join(_new(c, True) for c in _SNAP_COLS)}, d.revision, d.batch_id, d.agent_id
        FROM dec d JOIN stored t ON t.lead_id = d.lead_id WHERE d.outcome = 'UPDATE'
        UNION ALL
        SELECT NULL, d.lead_id, {", ".join(_new(c, False) for c in _SNAP_COLS)}, d.revision, d.batch_id, d.agent_id
        FROM dec d WHERE d.outcome = 'APPEND'""",
    "error_ledger": MERGE_CTES + """,
        done AS (SELECT DISTINCT lead_id FROM dec WHERE outcome IN ('APPEND', 'UPDATE', 'IGNORE')),
        rows_ AS (SELECT row_id, lead_id, split_part(e, ':', 1) AS code, split_part(e, ':', 2) AS field
                  FROM dec, unnest(errors) t(e) WHERE winner AND len(errors) > 0
                  UNION ALL SELECT row_id, lead_id, 'DUPLICATE_REASON_REQUIRED', 'duplicate_reason' FROM dec WHERE outcome = 'DUPLICATE'
                  UNION ALL SELECT row_id, lead_id, 'CONFLICT', 'lead_id' FROM dec WHERE outcome = 'CONFLICT')
        SELECT row_id, lead_id, code, field, CASE WHEN lead_id IN (SELECT lead_id FROM done) THEN 'RESOLVED' ELSE 'OPEN' END AS state
        FROM rows_""",
    "revision_audit_log": MERGE_CTES + f""",
        w AS (SELECT d.lead_id, {", ".join("d.phone AS phone_raw" if c == "phone_raw" else
              f"CASE WHEN d.outcome = 'UPDATE' THEN t.{c} ELSE n.{c} END AS {c}" if c in _ORIGIN else f"n.{c}" for c in _LEAD_FIELDS)}
              FROM dec d JOIN ns n USING (row_id) LEFT JOIN stored t ON t.lead_id = d.lead_id WHERE d.outcome IN ('APPEND', 'UPDATE')),
        a AS (SELECT * FROM w UNION ALL SELECT lead_id, {", ".join(_LEAD_FIELDS)} FROM stored WHERE lead_id NOT IN (SELECT lead_id FROM w)),
        b AS (SELECT d.row_id, x.* FROM dec d JOIN a x USING (lead_id) WHERE d.outcome = 'IGNORE'
              UNION ALL SELECT d.row_id, t.lead_id, {", ".join(f"t.{c}" for c in _LEAD_FIELDS)} FROM dec d JOIN stored t USING (lead_id) WHERE d.outcome <> 'IGNORE')
        SELECT d.row_id, d.lead_id, d.revision, d.agent_id, d.outcome AS action,
          array_to_string(list_filter([{", ".join(
              f"CASE WHEN coalesce(b.{c}, '') <> coalesce(a.{c}, '') THEN '{c}' END" for c in _LEAD_FIELDS)}],
              lambda x: x IS NOT NULL), ', ') AS changed_fields,
          CASE WHEN b.row_id IS NOT NULL THEN {_FP.format(p="b.")} END AS checksum_before,
          CASE WHEN a.lead_id IS NOT NULL THEN {_FP.format(p="a.")} END AS checksum_after
        FROM dec d LEFT JOIN b ON b.row_id = d.row_id LEFT JOIN a ON a.lead_id = d.lead_id WHERE d.outcome IN ('APPEND', 'UPDATE', 'IGNORE')""",
})

REFERENCE_SQL.update({
    "detect_duplicate_leads": MERGE_CTES + """
        SELECT row_id, dup_of AS duplicate_of, dup_of IS NOT NULL AND NOT has_reason AS rejected FROM dup""",
    "lead_revision_sync": "SELECT row_id, lead_id, customer_name, phone_raw, status, revision, agent_id FROM ("
                          + REFERENCE_SQL["merge_lead_revisions"] + ")",
    "agent_sync_status": MERGE_CTES + """,
        led AS (SELECT DISTINCT row_id FROM dec WHERE (winner AND len(errors) > 0) OR outcome IN ('DUPLICATE', 'CONFLICT')),
        reg AS (SELECT agent_id FROM sales_agents WHERE trim(coalesce(agent_id, '')) <> ''
                AND upper(trim(coalesce(active, ''))) = 'TRUE'),
        per AS (SELECT trim(agent_id) AS agent_id, count(*) AS processed,
                  count(*) FILTER (WHERE row_id IN (SELECT row_id FROM led)) AS failed, max(updated_at) AS last_sync
                FROM dec GROUP BY 1),
        rows_ AS (SELECT r.agent_id, coalesce(p.processed, 0) AS processed, coalesce(p.failed, 0) AS failed, p.last_sync
                  FROM reg r LEFT JOIN per p USING (agent_id))
        SELECT * FROM rows_ UNION ALL
        SELECT 'ALL', coalesce(sum(processed), 0), coalesce(sum(failed), 0), max(last_sync) FROM rows_""",
})

REFERENCE_SQL.update({
    "resolve_conflicts": f"""WITH {STORED_CTE},
        ch AS (SELECT lead_id, arg_max(upper(trim(command)), (issued_at, command_id)) AS choice FROM lead_commands
               WHERE lead_id IS NOT NULL AND upper(trim(command)) IN ('USE_MINE', 'KEEP_STORED') GROUP BY lead_id)
        SELECT s.row_id, ch.choice, CASE WHEN ch.choice = 'USE_MINE' THEN 'READY' ELSE 'IMPORTED' END AS sync_status,
          CASE WHEN ch.choice = 'USE_MINE' THEN greatest(coalesce(s.revision, 0), coalesce(t.revision, 0) + 1)
               ELSE t.revision END AS revision,
          CASE WHEN t.lead_id IS NOT NULL THEN {_FP.format(p="t.")} END AS base_checksum
        FROM lead_submissions s JOIN ch ON ch.lead_id = s.lead_id LEFT JOIN stored t ON t.lead_id = s.lead_id
        WHERE upper(trim(coalesce(s.sync_status, ''))) = 'CONFLICT'""",
    "stream_invoice_drops": "SELECT invoice_id, item_code, file_name, line_no, loaded_on FROM ("
                            + REFERENCE_SQL["invoice_drop_ingest"] + ")",
    "apply_lead_commands": """WITH RECURSIVE
        start AS (SELECT lead_id, arg_max(upper(trim(coalesce(sync_status, ''))), (updated_at, row_id)) AS s0
                  FROM lead_submissions WHERE lead_id IS NOT NULL GROUP BY lead_id),
        cmds AS (SELECT lead_id, upper(trim(command)) AS cmd, trim(coalesce(customer_name, '')) <> '' AS named,
                   row_number() OVER (PARTITION BY lead_id ORDER BY issued_at, command_id) AS pos
                 FROM lead_commands WHERE lead_id IS NOT NULL AND upper(trim(command)) NOT IN ('USE_MINE', 'KEEP_STORED')),
        fold(lead_id, pos, state, applied, rejected) AS (
          SELECT l.lead_id, 0, s.s0, 0, 0 FROM (SELECT DISTINCT lead_id FROM cmds) l LEFT JOIN start s USING (lead_id)
          UNION ALL
          SELECT f.lead_id, c.pos,
            CASE WHEN c.cmd = 'CREATE' AND f.state IS NULL AND c.named THEN 'DRAFT'
                 WHEN c.cmd = 'EDIT' AND f.state IS NOT NULL AND f.state <> 'CLOSED' THEN 'DRAFT'
                 WHEN c.cmd = 'CLOSE' AND f.state = 'IMPORTED' THEN 'CLOSED'
                 WHEN c.cmd = 'REOPEN' AND f.state = 'CLOSED' THEN 'IMPORTED' ELSE f.state END,
            f.applied + CASE WHEN (c.cmd = 'CREATE' AND f.state IS NULL AND c.named)
                 OR (c.cmd = 'EDIT' AND f.state IS NOT NULL AND f.state <> 'CLOSED')
                 OR (c.cmd = 'CLOSE' AND f.state = 'IMPORTED') OR (c.cmd = 'REOPEN' AND f.state = 'CLOSED') THEN 1 ELSE 0 END,
            f.rejected + CASE WHEN (c.cmd = 'CREATE' AND f.state IS NULL AND c.named)
                 OR (c.cmd = 'EDIT' AND f.state IS NOT NULL AND f.state <> 'CLOSED')
                 OR (c.cmd = 'CLOSE' AND f.state = 'IMPORTED') OR (c.cmd = 'REOPEN' AND f.state = 'CLOSED') THEN 0 ELSE 1 END
          FROM fold f JOIN cmds c ON c.lead_id = f.lead_id AND c.pos = f.pos + 1),
        only_choice AS (SELECT DISTINCT c.lead_id FROM lead_commands c WHERE c.lead_id IS NOT NULL
                        AND c.lead_id NOT IN (SELECT lead_id FROM cmds))
        SELECT lead_id, arg_max(state, pos) AS sync_status, arg_max(applied, pos) AS applied, arg_max(rejected, pos) AS rejected
        FROM fold GROUP BY lead_id
        UNION ALL
        SELECT o.lead_id, s.s0, 0, 0 FROM only_choice o LEFT JOIN start s USING (lead_id)""",
})

_KPI_INTS = ["leads", "with_phone", "booked", "buyers", "attributed_revenue", "total_revenue", "spend", "offer_buyers"]
_KPI_DOUBLES = ["phone_pct", "booked_pct", "close_pct", "cpl", "cac", "roas", "avg_clv", "repeat_pct", "cross_sell_pct",
                "upsell_90d_pct"]
_KPI_ORDER = ["scope", "leads", "with_phone", "booked", "buyers", "phone_pct", "booked_pct", "close_pct",
              "attributed_revenue", "total_revenue", "spend", "cpl", "cac", "roas", "avg_clv", "repeat_pct",
              "offer_buyers", "cross_sell_pct", "upsell_90d_pct"]


def _cell(c: str) -> str:
    if c in _KPI_INTS:
        return f"coalesce(CAST({c} AS BIGINT)::VARCHAR, '') AS {c}"
    if c in _KPI_DOUBLES:
        return f"CASE WHEN {c} IS NULL OR isnan({c}) OR isinf({c}) THEN '' ELSE CAST({c}::DOUBLE AS VARCHAR) END AS {c}"
    return f"coalesce({c}, '') AS {c}"


def _daily_sql() -> str:
    tables = [("master", "build_master"), ("customers", "customer_lifetime_value"),
              ("entry_offer_funnel", "entry_offer_funnel"), ("daily", "daily_channel_facts"),
              ("funnel_daily", "funnel_daily"), ("channel_performance", "channel_performance"), ("kpi", "kpi_scorecard"),
              ("dq_status", "dq_report"), ("fix_list", "dq_fix_list")]
    passed = f"(SELECT count(*) = 0 FROM ({REFERENCE_SQL['dq_report']}) WHERE status = 'FAIL')"
    parts = [f"SELECT '{t}' AS table_name, (SELECT count(*) FROM ({REFERENCE_SQL[q]})) AS rows, "
             f"{'true' if t in ('dq_status', 'fix_list') else passed} AS published" for t, q in tables]
    return "\nUNION ALL\n".join(parts)


REFERENCE_SQL["daily_refresh"] = _daily_sql()

_SLUG = "regexp_replace(regexp_replace(replace(strip_accents(lower({x})), 'đ', 'd'), '[^a-z0-9]+', '_', 'g'), '^_+|_+$', '', 'g')"
_LEGACY_DATE = _date("lead_date_raw")
_NOTE = "CASE WHEN " + _trim("coalesce({c}, '')") + " <> '' THEN '{label}: ' || " + _trim("{c}") + " END"
_LEGACY_NOTES = ", ".join(_NOTE.format(c=c, label=label) for c, label in (
    ("detail_notes", "GHI CHÚ CHI TIẾT"), ("deal_outcome", "CHỐT/RỚT/HỦY LỊCH"), ("purchased", "DỊCH VỤ/KHÓA HỌC MUA"),
    ("consultant", "TÊN CHUYÊN GIA TƯ VẤN")))
_DAY_MONTH = rf"^{_WS}*([0-9]{{1,2}}){_WS}*[/-]{_WS}*([0-9]{{1,2}}){_WS}*$"


def _nonblank(c: str) -> str:
    return f"CASE WHEN {_trim(f"coalesce({c}, '')")} <> '' THEN {c} END"


def _day_month(year: str) -> str:
    part = [f"regexp_extract(appointment_date_raw, '{_DAY_MONTH}', {k})" for k in (2, 1)]
    return f"try_strptime(({year}) || '-' || {part[0]} || '-' || {part[1]}, '%Y-%m-%d')::DATE"


REFERENCE_SQL.update({
    "last_touch_attribution": _with(REVENUE_CTES + "," + STAGED_CTES, f""",
        touches AS (SELECT phone, lead_date, row_id, {_CHANNEL} AS channel
                    FROM (SELECT *, upper(coalesce(chat_page, '')) || ' | ' || upper(coalesce(source_n, '')) AS txt FROM staged)
                    WHERE phone IS NOT NULL AND lead_date >= DATE '2026-01-01'),
        found AS (SELECT l.invoice_id, l.item_code, min_by(t.channel, (t.lead_date, t.row_id)) AS f, max_by(t.channel, (t.lead_date, t.row_id)) AS z
                  FROM lines l JOIN touches t ON t.phone = l.phone AND t.lead_date <= l.invoice_date GROUP BY ALL)
        SELECT coalesce(f, 'Vãng lai (không rõ nguồn)') AS first_channel, coalesce(z, 'Vãng lai (không rõ nguồn)') AS last_channel,
               count(DISTINCT phone) AS customers, count(DISTINCT invoice_id) AS invoices, sum(revenue)::BIGINT AS revenue
        FROM lines LEFT JOIN found USING (invoice_id, item_code) WHERE invoice_date >= DATE '2026-01-01' GROUP BY 1, 2"""),
    "retention_cohorts": _with(REVENUE_CTES, f""",
        p AS (SELECT phone, date_trunc('month', invoice_date)::DATE AS m, revenue FROM lines
              WHERE phone IS NOT NULL AND revenue > 0 AND invoice_date <= DATE '2026-07-31'),
        c AS (SELECT phone, min(m) AS c FROM p GROUP BY phone),
        g AS (SELECT c, n, unnest(generate_series(c, DATE '2026-07-01', INTERVAL 1 MONTH))::DATE AS m
              FROM (SELECT c, count(*) AS n FROM c GROUP BY c))
        SELECT strftime(g.c, '%Y-%m') AS cohort_month, date_diff('month', g.c, g.m)::INT AS months_since, any_value(n) AS cohort_size,
               count(DISTINCT p.phone) AS buyers, coalesce(sum(p.revenue), 0)::BIGINT AS revenue,
               {_ratio("100.0 * count(DISTINCT p.phone)", "any_value(n)", 1)} AS retention_pct
        FROM g LEFT JOIN (SELECT p.*, c.c FROM p JOIN c USING (phone)) p ON p.c = g.c AND p.m = g.m
        GROUP BY g.c, g.m HAVING count(p.phone) > 0 OR g.m <> DATE '2025-12-01'"""),
    "agent_performance": _with(MASTER_CTES, f""",
        named AS (SELECT DISTINCT row_id, {_SLUG.format(x="n")} AS agent_id FROM lead_rows, unnest(string_split(coalesce(agent, ''), ',')) t(n)),
        agents AS (SELECT * FROM named WHERE agent_id <> ''
                   UNION ALL SELECT row_id, '' FROM named GROUP BY row_id HAVING max(agent_id) = '')
        SELECT agent_id, sum(f1_inbox)::BIGINT AS leads, sum(f2_phone)::BIGINT AS with_phone, sum(f3_booked)::BIGINT AS booked,
               sum(f4_ordered)::BIGINT AS buyers, sum(revenue)::BIGINT AS revenue,
               {_ratio("100.0 * sum(f2_phone)", "sum(f1_inbox)", 2)} AS phone_pct, {_ratio("100.0 * sum(f3_booked)", "sum(f1_inbox)", 2)} AS booked_pct,
               {_ratio("100.0 * sum(f4_ordered)", "sum(f1_inbox)", 2)} AS close_pct
        FROM master JOIN agents ON lead_row_id = row_id GROUP BY agent_id"""),
    "monthly_kpi_change": _with(CUSTOMER_CTES, f""",
        a AS (SELECT strftime(invoice_date, '%Y-%m') AS month, revenue, 0 AS l, 0 AS b, 0 AS ar FROM master WHERE invoice_date IS NOT NULL
              UNION ALL SELECT strftime(lead_date, '%Y-%m'), 0, f1_inbox, f4_ordered, revenue FROM master WHERE lead_date IS NOT NULL),
        k AS (SELECT month, sum(revenue)::BIGINT AS revenue, sum(l)::BIGINT AS leads, sum(b)::BIGINT AS buyers, sum(ar)::BIGINT AS attributed_revenue,
                     coalesce((SELECT sum(s.spend) FROM spend s WHERE s.month = a.month), 0)::BIGINT AS spend FROM a GROUP BY month),
        r AS (SELECT *, {_ratio("100.0 * buyers", "leads", 2)} AS close_pct, CASE WHEN spend > 0 THEN {_ratio("spend", "buyers", 0)} END AS cac,
                     {_ratio("attributed_revenue", "spend", 2)} AS roas FROM k)
        SELECT r.*, r.revenue - p.revenue AS revenue_change, round(r.close_pct - p.close_pct, 2) AS close_pct_change,
               r.cac - p.cac AS cac_change, round(r.roas - p.roas, 2) AS roas_change
        FROM r LEFT JOIN r p ON strftime(strptime(p.month || '-01', '%Y-%m-%d') + INTERVAL 1 MONTH, '%Y-%m') = r.month"""),
    "migrate_legacy_leads": f"""WITH d AS (SELECT *, {_LEGACY_DATE} AS day FROM legacy_leads),
        y AS (SELECT *, {_day_month("year(day)")} AS same_year, {_day_month("year(day) + 1")} AS next_year FROM d),
        m AS (SELECT row_id, coalesce(day::VARCHAR, {_nonblank("lead_date_raw")}) AS lead_date_raw,
               {", ".join(f"{_nonblank(c)} AS {c}" for c in ("customer_name", "phone_raw", "message_type", "product_group_raw", "chat_page", "source",
                                                            "ad_id", "interest", "interaction_status", "customer_info", "appointment_time"))},
               NULL::VARCHAR AS no_phone_reason, {_nonblank("status_1")} AS status, {_nonblank("status_2")} AS agent,
               coalesce({_date("appointment_date_raw")}, CASE WHEN same_year >= day THEN same_year WHEN same_year < day THEN next_year END)::VARCHAR
                 AS appointment_date_raw,
               nullif(concat_ws(' | ', {_LEGACY_NOTES}), '') AS notes FROM y)
        SELECT * FROM m WHERE coalesce({", ".join(_LEAD_FIELDS)}) IS NOT NULL""",
})

REFERENCE_SQL.update({
    "ad_performance": _with(CUSTOMER_CTES, f""",
        a AS (SELECT row_id, {_trim("coalesce(ad_id, '')")} AS ad_id FROM lead_rows),
        x AS (SELECT a.ad_id, f1_inbox AS l, f4_ordered AS b, revenue AS r, 0 AS s FROM master JOIN a ON lead_row_id = row_id WHERE master.lead_date IS NOT NULL
              UNION ALL SELECT {_trim("coalesce(ad_id, '')")}, 0, 0, 0, spend FROM spend WHERE month >= '2026-01')
        SELECT ad_id, sum(l)::BIGINT AS leads, sum(b)::BIGINT AS buyers, sum(r)::BIGINT AS revenue, sum(s)::BIGINT AS spend,
               {_ratio("sum(s)", "sum(l)", 0, "sum(s) > 0")} AS cpl, {_ratio("sum(s)", "sum(b)", 0, "sum(s) > 0")} AS cac,
               {_ratio("sum(r)", "sum(s)", 2)} AS roas FROM x GROUP BY ad_id"""),
    "backfill_invoice_phones": _with(REVENUE_CTES + "," + STAGED_CTES, f""",
        c AS (SELECT invoice_id, item_code, phone, revenue, nullif({_trim("coalesce(customer_id, '')")}, '') AS c FROM lines),
        k AS (SELECT c, count(DISTINCT phone) AS n, min(phone) AS p FROM c WHERE phone IS NOT NULL GROUP BY c)
        SELECT invoice_id, item_code, CASE WHEN c.c IS NULL THEN 'no_customer' WHEN n IS NULL THEN 'not_found' WHEN n > 1 THEN 'ambiguous'
                 ELSE 'filled' END AS outcome, CASE WHEN n = 1 THEN p END AS phone_backfilled,
               coalesce(n = 1 AND p IN (SELECT phone FROM staged WHERE phone IS NOT NULL), false) AS has_lead, revenue
        FROM c LEFT JOIN k ON c.c = k.c WHERE c.phone IS NULL"""),
})
