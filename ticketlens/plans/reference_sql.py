"""Reference SQL (DuckDB dialect) stating what the exact jobs return, used as test oracles.

Each statement runs over the input tables registered as views under their own names and
must return the same rows as the matching job with its default parameters.  Shared
stages are written once as common table expressions and composed below.
"""

from __future__ import annotations

from .. import settings
from ..functions.text import WHITESPACE
from ..functions.time import window_start
from ..operators.enrich import ANALYSIS_PROMPT_HEAD, ANALYSIS_PROMPT_TAIL
from ..operators.replies import ISSUE_FIELDS


def _ws_class() -> str:
    return "[" + "".join(f"\\x{{{ord(c):x}}}" for c in WHITESPACE) + "]"


def _sql_string(text: str) -> str:
    """A DuckDB string expression for arbitrary text (chr() for non-printable characters)."""
    parts, plain = [], ""
    for ch in text:
        if ch.isprintable() and ch != "'":
            plain += ch
        else:
            if plain:
                parts.append(f"'{plain}'")
                plain = ""
            parts.append(f"chr({ord(ch)})")
    if plain:
        parts.append(f"'{plain}'")
    return " || ".join(parts) or "''"


def segment_ctes(as_of=settings.DEFAULT_AS_OF, suffix: str = "", k: int = settings.VIP_COUNT) -> str:
    """paid, revenue, vips, status_seg, seg (+ suffix) for one as_of."""
    start = window_start(as_of, settings.LOOKBACK_MONTHS).strftime("%Y-%m-%d %H:%M:%S")
    s = suffix
    return f"""
paid{s} AS (
  SELECT order_id, business_id, amount_eur, created_at FROM payments
  WHERE status = 'paid' AND created_at >= TIMESTAMPTZ '{start}+00:00'
    AND business_id IN (SELECT business_id FROM businesses)),
revenue{s} AS (
  SELECT p.business_id, b.email, count(*) AS order_count,
         CAST(sum(p.amount_eur) AS DECIMAL(28,2)) AS total_amount_eur
  FROM paid{s} p JOIN businesses b ON b.business_id = p.business_id
  GROUP BY p.business_id, b.email),
vips{s} AS (
  SELECT *, CAST(row_number() OVER (ORDER BY total_amount_eur DESC NULLS LAST, business_id) AS INTEGER) AS rank
  FROM revenue{s} ORDER BY total_amount_eur DESC NULLS LAST, business_id LIMIT {k}),
status_seg{s} AS (
  SELECT business_id,
         CASE WHEN verification_status = 'success' THEN 'verified'
              WHEN verification_first_success_at IS NOT NULL THEN 'previously_verified'
              ELSE 'unverified' END AS business_type
  FROM businesses WHERE deleted_at IS NULL AND verification_status IS NOT NULL),
seg{s} AS (
  SELECT s.business_id, s.business_type, CAST(coalesce(r.order_count, 0) AS BIGINT) AS order_count
  FROM (SELECT business_id, 'vip' AS business_type FROM vips{s}
        UNION ALL
        SELECT business_id, business_type FROM status_seg{s}
        WHERE business_id NOT IN (SELECT business_id FROM vips{s})) s
  LEFT JOIN revenue{s} r ON r.business_id = s.business_id)"""


DIRECTORY_CTES = """
roles AS (
  SELECT bu.business_id, bu.user_id, bu.roles, u.email AS user_email, b.email AS business_email
  FROM business_users bu JOIN users u ON u.user_id = bu.user_id
  JOIN businesses b ON b.business_id = bu.business_id),
role_lists AS (
  SELECT business_id, list(user_email ORDER BY roles ASC NULLS FIRST, user_email ASC NULLS FIRST) AS role_emails
  FROM roles
  WHERE business_id IN (SELECT business_id FROM seg WHERE business_type IN ('vip', 'verified', 'previously_verified'))
  GROUP BY business_id),
valid_users AS (
  SELECT user_id, email, string_split(email, '@')[2] AS domain FROM users
  WHERE deleted_at IS NULL AND contains(email, '@')),
vip_dom AS (
  SELECT business_id, string_split(email, '@')[2] AS domain FROM vips WHERE string_split(email, '@')[2] IS NOT NULL),
vip_domain_users AS (
  SELECT v.business_id, v.domain, u.user_id, u.email FROM vip_dom v JOIN valid_users u ON u.domain = v.domain),
vip_lists AS (
  SELECT v.business_id,
         list_concat(coalesce(r.role_emails, []::VARCHAR[]),
                     coalesce(list_filter(d.emails, lambda x: NOT list_contains(coalesce(r.role_emails, []::VARCHAR[]), x)),
                              []::VARCHAR[])) AS role_emails
  FROM vips v LEFT JOIN role_lists r ON r.business_id = v.business_id
  LEFT JOIN (SELECT business_id, list(email ORDER BY email) AS emails FROM vip_domain_users GROUP BY business_id) d
    ON d.business_id = v.business_id),
directory AS (
  SELECT s.business_id, s.business_type, b.email AS main_email,
         CASE WHEN s.business_type = 'vip' THEN coalesce(m.role_emails, []::VARCHAR[])
              WHEN s.business_type IN ('verified', 'previously_verified') THEN coalesce(r.role_emails, []::VARCHAR[])
              ELSE []::VARCHAR[] END AS role_emails,
         s.order_count,
         CASE WHEN s.business_type = 'vip' THEN CAST(v.total_amount_eur AS DOUBLE) END AS total_amount_eur,
         CASE WHEN s.business_type = 'verified' THEN b.verification_success_at
              WHEN s.business_type = 'previously_verified' THEN b.verification_first_success_at END AS verification_date
  FROM seg s JOIN businesses b ON b.business_id = s.business_id
  LEFT JOIN role_lists r ON r.business_id = s.business_id
  LEFT JOIN vip_lists m ON m.business_id = s.business_id
  LEFT JOIN vips v ON v.business_id = s.business_id)"""


def ticket_ctes() -> str:
    """tickets, comments (one row per comment with cleaned text), messages, transcripts."""
    ws = _ws_class()
    ws_chars = _sql_string(WHITESPACE)
    return f"""
tickets AS (
  SELECT line_id, CAST(json_extract(line, '$.id') AS BIGINT) AS ticket_id,
         CASE WHEN json_type(line, '$.requester_id') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract(line, '$.requester_id') AS BIGINT) END AS requester_id,
         CASE WHEN json_type(line, '$.comments') = 'ARRAY' THEN json_extract(line, '$.comments') END AS comments_json,
         line
  FROM (SELECT line_id, CASE WHEN json_valid(line) THEN line END AS line FROM ticket_export)
  WHERE json_type(line) = 'OBJECT' AND json_type(line, '$.id') IN ('BIGINT', 'UBIGINT')
    AND TRY_CAST(json_extract(line, '$.id') AS BIGINT) IS NOT NULL),
comment_rows AS (
  SELECT t.line_id, t.ticket_id, t.requester_id, CAST(g.pos AS INTEGER) AS pos,
         CASE WHEN json_type(t.comments_json, '$[' || g.pos || '].author_id') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract(t.comments_json, '$[' || g.pos || '].author_id') AS BIGINT) END AS author_id,
         json_extract_string(t.comments_json, '$[' || g.pos || '].body') AS body
  FROM tickets t, LATERAL (SELECT unnest(range(CAST(coalesce(json_array_length(t.comments_json), 0) AS BIGINT))) AS pos) g),
cleaned AS (
  SELECT line_id, ticket_id, requester_id, pos, author_id,
         trim(regexp_replace(regexp_replace(regexp_replace(body, '<[^>]+>', '', 'g'), '[*_]', '', 'g'),
                             '\\n{ws}*\\n', chr(10), 'g'), {ws_chars}) AS cleaned
  FROM comment_rows WHERE body IS NOT NULL),
messages AS (
  SELECT line_id, pos,
         CASE WHEN author_id IS NOT DISTINCT FROM requester_id THEN 'Merchant' ELSE 'Agent' END AS speaker,
         cleaned
  FROM cleaned WHERE cleaned <> ''),
transcript AS (
  SELECT t.line_id, t.ticket_id,
         coalesce(string_agg(m.speaker || ':' || chr(10) || m.cleaned, chr(10) || chr(10) ORDER BY m.pos), '') AS transcript
  FROM tickets t LEFT JOIN messages m ON m.line_id = t.line_id GROUP BY t.line_id, t.ticket_id),
routes_typed AS (
  SELECT *, CASE WHEN route_file LIKE '%\\_conversations.csv' ESCAPE '\\'
                  AND left(route_file, length(route_file) - 18) IN ('vip', 'verified', 'previously_verified', 'unverified')
                 THEN left(route_file, length(route_file) - 18) END AS business_type
  FROM ticket_routes),
first_routes AS (
  SELECT ticket_id, seq, business_id, business_order_count, business_type FROM (
    SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY
      CASE business_type WHEN 'vip' THEN 0 WHEN 'verified' THEN 1 WHEN 'previously_verified' THEN 2 ELSE 3 END, seq) AS rn
    FROM routes_typed WHERE business_type IS NOT NULL) WHERE rn = 1),
transcripts AS (
  SELECT x.line_id, x.ticket_id, r.business_id, r.business_order_count, r.business_type,
         x.transcript AS cleaned_conversation
  FROM transcript x JOIN first_routes r ON r.ticket_id = x.ticket_id)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(c.strip("\n") for c in ctes) + "\n"


def directory_sql() -> dict[str, str]:
    seg = segment_ctes()
    both = _with(seg, DIRECTORY_CTES)
    return {
        "paid_orders_in_window": _with(seg) + "SELECT * FROM paid",
        "business_revenue": _with(seg) + "SELECT * FROM revenue",
        "vip_top_k": _with(seg) + "SELECT * FROM vips",
        "business_segments": _with(seg) + "SELECT * FROM seg",
        "segment_sizes": _with(seg) + (
            "SELECT business_type, count(*) AS businesses, CAST(sum(order_count) AS BIGINT) AS paid_orders "
            "FROM seg GROUP BY ROLLUP (business_type)"),
        "dormant_verified_count": _with(seg) + (
            "SELECT count(*) AS dormant_verified FROM businesses WHERE verification_status = 'success' "
            "AND deleted_at IS NULL AND business_id NOT IN (SELECT business_id FROM paid)"),
        "exclude_vips": _with(seg) + (
            "SELECT t.business_type, count(s.business_id) AS before, "
            "count(s.business_id) FILTER (WHERE s.business_id NOT IN (SELECT business_id FROM vips)) AS after "
            "FROM (VALUES ('verified'), ('previously_verified'), ('unverified')) t(business_type) "
            "LEFT JOIN status_seg s ON s.business_type = t.business_type GROUP BY t.business_type"),
        "segment_order_counts": _with(seg) + (
            "SELECT b.business_id, CAST(coalesce(r.order_count, 0) AS BIGINT) AS order_count FROM businesses b "
            "LEFT JOIN revenue r ON r.business_id = b.business_id "
            "WHERE b.deleted_at IS NULL AND b.verification_status IS NOT NULL"),
        "orders_with_business": (
            "SELECT p.order_id, p.business_id, p.status, p.amount_eur, p.created_at, b.email, "
            "b.verification_status, b.deleted_at FROM payments p JOIN businesses b ON b.business_id = p.business_id"),
        "business_roles": _with(seg, DIRECTORY_CTES) + "SELECT * FROM roles",
        "role_emails_by_business": both + "SELECT * FROM role_lists",
        "email_domains": (
            "SELECT 'user' AS kind, user_id AS id, email, string_split(email, '@')[2] AS domain FROM users "
            "UNION ALL SELECT 'business', business_id, email, string_split(email, '@')[2] FROM businesses"),
        "valid_user_emails": both + "SELECT * FROM valid_users",
        "vip_domains": both + "SELECT domain, count(*) AS vips FROM vip_dom GROUP BY domain",
        "vip_domain_users": both + "SELECT * FROM vip_domain_users",
        "emails_by_domain": both + (
            "SELECT u.domain, list(u.email ORDER BY u.email) AS emails FROM valid_users u "
            "WHERE u.domain IN (SELECT domain FROM vip_dom) GROUP BY u.domain"),
        "merge_vip_emails": both + "SELECT * FROM vip_lists",
        "build_business_directory": both + "SELECT * FROM directory",
        "contact_email_stats": both + (
            "SELECT t.business_type, count(d.business_id) AS businesses, "
            "CAST(coalesce(sum(len(d.role_emails)), 0) AS BIGINT) AS total_emails, "
            "coalesce(sum(len(d.role_emails)) / nullif(count(d.business_id), 0), 0.0) AS mean_emails "
            "FROM (VALUES ('vip'), ('verified'), ('previously_verified')) t(business_type) "
            "LEFT JOIN directory d ON d.business_type = t.business_type GROUP BY t.business_type"),
        "verification_dates": both + (
            "SELECT business_id, strftime(verification_date AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S') || "
            "CASE WHEN epoch_us(verification_date) % 1000000 <> 0 "
            "THEN '.' || lpad(CAST(epoch_us(verification_date) % 1000000 AS VARCHAR), 6, '0') ELSE '' END "
            "AS verification_text FROM directory"),
        "directory_segment_changes": _with(segment_ctes(settings.DEFAULT_EARLIER_AS_OF, "_a"), segment_ctes(
            settings.DEFAULT_AS_OF, "_b")) + (
            "SELECT coalesce(a.business_id, b.business_id) AS business_id, a.business_type AS type_before, "
            "b.business_type AS type_after FROM seg_a a FULL OUTER JOIN seg_b b ON a.business_id = b.business_id "
            "WHERE a.business_type IS DISTINCT FROM b.business_type"),
        "monthly_paid_revenue_by_segment": _with(seg) + (
            "SELECT CAST(date_trunc('month', p.created_at AT TIME ZONE 'UTC') AS DATE) AS month, s.business_type, "
            "count(*) AS orders, CAST(sum(p.amount_eur) AS DECIMAL(28,2)) AS amount_eur FROM payments p "
            "JOIN businesses b ON b.business_id = p.business_id LEFT JOIN seg s ON s.business_id = p.business_id "
            "WHERE p.status = 'paid' GROUP BY 1, 2"),
        "payment_latest_status": (
            "SELECT order_id, business_id, status, amount_eur, created_at, synced_at, versions FROM ("
            "SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY synced_at DESC) AS rn, "
            "count(DISTINCT synced_at) OVER (PARTITION BY order_id) AS versions FROM payments) WHERE rn = 1"),
    }


def ticket_sql() -> dict[str, str]:
    t = _with(ticket_ctes())
    return {
        "scan_ticket_jsonl": t + (
            "SELECT t.line_id, t.ticket_id, t.requester_id, coalesce((SELECT list({'author_id': c.author_id, "
            "'body': c.body} ORDER BY c.pos) FROM comment_rows c WHERE c.line_id = t.line_id), "
            "[]::STRUCT(author_id BIGINT, body VARCHAR)[]) AS comments FROM tickets t"),
        "quarantine_ticket_lines": (
            "SELECT line_id, export_file, CASE WHEN j IS NULL THEN 'invalid_json' "
            "WHEN json_type(j) <> 'OBJECT' THEN 'not_object' ELSE 'missing_id' END AS reason "
            "FROM (SELECT *, CASE WHEN json_valid(line) THEN line END AS j FROM ticket_export) "
            "WHERE NOT coalesce(json_type(j) = 'OBJECT' AND json_type(j, '$.id') IN ('BIGINT', 'UBIGINT') "
            "AND TRY_CAST(json_extract(j, '$.id') AS BIGINT) IS NOT NULL, false)"),
        "clean_messages": t + "SELECT line_id, pos, cleaned FROM cleaned",
        "label_speakers": t + "SELECT line_id, pos, speaker, speaker || ':' || chr(10) || cleaned AS message FROM messages",
        "drop_empty_comments": t + (
            "SELECT t.line_id, CAST(coalesce(json_array_length(t.comments_json), 0) AS INTEGER) AS comments, "
            "CAST((SELECT count(*) FROM messages m WHERE m.line_id = t.line_id) AS INTEGER) AS kept FROM tickets t"),
        "assemble_transcript": t + "SELECT line_id, ticket_id, transcript FROM transcript",
        "scan_segment_csv": t + "SELECT seq, route_file, ticket_id, business_id, business_order_count, "
                                "requester_email, business_type FROM routes_typed",
        "first_route_per_ticket": t + "SELECT * FROM first_routes",
        "input_ticket_ids": (
            "SELECT ticket_id, count(*) AS route_rows, count(DISTINCT route_file) AS segments "
            "FROM ticket_routes GROUP BY ticket_id"),
        "route_coverage": t + (
            "SELECT o.outcome, coalesce(c.tickets, 0) AS tickets FROM (VALUES ('routed'), ('unrouted'), "
            "('not_exported')) o(outcome) LEFT JOIN (SELECT CASE WHEN e.ticket_id IS NOT NULL AND r.ticket_id "
            "IS NOT NULL THEN 'routed' WHEN e.ticket_id IS NOT NULL THEN 'unrouted' ELSE 'not_exported' END "
            "AS outcome, count(*) AS tickets FROM (SELECT DISTINCT ticket_id FROM tickets) e FULL OUTER JOIN "
            "(SELECT ticket_id FROM first_routes) r ON e.ticket_id = r.ticket_id GROUP BY 1) c "
            "ON c.outcome = o.outcome"),
        "duplicate_ticket_exports": t + (
            "SELECT ticket_id, count(*) AS lines, count(DISTINCT line) AS variants FROM tickets "
            "GROUP BY ticket_id HAVING count(*) >= 2"),
        "build_ticket_transcripts": t + "SELECT * FROM transcripts",
    }


def reply_ctes(max_attempts: int = settings.MAX_ATTEMPTS) -> str:
    """Unwrapped and validated replies of both logs, outcomes, chosen replies, issue rows."""
    ws = _sql_string(WHITESPACE)
    fence = "'```'"

    def unwrap(col: str) -> str:
        u1 = f"trim({col}, {ws})"
        u2 = (f"CASE WHEN starts_with({u1}, {fence}) THEN CASE WHEN strpos({u1}, chr(10)) > 0 "
              f"THEN substr({u1}, strpos({u1}, chr(10)) + 1) ELSE '' END ELSE {u1} END")
        return u2

    def finish(col: str) -> str:
        last = f"regexp_extract({col}, '[^\\n]*$')"
        u3 = (f"CASE WHEN trim({last}, {ws}) = {fence} THEN CASE WHEN strpos({col}, chr(10)) > 0 "
              f"THEN left({col}, length({col}) - length({last}) - 1) ELSE '' END ELSE {col} END")
        return f"replace(trim({u3}, {ws}), chr(92) || chr(39), chr(39))"

    issues_ok = ("(json_type(j, '$.technical_issues') = 'NULL' OR (json_type(j, '$.technical_issues') = 'ARRAY' "
                 "AND coalesce(list_bool_and(list_transform(json_extract(j, '$.technical_issues[*]'), "
                 "lambda e: json_type(e) = 'OBJECT')), true)))")
    tags_ok = ("(NOT json_exists(j, '$.raw_discovery_tags') OR json_type(j, '$.raw_discovery_tags') = 'NULL' "
               "OR (json_type(j, '$.raw_discovery_tags') = 'ARRAY' AND coalesce(list_bool_and(list_transform("
               "json_extract(j, '$.raw_discovery_tags[*]'), lambda e: json_type(e) = 'VARCHAR')), true)))")
    return f"""
a_step AS (SELECT *, {unwrap('reply')} AS u2 FROM analysis_replies),
a_unwrapped AS (SELECT *, {finish('u2')} AS unwrapped FROM a_step),
a_doc AS (SELECT *, CASE WHEN json_valid(unwrapped) AND json_type(unwrapped) = 'OBJECT' THEN unwrapped END AS j
          FROM a_unwrapped),
parsed AS (
  SELECT reply_id, ticket_id, attempt, reply, call_error, j,
         coalesce(j IS NOT NULL AND json_type(j, '$.summary') = 'VARCHAR' AND json_exists(j, '$.technical_issues')
                  AND {issues_ok} AND {tags_ok}, false) AS valid
  FROM a_doc),
parsed_fields AS (
  SELECT reply_id, ticket_id, attempt, valid,
         CASE WHEN valid THEN json_extract_string(j, '$.summary') END AS summary,
         CASE WHEN valid THEN coalesce(json_extract_string(j, '$.raw_discovery_tags[*]'), []::VARCHAR[]) END AS tags,
         CASE WHEN valid THEN CAST(CASE WHEN json_type(j, '$.technical_issues') = 'ARRAY'
              THEN json_array_length(j, '$.technical_issues') ELSE 0 END AS INTEGER) END AS issue_count,
         j, call_error
  FROM parsed),
outcomes AS (
  SELECT ticket_id,
         CASE WHEN count(*) FILTER (WHERE valid) > 0 THEN 'ok' ELSE 'failed' END AS status,
         CAST(CASE WHEN count(*) FILTER (WHERE valid) > 0 THEN arg_min(attempt, (attempt, reply_id)) FILTER (WHERE valid)
              ELSE max(attempt) END AS INTEGER) AS attempts,
         arg_min(reply_id, (attempt, reply_id)) FILTER (WHERE valid) AS reply_id
  FROM parsed_fields WHERE attempt BETWEEN 1 AND {max_attempts} GROUP BY ticket_id),
chosen AS (
  SELECT p.* FROM parsed_fields p JOIN outcomes o ON o.ticket_id = p.ticket_id AND o.reply_id = p.reply_id
  WHERE o.status = 'ok'),
issue_rows AS (
  SELECT c.ticket_id, CAST(coalesce(g.pos, 0) AS INTEGER) AS position, c.summary,
         array_to_string(c.tags, ',') AS raw_discovery_tags,
         {", ".join(f"coalesce(json_extract_string(g.e, '$.{f}'), '') AS {f}" for f in ISSUE_FIELDS)}
  FROM chosen c LEFT JOIN LATERAL (
    SELECT CAST(i - 1 AS INTEGER) AS pos, x AS e
    FROM unnest(json_extract(c.j, '$.technical_issues[*]')) WITH ORDINALITY AS u(x, i)) g ON true),
t_step AS (SELECT *, {unwrap('reply')} AS u2 FROM tagging_replies),
t_unwrapped AS (SELECT *, {finish('u2')} AS unwrapped FROM t_step),
t_doc AS (SELECT *, CASE WHEN json_valid(unwrapped) AND json_type(unwrapped) = 'OBJECT' THEN unwrapped END AS j
          FROM t_unwrapped),
tag_parsed AS (
  SELECT reply_id, ticket_id, attempt, reply,
         coalesce(j IS NOT NULL AND (NOT json_exists(j, '$.tag_names') OR json_type(j, '$.tag_names') = 'VARCHAR'),
                  false) AS valid,
         j AS unwrapped
  FROM t_doc),
tag_names AS (
  SELECT reply_id, ticket_id, attempt, valid,
         CASE WHEN valid THEN coalesce(json_extract_string(unwrapped, '$.tag_names'), '') END AS tag_names
  FROM tag_parsed),
first_tags AS (
  SELECT ticket_id,
         CASE WHEN count(*) FILTER (WHERE valid) > 0 THEN 'ok' ELSE 'failed' END AS status,
         arg_min(tag_names, (attempt, reply_id)) FILTER (WHERE valid) AS tag_names
  FROM tag_names WHERE attempt BETWEEN 1 AND {max_attempts} GROUP BY ticket_id),
tag_split AS (
  SELECT f.ticket_id, f.status, trim(n.name, {ws}) AS name
  FROM first_tags f LEFT JOIN LATERAL (SELECT unnest(string_split(f.tag_names, ',')) AS name) n ON true),
subcategories AS (
  SELECT f.ticket_id, f.status,
         coalesce(array_to_string(list_sort(list_distinct(list(s.name) FILTER (WHERE s.name <> ''
           AND s.name IN (SELECT tag_name FROM taxonomy)))), ', '), '') AS subcategory,
         coalesce(array_to_string(list_sort(list_distinct(list(s.name) FILTER (WHERE s.name <> ''
           AND s.name NOT IN (SELECT tag_name FROM taxonomy)))), ', '), '') AS unknown_tags
  FROM first_tags f LEFT JOIN tag_split s ON s.ticket_id = f.ticket_id AND s.name IS NOT NULL
  GROUP BY f.ticket_id, f.status)"""


REPORT_CTES = f"""
ticket_transcripts AS (
  SELECT ticket_id, business_id, business_type, business_order_count FROM (
    SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY line_id) AS rn FROM transcripts) WHERE rn = 1),
issues AS (
  SELECT i.ticket_id, i.position, t.business_id, t.business_type, t.business_order_count, i.summary,
         i.raw_discovery_tags, {", ".join("i." + f for f in ISSUE_FIELDS)}
  FROM issue_rows i JOIN ticket_transcripts t ON t.ticket_id = i.ticket_id),
final_rows AS (
  SELECT i.ticket_id, i.position, i.business_id, i.business_type, i.business_order_count, i.summary,
         i.raw_discovery_tags, i.category,
         CASE WHEN s.status = 'ok' THEN s.subcategory ELSE '' END AS subcategory,
         {", ".join("i." + f for f in ISSUE_FIELDS[2:])},
         CASE WHEN s.status = 'ok' THEN 'ok' ELSE 'failed' END AS tag_status
  FROM issues i LEFT JOIN subcategories s ON s.ticket_id = i.ticket_id
  WHERE i.raw_discovery_tags <> ''),
link_ids AS (
  SELECT ticket_id AS cell,
         TRY_CAST(nullif(CASE WHEN starts_with(ticket_id, '=HYPERLINK(')
                              THEN regexp_extract(ticket_id, '^(?:[^"]*"){{3}}([0-9]+)"', 1)
                              WHEN starts_with(ticket_id, 'http')
                              THEN regexp_extract(ticket_id, '(?s)^http.*/([0-9]+)$', 1) END, '') AS BIGINT) AS ticket_id
  FROM (SELECT DISTINCT ticket_id FROM prior_report)),
processed AS (SELECT DISTINCT ticket_id FROM link_ids WHERE ticket_id IS NOT NULL),
tagged AS (
  SELECT *, unnest(list_filter(string_split(subcategory, ', '), lambda n: n <> '')) AS tag_name FROM final_rows)"""


def reply_sql() -> dict[str, str]:
    ws = _sql_string(WHITESPACE)
    r = _with(reply_ctes())
    full = _with(ticket_ctes(), reply_ctes(), REPORT_CTES)
    issue_cols = "ticket_id, position, business_id, business_type, business_order_count, summary, " \
                 "raw_discovery_tags, " + ", ".join(ISSUE_FIELDS)
    return {
        "parse_analyses": r + "SELECT reply_id, ticket_id, attempt, valid, summary, tags, issue_count FROM parsed_fields",
        "enrichment_outcomes": r + "SELECT * FROM outcomes",
        "drop_failed_analyses": r + "SELECT ticket_id, attempts FROM outcomes WHERE status = 'failed'",
        "join_raw_tags": r + ("SELECT ticket_id, array_to_string(tags, ',') AS raw_discovery_tags, "
                              "CAST(len(tags) AS INTEGER) AS tag_count FROM chosen"),
        "explode_issues": r + "SELECT * FROM issue_rows",
        "parse_tag_names": r + "SELECT * FROM tag_names",
        "set_subcategory": r + "SELECT * FROM subcategories",
        "unknown_tag_names": r + (
            "SELECT n AS tag_name, count(DISTINCT ticket_id) AS tickets FROM (SELECT ticket_id, "
            "unnest(string_split(unknown_tags, ', ')) AS n FROM subcategories WHERE status = 'ok' "
            "AND unknown_tags <> '') GROUP BY n"),
        "failed_call_summary": r + (
            "SELECT 'analysis' AS source, attempt, CASE WHEN reply IS NULL THEN 'call_error' WHEN valid THEN 'valid' "
            "ELSE 'invalid' END AS outcome, count(*) AS calls FROM parsed GROUP BY ALL UNION ALL "
            "SELECT 'tagging', attempt, CASE WHEN reply IS NULL THEN 'call_error' WHEN valid THEN 'valid' "
            "ELSE 'invalid' END, count(*) FROM tag_parsed GROUP BY ALL"),
        "extract_ticket_issues": full + f"SELECT {issue_cols} FROM issues",
        "keep_tagged_rows": full + "SELECT ticket_id, position, raw_discovery_tags FROM issues "
                                   "WHERE raw_discovery_tags <> ''",
        "standardize_issue_tags": full + "SELECT * FROM final_rows",
        "issue_report_end_to_end": full + "SELECT * FROM final_rows",
        "resume_issue_extraction": full + f"SELECT {issue_cols} FROM issues "
                                          "WHERE ticket_id NOT IN (SELECT ticket_id FROM processed)",
        "resume_tag_standardization": full + "SELECT * FROM final_rows "
                                             "WHERE ticket_id NOT IN (SELECT ticket_id FROM processed)",
        "pending_tickets": full + ("SELECT DISTINCT ticket_id, business_type FROM transcripts "
                                   "WHERE ticket_id NOT IN (SELECT ticket_id FROM processed)"),
        "pending_issue_rows": full + ("SELECT ticket_id, position FROM issues WHERE raw_discovery_tags <> '' "
                                      "AND ticket_id NOT IN (SELECT ticket_id FROM processed)"),
        "ticket_ids_from_links": full + "SELECT * FROM link_ids",
        "processed_ticket_ids": full + "SELECT * FROM processed",
        "processed_and_present": full + ("SELECT ticket_id FROM processed "
                                         "WHERE ticket_id IN (SELECT ticket_id FROM ticket_routes)"),
        "unwrap_responses": r + ("SELECT 'analysis' AS source, reply_id, unwrapped FROM a_unwrapped UNION ALL "
                                 "SELECT 'tagging', reply_id, unwrapped FROM t_unwrapped"),
        "analysis_reply_stream": r + "SELECT * FROM issue_rows",
        "ticket_export_stream": full + "SELECT * FROM transcripts",
        "paid_totals_stream": (
            "SELECT business_id, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS orders, "
            "CAST(sum(amount_eur) AS DECIMAL(28,2)) AS amount_eur FROM payments "
            "WHERE status = 'paid' AND business_id IS NOT NULL GROUP BY ALL"),
        "scan_report_csv": full + (
            "SELECT l.ticket_id, TRY_CAST(nullif(CASE WHEN starts_with(p.business_id, '=HYPERLINK(') "
            "THEN regexp_extract(p.business_id, '^(?:[^\"]*\"){3}([0-9]+)\"', 1) WHEN starts_with(p.business_id, "
            "'http') THEN regexp_extract(p.business_id, '(?s)^http.*/([0-9]+)$', 1) END, '') AS BIGINT) AS "
            "business_id, p.business_type, p.raw_discovery_tags, l.ticket_id IS NULL AS quarantined "
            "FROM prior_report p JOIN link_ids l ON l.cell IS NOT DISTINCT FROM p.ticket_id"),
        "taxonomy_phrase_conflicts": (
            f"SELECT lower(trim(phrase, {_sql_string(WHITESPACE)})) AS phrase, count(DISTINCT tag_name) AS tags, "
            "count(*) AS occurrences, list_sort(list_distinct(list(tag_name))) AS tag_names "
            "FROM taxonomy, unnest(raw_tags) AS u(phrase) GROUP BY 1 HAVING count(*) > 1"),
        "link_columns": full + (
            f"SELECT DISTINCT ticket_id, business_id, '=HYPERLINK(\"{settings.TICKET_BASE_URL}' || ticket_id || "
            "'\", \"' || ticket_id || '\")' AS ticket_link, coalesce('=HYPERLINK(\""
            f"{settings.BUSINESS_BASE_URL}' || business_id || '\", \"' || business_id || '\")', '') AS business_link "
            "FROM issues"),
        "prioritize_issues": full + (
            "SELECT t.tag_name, coalesce(b.vip_businesses, 0) AS vip_businesses, coalesce(b.businesses, 0) AS "
            "businesses, coalesce(b.order_sum, 0) AS order_sum, t.tickets, CAST(dense_rank() OVER (ORDER BY "
            "coalesce(b.vip_businesses, 0) DESC, coalesce(b.order_sum, 0) DESC) AS INTEGER) AS priority FROM "
            "(SELECT tag_name, count(DISTINCT ticket_id) AS tickets FROM tagged GROUP BY 1) t LEFT JOIN "
            "(SELECT tag_name, CAST(sum(vip) AS BIGINT) AS vip_businesses, count(*) AS businesses, "
            "CAST(sum(orders) AS BIGINT) AS order_sum FROM (SELECT tag_name, business_id, "
            "max(coalesce(business_order_count, 0)) AS orders, max(CAST(business_type = 'vip' AS INTEGER)) AS vip "
            "FROM tagged WHERE business_id IS NOT NULL GROUP BY 1, 2) GROUP BY 1) b ON b.tag_name = t.tag_name"),
        "standardize_tags_by_phrases": full + (
            f"SELECT c.ticket_id, coalesce((SELECT array_to_string(list_sort(list_distinct(list(ph.tag_name))), ', ') "
            f"FROM (SELECT DISTINCT lower(trim(t, {ws})) AS phrase FROM unnest(c.tags) AS u(t)) tt "
            f"JOIN (SELECT DISTINCT tag_name, lower(trim(p, {ws})) AS phrase FROM taxonomy, unnest(raw_tags) AS v(p)) ph "
            "ON ph.phrase = tt.phrase), '') AS subcategory FROM chosen c WHERE len(c.tags) > 0"),
        "stage_row_counts": full + (
            "SELECT 'routes_loaded' AS stage, business_type, count(*) AS rows FROM routes_typed GROUP BY 2 "
            "UNION ALL SELECT 'transcripts_saved', business_type, count(*) FROM transcripts GROUP BY 2 "
            "UNION ALL SELECT 'tickets_analysed', business_type, count(DISTINCT ticket_id) FROM issues GROUP BY 2 "
            "UNION ALL SELECT 'tickets_failed', business_type, count(*) FROM (SELECT DISTINCT ticket_id, business_type "
            "FROM transcripts WHERE ticket_id NOT IN (SELECT ticket_id FROM outcomes WHERE status = 'ok')) GROUP BY 2"),
        "export_report_csv": full + (
            f"SELECT '=HYPERLINK(\"{settings.TICKET_BASE_URL}' || ticket_id || '\", \"' || ticket_id || '\")' "
            f"AS ticket_link, coalesce('=HYPERLINK(\"{settings.BUSINESS_BASE_URL}' || business_id || '\", \"' || "
            "business_id || '\")', '') AS business_link, "
            + ", ".join(
                ["CASE WHEN left(business_type, 1) IN ('=', '+', '-', '@') THEN chr(39) || business_type "
                 "ELSE business_type END AS business_type",
                 "coalesce(CAST(business_order_count AS VARCHAR), '') AS business_order_count"]
                + [f"CASE WHEN left({c}, 1) IN ('=', '+', '-', '@') THEN chr(39) || {c} ELSE {c} END AS {c}"
                   for c in ("summary", "raw_discovery_tags", *ISSUE_FIELDS)])
            + " FROM final_rows"),
        "recurring_issues_by_month": full + (
            "SELECT g.tag_name, CAST(date_trunc('month', c.created_at AT TIME ZONE 'UTC') AS DATE) AS month, "
            "count(DISTINCT g.ticket_id) AS tickets, count(DISTINCT g.business_id) AS businesses FROM tagged g "
            "LEFT JOIN (SELECT ticket_id, min(TRY_CAST(json_extract_string(line, '$.created_at') AS TIMESTAMPTZ)) "
            "AS created_at FROM tickets GROUP BY ticket_id) c ON c.ticket_id = g.ticket_id GROUP BY ALL"),
        "analysis_prompts": full + (
            f"SELECT t.ticket_id, {_sql_string(ANALYSIS_PROMPT_HEAD)} || t.cleaned_conversation || "
            f"{_sql_string(ANALYSIS_PROMPT_TAIL)} AS prompt FROM (SELECT ticket_id, cleaned_conversation FROM ("
            "SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY line_id) AS rn FROM transcripts) "
            "WHERE rn = 1) t WHERE t.ticket_id NOT IN (SELECT ticket_id FROM processed)"),
        "category_share_by_segment": full + (
            "SELECT c.business_type, c.category, c.issues, c.tickets, CAST(c.tickets AS DOUBLE) / s.n AS ticket_share "
            "FROM (SELECT business_type, category, count(*) AS issues, count(DISTINCT ticket_id) AS tickets "
            "FROM issues GROUP BY ALL) c JOIN (SELECT business_type, count(DISTINCT ticket_id) AS n FROM issues "
            "GROUP BY ALL) s ON s.business_type IS NOT DISTINCT FROM c.business_type"),
        "scan_taxonomy": ("SELECT tag_name, CAST(i - 1 AS INTEGER) AS pos, phrase FROM taxonomy, "
                          "unnest(raw_tags) WITH ORDINALITY AS u(phrase, i)"),
        "ticket_load_by_business": full + (
            "SELECT t.business_id, t.tickets, coalesce(i.issues, 0) AS issues, t.business_order_count FROM "
            "(SELECT business_id, count(DISTINCT ticket_id) AS tickets, max(business_order_count) AS "
            "business_order_count FROM transcripts GROUP BY business_id) t LEFT JOIN (SELECT business_id, "
            "count(*) AS issues FROM issues WHERE category <> '' GROUP BY business_id) i "
            "ON i.business_id IS NOT DISTINCT FROM t.business_id"),
        "recurring_issues": full + (
            "SELECT tag_name, category, business_type, count(DISTINCT ticket_id) AS tickets, "
            "count(DISTINCT business_id) AS businesses FROM (SELECT *, unnest(list_filter(string_split(subcategory, "
            "', '), lambda n: n <> '')) AS tag_name FROM final_rows) GROUP BY ALL"),
    }


def routing_sql() -> dict[str, str]:
    both = _with(segment_ctes(), DIRECTORY_CTES, ticket_ctes())
    return {
        "match_tickets_to_businesses": both + (
            "SELECT ticket_id, business_id, business_type, order_count AS business_order_count, email AS requester_email "
            "FROM (SELECT r.ticket_id, c.business_id, c.business_type, c.order_count, r.email, row_number() OVER ("
            "PARTITION BY r.ticket_id ORDER BY CASE c.business_type WHEN 'vip' THEN 0 WHEN 'verified' THEN 1 "
            "WHEN 'previously_verified' THEN 2 ELSE 3 END, c.business_id) AS rn "
            "FROM (SELECT DISTINCT t.ticket_id, u.email FROM tickets t JOIN users u ON u.user_id = t.requester_id "
            "WHERE u.email IS NOT NULL) r JOIN (SELECT DISTINCT d.business_id, d.business_type, d.order_count, e AS email "
            "FROM directory d, unnest(list_concat([d.main_email], d.role_emails)) AS u(e) WHERE e IS NOT NULL) c "
            "ON c.email = r.email) WHERE rn = 1"),
    }


def all_sql() -> dict[str, str]:
    return {**directory_sql(), **ticket_sql(), **reply_sql(), **routing_sql()}
