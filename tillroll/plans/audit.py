"""Allowlist refresh from IP feed documents, request checks and access audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll import schemas
from tillroll.operators import access, feeds
from tillroll.session import work_root
from tillroll.sources import sinks
from tillroll.sources.tables import scan_table

_FEED_SQL = """
WITH p AS (
  SELECT snapshot_id, feed, fetched_at, http_status,
         CASE WHEN payload IS NOT NULL AND json_valid(payload)
                   AND json_type(payload) = 'OBJECT' AND json_type(payload, '$.actions') = 'ARRAY'
              THEN json_extract_string(payload, '$.actions[*]') END AS items
  FROM ip_feed_snapshots),
r AS (
  SELECT snapshot_id, feed, fetched_at, http_status,
         COALESCE(list_sort(list_distinct(list_filter(items, lambda x: strpos(x, ':') = 0))),
                  CAST([] AS VARCHAR[])) AS ranges
  FROM p),
good AS (SELECT * FROM r WHERE http_status = 200 AND len(ranges) > 0)"""

FEED_RANGES_SQL = _FEED_SQL + """
SELECT snapshot_id, feed, fetched_at, ranges FROM r
"""

FEED_SUMMARY_SQL = _FEED_SQL + """
SELECT snapshot_id, feed, CAST(len(ranges) AS BIGINT) AS range_count,
       array_to_string(list_transform(ranges, lambda x: '''' || x || ''''), ', ') AS value_list
FROM r
"""

_ALLOWLIST_SQL = _FEED_SQL + """,
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY feed
             ORDER BY fetched_at DESC, snapshot_id DESC) AS rn FROM good) x WHERE rn = 1),
allowlist AS (SELECT feed, unnest(ranges) AS cidr, snapshot_id, fetched_at FROM latest)"""

REFRESH_ALLOWLIST_SQL = _ALLOWLIST_SQL + """
SELECT feed, cidr, snapshot_id, fetched_at FROM allowlist
"""

FEED_RANGE_CHANGES_SQL = _FEED_SQL + """,
seq AS (SELECT *, lag(ranges) OVER (PARTITION BY feed ORDER BY fetched_at, snapshot_id) AS prev
        FROM good)
SELECT feed, snapshot_id, fetched_at, 'ADDED' AS change, unnest(list_filter(ranges, lambda x: NOT list_contains(prev, x))) AS cidr
FROM seq WHERE prev IS NOT NULL
UNION ALL
SELECT feed, snapshot_id, fetched_at, 'REMOVED', unnest(list_filter(prev, lambda x: NOT list_contains(ranges, x)))
FROM seq WHERE prev IS NOT NULL
"""

_IP_PART = "([0-9]{1,3})"
_MATCH_SQL = _ALLOWLIST_SQL + f""",
nets AS (
  SELECT DISTINCT CAST(regexp_extract(cidr, '/([0-9]{{1,2}})$', 1) AS INTEGER) AS bits,
         CAST(regexp_extract(cidr, '^{_IP_PART}', 1) AS BIGINT) * 16777216
         + CAST(regexp_extract(cidr, '^[0-9]+\\.{_IP_PART}', 1) AS BIGINT) * 65536
         + CAST(regexp_extract(cidr, '^[0-9]+\\.[0-9]+\\.{_IP_PART}', 1) AS BIGINT) * 256
         + CAST(regexp_extract(cidr, '^[0-9]+\\.[0-9]+\\.[0-9]+\\.{_IP_PART}', 1) AS BIGINT) AS net
  FROM allowlist
  WHERE regexp_full_match(cidr, '{_IP_PART}\\.{_IP_PART}\\.{_IP_PART}\\.{_IP_PART}/[0-9]{{1,2}}')
    AND CAST(regexp_extract(cidr, '/([0-9]{{1,2}})$', 1) AS INTEGER) <= 32
    AND list_max(list_transform(string_split(split_part(cidr, '/', 1), '.'), lambda x: CAST(x AS INTEGER))) <= 255),
ips AS (
  SELECT DISTINCT client_ip,
         CAST(split_part(client_ip, '.', 1) AS BIGINT) * 16777216
         + CAST(split_part(client_ip, '.', 2) AS BIGINT) * 65536
         + CAST(split_part(client_ip, '.', 3) AS BIGINT) * 256
         + CAST(split_part(client_ip, '.', 4) AS BIGINT) AS ip
  FROM access_log
  WHERE regexp_full_match(client_ip, '{_IP_PART}\\.{_IP_PART}\\.{_IP_PART}\\.{_IP_PART}')
    AND list_max(list_transform(string_split(client_ip, '.'), lambda x: CAST(x AS INTEGER))) <= 255),
ok AS (SELECT DISTINCT i.client_ip FROM ips i JOIN nets n
         ON (i.ip >> (32 - n.bits)) = (n.net >> (32 - n.bits))),
matched AS (
  SELECT l.event_id, l.ts, l.user_name, l.client_ip,
         COALESCE(l.user_type = 'SERVICE', FALSE) AS covered,
         NOT COALESCE(l.user_type = 'SERVICE', FALSE) OR ok.client_ip IS NOT NULL AS allowed
  FROM access_log l LEFT JOIN ok ON ok.client_ip = l.client_ip)"""

ALLOWLIST_MATCH_SQL = _MATCH_SQL + """
SELECT * FROM matched
"""

BLOCKED_REQUESTS_BY_USER_DAY_SQL = _MATCH_SQL + """
SELECT user_name, CAST(ts AS DATE) AS day, COUNT(DISTINCT event_id) AS blocked,
       COUNT(DISTINCT client_ip) AS distinct_ips
FROM matched WHERE NOT allowed GROUP BY 1, 2
"""


def _grants_values() -> str:
    return ", ".join(f"('{r}', '{layer}', '{p}')" for r, layer, p in access.direct_grants())


def _edges_values() -> str:
    return ", ".join(f"('{a}', '{b}')" for a, b in access.ROLE_EDGES)


ACCESS_AUDIT_SQL = f"""
WITH RECURSIVE g(role, layer, privilege) AS (VALUES {_grants_values()}),
e(granted, grantee) AS (VALUES {_edges_values()}),
h(granted, holder) AS (
  SELECT DISTINCT role, role FROM g
  UNION
  SELECT h.granted, e.grantee FROM h JOIN e ON e.granted = h.holder),
eff AS (SELECT DISTINCT h.holder AS role, g.layer, g.privilege FROM g JOIN h ON h.granted = g.role)
SELECT l.event_id, l.ts, l.user_name, l.role, l.layer, l.privilege,
       EXISTS (SELECT 1 FROM eff WHERE eff.role = l.role AND eff.layer = l.layer
               AND eff.privilege = l.privilege) AS permitted
FROM access_log l
"""

EFFECTIVE_PRIVILEGES_SQL = f"""
WITH RECURSIVE g(role, layer, privilege) AS (VALUES {_grants_values()}),
e(granted, grantee) AS (VALUES {_edges_values()}),
h(granted, holder) AS (
  SELECT DISTINCT role, role FROM g
  UNION
  SELECT h.granted, e.grantee FROM h JOIN e ON e.granted = h.holder),
m AS (SELECT role, layer, privilege
      FROM (SELECT unnest({list(access.ROLES)}) AS role), (SELECT unnest({list(access.LAYERS)}) AS layer),
           (SELECT unnest({list(access.PRIVILEGES)}) AS privilege))
SELECT m.role, m.layer, m.privilege,
       EXISTS (SELECT 1 FROM h JOIN g ON g.role = h.granted
               WHERE h.holder = m.role AND g.layer = m.layer AND g.privilege = m.privilege) AS permitted,
       COUNT(DISTINCT l.event_id) AS requests, MAX(l.ts) AS last_request
FROM m LEFT JOIN access_log l ON l.role = m.role AND l.layer = m.layer AND l.privilege = m.privilege
GROUP BY m.role, m.layer, m.privilege
"""

ASSIGN_PERSONA_ROLES_SQL = f"""
WITH matrix AS ({EFFECTIVE_PRIVILEGES_SQL}),
held AS (SELECT role, layer, privilege FROM matrix WHERE permitted),
requests AS (
  SELECT DISTINCT event_id, user_name, layer, privilege,
         EXISTS (SELECT 1 FROM held h WHERE h.role = l.role AND h.layer = l.layer AND h.privilege = l.privilege) AS permitted
  FROM access_log l),
fit AS (
  SELECT user_name, p.role, COUNT(*) FILTER (WHERE permitted) AS permitted_requests,
         COUNT(*) FILTER (WHERE permitted AND h.role IS NOT NULL) AS covered_requests,
         COUNT(*) FILTER (WHERE NOT permitted AND h.role IS NOT NULL) AS newly_allowed
  FROM requests r CROSS JOIN (SELECT unnest({list(access.PERSONAS)}) AS role) p
  LEFT JOIN held h ON h.role = p.role AND h.layer = r.layer AND h.privilege = r.privilege
  GROUP BY 1, 2),
sized AS (SELECT fit.*, (SELECT COUNT(*) FROM held h WHERE h.role = fit.role) AS size FROM fit)
SELECT user_name, role, permitted_requests, covered_requests, newly_allowed,
       permitted_requests > 0 AND covered_requests = permitted_requests
         AND size = MIN(size) FILTER (WHERE covered_requests = permitted_requests) OVER (PARTITION BY user_name) AS recommended
FROM sized
"""

ACCESS_SESSIONS_SQL = """
WITH ev AS (SELECT DISTINCT * FROM access_log),
g AS (SELECT *, CASE WHEN lag(ts) OVER (PARTITION BY user_name ORDER BY ts) IS NULL
                       OR epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY user_name ORDER BY ts)) > 1800000000
                     THEN 1 ELSE 0 END AS s FROM ev),
n AS (SELECT *, SUM(s) OVER (PARTITION BY user_name ORDER BY ts, event_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT user_name, MIN(ts) AS session_start, MAX(ts) AS session_end, COUNT(*) AS events,
       COUNT(DISTINCT object_name) AS objects
FROM n GROUP BY user_name, sid
"""


def current_allowlist(snapshots: DataFrame) -> DataFrame:
    """The allowlist that the landed documents give when applied to an empty list."""
    allowlist, _ = feeds.refresh_allowlist(snapshots)
    return allowlist


def run_feed_ranges(spark, folder: str) -> DataFrame:
    return feeds.feed_ranges(scan_table(spark, folder, "ip_feed_snapshots"))


def run_feed_summary(spark, folder: str) -> DataFrame:
    return feeds.feed_summary(scan_table(spark, folder, "ip_feed_snapshots"))


def store_allowlist(spark: SparkSession, snapshots: DataFrame, path: str,
                    status_path: str) -> DataFrame:
    """Apply fetched documents to the stored allowlist at ``path`` (partitioned by feed).

    Only feeds whose list a good, newer document replaces are rewritten; a
    status row per document (ok with its range count, or error with the
    reason) is appended to ``status_path``. Applying the same documents again
    leaves the table unchanged. Returns the stored allowlist.
    """
    sinks.finish_partitions(spark, path)
    current = sinks.read_table(spark, path, ALLOWLIST) if sinks.path_exists(spark, path) else None
    allowlist, status = feeds.refresh_allowlist(snapshots, current)
    fixed = allowlist.checkpoint(eager=True)
    if current is None:
        sinks.write_table(fixed, path, ["feed"])
    else:
        changed = fixed.join(current, ["feed", "cidr", "snapshot_id"], "left_anti")
        touched = changed.select("feed").distinct()
        sinks.write_partitions(spark, fixed.join(touched, "feed", "left_semi"), path, "feed",
                               touched)
    sinks.insert_rows(status, status_path)
    return sinks.read_table(spark, path, ALLOWLIST)


#: Stored allowlist columns.
ALLOWLIST = schemas._schema("feed string, cidr string, snapshot_id bigint, "
                               "fetched_at timestamp_ntz")


def run_refresh_allowlist(spark, folder: str) -> DataFrame:
    root = work_root(spark)
    return store_allowlist(spark, scan_table(spark, folder, "ip_feed_snapshots"),
                           sinks.new_table(root, "allowlist"), sinks.new_table(root, "feed_status"))


def run_feed_range_changes(spark, folder: str) -> DataFrame:
    return feeds.range_changes(scan_table(spark, folder, "ip_feed_snapshots"))


def run_allowlist_match(spark, folder: str) -> DataFrame:
    allowlist = current_allowlist(scan_table(spark, folder, "ip_feed_snapshots"))
    return access.allowlist_match(scan_table(spark, folder, "access_log"), allowlist)


def run_blocked_requests_by_user_day(spark, folder: str) -> DataFrame:
    return access.blocked_by_user_day(run_allowlist_match(spark, folder))


def run_access_audit(spark, folder: str) -> DataFrame:
    return access.access_audit(scan_table(spark, folder, "access_log"),
                               access.effective_grants(spark))


def run_effective_privileges(spark, folder: str) -> DataFrame:
    return access.effective_privileges(scan_table(spark, folder, "access_log"), access.effective_grants(spark))


def run_assign_persona_roles(spark, folder: str) -> DataFrame:
    return access.assign_persona_roles(scan_table(spark, folder, "access_log"), access.effective_grants(spark))


def run_access_sessions(spark, folder: str) -> DataFrame:
    events = scan_table(spark, folder, "access_log").dropDuplicates(["event_id"])
    return access.sessions(events)
