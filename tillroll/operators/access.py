"""Access control and request audits over the access log.

* ``effective_grants`` closes the role graph: a role holds its own grants and
  those of every role granted to it, found by joining along the edge table.
* ``access_audit`` judges each request against those grants with one
  left join to the (small, bounded: roles x layers x privileges) grant table.
* ``allowlist_match`` is a range join done as equi-joins: each distinct
  address is checked against ranges of each prefix length present, on the
  key (length, address >> (32 - length)). Overlapping ranges never duplicate
  a request because the check runs on distinct addresses and joins back once.
* ``sessions`` cuts each user's timeline into hourly buckets, numbers the
  sessions inside each bucket, and stitches buckets whose boundary gap is
  within the limit; a busy user is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.ipv4 import address_value, prefix, range_bits, range_value

#: Warehouse layers, from landed to served.
LAYERS = ("RAW", "STAGING", "ANALYTICS", "SERVE")

#: Table write privileges.
WRITE = ("INSERT", "UPDATE", "DELETE", "TRUNCATE")

#: Privileges on a layer's objects.
PRIVILEGES = ("SELECT", *WRITE, "CREATE")

#: Roles of the warehouse.
ROLES = ("ANALYST", "DATA_SCIENTIST", "ENGINEER", "LOADER", "ADMIN", "WAREHOUSE_USER", "SYSADMIN")

#: Role inheritance as (role, role it is granted to): the grantee holds the role's privileges.
ROLE_EDGES = [
    ("ANALYST", "DATA_SCIENTIST"),
    ("ANALYST", "ENGINEER"),
    ("ENGINEER", "ADMIN"),
    ("LOADER", "ADMIN"),
    ("ADMIN", "SYSADMIN"),
    ("WAREHOUSE_USER", "SYSADMIN"),
]

#: Personas that hold USAGE on every layer.
PERSONAS = ("ANALYST", "DATA_SCIENTIST", "ENGINEER", "LOADER", "ADMIN")


def direct_grants() -> list[tuple[str, str, str]]:
    """Privileges granted to each role directly, as (role, layer, privilege)."""
    rows = [(r, layer, "USAGE") for r in PERSONAS for layer in LAYERS]
    rows += [(r, layer, "SELECT") for r in ("ANALYST", "DATA_SCIENTIST") for layer in LAYERS]
    rows += [("ENGINEER", layer, p) for layer in ("RAW", "STAGING", "ANALYTICS") for p in WRITE]
    rows += [("LOADER", "RAW", p) for p in WRITE]
    rows += [("DATA_SCIENTIST", "ANALYTICS", "CREATE")]
    rows += [("ADMIN", layer, p) for layer in LAYERS for p in (*WRITE, "CREATE")]
    return rows


def effective_grants(spark: SparkSession, grants: Iterable[tuple[str, str, str]] | None = None,
                     edges: Iterable[tuple[str, str]] | None = None) -> DataFrame:
    """Every (role, layer, privilege) a role holds directly or through inheritance."""
    g = spark.createDataFrame(list(grants if grants is not None else direct_grants()),
                              "role string, layer string, privilege string")
    edge_rows = list(edges if edges is not None else ROLE_EDGES)
    e = spark.createDataFrame(edge_rows, "granted string, grantee string")
    # A chain of inheritance is at most as long as the edge list, so the closure
    # is the union of that many join steps (no iteration to a fixed point needed).
    step = g.select(F.col("role").alias("granted"), F.col("role").alias("holder")).distinct()
    holders = step
    for _ in range(len(edge_rows)):
        step = (step.join(e, step.holder == e.granted)
                .select(step.granted, F.col("grantee").alias("holder")))
        holders = holders.unionByName(step)
    return (g.join(holders.distinct(), g.role == holders.granted)
            .select(F.col("holder").alias("role"), "layer", "privilege").distinct())


def access_audit(log: DataFrame, grants: DataFrame) -> DataFrame:
    """Each request marked permitted when its (role, layer, privilege) is granted (exact text)."""
    marks = grants.select("role", "layer", "privilege", F.lit(True).alias("_granted")).distinct()
    judged = log.join(F.broadcast(marks), ["role", "layer", "privilege"], "left")
    return judged.select("event_id", "ts", "user_name", "role", "layer", "privilege",
                         F.coalesce(F.col("_granted"), F.lit(False)).alias("permitted"))


def effective_privileges(log: DataFrame, grants: DataFrame) -> DataFrame:
    """The role by layer by privilege matrix, with the use that the access log records.

    Every combination of ``ROLES``, ``LAYERS`` and ``PRIVILEGES`` has a row, used or not.
    Requests are distinct events; text is compared exactly.
    """
    spark = log.sparkSession
    matrix = spark.createDataFrame([(r, layer, p) for r in ROLES for layer in LAYERS for p in PRIVILEGES],
                                   "role string, layer string, privilege string")
    cell = ["role", "layer", "privilege"]
    use = log.groupBy(*cell).agg(F.countDistinct("event_id").alias("requests"),
                                 F.max("ts").alias("last_request"))
    held = grants.select(*cell).distinct().withColumn("_held", F.lit(True))
    return (matrix.join(held, cell, "left").join(use, cell, "left")
            .select(*cell, F.coalesce("_held", F.lit(False)).alias("permitted"),
                    F.coalesce("requests", F.lit(0)).cast("bigint").alias("requests"), "last_request"))


def assign_persona_roles(log: DataFrame, grants: DataFrame) -> DataFrame:
    """For each user and persona role, how well the role fits the user's recorded requests.

    ``recommended`` marks the role with the fewest privileges among those that cover all of
    the user's permitted requests; a user without any gets none. ``newly_allowed`` counts
    denied requests that the role would permit. Rows that share an event ID are one request.
    """
    held = grants.where(F.col("role").isin(*PERSONAS) & F.col("privilege").isin(*PRIVILEGES)).distinct()
    holders = held.groupBy("layer", "privilege").agg(F.collect_set("role").alias("holders"))
    sizes = held.groupBy("role").agg(F.count(F.lit(1)).alias("size"))
    use = (access_audit(log.dropDuplicates(["event_id"]), grants).groupBy("user_name", "layer", "privilege")
           .agg(F.count_if("permitted").alias("permitted"), F.count_if(~F.col("permitted")).alias("denied")))
    has = F.coalesce(F.array_contains("holders", F.col("role")), F.lit(False))
    fit = (use.join(holders, ["layer", "privilege"], "left")
           .select("*", F.explode(F.array(*map(F.lit, PERSONAS))).alias("role"))
           .groupBy("user_name", "role").agg(
               F.sum("permitted").alias("permitted_requests"),
               F.sum(F.when(has, F.col("permitted")).otherwise(0)).alias("covered_requests"),
               F.sum(F.when(has, F.col("denied")).otherwise(0)).alias("newly_allowed")))
    covers = (F.col("permitted_requests") > 0) & (F.col("covered_requests") == F.col("permitted_requests"))
    best = Window.partitionBy("user_name").orderBy(F.desc(covers), "size", "role")
    return fit.join(sizes, "role").select(
        "user_name", "role", "permitted_requests", "covered_requests", "newly_allowed",
        (covers & (F.row_number().over(best) == 1)).alias("recommended"))


def parsed_ranges(allowlist: DataFrame) -> DataFrame:
    """Distinct well-formed ranges as (bits, prefix value)."""
    bits = range_bits(F.col("cidr"))
    return (allowlist.select(bits.alias("_bits"), range_value(F.col("cidr")).alias("_net"))
            .where(F.col("_bits").isNotNull())
            .select("_bits", prefix(F.col("_net"), F.col("_bits")).alias("_prefix"))
            .distinct())


def allowlist_match(log: DataFrame, allowlist: DataFrame) -> DataFrame:
    """Each request with ``covered`` (service users) and ``allowed`` by the allowlist."""
    ranges = parsed_ranges(allowlist)
    lengths = sorted(r[0] for r in ranges.select("_bits").distinct().collect())
    covered = F.coalesce(F.col("user_type") == "SERVICE", F.lit(False))
    addresses = (log.where(covered).select("client_ip").distinct()
                 .withColumn("_ip", address_value(F.col("client_ip")))
                 .where(F.col("_ip").isNotNull()))
    if lengths:
        probes = addresses.select(
            "client_ip", F.explode(F.array(*[F.struct(F.lit(n).alias("_bits"),
                                                      prefix(F.col("_ip"), n).alias("_prefix"))
                                             for n in lengths])).alias("_p"))
        allowed_ips = (probes.select("client_ip", "_p._bits", "_p._prefix")
                       .join(ranges, ["_bits", "_prefix"], "left_semi")
                       .select("client_ip").distinct()
                       .withColumn("_in_range", F.lit(True)))
    else:
        allowed_ips = addresses.select("client_ip", F.lit(True).alias("_in_range")).limit(0)
    judged = log.withColumn("covered", covered).join(allowed_ips, "client_ip", "left")
    allowed = ~F.col("covered") | F.coalesce(F.col("_in_range"), F.lit(False))
    return judged.select("event_id", "ts", "user_name", "client_ip", "covered",
                         allowed.alias("allowed"))


def blocked_by_user_day(matched: DataFrame) -> DataFrame:
    """Per user and day, blocked requests (distinct events) and distinct addresses."""
    blocked = matched.where(~F.col("allowed")).dropDuplicates(["event_id"])
    return (blocked.groupBy("user_name", F.to_date("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("blocked"),
                 F.countDistinct("client_ip").alias("distinct_ips")))


def sessions(events: DataFrame, user: str = "user_name", ts: str = "ts",
             gap_seconds: int = 1800, bucket: str = "hour") -> DataFrame:
    """Sessions of each user: maximal runs with gaps of at most ``gap_seconds``.

    One row per session: start, end, event count and distinct non-NULL
    ``object_name`` values. Requires ``gap_seconds`` shorter than a bucket.
    """
    micros = F.unix_micros(F.col(ts).cast("timestamp"))
    gap = gap_seconds * 1_000_000
    e = events.withColumn("_t", micros).withColumn("_b", F.date_trunc(bucket, F.col(ts)))
    w = Window.partitionBy(user, "_b").orderBy("_t")
    starts = F.coalesce((F.col("_t") - F.lag("_t").over(w)) > gap, F.lit(True))
    e = e.withColumn("_local", F.sum(starts.cast("int")).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    buckets = e.groupBy(user, "_b").agg(F.min("_t").alias("_first"), F.max("_t").alias("_last"),
                                        F.max("_local").alias("_n"))
    wb = Window.partitionBy(user).orderBy("_b")
    cont = F.coalesce((F.col("_first") - F.lag("_last").over(wb)) <= gap, F.lit(False))
    upto = wb.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = wb.rowsBetween(Window.unboundedPreceding, -1)
    offsets = (buckets.withColumn("_cont", cont.cast("int"))
               .withColumn("_start", F.lit(1) + F.coalesce(F.sum("_n").over(before), F.lit(0))
                           - F.sum("_cont").over(upto))
               .select(user, "_b", "_start"))
    numbered = e.join(offsets, [user, "_b"]).withColumn(
        "_session", F.col("_start") + F.col("_local") - 1)
    return (numbered.groupBy(user, "_session")
            .agg(F.min(ts).alias("session_start"), F.max(ts).alias("session_end"),
                 F.count(F.lit(1)).alias("events"),
                 F.countDistinct("object_name").alias("objects"))
            .select(user, "session_start", "session_end", "events", "objects"))
