"""Jobs over observed links between identifiers (table ``identity_links``).

Kinds: account -> person (real-name feed), person -> phone (contacts), account -> phone
(device feed), phone -> imsi (carrier). One phone is shared by many persons, so joins on
phone meet a hot key; adaptive execution splits such skewed join partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runnel.fs import child_names
from runnel.operators import graph
from runnel.operators.runs import Runs
from runnel.session import ensure_checkpoint_dir, new_work_path
from runnel.sources.tables import read_table

RESOLVE_PATHS = [["account", "person", "phone", "imsi"], ["account", "phone", "imsi"]]


def _links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "identity_links")


def multi_hop_resolve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each account's SIM ids via person and contacts, or via a directly linked phone:
    distinct (account, imsi)."""
    edges = graph.normalized_edges(_links(spark, tables_dir))
    pairs = graph.resolve_paths(edges, RESOLVE_PATHS)
    return pairs.select(F.col("src").alias("account"), F.col("dst").alias("imsi"))


_EDGES_SQL = """
SELECT DISTINCT lower(trim(src_kind)) AS sk, trim(src_value) AS sv, lower(trim(dst_kind)) AS dk, trim(dst_value) AS dv
FROM identity_links WHERE dst_value IS NOT NULL
"""

MULTI_HOP_RESOLVE_SQL = f"""
WITH e AS ({_EDGES_SQL})
SELECT DISTINCT a.sv AS account, i.dv AS imsi
FROM e a JOIN e p ON a.dv = p.sv JOIN e i ON p.dv = i.sv
WHERE a.sk = 'account' AND a.dk = 'person' AND p.sk = 'person' AND p.dk = 'phone' AND i.sk = 'phone' AND i.dk = 'imsi'
UNION
SELECT DISTINCT a.sv AS account, i.dv AS imsi
FROM e a JOIN e i ON a.dv = i.sv
WHERE a.sk = 'account' AND a.dk = 'phone' AND i.sk = 'phone' AND i.dk = 'imsi'
"""


def identity_closure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every identifier reachable from each account along links, with the fewest hops:
    (account, kind, value, hops)."""
    ensure_checkpoint_dir(spark)
    edges = graph.normalized_edges(_links(spark, tables_dir))
    reached = graph.reachable(edges, "account")
    return reached.select(F.col("start").alias("account"), "kind", "value", F.col("hops").cast("int").alias("hops"))


IDENTITY_CLOSURE_SQL = f"""
WITH RECURSIVE e AS ({_EDGES_SQL}),
r(account, kind, value, hops) AS (
  SELECT sv, dk, dv, 1 FROM e WHERE sk = 'account'
  UNION
  SELECT r.account, e.dk, e.dv, r.hops + 1 FROM r JOIN e ON r.kind = e.sk AND r.value = e.sv WHERE r.hops < 50
)
SELECT account, kind, value, min(hops)::INTEGER AS hops FROM r
WHERE NOT (kind = 'account' AND value = account)
GROUP BY account, kind, value
"""


def _graph(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes (kind, value, id) and undirected edges (a, b) of links; a link without a
    destination only adds its source."""
    raw = links.select(
        F.lower(F.trim("src_kind")).alias("sk"),
        F.trim("src_value").alias("sv"),
        F.lower(F.trim("dst_kind")).alias("dk"),
        F.trim("dst_value").alias("dv"),
    )
    src = raw.select(F.col("sk").alias("kind"), F.col("sv").alias("value"))
    dst = raw.where(F.col("dv").isNotNull()).select(F.col("dk").alias("kind"), F.col("dv").alias("value"))
    nodes = src.unionByName(dst).distinct().withColumn("id", graph.node_id(F.col("kind"), F.col("value")))
    edges = raw.where(F.col("dv").isNotNull()).select(
        graph.node_id(F.col("sk"), F.col("sv")).alias("a"), graph.node_id(F.col("dk"), F.col("dv")).alias("b")
    )
    return nodes, edges


def identity_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected components of the link graph, direction ignored, each node labelled by
    the smallest 'kind:value' of its component: (kind, value, component)."""
    ensure_checkpoint_dir(spark)
    nodes, edges = _graph(_links(spark, tables_dir))
    labels = graph.connected_components(nodes.select("id"), edges)
    return nodes.join(labels, "id").select("kind", "value", F.col("label").alias("component"))


def identity_groups_daily(spark: SparkSession, tables_dir: str, fan_in: int = 8) -> DataFrame:
    """Components of the link graph kept up to date day by day: a row for each identifier whose
    label is new or changed that day, (day, kind, value, component).

    The links are split by UTC day in one pass. Each day joins its links to the labels stored so
    far, and stores those it changes. A label only ever moves down, so of several stored for an
    identifier the smallest is the present one.
    """
    ensure_checkpoint_dir(spark)
    base = new_work_path(spark, "identity_groups_daily")
    links = _links(spark, tables_dir).select("src_kind", "src_value", "dst_kind", "dst_value", F.date_format("observed_at", "yyyy-MM-dd").alias("day"))
    links.write.partitionBy("day").parquet(f"{base}/days")
    groups = Runs(spark, f"{base}/groups", "id string, label string", lambda rows: rows.groupBy("id").agg(F.min("label").alias("label")), fan_in)
    days = sorted(name for name in child_names(spark, f"{base}/days") if name.startswith("day="))
    for day in days:
        nodes, edges = _graph(spark.read.schema(links.drop("day").schema).parquet(f"{base}/days/{day}"))
        graph.regrouped(groups.read(), nodes, edges).write.parquet(f"{base}/changes/{day}")
        groups.apply(day, lambda: spark.read.schema("id string, label string").parquet(f"{base}/changes/{day}"))
    changes = spark.read.schema("id string, label string, day date").parquet(f"{base}/changes") if days else spark.createDataFrame([], "id string, label string, day date")
    kind = F.substring_index("id", ":", 1)
    return changes.select("day", kind.alias("kind"), F.expr("substring(id, locate(':', id) + 1)").alias("value"), F.col("label").alias("component"))


def _periods(seen: DataFrame, within: list[str]) -> DataFrame:
    """Neighbouring rows of ``seen`` with the same imsi, in the order of time, made one."""
    in_time = Window.partitionBy(*within).orderBy("first_seen", "imsi")
    starts = F.coalesce(F.lag("imsi").over(in_time) != F.col("imsi"), F.lit(True)).cast("int")
    numbered = seen.withColumn("starts", starts).withColumn("period", F.sum("starts").over(in_time))
    return numbered.groupBy(*within, "period", "imsi").agg(
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"), F.sum("observations").alias("observations")
    ).drop("period")


def phone_sim_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SIM each phone used over time, a row per period without a change:
    (phone, imsi, first_seen, last_seen, observations, is_current).

    Periods are found within each day first and then joined over the days, so that a phone
    seen very often is the work of many tasks.
    """
    links = read_table(spark, tables_dir, "identity_links")
    kind = lambda c: F.lower(F.trim(c))
    used = links.where((kind("src_kind") == "phone") & (kind("dst_kind") == "imsi") & F.col("dst_value").isNotNull())
    seen = used.groupBy(F.trim("src_value").alias("phone"), F.trim("dst_value").alias("imsi"), F.col("observed_at").alias("first_seen")).agg(
        F.count("*").alias("observations")
    )
    by_day = _periods(seen.withColumn("last_seen", F.col("first_seen")).withColumn("day", F.to_date("first_seen")), ["phone", "day"])
    later = F.lead("first_seen").over(Window.partitionBy("phone").orderBy("first_seen", "imsi"))
    periods = _periods(by_day.drop("day"), ["phone"]).withColumn("is_current", later.isNull())
    return periods.select("phone", "imsi", "first_seen", "last_seen", "observations", "is_current")


PHONE_SIM_HISTORY_SQL = """
WITH o AS (SELECT trim(src_value) AS phone, trim(dst_value) AS imsi, observed_at FROM identity_links
           WHERE lower(trim(src_kind)) = 'phone' AND lower(trim(dst_kind)) = 'imsi' AND dst_value IS NOT NULL),
n AS (SELECT *, row_number() OVER (PARTITION BY phone ORDER BY observed_at, imsi)
              - row_number() OVER (PARTITION BY phone, imsi ORDER BY observed_at) AS run FROM o),
p AS (SELECT phone, imsi, min(observed_at) AS first_seen, max(observed_at) AS last_seen, count(*)::BIGINT AS observations
      FROM n GROUP BY phone, imsi, run)
SELECT *, lead(first_seen) OVER (PARTITION BY phone ORDER BY first_seen, imsi) IS NULL AS is_current FROM p
"""
