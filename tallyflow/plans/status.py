"""Transit status feed: delayed lines, per-line entries, entry counts per line and status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyflow.functions.text import strip_space
from tallyflow.sources.tables import read_table

SEPARATOR = " : "


def delayed_items(status: DataFrame, word: str = "Delays") -> DataFrame:
    """Lines listed in records whose value mentions ``word`` (case-sensitive), one row per piece.

    The list is the text before the first ' : ' (or the whole value), cut at ','
    with pieces kept exactly.
    """
    hits = status.filter(F.col("value").contains(word))
    items = F.substring_index(F.col("value"), SEPARATOR, 1)
    out = hits.select("status_id", F.posexplode(F.split(items, ",", -1)).alias("_pos", "item"))
    return (out.select("status_id", (F.col("_pos") + 1).cast("int").alias("position"), "item")
            .orderBy("status_id", "position"))


def delayed_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return delayed_items(read_table(spark, data_dir, "service_status", ["status_id", "value"]))


def status_entries(status: DataFrame) -> DataFrame:
    """Records holding ' : ' exactly once, expanded to (status_id, position, item, status)."""
    halves = F.split(F.col("value"), SEPARATOR, -1)
    used = status.filter(F.size(halves) == 2).select("status_id", halves.alias("_h"))
    out = used.select("status_id", F.get("_h", 1).alias("status"),
                      F.posexplode(F.split(F.get("_h", 0), ",", -1)).alias("_pos", "item"))
    return out.select("status_id", (F.col("_pos") + 1).cast("int").alias("position"), "item", "status")


def expand_status_items(status: DataFrame) -> DataFrame:
    """One 'item : status' entry per listed line, in record and list order."""
    e = status_entries(status)
    return (e.select("status_id", "position", F.concat(F.col("item"), F.lit(SEPARATOR), F.col("status")).alias("entry"))
            .orderBy("status_id", "position"))


def expand_status_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return expand_status_items(read_table(spark, data_dir, "service_status", ["status_id", "value"]))


def _late_runs(records: DataFrame, parts: list[str]) -> DataFrame:
    """Unbroken runs of late records (item, at, late, reports) within each part, in time order.

    ``run`` is 0 for a part's opening run, with no other record before it. ``ended`` is
    the next record's time. Each later run has a row even without late records, with
    ``opened``, the time of the record on time that comes before it.
    """
    part = Window.partitionBy(*parts).orderBy("at")
    marked = records.select("*", F.lead("at").over(part).alias("next"),
                            F.sum(F.when(F.col("late"), 0).otherwise(1)).over(part).alias("run"))
    late_at = F.when(F.col("late"), F.col("at"))
    return marked.groupBy(*parts, "run").agg(
        F.min(F.when(~F.col("late"), F.col("at"))).alias("opened"), F.min(late_at).alias("began"),
        F.max_by("next", "at").alias("ended"), F.sum("reports").alias("reports"))


def line_delay_spells(status: DataFrame, word: str = "Delays", block_days: int = 30) -> DataFrame:
    """Unbroken runs of delay reports per line: when each began and ended, and its reports.

    A record counts for every line it lists. Of several records of a line at one
    instant, the latest posted decides; records without an instant are left out. A
    spell ends with the line's next record, or not yet.

    There are few lines with long histories, so each history is cut into blocks of
    ``block_days``. Spells inside a block are settled there. Only what touches a border
    goes on, at most three rows a block: the opening run, the first record on time and
    the closing run.
    """
    halves = F.split(F.col("value"), SEPARATOR, -1)
    listed = (status.where((F.size(halves) == 2) & F.col("posted_at").isNotNull())
              .select("status_id", "posted_at", F.get(halves, 1).contains(word).alias("late"),
                      F.explode(F.split(F.get(halves, 0), ",", -1)).alias("piece"))
              .withColumn("item", strip_space("piece")).where("item != ''"))
    block = F.floor(F.unix_seconds("posted_at") / (block_days * 86_400)).alias("block")
    records = (listed.groupBy("item", F.col("posted_at").alias("at"), block).agg(F.max_by("late", "status_id").alias("late"))
               .withColumn("reports", F.when(F.col("late"), 1).otherwise(0)))
    runs = _late_runs(records, ["item", "block"])
    inside = (F.col("run") > 0) & F.col("ended").isNotNull()
    on_time = F.when(F.col("run") == 1, F.struct(F.col("opened").alias("at"), F.lit(False).alias("late"), F.lit(0).cast("long").alias("reports")))
    late = F.when(~inside & F.col("began").isNotNull(), F.struct(F.col("began").alias("at"), F.lit(True).alias("late"), "reports"))
    borders = runs.select("item", F.explode(F.array_compact(F.array(on_time, late))).alias("piece")).select("item", "piece.*")
    spells = ["item", "began", "ended", "reports"]
    return (runs.where(inside & F.col("began").isNotNull()).select(*spells)
            .unionByName(_late_runs(borders, ["item"]).where("began IS NOT NULL").select(*spells)))


def line_delay_spells_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return line_delay_spells(read_table(spark, data_dir, "service_status", ["status_id", "posted_at", "value"]))


def status_item_counts(status: DataFrame) -> DataFrame:
    """Entries per (item, status), both stripped of surrounding white space, case kept."""
    e = status_entries(status).select(strip_space("item").alias("item"), strip_space("status").alias("status"))
    return e.groupBy("item", "status").agg(F.count(F.lit(1)).alias("entries"))


def status_item_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return status_item_counts(read_table(spark, data_dir, "service_status", ["status_id", "value"]))


DELAYED_ITEMS_SQL = """
SELECT status_id, CAST(generate_subscripts(string_split(string_split(value, ' : ')[1], ','), 1) AS INTEGER) AS position,
       unnest(string_split(string_split(value, ' : ')[1], ',')) AS item
FROM service_status WHERE contains(value, 'Delays')
ORDER BY status_id, position
"""

_DUCK_ENTRIES = """
used AS (
  SELECT status_id, string_split(value, ' : ') AS h FROM service_status
  WHERE len(string_split(value, ' : ')) = 2
),
entries AS (
  SELECT status_id, h[2] AS status, unnest(string_split(h[1], ',')) AS item,
         CAST(generate_subscripts(string_split(h[1], ','), 1) AS INTEGER) AS position
  FROM used
)"""

EXPAND_STATUS_ITEMS_SQL = f"""
WITH {_DUCK_ENTRIES}
SELECT status_id, position, item || ' : ' || status AS entry FROM entries ORDER BY status_id, position
"""

STATUS_ITEM_COUNTS_SQL = rf"""
WITH {_DUCK_ENTRIES}
SELECT regexp_replace(item, '^\s+|\s+$', '', 'g') AS item, regexp_replace(status, '^\s+|\s+$', '', 'g') AS status,
       count(*) AS entries
FROM entries GROUP BY 1, 2
"""

LINE_DELAY_SPELLS_SQL = """
WITH p AS (
  SELECT status_id, posted_at, contains(string_split(value, ' : ')[2], 'Delays') AS late,
         trim(unnest(string_split(string_split(value, ' : ')[1], ','))) AS item
  FROM service_status WHERE len(string_split(value, ' : ')) = 2 AND posted_at IS NOT NULL
),
r AS (SELECT item, posted_at, arg_max(late, status_id) AS late FROM p WHERE item <> '' GROUP BY 1, 2),
m AS (
  SELECT *, lead(posted_at) OVER w AS next, row_number() OVER w - row_number() OVER (PARTITION BY item, late ORDER BY posted_at) AS spell
  FROM r WINDOW w AS (PARTITION BY item ORDER BY posted_at)
)
SELECT item, min(posted_at) AS began, arg_max(struct_pack(n := next), posted_at).n AS ended, count(*) AS reports
FROM m WHERE late GROUP BY item, spell
"""
