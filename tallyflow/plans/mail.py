"""Mail headers: in-house edges by display name, contacts, their ranks, and name collisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.functions.text import display_name
from tallyflow.operators.pairs import link_ranks, pair_directions, triangle_counts
from tallyflow.sources.tables import read_table

IN_HOUSE_DOMAIN = "@corvane.example"


def mail_edges(headers: DataFrame, domain: str = IN_HOUSE_DOMAIN) -> DataFrame:
    """One row per in-house recipient of a mail from an in-house sender, with display names.

    Recipients are cut at ';'; ``position`` is the piece's place among all pieces.
    Self-mail gives an edge; repeated headers give repeated edges.
    """
    rows = headers.filter(F.col("sender").endswith(domain) & F.col("recipients").isNotNull())
    pieces = rows.select("sent_at", "sender",
                         F.posexplode(F.split(F.col("recipients"), ";", -1)).alias("_pos", "recipient"))
    edges = pieces.filter(F.col("recipient").endswith(domain))
    return edges.select("sent_at", "sender", "recipient", (F.col("_pos") + 1).cast("int").alias("position"),
                        display_name("sender", domain).alias("sender_name"),
                        display_name("recipient", domain).alias("recipient_name"))


def mail_edges_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return mail_edges(read_table(spark, data_dir, "mail_headers"))


def contact_relations(headers: DataFrame, domain: str = IN_HOUSE_DOMAIN, include_directed: bool = True) -> DataFrame:
    """Unordered pairs of different names with mail between them: 'reciprocal' or 'directed'."""
    edges = mail_edges(headers, domain).select("sender_name", "recipient_name")
    flags = pair_directions(edges, "sender_name", "recipient_name")
    relation = F.when(F.col("a_to_b") & F.col("b_to_a"), F.lit("reciprocal")).otherwise(F.lit("directed"))
    out = flags.select(relation.alias("relation"), "a", "b", F.concat_ws(" : ", "a", "b").alias("pair"))
    return out if include_directed else out.filter(F.col("relation") == "reciprocal")


def contact_relations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return contact_relations(read_table(spark, data_dir, "mail_headers"))


def reciprocal_contacts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return contact_relations(read_table(spark, data_dir, "mail_headers"), include_directed=False)


def contact_rank(headers: DataFrame, domain: str = IN_HOUSE_DOMAIN) -> DataFrame:
    """How central each in-house person is: mail from central people counts more.

    Repeated mail is one link and mail between equal names is none, so people
    without other links are left out.
    """
    return link_ranks(mail_edges(headers, domain), "sender_name", "recipient_name").withColumnRenamed("id", "name")


def contact_rank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return contact_rank(read_table(spark, data_dir, "mail_headers"))


def contact_triangles(headers: DataFrame, domain: str = IN_HOUSE_DOMAIN) -> DataFrame:
    """Per person with a reciprocal contact: contacts, triangles among them, and closeness.

    ``closeness`` is the share of pairs of the person's contacts who are contacts
    themselves, NULL for someone with one contact.
    """
    counts = triangle_counts(contact_relations(headers, domain, include_directed=False))
    pairs = F.col("links") * (F.col("links") - 1) / 2
    return counts.select(F.col("id").alias("name"), F.col("links").alias("contacts"), "triangles",
                         F.when(F.col("links") > 1, F.col("triangles") / pairs).alias("closeness"))


def contact_triangles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return contact_triangles(read_table(spark, data_dir, "mail_headers", ["sent_at", "sender", "recipients"]))


def display_name_collisions(headers: DataFrame, domain: str = IN_HOUSE_DOMAIN) -> DataFrame:
    """Display names given by two or more distinct in-house addresses, with those addresses sorted.

    Addresses are made distinct per name before they are gathered, so each list
    holds one entry per distinct address only.
    """
    senders = headers.select(F.col("sender").alias("address"))
    recipients = headers.select(F.explode(F.split(F.col("recipients"), ";", -1)).alias("address"))
    addresses = senders.unionAll(recipients).filter(F.col("address").endswith(domain)).distinct()
    named = addresses.select(display_name("address", domain).alias("name"), "address")
    grouped = named.groupBy("name").agg(F.sort_array(F.collect_list("address")).alias("addresses"),
                                        F.count(F.lit(1)).alias("n"))
    return grouped.filter(F.col("n") >= 2)


def display_name_collisions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return display_name_collisions(read_table(spark, data_dir, "mail_headers", ["sender", "recipients"]))


def _duck_name(col: str) -> str:
    local = f"string_split({col}, '{IN_HOUSE_DOMAIN}')[1]"
    return (f"array_to_string(list_transform(string_split({local}, '.'), "
            f"lambda p: upper(p[1:1]) || lower(p[2:])), ' ')")


_DUCK_EDGES = f"""
pieces AS (
  SELECT sent_at, sender, unnest(string_split(recipients, ';')) AS recipient,
         generate_subscripts(string_split(recipients, ';'), 1) AS position
  FROM mail_headers WHERE ends_with(sender, '{IN_HOUSE_DOMAIN}') AND recipients IS NOT NULL
),
edges AS (
  SELECT sent_at, sender, recipient, CAST(position AS INTEGER) AS position,
         {_duck_name('sender')} AS sender_name, {_duck_name('recipient')} AS recipient_name
  FROM pieces WHERE ends_with(recipient, '{IN_HOUSE_DOMAIN}')
),
flags AS (
  SELECT least(sender_name, recipient_name) AS a, greatest(sender_name, recipient_name) AS b,
         bool_or(sender_name < recipient_name) AS ab, bool_or(sender_name > recipient_name) AS ba
  FROM edges WHERE sender_name <> recipient_name GROUP BY 1, 2
)"""

MAIL_EDGES_SQL = f"""
WITH {_DUCK_EDGES}
SELECT sent_at, sender, recipient, position, sender_name, recipient_name FROM edges
"""

CONTACT_RELATIONS_SQL = f"""
WITH {_DUCK_EDGES}
SELECT CASE WHEN ab AND ba THEN 'reciprocal' ELSE 'directed' END AS relation, a, b, a || ' : ' || b AS pair
FROM flags
"""

RECIPROCAL_CONTACTS_SQL = f"""
WITH {_DUCK_EDGES}
SELECT 'reciprocal' AS relation, a, b, a || ' : ' || b AS pair FROM flags WHERE ab AND ba
"""

CONTACT_TRIANGLES_SQL = f"""
WITH {_DUCK_EDGES},
k AS (SELECT a, b FROM flags WHERE ab AND ba),
l AS (SELECT a, b FROM k UNION ALL SELECT b, a FROM k),
t AS (SELECT x.a AS name, count(*) AS n FROM l x JOIN l y ON x.a = y.a AND x.b < y.b JOIN k ON k.a = x.b AND k.b = y.b GROUP BY 1),
c AS (SELECT a AS name, count(*) AS contacts FROM l GROUP BY 1)
SELECT name, contacts, coalesce(n, 0) AS triangles,
       CASE WHEN contacts > 1 THEN coalesce(n, 0) / (contacts * (contacts - 1) / 2) END AS closeness
FROM c LEFT JOIN t USING (name)
"""

DISPLAY_NAME_COLLISIONS_SQL = f"""
WITH addr AS (
  SELECT DISTINCT address FROM (
    SELECT sender AS address FROM mail_headers
    UNION ALL SELECT unnest(string_split(recipients, ';')) FROM mail_headers
  ) WHERE ends_with(address, '{IN_HOUSE_DOMAIN}')
),
named AS (SELECT {_duck_name('address')} AS name, address FROM addr)
SELECT name, list_sort(list(address)) AS addresses, count(*) AS n FROM named GROUP BY name HAVING count(*) >= 2
"""
