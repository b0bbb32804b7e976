"""Table access as data: listings, grants, revokes, role sync and audits.

Permissions live in one *grants* table,
``(schema_name, table_name, principal, permission, grantable)``, unique on its
first four columns.  Grant and revoke requests are set union and difference on
that key; role sync copies a source role's keys to mapped target principals.
These operators compute and audit access; they do not enforce it.

Every operator is a join or an aggregation keyed by table and principal, so a
principal that holds access on most tables spreads across all partitions.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ferryline.functions import principals as pr
from ferryline.functions import sketches

KEY = ["schema_name", "table_name", "principal", "permission"]
GRANT_COLUMNS = KEY + ["grantable"]
DEFAULT_AS_OF = "2024/12/31 00:00:00"

# A permission-list literal: brackets around zero or more quoted strings
# separated by commas, with optional spaces.
_QUOTED = r"""'[^']*'|"[^"]*\""""
_LIST = r"""^\[\s*(?:(?:'[^']*'|"[^"]*")(?:\s*,\s*(?:'[^']*'|"[^"]*"))*)?\s*\]\z"""


# --------------------------------------------------------------------------
# Inputs
# --------------------------------------------------------------------------

def table_inventory(catalog_entries: DataFrame) -> DataFrame:
    """Distinct (schema, table) of the catalog without the information schema and temporary views."""
    return catalog_entries.filter(
        ~F.col("is_temporary") & (F.col("database_name") != "information_schema")
    ).select(F.col("database_name").alias("schema_name"), "table_name").distinct()


def latest_listing(permission_dump: DataFrame) -> DataFrame:
    """Rows of each table's latest listing (earlier listings of a table are stale)."""
    latest = permission_dump.groupBy("schema_name", "table_name").agg(
        F.max("listed_at").alias("listed_at"))
    return permission_dump.join(latest, ["schema_name", "table_name", "listed_at"], "left_semi")


def normalize_grants(permission_dump: DataFrame) -> DataFrame:
    """Flatten permission listings into one grants row per table, principal and permission.

    A principal's permissions are the union of plain and grant-option lists over
    all its entries on the table; a permission is grantable when any entry lists
    it with grant option.  Entries with no principal are skipped.
    """
    snap = latest_listing(permission_dump)
    entries = snap.select("schema_name", "table_name",
                          F.explode("principal_resource_permissions").alias("e"))
    entries = entries.select(
        "schema_name", "table_name",
        F.col("e.principal.identifier").alias("principal"),
        F.concat(
            F.transform(F.coalesce(F.col("e.permissions"), F.array().cast("array<string>")),
                        lambda p: F.struct(p.alias("permission"), F.lit(False).alias("g"))),
            F.transform(F.coalesce(F.col("e.permissions_with_grant_option"),
                                   F.array().cast("array<string>")),
                        lambda p: F.struct(p.alias("permission"), F.lit(True).alias("g"))),
        ).alias("perms"),
    ).filter(F.col("principal").isNotNull())
    rows = entries.select("schema_name", "table_name", "principal",
                          F.explode("perms").alias("p")).filter(F.col("p.permission").isNotNull())
    return rows.groupBy("schema_name", "table_name", "principal",
                        F.col("p.permission").alias("permission")).agg(
        F.bool_or("p.g").alias("grantable"))


def parse_permission_list(literal: Column) -> Column:
    """Distinct sorted strings of a list literal such as ``['SELECT', 'ALTER']``; NULL otherwise."""
    tokens = F.regexp_extract_all(literal, F.lit(_QUOTED), 0)
    values = F.transform(tokens, lambda t: F.substring(t, F.lit(2), F.length(t) - 2))
    return F.when(literal.rlike(_LIST), F.array_sort(F.array_distinct(values)))


def parse_access_actions(actions: DataFrame, region: str = pr.DEFAULT_REGION) -> DataFrame:
    """Positional grant/revoke requests with their full principal and parsed permission list."""
    principal = pr.build(F.col("account"), F.col("principal_type"), F.col("principal_name"),
                         F.col("level"), region)
    perms = parse_permission_list(F.col("permissions"))
    return actions.select(
        "action_id", "action", "schema_name", "table_name",
        principal.alias("principal"), perms.alias("permissions"),
        (principal.isNotNull() & perms.isNotNull()).alias("valid"),
        "submitted_at",
    )


def request_keys(parsed: DataFrame, action: str | None = None) -> DataFrame:
    """One row per (request, listed permission) of valid requests, optionally of one action."""
    req = parsed.filter(F.col("valid"))
    if action is not None:
        req = req.filter(F.col("action") == action)
    return req.select("action_id", "action", "schema_name", "table_name", "principal",
                      F.explode("permissions").alias("permission"), "submitted_at")


# --------------------------------------------------------------------------
# Listings
# --------------------------------------------------------------------------

def access_listing(grants: DataFrame, inventory: DataFrame,
                   as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Access per inventory table and principal: parsed principal parts and sorted permissions."""
    g = grants.join(inventory, ["schema_name", "table_name"], "left_semi")
    per = g.groupBy("schema_name", "table_name", "principal").agg(
        F.array_sort(F.collect_set("permission")).alias("ACCESS"))
    parts = pr.parse(F.col("principal"))
    return per.select(
        F.col("schema_name").alias("SCHEMA"), F.col("table_name").alias("TABLE_NAME"),
        parts["account"].alias("ARN"), parts["principal_type"].alias("TYPE"),
        parts["principal_name"].alias("ROLE"), "ACCESS", parts["level"].alias("LEVEL"),
        F.lit(as_of).alias("AS_OF_DATE"),
    )


def compact_listing(listing: DataFrame) -> DataFrame:
    """The short report form: schema, table, principal name, permissions, as-of time."""
    return listing.select("SCHEMA", "TABLE_NAME", "ROLE", "ACCESS", "AS_OF_DATE")


# --------------------------------------------------------------------------
# Changes
# --------------------------------------------------------------------------

def _merge(start: DataFrame, added: DataFrame) -> DataFrame:
    """Union on the grants key; grantable is true when any side says so."""
    both = start.select(*GRANT_COLUMNS).unionByName(added.select(*GRANT_COLUMNS))
    return both.groupBy(*KEY).agg(F.coalesce(F.bool_or("grantable"), F.lit(False)).alias("grantable"))


def apply_grants(grants: DataFrame, parsed_actions: DataFrame) -> DataFrame:
    """Add every valid grant request's permissions; present keys keep their grant option."""
    req = request_keys(parsed_actions, "grant").select(*KEY).withColumn(
        "grantable", F.lit(None).cast("boolean"))
    return _merge(grants, req)


def apply_revokes(grants: DataFrame, parsed_actions: DataFrame) -> DataFrame:
    """Remove exactly the keys of valid revoke requests (with their grant option)."""
    req = request_keys(parsed_actions, "revoke").select(*KEY)
    return grants.select(*GRANT_COLUMNS).join(req, KEY, "left_anti")


def grant_all_tables(grants: DataFrame, inventory: DataFrame, database: str,
                     principal: str, permission: str = "SELECT") -> DataFrame:
    """Give one principal a permission with grant option on every inventory table of a database."""
    added = inventory.filter(F.col("schema_name") == database).select(
        "schema_name", "table_name",
        F.lit(principal).alias("principal"), F.lit(permission).alias("permission"),
        F.lit(True).alias("grantable"))
    return _merge(grants, added)


def role_sync_additions(grants: DataFrame, inventory: DataFrame, mapping: DataFrame,
                        region: str = pr.DEFAULT_REGION) -> DataFrame:
    """Keys each mapped target lacks compared with its source role, in one pass.

    Source rows are grants on inventory tables held by a parsed principal of
    type ``role`` whose name is a mapping's source role.  The target keeps the
    source's account; ``select_only`` mappings give ``SELECT`` alone.
    """
    parts = pr.parse(F.col("principal"))
    src = grants.join(inventory, ["schema_name", "table_name"], "left_semi").select(
        "schema_name", "table_name", "permission",
        parts["account"].alias("account"), parts["principal_type"].alias("ptype"),
        parts["principal_name"].alias("role"), parts["parsed"].alias("parsed"),
    ).filter(F.col("parsed") & (F.col("ptype") == "role"))
    m = mapping.select("target_name", "source_role", "target_type", "target_level",
                                   F.coalesce("select_only", F.lit(False)).alias("select_only"))
    joined = src.join(m, F.col("role") == F.col("source_role"))
    target = pr.build(F.col("account"), F.col("target_type"), F.col("target_name"),
                      F.col("target_level"), region)
    keys = joined.select(
        "schema_name", "table_name", target.alias("principal"),
        F.when(F.col("select_only"), F.lit("SELECT")).otherwise(F.col("permission")).alias("permission"),
    ).filter(F.col("principal").isNotNull()).distinct()
    return keys.join(grants.select(*KEY), KEY, "left_anti").withColumn("grantable", F.lit(False))


def role_sync_run(grants: DataFrame, inventory: DataFrame, mapping: DataFrame,
                  region: str = pr.DEFAULT_REGION) -> DataFrame:
    """Grants after one sync run: the listing taken once, then the missing keys added."""
    added = role_sync_additions(grants, inventory, mapping, region)
    return grants.select(*GRANT_COLUMNS).unionByName(added.select(*GRANT_COLUMNS))


def role_sync_closure(grants: DataFrame, inventory: DataFrame, mapping: DataFrame,
                      region: str = pr.DEFAULT_REGION) -> DataFrame:
    """Repeat sync until a pass adds nothing; report each added key with its pass number.

    Each pass's grants are checkpointed to the session's checkpoint folder, so
    the plan stays short however long the mapping chains are.
    """
    current = grants.select(*GRANT_COLUMNS).checkpoint()
    found = None
    for k in itertools.count(1):
        added = role_sync_additions(current, inventory, mapping, region).checkpoint()
        if added.isEmpty():
            break
        tagged = added.withColumn("round", F.lit(k).cast("int"))
        found = tagged if found is None else found.unionByName(tagged)
        current = current.unionByName(added.select(*GRANT_COLUMNS)).checkpoint()
    if found is None:
        spark = grants.sparkSession
        return spark.createDataFrame(
            [], "schema_name string, table_name string, principal string, permission string, "
                "grantable boolean, round int")
    return found


def role_driven_revokes(grants: DataFrame, inventory: DataFrame, mapping: DataFrame,
                        region: str = pr.DEFAULT_REGION) -> DataFrame:
    """Keys a mapped target holds on inventory tables that its source role does not grant.

    The converse of sync: for each mapping, the target's keys, in every account
    it holds any in, that no source row would produce.  That includes all keys
    of a target whose source role has lost everything.  Only reports; applying the result through :func:`apply_revokes` removes them.
    """
    parts = pr.parse(F.col("principal"))
    inv = grants.join(inventory, ["schema_name", "table_name"], "left_semi")
    accounts = inv.where(parts["parsed"]).select(parts["account"].alias("account"), parts["principal_name"].alias("name")).distinct()
    m = mapping.select("target_name", "source_role", "target_type", "target_level")
    targets = accounts.join(m, F.col("name") == F.col("target_name")).select(
        pr.build(F.col("account"), F.col("target_type"), F.col("target_name"),
                 F.col("target_level"), region).alias("principal"), "source_role").distinct()
    held = inv.join(targets, "principal")
    wanted = _sync_keys(grants, inventory, mapping, region)
    stale = held.select(*KEY, "source_role").join(wanted, KEY, "left_anti")
    return stale.withColumn("action", F.lit("revoke"))


def _sync_keys(grants: DataFrame, inventory: DataFrame, mapping: DataFrame, region: str) -> DataFrame:
    """All keys a sync pass would give targets (present or not)."""
    parts = pr.parse(F.col("principal"))
    src = grants.join(inventory, ["schema_name", "table_name"], "left_semi").select(
        "schema_name", "table_name", "permission",
        parts["account"].alias("account"), parts["principal_type"].alias("ptype"),
        parts["principal_name"].alias("role"), parts["parsed"].alias("parsed"),
    ).filter(F.col("parsed") & (F.col("ptype") == "role"))
    m = mapping.select("target_name", "source_role", "target_type", "target_level",
                                   F.coalesce("select_only", F.lit(False)).alias("select_only"))
    joined = src.join(m, F.col("role") == F.col("source_role"))
    target = pr.build(F.col("account"), F.col("target_type"), F.col("target_name"),
                      F.col("target_level"), region)
    return joined.select(
        "schema_name", "table_name", target.alias("principal"),
        F.when(F.col("select_only"), F.lit("SELECT")).otherwise(F.col("permission")).alias("permission"),
    ).distinct()


def replay_actions(grants: DataFrame, parsed_actions: DataFrame) -> DataFrame:
    """Final grants after applying all valid requests in submission order (ties: action id).

    Only the order of requests on the same key matters, so each key is settled
    by an aggregate: the last request decides presence, and a key re-granted
    after any revoke loses its grant option.  Aggregates combine map-side, so a
    key with very many requests never collects them in one task.
    """
    req = request_keys(parsed_actions).select(
        *KEY, F.struct("submitted_at", "action_id").alias("ord"), "action")
    per_key = req.groupBy(*KEY).agg(
        F.max_by("action", "ord").alias("last_action"),
        F.max(F.when(F.col("action") == "revoke", F.col("ord"))).alias("last_revoke"),
    )
    start = grants.select(*GRANT_COLUMNS).withColumn("present", F.lit(True))
    both = start.join(per_key, KEY, "full_outer")
    present = F.when(F.col("last_action").isNull(), F.coalesce("present", F.lit(False))) \
        .otherwise(F.col("last_action") == "grant")
    grantable = F.when(F.col("last_revoke").isNotNull(), F.lit(False)) \
        .otherwise(F.coalesce("grantable", F.lit(False)))
    return both.filter(present).select(*KEY, grantable.alias("grantable"))


def access_history(grants: DataFrame, parsed_actions: DataFrame) -> DataFrame:
    """Periods in which each key was held with the same grant option.

    held_from is NULL for access held from the start, held_to for access that
    never ended.  Requests are first reduced to the state after each moment, so
    only moments, not requests, are ordered within a key; requests that change
    nothing and states that last no time show no period.
    """
    moments = request_keys(parsed_actions).groupBy(*KEY, F.col("submitted_at").alias("at")).agg(
        (F.max_by("action", "action_id") == "grant").alias("held"), F.bool_or(F.col("action") == "revoke").alias("revoked"),
        F.lit(False).alias("option"))
    start = grants.select(*KEY, F.lit(None).cast("timestamp").alias("at"), F.lit(True).alias("held"),
                          F.lit(False).alias("revoked"), F.coalesce("grantable", F.lit(False)).alias("option"))
    in_time = Window.partitionBy(*KEY).orderBy(F.col("at").asc_nulls_first())
    so_far = in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # The grant option comes only from the start and is lost with the first revoke.
    option = F.max("option").over(so_far) & ~F.max("revoked").over(so_far)
    states = start.unionByName(moments).withColumn("state", F.struct("held", (F.col("held") & option).alias("grantable")))
    changes = states.withColumn("before", F.lag("state").over(in_time)).filter(
        F.col("before").isNull() | (F.col("before") != F.col("state")))
    return changes.withColumn("held_to", F.lead("at").over(in_time)).filter("state.held").select(
        *KEY, "state.grantable", F.col("at").alias("held_from"), "held_to")


# --------------------------------------------------------------------------
# Audits
# --------------------------------------------------------------------------

def orphan_grants(grants: DataFrame, inventory: DataFrame) -> DataFrame:
    """Grants on tables missing from the catalog inventory, per table."""
    return grants.join(inventory, ["schema_name", "table_name"], "left_anti").groupBy(
        "schema_name", "table_name").agg(
        F.count_distinct("principal").alias("principals"), F.count(F.lit(1)).alias("grants"))


def tables_without_grants(grants: DataFrame, inventory: DataFrame,
                          permission_dump: DataFrame) -> DataFrame:
    """Inventory tables nobody holds anything on, and whether the service listed them at all."""
    bare = inventory.join(grants.select("schema_name", "table_name").distinct(),
                          ["schema_name", "table_name"], "left_anti")
    listed = permission_dump.select("schema_name", "table_name").distinct() \
        .withColumn("listed", F.lit(True))
    return bare.join(listed, ["schema_name", "table_name"], "left").select(
        "schema_name", "table_name", F.coalesce("listed", F.lit(False)).alias("listed"))


def grant_option_holders(grants: DataFrame) -> DataFrame:
    """Per principal and permission: tables and schemas where it holds the grant option."""
    return grants.filter("grantable").groupBy("principal", "permission").agg(
        F.count_distinct("schema_name", "table_name").alias("tables"),
        F.count_distinct("schema_name").alias("schemas"))


def principal_directory(grants: DataFrame) -> DataFrame:
    """Every distinct principal with its parsed parts and how widely it holds access."""
    per = grants.groupBy("principal").agg(
        F.count_distinct("schema_name", "table_name").alias("tables"),
        F.count(F.lit(1)).alias("grants"))
    parts = pr.parse(F.col("principal"))
    return per.select("principal", parts["account"].alias("account"),
                      parts["principal_type"].alias("principal_type"),
                      parts["principal_name"].alias("principal_name"),
                      parts["level"].alias("level"), parts["parsed"].alias("parsed"),
                      "tables", "grants")


def access_counts_by_schema(grants: DataFrame, inventory: DataFrame) -> DataFrame:
    """Per schema and permission on inventory tables: tables, principals and grantable rows."""
    g = grants.join(inventory, ["schema_name", "table_name"], "left_semi")
    return g.groupBy("schema_name", "permission").agg(
        F.count_distinct("table_name").alias("tables"),
        F.count_distinct("principal").alias("principals"),
        F.count_if("grantable").alias("grantable_rows"))


def approx_principals_per_schema(grants: DataFrame) -> DataFrame:
    """Per schema: exact grant rows and HyperLogLog estimates of principals and tables."""
    return grants.groupBy("schema_name").agg(
        F.count(F.lit(1)).alias("grants"),
        sketches.approx_distinct(F.col("principal")).alias("approx_principals"),
        sketches.approx_distinct(F.col("table_name")).alias("approx_tables"))


def unapplied_grant_requests(grants: DataFrame, parsed_actions: DataFrame) -> DataFrame:
    """Valid grant requests whose key the current listings do not show."""
    req = request_keys(parsed_actions, "grant")
    return req.join(grants.select(*KEY), KEY, "left_anti").select(
        "action_id", "permission", "schema_name", "table_name", "principal", "submitted_at")


def duplicate_action_requests(actions: DataFrame) -> DataFrame:
    """Requests submitted more than once with identical content under different ids."""
    content = [c for c in actions.columns if c not in ("action_id", "submitted_at")]
    return actions.groupBy(*content).agg(
        F.min("action_id").alias("first_action_id"),
        F.max("action_id").alias("last_action_id"),
        F.count(F.lit(1)).alias("copies"),
        F.min("submitted_at").alias("first_submitted"),
    ).filter(F.col("copies") >= 2).select("first_action_id", "last_action_id", "copies",
                                          "first_submitted")


def listing_as_actions(listing: DataFrame) -> DataFrame:
    """Turn access-report rows back into grant requests (the action-file layout)."""
    return listing.select(
        F.monotonically_increasing_id().alias("action_id"),
        F.lit("grant").alias("action"),
        F.col("SCHEMA").alias("schema_name"), F.col("TABLE_NAME").alias("table_name"),
        F.col("ARN").alias("account"), F.col("TYPE").alias("principal_type"),
        F.col("ROLE").alias("principal_name"),
        F.col("ACCESS").alias("permission_list"), F.col("LEVEL").alias("level"),
    )


def mirror_listing(listing: DataFrame, region: str = pr.DEFAULT_REGION) -> DataFrame:
    """Grants rebuilt from a saved access report, as granted onto empty grants."""
    principal = pr.build(F.col("ARN"), F.col("TYPE"), F.col("ROLE"), F.col("LEVEL"), region)
    rows = listing.select(F.col("SCHEMA").alias("schema_name"), F.col("TABLE_NAME").alias("table_name"),
                          principal.alias("principal"), F.explode("ACCESS").alias("permission"))
    return rows.filter(F.col("principal").isNotNull()).select(*KEY).distinct() \
        .withColumn("grantable", F.lit(False))


# Reference SQL (DuckDB dialect) over the input tables, used by the tests to
# check the DataFrame operators above.

INVENTORY_SQL_CTE = """
inventory AS (
  SELECT DISTINCT database_name AS schema_name, table_name FROM catalog_entries
  WHERE NOT is_temporary AND database_name <> 'information_schema')
"""

GRANTS_SQL_CTE = """
latest AS (
  SELECT p.* FROM permission_dump p
  JOIN (SELECT schema_name, table_name, max(listed_at) AS listed_at FROM permission_dump GROUP BY ALL) m
  USING (schema_name, table_name, listed_at)),
entries AS (
  SELECT schema_name, table_name, unnest(principal_resource_permissions) AS e FROM latest),
perms AS (
  SELECT schema_name, table_name, e.principal.identifier AS principal,
         unnest(coalesce(e.permissions, []::VARCHAR[])) AS permission, false AS g FROM entries
  UNION ALL
  SELECT schema_name, table_name, e.principal.identifier AS principal,
         unnest(coalesce(e.permissions_with_grant_option, []::VARCHAR[])) AS permission, true AS g FROM entries),
grants AS (
  SELECT schema_name, table_name, principal, permission, bool_or(g) AS grantable
  FROM perms WHERE principal IS NOT NULL AND permission IS NOT NULL GROUP BY ALL)
"""

TABLE_INVENTORY_SQL = "WITH " + INVENTORY_SQL_CTE + "SELECT schema_name, table_name FROM inventory"

NORMALIZE_GRANTS_SQL = "WITH " + GRANTS_SQL_CTE + "SELECT * FROM grants"

ORPHAN_GRANTS_SQL = "WITH " + GRANTS_SQL_CTE + "," + INVENTORY_SQL_CTE + """
SELECT schema_name, table_name, count(DISTINCT principal) AS principals, count(*) AS grants
FROM grants g
WHERE NOT EXISTS (SELECT 1 FROM inventory i WHERE i.schema_name = g.schema_name AND i.table_name = g.table_name)
GROUP BY ALL
"""

TABLES_WITHOUT_GRANTS_SQL = "WITH " + GRANTS_SQL_CTE + "," + INVENTORY_SQL_CTE + """
SELECT i.schema_name, i.table_name,
       EXISTS (SELECT 1 FROM permission_dump p
               WHERE p.schema_name = i.schema_name AND p.table_name = i.table_name) AS listed
FROM inventory i
WHERE NOT EXISTS (SELECT 1 FROM grants g WHERE g.schema_name = i.schema_name AND g.table_name = i.table_name)
"""

GRANT_OPTION_HOLDERS_SQL = "WITH " + GRANTS_SQL_CTE + """
SELECT principal, permission, count(DISTINCT (schema_name, table_name)) AS tables,
       count(DISTINCT schema_name) AS schemas
FROM grants WHERE grantable GROUP BY ALL
"""

ACCESS_COUNTS_BY_SCHEMA_SQL = "WITH " + GRANTS_SQL_CTE + "," + INVENTORY_SQL_CTE + """
SELECT g.schema_name, g.permission, count(DISTINCT g.table_name) AS tables,
       count(DISTINCT g.principal) AS principals, count(*) FILTER (WHERE g.grantable) AS grantable_rows
FROM grants g JOIN inventory i USING (schema_name, table_name)
GROUP BY ALL
"""

GRANT_SELECT_ALL_TABLES_SQL = "WITH " + GRANTS_SQL_CTE + "," + INVENTORY_SQL_CTE + """,
added AS (
  SELECT schema_name, table_name, 'arn:aws:iam::004455667788:role/bi_service' AS principal,
         'SELECT' AS permission, true AS grantable
  FROM inventory WHERE schema_name = 'mart')
SELECT schema_name, table_name, principal, permission, bool_or(grantable) AS grantable
FROM (SELECT * FROM grants UNION ALL SELECT * FROM added) GROUP BY ALL
"""

DUPLICATE_ACTION_REQUESTS_SQL = """
SELECT min(action_id) AS first_action_id, max(action_id) AS last_action_id, count(*) AS copies,
       min(submitted_at) AS first_submitted
FROM access_actions
GROUP BY action, schema_name, table_name, account, principal_type, principal_name, permissions, level
HAVING count(*) >= 2
"""

PARSED_ACTIONS_SQL_CTE = r"""
parsed AS (
  SELECT action_id, action, schema_name, table_name, submitted_at,
         CASE WHEN account IS NULL AND principal_type IS NULL AND level IS NULL THEN principal_name
              WHEN level = 'quicksight'
                THEN 'arn:aws:quicksight:eu-west-1:' || account || ':' || principal_type || '/' || principal_name
              ELSE 'arn:aws:iam::' || account || ':' || principal_type || '/' || principal_name END AS principal,
         CASE WHEN regexp_full_match(permissions,
                '\[\s*(?:(?:''[^'']*''|"[^"]*")(?:\s*,\s*(?:''[^'']*''|"[^"]*"))*)?\s*\]')
              THEN list_sort(list_distinct(list_transform(
                     regexp_extract_all(permissions, '''[^'']*''|"[^"]*"'), lambda x: x[2:-2]))) END AS permissions
  FROM access_actions),
requests AS (
  SELECT action_id, action, schema_name, table_name, principal, unnest(permissions) AS permission, submitted_at
  FROM parsed WHERE principal IS NOT NULL AND permissions IS NOT NULL)
"""

PARSE_ACCESS_ACTIONS_SQL = "WITH " + PARSED_ACTIONS_SQL_CTE + """
SELECT action_id, action, schema_name, table_name, principal, permissions,
       principal IS NOT NULL AND permissions IS NOT NULL AS valid
FROM parsed
"""

GRANT_ACTION_FILE_SQL = "WITH " + GRANTS_SQL_CTE + "," + PARSED_ACTIONS_SQL_CTE + """
SELECT schema_name, table_name, principal, permission, coalesce(bool_or(grantable), false) AS grantable
FROM (SELECT * FROM grants
      UNION ALL
      SELECT schema_name, table_name, principal, permission, NULL FROM requests WHERE action = 'grant')
GROUP BY ALL
"""

REVOKE_ACTION_FILE_SQL = "WITH " + GRANTS_SQL_CTE + "," + PARSED_ACTIONS_SQL_CTE + """
SELECT * FROM grants g
WHERE NOT EXISTS (SELECT 1 FROM requests r
                  WHERE r.action = 'revoke' AND r.schema_name = g.schema_name AND r.table_name = g.table_name
                    AND r.principal = g.principal AND r.permission = g.permission)
"""

UNAPPLIED_GRANT_REQUESTS_SQL = "WITH " + GRANTS_SQL_CTE + "," + PARSED_ACTIONS_SQL_CTE + """
SELECT action_id, permission, schema_name, table_name, principal, submitted_at
FROM requests r
WHERE r.action = 'grant'
  AND NOT EXISTS (SELECT 1 FROM grants g
                  WHERE r.schema_name = g.schema_name AND r.table_name = g.table_name
                    AND r.principal = g.principal AND r.permission = g.permission)
"""

PRINCIPAL_DIRECTORY_SQL = "WITH " + GRANTS_SQL_CTE + """,
per AS (
  SELECT principal, count(DISTINCT (schema_name, table_name)) AS tables, count(*) AS grants
  FROM grants GROUP BY principal),
parts AS (
  SELECT *, starts_with(principal, 'arn:') AND contains(principal, '/') AS parsed,
         regexp_extract(principal, '([^/]*)$', 1) AS name FROM per),
more AS (
  SELECT *, left(principal, length(principal) - length(name) - 1) AS before FROM parts),
typed AS (
  SELECT *, regexp_extract(before, '([^:]*)$', 1) AS ptype FROM more)
SELECT principal,
       CASE WHEN parsed THEN regexp_extract(left(before, length(before) - length(ptype) - 1), '([^:]*)$', 1) END
         AS account,
       CASE WHEN parsed THEN ptype END AS principal_type,
       CASE WHEN parsed THEN name ELSE principal END AS principal_name,
       CASE WHEN parsed THEN split_part(principal, ':', 3) END AS level,
       parsed, tables, grants
FROM typed
"""

ACCESS_LISTING_SQL_CTE = GRANTS_SQL_CTE + "," + INVENTORY_SQL_CTE + """,
per AS (
  SELECT g.schema_name, g.table_name, g.principal, list_sort(list(DISTINCT g.permission)) AS access
  FROM grants g JOIN inventory i USING (schema_name, table_name) GROUP BY ALL),
parts AS (
  SELECT *, starts_with(principal, 'arn:') AND contains(principal, '/') AS parsed,
         regexp_extract(principal, '([^/]*)$', 1) AS name FROM per),
more AS (SELECT *, left(principal, length(principal) - length(name) - 1) AS before FROM parts),
typed AS (SELECT *, regexp_extract(before, '([^:]*)$', 1) AS ptype FROM more),
listing AS (
  SELECT schema_name AS "SCHEMA", table_name AS "TABLE_NAME",
         CASE WHEN parsed THEN regexp_extract(left(before, length(before) - length(ptype) - 1), '([^:]*)$', 1) END
           AS "ARN",
         CASE WHEN parsed THEN ptype END AS "TYPE",
         CASE WHEN parsed THEN name ELSE principal END AS "ROLE",
         access AS "ACCESS",
         CASE WHEN parsed THEN split_part(principal, ':', 3) END AS "LEVEL",
         '2024/12/31 00:00:00' AS "AS_OF_DATE"
  FROM typed)
"""

ACCESS_LISTING_SQL = "WITH " + ACCESS_LISTING_SQL_CTE + "SELECT * FROM listing"

COMPACT_ACCESS_LISTING_SQL = "WITH " + ACCESS_LISTING_SQL_CTE + """
SELECT "SCHEMA", "TABLE_NAME", "ROLE", "ACCESS", "AS_OF_DATE" FROM listing
"""

ROLE_SYNC_ADDITIONS_SQL = "WITH " + GRANTS_SQL_CTE + "," + INVENTORY_SQL_CTE + """,
src AS (SELECT g.* FROM grants g JOIN inventory i USING (schema_name, table_name)),
parts AS (
  SELECT *, starts_with(principal, 'arn:') AND contains(principal, '/') AS parsed,
         regexp_extract(principal, '([^/]*)$', 1) AS name FROM src),
more AS (SELECT *, left(principal, length(principal) - length(name) - 1) AS before FROM parts),
typed AS (
  SELECT *, regexp_extract(before, '([^:]*)$', 1) AS ptype FROM more),
roles AS (
  SELECT *, regexp_extract(left(before, length(before) - length(ptype) - 1), '([^:]*)$', 1) AS account
  FROM typed WHERE parsed AND ptype = 'role'),
added AS (
  SELECT DISTINCT r.schema_name, r.table_name,
         CASE WHEN m.target_level = 'quicksight'
              THEN 'arn:aws:quicksight:eu-west-1:' || r.account || ':' || m.target_type || '/' || m.target_name
              ELSE 'arn:aws:iam::' || r.account || ':' || m.target_type || '/' || m.target_name END AS principal,
         CASE WHEN coalesce(m.select_only, false) THEN 'SELECT' ELSE r.permission END AS permission
  FROM roles r JOIN role_mapping m ON r.name = m.source_role)
SELECT a.schema_name, a.table_name, a.principal, a.permission, false AS grantable
FROM added a
WHERE NOT EXISTS (SELECT 1 FROM grants g
                  WHERE g.schema_name = a.schema_name AND g.table_name = a.table_name
                    AND g.principal = a.principal AND g.permission = a.permission)
"""
