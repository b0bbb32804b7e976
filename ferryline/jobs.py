"""Runnable jobs: each takes a session and the folder holding the input tables.

Every function here reads the input Parquet tables from ``data_dir`` (one
``<name>.parquet`` per table), runs one job of the library and returns its
result as a DataFrame.  Jobs that write (published tables, reports, grant
snapshots) write under the session's checkpoint folder
(``spark.checkpoint.dir``), which on a cluster is shared storage.  Each
Spark application gets its own workspace there, so runs never touch each
other's files.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferryline.functions import naming
from ferryline.operators import catalog as cat
from ferryline.operators import checks as chk
from ferryline.operators import constraints as con
from ferryline.operators import dictionary as dic
from ferryline.operators import extracts as ex
from ferryline.operators import grants as gr
from ferryline.operators import landing
from ferryline.operators import reconciliation as rec
from ferryline.operators import versions as ver
from ferryline.plans import export as exp
from ferryline.plans import history as his
from ferryline.plans import ingest as ing
from ferryline.plans import repair
from ferryline.plans import reports as rep
from ferryline.plans import signoff as sig
from ferryline.sources import action_files, tables
from ferryline.streaming import action_stream as ast
from ferryline.streaming import arrivals as arr
from ferryline.streaming import landing_stream as lst

AS_OF = "2024/12/31 00:00:00"
AS_OF_DATE = _dt.date(2024, 12, 31)
REGION = "eu-west-1"


# --------------------------------------------------------------------------
# Inputs and workspace
# --------------------------------------------------------------------------

def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table, ``<data_dir>/<name>.parquet``."""
    return tables.read_input(spark, data_dir, name)


def workspace(spark: SparkSession, data_dir: str, name: str, fresh: bool = False) -> str:
    """A folder for one job's outputs under the session's checkpoint folder.

    The checkpoint folder is read from the session.  Only when it is unset is
    one set, under the session's warehouse directory (the cluster's shared
    table storage), so outputs never land in a machine-local temporary folder.
    """
    base = spark.sparkContext.getCheckpointDir()
    if not base:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        spark.sparkContext.setCheckpointDir(f"{warehouse.rstrip('/')}/_ferryline_checkpoints")
        base = spark.sparkContext.getCheckpointDir()
    tag = hashlib.sha1(data_dir.encode()).hexdigest()[:10]
    app = spark.sparkContext.applicationId
    path = f"{base.rstrip('/')}/ferryline/{app}/{tag}/{name}"
    return f"{path}/{uuid.uuid4().hex[:12]}" if fresh else path


#: Latest load per application, folder and routing rule, with the state of the inputs it saw.
_LOADED: dict = {}
#: The load whose tables each catalog database shows.
_SHOWN: dict = {}


def loaded_warehouse(spark: SparkSession, data_dir: str, rule: str = naming.SUFFIX,
                     database: str = "dw") -> tuple[ing.Layout, ing.LoadResult, list[dict]]:
    """The batch load of ``data_dir`` published in this application's workspace.

    Within one application a second request reuses the load while the input
    files are unchanged.  When files have changed, the incremental load (see
    :mod:`ferryline.plans.ingest`) brings the published tables up to date.
    """
    layout = ing.Layout(root=workspace(spark, data_dir, f"warehouse_{rule}"), database=database, rule=rule)
    key = (spark.sparkContext.applicationId, data_dir, rule)
    if _SHOWN.get(database) != key:
        _clear_catalog(spark, database)
    _SHOWN[database] = key
    seen = tuple(tables.input_state(spark, data_dir, name) for name in ("landed_files", "extract_records"))
    if key in _LOADED and _LOADED[key][2] == seen:
        result, rows, _ = _LOADED[key]
        if not _registered(spark, database, rows):
            ing.register_tables(spark, layout, ing.table_shapes(rows))
    else:
        lf = read_table(spark, data_dir, "landed_files")
        er = read_table(spark, data_dir, "extract_records")
        result = ing.ingest(spark, lf, er, layout)
        rows = [r.asDict() for r in result.slices.collect()]
        _LOADED[key] = (result, rows, seen)
    return layout, result, ing.table_shapes(rows)


def _clear_catalog(spark: SparkSession, database: str) -> None:
    """Drop the definitions of another load's tables; their files stay, and so do tables that others defined."""
    if spark.catalog.databaseExists(database):
        for table in spark.catalog.listTables(database):
            if table.tableType == "EXTERNAL":
                ing.drop_registered(spark, database, table.name)


def _registered(spark: SparkSession, database: str, rows: list[dict]) -> bool:
    """Whether every registrable published table is in the catalog (one listing call)."""
    if not spark.catalog.databaseExists(database):
        return False
    present = {t.name.lower() for t in spark.catalog.listTables(database)}
    wanted = {r["table_name"].lower() for r in rows if ing.CATALOG_NAME.match(r["table_name"])}
    return wanted <= present


def _slices(spark: SparkSession, data_dir: str) -> tuple[ing.Layout, list[dict], list[dict]]:
    layout, result, shapes = loaded_warehouse(spark, data_dir)
    return layout, _LOADED[(spark.sparkContext.applicationId, data_dir, naming.SUFFIX)][1], shapes


def _inventory(spark, data_dir):
    return gr.table_inventory(read_table(spark, data_dir, "catalog_entries"))


def _grants(spark, data_dir):
    return gr.normalize_grants(read_table(spark, data_dir, "permission_dump"))


def _parsed_actions(spark, data_dir):
    return gr.parse_access_actions(read_table(spark, data_dir, "access_actions"), REGION)


def _snapshot(spark: SparkSession, df: DataFrame, data_dir: str, name: str) -> DataFrame:
    """Write a grants snapshot to a new folder (never over its input) and read it back."""
    path = workspace(spark, data_dir, f"grants/{name}", fresh=True)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def _reported(spark: SparkSession, data_dir: str, df: DataFrame, name: str) -> DataFrame:
    """Compute a result once, save it as a dated report and return it."""
    out = ing.materialize(df, workspace(spark, data_dir, f"results/{name}", fresh=True))
    rep.write_report(out, workspace(spark, data_dir, "reports"), name, AS_OF_DATE, files=None)
    return out


# --------------------------------------------------------------------------
# Access
# --------------------------------------------------------------------------

def normalize_grants(spark, data_dir):
    """Grants table flattened from the latest permission listings."""
    return _grants(spark, data_dir)


def parse_access_actions(spark, data_dir):
    """Grant/revoke requests with built principals and parsed permission lists."""
    return _parsed_actions(spark, data_dir).drop("submitted_at")


def access_listing_report(spark, data_dir, as_of: str = AS_OF):
    """Access matrix of inventory tables, also saved as a dated CSV report."""
    listing = gr.access_listing(_grants(spark, data_dir), _inventory(spark, data_dir), as_of)
    rep.write_report(listing, workspace(spark, data_dir, "reports"), "access_listing", as_of, files=None)
    return listing


def compact_access_report(spark, data_dir, as_of: str = AS_OF):
    """Short access report (schema, table, principal name, permissions, as-of), saved as CSV."""
    listing = gr.compact_listing(gr.access_listing(_grants(spark, data_dir), _inventory(spark, data_dir), as_of))
    rep.write_report(listing, workspace(spark, data_dir, "reports"), "compact_access", as_of, files=None)
    return listing


def grant_action_file(spark, data_dir):
    """Grants after applying every valid grant request."""
    out = gr.apply_grants(_grants(spark, data_dir), _parsed_actions(spark, data_dir))
    return _snapshot(spark, out, data_dir, "after_grants")


def revoke_action_file(spark, data_dir):
    """Grants after applying every valid revoke request."""
    out = gr.apply_revokes(_grants(spark, data_dir), _parsed_actions(spark, data_dir))
    return _snapshot(spark, out, data_dir, "after_revokes")


def grant_select_all_tables(spark, data_dir, database: str = "mart",
                            principal: str = "arn:aws:iam::004455667788:role/bi_service"):
    """SELECT with grant option for one principal on every inventory table of a database."""
    return gr.grant_all_tables(_grants(spark, data_dir), _inventory(spark, data_dir), database, principal)


def role_sync_additions(spark, data_dir):
    """Keys mapped targets lack compared with their source roles (one pass)."""
    return gr.role_sync_additions(_grants(spark, data_dir), _inventory(spark, data_dir),
                                  read_table(spark, data_dir, "role_mapping"), REGION)


def role_access_sync_run(spark, data_dir):
    """Grants after one role-sync run, written as a new snapshot."""
    out = gr.role_sync_run(_grants(spark, data_dir), _inventory(spark, data_dir),
                           read_table(spark, data_dir, "role_mapping"), REGION)
    return _snapshot(spark, out, data_dir, "after_sync")


def role_sync_closure(spark, data_dir):
    """Every key role sync adds until a pass adds nothing, with its pass number."""
    return gr.role_sync_closure(_grants(spark, data_dir), _inventory(spark, data_dir),
                                read_table(spark, data_dir, "role_mapping"), REGION)


def role_driven_revokes(spark, data_dir):
    """Keys mapped targets hold that their source role does not grant (revoke candidates)."""
    return gr.role_driven_revokes(_grants(spark, data_dir), _inventory(spark, data_dir),
                                  read_table(spark, data_dir, "role_mapping"), REGION)


def orphan_grants(spark, data_dir):
    """Grants on tables missing from the catalog inventory."""
    return gr.orphan_grants(_grants(spark, data_dir), _inventory(spark, data_dir))


def tables_without_grants(spark, data_dir):
    """Inventory tables nobody holds anything on."""
    return gr.tables_without_grants(_grants(spark, data_dir), _inventory(spark, data_dir),
                                    read_table(spark, data_dir, "permission_dump"))


def grant_option_holders(spark, data_dir):
    """Who can pass permissions on, per principal and permission."""
    return gr.grant_option_holders(_grants(spark, data_dir))


def principal_directory(spark, data_dir):
    """Every principal with its parsed parts and reach."""
    return gr.principal_directory(_grants(spark, data_dir))


def access_counts_by_schema(spark, data_dir):
    """Tables and principals per schema and permission."""
    return gr.access_counts_by_schema(_grants(spark, data_dir), _inventory(spark, data_dir))


def replay_access_actions(spark, data_dir):
    """Final grants after replaying the whole request log in submission order."""
    return gr.replay_actions(_grants(spark, data_dir), _parsed_actions(spark, data_dir))


def access_history(spark, data_dir):
    """Periods in which each principal held each permission, from the listings and the request log."""
    return gr.access_history(_grants(spark, data_dir), _parsed_actions(spark, data_dir))


def unapplied_grant_requests(spark, data_dir):
    """Grant requests the current listings do not show."""
    return gr.unapplied_grant_requests(_grants(spark, data_dir), _parsed_actions(spark, data_dir))


def duplicate_action_requests(spark, data_dir):
    """Requests submitted more than once with identical content."""
    return gr.duplicate_action_requests(read_table(spark, data_dir, "access_actions"))


def approx_principals_per_schema(spark, data_dir):
    """Exact grants and estimated distinct principals and tables per schema."""
    return gr.approx_principals_per_schema(_grants(spark, data_dir))


def per_role_access_files(spark, data_dir, as_of: str = AS_OF):
    """One dated access report folder per principal name; rows and tables per name."""
    listing = gr.access_listing(_grants(spark, data_dir), _inventory(spark, data_dir), as_of)
    root = workspace(spark, data_dir, "role_reports", fresh=True)
    path = rep.write_report(listing.withColumn("role_folder", F.col("ROLE")).hint("rebalance", "role_folder"), root, "access_by_role",
                            as_of, partition_by=["role_folder"])
    text_schema = ", ".join(f"`{c}` string" for c in listing.columns + ["role_folder"])
    written = spark.read.option("header", True).option("multiLine", True).schema(text_schema).csv(path)
    return written.groupBy(F.col("role_folder").cast("string").alias("ROLE")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("SCHEMA", "TABLE_NAME").alias("tables"))


def mirror_access_report(spark, data_dir, as_of: str = AS_OF):
    """Grants rebuilt by feeding a saved access report back as a grant file onto empty grants."""
    listing = gr.access_listing(_grants(spark, data_dir), _inventory(spark, data_dir), as_of)
    root = workspace(spark, data_dir, "mirror", fresh=True)
    path = rep.write_report(listing, root, "access_listing", as_of, files=None)
    actions = action_files.read_action_file(spark, path, "grant")
    empty = spark.createDataFrame([], "schema_name string, table_name string, principal string, "
                                      "permission string, grantable boolean")
    return gr.apply_grants(empty, gr.parse_access_actions(actions, REGION))


# --------------------------------------------------------------------------
# Landing area
# --------------------------------------------------------------------------

def _lf_er(spark, data_dir):
    return read_table(spark, data_dir, "landed_files"), read_table(spark, data_dir, "extract_records")


def landing_manifest(spark, data_dir):
    """Current extract files with group, routed table, partition and exemplar flag."""
    return landing.landing_manifest(*_lf_er(spark, data_dir))


def latest_file_versions(spark, data_dir):
    """What each listed file id became: copies, versions and the current one per path."""
    return landing.latest_file_versions(read_table(spark, data_dir, "landed_files"))


def extract_name_rules(spark, data_dir):
    """Both routing rules on every current extract name, with disagreements flagged."""
    return landing.extract_name_rules(*_lf_er(spark, data_dir))


def landing_group_summary(spark, data_dir):
    """Files, extracts, records, bytes and landing range per source group."""
    return landing.landing_group_summary(*_lf_er(spark, data_dir))


def empty_extracts(spark, data_dir):
    """Header-only and zero-byte current landing files."""
    return landing.empty_extracts(*_lf_er(spark, data_dir))


def relanded_file_changes(spark, data_dir):
    """Rows unchanged, removed and added by each new version of a landed file; the changed rows are written too."""
    lf, er = _lf_er(spark, data_dir)
    root = workspace(spark, data_dir, "relanded", fresh=True)
    versions = ing.materialize(ver.file_versions(lf, er), f"{root}/versions")
    rows = ing.materialize(ver.changed_rows(versions, er), f"{root}/rows")
    kind = F.when(F.col("added") > 0, "added").otherwise("removed")
    rows.filter(F.col("record").isNotNull()).select("file_id", kind.alias("change"), F.greatest("added", "removed").alias("times"), "record").write.parquet(f"{root}/changes")
    return ver.version_changes(versions, rows)


def slice_conflicts(spark, data_dir):
    """Pairs of current extracts claiming overlapping target slices."""
    return landing.slice_conflicts(*_lf_er(spark, data_dir))


def dated_report_write(spark, data_dir):
    """Landing summary saved as ``landing_summary_20241231`` and read back as text."""
    summary = landing.landing_group_summary(*_lf_er(spark, data_dir))
    root = workspace(spark, data_dir, "reports")
    path = rep.write_report(summary, root, "landing_summary", AS_OF_DATE)
    return rep.read_report(spark, path, summary.columns)


# --------------------------------------------------------------------------
# Extract reading
# --------------------------------------------------------------------------

def _checked(spark, data_dir):
    lf, er = _lf_er(spark, data_dir)
    return er, ex.checked_files(lf, er, read_table(spark, data_dir, "column_dictionary"),
                                work=workspace(spark, data_dir, "planning", fresh=True))


def read_inferred_extract(spark, data_dir):
    """Inferred column types of tables without exemplar."""
    return ex.read_inferred_extract(*_lf_er(spark, data_dir))


def read_exemplar_extract(spark, data_dir):
    """Exemplar-typed cells of matching extracts, with bad-cell flags."""
    er, checked = _checked(spark, data_dir)
    return ex.read_exemplar_extract(er, checked)


def dictionary_typed_read(spark, data_dir):
    """Cells, NULLs and failed conversions per dictionary-declared column."""
    lf, er = _lf_er(spark, data_dir)
    return ex.dictionary_typed_read(lf, er, read_table(spark, data_dir, "column_dictionary"))


def header_mismatch_files(spark, data_dir):
    """Extracts whose header differs from the expected names."""
    _, checked = _checked(spark, data_dir)
    return ex.header_mismatch_files(checked)


def malformed_record_counts(spark, data_dir):
    """Short, long and bad-cell records per extract file."""
    er, checked = _checked(spark, data_dir)
    return ex.malformed_record_counts(er, checked)


def quarantine_malformed_records(spark, data_dir):
    """Every malformed record with its reason, written as a quarantine table."""
    er, checked = _checked(spark, data_dir)
    path = workspace(spark, data_dir, "quarantine", fresh=True)
    ex.quarantine_records(er, checked).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def integer_overflow_cells(spark, data_dir):
    """Integer cells beyond 32 bits per BIGINT column."""
    er, checked = _checked(spark, data_dir)
    return ex.integer_overflow_cells(er, checked)


def twelve_hour_clock_risk(spark, data_dir):
    """Timestamp cells a 12-hour pattern would null or shift."""
    er, checked = _checked(spark, data_dir)
    return ex.twelve_hour_clock_risk(er, checked)


def schema_drift_by_partition(spark, data_dir):
    """Columns whose inferred type differs between extracts of one table."""
    return ex.schema_drift(*_lf_er(spark, data_dir))


# --------------------------------------------------------------------------
# Dictionary and catalog
# --------------------------------------------------------------------------

def classify_dictionary_columns(spark, data_dir):
    """Integer classification and published type of every dictionary column."""
    return dic.classify_columns(read_table(spark, data_dir, "column_dictionary"))


def exemplar_generation(spark, data_dir):
    """One schema exemplar per owner and table, also written as ``<table>.csv``."""
    rows = dic.exemplars(read_table(spark, data_dir, "column_dictionary"))
    dic.write_exemplars(rows, workspace(spark, data_dir, "exemplars", fresh=True))
    return rows


def table_inventory(spark, data_dir):
    """Distinct catalog tables without the information schema and temporary views."""
    return _inventory(spark, data_dir)


# --------------------------------------------------------------------------
# Loads
# --------------------------------------------------------------------------

def ingest_landing_batch(spark, data_dir):
    """Batch load of the landing area; one row per published slice."""
    _, result, _ = loaded_warehouse(spark, data_dir)
    return ing.slice_report(result)


def landing_file_outcomes(spark, data_dir):
    """What the batch load made of every landed file; the rejected ones are saved as a dated report."""
    layout = ing.Layout(root=workspace(spark, data_dir, "outcomes", fresh=True))
    out = ing.materialize(ing.file_outcomes(*_lf_er(spark, data_dir), layout), f"{layout.root}/files")
    rejected = out.filter(F.col("outcome").isin("header_mismatch", "extract_rejected"))
    rep.write_report(rejected, workspace(spark, data_dir, "reports"), "rejected_files", AS_OF_DATE, files=None)
    return out


def ingest_six_digit_rule(spark, data_dir):
    """Batch load routed by the anchored six-digit rule."""
    _, result, _ = loaded_warehouse(spark, data_dir, rule=naming.SIX_DIGIT, database="dw_six_digit")
    return ing.slice_report(result)


def two_run_incremental_load(spark, data_dir, cutoff: str = "2024-07-01 00:00:00"):
    """Two incremental runs split at a cutoff; equals the batch load, with the run that wrote each slice."""
    lf, er = _lf_er(spark, data_dir)
    layout = ing.Layout(root=workspace(spark, data_dir, "two_runs", fresh=True), database="dw_two_runs")
    ing.ingest(spark, lf.filter(F.col("landed_at") < F.to_timestamp(F.lit(cutoff))), er, layout)
    result = ing.ingest(spark, lf, er, layout)
    return result.slices.select(*ing.SLICE_COLUMNS, "loaded_in")


def load_history(spark, data_dir, cutoffs: tuple[str, ...] = ("2024-04-01", "2024-07-01", "2024-10-01")):
    """Slices after each of several load runs into one warehouse, with the extract version behind them and what changed."""
    layout = ing.Layout(root=workspace(spark, data_dir, "history", fresh=True), database="dw_history")
    runs = his.load_in_runs(spark, *_lf_er(spark, data_dir), layout, list(cutoffs))
    return his.load_history(spark, layout, runs)


def ingest_single_extract(spark, data_dir, group: str = "core", extract_name: str = "LEDGER_ENTRY_202406.csv"):
    """Load one named extract of one group and publish its slice."""
    lf, er = _lf_er(spark, data_dir)
    layout = ing.Layout(root=workspace(spark, data_dir, "single", fresh=True), database="dw_single")
    return ing.ingest_extract(spark, lf, er, layout, group, extract_name)


def load_into_warehouse(spark, data_dir, extract: tuple[str | None, str] | None = None):
    """Load one extract again into the fully loaded warehouse; every slice with the load that wrote it.

    ``extract`` is (group_name, extract_name); by default the one the batch load applies first.
    """
    lf, er = _lf_er(spark, data_dir)
    layout = ing.Layout(root=workspace(spark, data_dir, "reload", fresh=True), database="dw_reload")
    batch = ing.ingest(spark, lf, er, layout)
    ing.ingest_extract(spark, lf, er, layout, *(extract or ing.first_applied(lf, er, layout)))
    by = F.when(F.col("loaded_in") > batch.run, F.lit("single")).otherwise(F.lit("batch"))
    return ing.published_slices(spark, layout).select("table_name", "load_partition", "rows", "group_name",
                                                      by.alias("loaded_by"))


def write_whole_table(spark, data_dir):
    """Replace each table with its latest whole-table extract; rows read back."""
    lf, er = _lf_er(spark, data_dir)
    layout = ing.Layout(root=workspace(spark, data_dir, "whole", fresh=True), database="dw_whole")
    ing.ingest(spark, lf, er, layout)
    return ing.replace_whole_tables(spark, lf, er, layout)


def write_table_partitions(spark, data_dir):
    """Two partition loads per table; partitions absent from a load stay unchanged."""
    lf, er = _lf_er(spark, data_dir)
    layout = ing.Layout(root=workspace(spark, data_dir, "partitions", fresh=True), database="dw_parts")
    return ing.two_partition_loads(spark, lf, er, layout)


def publish_stage_to_target(spark, data_dir):
    """Publish requested staged slices into a fresh target, verifying the stage first."""
    layout, rows, _ = _slices(spark, data_dir)
    lf, er = _lf_er(spark, data_dir)
    requested = landing.extracts_of(landing.manifest_from_current(landing.current_files(lf, er))) \
        .select("table_name", "load_partition").distinct().collect()
    wanted = [(r["table_name"], r["load_partition"]) for r in requested] + [("NO_SUCH_TABLE", 1)]
    target = workspace(spark, data_dir, "republished", fresh=True)
    try:
        return ing.publish_requested(spark, layout, rows, wanted, target)
    except ing.PublishError as err:
        return err.report


def load_reconciliation(spark, data_dir):
    """Data records counted in the landed extracts against published rows per slice."""
    layout, rows, shapes = _slices(spark, data_dir)
    landed = landing.manifest_from_current(landing.current_files(*_lf_er(spark, data_dir))).groupBy(
        "group_name", "extract_name").agg(F.sum(F.col("n_records") - 1).cast("bigint").alias("source_records"))
    log = ex.join_nullsafe(
        spark.createDataFrame(rows, ing.LOG_SCHEMA).select("table_name", "load_partition", "group_name", "extract_name"),
        landed, ["group_name", "extract_name"], "left").select("table_name", "load_partition", "source_records")
    pub = chk.published_counts(spark, layout, shapes)
    out = ex.join_nullsafe(log, pub, ["table_name", "load_partition"], "left")
    pr_ = F.coalesce("published_rows", F.lit(0))
    return out.select("table_name", "load_partition", "source_records", pr_.alias("published_rows"),
                      (F.col("source_records") - pr_).alias("diff"),
                      (F.col("source_records") == pr_).alias("valid"))


def cell_reconciliation(spark, data_dir):
    """Source, rejected, published and lost cells of every published column, saved as a dated report."""
    layout, rows, _ = _slices(spark, data_dir)
    out = rec.cell_reconciliation(spark, layout, rows, read_table(spark, data_dir, "extract_records"))
    return _reported(spark, data_dir, out, "cell_reconciliation")


def migration_signoff(spark, data_dir, owner: str = "DW"):
    """One row per source table: loaded, complete, unique in its key and accessible; saved as a dated report."""
    tables = read_table(spark, data_dir, "column_dictionary").filter(F.col("owner") == owner)
    out = sig.migration_signoff(tables, load_reconciliation(spark, data_dir), key_uniqueness_check(spark, data_dir), _grants(spark, data_dir))
    return _reported(spark, data_dir, out, "migration_signoff")


def published_table_stats(spark, data_dir):
    """Slices, rows, column count and partition range per published table."""
    _, rows, shapes = _slices(spark, data_dir)
    ncols = spark.createDataFrame([(s["table_name"], len(s["names"])) for s in shapes],
                                  "table_name string, n_columns int")
    log = spark.createDataFrame(rows, ing.LOG_SCHEMA)
    agg = log.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("slices"), F.sum("rows").alias("rows"),
        F.min("load_partition").alias("min_partition"), F.max("load_partition").alias("max_partition"),
        F.bool_or(F.col("load_partition").isNull()).alias("has_whole"))
    return agg.join(ncols, "table_name").select("table_name", "slices", "rows", "n_columns",
                                                "min_partition", "max_partition", "has_whole")


def table_ddl_columns(spark, data_dir):
    """Ordered column definitions of every published table (load_partition last when partitioned)."""
    _, _, shapes = _slices(spark, data_dir)
    out = []
    for s in shapes:
        for i, (n, t) in enumerate(zip(s["names"], s["types"])):
            out.append((s["table_name"], i + 1, n, ing.CATALOG_TYPES[t], False))
        if s["partitioned"]:
            out.append((s["table_name"], len(s["names"]) + 1, "load_partition", "bigint", True))
    return spark.createDataFrame(out, "table_name string, column_id int, column_name string, "
                                      "column_type string, is_partition boolean")


def _export_all(spark, data_dir):
    layout, rows, shapes = _slices(spark, data_dir)
    root = workspace(spark, data_dir, "export", fresh=True)
    parts: dict = {}
    for r in rows:
        parts.setdefault(r["table_name"], []).append(r["load_partition"])

    alike: dict = {}
    for s in shapes:
        alike.setdefault((tuple(s["names"]), tuple(s["types"])), []).append(s)

    def export(item: tuple) -> list[dict]:
        i, group = item
        found = {s["table_name"]: (ing.read_shape(spark, layout, s), f"{root}/{s['table_name']}", parts[s["table_name"]]) for s in group}
        return exp.export_tables(spark, found, f"{root}/_written/{i}")

    with ThreadPoolExecutor(max_workers=layout.threads) as pool:
        out = [o for done in pool.map(export, enumerate(alike.values())) for o in done]
    return layout, shapes, root, out


def export_extracts(spark, data_dir):
    """Every published slice written back as a CSV extract in the landing dialect."""
    _, _, _, out = _export_all(spark, data_dir)
    return spark.createDataFrame([(o["table_name"], o["load_partition"], o["extract_name"], o["rows"])
                                  for o in out],
                                 "table_name string, load_partition bigint, extract_name string, rows bigint")


def extract_roundtrip_check(spark, data_dir):
    """Export, reload with the published types, and compare every slice row for row."""
    layout, shapes, root, out = _export_all(spark, data_dir)
    reload_root = workspace(spark, data_dir, "roundtrip", fresh=True)
    slices: dict = {}
    for o in out:
        slices.setdefault(o["table_name"], []).append(o)

    def reload(s: dict) -> DataFrame:
        table = s["table_name"]
        exp.read_exports(spark, f"{root}/{table}", slices[table], s["names"], s["types"]).write.mode("errorifexists") \
            .partitionBy("load_partition").parquet(f"{reload_root}/{table}")
        back = ing.read_published(spark, layout, table, s["names"], s["types"], root=f"{reload_root}/{table}")
        return exp.row_balance(ing.read_shape(spark, layout, s), back).withColumn("table_name", F.lit(table))

    with ThreadPoolExecutor(max_workers=layout.threads) as pool:
        found = exp.slice_differences(chk._union(list(pool.map(reload, shapes))), ["table_name", "load_partition"])
    keys = spark.createDataFrame([(o["table_name"], o["load_partition"]) for o in out], "table_name string, load_partition bigint")
    return ex.join_nullsafe(keys, found, ["table_name", "load_partition"], "left").na.fill(0, ["rows_before", "rows_after", "mismatched_rows"])


# --------------------------------------------------------------------------
# Repairs of published tables
# --------------------------------------------------------------------------

def deduplicate_published_keys(spark, data_dir):
    """Load a warehouse, publish it with every declared primary key once, and return the rows set aside."""
    lf, er = _lf_er(spark, data_dir)
    layout = ing.Layout(root=workspace(spark, data_dir, "unique_keys", fresh=True), database="dw_unique_keys")
    ing.ingest(spark, lf, er, layout)
    return repair.deduplicate_keys(spark, layout, lf, read_table(spark, data_dir, "source_constraints"))


def recover_failed_cells(spark, data_dir, layouts: tuple[str, ...] = repair.LAYOUTS):
    """Load a warehouse, read its failed cells a second time, publish what that recovers, and return all failed cells."""
    lf, er = _lf_er(spark, data_dir)
    layout = ing.Layout(root=workspace(spark, data_dir, "recovered", fresh=True), database="dw_recovered")
    ing.ingest(spark, lf, er, layout)
    return repair.recover_cells(spark, layout, er, layouts)


# --------------------------------------------------------------------------
# Checks on published tables
# --------------------------------------------------------------------------

def _keys(spark, data_dir):
    return chk.dictionary_keys(read_table(spark, data_dir, "column_dictionary"))


def key_uniqueness_check(spark, data_dir):
    """Whole-table key uniqueness of published dictionary tables."""
    layout, _, shapes = _slices(spark, data_dir)
    return chk.key_uniqueness(spark, layout, shapes, _keys(spark, data_dir))


def key_uniqueness_by_partition(spark, data_dir):
    """Key uniqueness within each published slice, empty slices included."""
    layout, rows, shapes = _slices(spark, data_dir)
    keys = _keys(spark, data_dir)
    per = chk.key_uniqueness(spark, layout, shapes, keys, by_partition=True)
    slices = spark.createDataFrame([(r["table_name"], r["load_partition"]) for r in rows
                                    if r["table_name"] in keys],
                                   "TABLE_NAME string, LOAD_PARTITION bigint")
    out = ex.join_nullsafe(slices, per, ["TABLE_NAME", "LOAD_PARTITION"], "left")
    t = F.coalesce("TOTAL_CNT", F.lit(0))
    d = F.coalesce("DISTINCT_KEY_CNT", F.lit(0))
    return out.select("TABLE_NAME", "LOAD_PARTITION", t.alias("TOTAL_CNT"), d.alias("DISTINCT_KEY_CNT"),
                      (t - d).alias("DIFF"), (t == d).alias("VALID"))


def duplicate_keys_listing(spark, data_dir):
    """Key values repeated in published tables, with slices spanned."""
    layout, _, shapes = _slices(spark, data_dir)
    return chk.duplicate_keys(spark, layout, shapes, _keys(spark, data_dir))


def approx_distinct_keys(spark, data_dir):
    """Estimated distinct keys per published dictionary table."""
    layout, _, shapes = _slices(spark, data_dir)
    return chk.approx_distinct_keys(spark, layout, shapes, _keys(spark, data_dir))


def column_profile(spark, data_dir):
    """Exact per-column profile of every published table."""
    layout, _, shapes = _slices(spark, data_dir)
    return chk.column_profile(spark, layout, shapes)


def approx_column_profile(spark, data_dir):
    """Per-column rows, NULLs and estimated distinct values of every published table."""
    layout, _, shapes = _slices(spark, data_dir)
    return chk.column_profile(spark, layout, shapes, approx=True)


def late_partition_rows(spark, data_dir):
    """Rows dated before their partition's first day, per dated slice."""
    layout, _, shapes = _slices(spark, data_dir)
    return chk.late_partition_rows(spark, layout, shapes)


def constraint_validation(spark, data_dir):
    """Declared primary and foreign keys checked over all slices of the published tables; saved as a dated report."""
    layout, _, shapes = _slices(spark, data_dir)
    out = con.constraint_validation(spark, layout, shapes, read_table(spark, data_dir, "source_constraints"))
    return _reported(spark, data_dir, out, "constraint_validation")


def count_validation_report(spark, data_dir):
    """Check-list count queries run against the published tables, saved as a dated report.

    Published tables have no owner, so the database of every owner on the list shows the same tables.
    """
    layout, _, shapes = loaded_warehouse(spark, data_dir)
    checks = read_table(spark, data_dir, "count_checks")
    for row in checks.select(F.lower("owner").alias("owner")).distinct().collect():
        if row["owner"] != layout.database:
            _clear_catalog(spark, row["owner"])
            ing.register_tables(spark, replace(layout, database=row["owner"]), shapes)
    out = chk.count_pair_checks(spark, checks)
    rep.write_report(out, workspace(spark, data_dir, "reports"), "count_validation", AS_OF_DATE)
    return out


def object_validation_report(spark, data_dir):
    """Inventory tables that fail a 10-row probe, saved as a dated report."""
    loaded_warehouse(spark, data_dir)
    probes = chk.probe_tables(spark, _inventory(spark, data_dir), limit=10)
    failed = probes.filter(F.col("status") == chk.FAILED).select(
        F.col("schema_name").alias("SCHEMA_NAME"), F.col("table_name").alias("TABLE_NAME"),
        F.col("status").alias("Status"), "Time")
    rep.write_report(failed, workspace(spark, data_dir, "reports"), "object_validation", AS_OF_DATE)
    return failed


def probe_tables_full_scan(spark, data_dir):
    """Every inventory table read in full with every column; OK or FAILED with rows."""
    loaded_warehouse(spark, data_dir)
    probes = chk.probe_tables(spark, _inventory(spark, data_dir), limit=None)
    return probes.select("schema_name", "table_name", "status", "rows")


def run_catalog_query(spark, data_dir, sql: str = "SELECT load_partition, count(*) AS rows "
                      "FROM ledger_entry GROUP BY load_partition", database: str = "dw"):
    """A caller's SQL run against the published tables under a chosen default database."""
    loaded_warehouse(spark, data_dir)
    return cat.run_query(spark, sql, database)


# --------------------------------------------------------------------------
# Streams
# --------------------------------------------------------------------------

def stream_source(data_dir: str, name: str) -> str:
    """File-stream source path of an input table.

    A glob matching the table's Parquet file, so the stream watches it the way
    it would watch a folder of newly landed files.
    """
    return f"{data_dir}/{name}.parque[t]"


def landing_stream_ingest(spark, data_dir):
    """Landing listing and records read as streams and loaded as they arrive; final slices."""
    root = workspace(spark, data_dir, "landing_stream", fresh=True)
    layout = ing.Layout(root=f"{root}/warehouse", database="dw_stream")
    result = lst.run_landing_stream(spark, stream_source(data_dir, "landed_files"),
                                    stream_source(data_dir, "extract_records"), layout,
                                    f"{root}/_checkpoints", f"{root}/bronze")
    return ing.slice_report(result)


def action_stream_apply(spark, data_dir):
    """Grant and revoke requests applied from a stream onto the current grants."""
    root = workspace(spark, data_dir, "action_stream", fresh=True)
    return ast.run_action_stream(spark, stream_source(data_dir, "access_actions"), _grants(spark, data_dir),
                                 f"{root}/_checkpoints", f"{root}/grants", REGION)


def landing_arrivals_hourly(spark, data_dir):
    """Files, bytes and re-landed files per group and hour from the listing stream."""
    root = workspace(spark, data_dir, "arrivals", fresh=True)
    return arr.run_arrivals_stream(spark, stream_source(data_dir, "landed_files"), f"{root}/_checkpoints", f"{root}/hourly")
