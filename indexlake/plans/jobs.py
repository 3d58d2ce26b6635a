"""Pipeline jobs: ingest, staging, marts, backup and the full refresh.

Each job reads the previous layer from the warehouse and replaces its own
tables, so a rerun on the same input gives the same tables and only the
audit log grows. Errors propagate; quality findings are logged warnings.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from indexlake.operators import analysis, marts, quality, staging
from indexlake.sources import dimensions
from indexlake.sources.audit import LoadAudit, load_with_audit
from indexlake.sources.backup import dated_backup
from indexlake.sources.landing import category_landing, landing_snapshot
from indexlake.sources.scans import cpi_scan, normalize_readings
from indexlake.sources.warehouse import LOAD_RESULT, Warehouse, path_exists

log = logging.getLogger(__name__)

ROW_COUNTS = StructType(
    [StructField("table_name", StringType(), True), StructField("row_count", LongType(), True)]
)
RAW_TABLES = {"cpi_data": "raw.cpi_data", "categories": "raw.categories"}
# Raw table of each code granularity: divisions, groups and classes.
RELEASE_TABLES = {"2d": "raw.cpi_data", "3d": "raw.cpi_data_3d", "4d": "raw.cpi_data_4d"}
BACKUP_DATASETS = {"cpi": "raw.cpi_data", "categories": "raw.categories"}


class StepError(RuntimeError):
    """A pipeline step failed; later steps did not run."""

    def __init__(self, step: str, cause: BaseException):
        super().__init__(f"step {step} failed: {cause}")
        self.step = step
        self.cause = cause


@dataclass(frozen=True)
class RefreshConfig:
    """Locations and switches of a refresh.

    ``landing_dir`` holds the landing copies (``cpi_data``, ``categories``);
    ``backup_root`` the dated snapshots, written only when
    ``backup_enabled``.
    """

    warehouse: Warehouse
    landing_dir: str | None = None
    backup_root: str | None = None
    backup_enabled: bool = False
    snapshot_date: str | None = None

    def landing_path(self, dataset: str) -> str | None:
        if self.landing_dir is None:
            return None
        return f"{self.landing_dir.rstrip('/')}/{dataset}"


def _counts(spark: SparkSession, rows: list[tuple[str, int]], schema: StructType = ROW_COUNTS) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def ingest_job(readings: DataFrame, categories: DataFrame, config: RefreshConfig, audit: LoadAudit) -> DataFrame:
    """Validate, land and load both raw inputs, one audit row per load.

    Missing required reading columns raise before anything is written. The
    readings are landed (validated) and the categories landed (unvalidated)
    when a landing folder is configured; the raw tables are then replaced.
    Returns ``table_name`` (without layer) and ``records_loaded``.
    """
    spark = readings.sparkSession
    landed = landing_snapshot(readings, config.landing_path("cpi_data"))
    landing = config.landing_path("categories")
    cats = category_landing(categories, landing) if landing else categories
    loaded = []
    for name, df in (("cpi_data", landed), ("categories", cats)):
        rows, _ = load_with_audit(df, config.warehouse, RAW_TABLES[name], audit)
        loaded.append((name, rows))
    return _counts(spark, loaded, LOAD_RESULT)


def detailed_ingest(
    spark: SparkSession,
    releases: Mapping[str, str],
    config: RefreshConfig,
    audit: LoadAudit,
    granularities: Sequence[str] = ("2d",),
) -> DataFrame:
    """Validate, land and load the release of each chosen granularity into a raw table of its own.

    ``releases`` gives the Parquet location of each granularity's readings. An
    unknown granularity or a release without a required column raises before
    anything is written. Tables of other granularities stay as they are. A
    failing load is audited and stops the job. Returns one row per release:
    ``granularity``, ``table_name`` (without layer), ``records_loaded``, and the
    range of dates and numbers of states and divisions in the loaded table.
    """
    chosen = list(dict.fromkeys(granularities))
    if not chosen:
        raise ValueError("no granularity chosen")
    if unknown := [g for g in chosen if g not in RELEASE_TABLES or g not in releases]:
        raise ValueError(f"unknown granularity {', '.join(map(repr, unknown))}; there are {', '.join(RELEASE_TABLES)}")
    scans = {granularity: cpi_scan(spark, releases[granularity]) for granularity in chosen}
    for readings in scans.values():
        quality.require_columns(readings)
    profiles = []
    for granularity, readings in scans.items():
        table = RELEASE_TABLES[granularity]
        name = table.partition(".")[2]
        load_with_audit(landing_snapshot(readings, config.landing_path(name)), config.warehouse, table, audit)
        profile = analysis.dataset_profile(config.warehouse.read(spark, table))
        names = F.lit(granularity).alias("granularity"), F.lit(name).alias("table_name")
        profiles.append(profile.withColumnRenamed("total_records", "records_loaded").select(*names, "*"))
    return reduce(DataFrame.unionByName, profiles)


def landing_reload(spark: SparkSession, config: RefreshConfig, audit: LoadAudit) -> DataFrame:
    """Load both landing copies into the raw layer, with audit rows.

    A missing landing copy is an error (audited as a failed load).
    """
    loaded = []
    for name in ("cpi_data", "categories"):
        path = config.landing_path(name)
        if path is None or not path_exists(spark, path):
            error = FileNotFoundError(f"landing copy of {name} not found at {path}")
            audit.append(spark, name, 0, "FAILED", error=str(error))
            raise error
        df = spark.read.parquet(path)
        if name == "cpi_data":
            df = normalize_readings(df)
        rows, _ = load_with_audit(df, config.warehouse, RAW_TABLES[name], audit)
        loaded.append((name, rows))
    return _counts(spark, loaded, LOAD_RESULT)


def staging_job(spark: SparkSession, config: RefreshConfig) -> DataFrame:
    """Replace staging.categories and staging.cpi_monthly, then run the checks.

    Count mismatches and NULLs are logged as warnings; write errors raise.
    """
    wh = config.warehouse
    raw = wh.read(spark, "raw.cpi_data")
    cats = wh.read(spark, "raw.categories")
    n_categories = wh.write(staging.stage_categories(cats), "staging.categories")
    # The checks are observed while the staged rows are written: the raw
    # count on the scan side of the join, NULL counts on the output side.
    raw_seen = Observation(f"raw_{uuid.uuid4().hex}")
    counted_raw = raw.observe(raw_seen, F.count(F.lit(1)).alias("raw_count"))
    staged = staging.stage_cpi_monthly(normalize_readings(counted_raw), cats)
    null_metrics = quality.staging_null_metrics()
    written = wh.write_observed(staged, "staging.cpi_monthly", metrics=null_metrics)
    raw_count = int(raw_seen.get["raw_count"])
    findings = {
        "raw_count": raw_count,
        "staged_count": written["rows"],
        "counts_match": raw_count == written["rows"],
        **{name: int(written[name]) for name in null_metrics},
    }
    quality.warn_staging_findings(findings)
    return _counts(spark, [("staging.categories", n_categories), ("staging.cpi_monthly", written["rows"])])


def state_table(spark: SparkSession, config: RefreshConfig, states: DataFrame | None = None) -> DataFrame:
    """The given dimension, else ``staging.states``, else the built-in default."""
    if states is not None:
        return dimensions.state_dimension(spark, states)
    if config.warehouse.exists(spark, "staging.states"):
        return dimensions.state_dimension(spark, config.warehouse.read(spark, "staging.states"))
    return dimensions.default_states(spark)


def mart_job(spark: SparkSession, config: RefreshConfig, states: DataFrame | None = None) -> DataFrame:
    """Replace the three marts, each built from the same staged readings."""
    wh = config.warehouse
    staged = wh.read(spark, "staging.cpi_monthly")
    dim = state_table(spark, config, states)
    built = [
        ("mart.inflation_by_state", marts.inflation_by_state(staged)),
        ("mart.inflation_by_category", marts.inflation_by_category(staged)),
        ("mart.state_comparison", marts.state_comparison(staged, dim)),
    ]
    return _counts(spark, [(name, wh.write(df, name)) for name, df in built])


def backup_job(spark: SparkSession, config: RefreshConfig, clock=None) -> DataFrame:
    """Dated snapshot of both raw tables (a manifest row each)."""
    sources = {dataset: config.warehouse.path(table) for dataset, table in BACKUP_DATASETS.items()}
    root = config.backup_root or f"{config.warehouse.root.rstrip('/')}/backup"
    return dated_backup(spark, sources, root, config.snapshot_date, clock, config.backup_enabled)


def _step(name: str, fn: Callable[[], DataFrame], on_step: Callable[[str], None] | None) -> DataFrame:
    try:
        result = fn()
    except StepError:
        raise
    except Exception as exc:
        log.error("refresh step %s failed: %s", name, exc)
        raise StepError(name, exc) from exc
    if on_step is not None:
        on_step(name)
    return result


def refresh_counts(spark: SparkSession, ingest: DataFrame, staged: DataFrame, marted: DataFrame) -> DataFrame:
    raw = [(RAW_TABLES[r["table_name"]], r["records_loaded"]) for r in ingest.collect()]
    rows = raw + [(r["table_name"], r["row_count"]) for r in staged.collect() + marted.collect()]
    return _counts(spark, rows)


def full_refresh(
    readings: DataFrame,
    categories: DataFrame,
    config: RefreshConfig,
    audit: LoadAudit,
    states: DataFrame | None = None,
    on_step: Callable[[str], None] | None = None,
    clock=None,
) -> DataFrame:
    """Ingest, staging, marts and backup in that order, in one application.

    Raw, staging and mart tables are replaced, never appended, so a rerun
    (also after a stop at any step) leaves whole tables; the audit log only
    grows. A failing step raises ``StepError`` and later steps do not run.
    ``on_step`` is called with each finished step's name. Returns one row
    per table written with its row count.
    """
    spark = readings.sparkSession
    ingest = _step("ingest", lambda: ingest_job(readings, categories, config, audit), on_step)
    staged = _step("staging", lambda: staging_job(spark, config), on_step)
    marted = _step("mart", lambda: mart_job(spark, config, states), on_step)
    _step("backup", lambda: backup_job(spark, config, clock), on_step)
    return refresh_counts(spark, ingest, staged, marted)


@dataclass(frozen=True)
class ValidationResult:
    report: DataFrame | None
    status: int


VALIDATED_TABLES = (
    "raw.cpi_data",
    "raw.categories",
    "staging.cpi_monthly",
    "mart.inflation_by_state",
    "mart.inflation_by_category",
    "mart.state_comparison",
)


def run_validation(spark: SparkSession, warehouse: Warehouse) -> ValidationResult:
    """Row counts of six layer tables plus the state mart's latest month.

    Status 0 when every table can be read, 1 otherwise; there are no
    thresholds.
    """
    try:
        tables = {name: warehouse.read(spark, name) for name in VALIDATED_TABLES}
        counts = quality.layer_row_counts(tables)
        fresh = quality.mart_freshness(tables["mart.inflation_by_state"]).scalar()
        report = counts.withColumn("latest_date", fresh)
        report.count()
    except Exception as exc:
        log.error("validation could not read the layer tables: %s", exc)
        return ValidationResult(None, 1)
    return ValidationResult(report, 0)


def exit_status(job: Callable[[], object]) -> int:
    """Run ``job`` for a command line: 0 on success, 1 on any error."""
    try:
        job()
    except Exception as exc:
        log.error("job failed: %s", exc)
        return 1
    return 0
