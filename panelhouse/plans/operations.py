"""Load results, quality reports, staging status, extracts and rule-set coverage.

These are the operational outputs of a build: the per-job load report and
batches, constraint checks over the written star, per-file survey accounting,
entities the sheets could not place, dashboard extracts and the survey shares
weighted by respondent weight.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from panelhouse.functions.classify import RULE_SETS, classify
from panelhouse.functions.numeric import to_decimal
from panelhouse.operators.quality import REPORT_SCHEMA, constraint_violations as find_violations
from panelhouse.plans import loads
from panelhouse.plans.star import analysis, countries
from panelhouse.plans.warehouse import Warehouse, open_warehouse
from panelhouse.schema import TABLES
from panelhouse.sources import fs
from panelhouse.sources.staging import completed_stage


@analysis
def build_warehouse(wh: Warehouse) -> DataFrame:
    """Load report of the whole build: input rows per job, status and reason."""
    return wh.report()


@analysis
def load_history(wh: Warehouse) -> DataFrame:
    """Rows per job, status and reason of every build beside this one, next to those of the build before it.

    ``rows`` is 0 where a reason no longer occurs; ``previous_rows`` is NULL for the first build.  A stopped build
    shows the jobs that it finished.
    """
    def part(n: int):
        return F.regexp_extract("_metadata.file_path", "/([^/]+)/steps/([^/]+)/([^/]+)/report/", n)

    reports = wh.spark.read.schema(REPORT_SCHEMA).parquet(f"{wh.root.rsplit('/', 1)[0]}/*/steps/*/*/report").select(
        "job", "status", F.coalesce("reason", F.lit("")).alias("reason"), "rows", part(1).alias("build"),
        part(2).alias("step"), part(3).alias("attempt"),
        F.col("_metadata.file_modification_time").alias("finished_at"))
    # A build uses the first complete attempt of each step.
    used = F.min("attempt").over(Window.partitionBy("build", "step"))
    reports = reports.withColumn("used", used).where("attempt = used")
    builds = reports.groupBy("build").agg(F.max("finished_at").alias("finished_at")).withColumn(
        "number", F.row_number().over(Window.orderBy("finished_at", "build")))
    key = ["number", "job", "status", "reason"]
    now = reports.drop("finished_at").join(builds, "build").groupBy(*key).agg(F.sum("rows").alias("rows"))
    before = now.withColumn("number", F.col("number") + 1).withColumnRenamed("rows", "previous_rows")
    return now.join(before, key, "full").join(builds, "number").select(
        "build", "finished_at", "job", "status", F.nullif("reason", F.lit("")).alias("reason"),
        F.coalesce("rows", F.lit(0)).alias("rows"),
        F.when(F.col("number") > 1, F.coalesce("previous_rows", F.lit(0))).alias("previous_rows"))


def _batch(job: str):
    def run(wh: Warehouse) -> DataFrame:
        return wh.batch(job)
    run.__name__ = job
    run.__doc__ = f"Rows loaded by the {job} job of the build."
    return analysis(run)


load_dimensions = _batch("load_dimensions")
load_key_figures = _batch("load_key_figures")
load_wide_projections = _batch("load_wide_projections")
load_entity_metadata = _batch("load_entity_metadata")
load_indicators = _batch("load_indicators")
load_shares_with_population = _batch("load_shares_with_population")
load_country_seed = _batch("load_country_seed")
load_aggregate_share = _batch("load_aggregate_share")
load_regional_backfill = _batch("load_regional_backfill")
load_multi_category = _batch("load_multi_category")
load_movement_estimates = _batch("load_movement_estimates")
load_survey = _batch("load_survey")


@analysis
def constraint_violations(wh: Warehouse) -> DataFrame:
    """Not-null, unique, foreign-key, length and precision failures of the written star."""
    return find_violations({n: wh.table(n) for n in TABLES}, TABLES, wh.extra("misfits"))


def _survey_groups(wh: Warehouse) -> DataFrame:
    groups = wh.extra("survey_file_groups")
    if groups is None:
        raise ValueError("the warehouse has no survey groups; was load_survey run?")
    return groups


@analysis
def survey_file_report(wh: Warehouse) -> DataFrame:
    """Per landed survey file: header layout and lines loaded or skipped, by reason.

    A file that fits no known header has a null layout, and its lines have no country.
    """
    g = _survey_groups(wh)

    def lines(*reasons):
        cond = F.col("reason").isin(*reasons) if reasons else F.col("reason").isNull()
        return F.coalesce(F.sum(F.when(cond, F.col("n_rows"))), F.lit(0)).cast("bigint")

    return g.groupBy("source_file").agg(
        F.max("layout").alias("layout"),
        F.sum("n_rows").cast("bigint").alias("lines"),
        lines("unknown layout", "no country").alias("no_country"),
        lines("no year").alias("no_year"),
        lines("unknown country").alias("unknown_country"),
        lines().alias("loaded"))


@analysis
def survey_weighted_shares(wh: Warehouse) -> DataFrame:
    """Survey answer shares weighted by respondent weight per country, year and wave.

    Weights of every deduplicated loaded respondent are summed per answer set
    and divided by the weight of valid answers; files are pooled (a weighted
    estimate has no file-order rule).  Missing weights count as 0.
    """
    g = _survey_groups(wh).where(F.col("reason").isNull())
    sums = [c for c in g.columns if c.startswith("w_") or c == "n_rows"]
    per = g.groupBy("iso3", "year", "wave").agg(*[F.sum(c).alias(c) for c in sums])

    def share(num: str, den: str):
        return to_decimal(F.when(F.col(den) > 0, F.col(num) * 100.0 / F.col(den)), 5, 2)

    cols = []
    for pct, num, den, _ in loads.SURVEY_PCTS:
        cols.append(share("w" + num[1:], "w" + den[1:]).alias(pct.replace("pct_", "wpct_", 1)))
    return per.select("iso3", "year", "wave", *cols, F.col("n_rows").cast("bigint").alias("respondents"),
                      F.round("w_imp_valid", 4).alias("weight_answering_importance"))


@analysis
def unmatched_entities(wh: Warehouse) -> DataFrame:
    """Entity names and codes from the landed sheets that matched no country and were skipped."""
    found = wh.extra("unmatched")
    if found is None:
        return wh.spark.createDataFrame([], "job string, entity string, code string, rows bigint")
    return found.groupBy("job", "entity", "code").agg(F.sum("rows").cast("bigint").alias("rows"))


@analysis
def region_rule_sets(wh: Warehouse) -> DataFrame:
    """Every warehouse country classified under each of the seven region rule sets."""
    c = countries(wh)
    parts = [c.select("iso3", "country_name", "region", F.lit(rs.name).alias("rule_set"),
                      classify(rs).alias("region_group")) for rs in RULE_SETS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


@analysis
def stage_wide_tables(wh: Warehouse) -> DataFrame:
    """The staged wide tables: where each lives, its rows and whether it was reused.

    Stages are written once per warehouse; a later build over the same inputs
    reads the completed stage instead of rebuilding it.
    """
    spark = wh.spark
    rows = []
    for name in ("indicator_wide", "share_wide", "survey_file_groups"):
        path = completed_stage(spark, f"{wh.stage_dir}/{name}")
        rows.append((name, path, path is not None))
    meta = spark.createDataFrame(rows, "stage string, path string, completed boolean")
    counts = [spark.read.parquet(p).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("stage"), "rows")
              for n, p, ok in rows if ok]
    out = meta
    if counts:
        c = counts[0]
        for x in counts[1:]:
            c = c.unionByName(x)
        out = meta.join(c, "stage", "left")
    return out


def publish_extracts(spark: SparkSession, raw_dir: str, names: list[str] | None = None,
                     out_dir: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Write each named dashboard dataset to its own folder and return a manifest.

    The folders lie in ``out_dir`` (by default the warehouse's ``extracts`` folder) and have the datasets' names.  A
    rerun replaces their contents; what was there is moved to ``_replaced`` beside them.  If one of the folders was not
    written by an earlier publish, nothing is written.  Row counts are observed during the write, not recounted.
    """
    from panelhouse.plans import dashboards

    wh = open_warehouse(spark, raw_dir)
    names = list(names or dashboards.DASHBOARD_DATASETS)
    base = (out_dir or f"{wh.root}/extracts").rstrip("/")
    foreign = [f"{base}/{name}" for name in names if not fs.may_replace(spark, f"{base}/{name}")]
    if foreign:
        raise FileExistsError(f"not written by an earlier publish: {', '.join(foreign)}")

    def publish(name: str) -> tuple[str, int, str]:
        obs = Observation(f"extract_{name}")
        rows = getattr(dashboards, name).over(wh).observe(obs, F.count(F.lit(1)).alias("rows"))
        fs.write_in_place(rows, f"{base}/{name}", fmt)
        return name, int(obs.get["rows"]), f"{base}/{name}"

    # The datasets are independent jobs: submit them together so their
    # scheduling overhead overlaps.
    with ThreadPoolExecutor(max_workers=4) as pool:
        manifest = list(pool.map(publish, names))
    return spark.createDataFrame(manifest, "dataset string, rows bigint, path string")
