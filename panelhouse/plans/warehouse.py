"""Build, persist and open the seven-table warehouse.

A build runs the twelve load jobs in order.  After each job the tables it
changed, its loaded batch and its report are written to that job's own step
folder, and the next job reads them back: lineage is cut at every job, a
stopped build resumes at the first job without a completed report, and no
folder is ever overwritten (a retried job writes a fresh attempt folder).

The default location is ``<spark.checkpoint.dir>/panelhouse/warehouse-<digest>``
where the digest covers the landed inputs' names, sizes and times, so a
second build over unchanged inputs finds the finished warehouse and loads
nothing twice.
"""

from __future__ import annotations

import hashlib
import logging
import re
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from panelhouse.operators.quality import REPORT_SCHEMA, union_all
from panelhouse.plans.loads import JOBS, LoadState
from panelhouse.schema import TABLES, empty
from panelhouse.session import checkpoint_root
from panelhouse.sources import fs
from panelhouse.sources.landed import LandedInputs
from panelhouse.sources.staging import new_attempt

# The columns that each table's files are sorted by.
LAYOUT = {
    "fact_religious_population": ["iso3", "religion_name", "year"],
    "fact_media_penetration": ["iso3", "year"],
    "fact_wvs_religiosity": ["iso3", "year", "wave"],
    "fact_pentecostal_growth": ["iso3", "year"],
    "dim_country": ["iso3"],
    "dim_religion": ["religion_name"],
    "dim_year": ["year"],
}

log = logging.getLogger("panelhouse.warehouse")

_SESSION_CACHE: dict[tuple[int, str], "Warehouse"] = {}


@dataclass
class Warehouse:
    """A built star: where each table lives, with its row count.

    A table is one folder, or one for each part (``table/part``): the population fact has a part for each source, so a
    load of one source writes that part and the version it belongs to keeps the other parts' folders.
    """

    spark: SparkSession
    root: str
    paths: dict[str, str]
    counts: dict[str, int]  # folder -> rows
    steps: dict[str, str] = field(default_factory=dict)  # job -> completed attempt folder
    start: dict[str, str] = field(default_factory=dict)  # the tables that the first job found
    analysis_paths: dict[str, str] = field(default_factory=dict)

    def analysis(self, name: str) -> DataFrame:
        """A denormalised analysis table (fact with its dimension attributes)."""
        return self.spark.read.parquet(self.analysis_paths[name])

    def _folders(self, name: str) -> list[str]:
        return [path for key, path in self.paths.items() if key == name or key.startswith(f"{name}/")]

    def table(self, name: str) -> DataFrame:
        """A whole table, or one part of it if ``name`` is ``table/part``."""
        spec = TABLES[name.split("/")[0]]
        folders = self._folders(name)
        if not folders:
            return empty(self.spark, spec)
        return self.spark.read.schema(spec.struct).parquet(*folders).select(*spec.column_names)

    def rows(self, name: str) -> int:
        return sum(self.counts[path] for path in self._folders(name))

    def before(self, job: str) -> Warehouse:
        """The star as the load job ``job`` found it."""
        paths = dict(self.start)
        for name in self.steps:
            if name == job:
                break
            paths |= _written_tables(self.spark, self.steps[name])
        return replace(self, paths=paths, analysis_paths={})

    def with_tables(self, tables: dict[str, DataFrame], folder: str) -> Warehouse:
        """Write new versions of some tables or parts below ``folder``; the result has them, this warehouse stays."""
        paths = {name: f"{folder}/{name}" for name in tables}
        counts = {paths[name]: write_table(df, name, paths[name]) for name, df in tables.items()}
        return replace(self, paths=self.paths | paths, counts=self.counts | counts)

    def batch(self, job: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.steps[job]}/batch")

    def report(self) -> DataFrame:
        parts = [self.spark.read.schema(REPORT_SCHEMA).parquet(f"{self.steps[j]}/report")
                 for j, _ in JOBS if j in self.steps]
        return union_all(parts)

    def extra(self, name: str) -> DataFrame | None:
        found = [f"{d}/extras/{name}" for d in self.steps.values()
                 if fs.is_complete(self.spark, f"{d}/extras/{name}")]
        if not found:
            return None
        return union_all([self.spark.read.parquet(p) for p in found])

    @property
    def stage_dir(self) -> str:
        return f"{self.root}/stage"


def _code_version() -> str:
    """Digest of the package's sources, so changed code never reuses an older build.

    The corpus package takes no part in a build.
    """
    from pathlib import Path
    package = Path(__file__).resolve().parents[1]
    h = hashlib.sha256()
    for path in sorted(set(package.rglob("*.py")) - set((package / "llm").rglob("*.py"))):
        h.update(str(path.relative_to(package)).encode())
        h.update(path.read_bytes())
    return h.hexdigest()[:8]


def default_root(spark: SparkSession, raw: LandedInputs) -> str:
    digest = fs.fingerprint(spark, raw.paths)
    return f"{checkpoint_root(spark)}/panelhouse/warehouse-{digest}-{_code_version()}"


def _step_dir(root: str, i: int, job: str) -> str:
    return f"{root}/steps/{i:02d}_{job}"


def _completed_attempt(spark: SparkSession, step_dir: str) -> str | None:
    done = sorted(name[: -len("/report/_SUCCESS")] for name, _, _ in fs.file_listing(spark, step_dir)
                  if name.endswith("/report/_SUCCESS"))
    return done[0] if done else None


def _written_tables(spark: SparkSession, attempt: str) -> dict[str, str]:
    out = {}
    for name, _, _ in fs.file_listing(spark, f"{attempt}/tables"):
        m = re.search(r"/tables/([a-z_]+(?:/[^/]+)?)/_SUCCESS$", name)
        if m:
            out[m.group(1)] = name[: -len("/_SUCCESS")]
    return out


def write_table(df: DataFrame, name: str, path: str) -> int:
    """Write one version of a table or part; returns its row count, observed during the write."""
    obs = Observation(f"rows_{name}")
    out = df.observe(obs, F.count(F.lit(1)).alias("rows")).sortWithinPartitions(*LAYOUT[name.split("/")[0]])
    out.write.mode("errorifexists").parquet(path)
    return int(obs.get["rows"])


def _count(spark: SparkSession, path: str) -> int:
    return spark.read.parquet(path).count()


def build_warehouse(spark: SparkSession, raw_dir: str, root: str | None = None,
                    base: Warehouse | None = None, run_ts: datetime | None = None) -> Warehouse:
    """Run the load jobs over the landed inputs below ``raw_dir``.

    ``base`` is an existing warehouse to merge into (a rerun over the same
    inputs leaves every row as it was apart from ``loaded_at``); without it the
    jobs start from empty tables.  Completed jobs found under ``root`` are
    reused, so calling this again after a stop resumes where it ended.
    """
    raw = LandedInputs(spark, raw_dir)
    root = (root or default_root(spark, raw)).rstrip("/")
    run_ts = run_ts or datetime.now().replace(microsecond=0)
    paths: dict[str, str] = dict(base.paths) if base else {}
    counts: dict[str, int] = dict(base.counts) if base else {}
    steps: dict[str, str] = {}
    start = dict(paths)

    for i, (job, fn) in enumerate(JOBS):
        step = _step_dir(root, i, job)
        attempt = _completed_attempt(spark, step)
        reused = attempt is not None
        if attempt is None:
            t0 = time.perf_counter()
            attempt = new_attempt(step)
            state = LoadState(Warehouse(spark, root, paths, counts), raw, run_ts, f"{root}/stage")
            out = fn(state)
            log.info("  planned %s in %.1fs", job, time.perf_counter() - t0)
            # The step's outputs are independent Spark jobs: submit them together
            # so their scheduling overhead overlaps; the report is written last
            # and marks the step complete.
            with ThreadPoolExecutor(max_workers=2) as pool:
                table_jobs = {name: pool.submit(write_table, df, name, f"{attempt}/tables/{name}")
                              for name, df in out.tables.items()}
                other = [pool.submit(out.batch.write.mode("errorifexists").parquet, f"{attempt}/batch")]
                other += [pool.submit(df.write.mode("errorifexists").parquet, f"{attempt}/extras/{name}")
                          for name, df in out.extras.items()]
                for name, fut in table_jobs.items():
                    counts[f"{attempt}/tables/{name}"] = fut.result()
                for fut in other:
                    fut.result()
            t1 = time.perf_counter()
            out.report.select("job", "status", "reason", F.col("rows").cast("bigint")).coalesce(1) \
                .write.mode("errorifexists").parquet(f"{attempt}/report")
            log.info("  wrote report in %.1fs", time.perf_counter() - t1)
            log.info("%s done in %.1fs", job, time.perf_counter() - t0)
        for name, path in _written_tables(spark, attempt).items():
            paths[name] = path
            if reused:
                counts[path] = _count(spark, path)
            else:  # the file system may write the folder's name in another form
                counts[path] = counts[f"{attempt}/tables/{name}"]
        steps[job] = attempt

    wh = Warehouse(spark, root, paths, counts, steps, start)
    materialise_analysis_tables(wh)
    _SESSION_CACHE[(id(spark), root)] = wh
    return wh


def _analysis_builders(wh: Warehouse) -> dict[str, tuple[callable, list[str]]]:
    """Denormalised tables the analyses read: each fact joined once to its dimensions."""
    from panelhouse.operators.joins import dim_join

    def countries() -> DataFrame:
        return wh.table("dim_country").select("iso3", "country_name", "region", "sub_region")

    def population() -> DataFrame:
        rel = wh.table("dim_religion").select("religion_name", "religion_family", "propagation_model")
        yr = wh.table("dim_year").select("year", F.col("is_projection").alias("year_is_projection"))
        out = dim_join(wh.table("fact_religious_population"), countries(), "iso3", wh.rows("dim_country"), "left")
        out = dim_join(out, rel, "religion_name", wh.rows("dim_religion"), "left")
        return dim_join(out, yr, "year", wh.rows("dim_year"), "left").sortWithinPartitions("source", "iso3", "year")

    def media() -> DataFrame:
        return dim_join(wh.table("fact_media_penetration"), countries(), "iso3", wh.rows("dim_country"), "left")

    def survey() -> DataFrame:
        return dim_join(wh.table("fact_wvs_religiosity"), countries(), "iso3", wh.rows("dim_country"), "left")

    return {"population_wide": (population, ["source"]), "media_wide": (media, []),
            "survey_wide": (survey, [])}


def materialise_analysis_tables(wh: Warehouse) -> None:
    """Write (once) the denormalised analysis tables of a finished build.

    Analyses then scan one table, pruned by source partition and column,
    instead of joining the fact to three dimensions on every query.
    """
    from panelhouse.sources.staging import completed_stage

    pending = {}
    for name, (build, parts) in _analysis_builders(wh).items():
        done = completed_stage(wh.spark, f"{wh.root}/analysis/{name}")
        if done is None:
            done = new_attempt(f"{wh.root}/analysis/{name}")
            pending[name] = (build(), parts, done)
        wh.analysis_paths[name] = done
    with ThreadPoolExecutor(max_workers=2) as pool:
        futures = []
        for name, (df, parts, path) in pending.items():
            writer = df.write.mode("errorifexists")
            if parts:
                writer = writer.partitionBy(*parts)
            futures.append(pool.submit(writer.parquet, path))
        for fut in futures:
            fut.result()


def open_warehouse(spark: SparkSession, raw_dir: str, root: str | None = None) -> Warehouse:
    """The warehouse for ``raw_dir``: reused from this session or from disk, else built."""
    raw = LandedInputs(spark, raw_dir)
    root = (root or default_root(spark, raw)).rstrip("/")
    cached = _SESSION_CACHE.get((id(spark), root))
    if cached is not None:
        return cached
    return build_warehouse(spark, raw_dir, root)
