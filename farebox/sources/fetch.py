"""Fetch published monthly files into the landing area, on executors.

The manifest (one row per file to fetch) is spread over tasks with
``repartition``; each task streams its files from their URLs to the landing
folder in fixed-size chunks, so no file is ever held in memory and nothing
passes through the driver.  A file is written under a temporary name and then
moved over its final name, so a retried or speculative task leaves exactly one
complete copy.  Every request has a timeout.

Storage is reached through ``pyarrow.fs``, which understands local paths and
object-store URIs alike.
"""

from __future__ import annotations

import itertools
import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions.periods import DEFAULT_PREFIX, period_from_file_name
from farebox.plans.control import catalog_answers
from farebox.sources.fetch_task import ABSENT_STATUSES, FETCH_SCHEMA, fetch_batches, landing_fs


def fetch_files(manifest: DataFrame, landing_dir: str, timeout: float = 60.0, tasks: int | None = None) -> DataFrame:
    """Fetch every manifest row ``(period, file_name, url)``; returns one status row per file.

    The status table is computed once (checkpointed to reliable storage) so
    that reading it again never repeats a download.
    """
    spark = manifest.sparkSession
    n = tasks or max(1, min(manifest.count(), spark.sparkContext.defaultParallelism))
    size = F.col("content_length") if "content_length" in manifest.columns else F.lit(None)
    spread = manifest.select("period", "file_name", "url", size.cast("bigint").alias("content_length")).repartition(n)
    status = spread.mapInArrow(fetch_batches(landing_dir, timeout), FETCH_SCHEMA)
    if spark.sparkContext.getCheckpointDir() is None:
        from farebox.session import ensure_checkpoint_dir

        ensure_checkpoint_dir(spark)
    return status.checkpoint(eager=True)


def latest_manifest(source_catalog: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Each monthly file name in the catalog with its period, URL and latest answer."""
    answers = catalog_answers(source_catalog)
    return answers.select(
        period_from_file_name("file_name", prefix).alias("period"),
        "file_name",
        F.col("latest.url").alias("url"),
        F.col("latest.http_status").alias("http_status"),
        F.col("latest.content_length").alias("content_length"),
    ).where(F.col("period").isNotNull())


def rewrite_urls(manifest: DataFrame, source_base: str | None, mirror_base: str | None) -> DataFrame:
    """Point URLs under ``source_base`` at ``mirror_base`` (for a local mirror of the source)."""
    if not source_base or not mirror_base:
        return manifest
    return manifest.withColumn(
        "url", F.when(F.col("url").startswith(source_base), F.concat(F.lit(mirror_base), F.expr(f"substr(url, {len(source_base) + 1})"))).otherwise(F.col("url"))
    )


def fetch_and_land(
    source_catalog: DataFrame, landing_dir: str, timeout: float = 60.0, source_base: str | None = None, mirror_base: str | None = None
) -> DataFrame:
    """Fetch every monthly file whose latest answer is 200; report each file's outcome.

    Status is ``landed`` for a fetched file, ``absent`` for a 403 or 404
    answer, ``error`` otherwise.  Names without a valid month are not fetched.
    """
    manifest = rewrite_urls(latest_manifest(source_catalog), source_base, mirror_base)
    published = manifest.where(F.col("http_status") == 200)
    fetched = fetch_files(published, landing_dir, timeout)
    others = manifest.where(F.col("http_status") != 200).select(
        "period",
        "file_name",
        F.when(F.col("http_status").isin(*ABSENT_STATUSES), F.lit("absent")).otherwise(F.lit("error")).alias("status"),
        F.lit(None).cast("bigint").alias("bytes"),
    )
    return fetched.select("period", "file_name", "status", "bytes").unionByName(others)


def ingest_plan(landed_files: DataFrame, source_catalog: DataFrame, start_year: int = 2019, prefix: str = DEFAULT_PREFIX):
    """Months an ingest would fetch, in order, each with the answer that ends or continues the run.

    Start: the month after the newest landed period, or January of
    ``start_year`` when nothing has landed.  The run continues while the
    latest answer is 200 and stops at the first month answered otherwise or
    not in the catalog.  Returns ``(period, file_name, url, http_status,
    content_length, fetch)`` for the months up to and including the stopping
    one, and the start month.
    """
    from farebox.plans.control import landed_periods

    last = landed_periods(landed_files, prefix).agg(F.max("period").alias("last"))
    manifest = latest_manifest(source_catalog, prefix)
    start = last.select(F.coalesce(F.add_months("last", 1), F.make_date(F.lit(start_year), F.lit(1), F.lit(1))).alias("start"))
    start_value = start.first()["start"]
    cand = manifest.where(F.col("period") >= F.lit(start_value))
    numbered = cand.withColumn("_k", F.months_between("period", F.lit(start_value)).cast("int")).withColumn(
        "_rn", F.row_number().over(Window.orderBy("period")) - 1
    )
    # Month k after the start is reached only if every earlier month was answered 200.
    contiguous = numbered.where(F.col("_k") == F.col("_rn"))
    first_stop = contiguous.where(F.col("http_status") != 200).agg(F.min("period").alias("stop")).first()["stop"]
    reached = contiguous if first_stop is None else contiguous.where(F.col("period") <= F.lit(first_stop))
    return reached.select(
        "period", "file_name", "url", "http_status", "content_length", (F.col("http_status") == 200).alias("fetch")
    ), start_value


class SourceError(RuntimeError):
    """The source answered with a status that is neither success nor absence."""


def publish(staging_dir: str, landing_dir: str, file_names: list[str]) -> None:
    """Move staged files into the landing area, in the given order."""
    filesystem, staged = landing_fs(staging_dir)
    landing = landing_fs(landing_dir)[1].rstrip("/")
    filesystem.create_dir(landing, recursive=True)
    for name in file_names:
        filesystem.move(f"{staged}/{name}", f"{landing}/{name}")


def incremental_ingest(
    landed_files: DataFrame,
    source_catalog: DataFrame,
    landing_dir: str,
    start_year: int = 2019,
    timeout: float = 60.0,
    source_base: str | None = None,
    mirror_base: str | None = None,
) -> DataFrame:
    """Land every file published after the newest landed month, stopping at the first one not published.

    Files are fetched side by side into a staging folder beside the landing area, and only
    the unbroken run of successes is published, so a failed month is never skipped: the next
    run starts with it.  Returns ``(period, file_name, url, bytes)`` for the months landed in
    this run.  A server error or failed fetch ends the run with :class:`SourceError` after
    the earlier months have landed.
    """
    plan, _ = ingest_plan(landed_files, source_catalog, start_year)
    plan = plan.checkpoint(eager=True)
    to_fetch = rewrite_urls(plan.where("fetch"), source_base, mirror_base)
    staging = f"{landing_dir.rstrip('/')}-staging/{uuid.uuid4().hex}"
    answers = sorted(fetch_files(to_fetch, staging, timeout).collect(), key=lambda r: r["period"]) if to_fetch.count() else []
    good = [r["file_name"] for r in itertools.takewhile(lambda r: r["status"] == "landed", answers)]
    if good:
        publish(staging, landing_dir, good)
    if len(good) < len(answers):
        # What was staged after the failed month is fetched again by the next run.
        filesystem, staged = landing_fs(staging)
        for r in answers[len(good) :]:
            if r["status"] == "landed":
                filesystem.delete_file(f"{staged}/{r['file_name']}")
        failed = answers[len(good)]
        raise SourceError(f"fetch failed for {failed['file_name']}: {failed['error']}")
    stop = plan.where(~F.col("fetch")).select("period", "http_status").collect()
    if stop and stop[0]["http_status"] not in ABSENT_STATUSES:
        raise SourceError(f"source answered {stop[0]['http_status']} for {stop[0]['period']}")
    return plan.where("fetch").select("period", "file_name", "url", F.col("content_length").alias("bytes"))
