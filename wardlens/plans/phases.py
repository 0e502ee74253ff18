"""Sequential execution of job phases, with support for resuming interrupted runs."""

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import SparkSession

from wardlens.sources import filesystem

logger = logging.getLogger(__name__)


def run_phases(
    spark: SparkSession,
    output_dir: str,
    phases: Mapping[str, Callable[[], object]],
    resume: bool = True,
) -> None:
    """Run phases in order. Phases must exchange data only through ``output_dir``.

    Each completed phase gets a marker file in ``_progress/<run>``. If the latest run is incomplete
    and ``resume`` is set, its completed phases are skipped. Otherwise a new run executes them all.
    """
    progress_dir = f"{output_dir}/_progress"
    run_id = max(map(int, filesystem.list_names(spark, progress_dir)), default=1)
    completed = set(filesystem.list_names(spark, f"{progress_dir}/{run_id}"))
    if not resume or completed.issuperset(phases):
        run_id, completed = run_id + 1, set()
    filesystem.make_folder(spark, f"{progress_dir}/{run_id}")

    for name, phase in phases.items():
        if name in completed:
            logger.info("Phase %s of run %d is already done", name, run_id)
            continue
        logger.info("Starting phase %s of run %d", name, run_id)
        phase()
        filesystem.touch(spark, f"{progress_dir}/{run_id}/{name}")
