"""Progress tracking for multi-step jobs, so that a restart can skip completed steps."""

import hashlib

from pyspark.sql import SparkSession

from tillscope.sources import files

STARTED_MARKER = "_started"
FINISHED_MARKER = "_finished"


class Run:
    """A job run. Resumes the latest run if it is unfinished and has the same inputs; otherwise starts a new one.

    Args:
        spark: The session whose file system holds the marker files.
        runs_dir: The directory where this job's runs are recorded.
        input_signature: Any string that changes when the job's inputs or settings do.
    """

    def __init__(
        self, spark: SparkSession, runs_dir: str, input_signature: str
    ) -> None:
        self._spark = spark
        digest = hashlib.sha256(input_signature.encode()).hexdigest()[:16]
        latest = max(files.children(spark, runs_dir), default="0-")
        run_number, latest_digest = latest.split("-")
        should_resume = latest_digest == digest and not files.exists(
            spark, f"{runs_dir}/{latest}/{FINISHED_MARKER}"
        )
        self._folder = (
            f"{runs_dir}/{latest}"
            if should_resume
            else f"{runs_dir}/{int(run_number) + 1:010d}-{digest}"
        )
        self.mark_done(STARTED_MARKER)

    def is_done(self, step: str) -> bool:
        """Return whether this run has completed the step."""
        return files.exists(self._spark, f"{self._folder}/{step}")

    def mark_done(self, step: str) -> None:
        """Record that the step's results are stored."""
        files.touch(self._spark, f"{self._folder}/{step}")

    def finish(self) -> None:
        """Mark the run as finished, so that the next one starts from the beginning."""
        self.mark_done(FINISHED_MARKER)
