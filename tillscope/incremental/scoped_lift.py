"""Build the lift report in batches of promotions (scopes), so that it can be resumed or partially recomputed."""

import itertools
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, pmod, xxhash64

from tillscope.operators.lift import build_lift_report, union_promo_results
from tillscope.scaling.scratch import materialize
from tillscope.settings import DEFAULTS, Settings
from tillscope.sources import files
from tillscope.sources.progress import Run
from tillscope.sources.tables import read_master_table, write_table


def named_scope(*event_names: str) -> Column:
    """Return a scope predicate that matches only the given promotions."""
    return col("event_name").isin(*event_names)


def hashed_scopes(num_scopes: int) -> dict[str, Column]:
    """Hash-partition promotions into named scopes of similar size. Any promotion matches exactly one scope."""
    bucket = pmod(xxhash64("event_name"), num_scopes)
    return {
        f"scope_{index + 1}_of_{num_scopes}": bucket == index
        for index in range(num_scopes)
    }


class ScopedLift:
    """A lift report stored under `output_dir`, with one Parquet partition per scope.

    Args:
        summary: A materialized `sales_summary`, shared by all scopes.
        offers: All offers in the plan, so that overlaps across scopes are detected.
        scopes: Predicates on `event_name`, keyed by scope name. They must be mutually exclusive.
        output_dir: Directory for the report and the checkpoint of completed scopes.
        input_fingerprint: Any string that changes with the inputs. Completed scopes are skipped only if it matches.
        settings: Settings for the lift calculation.
    """

    def __init__(
        self,
        summary: DataFrame,
        offers: DataFrame,
        scopes: Mapping[str, Column],
        output_dir: str,
        input_fingerprint: str,
        settings: Settings = DEFAULTS,
    ) -> None:
        self._summary = summary
        self._offers = offers
        self._scopes = scopes
        self._settings = settings
        self._spark = summary.sparkSession
        self._paths = {
            name: f"{output_dir}/scoped_promo_master/scope={name}" for name in scopes
        }
        self._run = Run(
            self._spark,
            f"{output_dir}/_runs/scoped_promo_master",
            f"{input_fingerprint}|{settings}",
        )

    def report(self) -> DataFrame:
        """Union all scopes into one DataFrame. Raises an error if any scope has not been written yet."""
        return union_promo_results(map(self._stored, self._scopes))

    def run_unfinished(self, stop_after: int | None = None) -> list[str]:
        """Compute the current run's pending scopes, at most `stop_after` if given, and return their names.

        The run is marked finished once no scopes are pending.
        """
        pending_scopes = [
            name
            for name, path in self._paths.items()
            if not (self._run.is_done(name) and files.is_complete(self._spark, path))
        ]
        scopes_to_run = pending_scopes[:stop_after]
        for name in scopes_to_run:
            write_table(self._lift(self._scopes[name]), self._paths[name])
            self._run.mark_done(name)
        if scopes_to_run == pending_scopes:
            self._run.finish()
        return scopes_to_run

    def redo(self, predicate: Column) -> None:
        """Recompute matching promotions, deleting any no longer in the plan. Only affected partitions are rewritten."""
        recomputed_rows = materialize(self._lift(predicate))
        affected_rows = self.report().filter(predicate).unionByName(recomputed_rows)
        is_affected = affected_rows.agg(*map(bool_or, self._scopes.values())).first()
        for name in itertools.compress(self._scopes, is_affected):
            unchanged_rows = materialize(self._stored(name).filter(~predicate))
            write_table(
                union_promo_results(
                    [unchanged_rows, recomputed_rows.filter(self._scopes[name])]
                ),
                self._paths[name],
            )

    def _lift(self, scope: Column) -> DataFrame:
        return build_lift_report(self._summary, self._offers, self._settings, scope)

    def _stored(self, name: str) -> DataFrame:
        return read_master_table(self._spark, self._paths[name], schema=None)
