"""The reporting cycle: run the extract, cook, materialize and export jobs in sequence."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tablecook.functions.names import quote_name
from tablecook.jobs.cook import cook_table, build_cook_spec
from tablecook.jobs.export import export_rows
from tablecook.jobs.extract import extract_table
from tablecook.jobs.materialize import (
    OPEN_PERIODS_TABLE,
    materialize_view,
    get_open_periods,
)
from tablecook.plans.cooking import CookRules
from tablecook.plans.manifest import ManifestEntry
from tablecook.sources.paths import SharedPath
from tablecook.sources.slices import PERIOD, VERSION, Slice, SliceFolders
from tablecook.sources.tables import Source, Target


@dataclass(frozen=True)
class ReportingCycle:
    """A pipeline that builds and publishes a report from one source table.

    :param entry: the table's extract and cook settings. Its database also holds the view and open periods.
    :param view_sql: the report query over the cooked table. It must return a ``reportingperiodname`` column.
    :param root: the base folder for the entry's relative paths and the export slices.
    """

    entry: ManifestEntry
    view: str
    view_sql: str
    root: str
    rules: CookRules = CookRules.STANDARD

    def run(
        self,
        spark: SparkSession,
        source: Source,
        target: Target,
        version: int,
        dictionary: DataFrame | None = None,
        snapshot: str | None = None,
    ) -> dict[Slice, int]:
        """Publish every open period as ``version`` and return the exported row count per slice.

        A failed stage aborts the cycle, so stale data is never published as a new version. Every stage is
        idempotent, so rerunning the cycle completes it.
        """
        root_path = SharedPath.of(spark, self.root)
        database = self.entry.target.database
        extract_table(
            spark, source, self.entry.extract_spec(root_path, snapshot), dictionary
        )
        cook_table(
            spark,
            build_cook_spec(spark, self.entry, self.root, snapshot, rules=self.rules),
        )

        spark.sql(
            f"CREATE OR REPLACE VIEW {quote_name(database, self.view)} AS {self.view_sql}"
        )
        report_table = materialize_view(spark, database, self.view, PERIOD)

        open_periods = get_open_periods(
            spark.table(quote_name(database, OPEN_PERIODS_TABLE))
        )
        report_df = report_table.read(
            [(period,) for period in open_periods]
        ).withColumn(VERSION, lit(version))
        export_folders = SliceFolders(spark, root_path / "export" / self.view)
        return export_rows(
            report_df,
            export_folders,
            target,
            [Slice(period, version) for period in open_periods],
        )
