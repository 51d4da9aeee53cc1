"""The result of a demand job and the reports written alongside its output."""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class DemandOutput:
    """The output of a run: its demand ``rows`` and its ``reports``, keyed by name."""

    rows: DataFrame
    reports: dict[str, DataFrame] = field(default_factory=dict)

    def with_report(
        self, report: DataFrame, output_dir: str, name: str
    ) -> DemandOutput:
        """Write a JSON report under ``_reports/<name>`` and return a copy of this output including it.

        Reports from earlier runs are preserved.
        """
        path = f"{output_dir}/_reports/{name}/{uuid.uuid4().hex}"
        report.write.json(path)
        saved_report = report.sparkSession.read.schema(report.schema).json(path)
        return replace(self, reports={**self.reports, name: saved_report})
