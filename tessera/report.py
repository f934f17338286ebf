"""Result of a whole job: the output table plus the figures the job reports."""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

log = logging.getLogger("tessera")


@dataclass
class JobResult:
    result: DataFrame
    report: dict = field(default_factory=dict)

    def log(self, job: str) -> "JobResult":
        log.info("%s: %s", job, self.report)
        return self
