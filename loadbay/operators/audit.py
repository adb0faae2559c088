"""Audit entries for batch inserts and updates, equivalent to those of a row-level trigger."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from loadbay.functions.dates import timestamp_ntz_literal
from loadbay.functions.text import as_text


@dataclass(frozen=True)
class Stamp:
    """The user and timestamp shared by all audit entries of a job, even across task retries."""

    user: str
    at: datetime

    @classmethod
    def now(cls, spark: SparkSession) -> Stamp:
        """Create a stamp from the session's user and local time, truncated to seconds."""
        user, timestamp = spark.sql("SELECT current_user(), localtimestamp()").first()
        return cls(user, timestamp.replace(microsecond=0))

    def on(self, df: DataFrame, user_column: str, time_column: str) -> DataFrame:
        """Add the audit user and timestamp as columns with the given names."""
        return df.withColumns(
            {user_column: lit(self.user), time_column: timestamp_ntz_literal(self.at)}
        )


def build_message(prefix: str, columns: Sequence[str]) -> Column:
    """Concatenate a prefix and column values without separators; null if any value is null."""
    return concat(lit(prefix), *[as_text(col(name)) for name in columns])
