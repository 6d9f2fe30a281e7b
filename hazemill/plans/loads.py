"""Load readings and forecasts into the raw tables, idempotently.

A load collects batch statistics, compares the batch only with existing rows for the dates it covers,
and writes only what is new. Cost scales with batch size rather than table size. The batch is read twice,
so parsed responses are checkpointed to avoid parsing them again.
"""

from __future__ import annotations

import logging
from collections import Counter
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, lit, unix_date

from hazemill.operators import openaq, waqi
from hazemill.operators.conform import (
    conform_forecasts,
    conform_openaq,
    conform_waqi,
    filter_loadable,
)
from hazemill.operators.merging import (
    find_new_readings,
    build_forecast_upserts,
    assign_ids,
)
from hazemill.session import checkpoint, run_concurrently
from hazemill.sources.days import DateRanges
from hazemill.sources.tables import Table
from hazemill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Flat arrivals and landed responses have independent ``seq`` counters.
ARRIVALS, RESPONSES = "arrivals", "responses"


@dataclass(frozen=True)
class LoadReport:
    """The result of a load. Redelivered duplicates are counted once."""

    attempted: int
    skipped: dict[str, int]
    written: DataFrame
    # Forecasts left unchanged because a revision with the same or a higher ``seq`` was already merged.
    stale: int = 0


@dataclass(frozen=True)
class Batch:
    """Conformed rows to load into ``table``, with the statistics and table state that the load needs."""

    table: Table
    rows: DataFrame
    attempted: int
    skipped: dict[str, int]
    days: DateRanges
    last_id: int
    version: int

    @classmethod
    def measure(cls, table: Table, conformed_df: DataFrame) -> Batch:
        """Build a batch by counting rows per skip reason and day, and looking up the table's maximum id."""
        identity_columns = (
            ("seq", "pollutant", "entry_index")
            if "entry_index" in conformed_df.columns
            else ("seq",)
        )
        counts = conformed_df.groupBy("skip_reason", unix_date(table.layout.day())).agg(
            count_distinct(*identity_columns)
        )
        groups, last_id = run_concurrently(
            table.spark, counts.collect, lambda: get_max_id(table)
        )
        counts_by_reason = Counter()
        for reason, _, row_count in groups:
            counts_by_reason[reason] += row_count
        return cls(
            table=table,
            rows=filter_loadable(conformed_df),
            attempted=counts_by_reason[None],
            skipped={
                reason: row_count
                for reason, row_count in counts_by_reason.items()
                if reason
            },
            days=DateRanges.covering(
                day for reason, day, _ in groups if reason is None
            ),
            last_id=last_id,
            version=table.version(),
        )

    def stored(self) -> DataFrame:
        """Read the existing rows whose keys could conflict with this batch."""
        return self.table.read(self.days)

    def numbered(self, rows: DataFrame) -> DataFrame:
        """Assign an unused id to each row that has none."""
        return assign_ids(rows, self.table.layout.key, self.last_id)

    def mark(self) -> str:
        """Return the marker to commit with the rows, which the next load uses to find the maximum id."""
        return str(self.last_id)

    def report(self) -> LoadReport:
        """Log the counts and return a report with the rows written since ``measure`` was called."""
        log.info("%s: %d rows attempted", self.table.path, self.attempted)
        if self.skipped:
            log.info("%s: rows skipped: %s", self.table.path, self.skipped)
        return LoadReport(
            self.attempted, self.skipped, self.table.written_since(self.version)
        )


def load_waqi_readings(warehouse: Warehouse, rows: DataFrame) -> LoadReport:
    """Append the flat WAQI rows whose station and time aren't stored yet, however late they arrive."""
    return _insert_if_absent(warehouse.waqi_readings, conform_waqi(rows))


def load_openaq_readings(warehouse: Warehouse, rows: DataFrame) -> LoadReport:
    """Compute the AQI for flat OpenAQ rows and append those whose location and time aren't stored yet."""
    return load_concentrations(warehouse.openaq_readings, rows)


def load_concentrations(table: Table, rows: DataFrame) -> LoadReport:
    """Load rows like ``load_openaq_readings``, into the raw table of any provider with the same schema."""
    return _insert_if_absent(
        table, conform_openaq(rows).withColumn("stream_seq", lit(None))
    )


def load_forecasts(
    warehouse: Warehouse, rows: DataFrame, channel: str = ARRIVALS
) -> LoadReport:
    """Upsert flat forecast revisions, taking the latest values and keeping the original id and coordinates."""
    table = warehouse.waqi_forecasts
    batch = Batch.measure(table, conform_forecasts(rows))
    if not batch.attempted:
        return batch.report()
    upserts = batch.numbered(
        build_forecast_upserts(batch.rows, batch.stored(), channel)
    )
    batch_keys = batch.rows.select(*table.layout.key).distinct()
    _, key_count = run_concurrently(
        table.spark, lambda: table.upsert(upserts, mark=batch.mark()), batch_keys.count
    )
    report = batch.report()
    if stale_count := key_count - report.written.count():
        log.warning(
            "%s: %d forecasts ignored, because their seq is not above one merged before",
            table.path,
            stale_count,
        )
    return replace(report, stale=stale_count)


def ingest_waqi_readings(warehouse: Warehouse, responses: DataFrame) -> LoadReport:
    """Parse landed WAQI polls and load their readings."""
    return load_waqi_readings(warehouse, checkpoint(waqi.poll_readings(responses)))


def ingest_openaq_readings(warehouse: Warehouse, responses: DataFrame) -> LoadReport:
    """Parse landed OpenAQ polls and load their readings."""
    return load_openaq_readings(
        warehouse, checkpoint(openaq.extract_poll_readings(responses))
    )


def ingest_forecasts(warehouse: Warehouse, responses: DataFrame) -> LoadReport:
    """Parse the forecasts in landed city feeds and upsert them."""
    return load_forecasts(
        warehouse, checkpoint(waqi.explode_forecasts(responses)), RESPONSES
    )


def _insert_if_absent(table: Table, conformed_df: DataFrame) -> LoadReport:
    batch = Batch.measure(table, conformed_df)
    if batch.attempted:
        table.append(
            batch.numbered(
                find_new_readings(batch.rows, batch.stored(), table.layout.key)
            ),
            mark=batch.mark(),
        )
    return batch.report()


def get_max_id(table: Table) -> int:
    """Return the maximum id in use. A load's marker covers all earlier rows, so only that load's rows are scanned."""
    mark = table.mark()
    rows = table.last_written() if mark else table.read()
    return max(rows.agg(F.max("id")).first()[0] or 0, int(mark or 0))
