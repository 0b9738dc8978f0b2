"""Recovery scenarios for failed, incorrect and partial loads.

Each scenario runs one operational procedure on real deliveries and returns the final warehouse
state, so the procedure can be validated on a cluster before it is needed.
"""

from __future__ import annotations

from contextlib import suppress
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.model import SOURCE_FILE_COLUMN
from landfall.plans.load import PEAK_DELIVERY, open_loader
from landfall.runtime.scratch import materialize, new_scratch_path
from landfall.runtime.tasks import bounded_tasks
from landfall.sources.dataset import Source, open_arrivals
from landfall.sources.deliveries import DeliveriesBefore
from landfall.warehouse.star import Warehouse

# A run date in the middle of the peak delivery's month.
EARLY_RUN_DATE = date(2016, 8, 15)


class _SimulatedFailure(Exception):
    """Raised to deliberately interrupt a load."""


def _simulate_failure() -> None:
    raise _SimulatedFailure


def load_restart(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Fail a load on its middle delivery, resume, and summarise the fact table by file and month.

    The failure is injected at the worst point: after the delivery's rows are written but before
    the load is logged. The second loader recovers using only the state in the output directory.
    """
    initial_loader = open_loader(spark, source, output_dir)
    names = initial_loader.deliveries.names()
    failure_index = (len(names) - 1) // 2
    initial_loader.load(names[:failure_index], with_dimensions=True)
    with suppress(_SimulatedFailure):
        initial_loader.load(
            names[failure_index : failure_index + 1], after_fact=_simulate_failure
        )

    recovery_loader = open_loader(spark, source, initial_loader.warehouse.root)
    recovery_loader.load_pending()
    fact_df = recovery_loader.warehouse.read_fact()
    monthly_summary = fact_df.groupBy(SOURCE_FILE_COLUMN, "i94yr", "i94mon").agg(
        F.count("*").alias("records"),
        F.count_distinct("cicid").alias("record_ids"),
        F.min("arr_date").alias("first_arrival"),
        F.max("arr_date").alias("last_arrival"),
    )
    # Limit task size: the distinct count keeps every ID a task reads in memory, and a default
    # split of the compressed fact table contains millions.
    with bounded_tasks(spark, fact_df):
        return materialize(monthly_summary, "months")


def new_files_load(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    cutoff: str = "arrivals_2016_07",
) -> DataFrame:
    """Simulate three scheduled incremental runs and return the load log.

    The first run loads the deliveries whose names sort before ``cutoff``, the second loads the
    rest, and the third is a no-op.
    """
    dataset = open_arrivals(spark, source)
    output_dir = output_dir or new_scratch_path(spark, "star")
    initial_dataset = replace(
        dataset, deliveries=DeliveriesBefore(dataset.deliveries, cutoff)
    )
    for run_no, run_dataset in enumerate((initial_dataset, dataset, dataset), start=1):
        loader = open_loader(spark, run_dataset, output_dir)
        loader.load_pending(run_no)
    load_log = loader.warehouse.finished_loads()
    return load_log.select(
        SOURCE_FILE_COLUMN, "run_no", "rec_read", "rec_saved", "new_dates"
    )


def _load_early_and_correct(
    spark: SparkSession,
    source: Source,
    output_dir: str | None,
    name: str,
    wrong_run_date: date,
) -> Warehouse:
    dataset = open_arrivals(spark, source)
    initial_loader = open_loader(
        spark, replace(dataset, run_date=wrong_run_date), output_dir
    )
    initial_loader.run()
    recovery_loader = open_loader(spark, dataset, initial_loader.warehouse.root)
    if name in dataset.deliveries.names():
        recovery_loader.load([name])
    return recovery_loader.warehouse


def file_reload(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    name: str = PEAK_DELIVERY,
    wrong_run_date: date = EARLY_RUN_DATE,
) -> DataFrame:
    """Load all deliveries with too early a run date, reload one, and count rows by file and day.

    Arrivals after the wrong run date fall back to the first of their month. Reloading with the
    correct date restores them for that delivery and leaves all other rows in its months unchanged.
    """
    fact_df = _load_early_and_correct(
        spark, source, output_dir, name, wrong_run_date
    ).read_fact()
    return fact_df.groupBy(SOURCE_FILE_COLUMN, "arr_date").agg(
        F.count("*").alias("records")
    )


def saved_quality_read(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    name: str = PEAK_DELIVERY,
    wrong_run_date: date = EARLY_RUN_DATE,
) -> DataFrame:
    """Run the ``file_reload`` scenario and return each file's current data quality metrics.

    Metrics are read only from the saved reports and reflect the latest load of each file.
    """
    warehouse = _load_early_and_correct(spark, source, output_dir, name, wrong_run_date)
    return warehouse.current_quality()
