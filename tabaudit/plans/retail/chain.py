"""End-to-end retail pipeline, from incoming workbooks to validated deliveries, resumable at every stage."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from functools import partial
from threading import Lock
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    col,
    desc,
    lit,
    monotonically_increasing_id,
)

from tabaudit.errors import CheckFailed
from tabaudit.functions.aggregates import count_rows, totals
from tabaudit.functions.columns import alias_columns
from tabaudit.functions.dates import is_period
from tabaudit.operators.cleaning import round_amounts
from tabaudit.operators.joins import join_lookup, union_sources
from tabaudit.operators.reconcile import reconcile_totals, assert_checks_passed
from tabaudit.operators.reshape import to_long
from tabaudit.plans.catalog import query
from tabaudit.plans.retail import consolidation, gate, star, wide_tables
from tabaudit.plans.retail.delivery import (
    STANDING_ORDERS,
    DeliverySpec,
    build_delivery,
    read_delivery,
)
from tabaudit.plans.retail.ingest import gather_ingested, ingest_workbooks
from tabaudit.plans.retail.model import MAX_DELIVERY_ROWS, MEASURES
from tabaudit.plans.stages import run_stage, compute_signature
from tabaudit.sources.inbox import (
    WORKBOOK_PATTERN,
    get_latest_file_ids,
    filter_files_by_pattern,
)
from tabaudit.sources.sinks import write_json_reports
from tabaudit.sources.tables import Tables, read_table
from tabaudit.workspace import materialize, new_run_folder, run_concurrently

FAILED, NOT_RUN = "failed", "not_run"

STAGE_RESULT_SCHEMA = "stage string, status string, problem string"
OUTPUT_SCHEMA = "stage string, output string, row_count bigint, qty double, gross double, net double"


class Stage(NamedTuple):
    """A pipeline stage: its ``work`` callable, upstream stage (``needs``) and stored ``outputs`` in long format."""

    name: str
    work: Callable[[str], object]
    needs: str | None = None
    outputs: Callable[[], dict[str, DataFrame]] = dict


class StageResult(NamedTuple):
    """The result of a stage in one pipeline run."""

    stage: str
    status: str
    problem: str | None = None


@dataclass(frozen=True)
class RetailPipeline:
    """Ingest, consolidate, publish, deliver and validate sales. Each stage writes to its own folder in ``out_dir``.

    Sales are never dropped to make a check pass. An unmapped channel cannot be assigned to a channel column, so it
    fails only the affected delivery. The wide table covers every month in the data unless ``periods`` is given.
    """

    arrivals: DataFrame
    mapping: DataFrame
    scopes: DataFrame
    out_dir: str
    pattern: str = WORKBOOK_PATTERN
    periods: Sequence[str] | None = None
    row_cap: int = MAX_DELIVERY_ROWS

    def run(self) -> DataFrame:
        """Run the stages not yet completed for this input and return the totals of every stage's outputs.

        A failed check is reported as status ``failed`` with its ``problem``, and only blocks downstream stages.
        """
        file_ids = get_latest_file_ids(
            filter_files_by_pattern(self.arrivals, self.pattern)
        )
        options = (self.periods and tuple(self.periods), self.row_cap)
        input_signature = compute_signature(
            options, file_ids, self.mapping, self.scopes
        )
        results: list[StageResult] = []
        completed_stages: dict[str, Stage] = {}

        def try_run_stage(stage: Stage) -> StageResult:
            if stage.needs and stage.needs not in completed_stages:
                return StageResult(stage.name, NOT_RUN)
            folder = self._folder(stage.name)
            try:
                status = run_stage(
                    self._spark, folder, input_signature, partial(stage.work, folder)
                )
            except CheckFailed as exc:
                return StageResult(stage.name, FAILED, str(exc))
            completed_stages[stage.name] = stage
            return StageResult(stage.name, status)

        for step in self._steps():
            results += run_concurrently(
                self._spark,
                {stage.name: partial(try_run_stage, stage) for stage in step},
            ).values()
        return self._summary(results, completed_stages.values())

    def _steps(self) -> list[list[Stage]]:
        """Return the stages grouped into sequential steps. Stages within a step are independent."""
        detail_cache, cache_lock = [], Lock()

        def get_detail() -> DataFrame:
            """Return the sales lines shared by all stages, loading them once if the ingest stage was skipped."""
            with cache_lock:
                if not detail_cache:
                    detail_cache.append(
                        gather_ingested(self._spark, self._folder("ingest"))
                    )
            return detail_cache[0]

        ingest = Stage(
            "ingest",
            lambda folder: detail_cache.append(
                ingest_workbooks(self.arrivals, folder, self.pattern, gather=True)
            ),
            outputs=lambda: {"sales_lines": get_detail()},
        )
        consolidate = Stage(
            "consolidate",
            lambda folder: consolidation.run_consolidation(
                get_detail(), folder, self.mapping
            ),
            needs=ingest.name,
            outputs=partial(self._tables, "consolidate", consolidation.TABLE),
        )
        star_schema = Stage(
            "star_schema",
            lambda folder: star.export_star_schema(get_detail(), folder, self.mapping),
            needs=ingest.name,
            outputs=partial(self._tables, "star_schema", star.FACT_TABLE),
        )
        wide_table = Stage(
            "wide_table",
            self._publish_wide,
            needs=consolidate.name,
            outputs=self._wide_outputs,
        )
        deliveries, checks = [], []
        for scope, spec in STANDING_ORDERS.items():
            outputs = partial(self._delivery_outputs, spec)
            deliveries.append(
                Stage(
                    f"deliver_{scope}",
                    partial(self._deliver, spec),
                    wide_table.name,
                    outputs,
                )
            )
            checks.append(
                Stage(f"check_{scope}", partial(self._check, spec), f"deliver_{scope}")
            )
        return [[ingest], [consolidate, star_schema], [wide_table], deliveries, checks]

    @property
    def _spark(self) -> SparkSession:
        return self.arrivals.sparkSession

    def _folder(self, stage: str) -> str:
        return f"{self.out_dir}/{stage}"

    def _table(self, stage: str, name: str) -> DataFrame:
        return read_table(self._spark, f"{self._folder(stage)}/{name}.parquet")

    def _tables(self, stage: str, *names: str) -> dict[str, DataFrame]:
        return {name: self._table(stage, name) for name in names}

    def _wide(self) -> DataFrame:
        return self._table("wide_table", wide_tables.WIDE_TABLE)

    def _wide_outputs(self) -> dict[str, DataFrame]:
        published = {wide_tables.WIDE_TABLE: to_long(self._wide(), [], MEASURES)}
        return published | self._tables("wide_table", "quarantine")

    def _delivery_outputs(self, spec: DeliverySpec) -> dict[str, DataFrame]:
        return {
            "csv": read_delivery(
                self._spark, spec, self._folder(f"deliver_{spec.scope}")
            )
        }

    def _publish_wide(self, folder: str) -> None:
        wide_tables.export_wide_table(
            self._table("consolidate", consolidation.TABLE), folder, self.periods
        )

    def _deliver(self, spec: DeliverySpec, folder: str) -> None:
        build_delivery(
            self._wide(), self.scopes, replace(spec, row_cap=self.row_cap), folder
        ).require_passed()

    def _check(self, spec: DeliverySpec, folder: str) -> None:
        """Validate the written files and reconcile them with the monthly sales upstream of the wide table."""
        # Treat each CSV file as a sheet. Files are not split on read, so the IDs increase in line order.
        position_columns = alias_columns(
            sheet_no=col("_metadata.file_path"), row_no=monotonically_increasing_id()
        )
        lines = self._delivery_outputs(spec)["csv"].select(
            lit(spec.scope).alias("source_file"), *position_columns, "*"
        )
        check = gate.DeliveryCheck.of(materialize(lines), self.scopes, spec.scope)
        sales = self._table("consolidate", consolidation.TABLE)
        period_sales = sales.where(
            is_period("period")
            if self.periods is None
            else col("period").isin(*self.periods)
        )
        scoped_sales = join_lookup(
            period_sales,
            self.scopes.where(col("scope_name") == spec.scope),
            ["category"],
            "left_semi",
        )
        monthly_totals = scoped_sales.groupBy("period").agg(
            *gate.total_and_channel_aggs()
        )
        reconciliation = reconcile_totals(
            monthly_totals, check.summary, check.amounts, ["period"]
        )
        reports = write_json_reports(
            check.reports(None) | {"reconciliation": reconciliation}, folder
        )
        assert_checks_passed(reports["verdicts"], "the written delivery is faulty")
        assert_checks_passed(
            reports["reconciliation"],
            "the written delivery does not match the monthly sales",
        )

    def _summary(
        self, results: list[StageResult], completed_stages: Iterable[Stage]
    ) -> DataFrame:
        agg_exprs = [count_rows().alias("row_count"), *totals(MEASURES)]
        output_totals = [
            table.agg(
                *alias_columns(stage=lit(stage.name), output=lit(name)), *agg_exprs
            )
            for stage in completed_stages
            for name, table in stage.outputs().items()
        ]
        outputs = union_sources(
            [self._spark.createDataFrame([], OUTPUT_SCHEMA).limit(0), *output_totals]
        )
        stages = self._spark.createDataFrame(results, STAGE_RESULT_SCHEMA)
        stage_order = array_position(
            lit([result.stage for result in results]), col("stage")
        )
        summary = stages.join(outputs, "stage", "left").orderBy(
            stage_order, desc("row_count")
        )
        return write_json_reports(
            {"summary": round_amounts(summary, MEASURES)}, self.out_dir
        )["summary"]


@query
def workbooks_to_checked_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the inbox to produce two validated deliveries.

    Returns one row per stage and stored output, with its status and totals, so that sales can be traced through
    the pipeline. A delivery that fails its checks is reported as ``failed`` with the reason, and is not written.
    """
    tables = Tables(spark, data_dir)
    inbox_files = tables.read("inbox_files")
    scopes = tables.read("category_scopes")
    mapping = consolidation.read_channel_mapping(spark, data_dir)
    return RetailPipeline(
        inbox_files, mapping, scopes, new_run_folder(spark, "retail_chain")
    ).run()
