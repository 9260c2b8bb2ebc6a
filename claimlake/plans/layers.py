"""The layered refresh: land raw, type clean, map serving transactions.

Stage order and rules:

* ``raw_claims`` / ``raw_contracts`` (tables ``raw_CLAIM`` / ``raw_CONTRACT``): delivered
  CSV lines parsed and bound by header name, conformed to the raw schema, written, **then**
  key-checked on the stored copy.  Files that lack a raw column are left out and listed in
  ``rejected_CLAIM`` / ``rejected_CONTRACT``.
* ``clean_claims`` / ``clean_contracts`` (``clean_CLAIM`` / ``clean_CONTRACT``): the stored
  raw tables renamed and typed, written, **then** key-checked (typing can merge ``007``
  and ``7`` into one key).
* ``transactions`` (``TRANSACTIONS``): the stored clean tables mapped, key- and
  not-null-checked, and only **then** written together with its schema sidecar.

A run stops at the first failing check, keeping the tables written before it.  With a
:class:`StageLog`, each stage records its completion, so a stopped run can be resumed
without redoing finished stages (:func:`run_refresh` with ``resume=True``).
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import json
import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlake.operators.conform import cast_to_schema, conform_schema, repair_column_names
from claimlake.operators.quality import check_report, raise_for_report
from claimlake.plans.transactions import map_transactions
from claimlake.sources import csv_lines
from claimlake.sources.store import work_root, write_sidecar
from claimlake.specs import (
    CLEAN_CLAIMS_TABLE,
    CLEAN_CONTRACTS_TABLE,
    CLEAN_LAYER,
    RAW_CLAIM_HEADER_ALIASES,
    RAW_CLAIMS_TABLE,
    RAW_CONTRACT_HEADER_ALIASES,
    RAW_CONTRACTS_TABLE,
    RAW_LAYER,
    SERVING_LAYER,
    TRANSACTIONS_TABLE,
    TableSpec,
)

log = logging.getLogger(__name__)

REPORT_SCHEMA = T.StructType([
    T.StructField("TABLE_NAME", T.StringType()),
    T.StructField("ROWS", T.LongType()),
    T.StructField("DISTINCT_KEYS", T.LongType()),
    T.StructField("NULL_REQUIRED", T.LongType()),
    T.StructField("PASSED", T.BooleanType()),
])
LAYERS = [RAW_LAYER, CLEAN_LAYER, SERVING_LAYER]
STAGE_LOG = "_stage_log"


class RefreshStopped(RuntimeError):
    """Raised when a run is told to stop after a given stage."""


@dataclass
class StageOutcome:
    table: str
    report: dict
    rows: DataFrame | None = None
    reused: bool = False


@dataclass
class RefreshResult:
    stages: list[StageOutcome] = field(default_factory=list)

    @property
    def passed(self) -> bool:
        return all(s.report["PASSED"] for s in self.stages)

    def report(self, spark: SparkSession) -> DataFrame:
        rows = [
            (s.table, s.report["ROWS"], s.report["DISTINCT_KEYS"], s.report["NULL_REQUIRED"],
             bool(s.report["PASSED"]))
            for s in self.stages
        ]
        return spark.createDataFrame(rows, REPORT_SCHEMA)


# --- stages ---------------------------------------------------------------------------------


def parse_raw(lines: DataFrame, spec: TableSpec, aliases: dict[str, str]) -> tuple[DataFrame, DataFrame]:
    """Bind delivered lines to a raw schema: (conformed rows of accepted files, rejected files)."""
    columns = [f.name for f in spec.schema.fields]
    bound = csv_lines.bind_by_header(lines, columns, aliases).where(F.size("_missing") == 0)
    rejected = csv_lines.rejected_files(lines, columns, aliases)
    return conform_schema(bound, spec.schema), rejected


def land_raw(spark: SparkSession, lines: DataFrame, spec: TableSpec, aliases: dict[str, str],
             store) -> StageOutcome:
    """Parse, conform, write, list the rejected files, then check the stored raw table."""
    table, rejected = parse_raw(lines, spec, aliases)
    store.write(table, RAW_LAYER, spec.name)
    store.write(rejected, RAW_LAYER, rejected_table(spec))
    count = store.read(spark, RAW_LAYER, rejected_table(spec)).count()
    if count:
        log.warning("%d delivered files rejected; listed in %s.%s", count, RAW_LAYER, rejected_table(spec))
    stored = store.read(spark, RAW_LAYER, spec.name)
    report = check_report(stored, spec.keys, spec.required, spec.stage)
    return StageOutcome(spec.stage, report)


def rejected_table(spec: TableSpec) -> str:
    """Where the files that a raw table leaves out are listed with their missing columns."""
    return spec.name.replace("raw_", "rejected_", 1)


def clean_table(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Rename and type a raw table to a clean schema, with the schema's metadata."""
    typed = cast_to_schema(repair_column_names(raw, spec.renames), spec.schema)
    return conform_schema(typed, spec.schema)


def clean_stage(spark: SparkSession, raw_spec: TableSpec, spec: TableSpec, store) -> StageOutcome:
    """Type the stored raw table, write, then check the stored clean table."""
    raw = store.read(spark, RAW_LAYER, raw_spec.name)
    store.write(clean_table(raw, spec), CLEAN_LAYER, spec.name)
    stored = store.read(spark, CLEAN_LAYER, spec.name)
    return StageOutcome(spec.stage, check_report(stored, spec.keys, spec.required, spec.stage))


def serving_table(claims: DataFrame, contracts: DataFrame, run_ts: _dt.datetime) -> DataFrame:
    """Transactions of clean claims and contracts, conformed to the serving schema."""
    return conform_schema(map_transactions(claims, contracts, run_ts), TRANSACTIONS_TABLE.schema)


def publish_serving(spark: SparkSession, tx: DataFrame, store) -> StageOutcome:
    """Check transactions and, only when they pass, replace the table and its sidecar.

    The rows are built once, to a checkpoint that the check, the write and the caller read
    (``rows`` of the outcome).  On failure the stored table and sidecar stay as they were.
    """
    spec = TRANSACTIONS_TABLE
    work_root(spark)
    tx = tx.checkpoint(eager=True)
    report = check_report(tx, spec.keys, spec.required, spec.stage)
    if report["PASSED"]:
        store.write(tx, SERVING_LAYER, spec.name)
        write_sidecar(spark, spec.schema, store.sidecar_location(SERVING_LAYER, spec.name))
    return StageOutcome(spec.stage, report, tx)


def serving_stage(spark: SparkSession, store, run_ts: _dt.datetime | None = None) -> StageOutcome:
    """Map the stored clean tables and publish them if the serving checks pass."""
    run_ts = run_ts or _dt.datetime.now(_dt.timezone.utc)
    claims = store.read(spark, CLEAN_LAYER, CLEAN_CLAIMS_TABLE.name)
    contracts = store.read(spark, CLEAN_LAYER, CLEAN_CONTRACTS_TABLE.name)
    return publish_serving(spark, serving_table(claims, contracts, run_ts), store)


# --- the refresh ----------------------------------------------------------------------------


def _fingerprint(spark: SparkSession, frames: list[DataFrame]) -> str:
    """Identity of stage inputs: their files with sizes and modification times."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = []
    for df in frames:
        for f in sorted(df.inputFiles()):
            p = jvm.org.apache.hadoop.fs.Path(f)
            st = p.getFileSystem(conf).getFileStatus(p)
            parts.append(f"{f}|{st.getLen()}|{st.getModificationTime()}")
    return hashlib.sha256("\n".join(parts).encode()).hexdigest()


class StageLog:
    """Completed stages of a store: table, input fingerprint and check report.

    Held as a small JSON-lines folder per stage under the store; a stage is recorded only
    after its table was completely written and passed its check.
    """

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")

    def _path(self, table: str) -> str:
        return f"{self.base}/{STAGE_LOG}/{table}"

    def record(self, table: str, fingerprint: str, report: dict) -> None:
        entry = json.dumps({"table": table, "fingerprint": fingerprint,
                            "report": {k: report[k] for k in ("ROWS", "DISTINCT_KEYS", "NULL_REQUIRED", "PASSED")}})
        self.spark.createDataFrame([(entry,)], "value string").coalesce(1).write.mode(
            "overwrite").text(self._path(table))

    def clear(self, table: str) -> None:
        self.spark.createDataFrame([], "value string").coalesce(1).write.mode(
            "overwrite").text(self._path(table))

    def done(self, table: str, fingerprint: str) -> bool:
        from claimlake.sources.store import _path_exists

        if not _path_exists(self.spark, self._path(table)):
            return False
        rows = self.spark.read.text(self._path(table)).collect()
        if not rows:
            return False
        entry = json.loads(rows[0].value)
        return entry["fingerprint"] == fingerprint and entry["report"]["PASSED"]


def _stage_plan(spark, claim_lines, contract_lines, store, run_ts):
    """(table, input frames, runner) in refresh order."""
    def raw_inputs(lines):
        return lambda: [lines]

    def stored(layer, spec):
        return lambda: [store.read(spark, layer, spec.name)]

    return [
        (RAW_CLAIMS_TABLE.stage, raw_inputs(claim_lines),
         lambda: land_raw(spark, claim_lines, RAW_CLAIMS_TABLE, RAW_CLAIM_HEADER_ALIASES, store)),
        (RAW_CONTRACTS_TABLE.stage, raw_inputs(contract_lines),
         lambda: land_raw(spark, contract_lines, RAW_CONTRACTS_TABLE, RAW_CONTRACT_HEADER_ALIASES, store)),
        (CLEAN_CLAIMS_TABLE.stage, stored(RAW_LAYER, RAW_CLAIMS_TABLE),
         lambda: clean_stage(spark, RAW_CLAIMS_TABLE, CLEAN_CLAIMS_TABLE, store)),
        (CLEAN_CONTRACTS_TABLE.stage, stored(RAW_LAYER, RAW_CONTRACTS_TABLE),
         lambda: clean_stage(spark, RAW_CONTRACTS_TABLE, CLEAN_CONTRACTS_TABLE, store)),
        (TRANSACTIONS_TABLE.stage,
         lambda: [store.read(spark, CLEAN_LAYER, CLEAN_CLAIMS_TABLE.name),
                  store.read(spark, CLEAN_LAYER, CLEAN_CONTRACTS_TABLE.name)],
         lambda: serving_stage(spark, store, run_ts)),
    ]


_LAYER_OF = {
    RAW_CLAIMS_TABLE.stage: RAW_LAYER, RAW_CONTRACTS_TABLE.stage: RAW_LAYER,
    CLEAN_CLAIMS_TABLE.stage: CLEAN_LAYER, CLEAN_CONTRACTS_TABLE.stage: CLEAN_LAYER,
    TRANSACTIONS_TABLE.stage: SERVING_LAYER,
}
_SPEC_OF = {s.stage: s for s in (RAW_CLAIMS_TABLE, RAW_CONTRACTS_TABLE, CLEAN_CLAIMS_TABLE,
                                 CLEAN_CONTRACTS_TABLE, TRANSACTIONS_TABLE)}


def run_refresh(
    spark: SparkSession,
    claim_lines: DataFrame,
    contract_lines: DataFrame,
    store,
    log: StageLog | None = None,
    run_ts: _dt.datetime | None = None,
    resume: bool = False,
    stop_after: str | None = None,
) -> RefreshResult:
    """Rebuild the five tables in order, stopping at the first failed check.

    With a ``log``, every passed stage is recorded with its input fingerprint; with
    ``resume`` as well, recorded stages whose inputs are unchanged are reused and their
    report rows recomputed from the stored tables.  ``stop_after`` interrupts the run after
    the named stage completes (used to exercise restarts).  Stages are named
    ``raw_claims``, ``raw_contracts``, ``clean_claims``, ``clean_contracts`` and
    ``transactions`` in the report.
    """
    run_ts = run_ts or _dt.datetime.now(_dt.timezone.utc)
    store.prepare(spark, LAYERS)
    result = RefreshResult()
    for table, inputs, runner in _stage_plan(spark, claim_lines, contract_lines, store, run_ts):
        fingerprint = _fingerprint(spark, inputs()) if log else None
        spec = _SPEC_OF[table]
        if resume and log and log.done(table, fingerprint) and store.exists(spark, _LAYER_OF[table], spec.name):
            stored = store.read(spark, _LAYER_OF[table], spec.name)
            outcome = StageOutcome(table, check_report(stored, spec.keys, spec.required, table), reused=True)
        else:
            if log:
                log.clear(table)
            outcome = runner()
        result.stages.append(outcome)
        if log and outcome.report["PASSED"] and not outcome.reused:
            log.record(table, fingerprint, outcome.report)
        if not outcome.report["PASSED"]:
            break
        if stop_after == table:
            raise RefreshStopped(f"stopped after {table}")
    return result


def full_refresh_job(spark: SparkSession, claim_lines: DataFrame, contract_lines: DataFrame,
                     store, run_ts: _dt.datetime | None = None, raise_on_failure: bool = False) -> RefreshResult:
    """One full refresh; optionally raise :class:`KeyCheckError` when a check fails."""
    result = run_refresh(spark, claim_lines, contract_lines, store, run_ts=run_ts)
    if raise_on_failure and not result.passed:
        failed = result.stages[-1].report
        failed = dict(failed, KEYS=failed.get("KEYS", []))
        raise_for_report(failed)
    return result
