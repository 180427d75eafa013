"""Lot requests typed by users: validation, department routing and answering valid requests.

Requests are free text.  They are upper-cased (never trimmed) and checked before any report
runs; rejected requests go to a quarantine table with their verdict.  Values are only ever
compared as data, never pasted into query text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotlens.functions.expressions import upper_key
from lotlens.operators.joins import broadcast_if_small
from lotlens.sources.schemas import LOT
from lotlens.sources.tables import SUFFIXED_HISTORY_DEPARTMENTS

VALID, MISSING, MALFORMED = "valid", "missing", "malformed"

# The department whose defects live in a separately named table.
SPECIAL_DEFECT_DEPARTMENT = "MT600"

# Upper-cased keys: a lot is ASCII letters and digits with at least one of each; a department is
# MT followed by ASCII letters or digits.  ``\z`` anchors at the very end, so a trailing line
# break does not pass.
_LOT_CHARS = r"^[A-Z0-9]+\z"
_DEPARTMENT = r"^MT[A-Z0-9]+\z"


def _blank(c: str) -> Column:
    return F.col(c).isNull() | (F.col(c) == F.lit(""))


def validate_requests(requests: DataFrame) -> DataFrame:
    """Label each request row valid, missing or malformed; identical rows stay separate."""
    lot_key = upper_key("lot_text")
    dept_key = upper_key("department_text")
    lot_ok = lot_key.rlike(_LOT_CHARS) & lot_key.rlike("[A-Z]") & lot_key.rlike("[0-9]")
    dept_ok = dept_key.rlike(_DEPARTMENT)
    verdict = (
        F.when(_blank("lot_text") | _blank("department_text"), F.lit(MISSING))
        .when(lot_ok & dept_ok, F.lit(VALID))
        .otherwise(F.lit(MALFORMED))
    )
    return requests.select(
        "request_ts",
        "requester",
        "lot_text",
        "department_text",
        lot_key.alias("lot_key"),
        dept_key.alias("department_key"),
        verdict.alias("verdict"),
    )


def rejected(validated: DataFrame) -> DataFrame:
    """Requests that must not reach a report: missing or malformed."""
    return validated.where(F.col("verdict") != F.lit(VALID))


def requested_lots(validated: DataFrame) -> DataFrame:
    """Distinct (department, lot_no) asked for by valid requests."""
    return (
        validated.where(F.col("verdict") == F.lit(VALID))
        .select(F.col("department_key").alias("department"), F.col("lot_key").alias("lot_no"))
        .distinct()
    )


def table_routing(requests: DataFrame) -> DataFrame:
    """Per distinct typed department text: its key, the history table prefix and whether its
    defects come from the separately named table."""
    texts = requests.where(F.col("department_text").isNotNull()).select("department_text").distinct()
    key = upper_key("department_text")
    prefix = F.when(key.isin(*SUFFIXED_HISTORY_DEPARTMENTS), F.concat(key, F.lit("A"))).otherwise(key)
    return texts.select(
        "department_text",
        key.alias("department_key"),
        prefix.alias("history_prefix"),
        (key == F.lit(SPECIAL_DEFECT_DEPARTMENT)).alias("defect_special"),
    )


def requested_lot_overview(
    validated: DataFrame, history: DataFrame, processes: DataFrame, lot_types: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """The lot overview of every validly requested lot, once per lot, and a per-request log with
    whether the lot was found.

    The requested lots are applied to the history before the overview is computed (an overview
    row only depends on its own lot's visits), so only the requested lots are aggregated.
    """
    from lotlens.plans.history import lot_overview

    lots = broadcast_if_small(requested_lots(validated), max_rows=1_000_000)
    wanted = history.join(lots, LOT, "left_semi")
    overview = lot_overview(wanted, processes, lot_types)
    known = history.select(*LOT).distinct().join(lots, LOT, "left_semi").withColumn("found", F.lit(True))
    log = (
        validated.where(F.col("verdict") == F.lit(VALID))
        .join(
            known.withColumnRenamed("department", "department_key").withColumnRenamed("lot_no", "lot_key"),
            ["department_key", "lot_key"],
            "left",
        )
        .withColumn("found", F.coalesce("found", F.lit(False)))
    )
    return overview, log
