"""Declared schemas of the plant tables and the key column lists shared by every report.

A lot number only means something together with its department, so every join, grouping and
window over lots carries ``LOT`` (or ``STEP`` for a lot at one process) explicitly.
"""

from __future__ import annotations

from pyspark.sql import types as T

LOT = ["department", "lot_no"]
STEP = ["department", "lot_no", "process_code"]


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_TS = T.TimestampNTZType()
_DAYS = T.DecimalType(18, 6)

LOT_HISTORY = _schema(
    ("row_id", _L),
    ("department", _S),
    ("lot_no", _S),
    ("process_code", _S),
    ("emp_code", _S),
    ("product_type", _S),
    ("machine_name", _S),
    ("line_name", _S),
    ("lot_type_code", _I),
    ("status_code", _I),
    ("waiting_days", _DAYS),
    ("actual_days", _DAYS),
    ("start_ts", _TS),
    ("recency_key", _TS),
    ("order_key3", _I),
    ("order_key4", _I),
)

PROCESS_MASTER = _schema(("department", _S), ("process_code", _S), ("process_name", _S))

LOT_TYPE_MASTER = _schema(("department", _S), ("lot_type_code", _I), ("lot_type", _S))

MACHINE_MASTER = _schema(
    ("machine_id", _L),
    ("machine_name", _S),
    ("lineinfo_id", _L),
    ("process_code", _S),
    ("department", _S),
)

MAINTENANCE_LOG = _schema(
    ("row_id", _L),
    ("lineinfo_id", _L),
    ("loss_code", _S),
    ("lot_no", _S),
    ("requested_ts", _TS),
    ("recovered_ts", _TS),
)

MATERIAL_USAGE = _schema(
    ("row_id", _L),
    ("department", _S),
    ("lot_no", _S),
    ("process_code", _S),
    ("item_kind", _S),
    ("material_part", _S),
    ("material_desc", _S),
    ("material_lot_1", _S),
    ("material_lot_2", _S),
    ("material_lot_3", _S),
    ("material_lot_4", _S),
)

DEFECT_LOG = _schema(
    ("row_id", _L),
    ("department", _S),
    ("lot_no", _S),
    ("process_code", _S),
    ("process_start_ts", _TS),
    ("product_name", _S),
    ("group_customer", _S),
    ("model", _S),
    ("machine_no", _S),
    ("input_qty", _L),
    ("output_qty", _L),
    ("def_qty", _L),
    ("def_mode", _S),
)

LOT_REQUESTS = _schema(
    ("request_ts", _TS),
    ("requester", _S),
    ("lot_text", _S),
    ("department_text", _S),
)

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "lot_history": LOT_HISTORY,
    "process_master": PROCESS_MASTER,
    "lot_type_master": LOT_TYPE_MASTER,
    "machine_master": MACHINE_MASTER,
    "maintenance_log": MAINTENANCE_LOG,
    "material_usage": MATERIAL_USAGE,
    "defect_log": DEFECT_LOG,
    "lot_requests": LOT_REQUESTS,
}
