"""Material reports: which materials and supplier batches each lot step used.

A step's materials are recorded per step, not per visit.  The trace report repeats them for
every visit of the step (k visits and m materials give k times m numbered slots); the per-step
variant lists each material once.  Batch reports explode the four batch columns into one row per
batch use, so a widely used batch is an ordinary aggregation key with map-side partial results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotlens.functions.expressions import NO_MATERIAL_TEXT, usable_part
from lotlens.operators.sequence import position_in_group
from lotlens.sources.schemas import LOT, STEP

MATERIAL_KIND = "Material"
BATCH_COLUMNS = ["material_lot_1", "material_lot_2", "material_lot_3", "material_lot_4"]


def material_rows(materials: DataFrame) -> DataFrame:
    """Rows whose item kind is exactly ``Material`` (tools, jigs and variants are left out)."""
    return materials.where(F.col("item_kind") == MATERIAL_KIND)


def usable_material_rows(materials: DataFrame) -> DataFrame:
    """Material rows whose part is neither NULL nor empty."""
    return material_rows(materials).where(usable_part("material_part"))


def material_object(batch_columns: int = 2) -> Column:
    """The slot object: part, description and the first ``batch_columns`` batches (NULLs kept in
    place); NULL when the part is NULL or empty."""
    lots = F.array(*[F.col(c) for c in BATCH_COLUMNS[:batch_columns]])
    return F.when(
        usable_part("material_part"),
        F.struct(
            F.col("material_part").alias("mat_part"),
            F.col("material_desc").alias("mat_desc"),
            lots.alias("mat_lot"),
        ),
    )


def material_trace(history: DataFrame, materials: DataFrame, batch_columns: int = 2) -> DataFrame:
    """One row per slot: for a step with k visits and m material rows, k times m slots numbered
    from 1 by visit row_id then material row_id (k slots when m is 0).

    Slot numbers come from positions (visit index, material index, material count per step), so
    the only pairing is the one the report itself asks for.
    """
    visits = position_in_group(history.select(*STEP, "row_id"), STEP, "row_id", out_col="_vi")
    mats = material_rows(materials).select(*STEP, "row_id", material_object(batch_columns).alias("_obj"))
    step = Window.partitionBy(*STEP)  # a step's materials are few, however often it is visited
    mats = mats.withColumn("_mi", F.row_number().over(step.orderBy("row_id"))).withColumn("_m", F.count(F.lit(1)).over(step))
    joined = visits.drop("row_id").join(mats.drop("row_id"), STEP, "left")
    slot = F.when(F.col("_m").isNull(), F.col("_vi")).otherwise((F.col("_vi") - 1) * F.col("_m") + F.col("_mi"))
    return joined.select(
        *STEP,
        slot.cast("int").alias("slot"),
        F.col("_obj.mat_part").alias("mat_part"),
        F.col("_obj.mat_desc").alias("mat_desc"),
        F.col("_obj.mat_lot").alias("mat_lot"),
    )


def _slot_object(trace: DataFrame) -> Column:
    return F.when(
        F.col("mat_part").isNotNull(),
        F.struct(F.col("mat_part"), F.col("mat_desc"), F.col("mat_lot")),
    )


def material_trace_arrays(trace: DataFrame) -> DataFrame:
    """Per step, the array of slot objects in slot order, NULL elements kept."""
    items = F.struct(F.col("slot"), _slot_object(trace).alias("obj"))
    return trace.groupBy(*STEP).agg(
        F.transform(F.array_sort(F.collect_list(items)), lambda x: x["obj"]).alias("materials")
    )


def material_trace_display(trace: DataFrame) -> DataFrame:
    """Slots as compact JSON objects (keys mat_part, mat_desc, mat_lot; NULLs written as null);
    an empty slot shows the no-material notice."""
    as_json = F.to_json(_slot_object(trace), {"ignoreNullFields": "false"})
    return trace.select(*STEP, "slot", F.coalesce(as_json, F.lit(NO_MATERIAL_TEXT)).alias("mat_object"))


def material_trace_wide(trace: DataFrame, max_slots: int | None = None) -> DataFrame:
    """One row per step with columns ``mat_part_1 .. mat_part_N`` holding the slot objects as
    JSON text (the notice for an empty slot, NULL past the step's last slot).

    N is the widest step's slot count.  ``max_slots`` bounds N: a step with more slots raises an
    error instead of losing materials.
    """
    width = trace.agg(F.max("slot")).first()[0] or 0
    if max_slots is not None and width > max_slots:
        raise ValueError(f"a step has {width} material slots, more than max_slots={max_slots}")
    shown = material_trace_display(trace)
    arrays = shown.groupBy(*STEP).agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("slot", "mat_object"))), lambda x: x["mat_object"]
        ).alias("_objs")
    )
    return arrays.select(*STEP, *[F.get(F.col("_objs"), i).alias(f"mat_part_{i + 1}") for i in range(width)])


def material_trace_per_step(materials: DataFrame) -> DataFrame:
    """Each usable material row once, numbered within its step by row_id, with all four batches."""
    rows = usable_material_rows(materials)
    rows = rows.withColumn("slot", F.row_number().over(Window.partitionBy(*STEP).orderBy("row_id")))
    return rows.select(
        *STEP,
        "slot",
        F.col("material_part").alias("mat_part"),
        F.col("material_desc").alias("mat_desc"),
        F.array(*[F.col(c) for c in BATCH_COLUMNS]).alias("mat_lot"),
    )


def batch_uses(materials: DataFrame) -> DataFrame:
    """One row per non-NULL batch value of a usable material row: STEP, part and batch."""
    rows = usable_material_rows(materials)
    return rows.select(
        *STEP,
        "material_part",
        F.explode(F.array_compact(F.array(*[F.col(c) for c in BATCH_COLUMNS]))).alias("batch"),
    )


def batch_consistency(materials: DataFrame) -> DataFrame:
    """Per lot step and part: the sorted distinct batches over all four batch columns, their
    number, and a flag for mixed batches."""
    rows = usable_material_rows(materials)
    batches = F.array_sort(
        F.array_distinct(F.flatten(F.collect_list(F.array_compact(F.array(*[F.col(c) for c in BATCH_COLUMNS])))))
    )
    agg = rows.groupBy(*STEP, "material_part").agg(batches.alias("batches"))
    return agg.select(
        *STEP,
        "material_part",
        "batches",
        F.size("batches").cast("int").alias("batch_count"),
        (F.size("batches") > 1).alias("mixed"),
    )


def batch_where_used(materials: DataFrame) -> DataFrame:
    """Per batch: lots and steps that used it, and the sorted distinct parts and departments.

    Uses are first reduced to one row per (batch, step) and then per (batch, lot), so every count
    is a plain count and a widely used batch is summed from map-side partial results.  Parts and
    departments are gathered apart from the counts, as sets that stay short however many lots
    use the batch.
    """
    uses = batch_uses(materials)
    per_lot = uses.select("batch", *STEP).distinct().groupBy("batch", *LOT).agg(F.count(F.lit(1)).alias("_steps"))
    counts = per_lot.groupBy("batch").agg(F.count(F.lit(1)).alias("lots"), F.sum("_steps").alias("steps"))
    names = uses.groupBy("batch").agg(
        F.array_sort(F.collect_set("material_part")).alias("parts"),
        F.array_sort(F.collect_set("department")).alias("departments"),
    )
    return counts.join(names, "batch").select("batch", "lots", "steps", "parts", "departments")


def batch_linked_lot_groups(materials: DataFrame) -> DataFrame:
    """Traceability families: lots linked by a common supplier batch, directly or through other
    lots.  Per lot with a batch use: the family's smallest member (department, then lot_no) and
    the family size."""
    from lotlens.operators.components import linked_components

    edges = batch_uses(materials).select(F.struct(*LOT).alias("lot"), "batch")
    comp = linked_components(edges, "lot", "batch")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return comp.join(sizes, "component").select(
        F.col("lot.department").alias("department"),
        F.col("lot.lot_no").alias("lot_no"),
        F.col("component.department").alias("group_department"),
        F.col("component.lot_no").alias("group_lot_no"),
        "group_size",
    )


def material_rows_per_visit(history: DataFrame, materials: DataFrame) -> DataFrame:
    """Every visit with each ``Material`` row of its step and all four batch columns (a visit of
    a step without materials keeps one row of NULLs)."""
    visits = history.select(*STEP, F.col("row_id").alias("visit_row_id"))
    mats = material_rows(materials).select(
        *STEP, F.col("row_id").alias("material_row_id"), "material_part", "material_desc", *BATCH_COLUMNS
    )
    return visits.join(mats, STEP, "left")
